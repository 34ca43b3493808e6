"""Entry point for ``python -m pathcast`` and ``spark-submit``."""

from pathcast.cli import main

if __name__ == "__main__":
    main()

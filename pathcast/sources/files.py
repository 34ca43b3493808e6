"""Small-file utilities built on the Hadoop FileSystem API, for any storage Spark can read."""

import shutil
import uuid
from collections.abc import Iterator
from itertools import accumulate
from pathlib import Path
from typing import NamedTuple

from pyspark.sql import SparkSession


class File(NamedTuple):
    """A file's relative path, plus the size and modification time that identify its version."""

    path: str
    size: int
    modified: int


class Folder:
    """A folder on a Hadoop-compatible file system. Methods take paths relative to it."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = str(path).rstrip("/")
        self._new_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._system = self._new_path(self.path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )
        self._spark = spark
        self.uri = self._system.makeQualified(self._at("")).toString()

    @property
    def is_mounted(self) -> bool:
        """Whether this is a local or mounted folder, where tasks can write one file in parallel."""
        return self.uri.startswith("file:")

    def create(self) -> None:
        """Create the folder if it does not exist."""
        self._system.mkdirs(self._at(""))

    def exists(self, relative_path: str = "") -> bool:
        """Return whether a file or folder exists at ``relative_path``."""
        return self._system.exists(self._at(relative_path))

    def names(self, relative_path: str = "") -> list[str]:
        """List a folder's entry names in sorted order, excluding those Spark treats as hidden."""
        if not self.exists(relative_path):
            return []
        names = (
            entry.getPath().getName()
            for entry in self._system.listStatus(self._at(relative_path))
        )
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def files(self, relative_path: str) -> Iterator[File]:
        """Recursively yield the files at or under ``relative_path``, including hidden ones."""

        def walk(path: str, status) -> Iterator[File]:
            if status.isDirectory():
                for entry in self._system.listStatus(status.getPath()):
                    yield from walk(f"{path}/{entry.getPath().getName()}", entry)
            else:
                yield File(path, status.getLen(), status.getModificationTime())

        if self.exists(relative_path):
            yield from walk(
                relative_path, self._system.getFileStatus(self._at(relative_path))
            )

    def move(self, relative_path: str, destination: "Folder") -> None:
        """Move a file or folder to the same relative path in ``destination``; fail if it exists."""
        target_path = destination._at(relative_path)
        self._system.mkdirs(target_path.getParent())
        if destination.exists(relative_path) or not self._system.rename(
            self._at(relative_path), target_path
        ):
            raise OSError(
                f"cannot move {relative_path} from {self.path} to {destination.path}"
            )

    def join(self, relative_path: str, target_path: str) -> None:
        """Concatenate a folder's files, in name order, into a new file. Requires ``is_mounted``.

        Each part file is copied to its byte offset by a separate task.
        """
        if not self.is_mounted:
            raise OSError(f"tasks cannot write to one file in {self.path}")
        root = Path(self._system.makeQualified(self._at("")).toUri().getPath())
        parts = [root / relative_path / name for name in self.names(relative_path)]
        output_path = root / target_path
        offsets = accumulate((part.stat().st_size for part in parts), initial=0)
        output_path.touch(exist_ok=False)

        def copy_part(part_and_offset: tuple[Path, int]) -> None:
            part, offset = part_and_offset
            with part.open("rb") as source, output_path.open("r+b") as output:
                output.seek(offset)
                shutil.copyfileobj(source, output)

        self._spark.sparkContext.parallelize(
            zip(parts, offsets), len(parts) or 1
        ).foreach(copy_part)

    def read_text(self, relative_path: str) -> str:
        """Read the contents of a small UTF-8 file."""
        stream = self._system.open(self._at(relative_path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, relative_path: str, text: str) -> None:
        """Atomically create a text file, raising ``FileExistsError`` rather than overwriting."""
        target_path = self._at(relative_path)
        temp_path = self._new_path(
            target_path.getParent(), f"_draft-{uuid.uuid4().hex}"
        )
        stream = self._system.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self._system.exists(target_path) or not self._system.rename(
            temp_path, target_path
        ):
            raise FileExistsError(f"{self.path}/{relative_path}")

    def _at(self, relative_path: str):
        return self._new_path(f"{self.path}/{relative_path}")

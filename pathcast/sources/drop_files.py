"""The drop folder: the landing zone for CSV files uploaded by collectors."""

import logging
import re
import uuid
from collections import defaultdict
from collections.abc import Collection, Iterable, Iterator
from dataclasses import dataclass
from datetime import UTC, datetime, timedelta
from decimal import Decimal
from urllib.parse import urlsplit

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pathcast.session import use_utc, parallelism
from pathcast.sources.files import File, Folder

log = logging.getLogger(__name__)

_DROPPED_AT_PATTERN = re.compile(
    r"(?:^|/)dropped_at=(-?[0-9]{1,10}(?:\.[0-9]{1,6})?)(?:/|$)"
)
_ARCHIVE_ID_PATTERN = re.compile(r"(?:^|/)archive_id=(-?[0-9]{1,19})/")
_HIDDEN_FILE_PATTERN = re.compile(r"(?:^|/)[._]|\._COPYING_$")
_READ_OPTIONS = {"lineSep": "\n", "recursiveFileLookup": True}
# Gzip files are not splittable, so cap the number of records per file.
_GZIP_WRITE_OPTIONS = {"compression": "gzip", "maxRecordsPerFile": 1_000_000}
_NUMBERED_LINE_EXPRS = (
    "'' AS piece",
    "try_cast(substring_index(value, ',', 1) AS BIGINT) AS line_id",
    "substring(value, instr(value, ',') + 1) AS line_text",
)
# Spark reads a large file as multiple splits and assigns them to tasks in no particular order.
_PLAIN_LINE_EXPRS = (
    "_metadata.file_path || ' ' || lpad(_metadata.file_block_start, 16, '0') AS piece",
    "CAST(NULL AS BIGINT) AS line_id",
    r"IF(endswith(value, '\r'), left(value, length(value) - 1), value) AS line_text",
)


@dataclass(frozen=True)
class DropFolder:
    """Headerless CSV files under ``dropped_at=<epoch seconds>/archive_id=<id>/``.

    Files whose name starts with ``.`` or ``_`` are ignored, so a sender uploads under such a name
    and renames the file when it is complete. Lines are read as raw text, because rejected lines
    must be quarantined verbatim; ``operators.deliveries.parse_lines`` applies the CSV schema.

    Arrival order is defined by ``dropped_at``, then file name, then position in the file. In a
    ``numbered`` folder each line starts with an extra field, the sender's line id, which orders
    all lines with the same ``dropped_at``. A file that does not follow this partition layout has
    a null ``archive_id`` or ``dropped_at``.

    Loaded files are moved to the ``retired`` folder, ``<path>-retired`` by default, which must be
    on the same file system. This keeps them out of later listings without ever deleting them.
    """

    path: str
    numbered: bool = False
    retired: str | None = None

    def waiting(
        self, spark: SparkSession, archive_ids: Collection[int] | None, at_once: int
    ) -> Iterator[list[File]]:
        """Yield fully uploaded files, oldest first, in batches of about ``at_once``.

        Only files for ``archive_ids`` are included, or for all archives if it is ``None``. A
        ``dropped_at`` partition is never split across batches. Files with invalid paths are logged
        and left in place.
        """
        root, batch = Folder(spark, self.path), []
        for name in sorted(
            root.names(), key=lambda name: _parse_dropped_at(name) or datetime.min
        ):
            for file in root.files(name):
                if _HIDDEN_FILE_PATTERN.search(file.path):
                    continue
                if (delivery := parse_delivery_path(file)) is None:
                    log.warning(
                        "drop file %s is in no folder of a time and an archive",
                        file.path,
                    )
                elif archive_ids is None or delivery[0] in archive_ids:
                    batch.append(file)
            if len(batch) >= at_once:
                yield batch
                batch = []
        if batch:
            yield batch

    def new_retirement(self) -> str:
        """Return a unique path for one load's retired files, to avoid file name collisions."""
        return f"{self._retired}/load-{datetime.now(UTC):%Y%m%d-%H%M%S}-{uuid.uuid4().hex[:8]}"

    def retire_emptied_folders(self, spark: SparkSession) -> None:
        """Move partition folders that a stream has emptied to the retired folder."""
        root = Folder(spark, self.path)
        stream_archive = Folder(spark, f"{self._retired}/streamed")
        target = Folder(spark, self.new_retirement())
        for name in root.names():
            if stream_archive.exists(f"{urlsplit(root.uri).path}/{name}"):
                _move_loaded_folder(root, name, set(), target)

    def read(
        self, spark: SparkSession, files: Iterable[File] | None = None
    ) -> DataFrame:
        """Read the lines of ``files``, or by default of all files currently in the folder."""
        Folder(spark, self.path).create()
        paths = (
            self.path
            if files is None
            else [_escape_glob(f"{self.path}/{f.path}") for f in files]
        )
        return self.with_line_ids(self._lines(spark.read.text(paths, **_READ_OPTIONS)))

    def read_stream(self, spark: SparkSession, retiring: bool = False) -> DataFrame:
        """Stream the lines of incoming files. Apply ``with_line_ids`` to each batch for ordering.

        Each micro-batch includes all available files. With a limit, Spark would select files by
        modification time, which could process a redelivery of a test before its first delivery.
        A ``retiring`` stream must be the folder's only reader, because Spark archives a batch's
        files when it starts the next one.
        """
        Folder(spark, self.path).create()
        reader = spark.readStream
        if retiring:
            archive_uri = Folder(spark, f"{self._retired}/streamed").uri
            reader = reader.options(cleanSource="archive", sourceArchiveDir=archive_uri)
        return self._lines(reader.text(self.path, **_READ_OPTIONS))

    def with_line_ids(self, lines: DataFrame) -> DataFrame:
        """Assign ids that increase within each file split, unless the sender numbered the lines.

        Apply this directly after the scan, while the lines are still in file order.
        """
        if self.numbered:
            return lines
        return lines.withColumn("line_id", F.monotonically_increasing_id())

    def deliver(self, lines: DataFrame) -> None:
        """Write captured lines with the ``drop_lines`` schema to the folder.

        A large delivery is written by several tasks, as files whose names sort in line order.
        Numbered lines include their own sort key, so they are gzipped without repartitioning.
        """
        spark = lines.sparkSession
        with use_utc(spark):
            records = lines.selectExpr(
                "archive_id",
                "CAST(unix_micros(CAST(dropped_at AS TIMESTAMP)) * 0.000001 AS DECIMAL(18,6))"
                " AS dropped_at",
                "line_id",
                (
                    "concat(line_id, ',', line_text) AS value"
                    if self.numbered
                    else "line_text"
                ),
            )
        sort_columns = ("dropped_at", "archive_id", "line_id")
        if not self.numbered:
            num_partitions = max(
                len(lines.inputFiles()), spark.sparkContext.defaultParallelism
            )
            records = records.repartitionByRange(num_partitions, *sort_columns)
        writer = (
            records.sortWithinPartitions(*sort_columns)
            .drop("line_id")
            .write.mode("append")
        )
        writer = writer.options(**_GZIP_WRITE_OPTIONS) if self.numbered else writer
        writer.partitionBy("dropped_at", "archive_id").text(self.path)

    @property
    def _retired(self) -> str:
        return self.retired or f"{self.path.rstrip('/')}-retired"

    def _lines(self, raw_df: DataFrame) -> DataFrame:
        return _select_with_path_columns(
            raw_df, *(_NUMBERED_LINE_EXPRS if self.numbered else _PLAIN_LINE_EXPRS)
        )


def parse_delivery_path(file: File) -> tuple[int, datetime] | None:
    """Parse the archive id and arrival time from a drop file's path; return ``None`` if invalid."""
    archive_match = _ARCHIVE_ID_PATTERN.search(file.path)
    dropped_at = _parse_dropped_at(file.path)
    is_valid = archive_match and dropped_at and abs(int(archive_match[1])) < 2**63
    return (int(archive_match[1]), dropped_at) if is_valid else None


def move_loaded_files(
    spark: SparkSession, drop_path: str, files: Iterable[File], target_path: str
) -> None:
    """Move loaded ``files`` from a drop folder to ``target_path``, or resume an interrupted move.

    Files that arrived after the load stay in place, even if they reuse a loaded file's name.
    """
    files_by_folder = defaultdict(set)
    for file in files:
        files_by_folder[file.path.partition("/")[0]].add(file)
    root = Folder(spark, drop_path)
    target = Folder(spark, target_path)
    for name, loaded_files in files_by_folder.items():
        _move_loaded_folder(root, name, loaded_files, target)


def read_file(spark: SparkSession, path: str, archive_id: int) -> DataFrame:
    """Read an unnumbered file from any path as if it had just been delivered for an archive."""
    lines = _select_with_path_columns(
        spark.read.text(_escape_glob(path), **_READ_OPTIONS), *_PLAIN_LINE_EXPRS
    )
    return lines.withColumns(
        {
            "archive_id": F.lit(archive_id).cast("bigint"),
            "dropped_at": F.expr("convert_timezone('UTC', localtimestamp())"),
            "line_id": F.monotonically_increasing_id(),
        }
    )


def write_archive_files(lines: DataFrame, path: str) -> dict[int, str]:
    """Write captured lines to a new folder as one unnumbered file per archive; return the paths.

    Each file is sorted and written in parallel, unless the file system only allows one writer.
    """
    folder = Folder(lines.sparkSession, path)
    sort_columns = ("archive_id", "dropped_at", "line_id")
    lines = lines.filter("archive_id IS NOT NULL")
    if folder.is_mounted:
        lines = lines.repartitionByRange(parallelism(lines.sparkSession), *sort_columns)
    else:
        lines = lines.repartition("archive_id")
    writer = (
        lines.sortWithinPartitions(*sort_columns)
        .select("archive_id", "line_text")
        .write
    )
    writer.option("maxRecordsPerFile", 0).partitionBy("archive_id").text(folder.path)
    paths_by_archive = {}
    for name in folder.names():
        first_part, *other_parts = folder.names(name)
        relative_path = f"{name}.csv" if other_parts else f"{name}/{first_part}"
        if other_parts:
            folder.join(name, relative_path)
        paths_by_archive[int(name.partition("=")[2])] = f"{folder.path}/{relative_path}"
    return paths_by_archive


def _move_loaded_folder(
    root: Folder, name: str, loaded_files: set[File], target: Folder
) -> None:
    """Move a whole ``dropped_at`` partition if it is fully loaded, or else its loaded files."""
    current_files = set(root.files(name))
    if current_files <= loaded_files and root.exists(name) and not target.exists(name):
        root.move(name, target)
    else:
        for file in current_files & loaded_files:
            if not target.exists(file.path):
                root.move(file.path, target)
    # Move back any file that arrived between listing the folder and moving it.
    loaded_paths = {file.path for file in loaded_files}
    for file in list(target.files(name)):
        if file.path not in loaded_paths:
            target.move(file.path, root)


def _parse_dropped_at(path: str) -> datetime | None:
    seconds_match = _DROPPED_AT_PATTERN.search(path)
    if seconds_match is None:
        return None
    return datetime(1970, 1, 1) + timedelta(
        microseconds=int(Decimal(seconds_match[1]) * 10**6)
    )


def _select_with_path_columns(raw_df: DataFrame, *exprs: str) -> DataFrame:
    """Select the source file's two partition values and its path, followed by the SQL ``exprs``."""
    seconds_sql = f"try_cast({_partition_value_sql('dropped_at')} AS DECIMAL(18,6))"
    with use_utc(raw_df.sparkSession):
        return raw_df.selectExpr(
            f"try_cast({_partition_value_sql('archive_id')} AS BIGINT) AS archive_id",
            f"CAST(timestamp_seconds({seconds_sql}) AS TIMESTAMP_NTZ) AS dropped_at",
            "_metadata.file_path AS file_path",
            *exprs,
        )


def _escape_glob(path: str) -> str:
    """Escape glob characters so that Spark treats the path literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def _partition_value_sql(column_name: str) -> str:
    """Return SQL that extracts a partition value from the file path.

    Spark's partition discovery is not used because it fails while the folder is still empty.
    """
    return f"substring_index(substring_index(_metadata.file_path, '/{column_name}=', -1), '/', 1)"

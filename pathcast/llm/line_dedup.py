"""Cross-document line deduplication using LSM-style sorted runs of line hashes.

A run is a Parquet table of line hashes, bucketed and sorted by hash, that stores each hash's
document count and the document that retains the line. Each new batch is anti-joined against the
existing runs with a sort-merge join that does not shuffle them. Entries that could still change the
result are written as a new run. Whenever ``fanout`` runs are on the same level, they are compacted
into one run on the next level, so the number of runs stays logarithmic.
"""

import re
import struct
import uuid
from functools import partial, reduce
from typing import NamedTuple

import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pathcast.llm.frames import document_key, skew_join, join_document_results
from pathcast.llm.texts import make_row_udf, encode_utf8
from pathcast.session import parallelism, new_scratch_path, materialize_parquet
from pathcast.sources.files import Folder

# The two halves of a line key's 128-bit hash.
HASH_COLUMNS = ["high", "low"]
RUN_FOLDER_PATTERN = re.compile(r"batches-(\d+)-(\d+)-buckets-(\d+)-[0-9a-f]+")


class Run(NamedTuple):
    """A sorted run covering the batches from ``first`` (inclusive) to ``end`` (exclusive)."""

    first: int
    end: int
    buckets: int
    name: str


class LineRunStore:
    """A store of sorted runs in ``folder`` that a later session can reopen with the same settings.

    A line is common once it appears in ``min_docs`` documents. It is then retained only in the
    document with the largest ``doc_id``, or the smallest if ``keep_largest=False``, which suits
    incremental deduplication. Runs superseded by compaction stay in the folder but are not read.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        min_docs: int = 5,
        keep_largest: bool = True,
        fanout: int = 3,
    ):
        if min_docs < 2 or fanout < 2:
            raise ValueError("min_docs and fanout must be at least 2")
        self._spark = spark
        self._folder = Folder(spark, folder)
        self._min_docs = min_docs
        self._keeper, self._better = (
            (F.max, F.greatest) if keep_largest else (F.min, F.least)
        )
        self._fanout = fanout
        self._opened: dict[str, DataFrame] = {}

    def runs(self) -> list[Run]:
        """Return the committed runs that compaction has not superseded, oldest first."""
        matches = filter(None, map(RUN_FOLDER_PATTERN.fullmatch, self._folder.names()))
        all_runs = (Run(*map(int, match.groups()), match[0]) for match in matches)
        active_runs: list[Run] = []
        for run in sorted(all_runs, key=lambda run: (run.first, -run.end)):
            is_contiguous = run.first == (active_runs[-1].end if active_runs else 0)
            if is_contiguous and self._folder.exists(f"{run.name}/_SUCCESS"):
                active_runs.append(run)
        return active_runs

    def add(self, batch_id: int, lines: DataFrame) -> None:
        """Idempotently add the ``hash_lines`` output for the zero-based batch ``batch_id``."""
        self._compact()
        runs = self.runs()
        next_batch_id = runs[-1].end if runs else 0
        if batch_id > next_batch_id:
            raise ValueError(f"batch {next_batch_id} must come before batch {batch_id}")
        if batch_id < next_batch_id:
            return
        n_buckets = runs[0].buckets if runs else parallelism(self._spark)
        aggregates = F.count("*").alias("n_docs"), self._keeper("doc.doc_id").alias(
            "keeper"
        )
        updates = (
            lines.groupBy(*HASH_COLUMNS)
            .agg(*aggregates)
            .repartition(n_buckets, *HASH_COLUMNS)
        )
        for run in runs:
            common = (
                self._read(run).filter(F.col("n_docs") >= self._min_docs).hint("merge")
            )
            keeper_unchanged = self._better(common.keeper, updates.keeper).eqNullSafe(
                common.keeper
            )
            updates = updates.join(
                common,
                [*(updates[c] == common[c] for c in HASH_COLUMNS), keeper_unchanged],
                "left_anti",
            )
        self._write(updates, batch_id, batch_id + 1, n_buckets)
        self._compact()

    def strip(self, docs: DataFrame, lines: DataFrame) -> DataFrame:
        """Drop the common lines from ``docs``, whose ``hash_lines`` output must already be added.

        Adds the same columns as ``drop_common_lines``.
        """
        common = self._merged(self.runs()).filter(F.col("n_docs") >= self._min_docs)
        # Runs may stop counting a line once it is common, so find hot keys by counting ``lines``.
        common_counts = materialize_parquet(
            lines.groupBy(*HASH_COLUMNS).count().join(common, HASH_COLUMNS)
        )
        lines_to_drop = (
            skew_join(
                lines, common_counts, HASH_COLUMNS, weight="count", spread=["doc"]
            )
            .filter("nvl(n_docs, 0) > 0 AND NOT doc.doc_id <=> keeper")
            .groupBy("doc")
            .agg(F.flatten(F.collect_set("line_numbers")))
        )
        remove_lines_udf = make_row_udf(
            _remove_lines, "n_lines long, n_dropped long, kept binary"
        )

        def build_output_columns(line_numbers: Column) -> dict[str, Column]:
            result = remove_lines_udf(encode_utf8(), line_numbers)
            kept_text = F.coalesce(result["kept"].cast("string"), "text")
            return {name: result[name] for name in ("n_lines", "n_dropped")} | {
                "kept_text": kept_text
            }

        return join_document_results(docs, lines_to_drop, build_output_columns)

    def _compact(self) -> None:
        """Repeatedly merge the latest ``fanout`` runs while they are on the same level."""
        while len(latest_runs := self.runs()[-self._fanout :]) == self._fanout:
            if len({run.end - run.first for run in latest_runs}) > 1:
                return
            merged = self._merged(latest_runs).repartition(
                latest_runs[0].buckets, *HASH_COLUMNS
            )
            self._write(
                merged,
                latest_runs[0].first,
                latest_runs[-1].end,
                latest_runs[0].buckets,
            )

    def _merged(self, runs: list[Run]) -> DataFrame:
        """Merge ``runs`` into one entry per hash.

        Uses sort-merge joins because Spark 4.1 mispartitions rows in a union of bucketed tables.
        """

        def merge(older: DataFrame, newer: DataFrame) -> DataFrame:
            newer = newer.toDF(*HASH_COLUMNS, "more_docs", "other_keeper").hint("merge")
            return older.join(newer, HASH_COLUMNS, "full").select(
                *HASH_COLUMNS,
                F.expr("nvl(n_docs, 0) + nvl(more_docs, 0) AS n_docs"),
                self._better("keeper", "other_keeper").alias("keeper"),
            )

        return reduce(merge, map(self._read, runs))

    def _write(
        self, entries: DataFrame, first_batch: int, end_batch: int, n_buckets: int
    ) -> None:
        """Write a run via a temporary external table, since Spark only buckets catalog tables."""
        attempt_id = uuid.uuid4().hex
        run_name = f"batches-{first_batch}-{end_batch}-buckets-{n_buckets}-{attempt_id}"
        table_name = f"line_run_{attempt_id}"
        writer = entries.write.bucketBy(n_buckets, *HASH_COLUMNS).sortBy(*HASH_COLUMNS)
        writer.saveAsTable(table_name, "parquet", path=f"{self._folder.uri}/{run_name}")
        self._keep_open(run_name, table_name)

    def _read(self, run: Run) -> DataFrame:
        if run.name not in self._opened:
            path = f"{self._folder.uri}/{run.name}"
            table_name = f"line_run_{uuid.uuid4().hex}"
            schema_ddl = self._spark.read.parquet(path).schema.toDDL()
            self._spark.sql(
                f"""CREATE TABLE {table_name} ({schema_ddl}) USING parquet LOCATION {{path}}
                    CLUSTERED BY (high, low) SORTED BY (high, low) INTO {run.buckets} BUCKETS""",
                path=path,
            )
            self._keep_open(run.name, table_name)
        return self._opened[run.name]

    def _keep_open(self, run_name: str, table_name: str) -> None:
        """Store the run's DataFrame for reuse and drop its catalog table.

        The DataFrame retains the bucketing metadata, and dropping an external table keeps its files.
        """
        self._opened[run_name] = self._spark.table(table_name)
        self._spark.sql(f"DROP TABLE {table_name}")


def hash_lines(docs: DataFrame, min_length: int = 40) -> DataFrame:
    """Return one row per document (``doc``) and line key, with its hash and ``line_numbers``.

    Lines are split on ``\\n``. A key is the line with leading and trailing ASCII whitespace stripped
    and A-Z lowercased. Keys shorter than ``min_length`` code points are skipped.
    """
    hash_keys_udf = make_row_udf(
        partial(_hash_line_keys, min_length),
        "array<struct<high: long, low: long, line_numbers: array<int>>>",
    )
    lines = docs.select(
        document_key().alias("doc"), hash_keys_udf(encode_utf8()).alias("keys")
    )
    return lines.select("doc", F.inline_outer("keys")).filter("high IS NOT NULL")


def drop_common_lines(
    docs: DataFrame,
    min_length: int = 40,
    min_docs: int = 5,
    batches: int = 3,
    fanout: int = 3,
) -> DataFrame:
    """Add ``kept_text`` (common lines removed), ``n_lines`` (before removal) and ``n_dropped``.

    Lines whose key (see ``hash_lines``) appears in at least ``min_docs`` documents are removed from
    all but the one with the largest ``doc_id``. Documents are added to a new ``LineRunStore`` in
    ``batches`` batches; the number of batches does not affect the result.

    A null or empty text counts as one empty line and is left unchanged. Duplicate rows count as
    separate documents, and all rows with the retaining id keep the line. A null id sorts lowest.
    Each text needs about five times its size in memory, or more if its lines are very short.
    """
    spark = docs.sparkSession
    batch_col = F.pmod(F.xxhash64("doc"), F.lit(batches))
    lines = materialize_parquet(
        hash_lines(docs, min_length).withColumn("batch", batch_col), "batch"
    )
    store = LineRunStore(spark, new_scratch_path(spark), min_docs, fanout=fanout)
    for batch_id in range(batches):
        store.add(batch_id, lines.filter(F.col("batch") == batch_id))
    return store.strip(docs, lines)


def _hash_line_keys(min_length: int, data: bytes) -> list[tuple[int, int, list[int]]]:
    lines_by_hash: dict[bytes, list[int]] = {}
    for line_number, line in enumerate(data.lower().split(b"\n")):
        key = line.strip()
        if (
            len(key) >= 4 * min_length
            or len(key.decode(errors="replace")) >= min_length
        ):
            lines_by_hash.setdefault(xxhash.xxh3_128_digest(key), []).append(
                line_number
            )
    return [
        (*struct.unpack(">qq", digest), line_numbers)
        for digest, line_numbers in lines_by_hash.items()
    ]


def _remove_lines(
    data: bytes, line_numbers: list[int] | None
) -> tuple[int, int, bytes | None]:
    if not line_numbers:
        return data.count(b"\n") + 1, 0, None
    lines = data.split(b"\n")
    to_drop = set(line_numbers)
    kept_lines = (
        line for line_number, line in enumerate(lines) if line_number not in to_drop
    )
    return len(lines), len(to_drop), b"\n".join(kept_lines)

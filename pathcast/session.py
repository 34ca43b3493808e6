"""SparkSession setup and helpers for materialization, observed metrics and scoped settings."""

import tempfile
import uuid
from collections.abc import Callable, Iterator, Mapping
from contextlib import AbstractContextManager, ExitStack, contextmanager
from contextvars import ContextVar
from functools import wraps
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

RECOMMENDED_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    # Joins on ids rely on AQE to split the skewed partitions caused by hot keys.
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # A run generates hundreds of classes. Cache them so streams don't recompile every micro-batch.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.session.timeZone": "UTC",
    # Long-running streams would otherwise accumulate checkpoints indefinitely.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}
LISTING_PARALLELISM_SETTING = "spark.sql.sources.parallelPartitionDiscovery.parallelism"


def build_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a session with the recommended settings, overridden by ``settings``."""
    merged_settings = {**RECOMMENDED_SETTINGS, **(settings or {})}
    spark = (
        SparkSession.builder.appName("pathcast")
        .config(map=merged_settings)
        .getOrCreate()
    )
    # Cap listing parallelism, or Spark starts one task per drop file and date partition.
    spark.conf.set(
        LISTING_PARALLELISM_SETTING,
        spark.conf.get(LISTING_PARALLELISM_SETTING, str(parallelism(spark))),
    )
    return spark


def get_shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``, which every executor can reach.

    Only a local session may leave it unset, and then gets a temporary folder.
    """
    context = spark.sparkContext
    current_checkpoint_dir = context.getCheckpointDir()
    folder = spark.conf.get("spark.checkpoint.dir", None) or current_checkpoint_dir
    if not folder:
        if context.master.partition("[")[0] != "local":
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        folder = tempfile.mkdtemp(prefix="pathcast-")
    if not current_checkpoint_dir:
        context.setCheckpointDir(folder)
    return folder


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique path inside the shared folder."""
    return f"{get_shared_folder(spark).rstrip('/')}/pathcast-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to the shared folder, so the result survives executor loss."""
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


class _ScratchTable:
    """A temporary Parquet table. Only folders created by this class are ever deleted."""

    def __init__(self, rows: DataFrame, partition_by: tuple[str, ...]):
        self._spark = spark = rows.sparkSession
        self.path = new_scratch_path(spark)
        with with_setting(
            spark, "spark.sql.classic.shuffleDependency.fileCleanup.enabled", "true"
        ):
            rows.write.partitionBy(*partition_by).parquet(self.path, compression="zstd")

    def remove(self) -> None:
        hadoop_path = getattr(self._spark._jvm, "org.apache.hadoop.fs.Path")(self.path)
        hadoop_path.getFileSystem(self._spark._jsc.hadoopConfiguration()).delete(
            hadoop_path, True
        )


_SCRATCH_TABLES: WeakKeyDictionary[DataFrame, _ScratchTable] = WeakKeyDictionary()
_SCRATCH_SCOPE: ContextVar[ExitStack | None] = ContextVar("scratch scope", default=None)


def materialize_parquet(rows: DataFrame, *partition_by: str) -> DataFrame:
    """Materialize ``rows`` as a Parquet scratch table.

    Compared with ``materialize``, the output is smaller, supports pruning and gives Spark size
    statistics. It survives executor loss, so upstream shuffle files are cleaned up immediately.
    The table exists until it is passed to ``release_tables`` or its ``scratch_scope`` exits.
    """
    return _materialize_in_scope(_SCRATCH_SCOPE.get(), rows, partition_by)


def stored_with(rows: DataFrame, **aggregates: str) -> tuple[DataFrame, dict]:
    """Materialize ``rows`` as Parquet and compute SQL aggregates over them in the same job."""
    rows, observation = observe_aggregates(rows, **aggregates)
    return materialize_parquet(rows), observation.get


def observe_aggregates(
    rows: DataFrame, **aggregates: str
) -> tuple[DataFrame, Observation]:
    """Attach SQL aggregates that are computed while ``rows`` is written, avoiding a second job.

    Write the returned DataFrame without further transformations: a retried task is only
    guaranteed to be counted once in a job's final stage.
    """
    observation = Observation()
    return (
        rows.observe(
            observation, *(F.expr(sql).alias(n) for n, sql in aggregates.items())
        ),
        observation,
    )


def label_counts_sql(label_expr: str, max_labels: int) -> str:
    """Return an observable SQL aggregate of ``(item, count)`` for up to ``max_labels`` labels.

    It uses a frequent-items sketch, which is exact as long as all distinct labels fit in it.
    """
    return f"approx_top_k({label_expr}, {max(max_labels, 8)}, {max(max_labels, 8)})"


def collect_aggregates(rows: DataFrame, **aggregates: str) -> dict:
    """Compute bounded-size SQL aggregates over narrow ``rows`` in one job without a shuffle."""
    rows, observation = observe_aggregates(rows, **aggregates)
    rows.write.format("noop").mode("append").save()
    return observation.get


def release_tables(*tables: DataFrame) -> None:
    """Delete scratch tables that will not be read again. Other DataFrames are ignored."""
    for df in tables:
        if table := _SCRATCH_TABLES.pop(df, None):
            table.remove()


@contextmanager
def scratch_scope() -> Iterator[None]:
    """On exit, delete every table created by ``materialize_parquet`` inside the block."""
    with ExitStack() as scope:
        scope.callback(_SCRATCH_SCOPE.reset, _SCRATCH_SCOPE.set(scope))
        yield


def stores_result[**P](job: Callable[P, DataFrame]) -> Callable[P, DataFrame]:
    """Decorate ``job`` to materialize its result as Parquet and delete its intermediate tables."""

    @wraps(job)
    def wrapper(*args: P.args, **kwargs: P.kwargs) -> DataFrame:
        outer_scope = _SCRATCH_SCOPE.get()
        with scratch_scope():
            return _materialize_in_scope(outer_scope, job(*args, **kwargs), ())

    return wrapper


def _materialize_in_scope(
    scope: ExitStack | None, rows: DataFrame, partition_by: tuple[str, ...]
) -> DataFrame:
    table = _ScratchTable(rows, partition_by)
    if scope is not None:
        scope.callback(table.remove)
    materialized = rows.sparkSession.read.schema(rows.schema).parquet(table.path)
    _SCRATCH_TABLES[materialized] = table
    return materialized


def parallelism(spark: SparkSession) -> int:
    """Return the target number of tasks for a wide stage."""
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(shuffle_partitions, spark.sparkContext.defaultParallelism)


@contextmanager
def with_setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Override a Spark setting inside the block and restore it on exit."""
    previous = spark.conf.get(name, None)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        if previous is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, previous)


def use_small_partitions(spark: SparkSession) -> AbstractContextManager[None]:
    """Limit AQE coalescing so that a few expensive rows, such as one per file, use all cores."""
    return with_setting(
        spark, "spark.sql.adaptive.coalescePartitions.minPartitionSize", "64k"
    )


def use_time_zone(spark: SparkSession, time_zone: str) -> AbstractContextManager[None]:
    """Set the session time zone for DataFrames built inside the block, and restore it on exit.

    Spark resolves an expression's time zone when the DataFrame is created, not when it runs.
    """
    return with_setting(spark, "spark.sql.session.timeZone", time_zone)


def use_utc(spark: SparkSession) -> AbstractContextManager[None]:
    """Shorthand for ``use_time_zone`` with UTC."""
    return use_time_zone(spark, "UTC")

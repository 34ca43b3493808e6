"""Core service table definitions. Job-specific output tables are declared alongside their job."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from functools import cached_property

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from pathcast.functions.calendar import UTC_DATE
from pathcast.terms import NEEDS_NAME


@dataclass(frozen=True, eq=False)
class Table:
    """A table's name, schema and storage layout.

    ``derived`` maps computed partition columns to their SQL expressions.
    ``rebalance`` shuffles rows by partition before a write. Tables with many partitions need it;
    otherwise every task would open a file in every partition.
    """

    name: str
    ddl: str
    partition_by: tuple[str, ...] = ()
    derived: Mapping[str, str] = field(default_factory=dict)
    rebalance: bool = False
    format: str = "parquet"

    @cached_property
    def schema(self) -> StructType:
        """The schema parsed from ``ddl``."""
        return StructType.fromDDL(self.ddl)

    def conform(self, df: DataFrame) -> DataFrame:
        """Compute the derived columns and project ``df`` to the table's schema."""
        for name, sql in self.derived.items():
            df = df.withColumn(name, F.expr(sql))
        if missing := set(self.schema.names) - set(df.columns):
            raise ValueError(f"rows for {self.name} lack the columns {sorted(missing)}")
        return df.to(self.schema)

    def frame(self, spark: SparkSession, records: Sequence[dict]) -> DataFrame:
        """Create a small DataFrame with this schema from dicts. Missing columns are null."""
        arrow_table = pa.Table.from_pylist(records, to_arrow_schema(self.schema))
        return spark.createDataFrame(arrow_table, self.schema).coalesce(1)

    def snapshot(self, spark: SparkSession, data_dir: str) -> DataFrame:
        """Read the table from ``<name>.parquet`` in a snapshot folder."""
        df = spark.read.schema(self.ddl).parquet(f"{data_dir}/{self.name}.parquet")
        return self.conform(df) if self.derived else df


DROP_LINES = Table(
    "drop_lines",
    "line_id bigint, archive_id bigint, dropped_at timestamp_ntz, line_text string",
)

# The staging and archive tables are partitioned by ``is_new`` first. The old partition is
# append-only, so clearing the flag rewrites only the new rows.
NEW_ROWS, OLD_ROWS = (True,), (False,)
# New staging rows are few and soon rewritten, so only archived ones are partitioned by date.
STAGED_ROWS = Table(
    "staged_rows",
    "staging_id bigint, archive_id bigint, unix_time bigint, mon_ip string, src_ip string,"
    " dst_ip string, mkey string, measure double, is_new boolean, test_date date",
    partition_by=("is_new", "test_date"),
    derived={"test_date": f"IF(is_new, NULL, {UTC_DATE})"},
    rebalance=True,
)
MEASUREMENTS = Table(
    "measurements",
    "measurement_id bigint, archive_id bigint, unix_time bigint, mon_id bigint, src_id bigint,"
    " dst_id bigint, measure double, mkey string, is_new boolean, test_date date",
    partition_by=("is_new", "archive_id", "test_date"),
    derived={"test_date": UTC_DATE},
    rebalance=True,
)
# Forecasts and links are partitioned by model set; see ``plans.forecast_store``. Snapshot
# forecasts default to run 0, and snapshot links default to ``UNKNOWN_SET``.
FORECAST_DDL = (
    "forecast_id bigint, set_id bigint, fcast double, src_id bigint, dst_id bigint,"
    " last_time bigint, block int, is_new boolean, base int, seq int"
)
FORECASTS = Table(
    "forecasts",
    f"{FORECAST_DDL}, run bigint",
    partition_by=("set_id", "run", "is_new"),
    derived={"run": "coalesce(run, 0)"},
)
UNKNOWN_SET = "unknown"
FORECAST_MAP = Table(
    "forecast_map",
    "map_id bigint, measurement_id bigint, forecast_id bigint, of_set string",
    partition_by=("of_set",),
    derived={"of_set": f"coalesce(of_set, '{UNKNOWN_SET}')"},
)

# Unresolved nodes have their own partition, so resolving their names doesn't rewrite other nodes.
UNNAMED_PARTITION = (True,)
NODES = Table(
    "nodes",
    "node_id bigint, archive_id bigint, node_ip string, node_name string, needs_name boolean",
    partition_by=("needs_name",),
    derived={"needs_name": NEEDS_NAME},
)
RESOLVER_ANSWERS = Table(
    "resolver_answers", "node_ip string, asked_at timestamp_ntz, answer string"
)

STATUSES = Table("statuses", "status_id bigint, status_name string")
ARCHIVES_REGISTRY = Table(
    "archives_registry", "archive_id bigint, archive_name string, status_id bigint"
)
GROUPS_REGISTRY = Table(
    "groups_registry",
    "group_id bigint, group_name string, clause string, time_block int",
)
MODELS_REGISTRY = Table(
    "models_registry",
    "set_id bigint, model_name string, archive_id bigint, group_id bigint, status_id bigint,"
    " ranking int",
)
REGISTRY_REQUESTS = Table(
    "registry_requests",
    "request_id bigint, verb string, model_name string, archive_name string, group_name string,"
    " clause string, time_block int, status_name string, ranking int",
)

SERVICE_TABLES = (
    STAGED_ROWS,
    MEASUREMENTS,
    FORECASTS,
    FORECAST_MAP,
    NODES,
    RESOLVER_ANSWERS,
    STATUSES,
    ARCHIVES_REGISTRY,
    GROUPS_REGISTRY,
    MODELS_REGISTRY,
)

"""Evaluate groups: user-defined SQL clauses that assign each ``unix_time`` to a block.

Clauses are evaluated in UTC unless a run specifies another time zone. Null is a valid block.
"""

import logging
import re
from collections.abc import Hashable, Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from pathcast.errors import EXPRESSION_ERRORS, summarize_error
from pathcast.functions.calendar import calendar_fields
from pathcast.functions.text import series_label
from pathcast.operators.archive import to_model_input
from pathcast.session import use_utc, use_time_zone
from pathcast.terms import HISTORY_LENGTH, PATH

log = logging.getLogger(__name__)

REGISTRY_ROWS_SETTING = "spark.pathcast.maxRegistryRows"
MAX_REGISTRY_ROWS = 10_000

_FORMATTED_TIME_FIELD_PATTERN = re.compile(
    r"\b(MINUTE|HOUR|DAY|DAYOFWEEK|DAYOFMONTH|DAYOFYEAR|WEEKDAY|WEEKOFYEAR|MONTH|QUARTER|YEAR)"
    r"\s*\(\s*FROM_UNIXTIME\s*\(\s*unix_time\s*\)\s*\)",
    re.IGNORECASE,
)


def collect_registry(registry: DataFrame) -> list[Row]:
    """Collect a registry to the driver, sorted by its first column.

    Its clauses become part of a query plan, so the row count is capped.
    """
    max_rows = int(
        registry.sparkSession.conf.get(REGISTRY_ROWS_SETTING, str(MAX_REGISTRY_ROWS))
    )
    rows = registry.limit(max_rows + 1).collect()
    if len(rows) > max_rows:
        raise ValueError(
            f"a registry has over {max_rows} rows; raise {REGISTRY_ROWS_SETTING}"
        )
    return sorted(rows, key=lambda row: row[0])


def block_of(clause: str) -> Column:
    """Convert a clause to an integer column. Use it inside ``use_time_zone`` or ``use_utc``.

    Expressions like ``HOUR(FROM_UNIXTIME(unix_time))`` would format every time as a string and
    parse it again, so they are rewritten to extract the field directly from the timestamp.
    """
    rewritten_clause = _FORMATTED_TIME_FIELD_PATTERN.sub(
        r"\1(timestamp_seconds(unix_time))", clause
    )
    return F.expr(rewritten_clause).cast("int")


def build_clause_probe(
    df: DataFrame, clauses: Iterable[str], time_zone: str = "UTC"
) -> DataFrame:
    """Build a single-row aggregate that evaluates every clause on every ``unix_time``.

    A malformed clause raises here, before any action runs.
    """
    clause_stats = (
        F.struct(
            F.lit(clause),
            F.count_if(block_of(clause).isNull()),
            F.max(block_of(clause)),
        )
        for clause in sorted(set(clauses))
    )
    with use_time_zone(df.sparkSession, time_zone):
        return df.select("unix_time").agg(F.array(*clause_stats).alias("tallies"))


def find_failing_clauses[K: Hashable](
    df: DataFrame, clauses: Mapping[K, str], time_zone: str = "UTC"
) -> dict[K, str]:
    """Return the error message of each clause that cannot be evaluated on the times in ``df``.

    A clause can be well-formed and still divide by zero on one row, so it is run against the data.
    One scan of the time column validates all clauses; they are retried individually only if that
    fails.
    """
    if not clauses:
        return {}
    try:
        (probe_row,) = build_clause_probe(df, clauses.values(), time_zone).collect()
    except EXPRESSION_ERRORS as error:
        if len(clauses) == 1:
            return dict.fromkeys(clauses, summarize_error(error))
        failures = (
            find_failing_clauses(df, {key: clause}, time_zone)
            for key, clause in clauses.items()
        )
        return {
            key: message for failure in failures for key, message in failure.items()
        }
    for clause, null_count, _ in probe_row.tallies:
        if null_count:
            log.warning(
                "%r gives no block for %d rows, which share a null one",
                clause,
                null_count,
            )
    return {}


def series_by_group(
    measurements: DataFrame, groups: DataFrame, base: int = HISTORY_LENGTH
) -> DataFrame:
    """Summarize each series (path, group and block) and classify its size relative to ``base``."""
    valid_groups = _collect_valid_groups(measurements, groups)
    size_class_sql = f"IF(n_rows < {base}, 'below', IF(n_rows = {base}, 'at', 'above')) AS size_class"
    return (
        _explode_by_group(to_model_input(measurements), valid_groups)
        .groupBy(*PATH, "group_id", "block")
        .agg(
            F.count("*").alias("n_rows"),
            F.min("unix_time").alias("first_time"),
            F.max("unix_time").alias("last_time"),
            F.avg("measure").alias("mean_measure"),
        )
        .select("*", series_label().alias("series_label"), F.expr(size_class_sql))
    )


def clause_agreement(measurements: DataFrame, groups: DataFrame) -> DataFrame:
    """Count, per group, the measurements where its clause differs from its declared calendar field.

    A null block, an unknown field or a clause that cannot be evaluated always counts as a mismatch.
    """
    valid_groups = _collect_valid_groups(measurements, groups)
    time_counts = measurements.groupBy("unix_time").agg(F.count("*").alias("n"))
    is_mismatch = "(block = declared) IS NOT TRUE"
    group_stats_df = (
        _explode_by_group(time_counts, valid_groups, with_stand_in=True)
        .groupBy(F.col("group_id").alias("tallied_id"))
        .agg(
            F.sum("n").alias("n_rows"),
            F.count_distinct("block").alias("n_blocks"),
            F.expr(f"sum(IF({is_mismatch}, n, 0)) AS n_disagree"),
            F.expr(f"min(IF({is_mismatch}, unix_time, NULL)) AS first_disagree_time"),
        )
    )
    is_valid = F.col("group_id").isin([group.group_id for group in valid_groups])
    return (
        groups.select("group_id", is_valid.alias("usable"))
        .join(
            group_stats_df, F.expr("IF(usable, group_id, NULL) <=> tallied_id"), "left"
        )
        .drop("tallied_id")
        .fillna(0, ["n_rows", "n_blocks", "n_disagree"])
    )


def _collect_valid_groups(measurements: DataFrame, groups: DataFrame) -> list[Row]:
    all_groups = collect_registry(groups.select("group_id", "clause", "time_block"))
    errors = find_failing_clauses(
        measurements, {group.group_id: group.clause for group in all_groups}
    )
    for group_id, message in errors.items():
        log.warning("the clause of group %d cannot be evaluated: %s", group_id, message)
    return [group for group in all_groups if group.group_id not in errors]


def _explode_by_group(
    df: DataFrame, groups: Sequence[Row], with_stand_in: bool = False
) -> DataFrame:
    """Emit each row once per group, with its ``block`` and its ``declared`` calendar field.

    ``with_stand_in`` adds a placeholder group with a null id and block, which represents the
    groups that cannot be evaluated.
    """
    fields = calendar_fields(F.col("unix_time"))
    null_int = F.lit(None).cast("int")
    entries = [
        (g.group_id, block_of(g.clause), fields.get(g.time_block, null_int))
        for g in groups
    ]
    entries += [(None, null_int, null_int)] if with_stand_in else []
    structs = (
        F.struct(
            F.lit(group_id).cast("bigint").alias("id"),
            block.alias("block"),
            field.alias("field"),
        )
        for group_id, block, field in entries
    )
    group_array = F.array(*structs).cast(
        "array<struct<group_id: bigint, block: int, declared: int>>"
    )
    with use_utc(df.sparkSession):
        return df.select("*", F.inline(group_array))

"""Filters for reading the archive, and deduplication of new tests against it."""

from collections import defaultdict
from collections.abc import Collection, Mapping, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pathcast.functions.calendar import SECONDS_PER_DAY, UTC_DATE
from pathcast.functions.text import normalize_text
from pathcast.operators.deliveries import filter_new_tests, with_normal_addresses
from pathcast.operators.lookup import semi_join, look_up, split_unique_keys, anti_join
from pathcast.operators.nodes import with_addresses
from pathcast.session import parallelism, collect_aggregates
from pathcast.terms import ENCODED_TEST_KEY, PATH, PATH_ENDPOINTS, TEST_KEY, TIME_ORDER

# Collects the distinct test dates: one entry per calendar day, regardless of data volume.
TEST_DATES_SQL = f"collect_set({UTC_DATE})"
MAX_EPOCH_DAY = (date.max - date(1970, 1, 1)).days
# Key columns that duplicate tests share, regardless of address formatting or node ids.
_NON_NODE_KEY_COLUMNS = ("unix_time", "archive_id", "mkey")


def to_model_input(measurements: DataFrame, *extra_cols: str) -> DataFrame:
    """Select the path, ordering and value columns for models, replacing null values with 0."""
    return measurements.selectExpr(
        *PATH, *TIME_ORDER, "coalesce(measure, 0D) AS measure", *extra_cols
    )


def repartition_by_path(df: DataFrame) -> DataFrame:
    """Repartition by path, so that a path's series can be grouped without another shuffle.

    Rows are later exploded per set, so Spark must not coalesce partitions by their current size.
    """
    return df.repartition(parallelism(df.sparkSession), *PATH_ENDPOINTS)


def since(measurements: DataFrame, archive_id: int | None, unix_time: int) -> DataFrame:
    """Return one archive's measurements at or after ``unix_time``, pruning other partitions."""
    return measurements.filter(F.col("archive_id") == archive_id).filter(
        _since_predicate(unix_time)
    )


def filter_since_per_archive(
    measurements: DataFrame, start_times: Mapping[int, int]
) -> DataFrame:
    """Apply ``since`` to several archives, each with its own start time."""
    predicates = (
        f"archive_id = {archive_id} AND {_since_predicate(unix_time)}"
        for archive_id, unix_time in start_times.items()
    )
    return measurements.filter(" OR ".join(predicates) or "false")


def filter_by_dates(df: DataFrame, dates: Collection[date]) -> DataFrame:
    """Filter to the given date partitions, plus the null-date partition."""
    return df.filter(F.col("test_date").isin(list(dates)) | F.isnull("test_date"))


def filter_by_test_dates(df: DataFrame, tests: DataFrame) -> DataFrame:
    """Apply ``filter_by_dates`` with the dates that occur in ``tests``."""
    return filter_by_dates(
        df, collect_aggregates(tests.select("unix_time"), dates=TEST_DATES_SQL)["dates"]
    )


def filter_by_archive_days(
    measurements: DataFrame, archive_days: DataFrame
) -> DataFrame:
    """Filter to the partitions listed in ``archive_days`` by ``archive_id`` and epoch ``day``."""
    date_exprs = defaultdict(list)
    for archive_id, day in collect_aggregates(
        archive_days, pairs="collect_set((archive_id, day))"
    )["pairs"]:
        date_exprs[archive_id].append(f"date_from_unix_date({day})")
    predicates = (
        f"archive_id = {key} AND test_date IN ({', '.join(date_exprs[key])})"
        for key in date_exprs
    )
    return measurements.filter(" OR ".join(predicates) or "false")


def filter_by_hosts(
    measurements: DataFrame,
    nodes: DataFrame,
    sources: Collection[str],
    destinations: Collection[str],
) -> DataFrame:
    """Return a row per test sent by ``sources`` and a row per test received by ``destinations``.

    An address matches every node with the same normalized address. Each row has ``host_role``,
    ``host_id`` and ``host_ip``, plus the other endpoint's ``peer_id`` and ``peer_name``. Host ids
    are collected first, so that the filter is pushed down to the scan and can skip row groups.
    """
    requested_hosts = [(ip, "source") for ip in sources] + [
        (ip, "destination") for ip in destinations
    ]
    roles = F.array(
        *(
            F.struct(normalize_text(F.lit(ip)), F.lit(role))
            for ip, role in requested_hosts
        )
    )
    roles = F.array_distinct(
        roles.cast("array<struct<host_ip: string, host_role: string>>")
    )
    node_roles = F.filter(
        roles, lambda role: role["host_ip"] == normalize_text("node_ip")
    )
    # Safe to collect: each requested address has only one node per archive and spelling.
    hosts = nodes.select(
        F.col("node_id").alias("host_id"), F.inline(node_roles)
    ).toArrow()

    def is_requested_host(id_col: str, role: str) -> Column:
        return F.col(id_col).isin(
            [h["host_id"] for h in hosts.to_pylist() if h["host_role"] == role]
        )

    unpivot_sql = "stack(2, 'source', src_id, dst_id, 'destination', dst_id, src_id)"
    host_measurements = (
        measurements.filter(
            is_requested_host("src_id", "source")
            | is_requested_host("dst_id", "destination")
        )
        .selectExpr("*", f"{unpivot_sql} AS (host_role, host_id, peer_id)")
        .join(
            F.broadcast(nodes.sparkSession.createDataFrame(hosts)),
            ["host_role", "host_id"],
        )
    )
    peers = nodes.selectExpr("node_id AS peer_id", "node_name AS peer_name")
    return look_up(host_measurements, (peers, ["peer_id"]), vary="measurement_id").drop(
        "src_id", "dst_id"
    )


def find_candidate_duplicates(
    tests: DataFrame, measurements: DataFrame, nodes: DataFrame
) -> DataFrame:
    """Return the ``measurements`` that may duplicate one of ``tests``, with normalized addresses."""
    # Only the few stored rows that match a test on the other key columns need an address lookup.
    partial_keys = tests.select(*_NON_NODE_KEY_COLUMNS)
    candidates = semi_join(measurements, partial_keys, vary="measurement_id")
    return with_normal_addresses(with_addresses(candidates, nodes))


def find_unarchived_tests(
    tests: DataFrame, measurements: DataFrame, nodes: DataFrame
) -> DataFrame:
    """Return the tests not in ``measurements``, matching by address in case of duplicate nodes."""
    return filter_new_tests(
        with_normal_addresses(tests),
        find_candidate_duplicates(tests, measurements, nodes),
    )


def filter_unused_ids(staged: DataFrame, measurements: DataFrame) -> DataFrame:
    """Rename ``staging_id`` to ``measurement_id`` and drop ids already in ``measurements``."""
    renamed = staged.withColumnRenamed("staging_id", "measurement_id")
    return anti_join(renamed, measurements, ["measurement_id"])


def build_new_measurements(
    tests: DataFrame,
    row_count: int,
    archived: DataFrame,
    nodes: DataFrame | None = None,
) -> DataFrame:
    """Apply ``deduplicate_to_measurements`` to ``tests``, which has at most ``row_count`` rows.

    Tests are compared by node id, or by address if ``nodes`` is given. Only those that may have
    a duplicate in the batch or in the archive are shuffled.
    """
    archived = archived.select(*ENCODED_TEST_KEY, "measurement_id")
    key = ENCODED_TEST_KEY
    unique, candidates, archived = split_unique_keys(
        tests, row_count, archived, _NON_NODE_KEY_COLUMNS
    )
    if nodes is not None:
        archived = find_candidate_duplicates(candidates, archived, nodes)
        key = TEST_KEY
    deduplicated = deduplicate_to_measurements(candidates, archived, key)
    unique = unique.withColumns(
        {"measure": F.expr("coalesce(measure, 0D)"), "is_new": F.lit(True)}
    )
    return deduplicated.union(unique.select(deduplicated.columns))


def deduplicate_to_measurements(
    tests: DataFrame, archived: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Convert encoded ``tests`` to archive rows, keeping the first per ``key`` not in ``archived``.

    One aggregation removes both in-batch duplicates and archived tests, so there is one shuffle.
    """
    id_cols = [
        name for name in (*ENCODED_TEST_KEY, "measurement_id") if name not in key
    ]
    return (
        tests.selectExpr(*key, *id_cols, "measure", "true AS is_new")
        .unionByName(
            archived.selectExpr(*key, "false AS is_new"), allowMissingColumns=True
        )
        .groupBy(*key)
        .agg(
            *(F.min(name).alias(name) for name in id_cols),
            F.expr("coalesce(min_by(measure, measurement_id), 0D) AS measure"),
            F.bool_and("is_new").alias("is_new"),
        )
        .filter("is_new")
    )


def _since_predicate(unix_time: int) -> str:
    day = min(unix_time // SECONDS_PER_DAY, MAX_EPOCH_DAY)
    return f"test_date >= date_from_unix_date({day}) AND unix_time >= {unix_time}"

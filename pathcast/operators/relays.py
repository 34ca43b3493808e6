"""Find transfers that are forecast to be faster through a relay host than directly.

This is triangle enumeration: a direct leg and the two legs through a relay form a triangle. Joining
a host's inbound legs with its outbound legs would be quadratic in a hub's degree. Instead, each leg
is joined with the neighbours of its lower-degree endpoint, which bounds the work at ``legs ** 1.5``
for any network (Chiba and Nishizeki, 1985). A hub's neighbours are also hash-partitioned into
slices to avoid task skew.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pathcast.operators.lookup import look_up
from pathcast.operators.nodes import with_endpoint_names
from pathcast.operators.ordered import MIN_SLICE_ROWS, SLICE_ROWS_SETTING
from pathcast.operators.report import current_forecasts
from pathcast.operators.sets import with_series_key
from pathcast.session import materialize_parquet
from pathcast.terms import BLOCK_FROM_KEY, SERIES, SERIES_KEY

_NETWORK_KEY = ("set_id", "block_key")
_ENDPOINT_KEY = ("host_id", "sends", *_NETWORK_KEY)


def current_legs(forecasts: DataFrame, nodes: DataFrame) -> DataFrame:
    """Return the current non-null ``fcast`` of each series between two distinct, known nodes."""
    current = current_forecasts(forecasts, SERIES).filter(
        "fcast IS NOT NULL AND src_id <> dst_id"
    )
    return (
        with_endpoint_names(current, nodes)
        .filter("ends_known")
        .select(*SERIES, "fcast")
    )


def find_best_relays(legs: DataFrame) -> DataFrame:
    """Return the best relay, ``n_relays`` and ``faster`` for each leg that has a relay.

    Relays come from the same set and block. A relay's throughput is the lower forecast of its two
    legs. Ties are broken by the lowest node id.
    """
    legs = materialize_parquet(with_series_key(legs))
    closing_legs = legs.select(
        F.struct(*SERIES_KEY).alias("closing"), F.col("fcast").alias("second")
    )
    best_relay = F.min(
        F.struct((-F.least("first", "second")).alias("slowness"), "relay_id")
    )
    return (
        find_relay_candidates(legs)
        .join(closing_legs, "closing")
        .groupBy(*SERIES_KEY, F.col("fcast").alias("direct_fcast"))
        .agg(
            best_relay["relay_id"].alias("relay_id"),
            F.max(F.least("first", "second")).alias("relay_fcast"),
            F.count("*").alias("n_relays"),
        )
        .selectExpr(
            "* EXCEPT (block_key)",
            BLOCK_FROM_KEY,
            "relay_fcast > direct_fcast AS faster",
        )
    )


def find_relay_candidates(legs: DataFrame) -> DataFrame:
    """Pair each leg with every ``relay_id`` adjacent to its lower-degree endpoint.

    ``closing`` is the join key of the leg that would complete the triangle.
    """
    slice_rows = int(
        legs.sparkSession.conf.get(SLICE_ROWS_SETTING, str(MIN_SLICE_ROWS))
    )
    neighbours = legs.selectExpr(
        *_NETWORK_KEY,
        "fcast AS first",
        "stack(2, src_id, true, dst_id, dst_id, false, src_id) AS (host_id, sends, relay_id)",
    )
    degrees = materialize_parquet(
        neighbours.groupBy(*_ENDPOINT_KEY).agg(F.count("*").alias("degree"))
    )
    out_degrees = degrees.filter("sends").selectExpr(
        "host_id AS src_id", *_NETWORK_KEY, "degree AS n_out"
    )
    in_degrees = degrees.filter("NOT sends").selectExpr(
        "host_id AS dst_id", *_NETWORK_KEY, "degree AS n_in"
    )
    lookups = (out_degrees, ["src_id", *_NETWORK_KEY]), (
        in_degrees,
        ["dst_id", *_NETWORK_KEY],
    )
    replicated_legs = look_up(legs, *lookups, vary="src_id, dst_id").selectExpr(
        *legs.columns,
        "n_out <= n_in AS sends",
        "IF(n_out <= n_in, src_id, dst_id) AS host_id",
        f"explode(sequence(0, least(n_out, n_in) DIV {slice_rows})) AS slice",
    )
    salted_neighbours = look_up(
        neighbours, (degrees, _ENDPOINT_KEY), vary="relay_id"
    ).selectExpr(
        *neighbours.columns,
        f"pmod(xxhash64(relay_id), degree DIV {slice_rows} + 1) AS slice",
    )
    closing_key = F.struct(
        F.expr("IF(sends, relay_id, src_id) AS src_id"),
        F.expr("IF(sends, dst_id, relay_id) AS dst_id"),
        *_NETWORK_KEY,
    )
    candidates = replicated_legs.join(
        salted_neighbours, [*_ENDPOINT_KEY, "slice"]
    ).filter("relay_id NOT IN (src_id, dst_id)")
    return candidates.select(
        *legs.columns, "relay_id", "first", closing_key.alias("closing")
    )

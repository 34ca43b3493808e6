"""Recommendations based on current forecasts: preferred forecast, best sources and best hours."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pathcast.functions.units import throughput_index
from pathcast.operators.report import current_forecasts
from pathcast.operators.sets import (
    ForecastSet,
    with_series_key,
    explode_by_set,
    set_attribute,
    filter_valid_sets,
)
from pathcast.session import materialize
from pathcast.terms import PATH, SERIES, SET_PATH


def select_preferred_forecasts(
    forecasts: DataFrame, sets: Sequence[ForecastSet], now: int
) -> DataFrame:
    """Select one forecast per path for time ``now``, from the highest-ranking set that has one."""
    archive_ids = F.lit(
        sorted({forecast_set.archive_id for forecast_set in sets})
    ).cast("array<bigint>")
    archive_times = forecasts.sparkSession.range(1, numPartitions=1).select(
        F.explode(archive_ids).alias("archive_id"),
        F.lit(now).cast("bigint").alias("unix_time"),
    )
    ranking = set_attribute(sets, "ranking").cast("bigint")
    # Safe to broadcast: there is one row per set, and the registry size is validated.
    blocks = explode_by_set(
        archive_times, filter_valid_sets(archive_times, sets)
    ).withColumn("ranking", ranking)
    applicable_forecasts = with_series_key(forecasts).join(
        F.broadcast(with_series_key(blocks)), ["set_id", "block_key"]
    )
    return (
        current_forecasts(applicable_forecasts, (*PATH, "set_id", "ranking"))
        .filter("fcast IS NOT NULL")
        .groupBy(*PATH)
        .agg(
            F.expr(
                "min(struct(-ranking AS rank, set_id, forecast_id, fcast)) AS winner"
            ),
            F.count("*").alias("n_offers"),
        )
        .select(*PATH, "winner.*", "n_offers")
        .withColumn("idx", throughput_index(F.col("fcast")))
    )


def rank_sources(dated_forecasts: DataFrame, now: int, top_n: int = 3) -> DataFrame:
    """Return the ``top_n`` sources per destination, ranked by throughput index, then recency."""
    candidates = materialize(
        dated_forecasts.select(
            "dst_id",
            "src_id",
            throughput_index(F.col("fcast")).alias("idx"),
            F.expr(f"{now} - unix_time AS age_seconds"),
        ).filter("idx IS NOT NULL")
    )
    rank_window = Window.partitionBy("dst_id").orderBy(
        F.desc("idx"), "age_seconds", "src_id"
    )
    return (
        candidates.withColumn("place", F.row_number().over(rank_window))
        .filter(f"place <= {top_n}")
        .join(
            candidates.groupBy("dst_id").agg(F.count("*").alias("n_sources")), "dst_id"
        )
    )


def best_and_worst_hours(hourly_forecasts: DataFrame) -> DataFrame:
    """Return the hours with the highest and lowest forecast for each set and path.

    Groups with a forecast for only one hour are excluded.
    """
    return (
        current_forecasts(hourly_forecasts, SERIES)
        .filter("fcast IS NOT NULL")
        .groupBy(*SET_PATH)
        .agg(
            F.count("*").alias("n_hours"),
            F.expr("min_by(block, struct(-fcast, block)) AS best_hour"),
            F.max("fcast").alias("best_fcast"),
            F.expr("min_by(block, struct(fcast, block)) AS worst_hour"),
            F.min("fcast").alias("worst_fcast"),
        )
        .filter("n_hours > 1")
    )

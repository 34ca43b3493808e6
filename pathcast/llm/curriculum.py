"""Curriculum-based data mixing, with source weights that vary over the course of training.

A schedule defines a source's weight at evenly spaced knots, with linear interpolation in between.
Its integral determines the source's share of the budget, and its running integral is the source's
cumulative demand in words. Inverting that demand at a document's offset within its source gives the
time at which it is sampled, and the total demand of all sources at that time is its position in
training.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pathcast.llm.frames import unpack_row_struct
from pathcast.operators.ordered import number_rows
from pathcast.session import parallelism, release_tables, materialize_parquet

OUTPUT_COLUMNS = ("source_size", "target", "taken", "epoch", "position")


def build_curriculum(
    docs: DataFrame,
    schedules: DataFrame,
    size: Column,
    budget_share: float = 1.0,
    max_epochs: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Return one row per document and epoch sampled, range-sorted by ``position``.

    ``docs`` must have ``doc_id`` and ``source``, and ``size`` is a document's word count.
    ``schedules`` has one row of ``weights`` per ``source``, all with the same number of knots (at
    least two). The budget, ``budget_share`` times the corpus size, is allocated in proportion to
    the schedules' integrals. Each source is capped at ``max_epochs`` times its own size, and the
    excess is redistributed among the other sources in the same way.

    Whole documents are sampled from each source in an order determined by ``seed``, epoch by epoch,
    up to the one that ends closest to the source's ``target``. The output also includes
    ``source_size``, ``taken`` (the document's words across all epochs) and ``epoch`` (zero-based).
    ``position`` is the number of words trained on at the midpoint of the sampled document.

    Unsampled documents come last, once each, with a null epoch and position. These include
    documents of size 0 or null, and those whose source has no schedule or zero weights. A null
    source is treated as a regular source. Duplicate rows and rows with a null or duplicate id are
    sampled independently and distributed over training as usual; duplicate ids cost one extra sort.
    Input columns with the same name as an output column are overwritten. Text is only passed
    through, so its length is bounded only by Spark's 2 GB row limit.
    """
    sample_hash = F.xxhash64("ticket", "size", F.lit(seed))
    bucket_bits = (4 * parallelism(docs.sparkSession)).bit_length()
    rows = docs.select(
        F.struct("*").alias("row"),
        F.struct("source").alias("origin"),
        F.greatest(size.cast("long"), F.lit(0)).alias("size"),
    )
    rows = _with_unique_key(rows).withColumns(
        {"draw": sample_hash, "cell": F.shiftright(sample_hash, 64 - bucket_bits)}
    )
    # A running sum over a whole source would run in one task, so sum across and within hash buckets.
    bucket_sizes = materialize_parquet(
        rows.groupBy("origin", "cell").agg(F.sum("size").alias("cell_size"))
    )
    demands = _compute_source_demands(bucket_sizes, schedules, budget_share, max_epochs)
    bucket_end = F.sum("cell_size").over(Window.partitionBy("origin").orderBy("cell"))
    bucket_starts = bucket_sizes.withColumn(
        "cell_start", bucket_end - F.col("cell_size")
    ).join(demands, "origin")
    bucket_window = Window.partitionBy("origin", "cell").orderBy(
        "draw", "ticket", "size"
    )
    running_size = F.sum("size").over(
        bucket_window.rowsBetween(Window.unboundedPreceding, 0)
    )
    n_epochs_expr = (
        "if(size > 0, greatest(ceil((target - middle) / source_size), 0), 0)"
    )
    samples = (
        rows.join(bucket_starts, ["origin", "cell"])
        .withColumn("middle", F.col("cell_start") + running_size - F.col("size") / 2)
        .withColumn("n_epochs", F.expr(n_epochs_expr).cast("int"))
        .withColumn("taken", F.expr("n_epochs * size"))
        .withColumn(
            "epoch",
            F.explode_outer(F.expr("slice(sequence(0, n_epochs), 1, n_epochs)")),
        )
        .withColumn("offset", F.expr("epoch * source_size + middle"))
    )
    positioned = _with_positions(samples, _sum_demand_rates(demands)).select(
        "row", "ticket", *OUTPUT_COLUMNS
    )
    return unpack_row_struct(
        positioned.orderBy(F.asc_nulls_last("position"), "row.source", "ticket"),
        OUTPUT_COLUMNS,
    )


def _with_unique_key(df: DataFrame) -> DataFrame:
    """Add a unique key, ``ticket``: the document id, or the row number if any id is duplicated."""
    if df.groupBy("row.doc_id").count().filter("count > 1").isEmpty():
        return df.withColumn("ticket", F.col("row.doc_id"))
    # A unique tiebreaker lets the range sort split identical rows across tasks.
    with_tiebreaker = materialize_parquet(
        df.withColumn("copy", F.monotonically_increasing_id())
    )
    ranked, _ = number_rows(with_tiebreaker, ["row.doc_id", "origin", "size", "copy"])
    release_tables(with_tiebreaker)
    return ranked.withColumnRenamed("row_no", "ticket")


def _compute_source_demands(
    bucket_sizes: DataFrame, schedules: DataFrame, budget_share: float, max_epochs: int
) -> DataFrame:
    """Compute each source's size, target, and demand rate and cumulative demand at each knot."""
    weights = F.transform(
        "weights", lambda weight: F.greatest(weight.cast("double"), F.lit(0.0))
    )
    source_weights = schedules.select(
        F.struct("source").alias("origin"), weights.alias("weights")
    )
    checks = "count(*) = count(DISTINCT origin)", "count(DISTINCT size(weights)) <= 1"
    if not all(
        source_weights.selectExpr(*checks, "count_if(size(weights) < 2) = 0").first()
    ):
        raise ValueError(
            "each source needs one schedule, all with as many knots, two or more"
        )
    sources = materialize_parquet(
        bucket_sizes.groupBy("origin")
        .agg(F.sum("cell_size").alias("source_size"))
        .join(source_weights, "origin", "left")
        .withColumn(
            "area",
            F.coalesce(
                F.element_at(_integrate_piecewise_linear("weights"), -1), F.lit(0.0)
            ),
        )
        .withColumn("cap", F.col("source_size") * float(max_epochs))
    )
    target = F.least(
        "cap", F.col("area") * _solve_water_filling_level(sources, budget_share)
    )
    rates = F.transform("weights", lambda weight: F.try_divide(weight * target, "area"))
    demands = sources.select(
        "origin", "source_size", target.alias("target"), rates.alias("rates")
    )
    return demands.withColumn("demand", _integrate_piecewise_linear("rates"))


def _solve_water_filling_level(sources: DataFrame, budget_share: float) -> float:
    """Return the words per unit of schedule area at which the capped targets sum to the budget."""
    level = 0.0
    while True:
        is_capped = F.col("cap") <= F.col("area") * level
        capped_words = F.when(is_capped, F.col("cap")).otherwise(0)
        remaining_budget, uncapped_area = sources.agg(
            F.sum("source_size") * budget_share - F.sum(capped_words),
            F.sum(F.when(~is_capped, F.col("area").cast("decimal(38, 18)"))),
        ).first()
        if not uncapped_area or remaining_budget / float(uncapped_area) <= level * (
            1 + 1e-12
        ):
            return level
        level = remaining_budget / float(uncapped_area)


def _sum_demand_rates(demands: DataFrame) -> Column:
    """Sum all sources' demand rates at each knot, as decimals so the sum is order-independent."""
    rates = demands.select(F.posexplode("rates").alias("knot", "rate"))
    totals = (
        rates.groupBy("knot")
        .agg(F.sum(F.col("rate").cast("decimal(38, 12)")))
        .collect()
    )
    return F.lit([float(total or 0) for _, total in sorted(totals)] or [0.0, 0.0])


def _integrate_piecewise_linear(knots: Column | str) -> Column:
    """Return the cumulative integral of a piecewise linear function at each knot."""
    segment_areas = F.transform(
        F.slice(knots, 2, F.size(knots)),
        lambda value, prev_index: (F.get(knots, prev_index) + value) / 2,
    )
    initial = F.array(F.lit(0.0)).cast("array<double>")
    return F.aggregate(
        segment_areas,
        initial,
        lambda acc, area: F.array_append(acc, F.element_at(acc, -1) + area),
    )


def _with_positions(samples: DataFrame, total_rates: Column) -> DataFrame:
    """Add ``position`` by solving for the segment and fraction where demand reaches ``offset``."""
    segment_expr = (
        "least(size(filter(demand, reached -> reached < offset)), size(demand) - 1) - 1"
    )
    sqrt_discriminant = "sqrt(greatest(rate * rate + 2 * slope * rest, 0))"
    start_rate = F.get(total_rates, "piece")
    end_rate = F.get(total_rates, F.col("piece") + 1)
    partial_area = F.col("part") * (
        start_rate + (end_rate - start_rate) * F.col("part") / 2
    )
    return (
        samples.selectExpr("*", f"{segment_expr} AS piece")
        .selectExpr(
            "*", "get(rates, piece) AS rate", "offset - get(demand, piece) AS rest"
        )
        .selectExpr("*", "get(rates, piece + 1) - rate AS slope")
        .selectExpr("*", f"try_divide(2 * rest, rate + {sqrt_discriminant}) AS part")
        .withColumn(
            "position",
            F.get(_integrate_piecewise_linear(total_rates), "piece") + partial_area,
        )
    )

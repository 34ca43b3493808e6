"""Z-order clustering on several integer columns, enabling data skipping on any one of them.

Sorting by source and then destination scatters each destination across all files. A Z-order curve
interleaves the bits of both, so each segment of the curve covers a narrow range of each column and
Parquet statistics can prune most row groups for either. The bits come from a value's rank among
approximate quantiles, which keeps the ranges balanced however sparse or skewed the values are.
"""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

RANK_BITS = 12


def sort_by_z_order(
    df: DataFrame, columns: Sequence[str], tiebreakers: Sequence[str]
) -> DataFrame:
    """Sort ``df`` along the Z-order curve of ``columns``.

    Rows with the same Z-value are ordered by ``tiebreakers``. If these form a unique key, even a
    heavily skewed Z-value is split across tasks. The quantiles affect only the data layout, never
    query results.
    """
    if not 0 < len(columns) * RANK_BITS < 64:
        raise ValueError(f"a curve takes from 1 to {63 // RANK_BITS} columns")
    probabilities = F.lit(np.arange(1, 2**RANK_BITS) / 2**RANK_BITS)
    quantiles = df.agg(
        *(F.percentile_approx(name, probabilities) for name in columns)
    ).first()
    ranked, bit_exprs = df, []
    for index, (name, bounds) in enumerate(zip(columns, quantiles, strict=True)):
        ranked = _with_rank(ranked, name, bounds or [0], f"_rank_{index}")
        bit_exprs += (
            f"shiftleft(bigint(getbit(_rank_{index}, {bit})), {bit * len(columns) + index})"
            for bit in range(RANK_BITS)
        )
    with_z_value = ranked.selectExpr(*df.columns, f"{' | '.join(bit_exprs)} AS _point")
    return with_z_value.orderBy("_point", *tiebreakers).drop("_point")


def _with_rank(
    df: DataFrame, column: str, bounds: Sequence[int], rank_column: str
) -> DataFrame:
    """Add ``rank_column``, the number of sorted ``bounds`` below the value, using binary search."""
    df = df.withColumns(
        {"_bounds": F.lit(np.array(bounds, np.int64)), rank_column: F.lit(0)}
    )
    for step in (2**bit for bit in reversed(range(RANK_BITS))):
        exceeds_bound = f"get(_bounds, {rank_column} + {step - 1}) < {column}"
        df = df.withColumn(
            rank_column, F.expr(f"{rank_column} + IF({exceeds_bound}, {step}, 0)")
        )
    return df.drop("_bounds")

"""One ridge autoregression per archive, trained on all its paths."""

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pathcast.models.named import Model
from pathcast.operators.frames import preceding_values
from pathcast.operators.ordered import OrderedSeries
from pathcast.terms import HISTORY_LENGTH, PATH, TIME_ORDER

WEIGHTS_DDL = (
    "archive_id bigint, lag_no int, weight double, n_examples bigint, rmse double"
)


def fit_autoregression(
    measurements: DataFrame, lags: int = HISTORY_LENGTH, ridge: float = 1.0
) -> DataFrame:
    """Fit a ridge autoregression per archive and return one weight per ``lag_no``.

    Each example is divided by the mean of its lags, so fast and slow paths are weighted equally.
    Tasks pre-aggregate their examples into Gram matrices per archive, and only those are shuffled.
    Scaled values are close to 1, so they are centred on 1 and a constant column is appended;
    this avoids losing small residuals to floating-point cancellation.
    """
    gram_size = lags + 2

    def compute_gram_matrices(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            archive_ids = batch["archive_id"].to_numpy()
            targets = batch["measure"].to_numpy()
            lagged = batch["earlier"].flatten().to_numpy().reshape(-1, lags)
            scaled = (
                np.column_stack([lagged[:, ::-1], targets])
                / lagged.mean(axis=1)[:, None]
            )
            examples = np.column_stack([scaled - 1, np.ones(len(scaled))])
            for archive_id in np.unique(archive_ids):
                archive_examples = examples[archive_ids == archive_id]
                products = [(archive_examples.T @ archive_examples).ravel()]
                yield pa.record_batch(
                    {"archive_id": [archive_id], "products": products}
                )

    def solve_ridge(key: tuple, gram_cells: pd.DataFrame) -> pd.DataFrame:
        centred_gram = (
            gram_cells.sort_values("cell")["total"]
            .to_numpy()
            .reshape(gram_size, gram_size)
        )
        uncentring = np.column_stack([np.eye(gram_size - 1), np.ones(gram_size - 1)])
        gram = uncentring @ centred_gram @ uncentring.T
        weights = np.linalg.solve(
            gram[:lags, :lags] + ridge * np.eye(lags), gram[:lags, lags]
        )
        residual_coefs = np.append(-weights, 1.0) @ uncentring
        n_examples = centred_gram[-1, -1]
        rmse = np.sqrt(
            max(residual_coefs @ centred_gram @ residual_coefs, 0.0) / n_examples
        )
        fitted = pd.DataFrame({"lag_no": np.arange(1, lags + 1), "weight": weights})
        return fitted.assign(archive_id=key[0], n_examples=int(n_examples), rmse=rmse)

    series = OrderedSeries(measurements, PATH, TIME_ORDER, before=lags)
    return (
        series.rows.withColumn("earlier", preceding_values(series.window, lags))
        .where(f"own AND size(earlier) = {lags} AND array_max(earlier) > 0")
        .select("archive_id", "earlier", "measure")
        .mapInArrow(compute_gram_matrices, "archive_id bigint, products array<double>")
        .selectExpr("archive_id", "posexplode(products) AS (cell, product)")
        .groupBy("archive_id", "cell")
        .agg(F.sum("product").alias("total"))
        .groupBy("archive_id")
        .applyInPandas(solve_ridge, WEIGHTS_DDL)
    )


def make_autoregression_model(weights: Sequence[float]) -> Model:
    """Build a model for ``register_model`` from fitted weights, ordered from lag 1.

    If a window is too short for a lag, its oldest value is used instead.
    """

    def forecast(window: Column) -> Column:
        return sum(
            weight * F.coalesce(F.try_element_at(window, F.lit(-lag)), window[0])
            for lag, weight in enumerate(weights, start=1)
        )

    return forecast

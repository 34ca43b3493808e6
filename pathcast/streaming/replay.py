"""Replay stored rows through a streaming job to rebuild its tables or test restart recovery."""

from collections.abc import Callable, Iterator
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pathcast.session import new_scratch_path
from pathcast.sources.drop_files import DropFolder
from pathcast.sources.files import Folder
from pathcast.streaming.batches import StreamJob


def replay_rows(
    df: DataFrame,
    order_col: str,
    job_factory: Callable[[DataFrame], StreamJob],
    waves: int = 2,
) -> None:
    """Replay ``df`` in up to ``waves`` chunks, restarting the job from its checkpoint for each."""
    spark = df.sparkSession
    source_dir = Folder(spark, new_scratch_path(spark))
    source_dir.create()
    job = job_factory(spark.readStream.schema(df.schema).parquet(source_dir.path))
    for wave_df in _split_into_waves(df, order_col, waves):
        wave_df.write.mode("append").parquet(source_dir.path)
        job.drain()


def replay_lines(
    lines_df: DataFrame, job_factory: Callable[[DropFolder], StreamJob], waves: int = 2
) -> None:
    """Replay captured drop lines as files in up to ``waves`` chunks, restarting for each."""
    drop_folder = DropFolder(new_scratch_path(lines_df.sparkSession), numbered=True)
    job = job_factory(drop_folder)
    for wave_df in _split_into_waves(lines_df, "dropped_at", waves):
        drop_folder.deliver(wave_df)
        job.drain()


def _split_into_waves(df: DataFrame, order_col: str, waves: int) -> Iterator[DataFrame]:
    """Split ``df`` into consecutive ``order_col`` ranges of similar size, keeping ties together."""
    probabilities = [i / waves for i in range(1, waves + 1)]
    quantiles = (
        df.agg(F.percentile_approx(order_col, probabilities, 100)).first()[0] or []
    )
    for low, high in pairwise([None, *sorted(set(quantiles[:-1])), None]):
        wave_df = (
            df
            if low is None
            else df.filter(F.col(order_col) > _cast_to_column_type(df, order_col, low))
        )
        yield (
            wave_df
            if high is None
            else wave_df.filter(
                F.col(order_col) <= _cast_to_column_type(df, order_col, high)
            )
        )


def _cast_to_column_type(df: DataFrame, column: str, value: object) -> Column:
    """Cast ``value`` to the type of ``column``, via a string to avoid time zone conversion."""
    return F.lit(str(value)).cast(df.schema[column].dataType)

"""Tests for session settings (file listing, case conversion) and the scratch table lifecycle."""

from pathlib import Path

from pathcast.functions.text import normalize_text
from pathcast.session import (
    parallelism,
    release_tables,
    scratch_scope,
    materialize_parquet,
    stored_with,
    stores_result,
)
from tests.support import spark_work


def test_partition_discovery_task_count_is_capped_at_parallelism(spark, tmp_path):
    for day in range(60):
        (tmp_path / f"day={day}").mkdir()
        (tmp_path / f"day={day}" / "lines.txt").write_text("one line")
    sc = spark.sparkContext
    sc.setJobGroup("listing", "list the day folders")
    try:
        assert len(spark.read.text(str(tmp_path)).inputFiles()) == 60
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)

    tracker = sc.statusTracker()
    (job_id,) = tracker.getJobIdsForGroup("listing")
    (stage_id,) = tracker.getJobInfo(job_id).stageIds
    assert tracker.getStageInfo(stage_id).numTasks == parallelism(spark)


def test_normalize_text_lowercases_non_ascii_letters(spark):
    names = spark.createDataFrame([(" ÉCOLE.Ωmega.ЖУК ",)], "name string")
    assert names.select(normalize_text("name")).first()[0] == "école.ωmega.жук"


def is_on_disk(df):
    return all(Path(file.removeprefix("file:")).exists() for file in df.inputFiles())


def test_scratch_scope_releases_only_its_own_tables(spark):
    outer_df = materialize_parquet(spark.range(3))
    with scratch_scope():
        inner_df = materialize_parquet(outer_df)
        assert is_on_disk(inner_df)
    assert is_on_disk(outer_df) and not is_on_disk(inner_df)


def test_stores_result_releases_intermediate_tables(spark):
    intermediates = []

    @stores_result
    def double_ids(df):
        intermediates.append(materialize_parquet(df))
        return intermediates[0].selectExpr("2 * id AS id")

    with scratch_scope():
        result = double_ids(spark.range(2))
        assert sorted(result.collect()) == [(0,), (2,)] and not is_on_disk(
            intermediates[0]
        )
    assert not is_on_disk(result)


def test_only_scratch_tables_can_be_released(spark, tmp_path):
    spark.range(3).write.parquet(str(tmp_path / "own"))
    external_df = spark.read.parquet(str(tmp_path / "own"))
    scratch_df = materialize_parquet(external_df)
    release_tables(external_df, scratch_df, scratch_df)
    assert is_on_disk(external_df) and not is_on_disk(scratch_df)


def test_aggregates_are_computed_by_the_write_job(spark):
    with spark_work(spark) as metrics:
        _, aggregates = stored_with(spark.range(5), n="count(*)", last="max(id)")
    assert (aggregates, metrics.jobs) == ({"n": 5, "last": 4}, 1)

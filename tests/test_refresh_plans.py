"""Tests for shuffle volume when replacing a subset of leagues in a stored table."""

from formcast.jobs.ingest import get_league_table
from tests.compare import assert_same_rows


def get_shuffle_rows_by_stage(spark) -> dict[int, int]:
    """Return the number of shuffle records written by each stage in the "replacing" job group."""
    sc = spark.sparkContext
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    status_store = sc._jsc.sc().statusStore()
    stage_ids = {
        stage_id
        for job_id in tracker.getJobIdsForGroup("replacing")
        for stage_id in tracker.getJobInfo(job_id).stageIds
    }
    return {
        stage_id: status_store.lastStageAttempt(stage_id).shuffleWriteRecords()
        for stage_id in stage_ids
    }


def test_replace_does_not_shuffle_new_rows_already_bucketed_by_league(spark, tmp_path):
    existing_df = spark.range(2000).selectExpr("nullif(id % 20, 19) AS league_id", "id")
    table = get_league_table(spark, str(tmp_path), "kept")
    leagues_df = spark.range(18).toDF("league_id")
    table.overwrite(existing_df)
    new_df = existing_df.filter("league_id < 18").selectExpr("league_id", "-id AS id")
    new_df = (
        get_league_table(spark, str(tmp_path), "new")
        .overwrite(new_df)
        .join(leagues_df, "league_id")
    )
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", "replacing")
    try:
        table.replace(new_df, leagues_df)
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert max(get_shuffle_rows_by_stage(spark).values()) <= 200
    assert_same_rows(
        table.read(),
        new_df.union(existing_df.filter("league_id = 18 OR league_id IS NULL")),
    )

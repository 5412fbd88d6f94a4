"""Large tables are grouped in as many tasks as their rows need, with the same results."""

import pytest

from clickpulse.functions import tasks
from clickpulse.operators import clicks
from clickpulse.plans import clicks as click_plans
from clickpulse.plans.reviews import click_update_compaction_job
from clickpulse.sources.tables import CLICK_LOG
from tests.helpers import rows
from tests.test_clicks import STAMP


@pytest.fixture
def log_size(spark):
    """Messages enough for four tasks a core at one row a task."""
    return 4 * spark.sparkContext.defaultParallelism


@pytest.fixture
def base(spark, tmp_path, log_size):
    """A stored log in which every third message came twice."""
    messages = [("ad_clicks", 0, i, STAMP, None, f"{60_000 * (i // 2)},north,oslo,{i},{i % 2}".encode()) for i in range(2 * log_size // 3)]
    spark.createDataFrame(messages + messages[::3], CLICK_LOG).write.parquet(f"{tmp_path}/click_log.parquet")
    return str(tmp_path)


def test_copies_of_messages_are_removed_in_more_tasks(spark, base, log_size, monkeypatch):
    log = spark.read.parquet(f"{base}/click_log.parquet")
    expected = rows(clicks.parse_clicks(log))
    monkeypatch.setattr(tasks, "ROWS_A_TASK", 1)
    parsed = clicks.parse_clicks(log)
    assert parsed.rdd.getNumPartitions() == log.count() > log_size // 2
    assert rows(parsed) == expected and len(expected) == 2 * log_size // 3


def test_hour_trend_is_summed_in_more_tasks(spark, base, monkeypatch):
    expected = rows(click_plans.ad_hour_trend(spark, base))
    monkeypatch.setattr(tasks, "ROWS_A_TASK", 1)
    trend = click_plans.ad_hour_trend(spark, base)
    assert trend.rdd.getNumPartitions() >= 6 * spark.read.parquet(f"{base}/click_log.parquet").count()
    assert rows(trend) == expected


def test_batch_increments_are_counted_in_more_tasks(spark, base, monkeypatch):
    expected = rows(click_plans.batch_click_increments(spark, base))
    monkeypatch.setattr(tasks, "ROWS_A_TASK", 1)
    increments = click_plans.batch_click_increments(spark, base)
    assert increments.rdd.getNumPartitions() == spark.read.parquet(f"{base}/click_log.parquet").count()
    assert rows(increments) == expected


def test_rankings_after_each_batch_shuffle_the_increments_once(spark, base, monkeypatch):
    def shuffles(df):
        return df._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning")

    expected = rows(click_plans.per_batch_top_ads(spark, base))
    for _ in range(2):  # as a small log, then as a large one
        increments = click_plans.batch_click_increments(spark, base, chunk_ms=60_000)
        assert rows(increments.drop("chunk")) == rows(click_plans.batch_click_increments(spark, base))
        # sums by chunk need no shuffle, day and area one, and the increments with their chunks' totals another
        published = click_plans.per_batch_top_ads(spark, base)
        assert shuffles(increments.groupBy("day", "area", "chunk", "ad_id").sum("clicks")) == shuffles(increments)
        assert shuffles(published) == 2 * shuffles(increments) + 2
        assert rows(published) == expected
        monkeypatch.setattr(tasks, "ROWS_A_TASK", 1)


def test_compaction_of_many_updates_keeps_its_blocks(spark, base, monkeypatch):
    expected = rows(click_update_compaction_job(spark, base))
    monkeypatch.setattr(tasks, "ROWS_A_TASK", 1)
    assert rows(click_update_compaction_job(spark, base)) == expected

"""Physical-plan properties that keep the queries cheap on large inputs."""

import os

import pytest

from clickpulse.plans import clicks as click_plans
from clickpulse.plans import offsets as offset_plans
from clickpulse.plans import words as word_plans


@pytest.fixture(scope="module")
def base(data_root):
    return os.path.join(data_root, "sf0.001")


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_top_n_trims_before_the_shuffle(spark, base):
    text = plan(click_plans.top_ads(spark, base))
    assert "WindowGroupLimit" in text and "Partial" in text
    text = plan(word_plans.console_preview(spark, base))
    assert "WindowGroupLimit" in text


def test_deduplication_is_a_hash_aggregate(spark, base):
    text = plan(click_plans.daily_ad_clicks(spark, base))
    assert "SortAggregate" not in text
    assert "partial_count" in text
    # Only the columns the query needs reach the scan.
    assert "ReadSchema: struct<topic:string,partition:int,offset:bigint,value:binary>" in text


def test_parse_runs_once_per_row(spark, base):
    text = plan(click_plans.click_parse(spark, base))
    assert "Generate inline" in text
    assert "Filter" not in text.split("Generate inline")[1].split("FileScan")[0]


def test_offset_reads_broadcast_positions_and_push_the_topic_filter(spark, base):
    text = plan(offset_plans.read_from_offsets(spark, base))
    assert "BroadcastHashJoin" in text
    assert "PushedFilters: [IsNotNull(topic), EqualTo(topic,ad_clicks)" in text


def test_sliding_windows_aggregate_slots_before_expanding(spark, base):
    text = plan(click_plans.ad_hour_trend(spark, base))
    generate = text.index("Generate explode(sequence")
    # A slot-level aggregate sits below the window expansion.
    assert "HashAggregate(keys=[_slot" in text[generate:]


def test_word_window_copies_are_dealt_over_more_tasks(spark, base):
    # Each slot is copied to two windows.
    windows = word_plans.sliding_word_counts(spark, base)
    assert windows.rdd.getNumPartitions() >= 2 * 4 * spark.sparkContext.defaultParallelism


def test_hour_window_copies_are_dealt_over_more_tasks(spark, base):
    # Each slot is copied to six windows.
    windows = click_plans.ad_hour_trend(spark, base)
    assert windows.rdd.getNumPartitions() >= 6 * 4 * spark.sparkContext.defaultParallelism

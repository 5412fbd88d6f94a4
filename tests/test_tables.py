"""Laws the queries must satisfy on the stored tables, including odd rows."""

import os

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from clickpulse.operators import clicks
from clickpulse.plans import clicks as click_plans
from clickpulse.plans import numbers as number_plans
from clickpulse.plans import offsets as offset_plans
from clickpulse.plans import words as word_plans
from clickpulse.sources.messages import distinct_messages
from clickpulse.sources.tables import read_table


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def base(request, data_root):
    path = os.path.join(data_root, request.param)
    if not os.path.isdir(path):
        pytest.skip(f"{request.param} tables are not present")
    return path


def test_every_message_is_accepted_or_rejected(spark, base):
    log = read_table(spark, base, "click_log")
    accepted = click_plans.click_parse(spark, base)
    rejected = click_plans.click_rejects(spark, base)
    assert accepted.count() + rejected.count() == distinct_messages(log.select("topic", "partition", "offset")).count()
    assert accepted.join(rejected, ["topic", "partition", "offset"]).count() == 0
    assert accepted.groupBy("topic", "partition", "offset").count().where("count > 1").count() == 0


def test_counts_sum_to_accepted_messages(spark, base):
    accepted = click_plans.click_parse(spark, base).count()
    assert click_plans.daily_ad_clicks(spark, base).agg(F.sum("clicks")).first()[0] == accepted
    assert click_plans.ad_minute_clicks(spark, base).agg(F.sum("clicks")).first()[0] == accepted
    assert click_plans.ad_hour_trend(spark, base).agg(F.sum("clicks")).first()[0] == 6 * accepted
    increments = click_plans.batch_click_increments(spark, base)
    assert increments.agg(F.sum("clicks")).first()[0] == accepted


def test_top_ads_keep_min_of_n_and_ads(spark, base):
    ranked = click_plans.ad_ranking(spark, base)
    ads = ranked.groupBy("day", "area").agg(F.count(F.lit(1)).alias("ads"))
    top = click_plans.top_ads(spark, base).groupBy("day", "area").agg(F.count(F.lit(1)).alias("kept"))
    joined = ads.join(top, ["day", "area"], "left")
    assert joined.where(F.coalesce("kept", F.lit(0)) != F.least("ads", F.lit(3))).count() == 0
    previous = F.lag("clicks").over(Window.partitionBy("day", "area").orderBy("rnk"))
    assert ranked.withColumn("prev", previous).where(F.col("prev") < F.col("clicks")).count() == 0
    first_last = ranked.groupBy("day", "area").agg(F.min("rnk").alias("lo"), F.max("rnk").alias("hi"), F.count(F.lit(1)).alias("k"))
    assert first_last.where((F.col("lo") != 1) | (F.col("hi") != F.col("k"))).count() == 0


def test_rendered_lines_parse_back(spark, base):
    parsed = click_plans.click_parse(spark, base).where(F.col("ad_id") != "")
    lines = clicks.render_lines(parsed)
    again = clicks.split_outcomes(clicks.classify_lines(lines), ["topic", "partition", "offset"], clicks.CLICK_COLUMNS)
    assert again.exceptAll(parsed).count() == 0
    assert parsed.exceptAll(again).count() == 0


def test_word_laws(spark, base):
    tokens = word_plans.line_tokens(spark, base).count()
    assert word_plans.batch_word_counts(spark, base).agg(F.sum("n")).first()[0] == tokens
    assert word_plans.running_word_counts(spark, base).agg(F.sum("n")).first()[0] == tokens
    assert word_plans.sliding_word_counts(spark, base).agg(F.sum("n")).first()[0] == 2 * tokens
    assert word_plans.tumbling_word_counts(spark, base).agg(F.sum("n")).first()[0] == tokens


def test_sum_variants_agree(spark, base):
    plain = sorted(tuple(r) for r in number_plans.batch_sums(spark, base).collect())
    merged = sorted((r["batch_id"], r["total"]) for r in number_plans.mergeable_sum(spark, base).collect())
    assert plain == merged
    side = number_plans.observed_side_sum(spark, base).first()
    assert side["total"] == sum(t for _, t in plain if t is not None)


def test_commits_never_move_backwards(spark, base):
    starts = offset_plans.group_starts(spark, base, "ad-top3")
    committed = offset_plans.offset_ledger_commit(spark, base)
    joined = committed.join(starts, ["group_id", "topic", "partition"])
    assert joined.where(F.col("next_offset") < F.col("start_offset")).count() == 0
    assert committed.count() == starts.count()

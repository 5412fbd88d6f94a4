"""Daily rankings, reports, payloads, store merges and trends on a small sample."""

import json
import random
from collections import defaultdict

from pyspark.sql import functions as F

from clickpulse.operators import batches, ranking
from tests.helpers import rows

# Twelve made-up clicks: ts_ms, area, city, user_id, ad_id. All fall on
# 2024-01-01 in UTC; the last one is 2024-01-02 00:00 in Shanghai.
SAMPLE = [
    (1704067200000, "华北", "北京", "100", "1"),
    (1704067210000, "华北", "北京", "101", "1"),
    (1704067260000, "华北", "北京", "102", "1"),
    (1704067260000, "华北", "北京", "100", "2"),
    (1704067800000, "华北", "北京", "103", "2"),
    (1704067800000, "华北", "北京", "104", "3"),
    (1704067800000, "华北", "北京", "105", "4"),
    (1704067200000, "华东", "上海", "100", "5"),
    (1704067200000, "华南", "广州", "101", "2"),
    (1704067230000, "华南", "深圳", "102", "2"),
    (1704067200000, "华中", "杭州", "103", "3"),
    (1704124800000, "华东", "上海", "104", "5"),
]
CLICKS = "ts_ms bigint, area string, city string, user_id string, ad_id string"


def sample(spark):
    return spark.createDataFrame(SAMPLE, CLICKS)


def test_daily_counts(spark):
    got = rows(ranking.daily_counts(sample(spark)), "area", "ad_id", "clicks")
    assert got == sorted(
        [("华北", "1", 3), ("华北", "2", 2), ("华北", "3", 1), ("华北", "4", 1), ("华东", "5", 2), ("华南", "2", 2), ("华中", "3", 1)]
    )
    shanghai = ranking.daily_counts(sample(spark), "Asia/Shanghai")
    assert shanghai.count() == 8
    assert rows(shanghai.where("day = '2024-01-02'"), "area", "ad_id", "clicks") == [("华东", "5", 1)]


def test_top_three_breaks_ties_by_ad_id(spark):
    top = ranking.top_ads(ranking.daily_counts(sample(spark)), 3)
    assert top.count() == 6
    assert rows(top.where("area = '华北'"), "ad_id", "rnk") == [("1", 1), ("2", 2), ("3", 3)]


def test_first_areas_keep_whole_rankings(spark):
    ranked = ranking.rank_ads(ranking.daily_counts(sample(spark)))
    kept = ranking.first_areas(ranked, 3)
    assert kept.count() == 6
    assert sorted({r["area"] for r in kept.collect()}) == ["华东", "华中", "华北"]


def test_payloads_and_daily_documents(spark):
    top = ranking.top_ads(ranking.daily_counts(sample(spark)), 3)
    payloads = {r["area"]: r["payload"] for r in ranking.payloads(top).collect()}
    assert payloads["华北"] == '{"1":3,"2":2,"3":1}'
    doc = ranking.daily_documents(ranking.payloads(top)).first()
    assert doc["store_key"] == "top_ads:2024-01-01"
    assert list(json.loads(doc["payload"])) == ["华东", "华中", "华北", "华南"]
    assert json.loads(doc["payload"])["华北"] == {"1": 3, "2": 2, "3": 1}


def test_json_names_are_escaped(spark):
    counts = spark.createDataFrame(
        [("2024-01-01", 'a"b\\c', 'x"1', 2), ("2024-01-01", 'a"b\\c', "ü\n", 1)],
        "day string, area string, ad_id string, clicks bigint",
    )
    top = ranking.top_ads(counts, 3)
    payload = ranking.payloads(top).first()["payload"]
    assert json.loads(payload) == {'x"1': 2, "ü\n": 1}
    assert "ü" in payload
    doc = ranking.daily_documents(ranking.payloads(top)).first()["payload"]
    assert json.loads(doc) == {'a"b\\c': {'x"1': 2, "ü\n": 1}}


def test_area_report(spark):
    report = ranking.area_report(ranking.top_ads(ranking.daily_counts(sample(spark)), 3)).first()
    assert [tuple(e) for e in report["areas"]["华北"]] == [("1", 3), ("2", 2), ("3", 1)]
    assert set(report["areas"]) == {"华北", "华东", "华南", "华中"}


def test_merge_store_replaces_touched_and_keeps_the_rest(spark):
    store = spark.createDataFrame(
        [
            ("top_ads:2024-01-01", "华北", "{}", None),
            ("top_ads:2023-12-31", "华北", '{"legacy":{}}', None),
        ],
        "store_key string, field string, payload string, updated_at timestamp",
    )
    fresh = spark.createDataFrame(
        [("top_ads:2024-01-01", "华北", '{"1":3}'), ("top_ads:2024-01-01", "华东", '{"5":2}')],
        "store_key string, field string, payload string",
    )
    merged = ranking.merge_store(store, fresh)
    assert rows(merged, "store_key", "field", "payload") == [
        ("top_ads:2023-12-31", "华北", '{"legacy":{}}'),
        ("top_ads:2024-01-01", "华东", '{"5":2}'),
        ("top_ads:2024-01-01", "华北", '{"1":3}'),
    ]
    again = ranking.merge_store(merged, fresh)
    assert rows(again, "store_key", "field", "payload") == rows(merged, "store_key", "field", "payload")


def test_published_rankings_match_brute_force(spark):
    rng = random.Random(3)
    increments = [
        (rng.randrange(0, 20) * 5000, "2024-01-01", rng.choice(["N", "S"]), str(rng.randrange(1, 8)), rng.randrange(1, 4))
        for _ in range(120)
    ]
    inc_df = spark.createDataFrame(increments, "batch_start_ms bigint, day string, area string, ad_id string, clicks bigint")
    inc_df = inc_df.groupBy("batch_start_ms", "day", "area", "ad_id").agg(F.sum("clicks").alias("clicks"))
    results = [rows(batches.published_rankings(inc_df, 3, chunk_ms)) for chunk_ms in (1_800_000, 15_000, 5_000)]
    got = results[0]
    assert results[1] == got and results[2] == got
    merged = defaultdict(int)
    for b, d, a, ad, c in increments:
        merged[(b, d, a, ad)] += c
    expected = []
    for b, d, a in sorted({(b, d, a) for b, d, a, _ in merged}):
        totals = defaultdict(int)
        for (bb, dd, aa, ad), c in merged.items():
            if dd == d and aa == a and bb <= b:
                totals[ad] += c
        leaders = sorted(totals.items(), key=lambda kv: (-kv[1], kv[0]))[:3]
        expected += [(b, d, a, ad, c, r) for r, (ad, c) in enumerate(leaders, start=1)]
    assert got == sorted(expected)


def test_published_rankings_without_a_day_or_rows(spark):
    columns = "batch_start_ms bigint, day string, area string, ad_id string, clicks bigint"
    # clicks dated beyond year 9999 have no day
    increments = [(0, None, "N", "1", 2), (0, None, "N", "2", 1), (5000, None, "N", "2", 2), (10_000, None, "N", "3", 1), (10_000, "2024-01-01", "", "2", 1)]
    expected = [
        (0, None, "N", "1", 2, 1), (0, None, "N", "2", 1, 2),
        (5000, None, "N", "2", 3, 1), (5000, None, "N", "1", 2, 2),
        (10_000, "2024-01-01", "", "2", 1, 1),
        (10_000, None, "N", "2", 3, 1), (10_000, None, "N", "1", 2, 2),
    ]
    for chunk_ms in (5000, 60_000):
        got = batches.published_rankings(spark.createDataFrame(increments, columns), 2, chunk_ms).collect()
        assert sorted(map(tuple, got), key=str) == sorted(expected, key=str)
    assert batches.published_rankings(spark.createDataFrame([], columns)).count() == 0


def test_daily_users_count_distinct_users(spark):
    got = rows(ranking.daily_users(sample(spark)).where("area = '华北'"), "ad_id", "users", "clicks")
    assert got == [("1", 3, 3), ("2", 2, 2), ("3", 1, 1), ("4", 1, 1)]
    repeat = spark.createDataFrame([(1704067200000, "A", "c", "7", "1")] * 3, CLICKS)
    assert rows(ranking.daily_users(repeat), "users", "clicks") == [(1, 3)]


def test_late_click_buckets(spark):
    from clickpulse.operators import delays

    base = 1704067200000
    clicks = spark.createDataFrame(
        [(base + d, base, "A", "1") for d in [-5, 0, 999, 1000, 59_999, 3_600_000, 86_400_000, 300_000_000]],
        "arrival_ms bigint, ts_ms bigint, area string, ad_id string",
    )
    got = rows(delays.late_click_report(clicks), "delay_bucket", "clicks")
    assert got == sorted(
        [("negative", 1), ("under_1s", 2), ("1s_to_1m", 2), ("1h_to_6h", 1), ("1d_to_3d", 1), ("3d_or_more", 1)]
    )


def test_reach_sketches_roll_up_across_days(spark):
    import random

    rng = random.Random(11)
    day_ms = 86_400_000
    clicks = [
        (1704067200000 + rng.randrange(0, 5) * day_ms + rng.randrange(0, day_ms), "A", str(rng.randrange(1, 3)), str(rng.randrange(0, 3000)), )
        for _ in range(20000)
    ]
    df = spark.createDataFrame([(t, a, "c", u, ad) for t, a, ad, u in clicks], CLICKS)
    sketches = ranking.daily_reach_sketches(df)
    reach = {r["ad_id"]: r for r in ranking.reach_over_days(sketches).collect()}
    for ad in ("1", "2"):
        users = {u for _, _, a, u in clicks if a == ad}
        assert reach[ad]["days"] == 5
        assert reach[ad]["clicks"] == sum(1 for _, _, a, _ in clicks if a == ad)
        assert abs(reach[ad]["users_estimate"] - len(users)) <= 0.05 * len(users)


def test_merging_an_entry_without_a_day_twice_changes_nothing(spark):
    fresh = spark.createDataFrame([(None, "north", "{}"), ("top_ads:2024-03-04", "north", "{}")], "store_key string, field string, payload string")
    empty = fresh.limit(0).selectExpr("*", "current_timestamp() as updated_at")
    once = ranking.merge_store(empty, fresh)
    assert once.count() == ranking.merge_store(once, fresh).count() == 2

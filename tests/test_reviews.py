"""Reviews of clicks and of the ranking store on small made-up rows, against plain loops."""

import itertools
import random

import pytest
from pyspark.sql import functions as F

from clickpulse.operators import audience, cities, ranking, repeats, store_repair
from clickpulse.plans import reviews
from clickpulse.plans import clicks as click_plans

CLICK = "topic string, partition int, offset long, ts_ms long, area string, city string, user_id string, ad_id string"
LOW, HIGH = -(2**63), 2**63 - 1


def click(k, ts, user="u", ad="a", area="North", city="x"):
    return ("t", k % 3, k, ts, area, city, user, ad)


@pytest.mark.parametrize("gap, chunk", [(1, 1), (10, 10), (10, 25), (60_000, 600_000)])
def test_repeats_across_chunks(spark, gap, chunk):
    draw = random.Random(gap)
    times = [LOW, LOW, LOW + 5, HIGH, HIGH - 3, 0, -1, 1] + [draw.randint(-200, 400) for _ in range(300)] + list(range(1000, 1200))
    rows = [click(k, ts, draw.choice(["u", "u", "v", ""]), draw.choice(["a", "b", ""])) for k, ts in enumerate(times)]
    expected, before = {}, {}
    for r in sorted(rows, key=lambda r: (r[3], *r[:3])):
        expected[r] = r[6:] in before and r[3] - before[r[6:]] < gap
        before[r[6:]] = r[3]
    table = spark.createDataFrame(rows + draw.choices(rows, k=40), CLICK)
    found = repeats.mark_repeats(table, gap, chunk).select(*table.columns, "is_repeat").collect()
    assert sorted(map(tuple, found)) == sorted((*r, repeat) for r, repeat in expected.items())


@pytest.mark.parametrize("many_ads", [0, 3, 1000])
def test_shared_audiences(spark, many_ads):
    draw = random.Random(4)
    ads = [f"ad{k}" for k in range(15)] + [""]
    rows = [(f"user{u}", ad) for u in range(200) for ad in draw.choices(ads, k=draw.choice([1, 2, 12]))] + [("alone", "unshared")]
    found = audience.audience_overlap(spark.createDataFrame(rows, "user_id string, ad_id string"), many_ads, groups=2, parts=3)
    users = {ad: {u for u, a in rows if a == ad} for ad in {a for _, a in rows}}
    expected = []
    for a, b in itertools.combinations(sorted(users), 2):
        if shared := len(users[a] & users[b]):
            expected.append((a, b, shared, len(users[a]), len(users[b]), shared / len(users[a] | users[b])))
    assert sorted(map(tuple, found.collect())) == expected


def test_cities_are_matched_however_they_are_written(spark):
    catalogue = spark.createDataFrame([("Håvik", "Rim"), ("håvik", "Low"), ("Bergen", "West"), ("Bergen", "West")], "city_name string, area string")
    names = ["Håvik", "HÅVIK ", "håvik", " bergen\t", "Bergen", "Oslo", "", "håvik"]
    table = spark.createDataFrame([click(k, 5, city=name) for k, name in enumerate(names)], CLICK)
    found = {r.offset: r.official and tuple(r.official) for r in cities.conform_cities(table, catalogue).collect()}
    first = ("Håvik", "Rim")
    west = ("Bergen", "West")
    assert found == {0: first, 1: first, 2: ("håvik", "Low"), 3: west, 4: west, 5: None, 6: None, 7: first}


def test_restated_ranks(spark):
    day = 86_400_000
    rows = [("a", 5, day - 1), ("a", 6, day), ("b", 7, 9), ("b", 8, 9), ("c", 9, day), ("c", 9, day), ("c", 9, 2 * day), ("d", 9, 9)]
    table = spark.createDataFrame([(ts, "North", ad, arrival) for ad, ts, arrival in rows] + [(HIGH, "North", "a", 5)], "ts_ms long, area string, ad_id string, arrival_ms long")
    found = ranking.restated_ranks(table, n=1).collect()
    assert sorted(tuple(r)[2:] for r in found) == [("b", 2, 1, 2, 3), ("c", 0, None, 3, 1)]
    eastern = ranking.restated_ranks(table, n=4, tz="Asia/Tokyo").where("ad_id = 'a'").first()
    assert (eastern.closing_clicks, eastern.final_clicks) == (0, 2)


def test_published_top_ads_are_the_final_ones(spark, data_root):
    base = f"{data_root}/sf0.001"
    final = click_plans.daily_restatement_job(spark, base).where("final_rnk <= 3").select("day", "area", "ad_id", F.col("final_clicks").alias("clicks"), F.col("final_rnk").alias("rnk"))
    top = click_plans.top_ads(spark, base).where("day is not null")
    assert final.exceptAll(top).count() == 0 and top.exceptAll(final).count() == 0


REPORT = '{ "North" : {"b": 1.50, "a" : 1e3}, "S\\u00f8r": {"\\u00e5\\"": -2}, "Empty": {} }'


@pytest.mark.parametrize(
    "payload, field, expected",
    [
        (REPORT, "North", (True, '{"b":1.50,"a":1e3}')),
        (REPORT, "Sør", (True, '{"å\\"":-2}')),
        (REPORT, "Empty", (True, "{}")),
        (REPORT, "north", (True, None)),
        ('{"b":1.50,"a":1e3}', "b", (False, None)),
        ('{"North":{"a":"1"}}', "North", (False, None)),
        ('{"North":{"a":true}}', "North", (False, None)),
        ('{"North":{"a":NaN}}', "North", (False, None)),
        ('{"North":{"\\ud800":1}}', "North", (True, '{"\\ud800":1}')),
        ("[" * 200_000, "North", (False, None)),
        ("{}", "North", (False, None)),
        ("not JSON", "North", (False, None)),
        (None, None, (False, None)),
    ],
)
def test_own_ranking_of_a_report(payload, field, expected):
    assert store_repair.own_ranking(payload, field) == expected
    if expected[1] is not None:
        assert store_repair.own_ranking(expected[1], field) == (False, None)


def test_jobs_keep_every_message_in_one_of_two_tables(spark, data_root, tmp_path):
    base = f"{data_root}/sf0.001"
    accepted = click_plans.click_parse(spark, base)
    kept = reviews.repeat_click_filter_job(spark, base, root=str(tmp_path / "repeats"))
    both = kept.unionByName(spark.read.parquet(str(tmp_path / "repeats" / "repeats")))
    assert both.exceptAll(accepted).count() == 0 and accepted.exceptAll(both).count() == 0
    known = reviews.city_conform_job(spark, base, root=str(tmp_path / "cities"))
    unknown = spark.read.parquet(str(tmp_path / "cities" / "unknown_cities"))
    assert unknown.columns == accepted.columns
    assert known.count() + unknown.count() == accepted.count()
    slots = reviews.ad_burst_alert_job(spark, base, root=str(tmp_path / "bursts"))
    assert slots.agg(F.sum("clicks")).first()[0] == accepted.count()
    assert spark.read.parquet(str(tmp_path / "bursts" / "alerts")).count() == slots.where("burst").count()


def test_repairing_the_store_twice_changes_nothing(spark, data_root, tmp_path):
    base = f"{data_root}/sf0.001"
    repaired = reviews.ranking_store_repair_job(spark, base, root=str(tmp_path / "once"))
    lost = spark.read.parquet(str(tmp_path / "once" / "quarantine"))
    stored = spark.read.parquet(f"{base}/ranking_store.parquet")
    assert repaired.count() + lost.count() == stored.count()
    again = store_repair.repair_store(repaired)
    assert again.where("repaired.legacy").count() == 0
    changed = repaired.join(stored, ["store_key", "field", "payload", "updated_at"], "left_anti")
    assert changed.count() > 0 and changed.where("updated_at < current_timestamp() - interval 1 day").count() == 0

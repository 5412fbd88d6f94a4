"""Daily ad rankings per area: counts, ranks, top-N, reports and payloads.

Counting is a two-phase hash aggregate (map-side partial counts), so a hot ad
or a hot day never lands whole in one task. Ranking partitions the small
counts table by ``(day, area)``; ``rnk <= n`` plans as a ``WindowGroupLimit``
that also trims each map task's rows before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickpulse.functions.joins import matching
from clickpulse.functions.text import json_name
from clickpulse.functions.time import day_label
from clickpulse.operators.clicks import with_day

STORE_PREFIX = "top_ads:"


def daily_counts(clicks: DataFrame, tz: str = "UTC") -> DataFrame:
    """Clicks per day (in ``tz``), area and ad over typed, deduplicated clicks."""
    return (
        with_day(clicks.select("ts_ms", "area", "ad_id"), tz)
        .groupBy("day", "area", "ad_id")
        .agg(F.count(F.lit(1)).alias("clicks"))
    )


def daily_users(clicks: DataFrame, tz: str = "UTC") -> DataFrame:
    """Distinct users and clicks per day, area and ad.

    The distinct count is planned as two aggregates (first by day, area, ad
    and user, then by day, area and ad), each with a map-side partial step,
    so a hot ad or a very active user is pre-combined in every task.
    """
    return (
        with_day(clicks.select("ts_ms", "area", "ad_id", "user_id"), tz)
        .groupBy("day", "area", "ad_id")
        .agg(F.count_distinct("user_id").alias("users"), F.count(F.lit(1)).alias("clicks"))
    )


# log2 of the HLL sketch's bucket count: 4 KB sketches, about 1.6% relative error.
SKETCH_LG_K = 12


def daily_reach_sketches(clicks: DataFrame, tz: str = "UTC", lg_k: int = SKETCH_LG_K) -> DataFrame:
    """Per day, area and ad: clicks and a mergeable HLL sketch of its users.

    Sketches are fixed-size and merge exactly (``hll_union_agg``), so reach
    over any span of days is a rollup of stored daily sketches, not a new
    distinct count over raw clicks. The aggregate has a map-side partial step.
    """
    return (
        with_day(clicks.select("ts_ms", "area", "ad_id", "user_id"), tz)
        .groupBy("day", "area", "ad_id")
        .agg(
            F.count(F.lit(1)).alias("clicks"),
            F.hll_sketch_agg("user_id", lg_k).alias("users_sketch"),
        )
    )


def reach_over_days(sketches: DataFrame) -> DataFrame:
    """Per area and ad over all days in ``sketches``: days, clicks and the
    estimated number of distinct users (sketches merged, then estimated)."""
    return sketches.groupBy("area", "ad_id").agg(
        F.count(F.lit(1)).alias("days"),
        F.sum("clicks").alias("clicks"),
        F.hll_sketch_estimate(F.hll_union_agg("users_sketch")).alias("users_estimate"),
    )


def _rank_order() -> list[Column]:
    # Most clicks first; equal clicks by ad id in binary (code point) order.
    return [F.col("clicks").desc(), F.col("ad_id").asc()]


def rank_ads(counts: DataFrame, by: tuple[str, ...] = ("day", "area")) -> DataFrame:
    """Add ``rnk`` 1, 2, 3... per group ``by``, without gaps or shared values."""
    w = Window.partitionBy(*by).orderBy(*_rank_order())
    return counts.withColumn("rnk", F.row_number().over(w).cast("bigint"))


def top_ads(counts: DataFrame, n: int = 3, by: tuple[str, ...] = ("day", "area")) -> DataFrame:
    """The ``n`` best-ranked ads of each group (all of them when fewer)."""
    if n < 1:
        raise ValueError("n must be at least 1")
    return rank_ads(counts, by).where(F.col("rnk") <= n)


def restated_ranks(clicks: DataFrame, n: int = 3, tz: str = "UTC") -> DataFrame:
    """Top ads per day and area as known at the day's end, next to those known now.

    ``clicks`` have their message's ``arrival_ms``. One aggregate counts the
    clicks that arrived before the day ended in ``tz`` and all of them. Ads
    among the first ``n`` in either ranking are kept with both ranks; an ad
    without clicks at the day's end has no rank there.
    """
    if n < 1:
        raise ValueError("n must be at least 1")
    on_time = day_label("arrival_ms", tz) <= F.col("day")
    counts = (
        with_day(clicks.select("ts_ms", "area", "ad_id", "arrival_ms"), tz)
        .where("day is not null")
        .groupBy("day", "area", "ad_id")
        .agg(F.count_if(on_time).alias("closing_clicks"), F.count(F.lit(1)).alias("final_clicks"))
    )

    def rank(measure: str) -> Column:
        order = Window.partitionBy("day", "area").orderBy(F.col(measure).desc(), F.col("ad_id").asc())
        return F.when(F.col(measure) > 0, F.row_number().over(order).cast("bigint"))

    ranked = counts.withColumns({"closing_rnk": rank("closing_clicks"), "final_rnk": rank("final_clicks")})
    return ranked.where((F.col("closing_rnk") <= n) | (F.col("final_rnk") <= n)).select(
        "day", "area", "ad_id", "closing_clicks", "closing_rnk", "final_clicks", "final_rnk"
    )


def first_areas(ranked: DataFrame, n: int = 3) -> DataFrame:
    """For each day, the whole ranking of its first ``n`` areas by name.

    ``dense_rank`` of the area within its day over the ranked counts: one
    pass and one shuffle by day. A day's partition holds aggregated counts
    (areas x ads of that day), never raw clicks.
    """
    w = Window.partitionBy("day").orderBy(F.col("area").asc())
    return ranked.withColumn("_area_rank", F.dense_rank().over(w)).where(F.col("_area_rank") <= n).drop("_area_rank")


def _ordered_entries(top: DataFrame, keys: list[str]) -> DataFrame:
    """Per group ``keys``, the (ad_id, clicks) list ordered by ``rnk``."""
    ranked = F.array_sort(F.collect_list(F.struct("rnk", "ad_id", "clicks")))
    return top.groupBy(*keys).agg(
        F.transform(ranked, lambda e: F.struct(e["ad_id"].alias("ad_id"), e["clicks"].alias("clicks"))).alias("ads")
    )


def area_report(top: DataFrame) -> DataFrame:
    """Per day, a map from area to its ranked ``(ad_id, clicks)`` list.

    Lists hold at most ``n`` entries (the input is already cut to top-N), so
    the per-day map is bounded by areas x n.
    """
    per_area = _ordered_entries(top, ["day", "area"])
    entries = F.array_sort(F.collect_list(F.struct("area", "ads")))
    return per_area.groupBy("day").agg(F.map_from_entries(entries).alias("areas"))


def payloads(top: DataFrame) -> DataFrame:
    """Compact JSON object ``{"ad":clicks,...}`` per day and area, in rank order."""
    per_area = _ordered_entries(top, ["day", "area"])
    payload = F.to_json(
        F.map_from_entries(F.transform("ads", lambda e: F.struct(e["ad_id"], e["clicks"])))
    )
    return per_area.select(
        F.concat(F.lit(STORE_PREFIX), "day").alias("store_key"),
        "day",
        "area",
        payload.alias("payload"),
    )


def daily_documents(area_payloads: DataFrame) -> DataFrame:
    """One JSON object per day: area name -> that area's payload object.

    Members are ordered by area in binary order; names are JSON-escaped.
    """
    members = F.array_sort(F.collect_list(F.struct("area", "payload")))
    body = F.array_join(
        F.transform(members, lambda m: F.concat(json_name(m["area"]), F.lit(":"), m["payload"])),
        ",",
    )
    return area_payloads.groupBy("day").agg(
        F.concat(F.lit(STORE_PREFIX), "day").alias("store_key"),
        F.concat(F.lit("{"), body, F.lit("}")).alias("payload"),
    ).select("store_key", "day", "payload")


def merge_store(store: DataFrame, fresh: DataFrame, merged_at: Column | None = None) -> DataFrame:
    """Keyed upsert of fresh ``(store_key, field, payload)`` rows into ``store``.

    Fresh rows replace stored rows with the same ``(store_key, field)`` and get
    ``merged_at`` (default: the current time); every other stored row is kept
    unchanged. A merge is a left-anti join plus a union: no row is updated in
    place, so the result can be written as a new version of the store.
    """
    stamp = merged_at if merged_at is not None else F.current_timestamp()
    updates = fresh.select("store_key", "field", "payload", stamp.alias("updated_at"))
    kept = store.select("store_key", "field", "payload", "updated_at")
    kept = matching(kept, updates, ["store_key", "field"], "left_anti")
    return kept.unionByName(updates)

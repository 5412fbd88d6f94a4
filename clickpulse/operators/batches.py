"""What a micro-batched ranking adds and publishes, batch by batch.

Batches are fixed intervals of the broker (arrival) time. The running counts
table receives, per batch, the clicks it adds per day, area and ad; after each
batch the ranking of every touched day and area is published again.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clickpulse.functions import time as tf
from clickpulse.functions.tasks import dealt, many_tasks

PUBLISHED = T.StructType(
    [
        T.StructField("batch_start_ms", T.LongType()),
        T.StructField("day", T.StringType()),
        T.StructField("area", T.StringType()),
        T.StructField("ad_id", T.StringType()),
        T.StructField("clicks", T.LongType()),
        T.StructField("rnk", T.LongType()),
    ]
)


#: Arrival time that one group of the ranking replay covers.
CHUNK_MS = 7_200_000


def batch_increments(
    clicks: DataFrame, tz: str = "UTC", batch_ms: int = 5000, tasks: int | None = None, chunk_ms: int | None = None
) -> DataFrame:
    """Clicks per arrival batch, click day (in ``tz``), area and ad.

    ``clicks`` needs ``arrival_ms`` (broker time), ``ts_ms``, ``area``, ``ad_id``.
    One batch can add to several days when late clicks arrive in it. Few clicks
    share a batch, day, area and ad, so those of a large log are dealt over
    ``tasks`` tasks first.

    With ``chunk_ms``, rows also have the ``chunk`` of arrival time that their
    batch lies in. They are dealt by day, area, chunk and ad then, so summing up
    chunks takes no further shuffle.
    """
    labelled = clicks.select(
        tf.floor_to("arrival_ms", batch_ms).alias("batch_start_ms"),
        tf.day_label("ts_ms", tz).alias("day"),
        "area",
        "ad_id",
    )
    if chunk_ms:
        by = ["day", "area", "chunk", "ad_id"]
        labelled = labelled.withColumn("chunk", tf.floor_to("batch_start_ms", chunk_ms))
        # twice the tasks, since each also sums up its chunks
        labelled = dealt(labelled, 2 * tasks if tasks else many_tasks(clicks.sparkSession), *by)
        return labelled.groupBy("batch_start_ms", *by).agg(F.count(F.lit(1)).alias("clicks"))
    return (
        dealt(labelled, tasks, "batch_start_ms", "day", "area", "ad_id")
        .groupBy("batch_start_ms", "day", "area", "ad_id")
        .agg(F.count(F.lit(1)).alias("clicks"))
    )


def _top(totals: dict, candidates, n: int) -> list:
    # Most clicks first, equal clicks by ad id in code point order.
    return sorted(candidates, key=lambda a: (-totals[a], a))[:n]


CHUNK_STARTS = T.StructType(
    [
        T.StructField("day", T.StringType()),
        T.StructField("area", T.StringType()),
        T.StructField("chunk", T.LongType()),
        T.StructField("ad_id", T.StringType()),
        T.StructField("clicks", T.LongType()),
    ]
)


class _Rows:
    """Column buffers for rows emitted by a streaming replay."""

    def __init__(self, names):
        self.cols = {name: [] for name in names}

    def add(self, *values):
        for col, value in zip(self.cols.values(), values):
            col.append(value)

    def __len__(self) -> int:
        return len(next(iter(self.cols.values())))

    def frame(self, schema: T.StructType) -> pd.DataFrame:
        out = pd.DataFrame(self.cols)
        for field in schema.fields:
            if isinstance(field.dataType, T.LongType):
                out[field.name] = out[field.name].astype("int64")
        for col in self.cols.values():
            col.clear()
        return out


def _totals_at_chunk_starts(n: int):
    """Running totals, as each chunk of a day and area begins, of its leaders and of the ads clicked in it.

    Rows ``(day, area, chunk, ad_id, clicks)`` arrive sorted by day, area and
    chunk, one for each ad with clicks in the chunk. Only the current day and
    area's totals are held.
    """

    def replay(frames):
        out = _Rows(CHUNK_STARTS.fieldNames())
        group, chunk, totals, touched = None, None, {}, set()
        for pdf in frames:
            for day, area, ch, ad, clicks in zip(pdf["day"], pdf["area"], pdf["chunk"], pdf["ad_id"], pdf["clicks"]):
                if (day, area) != group:
                    group, chunk, totals, touched = (day, area), None, {}, set()
                if ch != chunk:
                    chunk = ch
                    touched = set(_top(totals, touched, n))
                    for lead in touched:
                        out.add(day, area, int(ch), lead, totals[lead])
                before = totals.get(ad, 0)
                if before and ad not in touched:
                    out.add(day, area, int(ch), ad, before)
                totals[ad] = before + int(clicks)
                touched.add(ad)
            if len(out):
                yield out.frame(CHUNK_STARTS)

    return replay


def _rankings_within_chunks(n: int):
    """Top ``n`` after every batch, chunk by chunk.

    Rows arrive sorted by day, area, chunk and batch, with the chunk's seed
    rows (null ``batch_start_ms``: totals as the chunk begins) first; other rows
    carry the clicks that a batch adds to an ad.
    """

    def replay(frames):
        out = _Rows(PUBLISHED.fieldNames())
        state = {"group": None, "batch": None, "totals": {}, "leaders": [], "touched": set()}

        def close_batch():
            if state["batch"] is None:
                return
            day, area, _ = state["group"]
            totals = state["totals"]
            state["leaders"] = _top(totals, state["touched"], n)
            for r, ad in enumerate(state["leaders"], start=1):
                out.add(state["batch"], day, area, ad, totals[ad], r)

        for pdf in frames:
            cols = (pdf["day"], pdf["area"], pdf["chunk"], pdf["batch_start_ms"], pdf["ad_id"], pdf["clicks"])
            for day, area, ch, batch, ad, clicks in zip(*cols):
                if (day, area, ch) != state["group"]:
                    close_batch()
                    state.update(group=(day, area, ch), batch=None, totals={}, leaders=[], touched=set())
                if pd.isna(batch):
                    state["totals"][ad] = int(clicks)
                    continue
                batch = int(batch)
                if batch != state["batch"]:
                    if state["batch"] is None:
                        state["leaders"] = _top(state["totals"], state["totals"].keys(), n)
                    else:
                        close_batch()
                    state["batch"] = batch
                    state["touched"] = set(state["leaders"])
                state["totals"][ad] = state["totals"].get(ad, 0) + int(clicks)
                state["touched"].add(ad)
            if len(out):
                yield out.frame(PUBLISHED)
        close_batch()
        if len(out):
            yield out.frame(PUBLISHED)

    return replay


def published_rankings(increments: DataFrame, n: int = 3, chunk_ms: int = CHUNK_MS) -> DataFrame:
    """Top ``n`` ads of every (batch, day, area) the batch touched.

    Ranks use cumulative clicks up to the end of the batch. Counts only grow,
    so the leaders after a batch come from the leaders before it plus the ads
    the batch incremented; the same holds for whole chunks of batches. That
    allows an exact two-level replay that never gives one task a whole day
    and area. Each replay streams key-sorted rows through ``mapInPandas``
    (secondary sort), holding only the current group's running totals, so
    there is no per-group Python call:

    1. increments are summed up per ``(day, area, chunk, ad)``, without a shuffle
       if :func:`batch_increments` was given ``chunk_ms``;
    2. per day and area, a replay over these sums yields the totals that the
       leaders and the clicked ads have at the start of every chunk;
    3. per day, area and chunk, a replay of that chunk's batches, seeded with
       those totals, yields the published rankings.

    Only the last replay needs the increments themselves, so they are shuffled once.
    """
    if "chunk" not in increments.columns:
        increments = increments.withColumn("chunk", tf.floor_to("batch_start_ms", chunk_ms))
    sums = increments.groupBy("day", "area", "chunk", "ad_id").agg(F.sum("clicks").alias("clicks"))
    seeds = (
        sums.repartition("day", "area")
        .sortWithinPartitions("day", "area", "chunk")
        .select("day", "area", "chunk", "ad_id", "clicks")
        .mapInPandas(_totals_at_chunk_starts(n), CHUNK_STARTS)
    )
    seeded = increments.unionByName(seeds.withColumn("batch_start_ms", F.lit(None).cast("bigint")))
    return (
        seeded.repartition("day", "area", "chunk")
        .sortWithinPartitions("day", "area", "chunk", F.col("batch_start_ms").asc_nulls_first())
        .select("day", "area", "chunk", "batch_start_ms", "ad_id", "clicks")
        .mapInPandas(_rankings_within_chunks(n), PUBLISHED)
    )

"""Quick repeats: clicks that follow another click of the same user on the same ad too soon."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickpulse.sources.messages import MESSAGE_KEY


def mark_repeats(clicks: DataFrame, gap_ms: int = 60_000, chunk_ms: int = 600_000) -> DataFrame:
    """One row per click with ``is_repeat``: less than ``gap_ms`` after the click before it.

    ``clicks`` are typed clicks and may hold copies of messages. Clicks of a
    user and ad are ordered by time and message, within chunks of
    ``chunk_ms``, so that a flood of clicks by one user isn't one task. Each
    chunk hands the time of its last click on to the next one; chunks are
    never shorter than the gap, so no click further back matters. Copies of a
    message lie side by side there and leave without a shuffle of their own.
    """
    if gap_ms < 1:
        raise ValueError("gap_ms must be at least 1")
    # rounds towards zero: the chunk around zero is twice as long, and no time overflows
    chunk = F.expr(f"ts_ms div {max(gap_ms, chunk_ms)}")
    placed = clicks.withColumn("_chunk", chunk)
    last = placed.groupBy("user_id", "ad_id", "_chunk").agg(F.max("ts_ms").alias("ts_ms"))
    rows = placed.unionByName(last.withColumn("_chunk", F.try_add("_chunk", F.lit(1))), allowMissingColumns=True)
    order = Window.partitionBy("user_id", "ad_id", "_chunk").orderBy("ts_ms", *MESSAGE_KEY)
    copy = F.lag(F.struct(*MESSAGE_KEY)).over(order) == F.struct(*MESSAGE_KEY)
    # a difference too large for BIGINT is null, and no repeat
    soon = F.try_subtract("ts_ms", F.lag("ts_ms").over(order)) < gap_ms
    marked = rows.withColumns({"_copy": F.coalesce(copy, F.lit(False)), "is_repeat": F.coalesce(soon, F.lit(False))})
    return marked.where("offset is not null and not _copy").drop("_chunk", "_copy")

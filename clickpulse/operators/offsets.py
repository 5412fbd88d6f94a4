"""Consumer offsets: read ranges, the commit ledger, resume points and lag.

Offsets of a partition are positions in its log; a group's saved position is
the next offset it will read. The ledger is an append-only table of commits,
so the current position of a group is the highest ``next_offset`` it
committed (commits written twice collapse by ``commit_id``).
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickpulse.sources.messages import MESSAGE_KEY, distinct_messages
from clickpulse.functions.text import utf8_text

PARTITION_KEY = ["topic", "partition"]


def read_ranges(log: DataFrame) -> DataFrame:
    """Per topic and partition: lowest offset, one past the highest, and the
    number of distinct offsets (gaps allowed, copies counted once)."""
    return log.groupBy(*PARTITION_KEY).agg(
        F.min("offset").alias("from_offset"),
        (F.max("offset") + 1).alias("until_offset"),
        F.count_distinct("offset").alias("messages"),
    )


def missing_ranges(log: DataFrame, block: int = 1_000_000) -> DataFrame:
    """Stretches of offsets without a message, ``[from_offset, until_offset)``, per topic and partition.

    Only gaps between the lowest and the highest offset count. Offsets are
    compared with the one before within blocks of ``block`` offsets, so that
    one large partition is spread over many tasks; gaps across the borders of
    blocks come from each block's first and last offset.
    """
    places = log.select(*PARTITION_KEY, "offset", F.floor(F.col("offset") / block).alias("block"))
    within = Window.partitionBy(*PARTITION_KEY, "block").orderBy("offset")
    inner = places.select(*PARTITION_KEY, (F.lag("offset").over(within) + 1).alias("from_offset"), F.col("offset").alias("until_offset"))
    ends = places.groupBy(*PARTITION_KEY, "block").agg(F.min("offset").alias("until_offset"), F.max("offset").alias("last"))
    between = Window.partitionBy(*PARTITION_KEY).orderBy("block")
    borders = ends.select(*PARTITION_KEY, (F.lag("last").over(between) + 1).alias("from_offset"), "until_offset")
    return inner.where("from_offset < until_offset").unionByName(borders.where("from_offset < until_offset"))


def commit_delays(log: DataFrame, commits: DataFrame, block: int = 1_000_000) -> DataFrame:
    """Per group and partition of the log, how long messages waited for their commit.

    A message's commit is the earliest of its group's commits, in time, whose
    ``next_offset`` lies beyond it. Messages and commits are read in one pass
    from high offsets to low ones, with the least commit time so far. The pass
    runs in blocks of ``block`` offsets, each of which starts with the least
    commit time of all blocks above, so a large partition is spread over many
    tasks. Copies of messages lie side by side and count once.
    """
    groups = commits.select(F.collect_set("group_id").alias("groups")).scalar()
    times = commits.where("committed_at is not null").select(
        "group_id", *PARTITION_KEY, (F.col("next_offset") - 1).alias("offset"), F.unix_micros("committed_at").alias("committed")
    )
    in_block = F.floor(F.col("offset") / block).alias("block")
    none = F.lit(None).cast("bigint")

    blocks = (
        log.select(*PARTITION_KEY, in_block).distinct().select(F.explode(groups).alias("group_id"), *PARTITION_KEY, "block", none.alias("committed"))
    )
    above = Window.partitionBy("group_id", *PARTITION_KEY).orderBy(F.col("block").desc()).rowsBetween(Window.unboundedPreceding, -1)
    handed_on = (
        blocks.unionByName(times.select("group_id", *PARTITION_KEY, in_block, "committed"))
        .groupBy("group_id", *PARTITION_KEY, "block")
        .agg(F.min("committed").alias("committed"))
        .withColumn("committed", F.min("committed").over(above))
        .where("committed is not null")
        .select("*", ((F.col("block") + 1) * block).alias("offset"), none.alias("arrived"))
    )
    messages = log.select(
        F.explode(groups).alias("group_id"), *PARTITION_KEY, "offset", in_block, none.alias("committed"), F.unix_micros("timestamp").alias("arrived")
    )
    rows = messages.unionByName(times.select("*", in_block, none.alias("arrived"))).unionByName(handed_on)
    # commits have no arrival time and come before the message at the same place, which they cover
    order = Window.partitionBy("group_id", *PARTITION_KEY, "block").orderBy(F.col("offset").desc(), F.col("arrived").asc_nulls_first())
    copy = F.lag("arrived").over(order).isNotNull() & (F.lag("offset").over(order) == F.col("offset"))
    least = F.min("committed").over(order.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    waited = rows.select("*", F.coalesce(copy, F.lit(False)).alias("copy"), (least - F.col("arrived")).alias("waited"))
    delays = waited.where("arrived is not null and not copy").withColumn("delay", F.expr("(waited - pmod(waited, 1000)) div 1000"))
    return delays.groupBy("group_id", *PARTITION_KEY).agg(
        F.count(F.lit(1)).alias("messages"),
        F.count("delay").alias("committed"),
        (F.sum("delay") / F.count("delay")).alias("mean_delay_ms"),
        F.max("delay").alias("max_delay_ms"),
    )


def ledger_positions(commits: DataFrame) -> DataFrame:
    """Current saved position of each group per partition, from its commits."""
    return commits.groupBy("group_id", *PARTITION_KEY).agg(
        F.max("next_offset").alias("next_offset"),
        F.max("committed_at").alias("last_committed_at"),
        F.count_distinct("commit_id").alias("commits"),
    )


def _saved_positions(commits: DataFrame) -> DataFrame:
    return commits.groupBy("group_id", *PARTITION_KEY).agg(F.max("next_offset").alias("saved"))


def resume_positions(partitions: DataFrame, commits: DataFrame, group: str | None = None) -> DataFrame:
    """Start offset of every known partition for every group (0 when unsaved).

    The result is, by definition, one row per group and partition: the
    product of the group list and the partition catalogue, both catalogue
    sized. The saved positions are then attached with an equi-join. Spark
    broadcasts what lies below its own size threshold.
    """
    catalogue = partitions.select(*PARTITION_KEY).distinct()
    saved = _saved_positions(commits if group is None else commits.where(F.col("group_id") == group))
    if group is None:
        groups = commits.select("group_id").distinct()
        pairs = catalogue.crossJoin(groups)
    else:
        pairs = catalogue.withColumn("group_id", F.lit(group))
    return pairs.join(saved, ["group_id", *PARTITION_KEY], "left").select(
        "group_id", *PARTITION_KEY, F.coalesce("saved", F.lit(0)).cast("bigint").alias("start_offset")
    )


def end_offsets(log: DataFrame) -> DataFrame:
    """One past the highest offset of each partition present in the log."""
    return log.groupBy(*PARTITION_KEY).agg((F.max("offset") + 1).alias("end_offset"))


def consumer_lag(positions: DataFrame, log: DataFrame) -> DataFrame:
    """Offsets each group is behind the end of each partition (negative when a
    saved position lies beyond the log's end)."""
    ends = end_offsets(log)
    return (
        positions.join(ends, PARTITION_KEY, "left")
        .select(
            "group_id",
            *PARTITION_KEY,
            F.coalesce("end_offset", F.lit(0)).cast("bigint").alias("end_offset"),
            F.col("start_offset").alias("committed_offset"),
        )
        .withColumn("lag", F.col("end_offset") - F.col("committed_offset"))
    )


def read_from(log: DataFrame, starts: DataFrame) -> DataFrame:
    """Distinct messages at or after their partition's ``start_offset``.

    ``starts`` has one row per partition (catalogue sized), which Spark
    broadcasts below its own size threshold; a partition missing from it starts at 0.
    """
    bounds = starts.select(*PARTITION_KEY, "start_offset")
    joined = log.join(bounds, PARTITION_KEY, "left")
    kept = joined.where(F.col("offset") >= F.coalesce("start_offset", F.lit(0))).drop("start_offset")
    # a stream keeps what it compares in its state: only the key then, not whole messages
    return kept.dropDuplicates(MESSAGE_KEY) if log.isStreaming else distinct_messages(kept)


def read_values(log: DataFrame, starts: DataFrame, topic: str) -> DataFrame:
    """Messages of ``topic`` from the given starts with the value as text."""
    rows = read_from(log.where(F.col("topic") == topic).select(*MESSAGE_KEY, "value"), starts)
    return rows.select(*MESSAGE_KEY, utf8_text("value").alias("value"))


def committed_positions(
    log: DataFrame, partitions: DataFrame, starts: DataFrame, group: str, topic: str
) -> DataFrame:
    """Positions ``group`` saves after reading ``topic`` to the end from ``starts``.

    Per partition of the topic: one past the highest offset read, or the start
    when nothing was read, never moving backwards.
    """
    catalogue = partitions.where(F.col("topic") == topic).select(*PARTITION_KEY).distinct()
    begin = catalogue.join(starts.select(*PARTITION_KEY, "start_offset"), PARTITION_KEY, "left").select(
        *PARTITION_KEY, F.coalesce("start_offset", F.lit(0)).alias("start_offset")
    )
    read = read_from(log.where(F.col("topic") == topic).select(*MESSAGE_KEY), begin)
    ends = read.groupBy(*PARTITION_KEY).agg((F.max("offset") + 1).alias("read_until"))
    return begin.join(ends, PARTITION_KEY, "left").select(
        F.lit(group).alias("group_id"),
        *PARTITION_KEY,
        F.greatest("start_offset", F.coalesce("read_until", F.col("start_offset"))).cast("bigint").alias("next_offset"),
    )


def save_positions(positions: DataFrame, ledger_path: str, batch_id: int | None = None) -> None:
    """Append ``positions`` (``group_id, topic, partition, next_offset``) to a commit ledger.

    The commit id follows from the position and its batch, so the commits of a
    batch that runs again count once.
    """
    batch = F.lit(batch_id).cast("bigint")
    (
        positions.select(
            F.xxhash64("group_id", *PARTITION_KEY, "next_offset", batch).alias("commit_id"),
            "group_id",
            *PARTITION_KEY,
            "next_offset",
            batch.alias("batch_id"),
            F.current_timestamp().alias("committed_at"),
        )
        .write.mode("append")
        .parquet(ledger_path)
    )


def batch_ranges(batch: DataFrame, batch_id: int) -> DataFrame:
    """Offset ranges one delivered batch covered: ``[from_offset, until_offset)``."""
    return batch.groupBy(*PARTITION_KEY).agg(
        F.min("offset").alias("from_offset"), (F.max("offset") + 1).alias("until_offset")
    ).select(F.lit(batch_id).cast("bigint").alias("batch_id"), *PARTITION_KEY, "from_offset", "until_offset")


def starting_offsets_json(positions: list[tuple[str, int, int]]) -> str:
    """Kafka ``startingOffsets`` JSON from ``(topic, partition, offset)`` rows.

    Use ``-2`` (earliest) for a partition without a saved position: offset 0
    may already have been deleted by retention.
    """
    spec: dict[str, dict[str, int]] = {}
    for topic, partition, offset in positions:
        spec.setdefault(topic, {})[str(partition)] = int(offset)
    return json.dumps(spec, sort_keys=True)

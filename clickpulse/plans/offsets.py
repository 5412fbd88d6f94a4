"""Offset queries over the message log, the commit ledger and the partition catalogue."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickpulse.config import new_run_dir
from clickpulse.operators import offsets
from clickpulse.sources.tables import read_table

CLICK_TOPIC = "ad_clicks"
DEFAULT_GROUP = "ad-top3"


def offset_ranges(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per partition of the log: first offset, one past the last, and distinct messages."""
    return offsets.read_ranges(read_table(spark, base_dir, "click_log"))


def missing_offset_ranges(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stretches of offsets missing from the log, to notice messages lost before they were read."""
    return offsets.missing_ranges(read_table(spark, base_dir, "click_log"))


def commit_delay_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """How long each group takes from a message's arrival until its position is saved, per partition."""
    return offsets.commit_delays(read_table(spark, base_dir, "click_log"), read_table(spark, base_dir, "offset_commits"))


def offset_ledger_positions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current saved position of each group on each partition, from the commit history."""
    return offsets.ledger_positions(read_table(spark, base_dir, "offset_commits"))


def resume_positions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Start offset of every catalogued partition for every group (0 when never saved)."""
    return offsets.resume_positions(
        read_table(spark, base_dir, "topic_partitions"), read_table(spark, base_dir, "offset_commits")
    )


def group_starts(spark: SparkSession, base_dir: str, group: str, topic: str = CLICK_TOPIC) -> DataFrame:
    """Resume positions of one group on one topic."""
    return offsets.resume_positions(
        read_table(spark, base_dir, "topic_partitions").where(F.col("topic") == topic),
        read_table(spark, base_dir, "offset_commits"),
        group,
    )


def consumer_lag(spark: SparkSession, base_dir: str) -> DataFrame:
    """Offsets each group is behind the end of each partition."""
    return offsets.consumer_lag(resume_positions(spark, base_dir), read_table(spark, base_dir, "click_log"))


def read_from_offsets(spark: SparkSession, base_dir: str, group: str = DEFAULT_GROUP) -> DataFrame:
    """Messages of the click topic at or after ``group``'s resume positions, value as text."""
    return offsets.read_values(
        read_table(spark, base_dir, "click_log"), group_starts(spark, base_dir, group), CLICK_TOPIC
    )


def offset_ledger_commit(spark: SparkSession, base_dir: str, group: str = DEFAULT_GROUP) -> DataFrame:
    """Positions ``group`` saves after reading the click topic to its end from its resume positions.

    They are appended to a ledger of this run and returned from there; the
    stored commit history stays as it is.
    """
    positions = offsets.committed_positions(
        read_table(spark, base_dir, "click_log"),
        read_table(spark, base_dir, "topic_partitions"),
        group_starts(spark, base_dir, group),
        group,
        CLICK_TOPIC,
    )
    ledger = new_run_dir(spark, "offset_ledger")
    offsets.save_positions(positions, ledger)
    return spark.read.parquet(ledger).select(*positions.columns)


# Expected-result SQL (DuckDB dialect) for the offset queries.

OFFSET_RANGES_SQL = """
SELECT topic, "partition", min("offset") AS from_offset, max("offset") + 1 AS until_offset,
       count(DISTINCT "offset") AS messages
FROM click_log GROUP BY 1, 2
"""

MISSING_OFFSET_RANGES_SQL = """
SELECT topic, "partition", before + 1 AS from_offset, "offset" AS until_offset
FROM (SELECT topic, "partition", "offset", lag("offset") OVER (PARTITION BY topic, "partition" ORDER BY "offset") AS before
      FROM click_log)
WHERE "offset" > before + 1
"""

COMMIT_DELAYS_SQL = """
WITH messages AS (SELECT DISTINCT topic, "partition", "offset", "timestamp" FROM click_log),
     waits AS (
       SELECT g.group_id, m.topic, m."partition", m."offset",
              floor((epoch_us(min(c.committed_at)) - epoch_us(any_value(m."timestamp"))) / 1000.0)::BIGINT AS delay
       FROM messages m CROSS JOIN (SELECT DISTINCT group_id FROM offset_commits) g
       LEFT JOIN offset_commits c
         ON c.group_id = g.group_id AND c.topic = m.topic AND c."partition" = m."partition" AND c.next_offset > m."offset"
       GROUP BY ALL)
SELECT group_id, topic, "partition", count(*) AS messages, count(delay) AS committed,
       sum(delay)::DOUBLE / nullif(count(delay), 0) AS mean_delay_ms, max(delay) AS max_delay_ms
FROM waits GROUP BY ALL
"""

OFFSET_LEDGER_POSITIONS_SQL = """
SELECT group_id, topic, "partition", max(next_offset) AS next_offset,
       max(committed_at) AS last_committed_at, count(DISTINCT commit_id) AS commits
FROM offset_commits GROUP BY 1, 2, 3
"""

RESUME_POSITIONS_SQL = """
SELECT g.group_id, p.topic, p."partition", coalesce(max(c.next_offset), 0) AS start_offset
FROM (SELECT DISTINCT topic, "partition" FROM topic_partitions) p
CROSS JOIN (SELECT DISTINCT group_id FROM offset_commits) g
LEFT JOIN offset_commits c
  ON c.group_id = g.group_id AND c.topic = p.topic AND c."partition" = p."partition"
GROUP BY 1, 2, 3
"""

CONSUMER_LAG_SQL = f"""
SELECT r.group_id, r.topic, r."partition", coalesce(e.end_offset, 0) AS end_offset,
       r.start_offset AS committed_offset, coalesce(e.end_offset, 0) - r.start_offset AS lag
FROM ({RESUME_POSITIONS_SQL}) r
LEFT JOIN (SELECT topic, "partition", max("offset") + 1 AS end_offset FROM click_log GROUP BY 1, 2) e
  ON e.topic = r.topic AND e."partition" = r."partition"
"""

READ_FROM_OFFSETS_SQL = f"""
SELECT DISTINCT l.topic, l."partition", l."offset", try(decode(l.value)) AS value
FROM click_log l
LEFT JOIN ({RESUME_POSITIONS_SQL}) r
  ON r.group_id = 'ad-top3' AND r.topic = l.topic AND r."partition" = l."partition"
WHERE l.topic = 'ad_clicks' AND l."offset" >= coalesce(r.start_offset, 0)
"""

OFFSET_LEDGER_COMMIT_SQL = f"""
SELECT 'ad-top3' AS group_id, p.topic, p."partition",
       greatest(p.start_offset, coalesce(max(l."offset") + 1, p.start_offset)) AS next_offset
FROM (SELECT topic, "partition", start_offset FROM ({RESUME_POSITIONS_SQL})
      WHERE group_id = 'ad-top3' AND topic = 'ad_clicks') p
LEFT JOIN click_log l
  ON l.topic = p.topic AND l."partition" = p."partition" AND l."offset" >= p.start_offset
GROUP BY p.topic, p."partition", p.start_offset
"""

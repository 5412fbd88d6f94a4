"""Queries over queued number slices."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from clickpulse.operators import sums
from clickpulse.sources.tables import read_table


def _numbers(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "queued_numbers")


def batch_sums(spark: SparkSession, base_dir: str) -> DataFrame:
    """One sum per batch of queued numbers (null when all its values are null)."""
    return sums.batch_sums(_numbers(spark, base_dir))


def mergeable_sum(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per-batch sum and non-null count from per-partition partial states merged after a shuffle."""
    return sums.mergeable_sums(_numbers(spark, base_dir))


OBSERVED_SCHEMA = T.StructType(
    [T.StructField("row_count", T.LongType(), False), T.StructField("total", T.LongType(), False)]
)


def observed_side_sum(spark: SparkSession, base_dir: str) -> DataFrame:
    """Row count of a full scan, with ``sum(value)`` observed during that scan.

    The two numbers come back to the driver as the action's result and its
    observed metric; the one-row answer is built from them.
    """
    row_count, total = sums.observed_sum(_numbers(spark, base_dir))
    return spark.createDataFrame([(row_count, total)], OBSERVED_SCHEMA)


BATCH_SUMS_SQL = "SELECT batch_id, CAST(sum(value) AS BIGINT) AS total FROM queued_numbers GROUP BY 1"

MERGEABLE_SUM_SQL = (
    "SELECT batch_id, CAST(sum(value) AS BIGINT) AS total, count(value) AS value_count "
    "FROM queued_numbers GROUP BY 1"
)

OBSERVED_SIDE_SUM_SQL = (
    "SELECT count(*) AS row_count, CAST(coalesce(sum(value), 0) AS BIGINT) AS total FROM queued_numbers"
)

QUEUE_REPLAY_SCAN_SQL = """
SELECT entry_id, batch_id, CAST(dense_rank() OVER (ORDER BY batch_id) - 1 AS BIGINT) AS micro_batch, value
FROM queued_numbers
"""

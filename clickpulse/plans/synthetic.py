"""Synthetic traffic drawn from the stored city catalogue."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clickpulse.operators import clicks, synthetic
from clickpulse.sources.tables import read_table

DEFAULT_SEED = 42
# 2024-03-04 00:00:00 UTC in epoch milliseconds.
DEFAULT_START_MS = 1_709_510_400_000


def stored_message_count(spark: SparkSession, base_dir: str) -> int:
    """Number of rows of the stored click log (a Parquet metadata count)."""
    return read_table(spark, base_dir, "click_log").count()


def weighted_city_assign(
    spark: SparkSession, base_dir: str, n: int | None = None, seed: int = DEFAULT_SEED
) -> DataFrame:
    """``n`` rows with cities drawn by weight; ``n`` defaults to the size of
    the stored click log, so generated volume follows the real traffic."""
    rows = stored_message_count(spark, base_dir) if n is None else n
    return synthetic.weighted_cities(spark, read_table(spark, base_dir, "city_info"), rows, seed)


def synthetic_clicks(
    spark: SparkSession,
    base_dir: str,
    n: int | None = None,
    seed: int = DEFAULT_SEED,
    start_ms: int = DEFAULT_START_MS,
) -> DataFrame:
    """A typed click table as large as the stored log (or ``n`` rows)."""
    rows = stored_message_count(spark, base_dir) if n is None else n
    return synthetic.synthetic_clicks(spark, read_table(spark, base_dir, "city_info"), rows, seed, start_ms)


def synthetic_click_lines(
    spark: SparkSession,
    base_dir: str,
    n: int = 1_000_000,
    seed: int = DEFAULT_SEED,
    start_ms: int = DEFAULT_START_MS,
) -> DataFrame:
    """``(seq, line)`` wire lines of ``n`` synthetic clicks."""
    typed = synthetic.synthetic_clicks(spark, read_table(spark, base_dir, "city_info"), n, seed, start_ms)
    return clicks.render_lines(typed, keys=["seq"])

"""How late clicks arrive: broker time minus click time, in buckets."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickpulse.functions import time as tf

# Upper bounds (exclusive, milliseconds) and labels of the delay buckets, in order.
DELAY_BUCKETS = [
    (1_000, "under_1s"),
    (60_000, "1s_to_1m"),
    (3_600_000, "1m_to_1h"),
    (21_600_000, "1h_to_6h"),
    (86_400_000, "6h_to_1d"),
    (259_200_000, "1d_to_3d"),
]
OVER_LAST = "3d_or_more"
NEGATIVE = "negative"


def delay_bucket(delay_ms) -> F.Column:
    """Label of the delay bucket holding ``delay_ms``."""
    bucket = F.when(delay_ms < 0, F.lit(NEGATIVE))
    for bound, label in DELAY_BUCKETS:
        bucket = bucket.when(delay_ms < bound, F.lit(label))
    return bucket.otherwise(F.lit(OVER_LAST))


def late_click_report(clicks: DataFrame, tz: str = "UTC") -> DataFrame:
    """Clicks per click day and arrival-delay bucket, with the largest delay seen.

    ``clicks`` needs ``arrival_ms`` (broker time) and ``ts_ms`` (click time).
    A delay too long for BIGINT counts as the longest it holds.
    A two-phase aggregate: each task pre-counts its rows per day and bucket.
    """
    delay = F.coalesce(F.try_subtract("arrival_ms", "ts_ms"), F.when(F.col("arrival_ms").isNotNull(), F.lit(2**63 - 1)))
    return (
        clicks.select(tf.day_label("ts_ms", tz).alias("day"), delay_bucket(delay).alias("delay_bucket"), delay.alias("_d"))
        .groupBy("day", "delay_bucket")
        .agg(F.count(F.lit(1)).alias("clicks"), F.max("_d").alias("max_delay_ms"))
    )

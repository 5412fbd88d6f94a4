"""Ad-click queries over a stored message log.

Each function reads the tables it needs under ``base_dir`` and returns a
DataFrame; nothing is collected. Counting queries project the typed clicks to
the few columns they use before deduplicating messages, so the dedup shuffle
carries only the message key and those columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickpulse.config import cut_lineage, new_run_dir
from clickpulse.functions import time as tf
from clickpulse.functions.tasks import tasks_for
from clickpulse.operators import batches, clicks, delays, ranking, trends
from clickpulse.sources.messages import MESSAGE_KEY, decode_messages, distinct_messages
from clickpulse.sources.tables import read_table
from clickpulse.streaming.sinks import VersionedStore


def _log(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "click_log")


def accepted_clicks(spark: SparkSession, base_dir: str, columns: list[str] | None = None) -> DataFrame:
    """Typed clicks, one per accepted distinct message, with the message key
    and ``columns`` (default: all click fields)."""
    return clicks.parse_clicks(_log(spark, base_dir), columns)


def message_decode(spark: SparkSession, base_dir: str) -> DataFrame:
    """The topic as text key and value with message metadata, one row per message."""
    return distinct_messages(decode_messages(_log(spark, base_dir)))


def redelivery_dedup(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exactly-once view of the log: redelivered copies collapse into one row."""
    return distinct_messages(_log(spark, base_dir))


def click_parse(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typed clicks ``(topic, partition, offset, ts_ms, area, city, user_id, ad_id)``, one per accepted distinct message."""
    return accepted_clicks(spark, base_dir)


def click_rejects(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quarantine rows ``(topic, partition, offset, value, reason)`` of distinct messages that fail parsing."""
    return clicks.reject_clicks(_log(spark, base_dir))


def click_enrich(spark: SparkSession, base_dir: str, tz: str = "UTC") -> DataFrame:
    """Typed clicks plus ``event_time`` and ``day``/``minute``/``hm`` labels in ``tz``."""
    return clicks.enrich_clicks(accepted_clicks(spark, base_dir), tz)


def click_render_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each typed click rendered back into its five-field wire line."""
    return clicks.render_lines(accepted_clicks(spark, base_dir))


def daily_ad_clicks(spark: SparkSession, base_dir: str, tz: str = "UTC") -> DataFrame:
    """Clicks per day (in ``tz``), area and ad over the whole log; late clicks count toward their own day."""
    return ranking.daily_counts(accepted_clicks(spark, base_dir, ["ts_ms", "area", "ad_id"]), tz)


def ad_ranking(spark: SparkSession, base_dir: str, tz: str = "UTC") -> DataFrame:
    """Every ad of each day and area with ``rnk`` (most clicks first, ties by ad id)."""
    return ranking.rank_ads(daily_ad_clicks(spark, base_dir, tz))


def top_ads(spark: SparkSession, base_dir: str, n: int = 3, tz: str = "UTC") -> DataFrame:
    """The ``n`` best-ranked ads of each day and area."""
    return ranking.top_ads(daily_ad_clicks(spark, base_dir, tz), n)


def first_areas(spark: SparkSession, base_dir: str, n: int = 3, tz: str = "UTC") -> DataFrame:
    """For each day, the full rankings of its first ``n`` areas by name."""
    return ranking.first_areas(ad_ranking(spark, base_dir, tz), n)


def daily_area_report(spark: SparkSession, base_dir: str, n: int = 3, tz: str = "UTC") -> DataFrame:
    """Per day, a map from area to its ranked top-``n`` ``(ad_id, clicks)`` list."""
    return ranking.area_report(top_ads(spark, base_dir, n, tz))


def top_ads_payloads(spark: SparkSession, base_dir: str, n: int = 3, tz: str = "UTC") -> DataFrame:
    """Per day and area, the top-``n`` ranking as a compact JSON payload keyed ``top_ads:<day>``."""
    return ranking.payloads(top_ads(spark, base_dir, n, tz))


def daily_report_json(spark: SparkSession, base_dir: str, n: int = 3, tz: str = "UTC") -> DataFrame:
    """Per day, one JSON document holding every area's top-``n`` payload."""
    return ranking.daily_documents(top_ads_payloads(spark, base_dir, n, tz))


def ranking_store_upsert(spark: SparkSession, base_dir: str, n: int = 3, tz: str = "UTC") -> DataFrame:
    """The ranking store after merging fresh per-area payloads into it.

    The merged store is written as a version of its own, which readers see
    once it is complete. The log is ranked once, before the merge.
    """
    fresh = top_ads_payloads(spark, base_dir, n, tz).select(
        "store_key", F.col("area").alias("field"), "payload"
    )
    store = VersionedStore(spark, new_run_dir(spark, "ranking_store"))
    store.write(ranking.merge_store(read_table(spark, base_dir, "ranking_store"), cut_lineage(fresh)), 0)
    return store.read()


def ad_minute_clicks(spark: SparkSession, base_dir: str, tz: str = "UTC") -> DataFrame:
    """Clicks per ad and minute label (in ``tz``) across all areas."""
    return trends.minute_counts(accepted_clicks(spark, base_dir, ["ts_ms", "ad_id"]), tz)


def ad_minute_series(spark: SparkSession, base_dir: str, tz: str = "UTC") -> DataFrame:
    """Per ad, its ``(minute, clicks)`` entries in minute order."""
    return trends.minute_series(ad_minute_clicks(spark, base_dir, tz))


def ad_hour_trend(spark: SparkSession, base_dir: str, tz: str = "UTC") -> DataFrame:
    """Clicks per ad and minute inside sliding one-hour windows that start every ten minutes."""
    return trends.hour_trend(accepted_clicks(spark, base_dir, ["ts_ms", "ad_id"]), tz, tasks=tasks_for(_log(spark, base_dir)))


def _clicks_with_arrival(spark: SparkSession, base_dir: str) -> DataFrame:
    """Accepted distinct clicks with the broker time of their message in ms."""
    log = _log(spark, base_dir)
    typed = clicks.classify_messages(log, keep=["timestamp"])
    # Copies of a message share their broker time, so this still keeps one row per message.
    arrival = tf.timestamp_to_millis("timestamp").alias("arrival_ms")
    return clicks.one_per_message(clicks.split_outcomes(typed, [*MESSAGE_KEY, arrival], ["ts_ms", "area", "ad_id"]), log)


def late_click_report(spark: SparkSession, base_dir: str, tz: str = "UTC") -> DataFrame:
    """Accepted clicks per click day and arrival-delay bucket."""
    return delays.late_click_report(_clicks_with_arrival(spark, base_dir), tz)


def ad_click_users(spark: SparkSession, base_dir: str, tz: str = "UTC") -> DataFrame:
    """Distinct users and clicks per day, area and ad."""
    return ranking.daily_users(accepted_clicks(spark, base_dir, ["ts_ms", "area", "ad_id", "user_id"]), tz)


def ad_reach_over_days(spark: SparkSession, base_dir: str, tz: str = "UTC") -> DataFrame:
    """Per area and ad: active days, clicks and estimated distinct users over
    all days, from mergeable daily user sketches."""
    clicks_df = accepted_clicks(spark, base_dir, ["ts_ms", "area", "ad_id", "user_id"])
    return ranking.reach_over_days(ranking.daily_reach_sketches(clicks_df, tz))


def daily_restatement_job(spark: SparkSession, base_dir: str, n: int = 3, tz: str = "UTC") -> DataFrame:
    """Top ads per day and area as known at the day's end and as known now, to see which rankings need correcting."""
    return ranking.restated_ranks(_clicks_with_arrival(spark, base_dir), n, tz)


def batch_click_increments(
    spark: SparkSession, base_dir: str, tz: str = "UTC", batch_ms: int = 5000, chunk_ms: int | None = None
) -> DataFrame:
    """Clicks each five-second arrival batch (broker time) adds per click day, area and ad."""
    return batches.batch_increments(_clicks_with_arrival(spark, base_dir), tz, batch_ms, tasks_for(_log(spark, base_dir)), chunk_ms)


def per_batch_top_ads(
    spark: SparkSession, base_dir: str, n: int = 3, tz: str = "UTC", batch_ms: int = 5000
) -> DataFrame:
    """The top ``n`` a micro-batched ranking publishes after each arrival batch for the days and areas it touched."""
    increments = batch_click_increments(spark, base_dir, tz, batch_ms, batches.CHUNK_MS)
    return batches.published_rankings(increments, n)


# Expected-result SQL (DuckDB dialect) stating what the click queries return, over
# the stored tables registered as views under their own names. Tests compare
# the Spark queries with these.

ACCEPTED_CLICKS_SQL = """
WITH msg AS (
  SELECT topic, "partition", "offset", broker_ts, try(decode(raw)) AS line
  FROM (SELECT topic, "partition", "offset", any_value("timestamp") AS broker_ts,
               any_value(value) AS raw
        FROM click_log GROUP BY topic, "partition", "offset")
), split_lines AS (
  SELECT *, string_split(rtrim(line, ','), ',') AS f FROM msg WHERE line IS NOT NULL
), typed AS (
  SELECT topic, "partition", "offset", broker_ts,
         CASE WHEN regexp_full_match(f[1], '[+-]?[0-9]+') THEN try_cast(f[1] AS BIGINT) END AS ts_ms,
         f[2] AS area, f[3] AS city, f[4] AS user_id, f[5] AS ad_id, len(f) AS n_fields
  FROM split_lines
)
SELECT topic, "partition", "offset", broker_ts, ts_ms, area, city, user_id, ad_id,
       CASE WHEN ts_ms BETWEEN -62135596800000 AND 253402300799999
            THEN strftime(make_timestamp(ts_ms * 1000), '%Y-%m-%d %H:%M') END AS minute
FROM typed WHERE n_fields >= 5 AND ts_ms IS NOT NULL
"""

CLICK_PARSE_SQL = f"""
SELECT topic, "partition", "offset", ts_ms, area, city, user_id, ad_id
FROM ({ACCEPTED_CLICKS_SQL})
"""

DAILY_AD_CLICKS_SQL = f"""
SELECT left(minute, 10) AS day, area, ad_id, count(*) AS clicks
FROM ({ACCEPTED_CLICKS_SQL}) GROUP BY 1, 2, 3
"""

AD_RANKING_SQL = f"""
SELECT day, area, ad_id, clicks,
       CAST(row_number() OVER (PARTITION BY day, area ORDER BY clicks DESC, ad_id) AS BIGINT) AS rnk
FROM ({DAILY_AD_CLICKS_SQL})
"""

TOP_ADS_SQL = f"SELECT * FROM ({AD_RANKING_SQL}) WHERE rnk <= 3"

FIRST_AREAS_SQL = f"""
SELECT r.* FROM ({AD_RANKING_SQL}) r
JOIN (SELECT day, area, row_number() OVER (PARTITION BY day ORDER BY area) AS k
      FROM (SELECT DISTINCT day, area FROM ({AD_RANKING_SQL}))) a
  ON r.day IS NOT DISTINCT FROM a.day AND r.area = a.area AND a.k <= 3
"""

TOP_ADS_PAYLOADS_SQL = f"""
SELECT 'top_ads:' || day AS store_key, day, area,
       '{{' || string_agg(to_json(ad_id) || ':' || clicks, ',' ORDER BY rnk) || '}}' AS payload
FROM ({TOP_ADS_SQL}) GROUP BY day, area
"""

DAILY_REPORT_JSON_SQL = f"""
SELECT 'top_ads:' || day AS store_key, day,
       '{{' || string_agg(to_json(area) || ':' || payload, ',' ORDER BY area) || '}}' AS payload
FROM ({TOP_ADS_PAYLOADS_SQL}) GROUP BY day
"""

AD_MINUTE_CLICKS_SQL = f"""
SELECT ad_id, minute, count(*) AS clicks FROM ({ACCEPTED_CLICKS_SQL}) GROUP BY 1, 2
"""

AD_HOUR_TREND_SQL = f"""
SELECT (ts_ms // 600000 - i) * 600000 AS window_start_ms,
       (ts_ms // 600000 - i) * 600000 + 3600000 AS window_end_ms,
       ad_id, minute, count(*) AS clicks
FROM ({ACCEPTED_CLICKS_SQL}), range(6) AS r(i)
GROUP BY 1, 2, 3, 4
"""

BATCH_CLICK_INCREMENTS_SQL = f"""
SELECT (epoch_us(broker_ts) // 1000) // 5000 * 5000 AS batch_start_ms,
       left(minute, 10) AS day, area, ad_id, count(*) AS clicks
FROM ({ACCEPTED_CLICKS_SQL}) GROUP BY 1, 2, 3, 4
"""

CLICK_RENDER_LINES_SQL = f"""
SELECT topic, "partition", "offset",
       CAST(ts_ms AS VARCHAR) || ',' || area || ',' || city || ',' || user_id || ',' || ad_id AS line
FROM ({ACCEPTED_CLICKS_SQL})
"""

REDELIVERY_DEDUP_SQL = """
SELECT DISTINCT topic, "partition", "offset", "timestamp", key, value FROM click_log
"""

PER_BATCH_TOP_ADS_SQL = f"""
WITH inc AS ({BATCH_CLICK_INCREMENTS_SQL}),
touched AS (SELECT DISTINCT batch_start_ms, day, area FROM inc),
cumulative AS (
  SELECT t.batch_start_ms, t.day, t.area, i.ad_id, sum(i.clicks) AS clicks
  FROM touched t JOIN inc i
    ON i.day IS NOT DISTINCT FROM t.day AND i.area = t.area AND i.batch_start_ms <= t.batch_start_ms
  GROUP BY 1, 2, 3, 4)
SELECT * FROM (
  SELECT batch_start_ms, day, area, ad_id, CAST(clicks AS BIGINT) AS clicks,
         CAST(row_number() OVER (PARTITION BY batch_start_ms, day, area ORDER BY clicks DESC, ad_id) AS BIGINT) AS rnk
  FROM cumulative)
WHERE rnk <= 3
"""

CLICK_ENRICH_SQL = f"""
SELECT topic, "partition", "offset", ts_ms, area, city, user_id, ad_id,
       CASE WHEN minute IS NOT NULL THEN make_timestamp(ts_ms * 1000) END AS event_time,
       left(minute, 10) AS day, minute, right(minute, 5) AS hm
FROM ({ACCEPTED_CLICKS_SQL})
"""

AD_MINUTE_SERIES_SQL = f"""
SELECT ad_id, list({{'minute': minute, 'clicks': clicks}} ORDER BY minute) AS series
FROM ({AD_MINUTE_CLICKS_SQL}) GROUP BY ad_id
"""

LATE_CLICK_REPORT_SQL = f"""
SELECT left(minute, 10) AS day,
       CASE WHEN d < 0 THEN 'negative' WHEN d < 1000 THEN 'under_1s' WHEN d < 60000 THEN '1s_to_1m'
            WHEN d < 3600000 THEN '1m_to_1h' WHEN d < 21600000 THEN '1h_to_6h'
            WHEN d < 86400000 THEN '6h_to_1d' WHEN d < 259200000 THEN '1d_to_3d' ELSE '3d_or_more' END AS delay_bucket,
       count(*) AS clicks, max(d) AS max_delay_ms
FROM (SELECT *, epoch_us(broker_ts) // 1000 - ts_ms AS d FROM ({ACCEPTED_CLICKS_SQL}))
GROUP BY 1, 2
"""

AD_CLICK_USERS_SQL = f"""
SELECT left(minute, 10) AS day, area, ad_id, count(DISTINCT user_id) AS users, count(*) AS clicks
FROM ({ACCEPTED_CLICKS_SQL}) GROUP BY 1, 2, 3
"""

DAILY_RESTATEMENTS_SQL = f"""
WITH counts AS (
  SELECT strftime(make_timestamp(ts_ms * 1000), '%Y-%m-%d') AS day, area, ad_id,
         count(*) FILTER (broker_ts < date_trunc('day', make_timestamp(ts_ms * 1000)) + INTERVAL 1 DAY) AS closing_clicks,
         count(*) AS final_clicks
  FROM ({ACCEPTED_CLICKS_SQL}) WHERE ts_ms BETWEEN -62135596800000 AND 253402300799999
  GROUP BY 1, 2, 3)
SELECT day, area, ad_id, closing_clicks,
       CASE WHEN closing_clicks > 0 THEN row_number() OVER (PARTITION BY day, area ORDER BY closing_clicks DESC, ad_id) END AS closing_rnk,
       final_clicks, row_number() OVER (PARTITION BY day, area ORDER BY final_clicks DESC, ad_id) AS final_rnk
FROM counts QUALIFY closing_rnk <= 3 OR final_rnk <= 3
"""

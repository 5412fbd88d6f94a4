"""Reviews of the click log: repeats, cities, bursts, shared audiences and store repairs.

Jobs that sort rows into two tables write both under ``root`` (a fresh folder
under ``spark.checkpoint.dir`` by default) and return the main one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickpulse.config import new_run_dir, saved_table
from clickpulse.operators import audience, cities, repeats, store_repair, trends
from clickpulse.operators.clicks import CLICK_COLUMNS, parse_clicks
from clickpulse.plans.clicks import ACCEPTED_CLICKS_SQL, BATCH_CLICK_INCREMENTS_SQL, accepted_clicks, batch_click_increments
from clickpulse.sources.messages import MESSAGE_KEY
from clickpulse.sources.tables import read_table
from clickpulse.streaming.sinks import VersionedStore
from clickpulse.streaming.update_store import UpdateStore

TYPED_CLICK = [*MESSAGE_KEY, *CLICK_COLUMNS]


def repeat_click_filter_job(spark: SparkSession, base_dir: str, gap_ms: int = 60_000, root: str | None = None) -> DataFrame:
    """Clicks without quick repeats by the same user on the same ad; the repeats go to ``<root>/repeats``."""
    root = root or new_run_dir(spark, "repeat_clicks")
    clicks = parse_clicks(read_table(spark, base_dir, "click_log"), dedup=False)
    marked = saved_table(repeats.mark_repeats(clicks, gap_ms), f"{root}/marked")
    saved_table(marked.where("is_repeat").select(*TYPED_CLICK), f"{root}/repeats")
    return marked.where("not is_repeat").select(*TYPED_CLICK)


def city_conform_job(spark: SparkSession, base_dir: str, root: str | None = None) -> DataFrame:
    """Clicks with the city and area names of the catalogue; those from unknown cities go to ``<root>/unknown_cities``."""
    root = root or new_run_dir(spark, "conformed_cities")
    conformed = cities.conform_cities(accepted_clicks(spark, base_dir), read_table(spark, base_dir, "city_info"))
    conformed = saved_table(conformed, f"{root}/conformed")
    saved_table(conformed.where("official is null").select(*TYPED_CLICK), f"{root}/unknown_cities")
    return conformed.where("official is not null").select(*MESSAGE_KEY, "ts_ms", "official.area", "official.city_name", "user_id", "ad_id")


def ad_burst_alert_job(spark: SparkSession, base_dir: str, factor: float = 5, min_clicks: int = 20, root: str | None = None) -> DataFrame:
    """Clicks per ad and ten minutes against the day before; sudden bursts go to ``<root>/alerts``."""
    root = root or new_run_dir(spark, "ad_bursts")
    slots = saved_table(trends.slot_bursts(accepted_clicks(spark, base_dir, ["ts_ms", "ad_id"]), factor, min_clicks), f"{root}/slots")
    saved_table(slots.where("burst"), f"{root}/alerts")
    return slots


def click_update_compaction_job(spark: SparkSession, base_dir: str, root: str | None = None) -> DataFrame:
    """Click updates of all batches, merged by hour and day as they age, so that totals don't read every update ever made."""
    increments = batch_click_increments(spark, base_dir)
    start = F.col("batch_start_ms")
    store = UpdateStore(spark, root or new_run_dir(spark, "click_updates"), ["day", "area", "ad_id"])
    store.add(increments.select(start.alias("block_start_ms"), (start + 5000).alias("block_end_ms"), "day", "area", "ad_id", "clicks"))
    store.compact()
    return store.read()


def ad_audience_overlap_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pairs of ads that reach the same users, with the size of both audiences and of what they share."""
    clicks = parse_clicks(read_table(spark, base_dir, "click_log"), ["user_id", "ad_id"], dedup=False)
    members = saved_table(clicks.select("user_id", "ad_id").distinct(), f"{new_run_dir(spark, 'audiences')}/members")
    return audience.audience_overlap(members)


def ranking_store_repair_job(spark: SparkSession, base_dir: str, root: str | None = None) -> DataFrame:
    """The ranking store with each area's own ranking in place of whole reports.

    The repaired rows are written as a new version of the store under
    ``<root>/store``. Reports that lack their row's area go to ``<root>/quarantine`` unchanged.
    """
    root = root or new_run_dir(spark, "store_repair")
    stored = read_table(spark, base_dir, "ranking_store")
    checked = saved_table(store_repair.repair_store(stored), f"{root}/checked")
    lost = F.col("repaired.legacy") & F.col("repaired.payload").isNull()
    saved_table(checked.where(lost).select(*stored.columns), f"{root}/quarantine")
    legacy = F.col("repaired.legacy")
    repaired = checked.where(~lost).select(
        "store_key",
        "field",
        F.when(legacy, F.col("repaired.payload")).otherwise(F.col("payload")).alias("payload"),
        F.when(legacy, F.current_timestamp()).otherwise(F.col("updated_at")).alias("updated_at"),
    )
    store = VersionedStore(spark, f"{root}/store")
    store.write(repaired, 0)
    return store.read()


# Expected-result SQL (DuckDB dialect).

FIRST_CLICKS_SQL = f"""
SELECT topic, "partition", "offset", ts_ms, area, city, user_id, ad_id
FROM (SELECT *, lag(ts_ms) OVER (PARTITION BY user_id, ad_id ORDER BY ts_ms, topic, "partition", "offset") AS before
      FROM ({ACCEPTED_CLICKS_SQL}))
WHERE before IS NULL OR ts_ms::HUGEINT - before >= 60000
"""

CONFORMED_CITIES_SQL = f"""
WITH cities AS (SELECT DISTINCT city_name, area, lower(trim(nfc_normalize(city_name))) AS normal FROM city_info)
SELECT k.topic, k."partition", k."offset", k.ts_ms, c.area, c.city_name, k.user_id, k.ad_id
FROM ({ACCEPTED_CLICKS_SQL}) k JOIN cities c ON c.normal = lower(trim(nfc_normalize(k.city), E' \\t\\r\\n'))
QUALIFY row_number() OVER (PARTITION BY topic, "partition", "offset" ORDER BY k.city <> c.city_name, c.city_name) = 1
"""

AD_BURSTS_SQL = f"""
WITH slots AS (
  SELECT ad_id, ts_ms - ((ts_ms % 600000) + 600000) % 600000 AS slot_start_ms, count(*) AS clicks
  FROM ({ACCEPTED_CLICKS_SQL}) GROUP BY 1, 2)
SELECT *, clicks >= 20 AND 144 * clicks >= 5 * prior_clicks AS burst
FROM (SELECT *, coalesce(sum(clicks) OVER (PARTITION BY ad_id ORDER BY slot_start_ms
                                           RANGE BETWEEN 86400000 PRECEDING AND 1 PRECEDING), 0)::BIGINT AS prior_clicks
      FROM slots)
"""

AUDIENCE_OVERLAPS_SQL = f"""
WITH members AS (SELECT DISTINCT user_id, ad_id FROM ({ACCEPTED_CLICKS_SQL})),
     sizes AS (SELECT ad_id, count(*) AS users FROM members GROUP BY 1),
     pairs AS (SELECT a.ad_id AS ad_a, b.ad_id AS ad_b, count(*) AS shared_users
               FROM members a JOIN members b ON a.user_id = b.user_id AND a.ad_id < b.ad_id GROUP BY 1, 2)
SELECT ad_a, ad_b, shared_users, a.users AS users_a, b.users AS users_b,
       shared_users / (a.users + b.users - shared_users) AS overlap
FROM pairs JOIN sizes a ON a.ad_id = ad_a JOIN sizes b ON b.ad_id = ad_b
"""

COMPACTED_UPDATES_SQL = f"""
WITH updates AS ({BATCH_CLICK_INCREMENTS_SQL}), newest AS (SELECT max(batch_start_ms) AS last_start FROM updates),
     sized AS (SELECT u.*, CASE WHEN batch_start_ms // 86400000 < last_start // 86400000 THEN 86400000
                                WHEN batch_start_ms // 3600000 < last_start // 3600000 THEN 3600000 ELSE 5000 END AS size
               FROM updates u, newest)
SELECT batch_start_ms // size * size AS block_start_ms, batch_start_ms // size * size + size AS block_end_ms,
       day, area, ad_id, sum(clicks)::BIGINT AS clicks
FROM sized GROUP BY ALL
"""

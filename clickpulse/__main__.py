"""Command line: run one query or job over stored tables and write its result.

    python -m clickpulse top_ads /data/tables /data/out/top_ads --param n=5
    python -m clickpulse --list

The session comes from ``SparkSession.builder.getOrCreate()``, so the usual
``spark-submit`` options and ``spark-defaults.conf`` apply (streaming jobs keep
their checkpoints under ``spark.checkpoint.dir``). Parameters are passed as
``name=value``; integers are converted.
"""

from __future__ import annotations

import argparse
import sys
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from clickpulse.plans import clicks, numbers, offsets, reviews, synthetic, words
from clickpulse.streaming import click_jobs, word_jobs

RUNNABLE: dict[str, Callable[..., DataFrame]] = {
    # click analytics
    "click_parse": clicks.click_parse,
    "click_rejects": clicks.click_rejects,
    "click_enrich": clicks.click_enrich,
    "click_render_lines": clicks.click_render_lines,
    "message_decode": clicks.message_decode,
    "redelivery_dedup": clicks.redelivery_dedup,
    "daily_ad_clicks": clicks.daily_ad_clicks,
    "ad_ranking": clicks.ad_ranking,
    "top_ads": clicks.top_ads,
    "first_areas": clicks.first_areas,
    "daily_area_report": clicks.daily_area_report,
    "top_ads_payloads": clicks.top_ads_payloads,
    "daily_report_json": clicks.daily_report_json,
    "ranking_store_upsert": clicks.ranking_store_upsert,
    "ad_minute_clicks": clicks.ad_minute_clicks,
    "ad_minute_series": clicks.ad_minute_series,
    "ad_hour_trend": clicks.ad_hour_trend,
    "batch_click_increments": clicks.batch_click_increments,
    "per_batch_top_ads": clicks.per_batch_top_ads,
    "late_click_report": clicks.late_click_report,
    "ad_click_users": clicks.ad_click_users,
    "ad_reach_over_days": clicks.ad_reach_over_days,
    "daily_restatement_job": clicks.daily_restatement_job,
    "repeat_click_filter_job": reviews.repeat_click_filter_job,
    "city_conform_job": reviews.city_conform_job,
    "ad_burst_alert_job": reviews.ad_burst_alert_job,
    "click_update_compaction_job": reviews.click_update_compaction_job,
    "ad_audience_overlap_job": reviews.ad_audience_overlap_job,
    "ranking_store_repair_job": reviews.ranking_store_repair_job,
    # text lines
    "line_tokens": words.line_tokens,
    "batch_word_counts": words.batch_word_counts,
    "running_word_counts": words.running_word_counts,
    "tumbling_word_counts": words.tumbling_word_counts,
    "sliding_word_counts": words.sliding_word_counts,
    "console_preview": words.console_preview,
    "directory_line_scan": words.directory_line_scan,
    "socket_line_scan": words.socket_line_scan,
    # numbers and offsets
    "batch_sums": numbers.batch_sums,
    "mergeable_sum": numbers.mergeable_sum,
    "observed_side_sum": numbers.observed_side_sum,
    "offset_ranges": offsets.offset_ranges,
    "missing_offset_ranges": offsets.missing_offset_ranges,
    "commit_delay_job": offsets.commit_delay_job,
    "offset_ledger_positions": offsets.offset_ledger_positions,
    "resume_positions": offsets.resume_positions,
    "consumer_lag": offsets.consumer_lag,
    "read_from_offsets": offsets.read_from_offsets,
    "offset_ledger_commit": offsets.offset_ledger_commit,
    # synthetic traffic
    "synthetic_clicks": synthetic.synthetic_clicks,
    "weighted_city_assign": synthetic.weighted_city_assign,
    # streaming jobs
    "daily_top_ads_job": click_jobs.daily_top_ads_job,
    "hour_trend_job": click_jobs.hour_trend_job,
    "click_table_ingest_job": click_jobs.click_table_ingest_job,
    "managed_offset_read_job": click_jobs.managed_offset_read_job,
    "click_traffic_publish_job": click_jobs.click_traffic_publish_job,
    "watermarked_daily_ad_clicks": click_jobs.watermarked_daily_ad_clicks,
    "recoverable_word_count_job": word_jobs.recoverable_word_count_job,
    "restart_running_counts": word_jobs.restart_running_counts,
    "file_word_count_job": word_jobs.file_word_count_job,
    "socket_word_count_job": word_jobs.socket_word_count_job,
    "sliding_word_count_job": word_jobs.sliding_word_count_job,
    "marker_stop_word_count_job": word_jobs.marker_stop_word_count_job,
    "custom_source_word_count_job": word_jobs.custom_source_word_count_job,
    "custom_source_scan": word_jobs.custom_source_scan,
    "custom_state_totals": word_jobs.custom_state_totals,
    "queue_replay_scan": word_jobs.queue_replay_scan,
    "queue_sum_job": word_jobs.queue_sum_job,
    "per_row_sink": word_jobs.per_row_sink,
}


def _value(text: str):
    try:
        return int(text)
    except ValueError:
        return text


def main(argv: list[str] | None = None) -> int:
    """Parse arguments, run the named query or job, write its result; returns the exit code."""
    parser = argparse.ArgumentParser(prog="python -m clickpulse", description=__doc__.splitlines()[0])
    parser.add_argument("name", nargs="?", help="query or job to run")
    parser.add_argument("base_dir", nargs="?", help="folder holding the stored tables")
    parser.add_argument("output", nargs="?", help="where to write the result as Parquet")
    parser.add_argument("--param", action="append", default=[], help="extra parameter name=value")
    parser.add_argument("--list", action="store_true", help="list the runnable names")
    args = parser.parse_args(argv)
    if args.list or not args.name:
        print("\n".join(sorted(RUNNABLE)))
        return 0
    if args.name not in RUNNABLE or not args.base_dir or not args.output:
        parser.error("give a known name, a base folder and an output folder (see --list)")
    params = dict(p.split("=", 1) for p in args.param)
    spark = SparkSession.builder.appName(f"clickpulse-{args.name}").getOrCreate()
    result = RUNNABLE[args.name](spark, args.base_dir, **{k: _value(v) for k, v in params.items()})
    result.write.mode("overwrite").parquet(args.output)
    return 0


if __name__ == "__main__":
    sys.exit(main())

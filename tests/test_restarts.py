"""Jobs that stop and start again, and clicks at the ends of the time range."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F
from clickpulse.sources.tables import CLICK_LOG, stream_files
from clickpulse.streaming.runs import create_marker, run_until_marker

NOON = dt.datetime(2024, 3, 4, 12, tzinfo=dt.timezone.utc)
COMMITS = "commit_id bigint, group_id string, topic string, partition int, next_offset bigint, batch_id bigint, committed_at timestamp"


def message(partition, offset, line="x"):
    return ("t", partition, offset, NOON, None, line.encode())


def test_a_marker_stops_a_busy_job_with_input_left(spark, tmp_path):
    for k in range(12):
        spark.createDataFrame([message(0, k)], CLICK_LOG).write.parquet(f"{tmp_path}/log/{k:02}")
    stream = stream_files(spark, f"{tmp_path}/log/*", CLICK_LOG, max_files_per_trigger=1)
    seen = []

    def slow(batch, epoch):
        batch.count()
        spark.range(1).select(F.expr("java_method('java.lang.Thread', 'sleep', 700L)")).collect()
        seen.append(epoch)

    create_marker(spark, f"{tmp_path}/stop")
    run_until_marker(spark, stream.writeStream.foreachBatch(slow), f"{tmp_path}/ckpt", f"{tmp_path}/stop", 1.0, "0 seconds")
    assert len(seen) < 12

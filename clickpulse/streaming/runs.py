"""Running streaming queries: to the end of the input, or until a stop marker."""

from __future__ import annotations

import ast
import json
import time
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from clickpulse.config import new_run_dir


@dataclass(frozen=True)
class JobPaths:
    """Folders of one job run: checkpoints per query and output tables."""

    root: str

    def checkpoint(self, query: str) -> str:
        """One checkpoint location per query; queries never share one."""
        return f"{self.root}/checkpoints/{query}"

    def table(self, name: str) -> str:
        return f"{self.root}/tables/{name}"

    def landing(self, name: str) -> str:
        return f"{self.root}/landing/{name}"


def job_paths(spark: SparkSession, job: str, root: str | None = None) -> JobPaths:
    """Paths under ``root``, or under a fresh folder in the checkpoint root."""
    return JobPaths(root.rstrip("/") if root else new_run_dir(spark, job))


def start(writer: DataStreamWriter, checkpoint: str, name: str | None = None) -> StreamingQuery:
    """Start ``writer`` with its checkpoint location (and an optional query name)."""
    w = writer.option("checkpointLocation", checkpoint)
    if name:
        w = w.queryName(name)
    return w.start()


def run_available(writer: DataStreamWriter, checkpoint: str) -> StreamingQuery:
    """Process everything available now (possibly in several micro-batches), then stop."""
    query = start(writer.trigger(availableNow=True), checkpoint)
    query.awaitTermination()
    failure = query.exception()
    if failure is not None:
        raise failure
    return query


def run_all_available(runs: list[tuple[DataStreamWriter, str]]) -> list[StreamingQuery]:
    """Start several queries (each with its own checkpoint) and wait for all.

    Each processes everything available now and stops; they run at the same
    time, sharing the cluster, instead of one after another.
    """
    queries = [start(writer.trigger(availableNow=True), checkpoint) for writer, checkpoint in runs]
    for query in queries:
        query.awaitTermination()
    for query in queries:
        failure = query.exception()
        if failure is not None:
            raise failure
    return queries


def offset_dict(end) -> dict:
    """A source's end offset from query progress as a dict (progress reports
    give it as a dict, JSON text or a Python literal, depending on the source)."""
    if isinstance(end, dict):
        return end
    try:
        return json.loads(end)
    except (TypeError, ValueError):
        return ast.literal_eval(end)


def run_until_source_end(
    writer: DataStreamWriter, checkpoint: str, reached_end, processing_time: str = "0 seconds"
) -> StreamingQuery:
    """Run on a fixed interval until ``reached_end(end_offset)`` (a dict) holds
    for the last completed micro-batch, then stop between batches (for paced
    sources, which ``availableNow`` would stop after one step)."""
    query = start(writer.trigger(processingTime=processing_time), checkpoint)
    while query.isActive:
        if query.awaitTermination(0.2):
            break
        progress = query.lastProgress
        if progress and progress["sources"] and reached_end(offset_dict(progress["sources"][0]["endOffset"])):
            stop_between_batches(query)
            break
    failure = query.exception()
    if failure is not None:
        raise failure
    return query


def _hadoop_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hadoop_path


def marker_exists(spark: SparkSession, path: str) -> bool:
    """Whether a stop-marker path exists, on any Hadoop-compatible file system."""
    fs, hadoop_path = _hadoop_path(spark, path)
    return bool(fs.exists(hadoop_path))


def create_marker(spark: SparkSession, path: str) -> None:
    """Create an empty stop-marker file (what an operator does to stop a job)."""
    fs, hadoop_path = _hadoop_path(spark, path)
    fs.create(hadoop_path, True).close()


def stop_between_batches(query: StreamingQuery) -> None:
    """Stop ``query`` once the micro-batch in flight has finished.

    A busy query starts its next batch at once. That one is cut off, and redone
    from the checkpoint by the next run.
    """

    def finished() -> int:
        progress = query.lastProgress
        return progress["batchId"] if progress else -1

    before = finished()
    while query.isActive and query.status.get("isTriggerActive") and finished() == before:
        time.sleep(0.05)
    query.stop()


def run_until_marker(
    spark: SparkSession,
    writer: DataStreamWriter,
    checkpoint: str,
    marker: str,
    poll_seconds: float = 5.0,
    processing_time: str = "1 second",
) -> StreamingQuery:
    """Run a query on a fixed interval until ``marker`` appears, then stop.

    The marker is checked every ``poll_seconds``. The stop waits for the
    micro-batch in flight, so every batch is either committed or redone from
    the checkpoint by the next run (see :func:`run_available` for catch-up).
    """
    query = start(writer.trigger(processingTime=processing_time), checkpoint)
    while not query.awaitTermination(poll_seconds):
        if marker_exists(spark, marker):
            stop_between_batches(query)
            break
    failure = query.exception()
    if failure is not None:
        raise failure
    return query


def read_output(spark: SparkSession, path: str) -> DataFrame:
    """Read a job output table written as Parquet."""
    return spark.read.parquet(path)

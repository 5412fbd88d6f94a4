"""Declared schemas of the stored inputs and a reader for them.

Streaming readers require a declared schema; batch readers use the same
declarations so that a file with a drifted schema fails loudly instead of
being silently re-typed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

CLICK_LOG = T.StructType(
    [
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
    ]
)

WORD_LINES = T.StructType(
    [
        T.StructField("line_id", T.LongType()),
        T.StructField("source", T.StringType()),
        T.StructField("batch_id", T.LongType()),
        T.StructField("arrival_ts", T.TimestampType()),
        T.StructField("event_ts", T.TimestampType()),
        T.StructField("value", T.StringType()),
    ]
)

QUEUED_NUMBERS = T.StructType(
    [
        T.StructField("entry_id", T.LongType()),
        T.StructField("batch_id", T.LongType()),
        T.StructField("value", T.LongType()),
        T.StructField("enqueued_at", T.TimestampType()),
    ]
)

OFFSET_COMMITS = T.StructType(
    [
        T.StructField("commit_id", T.LongType()),
        T.StructField("group_id", T.StringType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("next_offset", T.LongType()),
        T.StructField("batch_id", T.LongType()),
        T.StructField("committed_at", T.TimestampType()),
    ]
)

TOPIC_PARTITIONS = T.StructType(
    [
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("leader", T.StringType()),
        T.StructField("created_at", T.TimestampType()),
    ]
)

CITY_INFO = T.StructType(
    [
        T.StructField("city_id", T.LongType()),
        T.StructField("city_name", T.StringType()),
        T.StructField("area", T.StringType()),
        T.StructField("weight", T.IntegerType()),
    ]
)

RANKING_STORE = T.StructType(
    [
        T.StructField("store_key", T.StringType()),
        T.StructField("field", T.StringType()),
        T.StructField("payload", T.StringType()),
        T.StructField("updated_at", T.TimestampType()),
    ]
)

SCHEMAS: dict[str, T.StructType] = {
    "click_log": CLICK_LOG,
    "word_lines": WORD_LINES,
    "queued_numbers": QUEUED_NUMBERS,
    "offset_commits": OFFSET_COMMITS,
    "topic_partitions": TOPIC_PARTITIONS,
    "city_info": CITY_INFO,
    "ranking_store": RANKING_STORE,
}


def table_path(base_dir: str, name: str) -> str:
    """Location of table ``name`` under ``base_dir`` (one Parquet dataset each)."""
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read stored table ``name`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(base_dir, name))


def stream_table(
    spark: SparkSession, base_dir: str, name: str, max_files_per_trigger: int | None = None, max_bytes_per_trigger: int | None = None
) -> DataFrame:
    """Read table ``name`` as a stream of the Parquet files under its location.

    The location is given as a glob so that it matches both a single file and
    a folder of files; every file already present is read, and files that land
    later arrive in later micro-batches.
    """
    return stream_files(spark, f"{base_dir.rstrip('/')}/{name}[.]parquet", SCHEMAS[name], max_files_per_trigger, max_bytes_per_trigger)


def stream_files(
    spark: SparkSession,
    path: str,
    schema: T.StructType,
    max_files_per_trigger: int | None = None,
    max_bytes_per_trigger: int | None = None,
) -> DataFrame:
    """Parquet files under ``path`` (a folder or glob) as a stream.

    A micro-batch takes all files there are, or as many as one of the two limits allows, but at least one.
    """
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if max_bytes_per_trigger:
        reader = reader.option("maxBytesPerTrigger", max_bytes_per_trigger)
    return reader.parquet(path)

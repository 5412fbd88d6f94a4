"""The click topic as a message log: decoding, redelivery and live reads.

A message is identified by ``(topic, partition, offset)``. The stored log can
hold the same message more than once (a redelivered copy is identical in every
column); lines re-sent by a producer appear at new offsets and are separate
messages.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickpulse.functions.text import utf8_text

MESSAGE_KEY = ["topic", "partition", "offset"]


def distinct_messages(log: DataFrame) -> DataFrame:
    """One row per message; copies of a message collapse into one.

    Copies of a message are identical in every column (and so in every
    column derived from them), so ``distinct`` over the frame's columns keeps
    exactly one row per message key. It plans as a hash aggregate with a
    map-side partial step, removing copies inside each input split before the
    shuffle; a ``dropDuplicates`` on the key would need a sort-based
    ``first()`` aggregate for its string and binary columns.
    """
    return log.distinct()


def decode_messages(log: DataFrame) -> DataFrame:
    """Key and value as UTF-8 text (invalid sequences as U+FFFD), metadata kept."""
    return log.select(
        "topic",
        "partition",
        "offset",
        "timestamp",
        utf8_text("key").alias("key"),
        utf8_text("value").alias("value"),
    )


def message_values(log: DataFrame) -> DataFrame:
    """Only the message value as text, with the message key columns."""
    return log.select(*MESSAGE_KEY, utf8_text("value").alias("value"))


def kafka_messages(
    spark: SparkSession,
    bootstrap_servers: str,
    topic: str,
    starting_offsets: str = "earliest",
    max_offsets_per_trigger: int | None = None,
    fail_on_data_loss: bool = True,
) -> DataFrame:
    """A live Kafka topic as a stream with the message-log columns.

    Needs the ``spark-sql-kafka`` connector on the classpath. ``starting_offsets``
    takes ``earliest``, ``latest`` or the JSON built by
    :func:`clickpulse.operators.offsets.starting_offsets_json`; it applies only
    to a query without a checkpoint, after which the checkpoint wins. If messages
    were deleted before they could be read, the query fails, unless
    ``fail_on_data_loss`` is false.
    """
    reader = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("subscribe", topic)
        .option("startingOffsets", starting_offsets)
        .option("failOnDataLoss", str(fail_on_data_loss).lower())
    )
    if max_offsets_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", max_offsets_per_trigger)
    return reader.load().select(*MESSAGE_KEY, "timestamp", "key", "value")


def publish_lines(lines: DataFrame, bootstrap_servers: str, topic: str) -> None:
    """Publish a ``line`` column to a Kafka topic as values with no key."""
    (
        lines.select(F.col("line").cast("binary").alias("value"))
        .write.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("topic", topic)
        .save()
    )

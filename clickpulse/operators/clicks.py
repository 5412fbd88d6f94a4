"""Click lines: validation, typed clicks, quarantine, time labels and rendering.

A click line is ``ts_ms,area,city,user_id,ad_id`` with no header or quoting.
Splitting follows ``String.split(",")``: trailing empty fields are dropped,
leading and inner ones kept. A line is accepted when it has at least five
fields and the first is a plain signed decimal integer within BIGINT range;
fields after the fifth are ignored. Everything is a built-in column
expression, so parsing stays inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickpulse.functions import time as tf
from clickpulse.functions.tasks import dealt, tasks_for
from clickpulse.functions.text import utf8_text
from clickpulse.sources.messages import MESSAGE_KEY

CLICK_COLUMNS = ["ts_ms", "area", "city", "user_id", "ad_id"]

# A timestamp field: optional sign, then ASCII digits only, to the very end
# (``\z`` rather than ``$``, which would also match before a final newline).
TIMESTAMP_PATTERN = r"^[+-]?[0-9]+\z"

REASON_NULL = "null_value"
REASON_FIELDS = "too_few_fields"
REASON_TIMESTAMP = "bad_timestamp"


def classify_lines(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Add typed click fields and a rejection ``reason`` to text lines.

    ``reason`` is null for an accepted line, else the first failing check:
    ``null_value``, ``too_few_fields`` or ``bad_timestamp``. The typed fields
    are only meaningful when ``reason`` is null.
    """
    line = F.col(line_col)
    # At most six pieces: five fields and an ignored remainder.
    split_once = lines.withColumn("_f", F.split(F.rtrim(line, F.lit(",")), ",", 6))
    ts_text = F.get("_f", 0)
    staged = split_once.withColumn("_ts", F.when(ts_text.rlike(TIMESTAMP_PATTERN), ts_text.try_cast("bigint")))
    reason = (
        F.when(line.isNull(), F.lit(REASON_NULL))
        .when(F.size("_f") < 5, F.lit(REASON_FIELDS))
        .when(F.col("_ts").isNull(), F.lit(REASON_TIMESTAMP))
    )
    return staged.withColumns(
        {
            "ts_ms": F.col("_ts"),
            "area": F.get("_f", 1),
            "city": F.get("_f", 2),
            "user_id": F.get("_f", 3),
            "ad_id": F.get("_f", 4),
            "reason": reason,
        }
    ).drop("_f", "_ts")


def classify_messages(log: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Message key, decoded ``line`` and the click fields of each log row."""
    return classify_lines(log.select(*MESSAGE_KEY, *(keep or []), utf8_text("value").alias("line")))


def split_outcomes(classified: DataFrame, keep: list[str], columns: list, accepted: bool = True) -> DataFrame:
    """Accepted (or rejected) rows of a classified table as ``keep + columns``.

    Rows are selected by a generator that yields zero or one row each,
    instead of a filter: Catalyst inlines projected expressions into a
    pushed-down filter, which would evaluate the whole parse twice per row.
    """
    outcome = F.col("reason").isNull() if accepted else F.col("reason").isNotNull()
    return classified.select(*keep, F.inline(F.when(outcome, F.array(F.struct(*columns)))))


def one_per_message(rows: DataFrame, log: DataFrame) -> DataFrame:
    """``rows`` parsed from ``log`` without copies of a message.

    Copies are identical rows. Those of a large log are dealt by message over as
    many tasks as it has rows for, so that no task has to hold more of them.
    """
    return dealt(rows, tasks_for(log), *MESSAGE_KEY).distinct()


def parse_clicks(log: DataFrame, columns: list[str] | None = None, dedup: bool = True) -> DataFrame:
    """Typed clicks: one row per accepted distinct message.

    Only the message key and ``columns`` (default: all click fields) are
    kept. Copies of a message are identical, so ``distinct`` over those
    columns removes them; it plans as a hash aggregate with a map-side
    partial step, on the narrow typed columns rather than raw values.
    """
    accepted = split_outcomes(classify_messages(log), MESSAGE_KEY, columns or CLICK_COLUMNS)
    return one_per_message(accepted, log) if dedup else accepted


def reject_clicks(log: DataFrame, dedup: bool = True) -> DataFrame:
    """Quarantine rows: distinct messages that fail parsing, with the reason."""
    rejected = split_outcomes(
        classify_messages(log), MESSAGE_KEY, [F.col("line").alias("value"), "reason"], accepted=False
    )
    return one_per_message(rejected, log) if dedup else rejected


def enrich_clicks(clicks: DataFrame, tz: str = "UTC") -> DataFrame:
    """Add ``event_time`` and wall-clock ``day``, ``minute`` and ``hm`` labels.

    ``event_time`` is the instant itself and does not depend on ``tz``; labels
    are the instant's wall clock in ``tz``. Instants outside years 1-9999 get
    nulls.
    """
    wall = tf.wall_clock("ts_ms", tz)
    return clicks.withColumn("_wall", wall).withColumns(
        {
            "event_time": tf.millis_to_timestamp("ts_ms"),
            "day": F.substring("_wall", 1, 10),
            "minute": F.substring("_wall", 1, 16),
            "hm": F.substring("_wall", 12, 5),
        }
    ).drop("_wall")


def with_day(clicks: DataFrame, tz: str = "UTC") -> DataFrame:
    """Add only the ``day`` label (what daily rollups need)."""
    return clicks.withColumn("day", tf.day_label("ts_ms", tz))


def render_lines(clicks: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Five-field wire line of each typed click, next to its ``keys`` columns
    (by default the message key columns present).

    ``concat`` (not ``concat_ws``) so that a null field nulls the line instead
    of silently shifting the remaining fields left.
    """
    sep = F.lit(",")
    line = F.concat(
        F.col("ts_ms").cast("string"), sep, "area", sep, "city", sep, "user_id", sep, "ad_id"
    )
    if keys is None:
        keys = [c for c in MESSAGE_KEY if c in clicks.columns]
    return clicks.select(*keys, line.alias("line"))

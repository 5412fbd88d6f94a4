"""Word counting over text lines: tokens, keyed counts, windows and previews.

Tokens are cut at single U+0020 spaces exactly as ``String.split(" ")`` does
(see :func:`clickpulse.functions.text.space_tokens`). Counting explodes tokens
inside the scan stage and aggregates with a map-side partial step, so a very
frequent word or a very large batch is pre-counted in every task before the
shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickpulse.functions import time as tf
from clickpulse.functions.text import space_tokens
from clickpulse.operators.trends import sliding_counts


def line_tokens(lines: DataFrame, id_col: str = "line_id") -> DataFrame:
    """One row per token: ``(line_id, pos, token)`` with ``pos`` from 0."""
    return lines.select(
        id_col, F.posexplode(space_tokens("value")).alias("pos", "token")
    ).withColumn("pos", F.col("pos").cast("bigint"))


def words(lines: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """One row per token occurrence, named ``word``, with columns ``keep``."""
    return lines.select(*(keep or []), F.explode(space_tokens("value")).alias("word"))


def word_counts(lines: DataFrame, by: list[str] | None = None) -> DataFrame:
    """Occurrences ``n`` per word (and per ``by`` columns, e.g. ``batch_id``)."""
    by = by or []
    return words(lines, by).groupBy(*by, "word").agg(F.count(F.lit(1)).alias("n"))


def windowed_word_counts(
    lines: DataFrame, time_col: str = "arrival_ts", length_ms: int = 6000, slide_ms: int = 3000
) -> DataFrame:
    """Word counts per epoch-aligned window ``[start, start + length)`` in ms.

    Lines with a null time are skipped. Tokens are first counted per word and
    slot, then the slot counts are spread over their windows.
    """
    timed = lines.select(tf.timestamp_to_millis(time_col).alias("_t_ms"), "value")
    tokens = timed.select("_t_ms", F.explode(space_tokens("value")).alias("word"))
    return sliding_counts(tokens, "_t_ms", ["word"], length_ms, slide_ms, "n")


def batch_preview(lines: DataFrame, rows: int = 10) -> DataFrame:
    """The first ``rows`` lines of each batch by ``(arrival_ts, line_id)``.

    ``rank <= rows`` plans as a ``WindowGroupLimit``: every task keeps at most
    ``rows`` lines per batch before the shuffle, so a huge batch costs one
    sort of ``rows`` x tasks lines, not of the whole batch.
    """
    w = Window.partitionBy("batch_id").orderBy("arrival_ts", "line_id")
    return (
        lines.select("batch_id", "arrival_ts", "line_id", "value")
        .withColumn("rank", F.row_number().over(w).cast("bigint"))
        .where(F.col("rank") <= rows)
        .select("batch_id", "rank", "line_id", "value")
    )


def lines_from(lines: DataFrame, prefix: str) -> DataFrame:
    """Lines whose ``source`` starts with ``prefix`` (``file:`` or ``socket:``)."""
    return lines.where(F.col("source").startswith(prefix))

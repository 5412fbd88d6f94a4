"""Text-line queries over the stored ``word_lines`` table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clickpulse.operators import words
from clickpulse.sources.tables import read_table


def _lines(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "word_lines")


def line_tokens(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per token ``(line_id, pos, token)``, cut at single spaces."""
    return words.line_tokens(_lines(spark, base_dir))


def batch_word_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Word occurrences per arrival batch (counts restart in every batch)."""
    return words.word_counts(_lines(spark, base_dir), ["batch_id"])


def running_word_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Word occurrences over all lines (the final state of a running count)."""
    return words.word_counts(_lines(spark, base_dir))


def tumbling_word_counts(spark: SparkSession, base_dir: str, length_ms: int = 3000) -> DataFrame:
    """Word counts per fixed, epoch-aligned arrival window (default 3 s)."""
    return words.windowed_word_counts(_lines(spark, base_dir), "arrival_ts", length_ms, length_ms)


def sliding_word_counts(
    spark: SparkSession, base_dir: str, time_col: str = "arrival_ts", length_ms: int = 6000, slide_ms: int = 3000
) -> DataFrame:
    """Word counts per sliding window (default 6 s every 3 s) of ``time_col``."""
    return words.windowed_word_counts(_lines(spark, base_dir), time_col, length_ms, slide_ms)


def console_preview(spark: SparkSession, base_dir: str, rows: int = 10) -> DataFrame:
    """The first ``rows`` lines of each batch by arrival time, numbered."""
    return words.batch_preview(_lines(spark, base_dir), rows)


def directory_line_scan(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lines of landed files: every ``file:`` line, unchanged."""
    return words.lines_from(_lines(spark, base_dir), "file:").select("line_id", "source", "value")


def file_batch_word_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per-batch word counts of the lines of landed files."""
    return words.word_counts(words.lines_from(_lines(spark, base_dir), "file:"), ["batch_id"])


def socket_batch_word_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per-batch word counts of the lines received from socket feeders."""
    return words.word_counts(words.lines_from(_lines(spark, base_dir), "socket:"), ["batch_id"])


# Expected-result SQL (DuckDB dialect) for the word queries. DuckDB's
# ``string_split`` keeps every empty token, so trailing spaces are trimmed
# first and lines of only spaces give no token, as String.split does.

_TOKENS_SQL = """
SELECT line_id, batch_id, arrival_ts, source,
       unnest(CASE WHEN value = '' THEN [''] WHEN rtrim(value, ' ') = '' THEN []::VARCHAR[]
                   ELSE string_split(rtrim(value, ' '), ' ') END) AS word
FROM word_lines
"""

LINE_TOKENS_SQL = """
SELECT line_id, CAST(generate_subscripts(t, 1) - 1 AS BIGINT) AS pos, unnest(t) AS token
FROM (SELECT line_id, CASE WHEN value = '' THEN [''] WHEN rtrim(value, ' ') = '' THEN []::VARCHAR[]
                      ELSE string_split(rtrim(value, ' '), ' ') END AS t FROM word_lines)
"""

BATCH_WORD_COUNTS_SQL = f"SELECT batch_id, word, count(*) AS n FROM ({_TOKENS_SQL}) GROUP BY 1, 2"

RUNNING_WORD_COUNTS_SQL = f"SELECT word, count(*) AS n FROM ({_TOKENS_SQL}) GROUP BY 1"

FILE_BATCH_WORD_COUNTS_SQL = (
    f"SELECT batch_id, word, count(*) AS n FROM ({_TOKENS_SQL}) WHERE starts_with(source, 'file:') GROUP BY 1, 2"
)

SOCKET_BATCH_WORD_COUNTS_SQL = (
    f"SELECT batch_id, word, count(*) AS n FROM ({_TOKENS_SQL}) WHERE starts_with(source, 'socket:') GROUP BY 1, 2"
)

TUMBLING_WORD_COUNTS_SQL = f"""
SELECT (epoch_us(arrival_ts) // 1000) // 3000 * 3000 AS window_start_ms,
       (epoch_us(arrival_ts) // 1000) // 3000 * 3000 + 3000 AS window_end_ms,
       word, count(*) AS n
FROM ({_TOKENS_SQL}) GROUP BY 1, 2, 3
"""

SLIDING_WORD_COUNTS_SQL = f"""
SELECT ((epoch_us(arrival_ts) // 1000) // 3000 - i) * 3000 AS window_start_ms,
       ((epoch_us(arrival_ts) // 1000) // 3000 - i) * 3000 + 6000 AS window_end_ms,
       word, count(*) AS n
FROM ({_TOKENS_SQL}), range(2) AS r(i) GROUP BY 1, 2, 3
"""

CONSOLE_PREVIEW_SQL = """
SELECT batch_id, rank, line_id, value FROM (
  SELECT batch_id, CAST(row_number() OVER (PARTITION BY batch_id ORDER BY arrival_ts, line_id) AS BIGINT) AS rank,
         line_id, value FROM word_lines)
WHERE rank <= 10
"""

DIRECTORY_LINE_SCAN_SQL = "SELECT line_id, source, value FROM word_lines WHERE starts_with(source, 'file:')"

CUSTOM_STATE_TOTALS_SQL = f"""
SELECT batch_id, word,
       CAST(sum(n) OVER (PARTITION BY word ORDER BY batch_id ROWS UNBOUNDED PRECEDING) AS BIGINT) AS total
FROM ({BATCH_WORD_COUNTS_SQL})
"""

CUSTOM_SOURCE_SCAN_SQL = "SELECT line_id, batch_id, value FROM word_lines"

SOCKET_LINE_SCAN_SQL = "SELECT line_id, source, value FROM word_lines WHERE starts_with(source, 'socket:')"


def socket_line_scan(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lines as received from socket feeders: every ``socket:`` line, unchanged."""
    return words.lines_from(_lines(spark, base_dir), "socket:").select("line_id", "source", "value")

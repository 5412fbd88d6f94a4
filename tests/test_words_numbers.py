"""Tokens, word counts, windows, previews, sums and offsets on small inputs."""

from datetime import datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from clickpulse.functions.text import space_tokens
from clickpulse.operators import offsets, words
from tests.helpers import rows

T0 = datetime(2024, 3, 4, tzinfo=timezone.utc)

TOKEN_CASES = [
    ("a b a", ["a", "b", "a"]),
    ("a  b", ["a", "", "b"]),
    (" a", ["", "a"]),
    ("a  ", ["a"]),
    ("", [""]),
    ("   ", []),
    ("a\tb", ["a\tb"]),
    ("a b c\r", ["a b", "c\r"]),
]


@pytest.mark.parametrize("line,expected", TOKEN_CASES)
def test_tokens_follow_string_split(spark, line, expected):
    got = spark.createDataFrame([(line,)], "value string").select(space_tokens("value").alias("t")).first()["t"]
    assert got == expected
    # The same rule as Python's split on a single space with trailing empties removed.
    python = line.split(" ")
    while python and python[-1] == "" and line != "":
        python.pop()
    assert got == python


def lines_df(spark, entries):
    """Lines ``(line_id, batch_id, arrival second, value)`` as a word_lines-like table."""
    data = [(i, b, T0 + timedelta(seconds=s), v, "file:/x" if i % 2 else "socket:y") for i, b, s, v in entries]
    return spark.createDataFrame(data, "line_id bigint, batch_id bigint, arrival_ts timestamp, value string, source string")


def test_line_tokens_positions(spark):
    df = lines_df(spark, [(1, 0, 0, "a  b"), (2, 0, 0, "   "), (3, 0, 0, "")])
    assert rows(words.line_tokens(df)) == [(1, 0, "a"), (1, 1, ""), (1, 2, "b"), (3, 0, "")]


def test_batch_and_running_counts(spark):
    df = lines_df(spark, [(1, 0, 0, "a b a"), (2, 1, 3, "b c"), (3, 2, 6, "a")])
    assert rows(words.word_counts(df, ["batch_id"])) == [(0, "a", 2), (0, "b", 1), (1, "b", 1), (1, "c", 1), (2, "a", 1)]
    assert rows(words.word_counts(df)) == [("a", 3), ("b", 2), ("c", 1)]


def test_sliding_word_windows(spark):
    df = lines_df(spark, [(i, 0, s, w) for i, (s, w) in enumerate([(0, "a"), (1, "b"), (2, "a"), (3, "b"), (4, "c"), (6, "a")])])
    got = rows(words.windowed_word_counts(df, "arrival_ts", 6000, 3000))
    base = int(T0.timestamp() * 1000)
    assert got == sorted(
        [(base - 3000, base + 3000, "a", 2), (base - 3000, base + 3000, "b", 1),
         (base, base + 6000, "a", 2), (base, base + 6000, "b", 2), (base, base + 6000, "c", 1),
         (base + 3000, base + 9000, "a", 1), (base + 3000, base + 9000, "b", 1), (base + 3000, base + 9000, "c", 1),
         (base + 6000, base + 12000, "a", 1)]
    )
    total = words.windowed_word_counts(df, "arrival_ts", 6000, 3000).agg(F.sum("n")).first()[0]
    assert total == 2 * 6


def test_preview_keeps_first_ten_by_arrival(spark):
    entries = [(i, 7, 100 - i, f"line {i}") for i in range(15)] + [(99, 8, 0, "only")]
    got = rows(words.batch_preview(lines_df(spark, entries)), "batch_id", "rank", "line_id")
    assert got[:3] == [(7, 1, 14), (7, 2, 13), (7, 3, 12)]
    assert len([g for g in got if g[0] == 7]) == 10
    assert (8, 1, 99) in got


NUMBERS = "entry_id bigint, batch_id bigint, value bigint"


def message_offsets(spark):
    data = [("t", p, o) for p in range(3) for o in range(5)]
    return spark.createDataFrame(data, "topic string, partition int, offset bigint")


def test_resume_read_and_commit(spark):
    log = message_offsets(spark)
    catalogue = spark.createDataFrame([("t", p) for p in range(3)], "topic string, partition int")
    commits = spark.createDataFrame(
        [(1, "g", "t", 0, 3), (2, "g", "t", 1, 5), (2, "g", "t", 1, 5), (3, "g", "t", 0, 1)],
        "commit_id bigint, group_id string, topic string, partition int, next_offset bigint",
    )
    starts = offsets.resume_positions(catalogue, commits, "g")
    assert rows(starts, "partition", "start_offset") == [(0, 3), (1, 5), (2, 0)]
    assert offsets.read_from(log, starts).count() == 7
    committed = offsets.committed_positions(log, catalogue, starts, "g", "t")
    assert rows(committed, "partition", "next_offset") == [(0, 5), (1, 5), (2, 5)]
    ranges = offsets.read_ranges(offsets.read_from(log, starts))
    assert rows(ranges) == [("t", 0, 3, 5, 2), ("t", 2, 0, 5, 5)]
    positions = offsets.ledger_positions(commits.withColumn("committed_at", F.lit(None).cast("timestamp")))
    assert rows(positions, "partition", "next_offset", "commits") == [(0, 3, 2), (1, 5, 1)]


def test_every_group_gets_every_partition(spark):
    catalogue = spark.createDataFrame([("t", 0), ("t", 1), ("u", 0)], "topic string, partition int")
    commits = spark.createDataFrame(
        [(1, "a", "t", 0, 9), (2, "b", "t", 1, 4)],
        "commit_id bigint, group_id string, topic string, partition int, next_offset bigint",
    )
    got = rows(offsets.resume_positions(catalogue, commits))
    assert got == [("a", "t", 0, 9), ("a", "t", 1, 0), ("a", "u", 0, 0), ("b", "t", 0, 0), ("b", "t", 1, 4), ("b", "u", 0, 0)]
    log = spark.createDataFrame([("t", 0, 3), ("t", 0, 10)], "topic string, partition int, offset bigint")
    lag = rows(offsets.consumer_lag(offsets.resume_positions(catalogue, commits), log), "group_id", "topic", "partition", "lag")
    assert ("a", "t", 0, 2) in lag and ("b", "t", 1, -4) in lag and ("a", "u", 0, 0) in lag
    assert offsets.starting_offsets_json([("t", 0, 9), ("t", 1, -2)]) == '{"t": {"0": 9, "1": -2}}'

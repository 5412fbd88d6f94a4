"""Missing offsets and commit delays on small made-up logs, against plain loops."""

import datetime
import random

import pytest

from clickpulse.operators import offsets

START = datetime.datetime(2024, 3, 4, tzinfo=datetime.timezone.utc)


def at(ms, micros=0):
    return START + datetime.timedelta(milliseconds=ms, microseconds=micros)


@pytest.fixture(scope="module")
def log():
    draw = random.Random(2)
    rows = []
    for partition, share in ((0, 0.9), (1, 0.2), (2, 1.0), (3, 0.02)):
        rows += [("clicks", partition, k, at(draw.randint(0, 90_000), k % 1000)) for k in range(1000, 1300) if draw.random() < share]
    rows += [("other", 0, 5, at(0)), ("other", 0, 7_000_000_000, at(9))]
    return rows + draw.choices(rows, k=60)


@pytest.mark.parametrize("block", [1, 7, 100, 1_000_000])
def test_missing_ranges_across_blocks(spark, log, block):
    table = spark.createDataFrame(log, "topic string, partition int, offset long, timestamp timestamp")
    expected = []
    for key in {r[:2] for r in log}:
        own = sorted({r[2] for r in log if r[:2] == key})
        expected += [(*key, a + 1, b) for a, b in zip(own, own[1:]) if b > a + 1]
    assert sorted(map(tuple, offsets.missing_ranges(table, block).collect())) == sorted(expected)
    ranges = offsets.read_ranges(table).collect()
    missing = sum(until - start for _, _, start, until in expected)
    assert missing == sum(r.until_offset - r.from_offset - r.messages for r in ranges)


@pytest.mark.parametrize("block", [1, 13, 1_000_000])
def test_commit_delays_equal_trying_every_commit(spark, log, block):
    draw = random.Random(7)
    commits = []
    for k in range(120):
        topic, partition = draw.choice([("clicks", 0), ("clicks", 1), ("clicks", 2), ("clicks", 9), ("other", 0)])
        time = None if k % 11 == 0 else at(draw.randint(0, 200_000), draw.randint(0, 999))
        commits.append((k, draw.choice("ab"), topic, partition, draw.choice([1000, 1001, 1150, 1299, 1300, draw.randint(900, 1400)]), time))
    commits += [*commits[:9], (500, "idle", "clicks", 9, 4, at(0))]
    found = offsets.commit_delays(
        spark.createDataFrame(log, "topic string, partition int, offset long, timestamp timestamp"),
        spark.createDataFrame(commits, "commit_id long, group_id string, topic string, partition int, next_offset long, committed_at timestamp"),
        block,
    )
    expected = []
    for key in {r[:2] for r in log}:
        for group in ("a", "b", "idle"):
            delays = []
            messages = {r for r in log if r[:2] == key}
            for _, _, offset, arrived in messages:
                times = [c[5] for c in commits if c[1] == group and c[2:4] == key and c[4] > offset and c[5]]
                if times:
                    delays.append((min(times) - arrived) // datetime.timedelta(milliseconds=1))
            mean = sum(delays) / len(delays) if delays else None
            expected.append((group, *key, len(messages), len(delays), mean, max(delays, default=None)))
    assert sorted(map(str, map(tuple, found.collect()))) == sorted(map(str, expected))

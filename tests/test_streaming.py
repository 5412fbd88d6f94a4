"""Streaming jobs: stream equals batch, restarts, replay order and sinks."""

from datetime import datetime, timedelta, timezone
from types import SimpleNamespace

import pandas as pd
import pytest

from clickpulse.operators import words
from clickpulse.sources import custom
from clickpulse.sources.tables import WORD_LINES, stream_files
from clickpulse.streaming import  state
from clickpulse.streaming.runs import JobPaths, run_available
from tests.helpers import rows

T0 = datetime(2024, 3, 4, tzinfo=timezone.utc)


def line_rows(spark, entries):
    data = [(i, "file:/landing/x", b, T0 + timedelta(seconds=3 * b), None, v) for i, b, v in entries]
    return spark.createDataFrame(data, WORD_LINES)


BATCHES = [(1, 0, "a b a"), (2, 1, "b c"), (3, 2, "a")]


@pytest.mark.parametrize("before, parts, expected", [
    (None, [[(3, 2)]], [(3, 2)]),
    (10, [[(2, 1), (1, 4)], [(2, 3), (5, 1)]], [(1, 14), (2, 18), (5, 19)]),
    (10, [[]], []),
    (None, [], []),
])
def test_word_totals_are_folded_without_copying_columns(before, parts, expected):
    state_of_word = SimpleNamespace(exists=before is not None, get=(before,), update=lambda value: kept.append(value[0]))
    kept = []
    chunks = [pd.DataFrame(part, columns=["batch_id", "n"], dtype="int64") for part in parts]
    frames = list(state.fold_totals(("a",), iter(chunks), state_of_word))
    assert [tuple(row) for frame in frames for row in frame.itertuples(index=False)] == [(batch, "a", total) for batch, total in expected]
    assert kept == [total for _, total in expected[-1:]]
    for frame in frames:  # a block of both columns would be a copy
        assert frame["batch_id"].to_numpy().base is not frame["total"].to_numpy().base


def test_tokens_are_combined_before_a_partition_has_been_read_to_its_end():
    import pyarrow as pa

    read = []

    def partition():
        for k in range(6):
            read.append(k)
            yield pa.RecordBatch.from_pydict({"batch_id": pa.array([k // 2] * 3), "word": ["a", "b", "a"]})

    combined = state.combine_partition(partition(), rows=6)
    assert next(combined).to_pylist() == [{"batch_id": 0, "word": "a", "n": 4}, {"batch_id": 0, "word": "b", "n": 2}]
    assert read == [0, 1]
    assert sum(n for batch in combined for n in batch["n"].to_pylist()) == 12


class FolderHashStore:
    """A stand-in keyed store for the test: one JSON file per key and field."""

    def __init__(self, folder):
        self.folder = folder

    def hset(self, key, field, value):
        import hashlib
        import json
        import os

        os.makedirs(self.folder, exist_ok=True)
        name = hashlib.sha1(f"{key}\0{field}".encode()).hexdigest()
        with open(os.path.join(self.folder, name), "w", encoding="utf-8") as out:
            json.dump([key, field, value], out)

    def close(self):
        pass


def test_custom_source_paces_batches_in_order(spark, tmp_path):
    from clickpulse.streaming.runs import run_until_source_end

    path = str(tmp_path / "lines")
    line_rows(spark, [(i, i % 10, f"w{i % 3}") for i in range(1, 101)]).write.parquet(path)
    custom.register(spark)
    stored = spark.read.parquet(path)
    options = custom.line_range_options(stored, path, ranges=3, micro_batches=4)
    assert options["batch_span"] == "3"
    stream = spark.readStream.format(custom.SOURCE_NAME).options(**options).load()
    seen = []

    def record(batch, epoch_id):
        ids = sorted({r["batch_id"] for r in batch.select("batch_id").collect()})
        seen.append((epoch_id, ids))

    checkpoint = str(tmp_path / "ck")
    run_until_source_end(stream.writeStream.foreachBatch(record), checkpoint, lambda end: int(end["batch_id"]) > 9)
    served = [ids for _, ids in sorted(seen) if ids]
    assert served == [[0, 1, 2], [3, 4, 5], [6, 7, 8], [9]]


def test_custom_source_resumes_after_last_committed_range(spark, tmp_path):
    from clickpulse.streaming.runs import run_until_source_end

    path = str(tmp_path / "lines")
    line_rows(spark, [(i, i % 10, f"w{i % 3}") for i in range(1, 101)]).write.parquet(path)
    custom.register(spark)
    options = custom.line_range_options(spark.read.parquet(path), path, ranges=2, micro_batches=4)
    seen = []

    def record(batch, epoch_id):
        seen.append(sorted({r["batch_id"] for r in batch.select("batch_id").collect()}))

    checkpoint = str(tmp_path / "ck")
    for stop_at in (6, 10):
        stream = spark.readStream.format(custom.SOURCE_NAME).options(**options).load()
        run_until_source_end(
            stream.writeStream.foreachBatch(record), checkpoint, lambda end, s=stop_at: int(end["batch_id"]) >= s
        )
    served = [ids for ids in seen if ids]
    assert sorted(i for ids in served for i in ids) == list(range(10))
    assert served == sorted(served)


def test_per_row_sink_stores_every_row_once(spark, tmp_path):
    from clickpulse.sources.tables import QUEUED_NUMBERS
    from clickpulse.streaming.row_writer import JsonLinesWriter

    paths = JobPaths(str(tmp_path))
    landing = paths.landing("numbers")
    numbers = spark.createDataFrame([(i, i % 3, i * 10 if i % 4 else None, T0) for i in range(40)], QUEUED_NUMBERS)
    numbers.write.parquet(f"{landing}/part-0")
    writer = stream_files(spark, f"{landing}/*", QUEUED_NUMBERS).writeStream.foreach(JsonLinesWriter(paths.table("rows")))
    run_available(writer, paths.checkpoint("rows"))
    stored = spark.read.schema(QUEUED_NUMBERS).json(paths.table("rows"))
    assert rows(stored, "entry_id", "batch_id", "value") == rows(numbers, "entry_id", "batch_id", "value")

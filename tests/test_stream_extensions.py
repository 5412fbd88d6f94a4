"""Deduplication by offset ranges and the committed sink, over slices that land one after another."""

import os
import random

import numpy as np
import pyarrow as pa
import pytest
from clickpulse.sources.tables import QUEUED_NUMBERS, read_table, stream_files
from clickpulse.streaming import committed_sink
from clickpulse.streaming.runs import JobPaths, run_available
from tests.helpers import rows

MESSAGE = "topic string, partition int, offset long, value string"


def test_committed_sink_stores_every_row_once(spark, data_root, tmp_path):
    committed_sink.register(spark)
    paths, numbers = JobPaths(str(tmp_path)), read_table(spark, f"{data_root}/sf0.001", "queued_numbers")
    for part in range(2):
        numbers.where(f"entry_id % 2 = {part}").write.parquet(f"{paths.landing('n')}/part-{part}")
        writer = stream_files(spark, f"{paths.landing('n')}/*", QUEUED_NUMBERS).writeStream.format(committed_sink.SINK_NAME)
        run_available(writer.option("path", paths.table("n")), paths.checkpoint("n"))
    assert rows(committed_sink.committed_rows(spark, paths.table("n"), QUEUED_NUMBERS)) == rows(numbers)


def test_failed_tasks_leave_nothing_and_repeated_batches_count_once(spark, tmp_path):
    writer, batch = committed_sink.CommittedWriter(str(tmp_path)), pa.RecordBatch.from_pydict({"a": [1, 2]})

    def failing():
        yield batch
        raise OSError("lost")

    with pytest.raises(OSError):
        writer.write(failing())
    assert os.listdir(tmp_path / "data") == []
    writer.abort([writer.write(iter([batch])), None, writer.write(iter([]))], 0)
    assert os.listdir(tmp_path / "data") == []
    writer.commit([writer.write(iter([batch])), writer.write(iter([]))], 0)
    writer.commit([writer.write(iter([batch])), None], 0)
    assert rows(committed_sink.committed_rows(spark, str(tmp_path), "a long")) == [(1,), (2,)]

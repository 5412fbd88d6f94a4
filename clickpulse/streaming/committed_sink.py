"""A user-defined streaming sink whose batches appear whole or not at all.

Each task writes its rows to a Parquet file of its own. Only once all tasks of a
micro-batch are done does a commit list their files, and readers follow these
lists. A failed task removes its file, and a batch that runs again replaces the
list it left, so its rows count once.

Register it with :func:`register`, write with ``format("committed_parquet")`` and
an option ``path``, and read with :func:`committed_rows`.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterator
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceStreamArrowWriter, WriterCommitMessage

SINK_NAME = "committed_parquet"


@dataclass
class WrittenFile(WriterCommitMessage):
    """The file of one task, or None if it had no rows."""

    name: str | None


class CommittedWriter(DataSourceStreamArrowWriter):
    def __init__(self, path: str):
        self.path = path.rstrip("/")

    def _folder(self, name: str):
        from pyarrow import fs

        files, base = fs.FileSystem.from_uri(self.path if "://" in self.path else "file://" + self.path)
        files.create_dir(f"{base}/{name}", recursive=True)
        return files, f"{base}/{name}"

    def write(self, iterator: Iterator) -> WrittenFile:
        """Store one task's rows; runs on an executor."""
        import pyarrow.parquet as pq

        files, folder = self._folder("data")
        name, writer = f"{uuid.uuid4().hex}.parquet", None
        try:
            for batch in iterator:
                if batch.num_rows:
                    writer = writer or pq.ParquetWriter(f"{folder}/{name}", batch.schema, filesystem=files)
                    writer.write_batch(batch)
            if writer:
                writer.close()
        except BaseException:
            if writer:
                writer.close()
                files.delete_file(f"{folder}/{name}")
            raise
        return WrittenFile(name if writer else None)

    def commit(self, messages: list[WrittenFile | None], batchId: int) -> None:
        """Make the batch visible: its list of files appears in one step."""
        files, folder = self._folder("commits")
        draft = f"{folder}/_{uuid.uuid4().hex}"  # readers pass over names that start so
        with files.open_output_stream(draft) as out:
            out.write("".join(json.dumps({"name": m.name}) + "\n" for m in messages if m and m.name).encode())
        files.move(draft, f"{folder}/{batchId:012d}.json")

    def abort(self, messages: list[WrittenFile | None], batchId: int) -> None:
        """Remove what the batch's finished tasks wrote."""
        files, folder = self._folder("data")
        for message in messages:
            if message and message.name:
                files.delete_file(f"{folder}/{message.name}")


class CommittedSink(DataSource):
    @classmethod
    def name(cls) -> str:
        return SINK_NAME

    def streamWriter(self, schema, overwrite: bool) -> CommittedWriter:
        return CommittedWriter(self.options["path"])


def register(spark: SparkSession) -> None:
    """Make ``committed_parquet`` available to ``writeStream``."""
    spark.dataSource.register(CommittedSink)


def committed_rows(spark: SparkSession, path: str, schema) -> DataFrame:
    """All rows of committed batches."""
    listed = spark.read.schema("name string").json(f"{path.rstrip('/')}/commits").collect()
    files = [f"{path.rstrip('/')}/data/{r['name']}" for r in listed]
    return spark.read.schema(schema).parquet(*files) if files else spark.createDataFrame([], schema)

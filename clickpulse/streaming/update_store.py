"""Stored count updates that are merged into larger blocks as they age.

A job that adds counts every few seconds leaves an update for each batch, and a
total would have to read all of them. :class:`UpdateStore` keeps the updates of
the current hour as they came, merges those of earlier hours of the day by hour
and those of earlier days by day. A day's updates lie in folders of their own,
and a small index, written as a whole new version each time, says which folders
count. Readers follow the newest complete index, so they see the updates either
before or after a merge, never both; folders of a merge that was interrupted are
in no index, and the merge can simply run again.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickpulse.functions.tasks import dealt, tasks_for
from clickpulse.functions.time import floor_to
from clickpulse.streaming.sinks import VersionedStore

HOUR_MS, DAY_MS = 3_600_000, 86_400_000
BLOCK = ["block_start_ms", "block_end_ms"]
INDEX = "day_start_ms long, folder string, merged boolean"


class UpdateStore:
    """Updates ``block_start_ms, block_end_ms, <keys>, <value>`` under ``root``; one writer at a time."""

    def __init__(self, spark: SparkSession, root: str, keys: list[str], value: str = "clicks"):
        self.spark, self.root, self.keys, self.value = spark, root.rstrip("/"), keys, value
        self.index = VersionedStore(spark, f"{self.root}/index")

    def folders(self) -> list[tuple[int, str, bool]]:
        """The folders that count: the day of their updates, their path, and whether all is merged by day."""
        index = self.index.read()
        return sorted(map(tuple, index.collect())) if index is not None else []

    def _write(self, updates: DataFrame) -> list[tuple[int, str]]:
        """One new folder for each day of the updates' blocks."""
        path = f"{self.root}/updates/{uuid.uuid4().hex}"
        dated = updates.withColumn("day_start_ms", floor_to("block_start_ms", DAY_MS))
        dated.write.partitionBy("day_start_ms").parquet(path)
        days = self.spark.read.parquet(path).select("day_start_ms").distinct().collect() if self._holds_days(path) else []
        return [(int(r[0]), f"{path}/day_start_ms={r[0]}") for r in days]

    def _holds_days(self, path: str) -> bool:
        jvm = self.spark.sparkContext._jvm
        folder = jvm.org.apache.hadoop.fs.Path(path)
        files = folder.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        return any(status.isDirectory() for status in files.listStatus(folder))

    def _publish(self, folders: list[tuple[int, str, bool]]) -> None:
        version = max(self.index.versions(), default=-1) + 1
        self.index.write(self.spark.createDataFrame(folders, INDEX).coalesce(1), version)

    def _read(self, folders: list[str]) -> DataFrame:
        return self.spark.read.parquet(*folders).select(*BLOCK, *self.keys, self.value)

    def add(self, updates: DataFrame) -> None:
        """Store new updates, such as those of one batch, next to the others."""
        new = [(day, folder, False) for day, folder in self._write(updates.select(*BLOCK, *self.keys, self.value))]
        self._publish(self.folders() + new)

    def read(self) -> DataFrame | None:
        """All updates in their current blocks, or None before the first."""
        folders = [folder for _, folder, _ in self.folders()]
        return self._read(folders) if folders else None

    def compact(self) -> None:
        """Merge updates of earlier hours and days than the newest one.

        Days already merged as a whole are neither read nor written, unless
        late updates were added to them.
        """
        folders = self.folders()
        if not folders:
            return
        today = folders[-1][0]
        of_today = self._read([folder for day, folder, _ in folders if day == today])
        hour = of_today.agg(F.max(floor_to("block_start_ms", HOUR_MS))).first()[0]
        late = {day for day, _, merged in folders if not merged}
        rows = self._read([folder for day, folder, _ in folders if day in late])
        start = F.col("block_start_ms")
        length = F.when(start < today, DAY_MS).when(start < hour, HOUR_MS)
        first = F.when(start < today, floor_to(start, DAY_MS)).when(start < hour, floor_to(start, HOUR_MS)).otherwise(start)
        blocks = rows.select(first.alias(BLOCK[0]), F.coalesce(first + length, F.col(BLOCK[1])).alias(BLOCK[1]), *self.keys, self.value)
        blocks = dealt(blocks, tasks_for(rows), *BLOCK, *self.keys)
        merged = blocks.groupBy(*BLOCK, *self.keys).agg(F.sum(self.value).alias(self.value))
        written = [(day, folder, day < today) for day, folder in self._write(merged)]
        self._publish([kept for kept in folders if kept[0] not in late] + written)

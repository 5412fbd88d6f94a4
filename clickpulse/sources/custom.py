"""A user-defined source that serves stored text lines in parallel ranges.

``line_ranges`` is a Python data source (batch and streaming). It cuts the
``line_id`` span into ``ranges`` contiguous ranges; every range is one input
partition, read on an executor with Parquet row-group skipping on
``line_id`` and ``batch_id``. As a stream, its offset is the next
``batch_id`` to serve, so a restarted query resumes after the last committed
offset range, and rows arrive in ascending ``batch_id`` order.

Options: ``path`` (Parquet file or folder with ``line_id``, ``batch_id``,
``value``), ``ranges`` (default 8), ``min_line_id``/``max_line_id`` and
``min_batch_id``/``max_batch_id`` (the span to serve; see
:func:`line_range_options`), and ``batch_span``: when set, each micro-batch
serves at most the next ``batch_span`` consecutive ``batch_id`` values
(use a processing-time trigger; ``availableNow`` asks once and stops after
the first span).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceReader, DataSourceStreamReader, InputPartition

SOURCE_NAME = "line_ranges"
SCHEMA = "line_id BIGINT, batch_id BIGINT, value STRING"


@dataclass
class LineRange(InputPartition):
    """Lines with ``lo <= line_id < hi`` and ``first <= batch_id < until``."""

    lo: int
    hi: int
    first: int
    until: int


def _split(lo: int, hi: int, parts: int) -> list[tuple[int, int]]:
    """``[lo, hi)`` cut into at most ``parts`` contiguous, non-empty ranges."""
    span = hi - lo
    if span <= 0:
        return []
    parts = max(1, min(parts, span))
    step, extra = divmod(span, parts)
    out, start = [], lo
    for i in range(parts):
        end = start + step + (1 if i < extra else 0)
        out.append((start, end))
        start = end
    return out


def _read_range(path: str, part: LineRange):
    """Yield Arrow batches of one range (runs on an executor)."""
    import pyarrow.dataset as ds

    dataset = ds.dataset(path, format="parquet")
    cond = (
        (ds.field("line_id") >= part.lo)
        & (ds.field("line_id") < part.hi)
        & (ds.field("batch_id") >= part.first)
        & (ds.field("batch_id") < part.until)
    )
    for batch in dataset.to_batches(columns=["line_id", "batch_id", "value"], filter=cond):
        if batch.num_rows:
            yield batch


class _Options:
    def __init__(self, options: dict):
        self.path = options["path"]
        self.ranges = int(options.get("ranges", 8))
        self.min_line = int(options["min_line_id"])
        self.max_line = int(options["max_line_id"])
        self.min_batch = int(options["min_batch_id"])
        self.max_batch = int(options["max_batch_id"])
        span = options.get("batch_span")
        self.batch_span = int(span) if span else None


class LineRangeReader(DataSourceReader):
    def __init__(self, options: dict):
        self.opts = _Options(options)

    def partitions(self):
        o = self.opts
        return [LineRange(lo, hi, o.min_batch, o.max_batch + 1) for lo, hi in _split(o.min_line, o.max_line + 1, o.ranges)]

    def read(self, partition: LineRange):
        yield from _read_range(self.opts.path, partition)


class LineRangeStreamReader(DataSourceStreamReader):
    """Offsets are ``{"batch_id": b}``: everything below ``b`` has been served.

    ``position`` is the end of the last range Spark planned; a restarted query
    re-plans its last committed range first, which restores it.
    """

    def __init__(self, options: dict):
        self.opts = _Options(options)
        self.position: int | None = None

    def initialOffset(self) -> dict:
        return {"batch_id": self.opts.min_batch}

    def latestOffset(self) -> dict:
        end = self.opts.max_batch + 1
        if self.opts.batch_span is not None:
            start = self.opts.min_batch if self.position is None else self.position
            end = min(end, start + self.opts.batch_span)
        return {"batch_id": end}

    def partitions(self, start: dict, end: dict):
        o = self.opts
        first, until = int(start["batch_id"]), int(end["batch_id"])
        self.position = until if self.position is None else max(self.position, until)
        if until <= first:
            return []
        return [LineRange(lo, hi, first, until) for lo, hi in _split(o.min_line, o.max_line + 1, o.ranges)]

    def read(self, partition: LineRange):
        yield from _read_range(self.opts.path, partition)

    def commit(self, end: dict) -> None:
        """Nothing to release: the stored lines stay where they are."""


class LineRangeSource(DataSource):
    @classmethod
    def name(cls) -> str:
        return SOURCE_NAME

    def schema(self) -> str:
        return SCHEMA

    def reader(self, schema):
        return LineRangeReader(self.options)

    def streamReader(self, schema):
        return LineRangeStreamReader(self.options)


def register(spark: SparkSession) -> None:
    """Make ``line_ranges`` available to ``spark.read`` and ``spark.readStream``."""
    spark.dataSource.register(LineRangeSource)


def line_range_options(
    lines: DataFrame, path: str, ranges: int = 8, micro_batches: int | None = None
) -> dict[str, str]:
    """Options for ``line_ranges`` over the lines stored at ``path``.

    The served span comes from one aggregate over the table (four numbers).
    """
    b = lines.agg(
        F.min("line_id").alias("lo"), F.max("line_id").alias("hi"),
        F.min("batch_id").alias("b0"), F.max("batch_id").alias("b1"),
    ).first()
    if b is None or b["lo"] is None:
        return {"path": path, "ranges": str(ranges), "min_line_id": "0", "max_line_id": "-1",
                "min_batch_id": "0", "max_batch_id": "-1"}
    options = {
        "path": path,
        "ranges": str(ranges),
        "min_line_id": str(b["lo"]),
        "max_line_id": str(b["hi"]),
        "min_batch_id": str(b["b0"]),
        "max_batch_id": str(b["b1"]),
    }
    if micro_batches:
        options["batch_span"] = str(-(-(b["b1"] - b["b0"] + 1) // micro_batches))
    return options

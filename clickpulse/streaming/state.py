"""User-defined keyed state: running word totals emitted per batch.

Tokens are first combined inside each input partition (``mapInArrow``), a
bounded number at a time, so the state function of a very frequent word
receives partial counts, not every occurrence, and a large partition takes no
more memory than a small one. The state of a word is its running total; for
every batch with new tokens the function emits the new total.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from clickpulse.operators.words import words

PARTIAL = "batch_id BIGINT, word STRING, n BIGINT"
TOTALS = "batch_id BIGINT, word STRING, total BIGINT"
STATE = "total BIGINT"


def combine_partition(batches: Iterator[pa.RecordBatch], rows: int = 500_000) -> Iterator[pa.RecordBatch]:
    """Occurrences per ``(batch_id, word)``, combined over about ``rows`` tokens of the partition at a time."""
    held, size = [], 0
    for batch in batches:
        held.append(batch)
        size += batch.num_rows
        if size >= rows:
            yield from _combined(held)
            held, size = [], 0
    if size:
        yield from _combined(held)


def _combined(batches: list[pa.RecordBatch]) -> list[pa.RecordBatch]:
    grouped = pa.Table.from_batches(batches).group_by(["batch_id", "word"])
    counts = grouped.aggregate([("word", "count", pc.CountOptions(mode="all"))])
    return counts.rename_columns(["batch_id", "word", "n"]).cast(
        pa.schema([("batch_id", pa.int64()), ("word", pa.string()), ("n", pa.int64())])
    ).to_batches()


def fold_totals(key: tuple, chunks: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Add this micro-batch's counts of one word to its running total.

    Batches inside one micro-batch are folded in ascending ``batch_id`` order;
    micro-batches themselves arrive in ascending ``batch_id`` order. Plain
    NumPy keeps the per-word cost small: this runs once per touched word.
    """
    (word,) = key
    ids, counts = [], []
    for chunk in chunks:
        ids.append(chunk["batch_id"].to_numpy(dtype="int64"))
        counts.append(chunk["n"].to_numpy(dtype="int64"))
    if not ids:
        return
    batch_ids = np.concatenate(ids) if len(ids) > 1 else ids[0]
    n = np.concatenate(counts) if len(counts) > 1 else counts[0]
    if batch_ids.size == 0:
        return
    order = np.argsort(batch_ids, kind="stable")
    batch_ids, n = batch_ids[order], n[order]
    first = np.ones(len(batch_ids), bool)
    first[1:] = batch_ids[1:] != batch_ids[:-1]
    starts = np.flatnonzero(first)
    before = int(state.get[0]) if state.exists else 0
    totals = np.cumsum(np.add.reduceat(n, starts)) + before
    state.update((int(totals[-1]),))
    # copying the columns into one block takes as long as all the rest here
    yield pd.DataFrame({"batch_id": batch_ids[starts], "word": [word] * len(starts), "total": totals}, copy=False)


def running_totals(lines: DataFrame) -> DataFrame:
    """Per batch and touched word, the word's total over this and earlier batches."""
    partial = words(lines, ["batch_id"]).mapInArrow(combine_partition, PARTIAL)
    return partial.groupBy("word").applyInPandasWithState(
        fold_totals, TOTALS, STATE, "append", GroupStateTimeout.NoTimeout
    )

"""What several operators share: words, word hashes and stored intermediate tables."""

from __future__ import annotations

import string
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickpulse.config import new_run_dir

#: A word is a run of anything but ASCII white space.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet in the shared checkpoint folder and read it back.

    Cuts the lineage like a checkpoint, and gives Spark the table's true size,
    so its own byte threshold decides whether a join broadcasts it.
    """
    path = new_run_dir(df.sparkSession, name)
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def ascii_lower(col: Column | str) -> Column:
    """Lower-case A-Z only; other letters stay as they are."""
    return F.translate(col, string.ascii_uppercase, string.ascii_lowercase)


def word_count(col: Column | str) -> Column:
    """Number of words in a text; 0 for null."""
    return F.coalesce(F.regexp_count(col, F.lit(WORD_PATTERN)), F.lit(0)).cast("long")


def small_batches(batches: Iterator[pa.RecordBatch], size: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of about ``size`` bytes in their first column; a longer value may stand alone."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(0)), 0).to_numpy(zero_copy_only=False)
        part = np.cumsum(sizes, dtype=np.int64) // size
        edges = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), len(batch)]
        for start, end in zip(edges, edges[1:]):
            if end > start:
                yield batch.slice(start, end - start)


class WordHashes:
    """Hashes all words of a text at once, with A-Z lower-cased.

    A word's hash is a polynomial in its bytes, taken from running sums over the
    text, so the cost is that of a few passes over its bytes, whatever the
    vocabulary. Texts are read in blocks that end at white space, which bounds
    the memory.
    """

    PLAIN = bytes.maketrans((string.ascii_uppercase + "\t\n\v\f\r").encode(), (string.ascii_lowercase + " " * 5).encode())
    BASE = np.uint64(0x9E3779B97F4A7C15)

    def __init__(self, block: int = 1 << 20):
        self.block = block
        self.values = scattered(np.arange(1, 257, dtype=np.uint64) * self.BASE)
        self.values[ord(" ")] = 0
        self._powers(1 << 12)

    def _powers(self, size: int) -> None:
        inverse = np.uint64(pow(int(self.BASE), -1, 1 << 64))
        self.powers, self.inverses = (np.cumprod(np.full(size, x, np.uint64)) for x in (self.BASE, inverse))

    def _hashed(self, data: bytes) -> np.ndarray:
        if len(data) > len(self.powers):
            self._powers(max(len(data), 2 * len(self.powers)))
        letters = np.frombuffer(data, np.uint8)
        edges = np.flatnonzero(np.diff(letters != ord(" "), prepend=False, append=False))
        sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(self.values[letters] * self.powers[: len(data)], out=sums[1:])
        start, end = edges[::2], edges[1::2]
        return scattered((sums[end] - sums[start]) * self.inverses[start])

    def __call__(self, text: str | None) -> np.ndarray:
        """One 64-bit hash a word, in order; none for null."""
        data = text.encode("utf-8", "replace").translate(self.PLAIN) if text else b""
        found, at = [], 0
        while len(data) - at > self.block:
            end = data.rfind(b" ", at, at + self.block) + 1 or data.find(b" ", at + self.block) + 1 or len(data)
            found.append(self._hashed(data[at:end]))
            at = end
        found.append(self._hashed(data[at:]))
        return np.concatenate(found)


def scattered(x: np.ndarray) -> np.ndarray:
    """Mixes the bits of unsigned 64-bit numbers."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(29))


def distinct(x: np.ndarray) -> np.ndarray:
    """Sorted distinct values; by sorting, which is faster here than numpy's own hash table."""
    x = np.sort(x)
    return x[np.append(True, x[1:] != x[:-1])] if len(x) else x

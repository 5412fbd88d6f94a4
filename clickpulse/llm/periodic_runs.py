"""Find and collapse stretches of words that repeat themselves periodically.

The words of many documents are compressed into one grammar in which every rule
stands for two symbols. A periodic stretch lies across the border between the two
halves of exactly one symbol of its document's derivation, so it is enough to
look there, once for each rule, however often its words occur. What is found is
carried over to all places the rule is used at, and parts of longer stretches
are dropped.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickpulse.llm.common import scattered, small_batches

MIN_LENGTH, MIN_PERIODS = 24, 3


@dataclass
class Grammar:
    """Rules in arrays: the halves of each symbol, its length in words and one place it stands at.

    Words are the first symbols and have no halves; ``layers`` are the ranges of
    symbols made together, each from earlier ones. ``roots`` are the symbols of
    whole documents and ``places`` where these start.
    """

    left: np.ndarray
    right: np.ndarray
    length: np.ndarray
    place: np.ndarray
    layers: list[tuple[int, int]] = field(default_factory=list)
    roots: np.ndarray | None = None
    places: np.ndarray | None = None


def _frequent_pairs(symbols: np.ndarray, joined: np.ndarray, bits: int = 20) -> np.ndarray:
    """Places of pairs to replace: those more frequent than the pairs that overlap them.

    ``joined`` tells where a symbol and the next are of one document. Frequencies
    are counted by hash, so a few pairs may seem frequent that aren't; this only
    makes a rule more. Of equal overlapping pairs, as in a row of one word, every other is taken.
    """
    mixed = scattered(symbols[:-1].astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) + symbols[1:].astype(np.uint64))
    bucket = (mixed >> np.uint64(64 - bits)).astype(np.int64)
    counts = np.bincount(bucket[joined], minlength=1 << bits)[bucket]
    rank = np.where(joined & (counts > 1), (counts << 32) | (mixed & np.uint64(0x7FFFFFFF)).astype(np.int64), 0)
    starts = np.flatnonzero(np.diff(rank, prepend=-1))
    around = np.concatenate([[0], rank[starts], [0]])
    best = (around[1:-1] > around[:-2]) & (around[1:-1] > around[2:])
    sizes = np.diff(starts, append=len(rank))
    odd = (np.arange(len(rank)) - np.repeat(starts, sizes)) & 1
    return np.flatnonzero(np.repeat(best, sizes) & (odd == 0))


def compress(words: np.ndarray, lengths: np.ndarray) -> Grammar:
    """Grammar of documents of the given ``lengths``, whose word ids follow one another in ``words``.

    Pairs that occur repeatedly are replaced first, most frequent before others,
    as long as that shortens the texts noticeably. Then neighbours are joined, which leaves one symbol a document.
    """
    size = int(words.max()) + 1
    none = np.zeros(size, np.int64)
    parts = [[none], [none], [none + 1], [none]]
    length, layers = none + 1, []
    lengths = lengths[lengths > 0]
    last = np.zeros(len(words), bool)
    last[np.cumsum(lengths) - 1] = True
    symbols, places, repeated = words, np.arange(len(words)), True
    while not last.all():
        if repeated:
            chosen = _frequent_pairs(symbols, ~last[:-1])
            repeated = len(chosen) > 0.02 * len(symbols)
        if not repeated:
            first = np.flatnonzero(np.append(True, last[:-1]))
            within = np.arange(len(symbols)) - np.repeat(first, np.diff(first, append=len(symbols)))
            chosen = np.flatnonzero((within & 1 == 0) & ~last)
        pairs = symbols[chosen] * size + symbols[chosen + 1]
        _, one, which = np.unique(pairs, return_index=True, return_inverse=True)
        left, right = symbols[chosen[one]], symbols[chosen[one] + 1]
        for part, new in zip(parts, (left, right, length[left] + length[right], places[chosen[one]]), strict=True):
            part.append(new)
        length = np.concatenate([length, parts[2][-1]])
        layers.append((size, size + len(one)))
        symbols = symbols.copy()
        symbols[chosen], last[chosen] = size + which, last[chosen + 1]
        keep = np.ones(len(symbols), bool)
        keep[chosen + 1] = False
        symbols, places, last = symbols[keep], places[keep], last[keep]
        size += len(one)
    return Grammar(*map(np.concatenate, parts), layers, symbols, places)


class Repeats:
    """Compares stretches of words at a distance: many at once by hash, single ones exactly."""

    def __init__(self, words: np.ndarray):
        self.words = words
        self.powers = np.cumprod(np.full(len(words) + 1, 0x9E3779B97F4A7C15, np.uint64))
        self.sums = np.zeros(len(words) + 1, np.uint64)
        np.cumsum(scattered(words.astype(np.uint64) + np.uint64(1)) * self.powers[:-1], out=self.sums[1:])

    def likely(self, start: np.ndarray, size: np.ndarray, distance: np.ndarray) -> np.ndarray:
        """Whether ``size`` words from ``start`` probably occur again ``distance`` words on; true if they do."""
        here = self.sums[start + size] - self.sums[start]
        there = self.sums[start + distance + size] - self.sums[start + distance]
        return here * self.powers[distance - 1] == there

    def _equal(self, start: int, distance: int, most: int, step: int) -> int:
        """How many of ``most`` words from ``start`` on (backwards for step -1) equal those ``distance`` further."""
        done, size = 0, 64
        while done < most:
            size = min(2 * size, most - done)
            low = start + done if step > 0 else start - done - size + 1
            differ = (self.words[low : low + size] != self.words[low + distance : low + distance + size])[::step]
            if differ.any():
                return done + int(differ.argmax())
            done += size
        return done

    def extended(self, start: int, period: int, low: int, high: int) -> tuple[int, int]:
        """The longest stretch with that period around ``start`` within ``low`` and ``high``."""
        after = self._equal(start, period, high - period - start, 1)
        before = self._equal(start - 1, period, start - low, -1)
        return start - before, start + after + period


def border_runs(grammar: Grammar, words: np.ndarray, block: int = 1 << 20) -> np.ndarray:
    """Runs across the border of each symbol, as rows ``symbol, start, length, period``.

    Let a run of period q lie across a border. Words q apart are equal on a
    stretch of at least 2c words, where c is the larger of q and half of what the
    least length leaves. Of the blocks of c words that start at the border, c
    before it and 2c before it, one lies in that stretch. So three comparisons
    find all runs of a period, and each hit is then extended word by word.
    """
    repeats, found = Repeats(words), []
    symbols = np.flatnonzero(grammar.length >= MIN_LENGTH)
    tries = grammar.length[symbols] // MIN_PERIODS
    edges = np.searchsorted(np.cumsum(tries), np.arange(0, tries.sum() + block, block))
    for a, b in zip(edges, np.append(edges[1:], len(symbols))):
        some, count = symbols[a:b], tries[a:b]
        if not len(some):
            continue
        symbol = np.repeat(some, count)
        period = np.arange(len(symbol)) - np.repeat(np.cumsum(count) - count, count) + 1
        low = grammar.place[symbol]
        border, high = low + grammar.length[grammar.left[symbol]], low + grammar.length[symbol]
        size = np.maximum(2 * period, MIN_LENGTH - period) // 2
        hits = []
        for back in range(3):
            start = border - back * size
            inside = np.flatnonzero((start >= low) & (start + period + size <= high))
            inside = inside[words[start[inside]] == words[start[inside] + period[inside]]]
            hit = inside[repeats.likely(start[inside], size[inside], period[inside])]
            hits.append(np.stack([symbol[hit], period[hit], start[hit], size[hit]], 1))
        hits = np.concatenate(hits)
        hits = hits[np.lexsort((hits[:, 1], hits[:, 0]))]
        for own in np.split(hits, np.flatnonzero(np.diff(hits[:, 0])) + 1) if len(hits) else []:
            s = int(own[0, 0])
            low, high = int(grammar.place[s]), int(grammar.place[s] + grammar.length[s])
            while len(own):
                _, q, start, least = own[0].tolist()
                begin, end = repeats.extended(start, q, low, high)
                if end - q - start < least:  # not equal after all
                    own = own[1:]
                    continue
                if end - begin >= max(MIN_LENGTH, MIN_PERIODS * q):
                    found.append((s, begin - low, end - begin, q))
                # multiples of the period show the same stretch again
                own = own[(own[:, 2] < begin) | (own[:, 1] + own[:, 2] + own[:, 3] > end)]
    return np.array(found, np.int64).reshape(-1, 4)


def find_runs(words: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """All runs of all documents by start, then period: rows ``start, length, period``, starts counted over all words.

    A run is a longest stretch whose words equal those one period on, with the
    smallest such period, of at least 24 words and three periods.
    """
    if not len(words):
        return np.empty((0, 3), np.int64)
    grammar = compress(words, lengths)
    runs = border_runs(grammar, words)
    runs = runs[np.argsort(runs[:, 0], kind="stable")]
    first, upto = (np.searchsorted(runs[:, 0], np.arange(len(grammar.length)), side) for side in ("left", "right"))
    holds = upto > first
    for a, b in grammar.layers:
        holds[a:b] |= holds[grammar.left[a:b]] | holds[grammar.right[a:b]]
    symbols, places, found = grammar.roots, grammar.places, [np.empty((0, 3), np.int64)]
    while len(symbols):
        used = holds[symbols]
        symbols, places = symbols[used], places[used]
        count = upto[symbols] - first[symbols]
        row = np.arange(count.sum()) + np.repeat(first[symbols] - np.cumsum(count) + count, count)
        found.append(np.stack([runs[row, 1] + np.repeat(places, count), runs[row, 2], runs[row, 3]], 1))
        inner = grammar.length[symbols] > 1
        symbols, places = symbols[inner], places[inner]
        halves = grammar.left[symbols], grammar.right[symbols]
        symbols, places = np.concatenate(halves), np.concatenate([places, places + grammar.length[halves[0]]])
    found = np.concatenate(found)
    found = found[np.lexsort((-found[:, 1], found[:, 0], found[:, 2]))]
    # by period and start: a part of a longer run ends no later than one before it
    ends = found[:, 2] * (len(words) + 1) + found[:, 0] + found[:, 1]
    found = found[ends > np.concatenate([[0], np.maximum.accumulate(ends)[:-1]])] if len(found) else found
    return found[np.lexsort((found[:, 2], found[:, 0]))]


def collapse_runs(docs: DataFrame, *columns: Column | str, text: Column | str = "text") -> DataFrame:
    """Runs of every whole text, and the text with each run cut down to its first period.

    Returns ``columns``, ``runs`` (an array of ``start, length, period`` in
    words, by start and then period) and ``collapsed`` (the words left, joined
    by single spaces). Words are separated by ASCII white space and compared
    exactly. A word goes if any run holds it after that run's first period. A
    null or empty text has no runs and collapses to an empty text. Nothing is
    shuffled, and every input row gives one row.
    """
    table = docs.select(text, *columns)
    run = pa.struct([(name, pa.int64()) for name in ("start", "length", "period")])

    def collapse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            split = [(value or b"").split() for value in batch.column(0).cast(pa.binary()).to_pylist()]
            known: dict[bytes, int] = {}
            ids = np.array([known.setdefault(word, len(known)) for words in split for word in words], np.int64)
            lengths = np.array([len(words) for words in split], np.int64)
            starts = np.cumsum(lengths) - lengths
            runs = find_runs(ids, lengths)
            edges = np.append(np.searchsorted(runs[:, 0], starts), len(runs))
            texts = []
            for words, start, a, b in zip(split, starts.tolist(), edges, edges[1:]):
                if b > a:
                    kept = np.ones(len(words), bool)
                    for begin, length, period in (runs[a:b] - [start, 0, 0]).tolist():
                        kept[begin + period : begin + length] = False
                    runs[a:b, 0] -= start
                    words = [words[k] for k in np.flatnonzero(kept)]
                texts.append(b" ".join(words))
            lists = pa.ListArray.from_arrays(pa.array(edges, pa.int32()), pa.StructArray.from_arrays([pa.array(c) for c in runs.T], fields=list(run)))
            arrays = [*batch.columns[1:], lists, pa.array(texts, pa.binary()).cast(pa.string())]
            yield pa.RecordBatch.from_arrays(arrays, [*batch.schema.names[1:], "runs", "collapsed"])

    given = [f"`{f.name}` {f.dataType.simpleString()}" for f in table.schema.fields[1:]]
    return table.mapInArrow(collapse, ", ".join([*given, "runs array<struct<start:long,length:long,period:long>>", "collapsed string"]))


def strongest_run(runs: Column | str) -> Column:
    """The run with the most periods, exactly compared; the first of equal ones, null if there is none."""
    none = F.lit(None).cast("struct<start:long,length:long,period:long>")
    return F.aggregate(
        runs, none, lambda best, run: F.when(best.isNull() | (run.length * best.period > best.length * run.period), run).otherwise(best)
    )

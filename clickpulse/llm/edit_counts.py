"""Token counts that follow edits without encoding whole texts again.

A text's pre-tokens, its words with the white space before them, are grouped into
leaves, and a segment tree holds the token counts of leaves and of all ranges
above them. An edit re-encodes only the leaves it touches, with the words at
their borders, and updates the sums on the way to the root.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from pathlib import Path

import pyarrow as pa
from pyspark.sql import Column, DataFrame

from clickpulse.llm.packing import WordTokens

#: Mail addresses, network addresses and long numbers, with what replaces them.
#: A mail address is only looked for where a run of its characters starts, so a long run is read once.
REDACTIONS = (
    (re.compile(r"(?<![\w.+-])[\w.+-]++@[\w-]+(?:\.[\w-]+)+"), "<mail>"),
    (re.compile(r"\b\d{1,3}(?:\.\d{1,3}){3}\b"), "<address>"),
    (re.compile(r"\+?\d[\d ()-]{7,}\d"), "<number>"),
)
SPACE = re.compile(r"[\x20\x09-\x0D]")


class CountedText:
    """A text in leaves of about ``leaf`` characters, with a segment tree of token counts.

    Leaves end before white space, so no token crosses their border.
    """

    def __init__(self, text: str, tokens: WordTokens, leaf: int = 512):
        self.tokens, self.encoded, self.leaves = tokens, 0, []
        start = 0
        while start < len(text):
            border = SPACE.search(text, start + leaf)
            end = border.start() if border else len(text)
            self.leaves.append(text[start:end])
            start = end
        self.size = 1 << max(0, len(self.leaves) - 1).bit_length()
        self.counts, self.lengths = [0] * (2 * self.size), [0] * (2 * self.size)
        for k, ids in enumerate(tokens.texts(self.leaves)):
            self.counts[self.size + k], self.lengths[self.size + k] = len(ids) // 4, len(self.leaves[k])
        for k in range(self.size - 1, 0, -1):
            self._sum(k)

    def _sum(self, k: int) -> None:
        self.counts[k] = self.counts[2 * k] + self.counts[2 * k + 1]
        self.lengths[k] = self.lengths[2 * k] + self.lengths[2 * k + 1]

    @property
    def total(self) -> int:
        return self.counts[1]

    @property
    def text(self) -> str:
        return "".join(self.leaves)

    def _find(self, place: int) -> tuple[int, int]:
        """The leaf that holds a place in the text, and the place in it."""
        k = 1
        while k < self.size:
            k *= 2
            if place >= self.lengths[k] and self.lengths[k + 1]:
                place -= self.lengths[k]
                k += 1
        return k - self.size, place

    def _set(self, leaf: int, text: str) -> None:
        self.leaves[leaf] = text
        k = self.size + leaf
        self.counts[k], self.lengths[k] = len(self.tokens.texts([text])[0]) // 4, len(text)
        self.encoded += len(text)
        while k > 1:
            k //= 2
            self._sum(k)

    def replace(self, start: int, end: int, new: str) -> None:
        """Put ``new`` in place of the characters from ``start`` to ``end``."""
        if not self.leaves:
            self.leaves = [""]
        (first, at), (last, upto) = self._find(start), self._find(end)
        changed = self.leaves[first][:at] + new + self.leaves[last][upto:]
        for leaf in range(first + 1, last + 1):
            self._set(leaf, "")
        # a word may now run on across the border: take it into this leaf, or this leaf into the one before
        after = next((k for k in range(last + 1, len(self.leaves)) if self.leaves[k]), None)
        if after is not None and not SPACE.match(self.leaves[after]):
            changed += self.leaves[after]
            self._set(after, "")
        before = next((k for k in range(first - 1, -1, -1) if self.leaves[k]), None)
        if before is not None and changed and not SPACE.match(changed):
            changed, rest = self.leaves[before] + changed, before
            self._set(first, "")
            first = rest
        self._set(first, changed)


def redactions(text: str) -> list[tuple[int, int, str]]:
    """Edits ``(start, end, new)`` that take personal data out of a text, last first."""
    found = []
    for start, end, new in sorted((m.start(), m.end(), new) for pattern, new in REDACTIONS for m in pattern.finditer(text)):
        if not found or start >= found[-1][1]:
            found.append((start, end, new))
    return found[::-1]


def count_after_edits(docs: DataFrame, tokenizer_file: str, *columns: Column | str, find_edits=redactions) -> DataFrame:
    """Tokens of every document before and after its edits.

    Returns ``columns`` and ``tokens_before, edits, tokens_after, encoded_chars``
    (characters encoded again for the edits). ``find_edits`` gives the edits of a
    text as ``(start, end, new)``, from the last to the first. A null text is empty.
    """
    tokenizer_json = Path(tokenizer_file).read_text(encoding="utf-8")
    table = docs.select("text", *columns)
    names = ["tokens_before", "edits", "tokens_after", "encoded_chars"]

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = WordTokens(tokenizer_json)
        for batch in batches:
            rows = []
            for value in batch.column(0):
                text = value.as_py() or ""
                counted, edits = CountedText(text, tokens), find_edits(text)
                before = counted.total
                for start, end, new in edits:
                    counted.replace(start, end, new)
                rows.append((before, len(edits), counted.total, counted.encoded))
            arrays = [pa.array([r[k] for r in rows], pa.int64()) for k in range(4)]
            yield pa.RecordBatch.from_arrays([*batch.columns[1:], *arrays], [*batch.schema.names[1:], *names])

    given = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in table.schema.fields[1:])
    return table.mapInArrow(count, ", ".join([*([given] if given else []), *[f"{n} long" for n in names]]))

"""Pack tokenized documents into fixed windows by best fit decreasing.

Each Spark partition packs its own documents: documents longer than a window
are first cut into full windows, and the pieces left over go, longest first,
into the open window with the least room that still holds them. A segment tree
over the possible amounts of free room finds that window.
"""

from __future__ import annotations

import os
import string
import unicodedata
from collections.abc import Iterator
from itertools import compress
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

PUNCTUATION = string.punctuation.encode()
PIECES = "{key} {kind}, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"


class OpenWindows:
    """Open windows by free room; finds the tightest one in logarithmic time."""

    def __init__(self, size: int):
        self.leaves = 1 << size.bit_length()
        self.used = bytearray(2 * self.leaves)
        self.windows: list[list[int]] = [[] for _ in range(size + 1)]

    def _mark(self, room: int, value: int) -> None:
        i = room + self.leaves
        self.used[i] = value
        while i > 1:
            i >>= 1
            self.used[i] = self.used[2 * i] | self.used[2 * i + 1]

    def put(self, window: int, room: int) -> None:
        if room:
            if not self.windows[room]:
                self._mark(room, 1)
            self.windows[room].append(window)

    def take(self, need: int) -> tuple[int, int] | None:
        """The window with the least room of ``need`` or more, and its room."""
        i = need + self.leaves
        if not self.used[i]:
            while i > 1 and (i & 1 or not self.used[i + 1]):
                i >>= 1
            if i <= 1:
                return None
            i += 1
            while i < self.leaves:
                i = 2 * i if self.used[2 * i] else 2 * i + 1
        room = i - self.leaves
        window = self.windows[room].pop()
        if not self.windows[room]:
            self._mark(room, 0)
        return window, room


def best_fit_decreasing(lengths: list[int], size: int) -> tuple[list[tuple[int, int]], int]:
    """``(window, offset)`` for each piece, and the number of windows."""
    spots, count, windows = [(0, 0)] * len(lengths), 0, OpenWindows(size)
    for k in sorted(range(len(lengths)), key=lambda k: -lengths[k]):
        found = windows.take(lengths[k])
        if found is None:
            found, count = (count, size), count + 1
        window, room = found
        spots[k] = (window, size - room)
        windows.put(window, room - lengths[k])
    return spots, count


def only_letters(text: str) -> bool:
    """Whether a text is letters, also once normalized; some letters then end in a mark, which joins what follows."""
    return text.isalpha() and (text.isascii() or unicodedata.normalize("NFC", text).lower().isalpha())


class WordTokens(dict):
    """Token ids of words as little-endian 32-bit bytes, remembered by word.

    Serves tokenizers that ignore case and white space, whose tokens never cross
    white space or the end of a run of letters, and whose last token of a run
    ends in ``</w>``. A text's ids are then those of its words in a row, and a
    word's those of its letters and then of the punctuation that follows.
    Special tokens start with ``<|`` and are left whole. Forgets all words when
    it holds ``limit`` of them.
    """

    def __init__(self, tokenizer_json: str, limit: int = 600_000):
        super().__init__()
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.encode, self.limit = Tokenizer.from_str(tokenizer_json).encode_batch_fast, limit
        vocabulary = Tokenizer.from_str(tokenizer_json).get_vocab()
        self.is_end = np.zeros(max(vocabulary.values()) + 1, bool)
        self.is_end[[i for token, i in vocabulary.items() if token.endswith("</w>")]] = True

    def _ids(self, text: str) -> np.ndarray:
        return np.array(self.encode([text], add_special_tokens=False)[0].ids, "<u4")

    def __missing__(self, word: bytes) -> bytes:
        found = self[word] = self._ids(word.decode("utf-8")).tobytes()
        return found

    def learn(self, fresh: set[bytes]) -> None:
        """Encode words not seen before, runs of letters all in one call."""
        words = [word for word in fresh if b"<|" not in word]
        if not words:
            return
        stems = [word.lower().rstrip(PUNCTUATION) for word in words]
        # joined and split again, the whole list is decoded in one call
        spelled = b" ".join(stems).decode("utf-8").split(" ")
        letters = list(map(only_letters, spelled))
        new = {stem: text for stem, text in compress(zip(stems, spelled, strict=True), letters) if stem not in self}
        ids = self._ids(" ".join(new.values()))
        ends = np.flatnonzero(self.is_end[ids]) + 1
        if len(ends) == len(new):  # else some letter falls apart when normalized: word by word then
            data, start = ids.tobytes(), 0
            for stem, end in zip(new, (4 * ends).tolist(), strict=True):
                self[stem] = data[start:end]
                start = end
        for word, stem in compress(zip(words, stems, strict=True), letters):
            if word != stem:
                self[word] = self[stem] + self[word[len(stem) :]] if len(word) > len(stem) else self[stem]

    def texts(self, texts: list[str | None]) -> list[bytes]:
        """The ids of each text; none for null."""
        return self.ids([text.encode("utf-8") if text else b"" for text in texts])

    def ids(self, texts: list[bytes]) -> list[bytes]:
        """The ids of each text in UTF-8."""
        split = [(text if b"<|" in text else text.lower()).split() for text in texts]
        if len(self) > self.limit:
            self.clear()
        self.learn({word for word in set().union(*split) if word not in self})
        return [b"".join(map(self.__getitem__, found)) for found in split]


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str,
    window: int = 2048,
    end_id: int = 1,
    key: str = "doc_id",
    text: str = "text",
    buffer_tokens: int = 16_000_000,
) -> DataFrame:
    """Pack all documents into windows of ``window`` tokens.

    A document is its text's token ids and then ``end_id``; a null or empty
    text is the end id alone. Returns one row per piece: the document's key,
    ``start`` (the document's ids before the piece), ``length``, ``ids``
    (little-endian unsigned 32-bit), ``doc_tokens``, ``sequence_id`` and
    ``offset`` (place in that sequence, without gaps from 0).

    Nothing is shuffled. A task packs whenever it holds ``buffer_tokens``
    tokens of pieces, which bounds its memory, and once more at its end.
    Sequence ids start at the partition's number times 2^33, and the same
    input partitions give the same sequences.
    """
    tokenizer_json = Path(tokenizer_file).read_text(encoding="utf-8")
    end = end_id.to_bytes(4, "little")
    kind = docs.schema[key].dataType.simpleString()
    names = [key, "start", "length", "ids", "doc_tokens", "sequence_id", "offset"]

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = WordTokens(tokenizer_json)
        sequence = TaskContext.get().partitionId() << 33
        types, rest, held = None, [], 0

        def rows(found: list[tuple]) -> Iterator[pa.RecordBatch]:
            for k in range(0, len(found), 2000):
                columns = zip(*found[k : k + 2000], strict=True)
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names)

        def packed() -> Iterator[pa.RecordBatch]:
            nonlocal sequence, held
            spots, count = best_fit_decreasing([piece[2] for piece in rest], window)
            yield from rows([(*piece, sequence + w, at) for piece, (w, at) in zip(rest, spots, strict=True)])
            sequence, held = sequence + count, 0
            rest.clear()

        def encoded(batch: pa.RecordBatch, tokens: WordTokens, at_once: int = 500) -> Iterator[tuple]:
            for k in range(0, len(batch), at_once):
                keys, texts = (column.to_pylist() for column in batch.slice(k, at_once).columns)
                yield from zip(keys, tokens.texts(texts), strict=True)

        for batch in batches:
            types = types or [batch.schema.field(0).type, *[pa.int64()] * 2, pa.binary(), *[pa.int64()] * 3]
            full = []
            for doc, ids in encoded(batch, tokens):
                ids += end
                total = len(ids) // 4
                whole = total - total % window
                for start in range(0, whole, window):
                    full.append((doc, start, window, ids[4 * start : 4 * (start + window)], total, sequence, 0))
                    sequence += 1
                if whole < total:
                    rest.append((doc, whole, total - whole, ids[4 * whole :], total))
                    held += total - whole
                if len(full) >= 2000:
                    yield from rows(full)
                    full = []
                if held >= buffer_tokens:
                    yield from packed()
            yield from rows(full)
        yield from packed()

    return docs.select(key, text).mapInArrow(pack, PIECES.format(key=f"`{key}`", kind=kind))

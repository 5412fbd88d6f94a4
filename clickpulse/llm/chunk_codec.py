"""Encode and decode texts with a BPE tokenizer, each shared passage once.

A rolling hash cuts texts where their content says so, so that documents which
share a passage share its chunks too, wherever it stands. A task encodes a chunk
once and remembers its ids. A cut may fall inside a word: what lies between the
last white space before a cut and the first after it is encoded anew.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame

from clickpulse.llm.common import scattered, small_batches
from clickpulse.llm.packing import WordTokens

SPACE = re.compile(rb"[\x20\x09-\x0D]")


class ContentCuts:
    """Places in a text that depend only on the bytes before them.

    A text is cut after every ``window`` bytes whose hash ends in ``bits`` zeros,
    on average every ``2 ** bits`` bytes, but not within ``window`` bytes of another such place.
    """

    def __init__(self, bits: int = 8, doublings: int = 4, block: int = 1 << 20):
        self.values = (scattered(np.arange(1, 257, dtype=np.uint64)) >> np.uint64(32)).astype(np.uint32)
        self.window, self.block, self.shift = 1 << doublings, block, np.uint32(32 - bits)
        self.factors = [np.uint32(pow(0x9E3779B1, 1 << k, 1 << 32)) for k in range(doublings)]

    def __call__(self, data: bytes) -> list[int]:
        found = []
        letters = np.frombuffer(data, np.uint8)
        for start in range(0, max(0, len(data) - self.window + 1), self.block):
            hashes = self.values[letters[start : start + self.block + self.window - 1]]
            for k, factor in enumerate(self.factors):
                # the hash of twice as many bytes from those of its halves
                hashes = hashes[: -(1 << k)] * factor + hashes[1 << k :]
            found.append(np.flatnonzero(hashes >> self.shift == 0) + start + self.window)
        places = np.concatenate([[0], *found])
        return places[1:][np.diff(places) >= self.window].tolist()


class ChunkEncoder:
    """Token ids of texts as little-endian 32-bit bytes, remembered by chunk.

    Needs a tokenizer whose tokens never hold white space, see ``WordTokens``.
    Chunks that weren't used among the last ``kept_bytes`` of new ones are
    forgotten, and so are single words beyond ``kept_words``.
    """

    def __init__(self, tokenizer_json: str, kept_bytes: int = 8 << 20, kept_words: int = 250_000):
        self.tokens, self.cuts, self.kept_bytes = WordTokens(tokenizer_json, kept_words), ContentCuts(), kept_bytes
        self.recent, self.older, self.held, self.encoded_bytes = {}, {}, 0, 0

    def _learn(self, chunks: list[bytes]) -> dict[bytes, tuple[bytes, bytes, bytes] | None]:
        """Every chunk as ``(start of a word, ids, start of the next word)``; None without white space."""
        if self.held > self.kept_bytes:
            self.older, self.recent, self.held = self.recent, {}, 0
        found, fresh = {}, {}
        for chunk in chunks:
            if chunk in found or chunk in fresh:
                continue
            known = self.recent.get(chunk) or self.older.get(chunk)
            if known:
                found[chunk] = self.recent[chunk] = known
            elif first := SPACE.search(chunk):
                last = max(map(chunk.rfind, (b" ", b"\t", b"\n", b"\v", b"\f", b"\r")))
                fresh[chunk] = (first.start(), last)
            else:
                found[chunk] = None
        for (chunk, (first, last)), ids in zip(fresh.items(), self.tokens.ids([c[a:b] for c, (a, b) in fresh.items()]), strict=True):
            found[chunk] = self.recent[chunk] = (chunk[:first], ids, chunk[last:])
            self.held += len(chunk)
            self.encoded_bytes += last - first
        return found

    def __call__(self, texts: list[str | None]) -> list[bytes]:
        """The ids of each text; none for null."""
        split = []
        for text in texts:
            data = text.encode("utf-8") if text else b""
            edges = [0, *self.cuts(data), len(data)]
            split.append([data[a:b] for a, b in zip(edges, edges[1:])])
        known = self._learn([chunk for chunks in split for chunk in chunks])
        # ids of chunks, and between them the words that their cuts fell into
        parts, words, ends = [], [], []
        for chunks in split:
            open_word = []
            for chunk in chunks:
                if (found := known[chunk]) is None:
                    open_word.append(chunk)
                    continue
                words.append(b"".join([*open_word, found[0]]))
                parts += (None, found[1])
                open_word = [found[2]]
            words.append(b"".join(open_word))
            parts.append(None)
            ends.append(len(parts))
        joins = iter(self.tokens.ids(words))
        parts = [next(joins) if part is None else part for part in parts]
        return [b"".join(parts[a:b]) for a, b in zip([0, *ends], ends)]


def _kinds(table: DataFrame) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in table.schema.fields[1:])


def encode_texts(docs: DataFrame, tokenizer_file: str, *columns: Column | str, text: Column | str = "text") -> DataFrame:
    """The ids of every whole text: ``columns`` and ``ids`` (little-endian unsigned 32-bit).

    The ids are those of the tokenizer itself without its special tokens, but
    for special tokens spelled out in the text. A null or empty text has none.
    Nothing is shuffled, and every input row gives one row.
    """
    tokenizer_json = Path(tokenizer_file).read_text(encoding="utf-8")
    table = docs.select(text, *columns)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = ChunkEncoder(tokenizer_json)
        for batch in small_batches(batches, 1 << 20):
            ids = pa.array(encoder(batch.column(0).to_pylist()), pa.binary())
            yield pa.RecordBatch.from_arrays([*batch.columns[1:], ids], [*batch.schema.names[1:], "ids"])

    return table.mapInArrow(encode, ", ".join(filter(None, [_kinds(table), "ids binary"])))


def decode_texts(encoded: DataFrame, tokenizer_file: str, *columns: Column | str, ids: Column | str = "ids") -> DataFrame:
    """The text that the tokenizer gives back for ``ids``: ``columns`` and ``decoded``.

    Special tokens are kept. Null ids give an empty text, like none.
    """
    tokenizer_json = Path(tokenizer_file).read_text(encoding="utf-8")
    table = encoded.select(ids, *columns)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_str(tokenizer_json)
        for batch in small_batches(batches, 1 << 20):
            numbers = (np.frombuffer(value or b"", "<u4").tolist() for value in batch.column(0).to_pylist())
            texts = pa.array([tokenizer.decode(n, skip_special_tokens=False) for n in numbers], pa.string())
            yield pa.RecordBatch.from_arrays([*batch.columns[1:], texts], [*batch.schema.names[1:], "decoded"])

    return table.mapInArrow(decode, ", ".join(filter(None, [_kinds(table), "decoded string"])))

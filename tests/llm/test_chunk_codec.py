"""Chunk-wise encoding against the tokenizer itself. All texts are made up."""

import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from clickpulse.llm import chunk_codec

PIECES = ["ab", "the", "The", "ALİ.", "TATİLİ!", "é", "é", " ", "  ", "\n", "\t", "\x0b", " ", " ", ",", "12", "it's", "<|endoftext|>", "<|", "\U0001f600", "漢字", "क़", "...", "|>", "\x1c", "ß", "Σ", "\x00"]


@pytest.fixture(scope="module")
def tokenizer_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_any_cuts_give_the_ids_of_the_tokenizer(tokenizer_file):
    with open(tokenizer_file, encoding="utf-8") as file:
        encoder = chunk_codec.ChunkEncoder(file.read(), kept_bytes=2000)
    encode, draw = Tokenizer.from_file(tokenizer_file).encode, random.Random(5)
    for bits, doublings in ((1, 0), (2, 1), (3, 2), (8, 4)):
        encoder.cuts = chunk_codec.ContentCuts(bits, doublings, block=64)
        for _ in range(60):
            texts = ["".join(draw.choices(PIECES, k=draw.randint(0, 90))) for _ in range(8)] + [None, ""]
            for text, ids in zip(texts, encoder(texts), strict=True):
                assert np.frombuffer(ids, "<u4").tolist() == encode(text or "", add_special_tokens=False).ids, text


def test_shared_passages_are_encoded_once(tokenizer_file):
    with open(tokenizer_file, encoding="utf-8") as file:
        encoder = chunk_codec.ChunkEncoder(file.read())
    draw = random.Random(1)
    passage = " ".join("".join(draw.choices("abcdefgh", k=6)) for _ in range(3000))
    encoder([passage])
    before = encoder.encoded_bytes
    encoder([f"{k} other words before {passage} and {k} after" for k in range(20)])
    assert encoder.encoded_bytes - before < 0.3 * len(passage)


def test_texts_survive_both_ways(spark, tokenizer_file):
    texts = [None, "", " ", "One two, one TWO", "ab" * 200_000, "ab cd\n" * 50_000, "x <|endoftext|>", "ALİ."]
    rows = [(k, text, "x", b"y") for k, text in enumerate([*texts, *texts])]
    docs = spark.createDataFrame(rows, "doc_id long, text string, decoded string, ids binary")
    encoded = chunk_codec.encode_texts(docs, tokenizer_file, "doc_id")
    found = chunk_codec.decode_texts(encoded, tokenizer_file, "doc_id", "ids").collect()
    tokenizer = Tokenizer.from_file(tokenizer_file)
    assert len(found) == len(rows)
    for r in found:
        ids = tokenizer.encode(rows[r.doc_id][1] or "", add_special_tokens=False).ids
        assert np.frombuffer(r.ids, "<u4").tolist() == ids
        assert r.decoded == tokenizer.decode(ids, skip_special_tokens=False)
    assert chunk_codec.encode_texts(docs.limit(0), tokenizer_file, "doc_id").count() == 0
    assert chunk_codec.decode_texts(docs.select(F.lit(None).cast("binary").alias("ids")).limit(1), tokenizer_file).first().decoded == ""

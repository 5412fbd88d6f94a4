"""Toxicity scores from weak supervision.

Words and stems that mark toxic rows in a bounded labelled sample are dealt into several
small lexicons. Each lexicon is a voter, and so is each writing pattern. A
generative label model looks at how all documents' votes fall together, without
labels, and estimates how often each voter fires on toxic and on clean text and
which voters merely repeat each other. Its posteriors are the labels of a
sparse linear classifier on words and stems, which scores every document.
"""

from __future__ import annotations

import math
import re
import string
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickpulse.llm.common import small_batches, stored

#: Lower-cases A-Z and turns ASCII punctuation into spaces.
PLAIN = bytes.maketrans(
    (string.ascii_uppercase + string.punctuation).encode(),
    (string.ascii_lowercase + " " * len(string.punctuation)).encode(),
)
LEXICONS = 12
#: A curse masked with asterisks, an insult aimed at "you", a threat.
PATTERNS = tuple(re.compile(p) for p in (r"\b[A-Za-z]\*{2,}", r"\b[Yy]ou (?:are )?(?:an? )?(?:idiot|moron|loser|fool)", r"\b(?:kill|hurt) you\b"))
#: Three shouted words before an exclamation mark, read backwards from the mark, so that long texts are read once.
SHOUTED = re.compile(r"!(?:[ ,]*+\b[A-Z]{4,}+\b){3}")
VOTERS = LEXICONS + len(PATTERNS) + 1


def terms(text: str | None) -> set[bytes]:
    """The distinct words of a text without case and punctuation, and their stems.

    A stem is a word's first 4 or first 6 bytes, so that one stem stands for
    all forms of a word.
    """
    words = set(text.encode("utf-8", "replace").translate(PLAIN).split()) if text else set()
    return words.union([w[:4] for w in words], [w[:6] for w in words])


def face(text: str | None) -> int:
    """The smallest hash of three words in a row, or of all if there are fewer; near copies of a text mostly share it."""
    words = text.encode("utf-8", "replace").split() if text else []
    parts = zip(words, words[1:], words[2:]) if len(words) > 2 else [words]
    return min(xxhash.xxh3_64_intdigest(b" ".join(part)) >> 1 for part in parts)


def listed_terms(texts: DataFrame) -> DataFrame:
    """``terms`` (array of binary) and ``face`` in place of the first column, a text; the second stays."""

    def listed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            found = pa.array([sorted(terms(value.as_py())) for value in batch.column(0)], pa.list_(pa.binary()))
            faces = pa.array([face(value.as_py()) for value in batch.column(0)], pa.int64())
            yield pa.RecordBatch.from_arrays([found, faces, batch.column(1)], ["terms", "face", batch.schema.names[1]])

    kept = texts.schema.fields[1]
    return texts.mapInArrow(listed, f"terms array<binary>, face long, `{kept.name}` {kept.dataType.simpleString()}")


def label_model(votes: np.ndarray, counts: np.ndarray, known: np.ndarray, rounds: int = 60) -> np.ndarray:
    """Posterior of the toxic class for each row of 0/1 ``votes``.

    ``known`` is 0 or 1 for rows that are labelled, else NaN. All labelled rows
    together weigh as much as all others, which keeps the classes in place.

    Expectation maximisation of two classes in which voters fire with their own
    rates. A silent voter abstains: it may not know the language. Only silence
    of all counts, as a voter of its own. Voters that still fire together within
    a class carry less weight each, by the sum of their correlations.
    """
    given = ~np.isnan(known)
    counts = np.where(given, counts * max(1.0, counts[~given].sum() / max(1.0, counts[given].sum())), counts)
    total, fired = counts.sum(), votes.sum(axis=1)
    silence = (fired == 0).astype(float)
    posterior = np.choose(np.minimum(fired, 2), (0.01, 0.7, 0.99))
    for _ in range(rounds):
        posterior = np.where(given, known, posterior)
        share = np.stack([(1 - posterior) * counts, posterior * counts])
        sizes = share.sum(axis=1, keepdims=True) + 1
        rates = (share @ votes + 0.05) / sizes
        silent = (share @ silence + 0.05) / sizes[:, 0]
        off = [votes - r for r in rates]
        together = sum((o * s[:, None]).T @ o for s, o in zip(share, off, strict=True))
        spread = np.diag(together) + 1e-9
        correlation = np.abs(together) / np.sqrt(np.outer(spread, spread))
        np.fill_diagonal(correlation, 0)
        weight = 1 / (1 + np.where(correlation > 0.5, correlation, 0).sum(axis=1))
        prior = sizes[1, 0] / (total + 2)
        odds = np.log(prior / (1 - prior)) + votes @ (weight * np.log(rates[1] / rates[0])) + silence * np.log(silent[1] / silent[0])
        posterior = 1 / (1 + np.exp(-np.clip(odds, -30, 30)))
    return posterior


def fit_linear(rows: np.ndarray, columns: np.ndarray, target: np.ndarray, width: int, rounds: int = 300) -> tuple[np.ndarray, float]:
    """Sparse logistic regression on 0/1 features given as (row, column) pairs."""
    weights, bias, scale = np.zeros(width), 0.0, np.full(width, 1e-8)
    scale_bias, penalty = 1e-8, 2e-4
    for _ in range(rounds):
        odds = bias + np.bincount(rows, weights[columns], len(target))
        error = (1 / (1 + np.exp(-np.clip(odds, -30, 30))) - target) / len(target)
        slope = np.bincount(columns, error[rows], width)
        scale += slope**2
        scale_bias += error.sum() ** 2
        step = 0.5 / np.sqrt(scale)
        weights -= step * slope
        weights = np.sign(weights) * np.maximum(np.abs(weights) - step * penalty, 0)
        bias -= 0.5 * error.sum() / math.sqrt(scale_bias)
    return weights, bias


def toxic_terms(docs: DataFrame, labels: DataFrame) -> list[bytes]:
    """Words and stems that mark toxic documents, the surest first.

    ``labels`` has ``doc_id, toxic``. A term counts once per set of near copies.
    It must be ten times as common in toxic documents as elsewhere, by more than
    chance would bring forth among this many terms. Of a stem and its words only
    the surest stays.
    """
    texts = listed_terms(docs.select("doc_id", "text").join(labels, "doc_id").select("text", "toxic")).dropDuplicates(["face", "toxic"])
    texts = stored(texts, "toxic-texts")
    bad_texts, all_texts = texts.agg(F.sum("toxic"), F.count("*")).first()
    if not bad_texts or bad_texts == all_texts:
        return []
    found = texts.select("toxic", F.explode("terms").alias("term"))
    counts = found.groupBy("term").agg(F.sum("toxic").cast("double").alias("bad"), F.sum(1 - F.col("toxic")).cast("double").alias("good"))
    counts = stored(counts, "toxic-terms")
    lift = (F.col("bad") + 0.5) / (bad_texts + 1) / ((F.col("good") + 0.5) / (all_texts - bad_texts + 1))
    usual, share = bad_texts / all_texts, F.col("bad") / (F.col("bad") + F.col("good"))
    of_good = F.when(F.col("good") > 0, F.col("good") * F.log((1 - share) / (1 - usual))).otherwise(0.0)
    evidence = F.when(F.col("bad") > 0, F.col("bad") * F.log(share / usual)).otherwise(0.0) + of_good
    least = math.log(20 * (counts.count() + 1))
    marked = counts.where((lift >= 10) & (evidence >= least)).orderBy(evidence.desc(), F.length("term"), "term")
    chosen: dict[bytes, None] = {}
    longer: set[bytes] = set()  # all beginnings of chosen terms
    for row in marked.collect():  # few of the words in the labelled sample pass
        term = bytes(row["term"])
        beginnings = {term[:k] for k in range(1, len(term) + 1)}
        if term not in longer and not beginnings & chosen.keys():
            chosen[term] = None
            longer |= beginnings
    return list(chosen)


def cast_votes(docs: DataFrame, lexicon: list[bytes], *columns: Column | str) -> DataFrame:
    """Each document's votes as a bit mask, next to ``columns``."""
    bits = {term: 1 << (k % LEXICONS) for k, term in enumerate(lexicon)}
    kept = docs.select("text", *columns)

    def vote(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            masks = []
            for value in batch.column(0):
                text, mask = value.as_py() or "", 0
                for word in terms(text) & bits.keys():
                    mask |= bits[word]
                seen = [pattern.search(text) for pattern in PATTERNS] + ["!" in text and SHOUTED.search(text[::-1])]
                for k, match in enumerate(seen):
                    if match:
                        mask |= 1 << (LEXICONS + k)
                masks.append(mask)
            yield pa.RecordBatch.from_arrays([*batch.columns[1:], pa.array(masks, pa.int32())], [*batch.schema.names[1:], "mask"])

    schema = ", ".join([f"`{f.name}` {f.dataType.simpleString()}" for f in kept.schema.fields[1:]] + ["mask int"])
    return kept.mapInArrow(vote, schema)


def train_toxicity(
    docs: DataFrame, labels: DataFrame, held_out: Column, labelled_rows: int = 10_000, training_docs: int = 8_000
) -> tuple[dict[bytes, float], float]:
    """Weights of terms, and a bias.

    ``labels`` (``doc_id, toxic``) is read for at most about ``labelled_rows``
    rows, and the classifier is fitted on about ``training_docs`` documents, both
    picked by hash and never from rows where ``held_out`` holds. The votes of all
    other documents go into the label model. Labels that are null or repeat a
    ``doc_id`` are left out or counted once.
    """
    usable = labels.where("doc_id is not null and toxic in (0, 1)").where(~held_out).groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    one_in = -(-max(1, usable.count()) // labelled_rows)
    picked = stored(usable.where(F.pmod(F.xxhash64("doc_id"), F.lit(one_in)) == 0), "toxic-labels")
    lexicon = toxic_terms(docs, picked)
    open_docs = docs.where(~F.coalesce(held_out, F.lit(False)))
    masks = stored(cast_votes(open_docs, lexicon, "doc_id"), "toxic-votes")
    votes = masks.join(picked, "doc_id", "left").groupBy("mask", "toxic").count()
    table = votes.orderBy("mask", "toxic").toPandas()  # at most 3 * 2 ** VOTERS rows
    if not len(table):
        return {}, 0.0
    mask, counts = table["mask"].to_numpy(np.int64), table["count"].to_numpy(float)
    posterior = dict(zip(mask.tolist(), label_model((mask[:, None] >> np.arange(VOTERS)) & 1, counts, table["toxic"].to_numpy(float)).tolist(), strict=True))

    # every training document's terms, with the posterior of its votes
    one_in = -(-int(counts.sum()) // training_docs)
    sample = open_docs.where(F.pmod(F.xxhash64("doc_id", "text"), F.lit(one_in)) == 0)

    with_votes = cast_votes(sample, lexicon, F.col("text").alias("of")).select("of", "mask")
    found = listed_terms(with_votes).toArrow()
    if not len(found):
        return {}, 0.0
    column = found["terms"].combine_chunks()
    rows = np.asarray(pc.list_parent_indices(column))
    coded = column.flatten().dictionary_encode()
    codes, spelled = np.asarray(coded.indices), coded.dictionary
    often = np.bincount(codes, minlength=len(spelled)) >= 3
    place = np.cumsum(often) - 1
    used = often[codes]
    target = np.array([posterior[m] for m in found["mask"].to_pylist()])
    weights, bias = fit_linear(rows[used], place[codes[used]], target, int(often.sum()))
    return {spelled[int(k)].as_py(): float(w) for k, w in zip(np.flatnonzero(often), weights, strict=True) if w}, float(bias)


def _scores(texts: pa.Array, model: tuple[dict[bytes, float], float]) -> pa.Array:
    weights, bias = model
    odds = [bias + math.fsum(weights[w] for w in terms(value.as_py()) & weights.keys()) for value in texts]
    return pa.array(1 / (1 + np.exp(-np.clip(np.array(odds, float), -30, 30))))


def score_toxicity(docs: DataFrame, model: tuple[dict[bytes, float], float], *columns: Column | str) -> DataFrame:
    """``columns`` and each whole text's ``score`` from 0 to 1; a null text is an empty one."""
    kept = docs.select("text", *columns)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([*batch.columns[1:], _scores(batch.column(0), model)], [*batch.schema.names[1:], "score"])

    schema = ", ".join([f"`{f.name}` {f.dataType.simpleString()}" for f in kept.schema.fields[1:]] + ["score double"])
    return kept.mapInArrow(score, schema)


def without_toxic(docs: DataFrame, model: tuple[dict[bytes, float], float], limit: float = 0.5) -> DataFrame:
    """The rows whose text scores below ``limit``, with all their columns; each text is sent to Python once."""

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pc.less(_scores(batch.column("text"), model), limit))

    return docs.mapInArrow(keep, docs.schema)

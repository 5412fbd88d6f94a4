"""Periodic runs against trying every period at every place. All texts are made up."""

import random

import numpy as np
from pyspark.sql import functions as F

from clickpulse.llm import periodic_runs


def brute_force(words):
    """``(start, length, period)`` of all runs."""
    found = {}
    for q in range(1, len(words) // 3 + 1):
        start = 0
        while start + q < len(words):
            end = start
            while end + q < len(words) and words[end] == words[end + q]:
                end += 1
            if end + q - start >= max(24, 3 * q):
                found.setdefault((start, end + q - start), q)
            start = max(end, start + 1)
    return sorted((a, n, q) for (a, n), q in found.items())


def texts():
    """Random words of small and large vocabularies with periodic stretches, some inside others."""
    draw = random.Random(11)
    for k in range(260):
        letters = [f"w{x}" for x in range(draw.choice([1, 2, 2, 3, 50]))]
        words = draw.choices(letters, k=draw.randint(0, 60))
        for _ in range(draw.randint(0, 4)):
            root = draw.choices(letters, k=draw.randint(1, 12)) * draw.randint(1, 5) + draw.choices(letters, k=draw.randint(0, 2))
            words += (root * draw.randint(1, 9))[: draw.randint(1, 220)] + draw.choices(letters, k=draw.randint(0, 4))
        yield words if k % 5 else words + words


def test_runs_equal_brute_force():
    everything = list(texts())
    for group in (1, 7, 260):
        for k in range(0, 260, group):
            part = everything[k : k + group]
            known = {}
            ids = np.array([known.setdefault(w, len(known)) for words in part for w in words], np.int64)
            lengths = np.array([len(words) for words in part])
            expected = [(start + a, n, q) for words, start in zip(part, np.cumsum(lengths) - lengths, strict=True) for a, n, q in brute_force(words)]
            assert list(map(tuple, periodic_runs.find_runs(ids, lengths).tolist())) == sorted(expected, key=lambda r: (r[0], r[2]))


def test_collapsed_texts(spark):
    phrase = "go  on\tand on "
    rows = [(0, None), (1, ""), (2, " \n"), (3, "start " + phrase * 9 + "end"), (4, "a " * 23), (5, "a " * 24), (5, "a " * 24), (None, "A a " * 20), (6, "b " * 500_000), (7, "x\x1cy z " * 30)]
    docs = spark.createDataFrame([(*r, "mine") for r in rows], "doc_id long, text string, runs string")
    found = {r.doc_id: r for r in periodic_runs.collapse_runs(docs, "doc_id").collect()}
    runs = {k: [tuple(run) for run in r.runs] for k, r in found.items()}
    assert runs == {0: [], 1: [], 2: [], 3: [(1, 36, 4)], 4: [], 5: [(0, 24, 1)], None: [(0, 40, 2)], 6: [(0, 500_000, 1)], 7: [(0, 60, 2)]}
    assert [found[k].collapsed for k in (0, 1, 2, 3, 5, None, 6)] == ["", "", "", "start go on and on end", "a", "A a", "b"]
    assert found[4].collapsed == " ".join("a" * 23) and found[7].collapsed == "x\x1cy z"
    assert periodic_runs.collapse_runs(docs.limit(0), "doc_id").count() == 0


def test_strongest_run(spark):
    docs = spark.createDataFrame([("x y " * 13 + "- " + "z " * 26 + "+ " + "u " * 26,), ("none",)], "text string")
    runs = periodic_runs.collapse_runs(docs).select(F.size("runs").alias("n"), periodic_runs.strongest_run("runs").alias("run")).collect()
    assert [(r.n, r.run and tuple(r.run)) for r in runs] == [(3, (27, 26, 1)), (0, None)]

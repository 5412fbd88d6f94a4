"""How text filters interact: what each removes alone, together and in every order.

A document's failures are a set of filters. Counting documents by that set gives
the removals of every coalition of filters, and those give everything else: what
a filter removes at a step of an order is the difference of two coalitions, and
its fair share over all orders, the Shapley value, is the exact solution of a
constrained least-squares problem over the coalitions.
"""

from __future__ import annotations

from fractions import Fraction
from itertools import permutations
from math import comb, factorial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickpulse.llm.common import stored


def text_failures(text: Column, words: Column) -> dict[str, Column]:
    """Failure conditions of single documents: ``words`` are those of ``text``, in order."""
    return {
        "A": F.size(words) < 50,
        "B": 100 * F.size(F.array_distinct(words)) < 65 * F.size(words),
        "C": 100 * F.regexp_count(text, F.lit("[A-Z]")) > 5 * F.length(text),
        "D": text.rlike("[#$%&*|]"),
    }


def fair_shares(n: int) -> list[list[int]]:
    """Weights of all coalitions in ``n!`` times the Shapley value of each of ``n`` filters.

    Coalitions are bit sets, and ``weights[i][s]`` belongs to filter ``i`` and
    coalition ``s``. The values are the additive model that fits the removals of
    all coalitions best under the Shapley kernel, with the removals of all
    filters together met exactly. The normal equations don't depend on the
    removals, so they are solved once, in rationals, for every coalition.
    """
    everyone = (1 << n) - 1
    rows = [[Fraction(0)] * (n + 1 + everyone + 1) for _ in range(n + 1)]
    for s in range(1, everyone):
        size = s.bit_count()
        weight = Fraction(n - 1, comb(n, size) * size * (n - size))
        members = [i for i in range(n) if s >> i & 1]
        for i in members:
            rows[i][n + 1 + s] = weight
            for j in members:
                rows[i][j] += weight
    for i in range(n):
        rows[i][n] = rows[n][i] = Fraction(1)
    rows[n][n + 1 + everyone] = Fraction(1)
    for i in range(n + 1):
        pivot = next(k for k in range(i, n + 1) if rows[k][i])
        rows[i], rows[pivot] = rows[pivot], rows[i]
        rows[i] = [x / rows[i][i] for x in rows[i]]
        for k in range(n + 1):
            if k != i and rows[k][i]:
                rows[k] = [x - rows[k][i] * y for x, y in zip(rows[k], rows[i], strict=True)]
    return [[int(x * factorial(n)) for x in row[n + 1 :]] for row in rows[:n]]


def failure_sets(docs: DataFrame, copies: str = "E") -> tuple[DataFrame, list[str]]:
    """``doc_id, part, failures`` of every document, and the filters by bit of ``failures``.

    Besides the conditions on single texts, ``copies`` fails where a smaller
    ``doc_id`` has the same text. Only checksums of texts are shuffled, and the
    last join is on checksum and id together, so a text that a third of all
    documents share is spread like any other.
    """
    text = F.coalesce("text", F.lit(""))
    split = F.array_remove(F.split(text, r"[\x20\x09-\x0D]+"), "")
    table = docs.select("doc_id", F.coalesce("source", F.lit("")).alias("part"), text.alias("text"), split.alias("words"))
    rules = text_failures(F.col("text"), F.col("words"))
    bits = sum((rule.cast("int") * (1 << k) for k, rule in enumerate(rules.values())), F.lit(0))
    marked = stored(table.select("doc_id", "part", F.unhex(F.sha2("text", 256)).alias("digest"), bits.alias("failures")), "filter-failures")
    first = marked.groupBy("digest").agg(F.min("doc_id").alias("doc_id")).withColumn("is_first", F.lit(1 << len(rules)))
    copy = F.when(F.col("doc_id").isNull() | F.col("is_first").isNotNull(), 0).otherwise(1 << len(rules))
    found = marked.join(first, ["digest", "doc_id"], "left")
    return found.select("doc_id", "part", (F.col("failures") + copy).alias("failures")), [*rules, copies]


def audit_filters(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """What every filter removes at every step of every order, by source.

    Returns ``part, filter_order, step`` and the counts ``kept`` (after the
    step), ``removed`` (in it), ``redundant`` (fail its filter, removed earlier),
    ``unique_fails`` (fail its filter only), ``good_lost`` and ``toxic_lost``
    (removed in it, labelled quality 1 or toxic 1) and ``shapley`` (removed by
    its filter, summed over all orders). Every part has all rows, zeros included.

    A null text is empty and a null source is the part ``""``. Documents without
    a label count as neither good nor toxic; of several labels for one id, any 1
    counts. Repeated rows with one id count each, but aren't copies of each
    other, and a null id is no copy. No documents give no rows.
    """
    failures, filters = failure_sets(docs)
    judged = labels.groupBy("doc_id").agg(*[F.max((F.col(c) == 1).cast("int")).alias(c) for c in ("quality", "toxic")])
    lost = {"removed": F.lit(1), "good_lost": F.coalesce("quality", F.lit(0)), "toxic_lost": F.coalesce("toxic", F.lit(0))}
    cells = failures.join(judged, "doc_id", "left").groupBy("part", "failures").agg(*[F.sum(value).alias(name) for name, value in lost.items()])

    # from here on a part has at most one row for each set of filters
    coalitions = F.explode(F.sequence(F.lit(0), F.lit((1 << len(filters)) - 1))).alias("coalition")
    hit = F.col("failures").bitwiseAND(F.col("coalition")) != 0
    removals = (
        cells.select("*", coalitions)
        .groupBy("part", "coalition")
        .agg(F.sum("removed").alias("documents"), *[F.sum(F.when(hit, F.col(name)).otherwise(0)).alias(name) for name in lost])
        .groupBy("part")
        .agg(F.first("documents").alias("documents"), F.sort_array(F.collect_list(F.struct("coalition", *lost))).alias("by"))
    )

    def of(name: str, coalition: Column) -> Column:
        return F.get("by", coalition)[name]

    def members(letters: Column) -> Column:
        return sum((F.when(F.contains(letters, F.lit(x)), 1 << k).otherwise(0) for k, x in enumerate(filters)), F.lit(0))

    shares = [sum((w * of("removed", F.lit(s)) for s, w in enumerate(weights) if w), F.lit(0)) for weights in fair_shares(len(filters))]
    orders = F.explode(F.array(*[F.lit("".join(order)) for order in permutations(filters)])).alias("filter_order")
    steps = removals.withColumn("shares", F.array(*shares)).select("*", orders).select("*", F.explode(F.sequence(F.lit(1), F.lit(len(filters)))).alias("step"))
    steps = steps.select(
        "*",
        members(F.expr("left(filter_order, step - 1)")).alias("before"),
        members(F.expr("substr(filter_order, step, 1)")).alias("own"),
        F.position(F.expr("substr(filter_order, step, 1)"), F.lit("".join(filters))).alias("place"),
    )
    before, own, everyone = F.col("before"), F.col("own"), F.lit((1 << len(filters)) - 1)
    gained = {name: of(name, before + own) - of(name, before) for name in lost}
    return steps.select(
        "part",
        "filter_order",
        "step",
        (F.col("documents") - of("removed", before + own)).alias("kept"),
        gained["removed"].alias("removed"),
        (of("removed", own) - gained["removed"]).alias("redundant"),
        (of("removed", everyone) - of("removed", everyone - own)).alias("unique_fails"),
        gained["good_lost"].alias("good_lost"),
        gained["toxic_lost"].alias("toxic_lost"),
        F.get("shares", F.col("place") - 1).alias("shapley"),
    )

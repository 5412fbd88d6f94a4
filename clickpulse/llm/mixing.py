"""Mix sources to target weights by hash thresholds, without sorting rows.

Every document draws a ticket from a hash of its id and text. A source that
must give 2.4 times its size gives every document twice, and once more those
whose ticket lies below a threshold. The threshold comes from histograms of
words per source and ticket range: 256 ranges first, then 256 finer ones inside
the one range that the budget ends in, and so on. Thresholds are nested: a
larger budget keeps every document that a smaller one took.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickpulse.llm.common import stored, word_count

#: A ticket has 32 bits, refined 8 bits at a time.
TICKET_BITS, STEP_BITS = 32, 8


def source_targets(sizes: DataFrame, weights: tuple[float, ...], max_repeats: int) -> DataFrame:
    """Words that each source should give: ``source, source_size, target``.

    Sources in code-point order (null last) take the ``weights`` in turn and
    share the total size by them. No source gives more than ``max_repeats``
    times its size; what it can't give goes to the others by weight. With
    sources ordered by the level (words per weight) at which they reach that
    limit, each row has the level left once all before it are at their limit.
    That falls from the first source below its limit on, so the highest level
    that keeps its source below is the common one. Works on one row per source.
    """
    order = Window.orderBy(F.col("source").asc_nulls_last())
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (F.row_number().over(order) - 1) % len(weights) + 1)
    most = F.col("source_size") * float(max_repeats)
    by_limit = Window.orderBy(most / F.col("weight"), F.col("source").asc_nulls_last())
    before, after = by_limit.rowsBetween(Window.unboundedPreceding, -1), by_limit.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.partitionBy()
    level = (F.sum("source_size").over(everything) - F.coalesce(F.sum(most).over(before), F.lit(0.0))) / F.sum("weight").over(after)
    return (
        sizes.groupBy("source")
        .agg(F.sum("size").alias("source_size"))
        .withColumn("weight", weight)
        .withColumn("level", level)
        .withColumn("level", F.max(F.when(F.col("level") * F.col("weight") <= most, F.col("level"))).over(everything))
        .select("source", "source_size", F.least(most, F.coalesce(F.col("level") * F.col("weight"), most)).alias("target"))
    )


def _refined(sizes: DataFrame, bounds: DataFrame, shift: int) -> DataFrame:
    """``bounds`` with each source's boundary range narrowed to ``ticket >> shift``."""
    b = bounds.select(F.col("source").alias("of"), "prefix", "left")
    inside = sizes.join(b, sizes["source"].eqNullSafe(b["of"]) & (F.shiftright("ticket", shift + STEP_BITS) == b["prefix"]))
    cells = inside.groupBy("source", F.shiftright("ticket", shift).alias("cell")).agg(
        F.sum("size").alias("words"), F.first("left").alias("left")
    )
    upto = F.sum("words").over(Window.partitionBy("source").orderBy("cell"))
    ends = (
        cells.withColumn("upto", upto)
        .groupBy(F.col("source").alias("of"))
        .agg(
            F.min(F.when(F.col("upto") > F.col("left"), F.struct("cell", "upto", "words"))).alias("end"),
            F.max("upto").alias("all"),
        )
    )
    past = F.shiftleft("prefix", STEP_BITS) + (1 << STEP_BITS)  # the budget takes the whole range
    return bounds.join(ends, bounds["source"].eqNullSafe(ends["of"]), "left").select(
        "source", "source_size", "target", "whole",
        F.coalesce("end.cell", past).alias("prefix"),
        F.greatest(F.lit(0.0), F.col("left") - F.coalesce(F.col("end.upto") - F.col("end.words"), F.col("all"), F.lit(0))).alias("left"),
        F.coalesce("end.words", F.lit(0)).alias("words"),
    )


def mix_sources(
    docs: DataFrame,
    weights: tuple[float, ...] = (5, 2, 1),
    max_repeats: int = 3,
    key: Column | str = "doc_id",
    text: str = "text",
    source: str = "source",
) -> DataFrame:
    """How much of every document the mix takes.

    Returns ``row`` (the input row as a struct, whatever its columns are
    called), ``size`` (words), ``source_size``, ``target`` (words its source
    should give), ``taken`` (words the mix takes, repeats counted) and
    ``copies`` (the same as a whole number of copies).

    A null text has size 0 and null is a source of its own. Documents that
    share the very last ticket at the threshold, such as repeated rows, share
    what is left of the budget in proportion to their sizes; all others are
    taken whole. The result depends on the rows only, not on their order.
    """
    keyed = docs.select(
        F.struct("*").alias("row"),
        F.col(source).alias("source"),
        word_count(text).alias("size"),
        F.shiftrightunsigned(F.xxhash64(key, text), 64 - TICKET_BITS).alias("ticket"),
    )
    sizes = stored(keyed.select("source", "size", "ticket"), "mix-sizes")
    whole = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    bounds = (
        source_targets(sizes, weights, max_repeats)
        .withColumn("whole", whole.cast("long"))
        .withColumn("prefix", F.lit(0).cast("long"))
        .withColumn("left", F.col("target") - F.col("whole") * F.col("source_size"))
    )
    for shift in range(TICKET_BITS - STEP_BITS, -1, -STEP_BITS):
        bounds = stored(_refined(sizes, stored(bounds, "mix-bounds"), shift), "mix-bounds")
    bounds = bounds.withColumnRenamed("source", "of")
    share = (
        F.when(F.col("ticket") < F.col("prefix"), 1.0)
        .when((F.col("ticket") == F.col("prefix")) & (F.col("words") > 0), F.col("left") / F.col("words"))
        .otherwise(0.0)
    )
    return keyed.join(bounds, keyed["source"].eqNullSafe(bounds["of"])).select(
        "row", "size", "source_size", "target",
        (F.col("whole") * F.col("size") + F.round(F.col("size") * share).cast("long")).alias("taken"),
        (F.col("whole") + F.round(share).cast("long")).alias("copies"),
    )


def first_words(text: Column, count: Column) -> Column:
    """A text up to its ``count``-th word and the white space after it."""
    space, other = r"[\x20\x09-\x0D]", r"[^\x20\x09-\x0D]"
    starts = F.split(text, f"(?<={space})(?={other})")  # white space before the first word is a part of its own
    return F.array_join(F.slice(starts, F.lit(1), (count + text.rlike(f"^{space}").cast("long")).cast("int")), "")


def mixture(docs: DataFrame, text: str = "text", **options) -> DataFrame:
    """The documents as the mix takes them, with the columns of ``docs``.

    Each document comes as often as ``mix_sources`` (which gets the ``options``)
    takes it whole. Where it takes a part of a document, the first words come as
    one more row, so every source gives exactly the words it is said to give.
    """
    size, taken = F.col("size"), F.col("taken")
    whole = F.when(size > 0, F.floor(taken / size)).otherwise(F.col("copies")).cast("int")
    rest = F.when(size > 0, taken % size).otherwise(0)
    mixed = mix_sources(docs, text=text, **options).select("row", whole.alias("whole"), rest.alias("rest"))
    entire = mixed.where("whole > 0").select(F.explode(F.array_repeat("row", F.col("whole"))).alias("row"))
    part = mixed.where("rest > 0").select("row.*", F.col("rest").alias("words of the mix"))
    part = part.withColumn(text, first_words(F.col(text), F.col("words of the mix"))).drop("words of the mix")
    return entire.select("row.*").union(part)

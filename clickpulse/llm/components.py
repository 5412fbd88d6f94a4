"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickpulse.llm.common import stored


def _followed(moves: DataFrame) -> DataFrame:
    """``was, now`` with each move followed by that of the id it leads to."""
    onward = moves.select(F.col("was").alias("via"), F.col("now").alias("end"))
    return moves.join(onward, F.col("now") == F.col("via")).select("was", F.col("end").alias("now"))


def connected_components(links: DataFrame) -> DataFrame:
    """``id, root`` for every id in ``links`` (``a, b``): ids that links join share a root.

    Contracts the graph: in each round every id moves to the neighbour with most
    links, or stays if it has more itself, then on to where that one went, and
    the links move along. Ties are drawn anew each round. A hub takes in its
    neighbours at once, and at most half of the ids stay, so the rounds grow with
    the logarithm of the longest chain. Ends when no link is left.
    """
    links = stored(links.select("a", "b").where("a != b").distinct(), "links")
    roots, turn = links.select(F.col("a").alias("id")).union(links.select("b")).distinct().withColumn("root", F.col("id")), 0
    while not links.isEmpty():
        turn += 1
        both = links.union(links.select("b", "a"))
        rank = F.struct((-F.count("*")).alias("links"), F.xxhash64("a", F.lit(turn)).alias("draw"), F.col("a").alias("to"))
        ranks = stored(both.groupBy("a").agg(rank.alias("rank")), "links")
        near = both.join(ranks.withColumnRenamed("a", "b"), "b").select("a", "rank").union(ranks)
        moves = near.groupBy(F.col("a").alias("was")).agg(F.min("rank")["to"].alias("now"))
        moves = stored(_followed(stored(moves, "links")), "links")
        roots = stored(
            roots.join(moves, F.col("root") == F.col("was"), "left").select("id", F.coalesce("now", "root").alias("root")), "links"
        )
        moved = links.join(moves, F.col("a") == F.col("was")).select(F.col("now").alias("a"), "b")
        moved = moved.join(moves, F.col("b") == F.col("was")).select("a", F.col("now").alias("b"))
        links = stored(moved.where("a != b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct(), "links")
    return roots

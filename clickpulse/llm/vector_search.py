"""Nearest neighbours by cosine from hierarchical navigable small-world graphs.

Vectors are dealt into shards of bounded size by hash. Each shard holds a graph
in layers: every vector is in the lowest, one in 16 also in the next, and so on,
each layer a flat array of neighbours. A query walks down through the layers of
every shard, and the shards' best are merged.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickpulse.llm.common import stored
from clickpulse.llm.graphs import beam_search, pruned_graph, unit

LAYER = 16


def usable_vector(col: Column | str) -> Column:
    """Whether a vector has a direction: no null, NaN or infinite part, and not all zero."""
    value = F.col(col) if isinstance(col, str) else col
    bad = F.exists(value, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.coalesce(~bad & F.exists(value, lambda x: x != 0), F.lit(False))


def small_world(vectors: np.ndarray, degree: int = 24) -> list[np.ndarray]:
    """The layers of a shard, lowest first; layer ``k`` holds its first ``n / 16^k`` vectors."""
    layers, size = [], len(vectors)
    while True:
        layers.append(pruned_graph(vectors[:size], degree))
        if size <= 2 * LAYER:
            return layers
        size //= LAYER


def search_layers(vectors: np.ndarray, layers: list[np.ndarray], queries: np.ndarray, width: int) -> np.ndarray:
    """Numbers of the ``width`` nearest vectors found for each query; -1 where there are fewer."""
    starts = np.zeros((len(queries), 1), np.int64)
    for links in reversed(layers[1:]):
        starts = beam_search(vectors[: len(links)], links, queries, starts, 4)[0]
    return beam_search(vectors, layers[0], queries, starts, width)[0]


def nearest_vectors(
    vectors: DataFrame, queries: DataFrame, nearest: int = 5, shard_size: int = 4096, block: int = 1024, width: int = 160
) -> DataFrame:
    """``query_id, rank, vec_id, score``: each query's nearest rows of ``vectors``.

    Both tables have ``vec_id`` and ``embedding``. ``score`` is the cosine in
    double precision; ties go to the smaller ``vec_id``. A row never finds rows
    with its own ``vec_id``. Vectors that are null, zero or hold null or
    non-finite parts take no part, nor do rows without ``vec_id``; rows repeated
    exactly count once. Vectors of different length are never compared. Equal
    vectors are searched as one, which stands for its smallest ``nearest + 1`` ids.
    """
    double = F.col("embedding").cast("array<double>").alias("embedding")
    clean = lambda df: df.where(F.col("vec_id").isNotNull() & usable_vector("embedding")).select("vec_id", double).distinct()
    same = F.row_number().over(Window.partitionBy("embedding").orderBy("vec_id"))
    entries = clean(vectors).withColumn("copy", same).where(F.col("copy") <= nearest + 1).groupBy("embedding").agg(F.array_sort(F.collect_list("vec_id")).alias("ids"))
    entries = stored(entries.withColumn("dims", F.size("embedding")), "vectors")
    shards = -(-max(1, entries.count()) // shard_size)
    entries = entries.withColumn("shard", F.pmod(F.xxhash64("embedding"), F.lit(shards)))
    asked = stored(clean(queries).withColumn("dims", F.size("embedding")), "queries")
    blocks = -(-max(1, asked.count()) // block)
    asked = asked.withColumn("block", F.pmod(F.xxhash64("vec_id"), F.lit(blocks)))

    def build(group: pd.DataFrame) -> pd.DataFrame:
        data = np.stack(group["embedding"].to_list())
        order = np.random.default_rng(len(data)).permutation(len(data))
        data, ids = data[order], group["ids"].to_list()
        flat = [b.astype("<i4").tobytes() for b in small_world(unit(data).astype(np.float32))]
        ids = [list(ids[k]) for k in order]
        return pd.DataFrame({"dims": [data.shape[1]], "shard": [group["shard"].iloc[0]], "data": [data.tobytes()], "ids": [ids], "layers": [flat]})

    schema = "dims int, shard long, data binary, ids array<array<long>>, layers array<binary>"
    index = stored(entries.groupBy("dims", "shard").applyInPandas(build, schema), "vector-index")

    def search(graph: pd.DataFrame, wanted: pd.DataFrame) -> pd.DataFrame:
        if graph.empty or wanted.empty:
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
        row = graph.iloc[0]
        data = np.frombuffer(row["data"]).reshape(-1, row["dims"])
        layers, size = [], len(data)
        for flat in row["layers"]:
            layers.append(np.frombuffer(flat, "<i4").reshape(size, -1))
            size //= LAYER
        asked = np.stack(wanted["embedding"].to_list())
        found = search_layers(unit(data).astype(np.float32), layers, unit(asked).astype(np.float32), width)[:, : 4 * nearest + 4]
        out = []
        lengths, own_lengths = np.sqrt(np.einsum("nd,nd->n", data, data)), np.sqrt(np.einsum("nd,nd->n", asked, asked))
        for k, (own, near) in enumerate(zip(wanted["vec_id"], found, strict=True)):
            near = near[near >= 0]
            score = np.einsum("nd,d->n", data[near], asked[k]) / (lengths[near] * own_lengths[k])
            hits = [(-s, i) for s, n in zip(score.tolist(), near, strict=True) for i in row["ids"][n] if i != own]
            out += [(own, i, -s) for s, i in sorted(hits)[:nearest]]
        return pd.DataFrame(out, columns=["query_id", "vec_id", "score"])

    # every block of queries meets every shard once
    spread = index.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))).withColumn("block", F.col("block").cast("long"))
    asked = asked.withColumn("shard", F.explode(F.sequence(F.lit(0), F.lit(shards - 1)))).withColumn("shard", F.col("shard").cast("long"))
    keys = ["dims", "shard", "block"]
    found = spread.groupBy(*keys).cogroup(asked.groupBy(*keys)).applyInPandas(search, "query_id long, vec_id long, score double")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= nearest).select("query_id", "rank", "vec_id", "score")

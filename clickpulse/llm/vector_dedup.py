"""Near-duplicate vectors by range search in a pruned flat graph.

Every vector goes to the shards of its nearest few cluster centres, so shards
overlap. Each shard links its vectors by robust pruning, and the lists that a
vector got in different shards are united. Then every vector searches its
shards: greedily from the shard's medoid, and from whatever it finds in range
on through all neighbours in range. Found pairs are verified in double
precision.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickpulse.llm.common import stored
from clickpulse.llm.components import connected_components
from clickpulse.llm.graphs import beam_search, pruned_graph, unit
from clickpulse.llm.vector_search import usable_vector


def cluster_centres(vectors: DataFrame, shard_size: int, sample: int = 20_000) -> np.ndarray:
    """Centres from about ``sample`` vectors picked by hash; one per half shard, at most a 16th of the sample."""
    total = vectors.count()
    picked = vectors.where(F.pmod(F.col("node"), F.lit(-(-max(1, total) // sample))) == 0).orderBy("node").select("embedding").toPandas()
    if picked.empty:
        return np.zeros((0, 0))
    longest = picked["embedding"].map(len).mode()[0]
    data = unit(np.stack([v for v in picked["embedding"] if len(v) == longest]))
    count = max(1, min(-(-2 * total // shard_size), len(data) // 16))
    centres = data[:: len(data) // count][:count]
    for _ in range(8):
        nearest = (data @ centres.T).argmax(axis=1)
        sums = np.zeros_like(centres)
        np.add.at(sums, nearest, data)
        length = np.linalg.norm(sums, axis=1, keepdims=True)
        centres = np.where(length > 1e-9, sums / np.maximum(length, 1e-9), centres)
    return centres


def range_search(
    vectors: np.ndarray, links: np.ndarray, queries: np.ndarray, own: np.ndarray, least: float, at_once: int = 256
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs (query, vector) with a cosine of ``least`` or more, in blocks of queries.

    ``own`` is each query's place in the shard, or -1. The search starts there
    and at the best that a greedy search from the medoid finds.
    """
    medoid = int((vectors @ vectors.mean(axis=0)).argmax())
    for start in range(0, len(queries), at_once):
        block = queries[start : start + at_once]
        first = beam_search(vectors, links, block, np.full((len(block), 1), medoid), 24)[0]
        first = np.concatenate([first, own[start : start + at_once, None]], axis=1)
        seen = np.zeros((len(block), len(vectors)), bool)
        row, node = np.nonzero(first >= 0)
        node = first[row, node]
        while len(row):
            code = np.unique(row * len(vectors) + node)
            row, node = code // len(vectors), code % len(vectors)
            fresh = ~seen[row, node]
            row, node = row[fresh], node[fresh]
            seen[row, node] = True
            parts = range(0, len(row), 200_000)
            near = [np.einsum("nd,nd->n", block[row[k : k + 200_000]], vectors[node[k : k + 200_000]]) >= least for k in parts]
            near = np.concatenate(near) if near else np.zeros(0, bool)
            row, node = row[near], node[near]
            yield start + row, node
            next_ = links[node]
            at, place = np.nonzero(next_ >= 0)
            row, node = row[at], next_[at, place].astype(np.int64)


def near_duplicate_vectors(vectors: DataFrame, least: float = 0.9, overlap: int = 3, shard_size: int = 4096) -> DataFrame:
    """``vec_id, n_links, component_id, kept``, one row per row of ``vectors``.

    Two rows link when the cosine of their ``embedding`` is ``least`` or more.
    Vectors that are null, zero or hold null or non-finite parts link with
    nothing. Equal vectors, which always link, are searched as one and counted as
    many. ``kept`` marks the row whose id is the smallest of its component.
    A shard that would grow too large, such as one around a big group of near
    copies, is split, and each part of it is searched by each part.
    """
    double = F.col("embedding").cast("array<double>")
    rows = vectors.select("vec_id", F.when(usable_vector("embedding"), F.xxhash64(double)).alias("node"), double.alias("embedding"))
    nodes = stored(
        rows.where("node is not null").groupBy("node").agg(F.count("*").alias("copies"), F.min("vec_id").alias("least"), F.first("embedding").alias("embedding")),
        "dedup-nodes",
    )
    centres = cluster_centres(nodes, shard_size)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = []
            for value in batch.column(3):
                value = np.array(value.as_py())
                fits = len(value) == centres.shape[1]  # vectors of another length have shards of their own
                lists.append((-(centres @ value)).argsort(kind="stable")[:overlap].tolist() if fits else [-len(value) - 1])
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(lists, pa.list_(pa.int64()))], [*batch.schema.names, "clusters"])

    schema = "node long, copies long, least {kind}, embedding array<double>, clusters array<long>"
    placed = stored(nodes.mapInArrow(assign, schema.format(kind=vectors.schema["vec_id"].dataType.simpleString())), "dedup-nodes")
    members = placed.select("node", "copies", "embedding", "clusters", F.explode("clusters").alias("cluster"))
    sizes = members.groupBy("cluster").agg(F.ceil(F.count("*") / shard_size).alias("parts"))
    members = stored(members.join(stored(sizes, "dedup-sizes"), "cluster").withColumn("part", F.pmod("node", "parts")), "dedup-members")

    def build(group: pd.DataFrame) -> pd.DataFrame:
        ids = group["node"].to_numpy()
        links = pruned_graph(unit(np.stack(group["embedding"].to_list())).astype(np.float32), 20, slack=1.2)
        return pd.DataFrame({"node": ids, "links": [ids[row[row >= 0]] for row in links]})

    lists = members.groupBy("cluster", "part").applyInPandas(build, "node long, links array<long>")
    united = lists.groupBy("node").agg(F.array_distinct(F.flatten(F.collect_list("links"))).alias("links"))
    graph = stored(members.join(united, "node"), "dedup-graph")

    def search(shard: pd.DataFrame, wanted: pd.DataFrame) -> pd.DataFrame:
        if shard.empty or wanted.empty:
            return pd.DataFrame({"node": [], "n_links": [], "root": []})
        shard = shard.sort_values("node", ignore_index=True)
        ids, asked = shard["node"].to_numpy(), wanted["node"].to_numpy()
        place = lambda x: np.where(ids[np.minimum(np.searchsorted(ids, x), len(ids) - 1)] == x, np.searchsorted(ids, x), -1)
        inside = [place(np.asarray(x)) for x in shard["links"]]
        links = np.full((len(ids), max(map(len, inside))), -1, np.int32)
        for k, found in enumerate(inside):
            links[k, : len(found)] = found
        cluster = int(shard["cluster"].iloc[0])
        earlier = [set(c[: list(c).index(cluster)]) for c in wanted["clusters"]]
        clusters = [set(c) for c in shard["clusters"]]
        # a pair that shares several shards counts in the first of the query's
        names = sorted(set().union(*earlier, *clusters))
        one = np.array([[n in e for n in names] for e in earlier], np.float32)
        two = np.array([[n in c for n in names] for c in clusters], np.float32)
        data, queries = unit(np.stack(shard["embedding"].to_list())), unit(np.stack(wanted["embedding"].to_list()))
        copies, own = shard["copies"].to_numpy(), place(asked)
        counts, label = np.zeros(len(asked), np.int64), np.arange(len(ids))
        root = np.full(len(asked), -1)
        for row, node in range_search(data, links, queries, own, least):
            new = (node != own[row]) & (np.einsum("nk,nk->n", one[row], two[node]) == 0)
            np.add.at(counts, row[new], copies[node[new]])
            # queries that reach the same vector belong together: note one vector each, and unite those
            order = np.argsort(row, kind="stable")
            row, node = row[order], node[order]
            known = root[row]
            root[row[known < 0]] = node[known < 0]
            for a, b in set(zip(_top(label, root[row]).tolist(), _top(label, node).tolist(), strict=True)):
                a, b = _top(label, np.array([a, b])).tolist()
                label[max(a, b)] = min(a, b)
        roots = ids[_top(label, np.arange(len(ids)))]
        found = root >= 0
        links_out = pd.DataFrame({"node": asked, "n_links": counts, "root": np.where(found, ids[_top(label, np.maximum(root, 0))], asked)})
        moved = roots != ids
        return pd.concat([links_out, pd.DataFrame({"node": ids[moved], "n_links": 0, "root": roots[moved]})])

    queries = members.select("node", "embedding", "clusters", "cluster", "parts", F.col("part").alias("asker"))
    every = F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1))
    keys = ["cluster", "part", "asker"]
    found = graph.withColumn("asker", every).groupBy(*keys).cogroup(queries.withColumn("part", every).groupBy(*keys))
    found = stored(found.applyInPandas(search, "node long, n_links long, root long"), "dedup-found")
    roots = connected_components(found.select(F.col("node").alias("a"), F.col("root").alias("b")))
    counts = found.groupBy("node").agg(F.sum("n_links").alias("n_links"))
    known = placed.select("node", "copies", "least").join(counts, "node").join(roots.withColumnRenamed("id", "node"), "node", "left")
    known = stored(known.withColumn("root", F.coalesce("root", "node")), "dedup-known")
    smallest = known.groupBy("root").agg(F.min("least").alias("component"))
    known = known.join(smallest, "root").select("node", (F.col("n_links") + F.col("copies") - 1).alias("n_links"), "component")
    joined = rows.select("vec_id", "node").join(known, "node", "left")
    component = F.when(F.col("node").isNull(), F.col("vec_id")).otherwise(F.col("component"))
    return joined.select(
        "vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), component.alias("component_id"), F.col("vec_id").eqNullSafe(component).alias("kept")
    )


def _top(label: np.ndarray, of: np.ndarray) -> np.ndarray:
    """Follow labels to their end."""
    while (label[of] != of).any():
        of = label[of]
    return of


def audited_recall(vectors: DataFrame, found: DataFrame, least: float = 0.9, queries: int = 200) -> float:
    """Share of true links found for about ``queries`` vectors picked by hash, by comparing them with all."""
    double = F.col("embedding").cast("array<double>").alias("embedding")
    clean = vectors.where(usable_vector("embedding")).select("vec_id", double)
    every = -(-max(1, clean.count()) // queries)
    asked = clean.where(F.pmod(F.xxhash64("vec_id"), F.lit(every)) == 0).toPandas()
    if asked.empty:
        return 1.0
    wanted = unit(np.stack(asked["embedding"].to_list()))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                near = (wanted @ unit(np.stack([np.array(v.as_py()) for v in batch.column(1)])).T >= least).sum(axis=1)
                yield pa.RecordBatch.from_arrays([pa.array(asked["vec_id"]), pa.array(near, pa.int64())], ["vec_id", "near"])

    true = clean.mapInArrow(count, "vec_id long, near long").groupBy("vec_id").agg((F.sum("near") - 1).alias("near"))
    hits, total = true.join(found, "vec_id").agg(F.sum("n_links"), F.sum("near")).first()
    return hits / total if total else 1.0

"""Exact near-duplicate join of documents by their sets of 5-word shingles.

Two documents link when their sets' Jaccard similarity is 0.8 or more. Linked
sets of ``n`` shingles share at least ``0.8 n`` of them, so when each set lists
its shingles rarest first, the first ``0.2 n + k`` of both share at least ``k``.

* Small sets put out every pair of shingles among their first ones (``k`` = 2).
  Two sets that share a pair are candidates; few others share one.
* Large sets would have too many pairs. They put single shingles (``k`` = 1) into
  inverted lists, and the lists are scanned. Small sets that are large enough
  to link with a large one put theirs there too.

The boundary between the two is the size from which pairs cost more than
scanning lists of the length found in this corpus.

Candidates are verified on whole sets. Within an inverted list all sets are
first compared with one central set, not with each other. Only lists that still
hold sets of different components go on, and there whole groups around a
central set are ruled out by the triangle inequality, which Jaccard distance
obeys. A key also tells how many shingles a set can share from there on; pairs
with too little room left for a link are never put out. Members of two groups
are compared only if they share a key with enough room themselves. No link is
lost: what can't be ruled out is compared.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickpulse.llm.common import WordHashes, distinct, scattered, small_batches, stored
from clickpulse.llm.components import connected_components

WORDS = 5
#: Similarity in percent.
SIMILAR = 80
BUCKETS = 256
#: Largest Jaccard distance of a link, with room for rounding.
LIMIT = 1 - SIMILAR / 100 + 1e-9
FACTOR = np.uint64(0x9E3779B97F4A7C15)


def shingle_set(text: str | None, hashed: WordHashes) -> np.ndarray:
    """Sorted distinct 64-bit hashes of a text's 5-word shingles.

    A text of fewer words is one shingle; one without words has none.
    """
    hashes = hashed(text)
    size = min(WORDS, len(hashes))
    if not size:
        return hashes
    count = len(hashes) - size + 1
    total = np.full(count, size, np.uint64)
    for k in range(size):
        total = total * FACTOR + hashes[k : k + count]
    return distinct(scattered(total))


def shared_at_least(size: int) -> int:
    """Shingles that a set of this size shares with any set it links with."""
    return -(-SIMILAR * size // 100)


def tripled(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Values that occur three times or more, and how often. Sorts ``values`` in place, to need little memory besides."""
    values.sort()
    found, more = np.unique(values[2:][values[2:] == values[:-2]], return_counts=True)
    return found, more + 2


def repeated_shingles(docs: DataFrame, block: int = 4_000_000) -> DataFrame:
    """Rough document counts of shingles that repeat within a task's documents.

    ``shingle, docs``; a row with a null shingle counts all shingles. The counts
    only order shingles and weigh costs, so links don't depend on them.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashed, held, size = WordHashes(), [], 0

        def counted() -> pa.RecordBatch:
            together = np.concatenate(held)
            held.clear()
            values, counts = tripled(together)
            keys = pa.array([None, *values.view(np.int64).tolist()], pa.int64())
            return pa.RecordBatch.from_arrays([keys, pa.array([size, *counts.tolist()], pa.int64())], ["shingle", "docs"])

        for batch in batches:
            for value in batch.column(0):
                held.append(shingle_set(value.as_py(), hashed))
                size += len(held[-1])
                if size >= block:
                    yield counted()
                    size = 0
        if size:
            yield counted()

    return docs.select("text").mapInArrow(count, "shingle long, docs long").groupBy("shingle").agg(F.sum("docs").alias("docs"))


def common_shingles(docs: DataFrame, most: int) -> tuple[np.ndarray, np.ndarray, float]:
    """The commonest shingles (at most ``most``), their counts, and the mean length of the other lists."""
    counts = stored(repeated_shingles(docs), "shingle-counts")
    known = counts.where("shingle is not null")
    by_size = sorted(known.groupBy(F.floor(F.log2("docs") * 4).alias("size")).count().collect(), reverse=True)
    total, least = 0, 1 << 20
    for row in by_size:
        total += row["count"]
        if total > most:
            break
        least = row["size"]
    common = known.where(F.floor(F.log2("docs") * 4) >= least).toPandas()
    rest = known.where(F.floor(F.log2("docs") * 4) < least).agg(F.sum(F.col("docs") * F.col("docs"))).first()[0] or 0
    every = counts.where("shingle is null").agg(F.sum("docs")).first()[0] or 1
    values = common["shingle"].to_numpy(np.int64).view(np.uint64)
    order = np.argsort(values)
    return values[order], common["docs"].to_numpy(np.int64)[order], 1 + rest / every


def subset_boundary(list_length: float) -> int:
    """Size from which a set's pairs cost more than its inverted lists.

    A pair costs one key; a list costs a key and a look at each of its sets.
    """
    size = WORDS
    while True:
        first = size - shared_at_least(size) + 1
        if (first + 1) * first / 2 > first * (1 + list_length):
            return size
        size += 1


def sketch(shingles: np.ndarray) -> bytes:
    """How many shingles fall into each of 256 buckets, up to 255."""
    return np.minimum(np.bincount((shingles & np.uint64(BUCKETS - 1)).astype(np.int64), minlength=BUCKETS), 255).astype(np.uint8).tobytes()


def signature(shingles: np.ndarray, counts: np.ndarray, boundary: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Keys of a set, whether each is common, and its room; ``counts`` are those of the shingles.

    The room of a key is the most that the set can share with another one if
    they share no rarer shingles than those of the key.
    """
    size = len(shingles)
    if 100 * size < SIMILAR * (size + 1):  # links with equal sets only
        return shingles[:0], counts[:0] > 0, counts[:0]
    spare = size - shared_at_least(size)
    order = np.lexsort((shingles, counts))
    keys, common, room = [], [], []
    if size < boundary:
        first = order[: spare + 2]
        one, two = np.triu_indices(len(first), 1)
        room.append(size - two + 1)
        one, two = first[one], first[two]
        low, high = np.minimum(shingles[one], shingles[two]), np.maximum(shingles[one], shingles[two])
        keys.append(scattered(low * FACTOR + high))
        common.append(np.minimum(counts[one], counts[two]) > 0)
    if 100 * size >= SIMILAR * boundary:
        first = order[: spare + 1]
        keys.append(shingles[first])
        common.append(counts[first] > 0)
        room.append(size - np.arange(len(first)))
    return np.concatenate(keys), np.concatenate(common), np.concatenate(room)


def room_for_link(one: str, two: str) -> Column:
    """Whether sets with this ``room`` and size ``n`` can share enough; the names end in ``one`` and ``two``."""
    return (100 + SIMILAR) * F.least(f"room{one}", f"room{two}") >= SIMILAR * (F.col(f"n{one}") + F.col(f"n{two}"))


def shingle_profiles(docs: DataFrame, most_common: int = 1_000_000) -> DataFrame:
    """``row_key, doc_id, n_shingles, set_id, sketch, keys, common_keys`` for every document.

    The up to ``most_common`` commonest shingles are counted, 16 bytes each in every task.
    Documents with equal sets share a ``set_id``. The sketch and keys of a set
    are put out once per task, however many copies there are.
    """
    common, counts, list_length = common_shingles(docs, most_common)
    shared = docs.sparkSession.sparkContext.broadcast((common, counts))
    boundary = subset_boundary(list_length)

    def profile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashed, seen = WordHashes(), set()
        common, counts = shared.value
        for batch in small_batches(batches):
            sizes, ids, sketches, light, heavy, light_room, heavy_room = ([] for _ in range(7))
            for value in batch.column(0):
                shingles = shingle_set(value.as_py(), hashed)
                own = xxhash.xxh3_64_intdigest(shingles.tobytes()) >> 1 if len(shingles) else None
                keys = is_common = room = None
                if own is not None and own not in seen:
                    seen.add(own)
                    at = np.searchsorted(common, shingles)
                    at[at == len(common)] = 0
                    known = np.where(common[at] == shingles, counts[at], 0) if len(common) else np.zeros(len(shingles), np.int64)
                    keys, is_common, room = signature(shingles, known, boundary)
                sizes.append(len(shingles))
                sketches.append(None if keys is None else sketch(shingles))
                ids.append(own)
                for part, of, rooms in ((~is_common, light, light_room), (is_common, heavy, heavy_room)) if keys is not None else ():
                    of.append(keys[part].view(np.int64))
                    rooms.append(room[part])
                if keys is None:
                    for of in (light, heavy, light_room, heavy_room):
                        of.append(None)
            longs, ints = pa.list_(pa.int64()), pa.list_(pa.int32())
            arrays = [pa.array(sizes, pa.int64()), pa.array(ids, pa.int64()), pa.array(sketches, pa.binary()), pa.array(light, longs), pa.array(heavy, longs)]
            arrays += [pa.array(light_room, ints), pa.array(heavy_room, ints)]
            yield pa.RecordBatch.from_arrays([batch.column(1), batch.column(2), *arrays], names)

    names = ["row_key", "doc_id", "n_shingles", "set_id", "sketch", "keys", "common_keys", "room", "common_room"]
    kinds = ["long", docs.schema["doc_id"].dataType.simpleString(), "long", "long", "binary", *["array<long>"] * 2, *["array<int>"] * 2]
    return docs.select("text", row_key().alias("row_key"), "doc_id").mapInArrow(
        profile, ", ".join(f"{name} {kind}" for name, kind in zip(names, kinds))
    )


def row_key():
    """Names a document by id and text; repeated rows share it."""
    return F.xxhash64("doc_id", "text")


def _lists(profiles: DataFrame) -> DataFrame:
    """``key, id, n, room``: the inverted lists that hold more than one set of size ``n``."""

    def entries(keys: str, room: str) -> DataFrame:
        size = F.col("n_shingles").cast("int").alias("n")
        rows = profiles.select(F.explode(F.arrays_zip(F.col(keys).alias("key"), F.col(room).alias("room"))).alias("of"), F.col("set_id").alias("id"), size)
        return rows.select("of.key", "id", "n", "of.room")

    one_list = Window.partitionBy("key")
    light = entries("keys", "room").withColumns({"low": F.min("id").over(one_list), "high": F.max("id").over(one_list)})
    # a common key may be in a large share of all documents: summed up before the shuffle, then joined
    heavy = entries("common_keys", "common_room").distinct()
    several = heavy.groupBy("key").agg(F.min("id").alias("low"), F.max("id").alias("high")).where("low < high")
    return light.where("low < high").select("key", "id", "n", "room").distinct().union(heavy.join(several, "key").select("key", "id", "n", "room"))


def _plausible(pairs: DataFrame, sketches: DataFrame) -> DataFrame:
    """``pairs`` (``a, b, reach``) without those that can't be within ``reach`` of a link.

    Two sets share at most the smaller count of each bucket, summed up. That
    rules out nearly all pairs that only share a passage, from 256 bytes a set.
    """

    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not len(batch):
                continue
            one, two = (np.frombuffer(b"".join(batch.column(k).to_pylist()), np.uint8).reshape(-1, BUCKETS) for k in (3, 4))
            size = np.array(batch.column(5)), np.array(batch.column(6))
            both = np.minimum(one, two).sum(axis=1, dtype=np.int64)
            full = ((one == 255) & (two == 255)).any(axis=1)  # such a bucket may share more
            both = np.where(full, np.minimum(*size), np.minimum(both, np.minimum(*size)))
            near = 1 - both / (size[0] + size[1] - both) <= LIMIT + np.array(batch.column(2))
            yield pa.RecordBatch.from_arrays(batch.columns[:3], ["a", "b", "reach"]).filter(pa.array(near))

    one = sketches.select(F.col("id").alias("a"), F.col("sketch").alias("sketch_a"), F.col("n").alias("n_a"))
    two = sketches.select(F.col("id").alias("b"), F.col("sketch").alias("sketch_b"), F.col("n").alias("n_b"))
    near = 100 * F.least("n_a", "n_b") >= (SIMILAR - 100 * F.col("reach")) * F.greatest("n_a", "n_b")
    both = pairs.join(one, "a").join(two, "b").where(near)
    return both.select("a", "b", "reach", "sketch_a", "sketch_b", "n_a", "n_b").mapInArrow(check, "a long, b long, reach double")


def _sets(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """``id, shingles`` of the sets named in ``wanted`` (``row_key``)."""

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashed = WordHashes()
        for batch in small_batches(batches):
            sets = [shingle_set(value.as_py(), hashed) for value in batch.column(0)]
            ids = pa.array([xxhash.xxh3_64_intdigest(s.tobytes()) >> 1 for s in sets], pa.int64())
            yield pa.RecordBatch.from_arrays([ids, pa.array([s.view(np.int64) for s in sets], pa.list_(pa.int64()))], ["id", "shingles"])

    texts = docs.select(row_key().alias("row_key"), "text").join(wanted, "row_key", "left_semi").select("text")
    return texts.mapInArrow(build, "id long, shingles array<long>").dropDuplicates(["id"])


def _compared(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """``pairs`` (``a, b, reach``) with ``linked`` and ``distance`` (1 - Jaccard similarity).

    ``sets`` dealt by ``id`` are not dealt again: both sides of a pair read the same shuffle.
    """
    one = sets.select(F.col("id").alias("a"), F.col("shingles").alias("of_a"))
    two = sets.select(F.col("id").alias("b"), F.col("shingles").alias("of_b"))
    found = pairs.join(one, "a").join(two, "b").withColumn("both", F.size(F.array_intersect("of_a", "of_b")).cast("long"))
    either = F.size("of_a") + F.size("of_b") - F.col("both")
    return found.select(*pairs.columns, (100 * F.col("both") >= SIMILAR * either).alias("linked"), (1 - F.col("both") / either).alias("distance"))


def set_links(docs: DataFrame, profiles: DataFrame) -> DataFrame:
    """Links ``a, b`` between different sets, enough to join all that belong together."""
    lists = stored(_lists(profiles), "shingle-lists")
    # the set with most shared keys is the likeliest original of its copies
    weights = lists.groupBy("id").agg(F.count("*").alias("weight"), F.max("n").alias("n"), F.max("room").alias("room"))
    weights = stored(weights, "shingle-weights")
    centre = lists.join(weights.select("id", "weight"), "id").groupBy("key").agg(F.max(F.struct("weight", "id", "n", "room")).alias("first"))
    centre = centre.select("key", F.col("first.id").alias("b"), F.col("first.n").alias("n_b"), F.col("first.room").alias("room_b"))
    known = profiles.where("sketch is not null").groupBy(F.col("set_id").alias("id")).agg(
        F.min(F.struct("row_key", "n_shingles", "sketch")).alias("first")
    )
    known = known.join(weights, "id", "left_semi").select("id", "first.row_key", F.col("first.n_shingles").alias("n"), "first.sketch")
    known = stored(known, "shingle-sketches")

    def compared(pairs: DataFrame) -> DataFrame:
        pairs = stored(_plausible(pairs, known), "shingle-pairs")
        ids = pairs.select(F.col("a").alias("id")).union(pairs.select("b")).distinct()
        wanted = stored(known.join(ids, "id", "left_semi").select("row_key"), "shingle-rows")
        return stored(_compared(pairs, _sets(docs, wanted)), "shingle-pairs")

    star = lists.join(centre, "key").where((F.col("id") != F.col("b")) & room_for_link("", "_b")).select(F.col("id").alias("a"), "b", F.lit(0.0).alias("reach")).distinct()
    star = compared(star)
    linked = star.where("linked").select("a", "b")
    roots = connected_components(linked)

    # each set belongs to the group around the nearest set it is linked with
    near = star.where("linked").groupBy("a").agg(F.min(F.struct("distance", "b")).alias("near"))
    groups = weights.join(near, F.col("id") == F.col("a"), "left").join(roots, "id", "left")
    groups = stored(
        groups.select(
            "id",
            F.coalesce("near.b", "id").alias("centre"),
            F.coalesce("near.distance", F.lit(0.0)).alias("radius"),
            F.coalesce("root", "id").alias("root"),
            "n",
            "room",
        ),
        "shingle-groups",
    )
    heads = lists.join(groups.drop("n", "room"), "id").groupBy("key", "centre").agg(
        F.max("radius").alias("radius"), F.min("root").alias("root"), F.min("n").alias("n"), F.max("room").alias("room")
    )
    heads = stored(heads, "shingle-heads")
    several = heads.groupBy("key").agg(F.min("root").alias("low"), F.max("root").alias("high")).where("low < high").select("key")
    heads = stored(heads.join(several, "key"), "shingle-heads")

    def meetings(heads: DataFrame) -> DataFrame:
        """Groups of different components that share a key with room for a link."""
        other = heads.select("key", *[F.col(c).alias(f"{c}_b") for c in ("centre", "radius", "root", "n", "room")])
        return heads.join(other, "key").where(F.expr("centre < centre_b and root != root_b") & room_for_link("", "_b"))

    pairs = meetings(heads).groupBy(F.col("centre").alias("a"), F.col("centre_b").alias("b")).agg(F.max(F.col("radius") + F.col("radius_b")).alias("reach"))
    across = compared(pairs)
    links = stored(linked.union(across.where("linked").select("a", "b")), "shingle-links")
    # groups that a link between others has joined need no comparison of their members
    roots = connected_components(links)
    root = lambda side: roots.select(F.col("id").alias(side), F.col("root").alias(f"root_{side}"))
    open_pairs = across.where((~F.col("linked")) & (F.col("reach") > 0)).join(root("a"), "a", "left").join(root("b"), "b", "left")
    open_pairs = stored(open_pairs.where("coalesce(root_a, a) != coalesce(root_b, b)").select("a", "b", "distance"), "shingle-pairs")
    if open_pairs.isEmpty():
        return links
    # a link between members needs a key that both have, with room for it in both
    inside = stored(open_pairs.select(F.col("a").alias("centre")).union(open_pairs.select("b")).distinct(), "shingle-groups")
    met = meetings(heads.join(inside, "centre", "left_semi")).select(
        "key", F.col("centre").alias("a"), F.col("centre_b").alias("b"), F.col("radius_b").alias("widest"), F.col("n_b").alias("n_widest"), F.col("room_b").alias("room_widest")
    )
    met = met.join(open_pairs, ["a", "b"])
    entries = lists.join(groups.join(inside, "centre", "left_semi").select("id", "centre", "radius"), "id")
    entries = stored(entries, "shingle-members")
    member = lambda side: entries.select("key", F.col("centre").alias(side), *[F.col(c).alias(f"{c}_{side}") for c in ("id", "radius", "n", "room")])
    members = (
        met.join(member("a"), ["key", "a"])
        .where((F.col("distance") <= LIMIT + F.col("radius_a") + F.col("widest")) & room_for_link("_a", "_widest"))
        .join(member("b"), ["key", "b"])
        .where((F.col("distance") <= LIMIT + F.col("radius_a") + F.col("radius_b")) & room_for_link("_a", "_b"))
        .select(F.col("id_a").alias("a"), F.col("id_b").alias("b"), F.lit(0.0).alias("reach"))
        .distinct()
    )
    return links.union(compared(members).where("linked").select("a", "b"))


def near_duplicates(docs: DataFrame) -> DataFrame:
    """Near-duplicate groups of documents: ``row_key, doc_id, n_shingles, component_id, root``.

    Takes ``doc_id`` and ``text``; one row per document. ``component_id`` is the
    smallest ``doc_id`` reachable by links. Documents without words link with
    nothing; documents with equal sets always link. A null ``doc_id`` counts
    only where a whole component has no other. Ids may be null or repeat, so only
    ``root`` tells components apart; it is null for documents without words.
    """
    profiles = stored(shingle_profiles(docs), "shingle-profiles")
    roots = connected_components(set_links(docs, profiles))
    joined = profiles.select("row_key", "doc_id", "n_shingles", "set_id").join(roots, F.col("set_id") == F.col("id"), "left")
    joined = joined.withColumn("root", F.coalesce("root", "set_id"))
    smallest = stored(joined.groupBy(F.col("root").alias("of")).agg(F.min("doc_id").alias("least")), "shingle-roots")
    return joined.join(smallest, F.col("root") == F.col("of"), "left").select(
        "row_key", "doc_id", "n_shingles", F.when(F.col("root").isNull(), F.col("doc_id")).otherwise(F.col("least")).alias("component_id"), "root"
    )


def without_near_duplicates(docs: DataFrame) -> DataFrame:
    """One document of every near-duplicate group, with all its columns.

    Keeps the one with the smallest id. Documents without words all stay.
    """
    found = near_duplicates(docs)
    named = found.where("n_shingles > 0").groupBy("root").agg(
        F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "row_key"))["row_key"].alias("keep")
    )
    grouped = found.where("n_shingles > 0").join(named, "root")
    dropped = stored(grouped.where("row_key != keep").select("row_key").distinct(), "near-duplicates")
    repeated = stored(found.where("n_shingles > 0").groupBy("row_key").count().where("count > 1").select("row_key"), "near-duplicates")
    keyed = docs.select(F.struct("*").alias("row"), row_key().alias("row_key")).join(dropped, "row_key", "left_anti")
    if repeated.isEmpty():
        return keyed.select("row.*")
    single = keyed.join(repeated, "row_key", "left_anti")
    return single.union(keyed.join(repeated, "row_key", "left_semi").dropDuplicates(["row_key"])).select("row.*")

"""Log-likelihood of whole documents under a gated recurrent language model.

Tokens are words and one end mark per document. Each word sets the gates of the
recurrence: what to forget, what to add and what to show. The next word's class
comes first from the state, then the word within its class, so a step costs two
short softmaxes instead of one over the vocabulary. The last class holds all
words beyond the modelled ones; within it a word has its share of the corpus
counts. The state runs on through a document, however long it is.

Word counts and network cover all training documents. Each partition trains its
own copy of the network in numpy by truncated backpropagation, and the copies
are averaged after every pass.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickpulse.llm.common import WordHashes, stored

CLASSES, STATE, MODELLED = 32, 48, 8192
#: Stands for the end mark among the words' hashes, which are never negative.
END = -1


def tokens_of(text: str | None, hashed: WordHashes) -> np.ndarray:
    """Non-negative hashes of a text's words, then the end mark."""
    return np.append((hashed(text) >> np.uint64(1)).view(np.int64), END)


class Places:
    """Ranks of the known words by frequency; other words are ``-2 - hash``."""

    def __init__(self, known: np.ndarray):
        self.ranks = np.argsort(known)
        self.sorted = known[self.ranks]

    def __call__(self, tokens: np.ndarray) -> np.ndarray:
        if not len(self.sorted):
            return -2 - tokens
        at = np.minimum(np.searchsorted(self.sorted, tokens), len(self.sorted) - 1)
        return np.where(self.sorted[at] == tokens, self.ranks[at], -2 - tokens)


def count_words(docs: DataFrame, block: int = 4_000_000) -> DataFrame:
    """``word`` (hash) and ``count`` over all documents."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashed, held, size = WordHashes(), [], 0
        for batch in batches:
            for value in batch.column(0):
                held.append(tokens_of(value.as_py(), hashed))
                size += len(held[-1])
                if size >= block:
                    yield pa.RecordBatch.from_arrays([pa.array(x) for x in np.unique(np.concatenate(held), return_counts=True)], ["word", "count"])
                    held, size = [], 0
        if held:
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in np.unique(np.concatenate(held), return_counts=True)], ["word", "count"])

    return docs.select("text").mapInArrow(count, "word long, count long").groupBy("word").agg(F.sum("count").alias("count"))


def commonest(counts: DataFrame, most: int) -> DataFrame:
    """The end mark and up to ``most`` of the commonest words; words of about the same count are in or out together."""
    size = F.floor(F.log2("count") * 16)
    total, least = 0, None
    for row in sorted(counts.groupBy(size.alias("size")).agg(F.count("*").alias("words")).collect(), reverse=True):
        total += row["words"]
        if total > most:
            break
        least = row["size"]
    return counts.where((F.col("word") == END) | (size >= F.lit(least)))


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-x))


def _mean_squares(slope: np.ndarray) -> np.ndarray:
    return np.einsum("ij,ij->i", slope, slope)[:, None] / np.float32(slope.shape[1])


class _Tokens:
    """Tokens grouped by word, since gates depend on the word alone and their slopes are summed by word."""

    def __init__(self, ids: np.ndarray):
        self.words, self.first, place, times = np.unique(ids, return_index=True, return_inverse=True, return_counts=True)
        self.place = place.reshape(ids.shape)
        # a word that occurs once needs no sum
        self.often = np.flatnonzero(times > 1)
        self.repeated = np.argsort(ids, axis=None, kind="stable")[np.repeat(times > 1, times)]
        self.starts = np.cumsum(times[self.often]) - times[self.often]

    def each(self, by_word: np.ndarray) -> np.ndarray:
        """For every token, the row of its word."""
        return by_word.take(self.place, axis=0)

    def summed(self, rows: np.ndarray) -> np.ndarray:
        """For every word, the sum of its tokens' rows."""
        total = rows.take(self.first, axis=0)
        if len(self.often):
            total[self.often] = np.add.reduceat(rows.take(self.repeated, axis=0), self.starts, axis=0)
        return total


def _choice(weights: np.ndarray, bias: np.ndarray, shown: np.ndarray, chosen: np.ndarray, slope: bool) -> tuple[np.ndarray | None, np.ndarray | None]:
    """Softmax over the rows of ``weights``: log-probability of each ``chosen`` row, or the slopes of all."""
    share, places = weights @ shown.T, np.arange(len(chosen))
    share += bias
    share -= share.max(axis=0)
    found = None if slope else share[chosen, places]
    np.exp(share, out=share)
    total = share.sum(axis=0)
    if not slope:
        return found - np.log(total), None
    share /= total
    share[chosen, places] -= 1
    return None, share


class GatedModel:
    """The network: its ``parts`` by name, where its classes of words start, and the code of the end mark.

    ``squares`` sums up the mean squared slope of each row of a part, which sets the row's step size.
    """

    def __init__(self, parts: dict[str, np.ndarray], edges: np.ndarray, end: int = 0):
        self.parts, self.edges, self.end = parts, edges, end
        self.class_of = np.repeat(np.arange(len(edges) - 1, dtype=np.uint8), np.diff(edges))
        self.squares = {k: np.full((len(v), 1), 1e-6, np.float32) for k, v in parts.items()}

    def packed(self) -> np.ndarray:
        """All parts and squares in one row of numbers."""
        return np.concatenate([v.reshape(-1) for of in (self.parts, self.squares) for v in of.values()])

    def unpacked(self, numbers: np.ndarray) -> GatedModel:
        """A model of this shape with the parts and squares that ``packed`` put in a row."""
        new, at = GatedModel(dict(self.parts), self.edges, self.end), 0
        for of in (new.parts, new.squares):
            for name, part in of.items():
                of[name] = numbers[at : at + part.size].reshape(part.shape).copy()
                at += part.size
        return new

    @classmethod
    def untrained(cls, counts: np.ndarray, end: int) -> GatedModel:
        """Knows only the ``counts`` of the modelled words, the commonest first, and of all others.

        Each class has an equal share of the square roots of the counts. That
        makes classes of common words short, and the mean softmax shortest.
        """
        random = np.random.default_rng(7)
        new = lambda *shape, scale=0.1: (random.standard_normal(shape) * scale).astype(np.float32)
        by_word = np.zeros(MODELLED + 1)
        by_word[: len(counts) - 1], by_word[-1] = counts[:-1], counts[-1]
        roots = np.cumsum(np.sqrt(by_word[:-1] + 1e-3))
        inner = np.searchsorted(roots, np.linspace(0, roots[-1], CLASSES + 1)[1:-1])
        edges = np.unique([0, *inner, MODELLED, MODELLED + 1])
        parts = {
            "forget": new(MODELLED + 1, STATE) + 2,
            "add": new(MODELLED + 1, STATE, scale=0.5),
            "show": new(MODELLED + 1, STATE),
            "classes": new(len(edges) - 1, STATE, scale=0.02),
            "class_bias": np.log(np.add.reduceat(by_word, edges[:-1]) + 1e-2).astype(np.float32)[:, None],
            "words": new(MODELLED, STATE, scale=0.02),
            "word_bias": np.log(by_word[:-1] + 1e-3).astype(np.float32)[:, None],
        }
        return cls(parts, edges, end)

    def outputs(self, shown: np.ndarray, ids: np.ndarray, slopes: dict | None = None) -> np.ndarray:
        """Log-probability of each word (or of the last class) given the state shown before it.

        With ``slopes``, adds the slopes of the parts there, and returns that of ``shown``.
        """
        p, of = self.parts, self.class_of[ids]
        order = np.argsort(of, kind="stable")
        of, ids, shown = of[order], ids[order], shown[order]
        found, share = _choice(p["classes"], p["class_bias"], shown, of, slopes is not None)
        if slopes is not None:
            slopes["classes"], slopes["class_bias"] = share @ shown, share.sum(axis=1, keepdims=True)
            found = share.T @ p["classes"]
            slopes["words"], slopes["word_bias"] = np.zeros_like(p["words"]), np.zeros_like(p["word_bias"])
        ends = np.searchsorted(of, np.arange(len(self.edges)))
        for k, (low, high) in enumerate(zip(self.edges, self.edges[1:])):
            start, end = ends[k], ends[k + 1]
            if start == end or high - low == 1:
                continue
            own, state = slice(low, high), shown[start:end]
            inside, share = _choice(p["words"][own], p["word_bias"][own], state, ids[start:end] - low, slopes is not None)
            if slopes is not None:
                slopes["words"][own], slopes["word_bias"][own] = share @ state, share.sum(axis=1, keepdims=True)
                inside = share.T @ p["words"][own]
            found[start:end] += inside
        result = np.empty_like(found)
        result[order] = found
        return result

    def train(self, stream: np.ndarray, epochs: int = 1, lanes: int = 256, window: int = 32, rate: float = 0.05) -> None:
        """Truncated backpropagation: slopes stop at a window's start, the state doesn't.

        The stream is cut into lanes of equal length; what is left over is a lane of its own.
        """
        p, squares = self.parts, self.squares
        even = len(stream) // lanes * lanes
        for text in [stream[:even].reshape(lanes, -1), stream[even:].reshape(1, -1)] * epochs:
            lanes, steps = text.shape
            state, last = np.zeros((lanes, STATE), np.float32), np.zeros((lanes, STATE), np.float32)
            for start in range(0, steps, window):
                ids = np.ascontiguousarray(text[:, start : start + window].T, np.uint16)
                width = len(ids)
                tokens = _Tokens(ids)
                rows = tokens.words
                f, o = (tokens.each(_sigmoid(p[name][rows])) for name in ("forget", "show"))
                z = tokens.each(np.tanh(p["add"][rows]))
                added = (1 - f) * z
                states = np.concatenate([state[None], added])
                for t in range(width):
                    states[t + 1] += f[t] * states[t]
                bent = np.tanh(states[1:])
                shown = o * bent
                before = np.concatenate([last[None], shown[:-1]])
                slopes: dict[str, np.ndarray] = {}
                back = self.outputs(before.reshape(-1, STATE), ids.reshape(-1), slopes).reshape(width, lanes, STATE)
                d_shown = np.concatenate([back[1:], np.zeros((1, lanes, STATE), np.float32)])
                d_state = d_shown * o * (1 - bent**2)
                for t in range(width - 1, 0, -1):
                    d_state[t - 1] += d_state[t] * f[t]
                gates = {
                    "forget": d_state * (states[:-1] - z) * f * (1 - f),
                    "add": d_state * (1 - f) * (1 - z**2),
                    "show": d_shown * bent * o * (1 - o),
                }
                for name, slope in gates.items():
                    total = tokens.summed(slope.reshape(-1, STATE))
                    squares[name][rows] += _mean_squares(total)
                    p[name][rows] -= total * (rate / np.sqrt(squares[name][rows]))
                for name, slope in slopes.items():
                    squares[name] += _mean_squares(slope)
                    p[name] -= slope * (rate / np.sqrt(squares[name]))
                # a new document starts from nothing
                going = (ids[-1] != self.end).astype(np.float32)[:, None]
                state, last = states[-1] * going, shown[-1] * going

    def score(self, texts: list[np.ndarray]) -> np.ndarray:
        """Log-probability of each text, whose ids include the end mark."""
        p = self.parts
        f, o = _sigmoid(p["forget"]), _sigmoid(p["show"])
        g = (1 - f) * np.tanh(p["add"])
        lengths = np.array([len(t) for t in texts])
        order = np.argsort(-lengths, kind="stable")
        lengths, flat = lengths[order], np.concatenate([texts[k] for k in order])
        starts, total = np.cumsum(lengths) - lengths, np.zeros(len(texts))
        state = last = np.zeros((len(texts), STATE), np.float32)
        at = 0
        while (active := int(np.searchsorted(-lengths, -at, "left"))) > 0:
            width = min(int(lengths[0]) - at, max(1, 16_384 // active))
            # one row a step, so that the texts' states lie side by side
            places = at + np.arange(width)[:, None]
            valid = places < lengths[:active]
            ids = flat[np.where(valid, starts[:active] + places, 0)]
            forget, states = f.take(ids, axis=0), g.take(ids, axis=0)
            state, last = state[:active], last[:active]
            for t in range(width):
                states[t] += forget[t] * state
                state = states[t]
            shown = o.take(ids, axis=0) * np.tanh(states)
            before = np.concatenate([last[None], shown[:-1]])
            rows = np.nonzero(valid)[1]
            total[:active] += np.bincount(rows, self.outputs(before[valid], ids[valid]), active)
            last, at = shown[-1], at + width
        result = np.empty(len(texts))
        result[order] = total
        return result


def _averaged(one: tuple[int, np.ndarray], two: tuple[int, np.ndarray]) -> tuple[int, np.ndarray]:
    """Average of the same stretch of two packed models, by the tokens each has read."""
    tokens = one[0] + two[0]
    share = np.float32(two[0] / max(1, tokens))
    return tokens, one[1] * (1 - share) + two[1] * share


def train_on_all(docs: DataFrame, model: GatedModel, place: Places, tokens: int, passes: int = 2, block: int = 1 << 18) -> GatedModel:
    """``model`` after ``passes`` over every text of ``docs``, which hold ``tokens`` tokens.

    Each task trains a copy on its texts, a block of tokens at a time. Copies are
    cut into stretches, and each stretch is averaged over all copies in one task,
    so one model's worth of numbers reaches the driver at any corpus size. A copy
    that has read little has learned little and costs as much to send, so small
    partitions go to one task until it has two million tokens.
    """
    texts, stretches = docs.select("text").coalesce(max(1, tokens // 2_000_000)), 16
    for _ in range(passes):
        shared = docs.sparkSession.sparkContext.broadcast((model, place))

        def train(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            hashed, held, size, read = WordHashes(), [], 0, 0
            own, place = shared.value
            own = own.unpacked(own.packed())
            for batch in batches:
                for value in batch.column(0):
                    held.append(modelled(place(tokens_of(value.as_py(), hashed))).astype(np.uint16))
                    size += len(held[-1])
                    if size >= block:
                        own.train(np.concatenate(held))
                        held, size, read = [], 0, read + size
            if size:
                own.train(np.concatenate(held))
            if read + size:
                parts = [part.tobytes() for part in np.array_split(own.packed(), stretches)]
                arrays = [pa.array(range(stretches), pa.int32()), pa.array([read + size] * stretches, pa.int64()), pa.array(parts, pa.binary())]
                yield pa.RecordBatch.from_arrays(arrays, ["stretch", "tokens", "numbers"])

        copies = texts.mapInArrow(train, "stretch int, tokens long, numbers binary").rdd
        copies = copies.map(lambda row: (row["stretch"], (row["tokens"], np.frombuffer(row["numbers"], np.float32))))
        found = dict(copies.reduceByKey(_averaged, stretches).collect())
        if found:
            model = model.unpacked(np.concatenate([found[k][1] for k in range(stretches)]))
    return model


def modelled(places: np.ndarray) -> np.ndarray:
    """Ranks of the modelled words; all others share the code of the last class."""
    return np.where((places < 0) | (places >= MODELLED), MODELLED, places)


def score_documents(docs: DataFrame, held_out: Column, *columns: Column | str, known_words: int = 65_536) -> DataFrame:
    """Score every whole text; learn only from rows where ``held_out`` is false.

    Returns ``columns`` and ``held_out, n_tokens, n_known, train_tokens,
    base_score, score``, scores in log10. ``base_score`` adds up the tokens' own
    frequencies, with one added to every count and one more for words never
    seen; the last class of the model treats its words the same way, so both
    share one set of events. A null text is empty and has just the end mark.
    """
    table = docs.withColumn("of_model", held_out).select("text", F.col("of_model").alias("held_out"), *columns)
    training = table.where(~F.col("held_out"))
    counts = stored(count_words(training), "word-counts")
    tokens, kinds = counts.agg(F.coalesce(F.sum("count"), F.lit(0)), F.count("*")).first()
    top = commonest(counts, known_words).toPandas().sort_values(["count", "word"], ascending=[False, True])
    known, frequency = top["word"].to_numpy(np.int64), top["count"].to_numpy(np.int64)
    inside = min(MODELLED, len(known))
    rest_tokens, rest_kinds = tokens - int(frequency[:inside].sum()), kinds - inside
    place = Places(known)

    model = GatedModel.untrained(np.append(frequency[:inside], rest_tokens).astype(float), max(0, int(place(np.array([END]))[0])))
    model = train_on_all(training, model, place, tokens)
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashed, model = WordHashes(), shared.value
        own = np.log10(frequency + 1)
        for batch in batches:
            if not len(batch):
                continue
            found = [place(tokens_of(value.as_py(), hashed)) for value in batch.column(0)]
            ids = [modelled(x) for x in found]
            nets = model.score(ids) / np.log(10)
            seen = [x[x >= 0] for x in found]
            base = [own[x].sum() for x in seen]
            last = [own[x[x >= MODELLED]].sum() for x in seen]
            rare = [np.unique(-2 - x[x < 0], return_counts=True) for x in found]
            arrays = [
                pa.array([len(x) for x in found], pa.int64()),
                pa.array([len(x) for x in seen], pa.int64()),
                pa.array([int((x == MODELLED).sum()) for x in ids], pa.int64()),
                pa.array(nets), pa.array(base, pa.float64()), pa.array(last, pa.float64()),
                pa.array([x for x, _ in rare], pa.list_(pa.int64())),
                pa.array([x for _, x in rare], pa.list_(pa.int64())),
            ]
            yield pa.RecordBatch.from_arrays([*batch.columns[1:], *arrays], [*batch.schema.names[1:], *names])

    names = ["n_tokens", "n_seen", "n_last", "net", "base", "last", "rare", "times"]
    given = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in table.schema.fields[1:])
    kinds_of = "n_tokens long, n_seen long, n_last long, net double, base double, last double, rare array<long>, times array<long>"
    scored = stored(table.mapInArrow(score, f"{given}, {kinds_of}").withColumn("row", F.monotonically_increasing_id()), "scored")
    # words beyond the known ones get their counts by a join
    rare = scored.select("row", F.explode(F.arrays_zip("rare", "times")).alias("of")).select("row", F.col("of.rare").alias("word"), "of.times")
    rare = rare.join(counts, "word").groupBy("row").agg(
        F.sum(F.col("times") * F.log10(F.col("count") + 1)).alias("of_rare"), F.sum("times").alias("n_rare")
    )
    more = F.coalesce("of_rare", F.lit(0.0))
    every, last = float(np.log10(tokens + kinds + 1)), float(np.log10(max(1, rest_tokens + rest_kinds + 1)))
    return scored.join(rare, "row", "left").select(
        *scored.columns[: len(table.columns) - 1],
        "n_tokens",
        (F.col("n_seen") + F.coalesce("n_rare", F.lit(0))).alias("n_known"),
        F.lit(tokens).cast("long").alias("train_tokens"),
        (F.col("base") + more - F.col("n_tokens") * every).alias("base_score"),
        (F.col("net") + F.col("last") + more - F.col("n_last") * last).alias("score"),
    )

"""The training-data operators on small rows, odd ones included. All texts are made up for the tests."""

import os
import random
import time
import tracemalloc

import numpy as np
import pytest
from pyspark.sql import Observation
from pyspark.sql import functions as F

from clickpulse.llm import chat, edit_counts, language_model, mixing, packing, shingle_join, toxicity, url_filter, vector_dedup, vector_search

DOCS = "doc_id long, text string, source string, size string"


@pytest.fixture(scope="module")
def tokenizer():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def made_up(seed, count):
    return " ".join(random.Random(seed).choices([f"w{k}" for k in range(500)], k=count))


@pytest.fixture(scope="module")
def docs(spark):
    base = made_up(1, 200)
    rows = [(k, made_up(k + 10, 20 + 7 * k), "ab"[k % 2], "x") for k in range(20)]
    rows += [(30, base, None, None), (31, base + " end", "a", ""), (32, base, "b", "x"), (32, base, "b", "x")]
    rows += [(None, "", "a", "x"), (40, None, "b", "x"), (41, " \t\n", "a", "x"), (42, "one two", None, "x"), (43, made_up(5, 9000), "c", "x")]
    return spark.createDataFrame(rows, DOCS)


def test_mix_meets_targets(docs):
    rows = mixing.mix_sources(docs).select("row.source", "size", "source_size", "target", "taken").collect()
    assert len(rows) == docs.count()
    for source in {r.source for r in rows}:
        own = [r for r in rows if r.source == source]
        assert abs(sum(r.taken for r in own) - own[0].target) <= len(own)
        assert sum(r.size for r in own) == own[0].source_size
        assert all(r.taken <= 3 * r.size for r in own)
    assert sum({r.source: r.target for r in rows}.values()) == pytest.approx(sum(r.size for r in rows))


def test_packed_pieces_restore_every_document(docs, tokenizer):
    from tokenizers import Tokenizer

    encode = Tokenizer.from_file(tokenizer).encode
    rows = packing.pack_documents(docs, tokenizer, window=128).orderBy("doc_id", "start").collect()
    found = {}
    for r in rows:
        found.setdefault(r.doc_id, []).append(r)
    for d in docs.where("doc_id not in (32) and doc_id is not null").collect():
        ids = b"".join(bytes(r.ids) for r in found[d.doc_id])
        assert np.frombuffer(ids, "<u4").tolist() == [*encode(d.text or "", add_special_tokens=False).ids, 1]
    places = {}
    for r in rows:
        places.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for pieces in places.values():
        end = 0
        for offset, length in sorted(pieces):
            assert offset == end
            end += length
        assert end <= 128


def test_near_duplicates_equal_brute_force(spark, docs):
    close = [(100 + k, made_up(1, 200).replace("w1 ", f"z{k} ", k % 4), "a", "x") for k in range(12)]
    short = made_up(9, 8)
    close += [(120, short, "a", "x"), (121, short + " more", "a", "x"), (122, made_up(8, 7), "a", "x"), (123, made_up(8, 7) + " more", "a", "x")]
    docs = docs.union(spark.createDataFrame(close, DOCS))
    rows = docs.select("doc_id", "text").collect()
    sets = []
    for r in rows:
        w = (r.text or "").lower().split()
        sets.append({tuple(w[k : k + 5]) for k in range(max(1, len(w) - 4))} if w else set())
    root = list(range(len(rows)))
    for _ in rows:
        for a in range(len(rows)):
            for b in range(len(rows)):
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                    root[a] = root[b] = min(root[a], root[b])
    least = {}
    for r, own in zip(rows, root, strict=True):
        if r.doc_id is not None:
            least[own] = min(least.get(own, r.doc_id), r.doc_id)
    expected = [(r.doc_id, len(s), least.get(own)) for r, s, own in zip(rows, sets, root, strict=True)]
    found = [tuple(r) for r in shingle_join.near_duplicates(docs).select("doc_id", "n_shingles", "component_id").collect()]
    assert sorted(found, key=str) == sorted(expected, key=str)
    kept = shingle_join.without_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert kept.count() == len({own for own, s in zip(root, sets, strict=True) if s}) + sum(not s for s in sets)


def test_different_texts_stay_whatever_their_ids(spark):
    texts = [made_up(k, 30) for k in range(4)]
    docs = spark.createDataFrame([(None, texts[0]), (None, texts[1]), (7, texts[2]), (7, texts[3]), (8, texts[3]), (None, texts[0])], "doc_id long, text string")
    kept = shingle_join.without_near_duplicates(docs).collect()
    assert sorted(r.text for r in kept) == sorted(texts)


def test_near_misses_meet_only_members_that_share_a_rare_passage(spark, monkeypatch):
    base = [f"w{k}" for k in range(200)]

    def edited(*places):
        return " ".join(f"edit{k}" if k in places else word for k, word in enumerate(base))

    # a text, copies with an edit each, and texts that share the edit of one copy but link with none
    rows = [(0, " ".join(base)), *((k, edited(6 + 4 * k)) for k in range(1, 41))]
    for k in range(1, 11):
        words = edited(6 + 4 * k).split()
        for place in (1, 70, 90, 110, 130):
            words[place] = f"own{k}-{place}"
        rows.append((100 + k, " ".join(words)))
    compared, plausible = [], shingle_join._plausible

    def counted(pairs, sketches):
        compared.append(pairs.count())
        return plausible(pairs, sketches)

    monkeypatch.setattr(shingle_join, "_plausible", counted)
    found = shingle_join.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.component_id for r in found} == {0, *range(101, 111)}
    assert len(compared) == 3 and compared[-1] <= 40


def test_repeated_values_are_counted_in_little_memory():
    values = np.random.default_rng(3).integers(0, 400_000, 1_000_000).astype(np.uint64)
    every, times = np.unique(values, return_counts=True)
    tracemalloc.start()
    found, counts = shingle_join.tripled(values)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert (found == every[times >= 3]).all() and (counts == times[times >= 3]).all()
    assert peak < 3 * values.nbytes


@pytest.mark.parametrize("roles", [["user"], ["assistant", "user"], ["system", "system", "assistant"], [None, "user", "user", "tool", "assistant"]])
def test_repaired_chats_are_legal_and_do_not_depend_on_chunks(spark, roles):
    turns = [(1, k, role, f"t{k}") for k, role in enumerate(roles)]
    table = spark.createDataFrame([*turns, turns[0], (None, None, None, None)], "conv_id long, turn long, role string, text string")
    texts = []
    for chunk in (1, 512):
        rows = chat.repair_chats(table, chunk).where("conv_id = 1").orderBy("turn").collect()
        assert len(rows) == len(roles)
        texts.append("".join(r.rendered for r in rows))
    said = [part.split("\n")[0] for part in texts[0].split("<|im_start|>")[1:]]
    assert said[int(said[0] == "system") :] == ["user", "assistant"] * (len(said) // 2)
    assert all(f"t{k}" in texts[0] for k in range(len(roles)))
    assert texts[0] == texts[1]


def test_url_rules(spark):
    urls = ["http://WWW.example.com/en/a?x", "https://a.example.com/en/#t", "http://b.com/fr", "http://x.net/es/1", "http://x.net", "none", None]
    pages = spark.createDataFrame([(k, u, "x") for k, u in enumerate(urls)], "page_id long, url string, host string")
    rows = url_filter.judge_urls(pages).orderBy("row.page_id").collect()
    assert [r.rule for r in rows] == ["www.example.com/en/", "example.com/en/", "com/", "net/es/", None, None, None]
    assert [(r.host, r.path) for r in rows[:1] + rows[4:]] == [("www.example.com", "/en/a"), ("x.net", ""), ("", ""), ("", "")]
    assert {r.verdict for r in rows} <= {"allow", "block"}
    assert url_filter.judge_urls(pages.limit(0)).count() == 0


def test_urls_are_judged_after_a_run_was_observed(spark):
    seen = Observation("rows")
    spark.range(5).observe(seen, F.count("*").alias("n")).collect()
    assert seen.get["n"] == 5
    urls = [f"http://a{k}.{'com/en' if k % 2 else 'net/es'}/{k}" for k in range(40)] + ["http://other.org/en"]
    pages = spark.createDataFrame([(k, u) for k, u in enumerate(urls)], "page_id long, url string")
    assert url_filter.judge_urls(pages).where("rule is null").count() == 1


def vectors_table(spark):
    random_ = np.random.default_rng(3)
    data = random_.standard_normal((300, 16))
    data[50:80] = data[0] + 0.05 * random_.standard_normal((30, 16))
    rows = [(k, v.tolist()) for k, v in enumerate(data)] + [(300, data[7].tolist()), (301, [0.0] * 16), (302, None), (303, [None, *[1.0] * 15]), (304, [float("nan")] * 16)]
    return spark.createDataFrame(rows, "vec_id long, embedding array<double>"), np.vstack([data, data[7]])


def test_vector_dedup_equals_brute_force(spark):
    table, data = vectors_table(spark)
    unit = data / np.linalg.norm(data, axis=1, keepdims=True)
    near = unit @ unit.T >= 0.9
    found = {r.vec_id: r for r in vector_dedup.near_duplicate_vectors(table, shard_size=64).collect()}
    assert len(found) == 305
    assert sum(found[k].n_links for k in range(301)) >= 0.95 * (near.sum() - 301)
    assert found[300].component_id == 7 and not found[300].kept
    assert all(found[k].n_links == 0 and found[k].kept for k in (301, 302, 303, 304))


def test_nearest_vectors_recall(spark):
    table, data = vectors_table(spark)
    unit = data / np.linalg.norm(data, axis=1, keepdims=True)
    rows = vector_search.nearest_vectors(table, table.where("vec_id % 10 = 0"), shard_size=100).collect()
    hits = 0
    for query in range(0, 301, 10):
        cosine = unit @ unit[query]
        cosine[query] = -2
        true = np.lexsort((np.arange(301), -cosine))[:5].tolist()
        own = sorted((r.rank, r.vec_id) for r in rows if r.query_id == query)
        assert [rank for rank, _ in own] == [1, 2, 3, 4, 5]
        hits += len({v for _, v in own} & set(true))
    assert hits >= 0.9 * 31 * 5


def test_toxicity_on_held_out_rows(spark):
    bad = ["grobble", "snarkle", "vilnik"]
    rows = [(k, made_up(k, 40) + (" " + " ".join(random.Random(k).sample(bad, 2)) if k % 4 == 0 else "")) for k in range(400)]
    docs = spark.createDataFrame([*rows, (None, None)], "doc_id long, text string")
    labels = docs.select("doc_id", (F.col("doc_id") % 4 == 0).cast("int").alias("toxic"))
    held_out = F.coalesce(F.col("doc_id") % 5 == 0, F.lit(False))
    model = toxicity.train_toxicity(docs, labels, held_out)
    scored = toxicity.score_toxicity(docs, model, "doc_id").where("doc_id % 5 = 0").collect()
    assert sum((r.score >= 0.5) == (r.doc_id % 4 == 0) for r in scored) >= 0.95 * len(scored)
    empty = toxicity.train_toxicity(docs.limit(0), labels.limit(0), held_out)
    assert toxicity.score_toxicity(docs, empty, "doc_id").count() == 401


def test_toxic_rows_leave_with_odd_columns_and_long_texts(spark):
    """The marking words are made up."""
    rows = [(k, made_up(k, 30) + (" grobble snarkle" if k % 3 == 0 else ""), "x", 0.5) for k in range(200)]
    rows += [(900, "ABCDE " * 170_000, "x", None), (901, None, None, None), (902, "grobble", "x", None), (903, "fine", "x", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic string, score double")
    labels = spark.createDataFrame([(k, int(k % 3 == 0)) for k in range(200)] + [(902, 1), (903, 0)], "doc_id long, toxic int")
    began = time.monotonic()
    kept = toxicity.without_toxic(docs, toxicity.train_toxicity(docs, labels, F.lit(False)))
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == {k for k in range(200) if k % 3} | {900, 901, 903}
    assert time.monotonic() - began < 60


def test_shouting_is_read_backwards():
    for text, shouted in [("WAIT, STOP THIS NOW HERE!", False), ("STOP THIS, HERE !", True), ("STOP THIS HERE.", False), ("xSTOP THIS HERE!", False), ("ok STOP THIS HERE! fine", True)]:
        assert bool(toxicity.SHOUTED.search(text[::-1])) == shouted, text


def test_mixture_gives_the_words_it_takes(spark, docs):
    long = spark.createDataFrame([(1, "a", "  one two\tthree  four five " * 20), (2, "b", "six " * 900), (3, None, None)], "doc_id long, source string, text string")
    for table in (long, docs, long.limit(0)):
        taken = mixing.mix_sources(table).groupBy("row.source").agg(F.sum("taken").alias("words")).where("words > 0")
        given = mixing.mixture(table)
        assert given.columns == table.columns
        words = given.groupBy("source").agg(F.sum(mixing.word_count("text")).alias("words")).where("words > 0")
        assert {tuple(r) for r in words.collect()} == {tuple(r) for r in taken.collect()}
    texts = {r.doc_id: r.text for r in long.collect()}
    cut = [r for r in mixing.mixture(long).collect() if r.text != texts[r.doc_id]]
    assert cut and all(texts[r.doc_id].startswith(r.text) for r in cut)


def test_language_model_is_a_distribution_and_learns():
    random_ = np.random.default_rng(0)
    stream = np.tile([1, 2, 3, 0], 3000)
    counts = np.array([3000.0, 3000, 3000, 3000, 1])
    model = language_model.GatedModel.untrained(counts, 0)
    texts = [np.array([1, 2, 3, 0]), random_.integers(0, 4, 30)]
    before = model.score(texts)
    model.train(stream, epochs=20)
    after = model.score(texts)
    assert after[0] > before[0] + 2
    assert after[0] == pytest.approx(model.score(texts[:1])[0], abs=1e-4)
    state = np.zeros((1, language_model.STATE), np.float32)
    every = np.arange(language_model.MODELLED + 1)
    assert np.exp(model.outputs(np.repeat(state, len(every), 0), every)).sum() == pytest.approx(1, abs=1e-3)


def test_gates_are_worked_out_once_for_each_word(monkeypatch):
    sizes, plain = [], language_model._sigmoid
    monkeypatch.setattr(language_model, "_sigmoid", lambda x: sizes.append(len(x)) or plain(x))
    model = language_model.GatedModel.untrained(np.array([3000.0, 3000, 3000, 3000, 1]), 0)
    model.train(np.tile([1, 2, 3, 0], 3000))
    assert sizes and max(sizes) <= 4


@pytest.mark.parametrize("ids", [[[5]], [[3, 1], [1, 1]], [[0, 4, 2]], [[7, 7], [7, 7]]])
def test_slopes_are_summed_by_word(ids):
    ids = np.array(ids, np.uint16)
    tokens, rows = language_model._Tokens(ids), np.arange(2.0 * ids.size).reshape(-1, 2)
    assert tokens.each(tokens.words).tolist() == ids.tolist()
    assert tokens.summed(rows).tolist() == [rows[ids.reshape(-1) == word].sum(axis=0).tolist() for word in np.unique(ids)]


def test_document_scores(docs):
    rows = language_model.score_documents(docs, F.coalesce(F.col("doc_id") % 7 == 2, F.lit(False)), "doc_id").collect()
    assert len(rows) == docs.count()
    sizes = {r.doc_id: r.n_tokens for r in rows}
    assert sizes[43] == 9001 and sizes[40] == sizes[41] == sizes[None] == 1
    assert all(r.score < 0 and r.base_score < 0 and r.n_known <= r.n_tokens for r in rows)


def test_language_model_learns_every_training_text(spark):
    """Six texts of 20 words in a fixed order, a million and a half tokens in all."""
    line = F.concat_ws(" ", *[F.concat(F.lit(f"v{k}x"), F.col("id") % 6) for k in range(20)])
    docs = spark.range(0, 1560, 1, 4).select("id", F.repeat(F.concat(line, F.lit(" ")), 50).alias("text"))
    rows = language_model.score_documents(docs, F.lit(False), "id").where("id < 6").collect()
    assert len(rows) == 6
    assert all(r.score > r.base_score + r.n_tokens for r in rows)


def test_edits_keep_counts_exact(tokenizer):
    with open(tokenizer, encoding="utf-8") as file:
        tokens = packing.WordTokens(file.read())
    draw = random.Random(3)
    for _ in range(100):
        text = "".join(draw.choice(["ab", "C", "é", " ", "  ", "\n", ",", "12", "x's"]) for _ in range(draw.randint(0, 60)))
        counted = edit_counts.CountedText(text, tokens, leaf=draw.choice([1, 4, 9]))
        for _ in range(5):
            start = draw.randint(0, len(text))
            end, new = draw.randint(start, min(len(text), start + 12)), draw.choice(["", " ", "zz", "a b"])
            text = text[:start] + new + text[end:]
            counted.replace(start, end, new)
            assert counted.text == text
            assert counted.total == len(tokens.texts([text])[0]) // 4


def test_counts_after_redaction_are_those_of_the_tokenizer(spark, tokenizer):
    """Addresses and numbers are made up."""
    from tokenizers import Tokenizer

    encode = Tokenizer.from_file(tokenizer).encode
    texts = ["mail a.b+c@some-host.example.org now, ALİ.", "from 10.0.0.1 or +1 (555) 010 9999!", "no data", "", None, "x" * 1_000_000, "@a@b.c@d.e " * 30, "q@ " * 1000]
    edited = ["mail <mail> now, ALİ.", "from <address> or <number>!", *texts[2:6], "@<mail>@d.e " * 30, texts[7]]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    began = time.monotonic()
    rows = edit_counts.count_after_edits(docs, tokenizer, "doc_id").orderBy("doc_id").collect()
    assert time.monotonic() - began < 60
    for r in rows:
        before, after = (len(encode(t[r.doc_id] or "", add_special_tokens=False).ids) for t in (texts, edited))
        assert (r.tokens_before, r.tokens_after) == (before, after)

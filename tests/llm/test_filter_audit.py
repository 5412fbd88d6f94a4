"""What filters remove in every order, against removing documents one by one. All texts are made up."""

from itertools import permutations

from clickpulse.llm import filter_audit


def failures(rows):
    """The filters that each ``(doc_id, text, ...)`` fails, by the plain definitions."""
    found = []
    for doc_id, text, *_ in rows:
        text = text or ""
        words = text.translate(str.maketrans("\t\n\v\f\r", "     ")).split(" ")
        words = [w for w in words if w]
        own = {"A"} if len(words) < 50 else set()
        own |= {"B"} if 100 * len(set(words)) < 65 * len(words) else set()
        own |= {"C"} if 100 * sum("A" <= c <= "Z" for c in text) > 5 * len(text) else set()
        own |= {"D"} if set(text) & set("#$%&*|") else set()
        own |= {"E"} if doc_id is not None and any(r[0] is not None and r[0] < doc_id and (r[1] or "") == text for r in rows) else set()
        found.append(own)
    return found


def test_counts_equal_removal_one_by_one(spark):
    long = " ".join(f"w{k}" for k in range(60))
    texts = [None, "", " ", "A B c", long, long + " #", long.upper(), "same " * 80, "same\t" * 80 + "|", "é" * 30, long.replace("w1", "W"), "\U0001f600 A", long]
    rows = [(k, texts[k * 7 % len(texts)], ["a", "b", None, ""][k % 4], "extra") for k in range(70)]
    rows += [(None, long, "a", "x"), (None, long, "a", "x"), (69, rows[69][1], "b", "x"), (3, rows[3][1], "", "x")]
    marks = {k: (k % 3 == 0, k % 5 == 0) for k in range(0, 70, 2)}
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, toxic string")
    labels = spark.createDataFrame([(k, int(q), int(t)) for k, (q, t) in marks.items()] + [(None, 1, 1), (6, None, 0)], "doc_id long, quality int, toxic int")
    expected, failed = [], failures(rows)
    for part in ("a", "b", ""):
        own = [(f, marks.get(r[0], (False, False))) for r, f in zip(rows, failed, strict=True) if (r[2] or "") == part]
        total, steps = dict.fromkeys("ABCDE", 0), []
        for order in permutations("ABCDE"):
            left = own
            for step, letter in enumerate(order, 1):
                gone = [d for d in left if letter in d[0]]
                left = [d for d in left if letter not in d[0]]
                total[letter] += len(gone)
                redundant = sum(letter in f for f, _ in own) - len(gone)
                unique = sum(f == {letter} for f, _ in own)
                steps.append(("".join(order), step, len(left), len(gone), redundant, unique, sum(q for _, (q, _) in gone), sum(t for _, (_, t) in gone)))
        expected += [(part, *s, total[s[0][s[1] - 1]]) for s in steps]
    audit = filter_audit.audit_filters(docs, labels)
    assert audit.columns == ["part", "filter_order", "step", "kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley"]
    assert sorted(tuple(r) for r in audit.collect()) == sorted(expected)
    assert filter_audit.audit_filters(docs.limit(0), labels).count() == 0
    assert filter_audit.audit_filters(docs, labels.limit(0)).agg({"good_lost": "sum"}).first()[0] == 0


def test_shares_are_those_of_a_game_with_known_values():
    """Documents that fail a set of filters count once for it, shared equally among its members."""
    weights = filter_audit.fair_shares(4)
    for failed in range(1, 16):
        removed = [int(bool(s & failed)) for s in range(16)]
        shares = [sum(w * r for w, r in zip(own, removed, strict=True)) for own in weights]
        assert shares == [24 // failed.bit_count() if failed >> i & 1 else 0 for i in range(4)]

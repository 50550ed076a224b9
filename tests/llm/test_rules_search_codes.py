"""Quality rules, ranked search and vector codes against plain versions, on small made-up rows."""

import hashlib
import math
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from weldledger.llm.ranked_search import index_documents, search
from weldledger.llm.rule_ledger import MEASURES, POLICIES, Rule, ablations, passes, rule_ledger
from weldledger.llm.vector_codes import encode_vectors, error_by_label, learn_codebooks

#: Texts that are odd on purpose.
ODD = [None, "", " \n\t ", "\n\n", "é", "a", "a b a b a b", "x\nx\n x\nx", "日本語 ÀÉ", "*** ### | <b>", "same text", "same text", "w " * 30_000]


def _texts(seed: int, n: int, vocabulary: int) -> list[str]:
    chance = random.Random(seed)
    words = [f"w{i}" if i % 3 else f"W{i}É" for i in range(vocabulary)]
    weights = [1 / (i + 1) for i in range(vocabulary)]
    return ["".join(w + chance.choice([" ", " ", "\n", ", "]) for w in chance.choices(words, weights, k=chance.randint(1, 90))) for _ in range(n)]


def _measured(text: str | None) -> tuple:
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    runs = defaultdict(list)
    for i in range(len(words) - 2):
        runs[tuple(words[i : i + 3])].append(i)
    repeated = {i + j for found in runs.values() if len(found) > 1 for i in found for j in range(3)}
    return (
        len(words),
        sum(map(len, words)),
        len(re.findall(r"[#*$%&|<>]", text)),
        len(lines),
        len(lines) - len({*lines}),
        len(repeated),
        sum(bool(re.search("[A-Z]", w)) and not re.search(r"[a-z\x80-\U0010ffff]", w) for w in words),
        sum(bool(re.search(r"[A-Za-z\x80-\U0010ffff]", w)) for w in words),
        len(re.findall(r"\bstupid\b", text.lower())),
    )


def test_measures_and_failures(spark):
    texts = _texts(1, 200, 12) + ODD + ["So STUPID, stupid!", "stupidly"]
    docs = spark.createDataFrame([(i % 210, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, n_words int")
    ledger = rule_ledger(docs)
    expected = Counter((i % 210, *_measured(t)) for i, t in enumerate(texts))
    rows = ledger.withColumn("fine", passes(POLICIES["v2"])).collect()
    assert Counter((r.doc_id, *(r[m] for m in MEASURES)) for r in rows) == expected
    for r in rows:
        assert bool(r.failures & 1) == (r.n_words < 50)
        assert bool(r.failures & 2) == (100 * r.n_repeat_words > 50 * r.n_words)
        assert r.fine == (r.failures == 0)


def test_what_each_rule_contributes(spark):
    rules = (Rule("few", "n_words < 2"), Rule("short", "word_chars < 4"), Rule("symbols", "n_symbols > 0"))
    policies = {"a": ("few", "short"), "b": ("few", "short", "symbols")}
    docs = spark.createDataFrame([(t,) for t in ("a", "abcdef", "a b", "ab cd", "ab cd *", "ab cd *", None)], "text string")
    ledger = rule_ledger(docs, (), rules)
    got = {(r.policy, r.rule): (r.kept, r.failed, r.gained) for r in ablations(ledger, policies, rules).collect()}
    assert got == {
        ("a", "few"): (3, 3, 1),
        ("a", "short"): (3, 3, 1),
        ("b", "few"): (1, 3, 1),
        ("b", "short"): (1, 3, 1),
        ("b", "symbols"): (1, 2, 2),
    }
    none = ablations(rule_ledger(docs.limit(0), (), rules), policies, rules).collect()
    assert len(none) == 5 and all((r.kept, r.failed, r.gained) == (0, 0, 0) for r in none)


def _words(text: str | None) -> list[str]:
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", lower)


def _ranked(docs: list, items: list, k: int) -> set[tuple]:
    docs = [(i, Counter(_words(t))) for i, t in docs if i is not None and _words(t)]
    total, held = sum(sum(c.values()) for _, c in docs), Counter(w for _, c in docs for w in c)
    weight = {w: math.floor(1000 * math.log((2 * len(docs) + 2) / (2 * n + 1))) for w, n in held.items()}
    out = set()
    for item, text in items:
        scores = []
        for i, counts in docs:
            length = 50 + 50 * sum(counts.values()) * len(docs) // total
            found = [w for w in {*_words(text)} if w in counts]
            scores.append((-sum(weight[w] * (10**9 * counts[w] // (1000 * counts[w] + 20 * length)) for w in found), i))
        out |= {(item, rank, i, -s) for rank, (s, i) in enumerate(sorted(scores)[:k], 1) if s < 0}
    return out


@pytest.mark.parametrize("shard_bytes, block_words", [(1 << 24, 1 << 20), (3_000, 400)])
def test_ranked_search(spark, shard_bytes, block_words):
    texts = _texts(2, 400, 60)
    docs = [*enumerate(texts + [texts[7]] * 40 + ODD), (None, texts[0])]
    items = [*enumerate(_texts(3, 12, 80)), (20, None), (21, ""), (22, "nowhere"), (23, texts[7]), (None, texts[1])]
    given = spark.createDataFrame([(i, t, "x") for i, t in docs], "doc_id long, text string, score string").repartition(3)
    asked = spark.createDataFrame([*items, items[0]], "item_id long, text string")
    found = search(index_documents(given, shard_bytes), asked, 10, block_words).collect()
    expected = _ranked(docs, items[:-1], 10)
    assert len(found) == len(expected) and {(r.item_id, r.rank, r.doc_id, r.score) for r in found} == expected


def test_index_files_hold_one_shard(spark):
    docs = spark.createDataFrame([(i, f"word {i}") for i in range(6)], "doc_id long, text string").coalesce(1)
    # Every batch of rows that reaches the size is a shard, and batches come with two rows.
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 2)
    try:
        index = index_documents(docs, 1)
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    shards = index.shards(spark)
    assert (shards.count(), len(shards.inputFiles())) == (3, 3)


def test_search_of_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b"), (2, None)], "doc_id long, text string")
    items = spark.createDataFrame([("q", "a")], "item_id string, text string")
    assert search(index_documents(docs.limit(0)), items).count() == 0
    assert search(index_documents(docs.where("doc_id = 2")), items).count() == 0
    assert search(index_documents(docs), items.limit(0)).count() == 0
    assert [tuple(r) for r in search(index_documents(docs), items).select("item_id", "doc_id").collect()] == [("q", 1)]


def _coded(rows: list, entries: int, parts: int) -> tuple[set, str]:
    """Codes, errors and sums by plain comparison with every entry."""
    vectors = np.array([[math.floor(256 * x) for x in v] for _, v, _ in rows], np.int64)
    edges = [vectors.shape[1] * i // parts for i in range(1, parts)]
    first = [i for i, _ in sorted(enumerate(rows), key=lambda x: (x[1][0], x[1][1]))][:entries]
    cut = np.split(vectors, edges, axis=1)
    books = [x[first].copy() for x in cut]
    for step in range(3):
        squares = [((x[:, None] - b[None]) ** 2).sum(2) for x, b in zip(cut, books)]
        numbers = [s.argmin(1) for s in squares]
        for x, b, near in zip(cut, books, numbers) if step < 2 else ():
            for e in {*near.tolist()}:
                b[e] = x[near == e].sum(0) // (near == e).sum()
    errors = sum(s.min(1) for s in squares)
    sums = Counter()
    for (_, _, label), e in zip(rows, errors.tolist()):
        sums[label] += e
    codes = ["".join(f"{n[i]:02x}" for n in numbers) for i in range(len(rows))]
    digest = hashlib.sha256(",".join(str(c) for b in books for c in b.ravel().tolist()).encode()).hexdigest()
    return Counter((i, c, e, sums[label]) for (i, _, label), c, e in zip(rows, codes, errors.tolist())), digest


@pytest.mark.parametrize("length, entries, scale", [(32, 64, 0.1), (32, 200, 40.0), (5, 9, 0.01)])
def test_vector_codes(spark, length, entries, scale):
    chance = np.random.default_rng(length)
    vectors = (scale * chance.standard_normal((700, length))).tolist()
    vectors[100:140] = [vectors[3]] * 40
    vectors[200] = [0.0] * length
    rows = [(i, v, None if i % 7 == 0 else i % 3) for i, v in enumerate(vectors)]
    rows.append(rows[5])
    odd = [None, [], [float("nan")] * length, [float("inf")] * length, [None] * length, [1.0] * (length + 1)]
    given = rows + [(10_000 + i, v, 1) for i, v in enumerate(odd)]
    df = spark.createDataFrame([(*r, "clash") for r in given], "vec_id long, embedding array<double>, label int, code string").repartition(3)
    books = learn_codebooks(df, entries=entries)
    got = error_by_label(encode_vectors(df, books)).collect()
    expected, digest = _coded(rows, entries, 16)
    assert books.digest() == digest
    assert Counter((r.vec_id, r.code, r.error, r.label_error) for r in got) == expected
    one = got[0]
    near = np.floor(256 * np.array(books.decode(one.code))) - np.floor(256 * np.array(vectors[one.vec_id]))
    assert int((near**2).sum()) == one.error


def test_codes_of_empty_tables(spark):
    df = spark.createDataFrame([(1, None, 1), (2, [], None)], "vec_id long, embedding array<float>, label int")
    for vectors in (df, df.limit(0)):
        assert learn_codebooks(vectors) is None
        assert error_by_label(encode_vectors(vectors, None)).count() == 0

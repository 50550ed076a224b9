"""Text operators against brute force, on small made-up rows with nulls, repeats, ties and long texts."""

import random
import re
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from weldledger.llm import similar_texts
from weldledger.llm.contamination import find_benchmark_text
from weldledger.llm.mixing import mix_sources
from weldledger.llm.repeated_bytes import remove_repeated_bytes
from weldledger.llm.repeated_words import remove_repeated_passages
from weldledger.llm.similar_texts import keep_one_of_each, link_similar_texts
from weldledger.session import made_dirs

WORD = re.compile(r"[^\x20\x09-\x0D]+")
LOW = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def made_up_texts() -> list[tuple[int | None, str | None]]:
    chance = random.Random(3)
    vocabulary = [f"wort{i}é" if i % 9 == 0 else f"w{i}" for i in range(400)]
    texts = []
    for _ in range(25):
        words = chance.choices(vocabulary, k=chance.randint(1, 160))
        texts.append(" ".join(words))
        for changes in (0, 1, 4, 12):
            copy = list(words)
            for _ in range(changes):
                copy[chance.randrange(len(copy))] = chance.choice(vocabulary)
            texts.append("\n".join(copy).upper() if changes == 1 else " ".join(copy))
    passage = " ".join(chance.choices(vocabulary, k=60))
    texts += [f"{a} {passage} {b}" for a, b in zip("abcdef", "uvwxyz")]
    texts += [None, "", " \t\n", "one", "one", "one two three four", "na " * 3000, "x" * 20_000, texts[0]]
    return [*enumerate(texts), (None, texts[5]), (7, texts[7])]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(k, t, "clash", "clash") for k, t in made_up_texts()]
    return spark.createDataFrame(rows, "doc_id long, text string, size string, n_words string").repartition(3).cache()


def ordered(rows):
    return sorted(rows, key=repr)


def test_similar_texts(docs):
    rows = [(k, (t or "")) for k, t in made_up_texts()]
    words = [WORD.findall(t.translate(LOW)) for _, t in rows]
    sets = [{tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if w else set() for w in words]
    group = list(range(len(rows)))
    for i, j in combinations(range(len(rows)), 2):
        if sets[i] and 100 * len(sets[i] & sets[j]) >= 75 * len(sets[i] | sets[j]):
            old, new = group[j], group[i]
            group = [new if g == old else g for g in group]
    smallest = {g: min((rows[i][0] for i in range(len(rows)) if group[i] == g and rows[i][0] is not None), default=None) for g in group}
    expected = [(k, len(s), smallest[g]) for (k, _), s, g in zip(rows, sets, group)]
    got = link_similar_texts(docs).collect()
    assert ordered((r.doc_id, r.n_shingles, r.component_id) for r in got) == ordered(expected)
    kept = keep_one_of_each(docs)
    assert kept.columns == docs.columns and kept.count() == len(set(group)) == sum(r.first_copy for r in got)


def test_similar_texts_in_groups_of_many_chunks(docs, monkeypatch):
    monkeypatch.setattr(similar_texts, "_CHUNK_BITS", 9)
    test_similar_texts(docs)


def test_sets_that_share_a_short_phrase_share_no_signature():
    chance = np.random.default_rng(5)
    sets = np.c_[np.tile(np.arange(1, 3, dtype=np.uint64), (300, 1)), chance.integers(1 << 62, size=(300, 300), dtype=np.uint64)]
    rows, values = similar_texts.signatures(sets.ravel(), np.arange(301) * 302, 75, 112)
    assert len(set(rows.tolist())) == 300 and len(np.unique(values)) == len(values)


def test_near_copies_are_linked_by_few_rows(spark):
    """Every pair of these made-up copies shares dozens of signatures."""
    words = [f"w{i}" for i in range(300)]
    rows = [(i, " ".join([*words[: i % 290], f"x{i}", *words[i % 290 + 1 :]])) for i in range(400)]
    with made_dirs() as made:
        found = link_similar_texts(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.component_id for r in found} == {0} and len(found) == 400
    folder = next(x for x in made if "/similar-" in x)
    assert spark.read.parquet(f"{folder}/shared").count() < 20 * len(rows)


def test_repeated_passages(docs):
    rows = [(k, WORD.findall(t or "")) for k, t in made_up_texts()]
    seen = Counter(tuple(w[i : i + 35]) for _, w in rows for i in range(len(w) - 34))
    expected = []
    for k, w in rows:
        gone = {j for i in range(len(w) - 34) if seen[tuple(w[i : i + 35])] > 1 for j in range(i, i + 35)}
        expected.append((k, len(w), len(gone), " ".join(x for i, x in enumerate(w) if i not in gone)))
    got = remove_repeated_passages(docs).collect()
    assert ordered((r.doc_id, r.n_words, r.n_removed, r.kept_text) for r in got) == ordered(expected)
    assert all(r.n_removed == sum(r.removed_spans[1::2]) - sum(r.removed_spans[::2]) for r in got)


def test_repeated_strings(docs):
    last = 1 << 62
    rows = [(k, (t or "").encode()) for k, t in made_up_texts()]
    first: dict[bytes, int] = {}
    for k, t in rows:
        for i in range(len(t) - 49):
            first[t[i : i + 50]] = min(first.get(t[i : i + 50], last), last if k is None else k)
    expected = []
    for k, t in rows:
        gone = set()
        for i in range(len(t) - 49):
            if first[t[i : i + 50]] < (last if k is None else k):
                gone.update(range(i, i + 50))
        expected.append((k, len(t), len(gone), bytes(x for i, x in enumerate(t) if i not in gone)))
    got = remove_repeated_bytes(docs, others=["size"]).collect()
    assert ordered((r.doc_id, r.n_bytes, r.n_removed, bytes(r.kept_bytes)) for r in got) == ordered(expected)
    assert {r.size for r in got} == {"clash"}


@pytest.mark.parametrize("block_bytes", [1 << 20, 100])
def test_benchmark_text(spark, docs, block_bytes):
    pattern = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    texts = [t for _, t in made_up_texts()]
    items = [(1, texts[5]), (10, "W" + texts[9][1:]), (2, "one"), (3, None), (4, "!"), (5, texts[5]), (6, "nowhere at all")]
    low = [(str(k), pattern.findall((t or "").translate(LOW))) for k, t in items]
    windows = {(k, tuple(w[i : i + 13])) for k, w in low if w for i in range(max(1, len(w) - 12))}
    expected = []
    for k, t in made_up_texts():
        w, gone, found = pattern.findall((t or "").translate(LOW)), set(), set()
        for size in {len(x) for _, x in windows}:
            places: dict[tuple, list[int]] = {}
            for i in range(len(w) - size + 1):
                places.setdefault(tuple(w[i : i + size]), []).append(i)
            for item, x in windows:
                for i in places.get(x, ()) if len(x) == size else ():
                    gone.update(range(i, i + size))
                    found.add(item)
        expected.append((k, len(w), len(gone), sorted(found), bool(gone) and 20 * len(gone) >= len(w)))
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    got = find_benchmark_text(docs, benchmark, block_bytes=block_bytes).collect()
    assert ordered((r.doc_id, r.n_words, r.n_hit, r.item_ids, r.contaminated) for r in got) == ordered(expected)


def test_mix(spark):
    rows = [(i, "w " * (i % 7 + 1), s) for i, s in enumerate(["a"] * 300 + ["b"] * 40 + ["c"] * 500 + [None] * 90)]
    rows += [(None, None, "a"), (3, "w w w w ", "a"), (900_000, "", "d")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    got = mix_sources(docs).collect()
    assert len(got) == len(rows)
    total = sum(r.size for r in got)
    for source in ("a", "b", "c", "d", None):
        own = [r for r in got if r.source == source]
        size, taken = sum(r.size for r in own), sum(r.taken for r in own)
        assert {r.source_size for r in own} == {size}
        assert own[0].target <= 3 * size and abs(taken - own[0].target) <= 2
        assert all(r.taken <= 3 * r.size for r in own)
    # Weights 5, 2, 1, 5 for a, b, c, d and 2 for null; b and d fill up, a and null share with c what is left.
    targets = {r.source: r.target for r in got}
    assert sum(targets.values()) == pytest.approx(total)
    assert ordered(map(tuple, mix_sources(docs).collect())) == ordered(map(tuple, got))


def test_mix_takes_a_source_whole_when_its_target_rounds_up_to_it(spark):
    docs = spark.createDataFrame([(1, "one two three", "a"), (2, "four", "b")], "doc_id long, text string, source string")
    assert {r.source: r.taken for r in mix_sources(docs).collect()} == {"a": 3, "b": 1}


def test_empty_tables(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, source string")
    items = spark.createDataFrame([], "item_id long, text string")
    for df in (
        link_similar_texts(docs),
        remove_repeated_passages(docs),
        remove_repeated_bytes(docs),
        find_benchmark_text(docs, items),
        mix_sources(docs),
    ):
        assert df.count() == 0

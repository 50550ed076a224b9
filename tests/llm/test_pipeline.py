"""Every stage of the corpus pipeline on odd rows, and what its decisions do."""

import random

import pytest

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars int"


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    """Made-up documents: good and bad ones with labels, copies, a shared passage, a benchmark item, nulls and repeats."""
    chance, folder = random.Random(11), str(tmp_path_factory.mktemp("tables"))
    vocabulary = [f"wört{i}" for i in range(900)]

    def text(n: int) -> str:
        return " ".join(chance.choices(vocabulary, k=n))

    item, passage = text(30), text(40)
    good = [text(chance.randint(60, 120)) for _ in range(150)]
    bad = ["$$$ buy!!! " * chance.randint(20, 60) + text(3) for _ in range(60)]
    texts = good + bad + [good[0], good[0] + " end", f"{text(50)} {passage} {text(50)}", f"� {text(50)} {passage} {text(50)}", f"{text(40)} {item}"]
    rows = [(i, t, "en", f"s{i % 3}", len(t)) for i, t in enumerate(texts)]
    rows += [(900, None, None, None, None), (901, "", "", "", 0), (None, text(70), "en", "s1", 1), rows[5], rows[5]]
    labels = [(i, int(i < 150), 0) for i in range(210) if i % 2] + [(None, 1, 0), (900, None, None)]
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([(1, item), (2, None)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder


@pytest.mark.parametrize("number", range(5))
def test_stage_on_odd_rows_and_an_empty_table(spark, tables, number):
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    work = corpus_pipeline.STAGES[number][1]
    rows = work(spark, docs, tables).collect()
    given = {r.doc_id: r for r in docs.collect()}
    kept = {r.doc_id: r for r in rows}
    assert set(docs.columns) <= set(rows[0].asDict()) and set(kept) <= set(given)
    lost = set(given) - set(kept)
    if number == 0:
        assert len(lost & set(range(150, 210))) >= 55 and len(lost & set(range(150))) <= 5
    elif number == 1:
        assert lost == {210, 211} and len(rows) == len(given) - 2
    elif number == 2:
        assert {210} <= lost and kept[213].text.startswith("� ") and len(kept[213].text) < len(given[213].text)
        assert kept[900].text is None and kept[901].text == "" and all(r.n_chars == len(r.text) for r in rows if r.text)
    elif number == 3:
        assert lost == {214} and len(rows) == docs.count() - 1
    else:
        assert all(r.taken > 0 or r.size == 0 for r in rows)
    assert work(spark, docs.limit(0), tables).count() == 0


def test_whole_pipeline(spark, tables):
    mixed = corpus_pipeline.run(spark, tables)
    ids = {r.doc_id for r in mixed.collect()}
    assert ids and not ids & {210, 211, 214} and len(ids & set(range(150, 210))) <= 5

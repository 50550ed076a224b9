"""Tokens, URLs, vectors, archive records and quality, on small made-up rows."""

import json
import os
import random
import time
from html.parser import HTMLParser

import numpy as np
import pytest

from weldledger.llm.neighbours import nearest_neighbours
from weldledger.llm.quality import score_quality, train
from weldledger.llm.tokens import count_tokens, read_vocabulary
from weldledger.llm.url_rules import judge_urls, rule_table
from weldledger.llm.web_archive import derive_records, digest, read_page, record_bytes


def test_tokens_match_the_library(spark):
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    from tokenizers import Tokenizer

    path, chance = os.path.join(folder, "byte_bpe_50k.json"), random.Random(5)
    letters = ("ab", "aaab ", "the an in ", "\n\t  x'sé", "日本語の ", " .,!?12٣")
    texts = ["".join(chance.choices(x, k=chance.randint(0, 200))) for x in letters for _ in range(60)]
    texts += [None, "", "a<|endoftext|> b", "ab" * 20_000, " ", "same", "same"]
    library = Tokenizer.from_file(path)
    expected = [(i, len((t or "").encode()), len(library.encode(t or "", add_special_tokens=False).ids)) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = count_tokens(docs, read_vocabulary(path)).collect()
    assert sorted((r.doc_id, r.n_bytes, r.n_tokens) for r in got) == expected


def test_url_rules(spark):
    rules = [("allow", "com", "/"), ("block", "a.com", "/x"), ("allow", "b.a.com", "/x/y/"), ("block", "org", "")]
    cases = {
        "http://A.com/xy?q": ("a.com", "/xy", "a.com/x", "block"),
        "http://b.a.com/x/y/z#f": ("b.a.com", "/x/y/z", "b.a.com/x/y/", "allow"),
        "http://ba.com/x": ("ba.com", "/x", "com/", "allow"),
        "http://x.org": ("x.org", "", "org", "block"),
        "http://a.com": ("a.com", "", None, "allow"),
        "a.com/x": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    pages = spark.createDataFrame([(u, "clash") for u in [*cases, None, "http://x.org"]], "url string, rule string")
    got = judge_urls(pages, rule_table(spark, rules)).collect()
    assert len(got) == len(cases) + 2
    assert all((r.host, r.path, r.rule, r.verdict) == cases[r.url] for r in got)
    assert "Python" not in judge_urls(pages, rule_table(spark, rules))._jdf.queryExecution().toString()
    assert judge_urls(pages, rule_table(spark, [])).where("verdict = 'allow'").count() == len(got)


def test_neighbours(spark):
    chance = np.random.default_rng(1)
    centres = chance.standard_normal((8, 24))
    vectors = centres[chance.integers(0, 8, 3000)] + 0.4 * chance.standard_normal((3000, 24))
    vectors[50:70] = vectors[50]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(None, rows[0][1]), (9000, None), (9100, [0.0] * 24), (9200, [float("nan")] * 24), (9300, [None] * 24), rows[1]]
    df = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")
    got = nearest_neighbours(df.where("vec_id % 100 = 0"), df, shard_rows=1000).collect()
    assert len(got) == 300
    right = 0
    for q in range(0, 3000, 100):
        distance = np.sqrt(((vectors - vectors[q]) ** 2).sum(1))
        distance[q] = np.inf
        mine = sorted((r.rank, r.vec_id, r.score) for r in got if r.query_id == q)
        assert [m[0] for m in mine] == list(range(1, 11)) and all(abs(distance[m[1]] - m[2]) < 1e-12 for m in mine)
        right += len({m[1] for m in mine} & set(np.lexsort((np.arange(3000), distance))[:10].tolist()))
    assert right >= 0.9 * 300


def test_archive_records(spark):
    # A made-up response, and odd ones.
    page = "<html><head><title>A &amp; B</title></head><body><p>One<br>two <b>three</b></p><a href='/x?a=1&amp;b=2'>four</a></body></html>"
    rows = [(1, "<urn:uuid:1>", "http://a", "d", f"HTTP/1.1 200 OK\r\nX: y\r\nX: z\r\n\r\n{page}", "sha1:STATED")]
    rows += [(2, "<urn:uuid:2>", None, None, None, None), (None, None, "", "", "x", None)]
    responses = spark.createDataFrame(rows, "id long, record_id string, target_uri string, date string, message string, payload_digest string")
    got = {(r.id, r.warc_type): r.asDict() for r in derive_records(responses, "id").collect()}
    assert len(got) == 6
    text, about = got[1, "conversion"], json.loads(got[1, "metadata"]["content"])
    assert text["content"] == "One\ntwo three\nfour" and text["refers_to"] == "<urn:uuid:1>"
    assert about == {"status": "HTTP/1.1 200 OK", "headers": [["X", "y"], ["X", "z"]], "title": "A & B", "links": ["/x?a=1&b=2"]}
    head, body = record_bytes(text).split(b"\r\n\r\n")[:2]
    assert body.decode() == text["content"] and f"WARC-Block-Digest: {digest(body)}".encode() in head
    assert b"WARC-Source-Payload-Digest: sha1:STATED" in head and got[None, "conversion"]["source_digest"] == digest(b"x")
    assert derive_records(responses.limit(0), "id").count() == 0


def test_text_of_a_page_whose_head_is_not_closed():
    page = "<html><head><meta charset=utf-8><title>A</title><style>p {}</style><script>x()</script><body><p>One<p>two"
    assert read_page(page) == ("One\ntwo", "A", [])
    assert read_page(page.replace("<body>", "</head><body>"))[0] == "One\ntwo"


class PlainReader(HTMLParser):
    """Words, title and links of a page by the standard parser."""

    def __init__(self):
        super().__init__()
        self.inside, self.words, self.title, self.links = [], [], "", []

    def handle_starttag(self, tag, attrs):
        if tag in ("script", "style", "noscript", "template", "title"):
            self.inside.append(tag)
        self.links += [v for k, v in attrs if tag == "a" and k == "href"]

    def handle_endtag(self, tag):
        if tag in self.inside:
            self.inside.remove(tag)

    def handle_data(self, data):
        if "title" in self.inside:
            self.title += data
        elif not self.inside:
            self.words.append(data)


def test_pages_read_like_the_standard_parser_does(spark, sf0001):
    for page in spark.read.parquet(f"{sf0001}/pages.parquet").collect():
        plain = PlainReader()
        plain.feed(page.html or "")
        plain.close()
        text, title, links = read_page(page.html or "")
        assert "".join(text.split()) == "".join("".join(plain.words).split())
        assert (title or "", links) == (plain.title.strip(), plain.links)


def test_time_grows_with_the_page_only():
    # Tags that are never closed, as broken pages have them.
    for piece in ("<a ", "<title>", "<!--", "<a href=", "<a href='x' ", "<script>", "</title ", "<p", "<", "<a>"):
        began = time.process_time()
        read_page(piece * (1_000_000 // len(piece)))
        assert time.process_time() - began < 5


def test_quality(spark):
    chance = random.Random(2)
    words = [f"word{i}" for i in range(300)]

    def text(good: bool) -> str:
        own = chance.choices(words, k=80)
        return " ".join(own if good else [w.upper() + "!!" for w in own[:20]] * 4)

    kinds = [i % 4 > 0 for i in range(1200)]
    rows = [(i, text(k), "s", "en") for i, k in enumerate(kinds)] + [(None, None, None, None), (5000, "", "s", "en")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, lang string")
    labels = spark.createDataFrame([(i, int(kinds[i]), 0) for i in range(800)] + [(None, 1, 0), (1, None, None)], "doc_id long, quality int, toxic int")
    got = {r.doc_id: r.keep for r in score_quality(docs, train(docs, labels)).collect()}
    assert len(got) == len(rows)
    assert sum(got[i] == kinds[i] for i in range(800, 1200)) >= 390
    assert train(docs, labels.limit(0)) is None and score_quality(docs, None).where("keep").count() == len(rows)


def test_quality_learns_from_every_document_without_a_label(spark):
    # Made-up texts; labels cover one source, and few documents come from "rare", whose name begins like the other's.
    chance, common = random.Random(3), "a source with a long name " * 3
    kinds = [i % 4 > 0 for i in range(26_000)]
    sources = [common + ("rare" if i > 2000 and not k and i % 1600 == 0 else "usual") for i, k in enumerate(kinds)]
    words = {True: [f"good{i}" for i in range(30)], False: [f"evil{i}" for i in range(30)]}
    rows = [(i, " ".join(chance.choices(words[k], k=12)), s, "en") for i, (k, s) in enumerate(zip(kinds, sources))]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, lang string")
    labels = spark.createDataFrame([(i, int(kinds[i]), 0) for i in range(2000)], "doc_id long, quality int, toxic int")
    model = train(docs, labels)
    same = spark.createDataFrame([(i, rows[1][1], common + s, "en") for i, s in enumerate(("usual", "rare"))], docs.schema)
    usual, rare = (r.metadata_score for r in score_quality(same, model).orderBy("doc_id").collect())
    assert rare < 0.5 < usual

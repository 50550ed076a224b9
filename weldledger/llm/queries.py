"""Corpus jobs over stored tables: ``(spark, base_dir) -> DataFrame``.

Each applies one operator of this package to a whole table, with the
parameters that production uses.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weldledger.llm.contamination import find_benchmark_text, id_digest
from weldledger.llm.mixing import mix_sources
from weldledger.llm.neighbours import nearest_neighbours
from weldledger.llm.quality import score_quality, train
from weldledger.llm.ranked_search import index_documents, search
from weldledger.llm.repeated_bytes import remove_repeated_bytes
from weldledger.llm.repeated_words import remove_repeated_passages
from weldledger.llm.rule_ledger import POLICIES, passes, rule_ledger
from weldledger.llm.similar_texts import link_similar_texts
from weldledger.llm.tokens import count_tokens, read_vocabulary
from weldledger.llm.url_rules import judge_urls, rule_table
from weldledger.llm.vector_codes import encode_vectors, error_by_label, learn_codebooks
from weldledger.session import run_dir

#: Verdict, host and path of the rules for crawled pages.
URL_RULES = [
    ("allow", "com", "/"),
    ("block", "example.com", "/en/"),
    ("allow", "www.example.com", "/en/"),
    ("block", "net", "/es/"),
    ("block", "net", "/fr/"),
]

URL_VERDICTS_SQL = r"""
WITH rules(verdict, host, path) AS (
    VALUES ('allow', 'com', '/'), ('block', 'example.com', '/en/'), ('allow', 'www.example.com', '/en/'),
           ('block', 'net', '/es/'), ('block', 'net', '/fr/')
), rest AS (
    SELECT page_id, url, CASE WHEN instr(url, '://') > 0 THEN substr(url, instr(url, '://') + 3) ELSE '' END AS r
    FROM pages
), located AS (
    SELECT page_id, translate(regexp_extract(r, '^[^/?#]*'), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
           regexp_extract(r, '^[^/?#]*([^?#]*)', 1) AS path
    FROM rest
)
SELECT page_id, host, path,
       (SELECT max_by(x.host || x.path, length(x.host || x.path)) FROM rules x
        WHERE (l.host = x.host OR ends_with(l.host, '.' || x.host)) AND starts_with(l.path, x.path)) AS rule,
       coalesce((SELECT max_by(x.verdict, length(x.host || x.path)) FROM rules x
        WHERE (l.host = x.host OR ends_with(l.host, '.' || x.host)) AND starts_with(l.path, x.path)), 'allow') AS verdict
FROM located l
"""


def _read(spark: SparkSession, base_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{base_dir}/{table}.parquet")


def similar_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Group documents whose five-word shingles overlap by 75% or more."""
    return link_similar_texts(_read(spark, base_dir, "documents"))


def source_mix(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many words of each document a weighted mix of all sources takes."""
    mixed = mix_sources(_read(spark, base_dir, "documents"))
    return mixed.select("doc_id", "source", "size", "source_size", "target", "taken")


def contaminated_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which documents hold passages of benchmark items, and how much of them."""
    found = find_benchmark_text(_read(spark, base_dir, "documents"), _read(spark, base_dir, "benchmark"))
    n_items = F.size("item_ids").cast("long").alias("n_items")
    return found.select("doc_id", "n_words", "n_hit", n_items, id_digest("item_ids").alias("items_sha256"), "contaminated")


def similar_vectors(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten nearest neighbours of every hundredth vector among all vectors."""
    vectors = _read(spark, base_dir, "embeddings")
    return nearest_neighbours(vectors.where("vec_id % 100 = 0"), vectors)


def url_verdicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Whether the URL rules let each page in."""
    pages = _read(spark, base_dir, "pages").select("page_id", "url")
    return judge_urls(pages, rule_table(spark, URL_RULES)).select("page_id", "host", "path", "rule", "verdict")


def document_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """How likely each document is fit for training."""
    docs = _read(spark, base_dir, "documents")
    scored = score_quality(docs.select("doc_id", "text", "source", "lang"), train(docs, _read(spark, base_dir, "labels")))
    return scored.drop("text")


def document_tokens(spark: SparkSession, base_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Tokens of each document; the vocabulary lies in ``tokenizer_dir`` or the folder TOKENIZER_DIR names."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return count_tokens(_read(spark, base_dir, "documents"), read_vocabulary(os.path.join(folder, "byte_bpe_50k.json")))


def documents_without_repeated_passages(spark: SparkSession, base_dir: str) -> DataFrame:
    """What is left of each document without runs of 35 words that stand elsewhere too."""
    left = remove_repeated_passages(_read(spark, base_dir, "documents"))
    return left.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def documents_without_repeated_strings(spark: SparkSession, base_dir: str) -> DataFrame:
    """What is left of each document without strings of 50 bytes that an earlier one holds."""
    left = remove_repeated_bytes(_read(spark, base_dir, "documents"))
    n_spans = (F.size("removed_spans") / 2).cast("long").alias("n_spans")
    return left.select("doc_id", "n_bytes", "n_removed", n_spans, F.sha2("kept_bytes", 256).alias("kept_sha256"))


def rule_verdicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """What the quality rules measure in each document, and whether the current policy keeps it."""
    ledger = rule_ledger(_read(spark, base_dir, "documents"))
    shown = ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "failures"]
    return ledger.select(*shown, (~passes(POLICIES["base"])).alias("base_failed"), passes(POLICIES["v2"]).alias("kept"))


def documents_for_items(spark: SparkSession, base_dir: str) -> DataFrame:
    """The fifty documents that fit each benchmark item best by their words."""
    return search(index_documents(_read(spark, base_dir, "documents")), _read(spark, base_dir, "benchmark"))


def vector_codes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each vector as sixteen codebook numbers, and what that costs in accuracy, by vector and by label."""
    vectors = _read(spark, base_dir, "embeddings")
    books = learn_codebooks(vectors)
    path = run_dir(spark, "codes")
    encode_vectors(vectors, books).select("vec_id", "label", "code", "error").write.parquet(path)
    digest = F.lit(books.digest() if books else None).cast("string").alias("codebooks_sha256")
    return error_by_label(spark.read.parquet(path)).select("vec_id", "code", "error", "label_error", digest)

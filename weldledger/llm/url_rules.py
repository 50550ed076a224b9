"""Judge URLs by host and path rules, with DataFrame functions only.

A rule names a host and the beginning of a path.  It fits that host and its
subdomains.  Every URL is expanded into the host suffixes and path folders
that a rule could name; these meet the rules in an equi-join on a short hash
prefix, and the full digest and the rest of the path confirm the match.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def _located(df: DataFrame, url: str) -> DataFrame:
    """Add host (ASCII letters in lower case) and path; both are empty for null or without ``://``."""
    rest = F.when(F.instr(F.col(url), "://") > 0, F.col(url).substr(F.instr(F.col(url), "://") + 3, F.length(url)))
    host = F.regexp_extract(rest, "^[^/?#]*", 0)
    return df.select(
        "*",
        F.coalesce(F.translate(host, string.ascii_uppercase, string.ascii_lowercase), F.lit("")).alias("_host"),
        F.coalesce(F.regexp_extract(rest, "^[^/?#]*([^?#]*)", 1), F.lit("")).alias("_path"),
    )


def rule_table(spark: SparkSession, rules: list[tuple[str, str, str]]) -> DataFrame:
    """Rules (verdict, host, path) as a DataFrame."""
    rows = [F.struct(F.lit(v).alias("verdict"), F.lit(h).alias("host"), F.lit(p).alias("path")) for v, h, p in rules]
    if not rows:
        return spark.createDataFrame([], "verdict string, host string, path string")
    return spark.range(1).select(F.inline(F.array(*rows)))


def _digest(host: Column, folder: Column) -> Column:
    return F.sha2(F.concat(host, F.lit(" "), folder), 256)


def judge_urls(pages: DataFrame, rules: DataFrame, url: str = "url", default: str = "allow", short: int = 8) -> DataFrame:
    """All rows and columns of ``pages`` with host, path, rule and verdict of their URL.

    ``rules`` has the columns verdict, host and path.  Of the rules that fit,
    the longest (host and path together) decides; between equal ones a
    blocking rule does.  Without one, ``rule`` is null and the verdict is
    ``default``; so it is for null URLs and for text that is no URL.  Input
    columns named host, path, rule or verdict are replaced.  ``short`` is the
    number of hexadecimal digits that the join compares.
    """
    added = {"host", "path", "rule", "verdict"}
    pages = _located(pages.drop(*(added - {url})), url)
    rules = rules.where(F.col("host").isNotNull()).select(
        "verdict",
        F.col("host").alias("_rule_host"),
        F.coalesce("path", F.lit("")).alias("_rule_path"),
    )
    folder = F.regexp_extract("_rule_path", "^(?s:.*/)?", 0)
    rules = rules.select("*", _digest(F.col("_rule_host"), folder).alias("_rule_digest"), folder.alias("_folder"))
    deepest = rules.agg(
        F.coalesce(F.max(F.size(F.split("_folder", "/"))), F.lit(1)) - 1,
        F.coalesce(F.max(F.size(F.split("_rule_host", r"\."))), F.lit(0)),
    ).first()
    rules = rules.select(
        "verdict", "_rule_path", "_rule_digest",
        F.concat("_rule_host", "_rule_path").alias("rule"),
        F.substring("_rule_digest", 1, short).alias("_short"),
    )

    # What a rule could name, no deeper than any rule goes.
    labels, parts = F.split("_host", r"\."), F.split("_path", "/", deepest[0] + 1)
    host_sizes = F.sequence(F.lit(1), F.least(F.size(labels), F.lit(max(1, deepest[1]))))
    suffixes = F.transform(host_sizes, lambda n: F.array_join(F.slice(labels, F.size(labels) - n + 1, n), "."))
    folders = F.transform(
        F.sequence(F.lit(0), F.size(parts) - 1),
        lambda n: F.when(n == 0, F.lit("")).otherwise(F.concat(F.array_join(F.slice(parts, F.lit(1), n), "/"), F.lit("/"))),
    )
    named = (
        pages.where(F.col("_host") != "")
        .select("_host", "_path")
        .distinct()
        .select("_host", "_path", F.explode(suffixes).alias("_suffix"), folders.alias("_folders"))
        .select("_host", "_path", "_suffix", F.explode("_folders").alias("_folder"))
        .select("_host", "_path", _digest(F.col("_suffix"), F.col("_folder")).alias("_digest"))
        .withColumn("_short", F.substring("_digest", 1, short))
    )
    fits = named.join(rules, "_short").where(
        (F.col("_digest") == F.col("_rule_digest")) & F.startswith("_path", "_rule_path")
    )
    order = F.struct(F.length("rule"), F.col("verdict") == "block", "rule", "verdict")
    best = fits.groupBy("_host", "_path").agg(F.max(order).alias("_best"))
    return pages.join(best, ["_host", "_path"], "left").select(
        *(c for c in pages.columns if c not in ("_host", "_path")),
        F.col("_host").alias("host"),
        F.col("_path").alias("path"),
        F.col("_best.rule").alias("rule"),
        F.coalesce("_best.verdict", F.lit(default)).alias("verdict"),
    )

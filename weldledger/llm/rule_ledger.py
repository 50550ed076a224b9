"""Quality rules: measure once, keep every verdict as a bit, decide by policy later.

A pass over the texts measures each document and tests all rules.  The ledger
it leaves holds the measurements and one integer whose bits say which rules
failed.  A policy is a named list of rules; to apply it, or to ask what each
of its rules contributes, takes bit operations on that integer and never the
texts again.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weldledger.llm.arrays import (
    NOT_ALPHANUMERIC,
    WHITE_SPACE,
    lower_ascii,
    mix,
    slices,
    text_bytes,
    window_hashes,
    word_hashes,
    word_spans,
)
from weldledger.session import ship_package

#: Characters that markup, tables and menus leave in a text.
SYMBOLS = b"#*$%&|<>"
#: Insults; a text that holds one fails the rule ``abusive``.
INSULTS = (
    "idiot idiots idiotic moron morons moronic imbecile imbeciles stupid scum scumbag scumbags worthless disgusting "
    "pathetic retard retarded dumbass asshole assholes bastard bastards bitch bitches cunt cunts slut sluts whore whores"
).split()

#: What a pass over the texts measures, all of type long.
MEASURES = {
    "n_words": "runs of characters other than white space",
    "word_chars": "characters in words",
    "n_symbols": "characters of SYMBOLS",
    "n_lines": "lines with a word",
    "n_dup_lines": "lines with a word that equal an earlier line",
    "n_repeat_words": "words in runs of three that the text holds twice or more",
    "n_upper_words": "words with capitals A-Z and no other letter",
    "n_letter_words": "words with a letter",
    "n_insults": "words of INSULTS, in any case",
}


@dataclass(frozen=True)
class Rule:
    """A rule fails where ``fails``, a SQL condition on the measurements, holds."""

    name: str
    fails: str


#: A rule's place is its bit in stored ledgers: append new rules, and never move or reuse one.
RULES = (
    Rule("short", "n_words < 50"),
    Rule("repetitive", "100 * n_repeat_words > 50 * n_words"),
    Rule("symbols", "10 * n_symbols > n_words"),
    Rule("repeated_lines", "100 * n_dup_lines > 30 * n_lines"),
    Rule("word_length", "word_chars < 2 * n_words or word_chars > 12 * n_words"),
    Rule("capitals", "100 * n_upper_words > 30 * n_words"),
    Rule("few_letters", "100 * n_letter_words < 80 * n_words"),
    Rule("abusive", "n_insults > 0"),
)

#: Versions of the policy; a version in use never changes.
POLICIES = {
    "base": ("short", "repetitive"),
    "v1": ("short", "repetitive", "symbols", "repeated_lines", "word_length", "capitals", "few_letters"),
    "v2": ("short", "repetitive", "symbols", "repeated_lines", "word_length", "capitals", "few_letters", "abusive"),
}


def measure(column: pa.Array) -> dict[str, np.ndarray]:
    """All of MEASURES for every text of a column; a null text measures like an empty one."""
    data, bounds = text_bytes(column)
    n = len(bounds) - 1
    starts, ends, at = word_spans(data, bounds, WHITE_SPACE)
    row_of = np.repeat(np.arange(n), np.diff(at))

    def per_text(flags: np.ndarray, edges: np.ndarray = bounds) -> np.ndarray:
        sums = np.r_[0, np.cumsum(flags, dtype=np.int64)]
        return sums[edges[1:]] - sums[edges[:-1]]

    def holds(flags: np.ndarray) -> np.ndarray:
        """Whether each word has one of the flagged bytes."""
        sums = np.r_[0, np.cumsum(flags, dtype=np.int64)]
        return sums[ends] > sums[starts]

    table = np.zeros(256, bool)
    table[list(WHITE_SPACE)] = True
    white = table[data]
    table[:] = False
    table[list(SYMBOLS)] = True

    # A text's words of three in a row count as repeated where the same three stand elsewhere in it.
    windows = window_hashes(word_hashes(data, starts, ends), 3)
    inside = row_of[: len(windows)] == row_of[2:] if len(windows) else np.zeros(0, bool)
    first = np.flatnonzero(inside)
    _, same, counts = np.unique(windows[first] ^ mix(row_of[first].astype(np.uint64)), return_inverse=True, return_counts=True)
    change = np.zeros(len(starts) + 1, np.int64)
    again = first[counts[same] > 1]
    change[again] += 1
    np.add.at(change, again + 3, -1)

    line_starts, line_ends, _ = word_spans(data, bounds, b"\n")
    words_before = np.r_[0, np.cumsum(~white, dtype=np.int64)]
    filled = words_before[line_ends] > words_before[line_starts]
    line_starts, line_ends = line_starts[filled], line_ends[filled]
    line_rows = np.searchsorted(bounds, line_starts, "right") - 1
    lines = word_hashes(data, line_starts, line_ends) ^ mix(line_rows.astype(np.uint64))
    new = np.unique(lines, return_index=True)[1]
    n_lines = np.bincount(line_rows, minlength=n)

    lower = lower_ascii(data)
    small, capital, foreign = (data >= 97) & (data <= 122), data != lower, data >= 128
    plain = word_spans(lower, bounds, NOT_ALPHANUMERIC)
    insults = np.isin(word_hashes(lower, *plain[:2]), _insult_hashes())
    found = {
        "n_words": np.diff(at),
        "word_chars": per_text(~white & ((data & 0xC0) != 0x80)),
        "n_symbols": per_text(table[data]),
        "n_lines": n_lines,
        "n_dup_lines": n_lines - np.bincount(line_rows[new], minlength=n),
        "n_repeat_words": per_text(np.cumsum(change[:-1]) > 0, at),
        "n_upper_words": per_text(holds(capital) & ~holds(small | foreign), at),
        "n_letter_words": per_text(holds(small | capital | foreign), at),
        "n_insults": per_text(insults, plain[2]),
    }
    return {name: found[name].astype(np.int64) for name in MEASURES}


def _insult_hashes() -> np.ndarray:
    data, bounds = text_bytes(pa.array(INSULTS, pa.large_string()))
    return word_hashes(data, bounds[:-1], bounds[1:])


def rule_ledger(docs: DataFrame, keys: Sequence[str] = ("doc_id",), rules: Sequence[Rule] = RULES) -> DataFrame:
    """One row for each row of ``docs`` (text): ``keys``, all of MEASURES, and ``failures`` (long).

    Bit i of ``failures`` is set where rule i fails.  Null and empty texts
    measure 0.  Rows may repeat, and keys may be null.  A key must not bear
    the name of a measurement.
    """
    if len(rules) > 63:
        raise ValueError("a ledger has room for 63 rules")
    ship_package(docs.sparkSession)
    rows = docs.select(*[docs[k] for k in keys], docs["text"].cast("string").alias("__text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "__text"):
                found = measure(part.column(part.num_columns - 1))
                columns = [*part.columns[:-1], *map(pa.array, found.values())]
                yield pa.RecordBatch.from_arrays(columns, [*part.schema.names[:-1], *found])

    schema = [f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema.fields[:-1]]
    measured = rows.mapInArrow(run, ", ".join([*schema, *(f"{m} long" for m in MEASURES)]))
    failures = F.lit(0).cast("long")
    for i, rule in enumerate(rules):
        failures = failures.bitwiseOR(F.when(F.expr(rule.fails), F.lit(1 << i)).otherwise(F.lit(0)).cast("long"))
    return measured.withColumn("failures", failures)


def rule_mask(names: Sequence[str], rules: Sequence[Rule] = RULES) -> int:
    """The bits of the named rules."""
    places = {rule.name: i for i, rule in enumerate(rules)}
    return sum(1 << places[name] for name in set(names))


def passes(names: Sequence[str], failures: Column | str = "failures", rules: Sequence[Rule] = RULES) -> Column:
    """Whether a row of a ledger fails none of the named rules."""
    failures = F.col(failures) if isinstance(failures, str) else failures
    return failures.bitwiseAND(F.lit(rule_mask(names, rules)).cast("long")) == 0


def ablations(ledger: DataFrame, policies: Mapping[str, Sequence[str]] = POLICIES, rules: Sequence[Rule] = RULES) -> DataFrame:
    """What each rule of each policy contributes: one row for each policy and rule.

    ``policy``, ``rule``, ``kept`` (rows that the policy keeps), ``failed``
    (rows that fail the rule) and ``gained`` (rows that it would keep besides,
    were this rule left out).  Rows with equal bits are counted first, so only
    their counts meet the rules.  An empty ledger gives zeros.
    """
    asked = [(p, r, rule_mask(names, rules), rule_mask([r], rules)) for p, names in policies.items() for r in names]
    table = ledger.sparkSession.createDataFrame(asked, "policy string, rule string, mask long, bit long")
    counts = ledger.groupBy("failures").agg(F.count("*").alias("n"))
    each = F.array(*[F.struct(*(F.lit(v).alias(n) for v, n in zip(x, ("policy", "rule", "mask", "bit")))) for x in asked])
    rows = counts.select("n", F.col("failures"), F.explode(each).alias("x")).select("n", "failures", "x.*")
    failing = F.col("failures").bitwiseAND(F.col("mask"))

    def total(condition: Column) -> Column:
        return F.coalesce(F.sum(F.when(condition, F.col("n"))), F.lit(0).cast("long"))

    sums = rows.groupBy("policy", "rule").agg(
        total(failing == 0).alias("kept"),
        total(F.col("failures").bitwiseAND(F.col("bit")) != 0).alias("failed"),
        total(failing == F.col("bit")).alias("gained"),
    )
    filled = table.select("policy", "rule").join(sums, ["policy", "rule"], "left")
    return filled.na.fill(0, ["kept", "failed", "gained"])

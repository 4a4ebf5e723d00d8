"""Quality rules kept as a ledger of failure bits.

Every rule is evaluated once per document. The ledger keeps the measurements
and one bit per failed rule, so that a policy (a set of rules) is a bit mask:
changing it, or asking what a single rule costs, needs no second look at the
texts.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mergeset.llm.jobs import annotate, columns, found, read_table
from mergeset.llm.text import SPACE, Texts, key_bounds, row_sums, sorted_sets, windows

SYMBOLS = np.zeros(256, bool)
SYMBOLS[list(b"#*$%&|<>")] = True
UPPER = np.zeros(256, bool)
UPPER[65:91] = True
LETTERS = UPPER.copy()
LETTERS[97:123] = True

#: Rule name and the condition on the measurements under which a document
#: fails. A rule's bit is its place here: add new rules at the end.
RULES = {
    "few_words": lambda m: m.n_words < 20,
    "repeated_words": lambda m: 100 * m.n_repeat_words > 30 * m.n_words,
    "symbols": lambda m: 10 * m.n_symbols > m.n_words,
    "repeated_lines": lambda m: 2 * m.n_dup_lines > m.n_lines,
    "short_words": lambda m: m.word_chars < 2 * m.n_words,
    "long_words": lambda m: m.word_chars > 20 * m.n_words,
    "shouting": lambda m: (m.n_letters >= 20) & (2 * m.n_upper > m.n_letters),
}
#: Versions of the policy: the rules that each applies.
POLICIES = {
    "base": ("few_words", "repeated_words"),
    "v1": tuple(RULES),
}

MEASURES = "n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, n_repeat_words bigint, n_lines bigint, n_letters bigint, n_upper bigint"


def measure(rows: pa.RecordBatch, texts: Texts) -> list:
    """The values of MEASURES for each row."""
    words = texts.words()
    word_bytes = ~SPACE[texts.data]
    lines = texts.lines()
    filled = np.concatenate([[0], np.cumsum(word_bytes)])
    has_word = filled[lines.ends] > filled[lines.starts]
    line_rows = lines.rows[has_word]
    distinct_lines = np.diff(key_bounds(sorted_sets(lines.hashes()[has_word], line_rows), len(texts)))
    n_lines = np.bincount(line_rows, minlength=len(texts))
    return [
        words.per_row,
        texts.count(word_bytes & ((texts.data & 0xC0) != 0x80)),
        texts.count(SYMBOLS[texts.data]),
        n_lines - distinct_lines,
        repeated_words(words.hashes(), words.first),
        n_lines,
        texts.count(LETTERS[texts.data]),
        texts.count(UPPER[texts.data]),
    ]


def repeated_words(hashes: np.ndarray, first: np.ndarray, size: int = 8) -> np.ndarray:
    """For each row, the words that lie in a window of ``size`` words found twice or more in the row."""
    window, whole = windows(hashes, first, size)
    rows = np.repeat(np.arange(len(first) - 1, dtype=np.uint64), np.diff(first))
    keys = (rows << np.uint64(52)) | (window >> np.uint64(12))
    ordered = np.sort(keys[whole])
    twice = ordered[1:][ordered[1:] == ordered[:-1]]
    if not len(twice):
        return np.zeros(len(first) - 1, np.int64)
    place = np.minimum(np.searchsorted(twice, keys), len(twice) - 1)
    begun = np.concatenate([[0], np.cumsum((twice[place] == keys) & whole)])
    ends = np.arange(1, len(keys) + 1)
    return row_sums(begun[ends] > begun[np.maximum(ends - size, 0)], first)


def failed_rules(measures: F.Column) -> F.Column:
    """The bits of the rules that a document with these measurements fails."""
    bits = [F.when(condition(measures), F.lit(1 << bit)).otherwise(F.lit(0)) for bit, condition in enumerate(RULES.values())]
    return sum(bits[1:], bits[0]).cast("bigint")


def rule_ledger(docs: DataFrame) -> DataFrame:
    """One row per row of ``docs`` (doc_id, text): measurements and ``failed``, the bits of failed rules.

    A null text counts as empty and fails ``few_words``. Repeated rows stay
    repeated; other columns of ``docs`` are ignored.
    """
    measured = annotate(docs, measure, MEASURES)
    return measured.select("doc_id", "found.*", failed_rules(found(measured)).alias("failed"))


def policy_mask(rules: Iterable[str]) -> int:
    """The bits of the named rules."""
    places = list(RULES)
    return sum(1 << places.index(rule) for rule in set(rules))


def passes(rules: Iterable[str], failed: F.Column | None = None) -> F.Column:
    """Whether none of these rules failed; ``failed`` is a ledger's column of bits."""
    return (F.col("failed") if failed is None else failed).bitwiseAND(F.lit(policy_mask(rules))) == 0


def ablation(ledger: DataFrame, policies: Mapping[str, Iterable[str]] = POLICIES) -> DataFrame:
    """What each rule costs under each policy, from one aggregation over the ledger.

    Returns policy, rule, n_failed (documents that fail the rule) and n_only
    (documents that the policy would keep without it).
    """
    pairs = [(policy, rule, policy_mask(rules), policy_mask([rule])) for policy, rules in policies.items() for rule in rules]
    counts = []
    for i, (_, _, mask, bit) in enumerate(pairs):
        counts.append(F.count_if(F.col("failed").bitwiseAND(F.lit(bit)) != 0).alias(f"failed_{i}"))
        counts.append(F.count_if(F.col("failed").bitwiseAND(F.lit(mask)) == bit).alias(f"only_{i}"))
    rows = F.array(*(F.struct(F.lit(p).alias("policy"), F.lit(r).alias("rule"), F.col(f"failed_{i}").alias("n_failed"), F.col(f"only_{i}").alias("n_only")) for i, (p, r, _, _) in enumerate(pairs)))
    return ledger.agg(*counts).select(F.inline(rows))


def quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """Measurements and verdicts for every document; ``kept`` is the verdict of policy v1."""
    ledger = rule_ledger(read_table(spark, folder, "documents"))
    return ledger.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        (~passes(POLICIES["base"])).alias("base_failed"),
        passes(POLICIES["v1"]).alias("kept"),
        "failed",
    )


def keep_good(docs: DataFrame, policy: str = "v1") -> DataFrame:
    """The rows of ``docs`` whose text passes the policy, with all their columns.

    A null or empty text has no words and goes. Nulls in other columns don't matter,
    repeated rows stay or go together, and an empty table gives an empty one.
    """
    measured = annotate(docs, measure, MEASURES, docs.columns)
    return measured.where(passes(POLICIES[policy], failed_rules(found(measured)))).select(*columns(docs.columns))

"""Near-duplicate lines: one representative per normalised text."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from ..functions.normalize import normalize_text, strip_white_space, without_damage
from ..session import checkpoint_root


def _with_norm(distinct_texts: DataFrame, value: str, keep: list[str]) -> DataFrame:
    """Add ``norm_value`` to distinct texts: pure ASCII on the JVM (already
    NFC, folded by lower-casing A-Z), other texts through the Python step."""
    ascii_only = F.col(value).rlike("^[\\x00-\\x7F]*\\z")
    plain = distinct_texts.where(ascii_only).select(
        *keep, value, strip_white_space(F.lower(F.col(value))).alias("norm_value"))
    other = distinct_texts.where(~ascii_only).select(
        *keep, value, normalize_text(F.col(value)).alias("norm_value"))
    return plain.unionByName(other)


def near_duplicates(df: DataFrame, group: str, value: str = "value") -> DataFrame:
    """Per ``group``, every distinct text that shares its normal form with at
    least one other distinct text of the group: ``group``, ``value``,
    ``representative`` (the smallest text of that form by code points),
    ``n_variants`` and ``n_copies`` (occurrences of this text).

    One row per variant, never pairs: variants are grouped by aggregation and
    the group's figures joined back. The normalised distinct texts are
    checkpointed (reliably, under ``spark.checkpoint.dir``) and partitioned
    by (group, normal form), so the Python step runs once and the aggregation
    and the join share that partitioning. A partition holds distinct
    variants, not lines.
    """
    checkpoint_root(df.sparkSession)
    distinct_texts = df.groupBy(group, value).agg(F.count(F.lit(1)).alias("n_copies"))
    normed = (_with_norm(distinct_texts, value, [group, "n_copies"])
              .repartition(group, "norm_value").checkpoint(eager=True))
    forms = (normed.groupBy(group, "norm_value")
                   .agg(F.min(value).alias("representative"), F.count(F.lit(1)).alias("n_variants"))
                   .where(F.col("n_variants") >= 2))
    return (normed.join(forms, [group, "norm_value"])
                  .select(group, value, "representative", "n_variants", "n_copies"))


def normalized_dedup(df: DataFrame, value: str = "value") -> DataFrame:
    """Group texts by their normal form (NFC, case folded, outer White_Space
    removed): ``norm_value``, ``value`` (the smallest original text by code
    points), ``n_variants`` (distinct original texts) and ``n_copies``.

    Exact repeats are collapsed first (map-side partial aggregation), so the
    Python normalisation step only sees each distinct text once.
    """
    distinct_texts = df.groupBy(value).agg(F.count(F.lit(1)).alias("_n"))
    normed = _with_norm(distinct_texts, value, ["_n"])
    return normed.groupBy("norm_value").agg(
        F.min(value).alias("value"),
        F.count(F.lit(1)).alias("n_variants"),
        F.sum("_n").alias("n_copies"),
    )


def trace_damaged(texts: DataFrame, good: str = "is_good", value: str = "value", copies: str = "n_lines") -> DataFrame:
    """For each text that isn't good, the good texts it may be a damaged copy of.

    ``texts`` has every different text once, with its number of ``copies``. The result
    has ``value`` and ``copies`` of the bad ones, ``n_good`` (good texts that are equal
    apart from damage, see ``functions.normalize.without_damage``) and ``good_value``
    (the smallest of them, NULL if there is none).

    The texts are checkpointed, so they are parsed and folded once. Good texts of one
    form become one row before they meet the bad ones, so pairs never multiply.
    """
    checkpoint_root(texts.sparkSession)
    formed = texts.select(value, copies, good, without_damage(F.col(value)).alias("_form")).checkpoint(eager=True)
    origins = formed.where(F.col(good)).groupBy("_form").agg(F.count(F.lit(1)).alias("n_good"), F.min(value).alias("good_value"))
    return (formed.where(~F.col(good)).join(origins, "_form", "left")
                  .select(value, copies, F.coalesce("n_good", F.lit(0)).cast("bigint").alias("n_good"), "good_value"))

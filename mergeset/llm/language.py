"""Language identification as inference of a mixture.

A text may mix languages. Each language has a distribution over hashed byte
trigrams; a text is a sequence of short blocks, each written in one of the
languages. Expectation-maximisation estimates the language shares, and a
penalised likelihood decides how many languages the text has.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mergeset.llm.jobs import annotate, columns, found, map_batches, read_table
from mergeset.llm.text import Texts, row_sums, runs

#: Hash buckets of trigrams.
GRAMS = 1 << 16
#: Bytes of a block, the unit that is taken to be in one language.
BLOCK = 32
#: Blocks whose trigrams are looked up at once, which bounds the memory for a long text.
BLOCKS_AT_ONCE = 1 << 15
#: About so many training documents of each language are read for its trigram counts.
TRAIN_DOCS = 4000
UNKNOWN = "und"


def trigrams(texts: Texts) -> np.ndarray:
    """For each byte, the bucket of the trigram that begins there; behind a row's end stand zeros."""
    data = texts.lower().data.astype(np.uint32)
    second, third = (np.concatenate([data[n:], np.zeros(min(n, len(data)), np.uint32)]) for n in (1, 2))
    last = texts.bounds[1:][texts.bounds[:-1] < texts.bounds[1:]] - 1
    second[last] = third[last] = 0
    third[last[last > 0] - 1] = 0
    code = data << np.uint32(16) | second << np.uint32(8) | third
    return (code * np.uint32(0x9E3779B1)) >> np.uint32(16)


@dataclass
class LanguageModel:
    """``log_share[g, l]``: log probability of trigram g in language l."""

    languages: list[str]
    log_share: np.ndarray

    def blocks(self, texts: Texts) -> tuple[np.ndarray, np.ndarray]:
        """Log likelihood of every block in every language, and where each row's blocks begin.

        A byte lies in three trigrams, so their sum is divided by three.
        """
        lengths = np.diff(texts.bounds)
        per_row = -(-lengths // BLOCK)
        first = np.concatenate([[0], np.cumsum(per_row)])
        within = np.arange(first[-1]) - np.repeat(first[:-1], per_row)
        starts = np.repeat(texts.bounds[:-1], per_row) + within * BLOCK
        if not len(starts):
            return np.zeros((0, len(self.languages))), first
        grams = trigrams(texts)
        out = np.empty((len(starts), len(self.languages)))
        for at in range(0, len(starts), BLOCKS_AT_ONCE):
            part = starts[at : at + BLOCKS_AT_ONCE + 1]
            end = part[-1] if len(part) > BLOCKS_AT_ONCE else len(grams)
            out[at : at + BLOCKS_AT_ONCE] = np.add.reduceat(self.log_share[grams[part[0] : end]], part[:BLOCKS_AT_ONCE] - part[0], axis=0)
        return out / 3, first

    def shares(self, texts: Texts) -> np.ndarray:
        """Language shares of each row; all zero for an empty text.

        The language set of a row grows, in the order of the shares that all
        languages get together, for as long as the log likelihood gains more
        than half the log of its number of blocks with each language.
        """
        likelihood, first = self.blocks(texts)
        n = np.diff(first)
        rows = np.repeat(np.arange(len(n)), n)
        top = likelihood.max(axis=1, keepdims=True) if len(likelihood) else likelihood
        weight = np.exp(likelihood - top)
        free, _ = expectation_maximisation(weight, rows, first, np.ones((len(n), len(self.languages))), 12)
        order = np.argsort(-free, axis=1, kind="stable")
        rank = np.argsort(order, axis=1)
        best = np.full(len(n), -np.inf)
        chosen = np.zeros_like(free)
        growing = n > 0
        for size in range(1, len(self.languages) + 1):
            shares, fit = expectation_maximisation(weight, rows, first, np.where(rank < size, free + 1e-3, 0), 1 if size == 1 else 6)
            value = fit - 0.5 * (size - 1) * np.log(np.maximum(n, 2)) - 2 * (size - 1)
            growing &= value > best
            chosen[growing] = shares[growing]
            best[growing] = value[growing]
            if not growing.any():
                break
        return chosen


def expectation_maximisation(weight: np.ndarray, rows: np.ndarray, first: np.ndarray, shares: np.ndarray, rounds: int) -> tuple[np.ndarray, np.ndarray]:
    """Mixture shares of all rows at once and their log likelihood up to a constant of the row."""
    n = np.maximum(np.diff(first), 1)[:, None]
    shares = shares / shares.sum(axis=1, keepdims=True)
    for _ in range(rounds):
        part = weight * shares[rows]
        part /= np.maximum(part.sum(axis=1, keepdims=True), 1e-300)
        shares = np.stack([row_sums(column, first) for column in part.T], axis=1) / n
    fit = row_sums(np.log(np.maximum((weight * shares[rows]).sum(axis=1), 1e-300)), first)
    return shares, fit


def train(labelled: DataFrame, train_docs: int = TRAIN_DOCS) -> LanguageModel:
    """Learn trigram distributions from ``labelled`` (doc_id, text, lang).

    Rows without a language or text are skipped. About ``train_docs``
    documents of each language are read, chosen by a hash of doc_id, or all
    if there are fewer. What comes to the driver is one count per language
    and trigram bucket.
    """
    labelled = labelled.select("doc_id", "text", "lang").where("lang IS NOT NULL AND text IS NOT NULL")
    sizes = {row.lang: row.n for row in labelled.groupBy("lang").agg(F.count("*").alias("n")).collect()}
    if not sizes:
        return LanguageModel([UNKNOWN], np.zeros((GRAMS, 1), np.float32))
    languages = sorted(sizes)
    number = {language: i for i, language in enumerate(languages)}
    share = F.create_map(*(F.lit(x) for language in languages for x in (language, min(1.0, train_docs / sizes[language]))))
    chosen = labelled.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < F.lit(1_000_000) * share[F.col("lang")])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        total = np.zeros(len(languages) * GRAMS, np.int64)
        for rows, texts in runs(batches):
            language = np.array([number[x] for x in rows.column("lang").to_pylist()], np.int64)
            total += np.bincount(np.repeat(language * GRAMS, np.diff(texts.bounds)) + trigrams(texts), minlength=len(total))
        seen = np.flatnonzero(total)
        yield [seen, total[seen]]

    counted = map_batches(chosen, count, "gram bigint, n bigint").groupBy("gram").agg(F.sum("n").alias("n")).toPandas()
    total = np.full(len(languages) * GRAMS, 0.5)
    total[counted["gram"].to_numpy()] += counted["n"].to_numpy()
    total = total.reshape(len(languages), GRAMS)
    return LanguageModel(languages, np.log(total / total.sum(axis=1, keepdims=True)).T.astype(np.float32).copy())


FIELDS = "lang_pred string, score double, languages array<string>, shares array<double>"


def identifier(model: LanguageModel) -> Callable:
    """A function that gives the values of FIELDS for a run of rows."""
    names = np.array(model.languages, object)

    def identify(rows: pa.RecordBatch, texts: Texts) -> list:
        shares = model.shares(texts)
        order = np.argsort(-shares, axis=1, kind="stable")
        n = (shares > 0).sum(axis=1)
        ends = np.concatenate([[0], np.cumsum(n)])
        inside = np.arange(order.shape[1]) < n[:, None]
        top = np.take_along_axis(shares, order, axis=1)
        lists = [pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(values)) for values in (names[order[inside]].astype(str), top[inside])]
        return [pa.array(np.where(n > 0, names[order[:, 0]], UNKNOWN), pa.string()), np.minimum(top[:, 0], 1.0), *lists]

    return identify


def has_letter(text: str = "text") -> F.Column:
    """Whether a text has a letter of any script; false for null."""
    return F.coalesce(F.col(text).rlike(r"\p{L}"), F.lit(False))


def identify_languages(docs: DataFrame, model: LanguageModel, keep: list[str]) -> DataFrame:
    """The columns ``keep`` of ``docs`` and a struct of FIELDS.

    ``lang_pred`` is the language with the largest share, ``score`` that
    share. A null text, or one without a letter, is ``und`` with score 0.
    """
    sent = docs.withColumn("text", F.when(has_letter(), F.col("text"))) if "text" not in keep else docs
    return annotate(sent, identifier(model), FIELDS, keep)


def in_training(parts: int, held_out: int) -> F.Column:
    """Whether a document is for training: crc32 of its id, as text, modulo ``parts`` isn't ``held_out``."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % parts != held_out, F.lit(True))


def language_report(spark: SparkSession, folder: str) -> DataFrame:
    """The predicted language of every document; one in four is held out from training."""
    docs = read_table(spark, folder, "documents")
    model = train(docs.where(in_training(4, 2)))
    seen = identify_languages(docs, model, ["doc_id"])
    return seen.select("doc_id", (~in_training(4, 2)).alias("held_out"), "found.*")


def keep_known_language(docs: DataFrame, model: LanguageModel, least_share: float = 0.5) -> DataFrame:
    """The rows of ``docs`` with a text of which one language has at least ``least_share``.

    All columns are returned. A null text, or one without a letter, goes. Nulls in other
    columns don't matter, repeated rows stay or go together, and an empty table gives an empty one.
    """
    seen = identify_languages(docs, model, docs.columns)
    return seen.where(has_letter() & (found(seen).score >= least_share)).select(*columns(docs.columns))

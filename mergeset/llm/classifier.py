"""Quality classifier: gradient-boosted trees over document statistics.

Statistics are computed where the texts are. Trees are grown from histograms
on a bounded sample of labelled documents, and kept as flat arrays, so that
numpy walks all trees for a run of documents at once.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mergeset.llm.jobs import annotate, read_table
from mergeset.llm.quality import measure
from mergeset.llm.text import Texts, key_bounds, sorted_sets

#: About so many labelled documents are used for training, chosen by a hash of their id.
TRAIN_DOCS = 20_000
TREES, DEPTH, BINS, RATE = 80, 4, 64, 0.15
#: Gains and leaf weights are damped as by so much further evidence.
DAMPING = 5.0
#: Scores from here on are predicted to be good.
GOOD = 0.3

STATISTICS = (
    "log_words", "word_length", "symbols", "repeated_lines", "repeated_words", "line_words", "uppercase",
    "letters", "digits", "punctuation", "exclamations", "other_scripts", "distinct_words", "same_as_previous",
)
_DIGITS, _STOPS, _EXCLAMATION = (np.zeros(256, bool) for _ in range(3))
_DIGITS[48:58] = True
_STOPS[list(b".,;:!?")] = True
_EXCLAMATION[ord("!")] = True


def statistics(rows: pa.RecordBatch, texts: Texts) -> np.ndarray:
    """One row of STATISTICS for each text; all are finite, also for empty texts."""
    n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, n_lines, n_letters, n_upper = (np.asarray(x, float) for x in measure(rows, texts))
    words = texts.words()
    hashes, word_rows = words.hashes(), words.rows
    distinct = np.diff(key_bounds(sorted_sets(hashes, word_rows), len(texts)))
    same = np.append(False, (hashes[1:] == hashes[:-1]) & (word_rows[1:] == word_rows[:-1]))[: len(hashes)]
    per_word, per_char = np.maximum(n_words, 1), np.maximum(word_chars, 1)
    return np.stack([
        np.log1p(n_words), word_chars / per_word, n_symbols / per_word, n_dup_lines / np.maximum(n_lines, 1), n_repeat_words / per_word,
        n_words / np.maximum(n_lines, 1), n_upper / np.maximum(n_letters, 1), n_letters / per_char,
        texts.count(_DIGITS[texts.data]) / per_char, texts.count(_STOPS[texts.data]) / per_char, texts.count(_EXCLAMATION[texts.data]) / per_word,
        texts.count(texts.data >= 0xC0) / per_char, distinct / per_word, np.bincount(word_rows[same], minlength=len(texts)) / per_word,
    ], axis=1)


@dataclass
class Trees:
    """Complete binary trees; node i of a tree has the children 2i + 1 and 2i + 2."""

    feature: np.ndarray
    above: np.ndarray
    leaf: np.ndarray
    base: float

    def score(self, x: np.ndarray) -> np.ndarray:
        """Probability of label 1 for each row of ``x``."""
        trees = np.arange(len(self.feature))
        node = np.zeros((len(x), len(trees)), np.int64)
        for _ in range(self.feature.shape[1].bit_length()):
            right = np.take_along_axis(x, self.feature[trees, node], axis=1) > self.above[trees, node]
            node = 2 * node + 1 + right
        return 1 / (1 + np.exp(-(self.base + self.leaf[trees, node - self.feature.shape[1]].sum(axis=1))))


def fit(x: np.ndarray, y: np.ndarray) -> Trees:
    """Boost trees for the log loss. Without rows of both labels, every score is the smoothed share of label 1."""
    n, width = x.shape
    inner = 2**DEPTH - 1
    rate = (y.sum() + 1) / (n + 2)
    model = Trees(np.zeros((TREES, inner), np.int64), np.full((TREES, inner), np.inf), np.zeros((TREES, inner + 1)), float(np.log(rate / (1 - rate))))
    if n == 0 or y.min() == y.max():
        return model
    cuts = np.quantile(x, np.linspace(0, 1, BINS + 1)[1:-1], axis=0)
    bins = np.stack([np.searchsorted(cuts[:, f], x[:, f]) for f in range(width)], axis=1)
    cells = bins + np.arange(width) * BINS
    margin = np.full(n, model.base)
    for tree in range(TREES):
        p = 1 / (1 + np.exp(-margin))
        slope, curve = y - p, p * (1 - p)
        node = np.zeros(n, np.int64)
        for level in range(DEPTH):
            first, count = 2**level - 1, 2**level
            at = ((node - first)[:, None] * width * BINS + cells).ravel()
            sums = [np.bincount(at, np.repeat(v, width), count * width * BINS).reshape(count, width, BINS).cumsum(axis=2) for v in (slope, curve)]
            (g, h), (all_g, all_h) = sums, (s[:, :, -1:] for s in sums)
            gain = g**2 / (h + DAMPING) + (all_g - g) ** 2 / (all_h - h + DAMPING) - all_g**2 / (all_h + DAMPING)
            best = gain[:, :, :-1].reshape(count, -1).argmax(axis=1)
            feature, cut = np.divmod(best, BINS - 1)
            model.feature[tree, first : first + count] = feature
            model.above[tree, first : first + count] = cuts[cut, feature]
            node = 2 * node + 1 + (bins[np.arange(n), feature[node - first]] > cut[node - first])
        leaf = node - inner
        model.leaf[tree] = RATE * np.bincount(leaf, slope, inner + 1) / (np.bincount(leaf, curve, inner + 1) + DAMPING)
        margin += model.leaf[tree, leaf]
    return model


def train(docs: DataFrame, labels: DataFrame, train_docs: int = TRAIN_DOCS) -> Trees:
    """Fit trees to ``docs`` (doc_id, text) with the quality that ``labels`` (doc_id, quality) gives them.

    Labels other than 0 and 1 are skipped, and of contradicting ones 0 holds.
    The sample is drawn from the labels, so it is small enough to send to the
    tasks that read the texts. The driver gets the statistics of about
    ``train_docs`` documents, or of all if there are fewer.
    """
    labels = labels.where("quality IN (0, 1) AND doc_id IS NOT NULL").groupBy("doc_id").agg(F.min("quality").alias("quality"))
    share = min(1.0, train_docs / max(labels.count(), 1))
    sample = labels.where(F.pmod(F.xxhash64("doc_id", F.lit("quality")), F.lit(1_000_000)) < int(1_000_000 * share))
    chosen = docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id")

    def values(rows: pa.RecordBatch, texts: Texts) -> list:
        return [pa.FixedSizeListArray.from_arrays(pa.array(statistics(rows, texts).ravel()), len(STATISTICS)).cast(pa.list_(pa.float64()))]

    rows = annotate(chosen, values, "x array<double>", ["doc_id", "quality"]).select("doc_id", "quality", "found.x").toPandas().sort_values(["doc_id", "quality"])
    x = np.stack(rows["x"].to_numpy()) if len(rows) else np.zeros((0, len(STATISTICS)))
    return fit(x, rows["quality"].to_numpy(float))


def classify(docs: DataFrame, model: Trees) -> DataFrame:
    """doc_id and score of each row of ``docs``; a null text scores as an empty one."""
    return annotate(docs, lambda rows, texts: [model.score(statistics(rows, texts))], "score double").select("doc_id", "found.score")


def classifier_report(spark: SparkSession, folder: str) -> DataFrame:
    """The quality score of every document; one in five is held out from training."""
    docs = read_table(spark, folder, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0, F.lit(False))
    model = train(docs, read_table(spark, folder, "labels").where(~held_out))
    return classify(docs, model).select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= GOOD).cast("int").alias("predicted"))

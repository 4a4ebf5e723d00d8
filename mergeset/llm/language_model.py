"""Byte-level language model by context-tree weighting.

Each byte is eight binary decisions. For every context of up to DEPTH bytes
and every decision there is a Krichevsky-Trofimov estimate, and the estimates
of all depths are mixed with the weights that context-tree weighting gives
them. Those weights depend only on counts, so Spark counts n-grams. Tasks
weigh the branches of rare contexts, the driver the few common contexts above
them. To score texts, the distinct n-grams of a part of them are sent to the
tasks that hold their branches, and come back with their probabilities.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from mergeset.llm.jobs import checkpointed, map_batches, read_table
from mergeset.llm.text import Texts, row_sums, runs

#: Bytes of the longest context.
DEPTH = 5
#: Contexts with this share of the training bytes are weighed on the driver, those around them by
#: tasks. It divides the work and changes no result; a depth has at most as many common contexts as its inverse.
COMMON = 2.0**-14
#: Bytes of text scored with one table of n-grams.
PART_BYTES = 32 << 20
#: A tally of up to this many keys may hold a key more than once.
MERGED_KEYS = 1_000_000
#: Distinct n-grams of the training texts in one bucket, which is weighed at once.
TASK_GRAMS = 1_000_000
#: N-grams side by side: those of one part of the texts, or with part -1 and their counts those of the training texts.
BUCKETED = "bucket int, part int, keys array<bigint>, n array<bigint>"
#: Tokens with this share of all tokens are sent to every task, the others are joined.
FREQUENT = 2.0**-18
#: The byte before and after a text; UTF-8 never has it.
EDGE = 0xFF
#: The token at the end of each text.
END_TOKEN = np.uint64(0x1D)


def coded(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Lower-cased texts with DEPTH edges before and one after each, and where each row begins."""
    shift = np.arange(len(texts) + 1) * (DEPTH + 1)
    data = np.full(len(texts.data) + shift[-1], EDGE, np.uint8)
    data[np.arange(len(texts.data)) + np.repeat(shift[:-1] + DEPTH, np.diff(texts.bounds))] = texts.lower().data
    return data, texts.bounds + shift


def predicted(data: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Marks the bytes of :func:`coded` that are predicted: all but the edges before a text."""
    marks = np.ones(len(data), bool)
    for k in range(DEPTH):
        marks[first[:-1] + k] = False
    return marks


def grams(texts: Texts) -> np.ndarray:
    """Each predicted byte, in the low 8 bits, with the DEPTH bytes before it above, nearest first."""
    data, first = coded(texts)
    code = data.astype(np.uint64)
    pair = code.copy()
    pair[1:] |= code[:-1] << np.uint64(8)
    code = pair.copy()
    for k in range(2, DEPTH + 1, 2):
        code[k:] |= pair[:-k] << np.uint64(8 * k)
    return code[predicted(data, first)]


def log_gamma(x: np.ndarray) -> np.ndarray:
    """Natural logarithm of the gamma function for x >= 0.5."""
    low = np.ones_like(x)
    for k in range(6):
        low *= x + k
    x = x + 6
    return (x - 0.5) * np.log(x) - x + 0.5 * np.log(2 * np.pi) + 1 / (12 * x) - 1 / (360 * x**3) - np.log(low)


def estimates(zeros: np.ndarray, ones: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Log probability of the decisions so far, and the probability that the next goes to 1."""
    return log_gamma(zeros + 0.5) + log_gamma(ones + 0.5) - np.log(np.pi) - log_gamma(zeros + ones + 1), (ones + 0.5) / (zeros + ones + 1)


def mix_depths(own: np.ndarray, longer: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Log probability under a context's own estimate and the longer contexts together, and the weight of its own."""
    mixed = np.logaddexp(own, longer) - np.log(2)
    return mixed, np.exp(own - np.log(2) - mixed)


def decisions(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """How often each of a byte's 255 binary decisions went to 0 and to 1, the first bit's decision first."""
    levels = [counts]
    while levels[-1].shape[1] > 1:
        levels.append(levels[-1].reshape(len(counts), levels[-1].shape[1] // 2, 2).sum(axis=2))
    pairs = [level.reshape(len(counts), level.shape[1] // 2, 2) for level in reversed(levels[:-1])]
    return np.concatenate([p[:, :, 0] for p in pairs], axis=1), np.concatenate([p[:, :, 1] for p in pairs], axis=1)


@dataclass
class ContextTree:
    """The common contexts, and how their estimates enter the probability of a decision.

    ``contexts[d]`` are those of d bytes, sorted; nodes are numbered in this
    order. A decision goes to 1 with probability ``added + share * p``, where
    p is what the longer, rarer contexts say.
    """

    contexts: list[np.ndarray]
    added: np.ndarray
    share: np.ndarray

    @property
    def log10(self) -> np.ndarray:
        """log10 probability of each byte after a common context, if no longer context was seen."""
        return byte_log10(self.added + self.share / 2)


def longest(contexts: list[np.ndarray], codes: np.ndarray) -> np.ndarray:
    """The node of the longest common context of each code."""
    node, depth, before = np.zeros(len(codes), np.int32), np.zeros(len(codes), np.int32), 1
    for d, values in enumerate(contexts[1:], 1):
        if len(values):
            own = codes & context_mask(d)
            place = np.minimum(np.searchsorted(values, own), len(values) - 1)
            inside = (depth == d - 1) & (values[place] == own)
            node[inside], depth[inside] = before + place[inside], d
        before += len(values)
    return node


def weigh_branches(codes: np.ndarray, counts: np.ndarray, group: np.ndarray, depth: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Weigh all contexts that are longer than the common context of their group.

    ``codes`` are distinct, with every code of a group among them; ``group``
    numbers their common contexts and ``depth`` is the length of these. For
    each of a byte's eight decisions this yields every code's decision (0 to
    254), whether it goes to 1, the probability of that going to 1, and, by group and
    decision, the log probability of the training bytes in the branches.
    A code with count 0 is only asked for.
    """
    symbol = codes & 255
    nearest_first = (codes.astype(np.uint64).byteswap() & np.uint64((1 << 56) - 1)) >> np.uint64(16)
    inner = (group.astype(np.uint64) << np.uint64(40)) | nearest_first
    for bit in range(8):
        decision = (1 << bit) - 1 + (symbol >> (8 - bit))
        key = (decision.astype(np.uint64) << np.uint64(56)) | inner
        order = np.argsort(key)
        key, to_one, n = key[order], (symbol[order] >> (7 - bit)) & 1, counts[order]
        zeros, ones, first = n * (1 - to_one), n * to_one, np.arange(len(key))
        said, below, base = np.full(len(key), 0.5), np.zeros(len(key)), depth[order]
        for d in range(DEPTH, -1, -1):
            node = key[first] >> np.uint64(8 * (DEPTH - d))
            heads = np.flatnonzero(np.concatenate([[True], node[1:] != node[:-1]]))
            zeros, ones, below, first = np.add.reduceat(zeros, heads), np.add.reduceat(ones, heads), np.add.reduceat(below, heads), first[heads]
            rare = np.flatnonzero(base[first] < d)
            own, next_one = estimates(zeros[rare], ones[rare])
            mixed, weight = mix_depths(own, below[rare]) if d < DEPTH else (own, np.ones(len(own)))
            below[rare] = mixed
            kept, gain = np.ones(len(first)), np.zeros(len(first))
            kept[rare], gain[rare] = 1 - weight, weight * next_one
            size = np.diff(first, append=len(key))
            said = np.repeat(gain, size) + np.repeat(kept, size) * said
        back = np.empty(len(key))
        back[order] = said
        together = np.zeros((int(group.max()) + 1, 255))
        together[group[order[first]], decision[order[first]]] = below
        yield decision, (symbol >> (7 - bit)) & 1, back, together


def weigh_common(contexts: list[np.ndarray], counts: np.ndarray, below: np.ndarray) -> ContextTree:
    """Weigh the common contexts.

    Of each node, ``counts`` has the bytes after it that no longer common context holds, ``below``
    the log probability of all decisions in its rare branches.
    """
    bounds = np.cumsum([0, *map(len, contexts)])
    parents = [np.searchsorted(contexts[d - 1], contexts[d] & context_mask(d - 1)) + bounds[d - 1] for d in range(1, len(contexts))]
    weight, next_one = np.zeros(below.shape), np.zeros(below.shape)
    for d in range(len(contexts) - 1, -1, -1):
        level = slice(bounds[d], bounds[d + 1])
        own, next_one[level] = estimates(*decisions(counts[level]))
        mixed, weight[level] = mix_depths(own, below[level])
        if d:
            np.add.at(counts, parents[d - 1], counts[level])
            np.add.at(below, parents[d - 1], mixed)
    added, share = np.zeros(below.shape), np.ones(below.shape)
    for d in range(len(contexts)):
        level = slice(bounds[d], bounds[d + 1])
        if d:
            added[level], share[level] = added[parents[d - 1]], share[parents[d - 1]]
        added[level] += share[level] * weight[level] * next_one[level]
        share[level] *= 1 - weight[level]
    return ContextTree(contexts, added.astype(np.float32), share.astype(np.float32))


class Lookup:
    """Values of distinct codes, found by their hashes; only these codes may be asked for."""

    def __init__(self, codes: np.ndarray, values: np.ndarray) -> None:
        order = np.argsort(codes)
        self.codes, self.values, self.tables = codes[order], values[order], []
        left = np.arange(len(codes), dtype=np.int32)
        for factor in (0x9E3779B97F4A7C15, 0xD6E8FEB86659FD93):  # the second table has the codes that lost their slot in the first
            shift = np.uint64(64 - max((4 * len(left)).bit_length(), 4))
            slots = (self.codes[left] * np.uint64(factor)) >> shift
            place = np.zeros(1 << (64 - int(shift)), np.int32)
            place[slots] = left
            self.tables.append((np.uint64(factor), shift, place))
            left = left[place[slots] != left]

    def __call__(self, codes: np.ndarray) -> np.ndarray:
        (factor, shift, table), (second, second_shift, second_table) = self.tables
        place = table[(codes * factor) >> shift]
        other = np.flatnonzero(self.codes[place] != codes)
        place[other] = second_table[(codes[other] * second) >> second_shift]
        other = other[self.codes[place[other]] != codes[other]]
        place[other] = np.searchsorted(self.codes, codes[other])
        return self.values[place]


def byte_log10(next_one: np.ndarray) -> np.ndarray:
    """log10 probability of each byte from the probabilities of its decisions going to 1."""
    out = np.zeros((len(next_one), 1))
    for bit in range(8):
        one = next_one[:, 2**bit - 1 : 2 ** (bit + 1) - 1]
        out = np.stack([out + np.log10(1 - one), out + np.log10(one)], axis=2).reshape(len(next_one), 2 ** (bit + 1))
    return out.astype(np.float32)


class Tally:
    """Counts of 64-bit keys, held compactly.

    Counts of the same key are added up whenever the parts have doubled, so a
    tally needs memory for its distinct keys, however many texts it counts.
    """

    def __init__(self) -> None:
        self.parts: list[tuple[np.ndarray, np.ndarray]] = []
        self.size = 0
        self.most = MERGED_KEYS

    def add(self, keys: np.ndarray) -> None:
        self.parts.append(np.unique(keys, return_counts=True))
        self.size += len(self.parts[-1][0])
        if self.size > self.most:
            self.merge()
            self.most = max(2 * self.size, MERGED_KEYS)

    def merge(self) -> None:
        """Hold each key once."""
        if len(self.parts) > 1 and self.size:
            keys, counts = (np.concatenate(x) for x in zip(*self.parts))
            self.parts = []
            order = np.argsort(keys)
            keys = keys[order]
            heads = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
            self.parts, self.size = [(keys[heads], np.add.reduceat(counts[order], heads))], len(heads)

    def take(self) -> tuple[np.ndarray, np.ndarray]:
        """All keys with their counts; the tally is empty afterwards."""
        self.merge()
        keys, counts = self.parts[0] if self.parts else (np.zeros(0, np.uint64), np.zeros(0, np.int64))
        self.parts, self.size, self.most = [], 0, MERGED_KEYS
        return keys, counts


def tokens(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each row's lower-cased words and its end token, and where each row begins."""
    words = texts.lower().words()
    return np.insert(words.hashes(), words.first[1:], END_TOKEN), words.first + np.arange(len(words.first))


def count(docs: DataFrame) -> DataFrame:
    """Counts over all of ``docs`` (text): kind (0: n-grams, 1: tokens), key and n.

    A task counts what it reads before anything is shuffled, so a frequent
    word is one row for each task.
    """

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        tallies = [Tally(), Tally()]
        for _, texts in runs(batches):
            for tally, keys in zip(tallies, (grams(texts), tokens(texts)[0])):
                tally.add(keys)
            yield from rows(tallies, 1_500_000)
        yield from rows(tallies, 1)

    def rows(tallies: list[Tally], least: int) -> Iterator[list]:
        for kind, tally in enumerate(tallies):
            if tally.size >= least:
                keys, n = tally.take()
                for at in range(0, len(keys), 500_000):
                    part = slice(at, at + 500_000)
                    yield [np.full(len(keys[part]), kind, np.int32), keys[part].view(np.int64), n[part]]

    return map_batches(docs.select("text"), task, "kind int, key bigint, n bigint").groupBy("kind", "key").agg(F.sum("n").alias("n"))


def in_buckets(part: int, codes: np.ndarray, n: np.ndarray | None, contexts: list[np.ndarray], buckets: int) -> list:
    """Columns BUCKETED of distinct codes; all branches of a common context are in one bucket."""
    bucket = longest(contexts, codes) % buckets
    order = np.argsort(bucket, kind="stable")
    used, first = np.unique(bucket[order], return_index=True)
    bounds = pa.array(np.append(first, len(codes)), pa.int32())
    lists = [pa.nulls(len(used), pa.list_(pa.int64())) if x is None else pa.ListArray.from_arrays(bounds, pa.array(x[order])) for x in (codes, n)]
    return [pa.array(used, pa.int32()), pa.array(np.full(len(used), part), pa.int32()), *lists]


def trained_buckets(counted: DataFrame, contexts: list[np.ndarray], buckets: int) -> DataFrame:
    """The n-grams in the result of :func:`count` as rows BUCKETED that belong to no part of the texts."""
    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        while some := list(islice(batches, 50)):
            rows = pa.Table.from_batches(some)
            yield in_buckets(-1, rows.column("key").to_numpy(), rows.column("n").to_numpy(), contexts, buckets)

    return map_batches(counted.where("kind = 0").select("key", "n"), deal, BUCKETED)


def gathered(rows: pa.Table, contexts: list[np.ndarray]) -> tuple[np.ndarray, ...]:
    """Of a bucket, the place of each code among the distinct ones, and of each distinct code its key, count, node, group and depth."""
    codes, n = (rows.column(name).combine_chunks() for name in ("keys", "n"))
    keys, place = np.unique(codes.flatten().to_numpy(), return_inverse=True)
    trained = np.repeat(rows.column("part").to_numpy() < 0, codes.value_lengths().to_numpy())
    nodes, group = np.unique(longest(contexts, keys), return_inverse=True)
    depth = np.searchsorted(np.cumsum([0, *map(len, contexts)]), nodes, side="right") - 1
    return place, keys, np.bincount(place[trained], n.flatten().to_numpy(), len(keys)), nodes, group, depth[group]


def train(counted: DataFrame) -> ContextTree:
    """The weighted common contexts of the n-grams in the result of :func:`count`.

    Each task weighs whole branches of rare contexts. Of these only sums for
    each common context come to the driver, so their number is bounded by
    COMMON, whatever the size of the corpus.
    """
    codes = counted.where("kind = 0")
    size = codes.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("bytes"), F.count("*").alias("distinct")).first()
    prefixes = F.array(*(F.struct(F.lit(d).alias("depth"), F.col("key").bitwiseAND(F.lit(context_mask(d))).alias("context")) for d in range(1, DEPTH)))
    sizes = codes.select("n", F.inline(prefixes)).groupBy("depth", "context").agg(F.sum("n").alias("size"))
    common = sizes.where(F.col("size") >= COMMON * size.bytes).select("depth", "context").toPandas()
    contexts = [np.zeros(1, np.int64), *(np.sort(common["context"].to_numpy(np.int64)[common["depth"] == d]) for d in range(1, DEPTH))]

    def weigh(rows: pa.Table) -> pa.Table:
        _, keys, n, nodes, group, depth = gathered(rows, contexts)
        counts = np.bincount(group * 256 + (keys & 255), n, len(nodes) * 256)
        below = sum(together for *_, together in weigh_branches(keys, n, group, depth))
        lists = [pa.ListArray.from_arrays(pa.array(np.arange(len(nodes) + 1, dtype=np.int32) * width), pa.array(x.ravel())) for x, width in ((counts, 256), (below, 255))]
        return pa.table([pa.array(nodes, pa.int32()), *lists], ["node", "counts", "below"])

    buckets = max(codes.sparkSession.sparkContext.defaultParallelism, size.distinct // TASK_GRAMS + 1)
    dealt = trained_buckets(counted, contexts, buckets).repartition(buckets, "bucket")
    found = dealt.groupBy("bucket").applyInArrow(weigh, "node int, counts array<double>, below array<double>").toArrow()
    counts, below = (np.zeros((sum(map(len, contexts)), width)) for width in (256, 255))
    for into, name in ((counts, "counts"), (below, "below")):
        into[found.column("node").to_numpy()] = found.column(name).combine_chunks().flatten().to_numpy().reshape(-1, into.shape[1])
    return weigh_common(contexts, counts, below)


def gram_log10(asked: DataFrame, tree: ContextTree, counted: DataFrame, buckets: int) -> DataFrame:
    """The rows BUCKETED of ``asked`` as (part, keys, log10), with the log10 probability of each n-gram's last byte after the others."""
    def score(rows: pa.Table) -> pa.Table:
        place, keys, n, nodes, group, depth = gathered(rows, tree.contexts)
        log10 = np.zeros(len(keys))
        for decision, to_one, said, _ in weigh_branches(keys, n, group, depth):
            one = tree.added[nodes[group], decision] + tree.share[nodes[group], decision] * said
            log10 += np.log10(np.where(to_one == 1, one, 1 - one))
        sizes = rows.column("keys").combine_chunks().value_lengths().to_numpy()
        found = pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(sizes)), pa.int32()), pa.array(log10[place].astype(np.float32)))
        return rows.select(["part", "keys"]).append_column("log10", found).filter(pc.greater_equal(rows.column("part"), 0))

    both = asked.union(trained_buckets(counted, tree.contexts, buckets)).repartition(buckets, "bucket")
    return both.groupBy("bucket").applyInArrow(score, "part int, keys array<bigint>, log10 array<float>")


def context_mask(depth: int) -> int:
    """The bits of the ``depth`` nearest bytes of a code's context."""
    return (256 << 8 * depth) - 256


def score_texts(docs: DataFrame, tree: ContextTree, counted: DataFrame) -> DataFrame:
    """For each row of ``docs`` (doc_id, text): n_tokens, n_known, train_tokens, base_score, score.

    ``score`` is the model's log10 probability of the whole lower-cased text,
    ``bits_per_byte`` its code length for each byte; ``base_score`` is that of
    the words under a smoothed unigram model. A null text counts as empty.
    Counts of frequent tokens are sent to every task; FREQUENT bounds their
    number. The others are joined. So are n-grams, once for each part of the
    texts, however often a part repeats them.
    """
    words = counted.where("kind = 1").select("key", "n")
    size = counted.agg(*(F.coalesce(F.sum(x), F.lit(0)).alias(name) for name, x in (
        ("tokens", F.col("kind") * F.col("n")), ("distinct", F.col("kind")), ("grams", 1 - F.col("kind")),
    ))).first()
    frequent = words.where(F.col("n") >= max(1.0, FREQUENT * size.tokens)).toPandas()
    keys = frequent["key"].to_numpy(np.int64).view(np.uint64)
    order = np.argsort(keys)
    keys, gain = keys[order], np.log10(frequent["n"].to_numpy(float)[order] + 0.1) + 1
    none = float(np.log10(size.tokens + 0.1 * (size.distinct + 1))) + 1  # less the log10 of an unknown token's share

    def score(texts: Texts, log10: Lookup) -> list:
        hashes, first = tokens(texts)
        known = np.zeros(len(hashes), bool)
        base = np.zeros(len(hashes))
        if len(keys):
            place = np.minimum(np.searchsorted(keys, hashes), len(keys) - 1)
            known = keys[place] == hashes
            base[known] = gain[place[known]]
        n = np.diff(first)
        rare = pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(row_sums(~known, first))]), pa.int32()), pa.array(hashes[~known].view(np.int64)))
        score = row_sums(log10(grams(texts)).astype(np.float64), texts.bounds + np.arange(len(texts.bounds)))
        return [n, row_sums(known, first), row_sums(base, first) - n * none, score, -score * np.log2(10) / (np.diff(texts.bounds) + 1), rare]

    def distinct_grams(rows: pa.Table) -> pa.Table:
        tally = Tally()
        for _, texts in runs(rows.to_batches()):
            tally.add(grams(texts))
        found = tally.take()[0].view(np.int64)
        return pa.table(in_buckets(rows.column("part")[0].as_py(), found, None, tree.contexts, buckets), ["bucket", "part", "keys", "n"])

    fields = StructType.fromDDL("n_tokens bigint, n_known bigint, base_score double, score double, bits_per_byte double, rare array<bigint>")

    def score_part(rows: pa.Table, table: pa.Table) -> pa.Table:
        keys, values = (table.column(name).combine_chunks().flatten().to_numpy() for name in ("keys", "log10"))
        log10 = Lookup(keys.view(np.uint64), values)
        return pa.Table.from_batches([
            pa.RecordBatch.from_arrays([x if isinstance(x, pa.Array) else pa.array(x) for x in (part.column("doc_id"), *score(texts, log10))], ["doc_id", *fields.names])
            for part, texts in runs(rows.to_batches())
        ])

    parts = (docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // PART_BYTES + 1
    # A row's own values name its part, so that it's the same each time it is read.
    # With more tasks than parts, few tasks get several parts.
    dealt = docs.select(F.pmod(F.xxhash64("doc_id", "text"), F.lit(parts)).cast("int").alias("part"), "doc_id", "text").repartition(4 * parts, "part")
    buckets = max(docs.sparkSession.sparkContext.defaultParallelism, 2 * parts, size.grams // TASK_GRAMS + 1)
    asked = dealt.groupBy("part").applyInArrow(distinct_grams, BUCKETED)
    table = gram_log10(asked, tree, counted, buckets)
    scored = dealt.groupBy("part").cogroup(table.groupBy("part")).applyInArrow(score_part, StructType([docs.schema["doc_id"], *fields.fields]))
    scored = checkpointed(scored.select(F.monotonically_increasing_id().alias("row"), "*"))
    rare = scored.select("row", F.explode("rare").alias("key")).join(words, "key")
    more = rare.groupBy("row").agg(F.count("*").alias("more_known"), F.sum(F.log10(F.col("n") + 0.1) + 1).alias("more_score"))
    return scored.join(more, "row", "left").select(
        "doc_id", "n_tokens",
        (F.col("n_known") + F.coalesce("more_known", F.lit(0))).alias("n_known"),
        F.lit(size.tokens).cast("bigint").alias("train_tokens"),
        (F.col("base_score") + F.coalesce("more_score", F.lit(0.0))).alias("base_score"),
        "score", "bits_per_byte",
    )


def language_model_report(spark: SparkSession, folder: str) -> DataFrame:
    """Model and base scores of every document; one in ten is held out from training."""
    docs = read_table(spark, folder, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 10 == 0, F.lit(False))
    counted = checkpointed(count(docs.where(~held_out)))
    return score_texts(docs, train(counted), counted).withColumn("held_out", held_out)

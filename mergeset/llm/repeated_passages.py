"""Removal of passages that earlier documents have, by super-k-mer partitioning.

A window is a fixed number of consecutive words. Its minimiser is the smallest
hash of its word groups; equal windows have equal minimisers, and neighbouring
windows mostly share theirs. So a stretch of windows with one minimiser, a
super-k-mer, travels as one string to the bucket of that minimiser, where
sorting tells exactly which windows are equal.

Most of the text never travels. A super-k-mer that an earlier document has,
too, goes as a whole, which its hash is enough to tell. Of the others only those
are sent whose minimiser several documents have.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mergeset.llm.jobs import annotate, checkpointed, found, map_batches, read_table
from mergeset.llm.text import Spans, Texts, mix, runs, windows

#: Words of a window.
WINDOW = 50
#: Words of a group, whose smallest hash in a window is the window's minimiser.
GROUP = 5
#: Different strings, some 10 MB, up to which a bucket is sorted by one task. Windows of larger ones are counted by a shuffle that combines equal ones first.
CROWDED = 20_000
#: Bytes of whole buckets that are sorted together.
SORT_BYTES = 4 << 20

#: What tells one row of documents from another: its id, and the hash of its text.
ROW = ["doc_id", "text_hash"]
#: A row without an id comes after all that have one.
LAST = np.iinfo(np.int64).max


def running(values: np.ndarray, size: int, join: np.ufunc) -> np.ndarray:
    """``join`` of each value and the ``size`` - 1 after it; too short at the end."""
    done = 1
    while done < size:
        step = min(done, size - done)
        values = np.concatenate([join(values[:-step], values[step:]), values[-step:]]) if len(values) > step else values
        done += step
    return values


def full_windows(words: Spans, size: int) -> np.ndarray:
    """Numbers of the words at which a window begins that ends in the same row."""
    return np.flatnonzero(np.repeat(words.first[1:], words.per_row) - np.arange(len(words)) >= size)


def stretches(starts: np.ndarray, *same: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where stretches of consecutive ``starts`` with equal values in ``same`` begin, and their lengths."""
    if not len(starts):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    new = np.concatenate([[True], np.diff(starts) != 1])
    for values in same:
        new[1:] |= values[1:] != values[:-1]
    first = np.flatnonzero(new)
    return first, np.diff(np.append(first, len(starts)))


def window_hashes(words: Spans, size: int, salt: int) -> np.ndarray:
    """A hash of the window that begins at each word; another one for each ``salt``."""
    return running(mix(words.hashes() + np.uint64(salt)), size, lambda a, b: mix(a * np.uint64(3) + b))


def super_kmers(rows: DataFrame, size: int) -> DataFrame:
    """Each row's super-k-mers: bucket (the minimiser), at (the first word), n (the windows) and a hash of the content."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        for batch, texts in runs(batches):
            words = texts.words()
            starts = full_windows(words, size)
            groups, _ = windows(words.hashes(), words.first, min(GROUP, size))
            least = running(groups, size - min(GROUP, size) + 1, np.minimum)[starts].view(np.int64)
            first, n = stretches(starts, least)
            place = np.arange(len(starts)) - np.repeat(first, n)
            content = np.add.reduceat(mix(window_hashes(words, size, 1)[starts] + place.astype(np.uint64)), first) if len(first) else np.zeros(0, np.uint64)
            row = words.rows[starts[first]]
            yield [*(batch.column(name).take(pa.array(row)) for name in ROW), least[first], (starts[first] - words.first[row]).astype(np.int32), n.astype(np.int32), content.view(np.int64)]

    return map_batches(rows, cut, "doc_id bigint, text_hash bigint, bucket bigint, at int, n int, content bigint")


def same_row(one: str, other: str) -> F.Column:
    """Whether two aliased frames speak of the same row of documents."""
    return F.col(f"{one}.doc_id").eqNullSafe(F.col(f"{other}.doc_id")) & F.col(f"{one}.text_hash").eqNullSafe(F.col(f"{other}.text_hash"))


def wanted_parts(rows: pa.RecordBatch, texts: Texts, size: int) -> tuple[Spans, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The words of ``texts``, and for each super-k-mer in the column ``parts``: its row, bucket, first word in the row and windows."""
    parts = rows.column("parts")
    row = np.repeat(np.arange(len(texts)), pc.list_value_length(parts).to_numpy(zero_copy_only=False))
    fields = parts.flatten()
    return texts.words(), row, *(np.asarray(fields.field(name)) for name in ("bucket", "at", "n"))


def sent_strings(texts: DataFrame, size: int) -> DataFrame:
    """The words of each super-k-mer in the column ``parts`` as one string."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        for batch, run in runs(batches):
            words, row, bucket, at, n = wanted_parts(batch, run, size)
            begin = words.first[row] + at
            data = run.data.tobytes()
            packed = [data[a:b] for a, b in zip(words.starts[begin].tolist(), words.ends[begin + n + size - 2].tolist())]
            yield [*(batch.column(name).take(pa.array(row)) for name in ROW), bucket, at, pa.array(packed, pa.binary()).cast(pa.string())]

    return map_batches(texts, pack, "doc_id bigint, text_hash bigint, bucket bigint, at int, words string")


def equal_windows(tokens: np.ndarray, size: int) -> np.ndarray:
    """Numbers such that two windows have the same one if and only if their tokens are equal.

    Windows are numbered by sorting, each time from pairs of windows half as long.
    """
    done = 1
    while done < size:
        step = min(done, size - done)
        pairs = tokens[:-step].astype(np.int64) * (int(tokens.max(initial=0)) + 1) + tokens[step:]
        tokens = np.unique(pairs, return_inverse=True)[1]
        done += step
    return tokens


def sorted_buckets(strings: DataFrame, size: int) -> DataFrame:
    """Stretches of words (begin, end) of windows that a document with a smaller id has, too.

    Spark brings each bucket to one task in one piece; a task sorts some MB of them at once.
    """

    def sort(table: pa.Table) -> list:
        table = table.combine_chunks()
        ids = pc.fill_null(table.column("doc_id"), LAST).to_numpy()
        lists = pc.ascii_split_whitespace(table.column("words").combine_chunks())
        first = np.concatenate([[0], np.cumsum(pc.list_value_length(lists).to_numpy(zero_copy_only=False))])
        tokens = lists.flatten().dictionary_encode().indices.to_numpy()
        row = np.repeat(np.arange(len(ids)), np.diff(first))
        starts = np.flatnonzero(first[1:][row] - np.arange(len(tokens)) >= size)
        number = equal_windows(tokens, size)[starts]
        row = row[starts]
        owner = np.full(number.max(initial=0) + 1, LAST)
        np.minimum.at(owner, number, ids[row])
        late = owner[number] < ids[row]
        starts, row = starts[late], row[late]
        begin, n = stretches(starts, row)
        row = row[begin]
        at = np.asarray(table.column("at"))[row] + starts[begin] - first[row]
        return [*(table.column(name).combine_chunks().take(pa.array(row)) for name in ROW), at.astype(np.int32), (at + n + size - 1).astype(np.int32)]

    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        waiting: list[pa.RecordBatch] = []
        for batch in batches:
            if not batch.num_rows:
                continue
            bucket = np.asarray(batch.column("bucket"))
            if sum(x.nbytes for x in waiting) > SORT_BYTES:
                ends = int(np.searchsorted(bucket, waiting[-1].column("bucket")[-1].as_py(), side="right"))
                if ends < len(bucket):
                    yield sort(pa.Table.from_batches([*waiting, batch.slice(0, ends)]))
                    waiting, batch = [], batch.slice(ends)
            waiting.append(batch)
        if waiting:
            yield sort(pa.Table.from_batches(waiting))

    return map_batches(strings.repartition("bucket").sortWithinPartitions("bucket"), collect, "doc_id bigint, text_hash bigint, begin int, end int")


def counted_windows(texts: DataFrame, size: int) -> DataFrame:
    """As :func:`sorted_buckets`, for buckets of any size: every window has a row with a 128-bit hash."""

    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        for batch, run in runs(batches):
            words, row, _, at, n = wanted_parts(batch, run, size)
            two = [window_hashes(words, size, salt) for salt in (1, 2)]
            row = np.repeat(row, n)
            at = np.repeat(at, n) + np.arange(len(row)) - np.repeat(np.cumsum(n) - n, n)
            window = words.first[row] + at
            yield [*(batch.column(name).take(pa.array(row)) for name in ROW), at.astype(np.int32), *(x[window].view(np.int64) for x in two)]

    each = map_batches(texts, spread, "doc_id bigint, text_hash bigint, at int, one bigint, two bigint").withColumn("id", F.coalesce("doc_id", F.lit(int(LAST))))
    owners = each.groupBy("one", "two").agg(F.min("id").alias("owner"), F.max("id").alias("last")).where("owner < last").drop("last")
    return each.join(owners, ["one", "two"]).where("owner < id").select(*ROW, F.col("at").alias("begin"), (F.col("at") + size).alias("end"))


def repeated_spans(rows: DataFrame, size: int = WINDOW) -> DataFrame:
    """For ``rows`` (doc_id, text_hash, text), the stretches of words (begin, end) that a document with a smaller id has, too.

    Stretches may overlap. Only documents with some have rows.
    """
    cut = checkpointed(super_kmers(rows, size)).withColumn("id", F.coalesce("doc_id", F.lit(int(LAST))))
    same = ["bucket", "n", "content"]
    repeated = cut.groupBy(*same).agg(F.min("id").alias("owner"), F.max("id").alias("last")).where("owner < last").drop("last")
    marked = checkpointed(cut.join(repeated, same, "left").select(*ROW, "id", "bucket", "at", "n", F.coalesce(F.col("owner") < F.col("id"), F.lit(False)).alias("late")))
    whole = marked.where("late").select(*ROW, F.col("at").alias("begin"), (F.col("at") + F.col("n") + size - 1).alias("end"))
    parts = marked.where("NOT late")
    met = parts.groupBy("bucket").agg(F.min("id").alias("least"), F.max("id").alias("most"), F.count("*").alias("size"))
    shared = checkpointed(met.where("least < most").select("bucket", (F.col("size") > CROWDED).alias("crowded")))

    def texts(crowded: bool) -> DataFrame:
        chosen = parts.join(shared.where(F.col("crowded") == crowded).select("bucket"), "bucket")
        listed = chosen.groupBy(*ROW).agg(F.collect_list(F.struct("bucket", "at", "n")).alias("parts")).alias("p")
        return rows.alias("r").join(listed, same_row("r", "p")).select("r.*", "parts")

    spans = whole.union(sorted_buckets(sent_strings(texts(False), size), size))
    return spans if shared.where("crowded").isEmpty() else spans.union(counted_windows(texts(True), size))


def kept_words(rows: pa.RecordBatch, texts: Texts) -> list:
    """Number of words, number removed by the column ``spans``, and the others joined by one space."""
    words = texts.words()
    spans = rows.column("spans")
    row = np.repeat(np.arange(len(texts)), pc.fill_null(pc.list_value_length(spans), 0).to_numpy(zero_copy_only=False))
    change = np.zeros(len(words) + 1, np.int64)
    for name, step in (("begin", 1), ("end", -1)):
        np.add.at(change, words.first[row] + np.asarray(spans.flatten().field(name)), step)
    keep = np.cumsum(change)[:-1] == 0
    total = np.concatenate([[0], np.cumsum(keep)])
    n_kept = total[words.first[1:]] - total[words.first[:-1]]
    # each kept word takes the byte behind it along, which becomes a space or, after a row's last word, is left out
    length = (words.ends - words.starts)[keep] + 1
    ends = np.cumsum(length)
    data = np.append(texts.data, np.uint8(32))[np.repeat(words.starts[keep] - ends + length, length) + np.arange(length.sum())]
    data[ends - 1] = 32
    last = np.concatenate([[0], np.cumsum(n_kept)])
    full = n_kept > 0
    bytes_kept = np.concatenate([[0], ends])[last]
    data = np.delete(data, bytes_kept[1:][full] - 1)
    bounds = bytes_kept - np.concatenate([[0], np.cumsum(full)])
    text = pa.Array.from_buffers(pa.large_string(), len(texts), [None, pa.py_buffer(bounds.astype(np.int64).tobytes()), pa.py_buffer(data.tobytes())]).cast(pa.string())
    return [words.per_row, words.per_row - n_kept, text]


def without_repeats(docs: DataFrame, size: int = WINDOW) -> DataFrame:
    """For each row of ``docs`` (doc_id, text): doc_id, n_words, n_removed and kept_text.

    A word is removed if it lies in a window of ``size`` words that also
    begins in a document with a smaller doc_id. Windows are judged on the
    texts as given. ``kept_text`` has the other words, joined by one space.

    A null text has no words. Rows that repeat a doc_id don't remove each other's
    words. A row without doc_id counts as coming after all that have
    one. An empty table gives an empty one; other columns are not read.
    """
    rows = docs.select("doc_id", "text", F.xxhash64("text").alias("text_hash"))
    listed = repeated_spans(rows, size).groupBy(*ROW).agg(F.collect_list(F.struct("begin", "end")).alias("spans")).alias("s")
    joined = rows.alias("r").join(listed, same_row("r", "s"), "left").select("r.doc_id", "r.text", "spans")
    stripped = annotate(joined, kept_words, "n_words bigint, n_removed bigint, kept_text string", ["doc_id", "spans"])
    return stripped.select("doc_id", found(stripped)["n_words"].alias("n_words"), found(stripped)["n_removed"].alias("n_removed"), found(stripped)["kept_text"].alias("kept_text"))


def repeated_passage_report(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document earlier ones have in passages of 50 words, and a digest of the rest."""
    kept = without_repeats(read_table(spark, folder, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2(F.col("kept_text"), 256).alias("kept_sha256"))

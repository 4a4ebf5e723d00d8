"""Hard negatives by a vertical scan of embeddings in columns.

For every anchor the rows of a block are candidates. Dimensions are read one
after the other, those first in which the anchor is largest. What the others
can still add lies between two bounds, so ever more candidates fall out of
what is looked for, until the few that are left have exact scores.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mergeset.llm.jobs import checkpointed, map_batches, read_table
from mergeset.llm.vectors import complete, matrix, whole_numbers

#: Rows of a block, and anchors that are sent to it together.
BLOCK_ROWS, ANCHORS = 8192, 256
#: Blocks that one task compares with a set of anchors.
BLOCKS_TOGETHER = 4
#: Dimensions read between two looks at the bounds.
STRIDE = 8
#: An entry c is taken as floor(SCALE * c), held to LARGEST so that scores fit 64 bits.
SCALE, LARGEST = 256, 1 << 26

#: Looks at the bounds (lower, upper) of the candidates' scores and says who stays.
Test = Callable[[np.ndarray, np.ndarray], np.ndarray]


def blocks(rows: DataFrame) -> DataFrame:
    """``rows`` (vec_id, label, x) in blocks: ids, labels, and the vectors dimension by dimension."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        for batch in batches:
            for start in range(0, batch.num_rows, BLOCK_ROWS):
                part = batch.slice(start, BLOCK_ROWS)
                ids, labels = (part.column(name).to_numpy().astype(np.int64) for name in ("vec_id", "label"))
                yield [[int(ids[0])], *(pa.array([values.tobytes()], pa.binary()) for values in (ids, labels, matrix(part.column("x")).T.astype(np.int32)))]

    return map_batches(rows, pack, "block bigint, ids binary, labels binary, columns binary")


def vertical_scan(anchor: np.ndarray, columns: np.ndarray, ends: np.ndarray, candidates: np.ndarray, test: Test) -> tuple[np.ndarray, np.ndarray]:
    """Numbers and scores of the ``candidates`` that pass every ``test``.

    ``ends`` has the least and the largest value of each dimension.
    """
    order = np.argsort(-np.abs(anchor), kind="stable")
    reach = np.sort(ends * anchor, axis=0)[:, order]
    rest = reach.sum(axis=1)
    alive = np.flatnonzero(candidates)
    score = np.zeros(len(alive), np.int64)
    for start in range(0, len(order), STRIDE):
        if not len(alive):
            break
        for dimension in order[start : start + STRIDE]:
            score += columns[dimension, alive] * anchor[dimension]
        rest = rest - reach[:, start : start + STRIDE].sum(axis=1)
        stays = test(score + rest[0], score + rest[1])
        alive, score = alive[stays], score[stays]
    return alive, score


def among_best(k: int) -> Test:
    """Who can still be among the ``k`` highest scores."""

    def test(lower: np.ndarray, upper: np.ndarray) -> np.ndarray:
        return upper >= np.partition(lower, -k)[-k] if len(lower) > k else np.ones(len(lower), bool)

    return test


def best_in_windows(windows: np.ndarray, k: int) -> Test:
    """Who can still be among the ``k`` highest scores between both ends of one of the ``windows``."""

    def test(lower: np.ndarray, upper: np.ndarray) -> np.ndarray:
        stays = np.zeros(len(lower), bool)
        for low, high in windows:
            inside = lower[(lower >= low) & (upper <= high)]
            bar = np.partition(inside, -k)[-k] if len(inside) >= k else low
            stays |= (upper >= bar) & (lower <= high)
        return stays

    return test


def highest(ids: np.ndarray, scores: np.ndarray, k: int) -> np.ndarray:
    """Places of the ``k`` highest scores; of equal ones the smaller id comes first."""
    return np.lexsort((ids, -scores))[:k]


def compare(anchors: DataFrame, packed: DataFrame, find: Callable[..., Iterator[tuple]], schema: str) -> DataFrame:
    """``find`` (anchor, ids, labels, scan) for each of ``anchors`` and each of the blocks ``packed``.

    Anchors go in sets, and each set meets all blocks, a few in a task. ``scan``
    takes candidates and a test.
    """
    n_anchors, n_blocks = anchors.count(), packed.count()
    sets, shares = -(-n_anchors // ANCHORS) or 1, -(-n_blocks // BLOCKS_TOGETHER) or 1
    keys, tasks = ["set", "share"], min(sets * shares, 20_000)
    every = lambda n, name: F.explode(F.sequence(F.lit(0), F.lit(n - 1))).alias(name)
    grouped = anchors.groupBy(F.pmod(F.xxhash64("anchor_id"), F.lit(sets)).cast("int").alias("set")).agg(F.collect_list(F.struct(*anchors.columns)).alias("anchors"))
    sent = grouped.select("*", every(shares, "share")).repartition(tasks, *keys)
    met = packed.select("*", F.pmod(F.xxhash64("block"), F.lit(shares)).cast("int").alias("share"), every(sets, "set")).repartition(tasks, *keys)

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        for batch in batches:
            for i in range(batch.num_rows):
                ids, labels = (np.frombuffer(batch.column(name)[i].as_buffer(), np.int64) for name in ("ids", "labels"))
                columns = np.frombuffer(batch.column("columns")[i].as_buffer(), np.int32).reshape(-1, len(ids))
                ends = np.stack([columns.min(axis=1), columns.max(axis=1)]).astype(np.int64)
                found = []
                for anchor in batch.column("anchors")[i].as_py():
                    x = np.array(anchor["x"])
                    found.extend(find(anchor, ids, labels, lambda candidates, test: vertical_scan(x, columns, ends, candidates, test)))
                if found:
                    yield [pa.array(column) for column in zip(*found)]

    return map_batches(met.join(sent.hint("shuffle_hash"), keys).select("ids", "labels", "columns", "anchors"), task, schema)


def hard_negatives(embeddings: DataFrame, is_anchor: F.Column, positives: int = 5, negatives: int = 3, low: int = 50, high: int = 95) -> DataFrame:
    """For anchors among ``embeddings`` (vec_id, label, embedding), rows of other labels that are nearly as close as a positive.

    The score of a row is its inner product with the anchor, in whole numbers. An anchor's
    positives are the rows of its label with the highest scores, up to ``positives``. With each
    go the highest rows of other labels, up to ``negatives``, whose score is ``low`` to
    ``high`` hundredths of the positive's. Of equal scores the smaller vec_id comes first.

    Rows without vec_id or label take no part, nor do embeddings with missing or infinite
    entries or an unusual length. Of rows that repeat a vec_id, the one with the smallest
    label and vector counts. Pairs without a negative have no row; an empty table gives an
    empty result.
    """
    known = complete(embeddings.select("vec_id", "label", "embedding").where("vec_id IS NOT NULL AND label IS NOT NULL"))
    x = F.transform(whole_numbers(SCALE), lambda c: F.greatest(F.least(c, F.lit(LARGEST)), F.lit(-LARGEST)))
    rows = checkpointed(known.select("vec_id", F.struct("label", x.alias("x")).alias("row")).groupBy("vec_id").agg(F.min("row").alias("row")).select("vec_id", "row.*"))
    packed = checkpointed(blocks(rows))
    anchors = rows.where(is_anchor).withColumnRenamed("vec_id", "anchor_id")

    def near(anchor: dict, ids: np.ndarray, labels: np.ndarray, scan: Callable) -> Iterator[tuple]:
        place, score = scan((labels == anchor["label"]) & (ids != anchor["anchor_id"]), among_best(positives))
        for i in highest(ids[place], score, positives):
            yield anchor["anchor_id"], int(ids[place[i]]), int(score[i])

    def hard(anchor: dict, ids: np.ndarray, labels: np.ndarray, scan: Callable) -> Iterator[tuple]:
        windows = np.array([(-(-low * p["positive_score"] // 100), high * p["positive_score"] // 100) for p in anchor["positives"]])
        place, score = scan(labels != anchor["label"], best_in_windows(windows, negatives))
        for p, (least, most) in zip(anchor["positives"], windows):
            inside = np.flatnonzero((score >= least) & (score <= most))
            for i in inside[highest(ids[place[inside]], score[inside], negatives)]:
                yield anchor["anchor_id"], p["positive_id"], int(ids[place[i]]), p["positive_score"], int(score[i])

    def ranked(found: DataFrame, group: list[str], what: str, k: int) -> DataFrame:
        order = Window.partitionBy(*group).orderBy(F.desc(f"{what}_score"), f"{what}_id")
        return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)

    closest = ranked(compare(anchors, packed, near, "anchor_id bigint, positive_id bigint, positive_score bigint"), ["anchor_id"], "positive", positives)
    with_positives = closest.groupBy("anchor_id").agg(F.collect_list(F.struct("positive_id", "positive_score")).alias("positives"))
    found = compare(
        checkpointed(anchors.join(with_positives, "anchor_id")), packed, hard,
        "anchor_id bigint, positive_id bigint, negative_id bigint, positive_score bigint, negative_score bigint",
    )
    return ranked(found, ["anchor_id", "positive_id"], "negative", negatives).select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")


def hard_negative_report(spark: SparkSession, folder: str) -> DataFrame:
    """Hard negatives of every fiftieth embedding, searched among all.

    One label in seven is moved on by one, so that labels don't follow the vectors too closely.
    """
    moved = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    return hard_negatives(read_table(spark, folder, "embeddings").withColumn("label", moved), F.col("vec_id") % 50 == 0)

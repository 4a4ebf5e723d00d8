"""Near-duplicate documents by MinHash with tensored banding.

Two small collections of band hashes are computed per document. A table key
combines one band of each, so 14 bands and 14 bands give 196 tables
for the cost of 28. Of the documents that share keys with it, each is compared with a
single one at a time, never all with all, and every link is confirmed on
the full shingle sets. Sets of buckets that still hold several groups are then
matched by their rare shingles, which finds every link between these groups.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mergeset.llm.jobs import annotate, broadcast_if_small, columns, found, free_name, map_batches, read_table, written
from mergeset.llm.text import Spans, Texts, key_bounds, mix, sorted_sets, windows

#: Words of a shingle.
SHINGLE = 5
#: Documents are linked from this share of common shingles, in hundredths.
LINKED = 75
#: Band hashes in each of the two collections, and minima that a band combines.
BANDS, ROWS = 14, 3
#: Leaders are drawn again while a turn links more than one in so many sets. Only the speed depends on it.
WORTH_A_TURN = 100

#: Pairs with rare shingles in common are compared in growing parts, each up to so many of the last number. Two
#: large components have many linked pairs, and one is enough to merge them.
PARTS = (1, 8, 64)

_FACTORS = np.random.default_rng(5).integers(1, 1 << 63, 2 * BANDS * ROWS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def shingle_sets(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Sorted keys of each row's distinct shingles, as :func:`sorted_sets`, and where each row begins.

    A text of one to four words has one shingle, all its words.
    """
    words: Spans = texts.lower().words()
    hashes = words.hashes()
    shingles, whole = windows(hashes, words.first, SHINGLE)
    rows = words.rows
    for n in range(1, SHINGLE):
        short = words.first[:-1][words.per_row == n]
        if len(short):
            value = np.full(len(short), n, np.uint64)
            for k in range(n):
                value = mix(value ^ hashes[short + k]) + np.uint64(k)
            shingles[short], whole[short] = value, True
    keys = sorted_sets(shingles[whole], rows[whole])
    return keys, key_bounds(keys, len(texts))


def set_hashes(keys: np.ndarray, first: np.ndarray) -> np.ndarray:
    """One hash for each row's set of shingles; 0 for an empty set."""
    total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(keys << np.uint64(12)))])
    sizes = np.diff(first).astype(np.uint64)
    return np.where(sizes > 0, mix(total[first[1:]] - total[first[:-1]] + sizes), np.uint64(0)).astype(np.int64)


def sketch(rows: pa.RecordBatch, texts: Texts) -> list:
    """Set size, a hash of the whole set, the minima (16 bits of each) and the two collections of bands."""
    keys, first = shingle_sets(texts)
    sizes = np.diff(first)
    full = np.flatnonzero(sizes)
    shingles = keys << np.uint64(12)
    minima = np.zeros((len(texts), len(_FACTORS)), np.uint64)
    if len(full):
        starts = first[:-1][full]
        for i, factor in enumerate(_FACTORS):
            minima[full, i] = np.minimum.reduceat(shingles * factor, starts)
    bands = np.zeros((len(texts), 2 * BANDS), np.uint64)
    for k in range(ROWS):
        bands = mix(bands ^ minima[:, k::ROWS]) + np.uint64(k)
    low = np.ascontiguousarray((minima >> np.uint64(48)).astype(np.uint16))
    width = low.shape[1] * 2
    signature = pa.Array.from_buffers(pa.binary(), len(texts), [None, pa.py_buffer(np.arange(len(texts) + 1, dtype=np.int32) * np.int32(width)), pa.py_buffer(low.tobytes())])
    halves = [pa.ListArray.from_arrays(pa.array(np.arange(len(texts) + 1) * BANDS, pa.int32()), pa.array(half.astype(np.int64).ravel())) for half in (bands[:, :BANDS], bands[:, BANDS:])]
    return [sizes, set_hashes(keys, first), signature, *halves]


SKETCH = "n_shingles bigint, set_hash bigint, signature binary, left array<bigint>, right array<bigint>"


def shared_buckets(sets: DataFrame) -> DataFrame:
    """Columns key and id: the table keys that two or more of ``sets`` (id, left, right) have, with these sets."""
    keys = sets.select("id", F.explode("left").alias("l"), "right").select("id", "l", F.explode("right").alias("r")).select("id", F.col("l").bitwiseXOR(F.col("r")).alias("key"))
    # dealt out once, for the grouping and the join alike
    keys = keys.repartition("key")
    several = keys.groupBy("key").agg(F.min("id").alias("least"), F.max("id").alias("most")).where("least < most").select("key")
    return keys.join(several, "key").select("key", "id")


def mixed_buckets(buckets: DataFrame, labels: DataFrame) -> DataFrame:
    """Columns key, id and component: those of ``buckets`` (key, id) that hold several components."""
    labelled = buckets.join(labels, "id").select("key", "id", "component")
    mixed = labelled.groupBy("key").agg(F.min("component").alias("least"), F.max("component").alias("most")).where("least < most").select("key")
    return labelled.join(mixed, "key")


def candidate_pairs(buckets: DataFrame, labels: DataFrame | None = None, turn: int = 0) -> DataFrame:
    """Distinct pairs (a, b) of sets to compare, from ``buckets`` (key, id).

    Every bucket has a leader, and every set meets the one leader with which it shares
    the most buckets, so there are never more pairs than sets. Without ``labels`` the leader is
    the first set of the bucket in an order that all buckets have in common.

    With ``labels``, the component of each id by the links found so far, only sets
    of different components meet, and the order changes with each ``turn`` and bucket. The
    leader is then mostly a set of the bucket's largest component, so the
    pairs are about as many as the sets outside of it.
    """
    if labels is None:
        members, order = buckets.withColumn("component", F.col("id")), F.xxhash64("id")
    else:
        members, order = mixed_buckets(buckets, labels), F.xxhash64("id", "key", F.lit(turn))
    leaders = members.groupBy("key").agg(F.min_by(F.struct("id", "component"), order).alias("leader"))
    met = members.join(leaders, "key").where("component != leader.component").groupBy("id", "leader.id").agg(F.count("*").alias("shared")).toDF("id", "leader", "shared")
    closest = met.groupBy("id").agg(F.max_by("leader", F.struct("shared", F.xxhash64("leader"))).alias("leader"))
    return closest.select(F.least("id", "leader").alias("a"), F.greatest("id", "leader").alias("b")).distinct()


def front_shingles(members: DataFrame, sets: DataFrame, docs: DataFrame) -> DataFrame:
    """Shingles by which :func:`pairs_of_fronts` finds all links between different components of ``members`` (id, component).

    Each set's shingles are put in one order for all sets: first those that only
    one component has, then the others, rare ones first. The first shingle that
    two linked sets share has the rest of their common shingles behind it in
    both, so it stands near the front of both. Only sets that share such a
    shingle meet. What a large family has in common stands at the end and
    brings two of its sets together only if it is enough for a link.
    """

    def shingles(rows: pa.RecordBatch, batch: Texts) -> list:
        keys, first = shingle_sets(batch)
        return [set_hashes(keys, first), pa.ListArray.from_arrays(pa.array(first, pa.int32()), pa.array((keys << np.uint64(12)).view(np.int64)))]

    found_sets = annotate(texts_of(members, sets, docs), shingles, "id bigint, shingles array<bigint>", []).select("found.*").dropDuplicates(["id"])
    held = written(found_sets.join(members, "id")).select("id", "component", F.size("shingles").alias("n"), F.explode("shingles").alias("shingle"))
    shared = held.groupBy("shingle").agg(F.count("*").alias("holders"), F.min("component").alias("least"), F.max("component").alias("most")).where("least < most").select("shingle", "holders")
    ordered = held.join(shared, "shingle").groupBy("id", "component", "n").agg(F.array_sort(F.collect_list(F.struct("holders", "shingle"))).alias("shared"))
    # rest: how many shingles two sets can share if this is the first
    return written(
        ordered.select("id", "n", F.size("shared").alias("size"), F.posexplode("shared").alias("at", "one"))
        .select("id", "n", F.col("one.shingle").alias("shingle"), (F.col("size") - F.col("at")).alias("rest"))
        .where(f"100 * rest >= {LINKED} * n")
    )


def pairs_of_fronts(fronts: DataFrame, labels: DataFrame, begin: int, end: int) -> DataFrame:
    """Pairs (a, b) of sets in different components that share a shingle of ``fronts`` early enough for a link.

    Only the parts ``begin`` to ``end`` of all pairs, of PARTS[-1] by a hash, are returned.
    """
    front = fronts.join(labels, "id")
    smaller = front.where(f"{100 + LINKED} * rest >= {2 * LINKED} * n").alias("x")
    part = F.pmod(F.xxhash64(F.col("x.id").bitwiseXOR(F.col("y.id"))), F.lit(PARTS[-1]))
    enough = F.expr(f"x.component != y.component AND x.n <= y.n AND {100 + LINKED} * least(x.rest, y.rest) >= {LINKED} * (x.n + y.n)")
    met = smaller.join(front.alias("y"), (F.col("x.shingle") == F.col("y.shingle")) & (part >= begin) & (part < end) & enough)
    return met.select(F.least("x.id", "y.id").alias("a"), F.greatest("x.id", "y.id").alias("b")).distinct()


def likely(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """Pairs whose sizes allow a link and whose minima agree as they would for a link.

    A linked pair shares at least three quarters of its 84 minima in the mean. Pairs with
    fewer than four in ten are left out; a linked pair has so few less than once in 10**9.
    """

    def side(name: str) -> DataFrame:
        return sets.select(F.col("id").alias(name), F.col("n_shingles").alias(f"n_{name}"), F.col("signature").alias(f"s_{name}"))

    def agree(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        for rows in batches:
            one, other = (np.frombuffer(b"".join(rows.column(name).to_pylist()), np.uint16).reshape(rows.num_rows, len(_FACTORS)) for name in ("s_a", "s_b"))
            near = pa.array((one == other).sum(axis=1) >= 0.4 * len(_FACTORS))
            yield [rows.column(name).filter(near) for name in ("a", "b")]

    joined = pairs.join(side("a"), "a").join(side("b"), "b").where(f"100 * least(n_a, n_b) >= {LINKED} * greatest(n_a, n_b)")
    return map_batches(joined.select("a", "b", "s_a", "s_b"), agree, "a bigint, b bigint")


def confirmed(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """The pairs (a, b) of set hashes whose full sets have the share LINKED in common.

    ``texts`` has a text for every set in ``pairs``.
    """

    def shingles(rows: pa.RecordBatch, batch: Texts) -> list:
        keys, first = shingle_sets(batch)
        data = (keys << np.uint64(12)).tobytes()
        return [set_hashes(keys, first), pa.array([data[8 * a : 8 * b] for a, b in zip(first[:-1].tolist(), first[1:].tolist())], pa.binary())]

    def common(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        for rows in batches:
            linked = []
            for one, other in zip(rows.column("set_a").to_pylist(), rows.column("set_b").to_pylist()):
                both = np.sort(np.frombuffer(one + other, np.uint64))
                same = int((both[1:] == both[:-1]).sum())
                linked.append(100 * same >= LINKED * (len(both) - same))
            yield [rows.column(name).filter(pa.array(linked, pa.bool_())) for name in ("a", "b")]

    sets = written(annotate(texts, shingles, "id bigint, shingles binary", []).select("found.*").dropDuplicates(["id"]))

    def side(name: str) -> DataFrame:
        return sets.select(F.col("id").alias(name), F.col("shingles").alias(f"set_{name}"))

    return map_batches(pairs.join(side("a"), "a").join(side("b"), "b").select("a", "b", "set_a", "set_b"), common, "a bigint, b bigint")


def components(links: DataFrame) -> DataFrame:
    """The smallest id that each linked id can reach: columns id and component.

    Every round takes the smallest label among an id's neighbours and then
    that label's own label, so long chains shorten quickly.
    """
    edges = written(links.select("a", "b").union(links.select("b", "a")).distinct())
    labels = written(edges.groupBy(F.col("a").alias("id")).agg(F.min("b").alias("b")).select("id", F.least("id", "b").alias("component")))
    while True:
        near = edges.join(labels, F.col("b") == F.col("id")).groupBy("a").agg(F.min("component").alias("near"))
        nearer = labels.join(near, F.col("id") == F.col("a")).select("id", "component", F.least("component", "near").alias("next"))
        jump = labels.select(F.col("id").alias("next"), F.col("component").alias("jump"))
        moved = written(nearer.join(jump, "next").select("id", F.least("next", "jump").alias("component"), (F.least("next", "jump") < F.col("component")).alias("moved")))
        labels = moved.select("id", "component")
        if moved.where("moved").isEmpty():
            return labels


def texts_of(ids: DataFrame, sets: DataFrame, docs: DataFrame) -> DataFrame:
    """Rows of ``docs`` that have a text for each set in ``ids`` (id), and perhaps others."""
    wanted = written(sets.join(ids, "id", "left_semi").select(F.col("doc_id").alias("wanted")).distinct())
    return docs.join(broadcast_if_small(wanted), F.col("doc_id").eqNullSafe(F.col("wanted")), "left_semi")


def links(pairs: DataFrame, sets: DataFrame, docs: DataFrame) -> DataFrame:
    """Those of ``pairs`` (a, b) that are linked, confirmed on the texts of ``docs``."""
    pairs = written(likely(pairs, sets))
    if pairs.isEmpty():
        return pairs
    compared = pairs.select(F.explode(F.array("a", "b")).alias("id")).distinct()
    return written(confirmed(pairs, texts_of(compared, sets, docs)))


def merged(labels: DataFrame, new: DataFrame) -> DataFrame:
    """``labels`` (id, component) after the links ``new`` (a, b) joined some components."""
    ends = [labels.select(F.col("id").alias(end), F.col("component").alias(f"{end}_component")) for end in ("a", "b")]
    joined = new.join(ends[0], "a").join(ends[1], "b").select(F.col("a_component").alias("a"), F.col("b_component").alias("b"))
    into = components(joined).select(F.col("id").alias("component"), F.col("component").alias("into"))
    return written(labels.join(into, "component", "left").select("id", F.coalesce("into", "component").alias("component")))


def all_components(sets: DataFrame, docs: DataFrame) -> DataFrame:
    """The component of every set: columns id and component.

    Leaders find most links at once, and cheaply in large groups. A set can be
    linked with others of its bucket but with no leader. So all sets of buckets
    that still hold several components are matched by rare shingles at the end.
    """
    buckets = written(shared_buckets(sets))
    labels, turn, many = sets.select("id", F.col("id").alias("component")), 0, sets.count() / WORTH_A_TURN
    while True:
        new = links(candidate_pairs(buckets, labels if turn else None, turn), sets, docs)
        n_new = new.count()
        if n_new:
            labels = merged(labels, new)
        if n_new <= many:
            break
        turn += 1
    members = written(mixed_buckets(buckets, labels).select("id", "component").distinct())
    fronts = front_shingles(members, sets, docs)
    for begin, end in zip((0, *PARTS), PARTS):
        new = links(pairs_of_fronts(fronts, labels, begin, end), sets, docs)
        if not new.isEmpty():
            labels = merged(labels, new)
    return labels


def near_duplicate_classes(docs: DataFrame) -> DataFrame:
    """For each row of ``docs`` (doc_id, text): doc_id, n_shingles, component_id, kept and set_hash.

    Documents are linked if they share at least LINKED hundredths of their
    distinct shingles; ``component_id`` is the smallest doc_id that a document
    reaches over links, and ``kept`` marks the documents that have it. Equal
    sets are taken together first, so copies cost nothing later. A text
    without words has no shingles and no links. A row without a doc_id takes
    part like others, but gives its group no id; it is kept only if no row of
    its group has one.
    """
    docs = docs.select("doc_id", "text")
    sketches = written(annotate(docs, sketch, SKETCH).select("doc_id", "found.*"))
    sets = written(
        sketches.where("n_shingles > 0").groupBy(F.col("set_hash").alias("id"))
        .agg(F.min("doc_id").alias("doc_id"), F.first(F.struct("n_shingles", "signature", "left", "right")).alias("s"))
        .select("id", "doc_id", "s.*")
    )
    grouped = sets.select("id", "doc_id").join(all_components(sets, docs), "id")
    least = grouped.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    classes = grouped.join(least, "component").select(F.col("id").alias("set_hash"), "component_id")
    return (
        sketches.select("doc_id", "n_shingles", "set_hash").join(classes, "set_hash", "left")
        .select("doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id"), "set_hash")
        .select("doc_id", "n_shingles", "component_id", F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept"), "set_hash")
    )


def near_duplicate_report(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate class of every document, and whether it is the one to keep."""
    return near_duplicate_classes(read_table(spark, folder, "documents")).drop("set_hash")


def keep_one_of_each(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that stay when each near-duplicate class keeps one document.

    All columns are returned. Of rows that repeat a doc_id and its shingles,
    one stays. A text without words is like no other, so it stays, once for each doc_id.
    A null doc_id is an id like any other; an empty table gives an empty one.
    """
    hashed = annotate(docs, lambda rows, texts: [set_hashes(*shingle_sets(texts))], "set_hash bigint", docs.columns)
    id_kept, hash_kept = (free_name(name, hashed.columns) for name in ("id_kept", "hash_kept"))
    ids = near_duplicate_classes(docs).where("kept").select(F.col("doc_id").alias(id_kept), F.col("set_hash").alias(hash_kept)).distinct()
    match = F.col("doc_id").eqNullSafe(F.col(id_kept)) & (found(hashed).set_hash == F.col(hash_kept))
    return hashed.join(ids, match, "left_semi").dropDuplicates(["doc_id", hashed.columns[-1]]).select(*columns(docs.columns))

"""Exact nearest neighbours among binary codes by multi-index hashing.

A code is cut into segments about as wide as the number of codes has bits, so
that a segment's value is shared by few codes at any table size. Codes are
indexed by the value of each segment. If two codes differ in fewer than
segments * (r + 1) bits, they differ in at most r bits in one segment. So the
search looks up all segment values within a radius that grows by one bit a
round, and a query is done once its k-th distance is within what the radius
covers. Codes farther away than the k-th found so far are passed over during
the lookup.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations
from math import ceil, log2

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mergeset.llm.jobs import checkpointed, map_batches, read_table

#: Bits of a code, one for each of so many random directions; 64 at most.
CODE_BITS = 32
NEIGHBOURS = 10
#: A segment has at most so many bits, as a round looks up every value that differs in so many of them.
WIDEST_SEGMENT = 20
#: Rows of one code are ranked in so many parts first.
PARTS = 64


def binary_codes(vectors: DataFrame, bits: int = CODE_BITS) -> DataFrame:
    """vec_id and code of each row of ``vectors`` (vec_id, embedding).

    Bit b says on which side of the b-th random hyperplane the vector lies. The code
    is null if the embedding is null or empty, or has a null or a NaN in it.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        for rows in batches:
            codes: list[int | None] = []
            for embedding in rows.column("embedding"):
                values = np.array(embedding.as_py() or [np.nan], float)
                planes = np.random.default_rng(7).standard_normal((bits, len(values))) if len(values) not in known else known[len(values)]
                known[len(values)] = planes
                codes.append(None if np.isnan(values).any() else int(((planes @ values) > 0) @ (1 << np.arange(bits, dtype=np.int64))))
            yield [rows.column("vec_id"), pa.array(codes, pa.int64())]

    known: dict[int, np.ndarray] = {}
    return map_batches(vectors.select("vec_id", "embedding"), encode, "vec_id bigint, code bigint")


def segment_width(n_codes: int, bits: int) -> int:
    """Bits of a segment, so that ``n_codes`` codes spread over as many values."""
    segments = max(1, round(bits / log2(max(n_codes, 2))), ceil(bits / WIDEST_SEGMENT))
    return ceil(bits / segments)


def flips(width: int, radius: int) -> F.Column:
    """An array of all numbers of ``width`` bits of which ``radius`` are set."""
    return F.split(F.lit(",".join(str(sum(1 << bit for bit in bits)) for bits in combinations(range(width), radius))), ",").cast("array<bigint>")


def first_ids(rows: DataFrame, k: int) -> DataFrame:
    """code and vec_id of the ``k`` smallest ids of each code."""
    part = F.pmod(F.xxhash64("vec_id"), F.lit(PARTS))
    for keys in (["code", part], ["code"]):
        place = F.row_number().over(Window.partitionBy(*keys).orderBy("vec_id"))
        rows = rows.select("code", "vec_id", place.alias("place")).where(F.col("place") <= k)
    return rows.select("code", "vec_id")


def nearest_codes(queries: DataFrame, rows: DataFrame, k: int = NEIGHBOURS, bits: int = CODE_BITS) -> DataFrame:
    """The ``k`` rows with the smallest Hamming distance to each query.

    Both have vec_id and code, a number of ``bits`` bits. Returns query_id, vec_id,
    distance and rank from 1; ties go to the smaller vec_id. A query isn't its own
    neighbour, but other rows of the same code are. There are fewer than ``k``
    neighbours only if there are fewer rows. Null ids and codes are left out and
    repeated ids count once.

    Each code is looked up once, however many queries have it, with one neighbour
    more than asked for, as a query may find itself. Rows of one code add at most as many
    ids, which suffices for any answer, so a code shared by many rows stays cheap.
    """
    wanted = k + 1
    queries = queries.where("vec_id IS NOT NULL AND code IS NOT NULL").dropDuplicates(["vec_id"]).select(F.col("vec_id").alias("query_id"), F.col("code").alias("query_code"))
    rows = rows.where("vec_id IS NOT NULL AND code IS NOT NULL").dropDuplicates(["vec_id"])
    members = checkpointed(first_ids(rows, wanted))
    codes = checkpointed(members.select("code").distinct())
    width = segment_width(codes.count(), bits)
    starts = range(0, bits, width)

    def segments(code: str) -> F.Column:
        values = (F.shiftrightunsigned(F.col(code), start).bitwiseAND(F.lit((1 << min(width, bits - start)) - 1)) for start in starts)
        return F.inline(F.array(*(F.struct(F.lit(start).alias("segment"), value.alias("value")) for start, value in zip(starts, values))))

    distance = F.bit_count(F.col("code").bitwiseXOR(F.col("query_code")))
    order = Window.partitionBy("query_code").orderBy("distance", "vec_id")
    index = checkpointed(codes.select("code", segments("code")))
    # farthest: no row beyond this distance can be among the nearest
    searched = checkpointed(queries.select("query_code", F.lit(bits).alias("farthest")).distinct())
    found = None
    answers = []
    for radius in range(width + 1):
        probes = searched.select("query_code", "farthest", segments("query_code")).select("query_code", "farthest", "segment", "value", F.explode(flips(width, radius)).alias("flip"))
        probes = probes.select("query_code", "farthest", "segment", F.col("value").bitwiseXOR(F.col("flip")).alias("looked_up"))
        near = (probes.segment == index.segment) & (probes.looked_up == index.value) & (distance <= probes.farthest)
        met = probes.join(index, near).select("query_code", "code").distinct()
        ranked = met.join(members, "code").select("query_code", "vec_id", distance.alias("distance"))
        if found is not None:
            ranked = ranked.union(found.join(searched, "query_code", "left_semi")).distinct()
        found = checkpointed(ranked.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= wanted).drop("rank"))
        full = found.groupBy("query_code").agg(F.count("*").alias("n"), F.max("distance").alias("last")).where(F.col("n") == wanted)
        covered = len(starts) * (radius + 1) - 1 if radius < width else bits
        state = searched.join(full, "query_code", "left").select("query_code", F.coalesce("last", "farthest").alias("farthest"), F.coalesce(F.col("last") <= covered, F.lit(radius == width)).alias("done"))
        state = checkpointed(state)
        answers.append(found.join(state.where("done"), "query_code", "left_semi"))
        searched = state.where("NOT done").drop("done")
        if searched.isEmpty():
            break
    result = answers[0]
    for answer in answers[1:]:
        result = result.union(answer)
    order = Window.partitionBy("query_id").orderBy("distance", "vec_id")
    result = queries.join(result, "query_code").where("vec_id != query_id").withColumn("rank", F.row_number().over(order))
    return result.where(F.col("rank") <= k).select("query_id", "vec_id", F.col("distance").cast("int").alias("distance"), F.col("rank").cast("int").alias("rank"))


def neighbour_report(spark: SparkSession, folder: str) -> DataFrame:
    """The nearest codes to every twentieth embedding, searched among all embeddings."""
    coded = checkpointed(binary_codes(read_table(spark, folder, "embeddings")))
    return nearest_codes(coded.where("vec_id % 20 = 0"), coded)

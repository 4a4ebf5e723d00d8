"""Sorted ranks (1..n without gaps) over distributed data.

A global ``row_number()`` with no partition clause would move every row into
one task. ``sorted_rank`` instead range-partitions and sorts in parallel,
counts rows per range partition, and adds each partition's offset (a running
sum over at most one row per partition, small enough to broadcast by
construction). The sorted data is checkpointed first so the partition ids the
counts were taken from are the ones the rows carry.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from ..session import checkpoint_root


def sorted_rank(df: DataFrame, order_col: str, pos_col: str = "pos",
                num_partitions: int | None = None) -> DataFrame:
    """Add ``pos``: the 1-based rank of each row by ``order_col`` ascending.

    ``order_col`` must hold distinct values (deduplicate first); BINARY
    orders by unsigned bytes with a prefix before its extensions.
    """
    spark = df.sparkSession
    checkpoint_root(spark)
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    sorted_df = (df.repartitionByRange(n, F.col(order_col).asc())
                   .sortWithinPartitions(F.col(order_col).asc())
                   .withColumn("_pid", F.spark_partition_id())
                   .withColumn("_mid", F.monotonically_increasing_id()))
    # Reliable checkpoint: fixes partition ids and cuts lineage (survives a
    # lost executor, unlike a local checkpoint).
    sorted_df = sorted_df.checkpoint(eager=True)
    counts = sorted_df.groupBy("_pid").agg(F.count(F.lit(1)).alias("_cnt"),
                                           F.min("_mid").alias("_first"))
    # One row per range partition: bounded by the partition count.
    w = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    offsets = counts.select("_pid", "_first",
                            (F.sum("_cnt").over(w) - F.col("_cnt")).alias("_offset"))
    ranked = sorted_df.join(F.broadcast(offsets), "_pid")
    pos = (F.col("_mid") - F.col("_first") + F.col("_offset") + 1).alias(pos_col)
    return ranked.select(pos, *[c for c in df.columns])


def rank_within(df: DataFrame, group: str, order_col: str, pos_col: str = "pos") -> DataFrame:
    """Add ``pos``: the 1-based rank by ``order_col`` within each ``group``.

    Each group is ranked in one task, which is what writing one sorted file
    per group needs anyway; the distinct rows are spread by the preceding
    deduplication, so only the ranking itself is per group.
    """
    w = Window.partitionBy(group).orderBy(F.col(order_col).asc())
    return df.withColumn(pos_col, F.row_number().over(w).cast("bigint"))


def sort_records(df: DataFrame, columns: list[str] | None = None,
                 single_partition: bool = False) -> DataFrame:
    """Order records by ``columns`` (default all), ascending.

    The default is a distributed sort (range partitioning, then a sort per
    partition; partitions are in order). ``single_partition=True`` puts all
    rows in one sorted partition, so a text write gives exactly one file; the
    shuffle comes after the caller's deduplication, which keeps its
    parallelism.
    """
    columns = columns or df.columns
    if single_partition:
        return df.repartition(1).sortWithinPartitions(*columns)
    return df.orderBy(*columns)

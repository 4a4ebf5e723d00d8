"""Records that belong together because they share a name, over any number of steps."""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame, functions as F

from ..functions.normalize import fold_text, strip_white_space
from ..session import scratch_dir


def _written(df: DataFrame, path: str) -> DataFrame:
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def smallest_linked(links: DataFrame) -> DataFrame:
    """``id`` and ``to``, the smallest id that links lead to, for each id that has a smaller one.

    ``links`` has pairs of ``id`` and a smaller id ``to``. A turn first moves every link
    from its lower end to that end's smallest neighbour, then joins the lower ends of each
    id. The number of links never grows, and a long chain shortens by a multiple each turn. Each turn is written to the
    checkpoint folder, so a lost executor repeats one turn at most.
    """
    folder = scratch_dir(links.sparkSession, "links")
    for turn in count():
        links = _written(links, f"{folder}/{turn}")
        ends = links.select(F.inline(F.array(F.struct("id", F.lit(1).alias("up")), F.struct(F.col("to").alias("id"), F.lit(0).alias("up")))))
        # Done when whatever has a smaller id has one only, and nothing links to it.
        if ends.groupBy("id").agg(F.sum("up").alias("up"), F.count(F.lit(1)).alias("n")).where("up > 0 AND n > 1").isEmpty():
            return links
        both = links.unionByName(links.select(F.col("to").alias("id"), F.col("id").alias("to")))
        nearest = both.groupBy(F.col("id").alias("to")).agg(F.least(F.min("to"), F.col("id")).alias("low"))
        links = links.join(nearest, "to").select("id", F.col("low").alias("to")).distinct()
        lowest = links.groupBy("id").agg(F.min("to").alias("low"))
        moved = F.array(F.struct("id", F.col("low").alias("to")), F.struct(F.col("to").alias("id"), F.col("low").alias("to")))
        links = links.join(lowest, "id").select(F.inline(moved)).where("id > to").distinct()


def group_by_party(df: DataFrame, key: str = "rec_id", name: str = "name") -> DataFrame:
    """``key`` and ``party_id`` for every record: the smallest key of its party.

    Records with a name in common are one party, and so are those linked over other
    records: one that changed its name joins the bearers of both. Case, outer white space
    and the composition of accents don't tell names apart. A NULL or blank name links
    nothing. Rows without a key are left out.

    Every bearer of a name is linked with the smallest one only, so a name that
    a third of all records have gives one link a record.
    """
    spark = df.sparkSession
    named = df.where(F.col(key).isNotNull()).select(F.col(key).alias("id"), F.col(name).alias("name")).distinct()
    named = _written(named.select("id", strip_white_space(fold_text(F.col("name"))).alias("name")), scratch_dir(spark, "names"))
    bearers = named.where("name <> ''")
    first = bearers.groupBy("name").agg(F.min("id").alias("to"))
    links = smallest_linked(bearers.join(first, "name").where("id > to").select("id", "to").distinct())
    return named.select("id").distinct().join(links, "id", "left").select(F.col("id").alias(key), F.coalesce("to", "id").alias("party_id"))

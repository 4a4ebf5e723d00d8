"""Runs of the incremental merge read only what they need."""

from datetime import datetime

from pyspark.sql import functions as F

from mergeset.streaming.incremental import IncrementalMerge


def test_lines_of_merged_files_are_dropped_before_the_shuffle(spark, scratch):
    day = datetime(2023, 1, 1)
    listing = spark.createDataFrame([(i, "/in", f"{i}.txt", "A", "UTF-8", day) for i in range(3)],
                                    "file_id bigint, input_dir string, name string, source string, encoding string, arrived_at timestamp_ntz")
    lines = spark.createDataFrame([(i, 1, f"line {i}") for i in range(3)], "file_id bigint, line_no int, value string")
    merger = IncrementalMerge(spark, scratch + "/state")
    merger.run(listing.where("file_id < 2"), lines)
    old = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as if the listing was too large to send
    try:
        _, new_files, fresh = merger.plan(listing, lines)
        plan = fresh._jdf.queryExecution().sparkPlan().toString()
        assert "BroadcastHashJoin" in plan and "LeftSemi" in plan
        assert [bytes(r.value) for r in fresh.collect()] == [b"line 2"]
        new_files.unpersist()
        merger.run(listing, lines)
        assert merger.output().agg(F.count("*")).first()[0] == 3
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", old)

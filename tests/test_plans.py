"""Physical plans keep the properties the jobs rely on at scale."""

import os

from mergeset.operators.rank import sorted_rank
from mergeset.plans import files as J
from mergeset.plans import lines as L
from mergeset.plans import tables as T
from tests.conftest import data_dir


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _hash_exchanges(plan: str) -> int:
    return plan.count("Exchange hashpartitioning")


def test_merge_of_directories(spark, scratch):
    d = os.path.join(scratch, "in")
    os.makedirs(d)
    with open(os.path.join(d, "a.txt"), "wb") as f:
        f.write(b"x\ny\nx\n")
    plan = _plan(J.merge_dedup_files(spark, [d]))
    assert _hash_exchanges(plan) == 1
    assert "BroadcastExchange" in plan          # the directory list
    lines = plan.splitlines()
    i = next(k for k, ln in enumerate(lines) if "Exchange hashpartitioning" in ln)
    assert "HashAggregate" in lines[i + 1]      # partial aggregate feeds the shuffle


def test_line_jobs_without_shuffle(spark):
    assert _hash_exchanges(_plan(L.merge_inputs_job(spark, data_dir("sf0.01")))) == 0
    from mergeset.operators.export import export_table_text
    a = spark.read.parquet(f"{data_dir('sf0.01')}/table_a.parquet")
    plan = _plan(export_table_text(a))
    assert "Exchange" not in plan
    assert plan.count("ArrowEvalPython") == 1   # doubles printed once per row


def test_rank_broadcasts_only_partition_offsets(spark):
    df = spark.range(1000).selectExpr("cast(cast(id * 7919 % 1000 as string) as binary) as value").distinct()
    ranked = sorted_rank(df, "value", num_partitions=4)
    plan = _plan(ranked)
    assert "BroadcastExchange" in plan          # per-partition offsets only
    assert "Window" in plan                     # running sum over those offsets
    assert "RangePartitioning" not in plan      # ranges were checkpointed already
    got = sorted((r.pos, bytes(r.value)) for r in ranked.collect())
    assert [p for p, _ in got] == list(range(1, len(got) + 1))


def test_table_union_is_one_shuffle(spark):
    plan = _plan(T.merge_dedup_tables_job(spark, data_dir("sf0.01")))
    assert _hash_exchanges(plan) == 1
    assert "Union" in plan


def test_filters_and_columns_reach_the_scan(spark):
    plan = _plan(L.dedup_records_job(spark, data_dir("sf0.01")))
    listing_scan = [ln for ln in plan.splitlines() if "input_files.parquet" in ln][0]
    assert "PushedFilters" in listing_scan and "StartsWith(name,_)" in listing_scan
    lines_scan = [ln for ln in plan.splitlines() if "file_lines.parquet" in ln][0]
    assert "ReadSchema: struct<file_id:bigint,value:string>" in lines_scan


def test_round_trip_splits_each_line_once(spark):
    plan = _plan(T.export_round_trip_check_job(spark, data_dir("sf0.01")))
    assert plan.count("split(") == plan.count("ArrowEvalPython") == 2  # one for each table

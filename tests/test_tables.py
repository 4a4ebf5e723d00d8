"""Typed-table jobs against DuckDB SQL, brute force and documented laws."""

import itertools
import math
from collections import Counter, defaultdict

import duckdb
from pyspark.sql import functions as F
import pytest

from mergeset.operators import keys
from mergeset.operators.keys import compare_keys
from mergeset.plans import lines as L
from mergeset.plans import tables as T
from tests import brute
from tests.conftest import DATA_SETS, data_dir


def _norm(v):
    """Hashable form where NaN equals NaN and -0.0 equals 0.0."""
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return v + 0.0
    return v


def _rows(rows, n=None):
    return Counter(tuple(_norm(x) for x in tuple(r)[:n]) for r in rows)


def duck(ds, sql):
    con = duckdb.connect()
    for t in ("table_a", "table_b", "input_files", "file_lines"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir(ds)}/{t}.parquet')")
    return con.execute(sql).fetchall()


@pytest.mark.parametrize("ds", DATA_SETS)
@pytest.mark.parametrize("job,sql", [
    (T.merge_dedup_tables_job, T.MERGE_DEDUP_TABLES_SQL),
    (T.dedup_table_rows_job, T.DEDUP_TABLE_ROWS_SQL),
    (T.duplicate_groups_tables_job, T.DUPLICATE_GROUPS_TABLES_SQL),
    (T.conflicting_key_versions_job, T.CONFLICTING_KEY_VERSIONS_SQL),
    (T.dedup_by_key_job, T.DEDUP_BY_KEY_SQL),
    (T.compare_dedup_keys_job, T.COMPARE_DEDUP_KEYS_SQL),
    (T.merge_latest_by_key_job, T.MERGE_LATEST_BY_KEY_SQL),
    (L.input_file_manifest_job, L.INPUT_FILE_MANIFEST_SQL),
])
def test_against_expected_sql(spark, ds, job, sql):
    got = job(spark, data_dir(ds)).collect()
    want = duck(ds, sql)
    assert _rows(got) == _rows(want)


def _latest_ok(result_rows, input_rows):
    by_key = defaultdict(list)
    for r in input_rows:
        by_key[r["rec_id"]].append(r)
    got = {}
    for r in result_rows:
        assert r.rec_id not in got, "one row per rec_id"
        got[r.rec_id] = r
    assert set(got) == set(by_key)
    for k, rows in by_key.items():
        ts = [r["updated_at"] for r in rows if r["updated_at"] is not None]
        best = max(ts) if ts else None
        cands = {tuple(_norm(r[c]) for c in T.EXPORT_COLUMNS) for r in rows if r["updated_at"] == best}
        assert tuple(_norm(getattr(got[k], c)) for c in T.EXPORT_COLUMNS) in cands


@pytest.mark.parametrize("ds", DATA_SETS)
def test_dedup_by_key(spark, ds):
    rows = T.dedup_by_key_job(spark, data_dir(ds)).collect()
    _latest_ok(rows, brute.table_rows(data_dir(ds), "table_a"))


@pytest.mark.parametrize("ds", DATA_SETS)
def test_merge_latest_by_key_and_rerun(spark, ds):
    first = T.merge_latest_by_key_job(spark, data_dir(ds)).collect()
    rows = brute.table_rows(data_dir(ds), "table_a") + brute.table_rows(data_dir(ds), "table_b")
    _latest_ok(first, rows)
    again = T.merge_latest_by_key_job(spark, data_dir(ds)).collect()
    assert _rows(first) == _rows(again)


@pytest.mark.parametrize("ds", DATA_SETS)
def test_export_table_text(spark, ds):
    got = Counter((r.source, r.value) for r in T.export_table_text_job(spark, data_dir(ds)).collect())
    want = Counter()
    for src, name in (("A", "table_a"), ("B", "table_b")):
        for row in brute.table_rows(data_dir(ds), name):
            want[(src, brute.export_line(row))] += 1
    assert got == want
    for (_, line), _ in got.items():
        assert "\n" not in line and "\r" not in line and line.count("\t") == 6


@pytest.mark.parametrize("ds", DATA_SETS)
def test_load_exported_lines(spark, ds):
    rows = L.load_exported_lines_job(spark, data_dir(ds)).collect()
    got = {(r.file_id, r.line_no): (r.source,) + tuple(r)[3:] for r in rows}
    want = {}
    for fid, no, _, src, _, _, text in brute.records(data_dir(ds), sources={"A", "B"}):
        if text == brute.HEADER:
            continue
        parsed = brute.parse_line(text)
        if parsed is not None:
            want[(fid, no)] = (src,) + parsed
    assert set(got) == set(want)
    for k in want:
        assert tuple(_norm(x) for x in got[k]) == tuple(_norm(x) for x in want[k]), k


def test_upsert_versions_and_rerun(spark, scratch):
    a = spark.read.parquet(f"{data_dir('odd')}/table_a.parquet")
    b = spark.read.parquet(f"{data_dir('odd')}/table_b.parquet")
    root = f"{scratch}/target"
    assert T.merge_latest_by_key(a, b, root) == 1
    assert T.merge_latest_by_key(a, b, root) == 2
    v1 = T.read_version(spark, root, 1).collect()
    v2 = T.read_version(spark, root).collect()
    assert _rows(v1) == _rows(v2)
    assert T.latest_version(spark, root) == 2


@pytest.mark.parametrize("ds", DATA_SETS)
def test_export_merge_dedup_tables(spark, ds):
    from mergeset.plans.files import export_merge_dedup_tables_job
    got = [r.value for r in export_merge_dedup_tables_job(spark, data_dir(ds)).collect()]
    assert len(got) == len(set(got))
    want = {brute.export_line(r) for t in ("table_a", "table_b")
            for r in brute.table_rows(data_dir(ds), t)}
    assert set(got) == want


def test_export_merge_fails_on_existing_output(spark, scratch):
    from mergeset.plans.files import export_merge_dedup_tables
    a = spark.read.parquet(f"{data_dir('sf0.01')}/table_a.parquet")
    export_merge_dedup_tables(spark, {"A": a}, scratch + "/w").count()
    with pytest.raises(Exception, match="PATH_ALREADY_EXISTS|already exists"):
        export_merge_dedup_tables(spark, {"A": a}, scratch + "/w")


@pytest.mark.parametrize("ds", DATA_SETS)
def test_export_round_trip_check_is_empty(spark, ds):
    assert T.export_round_trip_check_job(spark, data_dir(ds)).count() == 0


def test_export_round_trip_check_reports_a_lossy_type(spark):
    from mergeset.operators.export import export_round_trip_check
    # A made-up table whose decimal field is declared with too small a scale
    # for the parser, so its lines cannot read back exactly.
    df = spark.createDataFrame([(1, 0.5), (2, 0.25)], "k long, r double")
    bad = export_round_trip_check(df.select("k", F.col("r").cast("decimal(5,3)").alias("r")),
                                  [("k", "bigint"), ("r", "decimal(18,2)")]).collect()
    assert [r.line for r in bad] == ["1\t0.500", "2\t0.250"]
    assert all(r.reason == "bad_r" for r in bad)


@pytest.mark.parametrize("zone", ["UTC", "America/New_York"])
def test_timestamps_print_alike_in_every_time_zone(spark, zone):
    from mergeset.operators.export import export_round_trip_check, export_table_text
    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        # the first time doesn't exist in New York
        df = spark.sql("SELECT explode(array(timestamp_ntz'2023-03-12 02:30:00', timestamp_ntz'2023-03-12 03:30:00.12')) AS t")
        assert [r.value for r in export_table_text(df).collect()] == ["2023-03-12 02:30:00.000000", "2023-03-12 03:30:00.120000"]
        assert export_round_trip_check(df, [("t", "timestamp_ntz")]).count() == 0
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)


def test_export_round_trip_check_reports_a_changed_value(spark):
    from mergeset.operators.export import export_round_trip_check
    df = spark.sql("SELECT 0.1D AS f UNION ALL SELECT double('NaN') UNION ALL SELECT double('-0.0') UNION ALL SELECT NULL")
    assert export_round_trip_check(df, [("f", "double")]).count() == 0
    # A made-up code that is read back as a number loses its zeros.
    df = spark.sql("SELECT 5 AS k, '007' AS code")
    assert [r.reason for r in export_round_trip_check(df, [("k", "bigint"), ("code", "bigint")]).collect()] == ["changed_code"]


def test_upsert_after_a_stopped_write(spark):
    import os
    import tempfile
    root = tempfile.mkdtemp(prefix="mergeset-test-")
    a = spark.createDataFrame([(1, 1, "x")], "rec_id long, updated_at long, v string")
    b = spark.createDataFrame([(1, 2, "y")], "rec_id long, updated_at long, v string")
    # what a write leaves that stopped before its commit record
    os.makedirs(f"{root}/rows/version=1/attempt=dead")
    os.makedirs(f"{root}/commits/version=1/attempt=dead")
    assert T.latest_version(spark, root) == 0
    assert T.merge_latest_by_key(a, b, root) == 1
    assert [r.v for r in T.read_version(spark, root).collect()] == ["y"]


def test_incremental_state_with_overlapping_runs(spark):
    import datetime as dt
    import tempfile
    from mergeset.streaming.incremental import IncrementalMerge, new_attempt
    day = lambda d: dt.datetime(2023, 9, d)
    schema = "file_id long, input_dir string, name string, source string, encoding string, line_end string, bom boolean, final_newline boolean, written_at timestamp_ntz, arrived_at timestamp_ntz"
    files = [(i, "/in", f"{i}.txt", "A", "UTF-8", "LF", False, True, day(1), day(d)) for i, d in ((1, 5), (2, 3))]
    lines = spark.createDataFrame([(1, 1, "x"), (2, 1, "x"), (2, 2, "y")], "file_id long, line_no int, value string")
    state = tempfile.mkdtemp(prefix="mergeset-test-")
    merger = IncrementalMerge(spark, state, n_buckets=4)
    first = spark.createDataFrame(files[:1], schema)
    run, new_files, fresh = merger.plan(first, lines)  # a run that is thought dead but ends beside its rerun
    merger.run(first, lines)
    late = new_attempt()
    merger.write_lines(run, late, fresh)
    merger.write_manifest(run, late, new_files)
    merger.commit(run, late)
    # another bucket count, and a file that arrived earlier but is listed only now
    IncrementalMerge(spark, state, n_buckets=7).run(spark.createDataFrame(files, schema), lines)
    got = sorted((bytes(r.value), r.added_at) for r in IncrementalMerge(spark, state).output().collect())
    assert got == [(b"x", day(3)), (b"y", day(3))]


def test_compare_keys(spark):
    """c alone loses nothing, nor do a and b together; NULL, NaN and both zeros are values like others."""
    rows = [(1, None, 0.0), (1, None, -0.0), (1, "x", float("nan")), (1, "x", float("nan")), (None, "x", 2.0), (2, "x", None)]
    frame = spark.createDataFrame(rows, "a long, b string, c double")
    got = {r.key_columns: tuple(r)[1:] for r in compare_keys(frame).collect()}
    assert got == {
        "a": (3, 1, False), "b": (2, 2, False), "c": (4, 0, True),
        "a,b": (4, 0, True), "a,c": (4, 0, False), "b,c": (4, 0, False), "a,b,c": (4, 0, False),
    }
    assert {tuple(r)[1:] for r in compare_keys(frame.where("false")).collect()} == {(0, 0, True), (0, 0, False)}


@pytest.mark.parametrize("group_rows", [1_000_000, 60, 10])
def test_compare_keys_deals_rows_by_column(spark, monkeypatch, group_rows):
    """A row is sent once for each column at most, and keys of frequent values are counted once."""
    monkeypatch.setattr(keys, "GROUP_ROWS", group_rows)
    monkeypatch.setattr(keys, "TASK_ROWS", 100)
    rows = [(i % 150, None if i % 3 else "x", i % 7 if i % 2 else None, [i % 5, None]) for i in range(300)]
    frame = spark.createDataFrame(rows, "a long, `b.c` string, c int, d array<int>")
    plain = frame.select("a", "c")
    assert keys.deal_rows(plain, keys._frequent(plain, 300)).count() <= 2 * 300
    got = {r.key_columns: r.n_keys for r in compare_keys(frame).collect()}
    assert got == {
        ",".join(frame.columns[i] for i in places): len({tuple(str(row[i]) for i in places) for row in rows})
        for size in range(1, 5) for places in itertools.combinations(range(4), size)}

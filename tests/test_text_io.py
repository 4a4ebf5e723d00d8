"""Reading, merging and writing real text files, byte for byte."""

import glob
import os

import pytest

from mergeset.plans import files as J

# Small inputs made up for these tests: (A.txt bytes, B.txt bytes, expected
# distinct lines in bytewise order).
CASES = {
    "basic": (b"x\ny\ny\n", b"y\nz\n", [b"x", b"y", b"z"]),
    "eol": (b"x\r\ny\r\n", b"x\ny\rz", [b"x", b"y", b"z"]),
    "blank": (b"\n\nx\n", b"\n", [b"", b"x"]),
    "exact": (b"x\nX\n", b"x \nx\t\n", [b"X", b"x", b"x\t", b"x "]),
    "bom": (b"\xef\xbb\xbfx\n", b"x\n", [b"x"]),
    "gbk": (b"\xbd\xf0\n", b"\xc8\xda\n\xbd\xf0\n", [b"\xbd\xf0", b"\xc8\xda"]),
    "unicode": (b"\xc3\xa9\n", b"e\xcc\x81\n", [b"e\xcc\x81", b"\xc3\xa9"]),
    "header": (b"id\n1\n", b"id\n2\n10\n", [b"1", b"10", b"2", b"id"]),
    "number": (b"1.0\n", b"1.00\n", [b"1.0", b"1.00"]),
    "empty": (b"", b"", []),
}


def _write(path, data):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "wb") as f:
        f.write(data)


@pytest.mark.parametrize("case", sorted(CASES))
def test_merge_dedup_bytes(spark, scratch, case):
    a, b, want = CASES[case]
    d = os.path.join(scratch, "input")
    _write(os.path.join(d, "A.txt"), a)
    _write(os.path.join(d, "B.txt"), b)
    got = sorted(bytes(r.value) for r in J.merge_dedup_files(spark, [d]).collect())
    assert got == want
    # The one-sorted-file form holds the same lines, each followed by a tab.
    out = os.path.join(scratch, "sorted")
    ranked = J.merge_dedup_single_sorted_file(spark, [d], out)
    assert sorted((r.pos, bytes(r.record)) for r in ranked.collect()) == [
        (i + 1, v + b"\t") for i, v in enumerate(want)]
    parts = [p for p in glob.glob(os.path.join(out, "**", "part-*"), recursive=True)]
    if want:
        assert len(parts) == 1
        assert open(parts[0], "rb").read() == b"".join(v + b"\t\n" for v in want)


def test_existing_output_is_an_error(spark, scratch):
    d = os.path.join(scratch, "in")
    _write(os.path.join(d, "A.txt"), b"a\n")
    out = os.path.join(scratch, "out")
    J.merge_dedup_files(spark, [d], out)
    with pytest.raises(Exception, match="PATH_ALREADY_EXISTS|already exists"):
        J.merge_dedup_files(spark, [d], out)


def test_merge_plan_has_one_exchange_and_no_python(spark, scratch):
    d = os.path.join(scratch, "in")
    _write(os.path.join(d, "A.txt"), b"a\nb\n")
    df = J.merge_dedup_files(spark, [d], per_dir=False)
    plan = df._jdf.queryExecution().sparkPlan().toString()
    assert plan.count("Exchange") <= 1
    assert "Python" not in plan and "ArrowEval" not in plan
    assert "HashAggregate" in plan


def test_command_line(spark, scratch):
    from mergeset.__main__ import main
    from mergeset.plans.files import read_merged_output
    d = os.path.join(scratch, "in")
    _write(os.path.join(d, "A.txt"), b"b\na\n")
    _write(os.path.join(d, "B.txt"), b"a\nc\n")
    out = os.path.join(scratch, "out")
    assert main(["merge", d, "--output", out]) == 0
    assert sorted(bytes(r.value) for r in read_merged_output(spark, out).collect()) == [b"a", b"b", b"c"]
    out2 = os.path.join(scratch, "sorted")
    assert main(["merge-sorted", d, "--output", out2]) == 0
    parts = glob.glob(os.path.join(out2, "*", "part-*"))
    assert len(parts) == 1 and open(parts[0], "rb").read() == b"a\t\nb\t\nc\t\n"


def test_merge_sorted_option(spark, scratch):
    d = os.path.join(scratch, "in")
    _write(os.path.join(d, "A.txt"), b"b\n\xff\na\n")
    _write(os.path.join(d, "B.txt"), b"a\n\nb\n")
    out = os.path.join(scratch, "out")
    J.merge_dedup_files(spark, [d], out, sort=True)
    parts = glob.glob(os.path.join(out, "*", "part-*"))
    assert len(parts) == 1 and open(parts[0], "rb").read() == b"\na\nb\n\xff\n"


def test_merge_sorted_single_output(spark, scratch):
    d = os.path.join(scratch, "in")
    _write(os.path.join(d, "A.txt"), b"b\na\n")
    _write(os.path.join(d, "B.txt"), b"c\na\n")
    out = os.path.join(scratch, "out")
    J.merge_dedup_files(spark, [d], out, per_dir=False, sort=True)
    parts = glob.glob(os.path.join(out, "part-*"))
    assert len(parts) == 1 and open(parts[0], "rb").read() == b"a\nb\nc\n"


def test_command_line_report(spark, scratch, capsys):
    from mergeset.__main__ import main, report_jobs
    from tests.conftest import data_dir
    assert "duplicate-groups" in report_jobs() and "merge-dedup-tables" in report_jobs()
    assert main(["report", "list"]) == 0
    assert "top-repeated-lines" in capsys.readouterr().out.split()
    out = os.path.join(scratch, "report")
    assert main(["report", "merge-dedup-tables", data_dir("sf0.01"), "--output", out]) == 0
    assert spark.read.parquet(out).count() > 0


def test_recursive_read_at_several_depths(spark, scratch):
    near, far = os.path.join(scratch, "a"), os.path.join(scratch, "b", "c", "d")
    _write(os.path.join(near, "x", "y", "A.txt"), b"1\n")
    _write(os.path.join(near, "B.txt"), b"1\n2\n")
    _write(os.path.join(far, "C.txt"), b"3\n")
    got = sorted((r.input_dir, bytes(r.value)) for r in J.merge_dedup_files(spark, [near, far], recursive=True).collect())
    assert got == [(near, b"1"), (near, b"2"), (far, b"3")]


def test_small_directories_become_one_file_each(spark, scratch):
    dirs = [os.path.join(scratch, "in", str(i)) for i in range(5)]
    for d in dirs:
        for k in range(12):
            _write(os.path.join(d, f"{k}.txt"), b"x\n" * (k + 1))
    out = os.path.join(scratch, "out")
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4194400")  # about one file for each task
    try:
        J.write_dir_lines(spark, dirs, out)
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)
    assert len(glob.glob(os.path.join(out, "input_dir=*", "part-*"))) == len(dirs)
    assert J.read_merged_output(spark, out).count() == 5 * 78


def test_input_is_read_once_for_sorted_files_and_their_result(spark, scratch):
    d = os.path.join(scratch, "in")
    _write(os.path.join(d, "A.txt"), b"b\na\n")
    ranked = J.merge_dedup_single_sorted_file(spark, [d], os.path.join(scratch, "out"))
    _write(os.path.join(d, "A.txt"), b"c\n")
    assert sorted((r.pos, bytes(r.record)) for r in ranked.collect()) == [(1, b"a\t"), (2, b"b\t")]

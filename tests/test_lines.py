"""Line-level jobs against brute-force versions of the same rules."""

from collections import Counter, defaultdict

import pytest

from mergeset.plans import lines as L
from tests import brute
from tests.conftest import DATA_SETS, data_dir


def _b(v):
    return bytes(v)


@pytest.mark.parametrize("ds", DATA_SETS)
def test_dedup_records(spark, ds):
    got = [_b(r.value) for r in L.dedup_records_job(spark, data_dir(ds)).collect()]
    assert len(got) == len(set(got))
    assert set(got) == {b for *_, b, _ in brute.records(data_dir(ds))}


@pytest.mark.parametrize("ds", DATA_SETS)
def test_merge_inputs(spark, ds):
    got = Counter(_b(r.value) for r in L.merge_inputs_job(spark, data_dir(ds)).collect())
    want = Counter(b for *_, b, _ in brute.records(data_dir(ds), sources={"A", "B"}))
    assert got == want


@pytest.mark.parametrize("ds", DATA_SETS)
def test_duplicate_groups(spark, ds):
    got = {_b(r.value): (r.n_copies, r.n_files, r.n_sources)
           for r in L.duplicate_groups_job(spark, data_dir(ds)).collect()}
    want = brute.duplicate_groups(data_dir(ds))
    assert got == want
    recs = brute.records(data_dir(ds))
    # Law: total lines minus distinct lines is the sum of n_copies - 1.
    assert len(recs) - len({b for *_, b, _ in recs}) == sum(n - 1 for n, _, _ in got.values())


@pytest.mark.parametrize("ds", DATA_SETS)
def test_sort_records(spark, ds):
    rows = L.sort_records_job(spark, data_dir(ds)).collect()
    got = sorted((r.pos, _b(r.value)) for r in rows)
    want = sorted({b for *_, b, _ in brute.records(data_dir(ds))})
    assert [p for p, _ in got] == list(range(1, len(want) + 1))
    assert [v for _, v in got] == want


@pytest.mark.parametrize("ds", DATA_SETS)
def test_dedup_stats_per_dir(spark, ds):
    got = {r.input_dir: (r.n_files, r.n_read, r.n_lines, r.n_distinct, r.n_removed)
           for r in L.dedup_stats_per_dir_job(spark, data_dir(ds)).collect()}
    listing = brute.load(data_dir(ds), "input_files")
    recs = brute.records(data_dir(ds))
    want = {}
    for d, g in listing.groupby("input_dir"):
        n_read = sum(brute.visible(n) for n in g["name"])
        vals = [b for _, _, dd, _, _, b, _ in recs if dd == d]
        want[d] = (len(g), n_read, len(vals), len(set(vals)), len(vals) - len(set(vals)))
    assert got == want


@pytest.mark.parametrize("ds", DATA_SETS)
def test_input_file_manifest(spark, ds):
    got = {r.file_id: (r.input_dir, r.name, r.status, r.n_lines, r.n_bytes)
           for r in L.input_file_manifest_job(spark, data_dir(ds)).collect()}
    assert got == brute.input_file_manifest(data_dir(ds))


@pytest.mark.parametrize("ds", DATA_SETS)
def test_top_repeated_lines(spark, ds):
    rows = sorted(L.top_repeated_lines_job(spark, data_dir(ds)).collect(), key=lambda r: r.rank)
    counts = Counter(b for *_, b, _ in brute.records(data_dir(ds)))
    want = sorted(counts.items(), key=lambda kv: (-kv[1], kv[0]))[:100]
    assert [(r.rank, _b(r.value), r.n_copies) for r in rows] == [
        (i + 1, v, n) for i, (v, n) in enumerate(want)]


@pytest.mark.parametrize("ds", DATA_SETS)
def test_first_occurrence_of_lines(spark, ds):
    got = {_b(r.value): (r.file_id, r.line_no, r.arrived_at)
           for r in L.first_occurrence_of_lines_job(spark, data_dir(ds)).collect()}
    best = {}
    for fid, no, _, _, arr, b, _ in brute.records(data_dir(ds)):
        key = (arr, fid, no)
        if b not in best or key < best[b]:
            best[b] = key
    assert got == {b: (f, n, a.to_pydatetime()) for b, (a, f, n) in best.items()}


@pytest.mark.parametrize("ds", DATA_SETS)
def test_new_lines_per_day(spark, ds):
    rows = L.new_lines_per_day_job(spark, data_dir(ds)).collect()
    got = {r.day: (r.n_files, r.n_lines, r.n_new) for r in rows}
    listing = brute.load(data_dir(ds), "input_files")
    lines = brute.load(data_dir(ds), "file_lines")
    per_file = lines.groupby("file_id").size().to_dict()
    files = defaultdict(int)
    nlines = defaultdict(int)
    for r in listing.itertuples(index=False):
        if brute.visible(r.name):
            day = r.arrived_at.date()
            files[day] += 1
            nlines[day] += per_file.get(r.file_id, 0)
    first = {}
    for _, _, _, _, arr, b, _ in brute.records(data_dir(ds)):
        first[b] = min(first.get(b, arr), arr)
    new = Counter(a.date() for a in first.values())
    assert got == {d: (files[d], nlines[d], new.get(d, 0)) for d in files}
    assert sum(v[2] for v in got.values()) == len(first)


@pytest.mark.parametrize("ds", DATA_SETS)
def test_normalized_dedup_lines(spark, ds):
    rows = L.normalized_dedup_lines_job(spark, data_dir(ds)).collect()
    got = {r.norm_value: (r.value, r.n_variants, r.n_copies) for r in rows}
    groups = defaultdict(Counter)
    for *_, text in brute.records(data_dir(ds)):
        groups[brute.normalize(text)][text] += 1
    want = {k: (min(c), len(c), sum(c.values())) for k, c in groups.items()}
    assert got == want


@pytest.mark.parametrize("ds", DATA_SETS)
def test_approx_distinct_lines_per_dir(spark, ds):
    got = {r.input_dir: r.n_distinct_est
           for r in L.approx_distinct_lines_per_dir_job(spark, data_dir(ds)).collect()}
    exact = defaultdict(set)
    for _, _, d, _, _, b, _ in brute.records(data_dir(ds)):
        exact[d].add(b)
    assert set(got) == set(exact)
    for d, vals in exact.items():
        assert abs(got[d] - len(vals)) <= 0.05 * len(vals)


def test_manifest_lists_skipped_files_apart(spark, scratch):
    from mergeset.operators.stats import input_file_manifest
    from mergeset.sources.tables import read_table
    listing = read_table(spark, data_dir("sf0.01"), "input_files")
    lines = read_table(spark, data_dir("sf0.01"), "file_lines")
    out = L.write_file_manifest(input_file_manifest(listing, lines), f"{scratch}/manifest")
    import os
    folders = sorted(d for d in os.listdir(out) if d.startswith("status="))
    assert folders == ["status=read", "status=skipped_hidden", "status=skipped_subdir"]


@pytest.mark.parametrize("ds", DATA_SETS)
def test_file_novelty(spark, ds):
    got = {r.file_id: (r.input_dir, r.n_lines, r.n_distinct, r.n_new)
           for r in L.file_novelty_job(spark, data_dir(ds)).collect()}
    listing = brute.load(data_dir(ds), "input_files")
    recs = brute.records(data_dir(ds))
    first = {}
    for fid, _, d, _, arr, b, _ in recs:
        key = (arr, fid)
        if (d, b) not in first or key < first[(d, b)]:
            first[(d, b)] = key
    per_file = defaultdict(list)
    for fid, _, d, _, _, b, _ in recs:
        per_file[fid].append((d, b))
    want = {}
    for r in listing.itertuples(index=False):
        if not brute.visible(r.name):
            continue
        pairs = per_file.get(r.file_id, [])
        distinct = set(pairs)
        n_new = sum(1 for p in distinct if first[p][1] == r.file_id)
        want[r.file_id] = (r.input_dir, len(pairs), len(distinct), n_new)
    assert got == want
    # Law: new lines over all files equal the distinct lines per directory.
    assert sum(v[3] for v in got.values()) == len(first)


@pytest.mark.parametrize("ds", DATA_SETS)
def test_source_overlap_per_dir(spark, ds):
    got = {r.input_dir: (r.n_distinct, r.n_only_a, r.n_only_b, r.n_both, r.n_no_source)
           for r in L.source_overlap_per_dir_job(spark, data_dir(ds)).collect()}
    srcs = defaultdict(set)
    for _, _, d, src, _, b, _ in brute.records(data_dir(ds)):
        srcs[(d, b)].add(src)
    want = defaultdict(lambda: [0, 0, 0, 0, 0])
    for (d, _), s in srcs.items():
        w = want[d]
        w[0] += 1
        a, bb = "A" in s, "B" in s
        w[1 + (0 if a and not bb else 1 if bb and not a else 2 if a and bb else 3)] += 1
    assert got == {d: tuple(v) for d, v in want.items()}


@pytest.mark.parametrize("ds", DATA_SETS)
def test_repeated_file_openings(spark, ds):
    got = {r.file_id: (r.input_dir, r.name, r.first_file_id, r.n_files)
           for r in L.repeated_file_openings_job(spark, data_dir(ds)).collect()}
    listing = brute.load(data_dir(ds), "input_files")
    info = {r.file_id: r for r in listing.itertuples(index=False)}
    heads = defaultdict(dict)
    for fid, no, _, _, _, b, _ in brute.records(data_dir(ds)):
        if no <= 3:
            heads[fid][no] = b
    by_opening = defaultdict(list)
    for fid, h in heads.items():
        by_opening[tuple(h[i] for i in sorted(h))].append(fid)
    want = {}
    for fids in by_opening.values():
        if len(fids) > 1:
            first = min(fids, key=lambda f: (info[f].arrived_at, f))
            for f in fids:
                if f != first:
                    want[f] = (info[f].input_dir, info[f].name, first, len(fids))
    assert got == want


@pytest.mark.parametrize("ds", DATA_SETS)
def test_late_arrivals_per_dir(spark, ds):
    import datetime as dt
    got = {r.input_dir: (r.n_files, r.n_late, r.n_late_lines, r.n_late_new)
           for r in L.late_arrivals_per_dir_job(spark, data_dir(ds)).collect()}
    listing = brute.load(data_dir(ds), "input_files")
    lines = brute.load(data_dir(ds), "file_lines")
    per_file = lines.groupby("file_id").size().to_dict()
    info = {}
    want = defaultdict(lambda: [0, 0, 0, 0])
    for r in listing.itertuples(index=False):
        if brute.visible(r.name):
            late = r.arrived_at - r.written_at > dt.timedelta(days=1)
            info[r.file_id] = late
            w = want[r.input_dir]
            w[0] += 1
            w[1] += late
            w[2] += per_file.get(r.file_id, 0) if late else 0
    first = {}
    for fid, _, d, _, arr, b, _ in brute.records(data_dir(ds)):
        if (d, b) not in first or (arr, fid) < first[(d, b)]:
            first[(d, b)] = (arr, fid)
    for (d, _), (_, fid) in first.items():
        want[d][3] += info[fid]
    assert got == {d: tuple(v) for d, v in want.items()}
    assert any(v[1] > 0 for v in got.values())


def test_load_exported_lines_quarantine(spark, scratch):
    from mergeset.sources.tables import read_table
    listing = read_table(spark, data_dir("odd"), "input_files")
    lines = read_table(spark, data_dir("odd"), "file_lines")
    rows_path, bad_path = L.load_exported_lines(listing, lines, f"{scratch}/load")
    rows = {(r.file_id, r.line_no) for r in spark.read.parquet(rows_path).select("file_id", "line_no").collect()}
    bad = spark.read.parquet(bad_path).collect()
    bad_keys = {(r.file_id, r.line_no) for r in bad}
    assert all(r.reason for r in bad) and not rows & bad_keys
    want_bad = set()
    all_keys = set()
    for fid, no, _, _, _, _, text in brute.records(data_dir("odd"), sources={"A", "B"}):
        if text == brute.HEADER:
            continue
        all_keys.add((fid, no))
        if brute.parse_line(text) is None:
            want_bad.add((fid, no))
    assert bad_keys == want_bad
    assert rows | bad_keys == all_keys
    assert any(r.value == "" and r.reason == "field_count" for r in bad)


@pytest.mark.parametrize("ds", DATA_SETS)
def test_near_duplicate_lines_per_dir(spark, ds):
    got = {(r.input_dir, r.value): (r.representative, r.n_variants, r.n_copies)
           for r in L.near_duplicate_lines_per_dir_job(spark, data_dir(ds)).collect()}
    copies = Counter((d, text) for _, _, d, _, _, _, text in brute.records(data_dir(ds)))
    forms = defaultdict(set)
    for (d, text) in copies:
        forms[(d, brute.normalize(text))].add(text)
    want = {}
    for (d, _), texts in forms.items():
        if len(texts) > 1:
            for t in texts:
                want[(d, t)] = (min(texts), len(texts), copies[(d, t)])
    assert got == want and want


@pytest.mark.parametrize("ds", DATA_SETS)
def test_encoding_twins_per_dir(spark, ds):
    files = brute.load(data_dir(ds), "input_files")
    files = files[[brute.visible(name) for name in files["name"]]]
    lines = brute.load(data_dir(ds), "file_lines").merge(files[["file_id", "input_dir", "encoding"]], on="file_id")
    seen = {code: set(zip(part["input_dir"], part["value"])) for code, part in lines.groupby("encoding")}
    want = {(d, v, v.encode(), v.encode("gbk")) for d, v in seen["UTF-8"] & seen["GBK"] if v is not None and v.encode() != v.encode("gbk")}
    got = [(r.input_dir, r.text, bytes(r.utf8_value), bytes(r.gbk_value)) for r in L.encoding_twins_per_dir_job(spark, data_dir(ds)).collect()]
    assert len(got) == len(want) and set(got) == want

"""Parties of records and traces of damaged lines against plain Python."""

import random
import unicodedata
from collections import Counter, defaultdict

import pytest

from mergeset.functions.normalize import WHITE_SPACE
from mergeset.operators.normalize import trace_damaged
from mergeset.operators.parties import group_by_party, smallest_linked
from mergeset.plans import lines as L
from mergeset.plans import tables as T
from tests import brute
from tests.conftest import DATA_SETS, data_dir


def fold(text):
    return unicodedata.normalize("NFD", unicodedata.normalize("NFD", text).casefold())


def expected_parties(rows):
    """Union-find over records and names."""
    above = {}

    def top(x):
        while above.setdefault(x, x) != x:
            x = above[x]
        return x

    for key, name in rows:
        if key is not None:
            top(("id", key))
            form = fold(name or "").strip(WHITE_SPACE)
            if form:
                above[top(("id", key))] = top(("name", form))
    members = defaultdict(list)
    for kind, key in list(above):
        if kind == "id":
            members[top((kind, key))].append(key)
    return {key: min(keys) for keys in members.values() for key in keys}


def parties(frame):
    rows = frame.collect()
    found = {r.rec_id: r.party_id for r in rows}
    assert len(found) == len(rows)
    return found


@pytest.mark.parametrize("ds", DATA_SETS)
def test_parties_of_both_tables(spark, ds):
    rows = [(r["rec_id"], r["name"]) for t in ("table_a", "table_b") for r in brute.table_rows(data_dir(ds), t)]
    assert parties(T.group_records_by_party_job(spark, data_dir(ds))) == expected_parties(rows)


def test_parties_of_small_rows(spark):
    schema = "rec_id long, name string"
    # Spellings of one name; a chain over a changed name; names that link nothing.
    rows = [(9, "Café"), (8, " CAFÉ　"), (8, "Straße"), (-7, "STRASSE"), (5, None), (4, None), (3, ""), (2, " "), (None, "Café"), (1, "x"), (1, "x")]
    found = parties(group_by_party(spark.createDataFrame(rows, schema)))
    assert found == expected_parties(rows) == {9: -7, 8: -7, -7: -7, 5: 5, 4: 4, 3: 3, 2: 2, 1: 1}
    assert group_by_party(spark.createDataFrame([], schema)).count() == 0


def test_long_chains_and_a_name_that_many_have(spark):
    rng = random.Random(5)
    ids = rng.sample(range(10_000), 900)
    chain = [(ids[i + k], f"step {i}") for i in range(299) for k in (0, 1)]
    many = [(i, "Everyone") for i in ids[300:600]]
    loose = [(i, f"n{rng.randrange(250)}") for i in ids[600:] for _ in range(2)]
    rows = chain + many + loose
    assert parties(group_by_party(spark.createDataFrame(rows, "rec_id long, name string"))) == expected_parties(rows)


def test_links_to_the_smallest(spark):
    links = spark.createDataFrame([(i, i - 1) for i in range(1, 70)] + [(200, 100), (200, 150)], "id long, to long")
    assert {tuple(r) for r in smallest_linked(links).collect()} == {(i, 0) for i in range(1, 70)} | {(200, 100), (150, 100)}


def undamaged(text):
    return "".join(c for c in fold(text) if c not in WHITE_SPACE).replace(",", ".")


@pytest.mark.parametrize("ds", DATA_SETS)
def test_trace_of_quarantined_lines(spark, ds):
    copies = Counter(text for *_, text in brute.records(data_dir(ds), sources={"A", "B"}) if text != brute.HEADER)
    bad = {text for text in copies if brute.parse_line(text) is None}
    good = defaultdict(set)
    for text in copies.keys() - bad:
        good[undamaged(text)].add(text)
    found = L.trace_quarantined_lines_job(spark, data_dir(ds)).collect()
    assert {r.value: (r.n_lines, r.n_good) for r in found} == {text: (copies[text], len(good[undamaged(text)])) for text in bad}
    assert len(found) == len(bad) and bad
    assert all(r.good_value in good[undamaged(r.value)] if r.n_good else r.good_value is None for r in found)


def test_trace_of_small_texts(spark):
    # Deliberately damaged texts, made up for this test.
    rows = [("É\t1.5", 2, True), ("é\t1.5", 1, True), ("é 1,5", 3, False), ("E 1,5", 1, False), ("", 4, False)]
    found = {tuple(r) for r in trace_damaged(spark.createDataFrame(rows, "value string, n_lines long, is_good boolean")).collect()}
    assert found == {("é 1,5", 3, 2, "É\t1.5"), ("E 1,5", 1, 0, None), ("", 4, 0, None)}
    assert trace_damaged(spark.createDataFrame([], "value string, n_lines long, is_good boolean")).count() == 0

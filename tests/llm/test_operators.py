"""The corpus operators against plain Python, on small tables with odd rows."""

import base64
import functools
import math
import os
import random
import re
import time
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import tiktoken

from mergeset.llm import bpe, classifier, hamming_search, html, language, language_model, licenses, near_duplicates, packing, quality
from mergeset.llm.text import runs

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def prose(seed: int, n: int, letters: str = "abcdefghij") -> str:
    """Made-up words."""
    rng = random.Random(seed)
    return " ".join("".join(rng.choices(letters, k=rng.randint(2, 7))) for _ in range(n))


LONG = prose(1, 60)
ODD_TEXTS = [
    None, "", " \n\t ", "one", "One two three four", LONG, LONG, LONG.upper(), LONG + " extra", "\n".join([LONG] * 3),
    "Ünïcode wörds, 漢字 and 😀 — all", "a b c d e f g h " * 4, "#x *y $z %q &r |s <t> " * 5, prose(2, 4000), "x" * 5000, "...!!!", "\x1c\x85 　", "same line\nsame line\n\nsame line",
]


@pytest.fixture
def docs(spark):
    """Ids repeat and are null; extra columns have the names that operators add."""
    rows = [(i, text, "en", -1, "x") for i, text in enumerate(ODD_TEXTS)] + [(5, LONG, None, None, None), (None, "no id", "en", 0, "y")]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, n_words int, found string")


def by_row(frame):
    return sorted((row.asDict() for row in frame.collect()), key=lambda r: (r["doc_id"] is None, r["doc_id"] or 0, str(r)))


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def test_quality_measures(docs):
    def expected(text):
        text = text or ""
        words = WORD.findall(text)
        windows = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
        many = {w for w, n in Counter(windows).items() if n > 1}
        lines = [line for line in text.split("\n") if WORD.search(line)]
        repeated = {i + k for i, w in enumerate(windows) if w in many for k in range(8)}
        return len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)), len(repeated)

    texts = docs.select("doc_id", "text").collect()
    got = quality.rule_ledger(docs).select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words").collect()
    assert Counter(map(tuple, got)) == Counter((r.doc_id, *expected(r.text)) for r in texts)


def test_quality_policies(docs):
    ledger = quality.rule_ledger(docs).cache()
    failed = [row.failed for row in ledger.collect()]
    for row in quality.ablation(ledger).collect():
        mask, bit = quality.policy_mask(quality.POLICIES[row.policy]), quality.policy_mask([row.rule])
        assert row.n_failed == sum(bool(f & bit) for f in failed) and row.n_only == sum(f & mask == bit for f in failed)
    kept = quality.keep_good(docs)
    assert kept.columns == docs.columns
    assert kept.count() == ledger.where(quality.passes(quality.POLICIES["v1"])).count() > 0


def test_language_mixture(spark):
    letters = {"aa": "abcdefg", "bb": "nopqrst"}
    rows = [(i, prose(i, 30, letters[lang]), lang) for i, lang in enumerate(["aa", "bb"] * 40)]
    model = language.train(spark.createDataFrame([*rows, (900, None, "aa"), (901, "x", None)], "doc_id long, text string, lang string"))
    tests = spark.createDataFrame([
        (1, prose(500, 20, letters["aa"])), (2, prose(501, 20, letters["bb"])), (3, prose(502, 60, letters["aa"]) + " " + prose(503, 20, letters["bb"])),
        (4, None), (5, ""), (6, "123 ..."),
    ], "doc_id long, text string")
    got = {r.doc_id: r for r in language.identify_languages(tests, model, ["doc_id"]).select("doc_id", "found.*").collect()}
    assert [got[i].lang_pred for i in range(1, 7)] == ["aa", "bb", "aa", "und", "und", "und"]
    assert got[1].languages == ["aa"] and got[3].languages == ["aa", "bb"] and 0.65 < got[3].score < 0.85
    assert {r.doc_id for r in language.keep_known_language(tests, model).collect()} == {1, 2, 3}


def test_language_of_a_text_is_its_own():
    """The rows around a text don't change what its bytes are taken for."""
    def parts(*said):
        ((_, texts),) = runs([pa.record_batch({"text": pa.array(said, pa.string())})])
        grams = language.trigrams(texts)
        return [grams[a:b].tolist() for a, b in zip(texts.bounds, texts.bounds[1:])]

    for said in ("ja", "x", "", None, "oui", "long enough"):
        alone = parts(said)[0]
        assert parts("before", said, "after")[1] == parts("a", said, "", "b")[1] == parts(said, said)[0] == alone


def test_license_places(docs, spark):
    said = ["Licensed under CC BY 4.0. All rights reserved", "all-rights; RESERVED cc by cc by", "GNU General Public License", "general public", "ccK by", None,
            "Licensed under the very old Apache License, Version 2.0"]
    frame = spark.createDataFrame(list(enumerate(said)), "doc_id long, text string").union(docs.select("doc_id", "text"))
    got = Counter((r.doc_id, r.n_words, r.n_base, r.first_word, r.last_word, r.base_labels) for r in licenses.license_report(frame).collect())
    expected = Counter()
    for doc_id, text in frame.collect():
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(text))
        places = [(i, label) for i in range(len(words)) for phrase, label in licenses.PHRASES.items() if words[i:i + len(phrase.split())] == phrase.split()]
        starts = [i for i, _ in places]
        expected[doc_id, len(words), len(places), min(starts, default=None), max(starts, default=None), ",".join(sorted({label for _, label in places}))] += 1
    assert got == expected
    assert "apache-2.0" in {r.labels for r in licenses.license_report(frame.where("text LIKE '%Apache%'")).collect()}


def test_notices_of_similar_licenses(spark):
    said = {
        "either version 3 of the License, or (at your option) any later version": "",
        "either version 2.1 of the License, or (at your option) any later version": "",
        "either version 2 of the License, or (at your option) any later version": "gpl-2.0",
        "this work is licensed under the GNU General Public License version 2": "gpl",
        "this work is licensed under the GNU Lesser General Public License version 3": "gpl",
        "this work is licensed under the GNU General Public License version 3": "gpl,gpl-3.0",
        "this work is licensed under the GNU General Public License v3": "gpl,gpl-3.0",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 1.1": "",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0": "mpl-2.0",
        "Licensed under CC BY-NC-SA 4.0": "cc-by",
        "Licensed under CC BY-NC 4.0": "cc-by,cc-by-nc-4.0",
        "Licensed under CC BY-SA 4.0": "cc-by,cc-by-sa-4.0",
        "mit license the mit under the released under": "",
        "Released under the terms of the MIT License": "mit",
        "released under the old MIT license": "mit",
        "This is free and unencumbered new software, released into the public domain": "unlicense",
    }
    frame = spark.createDataFrame(list(enumerate(said)), "doc_id long, text string")
    got = {r.doc_id: r.labels for r in licenses.license_report(frame).collect()}
    assert {text: got[i] for i, text in enumerate(said)} == said


def shingles(text):
    words = WORD.findall(lower(text))
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def test_near_duplicates(docs, spark):
    rows = [(i, text) for i, text in docs.where("doc_id IS NOT NULL").select("doc_id", "text").collect()]
    for family in range(6):  # copies with more and more words changed, so that some only link over others
        words = prose(100 + family, 120).split()
        for copy in range(12):
            words[(copy * 7) % 120] = f"new{copy}"
            rows.append((1000 + family * 100 + copy, " ".join(words)))
    sets = [(i, shingles(text)) for i, text in rows]
    label = {i: i for i, _ in rows}
    changed = True
    while changed:
        changed = False
        for a, x in sets:
            for b, y in sets:
                if x and y and label[a] < label[b] and 100 * len(x & y) >= 75 * len(x | y):
                    label[b], changed = label[a], True
    frame = spark.createDataFrame(rows, "doc_id long, text string")
    got = near_duplicates.near_duplicate_classes(frame).collect()
    assert len(got) == len(rows)
    assert {(r.doc_id, r.component_id, r.kept) for r in got} == {(i, c, i == c) for i, c in label.items()}
    assert Counter((r.doc_id, r.n_shingles) for r in got) == Counter((i, len(s)) for i, s in sets)
    kept = near_duplicates.keep_one_of_each(docs)
    assert kept.columns == docs.columns
    assert [r.doc_id for r in kept.where(kept.text == LONG).collect()] == [5]


def test_links_inside_a_large_family(spark):
    """2,000 texts of one template are just too different for a link; 500 pairs of them share more."""
    template = prose(7, 140)
    rows = [(i, f"{template} {prose(10_000 + i % 1500, 12)} {prose(20_000 + i, 17)}") for i in range(2000)]
    first, other, pair = (shingles(rows[i][1]) for i in (0, 1, 1500))
    assert 0.69 < len(first & other) / len(first | other) < 0.75 < len(first & pair) / len(first | pair)
    got = near_duplicates.near_duplicate_classes(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: r.component_id for r in got} == {i: i % 1500 for i in range(2000)}


def test_later_turns_compare_only_different_components(spark):
    buckets = spark.createDataFrame([(7, i) for i in range(50)] + [(8, i) for i in range(40)], "key long, id long")
    labels = spark.createDataFrame([(i, 49 if i == 49 else 0) for i in range(50)], "id long, component long")
    for turn in (1, 2, 3):
        pairs = near_duplicates.candidate_pairs(buckets, labels, turn).collect()
        assert pairs and all(a < b == 49 for a, b in pairs)


def test_context_tree(docs):
    counted = language_model.count(docs.where("doc_id < 12"))
    tree = language_model.train(counted)
    assert np.allclose((10 ** tree.log10.astype(float)).sum(axis=1), 1, atol=1e-5)
    seen, ends = Counter(), 0
    for (text,) in docs.where("doc_id < 12").select("text").collect():
        seen.update(WORD.findall(lower(text)))
        ends += 1
    total, size = sum(seen.values()) + ends, len(seen) + 1
    got = language_model.score_texts(docs, tree, counted).collect()
    texts = {r.doc_id: r.text for r in docs.collect()}
    assert len(got) == docs.count()
    for r in got:
        words = WORD.findall(lower(texts[r.doc_id]))
        base = sum(math.log10((n + 0.1) / (total + 0.1 * (size + 1))) for n in [ends, *(seen[w] for w in words)])
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(words) + 1, 1 + sum(seen[w] > 0 for w in words), total)
        assert r.base_score == pytest.approx(base) and r.score < 0


def test_tally_holds_each_key_once():
    tally, keys = language_model.Tally(), np.arange(200_000, dtype=np.uint64)
    for _ in range(30):
        tally.add(keys)
        assert sum(len(part) for part, _ in tally.parts) <= 1_200_000
    found, counts = tally.take()
    assert (found == keys).all() and (counts == 30).all()
    assert not tally.size and not len(tally.take()[0])


def test_rare_contexts_are_weighed_too(spark, monkeypatch):
    """Scores follow context-tree weighting over every context, wherever rare and common ones are divided."""
    def log_estimate(zeros, ones):
        return math.lgamma(zeros + 0.5) + math.lgamma(ones + 0.5) - math.log(math.pi) - math.lgamma(zeros + ones + 1)

    def places(text):
        data = b"\xff" * language_model.DEPTH + lower(text).encode() + b"\xff"
        return [(data[i - language_model.DEPTH:i][::-1], data[i]) for i in range(language_model.DEPTH, len(data))]

    learned = [prose(i, 60) for i in range(8)]
    counts = Counter()
    children = {}
    for text in learned:
        for context, byte in places(text):
            for bit in range(8):
                decision = (bit, byte >> (8 - bit))
                for d in range(language_model.DEPTH + 1):
                    counts[context[:d], decision, byte >> (7 - bit) & 1] += 1
                    if d:
                        children.setdefault((context[:d - 1], decision), set()).add(context[:d])

    @functools.cache
    def weighted(context, decision):
        own = log_estimate(counts[context, decision, 0], counts[context, decision, 1])
        if len(context) == language_model.DEPTH:
            return own, 1.0
        longer = sum(weighted(child, decision)[0] for child in sorted(children.get((context, decision), ())))
        mixed = np.logaddexp(own, longer) - math.log(2)
        return mixed, math.exp(own - math.log(2) - mixed)

    def log10(text):
        total = 0
        for context, byte in places(text):
            for bit in range(8):
                decision, said = (bit, byte >> (8 - bit)), 0.5
                for d in range(language_model.DEPTH, -1, -1):
                    zeros, ones = (counts[context[:d], decision, to] for to in (0, 1))
                    weight = weighted(context[:d], decision)[1]
                    said = weight * (ones + 0.5) / (zeros + ones + 1) + (1 - weight) * said
                total += math.log10(said if byte >> (7 - bit) & 1 else 1 - said)
        return total

    asked = [learned[0], prose(50, 40), "Quite new words!", ""]
    docs = spark.createDataFrame(list(enumerate(asked)), "doc_id long, text string")
    counted = language_model.count(spark.createDataFrame([(x,) for x in learned], "text string")).cache()
    for common in (2.0, 0.02, 2.0**-14):
        monkeypatch.setattr(language_model, "COMMON", common)
        got = {r.doc_id: r.score for r in language_model.score_texts(docs, language_model.train(counted), counted).collect()}
        assert [got[i] for i in range(4)] == pytest.approx([log10(text) for text in asked], rel=1e-5)


@pytest.fixture(scope="module")
def reference_encoding():
    ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, bpe.vocabulary().splitlines())}
    return tiktoken.Encoding("own", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})


def test_bpe_equals_reference(reference_encoding):
    rng = random.Random(3)
    parts = ["'", "s", "'s", "'re", "ll", " ", "  ", "\n", "　", "a", "é", "漢", "7", "½", "!", "😀", "\x1c", "\r\n", " '", "aaaa", "abab", "́"]
    texts = ["".join(rng.choices(parts, k=rng.randint(0, 14))) for _ in range(5000)] + [text or "" for text in ODD_TEXTS] + [" " * 3000, "=" * 4000 + "x"]
    encoder, at = bpe.encoder(bpe.vocabulary()), 0
    for _, batch in runs(pa.table({"text": texts}).to_batches()):
        ids, first = encoder.encode(batch)
        decoded = encoder.decode(ids, first)
        assert (decoded.data == batch.data).all() and (decoded.bounds == batch.bounds).all()
        for i in range(len(batch)):
            assert ids[first[i]:first[i + 1]].tolist() == reference_encoding.encode_ordinary(texts[at + i])
        at += len(batch)
    assert at == len(texts)


def test_packing(docs, reference_encoding):
    docs = docs.where("doc_id IS NOT NULL").dropDuplicates(["doc_id"])
    texts = {r.doc_id: r.text for r in docs.collect()}
    pieces = packing.pack(docs, bpe.vocabulary(), context=256).toPandas()
    for doc_id, parts in pieces.sort_values("start").groupby("doc_id"):
        ids = np.array([*reference_encoding.encode_ordinary(texts.pop(doc_id) or ""), packing.END], "<u4")
        assert parts.length.sum() == len(ids) == parts.doc_tokens.iloc[0]
        assert (parts.start == parts.length.cumsum() - parts.length).all()
        assert [zlib.crc32(ids[s:s + n].tobytes()) for s, n in zip(parts.start, parts.length)] == parts.ids_crc32.tolist()
    assert not texts
    for _, parts in pieces.sort_values("offset").groupby("sequence_id"):
        length = int(parts.length.sum())
        assert (parts.offset == parts.length.cumsum() - parts.length).all()
        assert length <= 256 and length & (length - 1) == 0 and (parts.sequence_length == length).all()


def test_packing_has_tiers():
    rng = random.Random(4)
    tiers = packing.Tiers(16, 128)
    lengths = [rng.randint(size // 2 + 1, size) for size in rng.choices([16, 32, 64, 128], [8, 4, 2, 1], k=900)]
    filled = []
    for number, n in enumerate(lengths):
        tiers.add((number, 0, np.arange(n)))
        if number % 100 == 99:
            filled += tiers.full()
    packed = len(filled)
    filled += tiers.rest()
    sizes = [sum(len(ids) for *_, ids in pieces) for pieces in filled]
    assert set(sizes[:packed]) == {16, 32, 64, 128} and sum(sizes[:packed]) > 0.95 * sum(lengths)
    for pieces, size in zip(filled[:packed], sizes):
        # A sequence longer than the shortest opens with a document of its own tier, which no shorter one holds.
        assert size == 16 or len(pieces[0][2]) > size / 2
    parts = {}
    for number, start, ids in (piece for pieces in filled for piece in pieces):
        assert ids[0] == start
        parts.setdefault(number, []).extend(ids.tolist())
    assert [sorted(parts[number]) for number in range(len(lengths))] == [list(range(n)) for n in lengths]
    assert sum(len(pieces) for pieces in filled) < 1.5 * len(lengths)


def test_language_of_long_texts_in_parts(monkeypatch):
    rng = np.random.default_rng(2)
    model = language.LanguageModel(["a", "b", "c"], np.log(rng.dirichlet(np.ones(language.GRAMS), 3)).T.astype(np.float32))
    (_, texts), = runs(pa.table({"text": ["", LONG * 5, "x", "", prose(4, 3000), "y" * 64]}).to_batches())
    whole, first = model.blocks(texts)
    for size in (1, 7, len(whole) - 1, len(whole)):
        monkeypatch.setattr(language, "BLOCKS_AT_ONCE", size)
        parts, same = model.blocks(texts)
        assert np.array_equal(parts, whole) and np.array_equal(first, same)


def test_encoded_texts(docs, reference_encoding):
    coded = bpe.encode_texts(docs, bpe.vocabulary(), ("doc_id", "text"))
    for row in coded.collect():
        assert row[-1].ids == reference_encoding.encode_ordinary(row.text or "")


def test_classifier(spark):
    good = [(i, prose(i, 60), 1) for i in range(150)]
    bad = [(1000 + i, " ".join([prose(i, 1)] * 60), 0) for i in range(150)]
    rows = good + bad
    frame = spark.createDataFrame([(i, t) for i, t, _ in rows] + [(5000, None), (5001, "")], "doc_id long, text string")
    labels = spark.createDataFrame([(i, q) for i, _, q in rows if i % 3] + [(5000, None), (None, 1)], "doc_id long, quality int")
    scores = {r.doc_id: r.score for r in classifier.classify(frame, classifier.train(frame, labels)).collect()}
    assert all((scores[i] > 0.5) == bool(q) for i, _, q in rows) and all(0 <= s <= 1 for s in scores.values()) and len(scores) == 302
    unlabelled = classifier.train(frame, labels.where("false"))
    assert unlabelled.score(np.zeros((2, len(classifier.STATISTICS)))).tolist() == [0.5, 0.5]


@pytest.mark.parametrize("bits", [32, 64])
def test_hamming_search(spark, bits):
    rng = np.random.default_rng(1)
    codes = [int(x) for x in rng.integers(-(1 << 63), (1 << 63) - 1, 300) >> (64 - bits)]
    codes = [code & 0xFFFFFFFF for code in codes] if bits == 32 else codes
    codes[50:120] = [codes[50]] * 70  # one code in many rows
    rows = [*enumerate(codes), (7, codes[7]), (999, None), (None, 5)]
    frame = spark.createDataFrame(rows, "vec_id long, code long")
    got = {}
    for r in hamming_search.nearest_codes(frame.where("vec_id % 20 = 0"), frame, 5, bits).collect():
        got.setdefault(r.query_id, {})[r.rank] = (r.distance, r.vec_id)
    for query in range(0, 300, 20):
        expected = sorted((((codes[query] ^ code) & (1 << 64) - 1).bit_count(), i) for i, code in enumerate(codes) if i != query)[:5]
        assert [got[query][rank] for rank in range(1, 6)] == expected


def test_binary_codes_of_odd_vectors(spark):
    frame = spark.createDataFrame([(1, [1.0, -1.0]), (2, None), (3, []), (4, [float("nan"), 1.0]), (5, [2.0, -2.0])], "vec_id long, embedding array<float>")
    codes = {r.vec_id: r.code for r in hamming_search.binary_codes(frame).collect()}
    assert codes[1] == codes[5] is not None and codes[2] is codes[3] is codes[4] is None


PAGE = """<html><head><title>T</title><script>var a = "</p>";</script></head><body><header><h1>Site</h1></header><nav><a href=x>Home, sweet, home.</a></nav>
<{0}><h2>Title &amp; more</h2><div class="text"><p>A long first   paragraph, with marks. And more of it, yes.<p>Short<br>one.</div></{0}>
<div class="comments"><p>First! A long comment, by a reader, with many marks. Really, many.</p></div><div id="sidebar">Buy, now.</div><footer>Imprint</footer></body></html>"""


@pytest.mark.parametrize("around", ["article", "div"])
def test_page_text(spark, around):
    pages = spark.createDataFrame([(1, "u", PAGE.format(around)), (2, None, None), (3, "v", ""), (4, "w", "<a" * 3000), (5, "x", "plain &lt;text&gt;")], "page_id long, url string, html string")
    got = {r.page_id: r.text for r in html.extract_text(pages).collect()}
    assert got[1] == "Title & more\n\nA long first paragraph, with marks. And more of it, yes.\n\nShort one."
    assert got[2] == got[3] == "" and got[5] == "plain <text>" and len(got) == 5


@pytest.mark.parametrize("tag", ["section", "div"])
@pytest.mark.parametrize("wrapper", ["<div class=page>{}</div>", "{}"])
def test_page_text_in_several_elements(tag, wrapper):
    parts = [f"Part {i}, of {n} words, begins. {prose(i, n)}, and it ends." for i, n in enumerate([40, 90, 60, 12])]
    page = wrapper.format("".join(f"<{tag}><p>{part}</p></{tag}>" for part in parts))
    assert html.main_text(f"<html><body><nav>Home</nav>{page}<footer>Imprint</footer></body></html>") == "\n\n".join(parts)


STORY = ["A title of its own", f"It begins, and goes on: {prose(4, 80)}.", f"Then, {prose(5, 60)}, it ends."]
BODY = "<h1>{}</h1><p>{}</p><p>{}</p>".format(*STORY)


@pytest.mark.parametrize("page", [
    "<div class='layout has-sidebar'><article>{}</article><div class=sidebar>Buy, now.</div></div>",
    "<div id=search-page><nav>Home</nav><div>{}</div></div>",
    "<form action=/x><div class=text>{}</div><aside>Buy, now.</aside></form>",
    "<article>{}<section class=comments><article class=reply><p>" + "No, no, no. " * 200 + "</p></article></section></article>",
    "<article>{}<article class=reply><p>" + "No, no, no. " * 200 + "</p></article></article>",
    "<main><a title='a > b' href=x></a>{}</main>",
])
def test_page_text_in_telling_wrappers(page):
    assert html.main_text(f"<html><body><header><h1>Site</h1></header>{page.format(BODY)}<footer>Imprint</footer></body></html>") == "\n\n".join(STORY)


def test_page_text_keeps_an_article_header():
    page = "<article><header><div><h1>{}</h1></div><p>{}</p></header><p>{}</p></article>".format(*STORY)
    assert html.main_text(f"<body><header>Site</header>{page}</body>") == "\n\n".join(STORY)


@pytest.mark.parametrize("piece", ["<a", '<a"', "<a ='", "<div>", "<div>a", "<p>a</x>", "<!-", "<b class=ad>a", "</div", "&#", "<li>a<ul>"])
def test_broken_pages_take_time_in_proportion(piece):
    started = time.process_time()
    html.main_text(piece * (500_000 // len(piece)))
    assert time.process_time() - started < 20


def test_empty_tables(spark, docs):
    none = docs.where("false")
    assert quality.rule_ledger(none).count() == licenses.license_report(none).count() == packing.pack(none, bpe.vocabulary()).count() == 0
    assert near_duplicates.near_duplicate_classes(none).count() == 0
    counted = language_model.count(none)
    assert language_model.score_texts(none, language_model.train(counted), counted).count() == 0
    assert language.identify_languages(docs, language.train(none), ["doc_id"]).count() == docs.count()
    codes = spark.createDataFrame([], "vec_id long, code long")
    assert hamming_search.nearest_codes(codes, codes).count() == 0


def test_filters_keep_odd_rows_and_columns(spark):
    """Extra columns have names that the filters use themselves, in another case or with a dot."""
    names = "doc_id long, text string, lang string, Found string, `meta.url` string, id_kept long, hash_kept long, n_words int, component_id long"
    rest = (None, "u", None, 1, None, 2)
    rows = [(1, LONG, "en", *rest), (1, LONG, "en", *rest), (2, LONG, None, *rest), (3, None, "en", *rest), (4, "", None, *rest), (None, prose(9, 60), "en", *rest), (6, prose(3, 9000), "en", *rest)]
    docs = spark.createDataFrame(rows, names)
    filters = {
        "language": lambda frame: language.keep_known_language(frame, language.train(docs)),
        "quality": quality.keep_good,
        "one of each": near_duplicates.keep_one_of_each,
    }
    ids = {name: sorted((r.doc_id or 0 for r in keep(docs).collect())) for name, keep in filters.items()}
    assert ids["language"] == ids["quality"] == [0, 1, 1, 2, 6] and ids["one of each"] == [0, 1, 3, 4, 6]
    for keep in filters.values():
        assert keep(docs).schema.names == docs.columns
        assert keep(docs.where("false")).count() == 0
    assert packing.pack(docs.where("doc_id > 1"), bpe.vocabulary()).select("doc_id").distinct().count() == 4


def test_pipeline(spark, tmp_path):
    import corpus_pipeline

    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, folder)
        assert kept.columns == docs.columns
        kept.write.parquet(str(tmp_path / name))
        left, docs = docs.count(), spark.read.parquet(str(tmp_path / name))
        assert 0 < docs.count() <= left
    packed = corpus_pipeline.run(spark, folder)
    assert {r.doc_id for r in packed.select("doc_id").distinct().collect()} == {r.doc_id for r in docs.select("doc_id").collect()}

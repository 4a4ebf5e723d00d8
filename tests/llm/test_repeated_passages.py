"""Removal of repeated passages against plain Python."""

import random
import re
from collections import Counter

import pytest

from mergeset.llm import repeated_passages

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def expected(rows, size):
    owner = {}
    split = [(doc_id, WORD.findall(text or "")) for doc_id, text in rows]
    for doc_id, words in split:
        for i in range(len(words) - size + 1):
            key = tuple(words[i:i + size])
            if doc_id is not None:
                owner[key] = min(doc_id, owner.get(key, doc_id))
    out = Counter()
    for doc_id, words in split:
        gone = set()
        for i in range(len(words) - size + 1):
            first = owner.get(tuple(words[i:i + size]))
            if first is not None and (doc_id is None or first < doc_id):
                gone.update(range(i, i + size))
        out[doc_id, len(words), len(gone), " ".join(w for i, w in enumerate(words) if i not in gone)] += 1
    return out


def made_up_rows():
    """Texts of few words, so that windows meet often; some share whole passages."""
    rng = random.Random(3)
    passages = [" ".join(rng.choices("abcdefgh", k=rng.randint(5, 80))) for _ in range(12)]
    rows = [(i, rng.choice([" ", "\n", "\t "]).join(rng.choice(passages + ["x y ü", "漢字 z " * 3]) for _ in range(rng.randint(1, 5)))) for i in range(150)]
    return rows + [(500, None), (501, ""), (502, " \n "), (503, "a " * 3000), (504, "a " * 100), (3, rows[3][1]), (3, rows[9][1]), (None, rows[5][1]), (None, "only here " * 40), (505, "one\x1ctwo " * 30)]


@pytest.mark.parametrize("size, crowded", [(7, 1000), (7, 3), (50, 1000), (50, 0), (3, 5)])
def test_words_of_repeated_windows_go(spark, monkeypatch, size, crowded):
    monkeypatch.setattr(repeated_passages, "CROWDED", crowded)
    monkeypatch.setattr(repeated_passages, "SORT_BYTES", 2000)
    rows = made_up_rows()
    docs = spark.createDataFrame([(*row, "x", 1) for row in rows], "doc_id long, text string, text_hash string, spans int").repartition(5)
    assert Counter(map(tuple, repeated_passages.without_repeats(docs, size).collect())) == expected(rows, size)


def test_no_documents(spark):
    assert repeated_passages.without_repeats(spark.createDataFrame([], "doc_id long, text string")).collect() == []

"""Hard negatives against plain Python."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from mergeset.llm import hard_negatives

SCHEMA = "vec_id long, label int, embedding array<float>, x string, rank int"


def expected(rows):
    rows = [(i, label, [math.floor(c * 256) for c in v]) for i, label, v in rows]
    out = set()
    for anchor_id, label, x in rows:
        if anchor_id % 5:
            continue
        scored = sorted((-sum(a * b for a, b in zip(x, y)), i, other) for i, other, y in rows if i != anchor_id)
        for positive, positive_id, _ in [s for s in scored if s[2] == label][:5]:
            fits = [(i, -s) for s, i, other in scored if other != label and 50 * -positive <= 100 * -s <= 95 * -positive]
            out |= {(anchor_id, positive_id, rank + 1, i, -positive, s) for rank, (i, s) in enumerate(fits[:3])}
    return out


@pytest.mark.parametrize("block, anchors", [(8192, 256), (16, 4)])
def test_negatives_are_the_hardest(spark, monkeypatch, block, anchors):
    monkeypatch.setattr(hard_negatives, "BLOCK_ROWS", block)
    monkeypatch.setattr(hard_negatives, "ANCHORS", anchors)
    rng = np.random.default_rng(4)
    centres = rng.standard_normal((6, 20))
    rows = [(i, int(rng.integers(4)), (centres[rng.integers(6)] + rng.standard_normal(20) * rng.choice([0, 0.3])).astype(np.float32).tolist()) for i in range(200)]
    odd = [(300, 1, None), (305, 1, []), (310, 1, [math.nan] * 20), (315, 1, [math.inf] * 20), (320, None, rows[0][2]), (None, 1, rows[0][2]), (325, 1, [None] * 20), (330, 1, [1.0]), rows[5], rows[6]]
    frame = spark.createDataFrame([(*row, "y", 7) for row in rows + odd], SCHEMA).repartition(3)
    got = hard_negatives.hard_negatives(frame, F.col("vec_id") % 5 == 0).collect()
    assert len(got) == len(set(map(tuple, got))) and set(map(tuple, got)) == expected(rows) and len(got) > 100


def test_no_embeddings(spark):
    for rows in ([], [(5, 1, [1.0, 2.0], "y", 7)]):
        assert hard_negatives.hard_negatives(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") % 5 == 0).collect() == []

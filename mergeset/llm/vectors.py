"""Embeddings as whole numbers, without the incomplete ones."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def complete(embeddings: DataFrame) -> DataFrame:
    """The rows of ``embeddings`` whose column ``embedding`` can be computed with.

    Rows are left out if the embedding is null or empty, if an entry is null or not finite, or
    if it has another length than most embeddings have.
    """
    finite = F.forall("embedding", lambda c: F.coalesce(F.abs(c) < float("inf"), F.lit(False)))
    good = embeddings.where((F.size("embedding") > 0) & finite)
    lengths = good.groupBy(F.size("embedding").alias("length")).count().orderBy(F.desc("count"), F.desc("length")).limit(1).collect()
    return good.where(F.size("embedding") == (lengths[0].length if lengths else 0))


def whole_numbers(scale: int, shift: int = 0) -> F.Column:
    """floor(scale * c) + shift for each entry c of the column ``embedding``."""
    return F.transform("embedding", lambda c: F.floor(c.cast("double") * scale).cast("bigint") + shift)


def matrix(column: pa.Array) -> np.ndarray:
    """A column of lists of one length as rows of a matrix."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1) if len(column) else np.zeros((0, 0))

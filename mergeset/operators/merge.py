"""Combining inputs: bag union and set union."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame


def merge_inputs(*dfs: DataFrame) -> DataFrame:
    """Concatenate inputs, keeping every repeat (a bag union by column name).

    No shuffle: the result's partitions are the inputs' partitions side by side.
    """
    if not dfs:
        raise ValueError("merge_inputs needs at least one input")
    return reduce(lambda a, b: a.unionByName(b), dfs)


def _check_same_columns(dfs) -> list[str]:
    first = dfs[0].columns
    for other in dfs[1:]:
        if sorted(other.columns) != sorted(first):
            raise ValueError(f"inputs have different columns: {sorted(first)} vs {sorted(other.columns)}")
    return first


def merge_dedup_tables(*dfs: DataFrame) -> DataFrame:
    """Set union of typed tables, columns matched by name, in the first
    table's column order.

    Rows are equal when every column is equal: NULL equals NULL, NaN equals
    NaN, -0.0 equals 0.0, decimals compare by value and strings by exact
    characters. When a class of equal rows holds both -0.0 and 0.0 the
    survivor shows 0.0. Different column sets are an error.

    Plan: one shuffle. The inputs are unioned first and deduplicated once, so
    each input's repeats are collapsed by the map-side partial aggregate
    before anything is exchanged.
    """
    cols = _check_same_columns(dfs)
    return merge_inputs(*[d.select(*cols) for d in dfs]).distinct()

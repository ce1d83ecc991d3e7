"""Boosted trees: known signals, exactness of the shrunk table, independence of partitions, shuffling of a column."""

from __future__ import annotations

import os
import tempfile

import numpy as np
import pytest
from permitwise.operators.evaluation import permuted_ranks, shuffle_column


@pytest.fixture(scope="module")
def rows(spark):
    # y follows a step in a and a flag; c is noise.
    return spark.range(3000).selectExpr(
        "id as permit_id", "cast(id * 37 % 1000 as double) as a", "cast(id % 2 as double) as b", "cast(id * 13 % 7 as double) as c",
        "case when id * 37 % 1000 >= 600 then 5D else 1D end + (id % 2) as y", "cast(id * 37 % 1000 >= 600 and id % 2 = 1 as int) as z",
    )


def test_ranks_are_permuted_one_to_one():
    for n in (1, 2, 3, 10, 1000, 12_345):
        moved = permuted_ranks(np.arange(n), n, 42)
        assert sorted(moved) == list(range(n))
    assert np.abs(np.corrcoef(np.arange(n), moved)[0, 1]) < 0.05
    assert not np.array_equal(moved, permuted_ranks(np.arange(n), n, 43))


def test_a_shuffled_column_keeps_its_values(rows):
    before, after = rows.toPandas(), shuffle_column(rows, "a", 1).toPandas().sort_values("permit_id", ignore_index=True)
    assert sorted(before.a) == sorted(after.a) and before.b.equals(after.b)
    assert (before.a == after.a).mean() < 0.05

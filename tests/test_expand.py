"""Expanding counted rows back into copies: exact, ordered on request, bounded arrays."""

from __future__ import annotations

import pytest

from wordloom.plans.expand import repeat_rows, top_k_per_group
from pyspark.sql import functions as F

ROWS = [("a", 1), ("b", 7), ("c", 64), ("d", 65), ("e", 500), ("f", 1000)]


@pytest.mark.parametrize("chunk", [2, 3, 4, 1000])
def test_repeat_rows_is_exact_at_every_chunk_size(spark, chunk):
    df = spark.createDataFrame(ROWS, "w string, n long")
    got = dict(repeat_rows(df, "n", chunk=chunk).groupBy("w").count().collect())
    assert got == dict(ROWS)
    ordered = [r[0] for r in repeat_rows(df, "n", order_cols=["w"], chunk=chunk).collect()]
    assert ordered == [w for w, n in ROWS for _ in range(n)]


def test_top_k_per_group_numbers_from_one(spark):
    df = spark.createDataFrame([("x", "a", 3), ("x", "b", 3), ("x", "c", 1), ("y", "d", 2)], "g string, k string, n long")
    got = sorted(map(tuple, top_k_per_group(df, ["g"], [F.desc("n"), F.asc("k")], 2).collect()))
    assert got == [("x", "a", 3, 1), ("x", "b", 3, 2), ("y", "d", 2, 1)]
    assert top_k_per_group(df, ["g"], [F.desc("n")], 0).count() == 0


def test_a_hot_value_is_expanded_by_many_tasks(spark):
    df = spark.createDataFrame([("hot", 200000), ("cold", 3)], "w string, n long")
    out = repeat_rows(df, "n", chunk=100)
    sizes = out.rdd.glom().map(len).collect()
    assert sum(sizes) == 200003
    assert sum(1 for s in sizes if s > 0) >= 4
    assert max(sizes) < 200000

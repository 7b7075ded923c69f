"""Joins that treat keys with many rows apart."""

import pytest

from feedforge.operators.heavy_keys import join_per_key


@pytest.mark.parametrize("share", [1, 4, 10_000])
def test_every_row_finds_its_key_once(spark, share):
    keys = ["a"] * 50 + ["b"] * 10 + ["c", None, "unknown"]
    rows = spark.createDataFrame(list(enumerate(keys)), "id long, key string")
    table = spark.createDataFrame([("a", 50, 1), ("b", 10, 2), ("c", 1, None)], "key string, n long, value int")
    got = sorted((r.id, r.key, r.value) for r in join_per_key(rows, table, "key", "n", share).collect())
    assert got == [(i, k, {"a": 1, "b": 2}.get(k)) for i, k in enumerate(keys)]

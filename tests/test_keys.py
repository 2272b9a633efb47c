"""Distributed surrogate keys and running offsets against brute force."""

from __future__ import annotations

import pytest

from haulwise.operators.keys import running_offsets, sequential_ids

# Repeated keys, the empty key, accents and code points beyond the BMP.
KEYS = ["b", "a", "", "a", "Z", "ñ", "zz", "10", "9", "𝔸", "b", "", "A"]


@pytest.mark.parametrize("parts", [1, 3, 8])
def test_sequential_ids_match_sorted_rank(spark, parts):
    df = spark.createDataFrame([(k,) for k in KEYS], "k string").repartition(parts)
    got = {r.k: r.id for r in sequential_ids(df, "k", "id", num_partitions=parts).collect()}
    expected = {k: i + 1 for i, k in enumerate(sorted(set(KEYS), key=lambda s: s.encode("utf-8")))}
    assert got == expected


@pytest.mark.parametrize("reuse", ["true", "false"])
def test_sequential_ids_do_not_depend_on_exchange_reuse(spark, reuse):
    spark.conf.set("spark.sql.exchange.reuse", reuse)
    try:
        keys = spark.range(400_000).selectExpr("cast(id as string) as k")
        ids = sequential_ids(keys, "k", "id")
        assert ids.selectExpr("count(distinct id)", "min(id)", "max(id)").first()[:] == (400_000, 1, 400_000)
    finally:
        spark.conf.unset("spark.sql.exchange.reuse")


@pytest.mark.parametrize("parts", [1, 4])
def test_running_offsets(spark, parts):
    counts = [("a", 3), ("c", 1), ("b", 5), ("d", 2)]
    df = spark.createDataFrame(counts, "k string, n long")
    got = {r.k: r.before for r in running_offsets(df, "k", "n", "before", num_partitions=parts).collect()}
    assert got == {"a": 0, "b": 3, "c": 8, "d": 9}

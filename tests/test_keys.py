"""Dense surrogate keys: gap-free, ordered, independent of partitioning; merges keep keys."""

from __future__ import annotations

from pyspark.sql import functions as F

from salesmart.operators.keys import append_keys, dense_keys


def members(spark):
    # Made-up members with NULLs, case variants and non-ASCII text.
    rows = [("b", None), ("a", "z"), (None, "y"), ("a", None), ("B", "x"), ("é", "w"), ("a", "y")]
    return spark.createDataFrame(rows, "k string, v string")


def test_keys_are_dense_and_ordered(spark):
    keyed = dense_keys(members(spark), ["k", "v"], "key").orderBy("key").collect()
    assert [r.key for r in keyed] == list(range(1, 8))
    assert [(r.k, r.v) for r in keyed] == [
        (None, "y"),
        ("B", "x"),
        ("a", None),
        ("a", "y"),
        ("a", "z"),
        ("b", None),
        ("é", "w"),
    ]


def test_keys_do_not_depend_on_partitioning(spark):
    base = {(r.k, r.v): r.key for r in dense_keys(members(spark), ["k", "v"], "key").collect()}
    for parts in (1, 3, 7):
        shuffled = members(spark).repartition(parts, F.rand(parts))
        again = {(r.k, r.v): r.key for r in dense_keys(shuffled, ["k", "v"], "key", partitions=parts).collect()}
        assert again == base


def test_append_keeps_old_keys_and_appends(spark):
    old = dense_keys(members(spark).where(F.col("k") == "a"), ["k", "v"], "key")
    merged = append_keys(old, members(spark), ["k", "v"], "key")
    rows = {(r.k, r.v): r.key for r in merged.collect()}
    assert rows[("a", None)] == 1 and rows[("a", "y")] == 2 and rows[("a", "z")] == 3
    assert sorted(rows.values()) == list(range(1, 8))
    assert rows[(None, "y")] == 4 and rows[("é", "w")] == 7

"""Master versions, sales at their order date, restatements, baskets and checked refreshes, on rows made up for these tests."""

from __future__ import annotations

from datetime import date, datetime, timezone
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from compare import diff, normalised, same_rows, spark_rows
from salesmart.operators.joins import JoinPolicy
from salesmart.plans import history
from salesmart.plans.baskets import bought_together


def day(n: int, hour: int = 0) -> datetime:
    return datetime(2024, 1, n, hour, tzinfo=timezone.utc)


@pytest.fixture()
def exports(spark):
    """Customer A changes its city and changes back; contradicting rows on the 5th; B is known from the 9th."""
    rows = [
        (" A ", "Ann", "Rome", 1), ("A", "Ann", "Rome", 3), ("A", "Ann", None, 5), ("A", "Ann", "Oslo", 5),
        ("A", "Ann", "Oslo", 5), ("A", "Ann", "Rome", 7), ("B", "Bob", "n/a", 9), (None, "Nobody", "Rome", 1),
    ]
    data = [(k, name, city, None, None, None, day(n)) for k, name, city, n in rows]
    return spark.createDataFrame(data, "sold_to_customer string, customer_name string, customer_city string, customer_country string, customer_segment string, customer_group string, extracted_at timestamp")


def test_versions_have_neither_gaps_nor_overlaps(exports):
    micros = [F.unix_micros(c) for c in ("valid_from", "valid_to")]
    found = history.master_versions(exports, "sold_to_customer").select("sold_to_customer", "customer_city", *micros).collect()
    at = {n: int(day(n).timestamp() * 1_000_000) for n in (1, 5, 7, 9)}
    assert {tuple(r) for r in found} == {("A", "Rome", at[1], at[5]), ("A", "Oslo", at[5], at[7]), ("A", "Rome", at[7], None), ("B", None, at[9], None)}


@pytest.mark.parametrize("policy", [JoinPolicy(), JoinPolicy(broadcast_max_bytes=0, hot_share=0.2, salt_buckets=4)])
def test_sales_take_the_version_of_their_day(spark, exports, policy):
    versions = history.master_versions(exports, "sold_to_customer")
    lines = [(k, "A", date(2024, 1, k)) for k in range(1, 10)] * 3 + [(20, "B", date(2024, 1, 8)), (21, "B", date(2024, 1, 9)), (22, "C", date(2024, 1, 9)), (23, None, None)]
    table = spark.createDataFrame(lines, "line int, sold_to_customer string, order_date date")
    found = history.with_version_at(table, versions, "sold_to_customer", "order_date", {"valid_from": "since", "customer_city": "city"}, policy)
    got = [(r["line"], r["city"], r["since"] is not None) for r in found.collect()]
    cities = {k: "Oslo" if k in (5, 6) else "Rome" for k in range(1, 10)}
    want = [(k, cities[k], True) for k in range(1, 10)] * 3 + [(20, None, False), (21, None, True), (22, None, False), (23, None, False)]
    assert sorted(got) == sorted(want)


@pytest.mark.parametrize("block", [2, 64])
def test_baskets_equal_a_plain_count(spark, block):
    baskets = {1: "abcde", 2: "abc", 3: "ab", 4: "d", 5: "de", 6: "bca"}
    lines = [(k, m) for k, ms in baskets.items() for m in ms + ms[0]] + [(7, None)]
    found = bought_together(spark.createDataFrame(lines, "sales_document int, material_id string"), 2, block)
    want = []
    for a, b in combinations("abcde", 2):
        both, has_a, has_b = (sum(set(s) <= set(ms) for ms in baskets.values()) for s in (a + b, a, b))
        if both >= 2:
            want.append((a, b, both, has_a, has_b, both * 7 / (has_a * has_b)))
    assert same_rows(want, spark_rows(found)), diff(normalised(want), normalised(spark_rows(found)))

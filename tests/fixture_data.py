"""A small hand-made export snapshot with known results.

All names, ids and figures below are made up for the tests.  The snapshot
exercises padded text, a missing discount, halves in the cost rounding, a
discount at its bound, an exact repeat after parsing, every cleaning rule,
an unknown customer and a line without a customer id.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import SparkSession

from salesmart.schemas import CUSTOMERS, FULFILLMENT, MATERIALS, ORDERS
from salesmart.sources.extracts import Extracts

EXPORTED = dt.datetime(2025, 1, 1, 12, 0, tzinfo=dt.timezone.utc)

CUSTOMER_ROWS = [
    ("K1", "  Acme Ltd ", "Oslo", "Norway", "SMB", "B2B"),
    ("K2", "Birch, Inc", "Graz", "Austria", "Enterprise", "B2B"),
    ("K3", "Unused Co", "Lyon", "France", "Consumer", "Retail"),
]
MATERIAL_ROWS = [
    ("M1", "Bolt", "Parts", "Alpha", "Metal", "Industry"),
    ("M2", "Cable", "Electric", "Beta", "Wire", "Industry"),
]
# document, item, date, org, channel, customer, material, quantity, price, discount
ORDER_LINES = [
    (1, 10, "2023-01-01", "N1", "Online", "K1", "M1", "2", "100.00", "0.10"),
    (1, 20, "2023-01-01", "N1", "Online", "K1", "M2", "1", "35.25", None),
    (2, 10, "2024-12-30", "N2", "Retail", "K1", "M1", "4", "36.75", "0"),
    (3, 10, "2023-02-15", "N1", "Online", "K2", "M2", "1", "50.00", "1"),
    (3, 10, "2023-02-15", "N1", "Online", "K2", "M2", "1", "50.0", "1"),
    (4, 10, "2023-02-30", "N1", "Online", "K1", "M1", "1", "10.00", "0"),
    (5, 10, "2023-03-01", "N1", "Online", "K1", "M1", "0", "10.00", "0"),
    (6, 10, "2023-03-01", "N1", "Online", "K1", "M1", "1", "-1.00", "0"),
    (7, 10, "2023-03-01", "N1", "Online", "K1", "M1", "1", "10.00", "1.5"),
    (8, 10, "2023-03-01", "N1", "Online", "K1", "M1", "x", "10.00", "0"),
    (9, 10, "2023-03-01", "N1", "Partner", "K9", "M1", "1", "0.00", "0"),
    (10, 10, "2023-03-02", "N1", "Online", None, "M1", "1", "10.00", "0"),
]
FULFILLMENT_ROWS = [
    (1, 10, "2023-01-04", "P1", "A", "Standard"),
    (1, 20, "2022-12-30", "P1", "A", "Express"),
    (3, 10, "2023-02-17", "P2", "B", "Express"),
    (9, 10, "2023-03-07", "P2", "B", "Standard"),
]


def order_row(line, exported=EXPORTED):
    doc, item, day, org, channel, customer, material, qty, price, disc = line
    return (doc, "OR", item, day, "0100", org, channel, customer, material, "Low", "NET30", "DAP", qty, price, disc, exported)


def fixture_extracts(spark: SparkSession) -> Extracts:
    return Extracts(
        customers=spark.createDataFrame(CUSTOMER_ROWS, CUSTOMERS),
        materials=spark.createDataFrame(MATERIAL_ROWS, MATERIALS),
        orders=spark.createDataFrame([order_row(line) for line in ORDER_LINES], ORDERS),
        fulfillment=spark.createDataFrame([(*r, EXPORTED) for r in FULFILLMENT_ROWS], FULFILLMENT),
    )


def write_extracts(extracts: Extracts, folder: str) -> str:
    """Store a snapshot as ``<folder>/<extract>.parquet`` folders, as the jobs read it."""
    for name, df in extracts.as_dict().items():
        df.write.parquet(f"{folder}/{name}.parquet")
    return folder

from __future__ import annotations

import datetime as dt
import json
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from tillstream.schemas import TRANSACTION


def _example(spark):
    """The five-line example: two store files and a transaction without items (made up)."""
    hn = "landing/b0/transactions_data_HN.json"
    hcm = "landing/b0/transactions_data_HCM.json"

    def item(product, quantity, price):
        return (product, quantity, Decimal(price))

    rows = [
        (hn, "T1", "C1", "2025-05-01T09:00:00", [item("P1", 2, "10"), item("P2", 1, "5.5")]),
        (hn, "T2", "C2", "2025-05-01T09:05:00", [item("P1", 1, "10")]),
        (hn, "T3", "C1", "2025-05-01T09:06:00", []),
        (hcm, "T4", "C3", "2025-05-01T09:02:00", [item("P2", 4, "5.5"), item("P3", 1, "100")]),
    ]
    return spark.createDataFrame(rows, TRANSACTION)


def test_source_id_rule(spark):
    df = spark.createDataFrame(
        [("a/transactions_data_branch_10.json",), ("transactions_data_HN.json",), ("sales.json",),
         ("x/transactions_data_NATION_7.json",)], "p string")
    from tillstream.functions.columns import source_id
    assert [r[0] for r in df.select(source_id(F.col("p"))).collect()] == ["10", "HN", "sales", "7"]

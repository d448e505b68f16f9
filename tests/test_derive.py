from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from tillstream.operators import derive


def test_line_total_exact_and_null(spark):
    # Made-up items: a promo price, a refund, a missing price.
    items = spark.createDataFrame(
        [(Decimal("0.5000"), 3), (Decimal("46.3000"), -2), (None, 1), (Decimal("1.2345"), None)],
        "price decimal(18,4), quantity int",
    )
    got = [r.total_price for r in derive.with_line_total(items).collect()]
    assert got == [Decimal("1.5000"), Decimal("-92.6000"), None, None]


def test_branch_id_from_name_or_given(spark):
    df = spark.createDataFrame([("landing/b/transactions_data_branch_7.json",), ("x/transactions_data_HN.json",)], "source_file string")
    assert [r.branch for r in derive.with_branch_id(df).collect()] == ["7", "HN"]
    assert [r.branch for r in derive.with_branch_id(df, branch_id="42").collect()] == ["42", "42"]


def test_write_time_and_feed(spark):
    clock = F.lit(dt.datetime(2025, 5, 1, 9, 30, 0)).cast("timestamp")
    rows = spark.createDataFrame([("store_revenue", None, 2.5)], "metric string, key string, value double")
    stamped = derive.with_write_time(rows, clock).first()
    assert stamped.timestamp == dt.datetime(2025, 5, 1, 9, 30, 0)
    line = derive.format_metric_updates(rows, clock).first()
    assert line.message == "Doanh thu theo cửa hàng [null]: 2.5"
    assert line.line == "[2025-05-01 09:30:00] Doanh thu theo cửa hàng [null]: 2.5"

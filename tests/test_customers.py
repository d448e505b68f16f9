"""Customer and basket reports against plain Python over the ledger's lines."""

from __future__ import annotations
from datetime import date, datetime, timedelta

import pytest

from tillstream.operators import customers as C
from tillstream.operators.offers import _with_product, customer_product_offers


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def root(request, data_root):
    return f"{data_root}/{request.param}"


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def _known(line):
    return line["customer_id"] not in (None, C.WALK_IN)


def test_product_shares_are_not_broadcast(spark, tmp_path):
    spark.createDataFrame([("next", "P1", 1)], "period string, product_id string, place long").write.parquet(f"{tmp_path}/ranked")
    bought = spark.createDataFrame([("next", "A", "P1")], "period string, customer_id string, product_id string")
    named = _with_product(bought, spark.read.parquet(f"{tmp_path}/ranked"), "product_id")
    assert "Broadcast" not in named._jdf.queryExecution().executedPlan().toString()
    assert _rows(named) == [("next", "P1", "A", 1)]

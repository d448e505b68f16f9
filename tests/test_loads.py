from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tillstream.plans import loads
from tillstream.sinks.topic import read_topic_folder

SALE = "source_file string, transaction_id string, customer_id string, txn_timestamp string, "
SALE += "items array<struct<product_id: string, quantity: int, price: decimal(18,4)>>"


@pytest.mark.parametrize(("load", "name"), [(loads.store_file_load, "HN"), (loads.branch_file_load, "branch_3")])
def test_files_are_read_once_for_messages_report_and_lines(spark, workdir, load, name):
    # Made-up sales whose ids differ each time they are read.
    sales = spark.createDataFrame([(f"transactions_data_{name}.json", "", "C1", None, [("P1", 1, None), ("P2", 2, None)])] * 3, SALE)
    lines, report = load(sales.withColumn("transaction_id", F.uuid()), topic_folder=f"{workdir}/topic")
    sent = read_topic_folder(spark, f"{workdir}/topic").select(F.get_json_object(F.col("value").cast("string"), "$.TransactionID"))
    assert sorted(r[0] for r in sent.collect()) == sorted(r.transaction_id for r in lines.collect())
    assert [r.lines for r in report.collect()] == [6]

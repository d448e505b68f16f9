"""Micro-batch boundaries, restarts and drains do not change the consumer's histories."""

from __future__ import annotations

import json
import os

import pytest
from pyspark.sql import functions as F

from tillstream.operators.decode import classify_messages, decode_invoices

TOPIC = "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp"


def _records(spark, lines):
    """Made-up records ``(partition, second, price)``; a price of None is a broken message."""
    rows = [
        (None, (b'{"Store":' if price is None else json.dumps({"Store": "HN", "ProductID": "P", "Quantity": 1, "TotalPrice": price}).encode()),
         "InvoiceTopic", partition, second, second)
        for partition, second, price in lines
    ]
    schema = TOPIC.replace("timestamp timestamp", "second bigint")
    return spark.createDataFrame(rows, schema).withColumn("second", F.timestamp_seconds("second")).withColumnRenamed("second", "timestamp")


# Steps are micro-batches by number, or a drain.
CASES = {
    "quiet spell that ends in a bad message": ([[(0, 0, 1.0), (0, 10, 10.0)], [(0, 20, None)], [(0, 30, 100.0)], "drain"], 1, [1, 11, 111]),
    "drained twice": ([[(0, 0, 1.0), (0, 10, 10.0)], "drain", "drain"], 1, [1, 11]),
    "drained, then resumed": ([[(0, 0, 1.0), (0, 10, 10.0)], "drain", [(0, 11, 100.0)], "drain"], 1, [1, 11, 111]),
    "a partition that starts late": ([[(0, 0, 1.0), (0, 10, 10.0)], [(1, 5, 100.0), (0, 20, None)], "drain"], 2, [1, 101, 111]),
    "nothing accepted": ([[(0, 0, None)], "drain"], 1, []),
}


def test_text_after_the_message_is_ignored(spark):
    # Made-up message with a second object behind it.
    rows = [(None, b'{"Store":1.50} {"Store":9.9}', "InvoiceTopic", 0, 0, None)]
    assert [r.store for r in decode_invoices(spark.createDataFrame(rows, TOPIC)).collect()] == ["1.50"]

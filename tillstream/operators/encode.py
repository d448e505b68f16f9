"""Serialise invoice lines into topic messages (key and UTF-8 JSON value).

Store lines become unkeyed messages with a ``Store`` field; branch lines are
keyed by the branch id and carry ``Branch``.  Null fields are written as JSON
``null`` rather than left out, so a consumer sees every field.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_KEEP_NULLS = {"ignoreNullFields": "false"}


def utc_send_time_text(ts: Column) -> Column:
    """``yyyy-MM-ddTHH:mm:ss[.ffffff]`` in UTC; the fraction only when not zero."""
    utc = F.to_utc_timestamp(ts, F.current_timezone())
    whole = F.date_format(utc, "yyyy-MM-dd'T'HH:mm:ss")
    return F.when(
        F.unix_micros(ts) % 1_000_000 != 0,
        F.concat(whole, F.date_format(utc, ".SSSSSS")),
    ).otherwise(whole)


def _message(origin_field: str, origin: Column, time_text: Column) -> Column:
    return F.to_json(
        F.struct(
            F.col("transaction_id").alias("TransactionID"),
            F.col("customer_id").alias("CustomerID"),
            time_text.alias("TransactionTime"),
            F.col("product_id").alias("ProductID"),
            F.col("quantity").alias("Quantity"),
            F.col("total_price").alias("TotalPrice"),
            origin.alias(origin_field),
        ),
        _KEEP_NULLS,
    )


def encode_invoices(lines: DataFrame) -> DataFrame:
    """``key BINARY, value STRING`` for each line of :func:`union_sources`.

    A row with a non-null ``branch`` (or a ``send_time``) is a branch line; any
    other row is a store line.  Parsing ``value`` gives the row's fields back.
    """
    is_branch = F.col("branch").isNotNull() | F.col("send_time").isNotNull()
    store_msg = _message("Store", F.col("store"), F.col("transaction_time"))
    branch_msg = _message("Branch", F.col("branch"), utc_send_time_text(F.col("send_time")))
    return lines.select(
        F.when(is_branch, F.encode(F.col("branch"), "UTF-8").cast("binary")).alias("key"),
        F.when(is_branch, branch_msg).otherwise(store_msg).alias("value"),
    )


def encode_store_lines(lines: DataFrame) -> DataFrame:
    """Unkeyed store messages from :func:`store_lines` rows."""
    return lines.select(
        F.lit(None).cast("binary").alias("key"),
        _message("Store", F.col("store"), F.col("transaction_time")).alias("value"),
    )


def encode_branch_lines(lines: DataFrame) -> DataFrame:
    """Branch messages keyed by branch id from :func:`branch_lines` rows."""
    return lines.select(
        F.encode(F.col("branch"), "UTF-8").cast("binary").alias("key"),
        _message("Branch", F.col("branch"), utc_send_time_text(F.col("send_time"))).alias("value"),
    )

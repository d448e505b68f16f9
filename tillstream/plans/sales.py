"""Batch jobs over the sales ledger of a data folder's export tables.

Each job takes ``(spark, root)`` and works on the sales of
``store_transactions``, each counted once (see :mod:`tillstream.operators.ledger`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillstream.operators import customers, ledger, offers
from tillstream.operators.running import bucket_count, materialized
from tillstream.sources.tables import read_table


def sales(spark: SparkSession, root: str) -> DataFrame:
    """Every sale once, its items nested."""
    return ledger.counting_sales(read_table(spark, root, "store_transactions"), read_table(spark, root, "source_files"))


def customer_value(spark: SparkSession, root: str) -> DataFrame:
    """Recency, frequency and revenue of every known customer."""
    return customers.customer_value(ledger.ledger_lines(materialized(sales(spark, root), "sales")))


def products_bought_together(spark: SparkSession, root: str) -> DataFrame:
    """Every pair of products that share a basket, with its lift."""
    return customers.products_bought_together(materialized(sales(spark, root), "sales"))


def customer_retention(spark: SparkSession, root: str) -> DataFrame:
    """Customers who come back, and what they spend, by month of their first purchase."""
    return customers.customer_retention(ledger.ledger_lines(materialized(sales(spark, root), "sales")))


def refund_audit(spark: SparkSession, root: str) -> DataFrame:
    """Every refund checked against what the customer bought before."""
    lines = materialized(ledger.ledger_lines(sales(spark, root)), "ledger-lines")
    return customers.refund_audit(lines, bucket_count(lines.count(), spark))


def customer_product_offers(spark: SparkSession, root: str, k: int = offers.OFFERS) -> DataFrame:
    """The products to offer next to every known customer, with a backtest."""
    return offers.customer_product_offers(ledger.ledger_lines(sales(spark, root)), k)

"""The four current metrics over invoice lines, and figures derived from them.

Sums run on exact money (DECIMAL) and 64-bit integers and are cast to DOUBLE
only at the end, so results do not depend on the order lines are added in.
Every aggregate is a partial (map-side) aggregation followed by a shuffle of
one row per key and task: a hot product or store, or the chain-wide total,
never brings its lines to one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillstream.schemas import PRODUCT_REVENUE, STORE_REVENUE, TOTAL_QUANTITY, TOTAL_REVENUE

# Metric rows carry one amount column wide enough for both money and units.
AMOUNT = "decimal(20,4)"


def _exact_revenue(lines: DataFrame) -> Column:
    return F.sum("total_price")


def total_revenue(lines: DataFrame) -> DataFrame:
    """Chain revenue: exact sum of every line's total price; no row without lines."""
    return (
        lines.agg(_exact_revenue(lines).alias("_s"), F.count(F.lit(1)).alias("_n"))
        .where(F.col("_n") > 0)
        .select(F.col("_s").cast("double").alias("total_revenue"))
    )


def total_quantity(lines: DataFrame) -> DataFrame:
    """Chain units sold: 64-bit sum of quantity; no row without lines."""
    return (
        lines.agg(F.sum(F.col("quantity").cast("bigint")).alias("_s"), F.count(F.lit(1)).alias("_n"))
        .where(F.col("_n") > 0)
        .select(F.col("_s").cast("bigint").alias("total_quantity"))
    )


def product_revenue(lines: DataFrame) -> DataFrame:
    """Revenue per product (exact text; null products form one row)."""
    return lines.groupBy("product_id").agg(
        _exact_revenue(lines).cast("double").alias("total_revenue")
    )


def store_revenue(lines: DataFrame) -> DataFrame:
    """Revenue per store or branch (exact text; null stores form one row)."""
    return lines.groupBy(F.col("store").alias("store_name")).agg(
        _exact_revenue(lines).cast("double").alias("total_revenue")
    )


def store_revenue_share(lines: DataFrame) -> DataFrame:
    """Each store's revenue and its share of the chain's revenue.

    The chain total is a window over the per-store aggregate, which holds one
    row per store, so no second scan of the lines and no join are needed.
    """
    per_store = lines.groupBy(F.col("store").alias("store_name")).agg(
        F.sum("total_price").alias("_rev")
    )
    chain = F.sum("_rev").over(Window.partitionBy())
    return per_store.select(
        "store_name",
        F.col("_rev").cast("double").alias("total_revenue"),
        # Decimal division would keep only six decimals; divide the exact sums as doubles.
        F.when(chain != 0, F.col("_rev").cast("double") / chain.cast("double")).alias("share"),
    )


def top_products_by_revenue(lines: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` products with the highest revenue, ties by product id.

    Per-product sums come from a partial aggregation; the final ordering is a
    top-k (``TakeOrderedAndProject``), which keeps only k rows per task.
    """
    ranked = (
        product_revenue(lines)
        .where(F.col("product_id").isNotNull())
        .orderBy(F.col("total_revenue").desc(), F.col("product_id").asc())
        .limit(k)
    )
    return ranked.select(
        F.row_number()
        .over(Window.orderBy(F.col("total_revenue").desc(), F.col("product_id").asc()))
        .cast("int")
        .alias("rank"),
        "product_id",
        "total_revenue",
    )


# The columns of a line that its metrics are made of.
METRIC_INPUTS = ("product_id", "store", "total_price", "quantity")


def metric_rows(lines: DataFrame, *keep: str) -> DataFrame:
    """Stack each line into its four metric rows: ``metric, key, amount``.

    Chain revenue and chain units have a null key; product and store revenue
    are keyed by the line's product id and store.  Later aggregations group by
    ``(metric, key)``, so one shuffle serves all four metrics.  ``keep``
    names line columns to carry along (e.g. the arrival position).
    """
    rows = F.array(
        F.struct(
            F.lit(TOTAL_REVENUE).alias("metric"),
            F.lit(None).cast("string").alias("key"),
            F.col("total_price").cast(AMOUNT).alias("amount"),
        ),
        F.struct(
            F.lit(TOTAL_QUANTITY).alias("metric"),
            F.lit(None).cast("string").alias("key"),
            F.col("quantity").cast(AMOUNT).alias("amount"),
        ),
        F.struct(
            F.lit(PRODUCT_REVENUE).alias("metric"),
            F.col("product_id").alias("key"),
            F.col("total_price").cast(AMOUNT).alias("amount"),
        ),
        F.struct(
            F.lit(STORE_REVENUE).alias("metric"),
            F.col("store").alias("key"),
            F.col("total_price").cast(AMOUNT).alias("amount"),
        ),
    )
    return lines.select(*keep, F.inline(rows))


def figure_value(metric: Column, exact_sum: Column) -> Column:
    """A metric's exact sum as DOUBLE (units are whole numbers)."""
    return F.when(metric == TOTAL_QUANTITY, exact_sum.cast("bigint").cast("double")).otherwise(
        exact_sum.cast("double")
    )


def current_figures(lines: DataFrame) -> DataFrame:
    """All four metrics' current figures as ``metric, key, value`` rows.

    Null amounts add nothing (a key whose amounts are all null has a null
    value, as SQL's SUM).  No lines give no rows.
    """
    return (
        metric_rows(lines)
        .groupBy("metric", "key")
        .agg(F.sum("amount").alias("_s"))
        .select("metric", "key", figure_value(F.col("metric"), F.col("_s")).alias("value"))
    )


def _file_metrics_sql() -> str:
    from tillstream.operators.flatten import FILE_INVOICE_LINES_SQL

    return f"""
WITH lines AS ({FILE_INVOICE_LINES_SQL})
SELECT 'total_revenue' AS metric, CAST(NULL AS VARCHAR) AS key, CAST(SUM(total_price) AS DOUBLE) AS value
FROM lines HAVING COUNT(*) > 0
UNION ALL
SELECT 'total_quantity', NULL, CAST(SUM(quantity) AS DOUBLE) FROM lines HAVING COUNT(*) > 0
UNION ALL
SELECT 'product_revenue', product_id, CAST(SUM(total_price) AS DOUBLE) FROM lines GROUP BY product_id
UNION ALL
SELECT 'store_revenue', store, CAST(SUM(total_price) AS DOUBLE) FROM lines GROUP BY store
"""


# Reference SQL (DuckDB): the four current metrics computed from the stores' files.
FILE_METRICS_SQL = _file_metrics_sql()

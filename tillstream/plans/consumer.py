"""The metrics consumer as batch plans over the invoice topic.

Arrival order is record time, then partition, then offset.  Identical
repeated records (same partition and offset) are interchangeable, so ties
among them are broken by a unique tie-breaker without changing any output
row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstream.operators.decode import classify_messages, decode_invoices
from tillstream.operators.metrics import METRIC_INPUTS, figure_value, metric_rows
from tillstream.operators.running import (
    BUCKET,
    TIE,
    Prefix,
    bucket_count,
    bucketed_prefix_aggregates,
    materialized,
    prefix_aggregates,
    range_buckets,
)

ARRIVAL_ORDER = ("timestamp", "partition", "offset")
DEFAULT_ROWS_PER_BUCKET = 1_000_000


def arrival_buckets(records: DataFrame, rows_per_record: int = 1, rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET) -> int:
    """Bucket count for running sums over the lines of ``records``.

    Pass the raw topic records: counting them needs no decoding (Parquet
    answers from its metadata), and accepted lines are a subset, so buckets
    only get smaller.
    """
    return bucket_count(records.count() * rows_per_record, records.sparkSession, rows_per_bucket)


def _buckets(lines: DataFrame, buckets: int | None, rows_per_record: int) -> int:
    return buckets or arrival_buckets(lines, rows_per_record)


def metric_history(lines: DataFrame, buckets: int | None = None) -> DataFrame:
    """Every accepted line's four history rows: the running figures after it.

    ``metric, key, seq, value`` plus the line's ``partition, offset,
    timestamp``.  ``seq`` is the line's 1-based position among the lines of
    its metric and key; ``value`` the exact running sum cast to DOUBLE.  All
    four metrics go through one bucketed prefix sum keyed by
    ``(metric, key)`` over equal-count buckets of the arrival order
    (``buckets`` of them; by default counted from ``lines``).  Lines are put in
    order before they are stacked, so a quarter of the rows is sorted and stored.
    """
    ordered = range_buckets(lines.select(*METRIC_INPUTS, *ARRIVAL_ORDER), list(ARRIVAL_ORDER), _buckets(lines, buckets, 1))
    summed = prefix_aggregates(
        metric_rows(ordered, *ARRIVAL_ORDER, TIE, BUCKET),
        ["metric", "key"],
        [TIE],
        F.col(BUCKET),
        [Prefix("_sum", "sum", "amount"), Prefix("seq", "count")],
    )
    return summed.select(
        "metric",
        "key",
        F.col("seq").cast("bigint").alias("seq"),
        figure_value(F.col("metric"), F.col("_sum")).alias("value"),
        *ARRIVAL_ORDER,
    )


def _running(lines: DataFrame, key: str | None, amount, buckets: int | None) -> DataFrame:
    # Counting, sampling for the ranges and summing all read the rows; decode them once.
    rows = materialized(lines.select(*([key] if key else []), amount.alias("_amount"), *ARRIVAL_ORDER), "running-lines")
    return bucketed_prefix_aggregates(
        rows,
        [key] if key else [],
        list(ARRIVAL_ORDER),
        [Prefix("_run", "sum", "_amount")],
        _buckets(rows, buckets, 1),
    )


def running_total_revenue(lines: DataFrame, buckets: int | None = None) -> DataFrame:
    """Chain revenue after each accepted line, in arrival order."""
    out = _running(lines, None, F.col("total_price"), buckets)
    return out.select(*_position(), F.col("_run").cast("double").alias("total_revenue"))


def running_total_quantity(lines: DataFrame, buckets: int | None = None) -> DataFrame:
    """Chain units after each accepted line, in arrival order (64-bit)."""
    out = _running(lines, None, F.col("quantity").cast("bigint"), buckets)
    return out.select(*_position(), F.col("_run").cast("bigint").alias("total_quantity"))


def running_product_revenue(lines: DataFrame, buckets: int | None = None) -> DataFrame:
    """Each product's revenue after each of its accepted lines."""
    out = _running(lines, "product_id", F.col("total_price"), buckets)
    return out.select("product_id", *_position(), F.col("_run").cast("double").alias("total_revenue"))


def running_store_revenue(lines: DataFrame, buckets: int | None = None) -> DataFrame:
    """Each store's revenue after each of its accepted lines."""
    out = _running(lines, "store", F.col("total_price"), buckets)
    return out.select(
        F.col("store").alias("store_name"), *_position(), F.col("_run").cast("double").alias("total_revenue")
    )


def _position():
    return [
        F.col("partition").cast("int").alias("partition"),
        F.col("offset").cast("bigint").alias("offset"),
        F.col("timestamp").cast("timestamp").alias("timestamp"),
    ]


def metrics_reconciliation(messages: DataFrame, accept_branch: bool = True) -> DataFrame:
    """One row checking that the metrics and the quarantine agree with the input.

    Every message is parsed once.  Per-product and per-store sums are grouped
    first, then summed again, so they check the grouping itself rather than
    repeat the chain total.
    """
    # One pass over the messages: an aggregate per (outcome, product, store),
    # small and written once for the three checks.
    grouped = materialized(
        classify_messages(messages, accept_branch)
        .groupBy("outcome", "product_id", "store")
        .agg(
            F.count(F.lit(1)).alias("_n"),
            F.sum("total_price").alias("_p"),
            F.sum(F.col("quantity").cast("bigint")).alias("_q"),
        ),
        "reconciled-groups",
    )
    accepted = F.col("outcome") == "accepted"
    totals = grouped.agg(
        F.sum("_n").alias("input_records"),
        F.sum(F.when(accepted, F.col("_n")).otherwise(0)).alias("accepted"),
        F.sum(F.when(~accepted, F.col("_n")).otherwise(0)).alias("rejected"),
        F.sum(F.when(accepted, F.col("_p"))).alias("_revenue"),
        F.sum(F.when(accepted, F.col("_q"))).alias("_quantity"),
    )
    lines = grouped.where(accepted)
    by_product = lines.groupBy("product_id").agg(F.sum("_p").alias("_s")).agg(
        F.sum("_s").alias("_product_sum")
    )
    by_store = lines.groupBy("store").agg(F.sum("_p").alias("_s")).agg(
        F.sum("_s").alias("_store_sum")
    )
    # Three one-row aggregates, each filling its own columns, folded into one row.
    parts = totals.unionByName(by_product, allowMissingColumns=True).unionByName(
        by_store, allowMissingColumns=True
    )
    row = parts.agg(*[F.max(c).alias(c) for c in parts.columns])
    zero = F.lit(0).cast("decimal(38,4)")
    revenue = F.coalesce(F.col("_revenue"), zero)
    product_sum = F.coalesce(F.col("_product_sum"), zero)
    store_sum = F.coalesce(F.col("_store_sum"), zero)
    return row.select(
        F.col("input_records").cast("bigint").alias("input_records"),
        F.col("accepted").cast("bigint").alias("accepted"),
        F.col("rejected").cast("bigint").alias("rejected"),
        revenue.cast("double").alias("total_revenue"),
        product_sum.cast("double").alias("product_revenue_sum"),
        store_sum.cast("double").alias("store_revenue_sum"),
        F.coalesce(F.col("_quantity"), F.lit(0)).cast("bigint").alias("total_quantity"),
        (
            (F.col("accepted") + F.col("rejected") == F.col("input_records"))
            & (product_sum == revenue)
            & (store_sum == revenue)
        ).alias("balanced"),
    )


def load_reconciliation(
    transactions: DataFrame, files: DataFrame, messages: DataFrame, accept_branch: bool = True
) -> DataFrame:
    """Lines each source sent in its files against lines accepted for it from the topic.

    Both sides are reduced to one row per source before the full outer join,
    so the join is between two small tables.
    """
    from tillstream.operators.flatten import lines_per_source

    sent = (
        lines_per_source(transactions, files)
        .groupBy("source")
        .agg(F.sum("lines").alias("lines_sent"))
        .select(F.col("source").alias("_sent_source"), "lines_sent")
    )
    accepted = (
        decode_invoices(messages, accept_branch)
        .groupBy("store")
        .agg(F.count(F.lit(1)).alias("lines_accepted"))
    )
    joined = sent.join(accepted, F.col("_sent_source").eqNullSafe(F.col("store")), "full_outer")
    lines_sent = F.coalesce(F.col("lines_sent"), F.lit(0)).cast("bigint")
    lines_accepted = F.coalesce(F.col("lines_accepted"), F.lit(0)).cast("bigint")
    return joined.select(
        F.when(F.col("lines_accepted").isNotNull(), F.col("store"))
        .otherwise(F.col("_sent_source"))
        .alias("source"),
        lines_sent.alias("lines_sent"),
        lines_accepted.alias("lines_accepted"),
        (lines_accepted - lines_sent).alias("difference"),
    )

"""Derived-column steps: each adds columns to a DataFrame with built-in expressions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstream.functions.columns import line_total, source_id
from tillstream.functions.feed import feed_line, metric_message


def with_line_total(
    items: DataFrame, price: str = "price", quantity: str = "quantity", name: str = "total_price"
) -> DataFrame:
    """Add unit price times quantity, exact, as money (no tax, discount or rounding)."""
    return items.withColumn(name, line_total(F.col(price), F.col(quantity)))


def with_branch_id(
    df: DataFrame, path: str = "source_file", branch_id: str | None = None, name: str = "branch"
) -> DataFrame:
    """Tag rows with their origin: the id in the file name, or an explicit ``branch_id``.

    The id is the base name with every '.json' removed, then the text after
    the last '_'; it stays text.
    """
    value = F.lit(branch_id) if branch_id is not None else source_id(F.col(path))
    return df.withColumn(name, value.cast("string"))


def with_write_time(df: DataFrame, clock: Column | None = None, name: str = "timestamp") -> DataFrame:
    """Stamp rows with the time they are stored (default: the query's current time)."""
    clock = clock if clock is not None else F.current_timestamp()
    return df.withColumn(name, clock.cast("timestamp"))


def format_metric_updates(
    rows: DataFrame, clock: Column | None = None, zone: str | None = None
) -> DataFrame:
    """Render ``metric, key, value`` rows as feed text: ``message`` and timestamped ``line``."""
    clock = clock if clock is not None else F.current_timestamp()
    message = metric_message(F.col("metric"), F.col("key"), F.col("value"))
    return rows.withColumn("message", message).withColumn("line", feed_line(F.col("message"), clock, zone))

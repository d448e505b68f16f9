"""Store reports by time and place of sale, over decoded invoice messages."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The stores' clocks are this far ahead of UTC.
STORE_CLOCK = timedelta(hours=7)
MAX_DELAY = timedelta(hours=24)


def _store_clock(instant: Column) -> Column:
    """Wall time in the stores at an instant, whatever the session's time zone."""
    seconds = (F.unix_micros(instant).cast("decimal(20,0)") / 1_000_000).cast("decimal(18,6)")
    epoch = F.lit(datetime(1970, 1, 1).isoformat()).cast("timestamp_ntz")
    return epoch + F.make_dt_interval(secs=seconds) + F.lit(STORE_CLOCK)


def hourly_store_revenue(lines: DataFrame) -> DataFrame:
    """Revenue per store and hour of sale in store time; lines without a time share a null hour.

    ``lines`` has ``store_field``, the message field that named the store: branch
    messages carry their send time in UTC, store messages the till's own time.
    """
    sold = F.when(F.col("store_field") == "Branch", F.col("transaction_time") + F.lit(STORE_CLOCK)).otherwise(
        F.col("transaction_time")
    )
    into_hour = F.make_dt_interval(mins=F.minute("sold"), secs=F.extract(F.lit("SECOND"), F.col("sold")))
    return (
        lines.select(F.col("store").alias("store_name"), sold.alias("sold"), "total_price")
        .groupBy("store_name", (F.col("sold") - into_hour).alias("hour"))
        .agg(F.sum("total_price").cast("double").alias("total_revenue"))
    )


def product_units_by_store(lines: DataFrame) -> DataFrame:
    """Units of each product sold by each store; refunds count against them."""
    return lines.groupBy("product_id", F.col("store").alias("store_name")).agg(
        F.sum(F.col("quantity").cast("bigint")).alias("units")
    )


def with_delay(lines: DataFrame, max_delay: timedelta = MAX_DELAY) -> DataFrame:
    """Store lines with a sale time, how many whole hours later they arrived, and whether that is ``late``."""
    delay = _store_clock(F.col("timestamp")) - F.col("transaction_time")
    hours = F.extract(F.lit("DAY"), delay) * 24 + F.extract(F.lit("HOUR"), delay)
    return lines.where("store_field = 'Store' and transaction_time is not null").withColumns({
        "delay_hours": hours.cast("bigint"), "late": delay > F.lit(max_delay),
    })


def late_line_report(delayed: DataFrame) -> DataFrame:
    """Per store: all lines of :func:`with_delay`, the late ones, their revenue and the longest delay."""
    return delayed.groupBy(F.col("store").alias("store_name")).agg(
        F.count("*").alias("lines"),
        F.count_if("late").alias("late_lines"),
        F.coalesce(F.sum(F.when(F.col("late"), F.col("total_price"))).cast("double"), F.lit(0.0)).alias("late_revenue"),
        F.max(F.when(F.col("late"), F.col("delay_hours"))).alias("longest_delay_hours"),
    )

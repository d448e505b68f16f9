"""Forecast the units of each product that each store will sell."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstream.operators.history import utc_day

PERIOD_DAYS = 28
# Weight of the chain's pattern against a pair's own sales, in periods of history.
PATTERN_PERIODS = 5.0


def daily_units(lines: DataFrame) -> DataFrame:
    """Units per product, store and UTC day of arrival, of lines that name both."""
    return (
        lines.where("product_id is not null and store is not null")
        .groupBy("product_id", F.col("store").alias("store_name"), utc_day(F.col("timestamp")).alias("day"))
        .agg(F.sum("quantity").alias("units"))
    )


def _expected(pairs: DataFrame, units: str, days: Column, name: str) -> DataFrame:
    """Adds the forecast ``name`` for one period, from each pair's ``units`` over ``days`` days of history.

    Most pairs sell a few units a month, so their own average is noisy.  It is
    drawn towards what the store's and the product's total sales suggest for
    the pair: the store's units times the product's share of the chain's.
    """
    sold = F.greatest(F.col(units), F.lit(0)).cast("double")
    of_store = pairs.groupBy("store_name").agg(F.sum(sold).alias("of_store"))
    of_product = pairs.groupBy("product_id").agg(F.sum(sold).alias("of_product"))
    chain = pairs.agg(F.sum(sold)).scalar()
    pattern = F.when(chain > 0, F.col("of_store") * F.col("of_product") / chain).otherwise(0.0)
    periods = days / PERIOD_DAYS
    forecast = (sold + PATTERN_PERIODS * pattern / periods) / (periods + PATTERN_PERIODS)
    return (
        pairs.join(of_store, "store_name").join(of_product, "product_id")
        .withColumn(name, F.when(F.col(units).isNotNull(), forecast)).drop("of_store", "of_product")
    )


def store_demand_forecast(daily: DataFrame) -> DataFrame:
    """Units of each product and store in the last 28 days, what a forecast made before them said, and the next 28 days'.

    ``daily`` (see :func:`daily_units`) is read several times and should be
    stored.  The backtest learns only from days before the last 28; a pair
    without sales there has none.  Forecasts are never negative.
    """
    days = daily.agg(F.min("day").alias("first"), F.max("day").alias("last")).select(
        F.date_diff("last", "first").alias("span"), F.date_sub("last", PERIOD_DAYS - 1).alias("test_from")
    )
    test_from = days.select("test_from").scalar()
    span = days.select("span").scalar() + 1
    in_test = F.col("day") >= test_from
    pairs = daily.groupBy("product_id", "store_name").agg(
        F.coalesce(F.sum(F.when(in_test, F.col("units"))), F.lit(0)).alias("actual_units"),
        F.sum(F.when(~in_test, F.col("units"))).alias("before"),
        F.sum("units").alias("all"),
    )
    tested = _expected(pairs, "before", F.greatest(span - PERIOD_DAYS, F.lit(1)), "backtest_units")
    return _expected(tested, "all", span, "forecast_units").select(
        "product_id", "store_name", "actual_units", "backtest_units", "forecast_units"
    )

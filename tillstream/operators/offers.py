"""Products to offer next to each customer, with a backtest."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillstream.operators.customers import known_customer
from tillstream.operators.running import Prefix, bucket_count, bucketed_prefix_aggregates, materialized

TEST_DAYS = 28
OFFERS = 10
# Popular products are joined in so many shares, each with a part of the customers.
_SHARES = 16


def first_purchases(lines: DataFrame) -> DataFrame:
    """Each known customer's products with ``tried_before``: whether the first purchase was before the last 28 days."""
    bought = lines.where(
        known_customer() & F.col("product_id").isNotNull() & F.col("transaction_time").isNotNull() & (F.col("quantity") > 0)
    )
    first = bought.groupBy("customer_id", "product_id").agg(
        F.min("transaction_time").cast("date").alias("first_day"), F.max("transaction_time").cast("date").alias("last_day")
    )
    first = materialized(first, "first-purchases")
    test_from = first.agg(F.date_sub(F.max("last_day"), TEST_DAYS - 1)).scalar()
    return first.select("customer_id", "product_id", (F.col("first_day") < test_from).alias("tried_before"))


def _ranked_products(bought: DataFrame) -> DataFrame:
    """Each period's products, numbered from 1 by falling number of buyers."""
    products = materialized(bought.groupBy("period", "product_id").agg((-F.count("*")).alias("order")), "product-buyers")
    ranked = bucketed_prefix_aggregates(
        products, ["period"], ["order", "product_id"], [Prefix("place", "count")],
        bucket_count(products.count(), products.sparkSession),
    )
    return materialized(ranked.select("period", "product_id", "place"), "ranked-products")


def _with_product(rows: DataFrame, ranked: DataFrame, on: str) -> DataFrame:
    """Adds the products' rank or id; the few products that most customers share are spread over several tasks.

    The shares are many times larger than the stored ranks that Spark judges them by, so they are never broadcast.
    """
    shares = ranked.withColumn("share", F.explode(F.sequence(F.lit(0), F.lit(_SHARES - 1)))).hint("merge")
    return rows.withColumn("share", F.pmod(F.hash("customer_id"), F.lit(_SHARES))).join(shares, ["period", on, "share"]).drop("share")


def customer_product_offers(lines: DataFrame, k: int = OFFERS) -> DataFrame:
    """The ``k`` products with the most buyers that each known customer has not bought yet.

    Period ``next`` learns from all purchases of the ledger's ``lines``.  Period
    ``test`` learns only from those before the last 28 days, and ``bought`` tells
    whether the customer then bought the product in them.

    A customer's own products are put in the order of popularity; offers are taken
    from the gaps between them.  So no customer is paired with all products, and
    one who has bought nearly everything still gets what is left.
    """
    first = first_purchases(lines)
    periods = F.when(F.col("tried_before"), F.array(F.lit("next"), F.lit("test"))).otherwise(F.array(F.lit("next")))
    bought = first.select("customer_id", "product_id", F.explode(periods).alias("period"))
    ranked = _ranked_products(bought)

    def products_in(period: str):
        return ranked.where(F.col("period") == period).agg(F.count("*")).scalar()

    after_last = F.when(F.col("period") == "next", products_in("next")).otherwise(products_in("test")) + 1
    own = _with_product(bought, ranked, "product_id").select("period", "customer_id", "place")
    start = bought.select("period", "customer_id").distinct().withColumn("place", F.lit(0).cast("bigint"))
    in_order = Window.partitionBy("period", "customer_id").orderBy("place")
    gaps = own.unionByName(start).select(
        "period", "customer_id", "place",
        (F.row_number().over(in_order) - 1).alias("owned"),
        F.lead("place").over(in_order).alias("next_place"),
    ).withColumn("next_place", F.coalesce("next_place", after_last))
    # So many better products are free for an offer before this gap.
    free = F.col("place") - F.col("owned")
    last = F.least(F.col("next_place") - 1, F.col("place") + k - free)
    offers = gaps.where(last > F.col("place")).select(
        "period", "customer_id", "owned", F.explode(F.sequence(F.col("place") + 1, last)).alias("place")
    )
    named = _with_product(offers, ranked, "place").select(
        "customer_id", "period", (F.col("place") - F.col("owned")).cast("int").alias("rank"), "product_id"
    )
    later = first.where(~F.col("tried_before")).select("customer_id", "product_id", F.lit("test").alias("period"), F.lit(True).alias("hit"))
    return named.join(later, ["customer_id", "product_id", "period"], "left").select(
        "customer_id", "period", "rank", "product_id",
        F.when(F.col("period") == "test", F.coalesce("hit", F.lit(False))).alias("bought"),
    )

"""What customers buy, from the lines and sales of the ledger."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstream.operators.running import TIE, Prefix, bucketed_prefix_aggregates

WALK_IN = "khách lẻ"  # the till's customer id for sales without a loyalty card
HOT_PRODUCT_SHARES = 16


def known_customer(customer_id: str = "customer_id") -> Column:
    """True for rows of a customer with a loyalty card."""
    return F.coalesce(F.col(customer_id) != WALK_IN, F.lit(False))


def customer_value(lines: DataFrame) -> DataFrame:
    """How recently, how often and for how much each known customer buys.

    Rows are summed per sale, then per customer and source, then per customer:
    each step combines before its shuffle, so a customer with very many sales does
    not fill a task.  ``days_since`` counts to the last sale date in the ledger.
    """
    last_day = lines.agg(F.max("transaction_time").cast("date")).scalar()
    per_source = (
        lines.where(known_customer())
        .groupBy("customer_id", "source", "transaction_id")
        .agg(F.sum("total_price").alias("revenue"), F.min("transaction_time").alias("first"), F.max("transaction_time").alias("last"))
        .groupBy("customer_id", "source")
        .agg(F.count("*").alias("purchases"), F.sum("revenue").alias("revenue"), F.min("first").alias("first"), F.max("last").alias("last"))
    )
    return (
        per_source.groupBy("customer_id")
        .agg(
            F.sum("purchases").alias("purchases"),
            F.count("*").alias("stores"),
            F.coalesce(F.sum("revenue").cast("double"), F.lit(0.0)).alias("total_revenue"),
            F.min("first").alias("first_purchase"),
            F.max("last").alias("last_purchase"),
        )
        .withColumn("days_since", F.date_diff(last_day, F.col("last_purchase").cast("date")))
    )


def baskets(sales: DataFrame) -> DataFrame:
    """The distinct products bought in each sale, sorted; sales that only return goods are no baskets."""
    bought = F.filter("items", lambda i: (i["quantity"] > 0) & i["product_id"].isNotNull())
    products = F.array_sort(F.array_distinct(F.transform(bought, lambda i: i["product_id"])))
    return sales.select(products.alias("products")).where(F.size("products") > 0)


def products_bought_together(sales: DataFrame) -> DataFrame:
    """Every pair of products that share a basket, and how much more often than by chance.

    Pairs are counted before the shuffle, and a basket's pairs are made one by
    one.  Product counts are joined in several shares, so that the pairs of a product
    that is in most baskets are spread over as many tasks.
    """
    bought = baskets(sales)
    counts = bought.select(F.explode("products").alias("product")).groupBy("product").agg(F.count("*").alias("n"))
    first = bought.select("products", F.posexplode("products").alias("at", "product_a"))
    later = F.slice("products", F.col("at") + 2, F.size("products"))
    pairs = (
        first.select("product_a", F.explode(later).alias("product_b"))
        .groupBy("product_a", "product_b").agg(F.count("*").alias("baskets"))
    )

    def with_count(pairs: DataFrame, product: str, other: str) -> DataFrame:
        share = F.pmod(F.hash(other), F.lit(HOT_PRODUCT_SHARES))
        shared = counts.select(
            F.col("product").alias(product), F.col("n").alias(product.replace("product", "baskets")),
            F.explode(F.sequence(F.lit(0), F.lit(HOT_PRODUCT_SHARES - 1))).alias("share"),
        )
        return pairs.withColumn("share", share).join(shared, [product, "share"]).drop("share")

    counted = with_count(with_count(pairs, "product_a", "product_b"), "product_b", "product_a")
    total = bought.agg(F.count("*").cast("double")).scalar()
    lift = F.col("baskets") * total / (F.col("baskets_a").cast("double") * F.col("baskets_b"))
    return counted.select("product_a", "product_b", "baskets", "baskets_a", "baskets_b", lift.alias("lift"))


def customer_retention(lines: DataFrame) -> DataFrame:
    """How many customers come back, and what they spend, in each month after their first purchase.

    A cohort is the customers whose first purchase fell in one calendar month.
    Every cohort has a row for each month up to the last one with a purchase.
    """
    months = (
        lines.where(known_customer() & F.col("transaction_time").isNotNull())
        .groupBy("customer_id", F.trunc("transaction_time", "month").alias("month"))
        .agg(F.sum("total_price").alias("revenue"), F.coalesce(F.max(F.col("quantity") > 0), F.lit(False)).alias("bought"))
    )
    # A month is added to the cohort's sums per customer first, so both steps combine before their shuffle.
    cohorts = months.where("bought").groupBy("customer_id").agg(F.min("month").alias("cohort"))
    by_month = (
        months.join(cohorts, "customer_id").groupBy("cohort", "month")
        .agg(F.sum("revenue").alias("revenue"), F.count_if("bought").alias("active"))
    )
    last = months.where("bought").agg(F.max("month")).scalar()
    sizes = cohorts.groupBy("cohort").agg(F.count("*").alias("customers"))
    every = sizes.select("cohort", "customers", F.explode(F.sequence("cohort", last, F.expr("interval 1 month"))).alias("month"))
    return every.join(by_month, ["cohort", "month"], "left").select(
        "cohort",
        F.months_between("month", "cohort").cast("int").alias("months_since"),
        "customers",
        F.coalesce("active", F.lit(0)).cast("bigint").alias("active"),
        F.coalesce(F.col("revenue").cast("double"), F.lit(0.0)).alias("total_revenue"),
    )


def refund_audit(lines: DataFrame, buckets: int) -> DataFrame:
    """Every refund with the units that the customer had not bought before, in any store.

    A purchase adds to the balance of a customer and product, a refund takes from
    it, never below zero.  With the running sum S of units bought less units
    returned, what refunds could not take so far is the largest of 0 and -S up to
    there, so prefix sums and maxima over ``buckets`` ranges of the order are enough.
    Lines without a time count in the customer's favour: purchases first, refunds
    last.  Walk-in customers and lines without a product have no balance and null
    results.
    """
    timed = F.col("transaction_time").isNotNull()
    moves = lines.where("quantity <> 0").select(
        "*",
        F.col("quantity").cast("bigint").alias("units"),
        F.when(timed, 1).when(F.col("quantity") > 0, 0).otherwise(2).alias("phase"),
        (F.col("quantity") < 0).alias("is_refund"),
    )
    order = ["phase", "transaction_time", "is_refund", "source", "transaction_id", "position"]
    key = ["customer_id", "product_id"]
    has_balance = known_customer() & F.col("product_id").isNotNull()
    summed = bucketed_prefix_aggregates(moves.where(has_balance), key, order, [Prefix("net", "sum", "units")], buckets)
    lowest = [Prefix("deepest", "max", "short"), Prefix("deepest_before", "max", "short", inclusive=False)]
    short = summed.drop(TIE).withColumn("short", -F.col("net"))
    checked = bucketed_prefix_aggregates(short, key, order, lowest, buckets)
    zero = F.lit(0)
    unmatched = F.greatest("deepest", zero) - F.greatest("deepest_before", zero)
    columns = ["source", "transaction_id", "position", "customer_id", "product_id", "transaction_time"]
    refunds = checked.where("is_refund").select(*columns, "units", "price", unmatched.alias("unmatched_units"))
    others = moves.where("is_refund").where(~has_balance).select(
        *columns, "units", "price", F.lit(None).cast("bigint").alias("unmatched_units")
    )
    return refunds.unionByName(others).select(
        *columns,
        (-F.col("units")).alias("units"),
        "unmatched_units",
        (F.col("price") * F.col("unmatched_units").cast("decimal(19,0)")).cast("double").alias("unmatched_amount"),
    )

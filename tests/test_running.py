from __future__ import annotations

import random
from collections import Counter, defaultdict
from decimal import Decimal
from glob import glob

from pyspark.sql import Window
from pyspark.sql import functions as F

from tillstream.operators import decode as D
from tillstream.operators.running import Prefix, prefix_aggregates
from tillstream.plans import consumer
from tillstream.session import checkpoint_root
from tillstream.sources.tables import read_table

BUCKETS = 37


def test_prefix_equals_plain_window(spark):
    random.seed(7)
    rows = [(random.choice(["a", "b", None, ""]), i, random.randint(0, 40), random.randint(-5, 9))
            for i in range(3000)]
    df = spark.createDataFrame(rows, "k string, ord int, b int, v int")
    got = prefix_aggregates(
        df, ["k"], ["b", "ord"], F.col("b"),
        [Prefix("s", "sum", "v"), Prefix("n", "count"), Prefix("m", "max", "v"),
         Prefix("p", "max", "v", inclusive=False)],
    )
    w = Window.partitionBy("k").orderBy("b", "ord")
    upto = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    before = w.rowsBetween(Window.unboundedPreceding, -1)
    want = df.select(
        "k", "ord", "b", "v",
        F.sum("v").over(upto).alias("s"), F.count(F.lit(1)).over(upto).alias("n"),
        F.max("v").over(upto).alias("m"), F.max("v").over(before).alias("p"),
    )
    cols = ["k", "ord", "s", "n", "m", "p"]
    assert Counter(tuple(r) for r in got.select(*cols).collect()) == Counter(
        tuple(r) for r in want.select(*cols).collect()
    )


def _truth(lines):
    rows = lines.select("partition", "offset", "timestamp", "store", "product_id", "total_price", "quantity").collect()
    rows.sort(key=lambda r: (r.timestamp, r.partition, r.offset))
    return rows


def test_running_totals_match_arrival_order(spark, sf01):
    lines = D.decode_invoices(read_table(spark, sf01, "invoice_messages"))
    rows = _truth(lines)
    chain, units = Decimal(0), 0
    by_product, by_store = defaultdict(Decimal), defaultdict(Decimal)
    want_rev, want_qty, want_prod, want_store = Counter(), Counter(), Counter(), Counter()
    for r in rows:
        chain += r.total_price
        units += r.quantity
        by_product[r.product_id] += r.total_price
        by_store[r.store] += r.total_price
        pos = (r.partition, r.offset, r.timestamp)
        want_rev[pos + (float(chain),)] += 1
        want_qty[pos + (units,)] += 1
        want_prod[(r.product_id,) + pos + (float(by_product[r.product_id]),)] += 1
        want_store[(r.store,) + pos + (float(by_store[r.store]),)] += 1
    # Many small buckets, so that every prefix crosses bucket boundaries.
    for func, want in [
        (consumer.running_total_revenue, want_rev),
        (consumer.running_total_quantity, want_qty),
        (consumer.running_product_revenue, want_prod),
        (consumer.running_store_revenue, want_store),
    ]:
        got = Counter(tuple(r) for r in func(lines, buckets=BUCKETS).collect())
        assert got == want, func.__name__


def test_history_rows_four_per_line_and_last_equals_total(spark, sf01):
    lines = D.decode_invoices(read_table(spark, sf01, "invoice_messages"))
    hist = consumer.metric_history(lines, buckets=BUCKETS)
    assert hist.count() == 4 * lines.count()
    last = (
        hist.groupBy("metric", "key")
        .agg(F.max_by("value", "seq").alias("v"), F.max("seq").alias("n"), F.count(F.lit(1)).alias("c"))
        .collect()
    )
    assert all(r.n == r.c for r in last)
    chain = {r.metric: r.v for r in last if r.key is None and r.metric.startswith("total")}
    assert chain["total_revenue"] == lines.agg(F.sum("total_price")).first()[0].__float__()
    assert chain["total_quantity"] == float(lines.agg(F.sum("quantity")).first()[0])


def test_history_stores_each_line_once_in_order(spark, sf01):
    lines = D.decode_invoices(read_table(spark, sf01, "invoice_messages"))
    folders = f"{checkpoint_root(spark).removeprefix('file:')}/tillstream/range-buckets-*"
    before = set(glob(folders))
    consumer.metric_history(lines)
    (stored,) = set(glob(folders)) - before
    assert spark.read.parquet(stored).count() == lines.count()


def test_range_buckets_split_copies_and_bursts(spark):
    from tillstream.operators.running import BUCKET, bucketed_prefix_aggregates, range_buckets

    # Made-up rows: a third are copies of one record, a third share one instant.
    rows = [(0, 0, 5) for _ in range(3000)] + [(1, i, 1) for i in range(3000)] + [
        (2 + i, i, i % 7) for i in range(3000)
    ]
    df = spark.createDataFrame(rows, "t long, o long, v long")
    ranged = range_buckets(df, ["t", "o"], 9)
    sizes = [r["count"] for r in ranged.groupBy(BUCKET).count().collect()]
    assert len(sizes) == 9 and max(sizes) <= 2 * (len(rows) / 9)
    got = bucketed_prefix_aggregates(df, [], ["t", "o"], [Prefix("s", "sum", "v")], 9)
    want = df.select("t", "o", F.sum("v").over(
        Window.orderBy("t", "o").rowsBetween(Window.unboundedPreceding, Window.currentRow)).alias("s"))
    assert Counter(tuple(r) for r in got.select("t", "o", "s").collect()) == Counter(
        tuple(r) for r in want.collect()
    )


def test_bucket_count_bounds(spark):
    from tillstream.operators.running import bucket_count

    cores = spark.sparkContext.defaultParallelism
    assert bucket_count(10, spark) == cores
    assert bucket_count(50_000_000, spark) == max(cores, 50)
    assert bucket_count(250_000_000_000, spark) == 20_000

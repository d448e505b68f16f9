"""Running (prefix) aggregates that scale past one task per key.

A running total is a window ``ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT
ROW``.  Partitioned only by its key, that window sends every line of a key
-- for a chain-wide total, every line -- to one task.  Instead the order is
cut into buckets of nearly equal row counts (:func:`range_buckets`: a range
repartition on the full order plus a unique tie-breaker, so neither a burst
of traffic nor many copies of one record can fill a bucket) and the prefix
is computed in two passes:

1. aggregate each ``(key, bucket)`` into a small table (map-side partial
   aggregation), and take a window over it that gives each bucket the carry
   from all earlier buckets of its key;
2. join the carry back (equi-join on non-null key columns) and add a window
   partitioned by ``(key, bucket)``, which reuses the join's hash
   partitioning, so the rows are shuffled once.

Both passes read the input.  The bucketed rows are written once as a
Parquet table under the session's shared checkpoint folder (or cached for
the length of a micro-batch), so the bucket of a row never changes between
the two reads and an expensive input (decoded messages) is computed once.

The largest task then holds one bucket of one key instead of a whole key.
The result equals the plain window exactly for sums, counts and maxima.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillstream.session import scratch_dir


@dataclass(frozen=True)
class Prefix:
    """One running aggregate: ``kind`` is ``sum``, ``count`` or ``max`` of ``column``.

    With ``inclusive=False`` the current row is left out (a strictly-earlier
    prefix); an empty prefix is 0 for sums and counts and null for maxima.
    """

    name: str
    kind: str
    column: str | None = None
    inclusive: bool = True


def _null_safe_keys(df: DataFrame, keys: list[str]) -> tuple[DataFrame, list[str]]:
    """Replace each key by two non-null columns (is-null flag, value) for joins."""
    cols = []
    for i, key in enumerate(keys):
        flag, value = f"_kn{i}", f"_kv{i}"
        df = df.withColumn(flag, F.col(key).isNull()).withColumn(
            value, F.coalesce(F.col(key), F.lit("").cast(df.schema[key].dataType))
        )
        cols += [flag, value]
    return df, cols


def _bucket_agg(p: Prefix) -> Column:
    if p.kind == "sum":
        return F.sum(p.column).alias(f"_b_{p.name}")
    if p.kind == "count":
        return F.count(F.lit(1)).alias(f"_b_{p.name}")
    if p.kind == "max":
        return F.max(p.column).alias(f"_b_{p.name}")
    raise ValueError(f"unknown prefix kind {p.kind}")


def _carry(p: Prefix, w: Window) -> Column:
    prior = F.col(f"_b_{p.name}")
    if p.kind in ("sum", "count"):
        return F.coalesce(F.sum(prior).over(w), F.lit(0)).alias(f"_c_{p.name}")
    return F.max(prior).over(w).alias(f"_c_{p.name}")


def _within(p: Prefix, w: Window) -> Column:
    if p.kind == "sum":
        return F.sum(p.column).over(w)
    if p.kind == "count":
        return F.count(F.lit(1)).over(w)
    return F.max(p.column).over(w)


def _combine(p: Prefix, carry: Column, within: Column) -> Column:
    if p.kind in ("sum", "count"):
        return carry + F.coalesce(within, F.lit(0))
    return F.greatest(carry, within)


def prefix_aggregates(
    df: DataFrame,
    keys: list[str],
    order: list[Column | str],
    bucket: Column,
    prefixes: list[Prefix],
) -> DataFrame:
    """Add one column per :class:`Prefix`, aggregated over earlier rows of the same key.

    ``order`` must be a total order within each key, and ``bucket`` must be
    monotone in it (rows of a lower bucket come first) and fixed: ``df`` is
    read twice, so it should be materialized (see :func:`range_buckets`).
    Null keys form one group each.  Returns ``df``'s columns plus the prefix
    columns.
    """
    # Null order values sort first, so a null bucket goes before all others.
    base = df.withColumn("_bucket", F.coalesce(bucket.cast("bigint"), F.lit(-(2**63))))
    base, key_cols = _null_safe_keys(base, keys)
    # The keys travel as their non-null columns alone and are put together again at the end.
    used = {p.column for p in prefixes} | {o for o in order if isinstance(o, str)}
    whole = {
        key: F.when(~F.col(f"_kn{i}"), F.col(f"_kv{i}")).alias(key)
        for i, key in enumerate(keys) if key not in used and all(isinstance(o, str) for o in order)
    }
    base = base.drop(*whole)

    per_bucket = base.groupBy(*key_cols, "_bucket").agg(*[_bucket_agg(p) for p in prefixes])
    earlier = (
        Window.partitionBy(*key_cols)
        .orderBy("_bucket")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    carry = per_bucket.select(*key_cols, "_bucket", *[_carry(p, earlier) for p in prefixes])

    joined = base.join(carry, [*key_cols, "_bucket"], "inner")
    in_bucket = Window.partitionBy(*key_cols, "_bucket").orderBy(*order)
    outputs = []
    for p in prefixes:
        frame = in_bucket.rowsBetween(
            Window.unboundedPreceding, Window.currentRow if p.inclusive else -1
        )
        outputs.append(_combine(p, F.col(f"_c_{p.name}"), _within(p, frame)).alias(p.name))
    return joined.select(*[whole.get(c, F.col(c)) for c in df.columns], *outputs)


def materialized(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once under the shared checkpoint folder, for steps that read it several times."""
    folder = scratch_dir(df.sparkSession, name)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


TIE = "_tie"
BUCKET = "_bucket"


def bucket_count(
    rows: int,
    spark,
    rows_per_bucket: int = 1_000_000,
    min_buckets: int | None = None,
    max_buckets: int = 20_000,
) -> int:
    """How many buckets for ``rows`` rows: about ``rows_per_bucket`` each.

    At least ``min_buckets`` (default: the cluster's parallelism), so a small
    input still spreads a chain-wide key over every core, while a large one
    keeps buckets big enough that the per-bucket carry tables stay small.
    This is the number of range partitions, at most ``max_buckets`` to keep
    the shuffle's reducer count practical; a larger partition is cut into
    several buckets by :func:`range_buckets`, so buckets never grow.
    """
    floor = min_buckets or spark.sparkContext.defaultParallelism
    return max(1, floor, min(max_buckets, -(-rows // rows_per_bucket)))


def range_buckets(
    df: DataFrame, order: list[str], buckets: int, cache: bool = False
) -> DataFrame:
    """``df`` with each row's place in the order, ``_tie``, and its bucket ``_bucket``.

    ``_tie`` is unique and rises with ``order``, with gaps, so later steps need
    no other column to sort by.
    Buckets are the ranges of a range repartition on ``order`` plus the
    tie-breaker, so they follow the order and hold nearly equal numbers of
    rows whatever the skew of the data: rows equal in ``order`` (copies of
    one record, which are interchangeable) may fall in different buckets.
    The result is written to the shared checkpoint folder and read back, or
    with ``cache`` persisted and counted (the caller unpersists it), so the
    buckets are fixed before anything reads them twice.
    """
    ranged = (
        df.withColumn(TIE, F.monotonically_increasing_id())
        .repartitionByRange(buckets, *[F.col(c) for c in order], F.col(TIE))
        .sortWithinPartitions(*order, TIE)
        .withColumn(TIE, F.monotonically_increasing_id())
        # Ids rise by row within a partition: a bucket is a run of 2**20 sorted rows at most.
        .withColumn(BUCKET, F.shiftright(TIE, 20))
    )
    if cache:
        ranged = ranged.persist()
        ranged.count()
        return ranged
    folder = scratch_dir(df.sparkSession, "range-buckets")
    ranged.write.parquet(folder)
    return df.sparkSession.read.parquet(folder)


def bucketed_prefix_aggregates(
    df: DataFrame,
    keys: list[str],
    order: list[str],
    prefixes: list[Prefix],
    buckets: int,
) -> DataFrame:
    """:func:`prefix_aggregates` over equal-count range buckets of ``order``.

    The bucketed rows are written once (see :func:`range_buckets`).  Returns
    ``df``'s columns, the prefix columns and ``_tie``.
    """
    ranged = range_buckets(df, order, buckets)
    out = prefix_aggregates(ranged, keys, [TIE], F.col(BUCKET), prefixes)
    return out.drop(BUCKET)

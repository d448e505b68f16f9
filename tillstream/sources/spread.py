"""Fit a scan's tasks to the cluster: more for a narrow scan, fewer for very many small files."""

from __future__ import annotations

from pyspark.sql import DataFrame


def spread_narrow_scan(
    df: DataFrame, min_partitions: int | None = None, keys: tuple[str, ...] = ()
) -> DataFrame:
    """Spread ``df`` only when its scan has fewer splits than the cluster has cores.

    A large table arrives in thousands of splits and is returned unchanged (no
    shuffle); a single unsplittable file would otherwise leave one task to
    parse every message.  With ``keys`` (columns that vary from row to row,
    such as a record's partition and offset) rows are hash-partitioned on
    them, which is deterministic without the local sort a round-robin
    repartition needs for the same guarantee.
    """
    target = min_partitions or df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= target:
        return df
    return df.repartition(target, *keys) if keys else df.repartition(target)


TASKS_PER_CORE = 8
SPLITS_PER_TASK = 32


def gather_small_splits(df: DataFrame) -> DataFrame:
    """Let each task of a scan read several splits, up to 32, once every core has its share.

    Spark counts 4 MB for opening a file, so small files fill a split by the
    dozen or fewer, and very many of them would make more tasks, and more
    files where the rows are written, than rows justify.  Nothing is shuffled.
    """
    splits = df.rdd.getNumPartitions()
    return df.coalesce(max(TASKS_PER_CORE * df.sparkSession.sparkContext.defaultParallelism, splits // SPLITS_PER_TASK))

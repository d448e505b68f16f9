"""Intermediate tables in the shared scratch folder.

A table that several later steps read is written once as Parquet, so that a
lost executor costs a re-read and not the whole lineage, and the shuffle files
behind it can go as soon as it is written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstream.session import scratch_dir

SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def stored(frame: DataFrame, name: str) -> DataFrame:
    """Write ``frame`` to a new folder under the shared scratch root and read it back."""
    spark = frame.sparkSession
    path = scratch_dir(spark, name)
    before = spark.conf.get(SHUFFLE_CLEANUP, "false")
    spark.conf.set(SHUFFLE_CLEANUP, "true")
    try:
        frame.write.parquet(path)
    finally:
        spark.conf.set(SHUFFLE_CLEANUP, before)
    return spark.read.schema(frame.schema).parquet(path)


def unused_name(frame: DataFrame, name: str) -> str:
    """``name``, with underscores added until no column of ``frame`` has it in any case."""
    taken = {column.lower() for column in frame.columns}
    while name.lower() in taken:
        name += "_"
    return name


def with_row_keys(frame: DataFrame) -> tuple[DataFrame, str]:
    """The rows with a number that no two share, and that column's name; stored, so that every read gives the same."""
    row = unused_name(frame, "row")
    return stored(frame.withColumn(row, F.monotonically_increasing_id()), "keyed-rows"), row


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """A Parquet table of the data folder."""
    return spark.read.parquet(f"{folder}/{name}.parquet")

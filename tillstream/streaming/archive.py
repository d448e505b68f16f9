"""Keep every record of the invoice topic for good.

A topic drops its old messages; the archive keeps them as Parquet by day, so
the metrics can be rebuilt at any time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillstream.operators.history import utc_day
from tillstream.sinks.folders import read_if_written
from tillstream.streaming.consumer import _trigger

ARCHIVE_SCHEMA = "partition int, offset bigint, timestamp timestamp, topic string, key binary, value binary, day date"


def read_archive(spark: SparkSession, folder: str) -> DataFrame:
    """All archived records with their ``day``, the UTC date of the record time."""
    return read_if_written(spark, folder, ARCHIVE_SCHEMA)


def archive_records(records: DataFrame, folder: str) -> None:
    """Add the records that the archive does not hold yet, by partition and offset.

    A record's copies share its time, so only the days that occur in ``records``
    are compared.  Since stored records are recognised by their position, it does
    not matter which run brought them, or whether a run stopped half-way.
    """
    dated = records.withColumn("day", utc_day(F.col("timestamp")))
    days = [row.day for row in dated.select("day").distinct().collect()]
    stored = read_archive(records.sparkSession, folder).where(F.col("day").isin(days))
    new = dated.dropDuplicates(["partition", "offset"]).join(
        stored.select("partition", "offset"), ["partition", "offset"], "left_anti"
    )
    # Files of a useful size per day, however the batch was split.
    new.hint("rebalance", "day").write.mode("append").partitionBy("day").parquet(folder)


def start_topic_archive(
    records: DataFrame,
    folder: str,
    checkpoint: str,
    available_now: bool = False,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Archive a stream of topic records, read from the earliest offset, under ``folder``.

    The checkpoint lets a restart go on where it stopped; without it the whole
    topic is read again and adds nothing twice.
    """
    writer = records.writeStream.option("checkpointLocation", checkpoint).foreachBatch(
        lambda batch, _: archive_records(batch, folder)
    )
    return _trigger(writer, available_now, processing_time).start()

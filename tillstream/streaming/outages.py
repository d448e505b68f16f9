"""Watch the invoice topic for stores and branches that fall silent.

Each producer's records are kept as stretches of activity: records that follow
one another within the allowed silence form one stretch, and an outage is what
lies between two stretches.  Stretches can be merged in any order, so late and
repeated records, batch boundaries and restarts do not change the outages, and
the table stays as small as the number of outages.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillstream.operators.decode import ACCEPTED, classify_messages
from tillstream.sinks.folders import finished_partitions, read_if_written
from tillstream.sinks.history import replace_batch
from tillstream.streaming.consumer import _trigger

MAX_SILENCE = timedelta(hours=24)
ACTIVITY_SCHEMA = "producer string, active_from timestamp, active_until timestamp"


def _micros(silence: timedelta) -> int:
    return silence // timedelta(microseconds=1)


def _silence(start: Column | str, end: Column | str) -> Column:
    return F.unix_micros(end) - F.unix_micros(start)


def signs_of_life(records: DataFrame) -> DataFrame:
    """Producer and time of every topic record.

    The key names the producer; only records without one are decoded, for their
    store.  The producer is null where neither tells it.
    """
    keyless = F.when(F.col("key").isNull(), F.col("value"))
    decoded = classify_messages(records.withColumn("value", keyless), carry=("key",))
    store = F.when(F.col("outcome") == ACCEPTED, F.col("store"))
    return decoded.select(F.coalesce(F.col("key").cast("string"), store).alias("producer"), "timestamp")


def merged_activity(stretches: DataFrame, max_silence: timedelta) -> DataFrame:
    """Joins stretches of one producer that overlap or lie at most ``max_silence`` apart."""
    by_start = Window.partitionBy("producer").orderBy("active_from", "active_until")
    earlier = F.max("active_until").over(by_start.rowsBetween(Window.unboundedPreceding, -1))
    starts = F.coalesce(_silence(earlier, "active_from") > _micros(max_silence), F.lit(True))
    return (
        stretches.withColumn("starts", starts.cast("int"))
        .withColumn("stretch", F.sum("starts").over(by_start.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
        .groupBy("producer", "stretch")
        .agg(F.min("active_from").alias("active_from"), F.max("active_until").alias("active_until"))
        .drop("stretch")
    )


def activity(records: DataFrame, max_silence: timedelta) -> DataFrame:
    """Stretches of activity of ``records``, not yet merged.

    Records in one interval of the length of ``max_silence`` belong together, so they
    are reduced where they are read; a busy producer sends one row per interval and task.
    """
    interval = F.floor(F.unix_micros("timestamp") / _micros(max_silence))
    seen = signs_of_life(records).groupBy("producer", interval.alias("interval")).agg(
        F.min("timestamp").alias("active_from"), F.max("timestamp").alias("active_until")
    )
    return seen.drop("interval")


def outages(stretches: DataFrame, max_silence: timedelta) -> DataFrame:
    """``producer, silent_from, silent_until`` of every outage; a producer that is still silent has no end."""
    latest = stretches.agg(F.max("active_until")).scalar()
    back = F.lead("active_from").over(Window.partitionBy("producer").orderBy("active_from"))
    ended = F.col("silent_until").isNotNull()
    return (
        stretches.where("producer is not null")
        .select("producer", F.col("active_until").alias("silent_from"), back.alias("silent_until"))
        .where(ended | (_silence("silent_from", latest) > _micros(max_silence)))
    )


def _latest_batch(spark: SparkSession, folder: str, before: int | None = None) -> int | None:
    stored = map(int, finished_partitions(spark, folder, "batch_id"))
    return max((batch for batch in stored if before is None or batch < before), default=None)


def _stored_activity(spark: SparkSession, folder: str, batch_id: int | None) -> DataFrame:
    return read_if_written(spark, f"{folder}/batch_id={-1 if batch_id is None else batch_id}", ACTIVITY_SCHEMA)


def read_outages(spark: SparkSession, folder: str, max_silence: timedelta = MAX_SILENCE) -> DataFrame:
    """The outages known after the last finished batch of :func:`start_outage_watch`."""
    return outages(_stored_activity(spark, folder, _latest_batch(spark, folder)), max_silence)


def start_outage_watch(
    records: DataFrame,
    folder: str,
    checkpoint: str,
    max_silence: timedelta = MAX_SILENCE,
    available_now: bool = False,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Keep the activity table under ``folder`` up to date with a stream of topic records.

    Each batch writes a new version of the table from the version before it, so a
    batch that is delivered again gives the same version.  Merged stretches can't be
    taken apart: to change ``max_silence``, start again with new folders.
    """

    def add(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        known = _stored_activity(spark, folder, _latest_batch(spark, folder, before=batch_id))
        replace_batch(merged_activity(activity(batch, max_silence).unionByName(known), max_silence), folder, batch_id)

    writer = records.writeStream.option("checkpointLocation", checkpoint).foreachBatch(add)
    return _trigger(writer, available_now, processing_time).start()

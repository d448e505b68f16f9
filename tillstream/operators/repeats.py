"""Records that repeat on the invoice topic: double reads and producer retries."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillstream.operators.decode import ACCEPTED, classify_messages

WINDOW_SECONDS = 5.0
# Neighbouring records are sought within stretches of this many windows.
_WINDOWS_PER_STRETCH = 720


def duplicate_record_report(records: DataFrame, window_seconds: float = WINDOW_SECONDS) -> DataFrame:
    """Per producer: records, copies, resends, and the revenue that the repeats add.

    A copy has the partition and offset of another record.  A resend has the key
    and value of a record at most ``window_seconds`` before it; empty and null values
    are never resends.  The producer is the store of an accepted record and the
    key's text of a rejected one.

    Records with one key and value are compared in stretches of time, each
    with the moments just before it that the first records need.  Records of one
    moment are counted before they are shuffled, so neither a value that makes up
    much of the topic nor a burst of copies ends in one task.
    """
    micros = int(window_seconds * 1_000_000)
    once = records.groupBy("partition", "offset").agg(
        F.count("*").alias("reads"), F.min(F.struct("timestamp", "key", "value")).alias("record")
    ).select("partition", "offset", "reads", "record.*")
    position = once.select("partition", "offset", "timestamp", F.struct("key", "value", "reads").alias("sent"), "value")
    decoded = classify_messages(position, carry=("sent",))
    accepted = F.col("outcome") == ACCEPTED
    sent = decoded.select(
        F.when(accepted, F.col("store")).otherwise(F.col("sent.key").cast("string")).alias("producer"),
        F.when(accepted, F.col("total_price")).otherwise(F.lit(0)).alias("price"),
        "sent.*",
        F.unix_micros("timestamp").alias("at"),
    )
    # Equal keys and values have one producer and one price, so they can be grouped along.
    moments = sent.groupBy("key", "value", "producer", "price", "at").agg(
        F.count("*").alias("sends"), F.sum("reads").alias("reads")
    )
    stretch = F.floor(F.col("at") / (micros * _WINDOWS_PER_STRETCH))
    next_stretch = F.floor((F.col("at") + micros) / (micros * _WINDOWS_PER_STRETCH))
    placed = moments.select(
        "*", F.explode(F.sequence(stretch, next_stretch)).alias("stretch"), stretch.alias("own_stretch")
    )
    before = F.lag("at").over(Window.partitionBy("key", "value", "stretch").orderBy("at"))
    follows = F.coalesce(F.col("at") - before <= micros, F.lit(False)).cast("int")
    resends = F.when(F.octet_length("value") > 0, F.col("sends") - 1 + follows).otherwise(0)
    counted = placed.withColumn("resends", resends).where("stretch = own_stretch")
    return counted.groupBy("producer").agg(
        F.sum("reads").alias("records"),
        F.sum(F.col("reads") - F.col("sends")).alias("copies"),
        F.sum(F.coalesce("resends", F.lit(0))).cast("bigint").alias("resends"),
        F.sum(F.col("price") * (F.col("reads") - F.col("sends") + F.coalesce("resends", F.lit(0))).cast("decimal(19,0)"))
        .cast("double").alias("repeated_revenue"),
    )

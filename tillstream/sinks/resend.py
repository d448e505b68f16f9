"""Send repaired invoice messages again, each record once over all runs.

New repairs are appended to an outbox table, which is compared by record
position.  A stream with a checkpoint carries the outbox to the topic, so a run that
stops half-way is finished by the next one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillstream.sinks.folders import read_if_written

OUTBOX_SCHEMA = "partition int, offset bigint, key binary, value string"


def queue_repaired(repairs: DataFrame, outbox: str) -> None:
    """Append the repaired messages whose record (partition and offset) the outbox does not hold yet."""
    queued = read_if_written(repairs.sparkSession, outbox, OUTBOX_SCHEMA).select("partition", "offset")
    new = repairs.where("repaired").select("partition", "offset", "key", F.col("message").alias("value"))
    new.dropDuplicates(["partition", "offset"]).join(queued, ["partition", "offset"], "left_anti").write.mode("append").parquet(outbox)


def outbox_messages(spark: SparkSession, outbox: str) -> DataFrame:
    """The outbox as a stream of ``key, value``, for :func:`tillstream.sinks.topic.start_publishing_to_kafka`."""
    return spark.readStream.schema(OUTBOX_SCHEMA).parquet(outbox).select("key", "value")


def start_sending_to_folder(messages: DataFrame, folder: str, checkpoint: str) -> StreamingQuery:
    """Write all messages that wait in the outbox to a Parquet folder, each once, and stop."""
    return (
        messages.writeStream.format("parquet").option("path", folder).option("checkpointLocation", checkpoint)
        .trigger(availableNow=True).start()
    )

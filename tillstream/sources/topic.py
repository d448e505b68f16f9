"""The invoice topic as a DataFrame, in batch or as a stream.

In production the topic is Kafka: records are read from the earliest offset
with Spark's Kafka source.  A dump of the topic in Kafka's record schema
(``key, value, topic, partition, offset, timestamp``) stored as Parquet reads
the same way, which is how jobs are run against archived traffic.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstream.schemas import TOPIC_RECORD

INVOICE_TOPIC = "InvoiceTopic"


def kafka_options(
    bootstrap_servers: str,
    topic: str = INVOICE_TOPIC,
    min_partitions: int | None = None,
    **extra: str,
) -> dict:
    """Source options: subscribe to ``topic`` from the earliest offset.

    ``min_partitions`` splits topic partitions into at least that many Spark
    tasks, so a topic with few partitions still decodes on every core.
    """
    options = {
        "kafka.bootstrap.servers": bootstrap_servers,
        "subscribe": topic,
        "startingOffsets": "earliest",
        "failOnDataLoss": "true",
        **extra,
    }
    if min_partitions:
        options["minPartitions"] = str(min_partitions)
    return options


def topic_records(
    spark: SparkSession,
    dump_path: str | None = None,
    kafka: dict | None = None,
    streaming: bool = False,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """All records of the invoice topic, repeated records included.

    Pass either ``kafka`` (options from :func:`kafka_options`) or the path of
    a Parquet dump.  With ``streaming`` the records arrive as a stream; a dump
    folder then feeds all its files in one micro-batch, or
    ``max_files_per_trigger`` of them at a time.
    """
    if (dump_path is None) == (kafka is None):
        raise ValueError("give exactly one of dump_path or kafka")
    if kafka is not None:
        reader = spark.readStream if streaming else spark.read
        if not streaming:
            kafka = {**kafka, "endingOffsets": kafka.get("endingOffsets", "latest")}
        return reader.format("kafka").options(**kafka).load()
    if streaming:
        reader = spark.readStream.schema(TOPIC_RECORD)
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
        return reader.parquet(_watchable(spark, dump_path))
    return spark.read.schema(TOPIC_RECORD).parquet(dump_path)


def partition_count(records: DataFrame) -> int:
    """Number of topic partitions that the records of a dump come from."""
    return records.select("partition").distinct().count()


def _watchable(spark: SparkSession, path: str) -> str:
    """A path a file stream can watch.

    The file source watches a folder or a glob; a dump that is one file is
    watched through a glob that matches only that file.
    """
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(hpath) and fs.getFileStatus(hpath).isFile():
        return f"{path[:-1]}[{path[-1]}]"
    return path


def invoice_topic_text(records: DataFrame) -> DataFrame:
    """Keep each record's value as UTF-8 text, with its position; drop the key.

    A null value stays null and an empty value stays empty.
    """
    return records.select(
        F.col("value").cast("string").alias("value"),
        F.col("partition").cast("int").alias("partition"),
        F.col("offset").cast("bigint").alias("offset"),
        F.col("timestamp").cast("timestamp").alias("timestamp"),
    )


# Reference SQL (DuckDB): topic records as text with their position.
READ_INVOICE_TOPIC_SQL = """
SELECT decode(value) AS value, "partition", "offset", "timestamp" FROM invoice_messages
"""

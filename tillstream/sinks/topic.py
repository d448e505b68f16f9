"""Publish encoded invoice lines to the invoice topic.

With Kafka options the lines go to the broker through Spark's Kafka sink
(batch or streaming); the broker assigns partitions and offsets.  Without
a broker, a topic folder stores records in Kafka's record schema as Parquet:
records with the same key go to the same partition (a hash of the key), and
unkeyed records stick to a partition per writing task, as Kafka's sticky
partitioner does.  Offsets rise within each partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstream.schemas import TOPIC_RECORD


def _producer_options(kafka: dict) -> dict:
    """The client settings of a Kafka options dict (source-only options dropped)."""
    return {k: v for k, v in kafka.items() if k.startswith("kafka.")}


def publish_to_kafka(encoded: DataFrame, kafka: dict, topic: str) -> None:
    """Write ``key, value`` rows to a Kafka topic, one record per row."""
    (
        encoded.select("key", F.col("value").cast("binary").alias("value"))
        .write.format("kafka")
        .options(**_producer_options(kafka))
        .option("topic", topic)
        .save()
    )


def start_publishing_to_kafka(encoded: DataFrame, kafka: dict, topic: str, checkpoint: str):
    """Publish a stream of ``key, value`` rows to a Kafka topic as they arrive."""
    return (
        encoded.select("key", F.col("value").cast("binary").alias("value"))
        .writeStream.format("kafka")
        .options(**_producer_options(kafka))
        .option("topic", topic)
        .option("checkpointLocation", checkpoint)
        .start()
    )


def publish_to_folder(encoded: DataFrame, folder: str, topic: str, partitions: int = 2) -> None:
    """Append ``key, value`` rows as records of a topic stored in ``folder``.

    Offsets continue after the folder's highest offset.  Within this write an
    offset is the row's ``monotonically_increasing_id`` -- unique and rising
    per partition, with gaps between writing tasks, as Kafka offsets may have.
    """
    spark = encoded.sparkSession
    base = _next_offset(spark, folder)
    partition = F.when(
        F.col("key").isNotNull(), F.pmod(F.xxhash64(F.col("key")), F.lit(partitions))
    ).otherwise(F.pmod(F.spark_partition_id(), F.lit(partitions)))
    records = encoded.select(
        F.col("key").cast("binary").alias("key"),
        F.col("value").cast("binary").alias("value"),
        F.lit(topic).alias("topic"),
        partition.cast("int").alias("partition"),
        (F.lit(base) + F.monotonically_increasing_id()).cast("bigint").alias("offset"),
        F.current_timestamp().alias("timestamp"),
    )
    records.write.mode("append").parquet(folder)


def _next_offset(spark: SparkSession, folder: str) -> int:
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    if not path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(path):
        return 0
    top = spark.read.schema(TOPIC_RECORD).parquet(folder).agg(F.max("offset")).first()[0]
    return 0 if top is None else top + 1


def read_topic_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Records of a topic folder: ``key, value, topic, partition, offset, timestamp``."""
    return spark.read.schema(TOPIC_RECORD).parquet(folder)

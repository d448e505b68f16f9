"""Producer loads: flatten store export files and publish them as invoice messages.

A single-store load reads the flagship stores' files (HN, HCM) and sends
unkeyed store messages carrying the sale time; a branch load reads every
branch file in one job and sends messages keyed by branch id, carrying the
send time.  Both report how many lines each source sent.  The files are read
and parsed once, into a table of the lines that were sent; nothing is shuffled
until the small per-source count.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstream.operators import encode, flatten
from tillstream.operators.running import materialized
from tillstream.sinks import topic as topic_sink
from tillstream.sources.topic import INVOICE_TOPIC


def _publish(encoded: DataFrame, topic: str, kafka: dict | None, topic_folder: str | None) -> None:
    if kafka is not None:
        topic_sink.publish_to_kafka(encoded, kafka, topic)
    elif topic_folder is not None:
        topic_sink.publish_to_folder(encoded, topic_folder, topic)
    else:
        raise ValueError("give kafka options or a topic folder")


def store_file_load(
    transactions: DataFrame,
    store: str | None = None,
    topic: str = INVOICE_TOPIC,
    kafka: dict | None = None,
    topic_folder: str | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Publish the store files' lines unkeyed; returns (lines sent, lines per store)."""
    lines = materialized(flatten.store_lines(transactions, store), "store-lines")
    _publish(encode.encode_store_lines(lines), topic, kafka, topic_folder)
    report = lines.groupBy("store").agg(F.count(F.lit(1)).alias("lines"))
    return lines, report


def branch_file_load(
    transactions: DataFrame,
    clock: Column | None = None,
    branch_id: str | None = None,
    topic: str = INVOICE_TOPIC,
    kafka: dict | None = None,
    topic_folder: str | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Publish every branch file's lines keyed by branch; returns (lines, lines per branch)."""
    lines = materialized(flatten.branch_lines(transactions, clock, branch_id), "branch-lines")
    _publish(encode.encode_branch_lines(lines), topic, kafka, topic_folder)
    report = lines.groupBy("branch").agg(F.count(F.lit(1)).alias("lines"))
    return lines, report

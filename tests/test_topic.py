from __future__ import annotations

import pytest

from tillstream.sources.topic import INVOICE_TOPIC, invoice_topic_text, kafka_options, topic_records


def test_kafka_options_read_from_earliest():
    opts = kafka_options("broker:9092")
    assert opts["subscribe"] == INVOICE_TOPIC
    assert opts["startingOffsets"] == "earliest"
    assert opts["kafka.bootstrap.servers"] == "broker:9092"


def test_exactly_one_source(spark):
    with pytest.raises(ValueError):
        topic_records(spark)
    with pytest.raises(ValueError):
        topic_records(spark, dump_path="/x", kafka=kafka_options("b:1"))


def test_value_as_text_keeps_null_and_empty(spark):
    # Made-up records: a JSON value, an empty value and a tombstone.
    rows = [(b"7", b'{"Branch":"7"}', INVOICE_TOPIC, 0, 0, None), (None, b"", INVOICE_TOPIC, 1, 5, None),
            (b"7", None, INVOICE_TOPIC, 0, 1, None)]
    df = spark.createDataFrame(rows, "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp")
    out = invoice_topic_text(df)
    assert out.columns == ["value", "partition", "offset", "timestamp"]
    assert [r.value for r in out.orderBy("partition", "offset").collect()] == ['{"Branch":"7"}', None, ""]


def test_stream_over_a_single_dump_file(spark, sf01):
    import os

    stream = topic_records(spark, dump_path=os.path.join(sf01, "invoice_messages.parquet"), streaming=True)
    assert stream.isStreaming


def test_topic_text_matches_reference_sql(spark, sf01, odd):
    from oracle import duckdb_rows, spark_rows

    from tillstream.sources.tables import read_table
    from tillstream.sources.topic import READ_INVOICE_TOPIC_SQL

    for root in (sf01, odd):
        got = spark_rows(invoice_topic_text(read_table(spark, root, "invoice_messages")))
        assert got == duckdb_rows(root, READ_INVOICE_TOPIC_SQL)


def test_publish_options_keep_only_client_settings():
    from tillstream.sinks.topic import _producer_options

    opts = _producer_options(kafka_options("broker:9092", min_partitions=8))
    assert opts == {"kafka.bootstrap.servers": "broker:9092"}

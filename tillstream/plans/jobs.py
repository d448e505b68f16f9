"""Batch jobs over a folder of the invoice data's Parquet tables.

Each job takes ``(spark, root)`` -- ``root`` holds ``invoice_messages``,
``store_transactions``, ``source_files``, ``metric_updates`` and the four history
tables -- and returns a DataFrame.  Jobs that write (histories, feed, topic) write under a
fresh folder of the session's shared checkpoint root and return what they
read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstream import session
from tillstream.operators import decode, derive, encode, flatten, forecast, history, metrics, repair, repeats, sales_reports
from tillstream.operators.running import bucket_count, materialized
from tillstream.plans import consumer
from tillstream.sinks import history as history_sink
from tillstream.sinks import resend
from tillstream.sinks import topic as topic_sink
from tillstream.sinks.quarantine import write_quarantine, write_quarantine_batch
from tillstream.sources.spread import spread_narrow_scan
from tillstream.sources.tables import read_table, table_path
from tillstream.sources.topic import INVOICE_TOPIC, invoice_topic_text, topic_records


def messages(spark: SparkSession, root: str) -> DataFrame:
    """Every record of the invoice topic dump, spread for parsing when narrow."""
    return spread_narrow_scan(
        topic_records(spark, dump_path=table_path(root, "invoice_messages")),
        keys=("partition", "offset"),
    )


def accepted_lines(spark: SparkSession, root: str) -> DataFrame:
    """Accepted invoice lines of the topic (branch messages accepted)."""
    return decode.decode_invoices(messages(spark, root))


def arrival_buckets(spark: SparkSession, root: str, rows_per_record: int = 1) -> int:
    """Bucket count for running sums, from the topic's record count alone."""
    return consumer.arrival_buckets(
        topic_records(spark, dump_path=table_path(root, "invoice_messages")), rows_per_record
    )


def transactions(spark: SparkSession, root: str) -> DataFrame:
    """The stores' transactions table."""
    return read_table(spark, root, "store_transactions")


# --- topic and decoding -------------------------------------------------------


def read_invoice_topic(spark: SparkSession, root: str) -> DataFrame:
    """Each topic record's value as text with its position; the key is dropped."""
    return invoice_topic_text(topic_records(spark, dump_path=table_path(root, "invoice_messages")))


def decode_invoices(spark: SparkSession, root: str) -> DataFrame:
    """Typed invoice lines of every decodable message."""
    return accepted_lines(spark, root)


def rejected_invoices(spark: SparkSession, root: str) -> DataFrame:
    """Messages that fail to decode, with payload and reason, written to a quarantine table."""
    rejected = decode.rejected_invoices(messages(spark, root))
    folder = session.scratch_dir(spark, "quarantine")
    write_quarantine(rejected, folder)
    return spark.read.parquet(folder)


def recover_rejected_invoices(spark: SparkSession, root: str, work: str | None = None) -> DataFrame:
    """Repair rejected messages that are wrong only in form, and send them again.

    ``work`` keeps what was sent: a later run with the same folder sends only new repairs.
    Messages that can't be repaired are written to the run's quarantine table.
    """
    work = work or session.scratch_dir(spark, "repairs")
    repairs = materialized(repair.repaired_invoices(messages(spark, root)), "repaired-messages")
    write_quarantine(
        repairs.where("not repaired").select("payload", "reason", *decode.POSITION_COLUMNS), session.scratch_dir(spark, "quarantine")
    )
    resend.queue_repaired(repairs, f"{work}/outbox")
    waiting = resend.outbox_messages(spark, f"{work}/outbox")
    resend.start_sending_to_folder(waiting, f"{work}/sent", f"{work}/checkpoint").awaitTermination()
    return repairs.drop("key", "payload", "message")


def rejection_summary(spark: SparkSession, root: str) -> DataFrame:
    """Messages per decode outcome (four rows)."""
    return decode.rejection_summary(messages(spark, root))


# --- current metrics ----------------------------------------------------------


def total_revenue(spark: SparkSession, root: str) -> DataFrame:
    """Chain revenue over the accepted lines of the topic."""
    return metrics.total_revenue(accepted_lines(spark, root))


def total_quantity(spark: SparkSession, root: str) -> DataFrame:
    """Chain units sold over the accepted lines of the topic."""
    return metrics.total_quantity(accepted_lines(spark, root))


def product_revenue(spark: SparkSession, root: str) -> DataFrame:
    """Revenue per product over the accepted lines of the topic."""
    return metrics.product_revenue(accepted_lines(spark, root))


def store_revenue(spark: SparkSession, root: str) -> DataFrame:
    """Revenue per store or branch over the accepted lines of the topic."""
    return metrics.store_revenue(accepted_lines(spark, root))


def hourly_store_revenue(spark: SparkSession, root: str) -> DataFrame:
    """Revenue per store and hour of sale, for the intraday chart."""
    return sales_reports.hourly_store_revenue(decode.lines_with_store_field(messages(spark, root)))


def product_units_by_store(spark: SparkSession, root: str) -> DataFrame:
    """Units of each product sold by each store, to plan stock."""
    return sales_reports.product_units_by_store(accepted_lines(spark, root))


def duplicate_record_report(spark: SparkSession, root: str, window_seconds: float = repeats.WINDOW_SECONDS) -> DataFrame:
    """Per producer: records repeated on the topic and the revenue they add."""
    return repeats.duplicate_record_report(
        topic_records(spark, dump_path=table_path(root, "invoice_messages")), window_seconds
    )


def store_demand_forecast(spark: SparkSession, root: str) -> DataFrame:
    """Units of each product that each store will sell in the next 28 days, with a backtest."""
    return forecast.store_demand_forecast(materialized(forecast.daily_units(accepted_lines(spark, root)), "daily-units"))


def late_line_report(spark: SparkSession, root: str) -> DataFrame:
    """Lines per store that arrive long after their sale; the late lines form a table of their own.

    Lines are decoded once and written in two partitions; ``late=true`` holds the late ones.
    """
    folder = session.scratch_dir(spark, "line-delays")
    delayed = sales_reports.with_delay(decode.lines_with_store_field(messages(spark, root)))
    delayed.write.partitionBy("late").parquet(folder)
    return sales_reports.late_line_report(spark.read.schema(delayed.schema).parquet(folder))


def store_revenue_share(spark: SparkSession, root: str) -> DataFrame:
    """Each store's revenue and share of the chain's revenue."""
    return metrics.store_revenue_share(accepted_lines(spark, root))


def top_products_by_revenue(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """The ``k`` products with the highest revenue."""
    return metrics.top_products_by_revenue(accepted_lines(spark, root), k)


def metrics_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """One row checking metrics and quarantine against the topic."""
    return consumer.metrics_reconciliation(messages(spark, root))


# --- histories from the topic -------------------------------------------------


def running_total_revenue(spark: SparkSession, root: str) -> DataFrame:
    """Chain revenue after each accepted line, in arrival order."""
    return consumer.running_total_revenue(accepted_lines(spark, root), buckets=arrival_buckets(spark, root))


def running_total_quantity(spark: SparkSession, root: str) -> DataFrame:
    """Chain units after each accepted line, in arrival order."""
    return consumer.running_total_quantity(accepted_lines(spark, root), buckets=arrival_buckets(spark, root))


def running_product_revenue(spark: SparkSession, root: str) -> DataFrame:
    """Each product's revenue after each of its lines."""
    return consumer.running_product_revenue(accepted_lines(spark, root), buckets=arrival_buckets(spark, root))


def running_store_revenue(spark: SparkSession, root: str) -> DataFrame:
    """Each store's revenue after each of its lines."""
    return consumer.running_store_revenue(accepted_lines(spark, root), buckets=arrival_buckets(spark, root))


def rebuild_metric_history(
    spark: SparkSession, root: str, output: str, batch_id: int = 0
) -> DataFrame:
    """Decode the whole topic, quarantine rejects, rebuild the four history tables.

    Messages are classified once; the accepted lines' history rows are staged
    in a fresh folder and written to the four tables under ``output``, each
    partitioned by ``batch_id``.  Rerunning with the same batch id replaces
    that batch's rows instead of appending to them.
    """
    classified = decode.classify_messages(messages(spark, root))
    staged = session.scratch_dir(spark, "backfill-staging")
    # Accepted messages are kept as typed lines; only rejects keep their text.
    classified.withColumn(
        "payload", F.when(F.col("outcome") != decode.ACCEPTED, F.col("payload"))
    ).write.parquet(staged)
    accepted, rejected = decode.split_outcomes(spark.read.parquet(staged))
    write_quarantine_batch(rejected, f"{output}/quarantine", batch_id)
    rows = consumer.metric_history(
        accepted, buckets=arrival_buckets(spark, root)
    ).select("metric", "key", "seq", "value")
    rows.write.parquet(f"{staged}-history")
    stored = spark.read.parquet(f"{staged}-history")
    history_sink.write_parquet_history(stored, output, batch_id, F.current_timestamp())
    return stored


def metric_history_backfill(spark: SparkSession, root: str) -> DataFrame:
    """The four metric histories rebuilt in batch: ``metric, key, seq, value``."""
    output = session.scratch_dir(spark, "history-backfill")
    rebuild_metric_history(spark, root, output)
    return history_sink.read_parquet_history(spark, output).select("metric", "key", "seq", "value")


def write_metric_history(spark: SparkSession, root: str) -> DataFrame:
    """History rows written to four Parquet tables with their write time.

    The rows are delivered as one batch (id 0) and the batch is written twice
    to show that a replay adds nothing; the tables are read back.
    """
    rows = metric_updates(spark, root)
    output = session.scratch_dir(spark, "history")
    staged = f"{output}/_batch_rows"
    rows.write.parquet(staged)
    batch = spark.read.parquet(staged)
    history_sink.write_parquet_history(batch, output, batch_id=0)
    history_sink.write_parquet_history(batch, output, batch_id=0)
    return history_sink.read_parquet_history(spark, output)


def metric_updates(spark: SparkSession, root: str) -> DataFrame:
    """History rows ``metric, key, seq, value`` of the whole topic, decoded once."""
    lines = accepted_lines(spark, root).select(*metrics.METRIC_INPUTS, *consumer.ARRIVAL_ORDER)
    return consumer.metric_history(
        materialized(lines, "history-lines"), buckets=arrival_buckets(spark, root)
    ).select("metric", "key", "seq", "value")


def format_metric_updates(spark: SparkSession, root: str) -> DataFrame:
    """Each history row with its feed message and timestamped line."""
    return derive.format_metric_updates(metric_updates(spark, root))


def with_write_time(spark: SparkSession, root: str) -> DataFrame:
    """Each history row stamped with the time it is stored."""
    return derive.with_write_time(metric_updates(spark, root))


def write_metric_feed(spark: SparkSession, root: str) -> DataFrame:
    """Each history row rendered as a feed line and written to a text folder."""
    # The figures and their write time are stored; their texts, several times as large, are rendered from them.
    figures = materialized(derive.with_write_time(metric_updates(spark, root), name="written_at"), "feed-figures")
    lines = derive.format_metric_updates(figures, F.col("written_at")).select(
        "metric", "key", "seq", "message", "line"
    )
    lines.select("line").write.text(session.scratch_dir(spark, "feed"))
    return lines


# --- the stores' files --------------------------------------------------------


def explode_items(spark: SparkSession, root: str) -> DataFrame:
    """One row per item of the stores' transactions."""
    return flatten.explode_items(transactions(spark, root))


def store_invoice_lines(spark: SparkSession, root: str) -> DataFrame:
    """Store-message lines of the flagship stores' files."""
    return flatten.store_invoice_lines(transactions(spark, root))


def branch_invoice_lines(spark: SparkSession, root: str) -> DataFrame:
    """Branch-message lines of the branch files, stamped with the current time."""
    return flatten.branch_invoice_lines(transactions(spark, root))


def union_sources(spark: SparkSession, root: str) -> DataFrame:
    """Store and branch lines together, as all producers feed one topic."""
    return flatten.union_sources(transactions(spark, root))


def lines_per_source(spark: SparkSession, root: str) -> DataFrame:
    """Lines each listed file sends (0 for files without items)."""
    return flatten.lines_per_source(transactions(spark, root), read_table(spark, root, "source_files"))


def encode_invoices(spark: SparkSession, root: str) -> DataFrame:
    """Every line of every producer as a topic message (key and JSON value)."""
    return encode.encode_invoices(flatten.union_sources(transactions(spark, root)))


def publish_invoices(spark: SparkSession, root: str, topic: str = INVOICE_TOPIC) -> DataFrame:
    """Encoded lines written to a topic folder and read back as records."""
    encoded = encode.encode_invoices(flatten.union_sources(transactions(spark, root)))
    folder = session.scratch_dir(spark, "topic")
    topic_sink.publish_to_folder(encoded, folder, topic)
    return topic_sink.read_topic_folder(spark, folder).select(
        "key", "value", "topic", "partition", "offset"
    )


def with_line_total(spark: SparkSession, root: str) -> DataFrame:
    """Every item of the stores' files with its line total."""
    return derive.with_line_total(flatten.explode_items(transactions(spark, root)))


def with_branch_id(spark: SparkSession, root: str) -> DataFrame:
    """Every transaction tagged with the source id of its file."""
    return derive.with_branch_id(transactions(spark, root))


def file_invoice_lines(spark: SparkSession, root: str) -> DataFrame:
    """Invoice lines straight from the stores' files."""
    return flatten.file_invoice_lines(transactions(spark, root))


def file_metrics(spark: SparkSession, root: str) -> DataFrame:
    """The four current metrics computed from the stores' files."""
    return metrics.current_figures(flatten.file_invoice_lines(transactions(spark, root)))


def load_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Lines sent per source against lines accepted from the topic."""
    return consumer.load_reconciliation(
        transactions(spark, root), read_table(spark, root, "source_files"), messages(spark, root)
    )


# --- dashboards over the stored histories -------------------------------------


def latest_chain_totals(spark: SparkSession, root: str) -> DataFrame:
    """Current chain revenue and units from the history tables."""
    return history.latest_chain_totals(
        read_table(spark, root, "revenue_history"), read_table(spark, root, "quantity_history")
    )


def latest_product_revenue(spark: SparkSession, root: str) -> DataFrame:
    """Each product's current revenue from its history."""
    return history.latest_product_revenue(read_table(spark, root, "product_revenue_history"))


def latest_store_revenue(spark: SparkSession, root: str) -> DataFrame:
    """Each store's current revenue from its history."""
    return history.latest_store_revenue(read_table(spark, root, "store_revenue_history"))


def store_revenue_timeline(spark: SparkSession, root: str) -> DataFrame:
    """Each store's revenue at the end of every day with updates."""
    return history.store_revenue_timeline(read_table(spark, root, "store_revenue_history"))


def product_revenue_timeline(spark: SparkSession, root: str) -> DataFrame:
    """Each product's revenue at the end of every day with updates."""
    return history.product_revenue_timeline(read_table(spark, root, "product_revenue_history"))


def chain_totals_timeline(spark: SparkSession, root: str) -> DataFrame:
    """Chain revenue and units at the end of every day with updates."""
    return history.chain_totals_timeline(
        read_table(spark, root, "revenue_history"), read_table(spark, root, "quantity_history")
    )


def history_replay_cleanup(spark: SparkSession, root: str) -> DataFrame:
    """The metric histories without the updates that restarts replayed, written as one table per metric."""
    updates = read_table(spark, root, "metric_updates")
    output = session.scratch_dir(spark, "clean-history")
    cleaned = history.without_replays(updates, bucket_count(updates.count(), spark))
    cleaned.write.partitionBy("metric").parquet(output)
    return spark.read.schema(cleaned.schema).parquet(output).select(*cleaned.columns)

"""Repeated records, the topic archive and demand forecasts."""

from __future__ import annotations

from collections import Counter, defaultdict
from datetime import datetime, timedelta
from decimal import Decimal

import pytest
from brute_force import decode

from tillstream.operators.forecast import PERIOD_DAYS, daily_units, store_demand_forecast
from tillstream.operators.repeats import duplicate_record_report
from tillstream.schemas import TOPIC_RECORD
from tillstream.sources.tables import read_table
from tillstream.streaming.archive import archive_records, read_archive, start_topic_archive

START = datetime(2025, 1, 1)


def _report(records, window=5.0):
    """The report by plain Python over all records."""
    total = defaultdict(lambda: [0, 0, 0, Decimal(0)])
    seen, groups = set(), defaultdict(list)
    for r in records:
        outcome, line = decode(None if r.value is None else bytes(r.value).decode())
        producer = line["store"] if outcome == "accepted" else (None if r.key is None else bytes(r.key).decode())
        price = line["total_price"] if outcome == "accepted" else 0
        total[producer][0] += 1
        if (r.partition, r.offset) in seen:
            total[producer][1] += 1
            total[producer][3] += price
            continue
        seen.add((r.partition, r.offset))
        if r.value:
            groups[r.key and bytes(r.key), bytes(r.value)].append((r.timestamp, producer, price))
    for sent in groups.values():
        sent.sort(key=lambda x: x[0])
        for before, (at, producer, price) in zip(sent, sent[1:], strict=False):
            if (at - before[0]).total_seconds() <= window:
                total[producer][2] += 1
                total[producer][3] += price
    return sorted(((p, n, c, r, float(x)) for p, (n, c, r, x) in total.items()), key=repr)


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


@pytest.mark.parametrize("folder", ["sf01", "odd"])
def test_repeats_match_brute_force(spark, request, folder):
    records = read_table(spark, request.getfixturevalue(folder), "invoice_messages")
    assert _rows(duplicate_record_report(records)) == _report(records.collect())


def test_one_value_in_most_records(spark):
    # Made-up retries of one sale over two hours, at uneven gaps that also cross hours, and single empty values.
    value = b'{"Store":"HN","TotalPrice":2.5}'
    gaps = [0, 1, 5, 5.000001, 4.999999, 0, 0, 900] * 40
    rows, at = [], START
    for n, gap in enumerate(gaps):
        at += timedelta(seconds=gap)
        rows.append((None, value, "t", n % 3, n, at))
    rows += [(b"7", b"", "t", 5, 1, START), (b"7", b"", "t", 5, 2, START), (b"7", None, "t", 5, 3, START), rows[4], rows[4]]
    records = spark.createDataFrame(rows, TOPIC_RECORD)
    for window in (5.0, 0.5):
        assert _rows(duplicate_record_report(records, window)) == _report(records.collect(), window)


def test_archive_keeps_every_position_once(spark, workdir, odd):
    records = read_table(spark, odd, "invoice_messages")
    archive = f"{workdir}/archive"
    half = records.where("offset % 2 = 0")
    archive_records(half, archive)
    archive_records(half, archive)  # the same batch delivered again
    archive_records(records, archive)
    rows = [tuple(r) for r in read_archive(spark, archive).collect()]
    want = {(r.partition, r.offset): (r.partition, r.offset, r.timestamp, r.topic, r.key, r.value, r.timestamp.date()) for r in
            records.collect()}
    assert Counter(map(repr, rows)) == Counter(map(repr, want.values()))


def test_archive_resumes_and_keeps_expired_records(spark, workdir):
    def record(offset, day):
        return None, b"\xff\x00", "t", 0, offset, START + timedelta(days=day)

    topic, archive = f"{workdir}/topic", f"{workdir}/archive"
    spark.createDataFrame([record(1, 0), record(2, 0)], TOPIC_RECORD).write.parquet(topic)

    def run(folder, checkpoint):
        stream = spark.readStream.schema(TOPIC_RECORD).parquet(folder)
        start_topic_archive(stream, archive, f"{workdir}/{checkpoint}", available_now=True).awaitTermination()
        return sorted(r.offset for r in read_archive(spark, archive).collect())

    assert run(topic, "one") == [1, 2]
    spark.createDataFrame([record(2, 0), record(3, 40)], TOPIC_RECORD).write.mode("append").parquet(topic)
    assert run(topic, "one") == [1, 2, 3]
    # A topic that has lost its first record, read again from the start.
    spark.createDataFrame([record(2, 0), record(3, 40), record(4, 41)], TOPIC_RECORD).write.parquet(f"{workdir}/later")
    assert run(f"{workdir}/later", "two") == [1, 2, 3, 4]


LINE = "product_id string, store string, quantity int, timestamp timestamp"


def test_forecast_beats_repeating_the_last_month(spark, sf01):
    from tillstream.operators.decode import decode_invoices

    daily = daily_units(decode_invoices(read_table(spark, sf01, "invoice_messages"))).cache()
    last = daily.agg({"day": "max"}).first()[0]
    before = {
        (r.product_id, r.store_name): r.units
        for r in daily.where(daily.day.between(last - timedelta(days=2 * PERIOD_DAYS - 1), last - timedelta(days=PERIOD_DAYS)))
        .groupBy("product_id", "store_name").sum("units").toDF("product_id", "store_name", "units").collect()
    }
    rows = [r for r in store_demand_forecast(daily).collect() if r.backtest_units is not None]
    error = sum((r.backtest_units - r.actual_units) ** 2 for r in rows)
    repeated = sum((before.get((r.product_id, r.store_name), 0) - r.actual_units) ** 2 for r in rows)
    assert error <= 0.6 * repeated


def test_backtest_ignores_the_test_period(spark):
    # Made-up sales: one product sold before and in the last 28 days, one only in them, one only returned.
    def line(product, quantity, day):
        return product, "HN", quantity, START + timedelta(days=day)

    early = [line("P1", 10, 0), line("P1", 4, 30), line("P3", -2, 5)]
    late = [line("P2", 7, 99), line("P1", 3, 80)]

    def forecast(rows):
        return {r.product_id: r for r in store_demand_forecast(daily_units(spark.createDataFrame(rows, LINE))).collect()}

    one, two = forecast([*early, *late]), forecast([*early, *late, line("P1", 500, 90)])
    assert one["P1"].backtest_units == two["P1"].backtest_units and two["P1"].actual_units == 503
    assert one["P2"].backtest_units is None and one["P2"].actual_units == 7 and one["P3"].actual_units == 0
    assert all(r.forecast_units >= 0 for r in one.values())
    assert forecast([line(None, 1, 0)]) == {}
    assert forecast(late[:1])["P2"].forecast_units > 0

"""Store reports against plain Python over the same messages."""

from __future__ import annotations

import json
from collections import defaultdict
from datetime import datetime, timedelta
from decimal import Decimal

import pytest
from brute_force import decode

from tillstream.plans import jobs
from tillstream.sources.tables import read_table


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder_and_lines(request, spark, data_root):
    """Accepted lines with arrival time in store time and the field that named the store."""
    folder = f"{data_root}/{request.param}"
    rows = read_table(spark, folder, "invoice_messages").selectExpr("value", "unix_micros(timestamp) as at").collect()
    lines = []
    for row in rows:
        text = row.value.decode() if row.value is not None else None
        outcome, line = decode(text)
        if outcome == "accepted":
            message = json.JSONDecoder().raw_decode(text.strip())[0]
            named_by = next((f for f in ("Store", "Branch") if message.get(f) is not None), None)
            arrival = datetime(1970, 1, 1) + timedelta(microseconds=row["at"], hours=7)
            lines.append((line, named_by, arrival))
    return folder, lines


def test_hourly_store_revenue(spark, folder_and_lines):
    folder, lines = folder_and_lines
    want = defaultdict(Decimal)
    for line, named_by, _ in lines:
        sold = line["transaction_time"]
        if sold is not None:
            sold = (sold + timedelta(hours=7 * (named_by == "Branch"))).replace(minute=0, second=0, microsecond=0)
        want[line["store"], sold] += line["total_price"]
    got = {(r.store_name, r.hour): r.total_revenue for r in jobs.hourly_store_revenue(spark, folder).collect()}
    assert got == {key: float(total) for key, total in want.items()}


def test_product_units_by_store(spark, folder_and_lines):
    folder, lines = folder_and_lines
    want = defaultdict(int)
    for line, _, _ in lines:
        want[line["product_id"], line["store"]] += line["quantity"]
    got = {(r.product_id, r.store_name): r.units for r in jobs.product_units_by_store(spark, folder).collect()}
    assert got == want


def test_late_line_report(spark, folder_and_lines):
    folder, lines = folder_and_lines
    want = defaultdict(lambda: [0, 0, Decimal(0), None])
    for line, named_by, arrival in lines:
        if named_by == "Store" and line["transaction_time"] is not None:
            row = want[line["store"]]
            row[0] += 1
            delay = arrival - line["transaction_time"]
            if delay > timedelta(hours=24):
                row[1] += 1
                row[2] += line["total_price"]
                row[3] = max(row[3] or 0, delay // timedelta(hours=1))
    got = {r[0]: list(r)[1:] for r in jobs.late_line_report(spark, folder).collect()}
    assert got == {store: [n, late, float(total), longest] for store, (n, late, total, longest) in want.items()}

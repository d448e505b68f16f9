from __future__ import annotations

from collections import defaultdict
from decimal import Decimal

import pytest
from brute_force import decode

from tillstream.operators import decode as D
from tillstream.operators import metrics as M
from tillstream.plans import consumer
from tillstream.sources.tables import read_table


@pytest.fixture(scope="module")
def lines_and_truth(spark, sf01):
    messages = read_table(spark, sf01, "invoice_messages")
    payloads = [r.value.decode("utf-8") if r.value is not None else None
                for r in messages.select("value").collect()]
    truth = [line for outcome, line in map(decode, payloads) if outcome == "accepted"]
    return D.decode_invoices(messages), truth, messages


def test_totals(lines_and_truth):
    lines, truth, _ = lines_and_truth
    assert M.total_revenue(lines).first().total_revenue == float(sum(t["total_price"] for t in truth))
    assert M.total_quantity(lines).first().total_quantity == sum(t["quantity"] for t in truth)


def test_by_product_and_store(lines_and_truth):
    lines, truth, _ = lines_and_truth
    for func, field, key in [(M.product_revenue, "product_id", "product_id"), (M.store_revenue, "store", "store_name")]:
        want = defaultdict(Decimal)
        for t in truth:
            want[t[field]] += t["total_price"]
        got = {r[key]: r.total_revenue for r in func(lines).collect()}
        assert got == {k: float(v) for k, v in want.items()}


def test_store_share_sums_to_one(lines_and_truth):
    lines, _, _ = lines_and_truth
    shares = M.store_revenue_share(lines).collect()
    assert abs(sum(r.share for r in shares) - 1.0) < 1e-9
    assert len(shares) == M.store_revenue(lines).count()


def test_top_products(lines_and_truth):
    lines, truth, _ = lines_and_truth
    want = defaultdict(Decimal)
    for t in truth:
        if t["product_id"] is not None:
            want[t["product_id"]] += t["total_price"]
    ranked = sorted(((float(v), k) for k, v in want.items()), key=lambda x: (-x[0], x[1]))[:10]
    got = [(r.rank, r.product_id, r.total_revenue) for r in M.top_products_by_revenue(lines, 10).collect()]
    assert got == [(i + 1, k, v) for i, (v, k) in enumerate(ranked)]


def test_no_lines_no_rows(spark):
    empty = spark.createDataFrame([], "store string, product_id string, total_price decimal(18,4), quantity int")
    assert M.total_revenue(empty).count() == 0
    assert M.total_quantity(empty).count() == 0
    assert M.current_figures(empty).count() == 0


def test_reconciliation_balances(lines_and_truth):
    _, truth, messages = lines_and_truth
    row = consumer.metrics_reconciliation(messages).first()
    assert row.balanced
    assert row.accepted == len(truth)
    assert row.accepted + row.rejected == row.input_records == messages.count()
    assert row.total_revenue == row.product_revenue_sum == row.store_revenue_sum


def test_figures_match_single_metrics(lines_and_truth):
    lines, truth, _ = lines_and_truth
    figures = {(r.metric, r.key): r.value for r in M.current_figures(lines).collect()}
    assert figures[("total_revenue", None)] == float(sum(t["total_price"] for t in truth))
    assert figures[("total_quantity", None)] == float(sum(t["quantity"] for t in truth))


def test_store_share_is_ratio_of_exact_sums(lines_and_truth):
    lines, truth, _ = lines_and_truth
    per_store = defaultdict(Decimal)
    for t in truth:
        per_store[t["store"]] += t["total_price"]
    chain = sum(per_store.values())
    got = {r.store_name: r.share for r in M.store_revenue_share(lines).collect()}
    for store, rev in per_store.items():
        assert abs(got[store] - float(rev / chain)) <= 1e-15 * max(1.0, abs(float(rev / chain)))

from __future__ import annotations

from collections import Counter
from decimal import Decimal

import pytest
from brute_force import decode

from tillstream.operators import decode as D
from tillstream.sources.tables import read_table

# Made-up messages, one per decode rule: payload -> outcome and (store, quantity, price, time).
CASES = [
    ('{"Store":"HN","Quantity":2,"TotalPrice":1.5}', "accepted", ("HN", 2, "1.5", None)),
    ('{"Store":"HN","Quantity":-1,"TotalPrice":-10}', "accepted", ("HN", -1, "-10", None)),
    ('{"Store":"Hà"}', "accepted", ("Hà", 0, "0", None)),
    ('{"Branch":"7","Quantity":1}', "accepted", ("7", 1, "0", None)),
    ("{}", "accepted", (None, 0, "0", None)),
    ('{"Quantity":null,"TotalPrice":null}', "accepted", (None, 0, "0", None)),
    ('{"Quantity":"3","TotalPrice":"1.5"}', "accepted", (None, 3, "1.5", None)),
    ('{"Quantity":2.9}', "accepted", (None, 2, "0", None)),
    ('{"Quantity":-2.9}', "accepted", (None, -2, "0", None)),
    ('{"TotalPrice":0.30000000000000004}', "accepted", (None, 0, "0.3", None)),
    ('{"TotalPrice":25000000.0}', "accepted", (None, 0, "25000000", None)),
    ('{"Store":7}', "accepted", ("7", 0, "0", None)),
    ('{"Store":1.50}', "accepted", ("1.50", 0, "0", None)),
    ('{"Branch":1e5,"Branch":2.0}', "accepted", ("2.0", 0, "0", None)),
    ('{"Store":"a","Store":"b"}', "accepted", ("b", 0, "0", None)),
    ('{"Store":"a"} x', "accepted", ("a", 0, "0", None)),
    ('{"Store":"{\\"a\\":1}"}', "accepted", ('{"a":1}', 0, "0", None)),
    ('{"TransactionTime":"2025-05-01T09:00:00.123456"}', "accepted", (None, 0, "0", "2025-05-01 09:00:00")),
    ('{"TransactionTime":"2025-05-01T09:00:00+07:00"}', "accepted", (None, 0, "0", "2025-05-01 09:00:00")),
    ('{"TransactionTime":1746090000000}', "accepted", (None, 0, "0", "2025-05-01 09:00:00")),
    ('{"TransactionTime":"2025-02-30T09:00:00"}', "accepted", (None, 0, "0", None)),
    ('{"TransactionTime":"2025-05-01 09:00:00"}', "bad_value", None),
    ('{"TransactionTime":1.5}', "bad_value", None),
    ('{"Quantity":"many"}', "bad_value", None),
    ('{"Quantity":3000000000}', "bad_value", None),
    ('{"TotalPrice":1e20}', "bad_value", None),
    ('{"TotalPrice":"NaN"}', "bad_value", None),
    ('{"Store":{"a":1}}', "bad_value", None),
    ('{"Store":["a"]}', "bad_value", None),
    ('{"Store":{"a":1,"a":2}}', "bad_value", None),
    ('{"Coupon":{"a":1,"a":2}}', "unknown_field", None),
    ('{"store":"HN"}', "unknown_field", None),
    ('{"Store":"HN","Coupon":"X"}', "unknown_field", None),
    ('{"Store":', "malformed_json", None),
    ('[{"Store":"HN"}]', "malformed_json", None),
    ("null", "malformed_json", None),
    ("", "malformed_json", None),
    ('"text"', "malformed_json", None),
    ("{'Store':'HN'}", "malformed_json", None),
    ('{"TotalPrice":NaN}', "malformed_json", None),
    (None, "malformed_json", None),
]


def _messages(spark, payloads):
    rows = [
        (None if p is None else p.encode("utf-8"), "InvoiceTopic", 0, i, None)
        for i, p in enumerate(payloads)
    ]
    return spark.createDataFrame(
        rows, "value binary, topic string, partition int, offset bigint, timestamp timestamp"
    )


def test_each_rule(spark):
    out = D.classify_messages(_messages(spark, [c[0] for c in CASES])).orderBy("offset").collect()
    for (payload, outcome, expected), row in zip(CASES, out):
        assert row.outcome == outcome, payload
        if expected:
            store, qty, price, time = expected
            assert row.store == store, payload
            assert row.quantity == qty, payload
            assert row.total_price == Decimal(price), payload
            assert (str(row.transaction_time) if row.transaction_time else None) == time, payload


def test_branch_refused_when_not_accepted(spark):
    out = D.classify_messages(_messages(spark, ['{"Branch":"7"}']), accept_branch=False).first()
    assert out.outcome == "unknown_field"


def test_every_case_agrees_with_plain_python(spark):
    for payload, outcome, _ in CASES:
        assert decode(payload)[0] == outcome, payload


@pytest.mark.parametrize("folder", ["sf01", "odd"])
def test_matches_brute_force_on_tables(spark, request, folder):
    root = request.getfixturevalue(folder)
    messages = read_table(spark, root, "invoice_messages")
    classified = D.classify_messages(messages).select(
        "payload", "outcome", "store", "product_id", "transaction_id", "customer_id",
        "transaction_time", "quantity", "total_price",
    ).collect()
    mismatches = []
    for row in classified:
        outcome, line = decode(row.payload)
        if outcome != row.outcome:
            mismatches.append((row.payload, outcome, row.outcome))
            continue
        if line is not None:
            got = (row.store, row.product_id, row.transaction_id, row.customer_id,
                   row.transaction_time, row.quantity, row.total_price)
            want = (line["store"], line["product_id"], line["transaction_id"], line["customer_id"],
                    line["transaction_time"], line["quantity"], line["total_price"])
            if got != want:
                mismatches.append((row.payload, want, got))
    assert not mismatches, mismatches[:5]


def test_accepted_plus_rejected_is_everything(spark, sf01):
    messages = read_table(spark, sf01, "invoice_messages")
    accepted = D.decode_invoices(messages).count()
    rejected = D.rejected_invoices(messages).count()
    assert accepted + rejected == messages.count()
    summary = {r.outcome: r.messages for r in D.rejection_summary(messages).collect()}
    assert list(summary) == list(D.OUTCOMES)
    assert sum(summary.values()) == messages.count()
    assert summary["accepted"] == accepted


def test_summary_has_four_rows_when_all_good(spark):
    summary = D.rejection_summary(_messages(spark, ['{"Store":"HN"}'])).collect()
    assert [(r.outcome, r.messages) for r in summary] == [
        ("accepted", 1), ("malformed_json", 0), ("unknown_field", 0), ("bad_value", 0)
    ]


def test_outcome_counts_match_brute_force(spark, sf01):
    messages = read_table(spark, sf01, "invoice_messages")
    payloads = [r.value.decode("utf-8") if r.value is not None else None
                for r in messages.select("value").collect()]
    want = Counter(decode(p)[0] for p in payloads)
    got = {r.outcome: r.messages for r in D.rejection_summary(messages).collect()}
    assert {k: v for k, v in got.items() if v} == dict(want)

"""Repair rejected invoice messages that are wrong only in form.

Undone are: an array around the single object, Python's quotes and ``None``, field
names in another case, unknown fields, and a space in place of the ``T`` of a sale
time.  Nothing is guessed: cut-off messages and impossible amounts stay rejected.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstream.operators.decode import (
    ACCEPTED, LINE_COLUMNS, POSITION_COLUMNS, STRICT_JSON, classify_messages, rejected_messages, select_where,
)
from tillstream.schemas import MESSAGE_FIELDS

# ``None`` outside of strings; the first group is what lies before it.
_NONE = r"""(?s)\G((?:[^"'N]++|N(?!one\b)|"(?:[^"\\]++|\\.)*+"|'(?:[^'\\]++|\\.)*+')*+)None\b"""
_SPACED_TIME = r'("TransactionTime":"[0-9]{4}-[0-9]{2}-[0-9]{2}) (?=[0-9]{2}:)'
_FIELDS = "map<string,variant>"


def _named(fields: Column, name: str) -> Column:
    """The last field of that exact name, else the last one whose name differs in case only."""
    exact = F.filter(fields, lambda f: f["key"] == name)
    alike = F.filter(fields, lambda f: F.lower(f["key"]) == name.lower())
    return F.try_element_at(F.when(F.size(exact) > 0, exact).otherwise(alike), F.lit(-1))["value"]


def repaired_invoices(messages: DataFrame) -> DataFrame:
    """One row per rejected message: its position, ``reason``, ``repaired`` and the decoded line.

    The line's columns are null if the message can't be repaired.  ``key`` and
    ``payload`` are the record's own; ``message`` is the valid message to send instead.
    """
    rejected = rejected_messages(classify_messages(messages, carry=("key",)), carry=("key",))
    nulls = F.regexp_replace("payload", _NONE, "$1null")
    single = F.when(F.json_array_length(nulls) == 1, F.regexp_replace(nulls, r"^\s*\[", "")).otherwise(nulls)
    record = F.struct("key", "payload", "reason").alias("record")
    position = [F.col(name) for name in POSITION_COLUMNS]
    fields = F.map_entries(F.from_json(single, _FIELDS, {**STRICT_JSON, "allowSingleQuotes": "true"})).alias("fields")
    parsed = select_where(rejected.select(record, fields, *position), F.lit(True), ["record", "fields", *POSITION_COLUMNS])
    known = F.to_json(F.struct(*[_named(F.col("fields"), name).alias(name) for name in MESSAGE_FIELDS]))
    message = F.when(F.col("fields").isNotNull(), F.regexp_replace(known, _SPACED_TIME, "$1T")).alias("value")
    valid = select_where(parsed.select("record", message, *position), F.lit(True), ["record", "value", *POSITION_COLUMNS])
    decoded = classify_messages(valid, carry=("record",))
    repaired = F.col("outcome") == ACCEPTED
    return decoded.select(
        *POSITION_COLUMNS, "record.reason", repaired.alias("repaired"),
        *[F.when(repaired, F.col(name)).alias(name) for name in LINE_COLUMNS],
        "record.key", F.col("record.payload").alias("payload"), F.when(repaired, F.col("payload")).alias("message"),
    )

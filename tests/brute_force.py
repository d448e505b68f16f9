"""Plain-Python statements of the decode rules and metrics, for comparison.

Each function works on Python values one message at a time; tests run them
over collected rows and compare with the Spark jobs.
"""

from __future__ import annotations

import datetime as dt
import json
import re
from decimal import ROUND_DOWN, ROUND_HALF_UP, Decimal, InvalidOperation

FIELDS = ("TransactionID", "CustomerID", "TransactionTime", "ProductID", "Quantity", "TotalPrice", "Store", "Branch")
TEXT_FIELDS = ("TransactionID", "CustomerID", "ProductID", "Store", "Branch")
WALL = re.compile(r"[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}")
INT_MIN, INT_MAX = -(2**31), 2**31 - 1
MONEY_LIMIT = Decimal(10) ** 14
EPOCH = dt.datetime(1970, 1, 1)


class Bad(Exception):
    pass


def _no_constants(name):
    raise ValueError(f"non-numeric number {name}")


class WrittenNumber(str):
    """A fractional or exponent JSON number, kept as written."""


_DECODER = json.JSONDecoder(parse_float=WrittenNumber, parse_constant=_no_constants, object_pairs_hook=list)


def _parse(text):
    start = len(text) - len(text.lstrip(" \t\r\n"))
    pairs, _ = _DECODER.raw_decode(text, start)
    if not isinstance(pairs, list) or (pairs and not isinstance(pairs[0], tuple)):
        raise ValueError("root is not an object")
    return pairs


def _text(value):
    if value is None:
        return None
    if isinstance(value, (dict, list)) or (isinstance(value, list)):
        raise Bad()
    if isinstance(value, bool):
        return "true" if value else "false"
    if isinstance(value, str):
        return value
    return str(value)


def _number(value) -> Decimal:
    if isinstance(value, bool) or isinstance(value, list):
        raise Bad()
    try:
        number = Decimal(value.strip()) if isinstance(value, str) else Decimal(value)
    except (InvalidOperation, ValueError):
        raise Bad() from None
    if not number.is_finite():
        raise Bad()
    return number


def _quantity(value) -> int:
    if value is None:
        return 0
    whole = int(_number(value).to_integral_value(rounding=ROUND_DOWN))
    if not INT_MIN <= whole <= INT_MAX:
        raise Bad()
    return whole


def _price(value) -> Decimal:
    if value is None:
        return Decimal("0.0000")
    number = _number(value)
    if abs(number) >= MONEY_LIMIT:
        raise Bad()
    rounded = number.quantize(Decimal("0.0001"), rounding=ROUND_HALF_UP)
    if abs(rounded) >= MONEY_LIMIT:
        raise Bad()
    return rounded


def _time(value):
    if value is None:
        return None
    if isinstance(value, WrittenNumber):
        raise Bad()
    if isinstance(value, str):
        if not WALL.match(value):
            raise Bad()
        try:
            return dt.datetime.strptime(value[:19], "%Y-%m-%dT%H:%M:%S")
        except ValueError:
            return None
    if isinstance(value, int) and not isinstance(value, bool):
        try:
            return EPOCH + dt.timedelta(milliseconds=value)
        except OverflowError:
            raise Bad() from None
    raise Bad()


def decode(text, accept_branch=True):
    """(outcome, line dict or None) for one message value."""
    if text is None:
        return "malformed_json", None
    try:
        pairs = _parse(text)
    except ValueError:
        return "malformed_json", None
    allowed = set(FIELDS) if accept_branch else set(FIELDS) - {"Branch"}
    if any(k not in allowed for k, _ in pairs):
        return "unknown_field", None
    obj = dict(pairs)
    try:
        texts = {f: _text(obj.get(f)) for f in TEXT_FIELDS if f in allowed}
        line = {
            "transaction_id": texts["TransactionID"],
            "customer_id": texts["CustomerID"],
            "transaction_time": _time(obj.get("TransactionTime")),
            "store": texts["Store"] if texts["Store"] is not None else texts.get("Branch"),
            "product_id": texts["ProductID"],
            "total_price": _price(obj.get("TotalPrice")),
            "quantity": _quantity(obj.get("Quantity")),
        }
    except Bad:
        return "bad_value", None
    return "accepted", line

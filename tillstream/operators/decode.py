"""Decode invoice messages into typed lines, and set aside those that fail.

A message is accepted when its value is one strict JSON object (double
quotes, no NaN; text after the object is ignored and a repeated field takes
its last value) that names only known fields, each convertible:

- text fields take a string, or a number as its text; an object or an
  array fails;
- ``Quantity``: missing or null is 0; a number or numeric string is
  truncated toward zero and must fit 32 bits;
- ``TotalPrice``: missing or null is 0; a number or numeric string is
  rounded to four decimals and must fit DECIMAL(18,4);
- ``TransactionTime``: text starting ``yyyy-MM-ddTHH:mm:ss`` gives that wall
  time (null for an impossible date); an integer is UTC epoch milliseconds;
  missing or null is null; anything else fails;
- ``store`` is ``Store``, else ``Branch`` (when branch messages are accepted).

Every message gets exactly one outcome, so accepted plus rejected rows hold
every record once.  The whole decision is made of built-in expressions: one
strict parse into variant-typed fields (which keeps each field's JSON type),
one scan of the object's keys, then casts.  A bad message therefore never
raises and never stops a job.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillstream.functions.columns import (
    epoch_millis_in_range,
    is_wall_time_text,
    utc_wall_time_from_millis,
)
from tillstream.schemas import MESSAGE_FIELDS, MONEY

ACCEPTED = "accepted"
MALFORMED_JSON = "malformed_json"
UNKNOWN_FIELD = "unknown_field"
BAD_VALUE = "bad_value"
OUTCOMES = (ACCEPTED, MALFORMED_JSON, UNKNOWN_FIELD, BAD_VALUE)

_CORRUPT = "_corrupt_record"
_PARSED_SCHEMA = T.StructType(
    [T.StructField(name, T.VariantType()) for name in MESSAGE_FIELDS]
    + [T.StructField(_CORRUPT, T.StringType())]
)
# Strict JSON: no single quotes, no NaN or Infinity, no comments, no
# unquoted names; a value that does not parse lands in the corrupt column.
STRICT_JSON = {
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": _CORRUPT,
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "allowComments": "false",
    "allowUnquotedFieldNames": "false",
    "allowNumericLeadingZeros": "false",
    "allowBackslashEscapingAnyCharacter": "false",
    "allowUnquotedControlChars": "false",
}
# The same fields as plain text: used only to tell valid JSON whose nested
# value the variant parse refused (an object repeating a key) from broken JSON.
_TEXT_SCHEMA = T.StructType(
    [T.StructField(name, T.StringType()) for name in MESSAGE_FIELDS]
    + [T.StructField(_CORRUPT, T.StringType())]
)
_INTEGER_TYPES = ("TINYINT", "SMALLINT", "INT", "BIGINT")

LINE_COLUMNS = (
    "transaction_id",
    "customer_id",
    "transaction_time",
    "store",
    "product_id",
    "total_price",
    "quantity",
)
POSITION_COLUMNS = ("partition", "offset", "timestamp")


def _kind(name: str) -> Column:
    """JSON type of a field: STRING, BIGINT, DECIMAL(p,s), OBJECT<..>, VOID, ..."""
    return F.col(f"_kind_{name}")


def _text(name: str) -> Column:
    return F.col(f"_text_{name}")


def _absent(name: str) -> Column:
    """The field is missing or JSON null."""
    return _kind(name).isNull() | (_kind(name) == "VOID")


def _is_container(name: str) -> Column:
    return _kind(name).startswith("OBJECT") | _kind(name).startswith("ARRAY")


def _text_field(name: str) -> Column:
    """A text field's value; a number keeps its JSON text.

    Integers print as written already; a fractional or exponent number is
    normalised by the variant (``1.50`` -> ``1.5``), so for those rare values
    the text is taken from the payload, at the field's last occurrence (a
    repeated field takes its last value).
    """
    # The message is a flat object; what follows it is no part of it.
    message = F.regexp_extract("payload", r'(?s)^\s*+\{(?:[^{}"]++|"(?:[^"\\]++|\\.)*+")*+\}', 0)
    written = F.regexp_extract(
        F.when(message != "", message).otherwise(F.col("payload")), r'(?s).*"' + name + r'"\s*:\s*(-?[0-9][0-9.eE+-]*)', 1
    )
    return F.when(_kind(name).startswith("DECIMAL") | (_kind(name) == "DOUBLE"), written).otherwise(_text(name))


def classify_messages(messages: DataFrame, accept_branch: bool = True, carry: tuple[str, ...] = ()) -> DataFrame:
    """Decode every message and name its outcome.

    ``messages`` has ``value`` (binary or string) and the record position
    ``partition, offset, timestamp``.  The result has the payload text, the
    typed line columns (meaningful when accepted) and ``outcome``, one of
    :data:`OUTCOMES`, and the columns of ``messages`` that ``carry`` names.
    """
    payload = F.col("value").cast("string")
    allowed = [name for name in MESSAGE_FIELDS if accept_branch or name != "Branch"]

    parsed = messages.select(
        payload.alias("payload"),
        F.json_object_keys(payload).alias("_keys"),
        F.from_json(payload, _PARSED_SCHEMA, STRICT_JSON).alias("_p"),
        *[F.col(c) for c in (*POSITION_COLUMNS, *carry)],
    )
    # Each field's type and text are read in a step of their own: the many
    # expressions below then share them and stay small enough to be compiled.
    parsed = parsed.select(
        "payload",
        "_keys",
        (F.col("_p").isNull() | F.col("_p")[_CORRUPT].isNotNull()).alias("_refused"),
        *[F.schema_of_variant(F.col("_p")[name]).alias(f"_kind_{name}") for name in MESSAGE_FIELDS],
        *[F.variant_get(F.col("_p")[name], "$", "string").alias(f"_text_{name}") for name in MESSAGE_FIELDS],
        *[F.col(c) for c in (*POSITION_COLUMNS, *carry)],
    )

    variant_refused = F.col("_refused")
    # Only for the rare rows the variant parse refused although the keys
    # scanned: a strict plain-text parse decides whether the JSON is valid.
    text_parse_refused = F.from_json(F.col("payload"), _TEXT_SCHEMA, STRICT_JSON)[_CORRUPT].isNotNull()
    malformed = (
        F.col("payload").isNull()
        | F.col("_keys").isNull()
        | (variant_refused & F.when(F.col("_keys").isNotNull(), text_parse_refused).otherwise(True))
    )
    unknown = ~F.forall("_keys", lambda k: k.isin(allowed))

    text_fields = ["TransactionID", "CustomerID", "ProductID", "Store"]
    if accept_branch:
        text_fields.append("Branch")
    text_bad = F.lit(False)
    for name in text_fields:
        text_bad = text_bad | F.coalesce(_is_container(name), F.lit(False))

    quantity_value = _text("Quantity").try_cast("decimal(38,18)").try_cast("int")
    quantity = F.when(_absent("Quantity"), F.lit(0)).otherwise(quantity_value)

    price_value = _text("TotalPrice").try_cast(MONEY)
    price = F.when(_absent("TotalPrice"), F.lit(0).cast(MONEY)).otherwise(price_value)

    time_kind = _kind("TransactionTime")
    time_text = F.when(time_kind == "STRING", _text("TransactionTime"))
    time_millis = F.when(time_kind.isin(*_INTEGER_TYPES), _text("TransactionTime").try_cast("bigint"))
    time_is_text = F.coalesce(is_wall_time_text(time_text), F.lit(False))
    time_is_millis = F.coalesce(epoch_millis_in_range(time_millis), F.lit(False))
    transaction_time = (
        F.when(time_is_text, F.substring(time_text, 1, 19).try_cast("timestamp_ntz"))
        .when(time_is_millis, utc_wall_time_from_millis(time_millis))
        .otherwise(F.lit(None).cast("timestamp_ntz"))
    )
    time_bad = ~_absent("TransactionTime") & ~time_is_text & ~time_is_millis

    bad_value = variant_refused | text_bad | quantity.isNull() | price.isNull() | time_bad

    store = _text_field("Store")
    store_field = F.when(~_absent("Store"), F.lit("Store"))
    if accept_branch:
        store_field = F.coalesce(store_field, F.when(~_absent("Branch"), F.lit("Branch")))
        store = F.coalesce(store, _text_field("Branch"))

    outcome = (
        F.when(malformed, F.lit(MALFORMED_JSON))
        .when(unknown, F.lit(UNKNOWN_FIELD))
        .when(bad_value, F.lit(BAD_VALUE))
        .otherwise(F.lit(ACCEPTED))
    )
    decoded = parsed.select(
        "payload",
        _text_field("TransactionID").alias("transaction_id"),
        _text_field("CustomerID").alias("customer_id"),
        transaction_time.alias("transaction_time"),
        store.alias("store"),
        store_field.alias("store_field"),
        _text_field("ProductID").alias("product_id"),
        price.alias("total_price"),
        quantity.alias("quantity"),
        *POSITION_COLUMNS,
        outcome.alias("outcome"),
        *carry,
    )
    # Pass every row through a one-row generator: later filters and
    # aggregations then read the decoded columns instead of having the parse
    # inlined into each of their expressions.
    return select_where(decoded, F.lit(True), [F.col(c) for c in decoded.columns])


def select_where(classified: DataFrame, condition: Column, columns: list[Column | str]) -> DataFrame:
    """Rows meeting ``condition``, as zero or one generated row per message.

    A plain ``where`` on the outcome would be pushed below the projection
    that parses the message, and the parse would then run inside the filter
    once per reference to it (and again in the projection).  A generator's
    output cannot be filtered below the generator, so each message is parsed
    exactly once, like the consumer's flatMap.
    """
    return classified.select(F.inline(F.when(condition, F.array(F.struct(*columns)))))


def accepted_lines(classified: DataFrame) -> DataFrame:
    """The accepted lines of classified messages."""
    return select_where(
        classified,
        F.col("outcome") == ACCEPTED,
        [F.col(c) for c in (*LINE_COLUMNS, *POSITION_COLUMNS)],
    )


def lines_with_store_field(messages: DataFrame) -> DataFrame:
    """Accepted lines with ``store_field``: whether ``Store`` or ``Branch`` named the store, null if neither did."""
    return select_where(
        classify_messages(messages),
        F.col("outcome") == ACCEPTED,
        [F.col(c) for c in (*LINE_COLUMNS, "store_field", *POSITION_COLUMNS)],
    )


def rejected_messages(classified: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """The rejected messages of classified messages, with their reason and the columns that ``carry`` names."""
    return select_where(
        classified,
        F.col("outcome") != ACCEPTED,
        [F.col("payload"), F.col("outcome").alias("reason"), *[F.col(c) for c in (*POSITION_COLUMNS, *carry)]],
    )


def decode_invoices(messages: DataFrame, accept_branch: bool = True) -> DataFrame:
    """Accepted lines: one typed invoice line per decodable message, duplicates kept."""
    return accepted_lines(classify_messages(messages, accept_branch))


def rejected_invoices(messages: DataFrame, accept_branch: bool = True) -> DataFrame:
    """The quarantine: each message that fails to decode, with its payload and reason."""
    return rejected_messages(classify_messages(messages, accept_branch))


def split_outcomes(classified: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Accepted lines and rejected messages from one classified DataFrame."""
    return accepted_lines(classified), rejected_messages(classified)


def rejection_summary(messages: DataFrame, accept_branch: bool = True) -> DataFrame:
    """Messages per decode outcome: always four rows, 0 where none.

    A partial aggregate per task, then a tiny join to the fixed outcome list
    so that outcomes with no messages still appear.
    """
    spark = messages.sparkSession
    counts = (
        classify_messages(messages, accept_branch)
        .groupBy("outcome")
        .agg(F.count(F.lit(1)).alias("_n"))
    )
    outcomes = spark.createDataFrame([(o, i) for i, o in enumerate(OUTCOMES)], "outcome string, _i int")
    return (
        outcomes.join(counts, "outcome", "left")
        .orderBy("_i")
        .select("outcome", F.coalesce(F.col("_n"), F.lit(0)).cast("bigint").alias("messages"))
    )

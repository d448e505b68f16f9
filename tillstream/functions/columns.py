"""Column expressions shared by the batch and streaming jobs.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation; none needs Python at run time.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillstream.schemas import MONEY

# A sale time as the tills write it: date, 'T', time of day, to the second.
WALL_TIME_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}"

# Epoch milliseconds accepted as a time: years 0001 to 9999.
_MIN_EPOCH_MILLIS = -62135596800000
_MAX_EPOCH_MILLIS = 253402300799999


def line_total(price: Column, quantity: Column) -> Column:
    """Unit price times quantity, exact, as money.

    No tax, discount, rounding or sign check; null if either input is null
    (and null if the product does not fit the money type).
    """
    return F.try_multiply(price, quantity.cast("decimal(10,0)")).try_cast(MONEY)


def base_name(path: Column) -> Column:
    """The last '/'-separated part of a path."""
    return F.substring_index(path, "/", -1)


def source_id(path: Column) -> Column:
    """The store or branch id a file name carries.

    The base name with every '.json' removed, then the text after the last
    '_': ``transactions_data_HN.json`` gives ``HN`` and
    ``transactions_data_branch_10.json`` gives ``10``.  It stays text.
    """
    return F.substring_index(F.replace(base_name(path), F.lit(".json"), F.lit("")), "_", -1)


def wall_time(text: Column) -> Column:
    """The wall time in the first 19 characters of a till time stamp.

    ``yyyy-MM-ddTHH:mm:ss`` followed by anything (a fraction, an offset)
    gives that time, ignoring the rest; a well-shaped but impossible date
    gives null, and so does any other text.
    """
    return F.when(
        text.rlike(WALL_TIME_PATTERN), F.substring(text, 1, 19).try_cast("timestamp_ntz")
    )


def is_wall_time_text(text: Column) -> Column:
    """True when the text starts with the ``yyyy-MM-ddTHH:mm:ss`` shape."""
    return text.rlike(WALL_TIME_PATTERN)


def epoch_millis_in_range(millis: Column) -> Column:
    """True when epoch milliseconds fall within years 1 to 9999."""
    return millis.between(_MIN_EPOCH_MILLIS, _MAX_EPOCH_MILLIS)


def utc_wall_time_from_millis(millis: Column) -> Column:
    """UTC wall time of epoch milliseconds, independent of the session zone."""
    return F.timestamp_add(
        "MILLISECOND", millis, F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    )

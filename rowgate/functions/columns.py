"""Cleaning and calendar expressions for raw transaction fields.

All are plain Catalyst expressions (no UDFs) and never raise under ANSI mode: text that
does not parse gives NULL.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# ISO date, optionally followed by 'T' or ' ' and a time with optional fraction. \z anchors
# at the very end: Java's $ would also accept a trailing line break.
ORDER_DATE_PATTERN = (
    r"^[0-9]{4}-[0-9]{2}-[0-9]{2}"
    r"([T ]([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9](\.[0-9]+)?)?\z"
)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _int_at(text: Column, pos: int, length: int) -> Column:
    return F.substring(text, pos, length).try_cast("int")


def parse_order_timestamp(c: Column | str) -> Column:
    """Order date text to a UTC timestamp.

    Accepts ``yyyy-MM-dd``, ``yyyy-MM-ddTHH:mm:ss`` and ``yyyy-MM-dd HH:mm:ss`` with an
    optional fraction (kept to microseconds); a date alone is midnight. Impossible calendar
    values (month 13, 30 February) and any other text give NULL. The fields sit at fixed
    offsets, so after one pattern test they are cut out with ``substring`` and assembled with
    ``try_make_timestamp`` in UTC, independent of the session time zone.
    """
    text = _col(c)
    seconds = F.concat(F.substring(text, 18, 2), F.substring(text, 20, 7)).try_cast("decimal(8,6)")
    built = F.call_function(
        "try_make_timestamp",
        _int_at(text, 1, 4),
        _int_at(text, 6, 2),
        _int_at(text, 9, 2),
        F.coalesce(_int_at(text, 12, 2), F.lit(0)),
        F.coalesce(_int_at(text, 15, 2), F.lit(0)),
        F.coalesce(seconds, F.lit(0).cast("decimal(8,6)")),
        F.lit("UTC"),
    )
    return F.when(text.rlike(ORDER_DATE_PATTERN), built)


def day_key(c: Column | str) -> Column:
    """``yyyy-MM-dd`` of the parsed order date in UTC, NULL when it does not parse.

    The accepted forms carry the UTC calendar date in their first ten characters.
    """
    text = _col(c)
    return F.when(parse_order_timestamp(text).isNotNull(), F.substring(text, 1, 10))


def month_key(c: Column | str) -> Column:
    """``yyyy-MM`` of the parsed order date in UTC, NULL when it does not parse."""
    text = _col(c)
    return F.when(parse_order_timestamp(text).isNotNull(), F.substring(text, 1, 7))


def normalize_country(c: Column | str) -> Column:
    """Trim surrounding spaces and upper-case; NULL stays NULL, blanks become ''."""
    return F.upper(F.trim(_col(c)))


def fill_blank_payment(c: Column | str, null_is_missing: bool = True) -> Column:
    """'unknown' for a missing payment method; other values are kept exactly.

    With ``null_is_missing=False`` only '' is missing and NULL passes through, which is how
    a literal ``IN ('', NULL)`` test behaves.
    """
    col = _col(c)
    missing = (col.isNull() | (col == "")) if null_is_missing else (col == "")
    return F.when(missing, F.lit("unknown")).otherwise(col)


def absolute_quantity(c: Column | str) -> Column:
    """Absolute value as int; NULL stays NULL."""
    return F.abs(_col(c))


# Lifetime-value segments: strictly above each bound, checked from the top.
SEGMENT_BOUNDS: Sequence[tuple[int, str]] = (
    (5000, "VIP"),
    (1000, "Regular"),
    (200, "Occasional"),
)
SEGMENT_OTHERWISE = "One-time"


def segment_label(value: Column | str, bounds=SEGMENT_BOUNDS, otherwise=SEGMENT_OTHERWISE) -> Column:
    """Band an amount; NULL falls to ``otherwise``."""
    v = _col(value)
    expr = None
    for bound, label in bounds:
        expr = F.when(v > bound, label) if expr is None else expr.when(v > bound, label)
    return expr.otherwise(otherwise) if expr is not None else F.lit(otherwise)


def approx_distinct(column: Column) -> Column:
    """Aggregate estimating the number of distinct non-NULL values with a sketch.

    The sketch passes over empty text, so every value goes in behind a mark.
    """
    marked = F.concat(F.lit("="), column.cast("string"))
    return F.call_function("hll_sketch_estimate", F.call_function("hll_sketch_agg", marked, F.lit(14)))

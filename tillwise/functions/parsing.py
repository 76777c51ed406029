"""Strict text-to-type parsing as built-in column expressions.

Each parser returns null for text that does not follow its rule instead of
failing the job, so one malformed line never stops a load.  All of them stay
inside whole-stage codegen: no Python runs per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillwise.schemas import MONEY

# White space removed from both ends of text fields: space, tab, line feed,
# carriage return, form feed and vertical tab.
WHITESPACE = " \t\n\r\f\u000b"

# Accepted shapes of text values.
INTEGER_TEXT = r"^-?[0-9]+$"
DECIMAL_TEXT = r"^-?[0-9]+(\.[0-9]+)?$"
ISO_DATE_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def clean_text(col: Column | str) -> Column:
    """Trim white space from both ends; empty text becomes null."""
    c = F.col(col) if isinstance(col, str) else col
    return F.nullif(F.btrim(c, F.lit(WHITESPACE)), F.lit(""))


def parse_bigint(text: Column) -> Column:
    """An optional minus sign and ASCII digits within 64-bit range, else null."""
    return F.when(text.rlike(INTEGER_TEXT), text.try_cast("bigint"))


def parse_int(text: Column) -> Column:
    """An optional minus sign and ASCII digits within 32-bit range, else null."""
    return F.when(text.rlike(INTEGER_TEXT), text.try_cast("int"))


def parse_money(text: Column) -> Column:
    """Plain decimal text as decimal(18,2), rounding half up past two places."""
    return F.when(text.rlike(DECIMAL_TEXT), text.try_cast(MONEY))


def parse_iso_date(text: Column) -> Column:
    """Exactly ``yyyy-MM-dd`` naming a real calendar day, else null.

    The pattern fixes the shape; the cast rejects impossible days such as
    ``2024-02-30``.
    """
    return F.when(text.rlike(ISO_DATE_TEXT), text.try_cast("date"))


def month_label(date_col: Column | str) -> Column:
    """The ``yyyy-MM`` label of a date."""
    c = F.col(date_col) if isinstance(date_col, str) else date_col
    return F.date_format(c, "yyyy-MM")


def utc_date(ts: Column | str) -> Column:
    """The UTC calendar date of a timestamp, whatever the session time zone."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.date_from_unix_date(F.floor(F.unix_micros(c) / F.lit(86_400_000_000)).cast("int"))


def previous_month_label(label: Column | str) -> Column:
    """The ``yyyy-MM`` label of the calendar month before a ``yyyy-MM`` label."""
    c = F.col(label) if isinstance(label, str) else label
    first_day = F.to_date(F.concat(c, F.lit("-01")), "yyyy-MM-dd")
    return F.date_format(F.add_months(first_day, -1), "yyyy-MM")

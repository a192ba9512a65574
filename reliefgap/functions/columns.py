"""Column expressions shared by the jobs.

All of these are built-in Spark expressions, so they stay inside
whole-stage code generation.  The session runs with ANSI mode on, so
parsing goes through ``try_*`` functions and bad input becomes NULL.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

ARRAY_OF_STRINGS = "array<string>"
THREE_LETTERS = r"^[A-Z]{3}$"
PLAIN_NUMBER = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$"
WORD = r"[\p{L}\p{Nd}]+"


def col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(c) -> Column:
    """Trim spaces, tabs and other white space at both ends."""
    return F.regexp_replace(col(c), r"^\s+|\s+$", "")


def is_string_array(c) -> Column:
    """Whether text is exactly one JSON array of double-quoted strings."""
    item = r'"(?:[^"\\]++|\\.)*+"'
    return F.coalesce(col(c).rlike(rf"^\[\s*+(?:{item}\s*+(?:,\s*+{item}\s*+)*+)?\]$"), F.lit(False))


def json_first(c) -> Column:
    """First element of JSON-array text; '[]' gives NULL; other text as is.

    The text is trimmed of white space first.  Malformed text such as
    ``[broken`` passes through unchanged.
    """
    t = strip_ws(c)
    arr = F.from_json(t, ARRAY_OF_STRINGS)
    return F.when(is_string_array(t) & arr.isNotNull(), F.get(arr, 0)).otherwise(t)


def json_string_array(c) -> Column:
    """Parse JSON-array text into array<string>; NULL unless it is an array."""
    t = strip_ws(c)
    return F.when(is_string_array(t), F.from_json(t, ARRAY_OF_STRINGS))


def country_code(c) -> Column:
    """Country code as trimmed upper-case text."""
    return F.upper(strip_ws(c))


def crisis_code(c) -> Column:
    """ISO3 of a severity-feed row: JSON unwrap, trim, upper-case."""
    return F.upper(strip_ws(json_first(c)))


def is_three_letters(c) -> Column:
    return F.coalesce(col(c).rlike(THREE_LETTERS), F.lit(False))


def plain_number(c) -> Column:
    """Text read as a plain decimal number; anything else is 0.

    NULL, empty text, 'NaN' and grouped digits such as '1,234' give 0.
    """
    t = strip_ws(c)
    return F.when(t.rlike(PLAIN_NUMBER), t.try_cast("double")).otherwise(F.lit(0.0))


def safe_div(num, den) -> Column:
    """num / den, NULL when den is 0 or NULL."""
    return F.try_divide(col(num), col(den))


def clip(c, lo: float, hi: float) -> Column:
    """Clip to [lo, hi]; NULL stays NULL."""
    c = col(c)
    return F.when(c.isNull(), None).otherwise(F.least(F.greatest(c, F.lit(lo)), F.lit(hi)))


def year_month_text(year, month) -> Column:
    """'YYYY-MM' with a zero-padded month."""
    return F.concat(F.lpad(col(year).cast("string"), 4, "0"), F.lit("-"),
                    F.lpad(col(month).cast("string"), 2, "0"))


def date_text_parts(c):
    """(year, month) of 'YYYY-MM-DD' text, NULL when unreadable."""
    ts = F.try_to_timestamp(strip_ws(c), F.lit("yyyy-MM-dd"))
    return F.year(ts), F.month(ts)


def grouped(c, decimals: int) -> Column:
    """Number with comma thousands separators, rounded half-even from the
    exact binary value (2.675 -> '2.67')."""
    return F.format_number(col(c).cast("double"), decimals)


def ungrouped(c, decimals: int) -> Column:
    """Like ``grouped`` without thousands separators."""
    return F.regexp_replace(grouped(c, decimals), ",", "")


def words(c) -> Column:
    """Maximal runs of Unicode letters or digits, lower-cased."""
    return F.regexp_extract_all(F.lower(col(c)), F.lit(WORD), 0)


def _repr_floats(x: pd.Series) -> pd.Series:
    return x.map(lambda v: None if v is None or pd.isna(v) else repr(float(v)))


def py_float_text(c) -> Column:
    """A double as the shortest round-trip decimal in Python's ``repr`` style
    (5.0, -0.125, 12345678.0, 1e-05).

    Used only on small report outputs; it is an Arrow-batched pandas UDF
    because Java's double printing differs from that style.
    """
    from reliefgap.session import ship_package
    ship_package()
    return F.pandas_udf(_repr_floats, "string")(col(c).cast("double"))


MICROS_PER_DAY = 86_400_000_000


def utc_date(ts) -> Column:
    """Calendar date of a timestamp in UTC, whatever the session time zone.

    Feed timestamps are UTC instants; ``year()`` on a timestamp would use
    the session's zone and move a 1 January midnight into the previous year
    west of Greenwich.
    """
    return F.date_from_unix_date(F.floor(F.unix_micros(col(ts)) / MICROS_PER_DAY).cast("int"))


def utc_year(ts) -> Column:
    return F.year(utc_date(ts))


def utc_month_text(ts) -> Column:
    """'yyyy-MM' of a timestamp in UTC."""
    return F.date_format(utc_date(ts), "yyyy-MM")

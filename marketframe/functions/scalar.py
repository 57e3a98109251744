"""Scalar column expressions.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation.  Divisions use ``try_divide``: a zero or NULL divisor gives
NULL instead of an ANSI error or an infinity.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def _c(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nan_to_null(c: ColumnOrName) -> Column:
    """NaN becomes NULL; every other value is kept."""
    return F.nanvl(_c(c), F.lit(None).cast("double"))


def whole_number(c: ColumnOrName) -> Column:
    """A double count (volume) as a bigint; NaN and NULL give NULL."""
    return F.round(nan_to_null(c)).cast("bigint")


def ratio(num: ColumnOrName, den: ColumnOrName) -> Column:
    """``num / den``, NULL when either is NULL or ``den`` is zero."""
    return F.try_divide(_c(num), _c(den))


def is_finite(c: ColumnOrName) -> Column:
    x = _c(c)
    return x.isNotNull() & ~F.isnan(x) & (F.abs(x) != F.lit(float("inf")))


def utc_date(ts: str) -> Column:
    """The UTC calendar day of a timestamp column, whatever the session's time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(F.col(ts)) / 86400).cast("int"))


def zero_fill(c: ColumnOrName) -> Column:
    """NULL, NaN and +/-infinity become 0.0."""
    x = _c(c).cast("double")
    return F.when(is_finite(x), x).otherwise(F.lit(0.0))


def clean_ticker(c: ColumnOrName) -> Column:
    """Company-list symbols use '.' where bar tickers use '-' (ABCD.B is ABCD-B)."""
    return F.translate(_c(c), ".", "-")


def leading_year(c: ColumnOrName) -> Column:
    """First four characters as an int when they are four digits, else NULL.

    ``2013 (1888)`` gives 2013, ``1998/2005`` gives 1998, ``c. 1890`` gives NULL.
    """
    head = F.substring(_c(c), 1, 4)
    return F.when(head.rlike("^[0-9]{4}$"), head.cast("int"))


def headquarters_region(c: ColumnOrName) -> Column:
    """Text after the last ', ' of a location, or the whole text."""
    return F.split_part(_c(c), F.lit(", "), F.lit(-1))


def blank_to_null(c: ColumnOrName) -> Column:
    return F.nullif(_c(c), F.lit(""))


def weekday_monday0(c: ColumnOrName) -> Column:
    """Day of week with Monday = 0 ... Sunday = 6."""
    return F.weekday(_c(c))


def relative_range(high: ColumnOrName, low: ColumnOrName, close: ColumnOrName) -> Column:
    return ratio(_c(high) - _c(low), close)


def ln_positive(c: ColumnOrName) -> Column:
    """Natural log when the value is positive, else NULL."""
    x = _c(c)
    return F.when(x > 0, F.ln(x))


def flag(cond: Column) -> Column:
    """1 when the condition is true, 0 when false or unknown."""
    return F.when(cond, F.lit(1)).otherwise(F.lit(0))


def is_blank(c: ColumnOrName) -> Column:
    """NULL, or text made only of white space (including no-break spaces)."""
    x = _c(c)
    return x.isNull() | x.rlike("^[\\s\\u00a0]*$")


def normalized_name(name: str) -> str:
    """Column names in lower case with spaces turned into underscores."""
    return name.lower().replace(" ", "_")

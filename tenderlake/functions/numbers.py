"""Lenient numbers, value bands and money rounding."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tenderlake.schemas import VALUE_BAND_MISSING, VALUE_BANDS

# Exact money arithmetic: each double is taken at its shortest printed decimal and
# summed with 10 fractional digits, which keeps sums independent of partitioning.
MONEY_TYPE = "decimal(38,10)"

# Plain decimal text: optional sign, digits, optional point with digits, optional exponent.
PLAIN_DECIMAL = r"^\s*[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?\s*$"
# Plain integer text: optional sign and digits only.
PLAIN_INTEGER = r"^[+-]?[0-9]+$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nan_to_null(value: Column | str) -> Column:
    """A double with NaN replaced by null."""
    c = _col(value)
    return F.when(~F.isnan(c), c)


def lenient_double(text: Column | str) -> Column:
    """Double from JSON number text or quoted plain decimal text; anything else is null.

    NaN, decimal commas, thousands separators and empty text give null, never an error.
    """
    c = _col(text)
    parsed = F.when(c.rlike(PLAIN_DECIMAL), F.trim(c).try_cast("double"))
    return F.when(~F.isnan(parsed), parsed)


def lenient_integer(text: Column | str, type_name: str = "bigint") -> Column:
    """Integer from JSON integer text or text holding only an integer; else null."""
    c = _col(text)
    return F.when(c.rlike(PLAIN_INTEGER), c.try_cast(type_name))


def value_band(value: Column | str) -> Column:
    """One of the five value bands; upper bounds are inclusive, NaN counts as missing."""
    v = nan_to_null(value)
    expr = F.when(v.isNull(), F.lit(VALUE_BAND_MISSING))
    for label, bound in VALUE_BANDS:
        expr = expr.when(v <= F.lit(bound), F.lit(label)) if bound is not None else expr.otherwise(F.lit(label))
    return expr


def money_decimal(value: Column | str) -> Column:
    """The value as an exact decimal (shortest printed form of the double); NaN is null."""
    return nan_to_null(value).try_cast(MONEY_TYPE)


def money_round(amount: Column | str) -> Column:
    """Stored money figure: a missing amount becomes 0, then half-up rounding to cents."""
    return F.round(F.coalesce(_col(amount).try_cast(MONEY_TYPE), F.lit(0).cast(MONEY_TYPE)), 2).cast("double")

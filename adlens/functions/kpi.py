"""Ratio and calendar helpers shared by the KPI reports."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ratio_or(num, den, default) -> Column:
    """num / den as double when den > 0, else `default` (a literal or NULL).

    A NULL numerator gives NULL, as SQL division does.
    """
    num, den = _col(num), _col(den)
    value = num.cast("double") / den.cast("double")
    return F.when(den > 0, value).otherwise(default)


def ratio_or_zero(num, den) -> Column:
    return ratio_or(num, den, F.lit(0.0))


def ratio_or_null(num, den) -> Column:
    return ratio_or(num, den, F.lit(None).cast("double"))


def week_monday(c) -> Column:
    """Monday of the ISO week holding date `c`, as a date."""
    return F.date_trunc("week", _col(c)).cast("date")

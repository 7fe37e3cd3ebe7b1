"""Column expressions that turn exported text into typed values.

Parsing is strict: a value must have exactly the exported shape and be a real
calendar date or clock time, otherwise it becomes NULL and the row is kept.
A shape check runs first because Spark's string casts are lenient (they accept
'2026-1-5' or a date alone as a timestamp).
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# yyyy-MM-dd with ASCII digits only; \z, unlike $, allows no line break at the end.
DATE_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
# yyyy-MM-dd, 'T' or one blank, HH:mm:ss, optional fraction of 1 to 6 digits.
EVENT_TS_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?\z"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_date(c) -> Column:
    """Date from yyyy-MM-dd text; NULL for NULL, empty, malformed or impossible dates."""
    c = _col(c)
    return F.when(c.rlike(DATE_TEXT), c.try_cast("date"))


def parse_event_ts(c) -> Column:
    """Timestamp from event text without zone, read in the session time zone (UTC)."""
    c = _col(c)
    return F.when(c.rlike(EVENT_TS_TEXT), c.try_cast("timestamp"))


def date_is_bad(c) -> Column:
    """True for non-NULL text that parse_date cannot use."""
    c = _col(c)
    return c.isNotNull() & parse_date(c).isNull()


def event_ts_is_bad(c) -> Column:
    """True for non-NULL text that parse_event_ts cannot use."""
    c = _col(c)
    return c.isNotNull() & parse_event_ts(c).isNull()


def is_valid_money(c) -> Column:
    """Money kept by cleaning: a number at or above zero (NULL, NaN and negatives fail).

    Spark orders NaN above every number, so NaN must be excluded explicitly.
    """
    c = _col(c)
    return (c >= 0) & ~F.isnan(c)


def money_is_bad(c) -> Column:
    """True for non-NULL money that cleaning drops: NaN or negative."""
    c = _col(c)
    return c.isNotNull() & (F.isnan(c) | (c < 0))

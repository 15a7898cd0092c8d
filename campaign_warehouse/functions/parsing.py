"""Text-to-value conversions for report fields.

Everything here is a built-in Spark expression, so it runs inside whole-stage code
generation and never depends on the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A whole number: optional sign and decimal digits, with spaces around. ``\z`` is the absolute
# end of the text (``$`` would also accept a trailing line break).
_INTEGER = r"^ *[+-]?[0-9]+ *\z"

# Accepted shapes of the report ``Date`` field after trimming spaces: YYYY-MM-DD, the same
# followed by HH:MM:SS, or M/D/YYYY with one- or two-digit month and day.
_DATE_SHAPE = r"^(?:[0-9]{4}-[0-9]{2}-[0-9]{2}(?: [0-9]{2}:[0-9]{2}:[0-9]{2})?|[0-9]{1,2}/[0-9]{1,2}/[0-9]{4})\z"

SECONDS_PER_DAY = 86400


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_integer(c: Column | str) -> Column:
    """Text to a signed 64-bit integer; null unless the trimmed text is a whole number
    that fits. Leading zeros and a '+' sign are accepted ('007' is 7).

    The cast alone would also drop control characters at either end, hence the pattern. Both are
    single calls on the text as it stands: a filter over many fields then stays small enough for
    the JVM to compile it, which matters more than the cost of the pattern.
    """
    c = _col(c)
    return F.when(c.rlike(_INTEGER), c.try_cast("bigint"))


def integer_text_invalid(c: Column | str) -> Column:
    """True when the text is present but is not a valid 64-bit whole number."""
    c = _col(c)
    return c.isNotNull() & parse_integer(c).isNull()


def parse_log_date(c: Column | str) -> Column:
    """Report date text to epoch seconds in UTC.

    Accepted after trimming spaces: ``YYYY-MM-DD``, ``YYYY-MM-DD HH:MM:SS`` (24-hour) and
    ``M/D/YYYY`` with one- or two-digit month and day. A time of day is kept. Impossible
    dates, any other text and null give null. The text is read with its zone, UTC, so the value
    never depends on the machine or session time zone.
    """
    t = F.trim(_col(c))
    month_and_day = F.replace(F.substring_index(t, "/", 2), F.lit("/"), F.lit("-"))
    day = F.when(t.contains("/"), F.concat(F.substring_index(t, "/", -1), F.lit("-"), month_and_day)).otherwise(t)
    moment = F.concat(day, F.when(F.length(t) == 19, "Z").otherwise(" 00:00:00Z"))
    return F.when(t.rlike(_DATE_SHAPE), F.unix_seconds(moment.try_cast("timestamp")))


def epoch_day(c: Column | str) -> Column:
    """UTC calendar date of epoch seconds (floor division, so times before 1970 work)."""
    return F.date_from_unix_date(F.floor(_col(c) / SECONDS_PER_DAY).cast("int"))


def day_start_seconds(day: Column | str) -> Column:
    """Epoch seconds of the start (00:00 UTC) of a calendar date."""
    return F.unix_date(_col(day)).cast("bigint") * SECONDS_PER_DAY

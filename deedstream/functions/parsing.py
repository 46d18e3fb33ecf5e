"""Lenient parsers for the raw text fields of a sale record.

Every parser is a built-in Spark expression (no Python UDF), so it stays inside
whole-stage code generation and gives the same answer whatever the session time
zone is.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal number with optional sign, fraction and exponent. Anything else
# ('1,200', '$5', 'NaN', 'inf', '12d', '0x1p3') is not a number here.
NUMERIC_PATTERN = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$"

# ISO 8601: a date, an optional time after 'T' or a space (with optional seconds
# and fraction), then an optional UTC offset ('Z', '+hh:mm', '+hhmm', '+hh').
DATE_PATTERN = (
    r"^([0-9]{4}-[0-9]{2}-[0-9]{2})"
    r"(?:[T ]([0-9]{2}:[0-9]{2}(?::[0-9]{2}(?:[.][0-9]+)?)?))?"
    r"(Z|[+-][0-9]{2}(?::?[0-9]{2})?)?$"
)

# The usual form, which Spark's cast takes as it is: a date, alone or with a time in seconds.
PLAIN_DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}(?:[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(?:[.][0-9]+)?)?$"

# What Spark's cast needs before and in a UTC offset: a time, its seconds, the offset's minutes.
OFFSET_COMPLETIONS = [
    (r"^([0-9]{4}-[0-9]{2}-[0-9]{2})(Z|[+-][0-9]{2}(?::?[0-9]{2})?)$", "$1T00:00:00$2"),
    (r"([T ][0-9]{2}:[0-9]{2})(Z|[+-][0-9:]+)$", "$1:00$2"),
    (r"(:[0-9]{2}(?:[.][0-9]+)?[+-][0-9]{2})$", "$1:00"),
]

# Accepted only on request: MM/DD/YYYY, and numbers with a comma before every three digits.
US_DATE_PATTERN = r"^([0-9]{2})/([0-9]{2})/([0-9]{4})$"
GROUPED_PATTERN = r"^[+-]?[0-9]{1,3}(,[0-9]{3})+([.][0-9]+)?$"


def strip_text(c: Column) -> Column:
    """Remove spaces at both ends of a text column."""
    return F.trim(c)


def parse_numeric(c: Column, grouped: bool = False) -> Column:
    """Trimmed text that is a plain decimal number, as a double; otherwise null.

    With ``grouped``, numbers with thousands separators such as 1,234,000.5 count too.
    """
    t = strip_text(c)
    parsed = F.when(t.rlike(NUMERIC_PATTERN), t.try_cast("double"))
    return parsed.when(t.rlike(GROUPED_PATTERN), F.replace(t, F.lit(","), F.lit("")).try_cast("double")) if grouped else parsed


def is_numeric_text(c: Column) -> Column:
    """True when the trimmed text is a plain decimal number (null stays null)."""
    return strip_text(c).rlike(NUMERIC_PATTERN)


def parse_timestamp(c: Column, us_dates: bool = False) -> Column:
    """Lenient ISO 8601 parse to a zone-less timestamp holding UTC.

    Only text of the ISO shape passes the guard; Spark's own timestamp cast then
    validates the calendar ('02-30' or hour 99 give null) and converts an offset to
    the instant, which is shown as UTC wall-clock time. Requires a UTC session time
    zone (see ``deedstream.session.configure``). Text in any other form, such as
    MM/DD/YYYY, 'N/A' or empty text, gives null; ``us_dates`` accepts MM/DD/YYYY too.
    """
    t = strip_text(c)
    full = t
    for pattern, completed in OFFSET_COMPLETIONS:
        full = F.regexp_replace(full, pattern, completed)
    # Completing a text takes most of the time, so the usual form goes past it.
    parsed = F.when(t.rlike(PLAIN_DATE_PATTERN), t.try_cast("timestamp_ntz"))
    parsed = parsed.when(t.rlike(DATE_PATTERN), full.try_cast("timestamp").cast("timestamp_ntz"))
    us_date = F.regexp_replace(t, US_DATE_PATTERN, "$3-$1-$2").try_cast("date").cast("timestamp_ntz")
    return parsed.when(t.rlike(US_DATE_PATTERN), us_date) if us_dates else parsed


def has_utc_offset(c: Column) -> Column:
    """True when the raw date text carries a UTC offset."""
    return F.regexp_extract(strip_text(c), DATE_PATTERN, 3) != ""


def written_month(c: Column) -> Column:
    """The month written in the date text, before any offset is applied."""
    day = F.regexp_extract(strip_text(c), DATE_PATTERN, 1)
    return month_start(day.try_cast("date"))


def month_start(c: Column) -> Column:
    """Midnight on the first day of the month, as a zone-less timestamp."""
    return F.trunc(c, "MM").cast("timestamp_ntz")


def price_per_sqft(price: Column, area: Column) -> Column:
    """Price divided by area, unrounded; null rather than an error on zero area."""
    return F.try_divide(price, area)

"""Text cleaning and strict casts, all as built-in Column expressions (JVM-side, codegen)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space as Unicode defines it (the White_Space property), plus the ASCII file, group,
# record and unit separators, which text tools also treat as space.
WHITESPACE = ("\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
              "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
              "\u2028\u2029\u202f\u205f\u3000")

# Money written as an optional minus, digits, and optionally a point with one or two digits.
MONEY_PATTERN = r"^-?[0-9]+(\.[0-9]{1,2})?$"
# Calendar date written as four-digit year, two-digit month and day.
ISO_DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(c: Column | str) -> Column:
    """Remove leading and trailing white space (tabs, newlines, Unicode spaces too).

    ``btrim`` with a character set is a linear scan from both ends, cheaper than a regex.
    """
    return F.btrim(_col(c), F.lit(WHITESPACE))


def blank_to_null(c: Column | str) -> Column:
    """Empty text becomes NULL; other values pass through."""
    c = _col(c)
    return F.when(c == "", F.lit(None).cast("string")).otherwise(c)


def clean_text(c: Column | str) -> Column:
    """Trim white space, then turn empty text into NULL. Case is kept."""
    return blank_to_null(strip_ws(c))


def is_blank(c: Column | str) -> Column:
    """True when the value is NULL or only white space."""
    c = _col(c)
    return c.isNull() | (strip_ws(c) == "")


def strict_money(c: Column | str, precision: int = 18, scale: int = 2) -> Column:
    """Cast cleaned money text to decimal only when it matches MONEY_PATTERN, else NULL."""
    c = _col(c)
    return F.when(c.rlike(MONEY_PATTERN), c.try_cast(f"decimal({precision},{scale})"))


def strict_iso_date(c: Column | str) -> Column:
    """Cast cleaned text to a date only when it is YYYY-MM-DD naming a real day, else NULL."""
    c = _col(c)
    return F.when(c.rlike(ISO_DATE_PATTERN), F.try_to_date(c, "yyyy-MM-dd"))


def first_line(c: Column | str) -> Column:
    """Text up to the first line break."""
    return F.regexp_extract(_col(c), r"^([^\r\n]*)", 1)


def month_start(c: Column | str) -> Column:
    """First day of the month of a date or timestamp, as a date."""
    return F.trunc(_col(c).cast("date"), "month")


def midnight_utc(c: Column | str) -> Column:
    """A date read as 00:00 of that day in the session time zone (UTC for these jobs)."""
    return _col(c).cast("date").cast("timestamp")

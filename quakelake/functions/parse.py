"""Column expressions that read raw catalogue and feed text.

Every event table arrives as text.  These helpers turn that text into typed
values without ever raising: anything that does not follow the rule becomes
NULL.  They are plain Catalyst expressions (regex gates plus ``try_`` casts),
so they stay inside whole-stage code generation and never leave the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space ignored around numbers and codes: space, tab, newline,
# vertical tab, form feed and carriage return.
WHITESPACE = " \t\n\x0b\f\r"

# A decimal number (optional sign, digits with an optional fraction or a bare
# fraction, optional exponent) or the special texts NaN and Infinity, each
# optionally signed, with white space allowed around it.
NUMBER_PATTERN = (
    r"^[ \t\n\x0B\f\r]*[+-]?"
    r"((\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?|NaN|Infinity)"
    r"[ \t\n\x0B\f\r]*$"
)

# Day-first catalogue date: exactly dd/MM/yyyy, nothing around it.
DAY_FIRST_PATTERN = r"^\d{2}/\d{2}/\d{4}\z"
DAY_FIRST_FORMAT = "dd/MM/yyyy"

# ISO 8601 UTC instant: yyyy-MM-ddTHH:mm:ss, an optional fraction of one to
# nine digits, then Z or +00:00.
INSTANT_PATTERN = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|\+00:00)\z"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def to_number(c: str | Column) -> Column:
    """Read text as a double: decimal text, NaN or Infinity; else NULL."""
    c = _col(c)
    return F.when(c.rlike(NUMBER_PATTERN), c.try_cast("double")).otherwise(
        F.lit(None).cast("double")
    )


def is_blank(c: str | Column) -> Column:
    """True for non-NULL text that is empty or only white space."""
    c = _col(c)
    return c.isNotNull() & (F.btrim(c, F.lit(WHITESPACE)) == F.lit(""))


def is_bad_number(c: str | Column) -> Column:
    """True for non-blank text that does not read as a number."""
    c = _col(c)
    return c.isNotNull() & ~is_blank(c) & ~c.rlike(NUMBER_PATTERN)


def is_finite(c: str | Column) -> Column:
    """True for a double that is neither NULL, NaN nor infinite."""
    c = _col(c)
    return (
        c.isNotNull()
        & ~F.isnan(c)
        & (c != F.lit(float("inf")))
        & (c != F.lit(float("-inf")))
    )


def finite_or_null(c: str | Column) -> Column:
    """The double when finite, else NULL; feeds aggregates that skip bad values."""
    c = _col(c)
    return F.when(is_finite(c), c)


def not_nan_or_null(c: str | Column) -> Column:
    """The double unless it is NaN; infinities are kept."""
    c = _col(c)
    return F.when(~F.isnan(c), c)


def parse_date(
    c: str | Column, fmt: str = DAY_FIRST_FORMAT, pattern: str | None = DAY_FIRST_PATTERN
) -> Column:
    """Date of text in format ``fmt`` naming a real day; else NULL.

    ``pattern``, when given, must match the whole text first, which rules out
    the looser forms the date parser would otherwise accept (unpadded fields,
    surrounding white space).
    """
    c = _col(c)
    parsed = F.try_to_date(c, fmt)
    return parsed if pattern is None else F.when(c.rlike(pattern), parsed)


def parse_timestamp(
    c: str | Column, fmt: str = DAY_FIRST_FORMAT, pattern: str | None = DAY_FIRST_PATTERN
) -> Column:
    """Timestamp of text in format ``fmt``; NULL when it does not parse.

    Like ``parse_date`` but keeps a time of day when the format has one.
    """
    c = _col(c)
    parsed = F.try_to_timestamp(c, F.lit(fmt))
    return parsed if pattern is None else F.when(c.rlike(pattern), parsed)


def extract_year(date: Column) -> Column:
    """Calendar year of a date as int."""
    return F.year(date).cast("int")


def day_first_date(c: str | Column) -> Column:
    """Date of exact dd/MM/yyyy text naming a real day; else NULL."""
    return parse_date(c)


def day_first_year(c: str | Column) -> Column:
    """Calendar year of a day-first date as int; NULL when it does not parse."""
    return extract_year(day_first_date(c))


def to_instant(c: str | Column) -> Column:
    """Timestamp of an ISO 8601 UTC instant (Z or +00:00); else NULL.

    The zone suffix is part of the text, so the result does not depend on the
    session time zone.
    """
    c = _col(c)
    return F.when(c.rlike(INSTANT_PATTERN), c.try_cast("timestamp"))


def instant_fraction(c: str | Column) -> Column:
    """Fraction of a second of an instant as nine digits; timestamps keep only six."""
    return F.rpad(F.regexp_extract(_col(c), r"\.(\d+)", 1), 9, "0")


def instant_utc_day(c: str | Column) -> Column:
    """UTC calendar date of a readable instant, taken from its own digits."""
    c = _col(c)
    return F.when(to_instant(c).isNotNull(), F.to_date(F.substring(c, 1, 10)))


def normalise_code(c: str | Column) -> Column:
    """Network or scale code: white space trimmed, upper-cased."""
    return F.upper(F.btrim(_col(c), F.lit(WHITESPACE)))


def normalise_label(c: str | Column) -> Column:
    """Free label such as an event type or status: trimmed, lower-cased."""
    return F.lower(F.btrim(_col(c), F.lit(WHITESPACE)))


def text_shape(c: str | Column) -> Column:
    """Shape of a text: every decimal digit becomes 9, every letter a."""
    c = _col(c)
    return F.regexp_replace(F.regexp_replace(c, r"\p{Nd}", "9"), r"\p{L}", "a")

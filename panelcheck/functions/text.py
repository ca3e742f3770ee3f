"""Text helpers: statement value parsing and calendar-quarter labels."""

from pyspark.sql import Column, functions as F

# A plain or scientific decimal number: optional sign, digits with an optional
# point, optional exponent.  No thousands separators, no words.
NUMBER_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"

# A calendar quarter written YYYYQn.
QUARTER_PATTERN = r"^[0-9]{4}Q[1-4]\z"


def _col(c):
    return F.col(c) if isinstance(c, str) else c


def strip_blanks(c) -> Column:
    """The text without leading and trailing white space of any kind, such as no-break blanks and line separators."""
    return F.regexp_replace(_col(c), r"(?U)^\s+|\s+\z", "")


def parse_number(c) -> Column:
    """The value text as a double; NULL for NULL, 'NaN' or text that is not a number."""
    t = strip_blanks(c)
    return F.when(t.rlike(NUMBER_PATTERN), t.try_cast("double"))


def is_bad_number(c) -> Column:
    """True for non-NULL text that is neither 'NaN' nor a number once blanks are trimmed."""
    t = strip_blanks(c)
    return _col(c).isNotNull() & (t != F.lit("NaN")) & ~t.rlike(NUMBER_PATTERN)


def well_formed_quarter(c) -> Column:
    """True when the text is exactly YYYYQn with n from 1 to 4 (NULL counts as false)."""
    return F.coalesce(_col(c).rlike(QUARTER_PATTERN), F.lit(False))


def quarter_index(c) -> Column:
    """Quarters since year 0 (year * 4 + n - 1) for a well-formed label, else NULL."""
    c = _col(c)
    return F.when(
        well_formed_quarter(c),
        F.substring(c, 1, 4).cast("int") * 4 + F.substring(c, 6, 1).cast("int") - 1,
    )


def quarter_of_index(idx) -> Column:
    """The YYYYQn label of a quarter index."""
    idx = _col(idx)
    year = F.floor(idx / 4).cast("int")
    return F.concat(F.lpad(year.cast("string"), 4, "0"), F.lit("Q"), (idx - year * 4 + 1).cast("string"))


def quarter_label(d) -> Column:
    """The calendar quarter containing a date, as YYYYQn (2024-01-31 -> 2024Q1)."""
    d = _col(d)
    return F.concat(F.lpad(F.year(d).cast("string"), 4, "0"), F.lit("Q"), F.quarter(d).cast("string"))

"""Numeric column helpers with the missing-value rules of the panel.

A measure is missing when it is NULL or NaN.  Spark treats NaN as an ordinary
value that equals itself and sorts above every number, so comparisons on raw
columns would flag NaN rows; ``clean`` turns NaN into NULL first.
"""

from pyspark.sql import Column, functions as F


def _null_double() -> Column:
    return F.lit(None).cast("double")


def _inf() -> Column:
    return F.lit(float("inf"))


def _col(c):
    return F.col(c) if isinstance(c, str) else c


def clean(c) -> Column:
    """The double column with NaN replaced by NULL."""
    return F.nanvl(_col(c).cast("double"), _null_double())


def is_missing(c) -> Column:
    """True when the value is NULL or NaN."""
    c = _col(c)
    return c.isNull() | F.isnan(c)


def ieee_div(a, b) -> Column:
    """IEEE-754 division that never raises.

    nonzero/0 is signed infinity, 0/0 and inf/inf are missing (NULL), and a
    missing operand gives NULL.  Plain ``/`` raises under ANSI mode and
    ``try_divide`` alone would lose the infinities.
    """
    a = clean(a)
    b = clean(b)
    quotient = (
        F.when(b == 0, F.when(a == 0, _null_double()).otherwise(F.signum(a) * _inf()))
        .otherwise(F.try_divide(a, b))
    )
    return F.nanvl(quotient, _null_double())


def fixed(c, decimals: int) -> Column:
    """Fixed-point text of a double, as Python's ``f"{x:.Nf}"`` prints it.

    Java's DecimalFormat behind ``format_number`` with a pattern rounds the
    exact binary value half-to-even, as Python does (0.25 -> 0.2,
    2.675 -> 2.67); the pattern keeps out thousands separators.  Infinity
    prints as ``inf``.
    """
    pattern = "0" if decimals == 0 else "0." + "0" * decimals
    text = F.call_function("format_number", _col(c).cast("double"), F.lit(pattern))
    return F.replace(text, F.lit("∞"), F.lit("inf"))


def percent(c, decimals: int = 1) -> Column:
    """Percent text, as Python's ``f"{x:.1%}"``: the value times 100, then a percent sign."""
    return F.concat(fixed(_col(c) * F.lit(100.0), decimals), F.lit("%"))

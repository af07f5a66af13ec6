"""Column expressions shared by the jobs.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation; none of them calls Python per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Outer padding that cleaning removes: spaces and tabs at either end.
OUTER_BLANKS = " \t"


def col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_blanks(c) -> Column:
    """Remove outer spaces and tabs, keeping case; ``trim`` would leave tabs."""
    return F.btrim(col(c), F.lit(OUTER_BLANKS))


def clean_key(c) -> Column:
    """Strip outer spaces and tabs; an empty result becomes null."""
    stripped = strip_blanks(c)
    return F.when(stripped != "", stripped)


def trending_day(c="trending_date") -> Column:
    """Read a ``YY.DD.MM`` list date as the date ``20YY-MM-DD`` (null if invalid)."""
    return F.try_to_date(F.concat(F.lit("20"), col(c)), "yyyy.dd.MM")


def int_div(num: Column, den: Column) -> Column:
    """Integer division that truncates toward zero (SQL ``div``)."""
    return F.call_function("div", num, den)


def percent_hundredths(num, den) -> Column:
    """``100 * num / den`` in hundredths, rounded half up with integer arithmetic.

    ``(20000 * num + den) div (2 * den)`` is exact for non-negative inputs, so
    no binary floating point decides a rounding.  Null when ``den`` is zero or
    either side is null.
    """
    n = col(num).cast("long")
    d = F.nullif(col(den).cast("long"), F.lit(0))
    return int_div(n * 20000 + d, d * 2)


def hundredths_to_double(h) -> Column:
    """Hundredths as a double with two decimals, e.g. 8538 -> 85.38."""
    return col(h).cast("double") / 100


def percent(num, den) -> Column:
    """``100 * num / den`` rounded half up to two decimals, as a double."""
    return hundredths_to_double(percent_hundredths(num, den))


def hundredths_text(h) -> Column:
    """Render hundredths with exactly two decimals, e.g. 105000 -> '1050.00'."""
    h = col(h)
    return F.format_string("%d.%02d", int_div(h, F.lit(100)), F.pmod(h, F.lit(100)))


def ratio_hundredths_text(c) -> Column:
    """Render a two-decimal double (``percent`` output) back as exact text."""
    return hundredths_text(F.round(col(c) * 100).cast("long"))

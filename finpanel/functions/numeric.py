"""Scalar column helpers shared by every operator.

All of them build JVM-side expressions, so they stay inside whole-stage
code generation; none of them is a Python UDF.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters stripped from both ends of labels and cell text: ASCII white
# space plus the no-break and other fixed-width spaces that spreadsheets emit.
EDGE_SPACE = " \t\n\x0b\f\r\u00a0\u2007\u202f\ufeff"

# A plain decimal number: optional sign, digits, optional point and fraction,
# optional exponent.  Comma grouping, parentheses and words do not match.
PLAIN_DECIMAL = r"^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$"


def col_(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_space(c: Column | str) -> Column:
    """Remove white space (including no-break spaces) from both ends.

    A character-set trim, not a regular expression: it runs on every line of
    the largest table.
    """
    return F.btrim(col_(c), F.lit(EDGE_SPACE))


def parse_plain_decimal(c: Column | str) -> Column:
    """Lenient number parse: the trimmed text when it is a plain decimal, else NULL.

    Only text that isn't one as it stands is trimmed.
    """
    c, t = col_(c), strip_space(c)
    return F.when(c.rlike(PLAIN_DECIMAL), c.try_cast("double")).when(t.rlike(PLAIN_DECIMAL), t.try_cast("double"))


def rnd(c: Column | str, places: int) -> Column:
    """Round half to even on the scaled binary value, like NumPy's ``round``.

    ``x * 10^N`` is rounded to the nearest integer (ties to even) and divided
    back.  Spark's ``round`` and ``bround`` round the decimal expansion instead
    and disagree with NumPy on values such as 1.015.
    """
    scale = float(10 ** places)
    return F.rint(col_(c) * F.lit(scale)) / F.lit(scale)


def div(a: Column | str, b: Column | str) -> Column:
    """Division that yields NULL for a NULL operand or a zero divisor."""
    return F.try_divide(col_(a), col_(b))


def pct(a: Column | str, b: Column | str) -> Column:
    """100 x a / b, NULL for NULL operands or a zero divisor."""
    return F.lit(100.0) * div(a, b)


def flag(c: Column) -> Column:
    """A boolean that is never NULL: NULL counts as false."""
    return F.coalesce(c, F.lit(False))


def halfup_decimal(c: Column | str, precision: int, scale: int) -> Column:
    """Store a double as DECIMAL(p, s), rounding halves away from zero.

    The cast goes through the shortest decimal text of the double, so 1.005 is
    stored as 1.01, as a reader of the number would expect.  A value that the type
    can't hold becomes NULL.
    """
    return F.round(col_(c), scale).try_cast(f"decimal({precision},{scale})")

"""Numeric parsing and range repair of raw cells."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from haulwise.functions.text import _as_col, unicode_trim

# A plain decimal number: optional sign, digits with an optional fraction (or a
# fraction alone), optional exponent.  Anything else (decimal commas, units,
# "NaN", "Infinity", type suffixes such as "1d") is rejected before casting,
# because Spark's cast accepts several of those forms.
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def coerce_numeric(c: Column | str) -> Column:
    """Parse a trimmed decimal text as double; anything else becomes null."""
    t = unicode_trim(_as_col(c))
    v = F.when(t.rlike(DECIMAL_PATTERN), t.try_cast("double"))
    return F.when(~F.isnan(v) & (F.abs(v) != F.lit(float("inf"))), v)


def repair_year(v: Column | str, low: int = 2000, high: int = 2100) -> Column:
    """Keep years in [low, high]; years in [100, 1000) that lost a digit are
    multiplied by ten and kept when the result lies in [low, high].  Result is an
    integer truncated toward zero, or null."""
    v = _as_col(v)
    repaired = (v * 10).cast("int")
    return (
        F.when(v.between(low, high), v.cast("int"))
        .when((v >= 100) & (v < 1000) & repaired.between(low, high), repaired)
        .cast("int")
    )


def validate_month(m: Column | str) -> Column:
    """Month number truncated to an integer when it lies in 1-12, else null."""
    m = _as_col(m)
    return F.when((m >= 1) & (m <= 12), m.cast("int"))

"""Date parsing for raw day-first date texts, durations and month starts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from haulwise.functions.text import _as_col, unicode_trim

# A time of day; its seconds may carry up to six decimals.
_TIME = r"(?:[ T][0-9]{1,2}:[0-9]{2}(?::[0-9]{2}(?:\.[0-9]{1,6})?)?)?"
# Slashes are always day/month/year, dashes always year-month-day; both may
# carry a time of day.  Any other shape is not a date.
DASH_DATE = r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}" + _TIME + "$"
DATE_SHAPE = r"^(?:[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}|[0-9]{4}-[0-9]{1,2}-[0-9]{1,2})" + _TIME + "$"

MICROS_PER_DAY = 86_400_000_000


def _timestamp_from_parts(shape_ok: Column, slash: Column, parts: Column) -> Column:
    """The time stamp of a date text from its runs of digits; null unless the shape is a date's."""

    def text(i: int) -> Column:
        return F.coalesce(F.try_element_at(parts, F.lit(i)), F.lit("0"))

    def part(i: int) -> Column:
        return F.try_element_at(parts, F.lit(i)).cast("int")

    year = F.when(slash, part(3)).otherwise(part(1))
    day = F.when(slash, part(1)).otherwise(part(3))
    hour, minute = text(4).cast("int"), text(5).cast("int")
    second = F.concat(text(6), F.lit("."), text(7)).cast("decimal(16,6)")
    # make_timestamp rolls a 60th second over into the next minute; as text it is no time
    return F.when(shape_ok & (text(6) < "60"), F.try_make_timestamp_ntz(year, part(2), day, hour, minute, second))


def _digits(t: Column) -> Column:
    return F.regexp_extract_all(t, F.lit("[0-9]+"), 0)


def parse_dayfirst(c: Column | str) -> Column:
    """Parse ``d/M/yyyy`` or ``yyyy-M-d`` text, optionally followed by a space or
    ``T`` and ``H:mm[:ss[.ffffff]]``, into a ``timestamp_ntz``.  Impossible dates and
    every other shape give null."""
    t = unicode_trim(_as_col(c))
    return _timestamp_from_parts(t.rlike(DATE_SHAPE), t.contains("/"), _digits(t))


def with_parsed_date(df, raw: str, out: str):
    """Add ``out``: :func:`parse_dayfirst` of column ``raw``, computed in stages.

    The trimmed text, its shape check and its digit groups are each computed
    once in their own projection, so the regular expressions run once per row
    even where the final expression is used several times downstream.
    """
    t, ok, slash, parts = (f"__{out}_{x}" for x in ("t", "ok", "slash", "parts"))
    staged = df.withColumn(t, unicode_trim(F.col(raw))).select(
        "*",
        F.col(t).rlike(DATE_SHAPE).alias(ok),
        F.col(t).contains("/").alias(slash),
        _digits(F.col(t)).alias(parts),
    )
    return staged.withColumn(out, _timestamp_from_parts(F.col(ok), F.col(slash), F.col(parts))).drop(
        t, ok, slash, parts
    )


def local_micros(ts: Column | str) -> Column:
    """Microseconds from 1970 to a ``timestamp_ntz``, every day having 24 hours.

    Spark's own differences go through the session's time zone and its clock changes.
    """
    ts = _as_col(ts)
    minutes = (F.unix_date(F.to_date(ts)).cast("long") * 24 + F.hour(ts)) * 60 + F.minute(ts)
    return minutes * 60_000_000 + (F.extract(F.lit("SECOND"), ts) * 1_000_000).cast("long")


def duration_days(start: Column | str, end: Column | str) -> Column:
    """Floor of (end - start) in days, counting fractions of a day; negatives kept."""
    return F.floor((local_micros(end) - local_micros(start)) / F.lit(MICROS_PER_DAY)).cast("double")


def first_of_month(year: Column | str, month: Column | str) -> Column:
    """First day of the month, null unless year and month form a valid date."""
    y, m = _as_col(year), _as_col(month)
    return F.when(
        y.isNotNull() & m.between(1, 12) & y.between(1, 9999), F.make_date(y, m, F.lit(1))
    )

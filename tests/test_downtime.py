"""Failure curves, repair hours, stops and breaks against plain counting over whole tables."""

from __future__ import annotations

import datetime as dt
from statistics import mean

import pytest

from haulwise.functions import duration_days
from haulwise.operators.dedupe import dedupe_weighings, orders_current_state

DAY, HOUR = dt.timedelta(1), dt.timedelta(hours=1)


def covered(intervals) -> dt.timedelta:
    total, until = dt.timedelta(0), dt.datetime.min
    for start, end in sorted(intervals):
        total += max(dt.timedelta(0), end - max(start, until))
        until = max(until, end)
    return total


def test_days_have_24_hours_in_every_time_zone(spark):
    """New York skips an hour on 14 March 2021."""
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        row = spark.sql("select timestamp_ntz'2021-03-14 00:00' a, timestamp_ntz'2021-03-15 00:00' b")
        assert row.select(duration_days("a", "b")).first()[0] == 1.0
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)

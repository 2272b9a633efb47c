"""Maintenance indicators on rows worked out by hand."""

from __future__ import annotations

import datetime as dt

from haulwise.model.forest import yearly_backtest
from haulwise.schemas import FEATURES

LANDED = dt.datetime(2021, 12, 1)


def order(number, start, end, order_class="PMM1", vehicle="101"):
    return (number, vehicle, order_class, start, end, None, "h", "f", LANDED)


def weighing(ticket, date, weight, vehicle="TM-101"):
    return (ticket, vehicle, date, weight, None, "h", "f", LANDED)


def test_backtest_trains_on_earlier_years_only(spark):
    columns = ["periodo", "y_pmm1", *FEATURES]
    rows = []
    for year, labels in ((2019, [0, 0]), (2020, [0, 1, 1, 0]), (2021, [1, 0])):
        rows += [(dt.date(year, 1, 1), y, *[float(y)] * len(FEATURES)) for y in labels]
    df = spark.createDataFrame(rows, "periodo date, y_pmm1 int, " + ", ".join(f"{c} double" for c in columns[2:]))
    first, second = yearly_backtest(df, num_trees=5, max_depth=3)
    assert first == (2020, 2, 4, 2, False, None, None, None, 1.0)
    assert second[:5] == (2021, 6, 2, 1, True) and second[8] == 1.0

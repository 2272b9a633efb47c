"""Conforming workbook sheets whose layout is known only by their headers.

Works on :func:`haulwise.sources.workbook_cells.role_rows`: a role without a
column is not an error, its key is the empty string and its values are null.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from haulwise.functions import coerce_numeric, duration_days, normalize_order_class, with_split_period
from haulwise.operators.conform import _dated, _keyed, conform_weighings

def conform_sheet_weighings(rows: DataFrame) -> DataFrame:
    """Rows of sheets with a weight and no order class -> ``equipo, fecha, year, month, toneladas``."""
    weighings = rows.where("has_hauling_weight and not has_order_class")
    return conform_weighings(weighings, vehicle="hauling_vehicle", date="hauling_date", weight="hauling_weight")


def conform_sheet_orders(rows: DataFrame) -> DataFrame:
    """Rows of sheets with an order class -> ``equipo, year, month, clase, dias_om``.

    A sheet with a date column takes its periods from it, also where no date can be
    read.  A sheet without one uses the period text of its ``month`` column, or plain
    numbers if it has a ``year`` column too; else its month and year columns.  The
    duration is counted from start to end where the sheet has both, and read from its
    duration column otherwise.
    """
    staged = _dated(rows.where("has_order_class"), "order_date", "_date")
    staged = _dated(_dated(_keyed(staged, "order_vehicle"), "order_start", "_ini"), "order_end", "_fin")
    by_date, by_text = F.col("has_order_date"), F.col("has_period_text")
    by_numbers = by_text & F.col("has_year_text")
    staged = staged.withColumn("_text", F.when(by_text, F.col("period_text")).otherwise(F.col("order_month")))
    staged = with_split_period(staged, "_text", "_pmonth", "_pyear")
    month = (
        F.when(by_date, F.month("_date").cast("double"))
        .when(by_numbers, coerce_numeric("period_text"))
        .otherwise(F.col("_pmonth"))
    )
    year = (
        F.when(by_date, F.year("_date").cast("double"))
        .when(by_numbers, coerce_numeric("year_text"))
        .when(~by_text & F.col("has_order_year"), coerce_numeric("order_year"))
        .otherwise(F.col("_pyear"))
    )
    measured = F.col("has_order_start") & F.col("has_order_end")
    days = F.when(measured, duration_days("_ini", "_fin")).otherwise(coerce_numeric(F.col("order_duration")))
    return staged.select(
        F.col("_equipo").alias("equipo"),
        year.alias("year"),
        month.alias("month"),
        normalize_order_class(F.col("order_class")).alias("clase"),
        days.alias("dias_om"),
    )

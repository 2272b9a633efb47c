"""Conforming raw weighings and maintenance orders to typed, keyed rows.

Each function is a narrow projection (no shuffle): raw text columns become the
canonical vehicle key, a parsed period, the order class and numeric measures.
Column names default to the landing layouts and can be overridden, or resolved
from an unknown layout with :mod:`haulwise.operators.layouts`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from haulwise.functions import (
    with_equipment_key,
    with_parsed_date,
    coerce_numeric,
    duration_days,
    normalize_order_class,
    with_split_period,
)


def _keyed(df: DataFrame, vehicle: str | None) -> DataFrame:
    """``df`` with the canonical vehicle key as ``_equipo`` (empty when the layout has no vehicle column)."""
    if vehicle and vehicle in df.columns:
        return with_equipment_key(df, vehicle, "_equipo")
    return df.withColumn("_equipo", F.lit(""))


def _dated(df: DataFrame, column: str | None, out: str) -> DataFrame:
    """``df`` with the parsed day-first date of ``column`` as ``out`` (null when absent)."""
    if column and column in df.columns:
        return with_parsed_date(df, column, out)
    return df.withColumn(out, F.lit(None).cast("timestamp_ntz"))


def _period(df: DataFrame, column: str | None, month_out: str, year_out: str) -> DataFrame:
    """``df`` with the month and year of the period text in ``column`` (nulls when absent)."""
    if column and column in df.columns:
        return with_split_period(df, column, month_out, year_out)
    return df.withColumn(month_out, F.lit(None).cast("double")).withColumn(year_out, F.lit(None).cast("double"))


def _col_or_null(df: DataFrame, name: str | None, dtype: str = "string"):
    """The named column, or a typed null when the layout lacks it."""
    if name and name in df.columns:
        return F.col(name)
    return F.lit(None).cast(dtype)


def conform_weighings(
    df: DataFrame,
    vehicle: str = "tractomula",
    date: str = "fecha_de_movimiento",
    weight: str = "peso_neto_t",
    keep: list[str] | None = None,
) -> DataFrame:
    """Weighing rows -> ``equipo, fecha, year, month, toneladas`` (+ ``keep`` columns).

    ``year`` and ``month`` are integers from the parsed date, null when it fails;
    ``toneladas`` is the parsed net weight, null when it is not a plain number.
    """
    staged = _dated(df, date, "_fecha").withColumn("_toneladas", coerce_numeric(_col_or_null(df, weight)))
    staged = _keyed(staged, vehicle)
    cols = [
        F.col("_equipo").alias("equipo"),
        F.col("_fecha").alias("fecha"),
        F.year("_fecha").alias("year"),
        F.month("_fecha").alias("month"),
        F.col("_toneladas").alias("toneladas"),
    ]
    return staged.select(*cols, *[F.col(k) for k in (keep or [])])


def conform_dated_orders(
    df: DataFrame,
    vehicle: str = "equipo",
    order_class: str = "clase_de_orden",
    start: str = "fecha_inicio",
    end: str = "fecha_fin",
    keep: list[str] | None = None,
) -> DataFrame:
    """Dated order rows -> ``equipo, year, month, clase, dias_om``.

    The period comes from the start date; ``dias_om`` is the floored elapsed
    days from start to end (null while the order is open).
    """
    staged = _dated(_dated(df, start, "_ini"), end, "_fin")
    staged = _keyed(staged, vehicle)
    cols = [
        F.col("_equipo").alias("equipo"),
        F.year("_ini").cast("double").alias("year"),
        F.month("_ini").cast("double").alias("month"),
        normalize_order_class(_col_or_null(df, order_class)).alias("clase"),
        duration_days("_ini", "_fin").alias("dias_om"),
    ]
    return staged.select(*cols, *[F.col(k) for k in (keep or [])])


def conform_period_orders(
    df: DataFrame,
    vehicle: str = "equipo",
    order_class: str = "clase",
    period: str = "month",
    duration: str = "duracion",
) -> DataFrame:
    """Legacy orders with one month-period text -> ``equipo, year, month, clase, dias_om``."""
    staged = _keyed(_period(df, period, "_month", "_year"), vehicle)
    return staged.select(
        F.col("_equipo").alias("equipo"),
        F.col("_year").alias("year"),
        F.col("_month").alias("month"),
        normalize_order_class(_col_or_null(df, order_class)).alias("clase"),
        coerce_numeric(_col_or_null(df, duration)).alias("dias_om"),
    )


def conform_month_year_orders(
    df: DataFrame,
    vehicle: str = "equipo",
    order_class: str = "clase",
    month: str = "mes",
    year: str = "ano",
    duration: str = "dias",
) -> DataFrame:
    """Orders with separate month and year texts -> ``equipo, year, month, clase, dias_om``.

    The month comes from the month text; the year column replaces any year
    written there, even when it is null.  Nothing is repaired here.
    """
    year_text = _col_or_null(df, year)
    duration_text = _col_or_null(df, duration)
    class_text = _col_or_null(df, order_class)
    staged = _keyed(_period(df, month, "_month", "_unused_year"), vehicle)
    return staged.select(
        F.col("_equipo").alias("equipo"),
        coerce_numeric(year_text).alias("year"),
        F.col("_month").alias("month"),
        normalize_order_class(class_text).alias("clase"),
        coerce_numeric(duration_text).alias("dias_om"),
    )


def conformed_orders_all_layouts(
    dated: DataFrame, by_period: DataFrame, by_month_year: DataFrame
) -> DataFrame:
    """The three order layouts, each conformed by its own period rule, stacked
    with a ``source`` column naming the layout's table."""
    parts = [
        conform_dated_orders(dated).withColumn("source", F.lit("ordenes")),
        conform_period_orders(by_period).withColumn("source", F.lit("ordenes_periodo")),
        conform_month_year_orders(by_month_year).withColumn("source", F.lit("ordenes_mes_ano")),
    ]
    out = parts[0].unionByName(parts[1]).unionByName(parts[2])
    return out.select("source", "equipo", "year", "month", "clase", "dias_om")

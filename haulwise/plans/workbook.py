"""Named jobs over scanned workbooks (sheet list and cell tables)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from haulwise.operators.layouts import conform_sheet_orders, conform_sheet_weighings
from haulwise.operators.monthly import monthly_fact
from haulwise.sources import workbook_cells as W
from haulwise.sources.tables import read_table, stored


def _scan(spark: SparkSession, source_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, source_dir, "hojas"), read_table(spark, source_dir, "celdas")


def workbook_ingest(spark: SparkSession, source_dir: str) -> DataFrame:
    """Long untyped rows of every readable sheet under normalised headers."""
    return W.workbook_rows(*_scan(spark, source_dir))


def resolve_columns(spark: SparkSession, source_dir: str) -> DataFrame:
    """Header bound to each of the eleven roles, per readable sheet."""
    return W.resolve_roles(*_scan(spark, source_dir))


def sheet_scan_warnings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sheets the scan skips as unreadable, with their seen cell counts."""
    return W.sheet_scan_warnings(*_scan(spark, source_dir))


def workbook_monthly_fact(spark: SparkSession, source_dir: str) -> DataFrame:
    """The vehicle-month fact built from the scanned workbooks themselves.

    Sheets with an order-class column hold orders, other sheets with a weight
    column hold weighings, and the rest are skipped.  Both are conformed by the
    roles of their headers and feed the same fact as the landing tables do.
    """
    return fact_of_sheets(*_scan(spark, source_dir))


def fact_of_sheets(sheets: DataFrame, cells: DataFrame) -> DataFrame:
    """:func:`workbook_monthly_fact` over given sheet and cell tables."""
    rows = stored(W.role_rows(sheets, cells), "sheet-rows")
    weighings = conform_sheet_weighings(rows).select("equipo", "year", "month", "toneladas")
    return monthly_fact(weighings, conform_sheet_orders(rows))

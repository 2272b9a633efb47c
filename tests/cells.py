"""Sheets given as rows, as the sheet and cell tables of a workbook scan."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def scanned(spark: SparkSession, sheets: dict[str, list[tuple]], unreadable: tuple[str, ...] = ()) -> tuple[DataFrame, DataFrame]:
    """``sheets`` maps a sheet name to its rows, the header row first; None leaves a cell out."""
    listed = [("libro", name, k, "corrupta" if name in unreadable else "ok") for k, name in enumerate(sheets)]
    cells = [
        ("libro", name, r, c, "s", value)
        for name, rows in sheets.items()
        for r, row in enumerate(rows, 1)
        for c, value in enumerate(row, 1)
        if value is not None
    ]
    return (
        spark.createDataFrame(listed, "archivo string, hoja string, posicion int, estado string"),
        spark.createDataFrame(cells, "archivo string, hoja string, fila int, columna int, tipo string, valor string"),
    )

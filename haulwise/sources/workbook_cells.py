"""Workbook scans delivered as long cell tables.

The scan of a workbook yields two tables: one row per sheet (``archivo, hoja,
posicion, estado``) and one row per non-empty cell (``archivo, hoja, fila,
columna, tipo, valor``).  This module turns them into long untyped rows under
normalised headers and binds headers to the roles the conforming steps need.
Headers are data here: every step is a join or a grouped aggregate keyed by
sheet.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from haulwise.sources.tables import stored

from haulwise.functions import normalize_header

UNREADABLE = "corrupta"
SHEET = ["archivo", "hoja"]

# Roles and their header substrings, in priority order: the first pattern found
# in any header wins, and among its hits the leftmost header.
ROLE_PATTERNS: dict[str, list[str]] = {
    "hauling_vehicle": ["tractor", "tractomula", "equipo"],
    "hauling_date": ["fecha_de_movimiento", "fecha_movimiento", "fecha", "periodo", "dia"],
    "hauling_weight": ["peso_neto", "tonelada", "tn", "tm", "peso", "produccion", "carga"],
    "order_vehicle": ["equipo", "tractor", "tractomula"],
    "order_month": ["mes"],
    "order_year": ["ano", "anio", "year"],
    "order_class": ["clase"],
    "order_start": ["fecha_inicio", "inicio", "fecha_creacion"],
    "order_end": ["fecha_fin", "fin", "fecha_cierre"],
    "order_duration": ["dias_om", "dias", "duracion", "tiempo", "dias_or"],
}
# Columns of order sheets that are known by their exact header.
PERIOD_HEADERS = {"period_text": "month", "year_text": "year"}
ROLES = [
    "hauling_vehicle",
    "hauling_date",
    "hauling_weight",
    "order_vehicle",
    "order_date",
    "order_month",
    "order_year",
    "order_class",
    "order_start",
    "order_end",
    "order_duration",
]


def readable_cells(sheets: DataFrame, cells: DataFrame) -> DataFrame:
    """Cells of sheets not marked unreadable."""
    bad = sheets.where(F.col("estado") == UNREADABLE).select(*SHEET).distinct()
    return cells.join(bad, SHEET, "left_anti")


def sheet_headers(sheets: DataFrame, cells: DataFrame) -> DataFrame:
    """(archivo, hoja, columna, header) for every column of every readable sheet.

    The header is the normalised text of the row-1 cell; a column with data but
    no header cell is ``unnamed_<columna - 1>``.  When several columns of one
    sheet normalise alike, the second and later (by position) get ``_2``,
    ``_3``...  Headers of different sheets are never compared.
    """
    cells = readable_cells(sheets, cells)
    named = cells.where(F.col("fila") == 1).select(*SHEET, "columna", normalize_header("valor").alias("_name"))
    columns = cells.select(*SHEET, "columna").distinct()
    all_cols = columns.join(named, [*SHEET, "columna"], "left").withColumn(
        "_name", F.coalesce(F.col("_name"), F.concat(F.lit("unnamed_"), (F.col("columna") - 1).cast("string")))
    )
    w = Window.partitionBy(*SHEET, "_name").orderBy("columna")
    rn = F.row_number().over(w)
    return all_cols.select(
        *SHEET,
        "columna",
        F.when(rn == 1, F.col("_name")).otherwise(F.concat(F.col("_name"), F.lit("_"), rn.cast("string"))).alias("header"),
    )


def workbook_rows(sheets: DataFrame, cells: DataFrame) -> DataFrame:
    """One row per data cell (row 2 onwards) of a readable sheet, under its header."""
    headers = sheet_headers(sheets, cells)
    data = readable_cells(sheets, cells).where(F.col("fila") > 1)
    return data.join(headers, [*SHEET, "columna"], "left").select(
        *SHEET, "fila", "columna", "header", "valor"
    )


def sheet_scan_warnings(sheets: DataFrame, cells: DataFrame) -> DataFrame:
    """Unreadable sheets with the number of their cells that were seen."""
    counts = cells.groupBy(*SHEET).agg(F.count(F.lit(1)).alias("n_cells"))
    return (
        sheets.where(F.col("estado") == UNREADABLE)
        .join(counts, SHEET, "left")
        .select(*SHEET, "posicion", F.coalesce(F.col("n_cells"), F.lit(0)).cast("long").alias("n_cells"))
    )


def _priority(header: F.Column, patterns: list[str]) -> F.Column:
    return F.coalesce(*[F.when(header.contains(p), F.lit(i)) for i, p in enumerate(patterns)], F.lit(None))


def resolve_roles(sheets: DataFrame, cells: DataFrame) -> DataFrame:
    """(archivo, hoja, role, header) for each readable sheet with a header row.

    Each header gets, per role, the priority of the first pattern it contains;
    a grouped ``min_by`` over (priority, column position) then picks the bound
    header per sheet and role.  An unbound role gives the empty string.
    """
    headers = sheet_headers(sheets, cells)
    with_header_row = readable_cells(sheets, cells).where(F.col("fila") == 1).select(*SHEET).distinct()
    headers = headers.join(with_header_row, SHEET, "left_semi")
    h = F.col("header")
    prio = {role: _priority(h, pats) for role, pats in ROLE_PATTERNS.items()}
    prio["order_date"] = F.when(h.contains("fecha") | h.endswith("_date"), F.lit(0))
    aggs = [
        F.min_by(F.when(prio[r].isNotNull(), h), F.struct(F.coalesce(prio[r], F.lit(1_000_000)), F.col("columna"))).alias(
            r
        )
        for r in ROLES
    ]
    bound = headers.groupBy(*SHEET).agg(*aggs)
    pairs = F.array(*[F.struct(F.lit(r).alias("role"), F.col(r).alias("header")) for r in ROLES])
    return bound.select(*SHEET, F.explode(pairs).alias("p")).select(
        *SHEET, "p.role", F.coalesce(F.col("p.header"), F.lit("")).alias("header")
    )


def role_rows(sheets: DataFrame, cells: DataFrame) -> DataFrame:
    """Data rows of all readable sheets with one column per role.

    Cells are joined to the role that their header is bound to in their sheet
    (see :func:`resolve_roles`) and pivoted to the fixed roles, so neither the
    plan nor the driver depends on how many sheet layouts there are.
    ``period_text`` and ``year_text`` hold columns named ``month`` and ``year``;
    ``has_<column>`` tells which of them the sheet has.
    """
    roles = stored(resolve_roles(sheets, cells), "sheet-roles")
    named = workbook_rows(sheets, cells).join(roles.where("header != ''"), [*SHEET, "header"], "left")
    rows = named.groupBy(*SHEET, "fila").agg(
        *(F.max(F.when(F.col("role") == r, F.col("valor"))).alias(r) for r in ROLES),
        *(F.max(F.when(F.col("header") == h, F.col("valor"))).alias(c) for c, h in PERIOD_HEADERS.items()),
    )
    has = roles.groupBy(*SHEET).agg(*(F.max((F.col("role") == r) & (F.col("header") != "")).alias(f"has_{r}") for r in ROLES))
    texts = sheet_headers(sheets, cells).groupBy(*SHEET).agg(
        *(F.max(F.col("header") == h).alias(f"has_{c}") for c, h in PERIOD_HEADERS.items())
    )
    return rows.join(has.join(texts, SHEET), SHEET)

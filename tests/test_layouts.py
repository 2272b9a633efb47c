"""Sheets of unknown layout: the period rule of each sheet, and the fact built from
sheets against the fact built from the same rows as tables."""

from __future__ import annotations

from haulwise.operators import monthly as M
from haulwise.operators.conform import conform_dated_orders, conform_weighings
from haulwise.operators.layouts import conform_sheet_orders
from haulwise.plans.workbook import fact_of_sheets
from haulwise.sources.workbook_cells import role_rows

from cells import scanned
from compare import same_rows, spark_rows


def periods(spark, *rows):
    orders = conform_sheet_orders(role_rows(*scanned(spark, {"OM": list(rows)})))
    return sorted(((r.year, r.month, r.clase, r.dias_om) for r in orders.collect()), key=repr)


def test_dated_sheet(spark):
    got = periods(
        spark, ("Equipo", "Clase de Orden", "Fecha Inicio", "Fecha Fin"), ("101", "PMM1", "04/01/2021", "06/01/2021")
    )
    assert got == [(2021.0, 1.0, "PMM1", 2.0)]


def test_month_text_sheet(spark):
    got = periods(
        spark, ("equipo", "clase", "month", "duracion"), ("101", "pmm1", "03/2021", "2"), ("101", "PMM2", "marzo", "1,5")
    )
    assert got == sorted([(None, 3.0, "PMM2", None), (2021.0, 3.0, "PMM1", 2.0)], key=repr)


def test_year_column_wins_over_the_month_text(spark):
    got = periods(
        spark,
        ("Equipo", "Clase", "Mes", "Año", "Días"),
        ("101", "PMM1", "5/2021", "2020", "1"),
        ("101", "PMM1", "Enero", None, "2"),
    )
    assert got == sorted([(None, 1.0, "PMM1", 2.0), (2020.0, 5.0, "PMM1", 1.0)], key=repr)


def test_unparseable_date_column_blocks_month_columns(spark):
    got = periods(spark, ("equipo", "clase", "fecha", "mes"), ("101", "PMM1", "sin fecha", "marzo"))
    assert got == [(None, None, "PMM1", None)]


# Invented rows, laid out once as landing tables and once as workbook sheets.
HAULING = [
    ("TM-101", "05/01/2021", "30.5"),
    ("tm_101", "05/01/2021", "20"),
    ("TM 101", "10/03/2021", "25"),
    ("TM-102", "07/01/2021", "40"),
    ("--", "09/01/2021", "10"),
]
ORDERS = [
    ("101", "PMM1", "04/01/2021", "06/01/2021"),
    ("101", "pmm2", "20/01/2021", "25/01/2021"),
    ("100", "PMM3", "11/01/2021", "11/01/2021"),
]


def test_fact_from_sheets_equals_fact_from_tables(spark):
    h = spark.createDataFrame(HAULING, "tractomula string, fecha_de_movimiento string, peso_neto_t string")
    o = spark.createDataFrame(ORDERS, "equipo string, clase_de_orden string, fecha_inicio string, fecha_fin string")
    expected = M.monthly_fact(conform_weighings(h), conform_dated_orders(o))
    # headers as people type them: spaces, accents, capitals
    sheets = {
        "Pesajes": [("Tractomula", "Fecha de Movimiento", "Peso Neto (t)"), *HAULING],
        "OM": [("Equipo", "Clase de Orden", "Fecha Inicio", "Fecha Fin"), *ORDERS],
        "Notas": [("Tema",), ("nada",)],
    }
    ok, why = same_rows(spark_rows(fact_of_sheets(*scanned(spark, sheets))), spark_rows(expected))
    assert ok, why

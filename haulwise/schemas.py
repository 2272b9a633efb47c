"""Declared schemas of the landing tables and of the published outputs."""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


def _schema(*fields: tuple) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


S, L, D, I, TS = StringType(), LongType(), DoubleType(), IntegerType(), TimestampNTZType()

WEIGHINGS = _schema(
    ("tiquete", L),
    ("tractomula", S),
    ("fecha_de_movimiento", S),
    ("peso_neto_t", S),
    ("observaciones", S),
    ("__origen_hoja__", S),
    ("__origen_file__", S),
    ("cargado_en", TS),
)

DATED_ORDERS = _schema(
    ("orden", L),
    ("equipo", S),
    ("clase_de_orden", S),
    ("fecha_inicio", S),
    ("fecha_fin", S),
    ("descripcion", S),
    ("__origen_hoja__", S),
    ("__origen_file__", S),
    ("cargado_en", TS),
)

PERIOD_ORDERS = _schema(
    ("equipo", S), ("clase", S), ("month", S), ("duracion", S), ("__origen_hoja__", S), ("__origen_file__", S)
)

MONTH_YEAR_ORDERS = _schema(
    ("equipo", S), ("clase", S), ("mes", S), ("ano", S), ("dias", S), ("__origen_hoja__", S), ("__origen_file__", S)
)

SHEETS = _schema(("archivo", S), ("hoja", S), ("posicion", I), ("estado", S))

CELLS = _schema(("archivo", S), ("hoja", S), ("fila", I), ("columna", I), ("tipo", S), ("valor", S))

LANDING_SCHEMAS = {
    "pesajes": WEIGHINGS,
    "ordenes": DATED_ORDERS,
    "ordenes_periodo": PERIOD_ORDERS,
    "ordenes_mes_ano": MONTH_YEAR_ORDERS,
    "hojas": SHEETS,
    "celdas": CELLS,
}

FACT = _schema(
    ("equipo_id", L),
    ("equipo", S),
    ("year", D),
    ("month", D),
    ("toneladas_total", D),
    ("dias_registros", L),
    ("om_total", L),
    ("om_pmm1", L),
    ("om_pmm2", L),
    ("dias_om_prom", D),
)

FACT_COLUMNS = [f.name for f in FACT.fields]

CLEAN_FACT_COLUMNS = FACT_COLUMNS + ["periodo"]

LAG_SOURCES = ["toneladas_total", "om_total", "om_pmm1", "om_pmm2", "dias_om_prom"]

FEATURES = [f"{c}_lag1" for c in LAG_SOURCES] + ["toneladas_total"]

MANIFEST = _schema(("table_name", S), ("n_rows", L), ("written", BooleanType()))

__all__ = [
    "CELLS",
    "CLEAN_FACT_COLUMNS",
    "DATED_ORDERS",
    "DateType",
    "FACT",
    "FACT_COLUMNS",
    "FEATURES",
    "LAG_SOURCES",
    "LANDING_SCHEMAS",
    "MANIFEST",
    "MONTH_YEAR_ORDERS",
    "PERIOD_ORDERS",
    "SHEETS",
    "WEIGHINGS",
]

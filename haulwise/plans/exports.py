"""The activity log of vehicles, built from CSV exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from haulwise.functions import with_equipment_key, with_parsed_date
from haulwise.plans.common import run_dir, write_table
from haulwise.schemas import DATED_ORDERS, WEIGHINGS
from haulwise.sources.csv_exports import read_csv_export


def _activities(df: DataFrame, source: str, number: str, vehicle: str, date: str, text: str) -> DataFrame:
    keyed = with_equipment_key(with_parsed_date(df, date, "_fecha"), vehicle, "_equipo")
    return keyed.select(
        F.lit(source).alias("source"),
        F.col(number).alias("numero"),
        F.col("_equipo").alias("equipo"),
        F.col("_fecha").alias("fecha"),
        F.col(text).alias("texto"),
        "__origen_file__",
        "cargado_en",
    )


def activity_log(spark: SparkSession, weighings_csv: str, orders_csv: str) -> DataFrame:
    """Write and return one row per exported weighing and order, repeats kept, under its vehicle."""
    weighings = read_csv_export(spark, weighings_csv, WEIGHINGS)
    orders = read_csv_export(spark, orders_csv, DATED_ORDERS)
    log = _activities(weighings, "pesajes", "tiquete", "tractomula", "fecha_de_movimiento", "observaciones").unionByName(
        _activities(orders, "ordenes", "orden", "equipo", "fecha_inicio", "descripcion")
    )
    return write_table(log, f"{run_dir(spark, 'activity_log')}/actividades")

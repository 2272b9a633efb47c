"""Named jobs that build the vehicle-month star schema from a folder of landing tables.

Every job takes ``(spark, source_dir)``, reads the Parquet landing tables in
that folder and returns a DataFrame.  Jobs whose purpose is to deliver a table
write it below the shared work folder and return the written table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from haulwise.operators import monthly as M
from haulwise.operators.conform import conformed_orders_all_layouts as conform_all
from haulwise.operators.features import ml_feature_table as add_features
from haulwise.operators.features import sort_panel
from haulwise.plans.common import dated_orders, run_dir, weighings, write_table
from haulwise.sources.tables import read_table


def agg_hauling_monthly(spark: SparkSession, source_dir: str) -> DataFrame:
    """Tonnage and weighing rows per vehicle and month, unparsed periods kept."""
    return M.agg_hauling_monthly(weighings(spark, source_dir))


def agg_orders_monthly(spark: SparkSession, source_dir: str) -> DataFrame:
    """Order counts by class and mean duration per vehicle and month."""
    return M.agg_orders_monthly(dated_orders(spark, source_dir))


def build_fact(spark: SparkSession, source_dir: str) -> DataFrame:
    """``fct_mes_equipo`` from weighings and dated orders (not written)."""
    return M.monthly_fact(weighings(spark, source_dir), dated_orders(spark, source_dir))


def build_clean_fact(spark: SparkSession, source_dir: str) -> DataFrame:
    """``fct_mes_equipo_clean`` from weighings and dated orders (not written)."""
    return M.monthly_fact_clean(build_fact(spark, source_dir))


def monthly_fact(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write and return ``fct_mes_equipo``."""
    out = run_dir(spark, "monthly_fact")
    return write_table(build_fact(spark, source_dir), f"{out}/fct_mes_equipo")


def monthly_fact_clean(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write and return ``fct_mes_equipo_clean``."""
    out = run_dir(spark, "monthly_fact_clean")
    return write_table(build_clean_fact(spark, source_dir), f"{out}/fct_mes_equipo_clean")


def equipment_dimension(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write and return ``dim_equipos``."""
    out = run_dir(spark, "equipment_dimension")
    dim = M.equipment_dimension(build_clean_fact(spark, source_dir))
    return write_table(dim, f"{out}/dim_equipos")


def maintenance_detail(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write and return ``mantenimiento_detalle``."""
    out = run_dir(spark, "maintenance_detail")
    orders = dated_orders(spark, source_dir)
    clean = M.monthly_fact_clean(M.monthly_fact(weighings(spark, source_dir), orders))
    return write_table(M.maintenance_detail(orders, clean), f"{out}/mantenimiento_detalle")


def quality_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Clean vehicle-months with orders and with tonnage, as one row."""
    return M.quality_counts(build_clean_fact(spark, source_dir))


def order_only_months(spark: SparkSession, source_dir: str) -> DataFrame:
    """Valid vehicle-months with orders but no positive tonnage (they leave the clean fact)."""
    return M.order_only_months(build_fact(spark, source_dir))


def hauling_only_months(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per year, clean vehicle-months without any order and their tonnage."""
    return M.hauling_only_months(build_clean_fact(spark, source_dir))


def conformed_orders_all_layouts(spark: SparkSession, source_dir: str) -> DataFrame:
    """The three order layouts conformed into one table with a ``source`` column."""
    return conform_all(
        read_table(spark, source_dir, "ordenes"),
        read_table(spark, source_dir, "ordenes_periodo"),
        read_table(spark, source_dir, "ordenes_mes_ano"),
    )


def monthly_fact_all_layouts(spark: SparkSession, source_dir: str) -> DataFrame:
    """The vehicle-month fact with every order layout on the order side."""
    orders = conformed_orders_all_layouts(spark, source_dir).drop("source")
    return M.monthly_fact(weighings(spark, source_dir), orders)


def ml_feature_table(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write ``ml_equipo_mes_clean`` and the identical ``ml_equipo_mes``; return the first."""
    out = run_dir(spark, "ml_feature_table")
    table = write_table(sort_panel(add_features(build_clean_fact(spark, source_dir))), f"{out}/ml_equipo_mes_clean")
    table.write.parquet(f"{out}/ml_equipo_mes")
    return table


def fact_with_labels(spark: SparkSession, source_dir: str) -> DataFrame:
    """The feature table, not written (used by the model jobs)."""
    return add_features(build_clean_fact(spark, source_dir))



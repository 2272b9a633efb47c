"""Named report and data-quality jobs over a folder of landing tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from haulwise.operators import dedupe as D
from haulwise.operators import history as H
from haulwise.operators import reports as R
from haulwise.operators.conform import conform_dated_orders
from haulwise.plans.common import dated_orders, run_dir, weighings, write_table
from haulwise.sources.tables import read_table
from haulwise.sources.versions import current_table, replace_table


def fleet_monthly_tonnage(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fleet tonnes, loads and active vehicles per haul month."""
    return R.fleet_monthly_tonnage(weighings(spark, source_dir))


def order_behaviour_rollup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Order counts by class at vehicle-month, month, year and overall levels."""
    return R.order_behaviour_rollup(dated_orders(spark, source_dir))


def top_vehicles_corrective(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ten vehicles with most corrective orders per year."""
    return R.top_vehicles_corrective(dated_orders(spark, source_dir))


def top_vehicles_by_tonnage(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ten vehicles that hauled most tonnes per year."""
    return R.top_vehicles_by_tonnage(weighings(spark, source_dir))


def order_duration_stats(spark: SparkSession, source_dir: str) -> DataFrame:
    """Order counts, closed orders, mean and median days and negative durations per year and class."""
    return R.order_duration_stats(dated_orders(spark, source_dir))


def order_class_pivot(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders per vehicle and year, one count column per order class."""
    return R.order_class_pivot(dated_orders(spark, source_dir))


def vehicle_key_variants(spark: SparkSession, source_dir: str) -> DataFrame:
    """The raw spellings that merge into each canonical vehicle key, and where they occur."""
    sources = [
        ("pesajes", "tractomula", "hauling"),
        ("ordenes", "equipo", "orders"),
        ("ordenes_periodo", "equipo", "orders"),
        ("ordenes_mes_ano", "equipo", "orders"),
    ]
    parts = [
        read_table(spark, source_dir, t).select(F.col(c).alias("raw"), F.lit(side).alias("side")) for t, c, side in sources
    ]
    raw = reduce(DataFrame.unionByName, parts)
    return R.vehicle_key_variants(raw)


def unmatched_vehicle_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Vehicle keys seen only in weighings or only in dated orders."""
    h = read_table(spark, source_dir, "pesajes").select(F.col("tractomula").alias("raw"))
    o = read_table(spark, source_dir, "ordenes").select(F.col("equipo").alias("raw"))
    return R.unmatched_vehicle_keys(h, o)


def duplicate_weighings_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per source workbook: rows, tickets, exact repeats and tickets also sent elsewhere."""
    return D.duplicate_weighings_report(read_table(spark, source_dir, "pesajes"))


def late_arrival_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """How late weighings land after their haul date, per haul month."""
    return R.late_arrival_profile(weighings(spark, source_dir, keep=["cargado_en"]))


def approx_distinct_vehicles_per_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sketch estimate of active vehicles per haul month."""
    return R.approx_distinct_vehicles_per_month(weighings(spark, source_dir))


def approx_weight_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load count and sketch median and 90th percentile of load weight per vehicle."""
    return R.approx_weight_quantiles(weighings(spark, source_dir))


def reliability_indicators(spark: SparkSession, source_dir: str) -> DataFrame:
    """Indicators over the current state of each order, so an order landed
    first open and later closed counts once."""
    current = D.orders_current_state(read_table(spark, source_dir, "ordenes"))
    return R.reliability_indicators(conform_dated_orders(current))


def dedupe_weighings(spark: SparkSession, source_dir: str) -> DataFrame:
    """One raw row per ticket (its first landing) with the number of copies."""
    return D.dedupe_weighings(read_table(spark, source_dir, "pesajes"))


def orders_current_state(spark: SparkSession, source_dir: str) -> DataFrame:
    """Merge all order extracts into a new current-orders table and return it."""
    table_dir = f"{run_dir(spark, 'orders_current_state')}/ordenes_actuales"
    return upsert_orders(read_table(spark, source_dir, "ordenes"), table_dir)


def order_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write every version of each order with the time it was valid, and return them."""
    table_dir = f"{run_dir(spark, 'order_history')}/ordenes_recibidas"
    H.add_order_extracts(read_table(spark, source_dir, "ordenes"), table_dir)
    return H.read_order_history(spark, table_dir)


def upsert_orders(orders: DataFrame, table_dir: str) -> DataFrame:
    """Merge order extracts into the current-orders table at ``table_dir`` and return it.

    The latest landing of each order wins, whatever order the extracts come in;
    merging an extract again changes no row.
    """
    current = current_table(orders.sparkSession, table_dir)
    rows = orders if current is None else current.unionByName(orders)
    return replace_table(D.orders_current_state(rows), table_dir)


def hauling_parse_quarantine(spark: SparkSession, source_dir: str) -> DataFrame:
    """Check the weighings and return those that can't be conformed, with the reasons."""
    return quarantine_weighings(read_table(spark, source_dir, "pesajes"), run_dir(spark, "hauling_parse_quarantine"))[1]


def quarantine_weighings(weighings: DataFrame, out_dir: str) -> tuple[DataFrame, DataFrame]:
    """Write checked weighings below ``out_dir`` and return the valid ones, as they landed, and the quarantine.

    Rows are checked once and written as they come; both results are read from them, and the
    quarantine is a table of its own.
    """
    checked = D.weighing_checks(weighings).withColumn("en_cuarentena", F.size("reasons") > 0)
    valid, quarantined = D.split_quarantine(write_table(checked, f"{out_dir}/pesajes"))
    return valid, write_table(quarantined, f"{out_dir}/cuarentena")

"""Named streaming jobs: each runs its stream over everything landed so far
(an available-now trigger), then returns the table the stream maintains."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from haulwise.plans.common import run_dir
from haulwise.streaming import jobs as S
from haulwise.streaming.repairs import find_hauls_in_repair, read_hauls_in_repair


def orders_stream_merge(spark: SparkSession, source_dir: str) -> DataFrame:
    """Current-orders table maintained from the order extracts stream."""
    home = run_dir(spark, "orders_stream_merge")
    S.merge_order_extracts(spark, S.landing_path(source_dir, "ordenes"), f"{home}/ordenes_actuales", f"{home}/_checkpoint")
    return S.read_current_orders(spark, f"{home}/ordenes_actuales")


def hauling_incremental_ingest(spark: SparkSession, source_dir: str) -> DataFrame:
    """Conformed weighings, one row per ticket, appended by the weighings stream."""
    home = run_dir(spark, "hauling_incremental_ingest")
    S.ingest_weighings(spark, S.landing_path(source_dir, "pesajes"), f"{home}/pesajes_conformados", f"{home}/_checkpoint")
    return S.read_conformed_weighings(spark, f"{home}/pesajes_conformados")


def streaming_monthly_tonnage(spark: SparkSession, source_dir: str) -> DataFrame:
    """Vehicle-month tonnage and loads maintained by the weighings stream."""
    home = run_dir(spark, "streaming_monthly_tonnage")
    S.stream_monthly_tonnage(spark, S.landing_path(source_dir, "pesajes"), f"{home}/tonelaje_mensual", f"{home}/_checkpoint")
    return S.read_latest_snapshot(spark, f"{home}/tonelaje_mensual")


def repairs_during_haulage(spark: SparkSession, source_dir: str) -> DataFrame:
    """Days on which a vehicle hauled although an order has it in repair, to correct the records."""
    home = run_dir(spark, "repairs_during_haulage")
    paths = S.landing_path(source_dir, "pesajes"), S.landing_path(source_dir, "ordenes")
    find_hauls_in_repair(spark, *paths, f"{home}/acarreos_en_taller", f"{home}/_checkpoint")
    return read_hauls_in_repair(spark, f"{home}/acarreos_en_taller")

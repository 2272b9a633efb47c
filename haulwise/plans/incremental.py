"""Named job: build the fact from an older slice of the landing tables, then
refresh it with everything that landed later."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from haulwise.operators import incremental as INC
from haulwise.plans.common import dated_orders, run_dir, weighings

DEFAULT_CUTOFF = "2025-01-01 00:00:00"


def build_and_refresh(spark: SparkSession, source_dir: str, cutoff: str, table_dir: str) -> DataFrame:
    """Fact over rows landed before ``cutoff``, then one refresh with the rest."""
    h = weighings(spark, source_dir, keep=["cargado_en"])
    o = dated_orders(spark, source_dir, keep=["cargado_en"])
    before = F.col("cargado_en") < F.lit(cutoff).cast("timestamp_ntz")
    for landed in (before, ~before):
        INC.refresh_fact(INC.fact_state(h.where(landed), o.where(landed)), table_dir)
    return INC.read_fact(spark, table_dir)


def fact_incremental_refresh(spark: SparkSession, source_dir: str) -> DataFrame:
    """The vehicle-month fact after an initial build and one incremental refresh."""
    home = run_dir(spark, "fact_incremental_refresh")
    return build_and_refresh(spark, source_dir, DEFAULT_CUTOFF, f"{home}/fct_mes_equipo")

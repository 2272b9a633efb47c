"""The vehicle-month star schema: aggregates, fact, clean fact, dimension, detail.

Shape of the plan at scale: each raw side is aggregated first (partial
aggregation on the map side absorbs hot vehicles), so only one row per
vehicle-month crosses the full outer join.  The joined fact is checkpointed
once to the shared folder; the surrogate ids and every derived table read that
small checkpoint instead of re-scanning the raw inputs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from haulwise.functions import first_of_month, repair_year, unicode_trim, validate_month
from haulwise.operators.keys import sequential_ids
from haulwise.schemas import CLEAN_FACT_COLUMNS, FACT_COLUMNS

KEYS = ["equipo", "year", "month"]


def agg_hauling_monthly(weighings: DataFrame) -> DataFrame:
    """Conformed weighings -> tonnage and row count per (equipo, year, month).

    Null periods form their own group per vehicle.  ``toneladas_total`` is 0.0
    when no weight of the group parsed; ``dias_registros`` counts rows.
    """
    return (
        weighings.select(
            "equipo",
            F.col("year").cast("double").alias("year"),
            F.col("month").cast("double").alias("month"),
            "toneladas",
        )
        .groupBy(*KEYS)
        .agg(
            F.coalesce(F.sum("toneladas"), F.lit(0.0)).alias("toneladas_total"),
            F.count(F.lit(1)).alias("dias_registros"),
        )
    )


def agg_orders_monthly(orders: DataFrame, corrective: str = "PMM1", secondary: str = "PMM2") -> DataFrame:
    """Conformed orders -> order counts and mean duration per (equipo, year, month)."""
    return orders.groupBy(*KEYS).agg(
        F.count(F.lit(1)).alias("om_total"),
        F.count_if(F.col("clase") == corrective).alias("om_pmm1"),
        F.count_if(F.col("clase") == secondary).alias("om_pmm2"),
        F.avg("dias_om").alias("dias_om_prom"),
    )


def join_monthly(hauling: DataFrame, orders: DataFrame) -> DataFrame:
    """Full outer join of the two monthly aggregates; null periods match each other.

    Order counts and tonnage default to zero; ``dias_registros`` and
    ``dias_om_prom`` stay null where their side is absent.
    """
    h, o = hauling.alias("h"), orders.alias("o")
    cond = (
        (F.col("h.equipo") == F.col("o.equipo"))
        & F.col("h.year").eqNullSafe(F.col("o.year"))
        & F.col("h.month").eqNullSafe(F.col("o.month"))
    )
    return h.join(o, cond, "full").select(
        *[F.coalesce(F.col(f"h.{k}"), F.col(f"o.{k}")).alias(k) for k in KEYS],
        F.coalesce(F.col("h.toneladas_total"), F.lit(0.0)).alias("toneladas_total"),
        F.col("h.dias_registros").alias("dias_registros"),
        F.coalesce(F.col("o.om_total"), F.lit(0)).cast("long").alias("om_total"),
        F.coalesce(F.col("o.om_pmm1"), F.lit(0)).cast("long").alias("om_pmm1"),
        F.coalesce(F.col("o.om_pmm2"), F.lit(0)).cast("long").alias("om_pmm2"),
        F.col("o.dias_om_prom").cast("double").alias("dias_om_prom"),
    )


def attach_equipment_ids(joined: DataFrame, checkpoint: bool = True) -> DataFrame:
    """Add ``equipo_id``: the vehicle's position among the fact's distinct keys
    in code-point order, from 1, the blank key included."""
    if checkpoint:
        joined = joined.checkpoint(eager=True)
    ids = sequential_ids(joined, "equipo", "equipo_id")
    return joined.join(ids, "equipo").select(*FACT_COLUMNS)


def monthly_fact(hauling_rows: DataFrame, order_rows: DataFrame, checkpoint: bool = True) -> DataFrame:
    """Conformed weighings and orders -> ``fct_mes_equipo``."""
    joined = join_monthly(agg_hauling_monthly(hauling_rows), agg_orders_monthly(order_rows))
    return attach_equipment_ids(joined, checkpoint=checkpoint)


def clean_period(fact: DataFrame) -> DataFrame:
    """Repair years, validate months and keep rows whose period survives, as integers."""
    return (
        fact.withColumn("year", repair_year("year"))
        .withColumn("month", validate_month("month"))
        .where(F.col("year").isNotNull() & F.col("month").isNotNull())
    )


def monthly_fact_clean(fact: DataFrame) -> DataFrame:
    """``fct_mes_equipo`` -> ``fct_mes_equipo_clean``.

    Valid periods only, named vehicles with positive tonnage, plus ``periodo``.
    Rows are not regrouped after the year repair.
    """
    return (
        clean_period(fact)
        .where((F.col("toneladas_total") > 0) & (unicode_trim("equipo") != ""))
        .withColumn("periodo", first_of_month("year", "month"))
        .select(*CLEAN_FACT_COLUMNS)
    )


def equipment_dimension(clean_fact: DataFrame) -> DataFrame:
    """``dim_equipos``: vehicles of the clean fact with the id assigned before
    cleaning (not renumbered, so gaps show dropped vehicles)."""
    return clean_fact.select("equipo", "equipo_id").distinct()


def maintenance_detail(order_rows: DataFrame, clean_fact: DataFrame) -> DataFrame:
    """``mantenimiento_detalle``: every conformed order of a vehicle present in
    the clean fact, with its period neither repaired nor filtered."""
    valid = clean_fact.select("equipo").distinct()
    return order_rows.join(valid, "equipo", "left_semi").select("equipo", "year", "month", "clase", "dias_om")


def quality_counts(clean_fact: DataFrame) -> DataFrame:
    """One row: clean rows with orders, and clean rows with tonnage."""
    return clean_fact.agg(
        F.count_if(F.col("om_total") > 0).alias("rows_with_orders"),
        F.count_if(F.col("toneladas_total") > 0).alias("rows_with_tonnage"),
    )


def order_only_months(fact: DataFrame) -> DataFrame:
    """Vehicle-months with orders but no positive tonnage, which leave the clean
    fact while their orders stay in the detail table."""
    return (
        clean_period(fact)
        .where((F.col("om_total") > 0) & (F.col("toneladas_total") <= 0) & (unicode_trim("equipo") != ""))
        .select(
            "equipo",
            "year",
            "month",
            "om_total",
            "om_pmm1",
            F.col("dias_registros").isNotNull().alias("has_weighings"),
        )
    )


def hauling_only_months(clean_fact: DataFrame) -> DataFrame:
    """Per year: clean vehicle-months, those without any order, and their tonnage."""
    no_orders = F.col("om_total") == 0
    return clean_fact.groupBy("year").agg(
        F.count(F.lit(1)).alias("n_months"),
        F.count_if(no_orders).alias("n_without_orders"),
        F.coalesce(F.sum(F.when(no_orders, F.col("toneladas_total"))), F.lit(0.0)).alias("tonnage_without_orders"),
    )

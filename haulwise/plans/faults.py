"""Named jobs on faults: standard names, the failure star schema and returning faults."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from haulwise.operators import faults as A
from haulwise.operators.dedupe import orders_current_state
from haulwise.operators.keys import sequential_ids
from haulwise.plans.common import run_dir
from haulwise.sources.tables import read_table
from haulwise.sources.versions import current_table, replace_table


def fault_descriptions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each distinct order description with the standard name of its fault."""
    return A.fault_descriptions(read_table(spark, source_dir, "ordenes"))


def _facts(orders: DataFrame) -> DataFrame:
    return A.order_faults(orders_current_state(orders), A.fault_descriptions(orders))


def extend_dimension(values: DataFrame, key: str, table_dir: str) -> DataFrame:
    """Add new values of ``key`` to the dimension at ``table_dir`` and return it.

    Ids that were issued stay, and new values get the numbers that follow.  Id 0 stands
    for a missing value.
    """
    spark, id_column = values.sparkSession, f"{key}_id"
    known = current_table(spark, table_dir)
    if known is None:
        known = spark.createDataFrame([(0, None)], f"{id_column} long, {key} string")
    last = known.agg(F.max(id_column)).first()[0]
    new = sequential_ids(values.where(F.col(key).isNotNull()).join(known, key, "left_anti"), key, id_column)
    return replace_table(known.unionByName(new.withColumn(id_column, F.col(id_column) + last)), table_dir)


def write_failure_star(orders: DataFrame, out_dir: str) -> DataFrame:
    """Write the order facts and their vehicle, fault and date dimensions below ``out_dir``; return the facts.

    A later run with more orders keeps all ids.  It fails if a key of the facts is in no dimension.
    """
    facts = _facts(orders)
    fact_columns = ["orden", "equipo_id", "equipo", "fecha", "falla_id", "falla", "clase", "dias_om"]
    facts = replace_table(facts, f"{out_dir}/ordenes_con_falla")
    dimensions = {key: extend_dimension(facts.select(key), key, f"{out_dir}/dim_{key}") for key in ("equipo", "falla")}
    for key, dimension in dimensions.items():
        facts = facts.join(dimension, key, "left").fillna({f"{key}_id": 0})
    facts = replace_table(facts.select(*fact_columns), f"{out_dir}/fct_ordenes")
    dates = facts.select("fecha").where("fecha is not null").distinct()
    dimensions["fecha"] = replace_table(
        dates.select(
            "fecha",
            F.year("fecha").alias("ano"),
            F.quarter("fecha").alias("trimestre"),
            F.month("fecha").alias("mes"),
            F.weekofyear("fecha").alias("semana"),
            (F.weekday("fecha") + 1).alias("dia_semana"),
        ),
        f"{out_dir}/dim_fecha",
    )
    for key, dimension in dimensions.items():
        column = key if key == "fecha" else f"{key}_id"
        if not facts.where(F.col(column).isNotNull()).join(dimension, column, "left_anti").isEmpty():
            raise ValueError(f"orders refer to values that the dimension of {key} lacks")
    return facts


def failure_star_schema(spark: SparkSession, source_dir: str) -> DataFrame:
    """Maintenance orders as facts with vehicle, fault and date dimensions."""
    return write_failure_star(read_table(spark, source_dir, "ordenes"), run_dir(spark, "failure_star_schema"))


def recurring_faults(spark: SparkSession, source_dir: str) -> DataFrame:
    """Which faults return to the same vehicle within 30 days, and how long they take."""
    return A.recurring_faults(_facts(read_table(spark, source_dir, "ordenes")))

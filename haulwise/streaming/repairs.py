"""Finding hauls that contradict a repair while weighings and orders arrive.

Both streams are reduced to distinct rows before they meet: days on which a vehicle
hauled, and orders with their dates.  The state keeps those for good, so a row finds its
counterpart however late it lands.  It grows with vehicle-days and orders, not with
weighings.  Rows meet by vehicle and month, which deals a busy vehicle over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from haulwise.operators.indicators import haul_times, order_spans
from haulwise.streaming.jobs import read_stream, run_query

FINDINGS = "orden long, equipo string, inicio date, fin date, dia date"


def hauls_in_repair(weighings: DataFrame, orders: DataFrame) -> DataFrame:
    """Every order with each day between its first and last on which its vehicle hauled.

    Takes streams or tables of raw rows.  On the first and last day of an order a vehicle
    may both haul and be repaired.  Blank vehicles and rows without the dates match nothing.
    """
    hauls = haul_times(weighings).select("equipo", F.to_date("fecha").alias("dia")).dropDuplicates()
    hauls = hauls.withColumn("mes", F.trunc("dia", "month"))
    spans = order_spans(orders, "orden").select(
        "orden", "equipo", F.to_date("inicio").alias("inicio"), F.to_date("fin").alias("fin")
    )
    # Orders without a day in between get no month and so leave no state.
    between = (F.col("equipo") != "") & (F.date_diff("fin", "inicio") > 1)
    months = F.sequence(F.trunc("inicio", "month"), F.trunc("fin", "month"), F.expr("interval 1 month"))
    spans = spans.withColumn("mes", F.explode(F.when(between, months))).dropDuplicates()
    found = hauls.join(spans, ["equipo", "mes"]).where("dia > inicio and dia < fin")
    return found.select("orden", "equipo", "inicio", "fin", "dia")


def find_hauls_in_repair(
    spark: SparkSession,
    weighings_path: str,
    orders_path: str,
    table_dir: str,
    checkpoint_dir: str,
    once: bool = True,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Append each contradiction to the table at ``table_dir`` once, as soon as both of its rows have landed."""
    weighings = read_stream(spark, weighings_path, "pesajes", max_files_per_trigger)
    orders = read_stream(spark, orders_path, "ordenes", max_files_per_trigger)
    writer = hauls_in_repair(weighings, orders).writeStream.format("parquet").option("path", table_dir)
    return run_query(writer.option("checkpointLocation", checkpoint_dir), once)


def read_hauls_in_repair(spark: SparkSession, table_dir: str) -> DataFrame:
    """The findings of :func:`find_hauls_in_repair`; files of unfinished batches don't count."""
    return spark.read.schema(FINDINGS).parquet(table_dir)

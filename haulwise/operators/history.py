"""Every version of a maintenance order, and the orders as they were known at any time."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from haulwise.operators.dedupe import ORDER_COLUMNS, order_version_rank
from haulwise.schemas import DATED_ORDERS
from haulwise.sources.buckets import hash_bucket, read_buckets, replace_buckets, touched_buckets
from haulwise.sources.tables import stored

#: What makes a version; a change of sheet or workbook alone doesn't.
CONTENT = ["equipo", "clase_de_orden", "fecha_inicio", "fecha_fin", "descripcion"]


def order_landings(orders: DataFrame) -> DataFrame:
    """The row that counts for each order at each time something about it landed."""
    row = F.max_by(F.struct(*ORDER_COLUMNS), order_version_rank()).alias("row")
    return orders.groupBy("orden", "cargado_en").agg(row).select("row.*")


def add_order_extracts(extracts: DataFrame, table_dir: str) -> None:
    """Add order extracts to the landings kept at ``table_dir``, in any order and any number of times.

    Landings are kept, not versions: an extract that arrives late can split a version.
    """
    incoming = stored(order_landings(extracts).withColumn("bucket", hash_bucket("orden")), "order-extracts")
    before = read_buckets(extracts.sparkSession, table_dir, DATED_ORDERS, touched_buckets(incoming))
    merged = order_landings(before.unionByName(incoming.drop("bucket")))
    replace_buckets(merged.withColumn("bucket", hash_bucket("orden")), table_dir)


def order_history(landings: DataFrame) -> DataFrame:
    """One row per version of an order with the time it was valid; ``valid_to`` is null for the last."""
    by_time = Window.partitionBy("orden").orderBy("cargado_en")
    content = F.struct(*CONTENT)
    changed = landings.withColumn("first", F.row_number().over(by_time) == 1).withColumn("before", F.lag(content).over(by_time))
    return changed.where(F.col("first") | ~content.eqNullSafe(F.col("before"))).select(
        "orden",
        F.row_number().over(by_time).alias("version"),
        *CONTENT,
        F.col("cargado_en").alias("valid_from"),
        F.lead("cargado_en").over(by_time).alias("valid_to"),
    )


def read_order_history(spark: SparkSession, table_dir: str) -> DataFrame:
    """The history of all extracts that :func:`add_order_extracts` was given."""
    return order_history(read_buckets(spark, table_dir, DATED_ORDERS))


def orders_as_of(history: DataFrame, moment: dt.datetime) -> DataFrame:
    """All orders as they were known at a time."""
    t = F.lit(moment.isoformat(sep=" ")).cast("timestamp_ntz")
    return history.where((F.col("valid_from") <= t) & (F.col("valid_to").isNull() | (F.col("valid_to") > t)))

"""De-duplication of landed rows and current-state merges of order extracts.

Both merges are plain grouped aggregates with ``min_by`` / ``max_by`` over a
struct ordering key: map-side partial aggregation keeps one candidate per key
and partition, so repeated tickets or orders never pile up in one task.  The
merges are associative and commutative, which is what lets the streaming jobs
apply them batch by batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from haulwise.functions import coerce_numeric, with_equipment_key, with_parsed_date

ORDER_COLUMNS = [
    "orden",
    "equipo",
    "clase_de_orden",
    "fecha_inicio",
    "fecha_fin",
    "descripcion",
    "__origen_hoja__",
    "__origen_file__",
    "cargado_en",
]


def order_version_rank() -> F.Column:
    """Ordering of versions of one order: the greatest wins.

    Latest landing first; among equal landings a closed version (with an end
    date) beats an open one; then the greatest source file, then the greatest
    end, start, vehicle, class and description texts (nulls lowest), and the
    sheet name as a last, deterministic tie-break.
    """
    return F.struct(
        F.col("cargado_en"),
        F.col("fecha_fin").isNotNull(),
        F.col("__origen_file__"),
        F.col("fecha_fin"),
        F.col("fecha_inicio"),
        F.col("equipo"),
        F.col("clase_de_orden"),
        F.col("descripcion"),
        F.col("__origen_hoja__"),
    )


def orders_current_state(orders: DataFrame) -> DataFrame:
    """One current row per order number, raw text columns unchanged."""
    payload = F.struct(*[F.col(c) for c in ORDER_COLUMNS])
    return (
        orders.groupBy("orden")
        .agg(F.max_by(payload, order_version_rank()).alias("_row"))
        .select(*[F.col(f"_row.{c}").alias(c) for c in ORDER_COLUMNS])
    )


WEIGHING_COLUMNS = [
    "tiquete",
    "tractomula",
    "fecha_de_movimiento",
    "peso_neto_t",
    "observaciones",
    "__origen_hoja__",
    "__origen_file__",
    "cargado_en",
]


def first_landing_rank() -> F.Column:
    """Ordering of copies of one ticket: the smallest (earliest landing, then
    smallest source file) is kept."""
    return F.struct(F.col("cargado_en"), F.col("__origen_file__"), F.col("__origen_hoja__"))


def dedupe_weighings(weighings: DataFrame) -> DataFrame:
    """One raw row per ticket (its first landing) plus ``n_copies``."""
    payload = F.struct(*[F.col(c) for c in WEIGHING_COLUMNS])
    return (
        weighings.groupBy("tiquete")
        .agg(F.min_by(payload, first_landing_rank()).alias("_row"), F.count(F.lit(1)).alias("n_copies"))
        .select(*[F.col(f"_row.{c}").alias(c) for c in WEIGHING_COLUMNS], "n_copies")
    )


def duplicate_weighings_report(weighings: DataFrame) -> DataFrame:
    """Per source workbook: rows, tickets, exact repeats and tickets also landed
    in another workbook."""
    cols = weighings.columns
    per_ticket = weighings.groupBy("__origen_file__", "tiquete").agg(F.count(F.lit(1)).alias("_n"))
    shared = (
        per_ticket.groupBy("tiquete").agg(F.count(F.lit(1)).alias("_files")).where(F.col("_files") > 1).select("tiquete")
    )
    elsewhere = (
        per_ticket.join(shared, "tiquete", "left_semi").groupBy("__origen_file__").agg(F.count(F.lit(1)).alias("_e"))
    )
    distinct_rows = (
        weighings.groupBy(*cols).agg(F.lit(1).alias("_one")).groupBy("__origen_file__").agg(F.count(F.lit(1)).alias("_d"))
    )
    base = per_ticket.groupBy("__origen_file__").agg(
        F.sum("_n").cast("long").alias("n_rows"), F.count(F.lit(1)).alias("n_tickets")
    )
    return (
        base.join(distinct_rows, "__origen_file__", "left")
        .join(elsewhere, "__origen_file__", "left")
        .select(
            "__origen_file__",
            "n_rows",
            "n_tickets",
            (F.col("n_rows") - F.col("_d")).alias("n_exact_repeats"),
            F.coalesce(F.col("_e"), F.lit(0)).cast("long").alias("n_tickets_elsewhere"),
        )
    )


def weighing_checks(weighings: DataFrame) -> DataFrame:
    """Raw weighings plus ``reasons``: the failed checks in the order vehicle,
    date, weight (empty when the row conforms)."""
    keyed = with_parsed_date(with_equipment_key(weighings, "tractomula", "_key"), "fecha_de_movimiento", "_fecha")
    checks = [
        F.when(F.col("_key") == "", F.lit("vehicle")),
        F.when(F.col("_fecha").isNull(), F.lit("date")),
        F.when(coerce_numeric("peso_neto_t").isNull(), F.lit("weight")),
    ]
    # array_compact would run all checks outside generated code
    failed = F.array_except(F.array(*checks), F.array(F.lit(None).cast("string")))
    return keyed.withColumn("reasons", failed).drop("_key", "_fecha")


def split_quarantine(checked: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(valid rows unchanged, quarantined rows with their reasons) of checked rows marked ``en_cuarentena``."""
    valid = checked.where("not en_cuarentena").drop("reasons", "en_cuarentena")
    quarantined = checked.where("en_cuarentena").select(
        "tiquete", "tractomula", "fecha_de_movimiento", "peso_neto_t", "__origen_file__", "cargado_en", "reasons"
    )
    return valid, quarantined

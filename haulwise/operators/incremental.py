"""Incremental refresh of the vehicle-month fact.

The stored fact keeps, besides its published columns, the additive state
behind them (weight sum, weighing rows, order counts, duration sum and count),
so new rows merge into a vehicle-month without re-reading its history.  The
state lies in one bucket for each month, and a refresh rewrites only months that
received rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from haulwise.operators.keys import sequential_ids
from haulwise.operators.monthly import KEYS
from haulwise.schemas import FACT_COLUMNS
from haulwise.sources.buckets import read_buckets, replace_buckets, touched_buckets
from haulwise.sources.tables import stored
from haulwise.sources.versions import current_table, replace_table

STATE = ["ton_sum", "h_rows", "om_total", "om_pmm1", "om_pmm2", "dias_sum", "dias_n"]
STATE_SCHEMA = (
    "equipo string, year double, month double, ton_sum double, h_rows long, om_total long, om_pmm1 long, om_pmm2 long, "
    "dias_sum double, dias_n long"
)


def fact_state(hauling_rows: DataFrame, order_rows: DataFrame, corrective: str = "PMM1", secondary: str = "PMM2") -> DataFrame:
    """Additive per-(equipo, year, month) state of conformed weighings and orders."""
    h = hauling_rows.select(
        "equipo", F.col("year").cast("double").alias("year"), F.col("month").cast("double").alias("month"), "toneladas"
    ).groupBy(*KEYS).agg(F.sum("toneladas").alias("ton_sum"), F.count(F.lit(1)).alias("h_rows"))
    o = order_rows.groupBy(*KEYS).agg(
        F.count(F.lit(1)).alias("om_total"),
        F.count_if(F.col("clase") == corrective).alias("om_pmm1"),
        F.count_if(F.col("clase") == secondary).alias("om_pmm2"),
        F.sum("dias_om").alias("dias_sum"),
        F.count("dias_om").alias("dias_n"),
    )
    return merge_states(h, o)


def _null_safe_keys(a: str, b: str) -> F.Column:
    return (
        (F.col(f"{a}.equipo") == F.col(f"{b}.equipo"))
        & F.col(f"{a}.year").eqNullSafe(F.col(f"{b}.year"))
        & F.col(f"{a}.month").eqNullSafe(F.col(f"{b}.month"))
    )


def merge_states(left: DataFrame, right: DataFrame) -> DataFrame:
    """Full outer merge of two state tables (columns missing on a side count as absent)."""

    def state_cols(df: DataFrame) -> DataFrame:
        return df.select(*KEYS, *[(F.col(c) if c in df.columns else F.lit(None)).alias(c) for c in STATE])

    a, b = state_cols(left).alias("a"), state_cols(right).alias("b")

    def add(c: str) -> F.Column:
        x, y = F.col(f"a.{c}"), F.col(f"b.{c}")
        return F.when(x.isNull(), y).when(y.isNull(), x).otherwise(x + y).alias(c)

    return a.join(b, _null_safe_keys("a", "b"), "full").select(
        *[F.coalesce(F.col(f"a.{k}"), F.col(f"b.{k}")).alias(k) for k in KEYS],
        add("ton_sum").cast("double").alias("ton_sum"),
        add("h_rows").cast("long").alias("h_rows"),
        add("om_total").cast("long").alias("om_total"),
        add("om_pmm1").cast("long").alias("om_pmm1"),
        add("om_pmm2").cast("long").alias("om_pmm2"),
        add("dias_sum").cast("double").alias("dias_sum"),
        add("dias_n").cast("long").alias("dias_n"),
    )


def state_to_fact(state: DataFrame) -> DataFrame:
    """Published fact columns (without ``equipo_id``) from the additive state."""
    return state.select(
        *KEYS,
        F.coalesce("ton_sum", F.lit(0.0)).alias("toneladas_total"),
        F.col("h_rows").alias("dias_registros"),
        *(F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("om_total", "om_pmm1", "om_pmm2")),
        F.when(F.col("dias_n") > 0, F.col("dias_sum") / F.col("dias_n")).alias("dias_om_prom"),
    )


def _bucket() -> F.Column:
    """Rows of one month lie together; those without a period have bucket 0."""
    return F.coalesce(F.col("year") * 12 + F.col("month"), F.lit(0)).cast("int")


def refresh_fact(increment: DataFrame, table_dir: str) -> list[int]:
    """Merge the state of new rows into the fact at ``table_dir``, which may not exist yet.

    Returns the months that were rewritten.  Vehicle ids follow the order of all keys, so a
    new vehicle moves later ones; they are a table of their own and no fact row changes.
    An increment must be merged once only.  It counts as merged when this function returns;
    after a failure before that, no stored row has changed but for its id, and it can be
    merged again.
    """
    spark = increment.sparkSession
    new = stored(increment.withColumn("bucket", _bucket()), "fact-increment")
    ids = current_table(spark, f"{table_dir}/equipos")
    known = spark.createDataFrame([], "equipo string") if ids is None else ids.select("equipo")
    added = new.select("equipo").distinct().join(known, "equipo", "left_anti")
    if ids is None or not added.isEmpty():
        replace_table(sequential_ids(known.union(added), "equipo", "equipo_id"), f"{table_dir}/equipos")
    months = touched_buckets(new)
    state = new.drop("bucket")
    merged = merge_states(read_buckets(spark, f"{table_dir}/estado", state.schema, months), state)
    replace_buckets(merged.withColumn("bucket", _bucket()), f"{table_dir}/estado")
    return months


def read_fact(spark: SparkSession, table_dir: str) -> DataFrame:
    """The published fact columns of the stored fact."""
    fact = state_to_fact(read_buckets(spark, f"{table_dir}/estado", STATE_SCHEMA))
    return fact.join(current_table(spark, f"{table_dir}/equipos"), "equipo").select(*FACT_COLUMNS)

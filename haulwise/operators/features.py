"""Label and lag features of the clean vehicle-month fact."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from haulwise.schemas import LAG_SOURCES


def add_lags(df: DataFrame, cols: list[str], lag: int = 1, key: str = "equipo") -> DataFrame:
    """Add ``<col>_lag<n>``: the value ``lag`` rows earlier for the same vehicle,
    ordered by period (ties by year, then month).  The previous surviving row is
    used, not the previous calendar month; missing or null values become 0.0."""
    w = Window.partitionBy(key).orderBy("periodo", "year", "month")
    return df.select(
        "*",
        *[F.coalesce(F.lag(c, lag).over(w).cast("double"), F.lit(0.0)).alias(f"{c}_lag{lag}") for c in cols],
    )


def ml_feature_table(clean_fact: DataFrame, label_source: str = "om_pmm1") -> DataFrame:
    """Clean fact -> labelled, lagged table (``ml_equipo_mes_clean``).

    ``y_pmm1`` is 1 when the month has a corrective order.  The window is
    partitioned by vehicle; a vehicle holds at most one row per month, so each
    window partition stays small however large the fleet grows.
    """
    return add_lags(clean_fact.withColumn("y_pmm1", (F.col(label_source) > 0).cast("int")), LAG_SOURCES)


def sort_panel(df: DataFrame) -> DataFrame:
    """Order a vehicle-month table by vehicle, then period, for output.

    A global ``orderBy`` is a range-partitioned sort (sampled bounds, no single
    task), applied only where a table is written for people to read.
    """
    return df.orderBy("equipo", "periodo", "year", "month")

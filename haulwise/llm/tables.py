"""Reading input tables, storing intermediate ones and bounded broadcasts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from haulwise.sources.tables import stored, table_path

__all__ = ["BROADCAST_ROWS", "broadcast_if_small", "stored", "table", "with_row_ids"]

#: A table of at most this many rows may be copied to every executor.
BROADCAST_ROWS = 2_000_000


def table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """One table of a corpus folder."""
    return spark.read.parquet(table_path(source_dir, name))


def broadcast_if_small(df: DataFrame, rows: int = BROADCAST_ROWS) -> DataFrame:
    """Mark a stored table of narrow rows for broadcast when it has at most ``rows`` rows.

    Beyond that it is returned as it is, and joins with it shuffle.
    """
    return F.broadcast(df) if df.limit(rows + 1).count() <= rows else df


def with_row_ids(docs: DataFrame, id_column: str = "doc_id", row_column: str = "__row") -> DataFrame:
    """Add a column that tells every row apart: the id where ids are unique and never null, else a stored number."""
    ids = docs.groupBy(id_column).agg(F.count("*").alias("n")).where(F.col(id_column).isNull() | (F.col("n") > 1))
    if ids.isEmpty():
        return docs.withColumn(row_column, F.col(id_column).cast("long"))
    return stored(docs.withColumn(row_column, F.monotonically_increasing_id()), "numbered-rows")

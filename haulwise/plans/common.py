"""Shared plumbing of the named jobs: conformed inputs and written results."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from haulwise.operators.conform import conform_dated_orders, conform_weighings
from haulwise.sources.tables import fresh_dir, read_table


def weighings(spark: SparkSession, source_dir: str, keep: list[str] | None = None) -> DataFrame:
    """Conformed weighing rows of ``pesajes``."""
    return conform_weighings(read_table(spark, source_dir, "pesajes"), keep=keep)


def dated_orders(spark: SparkSession, source_dir: str, keep: list[str] | None = None) -> DataFrame:
    """Conformed rows of the dated order extract ``ordenes``."""
    return conform_dated_orders(read_table(spark, source_dir, "ordenes"), keep=keep)


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as Parquet to a new folder and return the table read back.

    Reading the written table back cuts the lineage: later steps start from
    shared storage instead of recomputing (or losing) upstream work.
    """
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def run_dir(spark: SparkSession, job: str) -> str:
    """A fresh output folder for one run of ``job`` under the shared work folder."""
    return fresh_dir(spark, job)

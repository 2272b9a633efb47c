"""Lasting tables kept as versions.

Replacing a table adds a version in a folder of its own.  Readers take the latest
complete one, so they never see a half-written table, and nothing written by an
earlier run is deleted.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession


def latest_version(spark: SparkSession, table_dir: str) -> str | None:
    """Folder of the latest complete version below ``table_dir``; None where there is none."""
    pattern = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{table_dir.rstrip('/')}/*/_SUCCESS")
    fs = pattern.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    found = fs.globStatus(pattern)
    return max((str(status.getPath().getParent()) for status in found or []), default=None)


def current_table(spark: SparkSession, table_dir: str) -> DataFrame | None:
    """The latest complete version of a table, or None before its first write."""
    path = latest_version(spark, table_dir)
    return spark.read.parquet(path) if path else None


def _new_version(table_dir: str) -> str:
    return f"{table_dir.rstrip('/')}/{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


def replace_table(df: DataFrame, table_dir: str) -> DataFrame:
    """Make ``df`` the current version of a table and return it as stored.

    ``df`` may read the version that it replaces.
    """
    path = _new_version(table_dir)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def replace_unless_empty(df: DataFrame, table_dir: str) -> tuple[DataFrame, int]:
    """Like :func:`replace_table`, but no rows leave the current version as it is.

    Returns what was stored and its number of rows.  The rows are computed once: they are
    written first, and the version is only marked as complete when there are any.
    """
    spark, path = df.sparkSession, _new_version(table_dir)
    df.write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(path)
    written = spark.read.schema(df.schema).parquet(path)
    rows = written.count()
    if rows:
        marker = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{path}/_SUCCESS")
        marker.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).create(marker).close()
    return written, rows

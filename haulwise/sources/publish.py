"""Publishing named output tables."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from haulwise.schemas import MANIFEST
from haulwise.sources.tables import small_table
from haulwise.sources.versions import replace_unless_empty


def publish_tables(spark: SparkSession, tables: Mapping[str, DataFrame], out_dir: str) -> DataFrame:
    """Make each non-empty table the current version of ``out_dir/<name>``; skip
    empty tables, whose earlier outputs stay current.  Returns a manifest
    ``table_name, n_rows, written``.

    Read a published table with :func:`haulwise.sources.versions.current_table`.
    Every DataFrame is computed once, also when it is published under several names;
    rows are counted in the written files.
    """
    manifest, stored = [], {}
    for name, df in tables.items():
        source = stored.get(id(df), df)
        stored[id(df)], rows = replace_unless_empty(source, f"{out_dir.rstrip('/')}/{name}")
        manifest.append((name, rows, rows > 0))
    return small_table(spark, manifest, MANIFEST)

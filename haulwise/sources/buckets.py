"""Lasting tables in buckets, of which a write replaces only some.

Every write adds a version folder with the buckets that it touched.  Readers take each
bucket from the latest complete version that has it.  A write that stops midway leaves a
version that no reader sees, and all earlier rows stay where they are.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Collection

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

BUCKETS = 64


def hash_bucket(column: str, buckets: int = BUCKETS) -> Column:
    """The bucket of a key."""
    return F.pmod(F.xxhash64(column), F.lit(buckets)).cast("int")


def _matches(spark: SparkSession, pattern: str) -> list[str]:
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(pattern)
    found = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(path)
    return [str(status.getPath()) for status in found or []]


def read_buckets(spark: SparkSession, table_dir: str, schema: StructType | str, only: Collection[int] | None = None) -> DataFrame:
    """The current rows of a table, or of some of its buckets; none before its first write."""
    root = table_dir.rstrip("/")
    complete = {marker.rsplit("/", 1)[0] for marker in _matches(spark, f"{root}/version=*/_SUCCESS")}
    latest = {}
    for path in sorted(_matches(spark, f"{root}/version=*/bucket=*")):
        version, bucket = path.rsplit("/", 1)
        if version in complete and (only is None or int(bucket.removeprefix("bucket=")) in only):
            latest[bucket] = path
    if not latest:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*latest.values())


def replace_buckets(rows: DataFrame, table_dir: str) -> None:
    """Make ``rows`` the whole contents of the buckets named in their column ``bucket``; the others stay.

    ``rows`` may read the buckets that they replace.
    """
    version = f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
    rows.write.partitionBy("bucket").parquet(f"{table_dir.rstrip('/')}/version={version}")


def touched_buckets(rows: DataFrame) -> list[int]:
    """The buckets that stored rows fall in."""
    return [r.bucket for r in rows.select("bucket").distinct().collect()]

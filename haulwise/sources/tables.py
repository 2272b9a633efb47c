"""Loading the landing tables of a run and locating the shared work folder."""

from __future__ import annotations

import os
import uuid
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from haulwise.schemas import LANDING_SCHEMAS


class MissingInputError(FileNotFoundError):
    """A required input table does not exist."""


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def table_path(source_dir: str, name: str) -> str:
    """Path of a landing table (``<name>.parquet``) inside a source folder."""
    return f"{source_dir.rstrip('/')}/{name}.parquet"


def check_inputs(spark: SparkSession, source_dir: str, names: Iterable[str]) -> None:
    """Fail before any work starts when one of the named inputs is missing."""
    missing = [n for n in names if not _exists(spark, table_path(source_dir, n))]
    if missing:
        raise MissingInputError(f"missing input tables in {source_dir}: {', '.join(missing)}")


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read one landing table as Parquet.

    Known landing tables are read with their declared schema, so a later column
    reorder upstream does not silently shift columns and no schema inference
    job runs.
    """
    path = table_path(source_dir, name)
    if not _exists(spark, path):
        raise MissingInputError(f"missing input table {path}")
    reader = spark.read
    schema = LANDING_SCHEMAS.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)


def at_once(spark: SparkSession, *steps: Callable[[], object]) -> list:
    """Run steps that don't need each other at the same time; their results, in order.

    Each step runs Spark jobs of its own, so cores that one step leaves idle serve the others.
    """
    with ThreadPoolExecutor(len(steps)) as pool:
        return list(pool.map(inheritable_thread_target(spark)(lambda step: step()), steps))


def small_table(spark: SparkSession, rows: Iterable[tuple], schema: str | StructType) -> DataFrame:
    """A DataFrame of a few rows held by the caller.

    The rows are handed over as an Arrow table; from a list of tuples, Spark would
    first start Python workers just to convert them.
    """
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    columns = list(zip(*rows)) or [()] * len(schema)
    return spark.createDataFrame(pa.table([pa.array(c) for c in columns], schema.names), schema)


def work_root(spark: SparkSession) -> str:
    """The shared folder this application may write to.

    It is the cluster's checkpoint folder (``spark.checkpoint.dir``), which every
    executor can reach; outputs and stream checkpoints live below it.  Where the
    setting is missing, a folder in the warehouse takes its place.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    if not root:
        current = sc.getCheckpointDir()
        if current:
            root = os.path.dirname(current.rstrip("/"))
    if not root:
        # The warehouse is shared by all executors too.
        root = f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/_work"
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def fresh_dir(spark: SparkSession, label: str) -> str:
    """A new, unique folder below :func:`work_root` for one run of a job."""
    return f"{work_root(spark)}/haulwise/{label}-{uuid.uuid4().hex[:12]}"


def stored(df: DataFrame, label: str, path: str | None = None) -> DataFrame:
    """Write ``df`` to a new folder, ``path`` or one of the shared work folder, and read it back.

    Later steps then start from shared storage: nothing upstream runs again, also
    when an executor is lost.
    """
    path = path or fresh_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)

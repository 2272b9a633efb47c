"""Structured Streaming jobs over the landing tables.

Every job reads its landing table as a file stream with a declared schema and
keeps its progress in a checkpoint folder below the shared work folder, so a
stopped or crashed job resumes exactly where its last committed batch ended.

* :func:`merge_order_extracts` upserts order versions into a current-orders
  table, bucketed by order number so a batch only rewrites the buckets it
  touches.
* :func:`ingest_weighings` appends each new ticket once, conformed, using the
  target table itself as the de-duplication state.
* :func:`stream_monthly_tonnage` keeps vehicle-month tonnage and load counts
  in the streaming state store, with no lateness cut-off.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from haulwise.operators.conform import conform_weighings
from haulwise.operators.dedupe import ORDER_COLUMNS, dedupe_weighings, orders_current_state
from haulwise.operators.monthly import agg_hauling_monthly
from haulwise.schemas import LANDING_SCHEMAS
from haulwise.sources.buckets import hash_bucket, read_buckets, replace_buckets, touched_buckets
from haulwise.sources.tables import stored, table_path


def read_stream(spark: SparkSession, path: str, table: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A landing table (file or folder of Parquet files) as a stream, with its
    declared schema; new files are picked up in arrival order."""
    reader = spark.readStream.schema(LANDING_SCHEMAS[table]).option("latestFirst", "false")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if not _is_dir(spark, path):
        # A table landed as one file: watch its folder for that file name only.
        folder, name = path.rstrip("/").rsplit("/", 1)
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(path)


def _is_dir(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory())


def run_query(writer: DataStreamWriter, once: bool) -> StreamingQuery:
    """Start a stream: over everything that has landed so far, then stop, or every minute from now on."""
    query = (writer.trigger(availableNow=True) if once else writer.trigger(processingTime="1 minute")).start()
    if once:
        query.awaitTermination()
        if query.exception() is not None:
            raise query.exception()
    return query


# ---------------------------------------------------------------- orders


def merge_order_batch(batch: DataFrame, table_dir: str) -> None:
    """Upsert one batch of order rows into the current-orders table.

    The batch is reduced to one version per order, united with the stored rows of the
    buckets it touches and reduced again.  The merge keeps the greatest version, so
    replaying a batch or applying batches in any order gives the same table.
    """
    incoming = stored(orders_current_state(batch).withColumn("bucket", hash_bucket("orden")), "order-batch")
    before = read_buckets(batch.sparkSession, table_dir, LANDING_SCHEMAS["ordenes"], touched_buckets(incoming))
    merged = orders_current_state(before.unionByName(incoming.drop("bucket")))
    replace_buckets(merged.withColumn("bucket", hash_bucket("orden")), table_dir)


def merge_order_extracts(
    spark: SparkSession,
    source_path: str,
    table_dir: str,
    checkpoint_dir: str,
    once: bool = True,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Stream order extracts into the current-orders table at ``table_dir``."""
    stream = read_stream(spark, source_path, "ordenes", max_files_per_trigger)
    writer = stream.writeStream.foreachBatch(lambda df, _id: merge_order_batch(df, table_dir)).option(
        "checkpointLocation", checkpoint_dir
    )
    return run_query(writer, once)


def read_current_orders(spark: SparkSession, table_dir: str) -> DataFrame:
    """The current-orders table maintained by :func:`merge_order_extracts`."""
    return read_buckets(spark, table_dir, LANDING_SCHEMAS["ordenes"]).select(*ORDER_COLUMNS)


# ---------------------------------------------------------------- weighings

CONFORMED_WEIGHINGS = ["tiquete", "equipo", "fecha", "year", "month", "toneladas", "cargado_en", "__origen_file__"]


#: Ticket numbers in one partition of the weighings table.
TICKET_RANGE = 1_000_000


def _conformed(weighings: DataFrame) -> DataFrame:
    rows = conform_weighings(dedupe_weighings(weighings), keep=["tiquete", "cargado_en", "__origen_file__"])
    return rows.select(*CONFORMED_WEIGHINGS)


def ingest_weighing_batch(batch: DataFrame, table_dir: str, ticket_range: int = TICKET_RANGE) -> None:
    """Merge a batch of weighings, conformed, into the weighings table.

    Every ticket keeps its earliest landing, in whatever order the files arrive, so
    a replayed batch changes nothing.  Buckets are ranges of the ticket number; numbers
    grow over time, so a batch reads and replaces only the few ranges that its tickets
    fall in.
    """
    bucket = F.floor(F.col("tiquete") / ticket_range).cast("int")
    incoming = stored(_conformed(batch).withColumn("bucket", bucket), "weighing-batch")
    new = incoming.drop("bucket")
    before = read_buckets(batch.sparkSession, table_dir, new.schema, touched_buckets(incoming))
    first = F.min_by(F.struct(*new.columns), F.struct("cargado_en", "__origen_file__")).alias("row")
    merged = before.unionByName(new).groupBy("tiquete").agg(first).select("row.*")
    replace_buckets(merged.withColumn("bucket", bucket), table_dir)


def ingest_weighings(
    spark: SparkSession,
    source_path: str,
    table_dir: str,
    checkpoint_dir: str,
    once: bool = True,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Stream weighings into the conformed, de-duplicated table at ``table_dir``."""
    stream = read_stream(spark, source_path, "pesajes", max_files_per_trigger)
    writer = stream.writeStream.foreachBatch(lambda df, _id: ingest_weighing_batch(df, table_dir)).option(
        "checkpointLocation", checkpoint_dir
    )
    return run_query(writer, once)


def read_conformed_weighings(spark: SparkSession, table_dir: str) -> DataFrame:
    """The conformed weighings table maintained by :func:`ingest_weighings`."""
    return read_buckets(spark, table_dir, _conformed(spark.createDataFrame([], LANDING_SCHEMAS["pesajes"])).schema)


# ---------------------------------------------------------------- tonnage


def write_tonnage_snapshot(batch: DataFrame, batch_id: int, table_dir: str) -> None:
    """Store the complete vehicle-month table of one batch as snapshot ``batch_id``.

    A replayed batch rewrites its own snapshot with the same rows.
    """
    batch.write.mode("overwrite").parquet(f"{table_dir}/batch={batch_id:012d}")


def stream_monthly_tonnage(
    spark: SparkSession,
    source_path: str,
    table_dir: str,
    checkpoint_dir: str,
    once: bool = True,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Vehicle-month tonnage and loads from streamed weighings.

    There is no watermark: a row landing however late still updates its month.
    The state holds one entry per vehicle-month, which grows with the fleet and
    the calendar, not with the number of weighings.
    """
    stream = read_stream(spark, source_path, "pesajes", max_files_per_trigger)
    monthly = agg_hauling_monthly(conform_weighings(stream))
    writer = (
        monthly.writeStream.outputMode("complete")
        .foreachBatch(lambda df, bid: write_tonnage_snapshot(df, bid, table_dir))
        .option("checkpointLocation", checkpoint_dir)
    )
    return run_query(writer, once)


def read_latest_snapshot(spark: SparkSession, table_dir: str) -> DataFrame:
    """The newest complete snapshot written by :func:`stream_monthly_tonnage`."""
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(table_dir)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    names = sorted(
        s.getPath().getName()
        for s in fs.listStatus(path)
        if s.isDirectory() and s.getPath().getName().startswith("batch=")
        and fs.exists(jvm.org.apache.hadoop.fs.Path(s.getPath(), "_SUCCESS"))
    )
    if not names:
        raise FileNotFoundError(f"no snapshot in {table_dir}")
    return spark.read.parquet(f"{table_dir}/{names[-1]}")


def landing_path(source_dir: str, table: str) -> str:
    """Path of a landing table inside a source folder."""
    return table_path(source_dir, table)

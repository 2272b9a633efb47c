"""Distributed surrogate keys."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from haulwise.sources.tables import stored

_ROW_BITS = 33  # monotonically_increasing_id keeps the row index in the low 33 bits


def sequential_ids(keys: DataFrame, key: str, id_col: str, num_partitions: int | None = None) -> DataFrame:
    """Number the distinct values of ``key`` 1, 2, ... in ascending order.

    A plain ``row_number()`` over an unpartitioned window moves every key into
    one task.  Here the keys are range-partitioned and sorted, each row gets its
    position inside its partition, and a per-partition offset (one row per
    partition, so its size is bounded by the partition count) is broadcast
    back.  The positions are stored once, and both the offsets and the result
    read the stored rows, so they always describe the same partitions.
    """
    spark = keys.sparkSession
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = stored(
        keys.select(key)
        .distinct()
        .repartitionByRange(n, key)
        .sortWithinPartitions(key)
        .withColumn("_seq", F.monotonically_increasing_id())
        .select(
            key,
            F.shiftright("_seq", _ROW_BITS).alias("_part"),
            (F.col("_seq").bitwiseAND(F.lit((1 << _ROW_BITS) - 1))).alias("_pos"),
        ),
        "key-positions",
    )
    offsets = (
        ranged.groupBy("_part")
        .agg(F.count(F.lit(1)).alias("_n"))
        .withColumn(
            "_offset",
            F.coalesce(
                F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)),
                F.lit(0),
            ),
        )
        .select("_part", "_offset")
    )
    return ranged.join(F.broadcast(offsets), "_part").select(
        key, (F.col("_offset") + F.col("_pos") + 1).cast("long").alias(id_col)
    )


def running_offsets(counts: DataFrame, key: str, count_col: str, out_col: str, num_partitions: int | None = None) -> DataFrame:
    """For one row per distinct ``key`` with a ``count_col``, add ``out_col``: the
    sum of ``count_col`` over all smaller keys (an exclusive running total).

    Like :func:`sequential_ids`, the running total is computed per range
    partition and shifted by broadcast per-partition offsets, so no single task
    sees all keys.
    """
    spark = counts.sparkSession
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = stored(
        counts.select(key, count_col)
        .repartitionByRange(n, key)
        .sortWithinPartitions(key)
        .withColumn("_part", F.shiftright(F.monotonically_increasing_id(), _ROW_BITS)),
        "key-counts",
    )
    inner = Window.partitionBy("_part").orderBy(key).rowsBetween(Window.unboundedPreceding, -1)
    part_totals = (
        ranged.groupBy("_part")
        .agg(F.sum(count_col).alias("_tot"))
        .withColumn(
            "_offset",
            F.coalesce(
                F.sum("_tot").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
            ),
        )
        .select("_part", "_offset")
    )
    return (
        ranged.withColumn("_inner", F.coalesce(F.sum(count_col).over(inner), F.lit(0)))
        .join(F.broadcast(part_totals), "_part")
        .select(key, count_col, (F.col("_offset") + F.col("_inner")).cast("long").alias(out_col))
    )

"""Streaming jobs: any batch size and any restart point give the batch result."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from haulwise.operators.conform import conform_weighings
from haulwise.operators.dedupe import dedupe_weighings, orders_current_state
from haulwise.operators.monthly import agg_hauling_monthly
from haulwise.sources.buckets import replace_buckets
from haulwise.sources.tables import read_table
from haulwise.streaming import jobs as S
from haulwise.streaming.repairs import hauls_in_repair

from compare import same_rows, spark_rows


def land_in_chunks(spark, df, folder, n_chunks):
    """Write ``df`` as ``n_chunks`` Parquet files ordered by landing time."""
    os.makedirs(folder, exist_ok=True)
    pdf = df.orderBy("cargado_en").toPandas()
    size = -(-len(pdf) // n_chunks)
    paths = []
    for i in range(n_chunks):
        part = pdf.iloc[i * size : (i + 1) * size]
        path = os.path.join(folder, f"chunk-{i:03d}.parquet")
        part.to_parquet(path, index=False, coerce_timestamps="us", allow_truncated_timestamps=True)
        paths.append(path)
    return paths


@pytest.fixture()
def workdir():
    return tempfile.mkdtemp(prefix="haulwise-stream-")


def test_order_merge_batches_and_restart(spark, small_dir, workdir):
    orders = read_table(spark, small_dir, "ordenes")
    expected = spark_rows(orders_current_state(orders))
    staging = os.path.join(workdir, "staging")
    landing = os.path.join(workdir, "landing")
    os.makedirs(landing)
    chunks = land_in_chunks(spark, orders, staging, 4)
    table, ckpt = os.path.join(workdir, "current"), os.path.join(workdir, "ckpt")
    # first run sees two extracts, one per micro-batch
    for path in chunks[:2]:
        os.rename(path, os.path.join(landing, os.path.basename(path)))
    S.merge_order_extracts(spark, landing, table, ckpt, max_files_per_trigger=1)
    # restart from the checkpoint after the other extracts landed
    for path in chunks[2:]:
        os.rename(path, os.path.join(landing, os.path.basename(path)))
    S.merge_order_extracts(spark, landing, table, ckpt, max_files_per_trigger=3)
    ok, why = same_rows(spark_rows(S.read_current_orders(spark, table)), expected)
    assert ok, why


def test_order_merge_is_idempotent(spark, small_dir, workdir):
    orders = read_table(spark, small_dir, "ordenes")
    table = os.path.join(workdir, "current")
    S.merge_order_batch(orders, table)
    S.merge_order_batch(orders, table)
    ok, why = same_rows(spark_rows(S.read_current_orders(spark, table)), spark_rows(orders_current_state(orders)))
    assert ok, why


def test_weighing_ingest_restart(spark, small_dir, workdir):
    raw = read_table(spark, small_dir, "pesajes")
    first = conform_weighings(dedupe_weighings(raw), keep=["tiquete", "cargado_en", "__origen_file__"])
    expected = spark_rows(first.select(*S.CONFORMED_WEIGHINGS))
    staging, landing = os.path.join(workdir, "staging"), os.path.join(workdir, "landing")
    os.makedirs(landing)
    chunks = land_in_chunks(spark, raw, staging, 5)
    table, ckpt = os.path.join(workdir, "weighings"), os.path.join(workdir, "ckpt")
    for path in chunks[:3]:
        os.rename(path, os.path.join(landing, os.path.basename(path)))
    S.ingest_weighings(spark, landing, table, ckpt, max_files_per_trigger=2)
    for path in chunks[3:]:
        os.rename(path, os.path.join(landing, os.path.basename(path)))
    S.ingest_weighings(spark, landing, table, ckpt, max_files_per_trigger=1)
    got = S.read_conformed_weighings(spark, table)
    assert got.count() == got.select("tiquete").distinct().count()
    ok, why = same_rows(spark_rows(got), expected)
    assert ok, why


@pytest.mark.parametrize("table_name", ["ordenes", "pesajes"])
def test_nothing_is_lost_when_a_write_stops_midway(spark, small_dir, workdir, monkeypatch, table_name):
    """The second write leaves half of its files and no mark that it is complete."""
    raw = read_table(spark, small_dir, table_name)
    landing, table, ckpt = (os.path.join(workdir, x) for x in ("landing", "table", "ckpt"))
    land_in_chunks(spark, raw, landing, 3)
    run, read = {
        "ordenes": (S.merge_order_extracts, S.read_current_orders),
        "pesajes": (S.ingest_weighings, S.read_conformed_weighings),
    }[table_name]
    writes = []

    def stop_midway(rows, table_dir):
        writes.append(table_dir)
        if len(writes) == 2:
            partly = rows.limit(50).write.partitionBy("bucket")
            partly.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(f"{table_dir}/version=9-stopped")
            raise RuntimeError("the machine is gone")
        replace_buckets(rows, table_dir)

    monkeypatch.setattr(S, "replace_buckets", stop_midway)
    with pytest.raises(StreamingQueryException):
        run(spark, landing, table, ckpt, max_files_per_trigger=1)
    assert read(spark, table).count() > 0
    monkeypatch.undo()
    run(spark, landing, table, ckpt, max_files_per_trigger=1)
    whole = os.path.join(workdir, "whole")
    run(spark, landing, whole, os.path.join(workdir, "other"))
    ok, why = same_rows(spark_rows(read(spark, table)), spark_rows(read(spark, whole)))
    assert ok, why


def test_earliest_landing_wins_in_any_order(spark, small_dir, workdir):
    raw = read_table(spark, small_dir, "pesajes")
    first = conform_weighings(dedupe_weighings(raw), keep=["tiquete", "cargado_en", "__origen_file__"])
    late = raw.where("cargado_en >= timestamp_ntz '2021-06-01 00:00:00'")
    early = raw.where("cargado_en < timestamp_ntz '2021-06-01 00:00:00'")
    table = os.path.join(workdir, "reversed")
    for batch in (late, early, late):
        S.ingest_weighing_batch(batch, table)
    ok, why = same_rows(
        spark_rows(S.read_conformed_weighings(spark, table)), spark_rows(first.select(*S.CONFORMED_WEIGHINGS))
    )
    assert ok, why


def test_streaming_tonnage_matches_batch(spark, small_dir, workdir):
    raw = read_table(spark, small_dir, "pesajes")
    expected = spark_rows(agg_hauling_monthly(conform_weighings(raw)))
    staging, landing = os.path.join(workdir, "staging"), os.path.join(workdir, "landing")
    os.makedirs(landing)
    chunks = land_in_chunks(spark, raw, staging, 3)
    table, ckpt = os.path.join(workdir, "tonnage"), os.path.join(workdir, "ckpt")
    os.rename(chunks[0], os.path.join(landing, os.path.basename(chunks[0])))
    S.stream_monthly_tonnage(spark, landing, table, ckpt)
    for path in chunks[1:]:
        os.rename(path, os.path.join(landing, os.path.basename(path)))
    S.stream_monthly_tonnage(spark, landing, table, ckpt, max_files_per_trigger=1)
    got = S.read_latest_snapshot(spark, table)
    ok, why = same_rows(spark_rows(got), expected)
    assert ok, why
    assert got.agg(F.sum("dias_registros")).collect()[0][0] == raw.count()


def test_first_and_last_day_of_a_repair_are_no_contradiction(spark):
    """Made-up rows: one order of four days, a load on each of them, and odd rows that match nothing."""
    loads = [("TM 7", f"0{d}/03/2021") for d in (1, 2, 3, 3, 4)] + [("TM 7", None), (None, "02/03/2021"), ("TM 8", "02/03/2021")]
    orders = [
        (1, "TM 7", "01/03/2021", "04/03/2021"),
        (1, "TM 7", "01/03/2021", "04/03/2021"),
        (2, "TM 7", "02/03/2021", "01/03/2021"),
        (3, "TM 7", "02/03/2021", None),
        (4, None, "01/03/2021", "04/03/2021"),
    ]
    weighings = spark.createDataFrame(loads, "tractomula string, fecha_de_movimiento string")
    columns = "orden long, equipo string, fecha_inicio string, fecha_fin string"
    rows = spark.createDataFrame(orders, columns).withColumn("clase_de_orden", F.lit("PMM1"))
    found = hauls_in_repair(weighings, rows).collect()
    assert sorted((r.orden, r.dia.day) for r in found) == [(1, 2), (1, 3)]
    assert hauls_in_repair(weighings.limit(0), rows).count() == 0

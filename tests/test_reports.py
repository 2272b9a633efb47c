"""Jobs without reference SQL, checked against brute force or hand computation."""

from __future__ import annotations

import math
import os
import tempfile
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from haulwise.operators import reports as R
from haulwise.plans import reports as jobs
from haulwise.plans.common import weighings
from haulwise.plans.pipeline import run_fleet_maintenance
from haulwise.schemas import WEIGHINGS
from haulwise.sources.tables import MissingInputError
from haulwise.sources.versions import current_table


def test_approx_distinct_within_five_percent(spark, mid_dir):
    w = weighings(spark, mid_dir)
    exact = {
        (r.year, r.month): r.n
        for r in w.where("year is not null and equipo != ''").groupBy("year", "month").agg(
            F.count_distinct("equipo").alias("n")
        ).collect()
    }
    est = {(r.year, r.month): r.vehicles_est for r in jobs.approx_distinct_vehicles_per_month(spark, mid_dir).collect()}
    months = {(r.year, r.month) for r in w.where("year is not null").select("year", "month").distinct().collect()}
    assert set(est) == months
    for key, n in exact.items():
        assert abs(est[key] - n) <= 0.05 * n


def test_approx_quantiles_within_rank_bounds(spark, small_dir):
    w = weighings(spark, small_dir).where("equipo != '' and toneladas is not null")
    values = defaultdict(list)
    for r in w.select("equipo", "toneladas").collect():
        values[r.equipo].append(r.toneladas)
    got = {r.equipo: r for r in jobs.approx_weight_quantiles(spark, small_dir).collect()}
    assert set(got) == set(values)
    for key, xs in values.items():
        xs.sort()
        n = len(xs)
        assert got[key].n_loads == n
        for q, est in ((0.5, got[key].p50), (0.9, got[key].p90)):
            lo = xs[max(0, math.floor((q - 0.01) * n) - 1)]
            hi = xs[min(n - 1, math.ceil((q + 0.01) * n))]
            assert lo <= est <= hi


def test_reliability_indicators_by_hand(spark):
    # Invented current-state orders for one vehicle in February 2021 (28 days).
    rows = [
        ("101", 2021.0, 2.0, "PMM1", 2.0),
        ("101", 2021.0, 2.0, "PMM1", 5.0),
        ("101", 2021.0, 2.0, "PMM1", None),
        ("101", 2021.0, 2.0, "PMM2", 3.0),
        ("102", 2021.0, 2.0, "PMM3", 1.0),
    ]
    orders = spark.createDataFrame(rows, "equipo string, year double, month double, clase string, dias_om double")
    got = {r.equipo: r for r in R.reliability_indicators(orders).collect()}
    a = got["101"]
    assert (a.n_orders, a.n_failures, a.repair_days) == (4, 3, 7.0)
    assert math.isclose(a.mtbf_days, (28 - 7) / 3)
    assert math.isclose(a.mttr_days, 7 / 2)
    assert math.isclose(a.availability, 21 / 28)
    assert math.isclose(a.reliability, math.exp(-30 / 7))
    b = got["102"]
    assert b.n_failures == 0 and b.mtbf_days is None and b.reliability == 1.0 and b.availability == 1.0


def test_run_fails_before_writing_when_an_input_is_missing(spark, small_dir):
    folder = tempfile.mkdtemp(prefix="haulwise-missing-")
    spark.read.parquet(os.path.join(small_dir, "pesajes.parquet")).write.parquet(os.path.join(folder, "pesajes.parquet"))
    out = os.path.join(tempfile.mkdtemp(prefix="haulwise-out-"), "run")
    with pytest.raises(MissingInputError):
        run_fleet_maintenance(spark, folder, out_dir=out, num_trees=5)
    assert not os.path.exists(out)


def test_quarantine_partitions_every_row(spark, small_dir):
    landed = spark.read.parquet(os.path.join(small_dir, "pesajes.parquet"))
    valid, bad = jobs.quarantine_weighings(landed, tempfile.mkdtemp(prefix="haulwise-quarantine-") + "/out")
    assert bad.where(F.size("reasons") == 0).count() == 0 < bad.count()
    assert valid.columns == landed.columns and valid.exceptAll(landed).isEmpty()
    shared = [c for c in bad.columns if c != "reasons"]
    assert landed.select(shared).exceptAll(valid.select(shared)).exceptAll(bad.select(shared)).isEmpty()
    assert valid.count() + bad.count() == landed.count()


def test_checked_weighings_are_written_unsorted(spark):
    rows = [(n, "TM-101", "03/04/2021", "x" if n % 2 else "33.4", None, "2021", "a", None) for n in range(6)]
    out = tempfile.mkdtemp(prefix="haulwise-quarantine-") + "/out"
    valid, bad = jobs.quarantine_weighings(spark.createDataFrame(rows, WEIGHINGS).coalesce(1), out)
    assert [r.tiquete for r in spark.read.parquet(f"{out}/pesajes").collect()] == [0, 1, 2, 3, 4, 5]
    assert [r.tiquete for r in valid.collect()] == [0, 2, 4]
    assert [(r.tiquete, r.reasons) for r in bad.collect()] == [(n, ["weight"]) for n in (1, 3, 5)]


def test_orders_merge_in_any_number_of_batches(spark, small_dir):
    orders = spark.read.parquet(os.path.join(small_dir, "ordenes.parquet"))
    whole = sorted(map(repr, jobs.orders_current_state(spark, small_dir).collect()))
    table = os.path.join(tempfile.mkdtemp(prefix="haulwise-orders-"), "ordenes_actuales")
    late = F.col("cargado_en") >= "2022-01-01"
    for batch in (orders.where(late), orders.where(~late), orders):  # later landings first, then everything again
        merged = jobs.upsert_orders(batch, table)
    assert sorted(map(repr, merged.collect())) == whole
    assert sorted(map(repr, current_table(spark, table).collect())) == whole

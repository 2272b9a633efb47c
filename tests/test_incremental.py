"""The incrementally refreshed fact equals the fact built in one pass."""

from __future__ import annotations

import os
import tempfile

import pytest

from haulwise.operators import incremental as INC
from haulwise.operators import monthly as M
from haulwise.plans.common import dated_orders, weighings
from haulwise.plans.incremental import build_and_refresh

from compare import same_rows, spark_rows


@pytest.mark.parametrize("cutoff", ["2025-01-01 00:00:00", "2017-03-01 00:00:00"])
def test_refresh_equals_full_build(spark, small_dir, cutoff):
    table = os.path.join(tempfile.mkdtemp(prefix="haulwise-inc-"), "fact")
    got = build_and_refresh(spark, small_dir, cutoff, table)
    full = M.monthly_fact(weighings(spark, small_dir), dated_orders(spark, small_dir))
    ok, why = same_rows(spark_rows(got), spark_rows(full))
    assert ok, why


def state(spark, *hauls):
    """The state of made-up weighings."""
    h = spark.createDataFrame(list(hauls), "equipo string, year int, month int, toneladas double")
    return INC.fact_state(h, spark.createDataFrame([], "equipo string, year double, month double, clase string, dias_om double"))


def test_refresh_rewrites_only_months_with_new_rows(spark):
    table = os.path.join(tempfile.mkdtemp(prefix="haulwise-inc-"), "fact")
    INC.refresh_fact(state(spark, ("A", 2021, 1, 10.0), ("C", 2021, 1, 5.0), ("C", 2021, 2, 1.0), ("C", None, None, 4.0)), table)
    assert INC.refresh_fact(state(spark, ("B", 2021, 1, 3.0), ("C", 2021, 1, 2.5)), table) == [2021 * 12 + 1]
    rows = {(r.equipo, r.month): (r.equipo_id, r.toneladas_total, r.dias_registros) for r in INC.read_fact(spark, table).collect()}
    assert rows == {("A", 1): (1, 10.0, 1), ("B", 1): (2, 3.0, 1), ("C", 1): (3, 7.5, 2), ("C", 2): (3, 1.0, 1), ("C", None): (3, 4.0, 1)}

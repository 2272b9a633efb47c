"""A twelve-row input whose every output was worked out by hand."""

from __future__ import annotations

import datetime as dt

import pytest

from haulwise.model import forest as RF
from haulwise.operators import monthly as M
from haulwise.operators.conform import conform_dated_orders, conform_weighings
from haulwise.operators.features import ml_feature_table

# Invented weighings and orders covering key spellings, a missing date, an
# unparsable weight, a blank vehicle and an order class that is not counted.
HAULING = [
    ("TM-101", "05/01/2021", "30.5"),
    ("tm_101", "05/01/2021", "20"),
    ("TM 101", "10/03/2021", "25"),
    ("TM-101", "sin fecha", "5"),
    ("TM-102", "07/01/2021", "40"),
    ("TM-102", "08/02/2021", "n/d"),
    ("--", "09/01/2021", "10"),
]
ORDERS = [
    ("101", "PMM1", "04/01/2021", "06/01/2021"),
    ("101", "pmm2", "20/01/2021", "25/01/2021"),
    ("101", "PMM1", "02/02/2021", "03/02/2021"),
    ("101", "PMM2", "sin fecha", None),
    ("100", "PMM3", "11/01/2021", "11/01/2021"),
]

# equipo_id, equipo, year, month, tonnes, rows, orders, pmm1, pmm2, mean days
FACT = [
    (1, "", 2021.0, 1.0, 10.0, 1, 0, 0, 0, None),
    (2, "100", 2021.0, 1.0, 0.0, None, 1, 0, 0, 0.0),
    (3, "101", 2021.0, 1.0, 50.5, 2, 2, 1, 1, 3.5),
    (3, "101", 2021.0, 2.0, 0.0, None, 1, 1, 0, 1.0),
    (3, "101", 2021.0, 3.0, 25.0, 1, 0, 0, 0, None),
    (3, "101", None, None, 5.0, 1, 1, 0, 1, None),
    (4, "102", 2021.0, 1.0, 40.0, 1, 0, 0, 0, None),
    (4, "102", 2021.0, 2.0, 0.0, 1, 0, 0, 0, None),
]


@pytest.fixture(scope="module")
def tables(spark):
    hauling = spark.createDataFrame(HAULING, "tractomula string, fecha_de_movimiento string, peso_neto_t string")
    orders = spark.createDataFrame(
        ORDERS, "equipo string, clase_de_orden string, fecha_inicio string, fecha_fin string"
    )
    h, o = conform_weighings(hauling), conform_dated_orders(orders)
    fact = M.monthly_fact(h, o)
    clean = M.monthly_fact_clean(fact)
    return {"orders": o, "fact": fact, "clean": clean, "features": ml_feature_table(clean)}


def test_fact(tables):
    assert sorted(map(tuple, tables["fact"].collect()), key=repr) == sorted(FACT, key=repr)


def test_clean_fact(tables):
    rows = {(r.equipo, r.year, r.month): r for r in tables["clean"].collect()}
    assert set(rows) == {("101", 2021, 1), ("101", 2021, 3), ("102", 2021, 1)}
    assert rows[("101", 2021, 3)].periodo == dt.date(2021, 3, 1)
    assert rows[("101", 2021, 1)].equipo_id == 3


def test_dimension_and_detail(tables):
    dim = sorted(map(tuple, M.equipment_dimension(tables["clean"]).collect()))
    assert dim == [("101", 3), ("102", 4)]
    detail = M.maintenance_detail(tables["orders"], tables["clean"]).collect()
    assert sorted((r.dias_om is None, r.dias_om) for r in detail) == [
        (False, 1.0),
        (False, 2.0),
        (False, 5.0),
        (True, None),
    ]
    assert {r.equipo for r in detail} == {"101"}


def test_labels_and_lags(tables):
    rows = {(r.equipo, r.month): r for r in tables["features"].collect()}
    assert rows[("101", 1)].y_pmm1 == 1
    assert rows[("101", 3)].y_pmm1 == 0 and rows[("102", 1)].y_pmm1 == 0
    march = rows[("101", 3)]
    assert (
        march.toneladas_total_lag1,
        march.om_total_lag1,
        march.om_pmm1_lag1,
        march.om_pmm2_lag1,
        march.dias_om_prom_lag1,
    ) == (50.5, 2.0, 1.0, 1.0, 3.5)
    first = rows[("102", 1)]
    assert (first.toneladas_total_lag1, first.om_total_lag1, first.dias_om_prom_lag1) == (0.0, 0.0, 0.0)


def test_positional_split_and_quality(tables):
    split = RF.split_feature_table(tables["features"])
    assert split.rule == "positional" and split.cutoff is None
    assert {r.equipo for r in split.train.collect()} == {"101"}
    assert [r.equipo for r in split.test.collect()] == ["102"]
    q = M.quality_counts(tables["clean"]).collect()[0]
    assert (q.rows_with_orders, q.rows_with_tonnage) == (1, 3)

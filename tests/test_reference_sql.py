"""Every job with reference SQL gives the same rows as DuckDB over the same tables."""

from __future__ import annotations

import pytest

from haulwise.plans.catalog import jobs
from haulwise.plans.reference_sql import REFERENCE_SQL

from compare import duck_connection, duckdb_rows, same_rows, spark_rows

TABLES = ["pesajes", "ordenes", "ordenes_periodo", "ordenes_mes_ano", "hojas", "celdas"]


@pytest.fixture(scope="module")
def duck(mid_dir):
    return duck_connection(mid_dir, TABLES)


@pytest.mark.parametrize("name", sorted(REFERENCE_SQL))
def test_matches_reference(spark, mid_dir, duck, name):
    result = jobs()[name](spark, mid_dir)
    ref_rel = duck.sql(REFERENCE_SQL[name])
    assert [c.lower() for c in result.columns] == [c.lower() for c in ref_rel.columns]
    ok, why = same_rows(spark_rows(result), duckdb_rows(duck, REFERENCE_SQL[name]))
    assert ok, why

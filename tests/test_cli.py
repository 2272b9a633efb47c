"""The command line runs a named job and writes its result."""

from __future__ import annotations

import os
import tempfile

from haulwise.__main__ import main
from haulwise.plans.catalog import jobs


def test_catalog_lists_every_job():
    names = set(jobs())
    assert {"monthly_fact", "fleet_maintenance_run", "workbook_monthly_fact", "orders_stream_merge"} <= names
    assert len(names) == 76


def test_cli_writes_result(spark, small_dir):
    out = os.path.join(tempfile.mkdtemp(prefix="haulwise-cli-"), "tonnage")
    main(["fleet_monthly_tonnage", small_dir, "--out", out])
    written = spark.read.parquet(out)
    assert written.columns == ["year", "month", "toneladas", "loads", "vehicles"]
    assert written.count() > 0

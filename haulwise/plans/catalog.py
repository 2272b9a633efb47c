"""Catalog of the named jobs, for the command line and for tests."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from haulwise.plans import cleaning, faults, incremental, indicators, model, pipeline, reports, star, streams, workbook

Job = Callable[[SparkSession, str], DataFrame]

_MODULES = [cleaning, star, reports, indicators, faults, workbook, model, streams, incremental, pipeline]

_HELPERS = {"build_fact", "build_clean_fact", "fact_with_labels", "feature_table", "fitted_forest", "star_tables",
            "run_fleet_maintenance", "run_workbook_maintenance", "export_workbooks", "build_and_refresh", "weighings", "dated_orders",
            "run_dir", "write_table", "read_table", "check_inputs", "publish", "conform_all", "add_features",
            "sort_panel", "workbook_monthly_fact_from"}


def jobs() -> dict[str, Job]:
    """Every public ``(spark, source_dir)`` job of the plans modules, by name."""
    out: dict[str, Job] = {}
    for mod in _MODULES:
        for name, fn in vars(mod).items():
            if name.startswith("_") or name in _HELPERS or not callable(fn):
                continue
            if getattr(fn, "__module__", None) != mod.__name__:
                continue
            code = getattr(fn, "__code__", None)
            if code is None or code.co_argcount != 2 or code.co_varnames[:2] != ("spark", "source_dir"):
                continue
            out[name] = fn
    return out

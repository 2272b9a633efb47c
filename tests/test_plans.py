"""Plan shapes that matter at scale: pruned scans, aggregation before joins,
no Python in the cleaning path."""

from __future__ import annotations

from haulwise.operators import monthly as M
from haulwise.operators.reports import fleet_monthly_tonnage
from haulwise.plans.common import dated_orders, weighings
from haulwise.plans.pipeline import star_tables


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_report_scan_reads_only_needed_columns(spark, small_dir):
    plan = plan_text(fleet_monthly_tonnage(weighings(spark, small_dir)))
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line or "Scan parquet" in line]
    assert scan, plan
    assert all("observaciones" not in line and "cargado_en" not in line for line in scan)


def test_fact_aggregates_each_side_before_the_join(spark, small_dir):
    h, o = weighings(spark, small_dir), dated_orders(spark, small_dir)
    joined = M.join_monthly(M.agg_hauling_monthly(h), M.agg_orders_monthly(o))
    plan = plan_text(joined)
    join_at = min(i for i, line in enumerate(plan.splitlines()) if "Join" in line)
    below = "\n".join(plan.splitlines()[join_at:])
    assert below.count("HashAggregate") >= 4  # partial and final on both sides
    assert "FullOuter" in plan


def test_cleaning_runs_without_python(spark, small_dir):
    joined = M.join_monthly(
        M.agg_hauling_monthly(weighings(spark, small_dir)), M.agg_orders_monthly(dated_orders(spark, small_dir))
    )
    plan = plan_text(M.clean_period(joined))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_orders_are_cleaned_once(spark, small_dir, tmp_path):
    tables = star_tables(weighings(spark, small_dir), dated_orders(spark, small_dir), str(tmp_path / "run"))
    files = tables["mantenimiento_detalle"].inputFiles()
    assert files and all(str(tmp_path) in f for f in files)

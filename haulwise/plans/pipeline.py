"""The end-to-end fleet maintenance run and table publishing.

Order of work, as one Spark application:

1. check that both inputs exist (fail before writing anything);
2. conform weighings and dated orders and build the vehicle-month fact (the
   joined aggregates are checkpointed once);
3. derive the clean fact, the dimension, the order detail and the feature
   table from the written fact;
4. publish the six tables, skipping empty ones;
5. split, train (or skip with one class) and evaluate the forest, writing
   the report, the confusion matrix and the importances;
6. write the quality counts.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from haulwise.model import forest as RF
from haulwise.operators import monthly as M
from haulwise.operators.layouts import conform_sheet_orders, conform_sheet_weighings
from haulwise.operators.features import ml_feature_table, sort_panel
from haulwise.plans.common import dated_orders, run_dir, weighings, write_table
from haulwise.sources import xlsx
from haulwise.sources.publish import publish_tables as publish
from haulwise.sources.tables import check_inputs, read_table, small_table
from haulwise.sources.versions import current_table
from haulwise.sources.workbook_cells import role_rows, sheet_scan_warnings

TABLE_ORDER = [
    "dim_equipos",
    "fct_mes_equipo",
    "fct_mes_equipo_clean",
    "mantenimiento_detalle",
    "ml_equipo_mes_clean",
    "ml_equipo_mes",
]


@dataclass
class RunResult:
    manifest: DataFrame
    features: DataFrame
    tables_dir: str
    report: DataFrame | None
    confusion: DataFrame | None
    importances: DataFrame | None
    quality: DataFrame
    fitted: bool


def star_tables(hauling: DataFrame, orders: DataFrame, work_dir: str) -> dict[str, DataFrame]:
    """The six output tables of conformed weighings and orders.  The orders, which the fact
    and the order detail share, and the fact are each written once to ``work_dir``; every
    other table is derived from the written copies."""
    orders = write_table(orders, f"{work_dir}/_orders")
    fact = write_table(M.monthly_fact(hauling, orders), f"{work_dir}/_fact")
    clean = M.monthly_fact_clean(fact)
    features = sort_panel(ml_feature_table(clean))
    return {
        "dim_equipos": M.equipment_dimension(clean),
        "fct_mes_equipo": fact,
        "fct_mes_equipo_clean": clean,
        "mantenimiento_detalle": M.maintenance_detail(orders, clean),
        "ml_equipo_mes_clean": features,
        "ml_equipo_mes": features,
    }


def run_fleet_maintenance(
    spark: SparkSession, source_dir: str, out_dir: str | None = None, **forest_settings: int
) -> RunResult:
    """Run the whole job on the landing tables; see the module docstring for the order of work."""
    check_inputs(spark, source_dir, ["pesajes", "ordenes"])
    out = out_dir or run_dir(spark, "fleet_maintenance_run")
    return run_maintenance(weighings(spark, source_dir), dated_orders(spark, source_dir), out, **forest_settings)


def run_workbook_maintenance(
    spark: SparkSession, source_dir: str, out_dir: str | None = None, **forest_settings: int
) -> RunResult:
    """Run the whole job on scanned workbooks, and write a report of the sheets that can't be read.

    Sheets with an order class hold orders, other sheets with a weight hold weighings.
    """
    check_inputs(spark, source_dir, ["hojas", "celdas"])
    out = out_dir or run_dir(spark, "workbook_maintenance_run")
    sheets, cells = (read_table(spark, source_dir, name) for name in ("hojas", "celdas"))
    sheet_scan_warnings(sheets, cells).write.parquet(f"{out}/metrics/unreadable_sheets")
    rows = write_table(role_rows(sheets, cells), f"{out}/_sheet_rows")
    return run_maintenance(conform_sheet_weighings(rows), conform_sheet_orders(rows), out, **forest_settings)


def run_maintenance(
    hauling: DataFrame,
    orders: DataFrame,
    out: str,
    num_trees: int = 300,
    max_depth: int = RF.MAX_DEPTH,
    seed: int = 42,
) -> RunResult:
    """Build and publish the tables of conformed weighings and orders below ``out``, then train and evaluate."""
    spark = hauling.sparkSession
    tables = star_tables(hauling, orders, out)
    manifest = publish(spark, {n: tables[n] for n in TABLE_ORDER}, f"{out}/tables")
    published = {r["table_name"] for r in manifest.collect() if r["written"]}

    def output(name: str) -> DataFrame:
        return current_table(spark, f"{out}/tables/{name}") if name in published else tables[name]

    features, clean = output("ml_equipo_mes_clean"), output("fct_mes_equipo_clean")
    quality = M.quality_counts(clean)
    quality.write.parquet(f"{out}/metrics/quality_counts")

    split = RF.split_feature_table(features)
    fitted = RF.train_forest(
        split.train, num_trees=num_trees, max_depth=max_depth, seed=seed, path=f"{out}/model"
    )
    report = confusion = importances = None
    if fitted.fitted:
        pred = fitted.score(split.test).select(RF.LABEL, "prediction", "p_corrective")
        pred.write.parquet(f"{out}/metrics/_predictions")
        pred = spark.read.parquet(f"{out}/metrics/_predictions")
        RF.classification_report(pred).write.parquet(f"{out}/metrics/classification_report")
        RF.confusion_matrix(pred).write.parquet(f"{out}/metrics/confusion_matrix")
        small_table(spark, RF.feature_importances(fitted), "feature string, importance double").orderBy(
            F.col("importance").desc()
        ).write.parquet(f"{out}/metrics/feature_importances")
        report = spark.read.parquet(f"{out}/metrics/classification_report")
        confusion = spark.read.parquet(f"{out}/metrics/confusion_matrix")
        importances = spark.read.parquet(f"{out}/metrics/feature_importances")
    return RunResult(
        manifest=manifest,
        features=features,
        tables_dir=f"{out}/tables",
        report=report,
        confusion=confusion,
        importances=importances,
        quality=spark.read.parquet(f"{out}/metrics/quality_counts"),
        fitted=fitted.fitted,
    )


def fleet_maintenance_run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Run the whole job and return the publishing manifest."""
    return run_fleet_maintenance(spark, source_dir).manifest


def workbook_maintenance_run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Run the whole job on scanned workbooks and return the labelled feature table."""
    return run_workbook_maintenance(spark, source_dir).features


def publish_tables(spark: SparkSession, source_dir: str) -> DataFrame:
    """Publish the six output tables of a run and return the manifest."""
    return publish_star(spark, source_dir, f"{run_dir(spark, 'publish_tables')}/tables")


def publish_star(spark: SparkSession, source_dir: str, tables_dir: str) -> DataFrame:
    """Publish the six output tables to a lasting folder, where they replace those of earlier runs."""
    hauling, orders = weighings(spark, source_dir), dated_orders(spark, source_dir)
    tables = star_tables(hauling, orders, run_dir(spark, "star_tables"))
    return publish(spark, {n: tables[n] for n in TABLE_ORDER}, tables_dir)


def export_workbooks(spark: SparkSession, tables_dir: str, names: list[str], out_dir: str) -> DataFrame:
    """Export published tables as workbooks, one folder per table and one workbook per partition.

    Returns the manifest: table, files and data rows.
    """
    manifest = []
    for name in names:
        table = current_table(spark, f"{tables_dir}/{name}")
        xlsx.export_table(table, f"{out_dir}/{name}", sheet=name)
        files = spark.read.format("binaryFile").load(f"{out_dir}/{name}").select("path").count()
        manifest.append((name, files, table.count()))
    return spark.createDataFrame(manifest, "table_name string, n_files bigint, n_rows bigint")


def workbook_export(spark: SparkSession, source_dir: str) -> DataFrame:
    """Publish the six tables of a run and deliver each non-empty one as xlsx."""
    out = run_dir(spark, "workbook_export")
    manifest = publish_star(spark, source_dir, f"{out}/tables")
    written = [r["table_name"] for r in manifest.collect() if r["written"]]
    return export_workbooks(spark, f"{out}/tables", written, f"{out}/xlsx")

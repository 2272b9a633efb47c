"""Workbook files, header roles of scanned sheets, and publishing."""

from __future__ import annotations

import datetime as dt
import glob
import os
import re
import tempfile
import zipfile

from haulwise.plans import pipeline
from haulwise.sources import workbook_cells as W
from haulwise.sources import xlsx
from haulwise.sources.publish import publish_tables
from haulwise.sources.versions import current_table

from cells import scanned


def sheet_xml(path: str) -> str:
    with zipfile.ZipFile(path) as zf:
        return zf.read("xl/worksheets/sheet1.xml").decode()


def test_written_cells(spark):
    rows = [("TM-101", 30.5, 3, dt.date(2021, 1, 5), dt.datetime(2021, 1, 5, 12), True, "a <b> & c"), (None,) * 6 + ("Año",)]
    schema = "veh string, tons double, n int, d date, ts timestamp_ntz, flag boolean, note string"
    out = os.path.join(tempfile.mkdtemp(prefix="haulwise-xlsx-"), "t")
    xlsx.export_table(spark.createDataFrame(rows, schema).coalesce(1), out, sheet="tabla")
    (path,) = glob.glob(f"{out}/*.xlsx")
    cells = dict(re.findall(r'<c r="([A-Z]+[0-9]+)"[^>]*>(?:<is>)?<[tv][^>]*>([^<]*)<', sheet_xml(path)))
    assert [cells[f"{c}1"] for c in "ABCDEFG"] == ["veh", "tons", "n", "d", "ts", "flag", "note"]
    assert [cells[f"{c}2"] for c in "ABCDEFG"] == ["TM-101", "30.5", "3", "44201", "44201.5", "1", "a &lt;b&gt; &amp; c"]
    assert "A3" not in cells and cells["G3"] == "Año"


def test_rolls_over_at_row_limit(spark):
    out = os.path.join(tempfile.mkdtemp(prefix="haulwise-xlsx-"), "t")
    xlsx.export_table(spark.range(25).coalesce(1), out, sheet="s", rows_per_workbook=10)
    assert sorted(sheet_xml(p).count("<row ") for p in glob.glob(f"{out}/*.xlsx")) == [6, 11, 11]


def test_export_job_counts_files_and_rows(spark, small_dir):
    got = {r.table_name: (r.n_files, r.n_rows) for r in pipeline.workbook_export(spark, small_dir).collect()}
    assert set(got) == set(pipeline.TABLE_ORDER)
    assert all(files >= 1 and rows >= 1 for files, rows in got.values())


def test_headers_roles_and_warnings(spark):
    sheets = {
        "Datos": [("Fecha", "FECHA", "Tractomula", "Peso Neto (t)"), ("2021-01-05", "05/01/2021", "TM-101", "30.5", None, "nota")],
        "Vacia": [],
        "Rota": [("Equipo",)],
    }
    tables = scanned(spark, sheets, unreadable=("Rota",))
    rows = {(r.fila, r.columna): (r.header, r.valor) for r in W.workbook_rows(*tables).collect()}
    assert rows[(2, 1)] == ("fecha", "2021-01-05") and rows[(2, 2)] == ("fecha_2", "05/01/2021")
    assert rows[(2, 4)] == ("peso_neto_t", "30.5") and rows[(2, 6)] == ("unnamed_5", "nota")
    roles = {r.role: r.header for r in W.resolve_roles(*tables).where("hoja = 'Datos'").collect()}
    assert (roles["hauling_vehicle"], roles["hauling_date"], roles["hauling_weight"]) == ("tractomula", "fecha", "peso_neto_t")
    assert (roles["order_class"], roles["order_date"]) == ("", "fecha")
    assert [(r.hoja, r.n_cells) for r in W.sheet_scan_warnings(*tables).collect()] == [("Rota", 1)]


def test_publish_skips_empty_and_keeps_old_output(spark):
    out = tempfile.mkdtemp(prefix="haulwise-pub-")
    old = spark.createDataFrame([(1,)], "x int")
    publish_tables(spark, {"llena": old, "vacia": old}, out)
    full = spark.createDataFrame([(2,), (3,)], "x int")
    empty = spark.createDataFrame([], "x int")
    manifest = {r.table_name: (r.n_rows, r.written) for r in publish_tables(spark, {"llena": full, "vacia": empty}, out).collect()}
    assert manifest == {"llena": (2, True), "vacia": (0, False)}
    assert sorted(r.x for r in current_table(spark, os.path.join(out, "llena")).collect()) == [2, 3]
    assert [r.x for r in current_table(spark, os.path.join(out, "vacia")).collect()] == [1]


def test_publish_computes_each_table_once(spark):
    computed = spark.sparkContext.accumulator(0)

    def count(batches):
        for batch in batches:
            computed.add(batch.num_rows)
            yield batch

    table = spark.range(40, numPartitions=4).mapInArrow(count, "id long")
    manifest = publish_tables(spark, {"una": table, "otra": table}, tempfile.mkdtemp(prefix="haulwise-pub-"))
    assert [(r.table_name, r.n_rows) for r in manifest.collect()] == [("una", 40), ("otra", 40)]
    assert computed.value == 40

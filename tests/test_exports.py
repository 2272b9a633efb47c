"""CSV exports keep every text exactly; the activity log keeps every record."""

from __future__ import annotations

import datetime as dt

from haulwise.plans.exports import activity_log
from haulwise.schemas import DATED_ORDERS, WEIGHINGS
from haulwise.sources.csv_exports import read_csv_export, write_csv_export

# Made up for the test: texts that a careless CSV dialect changes.
TEXTS = ["", None, " a ", "a\\", "\\", '"', '""', 'a"b,c\r\nd', "\r", "\n", ",", " ", "#x", '\\"', "\\N", "null", "\t", "é "]


def test_odd_texts_survive(spark, tmp_path):
    df = spark.createDataFrame(list(enumerate(TEXTS)), "n long, t string")
    write_csv_export(df, f"{tmp_path}/odd")
    back = read_csv_export(spark, f"{tmp_path}/odd", df.schema)
    assert sorted(back.collect()) == sorted(df.collect())


def test_large_exports_come_in_several_files(spark, tmp_path):
    df = spark.range(10).coalesce(1)
    write_csv_export(df, f"{tmp_path}/parts", rows_per_file=4)
    back = read_csv_export(spark, f"{tmp_path}/parts", df.schema)
    assert len(back.inputFiles()) == 3
    assert sorted(r.id for r in back.collect()) == list(range(10))


def test_activity_log(spark, tmp_path):
    landed = dt.datetime(2021, 5, 1, 6, 0, 0, 123456)
    weighing = (7, "TM-101", "03/04/2021", "33.4", "", "2021", "a", landed)
    order = (9, "101", "PMM1", "sin fecha", None, None, "2021", "b", landed)
    write_csv_export(spark.createDataFrame([weighing, weighing], WEIGHINGS), f"{tmp_path}/w")
    write_csv_export(spark.createDataFrame([order], DATED_ORDERS), f"{tmp_path}/o")
    rows = [tuple(r) for r in activity_log(spark, f"{tmp_path}/w", f"{tmp_path}/o").collect()]
    hauled = ("pesajes", 7, "101", dt.datetime(2021, 4, 3), "", "a", landed)
    assert sorted(rows, key=lambda r: r[0]) == [("ordenes", 9, "101", None, None, "b", landed), hauled, hauled]

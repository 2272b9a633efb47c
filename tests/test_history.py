"""Order versions against the current state at every time something landed."""

from __future__ import annotations

import tempfile

from pyspark.sql import functions as F

from haulwise.operators import history as H
from haulwise.operators.dedupe import orders_current_state


def test_history_is_the_current_state_at_any_time(spark, small_dir):
    """Extracts are added out of order and twice; some orders get made-up changes that are taken back."""
    orders = spark.read.parquet(f"{small_dir}/ordenes.parquet")
    some = orders.where("orden % 5 = 0")
    later = F.col("cargado_en") + F.expr("interval 10 days")
    changed = some.withColumn("fecha_fin", F.lit("01/01/2025")).withColumn("cargado_en", later)
    back = some.withColumn("cargado_en", later + F.expr("interval 10 days")).withColumn("__origen_hoja__", F.lit("otra"))
    table = tempfile.mkdtemp(prefix="haulwise-history-")
    for extract in (back, orders, changed, orders):
        H.add_order_extracts(extract, table)
    history = H.read_order_history(spark, table).cache()
    every = orders.union(changed).union(back)
    times = [r.cargado_en for r in every.select("cargado_en").distinct().orderBy("cargado_en").collect()]
    for moment in (times[0], times[len(times) // 3], times[len(times) // 2], times[-1]):
        known = orders_current_state(every.where(F.col("cargado_en") <= F.lit(moment))).select("orden", *H.CONTENT)
        found = H.orders_as_of(history, moment).select("orden", *H.CONTENT)
        assert sorted(map(repr, found.collect())) == sorted(map(repr, known.collect()))
    versions = {}
    for r in history.orderBy("orden", "version").collect():
        versions.setdefault(r.orden, []).append(r)
    for rows in versions.values():
        assert [r.version for r in rows] == list(range(1, len(rows) + 1)) and rows[-1].valid_to is None
        assert all(a.valid_to == b.valid_from and a[2:7] != b[2:7] for a, b in zip(rows, rows[1:]))
    assert max(map(len, versions.values())) >= 3

"""Learned operations: held-out accuracy, and recall of nearest neighbours."""

from __future__ import annotations

import numpy as np

from haulwise.llm import jobs
from haulwise.llm.neighbours import nearest_neighbours, scan


def test_language_of_held_out_documents(spark, mid_dir):
    truth = spark.read.parquet(f"{mid_dir}/documents.parquet").select("doc_id", "lang")
    got = jobs.language_labels(spark, mid_dir).where("held_out").join(truth, "doc_id").where("lang is not null")
    assert got.selectExpr("avg(int(lang = lang_pred))").first()[0] > 0.97


def test_quality_of_held_out_documents(spark, mid_dir):
    truth = spark.read.parquet(f"{mid_dir}/labels.parquet").select("doc_id", "quality")
    got = jobs.quality_scores(spark, mid_dir).where("held_out").join(truth, "doc_id").toPandas()
    assert got[got.quality == 1].predicted.mean() > 0.97
    assert got[got.quality == 0].predicted.mean() < 0.4


def test_scan_keeps_copies_that_differ_by_rounding():
    query = np.random.default_rng(4).normal(size=64)
    columns = np.random.default_rng(5).normal(size=(64, 200))
    columns[:, :30] = query[:, None]
    columns[:8, :30] = np.nextafter(query[:8, None], np.inf)
    assert set(range(30)) <= set(scan(query, columns, 11))


def test_neighbours_against_all_distances(spark):
    r = np.random.default_rng(5)
    x = r.normal(size=(3000, 24)).round(3)
    x[5] = x[400] = x[7]
    rows = [(k, v.tolist()) for k, v in enumerate(x)]
    # vectors that take no part: null, zero, holding null or non-finite numbers, of another length
    rows += [(9000, None), (9100, [0.0] * 24), (9200, [None] + [1.0] * 23), (9300, [float("nan")] * 24), (9400, [1.0])]
    got = nearest_neighbours(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), "vec_id % 100 = 0").toPandas()
    assert set(got.query_id) == set(range(0, 3000, 100))
    hits = 0
    for q, found in got.groupby("query_id"):
        apart = np.sqrt(((x - x[q]) ** 2).sum(axis=1))
        apart[q] = np.inf
        best = np.lexsort((np.arange(len(x)), apart))[:10]
        hits += len(set(best) & set(found.vec_id))
        found = found.sort_values("rank")
        assert np.allclose(found.score, apart[found.vec_id]) and list(found["rank"]) == list(range(1, 11))
    assert hits / len(got) >= 0.9


def test_few_vectors_are_all_returned(spark):
    df = spark.createDataFrame([(k, [float(k + 1), 1.0]) for k in range(4)], "vec_id long, embedding array<float>")
    got = nearest_neighbours(df, "vec_id = 0").orderBy("rank").collect()
    assert [r.vec_id for r in got] == [1, 2, 3]
    assert nearest_neighbours(df.limit(0), "true").count() == 0

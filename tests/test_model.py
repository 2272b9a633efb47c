"""Splits, weights, forest and evaluation on tables built by the tests."""

from __future__ import annotations

import datetime as dt
import math
import random
import threading

import numpy as np
import pytest
from pyspark.sql import functions as F

from haulwise.model import forest as RF
from haulwise.model import trees as T
from haulwise.plans import model as jobs
from haulwise.schemas import FEATURES
from haulwise.sources.tables import small_table


def feature_rows(n_vehicles: int, n_periods: int, seed: int = 7, planted: bool = True):
    """Invented vehicle-months: the label is 1 exactly when the same month's
    tonnage exceeds 500, so a forest should recover it from ``toneladas_total``."""
    rnd = random.Random(seed)
    rows = []
    for v in range(n_vehicles):
        for p in range(n_periods):
            y, m = 2020 + p // 12, p % 12 + 1
            tons = rnd.uniform(0, 1000)
            label = int(tons > 500) if planted else 0
            lags = [rnd.uniform(0, 10) for _ in range(5)]
            rows.append((f"V{v:03d}", y, m, dt.date(y, m, 1), tons, label, *lags))
    return rows


def feature_frame(spark, rows):
    cols = "equipo string, year int, month int, periodo date, toneladas_total double, y_pmm1 int, " + ", ".join(
        f"{c} double" for c in FEATURES[:5]
    )
    return spark.createDataFrame(rows, cols)


@pytest.mark.parametrize("periods,test_periods", [(10, 1), (20, 2), (30, 3)])
def test_temporal_split_cutoff(spark, periods, test_periods):
    df = feature_frame(spark, feature_rows(3, periods))
    split = RF.split_feature_table(df)
    assert split.rule == "temporal"
    assert split.test.select("periodo").distinct().count() == test_periods
    assert split.train.count() + split.test.count() == df.count()
    assert split.train.agg(F.max("periodo")).collect()[0][0] < split.cutoff


def test_positional_split_below_ten_periods(spark):
    df = feature_frame(spark, feature_rows(4, 9))
    split = RF.split_feature_table(df)
    assert split.rule == "positional"
    ordered = sorted((r.equipo, r.periodo) for r in df.collect())
    n_train = math.floor(0.8 * len(ordered))
    assert sorted((r.equipo, r.periodo) for r in split.train.collect()) == ordered[:n_train]
    assert sorted((r.equipo, r.periodo) for r in split.test.collect()) == ordered[n_train:]


def test_class_weights_balance(spark):
    df = feature_frame(spark, feature_rows(3, 12))
    rows = RF.class_weights(df).collect()
    n = df.count()
    assert math.isclose(sum(r.n * r.weight for r in rows), n)
    assert {r.label for r in rows} == {0, 1}


def test_feature_scales_population_std(spark):
    rows = feature_rows(2, 12)
    df = feature_frame(spark, rows)
    scales = {r.feature: r for r in RF.feature_scales(df).collect()}
    tons = [r[4] for r in rows]
    mean = sum(tons) / len(tons)
    pop = math.sqrt(sum((t - mean) ** 2 for t in tons) / len(tons))
    assert math.isclose(scales["toneladas_total"].std, pop, rel_tol=1e-9)
    const = feature_frame(spark, [r[:6] + (1.0,) * 5 for r in rows])
    s = {r.feature: r for r in RF.feature_scales(const).collect()}
    assert s["om_total_lag1"].std == 0.0 and s["om_total_lag1"].scale == 1.0


def test_forest_recovers_planted_signal(spark):
    df = feature_frame(spark, feature_rows(6, 24))
    split = RF.split_feature_table(df)
    fitted = RF.train_forest(split.train, num_trees=20, max_depth=8)
    assert fitted.fitted
    pred = fitted.score(split.test)
    rows = pred.select("y_pmm1", "prediction", "p_corrective").collect()
    accuracy = sum(r.y_pmm1 == r.prediction for r in rows) / len(rows)
    assert accuracy >= 0.9
    assert all(0.0 <= r.p_corrective <= 1.0 for r in rows)
    assert all(r.prediction == int(r.p_corrective > 0.5) for r in rows)
    imp = dict(RF.feature_importances(fitted))
    assert math.isclose(sum(imp.values()), 1.0, abs_tol=1e-6)
    assert max(imp, key=imp.get) == "toneladas_total"


def test_large_trees_grow_in_parts(spark):
    df = feature_frame(spark, feature_rows(6, 24))
    split = RF.split_feature_table(df)
    whole = RF.train_forest(split.train, num_trees=10)
    parts = RF.train_forest(split.train, num_trees=10, part_rows=40)
    assert whole.trees.count() == 10 < parts.trees.count()
    assert parts.trees.select("tree").distinct().count() == 10
    for fitted in (whole, parts):
        rows = fitted.score(split.test).collect()
        assert len(rows) == split.test.count()
        assert sum(r.y_pmm1 == r.prediction for r in rows) / len(rows) >= 0.9
        assert math.isclose(sum(v for _, v in RF.feature_importances(fitted)), 1.0, abs_tol=1e-6)


def test_small_trees_share_tasks(spark):
    df = feature_frame(spark, feature_rows(3, 12))
    fitted = RF.train_forest(df, num_trees=200, max_depth=2)
    assert fitted.trees.select("tree").distinct().count() == 200
    assert len(fitted.trees.inputFiles()) <= 8 * spark.sparkContext.defaultParallelism


@pytest.mark.parametrize("n_rows", [20, 3000])
def test_first_split_is_the_best_one(n_rows):
    rng = np.random.default_rng(n_rows)
    x, draws, label = rng.integers(0, 256, (n_rows, 3)), rng.integers(1, 4, n_rows), rng.integers(0, 2, n_rows)
    weights = np.array([0.7, 1.9])
    nodes, removed = T.grow(np.column_stack([x, draws, label]).astype(np.uint8), weights, 1, 3, rng)

    def gini(rows):
        zeros, ones = (draws[rows & (label == c)].sum() * weights[c] for c in (0, 1))
        return 2 * zeros * ones / (zeros + ones)

    losses = {
        (f, b): gini(x[:, f] <= b) + gini(x[:, f] > b) for f in range(3) for b in np.unique(x[:, f])[:-1]
    }
    feature, bin_ = min(losses, key=losses.get)
    assert (nodes["feature"][0], nodes["bin"][0], len(nodes)) == (feature, bin_, 3)
    assert math.isclose(removed.sum(), gini(label >= 0) - losses[feature, bin_])
    right = x[:, feature] > bin_
    for leaf, rows in ((1, ~right), (2, right)):
        drawn = draws[rows] * weights[label[rows]]
        assert math.isclose(nodes["share"][leaf], drawn[label[rows] == 1].sum() / drawn.sum(), rel_tol=1e-6)


def test_backtest_trains_several_years_at_once(spark, monkeypatch):
    both = threading.Barrier(2, timeout=60)

    def train(df, **settings):
        both.wait()
        return RF.FittedForest(None, {}, [], [])

    monkeypatch.setattr(RF, "train_forest", train)
    rows = RF.yearly_backtest(feature_frame(spark, feature_rows(2, 36)))
    assert [r[:5] for r in rows] == [(2021, 24, 24, rows[0][3], False), (2022, 48, 24, rows[1][3], False)]


def test_one_class_is_not_fitted(spark):
    df = feature_frame(spark, feature_rows(3, 12, planted=False))
    fitted = RF.train_forest(RF.split_feature_table(df).train, num_trees=5)
    assert not fitted.fitted
    assert RF.feature_importances(fitted) == []


def test_report_and_matrix_against_brute_force(spark):
    # A fixed rule stands in for the model so every count is known.
    pairs = [(1, 1)] * 5 + [(1, 0)] * 3 + [(0, 0)] * 10 + [(0, 1)] * 2
    pred = spark.createDataFrame(pairs, "y_pmm1 int, prediction int")
    cm = {(r.true_class, r.predicted_class): r.n for r in RF.confusion_matrix(pred).collect()}
    assert cm == {(1, 1): 5, (1, 0): 3, (0, 0): 10, (0, 1): 2}
    rep = {r.label: r for r in RF.classification_report(pred).collect()}
    p1, r1 = 5 / 7, 5 / 8
    f1 = 2 * p1 * r1 / (p1 + r1)
    p0, r0 = 10 / 13, 10 / 12
    f0 = 2 * p0 * r0 / (p0 + r0)
    assert math.isclose(rep["1"].precision, p1) and math.isclose(rep["1"].recall, r1) and math.isclose(rep["1"].f1, f1)
    assert math.isclose(rep["0"].f1, f0) and rep["0"].support == 12
    assert math.isclose(rep["accuracy"].f1, 15 / 20) and rep["accuracy"].precision is None
    assert math.isclose(rep["macro avg"].f1, (f0 + f1) / 2)
    assert math.isclose(rep["weighted avg"].recall, (r0 * 12 + r1 * 8) / 20)


def test_matrix_covers_classes_seen_in_either_column(spark):
    pred = spark.createDataFrame([(0, 0), (0, 0)], "y_pmm1 int, prediction int")
    cm = {(r.true_class, r.predicted_class): r.n for r in RF.confusion_matrix(pred).collect()}
    assert cm == {(0, 0): 2}
    rep = {r.label: r for r in RF.classification_report(pred).collect()}
    assert set(rep) == {"0", "accuracy", "macro avg", "weighted avg"}


def test_trees_are_written_once_where_asked(spark, tmp_path):
    df = feature_frame(spark, feature_rows(3, 12))
    fitted = RF.train_forest(df, num_trees=5, max_depth=3, path=f"{tmp_path}/trees")
    assert all(f"{tmp_path}/trees/" in f for f in fitted.trees.inputFiles())
    assert spark.read.parquet(f"{tmp_path}/trees").count() == 5


def test_small_tables_need_no_python_workers(spark):
    schema = "cutoff date, n bigint, fitted boolean, removed array<double>, low binary"
    rows = [(None, 3, True, [0.5, 1.0], b"\x00\xff"), (None, 4, None, [], b"")]
    df = small_table(spark, rows, schema)
    assert [tuple(r) for r in df.collect()] == rows
    assert df.schema.simpleString() == small_table(spark, [], schema).schema.simpleString()
    assert small_table(spark, [], schema).count() == 0
    assert "ExistingRDD" not in df._jdf.queryExecution().toString()


def test_training_computes_its_statistics_at_once(spark, monkeypatch):
    both = threading.Barrier(2, timeout=30)
    for name in ("class_weights", "feature_scales"):
        step = getattr(RF, name)
        monkeypatch.setattr(RF, name, lambda *args, step=step: (both.wait(), step(*args))[1])
    assert RF.train_forest(feature_frame(spark, feature_rows(4, 12)), num_trees=2).fitted


def test_risk_scores_are_written_once(spark, small_dir, monkeypatch):
    labels, write = [], RF.stored
    monkeypatch.setattr(RF, "stored", lambda df, label, path=None: (labels.append(label), write(df, label, path))[1])
    monkeypatch.setattr(jobs, "latest_forest", lambda spark, source_dir, split: RF.train_forest(split.train, num_trees=2))
    assert jobs.corrective_risk_scoring(spark, small_dir).count() > 0
    assert "trees" in labels and "scored-rows" not in labels

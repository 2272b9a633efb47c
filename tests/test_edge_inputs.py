"""Jobs over landing tables that hold no rows, or no bad ones."""

from __future__ import annotations

import os
import tempfile

from haulwise.plans import incremental, model, reports, streams
from haulwise.schemas import LANDING_SCHEMAS


def folder(spark, **rows) -> str:
    out = tempfile.mkdtemp(prefix="haulwise-edge-")
    for name in ("pesajes", "ordenes"):
        df = spark.createDataFrame(rows.get(name, []), LANDING_SCHEMAS[name])
        df.coalesce(1).write.parquet(os.path.join(out, f"{name}.parquet"))
    return out


def test_empty_landing_tables(spark):
    empty = folder(spark)
    assert streams.orders_stream_merge(spark, empty).columns[0] == "orden"
    assert streams.hauling_incremental_ingest(spark, empty).count() == 0
    assert incremental.fact_incremental_refresh(spark, empty).count() == 0
    assert reports.hauling_parse_quarantine(spark, empty).columns[-1] == "reasons"


def test_training_always_adds_a_version_and_scoring_takes_the_latest(spark, small_dir, monkeypatch):
    trained = []
    train = model.RF.train_forest
    monkeypatch.setattr(model.RF, "train_forest", lambda *a, **k: trained.append(1) or train(*a, **{**k, "num_trees": 3, "max_depth": 4}))
    model.train_corrective_forest(spark, small_dir)
    assert model.train_corrective_forest(spark, small_dir).first().fitted
    assert len(trained) == 2
    assert model.predict_corrective(spark, small_dir).count() > 0
    assert model.confusion_matrix(spark, small_dir).count() == 4
    assert model.classification_report(spark, small_dir).count() >= 4
    assert model.feature_importances(spark, small_dir).count() == len(model.RF.FEATURES)
    assert model.corrective_risk_scoring(spark, small_dir).count() > 0
    assert len(trained) == 2

"""Named jobs of the corrective-maintenance model.

The feature table is written once per run and read back, so the split, the
training passes and the scoring all start from stored rows.  The training job
always trains and publishes a new version of the forest under the shared work
folder.  Jobs that score or evaluate load the latest complete version for their
source folder, and train one where there is none that fits their split.
"""

from __future__ import annotations

import hashlib
import json
import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, LongType, BooleanType, StructField, StructType, StringType, DoubleType

from haulwise.model import forest as RF
from haulwise.plans.common import run_dir, write_table
from haulwise.plans.star import fact_with_labels
from haulwise.sources.tables import _exists, small_table, work_root

NUM_TREES = 300
MAX_DEPTH = RF.MAX_DEPTH
SEED = 42
_VERSION = "home string, cutoff string, rule string, scales string, edges string, fitted boolean"


def _versions_dir(spark: SparkSession, source_dir: str) -> str:
    source = hashlib.sha1(source_dir.rstrip("/").encode()).hexdigest()[:16]
    return f"{work_root(spark)}/haulwise/forests/{source}"


def feature_table(spark: SparkSession, source_dir: str) -> DataFrame:
    """The labelled, lagged vehicle-month table, written once and read back."""
    return write_table(fact_with_labels(spark, source_dir), f"{run_dir(spark, 'features')}/ml_equipo_mes_clean")


def publish_forest(
    spark: SparkSession,
    source_dir: str,
    split: RF.Split,
    num_trees: int = NUM_TREES,
    max_depth: int = MAX_DEPTH,
    seed: int = SEED,
) -> RF.FittedForest:
    """Train a forest and store it as a new version.

    Each version has a folder of its own and its description is written last, so a
    run that stops early leaves a version that no job picks up.
    """
    home = f"{_versions_dir(spark, source_dir)}/{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
    fitted = RF.train_forest(split.train, num_trees=num_trees, max_depth=max_depth, seed=seed, path=f"{home}/trees")
    row = (home, str(split.cutoff), split.rule, json.dumps(fitted.scales), json.dumps(fitted.edges), fitted.fitted)
    small_table(spark, [row], _VERSION).coalesce(1).write.json(f"{home}/version")
    return fitted


def latest_forest(spark: SparkSession, source_dir: str, split: RF.Split) -> RF.FittedForest:
    """The latest complete version trained for ``source_dir`` with the same split, or a new one."""
    versions = _versions_dir(spark, source_dir)
    if _exists(spark, versions):
        found = (
            spark.read.schema(_VERSION)
            .option("recursiveFileLookup", "true")
            .option("pathGlobFilter", "part-*.json")
            .json(versions)
            .where((F.col("cutoff") == str(split.cutoff)) & (F.col("rule") == split.rule) & F.col("edges").isNotNull())
            .orderBy(F.desc("home"))
            .first()
        )
        if found:
            trees = spark.read.parquet(f"{found.home}/trees") if found.fitted else None
            return RF.FittedForest(trees, json.loads(found.scales), list(RF.FEATURES), json.loads(found.edges))
    return publish_forest(spark, source_dir, split)


def _split(spark: SparkSession, source_dir: str) -> RF.Split:
    return RF.split_feature_table(feature_table(spark, source_dir))


def temporal_split(spark: SparkSession, source_dir: str) -> DataFrame:
    """(equipo, periodo, split, cutoff) per row under the temporal rule; no rows
    when the positional rule applies."""
    features = feature_table(spark, source_dir)
    cutoff = RF.period_cutoff(features)
    if cutoff is None:
        return features.select(
            "equipo", "periodo", F.lit("train").alias("split"), F.lit(None).cast("date").alias("cutoff")
        ).limit(0)
    return features.select(
        "equipo",
        "periodo",
        F.when(F.col("periodo") < F.lit(cutoff), "train").otherwise("test").alias("split"),
        F.lit(cutoff).cast("date").alias("cutoff"),
    )


def positional_split(spark: SparkSession, source_dir: str) -> DataFrame:
    """(equipo, periodo, year, month, split, position rule) per row, splitting by
    row position in (equipo, periodo) order whatever the number of periods.

    The job applies the rule the model falls back on when the history holds
    fewer than ten periods, so it can be inspected on any input.
    """
    s = RF.positional_split(feature_table(spark, source_dir))
    cols = ["equipo", "periodo", "year", "month"]
    return s.train.select(*cols, F.lit("train").alias("split")).unionByName(
        s.test.select(*cols, F.lit("test").alias("split"))
    )


def scale_features(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per-feature population deviation over the training rows and the divisor used to scale it."""
    return RF.feature_scales(_split(spark, source_dir).train)


def balanced_class_weights(spark: SparkSession, source_dir: str) -> DataFrame:
    """Training rows per label and the weight that balances the two classes."""
    return RF.class_weights(_split(spark, source_dir).train)


_TRAIN_RESULT = StructType(
    [
        StructField("cutoff", DateType()),
        StructField("n_train", LongType()),
        StructField("n_test", LongType()),
        StructField("n_train_pos", LongType()),
        StructField("fitted", BooleanType()),
    ]
)


def train_corrective_forest(spark: SparkSession, source_dir: str) -> DataFrame:
    """Split, train (or skip with one class) and publish the forest; one summary row."""
    split = _split(spark, source_dir)
    fitted = publish_forest(spark, source_dir, split)
    counts = split.train.agg(F.count(F.lit(1)).alias("n"), F.count_if(F.col(RF.LABEL) == 1).alias("pos")).collect()[0]
    n_test = split.test.count()
    return small_table(
        spark, [(split.cutoff, int(counts["n"]), int(n_test), int(counts["pos"] or 0), fitted.fitted)], _TRAIN_RESULT
    )


def _predictions(spark: SparkSession, source_dir: str) -> DataFrame | None:
    split = _split(spark, source_dir)
    fitted = latest_forest(spark, source_dir, split)
    if not fitted.fitted:
        return None
    return fitted.score(split.test).select(
        "equipo", "periodo", F.col(RF.LABEL).cast("int").alias(RF.LABEL), "p_corrective", "prediction"
    )


_PRED = "equipo string, periodo date, y_pmm1 int, p_corrective double, prediction int"


def predict_corrective(spark: SparkSession, source_dir: str) -> DataFrame:
    """Forest probability and predicted class for every test vehicle-month (no rows without a model)."""
    pred = _predictions(spark, source_dir)
    return pred if pred is not None else small_table(spark, [], _PRED)


def classification_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Precision, recall, F1 and support per class, with accuracy and averages, on the test rows."""
    pred = _predictions(spark, source_dir)
    if pred is None:
        return small_table(spark, [], "label string, precision double, recall double, f1 double, support bigint")
    return RF.classification_report(pred)


def confusion_matrix(spark: SparkSession, source_dir: str) -> DataFrame:
    """Test rows per (true, predicted) class, zero cells included."""
    pred = _predictions(spark, source_dir)
    if pred is None:
        return small_table(spark, [], "true_class int, predicted_class int, n bigint")
    return RF.confusion_matrix(pred)


_IMPORTANCE = StructType([StructField("feature", StringType()), StructField("importance", DoubleType())])


def feature_importances(spark: SparkSession, source_dir: str) -> DataFrame:
    """Impurity-based importance of each feature in the stored forest, largest first."""
    split = _split(spark, source_dir)
    fitted = latest_forest(spark, source_dir, split)
    return small_table(spark, RF.feature_importances(fitted), _IMPORTANCE).orderBy(F.col("importance").desc())


def corrective_risk_scoring(spark: SparkSession, source_dir: str) -> DataFrame:
    """Score each vehicle's latest clean month; write and return the scores."""
    features = feature_table(spark, source_dir)
    split = RF.split_feature_table(features)
    fitted = latest_forest(spark, source_dir, split)
    schema = "equipo string, periodo date, y_pmm1 int, p_corrective double"
    if not fitted.fitted:
        return small_table(spark, [], schema)
    scored = fitted.scores(RF.latest_rows(features)).select(
        "equipo", "periodo", F.col(RF.LABEL).cast("int").alias(RF.LABEL), "p_corrective"
    )
    return write_table(scored, f"{run_dir(spark, 'corrective_risk_scoring')}/riesgo_correctivo")


_BACKTEST = (
    "test_year int, n_train bigint, n_test bigint, n_test_pos bigint, fitted boolean, "
    "precision double, recall double, f1 double, f1_last_month double"
)


def corrective_backtest(spark: SparkSession, source_dir: str) -> DataFrame:
    """Forests trained on earlier months only, tested on each year and against a last-month rule."""
    results = RF.yearly_backtest(
        feature_table(spark, source_dir), num_trees=NUM_TREES, max_depth=MAX_DEPTH, seed=SEED
    )
    return small_table(spark, results, _BACKTEST)

"""Corrective-maintenance forest: split, scale, weight, train, score, evaluate.

Only small summaries reach the driver (the period count, the cutoff, the class
counts, bin edges and the first splits of large trees); training, scoring and every
metric run as Spark jobs, and the forest is a table.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from haulwise.model import trees as T
from haulwise.operators.keys import running_offsets
from haulwise.schemas import FEATURES
from haulwise.sources.tables import at_once, small_table, stored

LABEL = "y_pmm1"
MIN_PERIODS = 10
TEMPORAL_TRAIN_SHARE = 0.9
POSITIONAL_TRAIN_SHARE = 0.8
MAX_DEPTH = 30
PART_ROWS = 1_000_000  # a part of a tree with more rows is split further before one task grows it
_BLOCK_ROWS = 100_000
_PARTS_A_PASS = 1_000
_FORESTS_AT_ONCE = 3
_TASKS_A_CORE = 8


@dataclass
class Split:
    train: DataFrame
    test: DataFrame
    cutoff: object  # datetime.date under the temporal rule, None under the positional one
    rule: str


def with_features(df: DataFrame, features: list[str] = FEATURES) -> DataFrame:
    """Feature columns as doubles with nulls taken as 0."""
    return df.select(
        *[c for c in df.columns if c not in features],
        *[F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias(c) for c in features],
    )


def period_cutoff(df: DataFrame, share: float = TEMPORAL_TRAIN_SHARE, min_periods: int = MIN_PERIODS):
    """The sorted distinct ``periodo`` at 0-based position floor(share * n), or
    None when there are fewer than ``min_periods`` periods.

    Distinct months are few (one per calendar month), so sorting them is cheap.
    """
    rows = df.select("periodo").where(F.col("periodo").isNotNull()).distinct().collect()
    periods = sorted(r.periodo for r in rows)
    return periods[math.floor(share * len(periods))] if len(periods) >= min_periods else None


def temporal_split(df: DataFrame, cutoff) -> Split:
    """Rows before the cutoff period train; the rest test."""
    before = F.col("periodo") < F.lit(cutoff)
    return Split(df.where(before), df.where(~before | F.col("periodo").isNull()), cutoff, "temporal")


def positional_split(df: DataFrame, share: float = POSITIONAL_TRAIN_SHARE) -> Split:
    """The first floor(share * rows) rows in (equipo, periodo) order train.

    A row's position is the running row count of all smaller vehicles plus its
    rank inside its own vehicle; both are computed without moving the table
    into one task.
    """
    w = Window.partitionBy("equipo").orderBy("periodo", "year", "month")
    ranked = df.withColumn("_rank", F.row_number().over(w))
    counts = df.groupBy("equipo").agg(F.count(F.lit(1)).alias("_n"))
    offsets = running_offsets(counts, "equipo", "_n", "_before")
    total = counts.agg(F.sum("_n")).collect()[0][0] or 0
    n_train = int(math.floor(share * total))
    positioned = ranked.join(offsets.select("equipo", "_before"), "equipo").withColumn(
        "_pos", F.col("_before") + F.col("_rank") - 1
    )
    train = positioned.where(F.col("_pos") < n_train).drop("_rank", "_before", "_pos")
    test = positioned.where(F.col("_pos") >= n_train).drop("_rank", "_before", "_pos")
    return Split(train, test, None, "positional")


def split_feature_table(df: DataFrame) -> Split:
    """Temporal split with enough periods, positional split otherwise."""
    cutoff = period_cutoff(df)
    if cutoff is None:
        return positional_split(df)
    return temporal_split(df, cutoff)


def feature_scales(train: DataFrame, features: list[str] = FEATURES) -> DataFrame:
    """Per feature: position, population standard deviation over the training
    rows and the divisor used to scale it (1.0 for a constant feature)."""
    x = with_features(train, features)
    stats = x.agg(*[F.stddev_pop(c).alias(c) for c in features])
    stacked = stats.select(
        F.explode(
            F.array(
                *[
                    F.struct(F.lit(c).alias("feature"), F.lit(i).alias("position"), F.col(c).alias("std"))
                    for i, c in enumerate(features)
                ]
            )
        ).alias("s")
    ).select("s.*")
    return stacked.select(
        "feature",
        F.col("position").cast("int").alias("position"),
        F.col("std").cast("double").alias("std"),
        F.when(F.col("std") > 0, F.col("std")).otherwise(F.lit(1.0)).alias("scale"),
    )


def class_weights(train: DataFrame, label: str = LABEL) -> DataFrame:
    """Balanced class weights: n_train / (k * n_class) for each label present."""
    counts = train.groupBy(F.col(label).cast("int").alias("label")).agg(F.count(F.lit(1)).alias("n"))
    w = Window.partitionBy()
    return counts.select(
        "label",
        "n",
        (F.sum("n").over(w) / (F.count(F.lit(1)).over(w) * F.col("n"))).cast("double").alias("weight"),
    )


def _scaled(df: DataFrame, scales: dict[str, float], features: list[str]) -> DataFrame:
    return with_features(df, features).select(
        "*", *[(F.col(c) / F.lit(scales[c])).alias(f"_x_{c}") for c in features]
    )


@dataclass
class FittedForest:
    """A forest as a table with a row for each part of a tree: the bins it covers
    (``low`` to ``high``), its nodes and the impurity each feature removed."""

    trees: DataFrame | None
    scales: dict[str, float]
    features: list[str]
    edges: list[list[float]]

    @property
    def fitted(self) -> bool:
        return self.trees is not None

    def score(self, df: DataFrame) -> DataFrame:
        """:meth:`scores` of the rows, stored in the shared work folder."""
        return stored(self.scores(df), "scored-rows")

    def scores(self, df: DataFrame) -> DataFrame:
        """Add ``p_corrective`` (probability of label 1) and ``prediction``.

        Blocks of rows meet every part of every tree, and the shares found are added up by block.
        """
        if self.trees is None:
            raise ValueError("no model was fitted: the training rows hold one class")
        columns, edges = [f"_x_{c}" for c in self.features], self.edges

        def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for table in _blocks(batches):
                sink = pa.BufferOutputStream()
                with pa.ipc.new_stream(sink, table.schema) as out:
                    out.write_table(table)
                bins = _bins(table, columns, edges).tobytes()
                yield pa.RecordBatch.from_pydict({"bins": [bins], "rows": [sink.getvalue().to_pybytes()]})

        def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                sums: dict[int, np.ndarray] = {}
                for r in range(batch.num_rows):
                    block, bins, low, high, nodes = (c[r].as_py() for c in batch.columns)
                    x = np.frombuffer(bins, np.uint8).reshape(-1, len(columns))
                    inside = np.flatnonzero(_inside(x, low, high))
                    total = sums.setdefault(block, np.zeros((2, len(x))))
                    total[0, inside] += T.leaf_shares(np.frombuffer(nodes, T.NODE), x[inside])
                    total[1, inside] += 1
                yield pa.RecordBatch.from_arrays(
                    [pa.array([*sums], pa.int64()), pa.array([s.tobytes() for s in sums.values()], pa.binary())],
                    ["block", "sums"],
                )

        def scored(table: pa.Table) -> pa.Table:
            rows = next(r for r in table["rows"].to_pylist() if r is not None)
            found = sum(np.frombuffer(s).reshape(2, -1) for s in table["sums"].to_pylist() if s is not None)
            p = found[0] / found[1]
            with pa.ipc.open_stream(rows) as source:
                return source.read_all().append_column("p_corrective", pa.array(p))

        data = _scaled(df, self.scales, self.features)
        blocks = stored(
            data.mapInArrow(packed, "bins binary, rows binary").withColumn("block", F.monotonically_increasing_id()),
            "blocks-to-score",
        )
        pairs = blocks.select("block", "bins").crossJoin(self.trees.select("low", "high", "nodes"))
        sums = pairs.mapInArrow(summed, "block bigint, sums binary")
        return (
            sums.unionByName(blocks.select("block", "rows"), allowMissingColumns=True)
            .groupBy("block")
            .applyInArrow(scored, data.schema.add("p_corrective", "double"))
            .drop(*columns)
            .withColumn("prediction", (F.col("p_corrective") > 0.5).cast("int"))
        )


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """The same rows in blocks of about ``_BLOCK_ROWS``."""
    held, n = [], 0
    for batch in batches:
        held.append(batch)
        n += batch.num_rows
        if n >= _BLOCK_ROWS:
            yield pa.Table.from_batches(held)
            held, n = [], 0
    if n:
        yield pa.Table.from_batches(held)


def _bins(table: pa.Table, columns: list[str], edges: list[list[float]]) -> np.ndarray:
    return np.column_stack([np.searchsorted(e, table[c].to_numpy()) for c, e in zip(columns, edges)]).astype(np.uint8)


def _inside(x: np.ndarray, low: bytes, high: bytes) -> np.ndarray:
    found = np.ones(len(x), bool)
    for f, (least, most) in enumerate(zip(low, high)):
        if least > 0 or most < T.BINS - 1:
            found &= (x[:, f] >= least) & (x[:, f] <= most)
    return found


@dataclass
class _Part:
    """The rows of a tree whose bins lie between ``low`` and ``high``."""

    tree: int
    depth: int
    low: bytes
    high: bytes
    removed: list[float]
    draws: float

    def halves(self, feature: int, bin_: int, removed: float, draws: tuple[float, float]) -> list[_Part]:
        high, low, above = bytearray(self.high), bytearray(self.low), list(self.removed)
        high[feature], low[feature] = bin_, bin_ + 1
        above[feature] += removed
        return [
            _Part(self.tree, self.depth + 1, self.low, bytes(high), above, draws[0]),
            _Part(self.tree, self.depth + 1, bytes(low), self.high, [0.0] * len(above), draws[1]),
        ]


_TREES = "tree int, low binary, high binary, nodes binary, removed array<double>"


def train_forest(
    train: DataFrame,
    features: list[str] = FEATURES,
    num_trees: int = 300,
    max_depth: int = MAX_DEPTH,
    seed: int = 42,
    label: str = LABEL,
    part_rows: int = PART_ROWS,
    path: str | None = None,
) -> FittedForest:
    """Fit a class-weighted random forest on scaled features.

    With a single class among the training rows nothing is fitted.  Features are
    divided by their training deviation (a no-op for trees, kept so the model
    can be swapped for a scale-sensitive learner) and cut into 256 bins.  Every tree
    draws its own rows.  A tree, or a part of it, is grown within one task: trees of more
    than ``part_rows`` rows are first split by weights that are summed over all tasks.
    The trees are written to ``path``, or to the shared work folder.
    """
    cuts = [i / T.BINS for i in range(1, T.BINS)]
    counts, scales, quantiles = at_once(
        train.sparkSession,
        lambda: class_weights(train, label).collect(),
        lambda: {r["feature"]: r["scale"] for r in feature_scales(train, features).collect()},
        lambda: with_features(train, features).approxQuantile(features, cuts, 0.1 / T.BINS),
    )
    if len(counts) < 2:
        return FittedForest(None, scales, features, [])
    weights = np.array([r["weight"] for r in sorted(counts, key=lambda r: r["label"])])
    columns, subset = [f"_x_{c}" for c in features], math.ceil(math.sqrt(len(features)))
    data = _scaled(train.withColumn("_row", F.xxhash64(*train.columns)), scales, features).select(
        *columns, "_row", F.col(label).cast("tinyint").alias("_label")
    )
    edges = [sorted({q / scales[f] for q in found}) for f, found in zip(features, quantiles)]
    cores = train.sparkSession.sparkContext.defaultParallelism
    data = data.repartition(cores)

    def drawn(table: pa.Table, parts: list[_Part]) -> Iterator[tuple[int, np.ndarray]]:
        """Per part its rows, as :func:`haulwise.model.trees.grow` takes them."""
        x, rows, labels = _bins(table, columns, edges), table["_row"].to_numpy(), table["_label"].to_numpy()
        for i, part in enumerate(parts):
            draws = T.bootstrap_counts(rows, part.tree, seed)
            at = np.flatnonzero((draws > 0) & _inside(x, part.low, part.high))
            if len(at):
                yield i, np.column_stack([x[at], draws[at], labels[at].astype(np.uint8)])

    def first_splits(parts: list[_Part]) -> list:
        def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            sums = np.zeros((len(parts), len(features), T.BINS * 2))
            for table in _blocks(batches):
                for i, rows in drawn(table, parts):
                    for f in range(len(features)):
                        sums[i, f] += np.bincount(rows[:, f].astype(int) * 2 + rows[:, -1], rows[:, -2], T.BINS * 2)
            yield pa.RecordBatch.from_pydict({"part": np.arange(len(parts)), "sums": [s.tobytes() for s in sums]})

        def split(table: pa.Table) -> pa.Table:
            i = table["part"][0].as_py()
            draws = sum(np.frombuffer(s) for s in table["sums"].to_pylist()).reshape(len(features), T.BINS, 2)
            order = np.random.default_rng([seed, parts[i].tree, *parts[i].low, *parts[i].high]).permutation(len(features))
            total = draws[0].sum(axis=0) * weights
            feature, bin_, loss = T.split_of_counts(draws * weights, order, subset) if total.all() else (-1, 0, 0.0)
            left = draws[feature, : bin_ + 1].sum()
            found = (i, feature, bin_, T.impurity(*total) - loss, left, draws[0].sum() - left, total[1] / total.sum())
            names = ["part", "feature", "bin", "removed", "left", "right", "share"]
            return pa.table({k: [v] for k, v in zip(names, found)})

        schema = "part bigint, feature bigint, bin bigint, removed double, left double, right double, share double"
        return data.mapInArrow(counted, "part bigint, sums binary").groupBy("part").applyInArrow(split, schema).collect()

    n, k = sum(r["n"] for r in counts), len(features)
    parts = [_Part(tree, 0, bytes(k), b"\xff" * k, [0.0] * k, n) for tree in range(num_trees)]
    leaves = []
    while large := [p for p in parts if p.draws > part_rows][:_PARTS_A_PASS]:
        taken = {id(p) for p in large}
        parts = [p for p in parts if id(p) not in taken]
        for r in first_splits(large):
            part = large[r.part]
            if r.feature < 0 or part.depth == max_depth:
                leaf = np.array([(-1, r.share, 0, 0)], T.NODE).tobytes()
                leaves.append((part.tree, part.low, part.high, leaf, part.removed))
            else:
                parts += part.halves(r.feature, r.bin, r.removed, (r.left, r.right))

    def dealt(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _blocks(batches):
            for i, rows in drawn(table, parts):
                yield pa.RecordBatch.from_pydict({"part": [i], "rows": [rows.tobytes()]})

    def grown(table: pa.Table) -> pa.Table:
        part = parts[table["part"][0].as_py()]
        rows = np.frombuffer(b"".join(table["rows"].to_pylist()), np.uint8).reshape(-1, k + 2)
        rng = np.random.default_rng([seed, part.tree, *part.low, *part.high])
        nodes, removed = T.grow(rows, weights, max_depth - part.depth, subset, rng)
        return pa.table(
            {
                "tree": pa.array([part.tree], pa.int32()),
                "low": [part.low],
                "high": [part.high],
                "nodes": [nodes.tobytes()],
                "removed": [(removed + part.removed).tolist()],
            }
        )

    # Starting a task takes about as long as growing a small tree, so small trees share tasks.
    tasks = max(_TASKS_A_CORE * cores, math.ceil(sum(p.draws for p in parts) / part_rows))
    trees = data.mapInArrow(dealt, "part bigint, rows binary").repartition(max(1, min(tasks, len(parts))), "part")
    trees = trees.groupBy("part").applyInArrow(grown, _TREES)
    if leaves:
        trees = trees.unionByName(small_table(train.sparkSession, leaves, _TREES))
    return FittedForest(stored(trees, "trees", path), scales, features, edges)


def feature_importances(fitted: FittedForest) -> list[tuple[str, float]]:
    """(feature, impurity importance) pairs: the mean of the trees' shares; they sum to 1."""
    if fitted.trees is None:
        return []
    removed = fitted.trees.select("tree", F.posexplode("removed").alias("i", "v")).groupBy("tree", "i").agg(F.sum("v").alias("v"))
    share = F.try_divide("v", F.sum("v").over(Window.partitionBy("tree")))
    means = removed.select("i", share.alias("v")).groupBy("i").agg(F.coalesce(F.sum("v"), F.lit(0.0)).alias("v"))
    values = {r.i: r.v for r in means.collect()}
    total = sum(values.values()) or 1.0
    return [(f, values[i] / total) for i, f in enumerate(fitted.features)]


def confusion_matrix(pred: DataFrame, label: str = LABEL, prediction: str = "prediction") -> DataFrame:
    """Counts per (true, predicted) class over the classes seen in either column,
    zero cells included."""
    pairs = pred.groupBy(F.col(label).cast("int").alias("t"), F.col(prediction).cast("int").alias("p")).agg(
        F.count(F.lit(1)).alias("n")
    )
    classes = pairs.agg(F.array_sort(F.array_union(F.collect_set("t"), F.collect_set("p"))).alias("c"))
    grid = classes.select(F.explode("c").alias("true_class"), "c").select(
        "true_class", F.explode("c").alias("predicted_class")
    )
    return grid.join(
        pairs, (F.col("true_class") == F.col("t")) & (F.col("predicted_class") == F.col("p")), "left"
    ).select("true_class", "predicted_class", F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("n"))


def classification_report(pred: DataFrame, label: str = LABEL, prediction: str = "prediction") -> DataFrame:
    """Precision, recall, F1 and support per class, then accuracy, macro and
    weighted averages (unrounded; a zero denominator gives 0)."""
    cm = confusion_matrix(pred, label, prediction)
    per_class = cm.groupBy(F.col("true_class").alias("c")).agg(
        F.sum(F.when(F.col("true_class") == F.col("predicted_class"), F.col("n")).otherwise(0)).alias("tp"),
        F.sum("n").alias("support"),
    )
    predicted = cm.groupBy(F.col("predicted_class").alias("c")).agg(F.sum("n").alias("pred_pos"))
    m = per_class.join(predicted, "c")

    def ratio(a, b):
        return F.when(F.col(b) > 0, F.col(a) / F.col(b)).otherwise(F.lit(0.0))

    m = m.select(
        "c", "support", "tp", ratio("tp", "pred_pos").alias("precision"), ratio("tp", "support").alias("recall")
    ).withColumn(
        "f1",
        F.when(
            (F.col("precision") + F.col("recall")) > 0,
            2 * F.col("precision") * F.col("recall") / (F.col("precision") + F.col("recall")),
        ).otherwise(F.lit(0.0)),
    )
    classes = m.select(
        F.col("c").cast("string").alias("label"), "precision", "recall", "f1", F.col("support").cast("long"), "c"
    ).withColumn("_order", F.col("c").cast("int"))
    totals = m.agg(
        F.sum("support").alias("n"),
        F.sum("tp").alias("tp"),
        F.avg("precision").alias("mp"),
        F.avg("recall").alias("mr"),
        F.avg("f1").alias("mf"),
        F.sum(F.col("precision") * F.col("support")).alias("wp"),
        F.sum(F.col("recall") * F.col("support")).alias("wr"),
        F.sum(F.col("f1") * F.col("support")).alias("wf"),
    )
    n = F.col("n")

    def safe(x):
        return F.when(n > 0, x / n).otherwise(F.lit(0.0))

    summary = totals.select(
        F.explode(
            F.array(
                F.struct(
                    F.lit("accuracy").alias("label"),
                    F.lit(None).cast("double").alias("precision"),
                    F.lit(None).cast("double").alias("recall"),
                    safe(F.col("tp")).alias("f1"),
                    n.cast("long").alias("support"),
                    F.lit(1_000_001).alias("_order"),
                ),
                F.struct(
                    F.lit("macro avg").alias("label"),
                    F.col("mp").alias("precision"),
                    F.col("mr").alias("recall"),
                    F.col("mf").alias("f1"),
                    n.cast("long").alias("support"),
                    F.lit(1_000_002).alias("_order"),
                ),
                F.struct(
                    F.lit("weighted avg").alias("label"),
                    safe(F.col("wp")).alias("precision"),
                    safe(F.col("wr")).alias("recall"),
                    safe(F.col("wf")).alias("f1"),
                    n.cast("long").alias("support"),
                    F.lit(1_000_003).alias("_order"),
                ),
            )
        ).alias("r")
    ).select("r.*")
    out = classes.select("label", "precision", "recall", "f1", "support", "_order").unionByName(summary)
    return out.orderBy("_order").drop("_order")


def latest_rows(df: DataFrame) -> DataFrame:
    """Each vehicle's row with the greatest period (ties by year, then month)."""
    payload = F.struct(*[F.col(c) for c in df.columns])
    return (
        df.groupBy("equipo")
        .agg(F.max_by(payload, F.struct("periodo", "year", "month")).alias("_r"))
        .select("_r.*")
    )


def yearly_backtest(df: DataFrame, lag: str = "om_pmm1_lag1", **settings: int) -> list[tuple]:
    """Test a forest on each calendar year but the first, trained on the months before it.

    One tuple per year: test year, training rows, test rows, corrective test rows, whether
    a forest was fitted, its precision, recall and F1 for corrective months, and the F1 of
    the rule that a month is corrective when the vehicle's last one was.  One forest is
    trained per year of history, a few of them at once, so that no core waits for the last
    tree of a year; only yearly sums reach the driver.
    """
    year, positive, before = F.year("periodo"), F.col(LABEL) == 1, F.col(lag) > 0
    sums = df.groupBy(year.alias("year")).agg(
        F.count("*").alias("n"),
        F.count_if(positive).alias("pos"),
        F.count_if(before).alias("said"),
        F.count_if(positive & before).alias("hit"),
    )
    years = sums.where("year is not null").orderBy("year").collect()

    def tested(i: int) -> tuple:
        now = years[i]
        fitted = train_forest(df.where(year < now.year), **settings)
        scores = (None, None, None)
        if fitted.fitted:
            said = F.col("prediction") == 1
            found = fitted.score(df.where(year == now.year)).agg(
                F.count_if(said).alias("said"), F.count_if(said & positive).alias("hit")
            ).first()
            scores = _precision_recall_f1(found.hit, found.said, now.pos)
        rule = _precision_recall_f1(now.hit, now.said, now.pos)
        return now.year, sum(r.n for r in years[:i]), now.n, now.pos, fitted.fitted, *scores, rule[2]

    with ThreadPoolExecutor(_FORESTS_AT_ONCE) as pool:
        return list(pool.map(inheritable_thread_target(df.sparkSession)(tested), range(1, len(years))))


def _precision_recall_f1(hit: int, said: int, positive: int) -> tuple[float, float, float]:
    return (
        hit / said if said else 0.0,
        hit / positive if positive else 0.0,
        2 * hit / (said + positive) if said + positive else 0.0,
    )

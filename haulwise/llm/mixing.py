"""Mixing sources to target weights.

A source's weight is its share of all tokens raised to an exponent: 1 keeps the natural
shares, 0 makes all sources equal.  The exponent is found by bisection, the mixture is
then laid out as blocks that each follow the weights.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from haulwise.llm.tables import broadcast_if_small, stored

#: The mixture's entropy as a part of the largest possible one, and how often a document may repeat.
TARGET_EVENNESS, MOST_REPEATS = 0.9, 4.0
#: Tokens in a block of the mixture.
BLOCK_TOKENS = 1_000_000
#: Documents of a source that are put in order together, on average.
GROUP_ROWS = 10_000
#: Exponents tried in one pass over the source totals, and passes.
SPLITS, PASSES = 16, 6


def count_tokens(text: Column) -> Column:
    """Number of words of a text; none for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def _shape(shares: DataFrame, exponents: list[float]) -> dict[float, tuple[float, float, float]]:
    """Entropy of the weights at each exponent, and the least and greatest ratio of weight to share."""
    power = F.exp(F.col("x") * F.log("share"))
    rows = (
        shares.select("share", F.explode(F.lit(exponents)).alias("x"))
        .groupBy("x")
        .agg(
            F.sum(power).alias("total"),
            F.sum(power * F.col("x") * F.log("share")).alias("logs"),
            F.max(power / F.col("share")).alias("most"),
            F.min(power / F.col("share")).alias("least"),
        )
        .collect()
    )
    return {r.x: (math.log(r.total) - r.logs / r.total, r.least / r.total, r.most / r.total) for r in rows}


def mixing_exponent(
    totals: DataFrame, evenness: float = TARGET_EVENNESS, most_repeats: float = MOST_REPEATS, passes: float | None = None
) -> float:
    """The exponent closest to 1 whose weights are even enough, unless a document would then repeat too often.

    ``totals`` has one row per source with its ``tokens``.  Evenness grows and repetition
    grows as the exponent falls from 1 to 0; where both limits cannot be met, the limit
    on repetition wins.  ``passes`` is the mixture's size in times all tokens; without it,
    the mixture is just large enough to use every document once.  Only the aggregates of a
    few exponents reach the driver.
    """
    every = totals.where("tokens > 0").agg(F.sum("tokens").alias("all"), F.count("*").alias("n")).first()
    if every.n < 2:
        return 1.0
    shares = totals.where("tokens > 0").select((F.col("tokens") / F.lit(float(every["all"]))).alias("share"))
    goal = evenness * math.log(every.n)

    def bisect(holds) -> tuple[float, float]:
        """The last exponent from 0 on for which ``holds`` is true, and one just above it for which it is not."""
        low, high = 0.0, 1.0
        for _ in range(PASSES):
            tried = [low + (high - low) * k / SPLITS for k in range(SPLITS + 1)]
            shapes = _shape(shares, tried)
            good = [k for k, x in enumerate(tried) if holds(*shapes[x])]
            if len(good) == len(tried):
                return high, high
            if not good:
                return low, low
            low, high = tried[max(good)], tried[max(good) + 1]
        return low, high

    even, _ = bisect(lambda entropy, _least, _most: entropy >= goal - 1e-12)
    _, calm = bisect(lambda _, least, most: (most / least if passes is None else most * passes) > most_repeats + 1e-9)
    return max(even, calm)


def mix_sources(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    source_column: str = "source",
    evenness: float = TARGET_EVENNESS,
    most_repeats: float = MOST_REPEATS,
    budget: int | None = None,
    seed: int = 0,
) -> DataFrame:
    """Lay out a training mixture: one row per use of a document.

    Returns ``doc_id``, ``source``, ``tokens``, ``weight`` (of the source), ``repeat``
    (0 for the first use), ``block`` and ``position`` (sort key inside the block).  Each
    source fills its weight's part of ``budget`` tokens by whole passes over its
    documents and a last part of a pass, every pass in another random order; the default
    budget is the smallest that uses every document once.  Every block then draws on
    each source by its weight.  No document is used more than ``most_repeats`` times: a
    larger ``budget`` moves the weights towards the sources' shares, and one that even those
    can't fill is not used up.

    A null source is a source of its own.  Documents without words carry no tokens and
    are used once.  Repeated rows are used as often as they occur.  An empty table gives
    an empty result, and other columns are ignored.
    """
    rows = stored(
        docs.select(
            F.col(id_column).alias("doc_id"),
            F.col(source_column).cast("string").alias("source"),
            count_tokens(F.col(text_column)).alias("tokens"),
        ),
        "document-tokens",
    )
    totals = stored(
        rows.groupBy("source").agg(F.sum("tokens").alias("tokens"), F.count("*").alias("documents")), "source-tokens"
    )
    every = totals.agg(F.sum("tokens").alias("all")).first()["all"] or 1
    if budget is not None:
        budget = min(float(budget), most_repeats * every)
    exponent = mixing_exponent(totals, evenness, most_repeats, budget and budget / every)
    raw = F.when(F.col("tokens") > 0, F.pow(F.col("tokens") / F.lit(float(every)), F.lit(exponent))).otherwise(0.0)
    scale = totals.agg(F.sum(raw).alias("sum"), F.max(F.col("tokens") / raw).alias("largest")).first()
    norm = scale["sum"] or 1.0
    size = float(budget or (scale["largest"] or 0.0) * norm)
    plan = stored(
        totals.select(
            F.col("source").alias("of"),
            (raw / norm).alias("weight"),
            F.when(F.col("tokens") > 0, raw / norm * size / F.col("tokens")).otherwise(1.0).alias("passes"),
            F.col("tokens").alias("source_tokens"),
            F.ceil(F.col("documents") / GROUP_ROWS).alias("groups"),
        ),
        "source-plan",
    )
    passes = F.greatest(F.ceil(F.col("passes") - 1e-9), F.lit(1)).cast("int")
    used = (
        rows.join(broadcast_if_small(plan), F.col("source").eqNullSafe(F.col("of")))
        .withColumn("repeat", F.explode(F.sequence(F.lit(0), passes - 1)))
        .withColumn("dice", F.xxhash64("doc_id", "repeat", F.lit(seed)))
        .withColumn("group", F.pmod(F.shiftright("dice", 20), F.col("groups")))
    )
    # A running token count in two steps: over the groups of a pass, then inside each group.
    pass_key = ["source", "repeat"]
    before = (
        used.groupBy(*pass_key, "group")
        .agg(F.sum("tokens").alias("group_tokens"))
        .withColumn("ahead", F.sum("group_tokens").over(Window.partitionBy(*pass_key).orderBy("group")) - F.col("group_tokens"))
        .select(F.col("source").alias("s"), F.col("repeat").alias("r"), F.col("group").alias("g"), "ahead")
    )
    inside = Window.partitionBy(*pass_key, "group").orderBy("dice", "doc_id").rowsBetween(Window.unboundedPreceding, -1)
    placed = (
        used.withColumn("inside", F.coalesce(F.sum("tokens").over(inside), F.lit(0)))
        .join(before, F.col("source").eqNullSafe(F.col("s")) & (F.col("repeat") == F.col("r")) & (F.col("group") == F.col("g")))
        .withColumn(
            "at",
            F.when(
                F.col("source_tokens") > 0,
                F.col("repeat") + (F.col("ahead") + F.col("inside")) / F.greatest("source_tokens", F.lit(1)),
            ).otherwise(F.lit(0.0)),
        )
        .where((F.col("at") < F.col("passes") - 1e-9) | ((F.col("repeat") == 0) & (F.col("tokens") == 0)))
    )
    blocks = max(1, math.ceil(size / BLOCK_TOKENS))
    return placed.select(
        "doc_id",
        "source",
        "tokens",
        "weight",
        "repeat",
        F.least(F.floor(F.col("at") / F.col("passes") * blocks), F.lit(blocks - 1)).cast("long").alias("block"),
        F.xxhash64("dice", "source").alias("position"),
    )

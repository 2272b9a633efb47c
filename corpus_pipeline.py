"""From raw documents to a training mixture, in five stages.

Each stage takes the documents that the one before it kept.  All but the last return the
columns of ``documents``; the last adds where each use of a document stands in the
mixture.

Every stage takes null, empty and very long texts, repeated rows and repeated or null ids,
which it tells apart by row, and any further columns.  An empty table gives an empty result.
Documents without text match no copy and no benchmark item; only the classifier judges them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from haulwise.llm.boilerplate import drop_boilerplate
from haulwise.llm.contamination import find_benchmark_passages
from haulwise.llm.jobs import held_out
from haulwise.llm.mixing import mix_sources
from haulwise.llm.near_duplicates import near_duplicates
from haulwise.llm.quality import KEEP_FROM, learn_quality, score_quality
from haulwise.llm.tables import broadcast_if_small, stored, table, with_row_ids


def keep_good_texts(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects."""
    model = learn_quality(docs, table(spark, source_dir, "labels").where(~held_out()))
    return score_quality(docs, model, score_column="__score").where(F.col("__score") >= KEEP_FROM).select(*docs.columns)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Take lines that a source repeats out of its documents; every document stays."""
    cleaned = drop_boilerplate(docs, count_column="__dropped").drop("__dropped")
    return cleaned.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else cleaned


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    rows = with_row_ids(docs)
    copies = near_duplicates(rows, id_column="__row").where("not kept").select(F.col("doc_id").alias("__row"))
    return rows.join(broadcast_if_small(stored(copies, "copies")), "__row", "left_anti").select(*docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    rows = with_row_ids(docs)
    leaks = find_benchmark_passages(rows, table(spark, source_dir, "benchmark"), id_column="__row")
    leaks = stored(leaks.select(F.col("doc_id").alias("__row")).distinct(), "leaks")
    return rows.join(broadcast_if_small(leaks), "__row", "left_anti").select(*docs.columns)


def mix(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Lay the documents out as a mixture: one row per use, with ``repeat``, ``block`` and ``position``."""
    rows = with_row_ids(docs)
    uses = stored(mix_sources(rows, id_column="__row"), "mixture")
    uses = uses.select(F.col("doc_id").alias("__row"), "repeat", "block", "position")
    columns = [c for c in docs.columns if c not in uses.columns]
    return rows.select("__row", *columns).join(broadcast_if_small(uses), "__row").drop("__row")


STAGES = [
    ("quality classifier", keep_good_texts),
    ("line dedup", drop_repeated_lines),
    ("near duplicates", keep_one_of_each_group),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("source mixing", mix),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder; every stage starts from what the last one stored."""
    docs = table(spark, source_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, source_dir), name.replace(" ", "-"))
    return docs

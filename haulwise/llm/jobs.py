"""The corpus operations as jobs over a folder of tables, each a function of (spark, source_dir)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from haulwise.llm.boilerplate import drop_boilerplate
from haulwise.llm.contamination import find_benchmark_passages
from haulwise.llm.fingerprints import fingerprint_groups
from haulwise.llm.language import identify_language, learn_profiles
from haulwise.llm.licenses import find_licenses, known_licenses
from haulwise.llm.mixing import mix_sources
from haulwise.llm.near_duplicates import near_duplicates
from haulwise.llm.neighbours import nearest_neighbours
from haulwise.llm.personal_data import find_personal_data
from haulwise.llm.quality import KEEP_FROM, learn_quality, score_quality
from haulwise.llm.tables import table


def held_out(doc_id: str | Column = "doc_id") -> Column:
    """The fifth of all documents that models never learn from."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5 == 0


def source_mixture(spark: SparkSession, source_dir: str) -> DataFrame:
    """A training mixture of all documents with sources weighted more evenly."""
    return mix_sources(table(spark, source_dir, "documents"))


def license_scan(spark: SparkSession, source_dir: str) -> DataFrame:
    """Known licences and licence notices in all documents."""
    return find_licenses(table(spark, source_dir, "documents"), known_licenses(spark))


def personal_data_scan(spark: SparkSession, source_dir: str) -> DataFrame:
    """Personal data in all documents."""
    return find_personal_data(table(spark, source_dir, "documents"))


def line_deduplication(spark: SparkSession, source_dir: str) -> DataFrame:
    """All documents without the lines that their source repeats."""
    return drop_boilerplate(table(spark, source_dir, "documents"))


def benchmark_contamination(spark: SparkSession, source_dir: str) -> DataFrame:
    """Documents that contain benchmark items."""
    return find_benchmark_passages(table(spark, source_dir, "documents"), table(spark, source_dir, "benchmark"))


def near_duplicate_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Groups of near copies among all documents."""
    return near_duplicates(table(spark, source_dir, "documents"))


def language_labels(spark: SparkSession, source_dir: str) -> DataFrame:
    """The language of every document, learned from the documents that are not held out."""
    docs = table(spark, source_dir, "documents")
    found = identify_language(docs, learn_profiles(docs.where(~held_out())))
    return found.select("doc_id", held_out().alias("held_out"), "lang_pred", "score")


def quality_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """A quality score for every document, learned from labels that are not held out."""
    docs = table(spark, source_dir, "documents")
    model = learn_quality(docs, table(spark, source_dir, "labels").where(~held_out()))
    return score_quality(docs.select("doc_id", "text"), model).select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= KEEP_FROM).cast("int").alias("predicted")
    )


def nearest_vectors(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ten nearest vectors of every hundredth vector."""
    return nearest_neighbours(table(spark, source_dir, "embeddings"), "vec_id % 100 = 0")


def similar_fingerprints(spark: SparkSession, source_dir: str) -> DataFrame:
    """Groups of documents with similar fingerprints."""
    return fingerprint_groups(table(spark, source_dir, "documents"))

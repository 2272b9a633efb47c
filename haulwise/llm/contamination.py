"""Finding benchmark passages inside documents.

A benchmark item is compared with windows of the text that have as many words as the
item.  Windows and items get a 64-bit SimHash of their words.  The bits are cut into one
block more than two fingerprints may differ in, so that any pair within the radius has an
equal block, and windows and items only meet where a block is the same.  Pairs within
the radius are then measured exactly, on their five-word shingles.

A window that is similar enough shares shingles with its item, so windows are only laid
where a text holds a shingle of some item, at the place that the shingle has in it.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from haulwise.llm.tables import broadcast_if_small, stored

WIDTH, RADIUS = 5, 22


def _words(text: Column) -> Column:
    """Lower-case words of a text; null for a text without words."""
    trimmed = F.btrim(F.lower(text), F.lit(" \t\n\x0b\x0c\r"))
    return F.when(trimmed != "", F.split(trimmed, r"[\x20\x09-\x0D]+"))


def _shingle_at(words: str, at: str) -> Column:
    """Hash of the run of words that starts at an index; shorter than five words only in a short text."""
    return F.expr(f"xxhash64({', '.join(f'get({words}, {at} + {k})' for k in range(WIDTH))})")


def _starts(size: Column) -> Column:
    return F.sequence(F.lit(0), F.greatest(size - WIDTH, F.lit(0)))


def _blocks(fingerprint: str) -> Column:
    """The number and value of each block of a fingerprint's bits."""
    ends = [64 * k // (RADIUS + 1) for k in range(RADIUS + 2)]
    values = (
        F.shiftrightunsigned(fingerprint, a).bitwiseAND((1 << b - a) - 1) + (k << 8) for k, (a, b) in enumerate(zip(ends, ends[1:]))
    )
    return F.array(*values)


def _fingerprints(pieces: DataFrame, key: list[str]) -> DataFrame:
    """SimHash of the ``words`` of each piece: a bit is set where most words have it set."""
    rows = pieces.select(*key, F.explode("words").alias("word")).select(*key, F.xxhash64("word").alias("h"))
    votes = rows.groupBy(*key).agg(
        F.count("*").alias("n"), *(F.sum(F.expr(f"shiftrightunsigned(h, {b}) & 1")).alias(f"v{b}") for b in range(64))
    )
    bits = (
        F.when(F.col(f"v{b}") * 2 > F.col("n"), F.lit(1 << b if b < 63 else -(1 << 63))).otherwise(F.lit(0).cast("long"))
        for b in range(64)
    )
    return votes.select(*key, reduce(Column.bitwiseOR, bits).alias("fingerprint"))


def _runs(words: Column) -> Column:
    """The five-word shingles of a list of words, repeats included."""
    return F.transform(_starts(F.size(words)), lambda k: F.array_join(F.slice(words, k + 1, WIDTH), " "))


def find_benchmark_passages(
    docs: DataFrame,
    benchmark: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    item_column: str = "item_id",
    item_text_column: str = "text",
    percent: int = 75,
) -> DataFrame:
    """Benchmark items that occur in documents.

    Returns one row per document and item: ``doc_id``, ``item_id``, ``similarity`` (shared
    shingles by all shingles of window and item, each weighted by how often it occurs)
    and ``first_word``, the place of the best window.  Pairs under ``percent`` hundredths
    are left out.

    Null and wordless texts, and rows without an id, match nothing; an item shorter than
    five words is one shingle and matches where a text has these words in a row.  Repeated rows
    give one result.  An empty table on either side gives an empty result, and other
    columns are ignored.
    """
    items = stored(
        benchmark.select(F.col(item_column).alias("item_id"), _words(F.col(item_text_column)).alias("words"))
        .where("item_id is not null and size(words) > 0")
        .withColumn("size", F.size("words"))
        .distinct(),
        "benchmark-items",
    )
    anchors = stored(
        items.select("size", "words", F.explode(_starts(F.col("size"))).alias("at"))
        .select("size", "at", _shingle_at("words", "at").alias("shingle"))
        .distinct(),
        "benchmark-shingles",
    )
    texts = docs.select(F.col(id_column).alias("doc_id"), _words(F.col(text_column)).alias("words")).where(
        "doc_id is not null and size(words) > 0"
    )
    # Runs of five words, and shorter ones where items are as short.
    short = [r.size for r in items.select("size").where(F.col("size") < WIDTH).distinct().collect()]
    places = texts.select("doc_id", "words", F.size("words").alias("length"))
    runs = places.select("*", F.explode(_starts(F.col("length"))).alias("place")).select(
        "doc_id", "length", "place", _shingle_at("words", "place").alias("shingle")
    )
    for width in short:
        run = F.expr(f"xxhash64({', '.join(f'get(words, place + {k})' for k in range(width))})")
        shorter = places.where(f"length >= {width}").select("*", F.explode(F.sequence(F.lit(0), F.col("length") - width)).alias("place"))
        runs = runs.union(shorter.select("doc_id", "length", "place", run.alias("shingle")))
    hits = runs.join(broadcast_if_small(anchors), "shingle")
    starts = stored(
        hits.select(
            "doc_id", "size", F.greatest(F.lit(0), F.least(F.col("place") - F.col("at"), F.col("length") - F.col("size"))).alias("start")
        ).distinct(),
        "windows",
    )
    laid = starts.groupBy("doc_id").agg(F.collect_list(F.struct("start", "size")).alias("windows"))
    laid = stored(laid, "windows-of-documents")
    windows = stored(
        texts.join(broadcast_if_small(laid), "doc_id")
        .select("doc_id", "words", F.explode("windows").alias("w"))
        .select("doc_id", "w.start", "w.size", F.expr("slice(words, w.start + 1, w.size)").alias("words"))
        .dropDuplicates(["doc_id", "start", "size", "words"])
        .withColumn("window", F.xxhash64("words")),
        "window-words",
    )
    contents = windows.select("window", "size", "words").dropDuplicates(["window", "size"])
    ours = stored(_fingerprints(contents, ["window", "size"]), "window-fingerprints")
    ours = ours.withColumn("block", F.explode(_blocks("fingerprint")))
    theirs = stored(_fingerprints(items, ["item_id", "size"]), "benchmark-fingerprints")
    theirs = theirs.withColumnRenamed("fingerprint", "item_fingerprint").withColumn("block", F.explode(_blocks("item_fingerprint")))
    near = stored(
        ours.join(theirs, ["size", "block"])
        .where(F.bit_count(F.col("fingerprint").bitwiseXOR(F.col("item_fingerprint"))) <= RADIUS)
        .select("window", "size", "item_id")
        .distinct(),
        "near-windows",
    )
    sides = (
        near.join(side, key).select("window", "size", "item_id", F.explode(_runs(F.col("words"))).alias("run"), *marks)
        for side, key, marks in (
            (contents, ["window", "size"], (F.lit(1).alias("a"), F.lit(0).alias("b"))),
            (items, ["item_id", "size"], (F.lit(0).alias("a"), F.lit(1).alias("b"))),
        )
    )
    pair = ["window", "size", "item_id"]
    similar = (
        reduce(DataFrame.union, sides)
        .groupBy(*pair, "run")
        .agg(F.sum("a").alias("a"), F.sum("b").alias("b"))
        .groupBy(*pair)
        .agg(F.sum(F.least("a", "b")).alias("shared"), F.sum(F.greatest("a", "b")).alias("all"))
        .where(F.col("shared") * 100 >= F.col("all") * percent)
        .select(*pair, (F.col("shared") / F.col("all")).alias("similarity"))
    )
    best = F.max(F.struct("similarity", (-F.col("start")).alias("back")))
    return (
        windows.select("doc_id", "start", "size", "window")
        .join(similar, ["window", "size"])
        .groupBy("doc_id", "item_id")
        .agg(best.alias("best"))
        .select("doc_id", "item_id", "best.similarity", (-F.col("best.back")).alias("first_word"))
    )

"""Dropping lines that a site repeats on many of its pages."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from haulwise.llm.tables import BROADCAST_ROWS, broadcast_if_small, stored

#: A line on more than this part of a host's pages is boilerplate, once it is on this many pages.
#: Many site-wide lines are on a few pages in a thousand only: those of one section, author or licence.
MOST_SHARE, FEWEST_PAGES = 0.001, 5
#: A page is taken for a near copy when more than this part of it stands on other pages too.
COPIED_SHARE = 0.5


def _lines(text: Column) -> Column:
    return F.split(F.coalesce(text, F.lit("")), "\n")


def _key(line: Column) -> Column:
    """Hash of a line without surrounding blanks; null for a blank line."""
    return F.when(F.trim(line) != "", F.xxhash64(F.trim(line)))


def _weight(line: Column) -> Column:
    """Five-word shingles inside a line, which is what near copies have in common."""
    return F.greatest(F.regexp_count(line, F.lit(r"\S+")) - 4, F.lit(0))


def boilerplate_lines(docs: DataFrame, text: str, host: str, share: float, fewest: int) -> DataFrame:
    """The boilerplate lines of every host, as hashes: ``host``, ``boilerplate``.

    Pages with the same text count once, and so do near copies: pages that consist of
    repeated lines for more than :data:`COPIED_SHARE` and begin, in order of the lines'
    hashes, with the same one.  So a page that is copied many times does not turn its own
    lines into boilerplate.  A host has at most (lines per page / ``share``) boilerplate
    lines, whatever its size.
    """
    lines = F.transform(_lines(F.col(text)), lambda x: F.struct(_key(x).alias("line"), _weight(x).alias("weight")))
    pages = (
        docs.select(
            F.col(host).cast("string").alias("host"),
            F.xxhash64(text).alias("page"),
            F.array_distinct(F.filter(lines, lambda x: x.line.isNotNull())).alias("lines"),
        )
        .groupBy("host", "page")
        .agg(F.any_value("lines").alias("lines"))
    )
    pages = stored(pages, "page-lines")
    totals = pages.groupBy("host").agg(F.count("*").alias("pages"))
    each = pages.select("host", "page", F.explode("lines").alias("x"), "lines").select(
        "host", "page", "x.*", F.aggregate("lines.weight", F.lit(0), lambda a, w: a + w).alias("whole")
    )

    def frequent(counts: DataFrame, totals: DataFrame) -> DataFrame:
        return (
            counts.where(F.col("n") >= fewest)
            .join(totals.withColumnRenamed("host", "of"), F.col("host").eqNullSafe(F.col("of")))
            .where(F.col("n") > share * F.col("pages"))
            .select("host", "line")
        )

    repeated = stored(frequent(each.groupBy("host", "line").agg(F.count("*").alias("n")), totals), "repeated-lines")
    repeated = broadcast_if_small(repeated.select(F.col("host").alias("of"), F.col("line").alias("repeated")))
    found = stored(
        each.join(repeated, F.col("host").eqNullSafe(F.col("of")) & (F.col("line") == F.col("repeated"))).select(
            "host", "page", "line", "weight", "whole"
        ),
        "lines-of-pages",
    )
    copied = F.sum("weight") > COPIED_SHARE * F.first("whole")
    marked = stored(found.groupBy("host", "page").agg(copied.alias("copied"), F.min("line").alias("first")), "copied-pages")
    one = F.when(F.col("copied"), F.col("first")).otherwise(F.col("page"))
    marked = marked.select(F.col("host").alias("of"), F.col("page").alias("own"), "copied", one.alias("group"))
    fewer = marked.where("copied").groupBy("of").agg((F.count("*") - F.count_distinct("group")).alias("spare"))
    once = totals.join(fewer, F.col("host").eqNullSafe(F.col("of")), "left").select(
        "host", (F.col("pages") - F.coalesce("spare", F.lit(0))).alias("pages")
    )
    counts = (
        found.join(marked, F.col("host").eqNullSafe(F.col("of")) & (F.col("page") == F.col("own")))
        .select("host", "line", "copied", "group")
        .distinct()
        .groupBy("host", "line")
        .agg(F.count("*").alias("n"))
    )
    return frequent(counts, once).groupBy("host").agg(F.collect_list("line").alias("boilerplate"))


def drop_boilerplate(
    docs: DataFrame,
    text_column: str = "text",
    host_column: str = "source",
    share: float = MOST_SHARE,
    fewest: int = FEWEST_PAGES,
    count_column: str = "dropped_lines",
) -> DataFrame:
    """Remove boilerplate lines from every text and count them in ``count_column``.

    All rows and columns stay; only ``text_column`` changes (a column that is called
    ``count_column`` already is replaced).  Blank lines are never boilerplate.  A null
    text stays null, and a null host is a host of its own.  Repeated rows are treated
    alike, and an empty table gives an empty result.
    """
    found = stored(boilerplate_lines(docs, text_column, host_column, share, fewest), "boilerplate")
    found = found.select(F.col("host").alias("__host"), F.col("boilerplate").alias("__boilerplate"))
    if (found.agg(F.sum(F.size("__boilerplate"))).first()[0] or 0) <= BROADCAST_ROWS:
        found = F.broadcast(found)
    host, text = F.col(f"d.`{host_column}`").cast("string"), F.col(f"d.`{text_column}`")
    lines = _lines(text)
    own = F.array_intersect(F.transform(lines, _key), F.col("__boilerplate"))
    joined = docs.alias("d").join(found, host.eqNullSafe(F.col("__host")), "left").withColumn("__own", own)
    # Naming __own twice keeps it out of the filter, which would compute it anew for every line.
    changed = F.size("__own") > 0
    kept = F.when(changed, F.filter(lines, lambda x: ~F.coalesce(F.array_contains("__own", _key(x)), F.lit(False))))
    columns = [
        F.when(changed, F.array_join("__kept", "\n")).otherwise(text).alias(c) if c == text_column else F.col(f"d.`{c}`")
        for c in docs.columns
        if c != count_column
    ]
    dropped = F.when(changed, F.size(lines) - F.size("__kept")).otherwise(0).cast("long")
    return joined.withColumn("__kept", kept).select(*columns, dropped.alias(count_column))

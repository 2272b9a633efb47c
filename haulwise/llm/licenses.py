"""Recognising licence texts by a digest of their normal form."""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from haulwise.llm.license_texts import FOUNDATION_ADDRESSES, LICENSES, NOTICES
from haulwise.llm.tables import broadcast_if_small

#: Spellings that count as one, applied to lower-case text.
SAME_SPELLING = [
    (r"licence", "license"),
    (r"sub-license", "sublicense"),
    (r"non-infringement", "noninfringement"),
    (r"copyright\s+(holder|owner)", "copyright holder"),
    (r"https:", "http:"),
]
#: What follows "copyright" or "(c)" where a line of a licence's own wording happens to start with it.
_WORDING = (
    r"notice|holder|owner|licen|law|statement|permission|disclaimer|interest|treat|doctrine|line|like|resulting|also"
    r"|those|if|patent|protection|convention|including|in the|then|more considerations|(and|or|on|of|are)\b|the (software|library|program)"
)
_CLAUSE = r"you must|under |representations|the (?!\w+ (authors?|contributors?)\b)"
#: What may stand between words of a line, in any script.
_MARK = r"[^\p{L}\p{N}\n]"
#: Lines that name who holds the rights, not what they grant.
_RIGHTS_LINE = (
    rf"(?m)^(?:(?!\(c\)|©){_MARK})*+"
    rf"(copyright\b(?!{_MARK}+({_WORDING})|{_MARK}*$)|\(c\) (?!\s*({_CLAUSE}))|©|all rights reserved).*$"
)


#: The bundled licences all grant a licence or a permission, so only texts and lines with one of these are normalised.
MARKERS = ("licen", "permi")


def _may_grant(text: Column) -> Column:
    return F.contains(F.lower(text), F.lit(MARKERS[0])) | F.contains(F.lower(text), F.lit(MARKERS[1]))


def _any_text(text: Column) -> Column:
    return F.lit(True)


def normal_form(text: Column) -> Column:
    """Lower-case words of a text without punctuation and copyright lines, in one spelling."""
    out = F.regexp_replace(F.lower(text), _RIGHTS_LINE, "")
    for spelled, one in SAME_SPELLING:
        out = F.regexp_replace(out, spelled, one)
    return F.trim(F.regexp_replace(out, r"[^\p{L}\p{N}]+", " "))


def _copies(text: str) -> set[str]:
    """A licence as it is passed on: with each address, and with or without the advice after its terms."""
    terms, end, _ = text.partition("END OF TERMS AND CONDITIONS")
    address = r"51\s+Franklin\s+St(reet)?,\s+Fifth\s+Floor,\s+Boston,?\s+MA\s+02110-1301,?\s+USA"
    return {re.sub(address, a, t) for t in (text, terms, terms + end) for a in FOUNDATION_ADDRESSES}


def known_licenses(spark: SparkSession) -> DataFrame:
    """The bundled licence texts and notices: ``license``, ``scope`` (``text`` or ``line``), ``text``."""
    rows = [(name, "text", copy) for name, text in LICENSES.items() for copy in sorted(_copies(text))]
    rows += [(name, "line", line) for name, lines in NOTICES.items() for line in lines]
    return spark.createDataFrame(rows, "license string, scope string, text string")


def find_licenses(docs: DataFrame, known: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Documents that are a known licence, or have a line that is a known notice.

    ``known`` has ``license``, ``scope`` and ``text``.  With scope ``text`` a whole
    document has to equal the licence, with scope ``line`` one whole line of it, both in
    :func:`normal_form`.  Returns each ``doc_id``, ``license`` and ``scope`` once.

    Null texts and texts of which the normal form is empty match nothing.  Repeated rows
    give one result, an empty table on either side gives an empty result, and other
    columns are ignored.  Where a known text has none of :data:`MARKERS`, all documents
    are normalised instead of those that have one.
    """
    forms = known.select("license", "scope", normal_form(F.col("text")).alias("form")).where("form != ''")
    may_match = _may_grant if forms.where(~_may_grant(F.col("form"))).isEmpty() else _any_text
    digests = forms.select("license", "scope", F.sha2("form", 256).alias("digest")).distinct()
    text = F.col(text_column)
    whole = F.array(F.struct(F.lit("text").alias("scope"), text.alias("part")))
    lines = F.transform(F.filter(F.split(text, "\n"), may_match), lambda x: F.struct(F.lit("line").alias("scope"), x.alias("part")))
    parts = docs.where(may_match(text)).select(F.col(id_column).alias("doc_id"), F.explode(F.concat(whole, lines)).alias("p"))
    return (
        parts.select("doc_id", "p.scope", normal_form(F.col("p.part")).alias("form"))
        .where("form != ''")
        .select("doc_id", "scope", F.sha2("form", 256).alias("digest"))
        .join(broadcast_if_small(digests), ["scope", "digest"])
        .select("doc_id", "license", "scope")
        .distinct()
    )

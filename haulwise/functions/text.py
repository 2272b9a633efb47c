"""Text cleaning expressions: white space, accents, headers, vehicle keys, order classes.

All functions take and return ``Column`` objects built from native Spark
expressions, so they run inside whole-stage code generation on the executors.
"""

from __future__ import annotations

import sys
import unicodedata
from functools import lru_cache

from pyspark.sql import Column
from pyspark.sql import functions as F


def _as_col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


@lru_cache(maxsize=1)
def whitespace_class() -> str:
    """Java regex character class of every character Python treats as white space.

    Spark's ``trim`` only removes ASCII spaces and Java's ``\\s`` is ASCII-only,
    while raw cells carry tabs, no-break spaces and other Unicode blanks.  The
    class is generated from ``str.isspace`` so both sides agree on the set.
    """
    codes = [c for c in range(sys.maxunicode + 1) if chr(c).isspace()]
    return "[" + "".join(f"\\x{{{c:X}}}" for c in codes) + "]"


@lru_cache(maxsize=1)
def _folded_characters() -> dict[str, str]:
    """Every combining mark (category Mn) and every character that canonical
    decomposition (NFD) changes, with its decomposition minus combining marks."""
    folded = {}
    for ch in map(chr, range(sys.maxunicode + 1)):
        decomposed = unicodedata.normalize("NFD", ch)
        if decomposed != ch or unicodedata.category(ch) == "Mn":
            folded[ch] = "".join(x for x in decomposed if unicodedata.category(x) != "Mn")
    return folded


def _translation(pairs: dict[str, str]) -> tuple[str, str]:
    """(from, to) strings for ``translate``, which deletes characters that map to nothing."""
    ordered = sorted(pairs, key=lambda ch: not pairs[ch])
    return "".join(ordered), "".join(pairs[ch] for ch in ordered)


@lru_cache(maxsize=1)
def _accent_table() -> tuple[str, str]:
    """``translate`` strings for the characters that fold to one character or none."""
    return _translation({ch: to for ch, to in _folded_characters().items() if len(to) < 2})


@lru_cache(maxsize=1)
def _compound_tables() -> list[tuple[str, str]]:
    """``translate`` strings for characters that fold to several (Hangul
    syllables, some Indic vowel signs): one pair for each place in the result."""
    compound = {ch: to for ch, to in _folded_characters().items() if len(to) > 1}
    places = range(max(map(len, compound.values())))
    return [_translation({ch: to[i : i + 1] for ch, to in compound.items()}) for i in places]


@lru_cache(maxsize=1)
def _whitespace_chars() -> list[str]:
    return [chr(c) for c in range(sys.maxunicode + 1) if chr(c).isspace()]


def unicode_trim(c: Column | str) -> Column:
    """Remove leading and trailing Unicode white space.

    Only texts whose first or last character is white space run the regular
    expression; the others pass through unchanged.
    """
    c = _as_col(c)
    ws = whitespace_class()
    chars = _whitespace_chars()
    edge = F.substring(c, 1, 1).isin(*chars) | F.substring(c, -1, 1).isin(*chars)
    return F.when(edge, F.regexp_replace(c, f"^{ws}+|{ws}+$", "")).otherwise(c)


def strip_accents(c: Column | str) -> Column:
    """Decompose (NFD) and drop combining marks: ``Año`` -> ``Ano``.

    Case, spacing and punctuation are kept.  Null stays null.
    """
    return _split_compounds(_fold_accents(c))


def _fold_accents(c: Column | str) -> Column:
    """:func:`strip_accents` for all but compound characters, inside generated code."""
    src, dst = _accent_table()
    return F.translate(_as_col(c), src, dst)


def _split_compounds(c: Column) -> Column:
    """Decompose compound characters; texts without any pass through unchanged."""
    tables = _compound_tables()
    compounds = tables[0][0]

    def parts(ch: Column) -> Column:
        return F.when(F.translate(ch, compounds, "") == "", F.concat(*[F.translate(ch, *t) for t in tables])).otherwise(ch)

    characters = F.regexp_extract_all(c, F.lit("(?s)."), 0)
    return F.when(F.translate(c, compounds, "") != c, F.array_join(F.transform(characters, parts), "")).otherwise(c)


def normalize_header(c: Column | str) -> Column:
    """Header text to a column name.

    Strip accents, trim, lower-case, turn each white-space run into ``_`` and
    delete everything outside ``[a-z0-9_]``: ``Peso Neto (t)`` -> ``peso_neto_t``.
    """
    ws = whitespace_class()
    s = F.lower(unicode_trim(_fold_accents(c)))  # compound characters are deleted below
    s = F.regexp_replace(s, f"{ws}+", "_")
    return F.regexp_replace(s, "[^a-z0-9_]", "")


def with_equipment_key(df, raw: str, out: str = "equipo"):
    """Add the canonical vehicle key of column ``raw``, which joins weighings and orders, as ``out``.

    Strip accents, upper-case and trim; tokens are maximal runs of ``[A-Z0-9]``.
    The key is the longest token (the first among equals) when it has three or
    more characters, otherwise all tokens joined.  Text with no token becomes
    itself minus white space, ``_`` and ``-``.  Null becomes the empty string.
    ``TM-101`` -> ``101``, ``T-01`` -> ``T01``, ``Tractomula 10234`` -> ``TRACTOMULA``.

    The cleaned text, its tokens and the longest token are each computed in
    their own projection.  The longest-token search is a higher-order function
    evaluated outside generated code; staging keeps the text cleaning inside
    whole-stage code generation and evaluates every step once per row
    (Catalyst does not merge projections that would repeat such work).
    """
    text, tokens, longest = f"__{out}_text", f"__{out}_tokens", f"__{out}_longest"
    staged = (
        df.withColumn(text, unicode_trim(F.upper(_fold_accents(F.col(raw)))))
        .withColumn(tokens, F.regexp_extract_all(F.col(text), F.lit("[A-Z0-9]+"), 0))
        .withColumns(
            {
                longest: _longest_token(F.col(tokens)),
                text: F.when(F.size(tokens) == 0, _split_compounds(F.col(text))),  # used for keys without a token
            }
        )
    )
    key = (
        F.when(F.col(raw).isNull(), F.lit(""))
        .when(F.size(tokens) == 0, F.regexp_replace(F.col(text), f"{whitespace_class()}|[_-]", ""))
        .when(F.length(longest) >= 3, F.col(longest))
        .otherwise(F.array_join(tokens, ""))
    )
    return staged.withColumn(out, key).drop(text, tokens, longest)


def _longest_token(tokens: Column) -> Column:
    """The first longest element of an array of strings ('' when empty)."""
    return F.aggregate(tokens, F.lit(""), lambda acc, x: F.when(F.length(x) > F.length(acc), x).otherwise(acc))


def normalize_order_class(c: Column | str) -> Column:
    """Upper-case and trim an order class; inner spaces stay (``PMM 1`` != ``PMM1``)."""
    return unicode_trim(F.upper(_as_col(c)))

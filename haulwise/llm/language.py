"""Language identification by comparing rank orders of character n-grams.

A language's profile is its most frequent n-grams in order; a text gets the language
whose profile its own most frequent n-grams are least out of place in.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: N-grams in a profile.  N-grams have one to three letters, so that one packs into a long.
PROFILE = 400
#: Texts are counted in runs of about this many characters.
SLICE = 1 << 20
UNKNOWN = "und"


def letter_table() -> np.ndarray:
    """For every code point, whether it is a letter."""
    return np.fromiter((chr(c).isalpha() for c in range(0x110000)), dtype=bool, count=0x110000)


def ngrams(text: str, letters: np.ndarray) -> np.ndarray:
    """Packed n-grams of a text's words, each word with a blank on either side; none without letters."""
    codes = np.frombuffer(text.lower().encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
    codes = np.concatenate([[0], np.where(letters[codes], codes, 0), [0]]).astype(np.int64)
    codes = codes[np.concatenate([[True], (codes[1:] != 0) | (codes[:-1] != 0)])]
    two = codes[:-1] << 21 | codes[1:]
    three = two[:-1] << 21 | codes[2:]
    return np.concatenate([codes[codes > 0], two[two > 0], three[codes[1:-1] > 0]])


def _counted(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    keys, at = np.unique(keys, return_inverse=True)
    return keys, np.bincount(at, weights=counts, minlength=len(keys)).astype(np.int64)


def _count_by_language(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    letters = letter_table()
    totals: dict[str, tuple[np.ndarray, np.ndarray]] = {}

    def add(lang: str, texts: list[str]) -> None:
        keys, counts = np.unique(ngrams("\n".join(texts), letters), return_counts=True)
        if lang in totals:
            old = totals[lang]
            keys, counts = _counted(np.concatenate([old[0], keys]), np.concatenate([old[1], counts]))
        totals[lang] = keys, counts

    waiting: dict[str, list[str]] = {}
    size: dict[str, int] = {}
    for batch in batches:
        for lang, text in zip(batch["lang"], batch["text"]):
            lang, text = lang.as_py(), text.as_py()
            waiting.setdefault(lang, []).append(text)
            size[lang] = size.get(lang, 0) + len(text)
            if size[lang] >= SLICE:
                add(lang, waiting.pop(lang))
                size[lang] = 0
    for lang, texts in waiting.items():
        add(lang, texts)
    for lang, (keys, counts) in totals.items():
        yield pa.record_batch(
            [pa.array([lang] * len(keys), pa.string()), pa.array(keys), pa.array(counts)], names=["lang", "ngram", "n"]
        )


def learn_profiles(docs: DataFrame, text_column: str = "text", lang_column: str = "lang") -> dict[str, list[int]]:
    """The most frequent n-grams of every language, counted over all rows that have a text and a language.

    What reaches the driver is ``PROFILE`` n-grams for each language code.
    """
    order = Window.partitionBy("lang").orderBy(F.desc("n"), "ngram")
    rows = (
        docs.select(F.col(lang_column).alias("lang"), F.col(text_column).alias("text"))
        .where("lang is not null and text is not null")
        .mapInArrow(_count_by_language, "lang string, ngram bigint, n bigint")
        .groupBy("lang", "ngram")
        .agg(F.sum("n").alias("n"))
        .withColumn("place", F.row_number().over(order))
        .where(F.col("place") <= PROFILE)
        .collect()
    )
    profiles: dict[str, list[int]] = {}
    for r in sorted(rows, key=lambda r: (r.lang, r.place)):
        profiles.setdefault(r.lang, []).append(r.ngram)
    return profiles


def _identifier(profiles: dict[str, list[int]]):
    def identify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        letters, langs = letter_table(), sorted(profiles)
        known = np.unique(np.concatenate([np.array(profiles[x], np.int64) for x in langs] or [np.zeros(0, np.int64)]))
        places = np.full((len(langs), len(known) + 1), -1, dtype=np.int64)
        for k, lang in enumerate(langs):
            places[k, np.searchsorted(known, profiles[lang])] = np.arange(len(profiles[lang]))
        for batch in batches:
            names, scores = [], []
            for value in batch["text"]:
                keys, counts = np.unique(ngrams(value.as_py() or "", letters), return_counts=True)
                if not len(keys) or not langs:
                    names.append(UNKNOWN)
                    scores.append(0.0)
                    continue
                top = keys[np.lexsort((keys, -counts))[:PROFILE]]
                at = np.searchsorted(known, top)
                at = np.where(known[np.minimum(at, len(known) - 1)] == top, at, len(known))
                found = places[:, at]
                apart = np.where(found < 0, PROFILE, np.abs(found - np.arange(len(top)))).sum(axis=1)
                best = int(apart.argmin())
                names.append(langs[best])
                scores.append(float(1 - apart[best] / (PROFILE * len(top))))
            yield pa.record_batch(
                [*(batch[c] for c in batch.schema.names if c != "text"), pa.array(names, pa.string()), pa.array(scores, pa.float64())],
                names=[*(c for c in batch.schema.names if c != "text"), "lang_pred", "score"],
            )

    return identify


def identify_language(
    docs: DataFrame, profiles: dict[str, list[int]], id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """The language of every whole text: ``doc_id``, ``lang_pred`` and ``score`` (0 to 1, higher is surer).

    A null text, a text without letters, and any text when there are no profiles get
    ``und`` with score 0.  Equal distances go to the language code that sorts first.
    Repeated rows repeat their result, other columns are ignored, and an empty table
    gives an empty result.
    """
    return docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text")).mapInArrow(
        _identifier(profiles), "doc_id bigint, lang_pred string, score double"
    )

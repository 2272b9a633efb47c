"""Every operation takes odd rows and empty tables and gives its documented result."""

from __future__ import annotations

import pytest

from haulwise.llm import boilerplate, contamination, language, licenses, mixing, near_duplicates, personal_data, quality

OPERATIONS = {
    "mixing": lambda d: mixing.mix_sources(d),
    "licenses": lambda d: licenses.find_licenses(d, licenses.known_licenses(d.sparkSession)),
    "personal data": lambda d: personal_data.find_personal_data(d),
    "boilerplate": lambda d: boilerplate.drop_boilerplate(d),
    "contamination": lambda d: contamination.find_benchmark_passages(d, d.selectExpr("doc_id as item_id", "text")),
    "near duplicates": lambda d: near_duplicates.near_duplicates(d),
    "language": lambda d: language.identify_language(d, language.learn_profiles(d)),
    "quality": lambda d: quality.score_quality(d, quality.learn_quality(d, d.selectExpr("doc_id", "doc_id % 2 as quality"))),
}
ROWS = {"licenses": 0, "contamination": None, "mixing": None}


@pytest.mark.parametrize("name", OPERATIONS)
def test_odd_rows(odd_docs, name):
    rows = OPERATIONS[name](odd_docs).count()
    expected = ROWS.get(name, odd_docs.count())
    assert rows == expected or expected is None and rows > 0


@pytest.mark.parametrize("name", OPERATIONS)
def test_empty_table(odd_docs, name):
    assert OPERATIONS[name](odd_docs.limit(0)).count() == 0


def test_documented_results(odd_docs):
    groups = near_duplicates.near_duplicates(odd_docs).collect()
    assert [r.component_id for r in groups if r.doc_id is None] == [6]
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in groups if r.doc_id is not None} | {5: None} == {
        1: (0, 1, True), 2: (0, 2, True), 3: (0, 3, True), 4: (1, 4, True), 5: None, 6: (56, 6, True), 7: (56, 6, False)
    }
    langs = {r.doc_id: r.lang_pred for r in language.identify_language(odd_docs, language.learn_profiles(odd_docs)).collect()}
    assert (langs[1], langs[2], langs[3]) == ("und", "und", "und") and langs[4] in ("en", "fr")

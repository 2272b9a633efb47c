"""The stages of the corpus pipeline, each on small made-up documents with odd rows among them."""

from __future__ import annotations

import pytest

import corpus_pipeline as pipeline

ITEM = "which of these rivers runs north through the old harbour town before it meets the sea"


@pytest.fixture(scope="module")
def folder(spark, odd_docs, tmp_path_factory):
    """A folder with the tables that the stages look things up in."""
    home = str(tmp_path_factory.mktemp("corpus"))
    odd_docs.write.parquet(f"{home}/documents.parquet")
    spark.createDataFrame([(5, 1), (4, 0), (6, 1), (99, 0), (None, 1)], "doc_id long, quality int").write.parquet(
        f"{home}/labels.parquet"
    )
    spark.createDataFrame([(1, ITEM), (2, None), (3, "")], "item_id long, text string").write.parquet(
        f"{home}/benchmark.parquet"
    )
    return home


def ids(rows) -> list:
    return sorted((r.doc_id for r in rows.collect()), key=lambda x: (x is None, x))


@pytest.mark.parametrize("name, stage", pipeline.STAGES)
def test_stages_take_odd_rows_and_empty_tables(spark, odd_docs, folder, name, stage):
    kept = stage(spark, odd_docs, folder)
    assert set(odd_docs.columns) <= set(kept.columns)
    if name != pipeline.STAGES[-1][0]:
        assert kept.columns == odd_docs.columns
    assert set(ids(kept)) <= set(ids(odd_docs)) and 5 in ids(kept)
    assert stage(spark, odd_docs.limit(0), folder).count() == 0


def test_one_copy_of_a_group_stays_whole(spark, odd_docs, folder):
    kept = pipeline.keep_one_of_each_group(spark, odd_docs, folder).collect()
    assert len([r for r in kept if r.text and len(r.text.split()) == 60]) == 1
    assert {1, 2, 3, 4, 5} <= {r.doc_id for r in kept}


def test_only_documents_with_a_benchmark_item_go(spark, folder, words):
    texts = [" ".join(words(k, 80)) for k in range(4)]
    texts[2] = f"{texts[2]} {ITEM} {texts[3]}"
    docs = spark.createDataFrame(list(enumerate([*texts, None])), "doc_id long, text string")
    assert ids(pipeline.drop_benchmark_leaks(spark, docs, folder)) == [0, 1, 3, 4]


def test_repeated_lines_go_and_their_documents_stay(spark, folder, words):
    pages = [(k, "site", "\n".join([" ".join(words(k, 40)), "subscribe to our letter", " ".join(words(k + 50, 40))])) for k in range(20)]
    docs = spark.createDataFrame(pages, "doc_id long, source string, text string").selectExpr("*", "0L as n_chars")
    kept = {r.doc_id: r for r in pipeline.drop_repeated_lines(spark, docs, folder).collect()}
    assert {k: r.text for k, r in kept.items()} == {k: t.replace("subscribe to our letter\n", "") for k, _, t in pages}
    assert all(r.n_chars == len(r.text) for r in kept.values())


def test_whole_pipeline(spark, folder):
    rows = pipeline.run(spark, folder)
    assert rows.count() > 0 and {"doc_id", "text", "repeat", "block", "position"} <= set(rows.columns)

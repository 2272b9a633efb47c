"""The manifest against a tree built from one list."""

from __future__ import annotations

from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from haulwise.llm import manifest as M


def digest(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def levels(nodes: list[str]) -> list[list[str]]:
    found = [nodes]
    while len(nodes) > 1:
        nodes = [digest("".join(nodes[k : k + 8])) for k in range(0, len(nodes), 8)]
        found.append(nodes)
    return found


def test_row_digest(spark):
    row = spark.createDataFrame([(7, None, "año")], "a long, b string, c string").select(M.row_digest("a", "b", "c"))
    assert row.first()[0] == digest("1:7-4:año")


@pytest.mark.parametrize("superblock_levels", [1, 2, 4])
def test_trees_of_many_sizes(spark, monkeypatch, superblock_levels):
    """Trees that need one to four rounds of superblocks, ragged ends and a null tree."""
    monkeypatch.setattr(M, "LEVELS", superblock_levels)
    monkeypatch.setattr(M, "SUPERBLOCK", 8**superblock_levels)
    sizes = {None: 1, "": 9, "de": 64, "en": 649, "z": 65, "ñ": 8}
    rows = [(k * 10 + i, tree, f"{tree} {k}") for i, (tree, n) in enumerate(sizes.items()) for k in range(n)]
    docs = spark.createDataFrame(rows, "doc_id long, lang string, text string").repartition(5)
    found = M.merkle_manifest(docs, ["doc_id", "text"]).collect()
    trees = {
        tree: levels([digest(f"{len(str(i))}:{i}{len(text.encode())}:{text}") for i, t, text in sorted(rows, key=lambda r: r[0]) if t == tree])
        for tree in sizes
    }
    root = levels([tree[-1][0] for tree in trees.values()])[-1][0]
    assert sorted(r.leaf for r in found) == sorted(leaf for tree in trees.values() for leaf in tree[0])
    assert {r.root for r in found} == {root}
    assert {r.subroot for r in found} == {tree[-1][0] for tree in trees.values()}
    assert all(r.folded_root == root == M.fold(r.leaf, r.proof) for r in found)


def test_an_altered_row_leads_elsewhere(odd_docs):
    columns = ["doc_id", "source", "lang", "text"]
    altered = F.when(F.col("doc_id") == 4, "other word").otherwise(F.col("text"))
    found = M.merkle_manifest(odd_docs, columns, presented=M.row_digest("doc_id", "source", "lang", altered)).collect()
    assert len(found) == odd_docs.count()
    assert [r.doc_id for r in found if r.folded_root != r.root] == [4]


def test_no_documents(odd_docs):
    assert M.merkle_manifest(odd_docs.limit(0), ["doc_id", "text"]).collect() == []

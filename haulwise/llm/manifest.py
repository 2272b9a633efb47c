"""A Merkle manifest of a dataset: one digest for all rows and a proof for each.

Every row has a digest.  Within a tree (one for each language, say) the rows stand in
order of their ids, and every FAN nodes in a row give one node of the next level, until
one is left; the trees' last nodes give the root in the same way.  A row's proof holds
the digests beside its path to the root: whoever has the row and its proof can compute
the root without the other rows.

The rows of a tree are cut into superblocks whose ends are borders of nodes on every
level within.  A superblock is reduced in one group, and the few nodes that are left go
through the same steps.  On the way back each superblock is grouped together with the
proof of its last node, which completes the proofs of its rows.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator, Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from haulwise.llm.tables import broadcast_if_small, stored

#: Nodes that give one node of the next level, and levels within a superblock.
FAN, LEVELS = 8, 4
SUPERBLOCK = FAN**LEVELS
#: Between the levels of a proof, and between the nodes before and after the path.
LEVEL_END, OWN = "/", "."

_POSITION_BITS = 33  # monotonically_increasing_id keeps the row's place in its partition in the low 33 bits


def row_digest(*columns: str | Column) -> Column:
    """SHA-256 of the columns of a row: ``-`` for a null, else the value's length in bytes, ``:`` and the value."""
    texts = [(F.col(c) if isinstance(c, str) else c).cast("string") for c in columns]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(t), F.lit(":"), t), F.lit("-")) for t in texts)), 256)


def _digest(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def fold(leaf: str, proof: str) -> str:
    """The root that a row's digest and its proof lead to."""
    for level in proof.split(LEVEL_END)[:-1]:
        leaf = _digest(level.replace(OWN, leaf))
    return leaf


def _levels(nodes: Sequence[str], whole: bool) -> Iterator[list[str]]:
    """The nodes of a superblock and of each level above them.

    A superblock that is a whole tree ends as soon as one node is left; one of several has all its levels.
    """
    nodes = list(nodes)
    yield nodes
    for _ in range(LEVELS):
        if whole and len(nodes) == 1:
            return
        nodes = [_digest("".join(nodes[k : k + FAN])) for k in range(0, len(nodes), FAN)]
        yield nodes


def _last_node(block: pd.DataFrame) -> pd.DataFrame:
    first, size = block["position"].min(), block["size"].iloc[0]
    *_, last = _levels(block.sort_values("position")["node"], whole=size <= SUPERBLOCK)
    return pd.DataFrame(
        {
            "tree": block["tree"].iloc[:1],
            "size": -(-size // SUPERBLOCK),
            "position": first // SUPERBLOCK,
            "node": last,
        }
    )


def _with_proofs(block: pd.DataFrame, outer: pd.DataFrame) -> pd.DataFrame:
    """Proofs of a superblock's nodes, continued by the proof of its last node, and where presented digests lead."""
    block = block.sort_values("position")
    beside = []
    for nodes in _levels(block["node"], whole=block["size"].iloc[0] <= SUPERBLOCK):
        runs = [nodes[k : k + FAN] for k in range(0, len(nodes), FAN)]
        beside.append(["".join(run[:k]) + OWN + "".join(run[k + 1 :]) + LEVEL_END for run in runs for k in range(len(run))])
    beside[-1] = [outer["proof"].iloc[0]]
    proofs = ["".join(level[k // FAN**i] for i, level in enumerate(beside)) for k in range(len(block))]
    block = block.assign(proof=proofs, subroot=outer["subroot"].iloc[0], root=outer["root"].iloc[0])
    if "presented" in block:
        block["folded_root"] = [fold(leaf, proof) for leaf, proof in zip(block["presented"], proofs)]
    return block


def _prove(nodes: DataFrame, largest: int, finish: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Add ``proof``, ``subroot`` and ``root`` to nodes with ``tree, size, position, node``.

    ``largest`` is the size of the largest tree, and ``finish`` adds the three columns
    once every tree has one node left.
    """
    if largest == 1:
        return finish(nodes)
    superblock = F.floor(F.col("position") / SUPERBLOCK)
    heads = stored(
        nodes.select("tree", "size", "position", "node")
        .groupBy("tree", superblock)
        .applyInPandas(_last_node, "tree string, size long, position long, node string"),
        "last-nodes",
    )
    outer = _prove(heads, -(-largest // SUPERBLOCK), finish).select("tree", "position", "proof", "subroot", "root")
    added = ["proof", "subroot", "root"] + ["folded_root"] * ("presented" in nodes.columns)
    schema = ", ".join([f"{f.name} {f.dataType.simpleString()}" for f in nodes.schema] + [f"{c} string" for c in added])
    return (
        nodes.groupBy("tree", superblock)
        .cogroup(outer.groupBy("tree", F.col("position")))
        .applyInPandas(_with_proofs, schema)
    )


def _placed(rows: DataFrame, *order: str) -> DataFrame:
    """Add each row's ``position`` in its tree, in the given order, and the tree's ``size``.

    A tree of any size is spread over range partitions; only the number of its rows in
    each partition is added up.
    """
    ranged = stored(
        rows.repartitionByRange("tree", *order)
        .sortWithinPartitions("tree", *order)
        .withColumn("row", F.monotonically_increasing_id())
        .withColumn("part", F.shiftright("row", _POSITION_BITS)),
        "rows-in-order",
    )
    earlier = Window.partitionBy("tree").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    spans = (
        ranged.groupBy("tree", "part")
        .agg(F.min("row").alias("first"), F.count("*").alias("rows"))
        .withColumn("before", F.coalesce(F.sum("rows").over(earlier), F.lit(0)))
        .withColumn("size", F.sum("rows").over(Window.partitionBy("tree")))
        .select("tree", "part", "first", "before", "size")
    )
    return (
        ranged.join(broadcast_if_small(stored(spans, "spans")), ["tree", "part"])
        .withColumn("position", F.col("before") + F.col("row") - F.col("first"))
        .drop("part", "row", "first", "before")
    )


def _largest(nodes: DataFrame) -> int:
    return nodes.agg(F.max("size")).first()[0] or 1


def _one_root(subroots: DataFrame) -> DataFrame:
    """Proofs that lead from the last node of every tree to the root."""
    own = subroots.select(F.lit("").alias("tree"), F.col("tree").alias("name"), "node")
    trees = _placed(own, "name")
    proven = _prove(
        trees, _largest(trees), lambda last: last.withColumns({"proof": F.lit(""), "subroot": F.col("node"), "root": F.col("node")})
    )
    found = proven.select(F.col("name").alias("tree"), F.col("node").alias("subroot"), "proof", "root")
    return subroots.join(found, "tree")


def merkle_manifest(
    docs: DataFrame,
    columns: Sequence[str] = ("doc_id", "source", "lang", "n_chars", "text"),
    tree_column: str = "lang",
    id_column: str = "doc_id",
    presented: Column | None = None,
) -> DataFrame:
    """Root of a dataset and the proof of every row.

    Returns one row per input row: ``doc_id``, ``leaf`` (digest of ``columns``),
    ``subroot`` (last node of the row's tree), ``root``, ``proof`` (see :func:`fold`) and
    ``folded_root``, where the ``presented`` digest leads with that proof: to the root
    only if it is the digest of the row (which it is by default).

    Nulls in any column have a digest of their own; a null tree comes first, and rows
    without an id come first in their tree.  Rows with equal ids stand in order of their
    digests.  Texts of any length are only read to make their digest.  An empty table
    gives an empty result, and columns other than those named are ignored.
    """
    leaf = row_digest(*columns)
    tree = F.col(tree_column).cast("string")
    leaves = stored(
        docs.select(
            F.col(id_column).alias("doc_id"),
            F.coalesce(F.concat(F.lit("="), tree), F.lit("")).alias("tree"),
            leaf.alias("node"),
            (leaf if presented is None else presented).alias("presented"),
        ),
        "leaves",
    )
    nodes = stored(_placed(leaves, "doc_id", "node"), "placed-leaves")
    # A lone leaf is its tree's last node; it is cogrouped with its proof all the same.
    proven = _prove(nodes, max(2, _largest(nodes)), _one_root)
    return proven.select("doc_id", F.col("node").alias("leaf"), "subroot", "root", "proof", "folded_root")

"""Approximate nearest neighbours by an adaptive scan of dimensions.

Vectors are dealt into lists around centres.  A query visits the lists nearest to it.
There, all vectors are rotated at random and read in blocks of dimensions: after each
block a test on the distance so far drops the candidates that are almost surely further
away than the neighbours known already.  What remains is measured on the original
vectors.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from haulwise.llm.tables import stored

#: Numbers in the sample that centres are fitted to, at most (rows times dimensions).
SAMPLE_VALUES = 1_000_000
MOST_LISTS = 1024
#: Vectors that are scanned together, on average at most; longer lists are cut by a hash of the id.
BLOCK_ROWS = 4096
#: Dimensions read between two tests, and how many deviations a partial distance may be off.
STEP, DEVIATIONS = 16, 2.1
#: Squared distances under this part of a query's squared length may be rounding errors of the rotation.
ROUNDING = 1e-18
#: Share of the sample's true neighbours that the visited lists must hold.
SAMPLE_RECALL = 0.98


def _squares(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.maximum((a**2).sum(1)[:, None] + (b**2).sum(1)[None, :] - 2 * a @ b.T, 0)


def fit_centres(sample: np.ndarray, lists: int, rounds: int = 8) -> np.ndarray:
    """Centres of ``lists`` groups of vectors (k-means)."""
    centres = sample[np.random.default_rng(3).choice(len(sample), lists, replace=False)]
    for _ in range(rounds):
        near = _squares(sample, centres).argmin(axis=1)
        sums = np.zeros_like(centres)
        np.add.at(sums, near, sample)
        size = np.bincount(near, minlength=lists)
        centres = np.where(size[:, None] > 0, sums / np.maximum(size, 1)[:, None], centres)
    return centres


def lists_to_visit(sample: np.ndarray, centres: np.ndarray, k: int) -> int:
    """How many lists hold ``SAMPLE_RECALL`` of the true neighbours of vectors in the sample."""
    queries = np.arange(min(300, len(sample)))
    apart = _squares(sample[queries], sample)
    apart[queries, queries] = np.inf
    true = np.argsort(apart, axis=1)[:, : min(k, len(sample) - 1)]
    order = np.argsort(_squares(sample[queries], centres), axis=1).argsort(axis=1)
    home = _squares(sample, centres).argmin(axis=1)
    ranks = np.take_along_axis(order, home[true], axis=1)
    return int(np.quantile(ranks, SAMPLE_RECALL)) + 1 if ranks.size else len(centres)


def rotation(dimensions: int) -> np.ndarray:
    """A fixed random rotation."""
    return np.linalg.qr(np.random.default_rng(dimensions).normal(size=(dimensions, dimensions)))[0]


def scan(query: np.ndarray, columns: np.ndarray, k: int) -> np.ndarray:
    """Rows that may be among the ``k`` nearest to ``query``; ``columns`` holds one dimension per row."""
    dims, n = columns.shape
    if n <= k:
        return np.arange(n)
    first = ((columns[:, : 4 * k] - query[:, None]) ** 2).sum(axis=0)
    bound, slack = np.partition(first, k - 1)[k - 1], ROUNDING * (query**2).sum()
    alive, part = np.arange(n), np.zeros(n)
    for d in range(0, dims, STEP):
        end = min(dims, d + STEP)
        block = columns[d:end] if len(alive) == n else columns[d:end, alive]
        part = part + ((block - query[d:end, None]) ** 2).sum(axis=0)
        limit = bound * end / dims * (1 + DEVIATIONS / np.sqrt(end)) ** 2 if end < dims else bound * (1 + 1e-9)
        keep = part <= limit + slack
        alive, part = alive[keep], part[keep]
    if len(alive) > k:
        alive = alive[part <= np.partition(part, k - 1)[k - 1] * (1 + 1e-9) + slack]
    return alive


def _matrix(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    values = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return values.reshape(len(column), -1)


def _placer(centres: np.ndarray, visits: int, sizes: np.ndarray | None, k: int):
    """Gives each vector its nearest list, or (with list ``sizes``) all lists that it has to visit."""

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            apart = _squares(_matrix(batch["vector"]), centres)
            if sizes is None:
                places = [[int(x)] for x in apart.argmin(axis=1)]
            else:
                order = np.argsort(apart, axis=1)
                enough = (np.cumsum(sizes[order], axis=1) <= k).sum(axis=1) + 1
                places = [o[: max(visits, e)].tolist() for o, e in zip(order, enough)]
            yield pa.record_batch(
                [batch["id"], batch["vector"], pa.array(places, pa.list_(pa.int32()))], names=["id", "vector", "lists"]
            )

    return place


def _searcher(k: int):
    def search(candidates: pa.Table, queries: pa.Table) -> pa.Table:
        asked, ids, found, scores = [], [], [], []
        if candidates.num_rows and queries.num_rows:
            vectors, own = _matrix(candidates["vector"]), candidates["id"].to_numpy()
            turn = rotation(vectors.shape[1])
            columns = np.ascontiguousarray((vectors @ turn).T)
            wanted = _matrix(queries["vector"])
            for id_, query, turned in zip(queries["id"].to_pylist(), wanted, wanted @ turn):
                near = scan(turned, columns, k + 1)
                near = near[own[near] != id_]
                exact = np.sqrt(((vectors[near] - query) ** 2).sum(axis=1))
                best = np.lexsort((own[near], exact))[:k]
                asked += [id_] * len(best)
                found.append(own[near][best])
                scores.append(exact[best])
        ids = np.concatenate(found) if found else np.zeros(0, np.int64)
        return pa.table(
            {
                "query_id": pa.array(asked, pa.int64()),
                "vec_id": pa.array(ids, pa.int64()),
                "score": pa.array(np.concatenate(scores) if scores else np.zeros(0), pa.float64()),
            }
        )

    return search


def nearest_neighbours(
    vectors: DataFrame, is_query: str, k: int = 10, id_column: str = "vec_id", vector_column: str = "embedding"
) -> DataFrame:
    """The ``k`` nearest other rows of every row for which the SQL condition ``is_query`` holds.

    Returns ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``, the Euclidean
    distance in double precision; equal distances go to the smaller id.  Rows without an
    id, and vectors that are null, zero, of another length than most, or hold null or
    non-finite numbers take no part.  Repeated rows count once.  With fewer than ``k``
    other rows all are returned; an empty table gives an empty result.
    """
    result = "query_id bigint, vec_id bigint, score double"
    number = "x is not null and not isnan(x) and abs(x) < double('infinity')"
    usable = vectors.select(
        F.col(id_column).cast("long").alias("id"),
        F.col(vector_column).cast("array<double>").alias("vector"),
        F.expr(is_query).alias("asks"),
    ).where(f"id is not null and forall(vector, x -> {number}) and exists(vector, x -> x != 0)")
    lengths = usable.groupBy(F.size("vector").alias("d")).agg(F.count("*").alias("n")).orderBy(F.desc("n"), "d").first()
    dims, rows = (lengths.d, lengths.n) if lengths else (1, 0)
    usable = usable.where(F.size("vector") == dims).dropDuplicates(["id"])
    sample = _matrix(
        usable.select("id", "vector").orderBy(F.xxhash64("id"), "id").limit(max(100, SAMPLE_VALUES // dims)).toArrow()["vector"]
    ) if rows else np.ones((1, dims))
    lists = int(max(1, min(MOST_LISTS, len(sample) // 16, rows**0.5)))
    centres = fit_centres(sample, lists)
    visits = lists_to_visit(sample, centres, k)
    placed_schema = "id bigint, vector array<double>, lists array<int>"
    placed = stored(
        usable.mapInArrow(_placer(centres, visits, None, k), placed_schema).selectExpr("lists[0] as list", "id", "vector"),
        "vector-lists",
    )
    sizes = np.zeros(lists, dtype=np.int64)
    for r in placed.groupBy("list").count().collect():
        sizes[r["list"]] = r["count"]
    blocks = F.element_at(F.lit([int(-(-s // BLOCK_ROWS)) or 1 for s in sizes]), F.col("list") + 1)
    candidates = placed.withColumn("block", F.pmod(F.xxhash64("id"), blocks).cast("int"))
    queries = (
        usable.where("asks")
        .mapInArrow(_placer(centres, visits, sizes, k), placed_schema)
        .select("id", "vector", F.explode("lists").alias("list"))
        .withColumn("block", F.explode(F.sequence(F.lit(0), blocks - 1)))
    )
    order = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return (
        candidates.groupBy("list", "block")
        .cogroup(queries.groupBy("list", "block"))
        .applyInArrow(_searcher(k), result)
        .withColumn("rank", F.row_number().over(order))
        .where(F.col("rank") <= k)
        .select("query_id", "rank", "vec_id", "score")
    )

"""Grouping near copies by SimHash fingerprints with a Gray-order hierarchical index.

A fingerprint bit is set where more than half of a text's shingle hashes have it set, so
similar texts differ in few bits.  Fingerprints within the radius agree in at least one of
RADIUS + 1 runs of bits, and the value of a run says where two of them meet.

There they are sorted by Gray rank, which puts fingerprints with many common bits side by
side.  Neighbours form nodes, nodes form larger nodes, and each keeps the bits that all
its fingerprints share.  Two nodes whose shared bits already differ too often are left
aside with everything below them.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from haulwise.operators.components import connected_components
from haulwise.llm.tables import stored

#: Words in a shingle and seed of its hash.
WIDTH, SEED = 3, 42
#: Fingerprints that differ in at most this many bits are linked.
RADIUS = 3
#: Fingerprints below a node, from the largest nodes to single fingerprints.
LEVELS = (512, 64, 8, 1)
#: A text is read in pieces of about this many bytes, and this many pairs are compared at once.
PIECE_BYTES, PAIRS_AT_ONCE = 1 << 20, 1 << 20

_BLANK = re.compile(rb"[ \t-\r]")


def _words(text: bytes) -> Iterator[list[bytes]]:
    start = 0
    while start < len(text):
        blank = _BLANK.search(text, start + PIECE_BYTES)
        end = blank.start() if blank else len(text)
        yield text[start:end].split()
        start = end


def simhash(text: bytes | None, width: int = WIDTH, seed: int = SEED) -> int:
    """Fingerprint of a UTF-8 text; 0 for a null text and one without words.

    A to Z count as a to z, and words end at spaces and the control characters tab to
    carriage return.  Every run of ``width`` words is a shingle, repeats included; a
    shorter text is one shingle.
    """
    digest = partial(xxhash.xxh64_digest, seed=seed)
    counts, total, words = np.zeros(64, np.int64), 0, []
    for piece in _words((text or b"").lower()):
        words = words[max(0, len(words) - width + 1) :] + piece
        shingles = map(b" ".join, zip(*(words[k:] for k in range(width))))
        hashes = np.frombuffer(b"".join(map(digest, shingles)), np.uint8).reshape(-1, 8)
        for k in range(0, len(hashes), 1 << 16):
            counts += np.unpackbits(hashes[k : k + (1 << 16)], axis=1).sum(axis=0, dtype=np.int64)
        total += len(hashes)
    if not total:
        return int.from_bytes(digest(b" ".join(words)), "big") if words else 0
    return int.from_bytes(np.packbits(2 * counts > total).tobytes(), "big")


def gray_rank(prints: np.ndarray) -> np.ndarray:
    """Place of each 64-bit value in the order in which neighbours differ in one bit."""
    rank = prints.copy()
    for shift in (1, 2, 4, 8, 16, 32):
        rank ^= rank >> np.uint64(shift)
    return rank


def _fingerprints(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = batch["text"].cast(pa.large_binary())
        prints = np.array([simhash(text.as_py()) for text in texts], np.uint64)
        yield pa.record_batch(
            [batch["id"], pa.array(prints.view(np.int64)), pa.array(gray_rank(prints).view(np.int64))],
            names=["id", "fingerprint", "rank"],
        )


def _cut(starts: np.ndarray, values: np.ndarray) -> pa.Array:
    """The bytes of ``values`` between successive starts, as binary values."""
    offsets = np.append(starts, len(values)).astype(np.int32) * 8
    return pa.Array.from_buffers(pa.binary(), len(starts), [None, pa.py_buffer(offsets), pa.py_buffer(values.tobytes())])


def _nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Largest nodes of rows sorted by place and Gray rank."""
    for batch in batches:
        if not batch.num_rows:
            continue
        place, prints, ids = (batch[c].to_numpy(zero_copy_only=False) for c in ("place", "fingerprint", "id"))
        here = np.arange(len(place))
        begins = np.flatnonzero(np.append(True, place[1:] != place[:-1]))
        starts = np.flatnonzero((here - begins[np.searchsorted(begins, here, "right") - 1]) % LEVELS[0] == 0)
        common, some = np.bitwise_and.reduceat(prints, starts), np.bitwise_or.reduceat(prints, starts)
        columns = [place[starts], prints[starts], common, ~(common ^ some)]
        yield pa.record_batch(
            [*map(pa.array, columns), _cut(starts, prints), _cut(starts, ids)],
            names=["place", "first", "pattern", "shared", "prints", "ids"],
        )


class _Index:
    """The nodes below some largest nodes, whose fingerprints stand one after another."""

    def __init__(self, prints: np.ndarray, sizes: np.ndarray) -> None:
        ends = np.cumsum(sizes)
        own_place = np.arange(len(prints)) - np.repeat(ends - sizes, sizes)
        self.levels = []
        for width in LEVELS:
            starts = np.flatnonzero(own_place % width == 0)
            common, some = np.bitwise_and.reduceat(prints, starts), np.bitwise_or.reduceat(prints, starts)
            self.levels.append((np.append(starts, len(prints)), common, ~(common ^ some)))

    def near_pairs(self, a: np.ndarray, b: np.ndarray, level: int = 0) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Places of fingerprints within the radius below the pairs of nodes ``a``, ``b`` of a level."""
        if level == len(LEVELS) - 1:
            yield a[a != b], b[a != b]
            return
        bounds = self.levels[level][0]
        below, pattern, shared = self.levels[level + 1]
        first, last = np.searchsorted(below, bounds[:-1]), np.searchsorted(below, bounds[1:])
        width_b = (last - first)[b]
        pairs = (last - first)[a] * width_b
        before = np.cumsum(pairs) - pairs
        begin = 0
        while begin < len(a):
            end = max(begin + 1, int(np.searchsorted(before, before[begin] + PAIRS_AT_ONCE)))
            owner = np.repeat(np.arange(begin, end), pairs[begin:end])
            k = np.arange(len(owner)) - (before[owner] - before[begin])
            i, j = first[a[owner]] + k // width_b[owner], first[b[owner]] + k % width_b[owner]
            differing = np.bitwise_count((pattern[i] ^ pattern[j]) & shared[i] & shared[j])
            near = (differing <= RADIUS) & (i <= j)
            yield from self.near_pairs(i[near], j[near], level + 1)
            begin = end


def _join_groups(groups: np.ndarray, i: np.ndarray, j: np.ndarray) -> None:
    """Give the members ``i`` and ``j`` of each pair one group: the smaller of theirs, for all members alike."""
    while True:
        a, b = groups[i], groups[j]
        apart = a != b
        if not apart.any():
            return
        np.minimum.at(groups, np.maximum(a, b)[apart], np.minimum(a, b)[apart])
        while (groups[groups] != groups).any():
            groups[:] = groups[groups]


def _links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links that connect what is near within each pair of largest nodes (or within one, where the other is null)."""

    def values(batch: pa.RecordBatch, name: str) -> list[np.ndarray]:
        return [np.frombuffer(x or b"", np.int64) for side in "ab" for x in batch[name + side].to_pylist()]

    for batch in batches:
        for k in range(0, batch.num_rows, 1024):
            part = batch.slice(k, 1024)
            prints = values(part, "prints_")
            sizes = np.array([len(x) for x in prints])
            index = _Index(np.concatenate(prints).view(np.uint64), sizes)
            ids = np.concatenate(values(part, "ids_"))
            node = np.cumsum(sizes > 0) - 1
            a, b = node[: part.num_rows], node[part.num_rows :]
            groups = np.arange(len(ids))
            for i, j in index.near_pairs(a, np.where(sizes[part.num_rows :] > 0, b, a)):
                _join_groups(groups, i, j)
            linked = np.flatnonzero(groups != np.arange(len(ids)))
            yield pa.record_batch([pa.array(ids[linked]), pa.array(ids[groups[linked]])], names=["a", "b"])


def _near_links(prints: DataFrame) -> DataFrame:
    """Links ``a``, ``b`` between the ids of fingerprints within the radius, enough to connect each group."""
    runs, bits = RADIUS + 1, 64 // (RADIUS + 1)
    places = [
        (F.shiftrightunsigned("fingerprint", bits * run).bitwiseAND((1 << bits) - 1) + (run << bits)).alias("place")
        for run in range(runs)
    ]
    nodes = stored(
        prints.select("id", "fingerprint", "rank", F.explode(F.array(*places)).alias("place"))
        .repartitionByRange("place", "rank")
        .sortWithinPartitions("place", "rank")
        .mapInArrow(_nodes, "place long, first long, pattern long, shared long, prints binary, ids binary"),
        "gray-nodes",
    )
    heads = nodes.select("place", "first", "pattern", "shared")
    a, b = heads.alias("a"), heads.alias("b")
    differing = F.bit_count(
        F.col("a.pattern").bitwiseXOR(F.col("b.pattern")).bitwiseAND(F.col("a.shared")).bitwiseAND(F.col("b.shared"))
    )
    pairs = a.join(b, (F.col("a.place") == F.col("b.place")) & (F.col("a.first") < F.col("b.first")) & (differing <= RADIUS))

    def side(name: str) -> DataFrame:
        return nodes.select(
            "place", F.col("first").alias(name), F.col("prints").alias(f"prints_{name}"), F.col("ids").alias(f"ids_{name}")
        )

    across = (
        pairs.select("a.place", F.col("a.first").alias("a"), F.col("b.first").alias("b"))
        .join(side("a"), ["place", "a"])
        .join(side("b"), ["place", "b"])
        .select("prints_a", "ids_a", "prints_b", "ids_b")
    )
    none = F.lit(None).cast("binary")
    within = side("a").where(F.length("ids_a") > 8).select("prints_a", "ids_a", none.alias("prints_b"), none.alias("ids_b"))
    return within.union(across).mapInArrow(_links, "a long, b long")


def fingerprint_groups(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Group documents whose SimHash fingerprints differ in at most RADIUS bits.

    Returns one row per input row: ``doc_id``, ``fingerprint`` (16 hexadecimal digits) and
    ``component_id``, the smallest id that links lead to.

    Null, empty and wordless texts have fingerprint zero, which is linked like any other.
    Repeated rows fall into one group, and a text of any length is read whole, in pieces.
    A row without an id gets the group of its fingerprint, or null where no row with an id
    has it.  An empty table gives an empty result, and other columns are ignored.
    """
    texts = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    rows = stored(texts.mapInArrow(_fingerprints, "id long, fingerprint long, rank long"), "fingerprints")
    prints = stored(rows.where("id is not null").groupBy("fingerprint", "rank").agg(F.min("id").alias("id")), "prints-once")
    components = connected_components(stored(_near_links(prints), "near-prints"))
    groups = prints.join(components, "id", "left").select("fingerprint", F.coalesce("component", "id").alias("component_id"))
    return rows.join(groups, "fingerprint", "left").select(
        F.col("id").alias("doc_id"), F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"
    )

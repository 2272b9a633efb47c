"""Grouping near copies of documents with SetSketch registers.

A register keeps the smallest of many exponentially distributed hash values of a
text's shingles, rounded down on a logarithmic scale and cut at both ends.  Registers
of two sets merge by taking the larger value, and two sets agree in a register about
as often as their Jaccard similarity.  Texts that agree in a whole band of registers
are candidates; the likelihood of the registers of a pair gives a first estimate, and
the full shingle sets decide.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from haulwise.operators.components import connected_components
from haulwise.llm.shingles import TextHasher
from haulwise.llm.tables import broadcast_if_small, stored

#: Registers are dealt into BANDS bands of BAND registers.  A pair at similarity 0.75
#: misses all bands with probability (1 - 0.75**5)**40, about 2 in 100,000.
BANDS, BAND = 40, 5
REGISTERS = BANDS * BAND
#: Logarithm base, rate and largest register value of the sketch.
BASE, RATE, TOP = 1.001, 20.0, 2**16 - 2
#: Pairs whose estimate is this far below the threshold (about five deviations) are not verified.
SLACK = 0.15
#: Shingles that one block of a large group holds at most, on average.
BLOCK_SHINGLES = 500_000

_FACTORS = np.random.default_rng(7).integers(0, 2**32, REGISTERS, dtype=np.uint32) | np.uint32(1)


def registers(shingles: np.ndarray) -> np.ndarray:
    """SetSketch registers of a set of shingle hashes; all zero for an empty set."""
    if not len(shingles):
        return np.zeros(REGISTERS, dtype=np.uint16)
    low = np.full(REGISTERS, 2**32 - 1, dtype=np.uint32)
    keys = (shingles >> np.uint64(32)).astype(np.uint32)
    for k in range(0, len(keys), 1024):
        np.minimum(low, (_FACTORS[:, None] * keys[None, k : k + 1024]).min(axis=1), out=low)
    smallest = -np.log1p(-(low + 0.5) / 2**32) / RATE
    return np.clip(np.floor(1 - np.log(smallest) / np.log(BASE)), 0, TOP + 1).astype(np.uint16)


def merge_registers(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Registers of the union of two sets."""
    return np.maximum(a, b)


def estimate_similarity(a: np.ndarray, b: np.ndarray, size_a: np.ndarray, size_b: np.ndarray) -> np.ndarray:
    """Most likely Jaccard similarity of pairs of sets, given their registers and sizes.

    ``a`` and ``b`` hold one row of registers per pair.  The likelihood of how many
    registers are larger on either side or equal is maximised over a grid.
    """
    u = size_a / (size_a + size_b)
    v = 1 - u
    more, less = (a > b).sum(axis=1), (a < b).sum(axis=1)
    same = a.shape[1] - more - less
    grid = np.linspace(0, 1, 201)[None, :] * np.minimum(u / v, v / u)[:, None]

    def larger(x: np.ndarray) -> np.ndarray:
        return -np.log1p(-np.clip(x, 0, 1) * (BASE - 1) / BASE) / np.log(BASE)

    p, q = larger(u[:, None] - v[:, None] * grid), larger(v[:, None] - u[:, None] * grid)
    floor = 1e-12
    fit = (
        more[:, None] * np.log(np.maximum(p, floor))
        + less[:, None] * np.log(np.maximum(q, floor))
        + same[:, None] * np.log(np.maximum(1 - p - q, floor))
    )
    return np.take_along_axis(grid, fit.argmax(axis=1)[:, None], axis=1)[:, 0]


def _sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    hasher = TextHasher()
    for batch in batches:
        sizes, first, second, sketches = [], [], [], []
        for s in hasher.shingles(batch["text"]):
            sizes.append(len(s))
            first.append(int(np.bitwise_xor.reduce(s)) if len(s) else 0)
            second.append(int((s * (s | np.uint64(1))).sum(dtype=np.uint64)))
            sketches.append(registers(s).tobytes())
        yield pa.record_batch(
            [
                batch["id"],
                pa.array(sizes, pa.int64()),
                pa.array(np.array(first, np.uint64).view(np.int64)),
                pa.array(np.array(second, np.uint64).view(np.int64)),
                pa.array(sketches, pa.binary()),
            ],
            names=["id", "n", "h1", "h2", "registers"],
        )


def _full_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    hasher = TextHasher()
    for batch in batches:
        sets = list(hasher.shingles(batch["text"]))
        yield pa.record_batch(
            [
                batch["id"],
                pa.array([registers(s).tobytes() for s in sets], pa.binary()),
                pa.array([s.tobytes() for s in sets], pa.binary()),
            ],
            names=["id", "registers", "shingles"],
        )


def _verifier(percent: int):
    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            a, b = (np.stack([np.frombuffer(x, np.uint16) for x in batch[c].to_pylist()]) for c in ("ra", "rb"))
            sa, sb = ([np.frombuffer(x, np.uint64) for x in batch[c].to_pylist()] for c in ("sa", "sb"))
            na, nb = np.array([len(x) for x in sa]), np.array([len(x) for x in sb])
            near = estimate_similarity(a, b, na, nb) >= percent / 100 - SLACK
            for k in np.flatnonzero(near):
                shared = len(np.intersect1d(sa[k], sb[k], assume_unique=True))
                near[k] = 100 * shared >= percent * (na[k] + nb[k] - shared)
            yield pa.record_batch([batch["a"], batch["b"]], names=["a", "b"]).filter(pa.array(near))

    return verify


def _links_of_block(rows: list[tuple], percent: int) -> Iterator[tuple[int, int]]:
    """Links from the stray texts of a block to members of other components, one for each component."""
    strays = [r for r in rows if r[0]]
    members = [r for r in rows if not r[0]]
    if not strays or not members:
        return
    sizes = np.array([len(r[3]) for r in members])
    parts = np.array([r[2] for r in members])
    values = np.concatenate([r[3] for r in members])
    order = np.argsort(values, kind="stable")
    values, owners = values[order], np.repeat(np.arange(len(members)), sizes)[order]
    for _, id_, part, own in strays:
        lo, hi = np.searchsorted(values, own, "left"), np.searchsorted(values, own, "right")
        runs = hi - lo
        at = np.repeat(lo - np.cumsum(runs) + runs, runs) + np.arange(runs.sum())
        shared = np.bincount(owners[at], minlength=len(members))
        linked = np.flatnonzero((100 * shared >= percent * (len(own) + sizes - shared)) & (parts != part))
        for k in linked[np.unique(parts[linked], return_index=True)[1]]:
            yield id_, members[k][1]


def _block_linker(percent: int):
    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, rows = None, []

        def found(rows: list[tuple]) -> pa.RecordBatch:
            pairs = list(_links_of_block(rows, percent))
            return pa.record_batch(
                [pa.array([p[k] for p in pairs], pa.int64()) for k in (0, 1)], names=["a", "b"]
            )

        for batch in batches:
            columns = [batch[c].to_pylist() for c in ("key", "stray_block", "block", "stray", "id", "component", "shingles")]
            for key, sb, mb, stray, id_, part, shingles in zip(*columns):
                if (key, sb, mb) != block:
                    if rows:
                        yield found(rows)
                    block, rows = (key, sb, mb), []
                rows.append((stray, id_, part, np.frombuffer(shingles, np.uint64)))
        if rows:
            yield found(rows)

    return link


def _remaining_links(shared: DataFrame, components: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links between texts that share a band but lie in different components so far.

    In each band value, the component with most texts is at home and all others are
    strays.  Every stray is compared with every text of another component.  Large
    groups are cut into blocks by a hash of the id, so that no task holds more than
    two blocks at a time; pairs are counted in place and never written out.
    """
    placed = shared.join(components, "id", "left").select(
        "key", "id", "n", F.coalesce("component", "id").alias("component")
    )
    parts = placed.groupBy("key", "component").agg(F.count("*").alias("texts"), F.sum("n").alias("n"))
    groups = (
        parts.groupBy("key")
        .agg(
            F.count("*").alias("parts"),
            F.max_by("component", F.struct("texts", "component")).alias("home"),
            F.max_by("n", F.struct("texts", "component")).alias("home_n"),
            F.sum("n").alias("n_all"),
        )
        .where("parts > 1")
        .select(
            "key",
            "home",
            F.ceil(F.col("n_all") / BLOCK_SHINGLES).cast("int").alias("blocks"),
            F.ceil((F.col("n_all") - F.col("home_n") + 1) / BLOCK_SHINGLES).cast("int").alias("stray_blocks"),
        )
    )
    rows = placed.join(groups, "key").withColumn("away", F.col("component") != F.col("home"))
    own_block = F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int")
    own_stray_block = F.pmod(F.xxhash64("id"), F.col("stray_blocks")).cast("int")
    as_member = rows.select(
        "key",
        F.explode(F.sequence(F.lit(0), F.col("stray_blocks") - 1)).alias("stray_block"),
        own_block.alias("block"),
        F.lit(False).alias("stray"),
        "id",
        "component",
    )
    as_stray = rows.where("away").select(
        "key",
        own_stray_block.alias("stray_block"),
        F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block"),
        F.lit(True).alias("stray"),
        "id",
        "component",
    )
    return (
        as_member.union(as_stray)
        .join(sets.select("id", "shingles"), "id")
        .repartition("key", "stray_block", "block")
        .sortWithinPartitions("key", "stray_block", "block")
        .mapInArrow(_block_linker(percent), "a bigint, b bigint")
    )


def near_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", percent: int = 75) -> DataFrame:
    """Group documents whose five-word shingle sets are similar.

    Two documents are linked when their sets share at least ``percent`` hundredths of
    their union; groups are what links connect.  Returns one row per input row:
    ``doc_id``, ``n_shingles``, ``component_id`` (smallest id of the group) and
    ``kept`` (whether the row is that document).

    Null, empty and wordless texts have no shingles and stay alone.  Repeated rows fall
    into one group.  A row without an id gets the group of its text and is never kept;
    its group is null where no text like it has an id.  An empty table gives an empty
    result, and columns other than the two named are ignored.
    """
    texts = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    rows = stored(texts.mapInArrow(_sketch, "id bigint, n bigint, h1 bigint, h2 bigint, registers binary"), "sketches")
    same_set = ["h1", "h2", "n"]
    classes = stored(
        rows.where("n > 0 and id is not null")
        .groupBy(*same_set)
        .agg(F.min("id").alias("id"), F.any_value("registers").alias("registers")),
        "sets-once",
    )
    width = 2 * BAND
    bands = classes.select("id", "n", "registers", F.explode(F.sequence(F.lit(0), F.lit(BANDS - 1))).alias("band")).select(
        F.xxhash64("band", F.expr(f"substring(registers, band * {width} + 1, {width})")).alias("key"), "id", "n"
    )
    leaders = bands.groupBy("key").agg(F.min("id").alias("leader"), F.count("*").alias("texts")).where("texts > 1")
    shared = stored(bands.join(leaders, "key").select("key", "id", "n", "leader"), "shared-bands")
    wanted = stored(shared.select("id").distinct(), "candidates")
    sets = stored(
        texts.join(broadcast_if_small(wanted), "id").mapInArrow(
            _full_sets, "id bigint, registers binary, shingles binary"
        ),
        "shingle-sets",
    )

    def of(side: str) -> DataFrame:
        return sets.select(
            F.col("id").alias(side), F.col("registers").alias(f"r{side}"), F.col("shingles").alias(f"s{side}")
        )

    pairs = shared.where("id != leader").select(F.col("leader").alias("a"), F.col("id").alias("b")).distinct()
    links = stored(
        pairs.join(of("b"), "b").join(of("a"), "a").mapInArrow(_verifier(percent), "a bigint, b bigint"), "near-links"
    )
    components = connected_components(links)
    more = stored(_remaining_links(shared, components, sets, percent), "near-links")
    if not more.isEmpty():
        components = connected_components(links.union(more))
    groups = classes.join(components, "id", "left").select(*same_set, F.coalesce("component", "id").alias("component"))
    component = F.coalesce("component", "id")
    return rows.join(groups, same_set, "left").select(
        F.col("id").alias("doc_id"),
        F.col("n").alias("n_shingles"),
        component.alias("component_id"),
        F.coalesce(F.col("id") == component, F.lit(False)).alias("kept"),
    )

"""Groups of near copies against all pairs, and the sketch against exact similarity."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
import pytest

from haulwise.llm import near_duplicates as N
from haulwise.llm.shingles import TextHasher


def shingle_set(text: str) -> set:
    """Five-word shingles by plain Python."""
    w = (text or "").lower().split()
    return {tuple(w[k : k + 5]) for k in range(max(1, len(w) - 4))} if w else set()


def brute_force_groups(texts: dict[int, str]) -> dict[int, int]:
    sets = {k: shingle_set(t) for k, t in texts.items()}
    group = {k: k for k in texts}
    changed = True
    links = [(a, b) for a in sets for b in sets if a < b and sets[a] and 4 * len(sets[a] & sets[b]) >= 3 * len(sets[a] | sets[b])]
    while changed:
        changed = False
        for a, b in links:
            low = min(group[a], group[b])
            changed |= group[a] != low or group[b] != low
            group[a] = group[b] = low
    return group


@pytest.fixture(scope="module")
def cloud(words):
    """One text in many versions with ever more words changed, next to unrelated texts."""
    r = random.Random(3)
    base, out = words(10, 120), {}
    for k in range(150):
        w = list(base)
        for _ in range(r.randint(0, 6)):
            w[r.randrange(len(w))] = f"new{r.randrange(10**6)}"
        out[k] = " ".join(w)
    return out | {1000 + k: " ".join(words(100 + k, 40)) for k in range(50)}


@pytest.mark.parametrize("block", [N.BLOCK_SHINGLES, 3000])
def test_groups_equal_all_pairs(spark, cloud, block, monkeypatch):
    monkeypatch.setattr(N, "BLOCK_SHINGLES", block)
    got = N.near_duplicates(spark.createDataFrame(list(cloud.items()), "doc_id long, text string"))
    assert {r.doc_id: r.component_id for r in got.collect()} == brute_force_groups(cloud)


def test_estimate_follows_similarity():
    r = np.random.default_rng(1)
    pool = r.integers(0, 2**63, 4000).astype(np.uint64)
    for shared in (0, 500, 1500, 1900):
        a, b = np.unique(pool[:2000]), np.unique(pool[2000 - shared : 4000 - shared])
        exact = len(np.intersect1d(a, b)) / len(np.union1d(a, b))
        ra, rb = N.registers(a), N.registers(b)
        got = N.estimate_similarity(ra[None], rb[None], np.array([len(a)]), np.array([len(b)]))[0]
        assert abs(got - exact) < 0.12
        assert (N.merge_registers(ra, rb) == N.registers(np.union1d(a, b))).all()


def test_shingles_equal_plain_python():
    texts = ["a b c d e f", "A B c d E F", "x y", None, "", "é b\tc d\x0be f g", " q ", "a b c d e a b c d e a b"]
    got = [set(s.tolist()) for s in TextHasher().shingles(pa.array(texts))]
    plain = [shingle_set(t) for t in texts]
    assert [len(s) for s in got] == [len(s) for s in plain]
    assert all(len(got[i] & got[j]) == len(plain[i] & plain[j]) for i in range(8) for j in range(8))

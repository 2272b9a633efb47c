"""Fingerprint groups against a comparison of all pairs."""

from __future__ import annotations

import random

import numpy as np
import pytest
import xxhash

from haulwise.llm import fingerprints as P


def plain_simhash(text: str) -> int:
    """The fingerprint, one shingle and one bit at a time."""
    words = text.encode().lower().split()
    shingles = [b" ".join(words[k : k + 3]) for k in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, seed=42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def smallest_linked(prints: dict[int, int]) -> dict[int, int]:
    """Smallest id reachable from each id over pairs that differ in at most three bits."""
    found = {}
    for start in sorted(prints):
        waiting = [start] if start not in found else []
        while waiting:
            at = waiting.pop()
            if at not in found:
                found[at] = start
                waiting += [i for i in prints if i not in found and (prints[i] ^ prints[at]).bit_count() <= 3]
    return found


def test_a_text_read_in_pieces_has_the_same_fingerprint(words, monkeypatch):
    texts = ["", " \n", "One", "one two", "one two three", "Año ÑU x " * 3, " a b c d", " ".join(words(3, 700))]
    expected = [plain_simhash(t) for t in texts]
    assert [P.simhash(t.encode()) for t in texts] == expected
    monkeypatch.setattr(P, "PIECE_BYTES", 7)
    assert [P.simhash(t.encode()) for t in texts] == expected
    assert P.simhash(None) == 0


def test_gray_neighbours_differ_in_one_bit():
    prints = np.arange(4096, dtype=np.uint64)
    in_order = prints[np.argsort(P.gray_rank(prints))]
    assert set(np.bitwise_count(in_order[1:] ^ in_order[:-1])) == {1}


@pytest.mark.parametrize("largest_node", [512, 64])
def test_links_connect_what_all_pairs_connect(spark, monkeypatch, largest_node):
    """Crowded values of a run of bits, so that groups span several of the largest nodes."""
    monkeypatch.setattr(P, "LEVELS", (largest_node, 16, 4, 1))
    r = random.Random(largest_node)
    prints = set()
    for _ in range(40):
        centre = 0xABCD << 48 | r.getrandbits(48)
        for _ in range(30):
            prints.add(centre ^ sum(1 << b for b in r.sample(range(48), r.randint(0, 5))))
    prints = dict(enumerate(sorted(prints, key=lambda _: r.random())))
    values = np.array(list(prints.values()), np.uint64)
    rows = zip(prints, values.view(np.int64).tolist(), P.gray_rank(values).view(np.int64).tolist())
    table = spark.createDataFrame(list(rows), "id long, fingerprint long, rank long")
    from haulwise.operators.components import connected_components

    found = {i: i for i in prints} | {x.id: x.component for x in connected_components(P._near_links(table)).collect()}
    assert found == smallest_linked(prints)


def test_groups_of_odd_rows(odd_docs):
    rows = P.fingerprint_groups(odd_docs).collect()
    texts = {r.doc_id: r.text for r in odd_docs.collect() if r.doc_id is not None}
    prints = {i: plain_simhash(t or "") for i, t in texts.items()}
    groups = smallest_linked(prints)
    assert len(rows) == odd_docs.count()
    for row in rows:
        same = row.doc_id if row.doc_id is not None else 6  # the row without an id repeats the text of 6
        assert (row.fingerprint, row.component_id) == (f"{prints[same]:016x}", groups[same])


def test_no_documents(odd_docs):
    assert P.fingerprint_groups(odd_docs.limit(0)).collect() == []

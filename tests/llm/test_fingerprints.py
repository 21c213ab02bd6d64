"""Fingerprint groups against a comparison of all pairs, on rows made up for the test."""

import random

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from audience_pulse.llm import fingerprints


def plain_fingerprint(text):
    words = "".join(c.lower() if c.isascii() else c for c in text or "").split()
    shingles = [" ".join(words[k:k + 3]) for k in range(max(1, len(words) - 2))] if words else []
    hashes = [xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


@pytest.mark.parametrize("task_size", [fingerprints.TASK_SIZE, 3])
def test_groups_match_all_pairs(spark, task_size):
    pick = random.Random(5)
    words = [f"w{k}" for k in range(300)]
    texts = [" ".join(pick.choices(words, k=pick.choice([5, 60, 400]))) for _ in range(60)]
    texts += [t.replace("w1", "x", 1) for t in texts[:30]] + texts[:3] + ["A  b", "a b", "one", None, "", " \n"] + ["é È o"] * 2
    rows = [(k, t, "extra") for k, t in enumerate(texts)] + [(3, texts[3], "extra"), (None, texts[4], None)]
    prints = [plain_fingerprint(t) for _, t, _ in rows]
    group = list(range(len(rows)))
    for a in range(len(rows)):
        for b in range(a):
            if (prints[a] ^ prints[b]).bit_count() <= 3:
                group = [group[b] if g == group[a] else g for g in group]
    first = {}
    for g, (doc_id, *_) in zip(group, rows):
        if doc_id is not None:
            first[g] = min(doc_id, first.get(g, doc_id))
    expected = [(row[0], p, first.get(g)) for row, p, g in zip(rows, prints, group)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, component_id string")
    found = fingerprints.fingerprint_groups(docs, task_size=task_size).collect()
    assert sorted(((i, f % 2 ** 64, c) for i, f, c in found), key=str) == sorted(expected, key=str)


def test_close_fingerprints_of_many_kinds():
    rng = np.random.default_rng(1)
    centres = rng.integers(0, 2 ** 63, 40, dtype=np.uint64)
    flips = (np.uint64(1) << rng.integers(0, 64, (40, 30, 2)).astype(np.uint64)).sum(axis=2, dtype=np.uint64)
    prints = np.unique(np.concatenate([(centres[:, None] ^ flips).ravel(), rng.integers(0, 2 ** 63, 3000, dtype=np.uint64)]))
    parent = np.arange(len(prints))
    near = np.bitwise_count(prints[:, None] ^ prints) <= 3
    fingerprints._unite(parent, *np.nonzero(near))
    found = np.arange(len(prints))
    a, b = fingerprints.close_links(prints, None, 0)
    fingerprints._unite(found, np.searchsorted(prints, a), np.searchsorted(prints, b))
    half = np.searchsorted(prints, np.uint64(2 ** 62))
    assert len(a) < len(prints) and np.array_equal(parent, found)
    a, b = fingerprints.close_links(prints[:half], prints[half:], 2)
    assert all(bool(near[np.ix_(prints == x, parent == parent[np.searchsorted(prints, x)])].any()) for x in a)


def test_no_documents(spark):
    assert fingerprints.fingerprint_groups(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_long_text_is_read_in_pieces(monkeypatch):
    text = " ".join(f"w{k * k % 97}" for k in range(500))
    monkeypatch.setattr(fingerprints, "PIECE", 7)
    assert fingerprints.text_fingerprint(text) == plain_fingerprint(text)

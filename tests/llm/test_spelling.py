"""Spelling variants against a comparison of all words, on words made up for the test."""

import random
import re
from collections import Counter

import pytest

from audience_pulse.llm import spelling


def one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    k = next((k for k in range(len(a)) if a[k] != b[k]), len(a))
    return a != b and (a[k:] == b[k + 1:] or len(a) == len(b) and a[k + 1:] == b[k + 1:])


def plain_variants(texts):
    counts = Counter(w for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", "".join(c.lower() if c.isascii() else c for c in t or "")))
    counts = {w: n for w, n in counts.items() if len(w) >= 6 and n >= 5}
    near = {w: [v for v in counts if one_edit(w, v)] for w in counts}
    best = {w: min(near[w], key=lambda v: (-counts[v], v), default=None) for w in counts}
    form = {w: v if v and counts[v] >= 5 * counts[w] else None for w, v in best.items()}
    for w in counts:
        root = w
        while form[root]:
            root = form[root]
        yield w, form[w], root, counts[w], len(near[w]), counts[form[w]] if form[w] else None


@pytest.mark.parametrize("start_size", [spelling.START_SIZE, 3])
def test_variants(spark, start_size, monkeypatch):
    pick = random.Random(11)
    words = {"aaaaaa", "aaaaaaa", "aaaaaaaa", "Éabcde", "éabcde", "éabcdé"}
    words |= {"".join(pick.choices("ab", k=pick.randint(5, 9))) for _ in range(150)}
    words |= {"".join(pick.choices("abcdé", k=7)) for _ in range(150)}
    texts = [" ".join([w] * pick.choice([4, 5, 6, 30, 160, 900])) for w in sorted(words)]
    texts += [None, "", "12 .", "Word-WORDED worded_worded Worded" * 3]
    docs = spark.createDataFrame([(t, "x") for t in texts], "text string, form string")
    found = spelling.spelling_variants(docs.repartition(3), start_size)
    assert sorted(map(tuple, found.collect()), key=str) == sorted(plain_variants(texts), key=str)


def test_no_words(spark):
    assert spelling.spelling_variants(spark.createDataFrame([(None,)], "text string")).count() == 0
    assert spelling.spelling_variants(spark.createDataFrame([], "text string")).count() == 0


def test_long_text_is_read_in_pieces(spark, monkeypatch):
    monkeypatch.setattr(spelling, "PIECE", 5)
    assert [w for p in spelling._pieces("abcdefgh ij klmnopqr") for w in spelling.RUN.findall(p)] == ["abcdefgh", "ij", "klmnopqr"]

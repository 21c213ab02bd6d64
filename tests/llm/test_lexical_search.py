"""Ranked search against a plain computation of every score, on rows made up for the test."""

import math
import random
import re
from collections import Counter

import pytest

from audience_pulse.llm import lexical_search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return TERM.findall("".join(c.lower() if c.isascii() else c for c in text or ""))


def plain_ranking(docs, queries, most):
    counts = [(doc_id, Counter(terms(text))) for doc_id, text in docs]
    with_terms = sum(bool(c) for _, c in counts)
    total = sum(c.total() for _, c in counts)
    holders = Counter(t for _, c in counts for t in c)
    for item, text in queries:
        scores = []
        for doc_id, c in counts:
            if c:
                m = 75 + 25 * c.total() * with_terms // total
                score = sum(math.floor(1000 * math.log((2 * with_terms + 2) / (2 * holders[t] + 1)))
                            * (1_000_000_000 * c[t] // (1000 * c[t] + 12 * m)) for t in terms(text) if c[t])
                scores.append((-score, doc_id))
        for rank, (score, doc_id) in enumerate(sorted(s for s in scores if s[0] < 0)[:most], 1):
            yield item, rank, doc_id, -score


@pytest.mark.parametrize("block_terms", [100_000, 40])
def test_ranking(spark, block_terms):
    pick = random.Random(3)
    words = ["The", "of", "and", "naïve", "10", "x-ray", *(f"w{k}" for k in range(80))]
    weights = [30, 20, 10, *[1] * (len(words) - 3)]
    docs = [(k, " ".join(pick.choices(words, weights, k=pick.choice([1, 8, 40])))) for k in range(300)]
    docs += [(300, None), (301, ""), (302, " -- "), (303, docs[0][1]), (304, docs[0][1]), (305, "the of " * 5000)]
    queries = [(k, " ".join(pick.choices(words, weights, k=25))) for k in range(12)]
    queries += [(12, "the of and the of"), (13, "absent"), (14, None), (15, ""), (16, docs[0][1].upper())]
    frame = spark.createDataFrame([(*d, 1) for d in docs], "doc_id long, text string, score int")
    asked = spark.createDataFrame([*queries, queries[0]], "item_id int, text string")
    found = lexical_search.best_documents(frame.repartition(5), asked, 7, block_terms)
    assert sorted(map(tuple, found.collect())) == sorted(plain_ranking(docs, queries, 7))


def test_nothing_to_search(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    one = spark.createDataFrame([(None, "a b")], "doc_id long, text string")
    asked = spark.createDataFrame([(1, "a"), (None, "b")], "item_id int, text string")
    assert lexical_search.best_documents(none, asked).count() == 0
    assert lexical_search.best_documents(one, asked.limit(0)).count() == 0
    assert {(r.item_id, r.doc_id) for r in lexical_search.best_documents(one.union(one), asked).collect()} <= {(1, None), (None, None)}

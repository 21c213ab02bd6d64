"""Very long texts and very small sources: the time grows with the text, and results stay right.  All credentials are made up."""

import random
import time

import pytest
from pyspark.sql import functions as F

from audience_pulse.llm import mixing, secrets, toxicity


def seconds(call, *arguments):
    start = time.process_time()
    call(*arguments)
    return time.process_time() - start


def test_time_to_find_secrets_grows_with_the_text():
    scanner = secrets.compile_rules(secrets.RULES)
    for part in (b"eyJ", b"token=abcdefghijkl0 ", b"eyJa.b eyJab.eyJabcdefghijklmnopqrstuvwxyz ", b"-----BEGIN A ", b"api_key:"):
        text = lambda size: part * (size // len(part)) + b" eyJab.eyJabcdefghijklmnopqrstuvwxyz"
        assert scanner.find(text(2_000))
        assert seconds(scanner.find, text(1_600_000)) < 12 * seconds(scanner.find, text(400_000)) + 0.5
    text = "é token=abcdefghijkl0 ".encode() * 40_000
    offsets = {at for start, end, _ in scanner.find(text) for at in (start, end)}
    assert seconds(secrets._characters, text, offsets) < 1
    places = secrets._characters(text, offsets)
    assert all(places[at] == len(text[:at].decode()) for at in random.Random(1).sample(sorted(offsets), 50))


def test_a_lead_in_is_matched_from_its_first_possible_start():
    scanner = secrets.compile_rules(secrets.RULES)
    text = b"x eyJeyJab.eyJabcdefghijklmnopqrstuvwxyz PassWord\"  = 'abcdefghijklmn' -----BEGIN RSA PRIVATE KEY-----"
    found = {secrets.RULES[k].kind: text[start:end] for start, end, k in scanner.find(text)}
    assert found == {"jwt": b"eyJeyJab.eyJabcdefghijklmnopqrstuvwxyz", "assign": b"PassWord\"  = 'abcdefghijklmn",
                     "private_key": b"-----BEGIN RSA PRIVATE KEY-----"}


def test_exceptions_spare_the_words_inside_them():
    lexicon, exceptions = (("can", 1.0), ("trash", 2.0)), ("a trash can", "trash can", "can do")
    pick = random.Random(3)
    for _ in range(300):
        words = [pick.choice(["a", "trash", "can", "do", "so"]) for _ in range(12)]
        spared = {k + j for e in exceptions for k in range(12) if words[k:k + len(e.split())] == e.split() for j in range(len(e.split()))}
        weight = sum(dict(lexicon).get(w, 0) for k, w in enumerate(words) if k not in spared)
        assert toxicity.matched_weight(" ".join(words), lexicon, exceptions) == (pytest.approx(weight), 12)
    assert seconds(toxicity.matched_weight, "trash can " * 100_000, lexicon, exceptions) < 5


def test_copies_of_a_tiny_source(spark):
    chances = spark.range(20_000).select(((F.col("id") + 0.5) / 20_000).alias("chance"))
    steps = F.size(F.filter(mixing.poisson_steps(F.lit(400.0)), lambda step: step <= F.col("chance")))
    apart = chances.limit(200).union(chances.where("pmod(chance * 20000 - 0.5, 100) = 0")).select(
        F.abs(steps - mixing.many_copies(F.lit(400.0), F.col("chance"))).alias("apart"))
    assert apart.agg(F.max("apart")).first()[0] <= 1
    many = chances.select(mixing.many_copies(F.lit(1e6), F.col("chance")).alias("n")).agg(F.mean("n"), F.stddev("n")).first()
    assert many[0] == pytest.approx(1e6, abs=1) and many[1] == pytest.approx(1000, rel=0.01)
    docs = spark.createDataFrame([(1, "ab", "tiny"), (2, "word " * 2000, "large")], "doc_id int, text string, source string")
    weights = spark.createDataFrame([("tiny", 1.0), ("large", 1.0)], "source string, weight double")
    copies = {r.doc_id: r["count"] for r in mixing.mix_sources(docs, weights).groupBy("doc.doc_id").count().collect()}
    assert copies[1] == pytest.approx(2501, abs=300)

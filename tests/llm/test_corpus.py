"""Corpus operators against brute-force versions, on small rows made up for these tests."""

import math
import random
import re
import tracemalloc
from collections import Counter, defaultdict

import pyarrow as pa
import pytest

import corpus_pipeline
from audience_pulse.llm import (decontaminate, hidden_markov, languages, line_dedup, mixing, near_duplicates, quality,
                                secrets, toxicity, url_reputation)

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, score string"


def words(n, seed, size=400):
    pick = random.Random(seed)
    return " ".join(f"w{pick.randrange(size)}" for _ in range(n))


@pytest.fixture(scope="module")
def docs(spark):
    """Copies, near copies, shared lines, repeated rows, NULLs, empty and long texts, and an extra column."""
    texts = [words(60, k) for k in range(12)]
    texts += [texts[0], texts[0].replace("w1", "x", 1), texts[1] + " end", None, "", " \n\t ", "one two", "One  TWO", words(30_000, 99)]
    texts += [f"{words(12, 100 + k)}\n  Common LINE \n{words(9, 200 + k)}" for k in range(11)]
    rows = [(k, t, "en", f"s{k % 3}" if k % 5 else None, len(t or ""), "x") for k, t in enumerate(texts)]
    rows += [rows[2], (None, texts[3], None, None, None, None)]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_near_duplicates(docs, empty):
    rows = [(r.doc_id, r.text) for r in docs.collect()]
    sets = []
    for _, text in rows:
        w = (text or "").lower().split()
        sets.append({tuple(w[k:k + 5]) for k in range(max(1, len(w) - 4))} if w else set())
    group = list(range(len(rows)))
    for a in range(len(rows)):
        for b in range(a):
            common = len(sets[a] & sets[b])
            if common and 100 * common >= 80 * len(sets[a] | sets[b]):
                group = [group[b] if g == group[a] else g for g in group]
    first = defaultdict(list)
    for g, (doc_id, _) in zip(group, rows):
        first[g] += [doc_id] if doc_id is not None else []
    expected = Counter((i, len(s), min(first[g], default=None) if s else i) for (i, _), s, g in zip(rows, sets, group))
    found = near_duplicates.near_duplicates(docs).select("doc_id", "n_shingles", "component_id").collect()
    assert Counter(map(tuple, found)) == expected
    kept = near_duplicates.one_of_each_group(docs)
    assert kept.columns == docs.columns
    assert Counter(r.doc_id for r in kept.collect()) == Counter({i for i, _, c in expected if i == c and i is not None})
    assert near_duplicates.near_duplicates(empty).count() == 0


def test_near_duplicates_of_repeated_rows_and_a_template(spark):
    """Copies cost no more than one text, and texts that share a form letter aren't linked by it."""
    letter = words(60, 500)
    texts = [letter, letter + " end"] * 300 + [f"{letter} {words(40, 600 + k, 10 ** 6)}" for k in range(40)]
    rows = [(k if k % 7 else None, t) for k, t in enumerate(texts)]
    frame = spark.createDataFrame(rows, "doc_id long, text string")
    groups = Counter(r.component_id for r in near_duplicates.near_duplicates(frame).collect())
    assert groups[1] == 600 and sum(groups.values()) == 640 and len(groups) == 36
    kept = near_duplicates.one_of_each_group(frame.union(frame))
    assert kept.count() == 41 and kept.where("doc_id is null").count() == 6


def test_near_duplicates_take_little_driver_memory(spark):
    """Texts in a chain, each near the next ones only, so that their group grows over several passes."""
    chain = words(400, 700, 10 ** 6).split()
    frame = spark.createDataFrame([(k, " ".join(chain[2 * k:2 * k + 60])) for k in range(150)], "doc_id long, text string")
    tracemalloc.start()
    try:
        found = near_duplicates.near_duplicates(frame).collect()
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert len(found) == 150 and {r.component_id for r in found} == {0}
    assert peak < 60 * 2 ** 20


def test_words_of_a_batch_are_not_held_as_strings_at_once():
    texts = [words(60, k) for k in range(3000)] + [None, ""]
    batch = pa.array(texts)
    tracemalloc.start()
    try:
        found = toxicity._distinct_words.func(batch)
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert [set(x) for x in found.to_pylist()] == [set(toxicity.fold(text or "").split()) for text in texts]
    assert len(toxicity._distinct_words.func(batch[:0])) == 0
    assert peak < 2 ** 21


@pytest.mark.parametrize("keep_first", [True, False])
def test_shared_lines(docs, empty, keep_first):
    found = line_dedup.drop_shared_lines(docs, 10, keep_first=keep_first).collect()
    assert len(found) == docs.count()
    common = [r for r in found if "Common" in (r.doc.text or "")]
    assert sum("Common" in r.kept_text for r in common) == keep_first
    assert all(r.kept_text == (r.doc.text or "") and not r.n_dropped for r in found if r not in common)
    assert line_dedup.drop_shared_lines(empty, 10).count() == 0


def test_benchmark_passages(spark, docs, empty):
    text = docs.where("doc_id = 4").first().text.split()
    items = spark.createDataFrame([(1, " ".join(text[20:33]).upper()), (2, "one, two"), (3, None), (4, "")], "item_id int, text string")
    for block_chars in (8_000_000, 5):
        found = {r.doc.doc_id: r.hits for r in decontaminate.find_passages(docs, items, block_chars=block_chars).collect()}
        assert [tuple(s) for s in found[4].spans] == [(20, 33)] and found[4]["items"] == ["1"]
        assert found[18]["items"] == found[19]["items"] == ["2"] and found[15].n_words == 0
        assert sum(bool(h.spans) for h in found.values()) == 3
    assert decontaminate.find_passages(docs, items.limit(0)).count() == docs.count()
    assert decontaminate.find_passages(empty, items).count() == 0


def test_secrets_match_regular_expressions(spark):
    """Random strings of made-up credentials."""
    assign = re.compile(r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
    scanner, pick = secrets.compile_rules(secrets.RULES), random.Random(4)
    parts = ["token", "Secret", "api_key", "AKIA", "KIA", "=", ":", " ", "'", '"', "abcdef0123", "ABCDEFGH12", "x" * 9, "\n", "é"]
    for _ in range(5000):
        text = "".join(pick.choices(parts, k=pick.randint(1, 14)))
        expected = [(*m.span(), 0) for m in assign.finditer(text) if len(m[1]) >= 12]
        expected += [(*m.span(), 1) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 18]
        expected += [(*m.span(), 2) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 16]
        place = lambda at: len(text[:at].encode())
        expected = sorted(((place(a), place(b), k) for a, b, k in expected), key=lambda x: (x[0], x[2]))
        assert [x for x in scanner.find(text.encode()) if x[2] < 3] == expected
    rows = spark.createDataFrame([("é token=abcdefghijkl",), (None,)], "text string")
    assert [[tuple(s) for s in r.secrets] for r in secrets.find_secrets(rows).collect()] == [[("assign", 2, 20)], []]


def test_quality(docs, empty, spark):
    junk = [(1000 + k, " ".join(w + "$$$" for w in words(80, k).split()), "en", "s", 1, "") for k in range(8)]
    plain = [(2000 + k, f"The cat of the house is on a mat and {words(60, k)}", "en", "s", 1, "") for k in range(60)]
    rated = quality.rate_quality(spark.createDataFrame(junk + plain, SCHEMA)).collect()
    assert {r.key.doc_id for r in rated if r.good_probability > 0.5} == {r[0] for r in plain}
    assert quality.rate_quality(docs).count() == docs.count()
    assert quality.rate_quality(empty).count() == 0


def test_mixing_meets_targets(spark, docs, empty):
    rows = [(k, f"text {k:05d}", "en", "big" if k % 4 else None, 10, "") for k in range(8000)]
    weights = spark.createDataFrame([("big", 1.0), (None, 1.0)], "source string, weight double")
    counts = {r[0]: r[1] for r in mixing.mix_sources(spark.createDataFrame(rows, SCHEMA), weights).groupBy("doc.source").count().collect()}
    assert abs(counts["big"] - 4000) < 300 and abs(counts[None] - 4000) < 300
    assert mixing.mix_sources(docs).count() > 0 and mixing.mix_sources(empty).count() == 0


def test_toxicity(spark, docs, empty):
    assert toxicity.matched_weight("You ІDI0T, trash can", (("idiot", 2.0), ("trash", 1.0)), toxicity.EXCEPTIONS)[0] == 2.0
    bad = [(k, f"{words(40, k)} you vile grubnak {words(9, k)} blorf", "en", "s", 1, "") for k in range(100, 160)]
    good = [(k, words(50, k), "en", "s", 1, "") for k in range(200, 400)]
    rows = spark.createDataFrame(bad + good, SCHEMA)
    labels = spark.createDataFrame([(k, int(k < 200)) for k in [*range(100, 150), *range(200, 380)]], "doc_id long, toxic int")
    scores = {r.doc.doc_id: r.score for r in toxicity.train(rows, labels).score(rows).collect()}
    assert all((scores[k] >= 0.5) == (k < 200) for k in [*range(150, 160), *range(380, 400)])
    assert toxicity.train(docs, labels.limit(0)).score(docs).count() == docs.count()
    assert toxicity.train(empty, labels).score(empty).count() == 0


def test_hosts_are_judged_by_outcomes_and_rules(spark):
    outcomes = [(f"h{k}.good.org", 0) for k in range(20) for _ in range(10)] + [("x.bad.org", 1)] * 40 + [("", 1)]
    urls = [("http://X.bad.org/a",), ("http://h1.good.org/a",), ("http://new.org/fr/x",), ("a.net/b",), ("http://a.net/b?c",), (None,)]
    found = url_reputation.judge_urls(spark.createDataFrame(urls, "url string"), spark.createDataFrame(outcomes, "host string, bad int"),
                                      url_reputation.RULES)
    assert {r.page.url: (r.rule, r.verdict) for r in found.collect()} == {
        urls[0][0]: (None, "block"), urls[1][0]: (None, "allow"), urls[2][0]: ("org/fr/", "allow"), urls[3][0]: (None, "allow"),
        urls[4][0]: ("net/", "block"), None: (None, "allow")}


def test_hosts_without_labelled_pages_are_judged_by_their_domain_and_suffix(spark):
    outcomes = [(f"h{k}.good.org", 0) for k in range(20) for _ in range(10)] + [(f"h{k}.bad.org", 1) for k in range(4) for _ in range(10)]
    outcomes += [(f"www.b{k}.biz", 1) for k in range(4) for _ in range(10)]
    urls = ["http://new.bad.org/", "http://new.good.org/", "http://new.org/", "http://new.biz/", "http://new.info/"]
    found = url_reputation.judge_urls(spark.createDataFrame([(u,) for u in urls], "url string"),
                                      spark.createDataFrame(outcomes, "host string, bad int"), {}).collect()
    assert all(r.bad_bound is not None for r in found)
    assert {r.page.url: r.verdict for r in found} == dict(zip(urls, ["block", "allow", "allow", "block", "allow"]))


def test_registered_domains_under_public_suffixes(spark):
    domains = {"www.a.co.uk": "a.co.uk", "b.com.au": "b.com.au", "co.uk": "co.uk", "x.y.example.com": "example.com", "org": "org", None: None}
    hosts = spark.createDataFrame([(h,) for h in domains], "host string")
    assert {r[0]: r[1] for r in hosts.select("host", url_reputation.registered_domain(hosts.host)).collect()} == domains


def likelihoods(train, test, known=100_000, classes=64, **options):
    """Word statistics, model, emissions and scored texts of a model learnt from `train`."""
    held = hidden_markov.gather_words(hidden_markov.count_words(train), train.count(), known, classes)
    learnt = hidden_markov.encode(train, held)
    model, emits = hidden_markov.train(learnt, held, **options)
    emissions = hidden_markov.learn_emissions(learnt, held, model, emits)
    return held, model, emissions, hidden_markov.score(hidden_markov.encode(test, held), held, model, emissions)


def test_likelihood_beats_word_counts_on_held_out_texts(spark, docs, empty):
    text = lambda k: " ".join(f"{'ab'[k % 2]}{random.Random(k * 99 + j).randrange(30)}" for j in range(60))
    rows = spark.createDataFrame([(k, text(k), "en", "s", 1, "") for k in range(400)], SCHEMA)
    for train, test in ((rows.where("doc_id < 300"), rows.where("doc_id >= 300")), (rows, docs), (empty, docs), (rows, empty)):
        scored = likelihoods(train, test, passes=8)[-1]
        assert scored.count() == test.count()
        if train is not rows and train is not empty:
            assert scored.where("score > base_score + 10").count() == 100


@pytest.mark.parametrize("known", [6, 1000])
def test_likelihood_is_that_of_a_plain_forward_recursion(spark, known):
    """Texts keep to one of two sets of words.  With six known words, nearly all are too rare for tasks to hold."""
    text = lambda k: " ".join(f"{'ab'[k % 2]}{random.Random(k * 99 + i).randrange(40)}" if i % 3 else f"{'xy'[k % 2]}" for i in range(60))
    texts = {k: text(k) for k in range(300)}
    rows = spark.createDataFrame(list(texts.items()), "doc_id int, text string")
    asked = {0: "a1 a2 a3 a4 a5 a6 a7 a8", 1: "a1 b2 A3 b4 a5 b6 a7 b8", 2: "a1 new a2 a1", 3: None, 4: texts[7] * 9}
    held, model, emissions, scored = likelihoods(rows, spark.createDataFrame(list(asked.items()), rows.schema), known, 2, states=2, passes=8)
    found = {r.doc.doc_id: r for r in scored.collect()}

    counts = Counter(w for t in texts.values() for w in t.split())
    size = held.total + 0.1 * (len(counts) + 2)
    assert held.total == sum(counts.values()) + 300 and held.distinct == len(counts) + 1
    ratios = dict(zip(held.hashes.view("int64").tolist(), emissions.frequent))
    for r in emissions.others.collect():
        ratios[r.word] = [2 ** (-(r.codes >> 8 * k & 255) / 16) * emissions.scale[k] for k in range(2)]
    hashes = hidden_markov.count_words(spark.createDataFrame([(w,) for w in counts], "text string"))
    assert {r.word for r in hashes.collect()} == set(ratios)
    one = lambda w: hidden_markov.count_words(spark.createDataFrame([(w,)], "text string")).first().word
    names = {w: one(w) for w in {w for t in asked.values() for w in (t or "").lower().split()} & set(counts)}
    for k in range(2):  # The probabilities of everything that a state can emit.
        total = (300.1 * emissions.end[k] + 0.1 * emissions.unseen[k]
                 + sum((r["count"] + 0.1) * ratios[r.word][k] for r in hidden_markov.count_words(rows).collect()))
        assert total / size == pytest.approx(1, abs=1e-9)
    for doc_id, text in asked.items():
        tokens = (text or "").lower().split()
        weights = [(counts[w] + 0.1, ratios[names[w]] if w in names else emissions.unseen) for w in tokens] + [(300.1, emissions.end)]
        base, now, log = 0.0, list(model.start), 0.0
        for n, (count, ratio) in enumerate(weights):
            if n:
                now = [sum(now[i] * model.move[i][j] for i in range(2)) for j in range(2)]
            now = [now[k] * count / size * ratio[k] for k in range(2)]
            log, base, now = log + math.log10(sum(now)), base + math.log10(count / size), [x / sum(now) for x in now]
        r = found[doc_id]
        assert (r.n_tokens, r.n_known) == (len(weights), 1 + sum(w in counts for w in tokens))
        assert (r.base_score, r.score) == (pytest.approx(base), pytest.approx(log))
    assert found[0].score - found[0].base_score > found[1].score - found[1].base_score + 2


def test_languages(spark, empty):
    known = [(k, "de", "der hund und die katze") for k in range(10, 19)] + [(k, "fr", "le chien et la souris") for k in range(20, 29)]
    asked = [(1, None, "und der"), (2, None, None), (3, None, "la et le"), (None, None, "la souris")]
    docs = spark.createDataFrame(known + asked, "doc_id int, lang string, text string")
    pages = spark.createDataFrame([(k, "de", "a.de") for k in (2, *range(10, 19))] + [(3, None, "b.fr"), (77, "fr", None)],
                                  "doc_id int, declared string, host string")
    found = {r.doc_id: r.lang for r in languages.identify(docs, pages).collect()}
    assert len(found) == 22 and {k: found[k] for k in (1, 2, 3, None)} == {1: "de", 2: "de", 3: "fr", None: "fr"}
    assert languages.identify(docs.where("lang is null"), pages).count() == 4
    assert languages.identify(empty, pages).count() == 0


def test_rare_languages_are_told_apart_from_many(spark):
    rows = [(k, f"l{k:03d}", f"{chr(0x4E00 + k) * 9}") for k in range(205) for _ in range(1 + (k < 204))]
    docs = spark.createDataFrame([*rows, (999, None, chr(0x4E00 + 204) * 9)], "doc_id int, lang string, text string")
    pages = spark.createDataFrame([], "doc_id int, declared string, host string")
    assert languages.identify(docs, pages).where("doc_id = 999").first().lang == "l204"


def test_pipeline_keeps_the_columns(spark, data_root):
    docs = corpus_pipeline.run(spark, f"{data_root}/odd")
    assert docs.columns == spark.read.parquet(f"{data_root}/odd/documents.parquet").columns and docs.count() > 500

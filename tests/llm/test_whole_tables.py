"""The corpus jobs over a whole set of tables with NULLs and repeated values, against plain Python versions."""

import hashlib
import math
import re
import zlib
from collections import Counter, defaultdict

import pytest

from audience_pulse.llm import decontaminate, hidden_markov, line_dedup, quality, toxicity, url_reputation

LOWER = {c: c + 32 for c in range(65, 91)}
WORD = re.compile(r"[^\x20\x09-\x0D]+")
BLANKS = " \t\n\x0b\f\r"


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.fixture(scope="module")
def tables(data_root):
    return f"{data_root}/odd"


@pytest.fixture(scope="module")
def texts(spark, tables):
    return {r.doc_id: r.text or "" for r in spark.read.parquet(f"{tables}/documents.parquet").collect()}


def found(frame, *columns):
    rows = frame.select("doc_id", *columns).collect()
    assert len(rows) == len({r.doc_id for r in rows})
    return {r.doc_id: tuple(r)[1:] for r in rows}


def test_shared_lines(spark, tables, texts):
    lines = {i: [(x, x.strip(BLANKS).translate(LOWER)) for x in t.split("\n")] for i, t in texts.items()}
    holders = Counter(key for own in lines.values() for key in {key for _, key in own})
    gone = {key for key, n in holders.items() if key and n >= 10}
    expected = {}
    for i, own in lines.items():
        kept = [line for line, key in own if key not in gone]
        expected[i] = (len(own), len(own) - len(kept), sha256("\n".join(kept)))
    assert gone and found(line_dedup.shared_line_removal(spark, tables), "n_lines", "n_dropped", "kept_sha256") == expected


def test_quality_counts(spark, tables, texts):
    expected = {}
    for i, text in texts.items():
        words, lines = WORD.findall(text), [x for x in text.split("\n") if WORD.search(x)]
        windows = defaultdict(list)
        for k in range(len(words) - 4):
            windows[tuple(words[k:k + 5])].append(k)
        repeated = {k + j for at in windows.values() if len(at) > 1 for k in at for j in range(5)}
        expected[i] = (len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)), len(repeated),
                       len(words) < 10 or 100 * len(repeated) > 20 * len(words))
    verdicts = found(quality.quality_verdicts(spark, tables), "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                     "base_failed", "kept")
    assert {i: v[:-1] for i, v in verdicts.items()} == expected
    assert not any(v[-2] and v[-1] for v in verdicts.values())


def test_benchmark_overlap(spark, tables, texts):
    words = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (t or "").translate(LOWER))
    windows = defaultdict(set)
    for r in spark.read.parquet(f"{tables}/benchmark.parquet").collect():
        own = words(r.text)
        for k in range(max(len(own) - 9, min(len(own), 1))):
            windows[tuple(own[k:k + 10])].add(str(r.item_id))
    sizes = {len(w) for w in windows}
    expected = {}
    for i, text in texts.items():
        own, hit, items = words(text), set(), set()
        for size in sizes:
            for k in range(len(own) - size + 1):
                if (w := tuple(own[k:k + size])) in windows:
                    hit.update(range(k, k + size))
                    items |= windows[w]
        expected[i] = (len(own), len(hit), len(items), sha256(",".join(sorted(items))), bool(hit))
    result = decontaminate.benchmark_overlap(spark, tables)
    assert found(result, "n_words", "n_hit", "n_items", "items_sha256", "contaminated") == expected


def test_word_count_likelihoods(spark, tables, texts):
    tokens = {i: WORD.findall(t.translate(LOWER)) + [None] for i, t in texts.items()}
    held = {i: zlib.crc32(str(i).encode()) % 10 == 0 for i in texts}
    counts = Counter(w for i, own in tokens.items() if not held[i] for w in own)
    total = sum(counts.values())
    scored = found(hidden_markov.likelihood_scores(spark, tables), "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score")
    assert scored.keys() == texts.keys()
    for i, own in tokens.items():
        assert scored[i][:4] == (held[i], len(own), sum(w in counts for w in own), total)
        base = math.fsum(math.log10((counts[w] + 0.1) / (total + 0.1 * (len(counts) + 1))) for w in own)
        assert scored[i][4] == pytest.approx(base, rel=1e-9) and scored[i][5] < 0


def test_toxicity_scores_unseen_texts(spark, tables, texts):
    scored = found(toxicity.toxicity_scores(spark, tables), "held_out", "score", "predicted")
    assert scored.keys() == texts.keys()
    for i, (held_out, score, predicted) in scored.items():
        assert held_out == (zlib.crc32(str(i).encode()) % 5 == 0) and 0 <= score <= 1 and predicted == (score >= 0.5)
    labels = [r for r in spark.read.parquet(f"{tables}/labels.parquet").collect() if r.toxic is not None and r.doc_id in scored]
    unseen = [scored[r.doc_id][2] == int(r.toxic) for r in labels if scored[r.doc_id][0]]
    assert sum(unseen) >= 0.9 * len(unseen)


def test_page_rules(spark, tables):
    rules = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}
    urls = {r.page_id: r.url or "" for r in spark.read.parquet(f"{tables}/pages.parquet").collect()}
    rows = {r.page_id: r for r in url_reputation.url_verdicts(spark, tables).collect()}
    assert rows.keys() == urls.keys()
    for i, url in urls.items():
        host, path = re.match(r"([^/?#]*)([^?#]*)", url.partition("://")[2], re.S).groups()
        host = host.translate(LOWER)
        fits = [r for r in rules if f".{host}".endswith("." + r.partition("/")[0]) and path.startswith("/" + r.partition("/")[2])]
        rule = max(fits, key=len, default=None)
        assert (rows[i].host, rows[i].path, rows[i].rule) == (host, path, rule) and rows[i].verdict in ("allow", "block")
        assert rule is None or rows[i].verdict == rules[rule]

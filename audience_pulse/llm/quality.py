"""Text quality by weak supervision: simple rules vote, and their accuracies are learned without labels.

Each rule calls a text good or bad, or abstains.  Expectation-maximisation over the
counts of vote patterns estimates how often each rule votes either way on good and on
bad texts.  A text is kept by its posterior probability of being good, so no single
rule decides.  Rules and statistics are built-in SQL functions throughout.
"""

from __future__ import annotations

from math import log

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from audience_pulse.llm.tables import BLANKS, read, stored

SYMBOLS = "#*$%&|<>"

#: Frequent function words of English, German, French and Spanish.
FUNCTION_WORDS = ("a an and are as be by for from in is it of on or that the this to was with "
                  "als auf das dem den der die ein eine für ist mit nicht sich und von zu "
                  "au dans de des du elle en est et la le les par pas pour que qui sur un une "
                  "al con del el las los no para por se su").split()

GOOD, BAD, ABSTAIN = 1, -1, 0


def _with(value: Column, use) -> Column:
    """use(value), with the value computed once for each row."""
    return F.element_at(F.transform(F.array(value), use), 1)


def repeated_window_words(words: Column, size: int = 5) -> Column:
    """Words inside windows of `size` words that occur twice or more in the array.

    Windows are compared by 64-bit hashes, sorted so that equal ones are neighbours.
    `words` should be a plain column, as it is read once for each word.
    """
    def covered(hashes: Column) -> Column:
        by_hash = F.array_sort(F.transform(hashes, lambda h, k: F.struct(h.alias("h"), k.alias("k"))))
        starts = _with(by_hash, lambda pairs: F.array_sort(F.transform(F.filter(pairs, lambda x, i: (
            F.coalesce(F.get(pairs, i - 1)["h"] == x["h"], F.lit(False))
            | F.coalesce(F.get(pairs, i + 1)["h"] == x["h"], F.lit(False)))), lambda x: x["k"])))
        total = F.aggregate(starts, F.struct(F.lit(0).alias("n"), F.lit(-size).alias("last")), lambda a, k: F.struct(
            (a["n"] + F.least(F.lit(size), k - a["last"])).alias("n"), k.alias("last")))["n"]
        return F.when(F.size(F.array_distinct(hashes)) < F.size(hashes), total).otherwise(0)

    count = F.size(words) - size + 1
    hashes = F.transform(F.sequence(F.lit(0), count - 1),
                         lambda k: F.xxhash64(*[F.get(words, k + j) for j in range(size)]))
    return F.when(count >= 2, _with(hashes, covered)).otherwise(0).cast("long")


def text_statistics(docs: DataFrame) -> DataFrame:
    """`docs` as structs `doc` with `stats`, a struct of counts over the whole text; a NULL text has no words."""
    rows = docs.select(F.struct("*").alias("doc"), F.coalesce("text", F.lit("")).alias("body"))
    rows = rows.withColumn("words", F.array_remove(F.split("body", f"[{BLANKS}]+"), ""))
    lines = F.filter(F.split("body", "\n", -1), lambda line: F.trim(line, F.lit(BLANKS)) != "")
    rows = rows.withColumn("lines", lines)
    counts = {
        "n_words": F.size("words"),
        "word_chars": F.char_length(F.array_join("words", "")),
        "n_symbols": F.regexp_count("body", F.lit(f"[{SYMBOLS}]")),
        "n_dup_lines": F.size("lines") - F.size(F.array_distinct("lines")),
        "n_repeat_words": repeated_window_words(F.col("words")),
        "n_capitals": F.regexp_count("body", F.lit("[A-Z]")),
        "n_function_words": F.size(F.array_intersect("words", F.lit(FUNCTION_WORDS))),
    }
    return rows.select("doc", F.struct(*[c.cast("long").alias(name) for name, c in counts.items()]).alias("stats"))


def _vote(good: Column, bad: Column) -> Column:
    return F.when(bad, BAD).when(good, GOOD).otherwise(ABSTAIN)


def votes(stats: Column) -> dict[str, Column]:
    """What each rule says about a text.  Short texts leave most rules undecided."""
    share = lambda part, of: stats[part] / F.greatest(stats[of], F.lit(1))
    long = stats["n_words"] >= 20
    return {
        "symbols": _vote(share("n_symbols", "n_words") < 0.05, share("n_symbols", "n_words") > 0.15),
        "repetition": _vote(share("n_repeat_words", "n_words") < 0.1, share("n_repeat_words", "n_words") > 0.3),
        "capitals": _vote(share("n_capitals", "word_chars") < 0.15, share("n_capitals", "word_chars") > 0.3),
        "lines": _vote(share("n_dup_lines", "n_words") < 0.01, share("n_dup_lines", "n_words") > 0.05),
        "function_words": _vote(stats["n_function_words"] >= 3, long & (stats["n_function_words"] <= 1)),
        "word_length": _vote(share("word_chars", "n_words").between(3, 7), ~share("word_chars", "n_words").between(2, 12)),
    }


def learn_weights(patterns: DataFrame, rules: list[str], rounds: int = 20) -> list[float]:
    """Log-odds for `good_probability`, learned by expectation-maximisation.

    `patterns` has one row per combination of votes, with its number of texts `n`: at
    most three to the power of the number of rules.  Each round is one aggregate over
    it.  Rules start out as rarely wrong when they call a text bad.
    """
    start = {BAD: (0.002, 0.3), ABSTAIN: (0.198, 0.2), GOOD: (0.8, 0.5)}
    weights = [log(0.9 / 0.1)] + [log(good / bad) for good, bad in start.values()] * len(rules)
    counts = [F.sum(F.when(F.col(rule) == vote, F.col(n)).otherwise(0.0))
              for n in ("good", "bad") for rule in rules for vote in start]
    for _ in range(rounds):
        p = good_probability([F.col(rule) for rule in rules], weights)
        shared = patterns.withColumn("p", p).withColumns({"good": F.col("n") * F.col("p"), "bad": F.col("n") * (1 - F.col("p"))})
        good, bad, *votes_cast = shared.agg(F.sum("good"), F.sum("bad"), *counts).first()
        if good is None:
            break
        half = len(votes_cast) // 2
        weights = [log((good + 1) / (bad + 1))] + [log((g + 1) / (good + 3) / ((b + 1) / (bad + 3)))
                                                   for g, b in zip(votes_cast[:half], votes_cast[half:])]
    return weights


def good_probability(said: list[Column], weights: list[float]) -> Column:
    """Posterior probability that a text is good: `weights` has the prior log-odds, then three for each rule."""
    table = F.lit(weights)
    odds = sum((F.get(table, 3 * k + 2 + vote) for k, vote in enumerate(said)), F.get(table, F.lit(0)))
    return 1 / (1 + F.exp(-odds))


def rate_quality(docs: DataFrame, keys: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """The columns `keys` of each row of `docs`, with `stats` and `good_probability`.

    All texts are read once for their statistics; learning and rating then work on
    those.  A NULL text counts as an empty one.
    """
    said = votes(F.col("stats"))
    rated = text_statistics(docs).select(F.struct(*[f"doc.{k}" for k in keys]).alias("key"), "stats")
    rated = stored(rated, "text-statistics").select("key", "stats", F.struct(*[v.alias(k) for k, v in said.items()]).alias("said"))
    patterns = stored(rated.groupBy("said").agg(F.count("*").alias("n")), "vote-patterns")
    weights = learn_weights(patterns.select("said.*", "n"), list(said))
    return rated.select("key", "stats", good_probability([F.col(f"said.{k}") for k in said], weights).alias("good_probability"))


def quality_verdicts(spark: SparkSession, tables: str) -> DataFrame:
    """Text statistics of every document, a plain length and repetition test, and whether to keep it.

    A text stays if it passes the plain test and is more likely good than bad.
    """
    rated = rate_quality(read(spark, tables, "documents"))
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    counts = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    return rated.select("key.doc_id", *[f"stats.{c}" for c in counts], "good_probability").select(
        "doc_id", *counts, failed.alias("base_failed"), (~failed & (F.col("good_probability") >= 0.5)).alias("kept"),
        "good_probability")

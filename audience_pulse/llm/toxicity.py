"""Toxicity scores from a weighted lexicon, matched by an Aho-Corasick automaton.

Texts are folded before matching: look-alike letters of other scripts and digits used
as letters become plain ones, and all that isn't a letter becomes a space.  The lexicon
is learned from labelled documents: words found far more often in toxic ones, weighted
by their log-odds.  A match inside an exception phrase doesn't count.  The matched
weight, in all and per word of text, gives the score through a logistic fit.
"""

from __future__ import annotations

import re
from functools import cache

import ahocorasick
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, LongType, StringType, StructField, StructType

from audience_pulse.llm.tables import held_out, read, stored, unit_hash

#: Words of the lexicon from the start, with the weight of a plain insult.
SEED_WORDS = ("clown", "disgusting", "dumb", "filth", "idiot", "imbecile", "jerk", "loser", "moron", "pathetic",
              "scum", "stupid", "trash", "vermin", "worthless")
SEED_WEIGHT = 3.0

#: Intercept and weights where there are too few labelled documents to fit them.
UNFITTED = -4.0, (1.5, 1.0)

#: Harmless phrases that contain such words.
EXCEPTIONS = ("trash can", "trash bag", "trash bin", "clown fish", "circus clown", "sore loser clause")

#: Cyrillic and Greek letters, and digits, each with the Latin letter it is mistaken for.
LOOK_ALIKES = dict(zip("аеіјкмнорстухѕԁɡαειικνορτυχ0134578", "aeijkmhopctyxsdgaeiiknoptuxoieastb"))

_FOLD = str.maketrans({chr(c): " " for c in range(128) if not chr(c).isalnum()}
                      | dict.fromkeys("«»“”„‘’…–—¿¡ 　", " ") | dict.fromkeys("​‌‍­", None)
                      | {**LOOK_ALIKES, "2": " ", "6": " ", "9": " "})
_SYMBOL_LETTER = re.compile(r"(?<=[^\W\d_])[@$](?=[^\W\d_])")


def fold(text: str) -> str:
    """Plain lower-case words between spaces."""
    text = text.lower()
    if "@" in text or "$" in text:
        text = _SYMBOL_LETTER.sub(lambda m: "a" if m[0] == "@" else "s", text)
    return text.translate(_FOLD)


#: Texts whose words are Python strings at a time; those of a whole batch take many times its size.
PIECE = 200


@F.arrow_udf(ArrayType(StringType()))
def _distinct_words(texts: pa.Array) -> pa.Array:
    return pa.concat_arrays([
        pa.array([list(set(fold(text or "").split())) for text in texts.slice(k, PIECE).to_pylist()], pa.list_(pa.string()))
        for k in range(0, max(1, len(texts)), PIECE)])


@cache
def _automaton(lexicon: tuple[tuple[str, float], ...], exceptions: tuple[str, ...]) -> ahocorasick.Automaton:
    automaton = ahocorasick.Automaton()
    for word, weight in lexicon:
        automaton.add_word(f" {word} ", (len(word), weight))
    for phrase in exceptions:
        automaton.add_word(f" {fold(phrase)} ", (len(phrase), None))
    automaton.make_automaton()
    return automaton


def matched_weight(text: str, lexicon: tuple[tuple[str, float], ...], exceptions: tuple[str, ...]) -> tuple[float, int]:
    """Total weight of the lexicon words in a text, and its number of words."""
    words = fold(text).split()
    if not words or not lexicon:
        return 0.0, len(words)
    found, spared = [], []
    for end, (size, weight) in _automaton(lexicon, exceptions).iter(f" {' '.join(words)} "):
        (spared if weight is None else found).append((end - size, end, weight))
    spared.sort()
    total, reach, k = 0.0, -1, 0
    for start, end, weight in sorted(found):
        while k < len(spared) and spared[k][0] <= start:  # `reach`: how far exceptions go that begin by here
            reach, k = max(reach, spared[k][1]), k + 1
        total += weight if end > reach else 0.0
    return total, len(words)


def word_counts(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """(word, part, toxic, clean): how many toxic and clean documents of each part hold a word.

    `labels` (doc_id, toxic, part) must be small enough to broadcast.
    """
    rows = docs.join(F.broadcast(labels), "doc_id").select("part", "toxic", F.explode(_distinct_words("text")).alias("word"))
    return rows.groupBy("word", "part").agg(F.count_if(F.col("toxic") == 1).alias("toxic"),
                                            F.count_if(F.col("toxic") == 0).alias("clean"))


def learn_lexicon(counts: DataFrame, toxic: int, clean: int, least_odds: float = 3.0, least_z: float = 2.0,
                  most_words: int = 20_000) -> list[tuple[str, float]]:
    """Words that are typical of toxic documents, with their weights.

    `counts` has (word, toxic, clean), out of `toxic` and `clean` documents in all.  A
    word enters if its log-odds ratio is `least_odds` or more and lies `least_z`
    deviations above zero; its weight is the ratio less one deviation.  The
    `most_words` surest ones stay, with the seed words.
    """
    counts = counts.groupBy("word").agg(F.sum("toxic").alias("t"), F.sum("clean").alias("c")).where(F.col("t") >= 2)
    odds = lambda n, of: F.log((F.col(n) + 0.5) / (F.lit(of) - F.col(n) + 0.5))
    ratio = odds("t", toxic) - odds("c", clean)
    deviation = F.sqrt(1 / (F.col("t") + 0.5) + 1 / (F.col("c") + 0.5))
    surest = counts.select("word", ratio.alias("ratio"), (ratio - deviation).alias("weight"), (ratio / deviation).alias("z"))
    surest = surest.where((F.col("ratio") >= least_odds) & (F.col("z") >= least_z))
    learned = {r.word: r.weight for r in surest.orderBy(F.desc("z"), "word").limit(most_words).collect()}
    return sorted(({word: SEED_WEIGHT for word in SEED_WORDS} | learned).items())


def match_lexicon(docs: DataFrame, lexicon: list[tuple[str, float]], exceptions: tuple[str, ...] = EXCEPTIONS) -> DataFrame:
    """`docs` as structs `doc` with `match`: the matched weight and the number of words."""
    lexicon = tuple(lexicon)

    @F.arrow_udf(StructType([StructField("weight", DoubleType()), StructField("n_words", LongType())]))
    def match(texts: pa.Array) -> pa.Array:
        found = [matched_weight(text.as_py() or "", lexicon, exceptions) for text in texts]
        return pa.array([{"weight": weight, "n_words": n} for weight, n in found],
                        pa.struct([("weight", pa.float64()), ("n_words", pa.int64())]))

    return docs.select(F.struct("*").alias("doc"), match("text").alias("match"))


def features(match: Column) -> Column:
    """The matched weight, and the same per hundred words, both on a log scale."""
    return F.array(F.log1p(match["weight"]), F.log1p(100 * match["weight"] / F.greatest(match["n_words"], F.lit(20))))


class ToxicityModel:
    """A lexicon with a logistic fit of the matched weight."""

    def __init__(self, lexicon: list[tuple[str, float]], intercept: float, weights: tuple[float, float]):
        self.lexicon, self.intercept, self.weights = lexicon, intercept, weights

    def score(self, docs: DataFrame) -> DataFrame:
        """`docs` as structs `doc` with `score`, from 0 to 1; a NULL text counts as an empty one."""
        x = features(F.col("match"))
        odds = self.intercept + self.weights[0] * x[0] + self.weights[1] * x[1]
        return match_lexicon(docs, self.lexicon).select("doc", (1 / (1 + F.exp(-odds))).alias("score"))


def train(docs: DataFrame, labels: DataFrame, most_documents: int = 100_000, seed: int = 1) -> ToxicityModel:
    """Learn from labelled documents (doc_id, toxic 0/1), about `most_documents` of them at most.

    Where more are labelled, a hash of doc_id picks the ones to learn from.  Repeated
    labels of a document count as toxic if one is.  The logistic fit uses one half of the
    documents with a lexicon from the other half, so words met by chance don't mislead it.
    With too few labels of either kind, fixed values stand in for the fit.
    """
    labels = labels.where("doc_id is not null and toxic in (0, 1)").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    share = most_documents / max(1, labels.count())
    chance = unit_hash(seed, F.col("doc_id"))
    labels = stored(labels.where(chance < share).withColumn("part", (chance / share * 1000).cast("int") % 2), "toxicity-labels")
    docs = docs.select("doc_id", "text")
    counts = stored(word_counts(docs, labels), "toxicity-words")
    sizes = {r.part: r for r in labels.groupBy("part").agg(F.count_if(F.col("toxic") == 1).alias("toxic"),
                                                           F.count_if(F.col("toxic") == 0).alias("clean")).collect()}
    lexicon = learn_lexicon(counts, sum(r.toxic for r in sizes.values()), sum(r.clean for r in sizes.values()))
    if len(sizes) < 2 or not all(r.toxic and r.clean for r in sizes.values()):
        return ToxicityModel(lexicon, *UNFITTED)
    half = learn_lexicon(counts.where("part = 0"), sizes[0].toxic, sizes[0].clean)
    rows = match_lexicon(docs.join(F.broadcast(labels.where("part = 1")), "doc_id"), half)
    rows = stored(rows.select("doc.toxic", features(F.col("match")).alias("x")), "toxicity-features")
    if rows.select("toxic").distinct().count() < 2:
        return ToxicityModel(lexicon, *UNFITTED)
    fit = LogisticRegression(featuresCol="features", labelCol="toxic", regParam=1e-3).fit(
        rows.select(F.col("toxic").cast("double"), array_to_vector("x").alias("features")))
    return ToxicityModel(lexicon, float(fit.intercept), tuple(map(float, fit.coefficients)))


def toxicity_scores(spark: SparkSession, tables: str) -> DataFrame:
    """A toxicity score for every document.  A fifth of the documents is held out from learning."""
    docs = read(spark, tables, "documents").select("doc_id", "text")
    labels = read(spark, tables, "labels").where(~held_out(F.col("doc_id"), 5))
    scored = train(docs, labels).score(docs)
    return scored.select("doc.doc_id", held_out(F.col("doc.doc_id"), 5).alias("held_out"), "score",
                         (F.col("score") >= 0.5).cast("int").alias("predicted"))

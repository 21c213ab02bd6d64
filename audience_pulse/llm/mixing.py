"""Mixing the sources of a corpus to target weights by Poisson replication.

Each source gets a mean number of copies per document, so that the expected text it
contributes meets its target.  A document's own number of copies comes from a hash of
the document, put through the inverse Poisson distribution with that mean: it needs no
state, can be computed anywhere, and is the same in every run.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from audience_pulse.llm.tables import read, stored, unit_hash


def source_sizes(docs: DataFrame) -> DataFrame:
    """(source, chars): the text that each source holds; NULL is a source too."""
    return docs.groupBy("source").agg(F.sum(F.coalesce(F.char_length("text"), F.lit(0))).cast("double").alias("chars"))


def tempered_weights(sizes: DataFrame, exponent: float = 0.5) -> DataFrame:
    """(source, weight) in proportion to a power of the source's size; below 1, small sources gain."""
    return sizes.select("source", F.pow("chars", F.lit(exponent)).alias("weight"))


def poisson_steps(mean: Column) -> Column:
    """Cumulated Poisson probabilities of 0, 1, 2, ... copies, to where the rest is below rounding.

    The number of steps at or below a uniform number in [0, 1) has that distribution.
    """
    last = F.ceil(mean + 9 * F.sqrt(mean) + 20).cast("int")
    start = F.struct((-mean).alias("log"), F.array(F.exp(-mean)).alias("steps"))
    grown = F.aggregate(F.sequence(F.lit(1), last), start, lambda a, k: F.struct(
        (a["log"] + F.ln(mean) - F.ln(k)).alias("log"),
        F.concat(a["steps"], F.array(F.element_at(a["steps"], -1) + F.exp(a["log"] + F.ln(mean) - F.ln(k)))).alias("steps")))
    return F.when(mean > 0, grown["steps"]).otherwise(F.array(F.lit(1.0)))


#: Up to this mean, numbers of copies come from the exact distribution.
MOST_EXACT = 500.0


def many_copies(mean: Column, chance: Column) -> Column:
    """The inverse Poisson distribution at `chance`, for large means: a normal one, corrected for skew.

    The normal quantile is a rational approximation that is off by less than 0.00045.
    """
    tail = F.sqrt(-2 * F.log(F.greatest(F.least(chance, 1 - chance), F.lit(2.0 ** -54))))
    upper = tail - (2.515517 + 0.802853 * tail + 0.010328 * tail * tail) / (
        1 + 1.432788 * tail + 0.189269 * tail * tail + 0.001308 * tail * tail * tail)
    z = F.when(chance < 0.5, -upper).otherwise(upper)
    return F.greatest(F.lit(0), F.round(mean + z * F.sqrt(mean) + (z * z - 1) / 6).cast("int"))


def copies_per_source(sizes: DataFrame, weights: DataFrame, size_factor: float = 1.0) -> DataFrame:
    """(source, mean_copies, steps) for an output of `size_factor` times the text of `sizes`.

    Above `MOST_EXACT` copies there are no steps, and `many_copies` takes their place.  Sources without text, without a weight or with one that isn't positive get no copies.
    """
    weights = weights.select(F.col("source").alias("name"), "weight").where(F.col("weight") > 0)
    shares = sizes.where(F.col("chars") > 0).join(weights, F.col("source").eqNullSafe(F.col("name")))
    totals = stored(shares.agg(F.sum("weight").alias("all_weight")).crossJoin(sizes.agg(F.sum("chars").alias("all_chars"))), "mix-totals")
    mean = F.lit(size_factor) * F.col("weight") / F.col("all_weight") * F.col("all_chars") / F.col("chars")
    return shares.join(totals, F.lit(True)).select("source", mean.alias("mean_copies")).withColumn(
        "steps", F.when(F.col("mean_copies") <= MOST_EXACT, poisson_steps(F.col("mean_copies"))))


def mix_sources(docs: DataFrame, weights: DataFrame | None = None, size_factor: float = 1.0, seed: int = 1) -> DataFrame:
    """The mixed corpus in random order, as structs `doc` with `copy` (1 for the first) and `mean_copies`.

    `weights` has (source, weight), each source once; without it, sources weigh as the
    square root of their text.  Rows equal in doc_id and text get equal numbers of
    copies.  Means hold in expectation, so they aren't kept exactly for small sources.
    """
    sizes = stored(source_sizes(docs), "source-sizes")
    rates = stored(copies_per_source(sizes, weights or tempered_weights(sizes), size_factor), "mix-rates")
    rates = rates.withColumnRenamed("source", "name")
    rows = docs.select(F.struct("*").alias("doc")).join(rates, F.col("doc.source").eqNullSafe(F.col("name")))
    chance = unit_hash(seed, F.col("doc.doc_id"), F.col("doc.text"))
    copies = F.when(F.col("steps").isNull(), many_copies(F.col("mean_copies"), chance)).otherwise(
        F.size(F.filter("steps", lambda step: step <= chance)))
    rows = rows.select("doc", "mean_copies", copies.alias("copies")).where(F.col("copies") > 0)
    rows = rows.select("doc", "mean_copies", F.explode(F.sequence(F.lit(1), "copies")).alias("copy"))
    place = F.xxhash64(F.lit(seed + 1), "doc.doc_id", F.xxhash64("doc.text"), "copy")
    return rows.withColumn("place", place).repartition("place").sortWithinPartitions("place").drop("place")


def source_mixture(spark: SparkSession, tables: str) -> DataFrame:
    """All documents, replicated so that sources weigh as the square root of their text, in random order."""
    mixed = mix_sources(read(spark, tables, "documents"))
    return mixed.select("doc.doc_id", "copy", "doc.text", "doc.lang", "doc.source", "doc.n_chars", "mean_copies")

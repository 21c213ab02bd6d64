"""From raw documents to a training mixture, in stages that each write a table and read it again.

Toxic documents go first.  Then lines shared by many documents go, one document of each
group of near copies stays, documents that leak benchmark passages go, and the sources
are mixed to their target weights.  Every stage has the columns of `documents`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from audience_pulse.llm import decontaminate, line_dedup, mixing, near_duplicates, toxicity
from audience_pulse.llm.tables import read, stored


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose toxicity score is below one half, by a model learned from the labelled ones."""
    scored = toxicity.train(docs, read(spark, sf_dir, "labels")).score(docs)
    return scored.where(F.col("score") < 0.5).select("doc.*")


def drop_common_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Lines found in ten or more documents stay in the first of them only.

    Documents that are left without any word go: all they held stays elsewhere.
    """
    changed = line_dedup.drop_shared_lines(docs, min_documents=10, keep_first=True)
    changed = changed.where((F.col("n_dropped") == 0) | F.col("kept_text").rlike(r"[^\x20\x09-\x0D]"))
    text = F.when(F.col("n_dropped") > 0, F.col("kept_text")).otherwise(F.col("doc.text"))
    size = F.when(F.col("n_dropped") > 0, F.char_length("kept_text")).otherwise(F.col("doc.n_chars"))
    new = {"text": text, "n_chars": size.cast(docs.schema["n_chars"].dataType)}
    return changed.select(*[new.get(c, F.col(f"doc.`{c}`")).alias(c) for c in docs.columns])


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group linked by near-equal texts: the one with the smallest id."""
    return near_duplicates.one_of_each_group(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without any passage of the benchmark."""
    found = decontaminate.find_passages(docs, read(spark, sf_dir, "benchmark"))
    return found.where(F.size("hits.spans") == 0).select("doc.*")


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sources weighed by the square root of their text, in random order."""
    return mixing.mix_sources(docs).select("doc.*")


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_common_lines),
    ("near copies", drop_near_copies),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("source mixing", mix),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the `documents` table in `sf_dir`."""
    docs = read(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs

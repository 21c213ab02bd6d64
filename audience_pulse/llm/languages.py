"""Language of documents from their text, the page that shows them, and what its host publishes.

The evidence is joined by Bayes' rule.  The prior of a document is the mix of languages
on its host, smoothed towards that of its registered domain, which is smoothed towards
that of the address suffix and then of the whole corpus.  The language that the markup
declares and the letters of the text then weigh in by their likelihoods.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType

from audience_pulse.llm.tables import held_out, lower_ascii, read, stored
from audience_pulse.llm.url_reputation import host_of, registered_domain, shown_document, suffix_of
from audience_pulse.llm.word_arrays import FOLD, Block, blocks

#: Letter triples are counted in this many cells by hash.
CELLS = 1 << 15

#: Neighbouring triples say much the same, so each counts as this part of independent evidence.
TRIPLE_WEIGHT = 0.2


def _triples(block: Block) -> tuple[np.ndarray, np.ndarray]:
    """Cell of each three bytes in a row, and where those of each text begin; none for texts of fewer bytes."""
    data = FOLD[block.data].astype(np.int64)
    cells = (data[:-2] * 5381 + data[1:-1] * 263 + data[2:]) % CELLS if len(data) > 2 else data[:0]
    return cells, block.bounds


def count_triples(docs: DataFrame, languages: list[str]) -> np.ndarray:
    """How often each cell occurs in texts of each language, over all rows of `docs` (lang, text)."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((len(languages), CELLS), np.int64)
        for batch in batches:
            number = np.array([languages.index(x) for x in batch.column(0).to_pylist()])
            for block in blocks(batch.column(1)):
                cells, bounds = _triples(block)
                for row in range(block.rows):
                    own = cells[bounds[row]:max(bounds[row], bounds[row + 1] - 2)]
                    total[number[block.first_row + row]] += np.bincount(own, minlength=CELLS)
        at = np.flatnonzero(total)
        yield pa.record_batch([pa.array(at), pa.array(total.ravel()[at])], ["cell", "n"])

    known = docs.where(F.col("lang").isin(languages)).select("lang", "text")
    sums = known.mapInArrow(count, "cell long, n long").groupBy("cell").agg(F.sum("n").alias("n")).toPandas()
    total = np.zeros(len(languages) * CELLS)
    total[sums["cell"]] = sums["n"]
    return total.reshape(len(languages), CELLS)


def text_evidence(counts: np.ndarray):
    """A column function: log-likelihood of a text in each language."""
    table = (np.log(counts + 0.5) - np.log((counts + 0.5).sum(1, keepdims=True))) * TRIPLE_WEIGHT

    @F.arrow_udf(ArrayType(DoubleType()))
    def evidence(texts: pa.Array) -> pa.Array:
        out = []
        for block in blocks(texts):
            cells, bounds = _triples(block)
            first, end = np.minimum(bounds[:-1], len(cells)), np.clip(bounds[1:] - 2, 0, len(cells))
            for row in table:
                sums = np.concatenate(([0.0], np.cumsum(row[cells])))
                out.append(np.where(end > first, sums[np.maximum(first, end)] - sums[first], 0.0))
        if not out:
            return pa.array([], pa.list_(pa.float64()))
        parts = [np.stack(out[k:k + len(table)], 1) for k in range(0, len(out), len(table))]
        return pa.array(list(np.concatenate(parts)), pa.list_(pa.float64()))
    return evidence


def _mix(rows: DataFrame, level: str, languages: list[str]) -> DataFrame:
    """(level, level_n): labelled documents of each language, by host, domain or suffix."""
    return rows.where(F.col(level).isNotNull()).groupBy(level).agg(
        F.array(*[F.count_if(F.col("lang") == x).cast("double") for x in languages]).alias(f"{level}_n"))


def _smoothed(counts: Column, prior: Column, strength: float) -> Column:
    """Shares of `counts` with the weight of `strength` documents for the prior; the prior alone without counts."""
    total = F.aggregate(counts, F.lit(0.0), lambda a, x: a + x)
    return F.coalesce(F.zip_with(counts, prior, lambda n, p: (n + strength * p) / (total + strength)), prior)


def identify(docs: DataFrame, pages: DataFrame, strength: float = 5.0) -> DataFrame:
    """(doc_id, lang, probability) for each row of `docs` (doc_id, text, lang), learned from those whose `lang` isn't NULL.

    `pages` (doc_id, declared, host) says what is known of where a document comes from, in
    one row at most; either may be NULL.  A NULL text says nothing.  All languages of `docs`
    are told apart.  Without any, `lang` is NULL.  Texts stay where they are: only what
    they say is joined with the pages.
    """
    sizes = docs.where(F.col("lang").isNotNull()).groupBy("lang").count().orderBy(F.desc("count"), "lang").collect()
    if not sizes:
        return docs.select("doc_id", F.lit(None).cast("string").alias("lang"), F.lit(None).cast("double").alias("probability"))
    languages, total = [r.lang for r in sizes], sum(r["count"] for r in sizes)
    evidence = text_evidence(count_triples(docs, languages))
    says = stored(docs.select("doc_id", "lang", evidence("text").alias("text_says")), "text-evidence")
    rows = says.join(pages, "doc_id", "left").select("doc_id", "lang", "declared", "host", "text_says")
    rows = stored(rows.withColumns({"domain": registered_domain(F.col("host")), "suffix": suffix_of(F.col("host"))}), "evidence")
    known = rows.where(F.col("lang").isNotNull())
    rows = rows.drop("lang")
    prior = F.lit([r["count"] / total for r in sizes])
    for level in ("suffix", "domain", "host"):
        rows = rows.join(stored(_mix(known, level, languages), f"{level}-languages"), level, "left")
        prior = _smoothed(F.col(f"{level}_n"), prior, strength)
    declared = stored(_mix(known, "declared", languages), "declared-languages")
    rows = rows.join(declared, "declared", "left")
    sums = [r["count"] + 1.0 for r in sizes]
    markup = F.coalesce(F.zip_with("declared_n", F.lit(sums), lambda n, of: F.ln((n + 0.01) / of)), F.lit([0.0] * len(sums)))
    says = F.zip_with(F.zip_with("prior", "markup", lambda p, m: F.ln(p) + m), "text_says", lambda a, b: a + b)
    rows = rows.select("doc_id", "text_says", prior.alias("prior"), markup.alias("markup")).select("doc_id", says.alias("says"))
    best = F.array_max("says")
    weight = F.aggregate("says", F.lit(0.0), lambda a, x: a + F.exp(x - F.array_max("says")))
    return rows.select("doc_id", F.get(F.lit(languages), F.array_position("says", best).cast("int") - 1).alias("lang"),
                       (1 / weight).alias("probability"))


def document_languages(spark: SparkSession, tables: str) -> DataFrame:
    """The language of every document, learned from four fifths of them; `held_out` marks the rest."""
    declared = lower_ascii(F.regexp_extract("html", r"(?i)<html[^>]*?\slang\s*=\s*[\"']?([a-z]+)", 1))
    pages = read(spark, tables, "pages").select(shown_document(F.col("url")).alias("doc_id"), F.struct(
        "page_id", F.nullif(declared, F.lit("")).alias("declared"), F.nullif(host_of(F.col("url")), F.lit("")).alias("host")).alias("page"))
    pages = pages.where(F.col("doc_id").isNotNull()).groupBy("doc_id").agg(F.min("page").alias("page")).select("doc_id", "page.declared", "page.host")
    known = F.when(~held_out(F.col("doc_id"), 5), F.col("lang"))
    docs = read(spark, tables, "documents").select("doc_id", "text", known.alias("lang"))
    return identify(docs, pages).withColumn("held_out", held_out(F.col("doc_id"), 5))

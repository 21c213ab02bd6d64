"""The best documents for each of many queries at once.

A document's score for a query is a sum over the query's terms, and queries share many
terms.  What they share is found first: pairs of terms that stand together in several
queries become one partial sum, pairs of such sums again, and so on.  The outcome is a
graph in which every partial sum has two parts and any number of users.  For a block of
documents each partial sum is computed once, as one row of numbers, and the score of a
query is the sum of the few rows that are left of it.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from audience_pulse.llm.tables import hash_map, on_map, read, stored
from audience_pulse.llm.word_arrays import LETTERS, blocks

#: Terms of all queries in a block of queries, about; each block reads the documents' terms once.
BLOCK_TERMS = 100_000

#: Numbers that a task computes at a time.
CELLS = 1 << 22

NO_ID = -2 ** 63


def _term_rows(texts: pa.Array, wanted: np.ndarray | None = None) -> Iterator[tuple]:
    """For each block of texts: terms in each text, then rows, hashes and counts of its distinct (wanted) terms."""
    for block in blocks(texts):
        starts, ends, rows = block.spans(LETTERS)
        terms = block.hashes(starts, ends)
        sizes = np.bincount(rows, minlength=block.rows)
        if wanted is not None:
            known = on_map(wanted, terms)
            rows, terms = rows[known], terms[known]
        order = np.lexsort((terms, rows))
        rows, terms = rows[order], terms[order]
        first = np.flatnonzero(np.concatenate([np.ones(min(len(rows), 1), bool), (rows[1:] != rows[:-1]) | (terms[1:] != terms[:-1])]))
        yield block, sizes, rows[first], terms[first], np.diff(np.append(first, len(rows)))


def _query_terms(queries: DataFrame) -> DataFrame:
    """(query, term, times) for the distinct terms of each query (query, text)."""
    def split(batches):
        for batch in batches:
            for block, _, rows, terms, times in _term_rows(batch["text"]):
                ids = batch["query"].to_numpy()[block.first_row + rows]
                yield pa.record_batch({"query": ids, "term": terms.view(np.int64), "times": times})
    return queries.mapInArrow(split, "query long, term long, times long")


def _document_terms(docs: DataFrame, wanted: np.ndarray) -> DataFrame:
    """(doc_id, size, terms, times): all terms of a document counted, and those of any query by hash."""
    def split(batches):
        for batch in batches:
            for block, sizes, rows, terms, times in _term_rows(batch["text"], wanted):
                ends = pa.array(np.searchsorted(rows, np.arange(block.rows + 1)), pa.int32())
                yield pa.record_batch({
                    "doc_id": batch["doc_id"].slice(block.first_row, block.rows), "size": sizes,
                    "terms": pa.ListArray.from_arrays(ends, pa.array(terms.view(np.int64))),
                    "times": pa.ListArray.from_arrays(ends, pa.array(times))})
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        split, "doc_id long, size long, terms array<long>, times array<long>")


@dataclass
class SharedSums:
    """How the scores of several queries are put together from shared partial sums.

    Rows 0 to len(terms) - 1 belong to `terms`, which are sorted.  Each step of `steps`
    adds rows, as sums of two earlier ones (left, right).  Query k sums the rows
    `rest[starts[k]:starts[k + 1]]`.
    """

    queries: np.ndarray
    terms: np.ndarray
    weights: np.ndarray
    steps: list[tuple[np.ndarray, np.ndarray]]
    rest: np.ndarray
    starts: np.ndarray

    @property
    def rows(self) -> int:
        return len(self.terms) + sum(len(left) for left, _ in self.steps)


def share_sums(query: np.ndarray, term: np.ndarray, times: np.ndarray, weight: np.ndarray) -> SharedSums:
    """Find what queries share, given their terms.

    Each query is a list of rows, the most common terms first.  A pair of neighbours that
    at least two places have becomes a row of its own, unless an overlapping pair is more
    common.  This repeats until no pair is left to share.
    """
    terms, first, term = np.unique(term, return_index=True, return_inverse=True)
    common = np.bincount(term)
    order = np.lexsort((term, -common[term], query))
    row, owner = np.repeat(term[order], times[order]), np.repeat(query[order], times[order])
    queries = np.unique(query)
    steps, known, size = [], {}, len(terms)
    while len(row) > 1:
        pair = row[:-1] * (size + 1) + row[1:]
        pair[owner[:-1] != owner[1:]] = -1
        pairs, which, count = np.unique(pair, return_inverse=True, return_counts=True)
        count[pairs < 0] = 0
        rank = np.argsort(np.argsort(count, kind="stable"))[which]
        rank = np.concatenate([[-1], rank, [-1]])
        taken = np.flatnonzero((count[which] > 1) & (rank[1:-1] > rank[:-2]) & (rank[1:-1] >= rank[2:]))
        if not len(taken):
            break
        chosen, place = np.unique(pair[taken], return_inverse=True)
        both = list(zip((chosen // (size + 1)).tolist(), (chosen % (size + 1)).tolist()))
        new = [p for p in both if p not in known]
        known.update((p, size + k) for k, p in enumerate(new))
        steps.append(tuple(np.array(new, np.int64).reshape(-1, 2).T))
        row[taken] = np.array([known[p] for p in both])[place]
        row, owner = np.delete(row, taken + 1), np.delete(owner, taken + 1)
        size += len(new)
    return SharedSums(queries, terms, weight[first], steps, row, np.searchsorted(owner, queries))


def _scores(plan: SharedSums, row: np.ndarray, document: np.ndarray, times: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Scores of all queries (rows) for some documents (columns), from where and how often terms occur."""
    sums = np.zeros((plan.rows, len(lengths)), np.int64)
    sums[row, document] = plan.weights[row] * (1_000_000_000 * times // (1000 * times + 12 * lengths[document]))
    at = len(plan.terms)
    for left, right in plan.steps:
        np.add(sums[left], sums[right], out=sums[at:at + len(left)])
        at += len(left)
    return np.add.reduceat(sums[plan.rest], plan.starts, axis=0)


def _best(plan: SharedSums, documents: DataFrame, most: int, with_terms: int, all_terms: int) -> DataFrame:
    """(query, doc_id, score): the best documents of each partition for each query."""
    def rank(batches):
        best = np.zeros((0, 3), np.int64)
        least = np.ones(len(plan.queries), np.int64)
        step = max(1, CELLS // (plan.rows + len(plan.rest)))
        for batch in batches:
            ids = batch["doc_id"].fill_null(NO_ID).to_numpy()
            lengths = 75 + 25 * batch["size"].to_numpy() * with_terms // max(1, all_terms)
            ends = batch["terms"].offsets.to_numpy()
            terms, times = batch["terms"].values.to_numpy().view(np.uint64), batch["times"].values.to_numpy()
            for low in range(0, len(ids), step):
                high = min(low + step, len(ids))
                part = slice(ends[low], ends[high])
                row = np.searchsorted(plan.terms, terms[part])
                known = plan.terms[np.minimum(row, len(plan.terms) - 1)] == terms[part]
                document = np.repeat(np.arange(high - low), np.diff(ends[low:high + 1]))
                scores = _scores(plan, row[known], document[known], times[part][known], lengths[low:high])
                query, document = np.nonzero(scores >= least[:, None])
                if not len(query):
                    continue
                best = np.concatenate([best, np.stack([query, scores[query, document], ids[low:high][document]], 1)])
                best = best[np.lexsort((best[:, 2], -best[:, 1], best[:, 0]))]
                place = np.arange(len(best)) - np.searchsorted(best[:, 0], best[:, 0])
                least[best[place == most - 1, 0]] = best[place == most - 1, 1]
                best = best[place < most]
        yield pa.record_batch({"query": plan.queries[best[:, 0]], "doc_id": best[:, 2].copy(), "score": best[:, 1].copy()})
    return documents.mapInArrow(rank, "query long, doc_id long, score long")


def _weight(with_terms: int, holders: Column) -> Column:
    return F.floor(1000 * F.log((2 * with_terms + 2) / (2 * holders + 1).cast("double")))


def best_documents(docs: DataFrame, queries: DataFrame, most: int = 20, block_terms: int = BLOCK_TERMS) -> DataFrame:
    """(item_id, rank, doc_id, score): the `most` best of `docs` (doc_id, text) for each of `queries` (item_id, text).

    Terms are runs of ASCII letters, digits and all non-ASCII characters, A-Z lower-cased.
    Rare terms weigh more; further occurrences and long documents count less.  Only scores
    above 0 rank; equal ones rank by doc_id, rows without one first.  Texts without terms,
    NULL included, match nothing.  Each row of `docs` is a document of its own.  Rows of
    `queries` equal in id and text are one query.  Terms are told apart by 64-bit hashes.
    """
    named = queries.select("item_id", "text", F.xxhash64("item_id", "text").alias("query")).dropDuplicates(["query"])
    terms = stored(_query_terms(named.select("query", "text")), "query-terms")
    documents = stored(_document_terms(docs, hash_map(terms.select("term"))), "document-terms")
    with_terms, all_terms = documents.agg(F.count_if(F.col("size") > 0), F.coalesce(F.sum("size"), F.lit(0))).first()
    holders = documents.select(F.explode("terms").alias("term")).groupBy("term").agg(F.count("*").alias("holders"))
    terms = stored(terms.join(holders, "term").withColumn("weight", _weight(with_terms, F.col("holders"))), "term-weights")
    parts = math.ceil(terms.count() / block_terms)
    found = []
    for part in range(parts):
        rows = terms.where(F.pmod("query", F.lit(parts)) == part).toArrow()
        if len(rows):
            columns = [rows[c].to_numpy() for c in ("query", "term", "times", "weight")]
            plan = share_sums(columns[0], columns[1].view(np.uint64), *columns[2:])
            found.append(_best(plan, documents, most, with_terms, all_terms))
    if not found:
        return named.select("item_id", F.lit(0).alias("rank"), F.lit(0).cast("long").alias("doc_id"),
                            F.lit(0).cast("long").alias("score")).limit(0)
    order = Window.partitionBy("query").orderBy(F.desc("score"), "doc_id")
    ranked = reduce(DataFrame.union, found).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)
    doc_id = F.when(F.col("doc_id") != NO_ID, F.col("doc_id"))
    return ranked.join(named.select("query", "item_id"), "query").select("item_id", "rank", doc_id.alias("doc_id"), "score")


def benchmark_sources(spark: SparkSession, tables: str) -> DataFrame:
    """For each benchmark item the 20 documents that match its text best."""
    return best_documents(read(spark, tables, "documents"), read(spark, tables, "benchmark"))

"""Benchmark passages in documents, found by Wu-Manber multi-pattern search over words.

Benchmark items are cut into windows of ten words.  A document is probed at every
ninth pair of words only: a window that occurs there must cover one of the probed
pairs.  The shift table says how far the end of a window is from a pair at least, and
pairs it doesn't know skip all nine positions.  The remaining positions are looked up
by the last pair of a window (its suffix bucket), then by the whole window, and at
last compared word by word.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from audience_pulse.llm.tables import read, stored
from audience_pulse.llm.word_arrays import LETTERS, Block, blocks, windows

_HITS = "struct<n_words: long, spans: array<struct<first: int, end: int>>, items: array<string>>"


def _words(text: str) -> list[bytes]:
    block = next(blocks(pa.array([text])))
    starts, ends, _ = block.spans(LETTERS)
    return [block.data[a:b].tobytes().lower() for a, b in zip(starts, ends)]


class Passages:
    """Search tables for windows of one length."""

    def __init__(self, length: int, passages: dict[tuple[bytes, ...], set[str]]):
        self.length, self.pair = length, min(2, length)
        self.step = length - self.pair + 1
        listed = list(passages.items())
        text = pa.array([" ".join(w.decode() for w in words) for words, _ in listed])
        shifts: dict[int, int] = {}
        self.items: dict[int, list[tuple[tuple[bytes, ...], set[str]]]] = defaultdict(list)
        suffixes = set()
        for block in blocks(text):
            starts, ends, rows = block.spans(LETTERS)
            hashes = block.hashes(starts, ends)
            _, whole = windows(hashes, rows, length)
            at, pairs = windows(hashes, rows, self.pair)
            for offset, pair in zip((at % length).tolist(), pairs.tolist()):
                shifts[pair] = min(shifts.get(pair, length), self.step - 1 - offset)
                if offset == self.step - 1:
                    suffixes.add(pair)
            for key, passage in zip(whole.tolist(), listed[block.first_row:]):
                self.items[key].append(passage)
        self.pairs = np.array(sorted(shifts), np.uint64)
        self.shift = np.array([shifts[x] for x in sorted(shifts)], np.int64)
        self.suffixes = np.array(sorted(suffixes), np.uint64)
        self.whole = np.array(sorted(self.items), np.uint64)

    def find(self, block: Block, starts: np.ndarray, ends: np.ndarray, rows: np.ndarray,
             hashes: np.ndarray) -> Iterator[tuple[int, set[str]]]:
        """First word and items of each occurrence."""
        if len(hashes) < self.length:
            return
        _, pairs = windows(hashes, np.zeros(len(hashes), np.int8), self.pair)
        probes = np.arange(0, len(pairs), self.step)
        known, at = _lookup(self.pairs, pairs[probes])
        probes, shift = probes[known], self.shift[at[known]]
        last = (probes[:, None] + np.arange(self.step)).ravel()
        last = last[(np.arange(self.step) >= shift[:, None]).ravel()]
        last = last[(last >= self.step - 1) & (last < len(pairs))]
        last = last[_lookup(self.suffixes, pairs[last])[0]]
        first = last - (self.step - 1)
        first = first[rows[first] == rows[first + self.length - 1]]
        total = _window_hashes(hashes, first, self.length)
        here = _lookup(self.whole, total)[0]
        for word, key in zip(first[here].tolist(), total[here].tolist()):
            found = tuple(block.data[starts[k]:ends[k]].tobytes().lower() for k in range(word, word + self.length))
            for words, items in self.items[key]:
                if words == found:
                    yield word, items


def _lookup(table: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    at = np.minimum(np.searchsorted(table, values), len(table) - 1)
    return table[at] == values, at


def _window_hashes(hashes: np.ndarray, first: np.ndarray, length: int) -> np.ndarray:
    each = hashes[first[:, None] + np.arange(length)].ravel()
    return windows(each, np.repeat(np.arange(len(first)), length), length)[1]


def _tables(items: list, length: int) -> list[Passages]:
    """Windows of `length` words; a shorter item is one window."""
    by_length: dict[int, dict] = defaultdict(lambda: defaultdict(set))
    for name, text in items:
        words = _words(text) if text else []
        size = min(length, len(words))
        for k in range(len(words) - size + 1 if words else 0):
            by_length[size][tuple(words[k:k + size])].add(name)
    return [Passages(size, found) for size, found in sorted(by_length.items())]


def _search(tables: list[Passages]):
    """A column function: words of a text, spans of words inside occurrences, and the items that occur.

    Its second argument holds what earlier tables found in the text, or NULL.
    """
    @F.arrow_udf(_HITS)
    def search(texts: pa.Array, earlier: pa.Array) -> pa.Array:
        out = []
        for block in blocks(texts):
            starts, ends, rows = block.spans(LETTERS)
            hashes = block.hashes(starts, ends)
            first_word = np.searchsorted(rows, np.arange(block.rows + 1))
            spans, items = defaultdict(list), defaultdict(set)
            for passages in tables:
                for word, names in passages.find(block, starts, ends, rows, hashes):
                    row = int(rows[word])
                    begin = word - int(first_word[row])
                    spans[row].append((begin, begin + passages.length))
                    items[row] |= names
            for row in range(block.rows):
                before = earlier[block.first_row + row].as_py() or {"spans": [], "items": []}
                known = [(x["first"], x["end"]) for x in before["spans"]]
                out.append({"n_words": int(first_word[row + 1] - first_word[row]),
                            "spans": _joined(known + spans.get(row, [])),
                            "items": sorted({*before["items"], *items.get(row, ())})})
        return pa.array(out, pa.struct([("n_words", pa.int64()),
                                        ("spans", pa.list_(pa.struct([("first", pa.int32()), ("end", pa.int32())]))),
                                        ("items", pa.list_(pa.string()))]))
    return search


def _joined(spans: list[tuple[int, int]]) -> list[dict]:
    out: list[dict] = []
    for first, end in sorted(spans):
        if out and first <= out[-1]["end"]:
            out[-1]["end"] = max(end, out[-1]["end"])
        else:
            out.append({"first": first, "end": end})
    return out


def _item_blocks(benchmark: DataFrame, block_chars: int) -> Iterator[list]:
    """The benchmark in blocks that fit a task's memory, whatever its size."""
    block, size = [], 0
    for name, text in benchmark.select(F.coalesce(F.col("item_id").cast("string"), F.lit("")), "text").toLocalIterator():
        block.append((name, text))
        size += len(text or "")
        if size >= block_chars:
            yield block
            block, size = [], 0
    yield block


def find_passages(docs: DataFrame, benchmark: DataFrame, length: int = 10, block_chars: int = 8_000_000) -> DataFrame:
    """`docs` as structs `doc`, with `hits`: word count, spans of words that occur in the benchmark, and item ids.

    Words are runs of ASCII letters, digits and non-ASCII characters, A-Z lower-cased.
    A window is `length` consecutive words of an item, or all of a shorter item.  A
    benchmark of more than `block_chars` characters is searched for in several passes.
    NULL texts have no words; a NULL item id is reported as an empty string.
    """
    found = docs.select(F.struct("*").alias("doc"), F.lit(None).cast(_HITS).alias("hits"))
    for k, block in enumerate(_item_blocks(benchmark, block_chars)):
        found = stored(found, "passages") if k else found
        found = found.select("doc", _search(_tables(block, length))("doc.text", "hits").alias("hits"))
    return found


def benchmark_overlap(spark: SparkSession, tables: str) -> DataFrame:
    """How much of each document occurs in the benchmark, and which items it leaks."""
    found = find_passages(read(spark, tables, "documents").select("doc_id", "text"), read(spark, tables, "benchmark"))
    n_hit = F.aggregate("hits.spans", F.lit(0).cast("long"), lambda total, x: total + x["end"] - x["first"])
    return found.select("doc.doc_id", "hits.n_words", n_hit.alias("n_hit"),
                        F.size("hits.items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("hits.items", ","), 256).alias("items_sha256"),
                        (n_hit > 0).alias("contaminated"))

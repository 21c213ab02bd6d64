"""Groups of documents whose 64-bit fingerprints differ in few bits.

A fingerprint sums up the hashes of a text's three-word shingles: each bit is what most
of them have there, so similar texts get similar fingerprints.

Pairs of close fingerprints come from joining a binary trie with itself.  Two nodes of
equal depth are walked down together; each level adds their differing bits, and a pair of
nodes with too many is left with all below it.  The upper levels are walked as tables,
until the subtrees of a pair are small enough for one task.  Tasks finish the walk and
return links that connect what they found, never all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType
from xxhash import xxh64_intdigest

from audience_pulse.llm.near_duplicates import components
from audience_pulse.llm.tables import read, stored
from audience_pulse.llm.word_arrays import FOLD

SHINGLE_WORDS = 3
SEED = 42

#: Most differing bits of a link.
DISTANCE = 3

#: Levels of the trie that the tables walk at a time.
LEVELS = 4

#: Most fingerprints below a pair of nodes that one task takes.
TASK_SIZE = 1 << 17

#: Node pairs, or pairs of fingerprints, that a task holds as arrays at a time.
CHUNK = 1 << 19

#: Bytes of a text that are split into words at a time.
PIECE = 1 << 20


def _words(text: bytes) -> Iterator[list[bytes]]:
    """The words of a text in stretches; each begins with the last words of the one before."""
    at, carried = 0, []
    while at < len(text):
        end = at + PIECE
        while end < len(text) and not text[end:end + 1].isspace():
            end += 1
        words = carried + text[at:end].split()
        yield words
        carried, at = words[1 - SHINGLE_WORDS:], end


def text_fingerprint(text: str | None) -> int:
    """The fingerprint of one text; 0 without words."""
    ones, total, words = np.zeros(64, np.int64), 0, []
    for words in _words((text or "").encode().translate(FOLD.tobytes())):
        shingles = map(b" ".join, zip(*(words[k:] for k in range(SHINGLE_WORDS))))
        hashes = np.array([xxh64_intdigest(s, SEED) for s in shingles], "<u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
        total += len(hashes)
    if not total:
        return xxh64_intdigest(b" ".join(words), SEED) if words else 0
    return int(np.packbits(2 * ones > total, bitorder="little").view("<u8")[0])


@F.arrow_udf(LongType())
def fingerprint(texts: pa.Array) -> pa.Array:
    return pa.array(np.array([text_fingerprint(t.as_py()) for t in texts], np.uint64).view(np.int64))


def _node(depth: int) -> Column:
    """The trie node at `depth` above a fingerprint: its first bits."""
    return F.shiftrightunsigned("fingerprint", 64 - depth)


def _subtree_pairs(prints: DataFrame, distance: int, task_size: int) -> DataFrame:
    """(pair, depth, a, b): pairs of nodes, a = b included, that together cover all close fingerprints.

    Pairs with more than `task_size` fingerprints below them are followed by pairs of
    their descendants instead.
    """
    found, upper = [], None
    for depth in range(LEVELS, 65, LEVELS):
        nodes = stored(prints.groupBy(_node(depth).alias("node")).agg(F.count("*").alias("size")), "trie-nodes")
        a, b = (nodes.select(F.col("node").alias(x), F.col("size").alias(f"{x}_size"),
                             F.shiftrightunsigned("node", LEVELS).alias(f"{x}_above")) for x in "ab")
        if upper is None:
            pairs = a.crossJoin(b)  # of at most 2 ** LEVELS nodes each
        else:
            pairs = upper.select(F.col("a").alias("a_above"), F.col("b").alias("b_above")).join(a, "a_above").join(b, "b_above")
        ordered = (F.col("a_above") != F.col("b_above")) | (F.col("a") <= F.col("b"))
        pairs = pairs.where(ordered & (F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= distance))
        pairs = stored(pairs.select(F.lit(depth).alias("depth"), "a", "b", (F.col("a_size") + F.col("b_size")).alias("size")), "trie-pairs")
        small = (F.col("size") <= task_size) | (F.col("depth") == 64)
        found.append(pairs.where(small))
        upper = pairs.where(~small)
        if upper.isEmpty():
            break
    return reduce(DataFrame.union, found).select(F.xxhash64("depth", "a", "b").alias("pair"), "depth", "a", "b")


def _unite(parent: np.ndarray, i: np.ndarray, j: np.ndarray) -> None:
    """Merge the sets of `i` and `j`; `parent` leads to the smallest member of each set."""
    while len(i):
        while not np.array_equal(parent, up := parent[parent]):
            parent[:] = up
        a, b = parent[i], parent[j]
        apart = a != b
        i, j, a, b = i[apart], j[apart], a[apart], b[apart]
        np.minimum.at(parent, np.maximum(a, b), np.minimum(a, b))


def _all_between(low_a, high_a, low_b, high_b) -> tuple[np.ndarray, np.ndarray]:
    """Every pair of one number from each range of `a` and one from the range of `b` beside it."""
    width = high_b - low_b
    counts = (high_a - low_a) * width
    which = np.repeat(np.arange(len(counts)), counts)
    k = np.arange(len(which)) - np.repeat(np.cumsum(counts) - counts, counts)
    return low_a[which] + k // width[which], low_b[which] + k % width[which]


def close_links(a: np.ndarray, b: np.ndarray | None, depth: int, distance: int = DISTANCE) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect all close fingerprints of two subtrees, or of one if `b` is None.

    `a` and `b` are sorted and distinct; each shares its first `depth` bits.  A node is a range of
    positions, and the 0 bits counted up to each position tell where its halves meet.
    """
    prints = a if b is None else np.concatenate([a, b])
    parent = np.arange(len(prints))
    zeros = {}

    def middle(low, high, level):
        if level not in zeros:
            bits = (prints >> np.uint64(63 - level)) & np.uint64(1)
            zeros[level] = np.concatenate([[0], np.cumsum(bits == 0)])
        return low + zeros[level][high] - zeros[level][low]

    start = (0, len(a), 0, len(a)) if b is None else (0, len(a), len(a), len(prints))
    used = 0 if b is None else int(np.bitwise_count((a[0] ^ b[0]) >> np.uint64(64 - depth)))
    stack = [(depth, np.array([[*start, used]]))]
    while stack:
        level, pairs = stack.pop()
        if len(pairs) > CHUNK:
            stack += [(level, pairs[k:k + CHUNK]) for k in range(0, len(pairs), CHUNK)]
            continue
        low_a, high_a, low_b, high_b, used = pairs.T
        few = (high_a - low_a) * (high_b - low_b) <= 8
        i, j = _all_between(*pairs[few, :4].T)
        near = (i < j) & (np.bitwise_count(prints[i] ^ prints[j]) <= distance)
        _unite(parent, i[near], j[near])
        low_a, high_a, low_b, high_b, used = pairs[~few].T
        if not len(used):
            continue
        mid_a, mid_b = middle(low_a, high_a, level), middle(low_b, high_b, level)
        other = low_a != low_b
        below = [np.stack([low_a, mid_a, low_b, mid_b, used], 1), np.stack([mid_a, high_a, mid_b, high_b, used], 1),
                 np.stack([low_a, mid_a, mid_b, high_b, used + 1], 1),
                 np.stack([mid_a, high_a, low_b, mid_b, used + 1], 1)[other]]
        below = np.concatenate(below)
        alive = (below[:, 0] < below[:, 1]) & (below[:, 2] < below[:, 3]) & (below[:, 4] <= distance)
        stack.append((level + 1, below[alive]))
    _unite(parent, np.arange(len(prints)), parent.copy())
    linked = np.flatnonzero(parent != np.arange(len(prints)))
    return prints[linked], prints[parent[linked]]


def _links(prints: DataFrame, distance: int, task_size: int) -> DataFrame:
    """(a, b): links that connect all of `prints` that are close to each other."""
    pairs = stored(_subtree_pairs(prints, distance, task_size), "subtree-pairs")
    depths = [r.depth for r in pairs.select("depth").distinct().collect()]
    rows = []
    for depth in depths:
        at = pairs.where(F.col("depth") == depth)
        sides = at.select("pair", "depth", F.col("a").alias("node"), F.lit(False).alias("second")).union(
            at.where("a != b").select("pair", "depth", "b", F.lit(True)))
        rows.append(prints.withColumn("node", _node(depth)).join(sides, "node").select("pair", "depth", "second", "fingerprint"))
    if not rows:
        return prints.select(F.col("fingerprint").alias("a"), F.col("fingerprint").alias("b")).limit(0)

    def walk(rows: pa.Table) -> pa.Table:
        prints = rows["fingerprint"].to_numpy().view(np.uint64)
        second = rows["second"].to_numpy()
        b = np.sort(prints[second]) if second.any() else None
        a, b = close_links(np.sort(prints[~second]), b, rows["depth"][0].as_py(), distance)
        return pa.table({"a": a.view(np.int64), "b": b.view(np.int64)})

    return reduce(DataFrame.union, rows).groupBy("pair").applyInArrow(walk, "a long, b long")


def fingerprint_groups(docs: DataFrame, distance: int = DISTANCE, task_size: int = TASK_SIZE) -> DataFrame:
    """(doc_id, fingerprint, component_id) for every row of `docs` (doc_id, text).

    `component_id` is the smallest doc_id reachable over links between fingerprints that
    differ in at most `distance` bits.  Texts without words, NULL included, have
    fingerprint 0 and are linked like others.  Rows without a doc_id take part; a group of
    only such rows has no component_id.
    """
    rows = stored(docs.select("doc_id", fingerprint("text").alias("fingerprint")), "fingerprints")
    prints = stored(rows.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")), "distinct-fingerprints")
    linked = components(_links(prints.select("fingerprint"), distance, task_size)).withColumnRenamed("node", "fingerprint")
    named = prints.join(linked, "fingerprint", "left").withColumn("component", F.coalesce("component", "fingerprint"))
    first = named.groupBy("component").agg(F.min("first_id").alias("component_id"))
    named = stored(named.join(first, "component").select("fingerprint", "component_id"), "fingerprint-groups")
    return rows.join(named, "fingerprint").select("doc_id", "fingerprint", "component_id")


def close_fingerprints(spark: SparkSession, tables: str) -> DataFrame:
    """Every document with its fingerprint as 16 hexadecimal digits and the first document of its group."""
    groups = fingerprint_groups(read(spark, tables, "documents"))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")

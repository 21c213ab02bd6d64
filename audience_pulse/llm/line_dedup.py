"""Lines that many documents share, found by sorting line hashes over the cluster.

Every line gives one narrow row: the hash of its key, its document and its position.
Those rows are range-partitioned by hash and document and sorted, so one pass over a
partition meets the occurrences of a line together and in document order.  A very
common line spreads over several partitions.  The keys at the two ends of each
partition may go on next door; they are settled afterwards by a small aggregate.
The outcome is a compressed bitmap of kept lines per document.  Texts move once,
when the bitmaps are applied.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StringType

from audience_pulse.llm.tables import BLANKS, lower_ascii, read, stored

_FOUND = "edge_key long, ref long, pos int, place long, new_document boolean"


def _ref(docs: DataFrame) -> Column:
    """What tells documents apart: rows equal in id and text are one document."""
    return F.xxhash64(docs["doc_id"], docs["text"])


def _sorted_lines(docs: DataFrame, min_chars: int) -> DataFrame:
    lines = docs.select("doc_id", _ref(docs).alias("ref"),
                        F.posexplode(F.split(F.coalesce("text", F.lit("")), "\n", -1)).alias("pos", "line"))
    lines = lines.withColumn("line", F.trim(lower_ascii(F.col("line")), F.lit(BLANKS)))
    return (lines.where(F.char_length("line") >= max(1, min_chars))
            .select(F.xxhash64("line").alias("key"), "doc_id", "ref", "pos")
            .repartitionByRange("key", "doc_id", "ref").sortWithinPartitions("key", "doc_id", "ref", "pos")
            .select("key", "ref", "pos"))


def _repeated(batches: Iterator[pa.RecordBatch], min_documents: int, keep_first: bool) -> Iterator[pa.RecordBatch]:
    """Lines to drop in one sorted partition, and all lines of its first and last key, marked with that key.

    Only the lines of one key are held at a time.
    """
    place = TaskContext.get().partitionId() << 40

    def rows(key, ref, pos, place, fresh, edge):
        return pa.record_batch([pa.array(key) if edge else pa.nulls(len(key), pa.int64()), pa.array(ref), pa.array(pos),
                                pa.array(place), pa.array(fresh)], ["edge_key", "ref", "pos", "place", "new_document"])

    def numbered(parts):
        nonlocal place
        key, ref, pos = (np.concatenate(x) for x in zip(*parts))
        fresh = np.concatenate(([True], (key[1:] != key[:-1]) | (ref[1:] != ref[:-1])))
        numbers = np.arange(place, place + len(key))
        return key, ref, pos, numbers, fresh

    held, first = [], True
    for batch in batches:
        part = tuple(batch.column(k).to_numpy() for k in range(3))
        if not len(part[0]):
            continue
        if held and part[0][-1] == held[0][0][0]:
            held.append(part)
            continue
        part = numbered([*held, part])
        starts = np.flatnonzero(np.concatenate(([True], part[0][1:] != part[0][:-1])))
        held = [tuple(x[starts[-1]:] for x in part[:3])]
        place += int(starts[-1])
        if first and len(starts) > 1:
            yield rows(*(x[:starts[1]] for x in part), edge=True)
        if len(starts) > 1 + first:
            documents = np.add.reduceat(part[4].astype(np.int64), starts)
            drop = np.repeat(documents >= min_documents, np.diff(np.append(starts, len(part[0]))))
            drop[starts[-1]:] = False
            if first:
                drop[:starts[1]] = False
            if keep_first:
                drop[starts] = False
            if drop.any():
                yield rows(*(x[drop] for x in part), edge=False)
        first = first and len(starts) == 1
    if held:
        yield rows(*numbered(held), edge=True)


@F.arrow_udf(BinaryType())
def _pack(dropped: pa.Array) -> pa.Array:
    def packed(positions):
        bits = np.ones((max(positions) // 8 + 1) * 8, bool)
        bits[positions] = False
        return zlib.compress(np.packbits(bits).tobytes())
    return pa.array([packed(x) for x in dropped.to_pylist()], pa.binary())


@F.arrow_udf(StringType())
def _kept_text(text: pa.Array, keep: pa.Array) -> pa.Array:
    def kept(text, bitmap):
        if bitmap is None:
            return None
        lines = text.split("\n")
        bits = np.unpackbits(np.frombuffer(zlib.decompress(bitmap), np.uint8))
        return "\n".join(line for k, line in enumerate(lines) if k >= len(bits) or bits[k])
    return pa.array(map(kept, text.to_pylist(), keep.to_pylist()), pa.string())


def keep_bitmaps(docs: DataFrame, min_documents: int = 2, min_chars: int = 1, keep_first: bool = True) -> DataFrame:
    """(ref, n_dropped, keep) for each document of `docs` (doc_id, text) that loses lines.

    A line's key is the line without blanks at both ends and with A-Z lower-cased.
    A key of at least `min_chars` characters found in at least `min_documents`
    documents loses all its lines, but for the very first one (by doc_id, then
    position) if `keep_first` is set.  Empty lines always stay.  `keep` holds one
    compressed bit per line; lines past its end stay.  Keys and documents are told
    apart by 64-bit hashes.
    """
    found = stored(_sorted_lines(docs, min_chars).mapInArrow(
        lambda batches: _repeated(batches, min_documents, keep_first), _FOUND), "shared-lines")
    at_edges = found.where(F.col("edge_key").isNotNull())
    often = stored(at_edges.groupBy("edge_key").agg(F.count_if("new_document").alias("documents"),
                                                    F.min("place").alias("first_place"))
                   .where(F.col("documents") >= min_documents), "edge-lines")
    settled = at_edges.join(often, "edge_key")
    if keep_first:
        settled = settled.where(F.col("place") > F.col("first_place"))
    dropped = found.where(F.col("edge_key").isNull()).select("ref", "pos").union(settled.select("ref", "pos"))
    return (dropped.groupBy("ref").agg(F.collect_set("pos").alias("dropped"))
            .select("ref", F.size("dropped").cast("long").alias("n_dropped"), _pack("dropped").alias("keep")))


def drop_shared_lines(docs: DataFrame, min_documents: int = 2, min_chars: int = 1,
                      keep_first: bool = True) -> DataFrame:
    """`docs` as structs `doc`, with `kept_text` (never NULL) and `n_dropped`; see `keep_bitmaps`."""
    bitmaps = stored(keep_bitmaps(docs.select("doc_id", "text"), min_documents, min_chars, keep_first), "keep-bitmaps")
    rows = docs.select(F.struct("*").alias("doc"), _ref(docs).alias("ref")).join(bitmaps.hint("merge"), "ref", "left")
    changed = _kept_text(F.when(F.col("keep").isNotNull(), F.col("doc.text")), "keep")
    return rows.select("doc", F.coalesce("n_dropped", F.lit(0)).alias("n_dropped"),
                       F.coalesce(changed, "doc.text", F.lit("")).alias("kept_text"))


def shared_line_removal(spark: SparkSession, tables: str) -> DataFrame:
    """Every document without the lines found in ten or more documents: line counts and a digest of what stays."""
    docs = read(spark, tables, "documents").select("doc_id", "text")
    lines = F.size(F.split(F.coalesce("doc.text", F.lit("")), "\n", -1)).cast("long")
    return drop_shared_lines(docs, min_documents=10, keep_first=False).select(
        "doc.doc_id", lines.alias("n_lines"), "n_dropped", F.sha2("kept_text", 256).alias("kept_sha256"))

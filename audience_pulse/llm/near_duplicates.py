"""Groups of documents linked by a Jaccard similarity of 0.8 or more on five-word shingles.

This is an exact join in the metric space of Jaccard distances:

1. Equal shingle sets become one node.  A node with so many shingles of its own that no
   other can be near it is done; most of a corpus ends here.
2. The others gather in regions around single shingles, the rarest first.  A node enters
   as many regions as it takes for any two linked nodes to meet in one.
3. In each region a pivot is compared with the members.  Those near it are linked through
   it, so pairs among them need no look.  The rest is joined again around further pivots;
   the triangle inequality rules out pairs whose distances to an earlier pivot differ by
   more than a link allows.  Regions end when one component or no untried pivot is left.

Pivots that are whole documents can't divide the corpus itself: unrelated texts all have
distance 1 from each other, so each would fall into every region.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from audience_pulse.llm.tables import MAP_BITS, hash_map, on_map, read, stored, unit_hash
from audience_pulse.llm.word_arrays import NOT_BLANK, Block, blocks, mix, windows

SHINGLE_WORDS = 5

#: Least similarity of a link, in per cent.
LINK = 80

#: New pivots of a region in its second pass; each later pass takes three times as many.
PIVOTS = 10

#: From how many holders on a shingle counts as more common than those before.
COMMON = (2, 8, 64)


def block_sets(block: Block) -> list[np.ndarray]:
    """The distinct shingles of each text as sorted 64-bit hashes; a shorter text is one shingle, without words none."""
    starts, ends, rows = block.spans(NOT_BLANK)
    words = block.hashes(starts, ends)
    at, hashes = windows(words, rows, SHINGLE_WORDS)
    bounds = np.searchsorted(rows[at], np.arange(block.rows + 1))
    first_word = np.searchsorted(rows, np.arange(block.rows + 1))
    out = []
    for row in range(block.rows):
        if bounds[row] < bounds[row + 1]:
            out.append(np.unique(hashes[bounds[row]:bounds[row + 1]]))
        else:
            few = words[first_word[row]:first_word[row + 1]]
            out.append(windows(few, np.zeros(len(few), np.int8), len(few))[1] if len(few) else few)
    return out


def _lists(sets: list[np.ndarray], kind: type) -> pa.Array:
    ends = np.cumsum([0] + [len(s) for s in sets])
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate(sets).view(kind)))


def row_hash(docs: DataFrame) -> Column:
    """What names a row: those equal in doc_id and text are one."""
    return F.xxhash64(docs["doc_id"], docs["text"])


def _outlines(docs: DataFrame) -> DataFrame:
    """(doc_id, ref, key, n, sample): size and hash of each text's shingle set, and short hashes of a fixed quarter of it."""
    def outline(batches):
        for batch in batches:
            for block in blocks(batch["text"]):
                sets = block_sets(block)
                own = batch.slice(block.first_row, block.rows)
                yield pa.record_batch({
                    "doc_id": own["doc_id"], "ref": own["ref"],
                    "key": pa.array([int(mix(s).sum().view(np.int64)) if len(s) else 0 for s in sets], pa.int64()),
                    "n": pa.array([len(s) for s in sets], pa.int64()),
                    "sample": _lists([s[s < np.uint64(2 ** 62)].astype(np.uint32) for s in sets], np.int32)})
    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", row_hash(docs).alias("ref"), "text").mapInArrow(
        outline, f"doc_id {kind}, ref long, key long, n long, sample array<int>")


def _shingles(docs: DataFrame, refs: DataFrame) -> DataFrame:
    """(node, shingles): the whole sets of the rows named in `refs` (node), once each."""
    wanted = docs.sparkSession.sparkContext.broadcast(hash_map(refs))

    def shingle(batches):
        for batch in batches:
            batch = batch.filter(pa.array(on_map(wanted.value, batch["node"].to_numpy())))
            for block in blocks(batch["text"]):
                own = batch["node"].slice(block.first_row, block.rows)
                yield pa.record_batch({"node": own, "shingles": _lists(block_sets(block), np.int64)})
    rows = docs.select(row_hash(docs).alias("node"), "text").mapInArrow(shingle, "node long, shingles array<long>")
    sets = stored(rows.groupBy("node").agg(F.first("shingles").alias("shingles")).join(refs, "node", "left_semi"), "shingle-sets")
    wanted.destroy()
    return sets


def _may_differ(n: Column) -> Column:
    """How many of `n` shingles a linked partner may lack, at most."""
    return n - F.ceil(n * LINK / 100)


def _nodes_with_company(outlines: DataFrame) -> DataFrame:
    """(node, key, n): distinct sets that aren't too peculiar to have a partner, named by one of their rows."""
    nodes = outlines.where("n > 0").groupBy("key").agg(F.min("ref").alias("node"), F.first("n").alias("n"), F.first("sample").alias("sample"))
    nodes = stored(nodes, "shingle-samples")
    holders = nodes.select("node", F.explode("sample").alias("shingle")).groupBy("shingle").agg(
        F.count("*").alias("holders"), F.min("node").alias("node"))
    own = holders.where("holders = 1").groupBy("node").agg(F.count("*").alias("own"))
    return nodes.drop("sample").join(own, "node", "left").where(
        F.coalesce("own", F.lit(0)) <= _may_differ(F.col("n"))).drop("own")


def _regions(sets: DataFrame) -> DataFrame:
    """(region, node, n, rank, edge, leads): each node in the regions of its rarest shingles, one more than a partner may lack.

    Any order of all shingles lets two linked nodes meet.  This one goes by how common they are, in the levels
    of `COMMON`, then by hash, so that tasks can sort each set on their own.  `rank` counts the node's earlier
    shingles.  `edge` is the share of its shingles that no other node has, and some chance: near copies of
    one text have little of their own at its centre.

    Tasks get the levels as one map for each binary digit.
    """
    slot = F.shiftrightunsigned("shingle", 64 - MAP_BITS).cast("int").alias("slot")
    counts = stored(sets.select(F.explode("shingles").alias("shingle")).select(slot).groupBy("slot").count().where("count > 1"),
                    "shingle-counts")
    level = sum((F.col("count") >= least).cast("int") for least in COMMON)
    first_hash = F.shiftleft(F.col("slot").cast("long"), 64 - MAP_BITS)
    digits = sets.sparkSession.sparkContext.broadcast([
        hash_map(counts.where(level.bitwiseAND(1 << k) > 0).select(first_hash)) for k in range(len(COMMON).bit_length())])

    def enter(batches):
        for batch in batches:
            found = []
            for node, shingles in zip(batch["node"].to_pylist(), batch["shingles"]):
                shingles = shingles.values.to_numpy()
                level = sum(on_map(bits, shingles).astype(np.int8) << k for k, bits in enumerate(digits.value))
                n = len(shingles)
                first = np.lexsort((shingles, level))[:n - -(-n * LINK // 100) + 1]
                own = np.count_nonzero(level == 0)
                rank = np.arange(min(own, len(first)), len(first))
                found.append((shingles[first[rank]], np.full(len(rank), node), np.full(len(rank), n), rank, np.full(len(rank), own / n)))
            if found:
                yield pa.record_batch([pa.array(np.concatenate(c)) for c in zip(*found)], ["region", "node", "n", "rank", "edge"])
    entered = sets.select("node", "shingles").mapInArrow(enter, "region long, node long, n long, rank long, edge double")
    entered = entered.withColumn("edge", F.col("edge") + unit_hash(1, F.col("node")) / 1000)
    regions = stored(entered.withColumn("leads", _leads()), "regions")
    digits.destroy()
    return regions


def _can_link(x: str, y: str) -> Column:
    """Whether two members can be linked if the region's shingle is the rarest one they share.

    All rarer shingles of either are then missing in the other.
    """
    common = F.least(F.col(f"{x}n") - F.col(f"{x}rank"), F.col(f"{y}n") - F.col(f"{y}rank"))
    return 100 * common >= LINK * (F.col(f"{x}n") + F.col(f"{y}n") - common)


def _leads() -> Column:
    """Of two linked members, one at least has this few rarer shingles where they first meet."""
    return (100 + LINK) * F.col("rank") <= (100 - LINK) * F.col("n")


def _similarities(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """`pairs` (node, pivot) with their distance and whether they are linked.

    Each side is written first: Spark then knows when it is small, and leaves the shingle sets where they are.
    """
    one = stored(pairs, "pairs").join(sets.select("node", F.col("shingles").alias("a")), "node")
    both = stored(one, "pair-shingles").join(sets.select(F.col("node").alias("pivot"), F.col("shingles").alias("b")), "pivot")
    both = both.select("node", "pivot", F.size(F.array_intersect("a", "b")).alias("common"), (F.size("a") + F.size("b")).alias("sizes"))
    union = F.col("sizes") - F.col("common")
    return both.select("node", "pivot", (1 - F.col("common") / union).alias("distance"),
                       (100 * F.col("common") >= LINK * union).alias("linked"))


def components(links: DataFrame) -> DataFrame:
    """(node, component): the smallest node reachable, for all nodes of `links` (a, b).

    Each pass takes the smallest label among neighbours, then the label of that label.
    Every node is its own neighbour too, so one join finds its old label with the others.
    """
    ways = F.array(*[F.struct(F.col(x).alias("a"), F.col(y).alias("b")) for x, y in ("ab", "ba", "aa", "bb")])
    links = stored(links.select(F.explode(ways).alias("way")).select("way.*").distinct(), "links")
    labels = stored(links.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("component")), "labels")
    while True:
        old = F.max(F.when(F.col("a") == F.col("b"), F.col("component")))
        near = links.join(labels, F.col("b") == F.col("node")).groupBy("a").agg(old.alias("old"), F.min("component").alias("near"))
        names = labels.select(F.col("node").alias("name"), F.col("component").alias("its"))
        after = stored(near.join(names, F.col("near") == F.col("name")).select(
            F.col("a").alias("node"), "old", F.col("its").alias("component")), "labels")
        changed = after.where("old > component").limit(1).count()
        labels = after.drop("old")
        if not changed:
            return labels


def _join_regions(regions: DataFrame, sets: DataFrame) -> DataFrame:
    """(node, component): the smallest node reachable over links, for all linked nodes."""
    first = regions.where("leads").groupBy("region").agg(F.min(F.struct("edge", "node", "n", "rank")).alias("p")).select(
        "region", F.col("p.node").alias("pivot"), F.col("p.n").alias("p_n"), F.col("p.rank").alias("p_rank"))
    members = regions.join(first, "region").where(F.col("node") != F.col("pivot"))
    tried = stored(_similarities(members.where(_can_link("", "p_")).select("node", "pivot").distinct(), sets), "pivot-pairs")
    links = tried.where("linked").select(F.col("node").alias("a"), F.col("pivot").alias("b"))
    rest = members.join(tried.select("node", "pivot", "distance"), ["node", "pivot"], "left").select(
        "region", "node", "n", "rank", "edge", "leads", "distance")
    most = PIVOTS
    while True:
        joined = components(links)
        rest = rest.join(joined, "node", "left").withColumn("component", F.coalesce("component", "node"))
        rest = stored(rest, "region-rest")
        parts = rest.groupBy("region", "component").agg(F.count("*").alias("size"), F.count_if("leads").alias("leading"))
        state = parts.groupBy("region").agg(F.count("*").alias("parts"), F.sum("leading").alias("leading"),
                                            (F.sum("size") - F.max("size")).alias("outside"),
                                            F.max_by("component", F.struct("size", "component")).alias("largest"))
        # A region is done when one component is left, or no leading member.  Pivots come from the smaller group.
        state = stored(state.where("parts > 1 and leading > 0"), "region-state")
        if state.isEmpty():
            return joined
        rest = rest.join(state, "region")
        by_lead = F.col("leading") <= F.col("outside")
        eligible = F.when(by_lead, F.col("leads")).otherwise(F.col("component") != F.col("largest"))
        central = F.row_number().over(Window.partitionBy("region").orderBy("edge", "node"))
        pivots = rest.where(eligible).withColumn("place", central).where(F.col("place") <= most)
        pivots = stored(pivots.select("region", *[F.col(c).alias(f"p_{c}") for c in ("node", "n", "rank", "distance", "component")]), "region-pivots")
        most *= 3
        rest = rest.drop("parts", "leading", "outside", "largest")
        near = F.abs(F.col("distance") - F.col("p_distance")) <= 1.000001 - LINK / 100
        pairs = rest.join(pivots, "region").where(
            (F.col("component") != F.col("p_component")) & _can_link("", "p_") & F.coalesce(near, F.lit(True)))
        pairs = pairs.select(F.greatest("node", "p_node").alias("node"), F.least("node", "p_node").alias("pivot")).distinct()
        new = stored(_similarities(pairs.join(tried.select("node", "pivot"), ["node", "pivot"], "left_anti"), sets), "pivot-pairs")
        tried = tried.unionByName(new)
        # What is joined already needs one link for each node.
        links = joined.union(new.where("linked").select("node", "pivot")).toDF("a", "b")
        rest = rest.join(pivots.select("region", F.col("p_node").alias("node")), ["region", "node"], "left_anti").drop("component")


def set_groups(docs: DataFrame, outlines: DataFrame) -> DataFrame:
    """(key, component): for shingle sets linked with others, by the hash of the set."""
    near = stored(_nodes_with_company(outlines), "shingle-nodes")
    sets = _shingles(docs, near.select("node"))
    return _join_regions(_regions(sets), sets).join(near.select("node", "key"), "node").select("key", "component")


def _grouped(docs: DataFrame) -> DataFrame:
    """(doc_id, ref, key, n, group) for every row; rows without words are groups of their own."""
    outlines = stored(_outlines(docs), "shingle-outlines")
    groups = set_groups(docs, outlines)
    rows = outlines.drop("sample").join(groups, "key", "left")
    alone = F.concat(F.lit("r"), "ref")
    group = F.when(F.col("n") == 0, alone).otherwise(F.coalesce(F.concat(F.lit("c"), "component"), F.col("key").cast("string")))
    return stored(rows.select("doc_id", "ref", "key", "n", group.alias("group")), "shingle-groups")


def near_duplicates(docs: DataFrame) -> DataFrame:
    """(doc_id, key, n_shingles, component_id) for every row of `docs` (doc_id, text).

    `component_id` is the smallest doc_id reachable over links.  Documents without words
    are linked with nothing.  Rows without a doc_id take part; a group of only such rows
    has no component_id.  Shingles and sets are told apart by 64-bit hashes.
    """
    rows = _grouped(docs.select("doc_id", "text"))
    first = rows.groupBy("group").agg(F.min("doc_id").alias("component_id"))
    return rows.join(first, "group").select("doc_id", "key", F.col("n").alias("n_shingles"), "component_id")


def one_of_each_group(docs: DataFrame) -> DataFrame:
    """The rows of `docs` that stay when each group keeps one document: that with its smallest doc_id.

    Of a group without any doc_id, one row stays as well.  Documents without words stay.
    Of rows equal in doc_id and text, one stays.
    """
    rows = _grouped(docs.select("doc_id", "text"))
    order = F.struct(F.col("doc_id").isNull().alias("last"), "doc_id", "ref")
    kept = stored(rows.groupBy("group").agg(F.min(order)["ref"].alias("ref")).select("ref"), "kept-documents")
    named = docs.select(F.struct("*").alias("doc"), row_hash(docs).alias("ref"))
    return named.join(kept.hint("merge"), "ref", "left_semi").dropDuplicates(["ref"]).select("doc.*")


def near_duplicate_groups(spark: SparkSession, tables: str) -> DataFrame:
    """Every document with the size of its shingle set and the first document of its group."""
    return near_duplicates(read(spark, tables, "documents")).select("doc_id", "n_shingles", "component_id")

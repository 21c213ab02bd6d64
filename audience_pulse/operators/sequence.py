"""Order-dependent computations spread over many tasks.

A window without PARTITION BY runs in one task.  These helpers cut the ordered
rows into blocks by value ranges of the leading sort column, do the work inside
each block, and carry what crosses block boundaries through a small per-block
table.  The result is exact, and the work is spread out.

Block bounds are quantiles of the leading column, computed once (a few
numbers on the driver), and a row's block is a pure function of its value.
So every branch that reads the blocks agrees on them, also when a task is
retried, and equal leading values always share a block.  The per-block table
has one row per block, a number the caller controls, so broadcasting it is
safe.
"""

from __future__ import annotations

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BLOCK = "_block"


def _num_blocks(df: DataFrame, num_blocks: int | None) -> int:
    if num_blocks:
        return num_blocks
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def value_blocks(df: DataFrame, lead: str, num_blocks: int | None = None,
                 bounds_from: DataFrame | None = None) -> DataFrame:
    """``df`` with ``_block``: -1 for a NULL ``lead``, else 0..n-1 by value range.

    Bounds only balance the blocks, so they may come from a cheaper source
    (``bounds_from``, e.g. the raw column before deduplication).
    """
    n = _num_blocks(df, num_blocks)
    bounds = []
    if n > 1:
        probs = [i / n for i in range(1, n)]
        source = (bounds_from if bounds_from is not None else df).select(lead)
        found = source.approxQuantile(lead, probs, 1.0 / (4 * n))
        bounds = sorted({float(b) for b in found if b is not None and b == b})
    # A binary search over the bounds (Bucketizer) rather than one comparison
    # per bound, so thousands of blocks stay cheap per row.
    if not bounds:
        return df.withColumn(BLOCK, F.when(F.col(lead).isNull(), F.lit(-1)).otherwise(F.lit(0)))
    splits = [float("-inf"), *bounds, float("inf")]
    keyed = df.withColumn("_lead", F.col(lead).cast("double"))
    blocked = Bucketizer(splits=splits, inputCol="_lead", outputCol="_bucket", handleInvalid="keep").transform(keyed)
    block = F.when(F.col(lead).isNull(), F.lit(-1)).otherwise(F.col("_bucket").cast("int"))
    return blocked.withColumn(BLOCK, block).drop("_lead", "_bucket")


def _before_in_block_order(per_block: DataFrame, value: str, name: str, how: str) -> DataFrame:
    before = Window.orderBy(BLOCK).rowsBetween(Window.unboundedPreceding, -1)
    agg = F.sum(value) if how == "sum" else F.max(value)
    return F.broadcast(per_block.select(BLOCK, agg.over(before).alias(name)))


def global_row_number(df: DataFrame, lead: str, order: list, name: str = "position",
                      num_blocks: int | None = None, within: list | None = None) -> DataFrame:
    """Add the 1-based position of each row in ``order``, which must be total
    and start with column ``lead`` (ascending, NULLs first).

    With ``within``, rows are numbered anew for each value of those columns.
    """
    keys = [*(within or []), BLOCK]
    blocks = value_blocks(df, lead, num_blocks)
    in_block = blocks.withColumn("_rn", F.row_number().over(Window.partitionBy(*keys).orderBy(*order)))
    per_block = blocks.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"))
    if within:
        before = Window.partitionBy(*within).orderBy(BLOCK).rowsBetween(Window.unboundedPreceding, -1)
        offsets = per_block.select(*keys, F.sum("_n").over(before).alias("_off"))
    else:
        offsets = _before_in_block_order(per_block, "_n", "_off", "sum")
    return (in_block.join(offsets, keys)
            .withColumn(name, (F.coalesce(F.col("_off"), F.lit(0)) + F.col("_rn")).cast("bigint"))
            .drop(BLOCK, "_rn", "_off"))


def max_before(df: DataFrame, lead: str, order: list, value: str, name: str,
               num_blocks: int | None = None, bounds_from: DataFrame | None = None) -> DataFrame:
    """Add the largest ``value`` among rows strictly earlier in ``order``
    (NULL for the first row); ``order`` starts with ``lead``."""
    blocks = value_blocks(df, lead, num_blocks, bounds_from)
    w = Window.partitionBy(BLOCK).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    in_block = blocks.withColumn("_in", F.max(value).over(w))
    per_block = blocks.groupBy(BLOCK).agg(F.max(value).alias("_m"))
    offsets = _before_in_block_order(per_block, "_m", "_prev", "max")
    return (in_block.join(offsets, BLOCK)
            .withColumn(name, F.greatest(F.col("_in"), F.col("_prev")))
            .drop(BLOCK, "_in", "_prev"))


def gap_sessions(df: DataFrame, time_col: str, tiebreak: str, gap: int, name: str = "session_id",
                 num_blocks: int | None = None) -> DataFrame:
    """Number the sessions of one global sequence: a row starts a new session
    when it comes more than ``gap`` after the previous row in time order.

    Rows get ``session_id`` = the number of session starts up to and including
    them, so ids are 1, 2, ... in time order.
    """
    order: list[Column] = [F.col(time_col), F.col(tiebreak)]
    blocks = value_blocks(df, time_col, num_blocks)
    w = Window.partitionBy(BLOCK).orderBy(*order)
    marked = blocks.withColumn("_prev_t", F.lag(time_col).over(w)).withColumn(
        "_start", (F.col("_prev_t").isNotNull() & ((F.col(time_col) - F.col("_prev_t")) > F.lit(gap))).cast("int"))
    per_block = marked.groupBy(BLOCK).agg(F.min(time_col).alias("_first"), F.max(time_col).alias("_last"),
                                          F.sum("_start").alias("_inner"))
    ordered = Window.orderBy(BLOCK)
    before = ordered.rowsBetween(Window.unboundedPreceding, -1)
    links = (per_block
             .withColumn("_prev_last", F.lag("_last").over(ordered))
             .withColumn("_first_starts", (F.col("_prev_last").isNull()
                                           | ((F.col("_first") - F.col("_prev_last")) > F.lit(gap))).cast("int"))
             .withColumn("_starts", F.col("_inner") + F.col("_first_starts"))
             .withColumn("_off", F.coalesce(F.sum("_starts").over(before), F.lit(0))))
    links = F.broadcast(links.select(BLOCK, "_off", "_first_starts"))
    running = F.sum("_start").over(w.rowsBetween(Window.unboundedPreceding, 0))
    return (marked.join(links, BLOCK)
            .withColumn(name, (F.col("_off") + F.col("_first_starts") + running).cast("bigint"))
            .drop(BLOCK, "_prev_t", "_start", "_off", "_first_starts"))

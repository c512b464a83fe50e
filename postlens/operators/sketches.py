"""Frequent values of a column in bounded memory.

Values are dealt into buckets by hash, and each bucket keeps a summary of its
most frequent values. Summaries are made before the shuffle and merged after it,
so a single very frequent value costs no more than any other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BUCKETS = 64


def heavy_hitters(items: DataFrame, top: int = 20, tracked: int = 4096) -> DataFrame:
    """The ``top`` most frequent values of the single column ``item``, estimated.

    Returns ``item, est_count``, ranked by estimate, then item; NULLs don't
    count. Counts are exact while a bucket has no more than ``tracked`` values,
    and off by less than 4 / ``tracked`` of all rows otherwise. If all values are
    about as rare, a summary names none of them; the smallest value of each bucket
    then fills the result, with an estimate of 0 that lies within this bound.
    """
    summary = F.expr(f"approx_top_k(item, {int(top)}, {int(tracked)})")
    buckets = (
        items.filter(F.col("item").isNotNull())
        .groupBy(F.pmod(F.xxhash64("item"), F.lit(BUCKETS)).alias("bucket"))
        .agg(summary.alias("top"), F.min("item").alias("any"))
    )
    rest = F.array(F.struct(F.col("any").alias("item"), F.lit(0).cast("long").alias("count")))
    found = buckets.select(F.inline(F.concat("top", rest)))
    return (
        found.groupBy("item")
        .agg(F.max("count").alias("est_count"))
        .orderBy(F.desc("est_count"), "item")
        .limit(top)
    )

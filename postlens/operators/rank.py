"""Counting and top-k ranking.

Counts are plain ``groupBy().count()``: Spark aggregates map-side first, so a
very frequent word or a hot key costs one partial row per task, not a skewed
reduce.  Global top-k fuses sort and limit (``TakeOrderedAndProject``), and the
per-group form uses ``row_number() <= k``, which Spark turns into a partial
group limit before the shuffle.  Ties are broken by the key, ascending, so the
result is deterministic.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def count_by(df: DataFrame, keys: list[str], name: str = "count") -> DataFrame:
    """Row count per distinct key (NULL keys form their own group)."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))


def top_k(
    counts: DataFrame,
    k: int,
    by: str = "count",
    tie: str = "content",
    groups: list[str] | None = None,
) -> DataFrame:
    """The first ``k`` rows by ``by`` descending then ``tie`` ascending, with ``rank``.

    With ``groups`` the ranking restarts within each group.  ``rank`` is a
    1-based INT; the result keeps every other column.
    """
    order = [F.col(by).desc(), F.col(tie).asc()]
    if groups:
        w = Window.partitionBy(*groups).orderBy(*order)
        ranked = counts.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k)
    else:
        # The window runs over at most k rows that survive the fused sort+limit.
        ranked = counts.orderBy(*order).limit(k).withColumn(
            "rank", F.row_number().over(Window.orderBy(*order))
        )
    return ranked.withColumn("rank", F.col("rank").cast("int"))

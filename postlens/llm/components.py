"""Connected components of a graph whose links are rows of a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postlens.llm.store import saved


def components(links: DataFrame) -> DataFrame:
    """The smallest node that each linked node is connected to, as (node, root).

    ``links`` has columns ``a`` and ``b``; a link to itself keeps a node alone.
    Every round points each node and its neighbours to the smallest one among
    them, and then to that one's own smallest, until nothing changes. Rounds work
    on links, never on whole components, and their number grows with the
    logarithm of the longest path.
    """
    both = saved(links.select("a", "b").union(links.select("b", "a")).distinct(), "links")
    least = F.least(F.min("b"), F.col("a"))
    roots = saved(both.groupBy("a").agg(least.alias("root")).withColumnRenamed("a", "node"), "roots")
    total = None
    while True:
        now = roots.agg(F.sum(F.col("root").cast("decimal(38,0)"))).first()[0]  # roots only fall
        if now == total:
            return roots
        total = now
        near = (
            both.join(roots.hint("merge"), F.col("b") == F.col("node"))
            .groupBy("a")
            .agg(F.min("root").alias("near"))
        )
        hooked = roots.join(near, F.col("node") == F.col("a")).select(
            "node", F.col("root").alias("old"), F.least("root", "near").alias("root")
        )
        # an old root follows the smallest root that any of its nodes has found
        moved = (
            hooked.groupBy("old").agg(F.min("root").alias("to")).withColumnRenamed("old", "from")
        )
        roots = saved(
            hooked.join(moved, F.col("root") == F.col("from"), "left").select(
                "node", F.least("root", F.coalesce("to", "root")).alias("root")
            ),
            "roots",
        )

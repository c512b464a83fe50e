"""Gazetteer entities in token sequences.

A mention is a run of consecutive tokens whose lower-cased contents equal those of
a gazetteer alias, which is split by the same rule (``st. louis`` is ``st . louis``).  A run lying inside a longer matching
run is discarded; every remaining run is one mention of its alias's entity.

Tokens become rows (document, position, word).  The runs starting at a
position are built from the following words with ``lead`` over the document,
tested against a hash set of aliases, and a run is kept unless an earlier or
longer run ends at or after its end (a running maximum in the same window
order).  Both windows partition by the document key, so on input that is
already hash-partitioned by that key (as after de-duplication) they add only
a sort within each partition.  Every step is linear in the number of tokens.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from postlens.functions.text import lower_all, tokens
from postlens.operators.params import Gazetteer, alias_words, in_set


def alias_lengths(gaz: Gazetteer) -> list[int]:
    return list(gaz.lengths)


def matched_runs(docs: DataFrame, gaz: Gazetteer, key: str = "message_id", text: str = "text") -> DataFrame:
    """Kept mention runs: ``key, s, l, alias`` (start position, length, alias)."""
    lengths = alias_lengths(gaz)
    words = docs.select(key, F.posexplode(lower_all(tokens(F.col(text)))).alias("s", "w"))
    if not lengths:
        return words.select(key, "s", F.lit(0).alias("l"), F.col("w").alias("alias")).limit(0)
    order = Window.partitionBy(key).orderBy("s")
    ahead = [F.lead("w", k).over(order).alias(f"n{k}") for k in range(1, max(lengths))]
    words = words.select(key, "s", "w", *ahead)
    runs = []
    for n in lengths:
        parts = [F.col("w")] + [F.col(f"n{k}") for k in range(1, n)]
        complete = parts[-1].isNotNull()
        runs.append(
            F.struct(
                F.lit(n).alias("l"),
                F.when(complete, F.concat_ws(" ", *parts)).alias("alias"),
            )
        )
    if gaz.compiled:
        hits = words.select(
            key, "s", F.inline(F.filter(F.array(*runs), lambda r: in_set(r["alias"], gaz.aliases)))
        )
    else:
        # Too many aliases to compile: every complete run meets the alias table.
        runs_df = words.select(key, "s", F.inline(F.filter(F.array(*runs), lambda r: r["alias"].isNotNull())))
        hits = runs_df.join(gaz.table.select("alias"), "alias").select(key, "s", "l", "alias")
    earlier = (
        Window.partitionBy(key)
        .orderBy(F.col("s").asc(), F.col("l").desc())
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    reach = F.max(F.col("s") + F.col("l")).over(earlier)
    return hits.withColumn("_reach", reach).filter(
        F.col("_reach").isNull() | (F.col("_reach") < F.col("s") + F.col("l"))
    ).drop("_reach")


def mention_rows(
    docs: DataFrame, gazetteer: DataFrame, gaz: Gazetteer, key: str = "message_id", text: str = "text"
) -> DataFrame:
    """One row per kept mention: ``key, alias, name, type, metadata``.

    Only the matched aliases meet the gazetteer table, a small parameter table
    that Spark broadcasts when its scan is small.
    """
    runs = matched_runs(docs, gaz, key, text).select(key, "s", "alias")
    g = gazetteer.select(alias_words(F.col("alias")).alias("alias"), "name", "type", "metadata")
    # aliases that differ only in spacing have the same tokens, and make one mention
    found = runs.join(g, "alias", "inner").dropDuplicates([key, "s", "alias", "name"])
    return found.select("alias", key, "name", "type", "metadata")

"""Word lookups against a parameter table too large to compile into the plan.

Parameter tables small enough (see ``params.bounded_rows``) become hash-set
tests inside each task.  Beyond that bound the lookup becomes a join, keyed by
the text the words come from: equal texts have equal words and therefore equal
labels, so each distinct text is looked up once, and no row identifier is
needed to bring the labels back.  The distinct texts and the word table meet
in an ordinary equi-join (broadcast or sort-merge, as Spark's size estimate
decides), and a text repeated by a large share of all rows is handled by
adaptive execution's skew-join splitting on the way back.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def labels_by_text(
    df: DataFrame,
    key: str,
    words_of: Callable[[Column], Column],
    table: DataFrame,
    out: str,
) -> DataFrame:
    """Add ``out``: sorted distinct labels of the words of text column ``key``.

    ``table`` has columns ``word`` and ``label``; ``words_of`` maps a text
    column to the array of words to look up.  Rows whose text is NULL or has
    no listed word get an empty array.
    """
    keys = df.select(F.col(key).alias("_key")).filter(F.col("_key").isNotNull()).distinct()
    words = keys.select("_key", F.explode(F.array_distinct(words_of(F.col("_key")))).alias("word"))
    found = words.join(table.select("word", "label"), "word")
    labels = found.groupBy("_key").agg(F.array_sort(F.collect_set("label")).alias("_labels"))
    joined = df.join(labels, df[key] == labels["_key"], "left").drop("_key")
    return joined.withColumn(out, F.coalesce(F.col("_labels"), F.array().cast("array<string>"))).drop(
        "_labels"
    )

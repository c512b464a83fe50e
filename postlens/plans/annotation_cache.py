"""Annotate messages with a costly model that sees every text only once.

The results are stored by the text's digest. Each run takes one day's messages,
calls the model for the texts that have no result yet, and stores those. A text
for which the model fails has no result, so the next run tries it again.
"""

from __future__ import annotations

import datetime
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from postlens.operators import annotate, custom
from postlens.operators.enrich import utc_date
from postlens.operators.params import Lexicon
from postlens.operators.rows import keep
from postlens.plans.message_jobs import MESSAGES_CTE
from postlens.sources.batches import append_batch, read_batches
from postlens.sources.tables import STORED_TOKEN, read_table
from postlens.streaming.runtime import new_run_dir

RESULTS = T.StructType(
    [
        T.StructField("digest", T.StringType()),
        T.StructField("first_date", T.DateType()),
        T.StructField("polarity", T.DoubleType()),
        T.StructField("magnitude", T.DoubleType()),
        T.StructField("tokens", T.ArrayType(STORED_TOKEN)),
    ]
)
TEXTS = T.StructType(
    [
        T.StructField("publish_date", T.DateType()),
        T.StructField("message_id", T.StringType()),
        T.StructField("digest", T.StringType()),
        T.StructField("text", T.StringType()),
    ]
)


def dated_texts(messages: DataFrame) -> DataFrame:
    """One row for each message with a text: its UTC date of publishing, id, digest and text."""
    posts = annotate.message_post(messages.select("message_id", "data", "publish_time"))
    posts = keep(posts, F.col("post_ok") & F.col("text").isNotNull())
    once = posts.groupBy("message_id").agg(F.min("publish_time").alias("at"), F.first("text").alias("text"))
    return once.select(utc_date(F.col("at")).alias("publish_date"), "message_id", F.sha2("text", 256).alias("digest"), "text")


def annotate_day(
    texts: DataFrame, day: datetime.date, make: Callable[[], custom.Annotator], results: str
) -> None:
    """Call the model that ``make`` builds for the texts of one day that have no stored result.

    The results appear together when all are there; a day that is run again finds
    them and calls nothing.
    """
    known = read_batches(texts.sparkSession, results, RESULTS).select("digest")
    new = texts.groupBy("digest").agg(F.first("text").alias("text")).join(known, "digest", "left_anti")
    found = custom.annotate_partitions(new, make, "digest", "text", error_kind=None)
    rows = found.where("error_kind is null").select(
        F.col("message_id").alias("digest"), F.lit(day).alias("first_date"), "polarity", "magnitude", "tokens"
    )
    append_batch(rows, results, f"{day}-{uuid.uuid4().hex}")


def daily_report(texts: DataFrame, results: DataFrame) -> DataFrame:
    """Messages, distinct texts, model calls and mean polarity of each day."""
    rows = texts.select("publish_date", "digest").join(results.select("digest", "first_date", "polarity"), "digest", "left")
    per_text = rows.groupBy("publish_date", "digest").agg(
        F.count(F.lit(1)).alias("n"),
        F.first("polarity").alias("polarity"),
        F.first(F.col("first_date") == F.col("publish_date")).alias("called"),
    )
    scored = F.when(F.col("polarity").isNotNull(), F.col("n"))
    return per_text.groupBy("publish_date").agg(
        F.sum("n").alias("n_messages"),
        F.count(F.lit(1)).alias("n_texts"),
        F.count_if("called").alias("n_calls"),
        F.try_divide(F.sum(F.col("polarity") * F.col("n")), F.sum(scored)).alias("avg_polarity"),
    )


def annotate_by_day(
    spark: SparkSession, messages: DataFrame, make: Callable[[], custom.Annotator], out: str
) -> DataFrame:
    """Run all days of ``messages``, earliest first; return the report of each day."""
    append_batch(dated_texts(messages), f"{out}/texts", "all", ["publish_date"])
    texts = read_batches(spark, f"{out}/texts", TEXTS)
    for row in texts.select("publish_date").distinct().orderBy("publish_date").collect():
        day = row.publish_date
        annotate_day(texts.where(F.col("publish_date").eqNullSafe(F.lit(day))), day, make, f"{out}/results")
    return daily_report(texts, read_batches(spark, f"{out}/results", RESULTS))


def annotate_new_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Annotate the message topic day by day, with the lexicon in place of a costly model."""
    lex = Lexicon.from_table(read_table(spark, folder, "lexicon"))
    out = new_run_dir(spark, "annotate_new_texts")
    return annotate_by_day(
        spark, read_table(spark, folder, "post_messages"), lambda: custom.LexiconAnnotator(lex), out
    )


ANNOTATE_NEW_TEXTS_SQL = "WITH " + MESSAGES_CTE.strip() + """,
dated AS (
  SELECT d.message_id, d.text, s.polarity,
         (SELECT min(CAST(timezone('UTC', publish_time) AS DATE)) FROM post_messages p
           WHERE p.message_id = d.message_id) AS day
  FROM docs d JOIN doc_sentiment s USING (message_id)
),
firsts AS (SELECT text, min(day) AS day FROM dated GROUP BY text)
SELECT d.day AS publish_date, count(*) AS n_messages, count(DISTINCT d.text) AS n_texts,
       (SELECT count(*) FROM firsts f WHERE f.day = d.day) AS n_calls, avg(d.polarity) AS avg_polarity
FROM dated d GROUP BY d.day
"""

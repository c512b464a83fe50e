"""Follow the talk hour by hour: sentiment per topic while messages come in.

The stream is read in order of publish time. An hour closes six hours after it
ends; its figures are then written once. Messages that come later go to a table of
their own. Redelivered messages are left out by a filter whose memory reaches two
days back, so it stays bounded however long the stream runs.

Each micro-batch is stored first and everything else follows from what is stored,
so a batch that was interrupted anywhere can be repeated.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import DataStreamWriter

from postlens.functions.timefn import parse_event_time
from postlens.operators import annotate, enrich, stored
from postlens.operators.params import Lexicon, TopicAliases
from postlens.operators.rows import keep
from postlens.plans.message_jobs import MESSAGE_EVENT_TIME_SQL, MESSAGES_CTE, label_texts
from postlens.sources.batches import (
    append_batch,
    is_committed,
    read_batches,
    run_without_output,
    stream_id,
    unit_of,
)
from postlens.sources.streams import stream_table
from postlens.sources.tables import read_table
from postlens.streaming.runtime import new_run_dir, run_available

HOUR = 3600
GRACE_HOURS = 6
REMEMBERED = "2 days"


def _fields(ddl: dict[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, kind) for name, kind in ddl.items()])


MESSAGES = _fields(
    {
        "message_id": T.StringType(),
        "publish_time": T.TimestampType(),
        "hour": T.TimestampType(),
        "topic": T.StringType(),
        "polarity": T.DoubleType(),
        "is_late": T.BooleanType(),
    }
)
SUMS = _fields(
    {
        "hour": T.TimestampType(),
        "topic": T.StringType(),
        "n": T.LongType(),
        "total": T.DoubleType(),
        "n_late": T.LongType(),
        "published": T.TimestampType(),
    }
)
CLOSED = _fields({"hour": T.TimestampType(), "topic": T.StringType(), "n": T.LongType(), "avg_polarity": T.DoubleType()})


def closes_at(hour: Column) -> Column:
    """The moment until which messages of an hour are in time."""
    return F.timestamp_seconds(F.unix_seconds(hour) + (1 + GRACE_HOURS) * HOUR)


def timed_messages(messages: DataFrame, lex: Lexicon, aliases: TopicAliases) -> DataFrame:
    """Hour, topic, polarity and lateness of each message that has a text and an event time."""
    time = parse_event_time(enrich.created_at_attribute(F.col("attributes")))
    posts = annotate.message_post(messages.select("message_id", "publish_time", "data", time.alias("time")))
    posts = keep(posts, F.col("post_ok") & F.col("text").isNotNull() & F.col("time").isNotNull())
    rows = annotate.annotate_text(posts, lex)
    rows = label_texts(rows, aliases, stored.token_contents(F.col("tokens")))
    hour = F.timestamp_seconds(F.floor(F.unix_seconds("time") / HOUR) * HOUR)
    rows = rows.withColumn("hour", hour)
    return rows.withColumn("is_late", F.col("publish_time") > closes_at(F.col("hour"))).select(MESSAGES.names)


def _sums(rows: DataFrame) -> DataFrame:
    in_time = ~F.col("is_late")
    return rows.groupBy("hour", "topic").agg(
        F.count_if(in_time).alias("n"),
        F.sum(F.when(in_time, F.col("polarity"))).alias("total"),
        F.count_if("is_late").alias("n_late"),
        F.max("publish_time").alias("published"),
    )


def _figures(sums: DataFrame) -> DataFrame:
    """The figures of each hour and topic with messages in time."""
    totals = sums.groupBy("hour", "topic").agg(F.sum("n").alias("n"), F.sum("total").alias("total"))
    return totals.where("n > 0").select("hour", "topic", "n", (F.col("total") / F.col("n")).alias("avg_polarity"))


def live_hours(messages: DataFrame, lex: Lexicon, aliases: TopicAliases, out: str) -> DataStreamWriter:
    """Keep the tables ``messages``, ``late``, ``sums`` and ``closed`` under ``out`` up to date."""
    once = messages.withWatermark("publish_time", REMEMBERED).dropDuplicatesWithinWatermark(["message_id"])

    def follow(batch: DataFrame, number: int) -> None:
        spark = batch.sparkSession
        key = f"{stream_id(spark, f'{out}/checkpoint')}-{number}"
        if is_committed(spark, f"{out}/messages", key):
            run_without_output(batch)
        else:
            append_batch(timed_messages(batch, lex, aliases), f"{out}/messages", key)
        rows = read_batches(spark, f"{out}/messages", MESSAGES, [unit_of(spark, f"{out}/messages", key)])
        append_batch(rows.where("is_late"), f"{out}/late", key)
        append_batch(_sums(rows), f"{out}/sums", key)
        sums = read_batches(spark, f"{out}/sums", SUMS)
        now = sums.agg(F.max("published")).first()[0]
        over = sums.where(closes_at(F.col("hour")) < F.lit(now))
        closed = read_batches(spark, f"{out}/closed", CLOSED).select("hour").distinct()
        append_batch(_figures(over.join(closed, "hour", "left_anti")), f"{out}/closed", key)

    return once.writeStream.option("checkpointLocation", f"{out}/checkpoint").foreachBatch(follow)


def read_hours(spark: SparkSession, out: str) -> DataFrame:
    """``hour, topic, n, avg_polarity, n_late``: closed hours as written, open ones as they stand."""
    closed = read_batches(spark, f"{out}/closed", CLOSED)
    sums = read_batches(spark, f"{out}/sums", SUMS)
    still_open = _figures(sums.join(closed.select("hour").distinct(), "hour", "left_anti"))
    late = sums.groupBy("hour", "topic").agg(F.sum("n_late").alias("n_late"))
    rows = late.join(closed.union(still_open), ["hour", "topic"], "left")
    return rows.select("hour", "topic", F.coalesce("n", F.lit(0)).alias("n"), "avg_polarity", "n_late")


def live_hourly_sentiment(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the message topic and return each hour's sentiment per topic."""
    lex = Lexicon.from_table(read_table(spark, folder, "lexicon"))
    aliases = TopicAliases.from_table(read_table(spark, folder, "topic_aliases"))
    out = new_run_dir(spark, "live_hourly_sentiment")
    run_available(live_hours(stream_table(spark, folder, "post_messages"), lex, aliases, out))
    return read_hours(spark, out)


LIVE_HOURLY_SENTIMENT_SQL = "WITH " + MESSAGES_CTE.strip() + r""",
timed AS (
  SELECT DISTINCT message_id, date_trunc('hour', event_time) AS hour, timezone('UTC', publish_time) AS published
  FROM (""" + MESSAGE_EVENT_TIME_SQL + r""") WHERE event_time IS NOT NULL
),
labelled AS (
  SELECT message_id,
         (SELECT CASE WHEN count(DISTINCT ta.topic) = 1 THEN min(ta.topic) ELSE 'common' END
            FROM topic_aliases ta
           WHERE list_contains(list_transform(regexp_extract_all(docs.text,
                   '&amp|[\p{L}\p{M}\p{N}_]+|[^\p{Z}\p{C}]'), lambda x: lower(x)), ta.alias)) AS topic
  FROM docs
),
placed AS (
  SELECT t.hour, l.topic, s.polarity, t.published > t.hour + INTERVAL 7 HOUR AS is_late
  FROM timed t JOIN labelled l USING (message_id) JOIN doc_sentiment s USING (message_id)
)
SELECT hour, topic, count_if(NOT is_late) AS n, avg(polarity) FILTER (WHERE NOT is_late) AS avg_polarity,
       count_if(is_late) AS n_late
FROM placed GROUP BY hour, topic
"""

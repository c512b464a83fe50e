"""The most frequent words of the past days, from stored daily counts.

Each append of posts stores how often their words occur on each date, and nothing
is counted again. An append that is applied twice counts once, and posts of any
date may come at any time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import DataStreamWriter

from postlens.functions import jsonfn
from postlens.functions.timefn import parse_feed_time
from postlens.operators import stored
from postlens.operators.enrich import utc_date
from postlens.operators.rank import top_k
from postlens.plans.stored_analyses import USABLE_ROWS_CTE, _ranked
from postlens.sources.batches import append_batches, read_batches
from postlens.sources.streams import stream_table
from postlens.streaming.runtime import new_run_dir, run_available

#: A row without ``content`` counts the posts of its date.
DAILY_COUNTS = T.StructType(
    [
        T.StructField("event_date", T.DateType()),
        T.StructField("content", T.StringType()),
        T.StructField("n", T.LongType()),
    ]
)


def daily_counts(posts: DataFrame, pos: str) -> DataFrame:
    """Occurrences of each word tagged ``pos`` per date of the usable stored posts."""
    rows = stored.usable_rows(posts, ["post", "tokens"])
    date = utc_date(parse_feed_time(jsonfn.string_at(F.col("post"), "$.created_at")))
    kept = F.transform(stored.kept_tokens(F.col("tokens"), pos), lambda t: F.lower(t["content"]))
    words = F.concat(F.array(F.lit(None).cast("string")), kept)
    rows = rows.select(date.alias("event_date"), words.alias("words")).where("event_date is not null")
    return rows.select("event_date", F.explode("words").alias("content")).groupBy("event_date", "content").agg(
        F.count(F.lit(1)).alias("n")
    )


def count_daily(posts: DataFrame, pos: str, path: str, checkpoint: str) -> DataStreamWriter:
    """Add the daily counts of a stream of stored posts to the table at ``path``."""
    return append_batches(posts, path, checkpoint, lambda batch, key: daily_counts(batch, pos))


def rolling_top_words(spark: SparkSession, path: str, total: int = 12, days: int = 7) -> DataFrame:
    """``event_date, rank, content, count``: for each date with posts, the top words up to it.

    A date's count goes to itself and to the ``days - 1`` dates after it, so only
    daily counts are shuffled, whatever the number of posts.
    """
    counts = read_batches(spark, path, DAILY_COUNTS)
    dates = counts.where("content is null").select("event_date").distinct()
    daily = counts.where("content is not null").groupBy("event_date", "content").agg(F.sum("n").alias("n"))
    later = F.explode(F.sequence(F.lit(0), F.lit(days - 1)))
    spread = daily.select("event_date", "content", "n", later.alias("later"))
    spread = spread.select(F.date_add("event_date", F.col("later")).alias("event_date"), "content", "n")
    sums = spread.join(dates, "event_date", "left_semi").groupBy("event_date", "content").agg(F.sum("n").alias("count"))
    return top_k(sums, total, groups=["event_date"]).select("event_date", "rank", "content", "count")


def rolling_top_nouns(spark: SparkSession, folder: str) -> DataFrame:
    """The twelve most frequent nouns of the past seven days, for every date with posts."""
    out = new_run_dir(spark, "rolling_top_nouns")
    posts = stream_table(spark, folder, "enriched_posts")
    run_available(count_daily(posts, "NOUN", f"{out}/counts", f"{out}/checkpoint"))
    return rolling_top_words(spark, f"{out}/counts")


ROLLING_TOP_NOUNS_SQL = "WITH " + USABLE_ROWS_CTE.strip() + """,
dated AS (
  SELECT tokens, CAST(timezone('UTC', try_strptime(substr(made, 5), '%b %d %H:%M:%S %z %Y')) AS DATE) AS d
  FROM (SELECT tokens, CASE WHEN json_type(tweet_object, '$.created_at') = 'VARCHAR'
                            THEN json_extract_string(tweet_object, '$.created_at') END AS made FROM usable)
),
used AS (
  SELECT d, lower(t.content) AS content FROM (SELECT d, unnest(tokens) AS t FROM dated)
  WHERE t.pos = 'NOUN' AND t.content NOT IN ('&amp', '#')
),
past AS (
  SELECT e.d AS event_date, u.content, count(*) AS count
  FROM (SELECT DISTINCT d FROM dated WHERE d IS NOT NULL) e JOIN used u ON u.d BETWEEN e.d - 6 AND e.d
  GROUP BY 1, 2
)
""" + _ranked("SELECT * FROM past", 12, "event_date")

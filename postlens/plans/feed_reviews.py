"""Reviews of the raw feed: withdrawn posts, and texts that several accounts post."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from postlens.functions import jsonfn
from postlens.functions.timefn import parse_feed_time
from postlens.operators import admission
from postlens.operators.params import TrackTerms
from postlens.operators.rows import keep
from postlens.plans.feed_jobs import FEED_CTE
from postlens.sources.tables import read_table
from postlens.streaming.runtime import new_run_dir


def deleted_ids(feed: DataFrame) -> DataFrame:
    """``id_str`` of each post that a delete notice names."""
    notice = jsonfn.string_at(jsonfn.parse(F.col("value")), "$.delete.status.id_str")
    return feed.select(notice.alias("id_str")).filter("id_str is not null").distinct()


def withdraw_deleted_posts(spark: SparkSession, folder: str) -> DataFrame:
    """Admitted feed lines without the posts that their authors deleted.

    A notice counts wherever it stands in the feed. The ids of the withdrawn
    posts are written as a table of their own, by which later tables are purged.
    """
    feed = read_table(spark, folder, "feed_records")
    terms = TrackTerms.from_table(read_table(spark, folder, "track_terms"))
    posts = admission.admitted(feed, terms).select(F.col("value").alias("data"), "id_str", "received_at")
    path = new_run_dir(spark, "withdrawn_posts") + "/ids"
    posts.select("id_str").join(deleted_ids(feed), "id_str", "left_semi").distinct().write.parquet(path)
    withdrawn = spark.read.schema("id_str string").parquet(path)
    return posts.join(withdrawn, "id_str", "left_anti").select("data", "id_str", "received_at")


def plain_text(text: Column) -> Column:
    """Lower-cased text without links, and with one space for each run of white space."""
    without_links = F.regexp_replace(F.lower(text), r"https?://[^\s\p{Z}]*", "")
    return F.trim(F.regexp_replace(without_links, r"[\s\p{Z}]+", " "))


def copied_texts(spark: SparkSession, folder: str, min_accounts: int = 2) -> DataFrame:
    """Texts that ``min_accounts`` accounts or more posted alike.

    Texts are compared as ``plain_text`` gives them. Repeated lines count once.
    """
    lines = read_table(spark, folder, "feed_records").select(jsonfn.parse(F.col("value")).alias("post"))
    post = F.col("post")
    posts = lines.select(
        plain_text(jsonfn.string_at(post, "$.text")).alias("text"),
        jsonfn.string_at(post, "$.id_str").alias("id"),
        jsonfn.string_at(post, "$.user.id_str").alias("account"),
        parse_feed_time(jsonfn.string_at(post, "$.created_at")).alias("posted"),
    )
    posts = keep(posts, (F.col("text") != "") & F.col("id").isNotNull() & F.col("account").isNotNull())
    return (
        posts.groupBy("text")
        .agg(
            F.count_distinct("account").alias("n_accounts"),
            F.count_distinct("id").alias("n_posts"),
            F.min("posted").alias("first_posted"),
            F.max("posted").alias("last_posted"),
        )
        .filter(F.col("n_accounts") >= min_accounts)
    )


# ---------------------------------------------------------------- reference SQL

WITHDRAW_DELETED_POSTS_SQL = "WITH " + FEED_CTE.strip() + r"""
SELECT value, id_str, received_at FROM flags
WHERE is_admitted AND id_str NOT IN (
  SELECT json_extract_string(value, '$.delete.status.id_str') FROM flags
  WHERE is_object AND CASE WHEN is_object THEN json_type(value, '$.delete.status.id_str') = 'VARCHAR' END)
"""

COPIED_TEXTS_SQL = "WITH " + FEED_CTE.strip() + r""",
plain AS (
  SELECT trim(regexp_replace(regexp_replace(lower(text), 'https?://[^\s\p{Z}]*', '', 'g'),
                             '[\s\p{Z}]+', ' ', 'g')) AS text, user_id, id_str,
         CASE WHEN regexp_matches(created_at, '^[A-Za-z]{3} [A-Za-z]{3} \d{2} \d{2}:\d{2}:\d{2} [+-]\d{4} \d{4}$')
              THEN timezone('UTC', try_strptime(substr(created_at, 5), '%b %d %H:%M:%S %z %Y')) END AS posted
  FROM flags WHERE is_post AND user_id IS NOT NULL
)
SELECT text, count(DISTINCT user_id), count(DISTINCT id_str), min(posted), max(posted)
FROM plain WHERE text <> '' GROUP BY text HAVING count(DISTINCT user_id) >= 2
"""

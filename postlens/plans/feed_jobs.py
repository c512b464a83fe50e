"""Collector analyses over the raw feed (batch).

The collector keeps US-city posts that mention a tracked keyword.  These jobs
parse the landed lines with one fixed schema, apply the admission rules, and
report on them: typed records, well-formed posts, keyword and geography
filters, the rejected lines with their first failing check, an admission
funnel, keyword hit counts and admitted posts per state.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postlens.functions.text import state_of_place, tokens
from postlens.operators import admission
from postlens.operators.annotate import annotate_text, tagged_tokens
from postlens.operators.params import Lexicon, TrackTerms
from postlens.operators.rank import count_by, top_k
from postlens.operators.rows import keep
from postlens.operators.stored import kept_tokens
from postlens.sources.sinks import write_quarantine
from postlens.sources.tables import read_table
from postlens.streaming.runtime import new_run_dir


def _feed(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "feed_records")


def _terms(spark: SparkSession, folder: str) -> TrackTerms:
    return TrackTerms.from_table(read_table(spark, folder, "track_terms"))


def classified_feed(spark: SparkSession, folder: str) -> DataFrame:
    return admission.classified(_feed(spark, folder), _terms(spark, folder))


def parse_feed_records(spark: SparkSession, folder: str) -> DataFrame:
    """Every feed line with its kind, string fields and event time."""
    df = admission.classified(_feed(spark, folder), TrackTerms(()))
    return df.select(
        "value",
        "received_at",
        "kind",
        "id_str",
        "text",
        "created_at",
        admission.event_time(F.col("created_at")).alias("event_time"),
        "user_id",
        "country_code",
        "place_type",
        "full_name",
    )


def well_formed_posts(spark: SparkSession, folder: str) -> DataFrame:
    """Feed lines that are posts: the line, ``id_str`` and ``text``."""
    df = admission.classified(_feed(spark, folder), TrackTerms(()))
    return keep(df, F.col("is_post")).select("value", "id_str", "text")


def keyword_matched_posts(spark: SparkSession, folder: str) -> DataFrame:
    """Posts whose text has a tracked term as a whole word, with the terms."""
    df = classified_feed(spark, folder)
    return keep(df, F.col("is_matched")).select("value", "id_str", "matched_terms")


def geo_admitted_posts(spark: SparkSession, folder: str) -> DataFrame:
    """Posts tagged with a US city (keywords not checked)."""
    df = admission.classified(_feed(spark, folder), TrackTerms(()))
    us_city = admission.is_us_city(F.col("country_code"), F.col("place_type"))
    return keep(df, F.col("is_post") & us_city).select("value", "id_str", "full_name")


def rejected_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Lines the collector does not admit, with the first failing check."""
    df = classified_feed(spark, folder)
    return keep(df, ~F.col("is_admitted")).select("value", "received_at", "reason")


def rejected_feed_records(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantine the lines the collector does not admit; return the quarantine."""
    path = new_run_dir(spark, "rejected_feed_records") + "/quarantine"
    write_quarantine(rejected_lines(spark, folder), path)
    return spark.read.schema("value string, received_at timestamp, reason string").parquet(path)


def admitted_feed_records(spark: SparkSession, folder: str) -> DataFrame:
    """Lines the collector admits, as messages to publish."""
    return admission.as_messages(keep(classified_feed(spark, folder), F.col("is_admitted")))


def feed_admission_funnel(spark: SparkSession, folder: str) -> DataFrame:
    """One row: lines passing each admission stage."""
    df = classified_feed(spark, folder)
    return df.agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.count_if(F.col("is_object")).alias("n_objects"),
        F.count_if(F.col("is_post")).alias("n_posts"),
        F.count_if(F.col("is_matched")).alias("n_matched"),
        F.count_if(F.col("is_admitted")).alias("n_admitted"),
    )


def keyword_hit_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Posts per tracked term (a post matching two terms counts for both).

    Matches are counted per lower-cased term first; the small term table is
    then joined to the counts so terms without a match show 0.
    """
    df = keep(classified_feed(spark, folder), F.col("is_post"))
    hits = (
        df.select(F.explode("matched_terms").alias("lterm"))
        .groupBy("lterm")
        .agg(F.count(F.lit(1)).alias("hits"))
    )
    terms = read_table(spark, folder, "track_terms").filter(F.col("term").isNotNull())
    joined = terms.join(hits, F.lower(terms["term"]) == hits["lterm"], "left")
    return joined.select("term", F.coalesce(F.col("hits"), F.lit(0)).cast("bigint").alias("n_posts"))


def feed_posts_by_state(spark: SparkSession, folder: str) -> DataFrame:
    """Admitted lines per state from the place name."""
    df = keep(classified_feed(spark, folder), F.col("is_admitted") & F.col("full_name").isNotNull())
    return df.groupBy(state_of_place(F.col("full_name")).alias("state")).agg(
        F.count(F.lit(1)).alias("n_posts")
    )


# ---------------------------------------------------------------- reference SQL
#
# Independent DuckDB statements of the same results over the tables
# registered as views under their own names.

FEED_CTE = r"""
lines AS (
  SELECT value, received_at,
         CASE WHEN json_valid(value) THEN json_type(value) = 'OBJECT' ELSE false END AS is_object
  FROM feed_records
),
fields AS (
  SELECT *,
    CASE WHEN is_object AND json_type(value, '$.id_str') = 'VARCHAR'
         THEN json_extract_string(value, '$.id_str') END AS id_str,
    CASE WHEN is_object AND json_type(value, '$.text') = 'VARCHAR'
         THEN json_extract_string(value, '$.text') END AS text,
    CASE WHEN is_object AND json_type(value, '$.created_at') = 'VARCHAR'
         THEN json_extract_string(value, '$.created_at') END AS created_at,
    CASE WHEN is_object AND json_type(value, '$.user.id_str') = 'VARCHAR'
         THEN json_extract_string(value, '$.user.id_str') END AS user_id,
    CASE WHEN is_object AND json_type(value, '$.place.country_code') = 'VARCHAR'
         THEN json_extract_string(value, '$.place.country_code') END AS country_code,
    CASE WHEN is_object AND json_type(value, '$.place.place_type') = 'VARCHAR'
         THEN json_extract_string(value, '$.place.place_type') END AS place_type,
    CASE WHEN is_object AND json_type(value, '$.place.full_name') = 'VARCHAR'
         THEN json_extract_string(value, '$.place.full_name') END AS full_name,
    CASE WHEN is_object THEN json_type(value, '$.delete') IS NOT NULL ELSE false END AS has_delete,
    CASE WHEN is_object THEN json_type(value, '$.limit') IS NOT NULL ELSE false END AS has_limit
  FROM lines
),
posts AS (
  SELECT f.*, is_object AND id_str IS NOT NULL AND text IS NOT NULL AS is_post,
         CASE WHEN is_object AND id_str IS NOT NULL AND text IS NOT NULL THEN
           list_sort(list_distinct(list_filter(
             list_transform(regexp_extract_all(text, '[\p{L}\p{M}\p{N}_]+'), lambda w: lower(w)),
             lambda w: list_contains(t.terms, w)))) END AS matched_terms
  FROM fields f, (SELECT coalesce(list(lower(term)), []) AS terms FROM track_terms) t
),
flags AS (
  SELECT *,
    coalesce(is_post AND len(matched_terms) > 0, false) AS is_matched,
    coalesce(is_post AND len(matched_terms) > 0 AND country_code = 'US' AND place_type = 'city', false)
      AS is_admitted,
    coalesce(country_code = 'US' AND place_type = 'city', false) AS is_us_city
  FROM posts
)
"""

STATE_SQL = r"regexp_replace(substr(full_name, instr(full_name, ',') + 1), '^[\s\p{Z}\x{FEFF}]+|[\s\p{Z}\x{FEFF}]+$', '', 'g')"

EVENT_TIME_SQL = r"""CASE
  WHEN regexp_matches(created_at, '^[A-Za-z]{3} [A-Za-z]{3} \d{2} \d{2}:\d{2}:\d{2} [+-]\d{4} \d{4}$')
    THEN timezone('UTC', try_strptime(substr(created_at, 5), '%b %d %H:%M:%S %z %Y'))
  WHEN regexp_matches(created_at, '^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})$')
    THEN timezone('UTC', TRY_CAST(created_at AS TIMESTAMPTZ))
  WHEN regexp_matches(created_at, '^\d{1,18}$') THEN epoch_ms(CAST(created_at AS BIGINT))
END"""


def _feed_sql(body: str) -> str:
    return "WITH " + FEED_CTE.strip() + "\n" + body.strip() + "\n"


PARSE_FEED_RECORDS_SQL = _feed_sql(
    f"""
SELECT value, received_at,
  CASE WHEN is_post THEN 'post' WHEN is_object AND has_delete THEN 'delete'
       WHEN is_object AND has_limit THEN 'limit' WHEN is_object THEN 'other' ELSE 'invalid' END AS kind,
  id_str, text, created_at, {EVENT_TIME_SQL} AS event_time, user_id, country_code, place_type, full_name
FROM flags
"""
)

WELL_FORMED_POSTS_SQL = _feed_sql("SELECT value, id_str, text FROM flags WHERE is_post")

KEYWORD_MATCHED_POSTS_SQL = _feed_sql("SELECT value, id_str, matched_terms FROM flags WHERE is_matched")

GEO_ADMITTED_POSTS_SQL = _feed_sql("SELECT value, id_str, full_name FROM flags WHERE is_post AND is_us_city")

REJECTED_FEED_RECORDS_SQL = _feed_sql(
    """
SELECT value, received_at,
  CASE WHEN NOT is_object THEN 'not_object' WHEN NOT is_post THEN 'not_post'
       WHEN NOT is_matched THEN 'no_keyword' ELSE 'not_us_city' END AS reason
FROM flags WHERE NOT is_admitted
"""
)

FEED_ADMISSION_FUNNEL_SQL = _feed_sql(
    """
SELECT count(*) AS n_lines, count_if(is_object) AS n_objects, count_if(is_post) AS n_posts,
       count_if(is_matched) AS n_matched, count_if(is_admitted) AS n_admitted
FROM flags
"""
)

KEYWORD_HIT_COUNTS_SQL = _feed_sql(
    """
SELECT t.term, (SELECT count(*) FROM flags f
                 WHERE f.is_post AND list_contains(f.matched_terms, lower(t.term))) AS n_posts
FROM track_terms t WHERE t.term IS NOT NULL
"""
)

FEED_POSTS_BY_STATE_SQL = _feed_sql(
    f"SELECT {STATE_SQL} AS state, count(*) AS n_posts FROM flags"
    " WHERE is_admitted AND full_name IS NOT NULL GROUP BY 1"
)

COLLECT_FEED_SQL = _feed_sql(
    "SELECT value AS data, id_str, text, created_at AS created_at_attr, received_at FROM flags"
    " WHERE is_admitted"
)

INGEST_COUNTS_SQL = _feed_sql(
    "SELECT count(*) AS n_seen, count_if(is_admitted) AS n_admitted,"
    " count_if(NOT is_object) AS n_invalid FROM flags"
)


def feed_to_top_nouns(spark: SparkSession, folder: str, total: int = 12) -> DataFrame:
    """End to end: admit feed lines, tag their text with the lexicon, rank nouns.

    Tagging and the stop-token and tag filters run in-row on the admitted
    text; only the per-task partial counts of nouns are shuffled.
    """
    lex = Lexicon.from_table(read_table(spark, folder, "lexicon"))
    lines = keep(classified_feed(spark, folder), F.col("is_admitted"))
    if lex.compiled:
        tagged = lines.select(tagged_tokens(tokens(F.col("text")), lex).alias("tokens"))
    else:
        tagged = annotate_text(lines.select("text"), lex, "text").select("tokens")
    nouns = tagged.select(F.explode(kept_tokens(F.col("tokens"), "NOUN")).alias("t")).select(
        F.lower("t.content").alias("content")
    )
    return top_k(count_by(nouns, ["content"]), total).select("rank", "content", "count")


def hourly_keyword_volume(spark: SparkSession, folder: str) -> DataFrame:
    """Posts per tracked term (lower-cased) per UTC hour of arrival; repeats count."""
    posts = keep(classified_feed(spark, folder), F.col("is_post"))
    hits = posts.select("received_at", F.explode("matched_terms").alias("term"))
    return hits.groupBy(F.window("received_at", "1 hour").alias("w"), "term").agg(
        F.count(F.lit(1)).alias("n_posts")
    ).select(F.col("w.start").alias("hour"), "term", "n_posts")


HOURLY_KEYWORD_VOLUME_SQL = _feed_sql(
    "SELECT time_bucket(INTERVAL 1 HOUR, timezone('UTC', received_at)) AS hour, term, count(*) AS n_posts"
    " FROM (SELECT received_at, unnest(matched_terms) AS term FROM flags WHERE is_post) GROUP BY 1, 2"
)

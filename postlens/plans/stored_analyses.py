"""Analyses of the stored enriched table.

The flagship question is "which nouns are used most in the stored posts?":
scan, drop failed rows, expand tokens, keep one tag, count, rank.  The other
analyses reuse the same steps: topic labels from all tokens of a row,
sentiment rows for city-tagged posts, per-tag and per-topic rankings,
per-state and per-period summaries, and duplicate and error accounting.

Every function takes ``(spark, folder)`` and reads ``enriched_posts`` (and
``topic_aliases`` or ``lexicon`` where needed) from that folder.  The
``*_df`` variants take DataFrames for use inside other jobs and streams.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from postlens.functions import jsonfn
from postlens.functions.text import state_of_place
from postlens.functions.timefn import parse_feed_time
from postlens.operators import stored
from postlens.operators.enrich import utc_date
from postlens.operators.params import TopicAliases
from postlens.operators.rank import count_by, top_k
from postlens.operators.rows import keep
from postlens.operators.sketches import heavy_hitters
from postlens.sources.tables import read_table


def _enriched(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "enriched_posts")


def _aliases(spark: SparkSession, folder: str) -> TopicAliases:
    return TopicAliases.from_table(read_table(spark, folder, "topic_aliases"))


def labelled_rows(enriched: DataFrame, aliases: TopicAliases) -> DataFrame:
    """Usable rows with ``post``, ``tokens`` and ``topic``."""
    return stored.with_topic(stored.usable_rows(enriched), aliases)


# ---------------------------------------------------------------- row filters


def error_row_exclusion(spark: SparkSession, folder: str) -> DataFrame:
    """Rows without the service exception marker; other failures pass."""
    return stored.without_service_errors(_enriched(spark, folder))


def usable_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Rows the analyses can read, all four columns unchanged, repeats kept."""
    return stored.usable_rows(_enriched(spark, folder)).select(
        "tweet_object", "polarity", "magnitude", "syntax"
    )


def post_topics(spark: SparkSession, folder: str) -> DataFrame:
    """Each usable row's post id (when a JSON string) and topic."""
    rows = labelled_rows(_enriched(spark, folder), _aliases(spark, folder))
    return rows.select(jsonfn.string_at(F.col("post"), "$.id_str").alias("id_str"), "topic")


def place_states(spark: SparkSession, folder: str) -> DataFrame:
    """Each distinct place name of usable posts with its state part."""
    rows = stored.usable_rows(_enriched(spark, folder))
    names = (
        rows.select(jsonfn.string_at(F.col("post"), "$.place.full_name").alias("full_name"))
        .filter(F.col("full_name").isNotNull())
        .distinct()
    )
    return names.select("full_name", state_of_place(F.col("full_name")).alias("state"))


def city_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Usable posts whose place type is exactly ``city``, whatever the country."""
    rows = stored.usable_rows(_enriched(spark, folder))
    post = F.col("post")
    return rows.filter(jsonfn.string_at(post, "$.place.place_type") == F.lit("city")).select(
        jsonfn.string_at(post, "$.id_str").alias("id_str"),
        jsonfn.string_at(post, "$.place.country_code").alias("country_code"),
        jsonfn.string_at(post, "$.place.full_name").alias("full_name"),
    )


# ---------------------------------------------------------------- token rows


def token_rows_df(enriched: DataFrame, aliases: TopicAliases, pos: str | None = None) -> DataFrame:
    """``topic, type, content`` per kept token of every usable row."""
    return stored.token_rows(labelled_rows(enriched, aliases), pos)


def token_rows(spark: SparkSession, folder: str) -> DataFrame:
    """One row per kept token with its row's topic and its tag."""
    return token_rows_df(_enriched(spark, folder), _aliases(spark, folder))


def top_words_df(enriched: DataFrame, pos: str, total: int) -> DataFrame:
    """Top ``total`` lower-cased contents tagged ``pos`` over usable rows."""
    toks = stored.token_rows(stored.usable_rows(enriched, ["tokens"]), pos, with_topic_col=False)
    return top_k(count_by(toks, ["content"]), total).select("rank", "content", "count")


def top_nouns(spark: SparkSession, folder: str, total: int = 12) -> DataFrame:
    """The ``total`` most frequent nouns (occurrences, surface forms)."""
    return top_words_df(_enriched(spark, folder), "NOUN", total)


def top_words_for_topic_df(
    enriched: DataFrame, aliases: TopicAliases, pos: str, topic: str, total: int
) -> DataFrame:
    rows = labelled_rows(enriched, aliases).filter(F.col("topic") == F.lit(topic))
    toks = stored.token_rows(rows, pos, with_topic_col=False)
    return top_k(count_by(toks, ["content"]), total).select("rank", "content", "count")


def top_adjectives_common(spark: SparkSession, folder: str, total: int = 10) -> DataFrame:
    """The most frequent adjectives in posts about neither or both candidates."""
    aliases = _aliases(spark, folder)
    return top_words_for_topic_df(_enriched(spark, folder), aliases, "ADJ", aliases.fallback, total)


def top_adjectives_by_topic(spark: SparkSession, folder: str, total: int = 10) -> DataFrame:
    """The most frequent adjectives per candidate topic, ranked within topic."""
    aliases = _aliases(spark, folder)
    rows = labelled_rows(_enriched(spark, folder), aliases).filter(
        F.col("topic").isin(aliases.topics)
    )
    toks = stored.token_rows(rows, "ADJ")
    ranked = top_k(count_by(toks, ["topic", "content"]), total, groups=["topic"])
    return ranked.select("topic", "rank", "content", "count")


def word_counts_by_pos(spark: SparkSession, folder: str) -> DataFrame:
    """Occurrences of each lower-cased token per tag (NULL tag is a group)."""
    toks = stored.token_rows(stored.usable_rows(_enriched(spark, folder), ["tokens"]), with_topic_col=False)
    return count_by(toks, ["type", "content"], "n")


def top_words_per_pos(spark: SparkSession, folder: str, total: int = 10) -> DataFrame:
    """The ``total`` most frequent words for every tag."""
    toks = stored.token_rows(stored.usable_rows(_enriched(spark, folder), ["tokens"]), with_topic_col=False)
    counts = count_by(toks.filter(F.col("type").isNotNull()), ["type", "content"])
    return top_k(counts, total, groups=["type"]).select("type", "rank", "content", "count")


def top_words_per_topic_pos(spark: SparkSession, folder: str, total: int = 10) -> DataFrame:
    """The ``total`` most frequent words for every topic and tag."""
    toks = token_rows(spark, folder).filter(F.col("type").isNotNull())
    counts = count_by(toks, ["topic", "type", "content"])
    return top_k(counts, total, groups=["topic", "type"]).select(
        "topic", "type", "rank", "content", "count"
    )


def lemma_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Stored tokens counted by tag and lexicon lemma.

    Tokens are first counted per (tag, lower-cased content), which shrinks
    them to the vocabulary; only that vocabulary meets the lexicon, then the
    counts are summed per lemma.
    """
    toks = stored.token_rows(stored.usable_rows(_enriched(spark, folder), ["tokens"]), with_topic_col=False)
    words = count_by(toks, ["type", "content"], "n")
    lex = read_table(spark, folder, "lexicon").select(
        F.lower("word").alias("word"), F.col("lemma").alias("lex_lemma")
    )
    joined = words.join(lex, words["content"] == lex["word"], "left")
    lemma = F.coalesce(F.col("lex_lemma"), F.col("content"))
    return (
        joined.groupBy(F.col("type").alias("pos"), lemma.alias("lemma"))
        .agg(F.sum("n").alias("n"))
    )


# ---------------------------------------------------------------- sentiment


def sentiment_rows_df(enriched: DataFrame, aliases: TopicAliases) -> DataFrame:
    """``place, topic, polarity, magnitude`` per city-tagged usable post."""
    return stored.sentiment_rows(labelled_rows(enriched, aliases))


def sentiment_rows(spark: SparkSession, folder: str) -> DataFrame:
    """One sentiment row per city-tagged usable post."""
    return sentiment_rows_df(_enriched(spark, folder), _aliases(spark, folder))


def sentiment_points_by_topic(spark: SparkSession, folder: str) -> DataFrame:
    """Raw sentiment points of city-tagged posts about each candidate."""
    aliases = _aliases(spark, folder)
    rows = sentiment_rows_df(_enriched(spark, folder), aliases)
    return rows.filter(F.col("topic").isin(aliases.topics)).select("topic", "polarity", "magnitude")


def sentiment_by_state_topic(spark: SparkSession, folder: str) -> DataFrame:
    """Mean sentiment of city-tagged posts per state and topic."""
    rows = sentiment_rows(spark, folder)
    return rows.groupBy(F.col("place").alias("state"), "topic").agg(
        F.count(F.lit(1)).alias("n"),
        F.avg("polarity").alias("avg_polarity"),
        F.avg("magnitude").alias("avg_magnitude"),
    )


def sentiment_histogram_by_topic(spark: SparkSession, folder: str) -> DataFrame:
    """2-D histogram of sentiment points per topic, bins of width 0.1."""
    rows = sentiment_rows(spark, folder).filter(
        F.col("polarity").isNotNull() & F.col("magnitude").isNotNull()
    )
    return rows.groupBy(
        "topic",
        F.round("polarity", 1).alias("polarity_bin"),
        F.round("magnitude", 1).alias("magnitude_bin"),
    ).agg(F.count(F.lit(1)).alias("n"))


def approx_polarity_quantiles_by_topic(
    spark: SparkSession, folder: str, accuracy: int = 10_000
) -> DataFrame:
    """Approximate polarity quartiles of city-tagged posts per topic.

    ``percentile_approx`` keeps a bounded sketch per group; with the default
    accuracy the rank error is at most 1/10,000 of the group size.
    """
    rows = sentiment_rows(spark, folder).filter(F.col("polarity").isNotNull())
    q = F.percentile_approx("polarity", [0.25, 0.5, 0.75], accuracy)
    return rows.groupBy("topic").agg(q.alias("q")).select(
        "topic",
        F.col("q")[0].alias("q25"),
        F.col("q")[1].alias("q50"),
        F.col("q")[2].alias("q75"),
    )


# ---------------------------------------------------------------- counts


def topic_post_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Usable rows and distinct post ids per topic."""
    rows = labelled_rows(_enriched(spark, folder), _aliases(spark, folder))
    return rows.groupBy("topic").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct(jsonfn.string_at(F.col("post"), "$.id_str")).alias("n_posts"),
    )


def _author_rows(spark: SparkSession, folder: str) -> DataFrame:
    rows = labelled_rows(_enriched(spark, folder), _aliases(spark, folder))
    return rows.select("topic", jsonfn.string_at(F.col("post"), "$.user.id_str").alias("author"))


def distinct_authors_by_topic(spark: SparkSession, folder: str) -> DataFrame:
    """Exact number of distinct posting accounts per topic.

    Spark plans the distinct count as an aggregate on (topic, author) first,
    so an account that posts very often is reduced map-side to one row per
    task before any shuffle.
    """
    return _author_rows(spark, folder).groupBy("topic").agg(
        F.count_distinct("author").alias("n_authors")
    )


def approx_distinct_authors_by_topic(spark: SparkSession, folder: str, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct accounts per topic (1% std. error)."""
    return _author_rows(spark, folder).groupBy("topic").agg(
        F.approx_count_distinct("author", rsd).alias("est_authors")
    )


def _dated_rows(spark: SparkSession, folder: str) -> DataFrame:
    rows = labelled_rows(_enriched(spark, folder), _aliases(spark, folder))
    return rows.select(
        "topic",
        "polarity",
        parse_feed_time(jsonfn.string_at(F.col("post"), "$.created_at")).alias("event_time"),
    ).filter(F.col("event_time").isNotNull())


def daily_topic_volume(spark: SparkSession, folder: str) -> DataFrame:
    """Usable rows per UTC day of the post's creation time and topic."""
    rows = _dated_rows(spark, folder)
    return rows.groupBy(utc_date(F.col("event_time")).alias("day"), "topic").agg(
        F.count(F.lit(1)).alias("n")
    )


def hourly_topic_sentiment(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly tumbling windows: rows and mean polarity per topic."""
    rows = _dated_rows(spark, folder)
    return rows.groupBy(F.window("event_time", "1 hour").alias("w"), "topic").agg(
        F.count(F.lit(1)).alias("n"), F.avg("polarity").alias("avg_polarity")
    ).select(F.col("w.start").alias("window_start"), "topic", "n", "avg_polarity")


def duplicate_posts(spark: SparkSession, folder: str) -> DataFrame:
    """Post ids stored in two or more usable rows, with their distinct versions.

    One pass: rows are counted by id, scores and digests of the two texts, and
    these counts by id. Only digests are shuffled, and copies of a row are added
    up before, so an id that is stored very often costs no more than any other.
    """
    rows = stored.usable_rows(_enriched(spark, folder)).select(
        jsonfn.string_at(F.col("post"), "$.id_str").alias("id_str"),
        "polarity",
        "magnitude",
        F.sha2("tweet_object", 256).alias("object"),
        F.sha2("syntax", 256).alias("tokens"),
    ).filter(F.col("id_str").isNotNull())
    versions = rows.groupBy(*rows.columns).agg(F.count(F.lit(1)).alias("n"))
    return (
        versions.groupBy("id_str")
        .agg(F.sum("n").alias("n_rows"), F.count(F.lit(1)).alias("n_versions"))
        .filter(F.col("n_rows") >= 2)
    )


def error_counts_by_kind(spark: SparkSession, folder: str) -> DataFrame:
    """Failed stored rows (not a JSON object) per exception kind."""
    df = _enriched(spark, folder)
    parsed = df.select("*", jsonfn.parse(F.col("tweet_object")).alias("_v"))
    failed = keep(parsed, ~jsonfn.is_object(F.col("_v")))
    kind = F.regexp_extract(F.col("tweet_object"), r"^([^:\r\n]*)", 1)
    return failed.groupBy(kind.alias("kind")).agg(
        F.count(F.lit(1)).alias("n"), F.count("polarity").alias("with_scores")
    )


# ---------------------------------------------------------------- reference SQL
#
# Independent statements of what the analyses above return, written for DuckDB
# over the same tables registered as views under their own names.  Tests run
# them next to the Spark jobs and compare the results.

USABLE_ROWS_CTE = """
parsed AS (
  SELECT tweet_object, polarity, magnitude, syntax,
         CASE WHEN json_valid(syntax) AND json_type(syntax) = 'ARRAY'
              THEN json_extract(syntax, '$[*]') END AS toks
  FROM enriched_posts
  WHERE NOT contains(tweet_object, 'GoogleJsonResponseException')
    AND json_valid(tweet_object)
),
usable AS (
  SELECT tweet_object, polarity, magnitude, syntax,
         list_transform(toks, lambda t: {'pos': json_extract_string(t, '$.partOfSpeech'),
                                    'content': json_extract_string(t, '$.content')}) AS tokens
  FROM parsed
  WHERE toks IS NOT NULL
    AND coalesce(list_bool_and(list_transform(toks, lambda t: json_type(t) = 'OBJECT'
          AND coalesce(json_type(t, '$.content') = 'VARCHAR', false))), true)
),
topicked AS (
  SELECT u.*,
         (SELECT CASE WHEN count(DISTINCT ta.topic) = 1 THEN min(ta.topic) ELSE 'common' END
            FROM topic_aliases ta
           WHERE list_contains(list_transform(u.tokens, lambda t: lower(t.content)), ta.alias)) AS topic,
         CASE WHEN json_type(tweet_object, '$.id_str') = 'VARCHAR'
              THEN json_extract_string(tweet_object, '$.id_str') END AS id_str
  FROM usable u
),
token_rows AS (
  SELECT topic, t.pos AS type, lower(t.content) AS content
  FROM (SELECT topic, unnest(tokens) AS t FROM topicked)
  WHERE t.content NOT IN ('&amp', '#')
),
sentiment_rows AS (
  SELECT regexp_replace(substr(full_name, instr(full_name, ',') + 1),
                        '^[\\s\\p{Z}\\x{FEFF}]+|[\\s\\p{Z}\\x{FEFF}]+$', '', 'g') AS place,
         topic, polarity, magnitude
  FROM (SELECT *,
               CASE WHEN json_type(tweet_object, '$.place.full_name') = 'VARCHAR'
                    THEN json_extract_string(tweet_object, '$.place.full_name') END AS full_name
          FROM topicked
         WHERE json_type(tweet_object, '$.place.place_type') = 'VARCHAR'
           AND json_extract_string(tweet_object, '$.place.place_type') = 'city')
  WHERE full_name IS NOT NULL
)
"""


def _with(body: str) -> str:
    return "WITH " + USABLE_ROWS_CTE.strip() + "\n" + body.strip() + "\n"


def _ranked(source: str, k: int, partition: str = "") -> str:
    over = f"PARTITION BY {partition} " if partition else ""
    lead = f"{partition}, " if partition else ""
    return (
        f"SELECT {lead}CAST(row_number() OVER ({over}ORDER BY count DESC, content) AS INTEGER) AS rank,"
        f" content, count FROM ({source}) QUALIFY rank <= {k}"
    )


TOP_NOUNS_SQL = _with(
    _ranked("SELECT content, count(*) AS count FROM token_rows WHERE type = 'NOUN' GROUP BY content", 12)
)

TOP_ADJECTIVES_BY_TOPIC_SQL = _with(
    _ranked(
        "SELECT topic, content, count(*) AS count FROM token_rows WHERE type = 'ADJ'"
        " AND topic IN (SELECT topic FROM topic_aliases) GROUP BY topic, content",
        10,
        "topic",
    )
)

TOP_ADJECTIVES_COMMON_SQL = _with(
    _ranked(
        "SELECT content, count(*) AS count FROM token_rows WHERE type = 'ADJ' AND topic = 'common'"
        " GROUP BY content",
        10,
    )
)

SENTIMENT_POINTS_BY_TOPIC_SQL = _with(
    "SELECT topic, polarity, magnitude FROM sentiment_rows"
    " WHERE topic IN (SELECT topic FROM topic_aliases)"
)

USABLE_ROWS_SQL = _with("SELECT tweet_object, polarity, magnitude, syntax FROM usable")

ERROR_ROW_EXCLUSION_SQL = (
    "SELECT tweet_object, polarity, magnitude, syntax FROM enriched_posts"
    " WHERE NOT contains(tweet_object, 'GoogleJsonResponseException')"
)

POST_TOPICS_SQL = _with("SELECT id_str, topic FROM topicked")

PLACE_STATES_SQL = _with(
    """
SELECT full_name,
       regexp_replace(substr(full_name, instr(full_name, ',') + 1),
                      '^[\\s\\p{Z}\\x{FEFF}]+|[\\s\\p{Z}\\x{FEFF}]+$', '', 'g') AS state
FROM (SELECT DISTINCT json_extract_string(tweet_object, '$.place.full_name') AS full_name
        FROM usable WHERE json_type(tweet_object, '$.place.full_name') = 'VARCHAR')
"""
)

TOKEN_ROWS_SQL = _with("SELECT topic, type, content FROM token_rows")

SENTIMENT_ROWS_SQL = _with("SELECT place, topic, polarity, magnitude FROM sentiment_rows")

CITY_ROWS_SQL = _with(
    """
SELECT CASE WHEN json_type(tweet_object, '$.id_str') = 'VARCHAR'
            THEN json_extract_string(tweet_object, '$.id_str') END AS id_str,
       CASE WHEN json_type(tweet_object, '$.place.country_code') = 'VARCHAR'
            THEN json_extract_string(tweet_object, '$.place.country_code') END AS country_code,
       CASE WHEN json_type(tweet_object, '$.place.full_name') = 'VARCHAR'
            THEN json_extract_string(tweet_object, '$.place.full_name') END AS full_name
FROM usable
WHERE json_type(tweet_object, '$.place.place_type') = 'VARCHAR'
  AND json_extract_string(tweet_object, '$.place.place_type') = 'city'
"""
)

WORD_COUNTS_BY_POS_SQL = _with("SELECT type, content, count(*) AS n FROM token_rows GROUP BY type, content")

TOP_WORDS_PER_POS_SQL = _with(
    _ranked(
        "SELECT type, content, count(*) AS count FROM token_rows WHERE type IS NOT NULL"
        " GROUP BY type, content",
        10,
        "type",
    )
)

TOP_WORDS_PER_TOPIC_POS_SQL = _with(
    _ranked(
        "SELECT topic, type, content, count(*) AS count FROM token_rows WHERE type IS NOT NULL"
        " GROUP BY topic, type, content",
        10,
        "topic, type",
    )
)

LEMMA_COUNTS_SQL = _with(
    """
SELECT r.type AS pos, coalesce(l.lemma, r.content) AS lemma, count(*) AS n
FROM token_rows r LEFT JOIN lexicon l ON lower(l.word) = r.content
GROUP BY 1, 2
"""
)

TOPIC_POST_COUNTS_SQL = _with(
    "SELECT topic, count(*) AS n_rows, count(DISTINCT id_str) AS n_posts FROM topicked GROUP BY topic"
)

SENTIMENT_BY_STATE_TOPIC_SQL = _with(
    "SELECT place AS state, topic, count(*) AS n, avg(polarity) AS avg_polarity,"
    " avg(magnitude) AS avg_magnitude FROM sentiment_rows GROUP BY place, topic"
)

SENTIMENT_HISTOGRAM_BY_TOPIC_SQL = _with(
    "SELECT topic, round(polarity, 1) AS polarity_bin, round(magnitude, 1) AS magnitude_bin,"
    " count(*) AS n FROM sentiment_rows WHERE polarity IS NOT NULL AND magnitude IS NOT NULL"
    " GROUP BY 1, 2, 3"
)

_AUTHORS = (
    "SELECT topic, CASE WHEN json_type(tweet_object, '$.user.id_str') = 'VARCHAR'"
    " THEN json_extract_string(tweet_object, '$.user.id_str') END AS author FROM topicked"
)

DISTINCT_AUTHORS_BY_TOPIC_SQL = _with(
    f"SELECT topic, count(DISTINCT author) AS n_authors FROM ({_AUTHORS}) GROUP BY topic"
)

_DATED = """
SELECT topic, polarity,
       timezone('UTC', try_strptime(substr(created_at, 5), '%b %d %H:%M:%S %z %Y')) AS event_time
FROM (SELECT topic, polarity,
             CASE WHEN json_type(tweet_object, '$.created_at') = 'VARCHAR'
                  THEN json_extract_string(tweet_object, '$.created_at') END AS created_at
        FROM topicked)
"""

DAILY_TOPIC_VOLUME_SQL = _with(
    f"SELECT CAST(event_time AS DATE) AS day, topic, count(*) AS n FROM ({_DATED})"
    " WHERE event_time IS NOT NULL GROUP BY 1, 2"
)

HOURLY_TOPIC_SENTIMENT_SQL = _with(
    f"SELECT date_trunc('hour', event_time) AS window_start, topic, count(*) AS n,"
    f" avg(polarity) AS avg_polarity FROM ({_DATED}) WHERE event_time IS NOT NULL GROUP BY 1, 2"
)

DUPLICATE_POSTS_SQL = _with(
    """
SELECT id_str, count(*) AS n_rows,
       count(DISTINCT (tweet_object, polarity, magnitude, syntax)) AS n_versions
FROM topicked WHERE id_str IS NOT NULL
GROUP BY id_str HAVING count(*) >= 2
"""
)

ERROR_COUNTS_BY_KIND_SQL = """
SELECT regexp_extract(tweet_object, '^([^:\\r\\n]*)', 1) AS kind, count(*) AS n,
       count(polarity) AS with_scores
FROM enriched_posts
WHERE NOT CASE WHEN json_valid(tweet_object) THEN json_type(tweet_object) = 'OBJECT' ELSE false END
GROUP BY 1
"""


def approx_top_words(spark: SparkSession, folder: str, total: int = 20) -> DataFrame:
    """Approximate ``total`` most frequent stored words, one pass, bounded memory.

    Each estimate is within 0.1% of all token rows of the exact count.
    """
    toks = stored.token_rows(stored.usable_rows(_enriched(spark, folder), ["tokens"]), with_topic_col=False)
    top = heavy_hitters(toks.select(F.col("content").alias("item")), total)
    return top.select(F.col("item").alias("content"), "est_count")


STREAM_TOPIC_COUNTS_SQL = _with("SELECT topic, count(*) AS n_rows FROM topicked GROUP BY topic")


def top_authors_by_topic(spark: SparkSession, folder: str, total: int = 10) -> DataFrame:
    """The ``total`` most active posting accounts per topic (usable rows, repeats counted).

    Counts aggregate map-side first, so an account that writes a large share
    of all posts adds one partial row per task; the ranking keeps only the
    top rows of each task before the shuffle by topic.
    """
    rows = _author_rows(spark, folder).filter(F.col("author").isNotNull())
    counts = rows.groupBy("topic", "author").agg(F.count(F.lit(1)).alias("n_posts"))
    ranked = top_k(counts, total, by="n_posts", tie="author", groups=["topic"])
    return ranked.select("topic", "rank", "author", "n_posts")


TOP_AUTHORS_BY_TOPIC_SQL = _with(
    f"""
SELECT topic, CAST(row_number() OVER (PARTITION BY topic ORDER BY n_posts DESC, author) AS INTEGER) AS rank,
       author, n_posts
FROM (SELECT topic, author, count(*) AS n_posts FROM ({_AUTHORS}) WHERE author IS NOT NULL GROUP BY 1, 2)
QUALIFY rank <= 10
"""
)

# Top nouns over rows whose stored object is a JSON object (the typed layout's usable rows).
TYPED_TOP_NOUNS_SQL = TOP_NOUNS_SQL.replace(
    "WHERE NOT contains(tweet_object, 'GoogleJsonResponseException')", "WHERE true"
)


def state_topic_share(spark: SparkSession, folder: str) -> DataFrame:
    """Each topic's share of the city-tagged usable posts of every state.

    Counts are per (state, topic) first; the state totals are a window over
    those few thousand groups, so no raw row is shuffled twice.
    """
    rows = sentiment_rows(spark, folder)
    counts = rows.groupBy(F.col("place").alias("state"), "topic").agg(F.count(F.lit(1)).alias("n"))
    total = F.sum("n").over(Window.partitionBy("state"))
    return counts.select("state", "topic", "n", total.alias("state_total"), (F.col("n") / total).alias("share"))


STATE_TOPIC_SHARE_SQL = _with(
    "SELECT place AS state, topic, count(*) AS n, sum(count(*)) OVER (PARTITION BY place) AS state_total,"
    " count(*) / sum(count(*)) OVER (PARTITION BY place) AS share FROM sentiment_rows GROUP BY place, topic"
)


def hourly_sentiment_shift(spark: SparkSession, folder: str) -> DataFrame:
    """Change of mean polarity per topic from each hour with posts to the next one.

    Rows are first reduced to hourly means (a partial aggregate); the
    hour-to-hour difference is a ``lag`` window over each topic's short hourly
    series, so the window never sees raw rows.
    """
    hourly = hourly_topic_sentiment(spark, folder).filter(F.col("avg_polarity").isNotNull())
    prev = F.lag("avg_polarity").over(Window.partitionBy("topic").orderBy("window_start"))
    return hourly.select(
        "window_start", "topic", "n", "avg_polarity", (F.col("avg_polarity") - prev).alias("shift")
    )


HOURLY_SENTIMENT_SHIFT_SQL = (
    "SELECT window_start, topic, n, avg_polarity,"
    " avg_polarity - lag(avg_polarity) OVER (PARTITION BY topic ORDER BY window_start) AS shift FROM ("
    + HOURLY_TOPIC_SENTIMENT_SQL
    + ") WHERE avg_polarity IS NOT NULL"
)


def repeat_posters_by_state(spark: SparkSession, folder: str) -> DataFrame:
    """Accounts whose city-tagged usable posts come from more than one state.

    One row per such account and state with its post count there and the
    account's number of states.  Posts are counted per (account, state)
    first, so the per-account window only sees a few rows per account, even
    for an account that writes a large share of all posts.
    """
    rows = labelled_rows(_enriched(spark, folder), _aliases(spark, folder))
    pf = stored.place_fields(F.col("post"))
    city = rows.select(
        jsonfn.string_at(F.col("post"), "$.user.id_str").alias("author"),
        pf["place_type"].alias("place_type"),
        pf["full_name"].alias("full_name"),
    ).filter(
        F.col("author").isNotNull() & (F.col("place_type") == F.lit("city")) & F.col("full_name").isNotNull()
    )
    counts = city.groupBy("author", state_of_place(F.col("full_name")).alias("state")).agg(
        F.count(F.lit(1)).alias("n_posts")
    )
    n_states = F.count(F.lit(1)).over(Window.partitionBy("author"))
    return counts.withColumn("n_states", n_states).filter(F.col("n_states") >= 2)


REPEAT_POSTERS_BY_STATE_SQL = _with(
    """
SELECT author, state, n_posts, n_states FROM (
  SELECT author, state, count(*) AS n_posts, count(*) OVER (PARTITION BY author) AS n_states
  FROM (
    SELECT CASE WHEN json_type(tweet_object, '$.user.id_str') = 'VARCHAR'
                THEN json_extract_string(tweet_object, '$.user.id_str') END AS author,
           regexp_replace(substr(full_name, instr(full_name, ',') + 1),
                          '^[\\s\\p{Z}\\x{FEFF}]+|[\\s\\p{Z}\\x{FEFF}]+$', '', 'g') AS state
    FROM (SELECT tweet_object,
                 CASE WHEN json_type(tweet_object, '$.place.full_name') = 'VARCHAR'
                      THEN json_extract_string(tweet_object, '$.place.full_name') END AS full_name
            FROM topicked
           WHERE json_type(tweet_object, '$.place.place_type') = 'VARCHAR'
             AND json_extract_string(tweet_object, '$.place.place_type') = 'city')
    WHERE full_name IS NOT NULL)
  WHERE author IS NOT NULL
  GROUP BY author, state)
WHERE n_states >= 2
"""
)


def topic_switchers(spark: SparkSession, folder: str) -> DataFrame:
    """Accounts with usable posts under two or more candidate topics, with posts per topic.

    Posts are counted per (account, topic) first; the per-account window then
    sees at most one row per topic.
    """
    aliases = _aliases(spark, folder)
    rows = _author_rows(spark, folder).filter(
        F.col("author").isNotNull() & F.col("topic").isin(aliases.topics)
    )
    counts = rows.groupBy("author", "topic").agg(F.count(F.lit(1)).alias("n_posts"))
    n_topics = F.count(F.lit(1)).over(Window.partitionBy("author"))
    return counts.withColumn("n_topics", n_topics).filter(F.col("n_topics") >= 2)


TOPIC_SWITCHERS_SQL = _with(
    f"""
SELECT author, topic, n_posts, n_topics FROM (
  SELECT author, topic, count(*) AS n_posts, count(*) OVER (PARTITION BY author) AS n_topics
  FROM ({_AUTHORS})
  WHERE author IS NOT NULL AND topic IN (SELECT topic FROM topic_aliases)
  GROUP BY author, topic)
WHERE n_topics >= 2
"""
)


def weekday_hour_volume(spark: SparkSession, folder: str) -> DataFrame:
    """Usable stored rows per weekday (1 = Sunday ... 7 = Saturday) and UTC hour of creation."""
    rows = _dated_rows(spark, folder)
    seconds = F.unix_seconds(F.col("event_time"))
    hour = F.floor(F.pmod(seconds, F.lit(86400)) / F.lit(3600)).cast("int")
    return rows.groupBy(
        F.dayofweek(utc_date(F.col("event_time"))).alias("weekday"), hour.alias("hour")
    ).agg(F.count(F.lit(1)).alias("n"))


WEEKDAY_HOUR_VOLUME_SQL = _with(
    f"SELECT CAST(dayofweek(event_time) + 1 AS INTEGER) AS weekday, CAST(hour(event_time) AS INTEGER) AS hour,"
    f" count(*) AS n FROM ({_DATED}) WHERE event_time IS NOT NULL GROUP BY 1, 2"
)

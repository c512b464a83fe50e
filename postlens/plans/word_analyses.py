"""Which words set a topic or an hour apart, and how far the lexicon reaches.

All analyses read the usable rows of the stored enriched table. A row counts
once for each word that it holds, so its words are made distinct before they
become rows, and only counts are shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from postlens.functions import jsonfn
from postlens.functions.timefn import parse_feed_time
from postlens.operators import annotate, stored
from postlens.operators.params import Lexicon, TopicAliases
from postlens.operators.rank import top_k
from postlens.operators.rows import keep
from postlens.plans.stored_analyses import USABLE_ROWS_CTE, labelled_rows
from postlens.sources.tables import read_table
from postlens.streaming.runtime import work_root

HOUR = 3600


def words_of_row(tokens: Column, tags: list[str]) -> Column:
    """Distinct lower-cased contents of the tokens with one of ``tags``, without stop tokens."""
    tagged = F.filter(
        tokens, lambda t: t["partOfSpeech"].isin(tags) & ~t["content"].isin(list(stored.STOP_TOKENS))
    )
    return F.array_distinct(stored.token_contents(tagged))


def rows_with_word(rows: DataFrame, group: str, words: Column) -> DataFrame:
    """``group, content, n``: how many rows of each group hold each word.

    The row with a NULL ``content`` counts all rows of its group. The counts are
    stored as a checkpoint, since callers need them twice.
    """
    work_root(rows.sparkSession)
    all_rows = F.array(F.lit(None).cast("string"))
    counts = rows.select(group, F.explode(F.concat(all_rows, words)).alias("content"))
    return counts.groupBy(group, "content").agg(F.count(F.lit(1)).alias("n")).checkpoint()


def distinctive_words_by_topic(spark: SparkSession, folder: str, total: int = 10) -> DataFrame:
    """The ``total`` nouns and adjectives that most set each topic's posts apart.

    ``score`` is the log odds ratio of holding the word, between the rows of the
    topic and those of all other topics, in standard errors; half a row is added
    to each count. Rows without a topic of their own and the topics' aliases are
    left out.
    """
    alias_table = read_table(spark, folder, "topic_aliases")
    aliases = TopicAliases.from_table(alias_table)
    rows = labelled_rows(read_table(spark, folder, "enriched_posts"), aliases)
    rows = rows.filter(F.col("topic") != aliases.fallback)
    counts = rows_with_word(rows, "topic", words_of_row(F.col("tokens"), ["NOUN", "ADJ"]))
    sizes = counts.filter("content is null").select("topic", F.col("n").alias("size"))  # a row for each topic
    sizes = sizes.withColumn("others", F.sum("size").over(Window.partitionBy(F.lit(0))) - F.col("size"))
    words = counts.filter(~F.col("content").isin(list(stored.STOP_TOKENS))).join(
        alias_table.select(F.col("alias").alias("content")), "content", "left_anti"
    )
    elsewhere = F.sum("n").over(Window.partitionBy("content")) - F.col("n")
    words = words.withColumn("m", elsewhere).join(F.broadcast(sizes), "topic")
    a, b = F.col("n") + 0.5, F.col("m") + 0.5
    odds = F.log(a / (F.col("size") - F.col("n") + 0.5)) - F.log(b / (F.col("others") - F.col("m") + 0.5))
    scored = words.withColumn("score", F.round(odds / F.sqrt(1 / a + 1 / b), 6))
    return top_k(scored, total, by="score", groups=["topic"]).select(
        "topic", "rank", "content", F.col("n").alias("n_rows"), "score"
    )


def trending_words_by_hour(spark: SparkSession, folder: str, total: int = 5, hours: int = 24) -> DataFrame:
    """For each UTC hour, the nouns whose use rose most against the ``hours`` before.

    ``share`` is the part of the hour's rows that use the word, ``earlier_share``
    that of all rows in the hours before (0 without any), and ``rise`` their
    difference. Words that didn't rise are left out.
    """
    rows = stored.usable_rows(read_table(spark, folder, "enriched_posts"))
    time = parse_feed_time(jsonfn.string_at(F.col("post"), "$.created_at"))
    rows = rows.select(F.floor(F.unix_seconds(time) / HOUR).alias("hour"), "tokens")
    counts = rows_with_word(rows.filter("hour is not null"), "hour", words_of_row(F.col("tokens"), ["NOUN"]))
    before = Window.partitionBy("content").orderBy("hour").rangeBetween(-hours, -1)
    counts = counts.withColumn("earlier", F.coalesce(F.sum("n").over(before), F.lit(0)))
    sizes = counts.filter("content is null").select(
        "hour", F.col("n").alias("size"), F.col("earlier").alias("earlier_size")
    )
    earlier_share = F.when(F.col("earlier_size") > 0, F.col("earlier") / F.col("earlier_size")).otherwise(0.0)
    shares = (
        counts.filter("content is not null")
        .join(sizes, "hour")
        .withColumn("share", F.col("n") / F.col("size"))
        .withColumn("earlier_share", earlier_share)
        .withColumn("rise", F.round(F.col("share") - F.col("earlier_share"), 6))
        .filter("rise > 0")
    )
    return top_k(shares, total, by="rise", groups=["hour"]).select(
        F.timestamp_seconds(F.col("hour") * HOUR).alias("hour"), "rank", "content", "share", "earlier_share", "rise"
    )


def missing_lexicon_words(spark: SparkSession, folder: str) -> DataFrame:
    """Words of letters that the lexicon lacks, with what the service says about them.

    ``pos`` is the word's most frequent tag (ties by name), and ``avg_polarity``
    the mean score of the rows that hold it, each counted once.
    """
    rows = stored.usable_rows(read_table(spark, folder, "enriched_posts"), ["tokens", "polarity"])
    is_word = r"^[\p{L}\p{M}]+\z"
    tokens = F.filter("tokens", lambda t: t["content"].rlike(is_word))
    each = F.transform(
        tokens,
        lambda t: F.struct(
            F.lower(t["content"]).alias("word"), t["partOfSpeech"].alias("pos"), F.lit(1).alias("token")
        ),
    )
    once = F.transform(
        F.array_distinct(stored.token_contents(tokens)),
        lambda w: F.struct(w.alias("word"), F.lit(None).cast("string").alias("pos"), F.lit(0).alias("token")),
    )
    held = rows.select("polarity", F.inline(F.concat(each, once)))
    of_row = F.when(F.col("token") == 0, F.col("polarity"))
    counts = held.groupBy("word", "pos").agg(
        F.sum("token").alias("tokens"),
        F.sum(1 - F.col("token")).alias("rows"),
        F.sum(of_row).alias("total"),
        F.count(of_row).alias("scored"),
    )
    tag_order = F.when(F.col("pos").isNotNull(), F.struct(-F.col("tokens"), F.col("pos")))
    words = counts.groupBy("word").agg(
        F.sum("tokens").alias("n_tokens"),
        F.sum("rows").alias("n_rows"),
        F.min_by("pos", tag_order).alias("pos"),
        F.try_divide(F.sum("total"), F.sum("scored")).alias("avg_polarity"),
    )
    return words.join(read_table(spark, folder, "lexicon").select("word"), "word", "left_anti")


def lexicon_service_agreement(spark: SparkSession, folder: str) -> DataFrame:
    """Per topic, how lexicon polarity differs from the service's stored polarity.

    ``correlation`` is NULL if either score is the same in all rows.
    """
    lex = Lexicon.from_table(read_table(spark, folder, "lexicon"))
    aliases = TopicAliases.from_table(read_table(spark, folder, "topic_aliases"))
    rows = labelled_rows(read_table(spark, folder, "enriched_posts"), aliases).select(
        "topic", F.col("polarity").alias("service"), jsonfn.string_at(F.col("post"), "$.text").alias("text")
    )
    rows = keep(rows, F.col("text").isNotNull() & F.col("service").isNotNull())
    rows = annotate.annotate_text(rows, lex).select("topic", "service", F.col("polarity").alias("lexicon"))
    off = F.col("lexicon") - F.col("service")
    varied = (F.min("lexicon") < F.max("lexicon")) & (F.min("service") < F.max("service"))
    return rows.groupBy("topic").agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(off).alias("bias"),
        F.avg(F.abs(off)).alias("mean_abs_diff"),
        F.when(varied, F.corr("lexicon", "service")).alias("correlation"),
    )


# ---------------------------------------------------------------- reference SQL

DISTINCTIVE_WORDS_BY_TOPIC_SQL = "WITH " + USABLE_ROWS_CTE.strip() + r""",
own AS (SELECT row_number() OVER () AS r, topic, tokens FROM topicked WHERE topic <> 'common'),
sizes AS (SELECT topic, count(*) AS size FROM own GROUP BY topic),
held AS (
  SELECT DISTINCT r, topic, lower(t.content) AS content
  FROM (SELECT r, topic, unnest(tokens) AS t FROM own) WHERE t.pos IN ('NOUN', 'ADJ')
),
counts AS (
  SELECT topic, content, count(*) AS n FROM held
  WHERE content NOT IN ('&amp', '#') AND content NOT IN (SELECT alias FROM topic_aliases)
  GROUP BY topic, content
),
compared AS (
  SELECT c.*, size, (SELECT sum(size) FROM sizes) - size AS others,
         sum(n) OVER (PARTITION BY content) - n AS m
  FROM counts c JOIN sizes USING (topic)
),
scored AS (
  SELECT *, round((ln((n + 0.5) / (size - n + 0.5)) - ln((m + 0.5) / (others - m + 0.5)))
                  / sqrt(1 / (n + 0.5) + 1 / (m + 0.5)), 6) AS score
  FROM compared
)
SELECT topic, CAST(row_number() OVER (PARTITION BY topic ORDER BY score DESC, content) AS INTEGER) AS rank,
       content, n, score
FROM scored QUALIFY rank <= 10
"""

TRENDING_WORDS_BY_HOUR_SQL = "WITH " + USABLE_ROWS_CTE.strip() + r""",
timed AS (
  SELECT row_number() OVER () AS r, tokens,
         date_trunc('hour', timezone('UTC', try_strptime(substr(made, 5), '%b %d %H:%M:%S %z %Y'))) AS hour
  FROM (SELECT tokens, CASE WHEN json_type(tweet_object, '$.created_at') = 'VARCHAR'
                            THEN json_extract_string(tweet_object, '$.created_at') END AS made FROM topicked)
  WHERE regexp_matches(made, '^[A-Za-z]{3} [A-Za-z]{3} \d{2} \d{2}:\d{2}:\d{2} [+-]\d{4} \d{4}$')
),
sizes AS (SELECT hour, count(*) AS size FROM timed GROUP BY hour),
used AS (
  SELECT hour, lower(t.content) AS content, count(DISTINCT r) AS n
  FROM (SELECT r, hour, unnest(tokens) AS t FROM timed)
  WHERE t.pos = 'NOUN' AND t.content NOT IN ('&amp', '#') GROUP BY 1, 2
),
shares AS (
  SELECT u.hour, u.content, u.n / s.size AS share,
         coalesce((SELECT sum(o.n) FROM used o WHERE o.content = u.content AND o.hour < u.hour
                     AND o.hour >= u.hour - INTERVAL 24 HOUR)
                  / (SELECT sum(z.size) FROM sizes z WHERE z.hour < u.hour
                       AND z.hour >= u.hour - INTERVAL 24 HOUR), 0) AS earlier_share
  FROM used u JOIN sizes s ON s.hour = u.hour
)
SELECT hour, CAST(row_number() OVER (PARTITION BY hour ORDER BY rise DESC, content) AS INTEGER) AS rank,
       content, share, earlier_share, rise
FROM (SELECT *, round(share - earlier_share, 6) AS rise FROM shares) WHERE rise > 0 QUALIFY rank <= 5
"""

MISSING_LEXICON_WORDS_SQL = "WITH " + USABLE_ROWS_CTE.strip() + r""",
each AS (
  SELECT r, polarity, t.pos AS pos, lower(t.content) AS word
  FROM (SELECT r, polarity, unnest(tokens) AS t FROM
          (SELECT row_number() OVER () AS r, polarity, tokens FROM usable))
  WHERE regexp_full_match(t.content, '[\p{L}\p{M}]+') AND lower(t.content) NOT IN (SELECT word FROM lexicon)
),
tags AS (
  SELECT word, pos FROM each WHERE pos IS NOT NULL GROUP BY word, pos
  QUALIFY row_number() OVER (PARTITION BY word ORDER BY count(*) DESC, pos) = 1
),
held AS (SELECT DISTINCT r, word, polarity FROM each)
SELECT e.word, e.n_tokens, h.n_rows, t.pos, h.avg_polarity
FROM (SELECT word, count(*) AS n_tokens FROM each GROUP BY word) e
JOIN (SELECT word, count(*) AS n_rows, avg(polarity) AS avg_polarity FROM held GROUP BY word) h USING (word)
LEFT JOIN tags t USING (word)
"""

"""Jobs over the message topic: envelope, text, annotation and entities.

Messages arrive at least once: a redelivery repeats a whole row under the same
``message_id``.  Per-message annotations are computed once per distinct
``message_id`` (a map-side-combined aggregate), while the enrichment and the
dead-letter list keep one row per delivered row, as the enricher sees them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from postlens.functions.text import lower_all, state_of_place, tokens
from postlens.functions.timefn import parse_event_time
from postlens.operators import annotate, enrich, entities, stored
from postlens.operators.params import Gazetteer, Lexicon, TopicAliases
from postlens.operators.rows import keep
from postlens.sources.sinks import write_quarantine
from postlens.sources.tables import read_table
from postlens.streaming.runtime import new_run_dir


def _messages(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "post_messages")


def _lexicon(spark: SparkSession, folder: str) -> Lexicon:
    return Lexicon.from_table(read_table(spark, folder, "lexicon"))


# ---------------------------------------------------------------- envelope


def message_event_time(spark: SparkSession, folder: str) -> DataFrame:
    """Each delivered message with its event time and publish lag in seconds."""
    df = _messages(spark, folder)
    attr = enrich.created_at_attribute(F.col("attributes"))
    et = parse_event_time(attr)
    lag = F.floor(
        (F.unix_micros("publish_time") - F.unix_micros(et)) / F.lit(1_000_000)
    ).cast("bigint")
    return df.select(
        "message_id",
        "publish_time",
        attr.alias("created_at_attr"),
        et.alias("event_time"),
        F.when(et.isNotNull(), lag).alias("lag_seconds"),
    )


def post_text(spark: SparkSession, folder: str) -> DataFrame:
    """Each distinct message's post text, uncleaned (NULL when unreadable)."""
    posts = annotate.message_post(_messages(spark, folder).select("message_id", "data"))
    text = F.when(F.col("post_ok"), F.col("text"))
    return posts.groupBy("message_id").agg(F.first(text).alias("text"))


def redelivered_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Message ids delivered more than once, with their first publish time."""
    return (
        _messages(spark, folder)
        .groupBy("message_id")
        .agg(F.count(F.lit(1)).alias("n_deliveries"), F.min("publish_time").alias("first_publish"))
        .filter(F.col("n_deliveries") >= 2)
    )


def dead_letters(spark: SparkSession, folder: str) -> DataFrame:
    """Write delivered rows the enrichment cannot process to a dead-letter folder; return it."""
    path = new_run_dir(spark, "dead_letters") + "/dead_letters"
    write_quarantine(enrich.dead_letters(_messages(spark, folder)), path)
    return spark.read.schema("message_id string, payload string, error_kind string").parquet(path)


# ---------------------------------------------------------------- annotation


def annotated_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct messages with text, annotated: ``message_id, text, tokens, polarity, magnitude``."""
    docs = annotate.messages_with_text(_messages(spark, folder))
    return annotate.annotate_text(docs, _lexicon(spark, folder), "text")


def document_sentiment(spark: SparkSession, folder: str) -> DataFrame:
    """Lexicon polarity and magnitude per distinct message with text."""
    return annotated_messages(spark, folder).select("message_id", "polarity", "magnitude")


def pos_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Tagged tokens per distinct message with text."""
    return annotated_messages(spark, folder).select("message_id", "tokens")


def compact_syntax_json(spark: SparkSession, folder: str) -> DataFrame:
    """Tagged tokens as compact JSON text, as stored in the flat table."""
    return annotated_messages(spark, folder).select(
        "message_id", F.to_json("tokens").alias("syntax")
    )


def token_details(spark: SparkSession, folder: str) -> DataFrame:
    """One row per token: position, UTF-16 offset, lemma and tag.

    The lemma comes from a join of the token rows with the lexicon on the
    lower-cased token; the lexicon is a small table that Spark broadcasts.
    Dependency columns stay NULL: the lexicon annotator does not parse.
    """
    lex = _lexicon(spark, folder)
    docs = annotate.messages_with_text(_messages(spark, folder))
    rows = annotate.token_rows_with_offsets(docs)
    lemmas = read_table(spark, folder, "lexicon").select(
        F.lower("word").alias("_word"), F.col("lemma").alias("_lemma"), F.col("pos").alias("_pos")
    )
    joined = rows.join(lemmas, F.lower(rows["content"]) == lemmas["_word"], "left")
    pos = lex.tag(F.col("content")) if lex.compiled else lex.rule_tag(F.col("content"), F.col("_pos"))
    return joined.select(
        "message_id",
        "position",
        "content",
        "begin_offset",
        F.coalesce(F.col("_lemma"), F.lower("content")).alias("lemma"),
        pos.alias("pos"),
        F.lit(None).cast("int").alias("head_index"),
        F.lit(None).cast("string").alias("dep_label"),
    )


# ---------------------------------------------------------------- entities


def label_texts(docs: DataFrame, aliases: TopicAliases, lowered: Column) -> DataFrame:
    """Add the topic of each text, whose lower-cased tokens are ``lowered``.

    Alias tables too large to compile are joined by the text instead.
    """
    if aliases.compiled:
        return docs.withColumn("topic", aliases.topic_of(lowered))
    return aliases.label(docs, "text", lambda t: lower_all(tokens(t)))


def _mention_rows(spark: SparkSession, folder: str, with_topic: bool = False) -> DataFrame:
    gaz_df = read_table(spark, folder, "gazetteer")
    gaz = Gazetteer.from_table(gaz_df)
    docs = annotate.messages_with_text(_messages(spark, folder))
    m = entities.mention_rows(docs, gaz_df, gaz)
    if with_topic:
        aliases = TopicAliases.from_table(read_table(spark, folder, "topic_aliases"))
        topics = aliases.label(docs, "text", lambda t: lower_all(tokens(t))).select("message_id", "topic")
        return m.join(topics, "message_id")
    return m


def entity_salience(spark: SparkSession, folder: str) -> DataFrame:
    """Entities per message with type, metadata, mention count and salience."""
    m = _mention_rows(spark, folder)
    per_entity = m.groupBy("message_id", "name").agg(
        F.first("type").alias("type"),
        F.count(F.lit(1)).alias("mentions"),
        F.first("metadata").alias("metadata"),
    )
    total = F.sum("mentions").over(Window.partitionBy("message_id"))
    return per_entity.select(
        "message_id",
        "name",
        "type",
        "mentions",
        (F.col("mentions") / total).alias("salience"),
        "metadata",
    )


def entity_metadata(spark: SparkSession, folder: str) -> DataFrame:
    """One row per metadata entry of each mentioned entity (NULLs when none)."""
    m = _mention_rows(spark, folder)
    per_entity = m.groupBy("message_id", "name").agg(F.first("metadata").alias("metadata"))
    return per_entity.select(
        "message_id", "name", F.explode_outer("metadata").alias("key", "value")
    )


def annotation_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Per distinct message: token count, distinct entities, sentiment present.

    One aggregate de-duplicates the messages and keeps each one's text (NULL
    when it has none); the entity counts are keyed by ``message_id`` too, so
    the final join lines up with that partitioning.
    """
    posts = annotate.message_post(_messages(spark, folder).select("message_id", "data"))
    text = F.when(F.col("post_ok"), F.col("text"))
    all_docs = posts.groupBy("message_id").agg(F.first(text, ignorenulls=True).alias("text"))
    docs = all_docs.filter(F.col("text").isNotNull())
    gaz_df = read_table(spark, folder, "gazetteer")
    ents = (
        entities.mention_rows(docs, gaz_df, Gazetteer.from_table(gaz_df))
        .groupBy("message_id")
        .agg(F.count_distinct("name").alias("n_entities"))
    )
    out = all_docs.join(ents, "message_id", "left")
    has_text = F.col("text").isNotNull()
    return out.select(
        "message_id",
        F.when(has_text, F.size(tokens(F.col("text")))).otherwise(F.lit(0)).cast("int").alias("n_tokens"),
        F.coalesce("n_entities", F.lit(0)).cast("int").alias("n_entities"),
        has_text.alias("has_sentiment"),
    )


def entity_document_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Messages and mentions per entity over the whole topic."""
    m = _mention_rows(spark, folder)
    return m.groupBy("name").agg(
        F.first("type").alias("type"),
        F.count_distinct("message_id").alias("n_messages"),
        F.count(F.lit(1)).alias("n_mentions"),
    )


def entity_mentions_by_topic(spark: SparkSession, folder: str) -> DataFrame:
    """Messages mentioning each entity, split by the message's topic."""
    m = _mention_rows(spark, folder, with_topic=True)
    return m.groupBy("topic", "name").agg(F.count_distinct("message_id").alias("n_messages"))


def first_mention_lag(
    spark: SparkSession, folder: str, since: str = "2026-10-06 01:00:00+00:00"
) -> DataFrame:
    """For each entity, its first mention from ``since`` on and the whole seconds until then.

    ``since`` is the hour of the first debate night. Both are NULL for an entity
    that no message mentions. Messages are grouped by id and event time, so copies
    of a message count once and every later step keeps this partitioning.
    """
    start = F.lit(since).cast("timestamp")
    posts = annotate.message_post(_messages(spark, folder).select("message_id", "data", "attributes"))
    time = parse_event_time(enrich.created_at_attribute(F.col("attributes")))
    timed = posts.select("message_id", "post_ok", "text", time.alias("event_time"))
    timed = keep(timed, F.col("post_ok") & F.col("text").isNotNull() & (F.col("event_time") >= start))
    docs = timed.groupBy(F.struct("message_id", "event_time").alias("doc")).agg(F.first("text").alias("text"))
    gaz_df = read_table(spark, folder, "gazetteer")
    found = entities.mention_rows(docs, gaz_df, Gazetteer.from_table(gaz_df), key="doc")
    first = found.groupBy("name").agg(F.min("doc.event_time").alias("first_mention"))
    lag = F.floor((F.unix_micros("first_mention") - F.unix_micros(start)) / 1_000_000)
    names = gaz_df.select("name").distinct()
    return names.join(first, "name", "left").select("name", "first_mention", lag.cast("long").alias("lag_seconds"))


# ---------------------------------------------------------------- enrichment


def enriched_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Typed enrichment of every delivered message row (batch form)."""
    return enrich.enrich_typed(_messages(spark, folder), _lexicon(spark, folder))


def enriched_messages_flat(spark: SparkSession, folder: str) -> DataFrame:
    """Flat four-column enrichment of every delivered message row (batch form)."""
    return enrich.enrich_flat(_messages(spark, folder), _lexicon(spark, folder))


def messages_to_state_sentiment(spark: SparkSession, folder: str) -> DataFrame:
    """End to end: lexicon sentiment of city-tagged message texts per state and topic.

    Every delivered row counts (redeliveries included).
    """
    lex = _lexicon(spark, folder)
    aliases = TopicAliases.from_table(read_table(spark, folder, "topic_aliases"))
    df = enrich.with_post_fields(_messages(spark, folder).select("message_id", "data"))
    df = keep(
        df,
        F.col("error_kind").isNull()
        & (F.col("place.place_type") == F.lit("city"))
        & F.col("place.full_name").isNotNull(),
    )
    df = label_texts(annotate.annotate_text(df, lex, "text"), aliases, stored.token_contents(F.col("tokens")))
    return df.groupBy(state_of_place(F.col("place.full_name")).alias("state"), "topic").agg(
        F.count(F.lit(1)).alias("n"),
        F.avg("polarity").alias("avg_polarity"),
        F.avg("magnitude").alias("avg_magnitude"),
    )


# ---------------------------------------------------------------- reference SQL
#
# Independent DuckDB statements of the same results over the tables
# registered as views under their own names.  Tokens are unnested with their
# positions and joined to the lexicon; negation is a window over the three
# preceding tokens.

TOKEN_REGEX = r"&amp|[\p{L}\p{M}\p{N}_]+|[^\p{Z}\p{C}]"

MESSAGES_CTE = r"""
msg AS (
  SELECT message_id, data, attributes, publish_time,
         CASE WHEN json_valid(data) THEN json_type(data) = 'OBJECT' ELSE false END AS post_ok
  FROM post_messages
),
msg_text AS (
  SELECT *, CASE WHEN post_ok AND json_type(data, '$.text') = 'VARCHAR'
                 THEN json_extract_string(data, '$.text') END AS text
  FROM msg
),
docs AS (
  SELECT message_id, any_value(text) AS text FROM msg_text
  WHERE text IS NOT NULL GROUP BY message_id
),
doc_tokens AS (
  SELECT message_id, unnest(toks) AS tok, unnest(gaps) AS gap,
         unnest(generate_series(1, len(toks))) AS i
  FROM (SELECT message_id,
               regexp_extract_all(text, '&amp|[\p{L}\p{M}\p{N}_]+|[^\p{Z}\p{C}]') AS toks,
               regexp_extract_all(text, '([\p{Z}\p{C}]*)(&amp|[\p{L}\p{M}\p{N}_]+|[^\p{Z}\p{C}])', 1) AS gaps
        FROM docs)
),
tagged AS (
  SELECT t.*, lower(t.tok) AS lw,
         coalesce(l.pos, CASE WHEN regexp_matches(t.tok, '^\p{Nd}+$') THEN 'NUM'
                              WHEN NOT regexp_matches(t.tok, '[\p{L}\p{Nd}]') THEN 'PUNCT'
                              ELSE 'NOUN' END) AS pos,
         coalesce(l.lemma, lower(t.tok)) AS lemma,
         coalesce(l.weight, 0) AS weight
  FROM doc_tokens t LEFT JOIN lexicon l ON l.word = lower(t.tok)
),
weighted AS (
  SELECT *, CASE WHEN coalesce(bool_or(lw IN ('not', 'no', 'never')) OVER (
                   PARTITION BY message_id ORDER BY i ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING), false)
                 THEN -weight ELSE weight END AS w
  FROM tagged
),
doc_sentiment AS (
  SELECT d.message_id,
         CASE WHEN coalesce(sum(abs(w)), 0) = 0 THEN 0.0
              ELSE sum(w)::DOUBLE / sum(abs(w)) END AS polarity,
         coalesce(sum(abs(w)), 0)::DOUBLE / 4 AS magnitude
  FROM docs d LEFT JOIN weighted x ON x.message_id = d.message_id
  GROUP BY d.message_id
)
"""


def _msg_sql(body: str) -> str:
    return "WITH " + MESSAGES_CTE.strip() + "\n" + body.strip() + "\n"


DOCUMENT_SENTIMENT_SQL = _msg_sql("SELECT message_id, polarity, magnitude FROM doc_sentiment")

POS_TOKENS_SQL = _msg_sql(
    """
SELECT d.message_id,
       coalesce(list({'partOfSpeech': t.pos, 'content': t.tok} ORDER BY t.i)
                FILTER (WHERE t.i IS NOT NULL), []) AS tokens
FROM docs d LEFT JOIN tagged t ON t.message_id = d.message_id
GROUP BY d.message_id
"""
)

TOKEN_DETAILS_SQL = _msg_sql(
    r"""
SELECT message_id, CAST(i - 1 AS INTEGER) AS position, tok AS content,
       CAST(sum(w16) OVER (PARTITION BY message_id ORDER BY i ROWS UNBOUNDED PRECEDING)
            - tok16 AS INTEGER) AS begin_offset,
       lemma, pos, CAST(NULL AS INTEGER) AS head_index, CAST(NULL AS VARCHAR) AS dep_label
FROM (SELECT *,
             length(tok) + length(regexp_replace(tok, '[^\x{10000}-\x{10FFFF}]', '', 'g')) AS tok16,
             length(gap) + length(regexp_replace(gap, '[^\x{10000}-\x{10FFFF}]', '', 'g'))
             + length(tok) + length(regexp_replace(tok, '[^\x{10000}-\x{10FFFF}]', '', 'g')) AS w16
      FROM tagged)
"""
)

MENTIONS_CTE = r""",
gaz AS (
  SELECT array_to_string(list_transform(regexp_extract_all(alias,
           '&amp|[\p{L}\p{M}\p{N}_]+|[^\p{Z}\p{C}]'), lambda x: lower(x)), ' ') AS alias,
         name, any_value(type) AS type, any_value(metadata) AS metadata
  FROM gazetteer GROUP BY 1, 2
),
runs AS (
  SELECT m.message_id, s.i AS s, n.l AS l,
         array_to_string(list_slice(m.lw, s.i, s.i + n.l - 1), ' ') AS alias
  FROM (SELECT message_id, list_transform(regexp_extract_all(text,
          '&amp|[\p{L}\p{M}\p{N}_]+|[^\p{Z}\p{C}]'), lambda x: lower(x)) AS lw FROM docs) m,
       (SELECT DISTINCT len(string_split(alias, ' ')) AS l FROM gaz) n,
       LATERAL (SELECT unnest(generate_series(1, len(m.lw) - n.l + 1)) AS i) s
),
hits AS (SELECT r.*, g.name, g.type, g.metadata FROM runs r JOIN gaz g ON g.alias = r.alias),
kept AS (
  SELECT h.* FROM hits h
  WHERE NOT EXISTS (SELECT 1 FROM hits o WHERE o.message_id = h.message_id AND o.l > h.l
                    AND o.s <= h.s AND o.s + o.l >= h.s + h.l)
)
"""


def _ent_sql(body: str) -> str:
    return "WITH " + MESSAGES_CTE.strip() + MENTIONS_CTE.rstrip() + "\n" + body.strip() + "\n"


ENTITY_SALIENCE_SQL = _ent_sql(
    """
SELECT message_id, name, any_value(type) AS type, count(*) AS mentions,
       count(*) / sum(count(*)) OVER (PARTITION BY message_id) AS salience,
       any_value(metadata) AS metadata
FROM kept GROUP BY message_id, name
"""
)

ENTITY_METADATA_SQL = _ent_sql(
    """
SELECT message_id, name, e.key, e.value
FROM (SELECT message_id, name, any_value(metadata) AS md FROM kept GROUP BY 1, 2) k
LEFT JOIN LATERAL (SELECT unnest(map_keys(k.md)) AS key, unnest(map_values(k.md)) AS value) e ON true
"""
)

ENTITY_DOCUMENT_COUNTS_SQL = _ent_sql(
    "SELECT name, any_value(type) AS type, count(DISTINCT message_id) AS n_messages,"
    " count(*) AS n_mentions FROM kept GROUP BY name"
)

ENTITY_MENTIONS_BY_TOPIC_SQL = _ent_sql(
    """
SELECT t.topic, k.name, count(DISTINCT k.message_id) AS n_messages
FROM kept k JOIN (
  SELECT d.message_id,
         (SELECT CASE WHEN count(DISTINCT ta.topic) = 1 THEN min(ta.topic) ELSE 'common' END
            FROM topic_aliases ta
           WHERE list_contains(list_transform(regexp_extract_all(d.text,
                   '&amp|[\\p{L}\\p{M}\\p{N}_]+|[^\\p{Z}\\p{C}]'), lambda x: lower(x)), ta.alias)) AS topic
  FROM docs d) t ON t.message_id = k.message_id
GROUP BY 1, 2
"""
)

ANNOTATION_COUNTS_SQL = _ent_sql(
    r"""
SELECT ids.message_id,
       CAST(coalesce(len(regexp_extract_all(d.text, '&amp|[\p{L}\p{M}\p{N}_]+|[^\p{Z}\p{C}]')), 0) AS INTEGER) AS n_tokens,
       CAST(coalesce(e.n, 0) AS INTEGER) AS n_entities,
       d.message_id IS NOT NULL AS has_sentiment
FROM (SELECT DISTINCT message_id FROM post_messages) ids
LEFT JOIN docs d ON d.message_id = ids.message_id
LEFT JOIN (SELECT message_id, count(DISTINCT name) AS n FROM kept GROUP BY 1) e
  ON e.message_id = ids.message_id
"""
)

MESSAGE_EVENT_TIME_SQL = (
    "WITH m AS (SELECT message_id, publish_time, attributes['created_at'] AS created_at"
    " FROM post_messages), t AS (SELECT *, "
    + r"""CASE
  WHEN regexp_matches(created_at, '^[A-Za-z]{3} [A-Za-z]{3} \d{2} \d{2}:\d{2}:\d{2} [+-]\d{4} \d{4}$')
    THEN timezone('UTC', try_strptime(substr(created_at, 5), '%b %d %H:%M:%S %z %Y'))
  WHEN regexp_matches(created_at, '^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})$')
    THEN timezone('UTC', TRY_CAST(created_at AS TIMESTAMPTZ))
  WHEN regexp_matches(created_at, '^\d{1,18}$') THEN epoch_ms(CAST(created_at AS BIGINT))
END AS event_time FROM m)"""
    + " SELECT message_id, publish_time, created_at AS created_at_attr, event_time,"
    " CAST(floor(epoch_us(timezone('UTC', publish_time)) / 1000000.0 - epoch_us(event_time) / 1000000.0)"
    " AS BIGINT) AS lag_seconds FROM t"
)

POST_TEXT_SQL = _msg_sql("SELECT message_id, any_value(text) AS text FROM msg_text GROUP BY message_id")

REDELIVERED_MESSAGES_SQL = (
    "SELECT message_id, count(*) AS n_deliveries, min(publish_time) AS first_publish"
    " FROM post_messages GROUP BY message_id HAVING count(*) >= 2"
)

DEAD_LETTERS_SQL = _msg_sql(
    "SELECT message_id, data AS payload, CASE WHEN NOT post_ok THEN 'parse' ELSE 'no_text' END"
    " AS error_kind FROM msg_text WHERE text IS NULL"
)


def late_messages_by_hour(spark: SparkSession, folder: str, late_hours: int = 6) -> DataFrame:
    """Delivered messages published more than ``late_hours`` after their event time, per publish hour.

    Sizes the late data the streaming jobs must accept (they keep every late
    row).  Hours are UTC tumbling windows of the publish time.
    """
    timed = message_event_time(spark, folder).filter(
        F.col("lag_seconds") > F.lit(late_hours * 3600)
    )
    return timed.groupBy(F.window("publish_time", "1 hour").alias("w")).agg(
        F.count(F.lit(1)).alias("n_late"), F.max("lag_seconds").alias("max_lag_seconds")
    ).select(F.col("w.start").alias("publish_hour"), "n_late", "max_lag_seconds")


LATE_MESSAGES_BY_HOUR_SQL = (
    "SELECT time_bucket(INTERVAL 1 HOUR, publish_time) AS publish_hour, count(*) AS n_late,"
    " max(lag_seconds) AS max_lag_seconds FROM ("
    + MESSAGE_EVENT_TIME_SQL.replace(
        "SELECT message_id, publish_time, created_at AS created_at_attr",
        "SELECT message_id, timezone('UTC', publish_time) AS publish_time, created_at AS created_at_attr",
    )
    + ") WHERE lag_seconds > 21600 GROUP BY 1"
)


def negation_share_by_topic(spark: SparkSession, folder: str) -> DataFrame:
    """Per topic: weighted tokens of distinct message texts and how many a negator flips.

    Shows how much the negation rule moves the lexicon scores.  Counts are
    in-row array sizes summed per topic (a partial aggregate).
    """
    lex = _lexicon(spark, folder)
    aliases = TopicAliases.from_table(read_table(spark, folder, "topic_aliases"))
    docs = annotate.messages_with_text(_messages(spark, folder))
    # each step is a column that the next one reads, so a text is split once
    docs = docs.withColumn("words", tokens(F.col("text"))).withColumn("words", lower_all(F.col("words")))
    docs = docs.withColumn("base", F.transform("words", lambda x: lex.weight_of(x)))
    docs = docs.withColumn("signed", annotate.token_weights(F.col("words"), lex, F.col("base")))
    pairs = F.arrays_zip(F.col("base").alias("b"), F.col("signed").alias("s"))
    per_doc = label_texts(docs, aliases, F.col("words")).select(
        "topic",
        F.size(F.filter("base", lambda w: w != 0)).alias("weighted"),
        F.size(F.filter(pairs, lambda p: (p["b"] != 0) & (p["s"] != p["b"]))).alias("flipped"),
    )
    out = per_doc.groupBy("topic").agg(
        F.count(F.lit(1)).alias("n_messages"),
        F.sum("weighted").alias("n_weighted"),
        F.sum("flipped").alias("n_negated"),
    )
    return out.withColumn(
        "negated_share", F.when(F.col("n_weighted") > 0, F.col("n_negated") / F.col("n_weighted"))
    )


NEGATION_SHARE_BY_TOPIC_SQL = _msg_sql(
    r"""
SELECT d.topic, count(*) AS n_messages, CAST(coalesce(sum(x.weighted), 0) AS BIGINT) AS n_weighted,
       CAST(coalesce(sum(x.flipped), 0) AS BIGINT) AS n_negated,
       CASE WHEN coalesce(sum(x.weighted), 0) > 0 THEN sum(x.flipped) / sum(x.weighted) END AS negated_share
FROM (SELECT message_id,
             (SELECT CASE WHEN count(DISTINCT ta.topic) = 1 THEN min(ta.topic) ELSE 'common' END
                FROM topic_aliases ta
               WHERE list_contains(list_transform(regexp_extract_all(docs.text,
                       '&amp|[\p{L}\p{M}\p{N}_]+|[^\p{Z}\p{C}]'), lambda x: lower(x)), ta.alias)) AS topic
        FROM docs) d
LEFT JOIN (SELECT message_id, count_if(weight <> 0) AS weighted, count_if(weight <> 0 AND w <> weight) AS flipped
             FROM weighted GROUP BY message_id) x ON x.message_id = d.message_id
GROUP BY d.topic
"""
)


FIRST_MENTION_LAG_SQL = _msg_sql(
    MENTIONS_CTE
    + r"""
SELECT n.name, min(x.event_time) AS first_mention,
       CAST(floor(epoch(min(x.event_time)) - epoch(TIMESTAMP '2026-10-06 01:00:00')) AS BIGINT) AS lag_seconds
FROM (SELECT DISTINCT name FROM gazetteer) n
LEFT JOIN (SELECT k.name, e.event_time FROM kept k JOIN ("""
    + MESSAGE_EVENT_TIME_SQL
    + r""") e ON e.message_id = k.message_id
           WHERE e.event_time >= TIMESTAMP '2026-10-06 01:00:00') x ON x.name = n.name
GROUP BY n.name
"""
)

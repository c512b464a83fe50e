"""SQL entry points: row functions and parameterised queries.

``register_functions`` defines two SQL functions over rows of the flat
enriched table, each returning the rows it expands to as an array:

* ``extract_tokens(tweet_object, syntax)`` - ``(topic, type, content)`` per
  kept token of a usable row (empty for an unusable row);
* ``extract_sentiment(tweet_object, polarity, magnitude, syntax)`` - at most
  one ``(place, topic, polarity, magnitude)`` for a city-tagged usable post.

A query expands them with the generator ``inline_outer`` and drops the empty
row an unusable input yields::

    SELECT t.* FROM (SELECT extract_tokens(tweet_object, syntax) AS r FROM enriched_posts)
    LATERAL VIEW inline_outer(r) t WHERE t.content IS NOT NULL

The functions are SQL-bodied, so Spark inlines them into the calling query:
the plan is a projection and a Generate over the scan, with no join.  (A
``RETURNS TABLE`` function called through ``LATERAL`` is decorrelated into an
aggregate and a join of the table with itself, and ``inline`` without
``_outer`` makes Spark push an inferred size test below the projection, which
evaluates the function twice.)  ``TOP_WORDS_STATEMENT`` binds its tag, topic
and limit as named parameters at call time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from postlens.functions.jsonfn import END_MARK
from postlens.operators.params import ParameterTableTooLarge, TopicAliases
from postlens.operators.stored import ERROR_MARKER, STOP_TOKENS
from postlens.sources.tables import read_table

_TOKEN_VARIANTS = "array<struct<partOfSpeech:variant,content:variant>>"


def _quote(s: str) -> str:
    return "'" + s.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _in_list(values) -> str:
    return ", ".join(_quote(v) for v in sorted(values))


def tokens_from_variants_sql(arr: str) -> str:
    """SQL for typed tokens of a parsed token array, NULL unless all are walkable."""
    ok = (
        f"coalesce(forall({arr}, t -> t IS NOT NULL AND"
        f" coalesce(schema_of_variant(t.content) = 'STRING', false)), false)"
    )
    typed = (
        f"transform({arr}, t -> named_struct("
        f"'partOfSpeech', CASE WHEN schema_of_variant(t.partOfSpeech) = 'STRING'"
        f" THEN cast(t.partOfSpeech AS STRING) END,"
        f" 'content', cast(t.content AS STRING)))"
    )
    return f"CASE WHEN {ok} THEN {typed} END"


def topic_sql(aliases: TopicAliases, tokens: str) -> str:
    """SQL for the topic of a token array (exactly one topic hit, else fallback)."""
    lowered = f"transform({tokens}, t -> lower(t.content))"
    if not aliases.by_topic:
        return _quote(aliases.fallback)
    hits = ", ".join(
        f"IF(exists({lowered}, x -> x IN ({_in_list(a)})), {_quote(t)}, NULL)"
        for t, a in sorted(aliases.by_topic.items())
    )
    found = f"filter(array({hits}), x -> x IS NOT NULL)"
    return f"CASE WHEN size({found}) = 1 THEN element_at({found}, 1) ELSE {_quote(aliases.fallback)} END"


def string_at_sql(value: str, path: str) -> str:
    v = f"try_variant_get({value}, '{path}', 'variant')"
    return f"CASE WHEN schema_of_variant({v}) = 'STRING' THEN cast({v} AS STRING) END"


def parse_sql(text: str) -> str:
    """SQL for ``jsonfn.parse``: the variant of a text that is JSON as a whole."""
    pair = f"""try_parse_json(concat('[', {text}, ',"{END_MARK}"]'))"""
    return (
        f"transform(array({pair}), v -> CASE WHEN try_variant_get(v, '$[1]', 'string') = '{END_MARK}' "
        "THEN try_variant_get(v, '$[0]', 'variant') END)[0]"
    )


STATE_SQL = (
    "regexp_replace(substr({name}, instr({name}, ',') + 1),"
    " '^[\\\\s\\\\p{{Z}}\\\\x{{FEFF}}]+|[\\\\s\\\\p{{Z}}\\\\x{{FEFF}}]+$', '')"
)


_TOKENS_TYPE = "ARRAY<STRUCT<partOfSpeech: STRING, content: STRING>>"


def register_functions(spark: SparkSession, aliases: TopicAliases) -> None:
    """Define ``extract_tokens`` and ``extract_sentiment`` for this session.

    The alias table is written into the function bodies, so it must be within
    the compiled limit.  They are layered: a SQL function binds each argument once, so the JSON
    texts are parsed once per row.  The topic is put beside the tokens in an array of
    one before they are expanded, as an expression inside ``transform`` would run
    again for every token.
    """
    if not aliases.compiled:
        raise ParameterTableTooLarge("topic aliases exceed the compiled limit for SQL functions")
    stop = _in_list(STOP_TOKENS)
    marker = _quote(ERROR_MARKER)
    defs = [
        f"""walkable_tokens(syntax STRING) RETURNS {_TOKENS_TYPE}
RETURN walkable_token_variants(try_variant_get({parse_sql('syntax')}, '$', '{_TOKEN_VARIANTS}'))""",
        f"""token_topic(toks {_TOKENS_TYPE}) RETURNS STRING
RETURN {topic_sql(aliases, 'toks')}""",
        f"""token_rows_of(toks {_TOKENS_TYPE}, topic STRING)
RETURNS ARRAY<STRUCT<topic: STRING, type: STRING, content: STRING>>
RETURN transform(array(named_struct('topic', topic, 'toks', toks)),
                 row -> transform(filter(row.toks, x -> NOT x.content IN ({stop})),
                   x -> named_struct('topic', row.topic, 'type', x.partOfSpeech, 'content', lower(x.content))))[0]""",
        f"""usable_tokens(tweet_object STRING, toks {_TOKENS_TYPE}) RETURNS {_TOKENS_TYPE}
RETURN CASE WHEN NOT contains(tweet_object, {marker}) AND {parse_sql('tweet_object')} IS NOT NULL
            THEN toks END""",
        f"""token_rows_with_topic(toks {_TOKENS_TYPE})
RETURNS ARRAY<STRUCT<topic: STRING, type: STRING, content: STRING>>
RETURN token_rows_of(toks, token_topic(toks))""",
        """extract_tokens(tweet_object STRING, syntax STRING)
RETURNS ARRAY<STRUCT<topic: STRING, type: STRING, content: STRING>>
RETURN token_rows_with_topic(usable_tokens(tweet_object, walkable_tokens(syntax)))""",
        f"""sentiment_row_of(post VARIANT, toks {_TOKENS_TYPE}, polarity DOUBLE, magnitude DOUBLE)
RETURNS ARRAY<STRUCT<place: STRING, topic: STRING, polarity: DOUBLE, magnitude: DOUBLE>>
RETURN CASE WHEN toks IS NOT NULL AND {string_at_sql('post', '$.place.place_type')} = 'city'
                 AND {string_at_sql('post', '$.place.full_name')} IS NOT NULL
            THEN array(named_struct(
              'place', {STATE_SQL.format(name=string_at_sql('post', '$.place.full_name'))},
              'topic', token_topic(toks), 'polarity', polarity, 'magnitude', magnitude)) END""",
        f"""extract_sentiment(tweet_object STRING, polarity DOUBLE, magnitude DOUBLE, syntax STRING)
RETURNS ARRAY<STRUCT<place: STRING, topic: STRING, polarity: DOUBLE, magnitude: DOUBLE>>
RETURN sentiment_row_of({parse_sql('tweet_object')},
                        usable_tokens(tweet_object, walkable_tokens(syntax)), polarity, magnitude)""",
    ]
    arr_type = f"ARRAY<STRUCT<partOfSpeech: VARIANT, content: VARIANT>>"
    spark.sql(
        f"""CREATE OR REPLACE TEMPORARY FUNCTION walkable_token_variants(arr {arr_type})
RETURNS {_TOKENS_TYPE}
RETURN {tokens_from_variants_sql('arr')}"""
    )
    for d in defs:
        spark.sql("CREATE OR REPLACE TEMPORARY FUNCTION " + d)


# Top words for one tag and topic; the limit is a bound parameter too.
TOP_WORDS_STATEMENT = """
SELECT CAST(row_number() OVER (ORDER BY count DESC, content) AS INT) AS rank, content, count
FROM (
  SELECT t.content, count(*) AS count
  FROM (SELECT extract_tokens(tweet_object, syntax) AS r
        FROM {table} WHERE NOT contains(tweet_object, 'GoogleJsonResponseException')) e
  LATERAL VIEW inline_outer(e.r) t
  WHERE t.content IS NOT NULL AND t.type = :part_of_speech AND t.topic = :topic
  GROUP BY t.content
  ORDER BY count DESC, t.content
  LIMIT :total
)
"""

# Raw sentiment points for one topic.
SENTIMENT_STATEMENT = """
SELECT s.polarity, s.magnitude
FROM (SELECT extract_sentiment(tweet_object, polarity, magnitude, syntax) AS r
      FROM {table} WHERE NOT contains(tweet_object, 'GoogleJsonResponseException')) e
LATERAL VIEW inline_outer(e.r) s
WHERE s.place IS NOT NULL AND s.topic = :topic
"""

TOP_WORDS_DEFAULTS = {"part_of_speech": "NOUN", "topic": "common", "total": 10}
SENTIMENT_DEFAULTS = {"topic": "varga"}


def run_query(spark: SparkSession, statement: str, table: str, defaults: dict, **params) -> DataFrame:
    """Run a statement over ``table`` with defaults overridden per call."""
    args = {**defaults, **params}
    return spark.sql(statement.format(table=table), args=args)


def sql_top_words(spark: SparkSession, folder: str) -> DataFrame:
    """Top 10 adjectives about the 'solberg' topic through the SQL entry point."""
    read_table(spark, folder, "enriched_posts").createOrReplaceTempView("enriched_posts")
    register_functions(spark, TopicAliases.from_table(read_table(spark, folder, "topic_aliases")))
    return run_query(
        spark,
        TOP_WORDS_STATEMENT,
        "enriched_posts",
        TOP_WORDS_DEFAULTS,
        part_of_speech="ADJ",
        topic="solberg",
        total=10,
    )

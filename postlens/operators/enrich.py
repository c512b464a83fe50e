"""Enrichment of published messages: one output row per input row.

Each message's payload is parsed once; a post's text is annotated with the
lexicon (tokens, tags, sentiment).  A message fails when its payload is not a
JSON object (``parse``) or its ``text`` is not a JSON string (``no_text``);
the row is kept with its payload and the error, and its annotations are NULL.
The enrichment is a single narrow projection, so a stream or a batch of any
size is enriched without a shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postlens.functions import jsonfn
from postlens.functions.timefn import parse_event_time
from postlens.operators.annotate import annotate_text
from postlens.operators.params import Lexicon
from postlens.operators.rows import keep

ERROR_PARSE = "parse"
ERROR_NO_TEXT = "no_text"

# Free-text explanations written next to the error kind.
ERROR_MESSAGES = {
    ERROR_PARSE: "payload is not a JSON object",
    ERROR_NO_TEXT: "post has no string text",
}


def utc_date(ts: Column) -> Column:
    """Calendar date of an instant in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / F.lit(86400)).cast("int"))


def created_at_attribute(attributes: Column) -> Column:
    """The ``created_at`` message attribute; NULL when the key or map is missing."""
    return F.try_element_at(attributes, F.lit("created_at"))


def error_kind(post_ok: Column, text: Column) -> Column:
    return F.when(~post_ok, F.lit(ERROR_PARSE)).when(text.isNull(), F.lit(ERROR_NO_TEXT))


def with_post_fields(messages: DataFrame, data_col: str = "data") -> DataFrame:
    """Parse the payload once and add the post's fields and the error kind."""
    df = messages.select("*", jsonfn.parse(F.col(data_col)).alias("_v"))
    post = F.col("_v")
    df = df.select(
        "*",
        jsonfn.is_object(post).alias("_ok"),
        jsonfn.string_at(post, "$.id_str").alias("id"),
        jsonfn.string_at(post, "$.text").alias("_text"),
        F.struct(
            jsonfn.string_at(post, "$.place.country_code").alias("country_code"),
            jsonfn.string_at(post, "$.place.place_type").alias("place_type"),
            jsonfn.string_at(post, "$.place.full_name").alias("full_name"),
        ).alias("place"),
    )
    kind = error_kind(F.col("_ok"), F.col("_text"))
    return df.withColumn("error_kind", kind).withColumn(
        "text", F.when(F.col("error_kind").isNull(), F.col("_text"))
    ).drop("_v", "_ok", "_text")


def enrich_typed(messages: DataFrame, lex: Lexicon) -> DataFrame:
    """Typed enriched rows, one per message row (redeliveries and late rows kept).

    Columns: ``message_id, id, event_time, event_date, text, place, polarity,
    magnitude, tokens, payload, error_kind, error_message``.
    """
    df = with_post_fields(messages)
    df = annotate_text(df, lex, "text")
    event_time = parse_event_time(created_at_attribute(F.col("attributes")))
    message = F.create_map(*[F.lit(x) for kv in ERROR_MESSAGES.items() for x in kv])
    return df.select(
        "message_id",
        "id",
        event_time.alias("event_time"),
        utc_date(event_time).alias("event_date"),
        "text",
        "place",
        "polarity",
        "magnitude",
        "tokens",
        F.col("data").alias("payload"),
        "error_kind",
        F.when(F.col("error_kind").isNotNull(), F.element_at(message, F.col("error_kind"))).alias(
            "error_message"
        ),
    )


def enrich_flat(messages: DataFrame, lex: Lexicon) -> DataFrame:
    """Enriched rows in the flat layout: ``tweet_object, polarity, magnitude, syntax``.

    A failed message keeps ``kind: explanation`` in ``tweet_object`` and NULL
    in the other three columns; ``syntax`` is the token array as JSON text.
    """
    typed = enrich_typed(messages, lex)
    failed = F.col("error_kind").isNotNull()
    return typed.select(
        F.when(failed, F.concat_ws(": ", "error_kind", "error_message"))
        .otherwise(F.col("payload"))
        .alias("tweet_object"),
        "polarity",
        "magnitude",
        F.when(~failed, F.to_json("tokens")).alias("syntax"),
    )


def dead_letters(messages: DataFrame) -> DataFrame:
    """Messages the enrichment cannot process: ``message_id, payload, error_kind``."""
    df = with_post_fields(messages.select("message_id", "data"))
    return keep(df, F.col("error_kind").isNotNull()).select(
        "message_id", F.col("data").alias("payload"), "error_kind"
    )

"""Reading the stored enriched table: usable rows, token rows, sentiment rows.

The enriched table keeps the post and its tokens as JSON text.  A row is
*usable* by the analyses when

* ``tweet_object`` does not contain the service exception marker
  (a case-sensitive substring test, pushed down to the Parquet scan),
* ``tweet_object`` parses as JSON (the JSON text ``null`` counts), and
* ``syntax`` parses as a JSON array whose elements are all objects holding a
  string ``content``.  An empty array passes; a lone object, a truncated text
  or a token with null, missing or numeric content fails.  A missing
  ``partOfSpeech`` is allowed and reads as NULL.

Everything is a projection over the scan: no shuffle until an aggregate.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postlens.functions import jsonfn
from postlens.functions.text import lower_all, state_of_place
from postlens.operators.params import TopicAliases
from postlens.operators.rows import keep

# Exception class name the annotation service wrote into failed rows.
ERROR_MARKER = "GoogleJsonResponseException"

# Token contents dropped from token rows, compared before lower-casing.
STOP_TOKENS = ("&amp", "#")

_TOKEN_VARIANTS = "array<struct<partOfSpeech:variant,content:variant>>"


def token_variants(syntax: Column) -> Column:
    """``syntax`` parsed as an array of token objects (fields as variants), else NULL."""
    return F.try_variant_get(jsonfn.parse(syntax), "$", _TOKEN_VARIANTS)


def tokens_from_variants(arr: Column) -> Column:
    """Typed tokens, NULL unless every element is an object with string content."""
    walkable = F.coalesce(
        F.forall(arr, lambda t: t.isNotNull() & jsonfn.is_string(t["content"])), F.lit(False)
    )
    typed = F.transform(
        arr,
        lambda t: F.struct(
            jsonfn.string_value(t["partOfSpeech"]).alias("partOfSpeech"),
            t["content"].cast("string").alias("content"),
        ),
    )
    return F.when(walkable, typed)


def stored_tokens(syntax: Column) -> Column:
    """Tokens of a ``syntax`` JSON text as ``array<struct<partOfSpeech, content>>``.

    NULL unless the text is a JSON array whose elements are all objects with
    a string ``content``.
    """
    return tokens_from_variants(token_variants(syntax))


def not_service_error(tweet_object: Column) -> Column:
    """True unless the stored object carries the service exception marker."""
    return ~tweet_object.contains(ERROR_MARKER)


def without_service_errors(df: DataFrame) -> DataFrame:
    """Rows whose ``tweet_object`` lacks the exception marker, columns unchanged."""
    return df.filter(not_service_error(F.col("tweet_object")))


def with_readable(df: DataFrame) -> DataFrame:
    """Add ``post`` (parsed tweet_object), ``tokens`` and ``usable`` columns.

    Each JSON text is parsed once: the parsed values are columns of one
    projection that the next projection reads.
    """
    parsed = df.select(
        "*",
        jsonfn.parse(F.col("tweet_object")).alias("post"),
        token_variants(F.col("syntax")).alias("_arr"),
    )
    typed = parsed.select(
        *[c for c in df.columns], "post", tokens_from_variants(F.col("_arr")).alias("tokens")
    )
    return typed.withColumn(
        "usable", F.col("post").isNotNull() & F.col("tokens").isNotNull()
    )


def usable_rows(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Usable enriched rows with ``post`` and ``tokens`` parsed alongside.

    The marker test is an ordinary filter, so the Parquet scan skips service
    errors before any JSON is parsed; the parse-based tests run in place.
    ``columns`` limits the output (for example to ``["tokens"]``) so that
    the raw texts are not carried past the test.
    """
    readable = with_readable(without_service_errors(df))
    if columns is not None:
        readable = readable.select(*columns, "usable")
    return keep(readable, F.col("usable")).drop("usable")


def token_contents(tokens: Column) -> Column:
    """Lower-cased contents of a token array (used for topic labels)."""
    return lower_all(F.transform(tokens, lambda t: t["content"]))


def with_topic(df: DataFrame, aliases: TopicAliases) -> DataFrame:
    """Label each usable row with its topic from all of its tokens.

    A compiled alias table labels each row in place; a larger one is looked
    up once per distinct ``syntax`` text.
    """
    if aliases.compiled:
        return df.withColumn("topic", aliases.topic_of(token_contents(F.col("tokens"))))
    return aliases.label(df, "syntax", lambda s: token_contents(stored_tokens(s)))


def kept_tokens(tokens: Column, pos: str | None = None) -> Column:
    """Tokens minus the stop tokens, optionally only those tagged ``pos``.

    Filtering the array before it is exploded keeps the generated rows to the
    ones a query needs.
    """

    def wanted(t: Column) -> Column:
        ok = ~t["content"].isin(list(STOP_TOKENS))
        if pos is not None:
            ok = ok & (t["partOfSpeech"] == F.lit(pos))
        return ok

    return F.filter(tokens, wanted)


def token_rows(df: DataFrame, pos: str | None = None, with_topic_col: bool = True) -> DataFrame:
    """One row per kept token of each usable row: ``topic, type, content``.

    ``df`` holds usable rows with ``tokens`` (and ``topic`` when requested).
    ``content`` is lower-cased; ``type`` is the token's tag, NULL if missing.
    """
    cols = [F.col("topic")] if with_topic_col else []
    t = F.explode(kept_tokens(F.col("tokens"), pos)).alias("t")
    return (
        df.select(*cols, t)
        .select(*cols, F.col("t.partOfSpeech").alias("type"), F.lower(F.col("t.content")).alias("content"))
    )


def place_fields(post: Column) -> dict[str, Column]:
    """String fields of a parsed post's ``place`` (NULL when not strings)."""
    return {
        "place_type": jsonfn.string_at(post, "$.place.place_type"),
        "full_name": jsonfn.string_at(post, "$.place.full_name"),
        "country_code": jsonfn.string_at(post, "$.place.country_code"),
    }


def sentiment_rows(df: DataFrame) -> DataFrame:
    """Usable rows of city-tagged posts: ``place`` (state), ``topic`` and scores.

    ``df`` holds usable rows with ``post`` and ``topic``.  A post qualifies
    when it is an object whose ``place.place_type`` is exactly ``city`` (any
    country) and whose ``place.full_name`` is a string.
    """
    pf = place_fields(F.col("post"))
    return (
        df.select(
            pf["place_type"].alias("_place_type"),
            pf["full_name"].alias("_full_name"),
            "topic",
            "polarity",
            "magnitude",
        )
        .filter((F.col("_place_type") == F.lit("city")) & F.col("_full_name").isNotNull())
        .select(
            state_of_place(F.col("_full_name")).alias("place"),
            "topic",
            "polarity",
            "magnitude",
        )
    )

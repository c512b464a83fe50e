"""Collector rules for raw feed lines.

A feed line is *admitted* when it is a post, its text has a tracked keyword as
a whole word, and it is tagged with a US city:

* **post** - the line is a JSON object whose ``id_str`` and ``text`` are JSON
  strings (an empty text passes; numbers, nulls and missing fields fail);
* **keyword** - some word of the text (a maximal run of letters, marks,
  digits or ``_``) equals a tracked term, ignoring case;
* **US city** - ``place.country_code`` is exactly ``US`` and
  ``place.place_type`` is exactly ``city`` (case matters).

``classified`` parses each line once and adds every field and flag the
collector jobs need, so each job is a projection or filter over it with no
shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from postlens.functions import jsonfn
from postlens.functions.timefn import parse_event_time
from postlens.operators.params import TrackTerms
from postlens.operators.rows import keep

# Rejection reasons, in the order the checks run.
REASONS = ("not_object", "not_post", "no_keyword", "not_us_city")


def is_post(obj_ok: Column, id_str: Column, text: Column) -> Column:
    return obj_ok & id_str.isNotNull() & text.isNotNull()


def is_us_city(country_code: Column, place_type: Column) -> Column:
    return F.coalesce(
        (country_code == F.lit("US")) & (place_type == F.lit("city")), F.lit(False)
    )


def post_columns(v: Column) -> dict[str, Column]:
    """String fields of a parsed JSON post ``v`` (NULL unless strings)."""
    return {
        "_obj": jsonfn.is_object(v),
        "id_str": jsonfn.string_at(v, "$.id_str"),
        "text": jsonfn.string_at(v, "$.text"),
        "created_at": jsonfn.string_at(v, "$.created_at"),
        "user_id": jsonfn.string_at(v, "$.user.id_str"),
        "country_code": jsonfn.string_at(v, "$.place.country_code"),
        "place_type": jsonfn.string_at(v, "$.place.place_type"),
        "full_name": jsonfn.string_at(v, "$.place.full_name"),
        "_has_delete": jsonfn.field(v, "$.delete").isNotNull(),
        "_has_limit": jsonfn.field(v, "$.limit").isNotNull(),
    }


def classified(feed: DataFrame, terms: TrackTerms, value_col: str = "value") -> DataFrame:
    """Feed lines with parsed fields and the admission flags.

    Added columns: ``id_str, text, created_at, user_id, country_code,
    place_type, full_name`` (JSON strings or NULL), ``kind``
    (post/delete/limit/other/invalid), ``matched_terms``, ``is_object``,
    ``is_post``, ``is_matched``, ``is_admitted`` and ``reason`` (NULL when
    admitted).
    """
    parsed = feed.select("*", jsonfn.parse(F.col(value_col)).alias("_v"))
    cols = post_columns(F.col("_v"))
    df = parsed.select(*feed.columns, *[c.alias(n) for n, c in cols.items()])
    post = is_post(F.col("_obj"), F.col("id_str"), F.col("text"))
    df = terms.with_matches(df.withColumn("is_post", post), "text", "_matches")
    df = df.withColumn("is_object", F.col("_obj")).withColumn(
        "matched_terms", F.when(F.col("is_post"), F.col("_matches"))
    ).drop("_matches")
    df = df.withColumn(
        "is_matched", F.col("is_post") & F.coalesce(F.size("matched_terms") > 0, F.lit(False))
    )
    us_city = is_us_city(F.col("country_code"), F.col("place_type"))
    df = df.withColumn("is_admitted", F.col("is_matched") & us_city)
    kind = (
        F.when(F.col("is_post"), "post")
        .when(F.col("_obj") & F.col("_has_delete"), "delete")
        .when(F.col("_obj") & F.col("_has_limit"), "limit")
        .when(F.col("_obj"), "other")
        .otherwise("invalid")
    )
    reason = (
        F.when(~F.col("is_object"), REASONS[0])
        .when(~F.col("is_post"), REASONS[1])
        .when(~F.col("is_matched"), REASONS[2])
        .when(~F.col("is_admitted"), REASONS[3])
    )
    return df.withColumn("kind", kind).withColumn("reason", reason).drop(
        "_obj", "_has_delete", "_has_limit"
    )


def admitted(feed: DataFrame, terms: TrackTerms) -> DataFrame:
    """Admitted lines with their parsed fields."""
    return keep(classified(feed, terms), F.col("is_admitted"))


def as_messages(admitted_lines: DataFrame) -> DataFrame:
    """Messages to publish: the line unchanged plus the post's ``created_at``.

    ``data`` is the line as received; ``created_at_attr`` carries the post's
    ``created_at`` string (NULL when absent or not a string) as the message
    attribute the enricher reads its event time from.
    """
    return admitted_lines.select(
        F.col("value").alias("data"),
        "id_str",
        "text",
        F.col("created_at").alias("created_at_attr"),
        "received_at",
    )


def with_envelope(messages: DataFrame, batch: str) -> DataFrame:
    """Add what a message topic needs: ``message_id``, ``attributes`` and ``publish_time``.

    The enrichment takes a post's event time from ``attributes``. Ids are unique:
    they come from the key of the ``batch``, the line, and its number among equal
    lines. The same batch gives the same ids again, in whatever order it is read.
    """
    equal = Window.partitionBy(F.xxhash64("data"), "data").orderBy("received_at")
    return messages.withColumn("_copy", F.row_number().over(equal)).select(
        F.sha2(F.concat_ws("\n", F.lit(batch), F.col("_copy"), F.col("data")), 256).alias("message_id"),
        *messages.columns,
        F.create_map(F.lit("created_at"), F.col("created_at_attr")).alias("attributes"),
        F.col("received_at").alias("publish_time"),
    )


def event_time(created_at: Column) -> Column:
    return parse_event_time(created_at)

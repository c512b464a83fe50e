"""Table jobs: flat and typed layouts, create-then-append, partitions."""

from __future__ import annotations

import json
import os

from pyspark.sql import functions as F

from postlens.operators import annotate
from postlens.operators.params import Lexicon, TopicAliases
from postlens.operators.stored import ERROR_MARKER
from postlens.plans import stored_analyses as sa
from postlens.plans import table_jobs as tj
from postlens.sources.sinks import read_back
from postlens.sources.tables import read_table
from tests.compare import spark_rows


def without_marker(flat):
    """Rows whose posts don't quote the service exception: only the flat analyses leave those out."""
    return flat.withColumn("tweet_object", F.replace("tweet_object", F.lit(ERROR_MARKER), F.lit("Exception")))


def test_flat_enrichment_round_trip(spark, sf01, scratch):
    lex = Lexicon.from_table(read_table(spark, sf01, "lexicon"))
    msgs = read_table(spark, sf01, "post_messages")
    path = os.path.join(scratch, "flat")
    tj.write_flat_enrichment(spark, msgs, lex, path)
    flat = read_back(spark, path, tj.FLAT_SCHEMA)
    assert flat.count() == msgs.count()
    failed = flat.filter(F.col("syntax").isNull()).collect()
    assert failed and all(r.tweet_object.split(": ")[0] in ("parse", "no_text") for r in failed)
    assert all(r.polarity is None and r.magnitude is None for r in failed)
    # Parsed syntax equals the tagged tokens of each message's text.
    ok = flat.filter(F.col("syntax").isNotNull()).select("tweet_object", "syntax").collect()
    docs = annotate.annotate_text(
        annotate.message_post(msgs.select("message_id", "data")).filter("post_ok AND text IS NOT NULL"), lex
    )
    want = {r.data: [t.asDict() for t in r.tokens] for r in docs.collect()}
    for r in ok:
        assert json.loads(r.syntax) == want[r.tweet_object]
    # Appending again keeps the first rows and adds the new ones.
    tj.write_flat_enrichment(spark, msgs, lex, path)
    assert read_back(spark, path, tj.FLAT_SCHEMA).count() == 2 * msgs.count()


def test_flat_output_reads_like_the_stored_table(spark, sf01, scratch):
    lex = Lexicon.from_table(read_table(spark, sf01, "lexicon"))
    aliases = TopicAliases.from_table(read_table(spark, sf01, "topic_aliases"))
    path = os.path.join(scratch, "flat")
    tj.write_flat_enrichment(spark, read_table(spark, sf01, "post_messages"), lex, path)
    flat = read_back(spark, path, tj.FLAT_SCHEMA)
    # Every enriched row that is not an error is usable by the analyses.
    assert sa.labelled_rows(flat, aliases).count() == flat.filter(F.col("syntax").isNotNull()).count()


def test_migration_to_typed_layout(spark, sf01, scratch):
    flat = read_table(spark, sf01, "enriched_posts")
    path = os.path.join(scratch, "typed")
    tj.migrate_flat_to_typed(spark, flat, path)
    typed = read_back(spark, path, tj.MIGRATED_SCHEMA)
    assert typed.count() == flat.count()
    parts = [d for d in os.listdir(path) if not d.startswith(("_", "."))]
    assert parts and all(d.startswith("event_date=") for d in parts)
    errors = {r.error_kind: r.n for r in typed.groupBy("error_kind").agg(F.count(F.lit(1)).alias("n")).collect()}
    assert errors.get("service", 0) > 0 and errors.get("other", 0) > 0
    # Typed tokens give the same noun ranking as the flat JSON.
    nouns = (
        typed.filter(F.col("error_kind").isNull())
        .select(F.explode(F.filter("tokens", lambda t: (t.partOfSpeech == "NOUN") & ~t.content.isin("&amp", "#"))).alias("t"))
        .groupBy(F.lower("t.content").alias("content"))
        .count()
    )
    top = nouns.orderBy(F.desc("count"), "content").limit(12).collect()
    want = sa.top_words_df(without_marker(flat), "NOUN", 12).collect()
    assert [(r.content, r["count"]) for r in top] == [(r.content, r["count"]) for r in want]
    # The flat table is only read, so it still answers the flat analyses.
    assert spark_rows(sa.top_nouns(spark, sf01)) == spark_rows(sa.top_words_df(flat, "NOUN", 12))


def test_append_registers_a_catalog_table(spark, sf001, scratch):
    from postlens.sources.sinks import append_table

    flat = read_table(spark, sf001, "enriched_posts")
    path = os.path.join(scratch, "typed")
    name = "typed_posts_catalog_check"
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    append_table(spark, tj.typed_from_flat(flat), path, tj.MIGRATED_SCHEMA, ["event_date"], name)
    append_table(spark, tj.typed_from_flat(flat), path, tj.MIGRATED_SCHEMA, ["event_date"], name)
    assert spark.table(name).count() == 2 * flat.count()
    day = spark.table(name).filter(F.col("event_date") == "2026-10-13")
    assert "PartitionFilters: [isnotnull(event_date" in day._jdf.queryExecution().executedPlan().toString()
    spark.sql(f"DROP TABLE IF EXISTS {name}")


def test_typed_analyses_match_flat_and_prune_dates(spark, sf01, scratch):
    from postlens.plans import typed_analyses as ta

    flat = read_table(spark, sf01, "enriched_posts")
    path = os.path.join(scratch, "typed")
    tj.migrate_flat_to_typed(spark, flat, path)
    typed = read_back(spark, path, tj.MIGRATED_SCHEMA)
    objects = without_marker(flat)
    assert spark_rows(ta.top_words(typed, "NOUN", 12)) == spark_rows(sa.top_words_df(objects, "NOUN", 12))
    aliases = TopicAliases.from_table(read_table(spark, sf01, "topic_aliases"))
    want = sa.labelled_rows(objects, aliases).groupBy("topic").agg(F.count(F.lit(1)).alias("n_rows"))
    assert spark_rows(ta.topic_counts(typed, aliases)) == spark_rows(want)
    day = ta.top_words(typed, "NOUN", 5, since="2026-10-13", until="2026-10-13")
    plan = day._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(event_date" in plan
    assert "parseJson" not in plan


def test_charts_match_the_flat_analyses(spark, sf01):
    from postlens.operators import enrich
    from postlens.plans import typed_analyses as ta

    lex = Lexicon.from_table(read_table(spark, sf01, "lexicon"))
    aliases = TopicAliases.from_table(read_table(spark, sf01, "topic_aliases"))
    flat = without_marker(enrich.enrich_flat(read_table(spark, sf01, "post_messages"), lex))
    charts = ta.messages_to_candidate_charts(spark, sf01).persist()
    nouns = charts.filter("chart = 'nouns'")
    assert spark_rows(nouns.select("rank", "content", "count")) == spark_rows(sa.top_words_df(flat, "NOUN", 12))
    adjectives = charts.filter("chart = 'adjectives'")
    for topic in aliases.topics:
        want = sa.top_words_for_topic_df(flat, aliases, "ADJ", topic, 10)
        assert spark_rows(adjectives.filter(F.col("topic") == topic).select("rank", "content", "count")) == spark_rows(want)
    from postlens.operators import stored

    points = stored.sentiment_rows(sa.labelled_rows(flat, aliases)).filter(F.col("topic").isin(aliases.topics))
    got = charts.filter("chart = 'sentiment'").select("topic", "polarity", "magnitude")
    assert spark_rows(got) == spark_rows(points.select("topic", "polarity", "magnitude"))
    assert got.count() > 0

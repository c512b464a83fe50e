"""Parameter tables beyond the compiled limit give the same answers through joins."""

from __future__ import annotations

from pyspark.sql import functions as F

from postlens.operators import admission, stored
from postlens.operators.params import TopicAliases, TrackTerms
from postlens.plans import stored_analyses as sa
from postlens.sources.tables import read_table
from tests.compare import spark_rows


def test_topic_labels_by_join_equal_compiled(spark, sf01):
    table = read_table(spark, sf01, "topic_aliases")
    compiled = TopicAliases.from_table(table)
    joined = TopicAliases.from_table(table, limit=2)
    assert compiled.compiled and not joined.compiled
    assert joined.topics == compiled.topics
    enriched = read_table(spark, sf01, "enriched_posts")
    a = stored.with_topic(stored.usable_rows(enriched), compiled).select("tweet_object", "syntax", "topic")
    b = stored.with_topic(stored.usable_rows(enriched), joined).select("tweet_object", "syntax", "topic")
    assert spark_rows(a) == spark_rows(b)
    assert spark_rows(sa.top_words_for_topic_df(enriched, joined, "ADJ", "varga", 10)) == spark_rows(
        sa.top_words_for_topic_df(enriched, compiled, "ADJ", "varga", 10)
    )


def test_keyword_matches_by_join_equal_compiled(spark, sf01):
    table = read_table(spark, sf01, "track_terms")
    compiled, joined = TrackTerms.from_table(table), TrackTerms.from_table(table, limit=1)
    assert compiled.compiled and not joined.compiled
    feed = read_table(spark, sf01, "feed_records")
    cols = ["value", "received_at", "matched_terms", "is_matched", "is_admitted", "reason"]
    a = admission.classified(feed, compiled).select(*cols)
    b = admission.classified(feed, joined).select(*cols)
    assert spark_rows(a) == spark_rows(b)
    assert a.filter(F.col("is_admitted")).count() > 0


def test_entity_mentions_by_join_equal_compiled(spark, sf01):
    from postlens.operators import annotate, entities
    from postlens.operators.params import Gazetteer

    table = read_table(spark, sf01, "gazetteer")
    compiled, joined = Gazetteer.from_table(table), Gazetteer.from_table(table, limit=3)
    assert compiled.compiled and not joined.compiled and joined.lengths == compiled.lengths
    docs = annotate.messages_with_text(read_table(spark, sf01, "post_messages"))
    a = entities.mention_rows(docs, table, compiled)
    b = entities.mention_rows(docs, table, joined)
    assert spark_rows(a) == spark_rows(b)
    assert a.count() > 0


def test_annotation_by_join_equals_compiled(spark, sf01):
    from postlens.operators import annotate
    from postlens.operators.params import Lexicon

    table = read_table(spark, sf01, "lexicon")
    compiled, joined = Lexicon.from_table(table), Lexicon.from_table(table, limit=5)
    assert compiled.compiled and not joined.compiled
    msgs = annotate.message_post(read_table(spark, sf01, "post_messages").select("message_id", "data"))
    # Rows without text, empty texts and repeated texts are all present here.
    a = annotate.annotate_text(msgs, compiled).select("message_id", "text", "tokens", "polarity", "magnitude")
    b = annotate.annotate_text(msgs, joined).select("message_id", "text", "tokens", "polarity", "magnitude")
    assert spark_rows(a) == spark_rows(b)
    assert a.filter(F.col("text") == "").count() > 0


def test_streams_with_large_tables_equal_compiled(spark, sf001, monkeypatch):
    from postlens.operators.params import Lexicon
    from postlens.plans import stream_jobs

    runs = [
        stream_jobs.enrich_messages,
        stream_jobs.collect_feed,
        stream_jobs.stream_sentiment_rows,
        stream_jobs.ingest_counts,
        stream_jobs.stream_topic_counts,
    ]
    compiled = [spark_rows(run(spark, sf001)) for run in runs]
    for kind, limit in {Lexicon: 5, TrackTerms: 1, TopicAliases: 2}.items():
        whole = kind.from_table
        monkeypatch.setattr(kind, "from_table", lambda table, whole=whole, limit=limit: whole(table, limit=limit))
    assert not Lexicon.from_table(read_table(spark, sf001, "lexicon")).compiled
    for run, expected in zip(runs, compiled, strict=True):
        assert expected and spark_rows(run(spark, sf001)) == expected


def test_one_table_while_the_lexicon_grows_and_shrinks(spark, sf001, scratch):
    """Three runs into the same folders: compiled, joined, and compiled again."""
    from postlens.operators import enrich
    from postlens.operators.params import Lexicon
    from postlens.plans import stream_jobs
    from postlens.sources.streams import stream_landing

    words = read_table(spark, sf001, "lexicon")
    small, large = Lexicon.from_table(words), Lexicon.from_table(words, limit=5)
    assert small.compiled and not large.compiled
    messages = read_table(spark, sf001, "post_messages")
    for part, lex in zip(messages.randomSplit([1.0] * 3, seed=4), (small, large, small), strict=True):
        part.write.mode("append").parquet(f"{scratch}/landing")
        stream_jobs.run_enrichment(spark, stream_landing(spark, f"{scratch}/landing", "post_messages"), lex, f"{scratch}/out")
    table = stream_jobs.read_typed(spark, f"{scratch}/out/table")
    assert spark_rows(table) == spark_rows(enrich.enrich_typed(messages, small))


def test_compiled_only_uses_refuse_large_tables(spark, sf01):
    import pytest

    from postlens.operators.params import Lexicon, ParameterTableTooLarge
    from postlens.plans import sql_functions

    aliases = TopicAliases.from_table(read_table(spark, sf01, "topic_aliases"), limit=2)
    with pytest.raises(ParameterTableTooLarge):
        sql_functions.register_functions(spark, aliases)
    with pytest.raises(ParameterTableTooLarge):
        aliases.topic_of(F.array(F.lit("varga")))
    lex = Lexicon.from_table(read_table(spark, sf01, "lexicon"), limit=5)
    with pytest.raises(ParameterTableTooLarge):
        lex.tag(F.lit("good"))

"""The SQL entry point agrees with the DataFrame analyses."""

from __future__ import annotations

import pytest

from postlens.operators.params import TopicAliases
from postlens.plans import sql_functions as sf
from postlens.plans import stored_analyses as sa
from postlens.sources.tables import read_table
from tests.compare import spark_rows


@pytest.fixture(scope="module")
def registered(spark, sf01):
    enriched = read_table(spark, sf01, "enriched_posts")
    enriched.createOrReplaceTempView("enriched_posts")
    aliases = TopicAliases.from_table(read_table(spark, sf01, "topic_aliases"))
    sf.register_functions(spark, aliases)
    return enriched, aliases


@pytest.mark.parametrize(
    "pos,topic,total", [("ADJ", "solberg", 10), ("NOUN", "common", 10), ("ADJ", "varga", 3), ("NOUN", "varga", 25)]
)
def test_top_words_statement_matches_dataframe(spark, registered, pos, topic, total):
    enriched, aliases = registered
    got = sf.run_query(
        spark, sf.TOP_WORDS_STATEMENT, "enriched_posts", sf.TOP_WORDS_DEFAULTS,
        part_of_speech=pos, topic=topic, total=total,
    )
    want = sa.top_words_for_topic_df(enriched, aliases, pos, topic, total)
    assert spark_rows(got) == spark_rows(want)
    assert got.count() == min(total, want.count())


def test_defaults_apply(spark, registered):
    enriched, aliases = registered
    got = sf.run_query(spark, sf.TOP_WORDS_STATEMENT, "enriched_posts", sf.TOP_WORDS_DEFAULTS)
    want = sa.top_words_for_topic_df(enriched, aliases, "NOUN", "common", 10)
    assert spark_rows(got) == spark_rows(want)


@pytest.mark.parametrize("topic", ["varga", "solberg", "common"])
def test_sentiment_statement_matches_dataframe(spark, registered, topic):
    enriched, aliases = registered
    got = sf.run_query(spark, sf.SENTIMENT_STATEMENT, "enriched_posts", sf.SENTIMENT_DEFAULTS, topic=topic)
    rows = sa.sentiment_rows_df(enriched, aliases)
    want = rows.filter(rows.topic == topic).select("polarity", "magnitude")
    assert spark_rows(got) == spark_rows(want)


def test_token_function_matches_token_rows(spark, registered):
    enriched, aliases = registered
    got = spark.sql(
        "SELECT t.* FROM (SELECT extract_tokens(tweet_object, syntax) AS r FROM enriched_posts)"
        " LATERAL VIEW inline_outer(r) t WHERE t.content IS NOT NULL"
    )
    assert spark_rows(got) == spark_rows(sa.token_rows_df(enriched, aliases))


def test_statement_plans_without_join(spark, registered):
    df = sf.run_query(spark, sf.TOP_WORDS_STATEMENT, "enriched_posts", sf.TOP_WORDS_DEFAULTS)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "Join" not in plan
    assert plan.count("parseJson") == 2

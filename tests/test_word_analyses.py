"""Word analyses, feed reviews and first mentions against their reference SQL."""

from __future__ import annotations

import json
import os

import pytest

from postlens.plans import feed_reviews, message_jobs, word_analyses
from tests.compare import assert_same, duck

CASES = [
    (word_analyses.distinctive_words_by_topic, word_analyses.DISTINCTIVE_WORDS_BY_TOPIC_SQL),
    (word_analyses.trending_words_by_hour, word_analyses.TRENDING_WORDS_BY_HOUR_SQL),
    (word_analyses.missing_lexicon_words, word_analyses.MISSING_LEXICON_WORDS_SQL),
    (feed_reviews.withdraw_deleted_posts, feed_reviews.WITHDRAW_DELETED_POSTS_SQL),
    (feed_reviews.copied_texts, feed_reviews.COPIED_TEXTS_SQL),
    (message_jobs.first_mention_lag, message_jobs.FIRST_MENTION_LAG_SQL),
]


@pytest.mark.parametrize("folder_name", ["sf01", "odd"])
@pytest.mark.parametrize("job, sql", CASES, ids=lambda x: getattr(x, "__name__", ""))
def test_matches_reference_sql(spark, request, folder_name, job, sql):
    folder = request.getfixturevalue(folder_name)
    assert_same(job(spark, folder), duck(folder), sql)


def test_lexicon_service_agreement_on_known_scores(spark, scratch):
    # posts, words and scores are made up for this test
    posts = [("good", 0.5), ("not good", -0.5), ("plain", 0.25), ("good", None), (None, 1.0)]
    rows = [(json.dumps({"text": t}), p, 1.0, "[]") for t, p in posts]
    tables = {
        "enriched_posts": (rows, "tweet_object string, polarity double, magnitude double, syntax string"),
        "lexicon": ([("good", "ADJ", "good", 2)], "word string, pos string, lemma string, weight int"),
        "topic_aliases": ([("someone", "topic")], "alias string, topic string"),
    }
    for name, (data, schema) in tables.items():
        spark.createDataFrame(data, schema).write.parquet(os.path.join(scratch, f"{name}.parquet"))
    (got,) = word_analyses.lexicon_service_agreement(spark, scratch).collect()
    assert (got.topic, got.n) == ("common", 3)
    assert got.bias == pytest.approx((0.5 - 0.5 - 0.25) / 3)
    assert got.mean_abs_diff == pytest.approx(1.25 / 3)
    assert 0.9 < got.correlation < 1

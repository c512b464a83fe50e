"""Analyses of the stored enriched table against their reference SQL."""

from __future__ import annotations

import pytest

from postlens.plans import stored_analyses as sa
from tests.compare import assert_same, duck

CASES = {
    "weekday_hour_volume": sa.WEEKDAY_HOUR_VOLUME_SQL,
    "topic_switchers": sa.TOPIC_SWITCHERS_SQL,
    "repeat_posters_by_state": sa.REPEAT_POSTERS_BY_STATE_SQL,
    "hourly_sentiment_shift": sa.HOURLY_SENTIMENT_SHIFT_SQL,
    "state_topic_share": sa.STATE_TOPIC_SHARE_SQL,
    "top_authors_by_topic": sa.TOP_AUTHORS_BY_TOPIC_SQL,
    "top_nouns": sa.TOP_NOUNS_SQL,
    "top_adjectives_by_topic": sa.TOP_ADJECTIVES_BY_TOPIC_SQL,
    "top_adjectives_common": sa.TOP_ADJECTIVES_COMMON_SQL,
    "sentiment_points_by_topic": sa.SENTIMENT_POINTS_BY_TOPIC_SQL,
    "usable_rows": sa.USABLE_ROWS_SQL,
    "error_row_exclusion": sa.ERROR_ROW_EXCLUSION_SQL,
    "post_topics": sa.POST_TOPICS_SQL,
    "place_states": sa.PLACE_STATES_SQL,
    "token_rows": sa.TOKEN_ROWS_SQL,
    "sentiment_rows": sa.SENTIMENT_ROWS_SQL,
    "city_rows": sa.CITY_ROWS_SQL,
    "word_counts_by_pos": sa.WORD_COUNTS_BY_POS_SQL,
    "top_words_per_pos": sa.TOP_WORDS_PER_POS_SQL,
    "top_words_per_topic_pos": sa.TOP_WORDS_PER_TOPIC_POS_SQL,
    "lemma_counts": sa.LEMMA_COUNTS_SQL,
    "topic_post_counts": sa.TOPIC_POST_COUNTS_SQL,
    "sentiment_by_state_topic": sa.SENTIMENT_BY_STATE_TOPIC_SQL,
    "sentiment_histogram_by_topic": sa.SENTIMENT_HISTOGRAM_BY_TOPIC_SQL,
    "distinct_authors_by_topic": sa.DISTINCT_AUTHORS_BY_TOPIC_SQL,
    "daily_topic_volume": sa.DAILY_TOPIC_VOLUME_SQL,
    "hourly_topic_sentiment": sa.HOURLY_TOPIC_SENTIMENT_SQL,
    "duplicate_posts": sa.DUPLICATE_POSTS_SQL,
    "error_counts_by_kind": sa.ERROR_COUNTS_BY_KIND_SQL,
}


@pytest.mark.parametrize("folder_name", ["sf01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, request, folder_name, name):
    folder = request.getfixturevalue(folder_name)
    assert_same(getattr(sa, name)(spark, folder), duck(folder), CASES[name])

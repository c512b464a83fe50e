"""Message jobs against their reference SQL."""

from __future__ import annotations

import pytest

from postlens.plans import message_jobs as mj
from tests.compare import assert_same, duck

CASES = {
    "negation_share_by_topic": mj.NEGATION_SHARE_BY_TOPIC_SQL,
    "late_messages_by_hour": mj.LATE_MESSAGES_BY_HOUR_SQL,
    "document_sentiment": mj.DOCUMENT_SENTIMENT_SQL,
    "pos_tokens": mj.POS_TOKENS_SQL,
    "token_details": mj.TOKEN_DETAILS_SQL,
    "entity_salience": mj.ENTITY_SALIENCE_SQL,
    "entity_metadata": mj.ENTITY_METADATA_SQL,
    "entity_document_counts": mj.ENTITY_DOCUMENT_COUNTS_SQL,
    "entity_mentions_by_topic": mj.ENTITY_MENTIONS_BY_TOPIC_SQL,
    "annotation_counts": mj.ANNOTATION_COUNTS_SQL,
    "message_event_time": mj.MESSAGE_EVENT_TIME_SQL,
    "post_text": mj.POST_TEXT_SQL,
    "redelivered_messages": mj.REDELIVERED_MESSAGES_SQL,
    "dead_letters": mj.DEAD_LETTERS_SQL,
}


@pytest.mark.parametrize("folder_name", ["sf01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, request, folder_name, name):
    folder = request.getfixturevalue(folder_name)
    assert_same(getattr(mj, name)(spark, folder), duck(folder), CASES[name])

"""Collector analyses of the raw feed against their reference SQL."""

from __future__ import annotations

import pytest

from postlens.plans import feed_jobs as fj
from tests.compare import assert_same, duck

CASES = {
    "hourly_keyword_volume": fj.HOURLY_KEYWORD_VOLUME_SQL,
    "parse_feed_records": fj.PARSE_FEED_RECORDS_SQL,
    "well_formed_posts": fj.WELL_FORMED_POSTS_SQL,
    "keyword_matched_posts": fj.KEYWORD_MATCHED_POSTS_SQL,
    "geo_admitted_posts": fj.GEO_ADMITTED_POSTS_SQL,
    "rejected_feed_records": fj.REJECTED_FEED_RECORDS_SQL,
    "feed_admission_funnel": fj.FEED_ADMISSION_FUNNEL_SQL,
    "keyword_hit_counts": fj.KEYWORD_HIT_COUNTS_SQL,
    "feed_posts_by_state": fj.FEED_POSTS_BY_STATE_SQL,
    "admitted_feed_records": fj.COLLECT_FEED_SQL,
}


@pytest.mark.parametrize("folder_name", ["sf01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, request, folder_name, name):
    folder = request.getfixturevalue(folder_name)
    assert_same(getattr(fj, name)(spark, folder), duck(folder), CASES[name])


def test_funnel_is_monotone(spark, sf01):
    r = fj.feed_admission_funnel(spark, sf01).collect()[0]
    assert r.n_lines >= r.n_objects >= r.n_posts >= r.n_matched >= r.n_admitted > 0


def test_rejected_plus_admitted_is_all(spark, sf01):
    n = fj._feed(spark, sf01).count()
    assert fj.rejected_lines(spark, sf01).count() + fj.admitted_feed_records(spark, sf01).count() == n

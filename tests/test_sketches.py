"""Approximate answers stay within their stated bounds."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import functions as F

from postlens.operators.sketches import heavy_hitters
from postlens.plans import stored_analyses as sa


def test_heavy_hitters_bound_with_a_hot_item(spark):
    # One value holds a third of all rows; the rest follow a long tail.
    values = ["hot"] * 30_000 + [f"w{i % 997}" for i in range(45_000)] + [f"r{i}" for i in range(15_000)]
    df = spark.createDataFrame([(v,) for v in values], "item string").repartition(16)
    tracked = 64
    got = {r.item: r.est_count for r in heavy_hitters(df, tracked=tracked).collect()}
    exact = Counter(values)
    bound = 4 * len(values) / tracked
    assert len(got) == 20
    assert "hot" in got
    for item, est in got.items():
        assert abs(est - exact[item]) <= bound
    twentieth = sorted(exact.values(), reverse=True)[19]
    assert all(exact[i] >= twentieth - bound for i in got)


def test_heavy_hitters_exact_when_small(spark):
    df = spark.createDataFrame([(c,) for c in "aaaabbbcc d"], "item string")
    got = [(r.item, r.est_count) for r in heavy_hitters(df, top=3).collect()]
    assert got == [("a", 4), ("b", 3), ("c", 2)]


def test_heavy_hitters_of_equally_rare_values(spark):
    df = spark.range(400_000).select(F.concat(F.lit("w"), F.col("id")).alias("item"))
    got = heavy_hitters(df, tracked=64).collect()
    assert len({r.item for r in got}) == 20
    assert all(abs(r.est_count - 1) <= 4 * 400_000 / 64 for r in got)


def test_approx_top_words_bounds(spark, sf01):
    got = {r.content: r.est_count for r in sa.approx_top_words(spark, sf01).collect()}
    exact = {r.content: r.n for r in sa.word_counts_by_pos(spark, sf01).groupBy("content").agg(F.sum("n").alias("n")).collect()}
    total = sum(exact.values())
    assert len(got) == min(20, len(exact))
    twentieth = sorted(exact.values(), reverse=True)[19]
    for c, est in got.items():
        assert abs(est - exact[c]) <= 0.01 * total
        assert exact[c] >= twentieth - 0.01 * total


def test_approx_distinct_within_five_percent(spark, sf01):
    exact = {r.topic: r.n_authors for r in sa.distinct_authors_by_topic(spark, sf01).collect()}
    est = {r.topic: r.est_authors for r in sa.approx_distinct_authors_by_topic(spark, sf01).collect()}
    assert exact.keys() == est.keys()
    for t in exact:
        assert abs(est[t] - exact[t]) <= 0.05 * exact[t]


def test_polarity_quartiles_are_acceptable(spark, sf01):
    rows = sa.sentiment_rows(spark, sf01).filter(F.col("polarity").isNotNull()).collect()
    by_topic: dict[str, list[float]] = {}
    for r in rows:
        by_topic.setdefault(r.topic, []).append(r.polarity)
    for q in sa.approx_polarity_quantiles_by_topic(spark, sf01).collect():
        vals = by_topic[q.topic]
        n = len(vals)
        for p, v in ((0.25, q.q25), (0.5, q.q50), (0.75, q.q75)):
            assert sum(x <= v for x in vals) >= (p - 0.01) * n
            assert sum(x >= v for x in vals) >= (1 - p - 0.01) * n

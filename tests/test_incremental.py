"""Results that grow with new data: nothing is counted or annotated twice."""

from __future__ import annotations

from pyspark.sql import functions as F

from postlens.operators import custom
from postlens.operators.params import Lexicon
from postlens.plans import annotation_cache, rolling_words
from postlens.sources.batches import append_batch, read_batches
from postlens.sources.tables import read_table
from tests.compare import spark_rows


def test_rolling_counts_of_appends_equal_a_recount(spark, sf001, scratch):
    posts = read_table(spark, sf001, "enriched_posts")
    append_batch(rolling_words.daily_counts(posts, "NOUN"), f"{scratch}/whole", "all")
    whole = spark_rows(rolling_words.rolling_top_words(spark, f"{scratch}/whole"))
    for n, part in enumerate(posts.randomSplit([3.0, 1.0, 2.0], seed=8)):
        for _ in range(2):  # the second time changes nothing
            append_batch(rolling_words.daily_counts(part, "NOUN"), f"{scratch}/parts", f"part-{n}")
    assert whole and spark_rows(rolling_words.rolling_top_words(spark, f"{scratch}/parts")) == whole


class Counting:
    """Made up for the test: a model that notes each call and fails for one text."""

    def __init__(self, calls):
        self.calls = calls

    def annotate(self, text):
        self.calls.add(1)
        if text == "bad":
            raise ValueError(text)
        return len(text) / 10, 0.0, [("NOUN", text)]


def test_the_model_sees_each_text_once(spark, scratch):
    def message(i, text, day):
        return f"{i}", f'{{"text": "{text}"}}', f"2026-10-{day:02d} 12:00:00"

    texts = [("a", 1), ("a", 1), ("b", 1), ("B", 1), ("a", 2), ("bad", 2), ("", 2), ("", 3), ("bad", 3)]
    rows = [message(i, *t) for i, t in enumerate(texts)]
    rows += [rows[0], ("x", "[1]", "2026-10-01 00:00:00")]
    messages = spark.createDataFrame(rows, "message_id string, data string, at string").select(
        "message_id", "data", F.to_timestamp("at").alias("publish_time")
    )
    calls = spark.sparkContext.accumulator(0)
    run = lambda: annotation_cache.annotate_by_day(spark, messages, lambda: Counting(calls), f"{scratch}/out")
    report = sorted(map(tuple, run().collect()))
    # "bad" is tried on both of its days, as it never gets a result
    assert calls.value == 6
    assert [r[1:4] for r in report] == [(4, 3, 3), (3, 3, 1), (2, 2, 0)]
    assert [round(r[4], 6) for r in report] == [0.1, 0.05, 0.0]
    assert sorted(map(tuple, run().collect())) == report
    assert calls.value == 8  # only "bad" again


def test_stored_results_equal_the_model(spark, sf001, scratch):
    lex = Lexicon.from_table(read_table(spark, sf001, "lexicon"))
    messages = read_table(spark, sf001, "post_messages")
    report = annotation_cache.annotate_by_day(spark, messages, lambda: custom.LexiconAnnotator(lex), f"{scratch}/out")
    texts = annotation_cache.dated_texts(messages)
    results = read_batches(spark, f"{scratch}/out/results", annotation_cache.RESULTS)
    assert report.agg(F.sum("n_calls")).first()[0] == results.count() == texts.select("text").distinct().count()

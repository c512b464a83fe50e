"""Properties: time parsing, annotator agreement, partition independence."""

from __future__ import annotations

import datetime

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from postlens.functions.timefn import parse_event_time
from postlens.operators import annotate, custom
from postlens.operators.params import Lexicon
from postlens.plans import stored_analyses as sa
from postlens.sources.tables import read_table
from tests.compare import spark_rows

UTC = datetime.timezone.utc

TIMES = [
    ("Tue Oct 13 01:02:03 +0000 2026", datetime.datetime(2026, 10, 13, 1, 2, 3)),
    ("Tue Oct 13 01:02:03 +0200 2026", datetime.datetime(2026, 10, 12, 23, 2, 3)),
    ("2026-10-13T01:02:03Z", datetime.datetime(2026, 10, 13, 1, 2, 3)),
    ("2026-10-13T01:02:03.250Z", datetime.datetime(2026, 10, 13, 1, 2, 3, 250000)),
    ("2026-10-13T01:02:03+00:00", datetime.datetime(2026, 10, 13, 1, 2, 3)),
    ("2026-10-13T03:02:03+02:00", datetime.datetime(2026, 10, 13, 1, 2, 3)),
    ("1791853413849", datetime.datetime(2026, 10, 13, 1, 3, 33, 849000)),
    ("yesterday", None),
    ("", None),
    ("2026-10-13", None),
    ("2026-02-30T01:02:03Z", None),
    ("Tue Feb 30 01:02:03 +0000 2026", None),
    ("2026-10-13T01:02:03", None),
    (None, None),
]


def test_event_time_spellings(spark):
    df = spark.createDataFrame([(i, s) for i, (s, _) in enumerate(TIMES)], "i int, s string")
    got = {
        r.i: r.t for r in df.select("i", F.unix_micros(parse_event_time(F.col("s"))).alias("t")).collect()
    }
    for i, (_, want) in enumerate(TIMES):
        expect = None if want is None else int(want.replace(tzinfo=UTC).timestamp() * 1_000_000)
        assert got[i] == expect, TIMES[i]


LEX = Lexicon(
    pos={"good": "ADJ", "bad": "ADJ", "night": "NOUN", "not": "ADV", "no": "DET"},
    weight={"good": 2, "bad": -2, "great": 3, "awful": -3},
)
WORDS = ["good", "bad", "great", "awful", "not", "no", "never", "night", "Varga", "2026", "&amp", "@x", "#tag",
         "😀", "café", "Niño's", "a", "...", "\t", " ", "ok!"]


@settings(max_examples=25, deadline=None)
@given(st.lists(st.lists(st.sampled_from(WORDS), max_size=12).map(" ".join), min_size=1, max_size=8))
def test_builtin_annotator_matches_python(spark, texts):
    df = spark.createDataFrame([(str(i), t) for i, t in enumerate(texts)], "message_id string, text string")
    jvm = annotate.annotate_text(df, LEX).select("message_id", "polarity", "magnitude", "tokens")
    py = custom.annotate_partitions(df, lambda: custom.LexiconAnnotator(LEX), error_kind=None)
    assert spark_rows(jvm) == spark_rows(py.select("message_id", "polarity", "magnitude", "tokens"))


def test_topic_counts_sum_to_usable_rows(spark, sf01):
    enriched = read_table(spark, sf01, "enriched_posts")
    per_topic = sum(r.n_rows for r in sa.topic_post_counts(spark, sf01).collect())
    assert per_topic == sa.usable_rows(spark, sf01).count()
    by_topic = sa.word_counts_by_pos(spark, sf01).agg(F.sum("n")).collect()[0][0]
    assert by_topic == sa.token_rows_df(enriched, sa._aliases(spark, sf01)).count()


def test_results_ignore_partitioning(spark, sf01):
    enriched = read_table(spark, sf01, "enriched_posts")
    base = spark_rows(sa.top_words_df(enriched, "NOUN", 12))
    for n in (1, 3, 17):
        assert spark_rows(sa.top_words_df(enriched.repartition(n), "NOUN", 12)) == base

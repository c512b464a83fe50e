"""Streams whose parameters change or whose hours close, over several batches and a stop."""

from __future__ import annotations

import datetime

import pytest
from pyspark.sql import functions as F

from postlens.operators.params import Lexicon, TopicAliases
from postlens.sources.batches import read_batches
from postlens.sources.streams import stream_landing
from postlens.sources.tables import read_table
from postlens.streaming import lexicon_versions, live_hours
from postlens.streaming.runtime import run_available
from tests.compare import spark_rows


class Stopped(RuntimeError):
    """Raised by the test in place of a crash."""


def test_hours_close_once_whatever_the_batches(spark, sf01, scratch, monkeypatch):
    messages = read_table(spark, sf01, "post_messages")
    lex = Lexicon.from_table(read_table(spark, sf01, "lexicon"))
    aliases = TopicAliases.from_table(read_table(spark, sf01, "topic_aliases"))

    def run(name):
        stream = stream_landing(spark, f"{scratch}/{name}", "post_messages")
        run_available(live_hours.live_hours(stream, lex, aliases, f"{scratch}/{name}-out"))

    messages.coalesce(1).write.parquet(f"{scratch}/one")
    run("one")
    expected = spark_rows(live_hours.read_hours(spark, f"{scratch}/one-out"))
    edges = [datetime.datetime(2026, 1, 1), *(datetime.datetime(2026, 10, d, 2, 7) for d in (7, 14)), datetime.datetime(2027, 1, 1)]
    append, calls = live_hours.append_batch, []

    def stopping(*args):
        calls.append(args)
        if len(calls) == 7:  # in the second batch, between two of its tables
            raise Stopped
        append(*args)

    monkeypatch.setattr(live_hours, "append_batch", stopping)
    closed = []
    for since, until in zip(edges, edges[1:], strict=False):
        part = messages.where((F.col("publish_time") >= F.lit(since)) & (F.col("publish_time") < F.lit(until)))
        again = part.orderBy("publish_time").limit(3)  # redelivered
        part.union(again).coalesce(1).write.mode("append").parquet(f"{scratch}/many")
        try:
            run("many")
        except Exception as error:
            assert "Stopped" in str(error)
            run("many")
        closed.append(spark_rows(read_batches(spark, f"{scratch}/many-out/closed", live_hours.CLOSED)))
    assert len(calls) > 7
    assert spark_rows(live_hours.read_hours(spark, f"{scratch}/many-out")) == expected
    assert closed[0] and closed[0] <= closed[1] <= closed[2] and max(closed[2].values()) == 1
    late = read_batches(spark, f"{scratch}/many-out/late", live_hours.MESSAGES)
    assert late.count() == sum(row[4] for row in expected.elements()) > 0


def test_each_message_keeps_its_lexicon_version(spark, scratch):
    at = lambda day: datetime.datetime(2026, 10, day)
    words = lambda weight: spark.createDataFrame([("good", "ADJ", None, weight)], "word string, pos string, lemma string, weight int")
    # Made-up messages, one of them without a text.
    rows = [("1", '{"text": "good"}', at(1)), ("2", '{"text": "good"}', at(5)), ("3", "{}", at(5)), ("4", '{"text": ""}', at(9))]
    messages = spark.createDataFrame(rows, "message_id string, data string, publish_time timestamp")
    store = f"{scratch}/lexicons"
    lexicon_versions.publish_lexicon(words(4), store, 1, at(2))
    lexicon_versions.publish_lexicon(words(-2), store, 2, at(5))
    scores = lambda: spark_rows(
        lexicon_versions.scored_by_version(messages, read_batches(spark, store, lexicon_versions.VERSIONS))
    )
    before = scores()
    assert sorted(before, key=repr) == [("1", None, None, None), ("2", 2, -1.0, 0.5), ("3", 2, None, None), ("4", 2, 0.0, 0.0)]
    lexicon_versions.publish_lexicon(words(1), store, 3, at(12))
    assert scores() == before
    with pytest.raises(lexicon_versions.VersionExists):
        lexicon_versions.publish_lexicon(words(3), store, 3, at(12))

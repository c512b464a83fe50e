"""The chain from feed lines to enriched posts, stopped at every step, and its upkeep."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from postlens.operators import admission, enrich
from postlens.operators.params import Lexicon, TrackTerms
from postlens.plans import ingest_jobs
from postlens.plans.stream_jobs import TYPED_SCHEMA
from postlens.sources import batches
from postlens.sources.streams import stream_landing
from postlens.sources.tables import read_table
from tests.compare import spark_rows


class Stopped(RuntimeError):
    """Raised by the test in place of a crash."""


def parameters(spark, folder):
    terms = TrackTerms.from_table(read_table(spark, folder, "track_terms"))
    return terms, Lexicon.from_table(read_table(spark, folder, "lexicon"))


def expected_posts(feed, terms, lex):
    rows = admission.as_messages(admission.admitted(feed, terms)).select(
        "data", F.create_map(F.lit("created_at"), "created_at_attr").alias("attributes"), F.lit("").alias("message_id")
    )
    return spark_rows(enrich.enrich_typed(rows, lex).drop("message_id"))


@pytest.mark.parametrize("after_commit", [False, True])
@pytest.mark.parametrize("step", [0, 1])
def test_a_stop_changes_no_row(spark, sf001, scratch, monkeypatch, step, after_commit):
    terms, lex = parameters(spark, sf001)
    feed = read_table(spark, sf001, "feed_records")
    feed.union(feed.limit(40)).repartition(2).write.parquet(f"{scratch}/feed")
    commit, calls = batches.commit, []

    def stopping(*args):
        calls.append(args)
        if len(calls) == step + 1:
            if after_commit:
                commit(*args)
            raise Stopped
        commit(*args)

    run = lambda: ingest_jobs.ingest(
        spark, stream_landing(spark, f"{scratch}/feed", "feed_records"), terms, lex, f"{scratch}/out", "stopped_posts"
    )
    monkeypatch.setattr(batches, "commit", stopping)
    with pytest.raises(Exception, match="Stopped"):
        run()
    run()
    ids = spark_rows(spark.table("stopped_posts").select("message_id"))
    run()
    posts = spark.table("stopped_posts")
    assert spark_rows(posts.select("message_id")) == ids and max(ids.values()) == 1
    assert spark_rows(posts.drop("message_id")) == expected_posts(spark.read.parquet(f"{scratch}/feed"), terms, lex)


def test_ids_are_the_same_when_a_batch_is_repeated(spark):
    # Made up for the test: a line that arrives three times, twice at the same moment.
    rows = [("a", 1), ("a", 1), ("a", 2), ("b", 1)]
    lines = spark.createDataFrame(rows, "data string, t long").select(
        "data", F.lit(None).cast("string").alias("created_at_attr"), F.timestamp_seconds("t").alias("received_at")
    )
    once, again, other = (
        spark_rows(admission.with_envelope(lines.repartition(n), key).select("message_id", "data", "received_at"))
        for n, key in ((1, "x-1"), (3, "x-1"), (1, "x-2"))
    )
    assert once == again and len(once) == 4
    assert not {r[0] for r in once} & {r[0] for r in other}


def fill(spark, folder, path):
    _, lex = parameters(spark, folder)
    messages = read_table(spark, folder, "post_messages")
    ingest_jobs.append_by_week(messages, lex, path)
    return spark_rows(enrich.enrich_typed(messages, lex))


def test_merging_files_changes_no_row(spark, sf001, scratch):
    path = f"{scratch}/table"
    rows = fill(spark, sf001, path)
    before = batches.read_batches(spark, path, TYPED_SCHEMA)  # a reader that began earlier
    n_files = batches.files_of(before, ["event_date"]).count()
    assert batches.compact(spark, path, TYPED_SCHEMA, ["event_date"])
    after = batches.read_batches(spark, path, TYPED_SCHEMA)
    dates = after.select("event_date").distinct().count()
    assert batches.files_of(after, ["event_date"]).count() == dates < n_files
    assert spark_rows(before) == spark_rows(after) == rows
    assert not batches.compact(spark, path, TYPED_SCHEMA, ["event_date"])
    replaced = batches.replaced_units(spark, path)
    assert len(replaced) > 1 and not set(replaced) & set(batches.live_units(spark, path))


def test_large_partitions_are_split_and_a_bad_merge_is_refused(spark, sf1, scratch, monkeypatch):
    path = f"{scratch}/table"
    _, lex = parameters(spark, sf1)
    messages = read_table(spark, sf1, "post_messages")
    rows = spark_rows(enrich.enrich_typed(messages, lex))
    for n, part in enumerate(messages.randomSplit([10.0, 1.0, 1.0], seed=2)):
        batches.append_batch(enrich.enrich_typed(part, lex), path, f"part-{n}", ["event_date"])
    files = batches.files_of(batches.read_batches(spark, path, TYPED_SCHEMA), ["event_date"])
    largest = files.groupBy("event_date").agg(F.sum("n_bytes").alias("n")).agg(F.max("n")).first()[0]
    monkeypatch.setattr(batches, "write_unit", lambda rows, *args, write=batches.write_unit: write(rows.limit(5), *args))
    with pytest.raises(batches.RowsChanged):
        batches.compact(spark, path, TYPED_SCHEMA, ["event_date"])
    assert spark_rows(batches.read_batches(spark, path, TYPED_SCHEMA)) == rows
    monkeypatch.undo()
    assert batches.compact(spark, path, TYPED_SCHEMA, ["event_date"], file_bytes=int(largest / 2.2))
    merged = batches.read_batches(spark, path, TYPED_SCHEMA)
    assert batches.files_of(merged, ["event_date"]).groupBy("event_date").count().agg(F.max("count")).first()[0] > 1
    assert spark_rows(merged) == rows


def test_rows_appended_during_a_merge_stay(spark, sf001, scratch, monkeypatch):
    path = f"{scratch}/table"
    fill(spark, sf001, path)
    rows = batches.read_batches(spark, path, TYPED_SCHEMA)
    total = rows.count()
    commit = batches.commit

    def late(spark_, path_, key, unit, replaces=()):
        if key.startswith("merged"):
            monkeypatch.setattr(batches, "commit", commit)
            batches.append_batch(rows.limit(7), path, "late", ["event_date"])
        commit(spark_, path_, key, unit, replaces)

    monkeypatch.setattr(batches, "commit", late)
    assert batches.compact(spark, path, TYPED_SCHEMA, ["event_date"])
    assert batches.read_batches(spark, path, TYPED_SCHEMA).count() == total + 7

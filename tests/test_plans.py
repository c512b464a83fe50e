"""Physical plans have the shape the jobs rely on at scale."""

from __future__ import annotations

from postlens.operators import enrich
from postlens.operators.params import Lexicon
from postlens.plans import message_jobs as mj
from postlens.plans import stored_analyses as sa
from postlens.sources.tables import read_table

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "PythonUDF")


def _plan(df) -> str:
    df.write.format("noop").mode("overwrite").save()
    return df._jdf.queryExecution().executedPlan().toString()


def _hash_shuffles(plan: str) -> int:
    return plan.count("Exchange hashpartitioning")


def test_flagship_scans_two_columns_and_shuffles_counts_once(spark, sf01):
    df = sa.top_nouns(spark, sf01)
    plan = _plan(df)
    assert _hash_shuffles(plan) == 1
    assert "partial_count" in plan
    assert "Contains(tweet_object" in plan and "DataFilters" in plan
    assert "ReadSchema: struct<tweet_object:string,syntax:string>" in plan
    # Each JSON column is parsed exactly once per row.
    assert plan.count("parseJson") == 2
    assert not any(n in plan for n in PYTHON_NODES)


def test_enrichment_is_one_narrow_stage(spark, sf01):
    lex = Lexicon.from_table(read_table(spark, sf01, "lexicon"))
    msgs = spark.read.schema(read_table(spark, sf01, "post_messages").schema).parquet(
        f"{sf01}/post_messages.parquet"
    )
    plan = _plan(enrich.enrich_typed(msgs, lex))
    assert "Exchange" not in plan
    assert not any(n in plan for n in PYTHON_NODES)
    assert plan.count("parseJson") == 1


def test_entity_steps_reuse_the_message_partitioning(spark, sf01):
    plan = _plan(mj.entity_salience(spark, sf01))
    assert _hash_shuffles(plan) == 1
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


def test_per_group_top_k_limits_before_the_shuffle(spark, sf01):
    plan = _plan(sa.top_words_per_pos(spark, sf01))
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_distinct_authors_aggregate_map_side(spark, sf01):
    plan = _plan(sa.distinct_authors_by_topic(spark, sf01))
    assert plan.count("HashAggregate") >= 4

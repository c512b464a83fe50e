"""Runs of repeated words against a direct search for every period."""

import hashlib

import numpy as np
from pyspark.sql import functions as F

from postlens.llm.periodic_runs import find_runs, long_runs, run_digests

SCHEMA = "doc_id long, text string, runs string, key string"


def every_run(words):
    found = []
    for period in range(1, len(words) // 4 + 1):
        i = 0
        while i + period < len(words):
            j = i
            while j + period < len(words) and words[j] == words[j + period]:
                j += 1
            length = j - i + period
            smaller = any(
                all(words[k] == words[k + d] for k in range(i, i + length - d)) for d in range(1, period)
            )
            if length >= max(6, 4 * period) and not smaller:
                found.append((i, length, period))
            i = max(j, i + 1)
    return sorted(found, key=lambda r: (r[0], r[2]))


def collapse(words, runs):
    gone = {i for start, length, period in runs for i in range(start + period, start + length)}
    return " ".join(w for i, w in enumerate(words) if i not in gone)


def test_long_runs():
    rng = np.random.default_rng(1)
    for turn in range(600):
        letters = rng.integers(0, rng.integers(1, 4), rng.integers(1, 40)).tolist()
        if turn % 2:
            letters = letters[:5] * 6 + letters
        runs = [(start - 1, length, period) for start, length, period in long_runs([-1, *letters, -2]).tolist()]
        assert runs == every_run(letters)


def invented_texts():
    """Texts made up for the test: with and without runs, nested runs, odd letters and spaces."""
    rng = np.random.default_rng(2)
    pick = lambda n: rng.choice(["la", "le", "li", "é", "日本"], n).tolist()
    texts = ["", None, " \n", "one", "la " * 5, "la\t" * 6, "a b " * 3, "a b\n" * 4, "la la la x " * 5]
    texts += [" ".join(pick(9) + pick(int(rng.integers(1, 6))) * int(rng.integers(3, 9)) + pick(7)) for _ in range(60)]
    texts.append("word " * 20_000)
    return texts + texts[-3:]


def test_runs_of_texts(spark):
    texts = invented_texts()
    docs = spark.createDataFrame([(i, t, "clash", "clash") for i, t in enumerate(texts)], SCHEMA).repartition(3)
    found = {r.doc_id: r for r in find_runs(docs).collect()}
    digests = {r.doc_id: r for r in run_digests(docs).collect()}
    assert len(found) == len(texts)
    for i, text in enumerate(texts):
        words = (text or "").encode().split()
        words = [w.decode() for w in words]
        runs = every_run(words) if len(words) < 1000 else [(0, 20_000, 1)]
        assert [tuple(r) for r in found[i].runs] == runs
        assert found[i].collapsed == collapse(words, runs)
        row = digests[i]
        best = min(runs, key=lambda r: (-r[1], r[0], r[2]), default=(None, None, None))
        assert (row.n_runs, row.start, row.length, row.period) == (len(runs), *best)
        assert row.exponent_milli == (1000 * best[1] // best[2] if runs else None)
        lines = "".join(f"{a},{b},{c}\n" for a, b, c in runs)
        assert row.runs_sha256 == hashlib.sha256(lines.encode()).hexdigest()
        assert row.collapsed_sha256 == hashlib.sha256(collapse(words, runs).encode()).hexdigest()


def test_no_rows(spark):
    nothing = spark.createDataFrame([], SCHEMA)
    assert find_runs(nothing).count() == 0
    assert run_digests(nothing).agg(F.count("*")).first()[0] == 0

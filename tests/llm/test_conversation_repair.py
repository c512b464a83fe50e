"""Repaired conversations against every possible edit of small invented ones."""

import hashlib
import itertools
import re

import numpy as np
import pytest

from postlens.llm.conversation_repair import conversation_repairs, repaired_turns

SCHEMA = "conv_id long, turn long, role string, text string, fault string, edits string"
GOOD = re.compile("(s?(ua)+)?")
INSERTS = [c for n in range(3) for c in itertools.product(("user", "assistant"), repeat=n)]


def in_order(rows):
    """Rows by turn, nulls first, then role and text; nulls are one space."""
    rows = [(turn, " " if role is None else role, " " if text is None else text) for turn, role, text in rows]
    return sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[1], r[2]))


def faults(rows):
    seen, found = set(), []
    for _, role, text in rows:
        words = text.strip(" \t\n\x0b\x0c\r")
        if not words:
            found.append("blank")
        elif (role, text) in seen:
            found.append("duplicate")
        else:
            found.append(None if words[-1] in ".!?" else "truncated")
        seen.add((role, text))
    return found


def all_repairs(rows, marks):
    """(cost, letters, turns) of all repairs with at most two inserted turns in one place."""
    places = []
    for (_, role, text), fault in zip(rows, marks, strict=True):
        extra = 3 * (fault == "truncated")
        choices = [(4, "D", ())]
        if fault in (None, "truncated"):
            choices.append((extra, "K", ((role, text),)))
            choices += [(3 + extra, "R", ((new, text),)) for new in ("user", "assistant")]
        places.append([(3 * len(i), "I" * len(i), tuple((r, "") for r in i)) for i in INSERTS])
        places.append(choices)
    places.append([(3 * len(i), "I" * len(i), tuple((r, "") for r in i)) for i in INSERTS])
    for picked in itertools.product(*places):
        turns = [t for _, _, out in picked for t in out]
        if GOOD.fullmatch("".join(role[:1] for role, _ in turns)):
            yield sum(c for c, _, _ in picked), "".join(letters for _, letters, _ in picked), turns


def expected(rows):
    rows = in_order(rows)
    marks = faults(rows)
    cost, audit, turns = min(all_repairs(rows, marks))
    pairs = [a[1][:1] + b[1][:1] for a, b in itertools.pairwise(rows)]
    numbers = {turn for turn, _, _ in rows if turn is not None}
    digest = hashlib.sha256("\n".join(f"{r}:{t}" for r, t in turns).encode()).hexdigest()
    return (
        max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0,
        *(marks.count(kind) for kind in ("blank", "duplicate", "truncated")),
        sum(pair not in ("su", "ua", "au") for pair in pairs),
        cost,
        audit,
        digest,
    )


@pytest.fixture(scope="module")
def conversations():
    """Turns made up for the test: all roles, missing values, ties, copies and cut texts."""
    rng = np.random.default_rng(3)
    roles = ["system", "user", "assistant", "tool", None]
    texts = ["Yes.", "No!", "cut off", "", None, " \n", "Who? "]
    made = {
        i: [
            (
                None if rng.random() < 0.1 else int(rng.integers(0, 5)),
                roles[rng.choice(5, p=[0.15, 0.4, 0.35, 0.05, 0.05])],
                texts[rng.choice(7, p=[0.3, 0.2, 0.15, 0.1, 0.05, 0.05, 0.15])],
            )
            for _ in range(rng.integers(1, 4))
        ]
        for i in range(120)
    }
    made[None] = [(0, "user", "No id."), (1, "assistant", "None.")]
    return made


def frame(spark, made):
    rows = [(i, *turn, "clash", "clash") for i, turns in made.items() for turn in turns]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def test_cheapest_repair(spark, conversations):
    got = {r[0]: tuple(r)[1:] for r in conversation_repairs(frame(spark, conversations)).collect()}
    assert got == {i: expected(turns) for i, turns in conversations.items()}
    assert len({r[6] for r in got.values()}) > 20


def test_repaired_turns_make_the_digest(spark, conversations):
    rows = frame(spark, conversations)
    digests = {r.conv_id: r.repaired_sha256 for r in conversation_repairs(rows).collect()}
    steps = repaired_turns(rows).collect()
    for i in conversations:
        own = sorted((r.step, r) for r in steps if r.conv_id == i)
        assert [step for step, _ in own] == list(range(1, len(own) + 1))
        kept = [f"{r.role}:{r.text}" for _, r in own if r.edit != "D"]
        assert hashlib.sha256("\n".join(kept).encode()).hexdigest() == digests[i]
        assert all(r.turn is None and r.text == "" for _, r in own if r.edit == "I")


def test_long_conversation_streams_over_many_batches(spark):
    n = 30_000
    rows = spark.range(n).selectExpr(
        "7L conv_id", "id turn", "if(id % 2 = 0, 'user', 'assistant') role", "concat('Turn ', id, '.') text"
    )
    cut = conversation_repairs(rows.where(f"turn not in (11, {n - 1})")).first()
    # a missing answer is put in again; the two users' turns around it stay
    assert (cut.gaps, cut.illegal, cut.cost) == (1, 1, 6)
    assert cut.audit == "K" * 11 + "I" + "K" * (n - 13) + "I"


def test_no_rows(spark):
    nothing = spark.createDataFrame([], SCHEMA)
    assert conversation_repairs(nothing).count() == 0
    assert repaired_turns(nothing).count() == 0

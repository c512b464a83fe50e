"""Repair the role structure of conversations with the cheapest edits.

A conversation should be an optional system turn followed by pairs of a user and
an assistant turn. Rows are dealt out by conversation and streamed in order of
their turns, so a conversation may be of any length: a task holds one Arrow batch
and the state of the search, never a whole conversation.

The search runs twice over the rows. Backwards, it carries the cost of finishing
the conversation from each of four states, and leaves the best edit of each state
beside the row, four letters in all; Spark's sort spills them with the row.
Forwards, it follows these letters from the first state on.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

DELETE, INSERT, KEEP, REROLE = "D", "I", "K", "R"
COSTS = {DELETE: 4, INSERT: 3, KEEP: 0, REROLE: 3}
TRUNCATED_COST = 3
WHITE = " \t\n\x0b\x0c\r"

#: States: nothing yet, after the system turn, after a user turn, after an assistant turn.
#: The turn that may follow each of them, and the state after it.
DUE = ("user", "user", "assistant", "user")
AFTER_DUE = (2, 2, 3, 2)
#: What it costs to end a conversation in each state, by inserted turns.
ENDING = (0, 6, 3, 0)


def _kept(state: int, initial: str) -> int | None:
    """The state after keeping a row, or None where its role may not follow."""
    if initial == "s":
        return 1 if state == 0 else None
    return AFTER_DUE[state] if initial == DUE[state][0] else None


@lru_cache(maxsize=65536)
def _best_edits(later: tuple[int, ...], initial: str, fault: str | None) -> tuple[tuple[int, ...], str]:
    """Costs before a row, from the costs after it, and the first edit of each state.

    Costs are relative to the least of them, so only few different ones occur.
    Among equally cheap edits the first letter in ASCII order is taken.
    """
    options: list[dict[str, int]] = []
    for state in range(4):
        found = {DELETE: COSTS[DELETE] + later[state]}
        if fault not in ("blank", "duplicate"):
            extra = TRUNCATED_COST if fault == "truncated" else 0
            found[REROLE] = COSTS[REROLE] + extra + later[AFTER_DUE[state]]
            kept = _kept(state, initial)
            if kept is not None:
                found[KEEP] = COSTS[KEEP] + extra + later[kept]
        options.append(found)
    costs = [min(found.values()) for found in options]
    for _ in range(2):  # two turns at most are worth inserting before a row
        costs = [min(cost, COSTS[INSERT] + costs[AFTER_DUE[s]]) for s, cost in enumerate(costs)]
    for state, found in enumerate(options):
        found[INSERT] = COSTS[INSERT] + costs[AFTER_DUE[state]]
    letters = "".join(
        min(letter for letter, cost in found.items() if cost == best)
        for found, best in zip(options, costs, strict=True)
    )
    least = min(costs)
    return tuple(cost - least for cost in costs), letters


def _search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add ``edits`` to rows that come by conversation, last turn first."""
    last: object = object()
    costs = ENDING
    for batch in batches:
        edits = []
        for conversation, role, fault in zip(
            batch.column("conversation").to_pylist(),
            batch.column("role").to_pylist(),
            batch.column("fault").to_pylist(),
            strict=True,
        ):
            if conversation != last:
                last, costs = conversation, ENDING
            costs, letters = _best_edits(costs, role[:1], fault)
            edits.append(letters)
        yield pa.RecordBatch.from_arrays(
            [*batch.columns, pa.array(edits, pa.string())], names=[*batch.schema.names, "edits"]
        )


def _turn_order(descending: bool) -> list[Column]:
    """By turn, nulls first, and equal turns by role and text; or all of it backwards."""
    names = ["turn", "role", "text"]
    if descending:
        return [F.col("conversation").desc(), *(F.col(n).desc_nulls_last() for n in names)]
    return [F.col("conversation").asc(), *(F.col(n).asc_nulls_first() for n in names)]


def turns_with_edits(turns: DataFrame) -> DataFrame:
    """Rows by conversation and turn with their ``fault`` and best ``edits``.

    All steps keep to one shuffle by conversation; what follows only sorts
    within the partitions.
    """
    space = F.lit(" ")
    rows = turns.select(
        F.col("conv_id").alias("conversation"),
        F.col("turn").cast("long").alias("turn"),
        F.coalesce("role", space).alias("role"),
        F.coalesce("text", space).alias("text"),
    ).repartition("conversation")
    same = Window.partitionBy("conversation", F.xxhash64("role", "text"), "role", "text")
    rows = rows.withColumn("copy", F.row_number().over(same.orderBy(F.col("turn").asc_nulls_first())))
    end = F.rtrim("text", F.lit(WHITE))
    fault = (
        F.when(end == "", "blank")
        .when(F.col("copy") > 1, "duplicate")
        .when(~F.right(end, F.lit(1)).isin(".", "!", "?"), "truncated")
    )
    rows = rows.withColumn("fault", fault).drop("copy").sortWithinPartitions(*_turn_order(True))
    schema = T.StructType([*rows.schema.fields, T.StructField("edits", T.StringType())])
    return rows.mapInArrow(_search, schema).sortWithinPartitions(*_turn_order(False))


class _Repair:
    """One conversation while its rows pass by: what was done to it so far."""

    def __init__(self, conversation: object) -> None:
        self.conversation = conversation
        self.state = 0
        self.faults = {"blank": 0, "duplicate": 0, "truncated": 0}
        self.illegal = 0
        self.cost = 0
        self.edits: list[str] = []
        self.text = hashlib.sha256()
        self.written = False
        self.initial: str | None = None
        self.turns: list[int] = []
        self.n_turns = 0

    def _write(self, edit: str, role: str, text: str) -> tuple[str, str, str]:
        self.text.update(f"{chr(10) if self.written else ''}{role}:{text}".encode())
        self.written = True
        return edit, role, text

    def _insert(self) -> tuple[str, str, str]:
        role = DUE[self.state]
        self.state = AFTER_DUE[self.state]
        self.cost += COSTS[INSERT]
        return self._write(INSERT, role, "")

    def add(self, turn: int | None, role: str, text: str, fault: str | None, letters: str):
        """The edits up to this row, each with the role and text that it leaves."""
        self._count(turn, role[:1], fault)
        while letters[self.state] == INSERT:
            yield self._insert()
        edit = letters[self.state]
        self.cost += COSTS[edit]
        if edit == DELETE:
            yield edit, role, text
            return
        self.cost += TRUNCATED_COST if fault == "truncated" else 0
        if edit == REROLE:
            role = DUE[self.state]
        self.state = AFTER_DUE[self.state] if edit == REROLE else _kept(self.state, role[:1])
        yield self._write(edit, role, text)

    def end(self):
        """The turns that a conversation still lacks after its last row."""
        while ENDING[self.state]:
            yield self._insert()

    def _count(self, turn: int | None, initial: str, fault: str | None) -> None:
        if fault:
            self.faults[fault] += 1
        if self.initial is not None and self.initial + initial not in ("su", "ua", "au"):
            self.illegal += 1
        self.initial = initial
        if turn is not None and (not self.turns or turn != self.turns[-1]):
            self.turns = [*self.turns[:1], turn]
            self.n_turns += 1

    def gaps(self) -> int:
        return self.turns[-1] - self.turns[0] + 1 - self.n_turns if self.turns else 0


def _follow(batches: Iterator[pa.RecordBatch]):
    """(repair, edits) for every row, and once more at the end of each conversation.

    The last item of a conversation has ``None`` for a row's place.
    """
    repair: _Repair | None = None
    for batch in batches:
        names = ["turn", "role", "text", "fault", "edits"]
        columns = [batch.column(name).to_pylist() for name in names]
        for conversation, *row in zip(batch.column("conversation").to_pylist(), *columns, strict=True):
            if repair is None or repair.conversation != conversation:
                if repair is not None:
                    yield repair, None, repair.end()
                repair = _Repair(conversation)
            yield repair, row, repair.add(*row)
    if repair is not None:
        yield repair, None, repair.end()


OUT_ROWS = 4096


def repaired_turns(turns: DataFrame) -> DataFrame:
    """One row for each edit: ``conv_id, step, edit, turn, role, text, fault``.

    ``turns`` has columns ``conv_id, turn, role, text``; others are left out. The
    steps of a conversation count from 1 in its order; ``edit`` is D (the row
    goes), I (an empty turn is put in; it has no turn number), K (kept) or R (its
    role becomes user or assistant). Rows without ``D`` are the repaired
    conversation: an optional system turn, then user and assistant in turns.

    Blank rows and copies of an earlier role and text are deleted; truncated rows,
    which don't end with ``.``, ``!`` or ``?``, cost more to keep. Null roles and
    texts count as one space. Rows without a turn number come first, rows of one
    turn in order of role and text. An empty table gives no rows.
    """
    planned = turns_with_edits(turns)
    kind = planned.schema["conversation"].dataType
    schema = T.StructType().add("conv_id", kind)
    for field in ("step long", "edit string", "turn long", "role string", "text string", "fault string"):
        schema = schema.add(*field.split())

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark.sql.pandas.types import to_arrow_schema

        arrow = to_arrow_schema(schema)
        rows: list[tuple] = []
        step = 0
        for repair, row, edits in _follow(batches):
            for edit, role, text in edits:
                step += 1
                source = row if row is not None and edit != INSERT else [None] * 5
                rows.append((repair.conversation, step, edit, source[0], role, text, source[3]))
            if row is None:
                step = 0
            if len(rows) >= OUT_ROWS:
                yield _batch(rows, arrow)
                rows = []
        if rows:
            yield _batch(rows, arrow)

    return planned.mapInArrow(write, schema)


def _batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    columns = zip(*rows, strict=True)
    return pa.RecordBatch.from_arrays(
        [pa.array(values, field.type) for values, field in zip(columns, schema, strict=True)], schema=schema
    )


def conversation_repairs(turns: DataFrame) -> DataFrame:
    """One row for each conversation: its faults, and the cheapest repair.

    Columns ``conv_id``, ``gaps`` (turn numbers missing between the first and the
    last), ``blank``, ``duplicate``, ``truncated`` (rows by their first fault),
    ``illegal`` (neighbouring roles that may not follow each other), ``cost``,
    ``audit`` (the letters of the edits in order) and ``repaired_sha256`` (of the
    repaired conversation's ``role:text`` lines). See ``repaired_turns`` for the
    rules, and for nulls, ties and empty tables.
    """
    planned = turns_with_edits(turns)
    schema = T.StructType().add("conv_id", planned.schema["conversation"].dataType)
    for name in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost"):
        schema = schema.add(name, T.LongType())
    schema = schema.add("audit", T.StringType()).add("repaired_sha256", T.StringType())

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark.sql.pandas.types import to_arrow_schema

        arrow = to_arrow_schema(schema)
        rows: list[tuple] = []
        for repair, row, edits in _follow(batches):
            repair.edits.extend(edit for edit, _, _ in edits)
            if row is None:
                rows.append(
                    (
                        repair.conversation,
                        repair.gaps(),
                        *repair.faults.values(),
                        repair.illegal,
                        repair.cost,
                        "".join(repair.edits),
                        repair.text.hexdigest(),
                    )
                )
            if len(rows) >= OUT_ROWS:
                yield _batch(rows, arrow)
                rows = []
        if rows:
            yield _batch(rows, arrow)

    return planned.mapInArrow(write, schema)

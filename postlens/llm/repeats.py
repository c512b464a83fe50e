"""Which hashes occur in more than one document, as a bit table of fixed size.

The table only thins out candidates: it may name a hash that occurs once, and
never misses one that repeats. What it lets through is compared exactly, so its
size decides the amount of work and no result.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame

from postlens.llm.arrays import Texts, mix, slices

SEGMENTS = 256
SLOT_BITS = 24
#: Bits that the table keeps of each segment's slots: 2**20 for each, 32 MB in all.
TABLE_BITS = 20

KeysOf = Callable[[Texts], tuple[np.ndarray, np.ndarray]]


def _slots(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    keys = keys >> np.uint64(64 - 8 - SLOT_BITS)
    return (keys >> np.uint64(SLOT_BITS)).astype(np.int32), (keys & np.uint64((1 << SLOT_BITS) - 1)).astype("<u4")


def repeated_keys(docs: DataFrame, text: str, keys_of: KeysOf) -> Broadcast[np.ndarray]:
    """Mark the keys that two or more rows of ``docs`` have in common.

    ``keys_of`` gives 64-bit keys of a batch of texts and the row of each. Tasks
    exchange 32 bits of each key; one segment of the table is made at a time.
    """

    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                found, rows = keys_of(Texts(part.column("text")))
                _, once = np.unique(found ^ mix(rows.astype(np.uint64)), return_index=True)
                segment, slot = _slots(found[once])
                order = np.argsort(segment, kind="stable")
                edges = np.searchsorted(segment[order], np.arange(SEGMENTS + 1))
                data = slot[order].tobytes()
                blocks = [data[4 * a : 4 * b] for a, b in zip(edges, edges[1:], strict=False)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.arange(SEGMENTS, dtype=np.int32)), pa.array(blocks, pa.binary())],
                    names=["segment", "slots"],
                )

    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        segment, seen, twice = None, np.zeros(1 << SLOT_BITS, dtype=bool), np.zeros(1 << SLOT_BITS, dtype=bool)

        def table() -> pa.RecordBatch:
            bits = np.packbits(twice.reshape(1 << TABLE_BITS, -1).any(axis=1))
            return pa.RecordBatch.from_arrays(
                [pa.array([segment], pa.int32()), pa.array([bits.tobytes()], pa.binary())],
                names=["segment", "bits"],
            )

        for batch in batches:
            for at, block in zip(batch.column("segment").to_pylist(), batch.column("slots"), strict=True):
                if at != segment:
                    if segment is not None:
                        yield table()
                    segment = at
                    seen[:] = False
                    twice[:] = False
                slots, times = np.unique(np.frombuffer(block.as_buffer(), dtype="<u4"), return_counts=True)
                twice[slots[(times > 1) | seen[slots]]] = True
                seen[slots] = True
        if segment is not None:
            yield table()

    blocks = docs.select(docs[text].alias("text")).mapInArrow(keys, "segment int, slots binary")
    marked = (
        blocks.repartition("segment").sortWithinPartitions("segment").mapInArrow(mark, "segment int, bits binary")
    )
    table = np.zeros((SEGMENTS, (1 << TABLE_BITS) // 8), dtype=np.uint8)
    for row in marked.collect():  # at most SEGMENTS rows of 128 KB
        table[row.segment] = np.frombuffer(row.bits, dtype=np.uint8)
    return docs.sparkSession.sparkContext.broadcast(table)


def may_repeat(table: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """False for keys that only one row has."""
    segment, slot = _slots(keys)
    slot >>= SLOT_BITS - TABLE_BITS
    return (table[segment, slot >> 3] >> (7 - (slot & 7)).astype(np.uint8)) & 1 == 1

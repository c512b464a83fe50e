"""Fingerprint texts so that the difference between two versions can be read off.

A fingerprint is an invertible Bloom lookup table: each paragraph's digest is
added to three cells, which hold a count, a sum of digests and a sum of checks.
Subtracting two tables leaves only the digests that differ, and cells with a
single digest give them back one by one (peeling). If a table is too small for
the difference, a larger one is tried.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from postlens.llm.arrays import Texts, expand, group_hashes, lists, mix, slices

HASHES = 3
#: Cells of the table that is written out as the fingerprint, and of the first comparison.
CELLS = 12
GROWTH = 4

#: Words of more bytes are read letter by letter, as in scripts without spaces.
LONG_WORD = 48

Digests = tuple[np.ndarray, np.ndarray]


def _items(texts: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and row of each word, with long words split into their letters."""
    starts, ends, rows = texts.words()
    long = ends - starts > LONG_WORD
    if not long.any():
        return starts, ends, rows
    bytes_of = expand(starts[long], (ends - starts)[long])
    letters = bytes_of[(texts.data[bytes_of] & 0xC0) != 0x80]
    # a letter ends where the next one begins, or with its word
    word_end = np.repeat(ends[long], np.bincount(np.searchsorted(starts[long], letters, side="right") - 1))
    letter_ends = np.minimum(np.append(letters[1:], len(texts.data)), word_end)
    starts, stops = np.concatenate([starts[~long], letters]), np.concatenate([ends[~long], letter_ends])
    order = np.argsort(starts, kind="stable")
    starts, stops = starts[order], stops[order]
    return starts, stops, texts.rows_at(starts)


def paragraph_digests(texts: Texts, mean_words: int) -> Digests:
    """A digest for each paragraph, and its row, ordered by row.

    Paragraphs end with their line. Longer ones are also cut after words whose
    hash is divisible by ``mean_words``, so an edit changes only the part around
    it. Words of more than ``LONG_WORD`` bytes are cut likewise between their letters.
    When a text holds a paragraph again, the second one has a digest of its own.
    """
    starts, ends, rows = _items(texts)
    words = texts.hashes(starts, ends)
    if not len(words):
        return words, rows
    breaks = np.concatenate([[0], np.cumsum(texts.data == 10)])[starts]
    begins = (np.diff(rows, prepend=-1) != 0) | (np.diff(breaks, prepend=-1) != 0)
    begins[1:] |= words[:-1] % np.uint64(mean_words) == 0
    first = np.flatnonzero(begins)
    found, where = group_hashes(words, first, np.append(first[1:], len(words))), rows[first]
    order = np.lexsort((found, where))
    found, where = found[order], where[order]
    new = np.ones(len(found), dtype=bool)
    new[1:] = (found[1:] != found[:-1]) | (where[1:] != where[:-1])
    again = np.arange(len(found)) - np.flatnonzero(new)[np.cumsum(new) - 1]
    return mix(found + again.astype(np.uint64)), where


class Tables:
    """One lookup table of ``cells`` cells for each of ``n`` rows."""

    def __init__(self, n: int, cells: int) -> None:
        self.cells = cells
        self.counts = np.zeros(n * cells, dtype=np.int64)
        self.keys = np.zeros(n * cells, dtype=np.uint64)
        self.checks = np.zeros(n * cells, dtype=np.uint64)

    def add(self, digests: np.ndarray, rows: np.ndarray, signs: np.ndarray) -> None:
        """Add digests, or take them away where the sign is -1."""
        share = self.cells // HASHES
        factor = signs.astype(np.uint64)  # -1 wraps round, as do the sums
        for turn in range(HASHES):
            place = (mix(digests + np.uint64(turn + 1)) % np.uint64(share)).astype(np.int64)
            at = rows * self.cells + turn * share + place
            np.add.at(self.counts, at, signs)
            np.add.at(self.keys, at, digests * factor)
            np.add.at(self.checks, at, mix(digests) * factor)

    def peel(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Take out all digests that can be told: digests, rows and signs."""
        found: list[tuple[np.ndarray, ...]] = []
        at = np.arange(len(self.counts))
        while True:
            at = at[np.abs(self.counts[at]) == 1]
            sign = self.counts[at]
            digest = self.keys[at] * sign.astype(np.uint64)
            pure = self.checks[at] == mix(digest) * sign.astype(np.uint64)
            at, sign, digest = at[pure], sign[pure], digest[pure]
            if not len(at):
                break
            rows = at // self.cells
            _, once = np.unique(digest ^ mix(rows.astype(np.uint64)), return_index=True)
            found.append((digest[once], rows[once], sign[once]))
            self.add(digest[once], rows[once], -sign[once])
            share = self.cells // HASHES
            at = np.unique(
                np.concatenate(
                    [
                        rows[once] * self.cells
                        + turn * share
                        + (mix(digest[once] + np.uint64(turn + 1)) % np.uint64(share)).astype(np.int64)
                        for turn in range(HASHES)
                    ]
                )
            )
        if not found:
            return np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64)
        return tuple(np.concatenate(x) for x in zip(*found, strict=True))

    def left(self) -> np.ndarray:
        """Rows whose table isn't empty after peeling."""
        return ((self.counts != 0) | (self.keys != 0)).reshape(-1, self.cells).any(axis=1)


def differences(a: Digests, b: Digests, n: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Digests in only one of two versions, with their rows and signs (1: only in ``a``)."""
    digests = np.concatenate([a[0], b[0]])
    rows = np.concatenate([a[1], b[1]])
    signs = np.repeat(np.array([1, -1]), [len(a[0]), len(b[0])])
    found, open_rows, cells = [], np.arange(n), CELLS
    while len(open_rows):
        place = np.full(n, -1)
        place[open_rows] = np.arange(len(open_rows))
        used = place[rows] >= 0
        digests, rows, signs = digests[used], rows[used], signs[used]
        tables = Tables(len(open_rows), cells)
        tables.add(digests, place[rows], signs)
        got, at, sign = tables.peel()
        failed = tables.left()
        done = ~failed[at]
        found.append((got[done], open_rows[at[done]], sign[done]))
        open_rows, cells = open_rows[failed], cells * GROWTH
    if not found:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64)
    return tuple(np.concatenate(x) for x in zip(*found, strict=True))


def _written(digests: Digests, n: int) -> pa.Array:
    """Each row's smallest table in hexadecimal digits: counts, sums of digests, sums of checks."""
    tables = Tables(n, CELLS)
    tables.add(digests[0], digests[1], np.ones(len(digests[0]), dtype=np.int64))
    columns = [
        x.astype(kind).reshape(n, CELLS)
        for x, kind in ((tables.counts, ">u4"), (tables.keys, ">u8"), (tables.checks, ">u8"))
    ]
    return pa.array(["".join(x.tobytes().hex() for x in row) for row in zip(*columns, strict=True)], pa.string())


def written_difference(a: str, b: str) -> tuple[set[int], set[int]] | None:
    """The digests that only the text of fingerprint ``a``, and only that of ``b``, holds.

    None if more differ than the written tables can tell, which is about half as
    many as they have cells.
    """
    table = Tables(1, CELLS)
    for text, sign in ((a, 1), (b, -1)):
        data = bytes.fromhex(text)
        table.counts += sign * np.frombuffer(data, ">u4", CELLS).astype(np.int64)
        factor = np.array(sign).astype(np.uint64)
        table.keys += np.frombuffer(data, ">u8", CELLS, 4 * CELLS).astype(np.uint64) * factor
        table.checks += np.frombuffer(data, ">u8", CELLS, 12 * CELLS).astype(np.uint64) * factor
    digests, _, signs = table.peel()
    if table.left().any():
        return None
    return set(digests[signs > 0].tolist()), set(digests[signs < 0].tolist())


def compare_versions(
    rows: DataFrame, text: str, others: Sequence[str], *, key: str = "doc_id", mean_words: int = 8
) -> DataFrame:
    """Fingerprint a text and other versions of it, and find what differs.

    Returns the key, ``fingerprint`` and, for each column ``x`` of ``others``,
    ``fingerprint_x``, ``likeness_x`` and ``changed_x``. ``changed_x`` holds the
    digests of the paragraphs that only one of the two has, as read from the
    tables. The likeness is the share of all paragraphs of both texts that isn't
    among them: 1 for equal texts, 0 for texts with nothing in common.

    Null and empty texts have no paragraph, and are alike. Null and repeated keys
    and repeated rows are kept; other columns aren't read; an empty table gives
    an empty one.
    """

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text", 1 << 20):
                n = len(part)
                own = paragraph_digests(Texts(part.column("text")), mean_words)
                size = np.bincount(own[1], minlength=n)
                columns = {key: part.column("key"), "fingerprint": _written(own, n)}
                for i, name in enumerate(others):
                    other = paragraph_digests(Texts(part.column(f"other{i}")), mean_words)
                    both = size + np.bincount(other[1], minlength=n)
                    changed, at, _ = differences(own, other, n)
                    order = np.argsort(at, kind="stable")
                    same = 1 - np.bincount(at, minlength=n) / np.maximum(both, 1)
                    columns[f"fingerprint_{name}"] = _written(other, n)
                    columns[f"likeness_{name}"] = pa.array(same)
                    columns[f"changed_{name}"] = lists(changed[order].view(np.int64), at[order], n, pa.int64())
                yield pa.RecordBatch.from_arrays(list(columns.values()), names=list(columns))

    chosen = rows.select(
        rows[key].alias("key"), rows[text].alias("text"), *(rows[c].alias(f"other{i}") for i, c in enumerate(others))
    )
    kind = chosen.schema["key"].dataType.simpleString()
    more = "".join(
        f", `fingerprint_{c}` string, `likeness_{c}` double, `changed_{c}` array<long>" for c in others
    )
    return chosen.mapInArrow(compare, f"`{key}` {kind}, fingerprint string{more}")

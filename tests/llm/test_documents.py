"""The document operators against plain Python on small invented texts."""

import itertools
import os
import re
import zlib
from collections import Counter

import numpy as np
import pytest

from postlens.llm import (
    fingerprints,
    jaccard_join,
    language,
    line_dedup,
    packing,
    quality,
    sentencepiece_model,
    substring_dedup,
    tokens,
)

WORD = re.compile("[^\x20\x09-\x0d]+")
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, line string, key string"


def made_up_texts() -> list[tuple[int | None, str | None]]:
    """Texts invented for these tests: copies, repeats, odd white space and odd letters."""
    rng = np.random.default_rng(5)
    words = ["w" + "".join(chr(97 + d) for d in rng.integers(0, 26, 4)) for _ in range(400)]
    pick = lambda n: " ".join(rng.choice(words, n))
    passage = "\n".join(pick(8) for _ in range(20))
    base = pick(200)
    texts = [
        *(f"{pick(60)}\n{passage}\n{pick(40)}" for _ in range(6)),
        *(base.replace(words[i], "edited", 1) for i in range(6)),
        base,
        base,
        "",
        None,
        " ",
        "\n\n",
        "one",
        "same " * 40,
        "same " * 30,
        "a  b \n c d ▁e▁ <|endoftext|> <s>",
        "é" * 5000,
        pick(9000),
        "日本語 のテキスト です。",
    ]
    rows: list[tuple[int | None, str | None]] = list(enumerate(texts))
    return [*rows, rows[0], (None, passage), (None, None)]


@pytest.fixture(scope="module")
def rows():
    return made_up_texts()


@pytest.fixture(scope="module")
def docs(spark, rows):
    data = [(i, t, None, "a" if i and i % 3 else None, None, "clash", "clash") for i, t in rows]
    return spark.createDataFrame(data, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def ordered(rows):
    return sorted(map(tuple, rows), key=repr)


def tokenizer():
    from tokenizers import Tokenizer

    return Tokenizer.from_file(tokens.tokenizer_path("byte_bpe_50k.json"))


def test_token_counts(docs, rows, nothing):
    path = tokens.tokenizer_path("byte_bpe_50k.json")
    known = tokenizer()
    expected = []
    for i, text in rows:
        n = len(known.encode(text or "", add_special_tokens=False).ids)
        expected.append((i, len((text or "").encode()), n, n > 512))
    assert ordered(tokens.count_tokens(docs, path).collect()) == ordered(expected)
    assert tokens.count_tokens(nothing, path).count() == 0


def test_packing_places_every_id_once(docs, rows, nothing):
    path = tokens.tokenizer_path("byte_bpe_50k.json")
    placed = packing.pack_documents(docs, path, capacity=256).collect()
    known, expected = tokenizer(), []
    for i, text in rows:
        ids = [*known.encode(text or "", add_special_tokens=False).ids, 2]
        cuts = [0, *range((len(ids) - 1) % 256 + 1, len(ids) + 1, 256)]
        for piece, (a, b) in enumerate(zip(cuts, cuts[1:], strict=False)):
            expected.append((i, piece, a, b - a, zlib.crc32(np.array(ids[a:b], "<u4").tobytes())))
    assert ordered(tuple(r)[:5] for r in placed) == ordered(expected)
    ends: dict[int, int] = {}
    for r in sorted(placed, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == ends.get(r.sequence_id, 0)
        ends[r.sequence_id] = r.offset + r.length
    assert max(ends.values()) <= 256
    assert packing.pack_documents(nothing, path).count() == 0


def test_bins_hold_all_pieces():
    counts = {700: 10, 300: 12, 24: 9, 512: 3, 1: 5}
    plan = packing.complete_bins(counts, 1024)
    used: Counter[int] = Counter()
    for filling, times in plan:
        assert sum(size * n for size, n in filling) <= 1024
        for size, n in filling:
            used[size] += n * times
    assert used == counts
    assert sum(times for _, times in plan) == 13  # 12,357 ids: no fewer could hold them


def test_fillings_are_all_undominated_ones():
    left, capacity = {3: 2, 4: 1, 5: 2, 7: 1, 9: 1}, 20
    sizes, sums = sorted(left), [1]
    packing._add_sums(sums, sizes, left, len(sizes) - 1, capacity)
    found = [(dict(f), waste) for f, waste in packing._fillings(sizes, left, sums, capacity, capacity)]
    expected = []
    for counts in itertools.product(*(range(left[s] + 1) for s in sizes)):
        used = dict(zip(sizes, counts, strict=True))
        waste = capacity - sum(s * n for s, n in used.items())
        free = [s for s in sizes if used[s] < left[s]]
        fits = any(s <= waste for s in free) or any(n and c < s <= c + waste for c, n in used.items() for s in free)
        if used[9] and waste >= 0 and not fits:
            expected.append(({s: n for s, n in used.items() if n}, waste))
    assert [waste for _, waste in found] == sorted(waste for _, waste in expected)
    assert ordered(sorted(f.items()) for f, _ in found) == ordered(sorted(f.items()) for f, _ in expected)


def test_search_closes_the_gap_to_the_bound():
    sizes = [
        706, 703, 692, 674, 654, 651, 634, 632, 617, 589, 576, 566, 565, 565, 563, 563,
        562, 556, 550, 531, 510, 507, 504, 496, 494, 485, 484, 465, 458, 457, 454, 438,
        434, 413, 405, 403, 403, 397, 394, 387, 378, 370, 365, 363, 363, 362, 362, 357,
        357, 351, 350, 350, 341, 331, 324, 315, 308, 305, 297, 296, 294, 292, 291, 280,
        277, 274, 264, 261, 259, 259, 255, 244, 236, 212, 189, 174, 166, 144, 117, 102,
    ]
    assert sum(times for _, times in packing.best_fit(Counter(sizes), 1024)) == 33
    plan = packing.complete_bins(dict(Counter(sizes)), 1024)
    assert sum(times for _, times in plan) == -(-sum(sizes) // 1024) == 32


def test_sentencepiece_round_trip(docs, rows, nothing):
    import sentencepiece

    path = tokens.tokenizer_path("piece_bpe_32k.model")
    own = sentencepiece.SentencePieceProcessor(model_file=path)
    encoded = sentencepiece_model.encode_documents(docs, path)
    expected = [(i, own.encode(t or "")) for i, t in rows]
    assert ordered((r.doc_id, r.ids) for r in encoded.collect()) == ordered(expected)
    decoded = sentencepiece_model.decode_documents(encoded, path)
    expected = [(i, (t or "").replace("▁", " ")) for i, t in rows]
    assert ordered(decoded.collect()) == ordered(expected)
    assert sentencepiece_model.encode_documents(nothing, path).count() == 0


def test_windows_of_smaller_documents_go(docs, rows, nothing):
    lists = [(i, WORD.findall(t or "")) for i, t in rows]
    first: dict[tuple[str, ...], int] = {}
    for i, w in lists:
        for k in range(len(w) - 12 if i is not None else 0):
            first[tuple(w[k : k + 13])] = min(first.get(tuple(w[k : k + 13]), i), i)
    expected = []
    for i, w in lists:
        gone = {
            k + j
            for k in range(len(w) - 12 if i is not None else 0)
            if first[tuple(w[k : k + 13])] < i
            for j in range(13)
        }
        expected.append((i, len(w), len(gone), " ".join(x for k, x in enumerate(w) if k not in gone)))
    found = substring_dedup.remove_repeats(docs)
    result = found.select("doc_id", "n_words", "n_removed", "text").collect()
    assert ordered((*r[:3], " ".join(WORD.findall(r.text or ""))) for r in result) == ordered(expected)
    whole = {(i, t) for i, t in rows}
    assert all((r.doc_id, r.text) in whole for r in result if not r.n_removed)
    assert sum(e[2] for e in expected) > 300
    assert substring_dedup.remove_repeats(nothing).count() == 0


def test_removed_words_leave_the_layout(spark):
    # invented texts: one passage inside different layouts
    passage = " ".join(f"w{i}" for i in range(14))
    texts = [
        (f"a\n\n{passage}\n  b\t c\n", f"a\n\n{passage}\n  b\t c\n"),
        (f"  d\te\n    {passage}\n    f  g\n", "  d\te\n    f  g\n"),
        (f"h {passage}\ni", "h\ni"),
        (f"j\n{passage} k", "j\nk"),
        (f"\tl\n{passage}\n", "\tl\n"),
        (f"{passage}\n m", "m"),
        (f" {passage}\n", ""),
        (None, None),
        (" \n", " \n"),
    ]
    docs = spark.createDataFrame([(i, t) for i, (t, _) in enumerate(texts)], "doc_id long, text string")
    found = substring_dedup.remove_repeats(docs).orderBy("doc_id").collect()
    assert [r.text for r in found] == [e for _, e in texts]


def test_repeated_lines_stay_once(docs, rows, nothing):
    found = line_dedup.remove_repeated_lines(docs)
    assert found.columns == [*docs.columns, "n_lines_removed"]
    result = found.collect()
    assert len(result) == len(rows)
    before = Counter(x for _, t in rows for x in (t or "").split("\n"))
    after = Counter(x for r in result for x in (r.text or "").split("\n"))
    assert set(before) == set(after)
    assert sum(r.n_lines_removed for r in result) == sum(before.values()) - sum(after.values()) > 0
    assert line_dedup.remove_repeated_lines(nothing).count() == 0


def test_repeated_lines_go_to_the_ends_of_a_passage(spark):
    # invented passages of two lines and more, each in three documents with lines of their own around it
    rng = np.random.default_rng(3)
    own = lambda n: [" ".join(f"w{x}" for x in rng.integers(0, 10**6, 6)) for _ in range(n)]
    texts, expected = [], []
    for n in range(2, 22):
        passage = own(n)
        passage.insert(1, "")
        for k in range(3):
            above, below = own(2), own(2)
            texts.append("\n".join([*above, *passage, *below]))
            expected.append(("\n".join([*above, *below]), n + 1) if k else (texts[-1], 0))
    expected += [("", t.count("\n") + 1) for t in texts]
    texts += texts
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    found = line_dedup.remove_repeated_lines(docs).orderBy("doc_id").collect()
    assert [(r.text, r.n_lines_removed) for r in found] == expected


def test_near_duplicates_match_all_pairs(docs, rows, nothing):
    def grams(text):
        w = WORD.findall(text or "")
        return {tuple(w[k : k + 5]) for k in range(max(1, len(w) - 4))} if w else set()

    sets = [grams(t) for _, t in rows]
    linked = [
        [j for j, b in enumerate(sets) if i != j and a and len(a & b) >= 0.8 * len(a | b)]
        for i, a in enumerate(sets)
    ]
    group = list(range(len(rows)))
    for _ in rows:
        group = [min([group[i], *(group[j] for j in linked[i])]) for i in range(len(rows))]
    names = {
        g: min((rows[i][0] for i in range(len(rows)) if group[i] == g and rows[i][0] is not None), default=None)
        for g in group
    }
    expected = [(rows[i][0], names[group[i]], len(linked[i])) for i in range(len(rows))]
    found = jaccard_join.near_duplicates(docs).select("doc_id", "class_id", "n_links").collect()
    assert ordered(found) == ordered(expected)
    kept = jaccard_join.keep_one_of_each(docs)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} >= {e[1] for e in expected}
    assert jaccard_join.near_duplicates(nothing).count() == 0


def test_quality_counts_and_boilerplate(spark, nothing):
    # invented pages: each has a text of its own around one notice of the host
    rng = np.random.default_rng(1)
    own = lambda n: " ".join(f"w{x}" for x in rng.integers(0, 10**6, n))
    notice = own(40)
    pages = [(i, f"{own(60)}\n{notice}", "site") for i in range(15)]
    pages += [(20, f"{own(12)}\n{notice}", "site"), (21, notice + " x" * 60, "site"), (22, None, None)]
    copy = own(80)
    pages += [(30 + i, copy, "copies") for i in range(15)]
    docs = spark.createDataFrame(pages, "doc_id long, text string, source string")
    found = {r.doc_id: r for r in quality.judge_documents(docs).collect()}
    assert all(found[i].kept and found[i].repeated_lines == [1] for i in range(15))
    assert not found[20].kept and not found[20].base_failed
    assert found[21].base_failed and found[22].base_failed and found[22].n_words == 0
    assert all(found[30 + i].kept for i in range(15))
    cleaned = {r.doc_id: r.text for r in quality.keep_good_documents(docs).collect()}
    assert notice not in cleaned[0] and cleaned[30] == copy and 20 not in cleaned
    assert quality.judge_documents(nothing).count() == 0


def test_boilerplate_is_told_from_copies(spark):
    # invented pages: mostly one notice, one line among many copies, and near copies of one text
    rng = np.random.default_rng(2)
    own = lambda n: " ".join(f"w{x}" for x in rng.integers(0, 10**6, n))
    pages, notices = [], [own(160) for _ in range(8)]
    for host, notice in enumerate(notices):
        pages += [(100 * host + i, f"{own(40)}\n{notice}", f"notice{host}") for i in range(20)]
    line, copy = own(10), own(80)
    pages += [(1000 + i, f"{own(80)}\n{line}", "copied") for i in range(12)]
    pages += [(1100 + i, f"{copy}\n{line}", "copied") for i in range(40)]
    base = [own(20) for _ in range(10)]
    for i in range(200):
        edited = [*base]
        edited[i % 10] = edited[i % 10].replace(" ", f" edit{i} ", 1)
        pages.append((2000 + i, "\n".join(edited), "near"))
    docs = spark.createDataFrame(pages, "doc_id long, text string, source string").repartition(3)
    found = {r.doc_id: r for r in quality.judge_documents(docs).collect()}
    assert not any(found[i].kept or found[i].base_failed for i in found if i < 1000)
    assert all(found[i].kept and found[i].repeated_lines == [1] for i in found if 1000 <= i < 2000)
    assert all(found[i].kept and found[i].repeated_lines == [] for i in found if i >= 2000)


def test_fingerprints_give_back_the_difference(spark, docs, rows, nothing):
    pairs = docs.select("doc_id", "text", docs.text.alias("same"), docs.lang.alias("empty"))
    for r in fingerprints.compare_versions(pairs, "text", ["same", "empty"]).collect():
        assert r.likeness_same == 1 and r.changed_same == [] and r.fingerprint == r.fingerprint_same
        assert (r.likeness_empty == 0) == (len(r.changed_empty) > 0)
    long = "\n".join(f"line number {i}" for i in range(3000))
    edited = spark.createDataFrame([(1, long, long.replace("number 7\n", "number seven\n"))], "doc_id int, a string, b string")
    found = fingerprints.compare_versions(edited, "a", ["b"]).first()
    assert 0 < len(found.changed_b) <= 6 and 0.99 < found.likeness_b < 1
    assert fingerprints.compare_versions(nothing, "text", ["lang"]).count() == 0


def test_language_on_held_out_documents(spark, sf01, docs, rows, nothing):
    texts = spark.read.parquet(os.path.join(sf01, "documents.parquet"))
    found = language.document_languages(spark, sf01).where("held_out")
    joined = found.join(texts.where("lang is not null").select("doc_id", "lang"), "doc_id").collect()
    assert np.mean([r.lang == r.lang_pred for r in joined if r.lang_pred != "und"]) > 0.95
    model = language.fit_language_model(nothing)
    assert {r.lang_pred for r in language.predict_language(docs, model).collect()} == {"und"}


def test_unlikely_pairs_are_dropped_late():
    fewest = [jaccard_join.least_matches(n, 0.8, 1e-6) for n in (32, 64, 192)]
    assert 0.3 * 32 < fewest[0] < 0.8 * 32
    assert fewest[0] / 32 < fewest[1] / 64 < fewest[2] / 192 < 0.8

"""Written fingerprints of odd texts, and a unigram model built by hand."""

import struct

import numpy as np
import pyarrow as pa
import sentencepiece

from postlens.llm import fingerprints, sentencepiece_model
from postlens.llm.arrays import Texts


def digests(text):
    return set(fingerprints.paragraph_digests(Texts(pa.array([text])), 8)[0].tolist())


def test_texts_without_spaces_are_compared_in_parts(spark):
    rng = np.random.default_rng(9)
    text = "".join(chr(0x4E00 + c) for c in rng.integers(0, 3000, 400))
    edited = text[:200] + "".join(chr(0x4E00 + c) for c in rng.integers(0, 3000, 200))
    mixed = "short words " + text + " and more"
    rows = spark.createDataFrame([(1, text, edited, mixed)], "doc_id long, a string, b string, c string")
    found = fingerprints.compare_versions(rows, "a", ["b", "c"]).first()
    assert 0.35 < found.likeness_b < 0.65 and 0.85 < found.likeness_c < 1


def test_written_fingerprints_give_back_small_differences(spark):
    text = "\n".join(f"line {i} of a text" for i in range(500))
    edited = text.replace("line 77 of", "line 7 of the")
    rows = spark.createDataFrame([(1, text, edited, "other")], "doc_id long, a string, b string, c string")
    found = fingerprints.compare_versions(rows, "a", ["b", "c"]).first()
    gone, new = fingerprints.written_difference(found.fingerprint, found.fingerprint_b)
    assert gone == digests(text) - digests(edited) and new == digests(edited) - digests(text) and gone and new
    assert fingerprints.written_difference(found.fingerprint, found.fingerprint) == (set(), set())
    assert fingerprints.written_difference(found.fingerprint, found.fingerprint_c) is None


def field(number, value):
    """A protobuf field: an integer, a float, or bytes."""
    if isinstance(value, float):
        return bytes([number << 3 | 5]) + struct.pack("<f", value)
    body = value if isinstance(value, bytes) else b""
    rest, size = b"", len(body) if isinstance(value, bytes) else value
    while size > 127:
        rest += bytes([size & 127 | 128])
        size >>= 7
    tag = number << 3 | (2 if isinstance(value, bytes) else 0)
    head = bytes([tag]) if tag < 128 else bytes([tag & 127 | 128, tag >> 7])
    return head + rest + bytes([size]) + body


def unigram_model():
    """A made-up model of a few pieces, which removes extra white space."""
    pieces = [("<unk>", 0.0, 2), ("<s>", 0.0, 3), ("</s>", 0.0, 3)]
    pieces += [(p, -1.0 - i / 8, 1) for i, p in enumerate(["▁the", "▁cat", "s", "▁", "at", "c", "▁s", "t", "h", "e", "a"])]
    content = b"".join(field(1, field(1, n.encode()) + field(2, s) + field(3, k)) for n, s, k in pieces)
    trainer = field(3, 1) + field(4, len(pieces))
    return content + field(2, trainer) + field(3, field(1, b"identity") + field(3, 1) + field(4, 1) + field(5, 1))


def test_unigram_model(spark, tmp_path):
    path = tmp_path / "unigram.model"
    path.write_bytes(unigram_model())
    own = sentencepiece.SentencePieceProcessor(model_file=str(path))
    texts = ["the cats sat", "the   cat", "  the cat  ", "a    cat  sat", "hats", "", None]
    tokenizer = sentencepiece_model.build_tokenizer(path.read_bytes())
    assert [tokenizer.encode(t or "").ids for t in texts] == [own.encode(t or "") for t in texts]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    differences = spark.sparkContext.accumulator(0)
    rows = sentencepiece_model.encode_documents(docs, str(path), differences=differences).collect()
    assert {r.doc_id: r.ids for r in rows} == {i: own.encode(t or "") for i, t in enumerate(texts)}
    assert differences.value == 0

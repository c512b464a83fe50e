"""Encode and decode with a SentencePiece model on the tokenizers library.

The model file is a protobuf message. Its pieces, scores and settings are
rebuilt as a tokenizers pipeline, whose ids are compared with SentencePiece's
own for every distinct word.
"""

from __future__ import annotations

import os
import struct
from collections.abc import Iterator
from functools import lru_cache
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark import Accumulator
from pyspark.sql import DataFrame, SparkSession

from postlens.llm.arrays import slices
from postlens.llm.tokens import SPACE_MARK, Encoder, tokenizer_path

# field numbers and piece types of the public sentencepiece_model.proto
PIECES, TRAINER, NORMALIZER = 1, 2, 3
UNIGRAM, BPE = 1, 2
NORMAL, UNKNOWN, CONTROL, USER_DEFINED, BYTE, UNUSED = 1, 2, 3, 4, 6, 5


def _fields(message: bytes) -> Iterator[tuple[int, Any]]:
    """The fields of a protobuf message: integers, floats and byte strings."""
    at = 0

    def number() -> int:
        nonlocal at
        value = shift = 0
        while True:
            byte = message[at]
            at += 1
            value |= (byte & 127) << shift
            shift += 7
            if byte < 128:
                return value

    while at < len(message):
        tag = number()
        if tag & 7 == 0:
            yield tag >> 3, number()
        elif tag & 7 == 2:
            size = number()
            yield tag >> 3, message[at : at + size]
            at += size
        else:
            kind, size = ("<f", 4) if tag & 7 == 5 else ("<d", 8)
            yield tag >> 3, struct.unpack_from(kind, message, at)[0]
            at += size


def build_tokenizer(model: bytes) -> Any:
    """A tokenizers pipeline with the model's normaliser, pieces, scores and byte fallback."""
    from tokenizers import AddedToken, Regex, Tokenizer, decoders, models, normalizers

    parts = list(_fields(model))
    pieces = [dict(_fields(v)) for k, v in parts if k == PIECES]
    trainer = next((dict(_fields(v)) for k, v in parts if k == TRAINER), {})
    rules = next((dict(_fields(v)) for k, v in parts if k == NORMALIZER), {})
    names = [p[1].decode() for p in pieces]
    scores = [p.get(2, 0.0) for p in pieces]
    kinds = [p.get(3, NORMAL) for p in pieces]
    ids = {name: i for i, name in enumerate(names)}
    unknown = kinds.index(UNKNOWN)
    fallback = bool(trainer.get(35, 0))

    if trainer.get(3, UNIGRAM) == BPE:
        normal = {n: i for n, i in ids.items() if kinds[i] in (NORMAL, USER_DEFINED, UNUSED)}
        merges = [
            (-scores[i], normal[name[:cut]], normal[name[cut:]], name[:cut], name[cut:])
            for name, i in normal.items()
            for cut in range(1, len(name))
            if name[:cut] in normal and name[cut:] in normal
        ]
        core = models.BPE(
            ids,
            [(left, right) for *_, left, right in sorted(merges)],
            unk_token=names[unknown],
            fuse_unk=True,
            byte_fallback=fallback,
        )
    else:
        core = models.Unigram(list(zip(names, scores, strict=True)), unknown, fallback)

    steps = []
    if rules.get(2):
        steps.append(normalizers.Precompiled(rules[2]))
    if rules.get(4, 1):
        steps += [normalizers.Replace(Regex(" {2,}"), " "), normalizers.Strip()]
    if rules.get(3, 1):
        steps.append(normalizers.Prepend(SPACE_MARK))
    steps.append(normalizers.Replace(" ", SPACE_MARK))
    tokenizer = Tokenizer(core)
    tokenizer.normalizer = normalizers.Sequence(steps)
    tokenizer.decoder = decoders.Sequence(
        [
            decoders.Replace(SPACE_MARK, " "),
            decoders.ByteFallback(),
            decoders.Fuse(),
            *([decoders.Strip(" ", 1, 0)] if rules.get(3, 1) else []),
        ]
    )
    own = [AddedToken(n, normalized=False) for n, k in zip(names, kinds, strict=True) if k == USER_DEFINED]
    if own:
        tokenizer.add_tokens(own)
    return tokenizer


@lru_cache(maxsize=1)
def _backend(model: bytes, threads: int) -> tuple[Any, Encoder, list[str]]:
    """The rebuilt tokenizer, an encoder that checks it against SentencePiece, and where they differed."""
    os.environ["TOKENIZERS_PARALLELISM"] = "true" if threads > 1 else "false"
    os.environ["RAYON_NUM_THREADS"] = str(threads)
    import sentencepiece

    tokenizer = build_tokenizer(model)
    original = sentencepiece.SentencePieceProcessor(model_proto=model)
    vocabulary = tokenizer.get_vocab()

    different: list[str] = []

    def encode(texts: list[str]) -> list[np.ndarray]:
        got = [x.ids for x in tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
        expected = original.encode(texts, num_threads=threads)
        different.extend(t for t, a, b in zip(texts, got, expected, strict=True) if a != b)
        return [np.array(ids, dtype=np.uint32) for ids in expected]

    settings = [dict(_fields(v)) for k, v in _fields(model) if k == NORMALIZER]
    plain = all(not r.get(2) and r.get(3, 1) and not r.get(4, 1) for r in settings)
    if not plain or any(SPACE_MARK in piece.lstrip(SPACE_MARK) for piece in vocabulary):
        return tokenizer, Encoder(encode, None), different
    opens = np.zeros(tokenizer.get_vocab_size(), dtype=bool)
    opens[[i for piece, i in vocabulary.items() if piece.startswith(SPACE_MARK)]] = True
    return tokenizer, Encoder(encode, opens, same_at_start=True), different


def encode_documents(
    docs: DataFrame,
    model: str,
    *,
    key: str = "doc_id",
    text: str = "text",
    threads: int | None = None,
    differences: Accumulator[int] | None = None,
) -> DataFrame:
    """The SentencePiece ids of each text, and whether they decode to the text again.

    ``model`` is the path of a model file. The rebuilt tokenizer encodes every
    distinct word once, on ``threads`` threads (by default the cores that Spark
    gives a task), and SentencePiece encodes it too; should they ever differ,
    SentencePiece's ids are used, and ``differences`` is increased by the number
    of such words, added up over the tasks. Returns the key, ``n_tokens``, ``ids`` and
    ``round_trip``.

    Null and empty texts have no ids and decode to the empty text. A text that
    itself holds the mark for a space decodes to a space there, so
    ``round_trip`` is false. Null and repeated keys are kept; other columns
    aren't read; an empty table gives an empty one.
    """
    with open(model, "rb") as file:
        content = file.read()
    threads = threads or int(docs.sparkSession.conf.get("spark.task.cpus", "1"))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer, encoder, different = _backend(content, threads)
        for batch in batches:
            for part in slices(batch, "text"):
                texts = part.column("text").fill_null("")
                ids, counts = encoder(texts)
                if differences is not None and different:
                    differences.add(len(different))
                different.clear()
                offsets = np.concatenate([[0], np.cumsum(counts)])
                found = [ids[a:b].tolist() for a, b in zip(offsets, offsets[1:], strict=False)]
                decoded = tokenizer.decode_batch(found, skip_special_tokens=False)
                yield pa.RecordBatch.from_arrays(
                    [
                        part.column("key"),
                        pa.array(counts),
                        pa.ListArray.from_arrays(
                            pa.array(offsets.astype(np.int32)), pa.array(ids.astype(np.int32))
                        ),
                        pa.array([a == b for a, b in zip(texts.to_pylist(), decoded, strict=True)]),
                    ],
                    names=[key, "n_tokens", "ids", "round_trip"],
                )

    rows = docs.select(docs[key].alias("key"), docs[text].alias("text"))
    kind = rows.schema["key"].dataType.simpleString()
    return rows.mapInArrow(
        encode, f"`{key}` {kind}, n_tokens long, ids array<int>, round_trip boolean"
    )


def decode_documents(
    encoded: DataFrame, model: str, *, key: str = "doc_id", ids: str = "ids"
) -> DataFrame:
    """The text of each list of ids. Null and empty lists give the empty text.

    Returns the key and ``text``; null and repeated keys are kept, and other
    columns aren't read.
    """
    with open(model, "rb") as file:
        content = file.read()

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer, *_ = _backend(content, 1)
        for batch in batches:
            found = [x or [] for x in batch.column("ids").to_pylist()]
            texts = tokenizer.decode_batch(found, skip_special_tokens=False)
            yield pa.RecordBatch.from_arrays([batch.column("key"), pa.array(texts, pa.string())], names=[key, "text"])

    rows = encoded.select(encoded[key].alias("key"), encoded[ids].alias("ids"))
    kind = rows.schema["key"].dataType.simpleString()
    return rows.mapInArrow(decode, f"`{key}` {kind}, text string")


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's ids under the 32,000-piece SentencePiece model."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    return encode_documents(docs, tokenizer_path("piece_bpe_32k.model"))

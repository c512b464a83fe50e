"""Token ids and token counts of whole texts, from a tokenizer file.

A byte-level tokenizer never joins a token across the start of a word, so each
distinct pre-token (a word with the space before it) is encoded once and its
ids serve every place where it occurs. Texts with other white space are encoded
whole, so ids and counts are always those of the tokenizer itself.
"""

from __future__ import annotations

import json
import os
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from postlens.llm.arrays import Texts, expand, slices

MAX_WORDS = 1_000_000
#: What SentencePiece writes for a space; a word that holds it isn't told from two words.
SPACE_MARK = "\u2581"


def tokenizer_path(name: str) -> str:
    """A file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


class Encoder:
    """Ids of texts, remembering those of every distinct word.

    ``encode`` turns a list of texts into their ids. ``opens_word`` says for each
    id whether its piece begins with the space before a word; None stands for a
    tokenizer whose words depend on their surroundings. After ``MAX_WORDS``
    words, the memory starts anew, which costs time and changes no result.
    """

    def __init__(
        self,
        encode: Callable[[list[str]], list[np.ndarray]],
        opens_word: np.ndarray | None,
        same_at_start: bool = False,
    ) -> None:
        self.encode, self.opens_word, self.same_at_start = encode, opens_word, same_at_start
        self.forget()

    def forget(self) -> None:
        self.known: dict[str, int] = {}
        self.ids = np.zeros(0, dtype=np.uint32)
        self.starts = np.zeros(1, dtype=np.int64)
        self.odd = np.zeros(0, dtype=bool)

    def learn(self, words: list[str]) -> np.ndarray:
        """The place of each word in the memory; new words are encoded together."""
        if len(self.known) > MAX_WORDS:
            self.forget()
        new = [w for w in words if w not in self.known]
        if new:
            odd = np.array([not w or w[0].isspace() or SPACE_MARK in w for w in new])
            plain = [w for w, o in zip(new, odd, strict=True) if not o]
            lengths = np.zeros(len(new), dtype=np.int64)
            found, sizes = self._encode_words(plain)
            lengths[~odd] = sizes
            self.starts = np.concatenate([self.starts, self.starts[-1] + np.cumsum(lengths)])
            self.ids = np.concatenate([self.ids, found])
            self.odd = np.concatenate([self.odd, odd])
            self.known.update(zip(new, range(len(self.known), len(self.known) + len(new)), strict=True))
        return np.fromiter(map(self.known.__getitem__, words), dtype=np.int64, count=len(words))

    def _encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of words that follow a space, one after the other, and how many each has."""
        lead = "" if self.same_at_start else " "
        groups = [words[i : i + 1000] for i in range(0, len(words), 1000)]
        ids, sizes = [np.zeros(0, dtype=np.uint32)], [np.zeros(0, dtype=np.int64)]
        for group, got in zip(groups, self.encode([lead + " ".join(g) for g in groups]), strict=True):
            first = np.flatnonzero(self.opens_word[got])
            if len(first) == len(group) and first[0] == 0:
                ids.append(got)
                sizes.append(np.diff(first, append=len(got)))
            else:
                each = self.encode([lead + w for w in group])
                ids += each
                sizes.append(np.array([len(x) for x in each], dtype=np.int64))
        return np.concatenate(ids), np.concatenate(sizes)

    def pieces(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Texts as pre-tokens: where the ids of each lie, how many they are, its row; all ids.

        ``texts`` holds no null. The first pre-token of each row stands for what
        is encoded on its own: the text's first word, or a whole text with odd
        white space.
        """
        n = len(texts)
        if self.opens_word is None:
            heads = self.encode(texts.to_pylist())
            sizes = np.array([len(x) for x in heads], dtype=np.int64)
            return np.cumsum(sizes) - sizes, sizes, np.arange(n), np.concatenate(heads or [self.ids])
        split = pc.split_pattern(texts, " ")
        coded = split.flatten().dictionary_encode()
        codes = coded.indices.to_numpy(zero_copy_only=False)
        place = self.learn(coded.dictionary.to_pylist())[codes]
        counts = pc.list_value_length(split).to_numpy(zero_copy_only=False)
        rows = np.repeat(np.arange(n), counts)
        first = np.cumsum(counts) - counts
        odd = self.odd[place]
        if not self.same_at_start:
            odd[first] = False
        whole = np.zeros(n, dtype=bool)
        whole[rows[odd]] = True
        starts, sizes = self.starts[place], self.starts[place + 1] - self.starts[place]
        sizes[whole[rows]] = 0
        alone = np.flatnonzero(whole) if self.same_at_start else np.arange(n)
        heads = self.encode(
            [
                texts[i].as_py() if whole[i] else coded.dictionary[codes[first[i]]].as_py()
                for i in alone.tolist()
            ]
        )
        if len(alone):
            length = np.array([len(x) for x in heads], dtype=np.int64)
            starts[first[alone]] = len(self.ids) + np.cumsum(length) - length
            sizes[first[alone]] = length
        return starts, sizes, rows, np.concatenate([self.ids, *heads])

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts, one after the other, and how many each text has."""
        starts, sizes, rows, ids = self.pieces(texts)
        counts = np.bincount(rows, weights=sizes, minlength=len(texts)).astype(np.int64)
        return ids[expand(starts, sizes)], counts


@lru_cache(maxsize=2)
def json_encoder(spec: str) -> Encoder:
    """The encoder for a tokenizer file's text, without truncation, padding or added tokens."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs a task on every core
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(spec)
    tokenizer.no_truncation()
    tokenizer.no_padding()

    def encode(texts: list[str]) -> list[np.ndarray]:
        found = tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [np.array(x.ids, dtype=np.uint32) for x in found]

    rules = json.loads(spec)
    before = rules.get("pre_tokenizer") or {}
    splits = (
        before.get("type") == "ByteLevel"
        and before.get("use_regex", True)
        and not before.get("add_prefix_space")
        and not rules.get("normalizer")
        and not any(
            " " in t["content"] or t.get("lstrip") or t.get("rstrip")
            for t in rules.get("added_tokens", [])
        )
    )
    if not splits:
        return Encoder(encode, None)
    opens = np.zeros(tokenizer.get_vocab_size(), dtype=bool)
    opens[[i for piece, i in tokenizer.get_vocab().items() if piece.startswith("Ġ")]] = True
    return Encoder(encode, opens)


def read_spec(path: str) -> str:
    """A tokenizer file's text; Spark sends it to the tasks, which need no such file."""
    with open(path, encoding="utf-8") as file:
        return file.read()


def count_tokens(
    docs: DataFrame, tokenizer: str, *, key: str = "doc_id", text: str = "text", limit: int = 512
) -> DataFrame:
    """How many tokens each text has.

    Pre-tokens are counted once per distinct pre-token, joined to how often each
    document has them, and summed; no document's ids are built.

    ``tokenizer`` is the path of a tokenizers JSON file. Returns the key,
    ``n_bytes`` (UTF-8), ``n_tokens`` and ``over_limit`` (more than ``limit``
    tokens), one row for each row of ``docs``. Null and empty texts have no
    bytes and no tokens; null and repeated keys are kept as they are. Other
    columns aren't read, whatever their names. An empty table gives an empty one.
    """
    spec = read_spec(tokenizer)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = json_encoder(spec)
        for batch in batches:
            for part in slices(batch, "text"):
                texts = Texts(part.column("text"))
                starts, sizes, rows, ids = encoder.pieces(texts.column)
                used = sizes > 0
                pairs = rows[used] * (len(ids) + 1) + starts[used]  # document and pre-token
                _, at, times = np.unique(pairs, return_index=True, return_counts=True)
                total = np.bincount(
                    rows[used][at], weights=sizes[used][at] * times, minlength=len(texts)
                ).astype(np.int64)
                yield pa.RecordBatch.from_arrays(
                    [part.column("key"), pa.array(np.diff(texts.bounds)), pa.array(total), pa.array(total > limit)],
                    names=[key, "n_bytes", "n_tokens", "over_limit"],
                )

    rows = docs.select(docs[key].alias("key"), docs[text].alias("text"))
    kind = rows.schema["key"].dataType.simpleString()
    return rows.mapInArrow(count, f"`{key}` {kind}, n_bytes long, n_tokens long, over_limit boolean")


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts of every document under the 50,257-piece byte-level tokenizer."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    return count_tokens(docs, tokenizer_path("byte_bpe_50k.json"))

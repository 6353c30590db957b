"""Byte-pair encoding and decoding with a given vocabulary, in the ``tokenizers`` JSON format.

Merging keeps a segment tree over each word: its leaves are the ranks of the pairs of adjacent
symbols, so the root holds the leftmost pair of the lowest rank. A merge changes three leaves and
the nodes above them. All new words of a batch are merged together, each with its own tree.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import accumulate, chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema
from tokenizers import Tokenizer

#: Words whose ids a worker remembers, and rows that it handles at once.
REMEMBERED, ROWS = 400_000, 256


class Encoding:
    def __init__(self, source: str):
        spec, whole = json.loads(source), Tokenizer.from_str(source)
        model = spec["model"]
        self.vocab: dict[str, int] = model["vocab"]
        self.suffix = model["end_of_word_suffix"] or ""
        self.normalizer, self.splitter = whole.normalizer, whole.pre_tokenizer
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.specials = re.compile("|".join(map(re.escape, self.special)) or r"(?!)")
        self.base = max((self.vocab | self.special).values()) + 2  # the last symbol below it stands for none
        pairs = [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
        keys = np.array([self.vocab[a] * self.base + self.vocab[b] for a, b in pairs])
        by_key = np.argsort(keys, kind="stable")
        self.keys, self.ranks = keys[by_key], by_key
        self.merged = np.array([self.vocab[a + b] for a, b in pairs])
        self.pieces: dict[str, bytes] = {}
        self.words: dict[str, bytes] = {}

    def _leaves(self, left: np.ndarray, right: np.ndarray, at: np.ndarray, width: int) -> np.ndarray:
        """Rank and place of each pair as one number; pairs that don't merge get the largest."""
        key = left * self.base + right
        found = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
        return np.where(self.keys[found] == key, self.ranks[found] * width + at, len(self.keys) * width)

    def merge(self, symbols: np.ndarray) -> np.ndarray:
        """Merge the words in the rows of ``symbols``, whose width is a power of two."""
        (n, width), none = symbols.shape, self.base - 1
        never = len(self.keys) * width
        symbols = np.hstack([symbols, np.full((n, 1), none)])
        after = np.tile(np.arange(1, width + 2), (n, 1))
        before = np.tile(np.arange(-1, width), (n, 1))
        after[:, -1] = width
        tree = np.full((n, 2 * width), never)
        tree[:, width:] = self._leaves(symbols[:, :-1], symbols[:, 1:], np.arange(width), width)
        size = width
        while size > 1:
            tree[:, size // 2 : size] = np.minimum(tree[:, size : 2 * size : 2], tree[:, size + 1 : 2 * size : 2])
            size //= 2

        def put(rows: np.ndarray, at: np.ndarray, value: np.ndarray | int) -> None:
            node = width + at
            tree[rows, node] = value
            for _ in range(width.bit_length() - 1):
                node = node >> 1
                tree[rows, node] = np.minimum(tree[rows, 2 * node], tree[rows, 2 * node + 1])

        top = min(1, 2 * width - 1)
        rows = np.flatnonzero(tree[:, top] < never)
        while len(rows):
            rank, at = np.divmod(tree[rows, top], width)
            gone = after[rows, at]
            then = after[rows, gone]
            symbols[rows, at], symbols[rows, gone] = self.merged[rank], none
            after[rows, at], before[rows, then] = then, at
            put(rows, gone, never)
            put(rows, at, self._leaves(symbols[rows, at], symbols[rows, then], at, width))
            ahead = before[rows, at]
            has = ahead >= 0
            r, a = rows[has], ahead[has]
            put(r, a, self._leaves(symbols[r, a], symbols[r, at[has]], a, width))
            rows = rows[tree[rows, top] < never]
        return symbols[:, :-1]

    def _learn_pieces(self, pieces: set[str]) -> None:
        by_width: dict[int, list[str]] = {}
        for p in pieces:
            by_width.setdefault(1 << (len(p) - 1).bit_length(), []).append(p)
        for width, alike in by_width.items():
            for start in range(0, len(alike), step := max(1, (1 << 18) // width)):
                part = alike[start : start + step]
                sizes = np.fromiter(map(len, part), np.int64, len(part))
                symbols = np.full((len(part), width), self.base - 1)
                there = np.arange(width) < sizes[:, None]
                symbols[there] = np.fromiter(map(self.vocab.__getitem__, chain.from_iterable(part)), np.int64)
                symbols[np.arange(len(part)), sizes - 1] = [self.vocab[p[-1] + self.suffix] for p in part]
                merged = self.merge(symbols)
                left = merged != self.base - 1
                ids, ends = merged[left].astype("<u4").tobytes(), np.cumsum(4 * left.sum(axis=1)).tolist()
                self.pieces.update((p, ids[i:j]) for p, i, j in zip(part, [0, *ends], ends))

    def _split(self, word: str) -> list[str | bytes]:
        """The pieces of a word for merging; the ids of special tokens, which stand as they are."""
        at, found = 0, []
        for m in [*self.specials.finditer(word), None]:
            part = word[at : m.start() if m else None]
            if part:
                part = self.normalizer.normalize_str(part) if self.normalizer else part
                found += [p for p, _ in self.splitter.pre_tokenize_str(part)]
            if m:
                found.append(self.special[m[0]].to_bytes(4, "little"))
                at = m.end()
        return found

    def _split_all(self, words: list[str]) -> list[list[str | bytes]]:
        """The pieces of many words, which are normalized and split in one go where that is the same."""
        text = " ".join(words)
        if text.split() != words or self.specials.search(text):
            if len(words) == 1:
                return [self._split(words[0])]
            half = len(words) // 2
            return self._split_all(words[:half]) + self._split_all(words[half:])
        whole = self.normalizer.normalize_str(text) if self.normalizer else text
        ends = list(accumulate(len(w) + 1 for w in whole.split(" ")))
        found, at = [[] for _ in words], 0
        for piece, (start, _) in self.splitter.pre_tokenize_str(whole):
            while start >= ends[at]:
                at += 1
            found[at].append(piece)
        return found

    def learn(self, words: set[str]) -> None:
        """Remember the ids of new ``words``."""
        if len(self.words) + len(words) > REMEMBERED:
            self.words.clear()
            self.pieces.clear()
        self.words[""] = b""
        words = list(words - {""})
        split = [ps for i in range(0, len(words), 1024) for ps in self._split_all(words[i : i + 1024])]
        self._learn_pieces({p for ps in split for p in ps if isinstance(p, str)} - self.pieces.keys())
        for w, ps in zip(words, split):
            self.words[w] = b"".join([self.pieces[p] if isinstance(p, str) else p for p in ps])

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """The ids of each text, as little-endian 32-bit numbers; spaces and line ends part words for good."""
        split = [(t or "").replace("\n", " ").split(" ") for t in texts]
        new = set().union(*split) - self.words.keys()
        if len(self.words) + len(new) > REMEMBERED:  # then words that are known go as well
            new = set().union(*split)
        self.learn(new)
        return [b"".join(map(self.words.__getitem__, words)) for words in split]


@lru_cache(maxsize=2)
def encoding(source: str) -> Encoding:
    return Encoding(source)


def _source(path: str) -> str:
    with open(path, encoding="utf-8") as file:
        source = file.read()
    spec = json.loads(source)
    if spec["decoder"] is not None or spec["model"]["type"] != "BPE":
        raise ValueError(f"{path} is no BPE vocabulary without a decoder of its own")
    return source


def encode(docs: DataFrame, path: str, text: str = "text", into: str = "ids") -> DataFrame:
    """Add the token ids of each whole text by the tokenizer file at ``path``, read by the driver.

    The vocabulary must drop white space and not join pieces over it. Special tokens are known in the text;
    none are added. Null and empty texts get an empty list. Rows stay as they are, repeated ones
    too; a column named ``into`` is replaced.
    """
    source = docs.sparkSession.sparkContext.broadcast(_source(path))
    out = T.StructType([*docs.drop(into).schema, T.StructField(into, T.ArrayType(T.IntegerType()))])
    schema = to_arrow_schema(out)

    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = encoding(source.value)
        for batch in batches:
            for start in range(0, len(batch), ROWS):
                part = batch.slice(start, ROWS)
                ids = bpe.encode(part.column(text).to_pylist())
                ends = np.cumsum([0, *(len(x) // 4 for x in ids)], dtype=np.int32)
                flat = np.frombuffer(b"".join(ids), "<i4")
                column = pa.ListArray.from_arrays(pa.array(ends), pa.array(flat)).cast(schema.field(into).type)
                rest = [part.column(f.name).cast(f.type) for f in schema if f.name != into]
                yield pa.RecordBatch.from_arrays([*rest, column], schema=schema)

    return docs.mapInArrow(of, out)


def decode(encoded: DataFrame, path: str, ids: str = "ids", into: str = "decoded") -> DataFrame:
    """Add the text of each list of ids, special tokens included; null becomes empty text.

    As the vocabulary has no decoder of its own, the text is its tokens joined by one space.
    """
    spec = json.loads(_source(path))
    by_id = {i: t for t, i in spec["model"]["vocab"].items()} | {t["id"]: t["content"] for t in spec["added_tokens"]}
    shared = encoded.sparkSession.sparkContext.broadcast([by_id.get(i, "") for i in range(max(by_id) + 1)])

    @F.arrow_udf("string")
    def of(lists: pa.Array) -> pa.Array:
        tokens, found = pa.array(shared.value), []
        for start in range(0, len(lists), ROWS):
            part = lists.slice(start, ROWS)
            ends = np.cumsum([0, *pc.list_value_length(part).fill_null(0).to_pylist()], dtype=np.int32)
            found.append(pc.binary_join(pa.ListArray.from_arrays(pa.array(ends), tokens.take(part.flatten())), " "))
        return pa.concat_arrays(found) if found else pa.array([], pa.string())

    return encoded.withColumn(into, of(F.col(ids)))

"""Passages that repeat across documents, found by recompression.

Words get 64-bit names. In each of two rounds every name falls on the left or the right side by
its hash, and a left name followed by a right one is merged into a new name, made from the two,
so equal pairs get equal names in every document. A run of one word never merges with itself, as
equal names share a side; its symbols all get the same key. Whether a symbol starts at a word is
thus settled by the two words before and after it: equal passages have the same symbols, apart
from the edges. Symbols are at most four words long, so a window of k words has a symbol that
starts in its middle with (k - 3) words of the window around it. These symbols, keyed by the
words around them, are shared wherever a window is; only windows at shared symbols are compared.

Texts are handled in units. Of equal windows in a unit only the first, which has the smallest
document, is sent on, so a passage that very many documents share takes one window per unit.
"""

from __future__ import annotations

import math
import re
from itertools import chain, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

#: Text that is handled at once, and window hashes that are compared at once; both in bytes.
UNIT, BUCKET = 8 << 20, 16 << 20
#: Odd multipliers of the hashes.
STEP, MIX = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xD6E8FEB86659FD93)
WORD = re.compile(r"[^\x20\x09-\x0D]+[\x20\x09-\x0D]*")


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * MIX
    return x ^ (x >> np.uint64(29))


def _power(n: int) -> np.uint64:
    return np.uint64(pow(int(STEP), n, 1 << 64))


def _runs(names: np.ndarray, size: int) -> np.ndarray:
    """A hash of each ``size`` names in a row, put together from runs of powers of two."""
    total, width, done, part = np.zeros(len(names), np.uint64), 1, 0, _mixed(names)
    while width <= size:
        if size & width:
            at = np.zeros(len(names), np.uint64)
            at[: len(names) - done] = part[done:]
            total += at * _power(done)
            done += width
        ahead = np.zeros(len(names), np.uint64)
        ahead[: len(names) - width] = part[width:]
        part = part + ahead * _power(width)
        width *= 2
    return _mixed(total[: max(0, len(names) - size + 1)])


def symbol_starts(names: np.ndarray, rounds: int = 2) -> np.ndarray:
    """Where the symbols start after ``rounds`` of naming pairs."""
    starts = np.arange(len(names))
    for turn in range(1, rounds + 1):
        left = (_mixed(names + np.uint64(turn)) >> np.uint64(63)).astype(bool)
        merged = np.append(left[:-1] & ~left[1:], False)
        names = np.where(merged, _mixed(names * STEP + np.append(names[1:], np.uint64(0))), names)
        kept = np.append(True, ~merged[:-1])[: len(names)]
        names, starts = names[kept], starts[kept]
    return starts


class Windows:
    """The windows of a set of documents, in an order that depends on nothing but their rows."""

    def __init__(self, texts: list[str | None], size: int, buckets: int):
        self.words = [(t or "").encode("utf-8", "replace").split() for t in texts]
        self.counts = np.fromiter(map(len, self.words), np.int64, len(texts))
        names = np.fromiter(map(xxhash.xxh64_intdigest, chain.from_iterable(self.words)), np.uint64)
        before = (size - 3) // 2
        ends = np.repeat(np.cumsum(self.counts), self.counts)
        self.at = np.flatnonzero(np.arange(len(names)) + size <= ends)
        starts = symbol_starts(names)
        symbol = starts[np.searchsorted(starts, self.at + before)] if len(self.at) else self.at
        context = _runs(names, size - 3)[symbol - before]
        self.keys = context.astype(np.uint32)
        grams = _runs(names, size)[self.at]
        self.grams = grams.astype(np.uint32)
        _, first, same = np.unique(grams, return_index=True, return_inverse=True)
        #: For each window, the first one that equals it.
        self.leader = first[same]
        bucket = ((context >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32)).astype(np.int64)
        leaders = np.sort(first)
        self.order = leaders[np.argsort(bucket[leaders], kind="stable")]
        self.first = np.searchsorted(bucket[self.order], np.arange(buckets + 1))
        self.doc = np.repeat(np.arange(len(texts)), self.counts)[self.at]


def _in_order(table: pa.Table, id_: str, text: str) -> pa.Table:
    """Rows by id and text, as a shuffle that runs again may bring them in another order."""
    return table.sort_by([(id_, "ascending"), (text, "ascending")])


def _owners(ids: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return ids.cast(pa.int64()).fill_null(np.iinfo(np.int64).max).to_numpy()


def _emit(size: int, buckets: int, id_: str, text: str):
    """One row for each bucket: the symbols' keys, the windows at each, and whose they are."""

    def of(table: pa.Table) -> pa.Table:
        table = _in_order(table, id_, text)
        found = Windows(table[text].to_pylist(), size, buckets)
        rows = []
        for b in np.flatnonzero(np.diff(found.first)).tolist():
            at = found.order[found.first[b] : found.first[b + 1]]
            keys, docs = found.keys[at], found.doc[at]
            new = np.append(True, (keys[1:] != keys[:-1]) | (docs[1:] != docs[:-1]))
            per_key = np.diff(np.append(np.flatnonzero(new), len(at)))
            last = np.append(docs[1:] != docs[:-1], True)
            per_doc = np.diff(np.append(-1, np.flatnonzero(last)))
            owner = table[id_].take(pa.array(docs[last])).to_pylist()
            rows.append((b, keys[new].tobytes(), per_key.astype("u4").tobytes(), found.grams[at].tobytes(), owner, per_doc.tolist()))
        unit = table["_unit"][0].as_py() if len(table) else 0
        columns = list(zip(*rows)) or [()] * 6
        return pa.table([pa.array([unit] * len(rows), pa.int64()), *map(pa.array, columns, EMITTED.types[1:])], EMITTED.names)

    return of


EMITTED = pa.schema(
    [("_unit", pa.int64()), ("bucket", pa.int64()), ("keys", pa.binary()), ("per_key", pa.binary()), ("grams", pa.binary())]
    + [("docs", pa.list_(pa.int64())), ("per_doc", pa.list_(pa.int64()))]
)
EMITTED_SQL = "_unit long, bucket long, keys binary, per_key binary, grams binary, docs array<long>, per_doc array<long>"


def _compare(table: pa.Table) -> pa.Table:
    """For each unit, a bit for each of its windows here: does a smaller document have it too?"""

    def joined(name: str, kind: str) -> np.ndarray:
        return np.frombuffer(b"".join(table[name].to_pylist()), kind)

    keys, per_key, grams = joined("keys", "u4"), joined("per_key", "u4"), joined("grams", "u4")
    owners = _owners(table["docs"].combine_chunks().flatten())
    docs = np.repeat(owners, table["per_doc"].combine_chunks().flatten().to_numpy())
    _, which, times = np.unique(keys, return_inverse=True, return_counts=True)
    shared = np.flatnonzero(np.repeat(times[which] > 1, per_key))
    full = np.repeat(keys, per_key)[shared].astype(np.uint64) << np.uint64(32) | grams[shared]
    order = np.argsort(full, kind="stable")
    full, owner = full[order], docs[shared][order]
    repeated = np.zeros(len(docs), bool)
    if len(full):
        first = np.flatnonzero(np.append(True, full[1:] != full[:-1]))
        least = np.repeat(np.minimum.reduceat(owner, first), np.diff(np.append(first, len(full))))
        repeated[shared[order]] = owner > least
    ends = np.cumsum([len(x) // 4 for x in table["grams"].to_pylist()])
    parts = [np.packbits(x).tobytes() if x.any() else None for x in np.split(repeated, ends[:-1])]
    found = pa.table([table["_unit"], table["bucket"], pa.array(parts, pa.binary())], ["_unit", "bucket", "repeated"])
    return found.filter(found["repeated"].is_valid())


def _cut(size: int, buckets: int, id_: str, text: str, layout: bool, schema: pa.Schema):
    def of(table: pa.Table, answers: pa.Table) -> pa.Table:
        table = _in_order(table, id_, text)
        texts = table[text].to_pylist()
        found = Windows(texts, size, buckets)
        repeated = np.zeros(len(found.at), bool)
        for b, bits in zip(answers["bucket"].to_pylist(), answers["repeated"].to_pylist()):
            at = found.order[found.first[b] : found.first[b + 1]]
            repeated[at] = np.unpackbits(np.frombuffer(bits, np.uint8), count=len(at))
        owner = _owners(table[id_])[found.doc]
        repeated = repeated[found.leader] | (owner > owner[found.leader])
        change = np.zeros(int(found.counts.sum()) + 1, np.int64)
        starts = found.at[repeated]
        change[starts] += 1
        change[starts + size] -= 1
        covered = np.cumsum(change)[:-1] > 0
        ends = np.cumsum(found.counts)
        removed, kept = [], []
        for was, words, gone in zip(texts, found.words, np.split(covered, ends[:-1]) if len(ends) else []):
            removed.append(int(gone.sum()))
            if layout:
                left = "".join(w for w, g in zip(WORD.findall(was), gone) if not g) if removed[-1] else was
            else:
                left = b" ".join([w for w, g in zip(words, gone) if not g] if removed[-1] else words).decode()
            kept.append(left)
        new = {text: kept, "n_words": found.counts.tolist(), "n_removed": removed}
        return pa.table([pa.array(new[f.name], f.type) if f.name in new else table[f.name].cast(f.type) for f in schema], schema=schema)

    return of


def cut_repeats(docs: DataFrame, size: int = 13, layout: bool = False, id_: str = "doc_id", text: str = "text") -> DataFrame:
    """Cut from each text the words that a smaller document has too, in a window of ``size`` words.

    A word goes if some window of ``size`` consecutive words covers it and the same words also
    start in a document with a smaller id. Windows are judged on the texts as they came in. Adds
    ``n_words`` (before the cut) and ``n_removed``, which replace columns of these names.

    The words left are joined by one space; with ``layout``, the white space after each stays as
    it was and texts that lose nothing don't change, nulls included. Null, empty and shorter
    texts lose nothing. Rows without id count as larger than all others, and rows of one id as
    one document, so neither are cut for each other. An empty table gives an empty result.

    Two windows count as equal if 64 bits of hashes and the bucket, taken from further bits, are.
    """
    if size < 7:
        raise ValueError("windows of fewer than 7 words may have no symbol in their middle")
    spark = docs.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    n_bytes = docs.agg(F.sum(F.octet_length(text))).first()[0] or 0
    units, buckets = max(parts, math.ceil(n_bytes / UNIT)), max(parts, math.ceil(n_bytes / BUCKET))
    rows = docs.drop("n_words", "n_removed", "_unit").withColumn("_unit", F.pmod(F.xxhash64(id_, text), F.lit(units)))
    answers = (
        rows.groupBy("_unit")
        .applyInArrow(_emit(size, buckets, id_, text), EMITTED_SQL)
        .groupBy("bucket")
        .applyInArrow(_compare, "_unit long, bucket long, repeated binary")
    )
    fields = [f for f in rows.schema if f.name != "_unit"]
    schema = T.StructType([*fields, T.StructField("n_words", T.LongType()), T.StructField("n_removed", T.LongType())])
    return (
        rows.groupBy("_unit")
        .cogroup(answers.groupBy("_unit"))
        .applyInArrow(_cut(size, buckets, id_, text, layout, to_arrow_schema(schema)), schema)
    )

"""Training sequences of related documents, found with an inverted index.

Documents with like tokens are brought together: they are ordered by the least hashes of their
tokens, and each run of documents in that order is a shard with an inverted index of its own.
Token counts that BM25 needs cover all documents. In a shard, a document that is not used yet
starts a sequence, and the unused documents that score highest for it fill the rest. The last one
is cut where the sequence is full, and what is left of it starts the next.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scorecard.llm.tables import stored
from scorecard.llm.tokens import word_ids

#: Documents and ids of a shard at most (a longer document has one of its own), and rows encoded at once.
DOCUMENTS, IDS, ROWS = 512, 4_000_000, 64
#: How soon repeated tokens stop to add to a score, and how much the length of a document counts.
K1, B = 1.2, 0.75


def _hashes(size: int, turn: int) -> np.ndarray:
    x = (np.arange(size, dtype=np.uint64) + np.uint64(1 + turn * size)) * np.uint64(0x9E3779B97F4A7C15)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return (x >> np.uint64(33)).astype(np.int64)


def encoded(docs: DataFrame, path: str, end: int, id_: str, text: str) -> DataFrame:
    """``doc_id``, ``length`` and ``ids`` of each text, the id ``end`` included, and the ``first`` and ``second`` least hash."""
    with open(path, encoding="utf-8") as file:
        source = docs.sparkSession.sparkContext.broadcast(file.read())
    kind = docs.schema[id_].dataType.simpleString()

    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = word_ids(source.value)
        width = np.dtype("<u2" if max(words.size, end + 1) <= 1 << 16 else "<u4")
        one, two = _hashes(max(words.size, end + 1), 0), _hashes(max(words.size, end + 1), 1)
        for batch in batches:
            for at in range(0, len(batch), ROWS):
                part = batch.slice(at, ROWS)
                found = [np.append(ids, end).astype(width) for ids in words.of(part.column(text).to_pylist())]
                ends = np.cumsum([0, *map(len, found)])
                flat = np.concatenate(found)
                columns = [part.column(id_), pa.array(np.diff(ends)), pa.array([x.tobytes() for x in found], pa.binary())]
                least = [pa.array(np.minimum.reduceat(h[flat], ends[:-1])) for h in (one, two)]
                yield pa.RecordBatch.from_arrays(columns + least, ["doc_id", "length", "ids", "first", "second"])

    return docs.select(id_, text).mapInArrow(of, f"doc_id {kind}, length long, ids binary, first long, second long")


def _flat(column: pa.ChunkedArray | pa.Array, lengths: np.ndarray) -> tuple[list[np.ndarray], np.ndarray]:
    """The ids of each row, and of all rows with the number of their row before them."""
    rows = [np.frombuffer(x, "<u2" if len(x) == 2 * n else "<u4") for x, n in zip(column.to_pylist(), lengths)]
    return rows, (np.repeat(np.arange(len(rows)), lengths) << 32) + np.concatenate(rows)


def documents_by_id(tokens: DataFrame) -> DataFrame:
    """The number ``n`` of documents that have each ``id``; at most a row for each id of the vocabulary."""

    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(0, np.int64)
        for batch in batches:
            for at in range(0, len(batch), ROWS):
                part = batch.slice(at, ROWS)
                _, flat = _flat(part.column("ids"), part.column("length").to_numpy())
                new = np.bincount(np.unique(flat) & 0xFFFFFFFF, minlength=len(counts))
                new[: len(counts)] += counts
                counts = new
        there = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(there), pa.array(counts[there])], ["id", "n"])

    return tokens.select("length", "ids").mapInArrow(of, "id long, n long").groupBy("id").agg(F.sum("n").alias("n"))


class Shard:
    """An inverted index of some documents, from which used ones are left out."""

    def __init__(self, flat: np.ndarray, lengths: np.ndarray, worth: np.ndarray, mean: float):
        self.n, self.unused = len(lengths), np.ones(len(lengths), bool)
        pairs, times = np.unique(flat, return_counts=True)
        doc, term = pairs >> 32, pairs & 0xFFFFFFFF
        shared = (worth[term] > 0) & (np.bincount(term)[term] > 1)  # others find no second document
        doc, term, times = doc[shared], term[shared], times[shared]
        self.terms = np.split(term, np.searchsorted(doc, np.arange(1, self.n)))
        order = np.argsort(term, kind="stable")
        self.ends = np.append(0, np.cumsum(np.bincount(term, minlength=len(worth))))
        self.docs = doc[order]
        self.weights = (worth[term] * times * (K1 + 1) / (times + K1 * (1 - B + B * lengths[doc] / mean)))[order]

    def related(self, terms: np.ndarray) -> np.ndarray:
        """The unused documents by their score for ``terms``, highest first; ties in their order."""
        start, size = self.ends[terms], self.ends[terms + 1] - self.ends[terms]
        at = np.arange(size.sum()) + np.repeat(start - np.cumsum(size) + size, size)
        score = np.bincount(self.docs[at], self.weights[at], self.n)
        left = np.flatnonzero(self.unused)
        return left[np.argsort(-score[left], kind="stable")]


def _filled(shards: Iterator[tuple[Shard, np.ndarray]], capacity: int) -> Iterator[list[tuple[int, int, int, int, int]]]:
    """For each shard, pieces as (document, start, length, sequence, offset); sequences go on in the next shard."""
    sequence, used, query = 0, 0, np.zeros(0, np.int64)
    for shard, lengths in shards:
        pieces, following = [], iter(())
        if used:
            following = iter(shard.related(query).tolist())
        for seed in range(shard.n):
            # A seed is the next unused document, after those that fill what an earlier seed began.
            while shard.unused[seed]:
                doc = next(following, seed) if used else seed
                shard.unused[doc], start = False, 0
                while start < lengths[doc]:
                    length = min(capacity - used, int(lengths[doc]) - start)
                    pieces.append((doc, start, length, sequence, used))
                    start, before, used = start + length, used, used + length
                    if used == capacity:
                        sequence, used = sequence + 1, 0
                    elif not before:  # this document starts the sequence
                        query = shard.terms[doc]
                        following = iter(shard.related(query).tolist())
        yield pieces


def _without_padding(pieces: list[tuple], capacity: int) -> list[tuple]:
    """The pieces of a sequence that isn't full, cut into sequences whose lengths are powers of two."""
    left, out = sum(p[2] for p in pieces), []
    number, room, at = 0, 1 << max(0, left.bit_length() - 1), 0
    for doc, start, length, sequence, _ in pieces:
        while length:
            take = min(length, room - at)
            out.append((doc, start, take, sequence + number, at))
            start, length, at, left = start + take, length - take, at + take, left - take
            if at == room:
                number, room, at = number + 1, 1 << max(0, left.bit_length() - 1), 0
    return out


def pack_related(docs: DataFrame, path: str, end: int, capacity: int, id_: str = "doc_id", text: str = "text") -> DataFrame:
    """All texts as token ids in sequences of ``capacity``, related texts together.

    Each text is followed by the id ``end``; null and empty texts have it alone. Returns a row for
    each piece of a text: ``doc_id``, ``start`` (ids before it), ``length``, ``ids`` (little-endian
    unsigned 32-bit), ``doc_tokens``, ``sequence_id`` and ``offset``. Every sequence is full but
    the last of each partition, which is cut into sequences whose lengths are powers of two, so
    none needs padding. Repeated rows are packed as often as they come, rows without an id too;
    other columns are left out, and an empty table gives an empty result. The driver reads the
    tokenizer file at ``path`` and holds one count for each id of the vocabulary.
    """
    tokens = stored(encoded(docs, path, end, id_, text), "tokens")
    total = tokens.agg(F.count("*").alias("n"), F.avg("length").alias("mean")).first()
    counts = documents_by_id(tokens).toPandas().to_numpy(np.int64)
    worth = np.zeros(int(counts[:, 0].max(initial=0)) + 1)
    worth[counts[:, 0]] = np.log((total["n"] - counts[:, 1] + 0.5) / (counts[:, 1] + 0.5))  # below 0 for most documents
    worth[end : end + 1] = 0
    shared = docs.sparkSession.sparkContext.broadcast(worth)
    mean = total["mean"] or 1.0

    def shards(batches: Iterator[pa.RecordBatch], kept: list) -> Iterator[tuple[Shard, np.ndarray]]:
        def closed(rows: list) -> tuple[Shard, np.ndarray]:
            table = pa.Table.from_batches(rows)
            lengths = table["length"].to_numpy()
            parts, flat = _flat(table["ids"], lengths)
            kept[:] = [table["doc_id"], parts]
            return Shard(flat, lengths, shared.value, mean), lengths

        rows, n, size = [], 0, 0
        for batch in batches:
            ends = np.cumsum(batch.column("length").to_numpy())
            at = 0
            while at < len(batch):
                begin = ends[at - 1] if at else 0
                to = min(at + DOCUMENTS - n, int(np.searchsorted(ends, begin + IDS - size, "right")))
                if to <= at and not rows:
                    to = at + 1
                if to > at:
                    rows.append(batch.slice(at, to - at))
                    n, size, at = n + to - at, size + int(ends[to - 1] - begin), to
                if n == DOCUMENTS or at < len(batch):
                    yield closed(rows)
                    rows, n, size = [], 0, 0
        if rows:
            yield closed(rows)

    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first, kept, open_ = TaskContext.get().partitionId() << 40, [], []
        names = ["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"]

        def rows(pieces: list[tuple]) -> pa.RecordBatch:
            """``pieces`` hold the id and the token ids of their document in place of its number."""
            whole, start, length, sequence, offset = zip(*pieces)
            ids = [d[1][s : s + n].astype("<u4").tobytes() for d, s, n in zip(whole, start, length)]
            columns = [start, length, pa.array(ids, pa.binary()), [len(d[1]) for d in whole], [first + s for s in sequence], offset]
            return pa.RecordBatch.from_arrays(
                [pa.array([d[0] for d in whole], kept[0].type), *(c if isinstance(c, pa.Array) else pa.array(c, pa.int64()) for c in columns)], names
            )

        for pieces in _filled(shards(batches, kept), capacity):
            ids = kept[0].to_pylist()
            open_ += [((ids[p[0]], kept[1][p[0]]), *p[1:]) for p in pieces]
            # The last sequence may go on in the next shard.
            last = next((i for i in range(len(open_) - 1, -1, -1) if open_[i][4] == 0), 0)
            if last:
                yield rows(open_[:last])
                open_ = open_[last:]
        if open_:
            whole = sum(p[2] for p in open_) == capacity
            yield rows(open_ if whole else _without_padding(open_, capacity))

    order = ["first", "second", "doc_id"]
    kind = tokens.schema["doc_id"].dataType.simpleString()
    return (
        tokens.repartitionByRange(*order)
        .sortWithinPartitions(*order, "ids")
        .mapInArrow(of, f"doc_id {kind}, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long")
    )

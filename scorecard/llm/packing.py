"""Packing token runs into sequences of a fixed length, with a certificate of how many are needed.

Partitions pack their runs by best-fit decreasing. Dual feasible functions give a lower bound on
the sequences that any packing of a partition's runs needs. A partition that meets its bound is
settled; the others keep their full sequences, exchange the documents in those with gaps and pack
again, until all meet their bounds or another exchange saves nothing.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from scorecard.llm.tables import stored
from scorecard.llm.tokens import byte_ids

#: Runs that a partition packs, on average, and texts that a task encodes at once.
GROUP, ROWS = 8_000, 256


def token_pieces(docs: DataFrame, path: str, end: int, capacity: int, id_: str = "doc_id", text: str = "text") -> DataFrame:
    """The token ids of each text and the id ``end``, in pieces of at most ``capacity`` ids.

    Only longer ones are cut; of these, the first piece takes what doesn't fill a sequence.
    Returns ``doc_id``, ``piece`` (from 0), ``start`` (ids before it), ``length`` and ``ids``
    (little-endian unsigned 32-bit). Null and empty texts have the id ``end`` alone. The driver
    reads the tokenizer file at ``path``.
    """
    with open(path, encoding="utf-8") as file:
        source = docs.sparkSession.sparkContext.broadcast(file.read())
    out = T.StructType(
        [T.StructField("doc_id", docs.schema[id_].dataType), T.StructField("piece", T.IntegerType())]
        + [T.StructField("start", T.LongType()), T.StructField("length", T.LongType()), T.StructField("ids", T.BinaryType())]
    )
    schema = to_arrow_schema(out)

    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = byte_ids(source.value)
        for batch in batches:
            for at in range(0, len(batch), ROWS):
                part, rows = batch.slice(at, ROWS), []
                for doc, ids in zip(part.column(id_).to_pylist(), tokenizer.of(part.column(text).to_pylist())):
                    ids, total, start = ids.astype("<u4").tobytes() + end.to_bytes(4, "little"), len(ids) + 1, 0
                    for piece in range(-(-total // capacity)):
                        length = capacity if piece or total % capacity == 0 else total % capacity
                        rows.append((doc, piece, start, length, ids[4 * start : 4 * (start + length)]))
                        start += length
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)

    return docs.select(id_, text).mapInArrow(of, out)


def lower_bound(counts: np.ndarray) -> int:
    """Sequences that runs need at least; ``counts`` has the number of runs by length, from 0."""
    capacity = len(counts) - 1
    size = np.arange(capacity + 1)
    best = -(-int(counts @ size) // capacity)
    for k in range(1, 51):  # (k + 1) runs of over capacity / (k + 1) fill more than a sequence
        scaled, rest = np.divmod((k + 1) * size, capacity)
        best = max(best, -(-int(counts @ np.where(rest == 0, k * size, scaled * capacity)) // (k * capacity)))
    for short in range(1, capacity // 2 + 1):  # runs that leave no room for ``short`` need one each
        value = np.where(size > capacity - short, capacity, np.where(size >= short, size, 0))
        best = max(best, -(-int(counts @ value) // capacity))
    return best


def best_fit(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The sequence of each run by best-fit decreasing, its place there, and the room left in each."""
    bins, offsets, room = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64), []
    having: dict[int, list[int]] = {}
    gaps = 0  # bit g is set if a sequence has room for g
    for i in np.argsort(-lengths, kind="stable").tolist():
        length = int(lengths[i])
        fits = gaps >> length
        if fits:
            gap = length + (fits & -fits).bit_length() - 1
            b = having[gap].pop()
            if not having[gap]:
                gaps &= ~(1 << gap)
        else:
            gap, b = capacity, len(room)
            room.append(capacity)
        bins[i], offsets[i], left = b, capacity - gap, gap - length
        room[b] = left
        if left:
            having.setdefault(left, []).append(b)
            gaps |= 1 << left
    return bins, offsets, np.array(room, np.int64)


def pack(pieces: DataFrame, capacity: int) -> DataFrame:
    """Add ``sequence_id`` and ``offset``: where each row's ``length`` ids stand.

    Lengths are from 1 to ``capacity``; other ones, null included, are an error. Rows may repeat,
    and columns with the names of the results are replaced. Offsets have no gaps from 0 on. An
    empty table gives an empty result.
    """
    pieces = pieces.drop("sequence_id", "offset", "_group", "_settled")
    checked = F.when(F.col("length").between(1, capacity), F.col("length")).otherwise(
        F.raise_error(F.lit(f"length is not from 1 to {capacity}"))
    )
    pieces = stored(pieces.withColumn("length", checked.cast("long")), "pieces")
    full = pieces.where(F.col("length") == capacity).select(
        "*", (F.monotonically_increasing_id() + F.lit(1 << 62)).alias("sequence_id"), F.lit(0).cast("long").alias("offset")
    )
    out = T.StructType(
        [*pieces.schema, T.StructField("sequence_id", T.LongType()), T.StructField("offset", T.LongType())]
        + [T.StructField("_settled", T.BooleanType())]
    )
    schema = to_arrow_schema(out)

    def packed(turn: int):
        def of(table: pa.Table) -> pa.Table:
            lengths = table["length"].to_numpy()
            bins, offsets, room = best_fit(lengths, capacity)
            certain = len(room) == lower_bound(np.bincount(lengths, minlength=capacity + 1))
            ids = (turn << 56) + (table["_group"][0].as_py() << 24) + bins
            new = {"sequence_id": ids, "offset": offsets, "_settled": certain | (room[bins] == 0)}
            columns = [pa.array(new[f.name]) if f.name in new else table[f.name].cast(f.type) for f in schema]
            return pa.table(columns, schema=schema)

        return of

    best, done, left = full, full, pieces.where(F.col("length") < capacity)
    n_left, settled, least = left.count(), 0, math.inf
    for turn in count():
        # ``left`` was read from files, so its rows keep their numbers if a task runs again.
        group = F.pmod(F.xxhash64(F.lit(turn), F.monotonically_increasing_id()), F.lit(max(1, round(n_left / GROUP))))
        tried = stored(left.withColumn("_group", group).groupBy("_group").applyInArrow(packed(turn), out), "packed")
        per = tried.groupBy("_settled").agg(F.count_if(F.col("offset") == 0).alias("n"), F.count("*").alias("rows"))
        now = {r._settled: r for r in per.collect()}
        total = settled + sum(r.n for r in now.values())
        if total >= least:
            break
        best, least = done.unionByName(tried.drop("_settled")), total
        if False not in now:
            break
        settled, n_left = total - now[False].n, now[False].rows
        done = done.unionByName(tried.where("_settled").drop("_settled"))
        left = tried.where("not _settled").drop("_settled", "sequence_id", "offset")
    return best

"""Short codes for vectors: each part of a vector becomes the number of the nearest codebook entry.

Codebooks are trained in rounds over the distinct parts, each with its number of copies. Parts are
kept in lexicographic order, so a run of them is a trie: parts that start with the same components
share a path. Walking it depth first, a run of leaves at a time, each node adds the distances of
its own component to those of its parent, for all entries at once. A leaf thus has the whole
distances: the nearest entry gets its components, times its copies.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scorecard.llm.tables import stored

#: Leaves of a run, and the largest component (its square must fit a long, times the length of a part).
RUN, LARGEST = 4096, 1 << 27


def whole_numbers(vector: Column, scale: int) -> Column:
    """floor(scale * x) of each component; null if the vector is null or has a null or non-finite one."""
    x = vector.cast("array<double>")
    finite = F.forall(x, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    return F.when(finite, F.transform(x, lambda c: F.floor(c * scale)))


def nearest(parts: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest entry of each part and the squared distance; ties go to the first entry.

    ``parts`` are in lexicographic order, which makes them the leaves of a trie.
    """
    found, distance = np.zeros(len(parts), np.int64), np.zeros(len(parts), np.int64)
    for start in range(0, len(parts), RUN):
        run = parts[start : start + RUN]
        new = np.arange(len(run)) == 0  # whether a leaf's path has left that of the leaf before
        sums, node = np.zeros((1, len(entries)), np.int64), np.zeros(len(run), np.int64)
        for depth in range(run.shape[1]):
            new[1:] |= run[1:, depth] != run[:-1, depth]
            first = np.flatnonzero(new)
            sums = sums[node[first]] + (run[first, depth, None] - entries[:, depth]) ** 2
            node = np.cumsum(new) - 1
        best = sums.argmin(axis=1)
        found[start : start + RUN] = best[node]
        distance[start : start + RUN] = sums[np.arange(len(sums)), best][node]
    return found, distance


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    flat = column.flatten().to_numpy(zero_copy_only=False)
    return flat.astype(np.int64).reshape(len(column), width)


def distinct_parts(vectors: DataFrame, parts: int, width: int) -> DataFrame:
    """The ``position`` and values ``v`` of each distinct part and its number ``n`` of copies, in lexicographic order."""
    cut = F.transform(F.sequence(F.lit(0), F.lit(parts - 1)), lambda i: F.struct(i.alias("position"), F.slice("v", i * width + 1, width).alias("v")))
    counted = vectors.select(F.inline(cut)).groupBy("position", "v").agg(F.count("*").alias("n"))
    return stored(counted.repartitionByRange("position", "v").sortWithinPartitions("position", "v"), "parts")


def improved(parts: DataFrame, codebooks: np.ndarray) -> np.ndarray:
    """Codebooks with each entry replaced by the mean, rounded down, of the parts nearest to it."""
    width = codebooks.shape[2]

    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((*codebooks.shape[:2], width + 1), np.int64)
        for batch in batches:
            position, n = batch.column("position").to_numpy(), batch.column("n").to_numpy()
            values = _matrix(batch.column("v"), width)
            for p in np.unique(position):
                here = position == p
                entry, _ = nearest(values[here], codebooks[p])
                np.add.at(sums[p], entry, np.hstack([values[here], np.ones((len(entry), 1), np.int64)]) * n[here, None])
        p, e = np.nonzero(sums[:, :, -1])
        totals = pa.array(sums[p, e].tolist(), pa.list_(pa.int64()))
        yield pa.RecordBatch.from_arrays([pa.array(p), pa.array(e), totals], ["position", "entry", "total"])

    partial = parts.mapInArrow(of, "position long, entry long, total array<long>")
    total = partial.groupBy("position", "entry").agg(*[F.sum(F.col("total")[i]).alias(f"t{i}") for i in range(width + 1)])
    new = codebooks.copy()
    for p, e, *sums, n in total.collect():  # at most a row for each entry
        new[p, e] = [s // n for s in sums]
    return new


def train(vectors: DataFrame, parts: int, entries: int, rounds: int, id_: str) -> np.ndarray:
    """Codebooks (position, entry, component) for vectors ``v`` of whole numbers.

    They start with the parts of the vectors with the smallest ids; entries that nothing is
    nearest to stay as they are.
    """
    start = vectors.orderBy(F.col(id_).asc_nulls_last(), "v").limit(entries).select("v").collect()
    if not start:
        return np.zeros((parts, 0, 0), np.int64)
    if len(start[0].v) % parts:
        raise ValueError(f"vectors with {len(start[0].v)} components have no {parts} equal parts")
    width = len(start[0].v) // parts
    codebooks = np.array([r.v for r in start], np.int64).reshape(len(start), parts, width).swapaxes(0, 1)
    distinct = distinct_parts(vectors, parts, width)
    for _ in range(rounds):
        codebooks = improved(distinct, codebooks)
    return codebooks


def codebooks_digest(codebooks: np.ndarray) -> str:
    """The digest of all components in their order, as decimal numbers joined by commas."""
    return sha256(",".join(map(str, codebooks.ravel().tolist())).encode()).hexdigest()


def compress(
    vectors: DataFrame, parts: int = 8, entries: int = 16, rounds: int = 6, scale: int = 4096, id_: str = "vec_id", vector: str = "embedding"
) -> tuple[DataFrame, np.ndarray]:
    """Each vector's ``code``, the numbers of its parts' nearest entries, and its ``error``; and the codebooks.

    Components become whole numbers, rounded down after multiplication by ``scale``. ``error`` adds
    up the squared distances. Rows whose vector is null, or has a null or non-finite component, are
    left out; the others keep their columns, of which ``code`` and ``error`` are replaced. All
    vectors need one length that ``parts`` divides, and components under 2^27 after scaling: others
    are an error. Repeated rows count each. Without any vector there are no codebooks and no rows.
    """
    columns = [c for c in vectors.columns if c not in ("code", "error", vector)]
    rows = vectors.select(*columns, whole_numbers(F.col(vector), scale).alias("_v")).where("_v is not null")
    length = rows.select(F.size("_v").alias("n")).first()
    fits = (F.size("_v") == (length.n if length else 0)) & F.forall("_v", lambda c: F.abs(c) < LARGEST)
    checked = F.when(fits, F.col("_v")).otherwise(F.raise_error(F.lit("vectors differ in length or have too large components")))
    rows = stored(rows.withColumn("_v", checked), "vectors")
    codebooks = train(rows.select(id_, F.col("_v").alias("v")), parts, entries, rounds, id_)
    width = codebooks.shape[2]

    @F.arrow_udf("struct<code: binary, error: long>")
    def coded(column: pa.Array) -> pa.Array:
        whole = _matrix(column, parts * width)
        codes, error = np.zeros((len(column), parts), np.uint8), np.zeros(len(column), np.int64)
        for p in range(parts):
            distinct, back = np.unique(whole[:, p * width : (p + 1) * width], axis=0, return_inverse=True)
            entry, distance = nearest(distinct, codebooks[p])
            codes[:, p] = entry[back]
            error += distance[back]
        return pa.StructArray.from_arrays([pa.array([c.tobytes() for c in codes], pa.binary()), pa.array(error)], ["code", "error"])

    return rows.withColumn("_coded", coded("_v")).select(*columns, "_coded.code", "_coded.error"), codebooks

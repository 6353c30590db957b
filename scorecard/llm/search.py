"""Exact nearest vectors by inner product, with global histograms of the scores.

Every query is scored against every vector, a block of queries at a time. A first pass counts the
scores in wide bins to find the bin of each query's k-th best, a second pass counts single scores
from there on to find the k-th best itself, and a third one fetches what scores as high.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import batched

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from scorecard.llm.tables import stored

#: Queries of a block, vectors that a task scores at once, and the width of a wide bin (a power of 2).
BLOCK, STEP, WIDE = 8192, 512, 10


def quantized(vectors: DataFrame, id_: str, vector: str, scale: int) -> DataFrame:
    """``id`` and whole numbers ``v``: floor(scale * x) of each component, in double precision.

    Rows without an id and vectors that are null, empty or hold null or non-finite components
    are left out.
    """
    x = F.col(vector).cast("array<double>")
    whole = F.forall(x, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    return (
        vectors.where(F.col(id_).isNotNull() & (F.size(x) > 0) & whole)
        .select(F.col(id_).alias("id"), F.transform(x, lambda c: F.floor(c * scale).cast("double")).alias("v"))
    )


def _by_length(ids: pd.Series, vectors: pd.Series) -> dict[int, tuple[np.ndarray, np.ndarray]]:
    sizes = vectors.map(len).to_numpy()
    return {n: (ids.to_numpy()[sizes == n], np.stack(vectors[sizes == n].tolist())) for n in np.unique(sizes).tolist()}


def _highest(query: np.ndarray, order: tuple[np.ndarray, ...], count: np.ndarray, k: int) -> np.ndarray:
    """Which rows are among the first of their query, by ``order``, until their counts reach ``k``."""
    by = np.lexsort((*order[::-1], query))
    before = np.cumsum(count[by]) - count[by]
    new = np.append(True, query[by][1:] != query[by][:-1])
    return by[before - np.maximum.accumulate(np.where(new, before, 0)) < k]


def _scores(frames: Iterator[pd.DataFrame], block: dict) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """Scores of all queries (rows) against some vectors of the same length; exact in their type."""
    for frame in frames:
        for n, (ids, vectors) in _by_length(frame["id"], frame["v"]).items() if len(frame) else ():
            if n not in block:
                continue
            queries = block[n][1]
            most = n * max(1.0, np.abs(queries).max()) * max(1.0, np.abs(vectors).max())
            kind = np.float32 if most < 2**24 else np.float64 if most < 2**53 else np.int64
            a, at = queries.astype(kind), 0
            while at < len(ids):
                to = at + (STEP if at else STEP // 8)  # the first few set a bound for the rest
                yield n, ids[at:to], a @ vectors[at:to].astype(kind).T, block[n][0]
                at = to


def top_k(vectors: DataFrame, queries: DataFrame, k: int, id_: str = "vec_id", vector: str = "embedding", scale: int = 256) -> DataFrame:
    """The ``k`` best ``vec_id`` of each ``query_id``, with ``rank`` from 1 and ``score``.

    The score is the inner product of the quantized vectors (see ``quantized``) of one length;
    ties go to the smaller id. Vectors with the query's own id are left out, and a query with
    fewer than ``k`` others gets them all. Repeated query rows count once. Sums must fit a long.
    The driver and each task hold one block of queries at a time.
    """
    spark, found = vectors.sparkSession, None
    rows = stored(quantized(vectors, id_, vector, scale), "vectors")
    asked = quantized(queries, id_, vector, scale).dropDuplicates(["id"])
    for part in batched(asked.toLocalIterator(), BLOCK):
        frame = pd.DataFrame(part, columns=["id", "v"])
        block = spark.sparkContext.broadcast(_by_length(frame["id"], frame["v"]))
        # Written before the next block starts, so that this one can go.
        best = stored(_search(rows, block, k), "nearest")
        block.destroy()
        found = best if found is None else found.union(best)
    return found if found is not None else spark.createDataFrame([], "query_id long, rank int, vec_id long, score long")


def _search(rows: DataFrame, block, k: int) -> DataFrame:
    def counted(shift: int, floors: dict[int, int]):
        def of(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            lows, kept = {}, {}
            for n, ids, scores, asked in _scores(frames, block.value):
                low = lows.setdefault(n, np.array([floors.get(q, -np.inf) for q in asked.tolist()]))
                q, c = np.nonzero(scores >= low[:, None])
                other = asked[q] != ids[c]
                q, bins = q[other], scores[q[other], c[other]].astype(np.int64) >> shift
                old = kept.get(n, np.zeros((3, 0), np.int64))
                new = np.unique(np.vstack([q, bins]), axis=1, return_counts=True) if len(q) else (np.zeros((2, 0), np.int64), [])
                both = np.hstack([old, np.vstack([new[0], np.asarray(new[1], np.int64)])])
                # Below the bin that holds a task's own k-th best, nothing can be the k-th best of all.
                both = both[:, _highest(both[0], (-both[1],), both[2], k)]
                kept[n] = both
                total = np.bincount(both[0], both[2], len(asked))
                last = np.full(len(asked), np.iinfo(np.int64).max)
                np.minimum.at(last, both[0], both[1])
                full = total >= k
                low[full] = (last[full] + 1) << shift
            for n, (q, bins, count) in kept.items():
                yield pd.DataFrame({"query": block.value[n][0][q], "bin": bins, "n": count})

        hist = rows.mapInPandas(of, "query long, bin long, n long").groupBy("query", "bin").agg(F.sum("n").alias("n"))
        down = Window.partitionBy("query").orderBy(F.desc("bin"))
        above = hist.withColumn("above", F.sum("n").over(down) - F.col("n")).where(F.col("above") < k)
        return {r["query"]: r["bin"] << shift for r in above.groupBy("query").agg(F.min("bin").alias("bin")).collect()}

    floors = counted(0, counted(WIDE, {}))

    def fetched(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        kept: dict[int, np.ndarray] = {}
        for n, ids, scores, asked in _scores(frames, block.value):
            low = np.array([floors.get(q, np.inf) for q in asked.tolist()])
            q, c = np.nonzero(scores >= low[:, None])
            new = np.vstack([q, scores[q, c].astype(np.int64), ids[c]])[:, asked[q] != ids[c]]
            both = np.hstack([kept.get(n, np.zeros((3, 0), np.int64)), new])
            kept[n] = both[:, _highest(both[0], (-both[1], both[2]), np.ones(both.shape[1], np.int64), k)]
        for n, (q, score, ids) in kept.items():
            yield pd.DataFrame({"query_id": block.value[n][0][q], "vec_id": ids, "score": score})

    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (
        rows.mapInPandas(fetched, "query_id long, vec_id long, score long")
        .withColumn("rank", F.row_number().over(order))
        .where(F.col("rank") <= k)
        .select("query_id", "rank", "vec_id", "score")
    )

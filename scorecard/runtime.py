"""Session helpers: the shared work folder, size-checked broadcasts and lineage cuts."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Lookup tables at or below this many rows are broadcast; larger ones take a shuffle join.
BROADCAST_ROW_LIMIT = 200_000


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder, as named by ``spark.checkpoint.dir``.

    On a cluster the setting is required. A local-mode session (one machine, as in tests)
    without it gets a fresh folder of its own.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if not path:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set: name a folder that every executor can reach"
            )
        path = tempfile.mkdtemp(prefix="scorecard-")
        spark.sparkContext.setCheckpointDir(path)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(path)
    return path.rstrip("/")


def run_folder(spark: SparkSession, name: str) -> str:
    """A fresh folder under the shared folder for one run's tables."""
    return f"{shared_dir(spark)}/scorecard/{name}-{uuid.uuid4().hex[:12]}"


def bounded_broadcast(
    df: DataFrame, source: DataFrame | None = None, max_rows: int = BROADCAST_ROW_LIMIT
) -> DataFrame:
    """Broadcast ``df`` only after checking that it has at most ``max_rows`` rows.

    ``source`` is the stored table ``df`` is derived from by filters, projections and
    ``distinct`` (which never add rows); counting it reads Parquet metadata instead of running
    ``df``'s own plan. The check reads at most ``max_rows + 1`` rows. A larger table is
    returned unhinted, so the join falls back to a shuffle join instead of shipping it to
    every executor.
    """
    probe = df if source is None else source
    if _fits(probe, max_rows):
        return F.broadcast(df)
    return df


# (session, plan hash, limit) -> whether a stored table fits; lookups are checked once per session.
_FITS: dict[tuple[int, int, int], bool] = {}


def _fits(df: DataFrame, max_rows: int) -> bool:
    key = (id(df.sparkSession), df.semanticHash(), max_rows)
    if key not in _FITS:
        _FITS[key] = df.limit(max_rows + 1).count() <= max_rows
    return _FITS[key]


def broadcast_bounded(df: DataFrame, max_rows: int, limit: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Broadcast a derived table whose row count is bounded by construction.

    ``max_rows`` is the caller's proof of size -- for example, a table keyed by
    (period, indicator) has at most len(periods) x len(indicators) rows. Beyond ``limit``
    the table is left to the planner, which sizes it (and AQE re-sizes it at run time)
    before choosing a broadcast or a shuffle join.
    """
    return F.broadcast(df) if max_rows <= limit else df


@contextmanager
def open_partitions(spark: SparkSession, files: int = 32) -> Iterator[None]:
    """Lets each task of a partitioned write keep up to ``files`` files open at once.

    By default a task writes one partition after the other and sorts its rows for that, which
    spills when they exceed its memory. Rows of further partitions are still sorted.
    """
    name = "spark.sql.maxConcurrentOutputFileWriters"
    before = spark.conf.get(name, None)
    spark.conf.set(name, str(files))
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, before)


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder so that lost executors recompute
    from there rather than from the raw extract."""
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)

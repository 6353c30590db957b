"""Extract archives: the first CSV member of each ZIP file, decoded on the executors.

Spark's CSV reader does not open ZIP files, so the archives are listed by the ``binaryFile``
source (one row per archive) and decoded in ``mapInArrow``: each task unpacks its own
archives and streams the member in chunks, so no archive passes through the driver and work
grows with the number of files.
"""

from __future__ import annotations

import io
import zipfile
from collections.abc import Iterator, Sequence

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from scorecard.sources.files import EXTRACT_SCHEMA

CHUNK_ROWS = 50_000


def _member(names: Sequence[str], member: str | None) -> str | None:
    if member is not None:
        return member if member in names else None
    csvs = [n for n in names if n.lower().endswith(".csv")]
    return csvs[0] if csvs else None


def read_zipped_csv(
    spark: SparkSession,
    path: str,
    columns: Sequence[str] = tuple(EXTRACT_SCHEMA.fieldNames()),
    member: str | None = None,
) -> DataFrame:
    """Rows of the first CSV member (or ``member``) of every ``*.zip`` under ``path``.

    Columns are matched by header name: ``columns`` are returned as text, missing ones as
    NULL, extra ones ignored. An empty field is NULL. ``source_file`` names the archive.
    """
    cols = list(columns)
    schema = T.StructType([T.StructField(c, T.StringType()) for c in cols] + [T.StructField("source_file", T.StringType())])

    def text(chunk: pd.DataFrame, column: str) -> pa.Array:
        if column not in chunk.columns:
            return pa.nulls(len(chunk), pa.string())
        return pa.array(chunk[column], pa.string(), from_pandas=True)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file_path, content in zip(batch["path"], batch["content"]):
                with zipfile.ZipFile(io.BytesIO(content.as_py())) as archive:
                    name = _member(archive.namelist(), member)
                    if name is None:
                        continue
                    with archive.open(name) as handle:
                        reader = pd.read_csv(
                            handle, dtype=str, keep_default_na=False, na_values=[""], chunksize=CHUNK_ROWS
                        )
                        for chunk in reader:
                            source = pa.array([file_path.as_py()] * len(chunk), pa.string())
                            yield pa.RecordBatch.from_arrays([*(text(chunk, c) for c in cols), source], schema.names)

    archives = (
        spark.read.format("binaryFile").option("pathGlobFilter", "*.zip").option("recursiveFileLookup", True).load(path)
    )
    return archives.select("path", "content").mapInArrow(decode, schema)

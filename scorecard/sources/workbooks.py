"""Spreadsheet workbooks (``.xlsx``): one named sheet from many workbooks as one table.

A workbook is a ZIP of XML parts. Each task reads its own workbooks (``binaryFile`` source,
then ``mapInPandas``) with the standard library's ``zipfile`` and ``ElementTree``: the sheet
is found by name through the workbook's relationships, and cells are read from shared or
inline strings and numbers. The first row is the header. Workbooks may also lie in ZIP archives.
"""

from __future__ import annotations

import io
import posixpath
import re
import zipfile
from collections.abc import Iterator, Mapping, Sequence
from xml.etree import ElementTree

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

MAIN = "{http://schemas.openxmlformats.org/spreadsheetml/2006/main}"
REL = "{http://schemas.openxmlformats.org/officeDocument/2006/relationships}"
PKG_REL = "{http://schemas.openxmlformats.org/package/2006/relationships}"


def _column_index(ref: str) -> int:
    letters = re.match(r"[A-Z]+", ref).group(0)
    n = 0
    for ch in letters:
        n = n * 26 + (ord(ch) - 64)
    return n - 1


def _text(node) -> str:
    """Text of a cell; characters that XML can't keep, such as a carriage return, are written ``_x000D_``."""
    text = "".join(t.text or "" for t in node.iter(f"{MAIN}t"))
    return re.sub("_x([0-9A-Fa-f]{4})_", lambda m: chr(int(m[1], 16)), text) if "_x" in text else text


def sheet_rows(content: bytes, sheet: str) -> list[list[str | None]] | None:
    """All rows of ``sheet`` as lists of text (NULL for empty cells); None if absent."""
    with zipfile.ZipFile(io.BytesIO(content)) as book:
        wb = ElementTree.fromstring(book.read("xl/workbook.xml"))
        rid = None
        for s in wb.iter(f"{MAIN}sheet"):
            if s.get("name") == sheet:
                rid = s.get(f"{REL}id")
        if rid is None:
            return None
        rels = ElementTree.fromstring(book.read("xl/_rels/workbook.xml.rels"))
        target = next(r.get("Target") for r in rels.iter(f"{PKG_REL}Relationship") if r.get("Id") == rid)
        part = target.lstrip("/") if target.startswith("/") else posixpath.normpath(posixpath.join("xl", target))
        shared: list[str] = []
        if "xl/sharedStrings.xml" in book.namelist():
            sst = ElementTree.fromstring(book.read("xl/sharedStrings.xml"))
            shared = [_text(si) for si in sst.iter(f"{MAIN}si")]
        rows = []
        for row in ElementTree.fromstring(book.read(part)).iter(f"{MAIN}row"):
            values: dict[int, str | None] = {}
            for c in row.iter(f"{MAIN}c"):
                kind = c.get("t")
                v = c.find(f"{MAIN}v")
                if kind == "inlineStr":
                    value = _text(c.find(f"{MAIN}is"))
                elif kind == "s":
                    value = shared[int(v.text)] if v is not None else None
                else:
                    value = v.text if v is not None else None
                values[_column_index(c.get("r"))] = value
            width = max(values) + 1 if values else 0
            rows.append([values.get(i) for i in range(width)])
        return rows


def _workbooks(path: str, content: bytes) -> Iterator[tuple[str, bytes]]:
    """The workbooks of a file, which is one or an archive of them, one at a time."""
    if not path.lower().endswith(".zip"):
        yield path, content
        return
    with zipfile.ZipFile(io.BytesIO(content)) as archive:
        for name in archive.namelist():
            if name.lower().endswith(".xlsx"):
                yield f"{path}/{name}", archive.read(name)


def read_workbook_sheets(
    spark: SparkSession, path: str, sheet: str, columns: Sequence[str] | Mapping[int, str]
) -> DataFrame:
    """``sheet`` of every workbook under ``path``, also of those in ``*.zip`` archives, as one
    table of text columns. A list of ``columns`` is matched by header name; a mapping from
    positions (from 0) to names picks columns whose headers differ or repeat. Missing columns and
    cells are NULL, and empty text stays empty text. ``source_file`` names the workbook, after its
    archive if it has one. An archive is one task; one of its workbooks is decoded at a time."""
    by_position = {name: i for i, name in columns.items()} if isinstance(columns, Mapping) else None
    cols = list(by_position or columns)
    schema = T.StructType([T.StructField(c, T.StringType()) for c in cols] + [T.StructField("source_file", T.StringType())])

    def decode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            books = (book for file in zip(pdf["path"], pdf["content"]) for book in _workbooks(*file))
            for file_path, content in books:
                rows = sheet_rows(content, sheet)
                if not rows:
                    continue
                header = [h.strip() if isinstance(h, str) else h for h in rows[0]]
                pos = by_position or {h: i for i, h in enumerate(header) if h is not None}
                body = rows[1:]
                out = pd.DataFrame(
                    {c: [(r[pos[c]] if c in pos and pos[c] < len(r) else None) for r in body] for c in cols},
                    dtype=object,
                )
                out["source_file"] = file_path
                yield out

    books = (
        spark.read.format("binaryFile").option("pathGlobFilter", "*.{xlsx,zip}").option("recursiveFileLookup", True).load(path)
    )
    return books.select("path", "content").mapInPandas(decode, schema)

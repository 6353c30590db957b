"""Near-duplicate documents by SimHash, found with covering locality-sensitive hashing.

Each document gets a 64-bit fingerprint: bit by bit, the majority over the hashes of its word
shingles. Documents link if their fingerprints differ in at most ``radius`` bits. Structured
masks find every such pair: each of the 64 bits is given a non-zero vector of radius + 1 bits,
and each non-zero vector v makes one mask, of the bits whose vector has an odd product with v.
``radius`` differing bits span at most ``radius`` dimensions, so some v is orthogonal to all of
them, and under its mask the two fingerprints are equal.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scorecard.llm.components import connected_components
from scorecard.llm.tables import stored

#: Seed of the shingle hash.
SEED = 42
#: Hashes whose bits are counted at once.
CHUNK = 1 << 16
#: Buckets with more fingerprints than this are split by further masks.
BUCKET = 1024


def fingerprint(text: str | None, words: int) -> int:
    """The signed 64-bit fingerprint of one text; zero where it has no words."""
    found = (text or "").encode("utf-8", "replace").lower().split()  # ASCII letters and white space only
    if not found:
        return 0
    runs = zip(*(found[i:] for i in range(words))) if len(found) >= words else [found]
    hashes = np.fromiter((xxhash.xxh64_intdigest(b" ".join(run), SEED) for run in runs), np.uint64)
    ones = np.zeros(64, np.int64)
    for start in range(0, len(hashes), CHUNK):
        part = hashes[start : start + CHUNK].astype(">u8").view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1).sum(axis=0, dtype=np.int64)
    return int(np.packbits(ones * 2 > len(hashes)).view(">i8")[0])


def add_fingerprints(docs: DataFrame, words: int = 3, text: str = "text", into: str = "fingerprint") -> DataFrame:
    @F.pandas_udf("long")
    def of(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(t, words) for t in texts], dtype="int64")

    return docs.withColumn(into, of(F.col(text)))


def covering_masks(radius: int, bits: int = (1 << 64) - 1) -> list[int]:
    """Masks over the set bits of ``bits``; any ``radius`` of these are left out by some mask."""
    vectors = 2 ** (radius + 1) - 1
    places = [i for i in range(64) if bits >> i & 1]
    return [
        sum(1 << i for n, i in enumerate(places) if (v & (1 + n % vectors)).bit_count() % 2)
        for v in range(1, vectors + 1)
    ]


def _signed(x: int) -> int:
    return x - (1 << 64) if x >> 63 else x


def _tables(masks: list[int], value: Column) -> Column:
    return F.array(
        *[F.struct(F.lit(_signed(m)).alias("mask"), value.bitwiseAND(F.lit(_signed(m))).alias("key")) for m in masks]
    )


def _links_within(radius: int):
    """Links inside each bucket of a partition sorted by bucket, as few as connect what is linked."""

    def links(values: np.ndarray) -> Iterator[tuple[int, int]]:
        near = np.bitwise_count(values[:, None] ^ values[None, :]) <= radius
        left = np.ones(len(values), bool)
        while left.any():
            front = [int(np.argmax(left))]
            left[front[0]] = False
            while front:
                at = front.pop()
                found = np.flatnonzero(near[at] & left)
                left[found] = False
                front.extend(found.tolist())
                yield from ((int(values[at]), int(values[to])) for to in found)

    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pairs = []
            for bucket in batch.column("values"):
                pairs += links(np.asarray(bucket.values))
            a, b = zip(*pairs) if pairs else ((), ())
            yield pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], ["a", "b"])

    return of


def near_links(values: DataFrame, radius: int = 3) -> DataFrame:
    """Links ``a``, ``b`` that connect all of the distinct 64-bit ``value`` within ``radius`` bits.

    Not every close pair gets a row of its own, but closely linked values are always connected.
    A bucket of over ``BUCKET`` values is dealt out again, by masks over the bits that its own
    mask left open. Each time about half of the open bits become fixed, so buckets end up below
    any size, and no pair is lost: values in one bucket differ only in its open bits.
    """
    every = (1 << 64) - 1
    masks = {_signed(m): m for m in covering_masks(radius)}
    rows = values.select("value", F.explode(_tables(list(masks.values()), F.col("value"))).alias("t"))
    found = None
    while True:
        sizes = rows.groupBy("t").count().where("count > 1")
        small = rows.join(sizes.where(F.col("count") <= BUCKET), "t", "left_semi")
        links = (
            small.groupBy("t")
            .agg(F.collect_list("value").alias("values"))
            .select("values")
            .mapInArrow(_links_within(radius), "a long, b long")
        )
        found = links if found is None else found.union(links)
        large = stored(rows.join(sizes.where(F.col("count") > BUCKET), "t", "left_semi"), "buckets")
        left = [r.mask for r in large.select("t.mask").distinct().collect()]  # one row for each mask
        if not left:
            return found.distinct()
        finer, deal = {}, None
        for mask in left:
            more = [masks[mask] | m for m in covering_masks(radius, every & ~masks[mask])]
            finer |= {_signed(m): m for m in more}
            here = F.col("t.mask") == mask
            table = _tables(more, F.col("value"))
            deal = F.when(here, table) if deal is None else deal.when(here, table)
        masks = finer
        rows = large.select("value", F.explode(deal).alias("t")).distinct()


def near_duplicates(docs: DataFrame, words: int = 3, radius: int = 3) -> DataFrame:
    """The ``doc_id``, ``fingerprint`` (signed 64-bit) and ``component_id`` of each document.

    ``component_id`` is the smallest ``doc_id`` among the documents that can be reached over
    links of at most ``radius`` differing bits. Texts without words, null and empty ones
    included, have fingerprint zero and link like any other. A document without ``doc_id`` is
    reached and links others; the component is null if none of its documents has an id.
    Repeated rows stay, and an empty table gives an empty result.
    """
    prints = stored(add_fingerprints(docs.select("doc_id", "text"), words).drop("text"), "fingerprints")
    smallest = prints.groupBy(F.col("fingerprint").alias("value")).agg(F.min("doc_id").alias("least"))
    roots = connected_components(near_links(smallest.select("value"), radius))
    # Only fingerprints with neighbours have a root; all others are components of their own.
    rooted = smallest.join(roots.withColumnRenamed("node", "value"), "value", "left").withColumn(
        "root", F.coalesce("root", "value")
    )
    named = rooted.groupBy("root").agg(F.min("least").alias("component_id"))
    members = rooted.join(named, "root").select(F.col("value").alias("fingerprint"), "component_id")
    return prints.join(members, "fingerprint").select("doc_id", "fingerprint", "component_id")


def keep_one(docs: DataFrame, words: int = 3, radius: int = 3) -> DataFrame:
    """``docs`` with only the document of the smallest ``doc_id`` left of each component.

    Rows without ``doc_id`` can't be told from their copies and stay.
    """
    doubles = near_duplicates(docs, words, radius).where("doc_id > component_id").select("doc_id")
    return docs.join(doubles, "doc_id", "left_anti")

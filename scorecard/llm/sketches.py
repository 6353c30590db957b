"""Document fingerprints that estimate how much of one text is in another.

A sketch has every hash of a five-word shingle in a fixed fraction of all hashes, whatever the
length of the text. The union of two sketches is thus the sketch of both texts: sketches can be
merged, and a short text can be compared with a very long one.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Words of a shingle, and one in how many hashes is kept.
WORDS, ONE_IN = 5, 2
#: Hashes below it are kept; they are signed.
THRESHOLD = -(1 << 63) + (1 << 64) // ONE_IN
#: Ranges of ids in which documents find the one that follows: so many at least, and of so many rows.
RANGES, RANGE_ROWS = 512, 1 << 16


def add_sketch(docs: DataFrame, text: str, into: str) -> DataFrame:
    """Add the kept hashes of each text in ascending order; null and wordless texts have none."""
    words = F.filter(F.split(F.lower(F.coalesce(text, F.lit(""))), r"[\x20\x09-\x0D]+"), lambda w: w != "")
    starts = F.sequence(F.lit(0), F.greatest(F.size("_words") - WORDS, F.lit(0)))
    # Missing words at the end of a short text are null, which the hash passes over.
    hashes = F.transform(starts, lambda i: F.xxhash64(*[F.get("_words", i + n) for n in range(WORDS)]))
    # Each step is a column of its own, so that it is computed once for each text.
    return (
        docs.withColumn("_words", words)
        .withColumn("_hashes", F.when(F.size("_words") > 0, hashes).otherwise(F.array().cast("array<bigint>")))
        .withColumn(into, F.array_sort(F.array_distinct(F.filter("_hashes", lambda h: h < THRESHOLD))))
        .drop("_words", "_hashes")
    )


def containment(one: Column, other: Column) -> Column:
    """The estimated share of the first text's shingles that the other has, from 0 to 1.

    Equal sketches are alike, those of two texts without words included. A text of a few words
    may have no hash that is kept; it then shares nothing with texts of other sketches.
    """
    shared = F.size(F.array_intersect(one, other)) / F.size(one)
    return F.when(one == other, 1.0).when(F.size(one) == 0, 0.0).otherwise(shared)


def as_text(s: Column) -> Column:
    """A sketch as hexadecimal numbers, joined by spaces."""
    return F.array_join(F.transform(s, lambda h: F.lower(F.hex(h))), " ")


def with_next(docs: DataFrame, columns: list[str], id_: str = "doc_id") -> DataFrame:
    """Add ``next_<column>`` of the document with the next higher id; the last is followed by the first.

    Ids are cut into ranges at ids that documents have. The document at a cut is also sent to the
    range before, where it follows the last one, so no range needs another. Rows of one id follow
    each other in the order of ``columns``. Rows without an id have no next document: nulls.
    """
    ranges = max(RANGES, docs.select(id_).count() // RANGE_ROWS)
    shares = [i / ranges for i in range(1, ranges)]
    found = docs.agg(F.min(id_).alias("least"), F.percentile_approx(id_, shares, 10 * ranges).alias("cuts")).first()
    cuts = sorted({found["least"], *(found["cuts"] or [])} - {None})
    # Cuts are looked up in two steps, first among the heads of blocks, then within one block.
    width = math.isqrt(len(cuts)) + 1
    blocks = [cuts[i : i + width] for i in range(0, len(cuts), width)]

    def up_to_id(cuts: Column) -> Column:
        return F.size(F.filter(cuts, lambda c: c <= F.col(id_)))

    block = up_to_id(F.from_json(F.lit(str([b[0] for b in blocks])), "array<bigint>")) - 1
    near = F.get(F.from_json(F.lit(str(blocks)), "array<array<bigint>>"), block)
    own = block * width + up_to_id(near)
    before = F.when(own > 1, own - 1).otherwise(len(cuts))
    places = F.when(F.array_contains(near, F.col(id_)), F.array(own, -before)).otherwise(F.array(own))
    # Rows without an id are spread over ranges of their own.
    alone = F.array((F.pmod(F.xxhash64(*columns), F.lit(ranges)) + len(cuts) + 1).cast("int"))
    order = Window.partitionBy("_range").orderBy("_guest", id_, *columns)
    following = [F.when(F.col(id_).isNotNull(), F.lead(c).over(order)).alias(f"next_{c}") for c in columns]
    return (
        docs.withColumn("_place", F.explode(F.when(F.col(id_).isNull(), alone).otherwise(places)))
        .withColumn("_range", F.abs("_place"))
        .withColumn("_guest", F.col("_place") < 0)
        .select("*", *following)
        .where("not _guest")
        .drop("_place", "_range", "_guest")
    )


def replace_end(text: Column, other: Column) -> Column:
    """``text`` with its last quarter replaced by as much of the start of ``other``, or all of it."""
    size = F.length(text)
    end = F.floor(size / 4).cast("int")
    return F.concat(F.substring(text, F.lit(1), size - end), F.substring(F.coalesce(other, F.lit("")), F.lit(1), end))

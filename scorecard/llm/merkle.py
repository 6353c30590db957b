"""A Merkle manifest of a dataset: one digest for each row, each group of rows and the whole.

Rows of a group are the leaves of a tree in which up to 16 nodes share a parent; the roots of all
groups are the leaves of one more tree. A tree is built in blocks of 4,096 leaves, each by one
task; the roots of its blocks are the leaves of the next round, until one is left. A block is kept
in van Emde Boas layout: cut at half height, its top part comes first and then the parts below it,
each laid out alike. Places in it follow from the level and the number of a node alone, so nothing
points from node to node, and a path from a leaf to the root stays within few small parts.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from scorecard.llm.tables import stored

#: Nodes that share a parent, as a power of two, and levels above the leaves of a block.
BITS, HEIGHT = 4, 3
FAN, BLOCK = 1 << BITS, 1 << BITS * HEIGHT

PROOF = "array<struct<place: int, siblings: string>>"


def digest(columns: list[Column]) -> Column:
    """The digest of a row: ``-`` for null, else the number of UTF-8 bytes, ``:`` and the value."""
    values = [c.cast("string") for c in columns]
    return F.sha2(
        F.concat(*[F.coalesce(F.concat(F.octet_length(v).cast("string"), F.lit(":"), v), F.lit("-")) for v in values]).cast("binary"), 256
    )


def _nodes(levels: int) -> int:
    return ((1 << BITS * levels) - 1) // (FAN - 1)


def address(level: int, number: np.ndarray, levels: int) -> np.ndarray:
    """Where the nodes of a ``level`` (0 for the root) stand among those of a tree with ``levels``."""
    if levels == 1:
        return number
    top = levels // 2
    if level < top:
        return address(level, number, top)
    part, within = np.divmod(number, 1 << BITS * (level - top))
    return _nodes(top) + part * _nodes(levels - top) + address(level - top, within, levels - top)


def _height(size: int) -> int:
    """Levels above the leaves in a block of a tree with ``size`` leaves."""
    return min(HEIGHT, -(-(size - 1).bit_length() // BITS))


def _text(nodes: np.ndarray, level: int, count: int, levels: int) -> str:
    """The digests of the first nodes of a level as text."""
    return nodes[address(level, np.arange(count), levels)].tobytes().hex()


def _built(group: pa.Table) -> pa.Table:
    """One block from its leaves."""
    group = group.sort_by("at")
    count, size = len(group), group["size"][0].as_py()
    levels = _height(size) + 1
    nodes = np.zeros((_nodes(levels), 32), np.uint8)
    leaves = np.frombuffer(bytes.fromhex("".join(group["digest"].to_pylist())), np.uint8).reshape(-1, 32)
    nodes[address(levels - 1, np.arange(count), levels)] = leaves
    for level in range(levels - 1, 0, -1):
        text = _text(nodes, level, count, levels).encode()
        count = -(-count // FAN)
        above = b"".join(sha256(text[i : i + 64 * FAN]).digest() for i in range(0, len(text), 64 * FAN))
        nodes[address(level - 1, np.arange(count), levels)] = np.frombuffer(above, np.uint8).reshape(-1, 32)
    columns = [group["tree"][:1], group["size"][:1], group["block"][:1], [len(group)], [nodes.tobytes()], [nodes[0].tobytes().hex()]]
    return pa.table(columns, names=["tree", "size", "block", "count", "nodes", "root"])


def _numbered(rows: DataFrame, order: list[str]) -> DataFrame:
    """Add the place ``at`` of each row in its ``tree``, by ``order`` from 0 on, and its ``size``.

    Rows are sorted over all tasks and numbered in each; a row for each task and tree then tells
    how many rows of the tree are in the tasks before.
    """
    rows = rows.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order)
    rows = stored(rows.withColumn("_at", F.monotonically_increasing_id()), "ordered").withColumn("_task", F.shiftright("_at", 33))
    tree = Window.partitionBy("tree")
    runs = (
        rows.groupBy("tree", "_task")
        .agg(F.min("_at").alias("_first"), F.count("*").alias("_n"))
        .withColumn("_before", F.sum("_n").over(tree.orderBy("_task")) - F.col("_n"))
        .withColumn("size", F.sum("_n").over(tree))
    )
    numbered = rows.join(runs, ["tree", "_task"]).withColumn("at", F.col("_at") - F.col("_first") + F.col("_before"))
    return numbered.drop("_at", "_task", "_first", "_n", "_before")


def _rounds(leaves: DataFrame, name: str) -> list[DataFrame]:
    """The blocks of each round, from the leaves up; a tree ends with the round in which it has one block."""
    nodes, rounds = leaves.select("tree", "size", "at", "digest"), []
    while True:
        blocks = nodes.withColumn("block", F.shiftright("at", BITS * HEIGHT)).groupBy("tree", "block")
        out = "tree string, size long, block long, count long, nodes binary, root string"
        rounds.append(stored(blocks.applyInArrow(_built, out), name))
        nodes = rounds[-1].where(F.col("size") > BLOCK)
        if nodes.isEmpty():
            return rounds
        nodes = nodes.select("tree", F.ceil(F.col("size") / BLOCK).alias("size"), F.col("block").alias("at"), F.col("root").alias("digest"))


def _roots(rounds: list[DataFrame]) -> DataFrame:
    """The ``root`` of each ``tree``."""
    return reduce(DataFrame.unionByName, [r.where(F.col("size") <= BLOCK).select("tree", "root") for r in rounds])


def _with_proofs(wanted: DataFrame, blocks: DataFrame) -> DataFrame:
    """Add the ``proof`` of each wanted leaf: its siblings on each level of its block, then those ``above`` the block.

    ``wanted`` has ``tree`` and ``at``; each block its own ``above``.
    """
    names = [c for c in wanted.columns if c not in ("tree", "at")]
    kinds = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in wanted.schema if f.name in names)

    def of(rows: pa.Table, block: pa.Table) -> pa.Table:
        if not len(rows):
            return pa.table([pa.array([], f.type) for f in rows.schema if f.name != "block"] + [pa.array([], proof)], [*order, "proof"])
        count, levels = block["count"][0].as_py(), _height(block["size"][0].as_py()) + 1
        nodes = np.frombuffer(block["nodes"][0].as_py(), np.uint8).reshape(-1, 32)
        number, siblings, places, picked = rows["at"].to_numpy() % BLOCK, [], [], []
        for level in range(levels - 1, 0, -1):
            text = _text(nodes, level, count, levels)
            picked.append(len(siblings) + number)
            for i in range(count):
                run, own = 64 * FAN * (i // FAN), 64 * i
                siblings.append(text[run:own] + text[own + 64 : run + 64 * FAN])
                places.append(i % FAN)
            count, number = -(-count // FAN), number // FAN
        for step in block["above"][0].as_py():
            picked.append(np.full(len(rows), len(siblings)))
            siblings.append(step["siblings"])
            places.append(step["place"])
        flat = np.stack(picked, axis=1).ravel() if picked else np.zeros(0, np.int64)
        steps = pa.StructArray.from_arrays([pa.array(places, pa.int32()), pa.array(siblings, pa.string())], ["place", "siblings"])
        ends = pa.array(np.arange(len(rows) + 1) * len(picked), pa.int32())
        return pa.table([*(rows[c] for c in order), pa.ListArray.from_arrays(ends, steps.take(pa.array(flat)))], [*order, "proof"])

    order = ["tree", "at", *names]
    proof = pa.list_(pa.struct([("place", pa.int32()), ("siblings", pa.string())]))
    wanted = wanted.select(*order, F.shiftright("at", BITS * HEIGHT).alias("block"))
    out = f"tree string, at long, {kinds + ', ' if kinds else ''}proof {PROOF}"
    return wanted.groupBy("tree", "block").cogroup(blocks.groupBy("tree", "block")).applyInArrow(of, out)


def _proofs(wanted: DataFrame, rounds: list[DataFrame], above: DataFrame) -> DataFrame:
    """Add the ``proof`` of each wanted leaf of a forest whose roots have the proofs ``above`` (``tree``, ``above``)."""
    known = None
    for i in range(len(rounds) - 1, -1, -1):
        last = rounds[i].where(F.col("size") <= BLOCK).join(above, "tree")
        blocks = last if known is None else last.unionByName(rounds[i].where(F.col("size") > BLOCK).join(known, ["tree", "block"]))
        if not i:
            return _with_proofs(wanted, blocks)
        nodes = rounds[i - 1].where(F.col("size") > BLOCK).select("tree", F.col("block").alias("at"))
        known = stored(_with_proofs(nodes, blocks), "proofs").select("tree", F.col("at").alias("block"), F.col("proof").alias("above"))


@dataclass
class Manifest:
    """Leaves with their digests, the blocks of each tree, and the digest of everything."""

    leaves: DataFrame
    groups: list[DataFrame]
    top: list[DataFrame]
    subroots: DataFrame
    root: str | None

    def proofs(self) -> DataFrame:
        """Each leaf with its ``subroot``, the ``root`` and its ``proof``.

        The proof has, from the leaf to the root, the siblings' digests and the place among them.
        """
        start = self.leaves.sparkSession.createDataFrame([("", [])], f"tree string, above {PROOF}")
        roots = self.subroots.select("group", "root", F.lit("").alias("tree"), "at")
        above = stored(_proofs(roots, self.top, start), "proofs")
        wanted = self.leaves.drop("size")
        found = _proofs(wanted, self.groups, above.select(F.col("group").alias("tree"), F.col("proof").alias("above")))
        subroots = above.select(F.col("group").alias("tree"), F.col("root").alias("subroot"))
        return found.join(subroots, "tree").withColumn("root", F.lit(self.root)).drop("tree", "at")


def manifest(rows: DataFrame, group: str, order: str) -> Manifest:
    """Build the trees over ``rows``, which have the ``digest`` of each row.

    Leaves are in the ``order`` of a column, nulls first; equal ones by their digests, so repeated
    rows are leaves of their own. Groups are in the order of their bytes, null first. An empty
    table has the root null. Other columns go along with the leaves.
    """
    # A character before each name tells null from empty text, and keeps the order.
    tree = F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit(""))
    leaves = _numbered(rows.withColumn("tree", tree), [order, "digest"])
    groups = _rounds(leaves, "blocks")
    subroots = _numbered(_roots(groups).select(F.lit("").alias("tree"), F.col("tree").alias("group"), "root"), ["group"])
    top = _rounds(subroots.withColumnRenamed("root", "digest"), "top")
    root = _roots(top).first()
    return Manifest(leaves, groups, top, subroots, root and root["root"])


def folded(digest: Column, proof: Column) -> Column:
    """The root that follows from the digest of a leaf and its proof."""
    width = F.lit(64)

    def parent(node: Column, step: Column) -> Column:
        before = step["place"] * width
        run = F.concat(F.substring(step["siblings"], F.lit(1), before), node, F.substring(step["siblings"], before + 1, F.lit(64 * FAN)))
        return F.sha2(run.cast("binary"), 256)

    return F.aggregate(proof, digest, parent)

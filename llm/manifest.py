"""A Merkle manifest of a table: one digest that vouches for every row, and a short proof per row.

Rows are the leaves of one tree per group; the groups' roots are the leaves of a last tree.
Nodes are hashed in runs of eight. A task builds four levels over an aligned block of 4,096
nodes, then the blocks' tops are the nodes of the next pass, so a tree of any size takes a
few passes and no task sees more than one block at a time.

Trees are persistent: a changed leaf never alters a node. It makes a version of the tree that
copies only the leaf's ancestors, first within its block and then along the block's own path
to the root, and shares all other nodes with the original.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickwork.sources.sinks import materialize
from llm.tables import read

FANOUT = 8
#: Levels that a task builds over one block.
LEVELS = 4
BLOCK = FANOUT ** LEVELS
#: Characters of a digest in hex.
DIGEST = 64

_PATH = "slots array<int>, siblings array<string>, subroot string, root string"


def row_digest(columns: list[Column]) -> Column:
    """SHA-256 of a row: each value as its UTF-8 length, a colon and the value, or ``-`` for null."""
    values = [c.cast("string") for c in columns]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(v).cast("string"), F.lit(":"), v), F.lit("-")) for v in values)), 256)


def _hash(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def block_levels(digests: list[str], size: int) -> list[list[str]]:
    """The nodes of a block level by level; ``size`` is the number of nodes in the whole tree's lowest level."""
    levels = [digests]
    while size > 1 and len(levels) <= LEVELS:
        below = levels[-1]
        levels.append([_hash("".join(below[i:i + FANOUT])) for i in range(0, len(below), FANOUT)])
        size = -(-size // FANOUT)
    return levels


def block_path(levels: list[list[str]], place: int) -> tuple[list[int], list[str]]:
    """For each level below a block's top: a node's slot in its run, and the run's other digests joined."""
    slots, siblings = [], []
    for level in levels[:-1]:
        run, slot = place - place % FANOUT, place % FANOUT
        slots.append(slot)
        siblings.append("".join(level[run:place] + level[place + 1:run + FANOUT]))
        place //= FANOUT
    return slots, siblings


def copied_path(leaf: str, slots: list[int], siblings: list[str]) -> list[str]:
    """The nodes of the version that ``leaf`` makes, from the leaf to the root; all others are shared."""
    nodes = [leaf]
    for slot, others in zip(slots, siblings):
        nodes.append(_hash(others[:slot * DIGEST] + nodes[-1] + others[slot * DIGEST:]))
    return nodes


def folded(leaf: Column, slots: Column, siblings: Column) -> Column:
    """The root that a leaf and its proof lead to; the row is intact if that is the known root."""
    def parent(node: Column, step: Column) -> Column:
        before = step["slots"] * DIGEST
        others = step["siblings"]
        return F.sha2(F.concat(F.substring(others, F.lit(1), before), node, F.substring(others, before + 1, F.length(others))), 256)

    return F.aggregate(F.arrays_zip(slots.alias("slots"), siblings.alias("siblings")), leaf, parent)


def numbered(rows: DataFrame, order: list[str]) -> DataFrame:
    """Adds each row's ``position`` in its ``tree`` by ``order``, from 0, and the tree's ``size``.

    Rows are range-partitioned, numbered within each task, and shifted by the number of the
    tree's rows in earlier tasks. Equal rows are told apart by their place in the input, so
    they too spread over tasks.
    """
    rows = materialize(rows.withColumn("_place", F.monotonically_increasing_id()), "leaves")
    keys = ["tree", *order, "_place"]
    rows = materialize(rows.repartitionByRange(*keys).sortWithinPartitions(*keys).drop("_place")
                       .withColumn("_n", F.monotonically_increasing_id()), "ordered_leaves")
    rows = rows.withColumn("_part", F.shiftright("_n", 33))
    runs = rows.groupBy("tree", "_part").agg(F.min("_n").alias("_first"), F.count("*").alias("_rows"))
    tree = Window.partitionBy("tree")
    before = F.coalesce(F.sum("_rows").over(tree.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    runs = runs.select("tree", "_part", (before - F.col("_first")).alias("_shift"), F.sum("_rows").over(tree).alias("size"))
    return rows.join(runs, ["tree", "_part"]).withColumn("position", F.col("_n") + F.col("_shift")).drop("_n", "_part", "_shift")


def _tops(nodes: DataFrame) -> DataFrame:
    """The top node of every block, as the nodes of the next pass."""
    def top(table: pa.Table) -> pa.Table:
        table = table.sort_by("position")
        size = table["size"][0].as_py()
        levels = block_levels(table["digest"].to_pylist(), size)
        for _ in levels[1:]:
            size = -(-size // FANOUT)
        return pa.table({"tree": table["tree"][:1], "position": [table["position"][0].as_py() // BLOCK], "size": [size], "digest": levels[-1]})

    return nodes.select("tree", "position", "size", "digest", _block()).groupBy("tree", "block") \
        .applyInArrow(top, "tree string, position long, size long, digest string")


def _block() -> Column:
    return F.floor(F.col("position") / BLOCK).alias("block")


def _with_paths(nodes: DataFrame, above: DataFrame, extra: str = "") -> DataFrame:
    """Joins each block's nodes with the path of the block's top, and adds every node's own path.

    Nodes with a ``changed`` digest also get the nodes of their version.
    """
    names = [c.split()[0] for c in extra.split(", ") if c]

    def paths(table: pa.Table, up: pa.Table) -> pa.Table:
        table, up = table.sort_by("position"), up.to_pylist()[0]
        levels = block_levels(table["digest"].to_pylist(), table["size"][0].as_py())
        found = [block_path(levels, i) for i in range(table.num_rows)]
        slots, siblings = [s + up["slots"] for s, _ in found], [s + up["siblings"] for _, s in found]
        columns = {c: table[c] for c in ["tree", "position", *names]} | {
            "slots": pa.array(slots, pa.list_(pa.int32())), "siblings": pa.array(siblings, pa.list_(pa.string())),
            "subroot": [up["subroot"]] * len(found), "root": [up["root"]] * len(found)}
        if names:
            versions = [leaf and copied_path(leaf, *path) for leaf, *path in zip(table["changed"].to_pylist(), slots, siblings)]
            columns["version"] = pa.array(versions, pa.list_(pa.string()))
        return pa.table(columns)

    schema = ", ".join(filter(None, ["tree string, position long", extra, _PATH, "version array<string>" if extra else ""]))
    nodes = nodes.select("tree", "position", "size", "digest", *(c for c in names if c != "digest"), _block())
    return nodes.groupBy("tree", "block").cogroup(above.withColumnRenamed("position", "block").groupBy("tree", "block")) \
        .applyInArrow(paths, schema)


def _all_paths(nodes: DataFrame, summit: Callable[[DataFrame], DataFrame], extra: str = "") -> DataFrame:
    """Every node's path to its tree's root, continued by the path that ``summit`` gives for each root."""
    passes = [nodes]
    while len(passes) == 1 or not passes[-1].where("size > 1").isEmpty():
        passes.append(materialize(_tops(passes[-1]), "block_tops"))
    above = summit(passes.pop())
    while len(passes) > 1:
        above = materialize(_with_paths(passes.pop(), above), "block_paths")
    return _with_paths(nodes, above, extra)


def _joined_roots(subroots: DataFrame) -> DataFrame:
    """The paths of all groups' roots in the tree above them."""
    nothing = [F.array().cast("array<int>").alias("slots"), F.array().cast("array<string>").alias("siblings")]
    nodes = numbered(subroots.select(F.lit("").alias("tree"), F.col("tree").alias("group"), "digest"), ["group"])
    found = _all_paths(nodes.withColumn("changed", F.lit(None).cast("string")), lambda top: top.select(
        "tree", "position", *nothing, F.lit("").alias("subroot"), F.col("digest").alias("root")), "group string, digest string, changed string")
    return materialize(found.select(F.col("group").alias("tree"), F.lit(0).cast("long").alias("position"), "slots", "siblings",
                                    F.col("digest").alias("subroot"), "root"), "subroots")


def manifest(leaves: DataFrame) -> DataFrame:
    """Proofs for ``leaves(group, doc_id, leaf, changed)``: digests of rows, and of their changed form or null.

    Returns (doc_id, leaf, subroot, root, slots, siblings, version). ``slots`` and ``siblings``
    are the proof: per level, the place of the row's node in its run and the run's other
    digests. ``version`` holds the nodes that a changed leaf copies, the last being its root.
    Groups ascend bytewise with null first, rows by doc_id with null first and then by digest.
    An empty table has no proofs.
    """
    tree = F.coalesce(F.concat(F.lit("="), F.col("group").cast("string")), F.lit("")).alias("tree")
    nodes = numbered(leaves.select(tree, "doc_id", F.col("leaf").alias("digest"), "changed"), ["doc_id", "digest"])
    return _all_paths(nodes, _joined_roots, "doc_id long, digest string, changed string") \
        .select("doc_id", F.col("digest").alias("leaf"), "subroot", "root", "slots", "siblings", "version")


def documents_manifest(spark: SparkSession, root: str) -> DataFrame:
    """Proves every row of ``documents``, and shows that rows whose text lost its capitals fail the proof.

    Texts are lower-cased (A-Z only) where 3 divides the CRC-32 of doc_id; the others are checked as they are.
    """
    columns = ["doc_id", "source", "lang", "n_chars", "text"]
    lowered = F.translate("text", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    tampered = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 0
    leaves = read(spark, root, "documents", *columns).select(
        F.col("lang").alias("group"), F.col("doc_id").cast("long"), row_digest([F.col(c) for c in columns]).alias("leaf"),
        F.when(tampered, row_digest([*(F.col(c) for c in columns[:-1]), lowered])).alias("changed"))
    proof = F.sha2(F.array_join("siblings", ""), 256)
    found = F.coalesce(F.element_at("version", -1), folded(F.col("leaf"), F.col("slots"), F.col("siblings")))
    return manifest(leaves).select("doc_id", "leaf", "subroot", "root", proof.alias("proof_sha256"), found.alias("folded_root")) \
        .withColumn("verified", F.col("folded_root") == F.col("root"))

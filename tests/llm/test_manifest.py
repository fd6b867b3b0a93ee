"""Merkle manifest: proofs and versions equal trees that are built in plain Python."""

from __future__ import annotations

import hashlib

from pyspark.sql import functions as F

from llm.manifest import folded, manifest, row_digest


def _hash(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def _levels(digests: list[str]) -> list[list[str]]:
    levels = [digests]
    while len(levels[-1]) > 1:
        levels.append([_hash("".join(levels[-1][i:i + 8])) for i in range(0, len(levels[-1]), 8)])
    return levels


def _path(levels: list[list[str]], place: int) -> list[tuple[int, str]]:
    steps = []
    for level in levels[:-1]:
        run = place - place % 8
        steps.append((place % 8, "".join(level[run:place] + level[place + 1:run + 8])))
        place //= 8
    return steps


def _expected(rows: list[tuple]) -> list[tuple]:
    """(doc_id, leaf, subroot, root, slots, siblings, root of the version) of (group, doc_id, leaf, changed) rows."""
    groups: dict = {}
    for row in rows:
        groups.setdefault(row[0], []).append(row)
    order = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    trees = {}
    for group in order:
        groups[group].sort(key=lambda r: (r[1] is not None, r[1] or 0, r[2]))
        trees[group] = _levels([r[2] for r in groups[group]])
    top = _levels([trees[g][-1][0] for g in order])
    found = []
    for i, group in enumerate(order):
        for j, (_, doc_id, leaf, changed) in enumerate(groups[group]):
            steps, node = _path(trees[group], j) + _path(top, i), changed
            for slot, others in steps if changed else []:
                node = _hash(others[:slot * 64] + node + others[slot * 64:])
            found.append((doc_id, leaf, trees[group][-1][0], top[-1][0], [s for s, _ in steps], [o for _, o in steps], node))
    return found


def _check(spark, rows: list[tuple]) -> None:
    leaves = spark.createDataFrame(rows, "group string, doc_id long, leaf string, changed string").repartition(5)
    proofs = manifest(leaves).withColumn("refolded", folded(F.coalesce(F.element_at("version", 1), "leaf"), F.col("slots"), F.col("siblings")))
    got = proofs.collect()
    assert all(r.refolded == (r.version[-1] if r.version else r.root) for r in got)
    key = lambda row: (row[0] is not None, row[0] or 0, str(row))
    assert sorted(((r.doc_id, r.leaf, r.subroot, r.root, r.slots, r.siblings, r.version and r.version[-1]) for r in got), key=key) \
        == sorted(_expected(rows), key=key)


def test_groups_of_every_shape(spark):
    rows = []
    for group, n in [(None, 1), ("", 2), ("a", 8), ("b", 9), ("é", 65), ("Z", 17), ("z", 3), ("y", 1), ("x", 1), ("w", 1)]:
        rows += [(group, i, _hash(f"{group}{i}"), _hash(f"changed{i}") if i % 3 == 0 else None) for i in range(n)]
    same = [("b", 4, _hash("same"), None)] * 5 + [("b", None, _hash("no id"), _hash("no id")), ("b", None, _hash("nor this"), None)]
    _check(spark, rows + same)


def test_a_tree_larger_than_a_block(spark):
    _check(spark, [("g", i, _hash(str(i)), _hash(f"changed{i}") if i % 500 == 0 else None) for i in range(4200)])


def test_a_single_row_and_no_rows(spark):
    _check(spark, [(None, None, _hash("only"), _hash("changed"))])
    leaves = spark.createDataFrame([], "group string, doc_id long, leaf string, changed string")
    assert manifest(leaves).count() == 0


def test_row_digests_tell_null_from_empty(spark):
    rows = spark.createDataFrame([(1, "é"), (1, ""), (1, None)], "a long, b string")
    assert [r[0] for r in rows.select(row_digest([F.col("a"), F.col("b")])).collect()] == [_hash("1:12:é"), _hash("1:10:"), _hash("1:1-")]

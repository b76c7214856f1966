"""A Merkle manifest of a dataset, with proofs for many rows at once.

Rows are leaves: digests of their values. The leaves of a branch (a language, a source) form a tree in
their order, and the roots of all branches form the tree above them. Two neighbours have the
digest of their joined digests as parent; a node without a neighbour is digested alone. Whoever
keeps the root can check any row with its proof.

Proofs are made for blocks of leaves. A block lists the fewest nodes that its own leaves can't derive,
all of these are fetched in one join, and the block then derives the nodes that its leaves share
and writes out the proof of each leaf.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, functions as F, types as T

from strata.operators.sinks import write_new

#: A task handles 2 to this power leaves at once, or as many nodes of one level.
BLOCK_LEVELS = 12

#: The branch that holds the roots of all others. Names of the others start with ``-`` or ``=``.
TOP = ""


class Manifest(NamedTuple):
    """The written trees: leaves with their places, and all nodes by ``branch``, ``level`` and ``place``."""

    leaves: DataFrame
    nodes: DataFrame
    block_levels: int


def leaf_digest(*columns: str | Column) -> Column:
    """SHA-256 of a row's values: each its length in bytes, a colon and its text, or ``-`` for null."""
    texts = [(F.col(c) if isinstance(c, str) else c).cast("string") for c in columns]
    framed = (F.concat(F.octet_length(t).cast("string"), F.lit(":"), t) for t in texts)
    return F.sha2(F.concat(*(F.coalesce(t, F.lit("-")) for t in framed)), 256)


def branch_name(column: str) -> Column:
    """The branch of a row by a column's value. Names sort like the values, null first."""
    return F.coalesce(F.concat(F.lit("="), F.col(column).cast("string")), F.lit("-"))


def _stored(table: DataFrame, path: str) -> DataFrame:
    write_new(table, path)
    return table.sparkSession.read.parquet(path)


def _block(levels: int) -> Column:
    return F.shiftright("place", levels).alias("block")


def _height(size: int) -> int:
    return (size - 1).bit_length()


def _sorted(leaves: DataFrame, order: Sequence[str], folder: str) -> tuple[DataFrame, DataFrame]:
    """Write the leaves sorted by branch and order, and a table of how many each written part has of a branch.

    A leaf's place is its number within its part, moved by the leaves in earlier parts; so a branch of any size is never in one task.
    """
    by = ["branch", *order, "leaf"]
    rows = _stored(leaves, f"{folder}/given").repartitionByRange(*by).sortWithinPartitions(*by)
    rows = _stored(rows.withColumn("_row", F.monotonically_increasing_id()).withColumn("_part", F.shiftright("_row", 33)),
                   f"{folder}/sorted")
    parts = rows.groupBy("branch", "_part").agg(F.count("*").alias("_count"), F.min("_row").alias("_first"))
    branch = Window.partitionBy("branch")
    return rows, _stored(parts.select(
        "branch", "_part", F.sum("_count").over(branch).alias("size"),
        (F.sum("_count").over(branch.orderBy("_part")) - F.col("_count") - F.col("_first")).alias("_shift")), f"{folder}/parts")


def _placed(rows: DataFrame, parts: DataFrame) -> DataFrame:
    """Add each leaf's ``place`` in its branch, and what else the table of parts says about it."""
    return rows.join(parts, ["branch", "_part"]).withColumn("place", F.col("_row") + F.col("_shift")).drop("_row", "_part", "_shift")


def _parent(*children: str) -> str:
    return hashlib.sha256("".join(children).encode()).hexdigest()


def _climb(nodes: pa.Table, levels: int) -> pa.Table:
    """The nodes above a block of neighbours, up to the one that covers the block or to the root of the branch."""
    nodes = nodes.sort_by("place")
    branch, level, size, place = (nodes[c][0].as_py() for c in ("branch", "level", "size", "place"))
    digests, found = nodes["digest"].to_pylist(), []
    for level in range(level + 1, min(level + levels, _height(size)) + 1):
        digests = [_parent(*digests[i:i + 2]) for i in range(0, len(digests), 2)]
        place >>= 1
        found += [(branch, level, size, place + i, digest) for i, digest in enumerate(digests)]
    types = (pa.string(), pa.int32(), pa.int64(), pa.int64(), pa.string())
    return pa.table([pa.array(c, t) for c, t in zip(zip(*found) if found else [()] * 5, types)],
                    names=["branch", "level", "size", "place", "digest"])


def _grown(leaves: DataFrame, folder: str, levels: int) -> DataFrame:
    """All nodes of every branch, written some ``levels`` at a time."""
    level, nodes = 0, leaves.select("branch", F.lit(0).alias("level"), "size", "place", F.col("leaf").alias("digest"))
    current, largest = nodes, leaves.agg(F.max("size")).first()[0] or 1
    while level < _height(largest):
        above = _stored(current.groupBy("branch", _block(levels)).applyInArrow(lambda block: _climb(block, levels), nodes.schema), f"{folder}/above-{level}")
        level += levels
        nodes, current = nodes.unionByName(above), above.where(F.col("level") == level)
    return nodes


def build(leaves: DataFrame, order: Sequence[str], folder: str, block_levels: int = BLOCK_LEVELS) -> Manifest:
    """Build and write the manifest below ``folder``, a new one.

    ``leaves`` has the columns ``branch`` (see ``branch_name``), ``leaf`` (see ``leaf_digest``) and those of
    ``order``, by which a branch is sorted, nulls first; rows that are equal there follow by their digests. Repeated
    rows are leaves of their own. Other columns are kept with the leaves. Without leaves there are no nodes and no root.
    """
    rows, parts = _sorted(leaves, order, f"{folder}/leaves")
    nodes = _grown(_placed(rows, parts), f"{folder}/branches", block_levels)
    height = F.when(F.col("size") > 1, F.length(F.bin(F.col("size") - 1))).otherwise(0)
    tops = nodes.where(F.col("level") == height).select(F.lit(TOP).alias("branch"), F.col("branch").alias("member"), F.col("digest").alias("leaf"))
    roots = _placed(*_sorted(tops, ["member"], f"{folder}/roots"))
    above = roots.select(F.col("member").alias("branch"), F.col("place").alias("top_place"), F.col("size").alias("top_size"))
    # Leaves learn the place of their branch through the parts: joined by branch, a large one would be in one task.
    placed = _placed(rows, _stored(parts.join(above, "branch"), f"{folder}/parts"))
    return Manifest(placed, nodes.unionByName(_grown(roots, f"{folder}/top", block_levels)), block_levels)


def missing_nodes(places: np.ndarray, size: int) -> list[tuple[int, int]]:
    """Level and place of the nodes that proofs of these leaves need and that the leaves can't derive: no fewer will do."""
    found, known = [], np.unique(places)
    for level in range(_height(size)):
        beside = known ^ 1
        lacking = beside[(beside <= (size - 1) >> level) & ~np.isin(beside, known)]
        found += [(level, place) for place in lacking.tolist()]
        known = np.unique(known >> 1)
    return found


def _wanted(leaves: pa.Table) -> pa.Table:
    branch, block, size, top_place, top_size = (leaves[c][0].as_py() for c in ("branch", "block", "size", "top_place", "top_size"))
    nodes = [(branch, *node) for node in missing_nodes(leaves["place"].to_numpy(), size)]
    nodes += [(TOP, *node) for node in missing_nodes(np.array([top_place]), top_size)] + [(TOP, _height(top_size), 0)]
    of, level, place = zip(*nodes)
    return pa.table({"branch": of, "level": pa.array(level, pa.int32()), "place": place,
                     "for_branch": [branch] * len(of), "for_block": [block] * len(of)})


def _paths(places: np.ndarray, digests: list[str], size: int, fetched: dict[tuple[int, int], str]) -> tuple[list, np.ndarray, str]:
    """The nodes beside the way from each leaf to the root: a list of nodes, and for each leaf and level a place in it.

    A level where the way has no neighbour points at the list's first item, which is None. The root comes last.
    """
    beside, ways = [None], np.zeros((len(places), _height(size)), np.int64)
    known = dict(zip(places.tolist(), digests))
    for level in range(_height(size)):
        here = np.array(sorted(known), np.int64)
        found = [known.get(place ^ 1) or fetched.get((level, place ^ 1)) for place in here.tolist()]
        ways[:, level] = np.searchsorted(here, places >> level) + len(beside)
        beside += found
        known = {place >> 1: _parent(*((known[place], other or "") if place % 2 == 0 else (other, known[place])))
                 for place, other in zip(here.tolist(), found)}
    return beside, ways, next(iter(known.values()))


def _proved(leaves: pa.Table, fetched: pa.Table) -> pa.Table:
    """Write out the proof of each leaf of a block."""
    nodes: dict[str, dict] = {}
    for of, level, place, digest in zip(*(fetched[f"node_{c}"].to_pylist() for c in ("branch", "level", "place", "digest"))):
        nodes.setdefault(of, {})[level, place] = digest
    branch, size, top_place, top_size = (leaves[c][0].as_py() for c in ("branch", "size", "top_place", "top_size"))
    places = leaves["place"].to_numpy()
    beside, ways, subroot = _paths(places, leaves["leaf"].to_pylist(), size, nodes.get(branch, {}))
    above, way, _ = _paths(np.array([top_place]), [subroot], top_size, nodes[TOP])
    ways = np.concatenate([ways, np.repeat(way + len(beside), len(places), axis=0)], axis=1)
    right = np.concatenate([places[:, None] >> np.arange(_height(size)) & 1,
                            np.repeat(top_place >> np.arange(_height(top_size))[None] & 1, len(places), axis=0)], axis=1).ravel() == 1
    pool, ways = pa.array(beside + above, pa.string()), ways.ravel()
    sides = [pool.take(pa.array(np.where(side, ways, 0))) for side in (right, ~right)]
    offsets = np.arange(len(places) + 1, dtype=np.int32) * (_height(size) + _height(top_size))
    proofs = pa.ListArray.from_arrays(pa.array(offsets), pa.StructArray.from_arrays(sides, ["left", "right"]))
    constant = lambda value: pa.array([value] * len(places))
    table = leaves.drop_columns(["block", "top_place", "top_size"])
    return (table.append_column("subroot", constant(subroot)).append_column("root", constant(nodes[TOP][_height(top_size), 0]))
            .append_column("proof", proofs))


def with_proofs(manifest: Manifest, leaves: DataFrame, folder: str) -> DataFrame:
    """Add to some or all leaves of a manifest the ``root``, the ``subroot`` of their branch and their ``proof``.

    A proof lists, from the leaf up to the root, what stands beside the way: ``left`` or ``right``, or neither where
    a node has no neighbour. The list of fetched nodes is written below ``folder``, a new one.
    """
    leaves = leaves.withColumn("block", _block(manifest.block_levels))
    wanted = _stored(leaves.select("branch", "block", "place", "size", "top_place", "top_size").groupBy("branch", "block").applyInArrow(
        _wanted, "branch string, level int, place long, for_branch string, for_block long"), f"{folder}/wanted")
    # New names, since both sides of the grouping below come from the same leaves.
    fetched = manifest.nodes.join(wanted, ["branch", "level", "place"]).select(
        "for_branch", "for_block", *(F.col(c).alias(f"node_{c}") for c in ("branch", "level", "place", "digest")))
    proved = T.StructType.fromDDL("subroot string, root string, proof array<struct<left:string,right:string>>")
    schema = T.StructType([*leaves.drop("block", "top_place", "top_size").schema, *proved])
    return leaves.groupBy("branch", "block").cogroup(fetched.groupBy("for_branch", "for_block")).applyInArrow(_proved, schema)


def folded(leaf: str, proof: str = "proof") -> Column:
    """The root that a leaf and its proof lead to."""
    beside = lambda node, side: F.coalesce(node[side], F.lit(""))
    return F.aggregate(proof, F.col(leaf), lambda digest, node: F.sha2(F.concat(beside(node, "left"), digest, beside(node, "right")), 256))

"""Proofs compared with trees that are built one node at a time."""

import itertools
from hashlib import sha256

import numpy as np
import pytest
from pyspark.sql import functions as F

from strata.llm import manifest, queries


def digest(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def plain_tree(leaves):
    """The root of a list of digests, and what stands beside the way from each one to it."""
    beside, groups = [[] for _ in leaves], [[i] for i in range(len(leaves))]
    while len(leaves) > 1:
        for left in range(0, len(leaves) - 1, 2):
            for member, other in ((left, left + 1), (left + 1, left)):
                for i in groups[member]:
                    beside[i].append(leaves[other])
        leaves = [digest(*leaves[i:i + 2]) for i in range(0, len(leaves), 2)]
        groups = [sum(groups[i:i + 2], []) for i in range(0, len(groups), 2)]
    return leaves[0], beside


ROWS = [(i, "web", lang, None if i % 5 == 0 else i, f"téxt {i}" if i % 4 else None)
        for lang, ids in (("en", range(0, 43)), ("de", range(100, 117)), (None, range(200, 203)), ("é", [300]), ("", [301]), ("null", [302]))
        for i in ids]


def test_proofs_equal_those_of_a_plain_tree(spark):
    docs = spark.createDataFrame(ROWS, "doc_id long, source string, lang string, n_chars long, text string").repartition(4)
    claimed = F.when(F.col("doc_id") % 7 == 0, F.col("n_chars") + 1).otherwise(F.col("n_chars"))
    found = {r.doc_id: r for r in queries.manifest_proofs(docs.withColumn("claimed_n_chars", claimed)).collect()}
    value = lambda v: "-" if v is None else f"{len(str(v).encode())}:{v}"
    leaf = {row[0]: digest(*map(value, row)) for row in ROWS}
    assert {i: r.leaf for i, r in found.items()} == leaf
    names = sorted({row[2] for row in ROWS}, key=lambda name: (name is not None, (name or "").encode()))
    members = [sorted(row[0] for row in ROWS if row[2] == name) for name in names]
    trees = [plain_tree([leaf[i] for i in ids]) for ids in members]
    root, above = plain_tree([subroot for subroot, _ in trees])
    for ids, (subroot, beside), rest in zip(members, trees, above):
        for i, siblings in zip(ids, beside):
            assert (found[i].subroot, found[i].root) == (subroot, root)
            assert found[i].proof_sha256 == digest(*siblings, *rest)
            assert found[i].verified == (i % 7 != 0 or i % 5 == 0) == (found[i].folded_root == root)


@pytest.mark.parametrize("levels", [1, 2, 12])
def test_any_block_size_and_any_choice_of_leaves_give_valid_proofs(spark, tmp_path, levels):
    docs = spark.createDataFrame(ROWS, "doc_id long, source string, lang string, n_chars long, text string")
    leaves = docs.select("doc_id", manifest.branch_name("lang").alias("branch"), manifest.leaf_digest("doc_id", "text").alias("leaf"))
    built = manifest.build(leaves, ["doc_id"], str(tmp_path / "built"), levels)
    some = built.leaves.where(F.col("doc_id").isin(1, 2, 9, 42, 116, 202, 300))
    proved = manifest.with_proofs(built, some, str(tmp_path / "proofs")).withColumn("folded", manifest.folded("leaf")).collect()
    assert len(proved) == 7 and {r.folded for r in proved} == {r.root for r in proved} and len({r.root for r in proved}) == 1


def test_no_fewer_nodes_would_do():
    for size in range(1, 10):
        for count in range(1, size + 1):
            for places in itertools.combinations(range(size), count):
                own = {(level, place >> level) for place in places for level in range(5)}
                needed = {(level, (place >> level) ^ 1) for place in places for level in range((size - 1).bit_length())}
                needed = {(level, place) for level, place in needed - own if place <= (size - 1) >> level}
                assert set(manifest.missing_nodes(np.array(places), size)) == needed


def test_repeated_rows_and_empty_tables(spark):
    rows = [(1, None, "en", 3, "abc")] * 5 + [(None, None, None, None, None)] * 2 + [(1, None, "en", 4, "abcd")]
    docs = spark.createDataFrame(rows, "doc_id long, source string, lang string, n_chars long, text string")
    found = queries.manifest_proofs(docs.withColumn("claimed_n_chars", F.col("n_chars"))).collect()
    assert len(found) == 8 and all(r.verified for r in found)
    assert queries.manifest_proofs(docs.limit(0).withColumn("claimed_n_chars", F.col("n_chars"))).count() == 0

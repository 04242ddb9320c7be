"""Merkle proofs against a tree built in plain Python."""

from __future__ import annotations

import hashlib

import pytest
from pyspark.sql import functions as F

from ledgerline.llm import merkle_manifest


def digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def tree(hashes):
    """Each leaf's siblings (before, after) from the bottom up, and the root."""
    paths, now, level = [[] for _ in hashes], hashes, 0
    while len(now) > 1:
        for i, path in enumerate(paths):
            at = i >> level
            path.append((now[at - 1], "") if at % 2 else ("", "".join(now[at + 1:at + 2])))
        now = [digest(*now[i:i + 2]) for i in range(0, len(now), 2)]
        level += 1
    return paths, now[0]


def leaf(*values):
    return digest(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


@pytest.mark.parametrize("levels", [1, 3, 10])
def test_proofs_equal_a_plain_tree_and_show_what_changed(spark, monkeypatch, levels):
    monkeypatch.setattr(merkle_manifest, "LEVELS", levels)
    rows = [(i, ["en", "de", None, ""][i % 7 % 4], ["é" * (i % 5), None][i % 11 == 0]) for i in range(45)]
    rows += [(100, "lone", "x"), (None, "en", "no id"), (7, "en", "same id"), rows[3], rows[3]]
    table = spark.createDataFrame(rows, "doc_id long, lang string, text string").repartition(3)
    changed = F.when(F.col("doc_id") % 5 == 0, F.concat("text", F.lit("!"))).otherwise(F.col("text"))
    got = merkle_manifest.verify(spark, table.select(
        "doc_id", F.col("lang").alias("part"), merkle_manifest.leaf_hash(F.col("doc_id"), F.col("text")).alias("leaf"),
        merkle_manifest.leaf_hash(F.col("doc_id"), changed).alias("claimed"))).collect()

    parts = {}
    for row in rows:
        parts.setdefault(row[1], []).append(row)
    order = sorted(parts, key=lambda p: (p is not None, (p or "").encode()))
    below = {}
    for part in order:
        own = sorted(parts[part], key=lambda r: (r[0] is not None, r[0] or 0, leaf(r[0], r[2])))
        below[part] = own, *tree([leaf(r[0], r[2]) for r in own])
    above, root = tree([below[p][2] for p in order])
    wanted = []
    for part, rest in zip(order, above):
        own, paths, top = below[part]
        for (doc, _, text), path in zip(own, paths):
            folded = leaf(doc, text + "!" if doc is not None and doc % 5 == 0 and text is not None else text)
            for before, after in path + rest:
                folded = digest(before, folded, after)
            wanted.append((doc, leaf(doc, text), top, root, digest(*(b + a for b, a in path + rest)), folded, folded == root))
    assert sorted(map(tuple, got), key=str) == sorted(wanted, key=str)
    assert {r.verified for r in got} == {True, False}


def test_a_single_row_is_its_own_root_and_no_rows_have_none(spark):
    one = spark.createDataFrame([(1, "en", "a")], "doc_id long, part string, text string").withColumn(
        "leaf", merkle_manifest.leaf_hash(F.col("text"))).withColumn("claimed", F.col("leaf"))
    row = merkle_manifest.verify(spark, one.drop("text")).first()
    assert row.leaf == row.subroot == row.root == leaf("a") and row.verified and row.proof_sha256 == digest()
    assert merkle_manifest.verify(spark, one.drop("text").limit(0)).count() == 0

"""A Merkle manifest of a dataset: one hash that vouches for every row, and the proof of each row.

Rows are leaves. The leaves of a part (a language) form a binary tree in the order of their ids, and the
parts' roots form a last tree, whose root stands for the whole dataset. A row is checked against that root
with the hashes of its siblings alone.

The tree is built ``LEVELS`` levels at a time and stored as rows that are linked to their parents. A row
holds the siblings met on the way up to its parent, so that a tree over thousands of millions of rows is a
few steps high. Proofs come from a recursive query over these rows: every leaf climbs from parent to
parent, appends the siblings and folds its own hash with them.

Nulls, repeated rows and ties: a null value is a value of its own, rows without an id come first, and rows
with one id are ordered by their hash. An empty table has no tree and no proofs.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.operators.ordering import number_within
from ledgerline.plans.staging import stage

LEVELS = 10  # levels between a stored row and its parent: a task joins 1024 hashes at a time
NODE = "node string, parent string, top binary, path array<struct<before: binary, after: binary>>"
BROADCAST_ROWS = 20_000  # stored rows, of a kilobyte at most
ROW_LIMIT = "spark.sql.cteRecursionRowLimit"


def leaf_hash(*values: Column) -> Column:
    """SHA-256 of a row's values, each with its length in bytes; null is a dash."""
    texts = [v.cast("string") for v in values]
    parts = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]
    return F.unhex(F.sha2(F.concat(*parts), 256))


def climb_levels(hashes: list[bytes], levels: int) -> tuple[list[list[tuple[bytes, bytes]]], bytes]:
    """The hashes before and after each node's own on every level, and the hash on top."""
    paths: list[list[tuple[bytes, bytes]]] = [[] for _ in hashes]
    now = hashes
    for level in range(levels):
        sides = []
        for i in range(len(now)):
            sides.append((now[i - 1], b"") if i % 2 else (b"", b"".join(now[i + 1:i + 2])))
        for i, path in enumerate(paths):
            path.append(sides[i >> level])
        now = [hashlib.sha256("".join(h.hex() for h in now[i:i + 2]).encode()).digest() for i in range(0, len(now), 2)]
    return paths, now[0]


def _link(height: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Turns groups of neighbouring nodes into stored rows that know their parent."""

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, group, members in zip(*(c.to_pylist() for c in batch.columns)):
                hashes = [m["hash"] for m in members]
                # Only the first group can be alone in its part; there the levels end with a single node.
                levels = LEVELS if group else (len(hashes) - 1).bit_length()
                paths, top = climb_levels(hashes, levels)
                yield pa.RecordBatch.from_pylist(
                    [dict(node=f"{height}/{m['position']}/{part}", parent=f"{height + 1}/{group}/{part}", top=top,
                          path=[dict(before=b, after=a) for b, a in path]) for m, path in zip(members, paths)],
                    pa.schema([("node", pa.string()), ("parent", pa.string()), ("top", pa.binary()), (
                        "path", pa.list_(pa.struct([("before", pa.binary()), ("after", pa.binary())])))]))

    return link


def build(nodes: DataFrame, height: int) -> tuple[list[DataFrame], DataFrame, int]:
    """Builds the trees over (part, position, hash): stored rows, the top of each part, and the height reached."""
    levels = []
    while True:
        groups = nodes.groupBy("part", F.shiftright("position", LEVELS).alias("group")).agg(
            F.array_sort(F.collect_list(F.struct("position", "hash"))).alias("members"))
        levels.append(stage(groups.mapInArrow(_link(height), NODE), "merkle_nodes"))
        height += 1
        place = F.split("parent", "/", 3)
        nodes = levels[-1].select(place[2].alias("part"), place[1].cast("long").alias("position"), F.col("top").alias("hash")).distinct()
        if nodes.where("position > 0").isEmpty():
            return levels, nodes, height


@dataclass(frozen=True)
class Tree:
    """A stored manifest: leaves with the name of their node, the leaves' own rows, the rows above them, the root."""

    leaves: DataFrame
    lowest: DataFrame
    upper: DataFrame
    height: int  # at which the parts' roots stand
    root: str | None
    end: str  # what the last row names as its parent


def manifest(leaves: DataFrame) -> Tree:
    """Numbers leaves and builds their trees.

    ``leaves`` has doc_id, part and leaf (see ``leaf_hash``); other columns are kept.
    """
    ties = [c for c in leaves.columns if c not in ("doc_id", "part", "leaf")]
    placed = number_within(leaves, ["part"], ["doc_id", "leaf", *ties], "position")
    # A part is named by its text behind a letter, so that a missing part differs from every other.
    part = F.coalesce(F.concat(F.lit("="), F.col("part")), F.lit("-"))
    placed = stage(placed.withColumns({"part": part, "position": F.col("position") - 1}), "merkle_leaves")
    rows, roots, height = build(placed.select("part", "position", F.col("leaf").alias("hash")), 0)
    last = number_within(roots.select(F.lit("").alias("tree"), "part", "hash"), ["tree"], [F.col("part") != "-", "part"], "place")
    last = stage(last.select("part", "hash", (F.col("place") - 1).alias("place")), "merkle_roots")
    above, final, top = build(last.select(F.lit("").alias("part"), F.col("place").alias("position"), "hash"), height + 1)
    # The parts' roots are the leaves of the last tree: there they keep the names by which their own trees know them.
    leaf = F.concat(F.lit(f"{height + 1}/"), F.col("place"), F.lit("/"))
    named = last.select(leaf.alias("node"), F.concat(F.lit(f"{height}/0/"), F.col("part")).alias("own"))
    above[0] = above[0].join(named, "node").drop("node").withColumnRenamed("own", "node")
    node = F.concat(F.lit("0/"), F.col("position"), F.lit("/"), F.col("part"))
    root = final.select(F.lower(F.hex("hash"))).first()
    return Tree(placed.withColumn("node", node).drop("part", "position"), rows[0], reduce(DataFrame.unionByName, [*rows[1:], *above]),
                height, root and root[0], f"{top}/0/")


FOLD = """unhex(aggregate(n.path, lower(hex({own})), (own, side) ->
           sha2(concat(lower(hex(side.before)), own, lower(hex(side.after))), 256)))"""
CLIMB = f"""
WITH RECURSIVE climb(doc_id, leaf, folded, proof, subroot, parent) AS (
    SELECT /*+ MERGE(l, n) */ l.doc_id, l.leaf, {FOLD.format(own="l.claimed")},
           aggregate(n.path, X'', (joined, side) -> concat(joined, side.before, side.after)), n.top, n.parent
    FROM {{leaves}} l JOIN {{lowest}} n ON l.node = n.node
    UNION ALL
    SELECT /*+ HOW */ c.doc_id, c.leaf, {FOLD.format(own="c.folded")},
           aggregate(n.path, c.proof, (joined, side) -> concat(joined, side.before, side.after)),
           CASE WHEN n.parent LIKE {{subroots}} THEN n.top ELSE c.subroot END, n.parent
    FROM climb c JOIN {{upper}} n ON c.parent = n.node
)
SELECT doc_id, lower(hex(leaf)) AS leaf, lower(hex(subroot)) AS subroot, {{root}} AS root,
       sha2(lower(hex(proof)), 256) AS proof_sha256, lower(hex(folded)) AS folded_root, lower(hex(folded)) = {{root}} AS verified
FROM climb WHERE parent = {{end}}
"""


def verify(spark: SparkSession, leaves: DataFrame) -> DataFrame:
    """Checks each row's claimed hash against the manifest of the original leaves.

    ``leaves`` has doc_id, part, leaf (the row when the manifest was made) and claimed (the row as it is now).
    Returns doc_id, leaf, subroot, root, proof_sha256, folded_root and verified for every row.
    """
    tree = manifest(leaves)
    if tree.root is None:
        return spark.createDataFrame([], "doc_id long, leaf string, subroot string, root string, proof_sha256 string, "
                                         "folded_root string, verified boolean")
    # Above the leaves' own rows there is one row for every thousand of them: those are sent around while they are few.
    how = "BROADCAST(n)" if tree.upper.count() <= BROADCAST_ROWS else "MERGE(c, n)"
    before = spark.conf.get(ROW_LIMIT, None)
    spark.conf.set(ROW_LIMIT, "-1")  # the limit guards against endless recursion; this one ends at the root
    try:
        return stage(spark.sql(CLIMB.replace("HOW", how), leaves=tree.leaves, lowest=tree.lowest, upper=tree.upper,
                               subroots=f"{tree.height}/%", root=tree.root, end=tree.end), "merkle_proofs")
    finally:
        spark.conf.unset(ROW_LIMIT) if before is None else spark.conf.set(ROW_LIMIT, before)

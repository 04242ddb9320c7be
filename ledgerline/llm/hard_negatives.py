"""Hard negatives: for an anchor and a similar row of its label, rows of other labels that score nearly as high.

Scores are exact integer inner products, computed by the method of the Four Russians. The dimensions are
taken in groups of eight. For each group of an anchor, the sums of all 256 subsets of its eight values are
laid out in a table. A candidate is cut into bit planes; one byte of a plane says which of eight dimensions
have that bit and thus is an index into the table. Adding the lookups of a plane, shifting, and going on
with the next plane gives the score without a multiplication.

Every anchor meets every row, so the work is the product of both numbers. Rows stay where a shuffle deals
them, and each task gets the anchors once. It keeps only the best few rows of each anchor while candidates
stream by, so memory follows the number of anchors in a task, which ``ANCHORS_AT_ONCE`` bounds.

Rows without an id, label or vector, and rows with a null, infinite or huge component take no part. A
shorter vector counts as filled up with zeros. Rows with an anchor's own id are not its partners; other ids
that occur twice are two rows. Ties go to the smaller id.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.llm.storage import stored

POSITIVES = 5
NEGATIVES = 3
PERCENT = (50, 95)  # a negative's score, of the positive's
SCALE = 256
HUGE = 2.0 ** 16  # components from here on could overflow a score
ANCHORS_AT_ONCE = 500_000
TILE, CHUNK = 64, 2048  # anchors and candidates scored at once: their tables and sums fit a core's cache
RESULT = "anchor long, anchor_id long, positive_id long, positive_score long, id long, score long"
PARTNER = "array<struct<id: long, score: long>>"


def subset_sums(anchors: np.ndarray) -> np.ndarray:
    """Per group of eight dimensions, the sums of every subset of the anchors' values: (groups, 256, anchors)."""
    groups = anchors.reshape(len(anchors), -1, 8).transpose(1, 2, 0)
    table = np.zeros((len(groups), 256, len(anchors)), anchors.dtype)
    for bit in range(8):
        table[:, 1 << bit:2 << bit] = table[:, :1 << bit] + groups[:, bit:bit + 1]
    return table


def bit_planes(values: np.ndarray) -> np.ndarray:
    """Two's complement bits of the values, highest first, eight dimensions to a byte: (planes, groups, rows)."""
    bits = int(max(values.max(initial=0), -values.min(initial=0) - 1)).bit_length() + 1
    planes = [np.packbits(values >> bit & 1, axis=1, bitorder="little").T for bit in range(bits - 1, -1, -1)]
    return np.ascontiguousarray(np.stack(planes))


def scores(table: np.ndarray, planes: np.ndarray) -> np.ndarray:
    """Inner products (rows, anchors) by adding lookups and shifting."""
    total = np.zeros((planes.shape[2], table.shape[2]), table.dtype)
    found = np.empty_like(total)
    for i, plane in enumerate(planes):
        total += total
        for sums, index in zip(table, plane):
            np.take(sums, index, axis=0, out=found, mode="clip")
            total += found
        if i == 0:  # the highest bit of two's complement counts negative
            np.negative(total, out=total)
    return total


class Best:
    """The ``size`` highest scores of each key so far; ties go to the smaller id."""

    def __init__(self, keys: int, size: int):
        self.size = size
        self.least = np.full(keys, np.iinfo(np.int64).min)
        self.rows = tuple(np.zeros(0, np.int64) for _ in range(3))

    def add(self, key: np.ndarray, score: np.ndarray, row_id: np.ndarray) -> None:
        key, score, row_id = (np.concatenate(x) for x in zip(self.rows, (key, score, row_id)))
        order = np.lexsort((row_id, -score, key))
        key, score, row_id = key[order], score[order], row_id[order]
        rank = np.arange(len(key)) - np.searchsorted(key, key)
        self.least[key[rank == self.size - 1]] = score[rank == self.size - 1]
        self.rows = tuple(x[rank < self.size] for x in (key, score, row_id))


def _matrix(column: pa.Array) -> np.ndarray:
    """Integer vectors as rows of one matrix, filled up with zeros to whole groups of eight."""
    length = column.value_lengths().to_numpy()
    out = np.zeros((len(column), -(-int(length.max(initial=1)) // 8) * 8), np.int32)
    out[np.arange(out.shape[1]) < length[:, None]] = column.flatten().to_numpy()
    return out


def _tiles(anchors: np.ndarray, rows: np.ndarray) -> Iterator[tuple[int, int, np.ndarray]]:
    """Scores of all anchors and rows, tile by tile: first anchor, first row, (rows, anchors)."""
    width = min(anchors.shape[1], rows.shape[1])
    anchors, rows = anchors[:, :width], rows[:, :width]
    bound = width * (float(np.abs(anchors).max(initial=0)) + 1) * (float(np.abs(rows).max(initial=0)) + 1) * 2
    chunks = [(low, bit_planes(rows[low:low + CHUNK])) for low in range(0, len(rows), CHUNK)]
    for first in range(0, len(anchors), TILE):
        table = subset_sums(anchors[first:first + TILE].astype(np.int32 if bound < 2 ** 31 else np.int64))
        for low, planes in chunks:
            yield first, low, scores(table, planes)


class Positives:
    """The best rows of each anchor's own label."""

    def __init__(self, anchor_id: np.ndarray, label: np.ndarray, vectors: np.ndarray, partners: pa.Array):
        self.anchor_id, self.label, self.vectors = anchor_id, label, vectors
        self.best = Best(len(anchor_id), POSITIVES)

    def see(self, row_id: np.ndarray, label: np.ndarray, vectors: np.ndarray) -> None:
        for value in np.intersect1d(label, self.label):
            own, rows = np.flatnonzero(self.label == value), np.flatnonzero(label == value)
            for first, low, found in _tiles(self.vectors[own], vectors[rows]):
                anchor = own[first:first + found.shape[1]]
                row, column = np.nonzero(found >= self.best.least[anchor])
                other = row_id[rows[low + row]] != self.anchor_id[anchor[column]]
                row, column = row[other], column[other]
                self.best.add(anchor[column], found[row, column].astype(np.int64), row_id[rows[low + row]])

    def result(self) -> tuple[np.ndarray, ...]:
        anchor, score, row_id = self.best.rows
        return anchor, row_id, score, row_id, score


class Negatives:
    """For each anchor and positive, the best rows of other labels within the allowed scores."""

    def __init__(self, anchor_id: np.ndarray, label: np.ndarray, vectors: np.ndarray, partners: pa.Array):
        self.label, self.vectors = label, vectors
        count = partners.value_lengths().to_numpy()
        self.first = np.cumsum(count) - count
        self.count = count
        self.anchor = np.repeat(np.arange(len(count)), count)
        self.positive_id, self.score = (partners.flatten().field(i).to_numpy() for i in range(2))
        self.low, self.high = -(-self.score * PERCENT[0] // 100), self.score * PERCENT[1] // 100
        self.best = Best(len(self.score), NEGATIVES)

    def see(self, row_id: np.ndarray, label: np.ndarray, vectors: np.ndarray) -> None:
        for first, low, found in _tiles(self.vectors, vectors):
            anchor = np.arange(first, first + found.shape[1])
            others = label[low:low + len(found), None] != self.label[anchor]
            for turn in range(int(self.count[anchor].max(initial=0))):
                column = np.flatnonzero(self.count[anchor] > turn)
                key = self.first[anchor[column]] + turn
                part = found if len(column) == found.shape[1] else found[:, column]
                allowed = (part >= np.maximum(self.low[key], self.best.least[key])) & (part <= self.high[key])
                row, at = np.nonzero(allowed & others[:, column])
                if len(row):
                    self.best.add(key[at], part[row, at].astype(np.int64), row_id[low + row])

    def result(self) -> tuple[np.ndarray, ...]:
        key, score, row_id = self.best.rows
        return self.anchor[key], self.positive_id[key], self.score[key], row_id, score


def _task(search: type) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Reads a slot's anchors, then streams its rows past them."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        anchors: list[pa.RecordBatch] = []
        seeker = None
        for batch in batches:
            split = int(np.searchsorted(batch.column(0).to_numpy(), 1))  # anchors come first
            if split:
                anchors.append(batch.slice(0, split))
            rows = batch.slice(split)
            if not rows.num_rows or not anchors:
                continue
            if seeker is None:
                held = pa.Table.from_batches(anchors).combine_chunks().to_batches()[0]
                seeker = search(held.column(2).to_numpy(), held.column(3).to_numpy(), _matrix(held.column(4)), held.column(5))
            seeker.see(rows.column(2).to_numpy(), rows.column(3).to_numpy(), _matrix(rows.column(4)))
        if seeker is not None:
            anchor, *found = seeker.result()
            yield pa.RecordBatch.from_arrays(
                [pa.array(held.column(1).to_numpy()[anchor]), pa.array(held.column(2).to_numpy()[anchor]), *map(pa.array, found)],
                ["anchor", "anchor_id", "positive_id", "positive_score", "id", "score"])

    return run


def _meet(anchors: DataFrame, rows: DataFrame, groups: int, search: type) -> DataFrame:
    """Brings every anchor and every row together in one task, and returns what the search finds there."""
    slots = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    left = anchors.withColumn("group", F.pmod("anchor", F.lit(groups)).cast("int")).withColumn("slot", every(slots))
    right = rows.withColumns({"slot": F.pmod(F.xxhash64("id"), F.lit(slots)).cast("int"), "turn": F.lit(1),
                              "anchor": F.lit(None).cast("long"), "partners": F.lit(None).cast(PARTNER)}).withColumn("group", every(groups))
    columns = ["turn", "anchor", "id", "label", "vector", "partners"]
    place = (F.col("group") * slots + F.col("slot")).alias("place")
    both = left.withColumn("turn", F.lit(0)).select(*columns, place).unionByName(right.select(*columns, place))
    return both.repartitionById(groups * slots, F.col("place")).drop("place").sortWithinPartitions("turn").mapInArrow(_task(search), RESULT)


def mine(vectors: DataFrame, is_anchor: Column, row_id: str = "vec_id", label: str = "label", vector: str = "embedding") -> DataFrame:
    """Per anchor and positive, up to three negatives: anchor_id, positive_id, rank, negative_id and both scores."""
    whole = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < HUGE))
    named = vectors.withColumn("__anchor", is_anchor).select(
        F.col(row_id).cast("long").alias("id"), F.col(label).cast("long").alias("label"),
        F.col(vector).cast("array<double>").alias("vector"), "__anchor")
    rows = named.where(F.col("id").isNotNull() & F.col("label").isNotNull() & F.col("vector").isNotNull() & whole).withColumn(
        "vector", F.transform("vector", lambda x: F.floor(x * SCALE).cast("int")))
    anchors = stored(rows.where("__anchor").drop("__anchor").withColumns({
        "anchor": F.monotonically_increasing_id(), "partners": F.lit(None).cast(PARTNER)}))
    rows = rows.drop("__anchor")
    groups = -(-max(anchors.count(), 1) // ANCHORS_AT_ONCE)

    def first(found: DataFrame, keys: list[str], most: int) -> DataFrame:
        order = Window.partitionBy(*keys).orderBy(F.desc("score"), "id")
        return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)

    positives = first(_meet(anchors, rows, groups, Positives), ["anchor"], POSITIVES)
    partners = positives.groupBy("anchor").agg(F.collect_list(F.struct("id", "score")).alias("partners"))
    paired = stored(anchors.drop("partners").join(partners, "anchor"))
    negatives = first(_meet(paired, rows, groups, Negatives), ["anchor", "positive_id", "positive_score"], NEGATIVES)
    return negatives.select("anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score",
                            F.col("score").alias("negative_score"))

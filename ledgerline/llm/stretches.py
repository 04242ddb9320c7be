"""Finding windows of text that occur earlier in a collection, without sending every window around.

Equal windows have to meet somewhere. Sending each window by itself would multiply the text, so
windows travel in *stretches*. Each window has an anchor: its leftmost gram of ``seed`` units
(words or bytes) with the smallest hash. Neighbouring windows with one anchor form a stretch.
Equal windows have equal anchors, hence:

* a stretch equal to an earlier one repeats as a whole (the inside of every long copy);
* a stretch whose anchor occurs with no other text is new;
* what is left are the edges of copies: anchors with several texts. Only the windows in the first
  stretch of each such text have to be compared one by one, by the method the caller brings.

"Earlier" means a smaller document id, or an earlier start in the same document. Rows that repeat a
document with its id are the same place, not a later one. Rows with one id and different texts are
documents of their own, in the order of a hash of their texts.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.llm import words as W
from ledgerline.llm.row_keys import distinct_keys

PLACE_BITS = np.uint64(30)
CROWD = 20_000  # an anchor with more stretches is crowded: its edges are too many for one task
ROWS = "anchor long, content long, doc long, start long, windows long, source long, source_start long"
COLUMNS = ["anchor", "content", "doc", "start", "windows", "source", "source_start"]


@dataclass(frozen=True)
class Units:
    """What windows consist of: ``read`` gives a block's unit hashes and each document's first unit."""

    read: Callable[[W.Block], tuple[np.ndarray, np.ndarray]]
    length: int
    seed: int


class RunHasher:
    """64-bit hashes of any runs of units, from running sums over their hashes."""

    def __init__(self, hashes: np.ndarray):
        power, self.inverse = W.powers(len(hashes) + 1)
        self.sums = np.zeros(len(hashes) + 1, np.uint64)
        np.cumsum(hashes * power[:-1], out=self.sums[1:])

    def __call__(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return W.mix((self.sums[ends] - self.sums[starts]) * self.inverse[starts])

    def all(self, length: int) -> np.ndarray:
        """Hashes of every ``length`` consecutive units."""
        return W.mix((self.sums[length:] - self.sums[:-length]) * self.inverse[:len(self.sums) - length])


def smallest_in_window(values: np.ndarray, width: int) -> np.ndarray:
    """Minimum of every ``width`` consecutive values, by doubling."""
    size, done = len(values) - width + 1, 1
    while 2 * done <= width:
        values = np.minimum(values[:-done], values[done:])
        done *= 2
    return np.minimum(values[:size], values[width - done:width - done + size])


def find(block: W.Block, units: Units) -> tuple[np.ndarray, ...]:
    """Stretches of a block: anchor, text, document, first window (a unit of the document), number of windows."""
    hashes, first = units.read(block)
    begin = W.window_starts(first, units.length)
    if not len(begin):
        return tuple(np.zeros(0, t) for t in (np.uint64, np.uint64, np.int64, np.int64, np.int64))
    runs = RunHasher(hashes)
    grams = runs.all(units.seed)
    keys = grams >> PLACE_BITS << PLACE_BITS | np.arange(len(grams), dtype=np.uint64)
    best = smallest_in_window(keys, units.length - units.seed + 1)[begin]
    at = (best & ((np.uint64(1) << PLACE_BITS) - np.uint64(1))).astype(np.int64)
    head = np.flatnonzero(np.concatenate(([True], at[1:] != at[:-1])))
    count = np.diff(np.concatenate((head, [len(begin)])))
    start = begin[head]
    of = np.searchsorted(first, start, "right") - 1
    return grams[at[head]], runs(start, start + count + units.length - 1), of, start - first[of], count


def _scan(units: Units) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Stretches of documents; one that repeats within its block already gets its source here."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0).to_numpy()
            for low, _, block in W.text_blocks(batch.column(1), W.BLOCK_BYTES // 2):
                anchor, content, of, start, count = find(block, units)
                doc = ids[low + of]
                order = np.lexsort((start, doc, content))
                place = np.stack((content.view(np.int64), doc, start))[:, order]
                order = order[np.append(True, (place[:, 1:] != place[:, :-1]).any(axis=0))[:len(order)]]
                new = np.concatenate(([True], content[order][1:] != content[order][:-1]))[:len(order)]
                source = order[np.maximum.accumulate(np.where(new, np.arange(len(order)), 0))]
                # Neighbouring repeats with neighbouring sources are one; they need no meeting, so any anchor will do.
                again, origin = order[~new], source[~new]
                back = np.argsort(again)
                again, origin = again[back], origin[back]
                chained = np.zeros(len(again), bool)
                chained[1:] = ((again[1:] == again[:-1] + 1) & (doc[again[1:]] == doc[again[:-1]]) &
                               (doc[origin[1:]] == doc[origin[:-1]]) &
                               (start[again[1:]] - start[origin[1:]] == start[again[:-1]] - start[origin[:-1]]) &
                               (start[again[1:]] == start[again[:-1]] + count[again[:-1]]))
                head = np.flatnonzero(~chained)
                total = np.add.reduceat(count[again], head) if len(head) else head
                again, origin, fresh = again[head], origin[head], order[new]
                none = pa.nulls(len(fresh), pa.int64())
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in (
                    anchor[fresh].view(np.int64), content[fresh].view(np.int64), doc[fresh], start[fresh], count[fresh])]
                    + [none, none], COLUMNS)
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in (
                    W.mix(doc[again].astype(np.uint64)).view(np.int64), content[again].view(np.int64), doc[again],
                    start[again], total, doc[origin], start[origin])], COLUMNS)

    return scan


def labelled(texts: DataFrame, units: Units) -> DataFrame:
    """Stretches that repeat (with their source) or whose anchor has several texts (source null, ``edge`` true)."""
    found = texts.select("doc", "text").mapInArrow(_scan(units), ROWS).repartition("anchor")
    same = Window.partitionBy("anchor", "content").orderBy("doc", "start")
    own = F.col("source").isNull()
    fresh = F.when(own, F.col("content"))
    first = [F.first(c).over(same).alias(f"first_{c}") for c in ("doc", "start")]
    anchor = Window.partitionBy("anchor")
    rows = found.select("*", *first).select("*", (F.min(fresh).over(anchor) != F.max(fresh).over(anchor)).alias("several"),
                                            (F.count(F.lit(1)).over(anchor) > CROWD).cast("int").alias("crowded"))
    later = own & ((F.col("first_doc") != F.col("doc")) | (F.col("first_start") != F.col("start")))
    return rows.select(
        "anchor", "doc", "start", "windows", "crowded",
        F.when(later, F.col("first_doc")).otherwise(F.col("source")).alias("source"),
        F.when(later, F.col("first_start")).otherwise(F.col("source_start")).alias("source_start"),
        (own & ~later & F.col("several")).alias("edge")).where(F.col("edge") | F.col("source").isNotNull())


def by_document(rows: DataFrame) -> DataFrame:
    """Each document's stretches as one list; there are never more than the document has units."""
    return rows.groupBy("doc").agg(F.collect_list(F.struct(
        "anchor", "start", "windows", "source", "source_start", "crowded")).alias("stretches"))


def lists(column: pa.Array, names: tuple[str, ...]) -> tuple[np.ndarray, ...]:
    """A column of lists of structs as flat arrays: the row of each element, then the named fields."""
    counts = column.value_lengths().fill_null(0).to_numpy()
    flat = column.flatten()
    return (np.repeat(np.arange(len(column)), counts), *(
        flat.field(flat.type.get_field_index(n)).fill_null(-1).to_numpy(zero_copy_only=False) for n in names))


def repeats(documents: DataFrame, units: Units, edges: Callable[[DataFrame], DataFrame], finish: Callable, schema: str,
            doc_id: str, text: str, keep: tuple[str, ...] = ()) -> DataFrame:
    """Documents with all their repeated windows, given to ``finish`` as (doc, text, stretches, kept columns).

    ``edges`` gets the texts of documents with edge stretches and returns those of their windows
    that occur earlier, as (doc, start, windows, source, source_start). The texts are shuffled by
    document once; Spark reuses that exchange for both joins. Documents without an id have no place
    in the order: they pass whole, and are no source for others.
    """
    source = documents.select(F.col(doc_id).cast("long").alias("doc"), F.col(text).alias("text"),
                              F.struct(F.lit(True).alias("__row"), *keep).alias("columns"))
    named, bits = distinct_keys(source.where("doc IS NOT NULL"))
    texts, rows = named.repartition("doc"), labelled(named, units)
    apart = edges(texts.join(by_document(rows.where("edge")), "doc", "left").where(F.col("stretches").isNotNull())
                  .select("doc", "text", "stretches", "columns"))
    found = rows.where(~F.col("edge")).drop("edge").unionByName(
        apart.withColumns({"anchor": F.lit(0).cast("long"), "crowded": F.lit(0)}))
    whole = texts.join(by_document(found), "doc", "left").select("doc", "text", "stretches", "columns")
    nameless = source.where("doc IS NULL").select(
        "doc", "text", F.lit(None).cast(whole.schema["stretches"].dataType).alias("stretches"), "columns")
    # A union before ``finish`` would keep Spark from reusing the exchange of the texts.
    found = whole.mapInArrow(finish, schema).union(nameless.mapInArrow(finish, schema))
    if not bits:
        return found
    ids = {"doc_id": F.shiftright("doc_id", bits)}
    if "factors" in found.columns:
        ids["factors"] = F.transform("factors", lambda f: f.withField("source", F.shiftright(f["source"], bits)))
    return found.withColumns(ids)

"""Substring deduplication by relative Lempel-Ziv parsing.

The collection itself is the reference, cut into blocks that are indexed by word windows. A
document is factored greedily: where a window of ``length`` words occurs in an earlier document,
a factor starts, and it goes on as long as the source does. Factors are the output: document,
start and words, source document and start. What lies around a factor's end is checked too: every
window that crosses a boundary is looked up by itself, so a copy that goes on from another source
is found in full.

Only windows from documents with a smaller id count. Null and empty texts have no words, no
factors and the digest of the empty string. Texts shorter than a window are kept whole, and so are
rows without an id.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.llm import stretches as S
from ledgerline.llm import words as W

WINDOW_WORDS = 13
SEED_WORDS = 5


def _words(block: W.Block) -> tuple[np.ndarray, np.ndarray]:
    starts, ends, first = W.split(block, ~W.SPACE[block.data])
    return W.SpanHasher(block.data)(starts, ends), first


def _edge_windows(length: int):
    """The windows of edge stretches, one row each; one that repeats within its block already gets its source here."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0).to_numpy()
            for low, high, block in W.text_blocks(batch.column(1), W.BLOCK_BYTES // 2):
                of, start, count = S.lists(batch.column(2)[low:high], ("start", "windows"))
                hashes, first = _words(block)
                begin = W.spans_index(start, count)
                of = np.repeat(of, count)
                window, doc = S.RunHasher(hashes)(first[of] + begin, first[of] + begin + length), ids[low + of]
                order = np.lexsort((begin, doc, window))
                window, doc, begin = window[order], doc[order], begin[order]
                new = np.concatenate(([True], window[1:] != window[:-1]))[:len(window)]
                source = np.maximum.accumulate(np.where(new, np.arange(len(window)), 0))
                # Only first ones have to meet; the others may go anywhere.
                key = np.where(new, window, W.mix(doc.astype(np.uint64))).view(np.int64)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(key), pa.array(doc), pa.array(begin), pa.array(doc[source], mask=new),
                     pa.array(begin[source], mask=new)], ["window", "doc", "start", "source", "source_start"])

    return cut


def _look_up(texts: DataFrame, length: int) -> DataFrame:
    """Edge windows found in the index of the reference, with an earlier place."""
    windows = texts.mapInArrow(_edge_windows(length), "window long, doc long, start long, source long, source_start long")
    index = Window.partitionBy("window", F.col("source").isNull()).orderBy("doc", "start")
    found = windows.select("*", F.first("doc").over(index).alias("__doc"), F.first("start").over(index).alias("__start"))
    return found.select("doc", "start", F.lit(1).cast("long").alias("windows"), F.coalesce("source", "__doc").alias("source"),
                        F.when(F.col("source").isNull(), F.col("__start")).otherwise(F.col("source_start")).alias("source_start")
                        ).where("source != doc OR source_start != start")


def sources(found: tuple[np.ndarray, ...], ids: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each window of a block, the document and the start of its source; -1 where no earlier document has it.

    A repeat within one document takes over the source of the place it repeats.
    """
    of, start, count, source, source_start = found
    inner = W.spans_index(np.zeros(len(of), np.int64), count)
    of, source = np.repeat(of, count), np.repeat(source, count)
    at, origin = first[of] + np.repeat(start, count) + inner, np.repeat(source_start, count) + inner
    document, place = np.full(first[-1], -1), np.full(first[-1], -1)
    own = source == ids[of]
    document[at[~own]], place[at[~own]] = source[~own], origin[~own]
    at, origin = at[own], first[of[own]] + origin[own]
    while len(at):
        news = (document[at] < 0) & (document[origin] >= 0)
        if not news.any():
            break
        document[at[news]], place[at[news]] = document[origin[news]], place[origin[news]]
    return document, place


def factors(document: np.ndarray, place: np.ndarray, first: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """Greedy parse: a factor goes on while its source does. First word in the block, words, source, source start."""
    hits = np.flatnonzero(document >= 0)
    head = np.ones(len(hits), bool)
    before, now = hits[:-1], hits[1:]
    head[1:] = (now != before + 1) | (document[now] != document[before]) | (place[now] != place[before] + 1)
    head |= np.isin(hits, first)
    heads = np.flatnonzero(head)
    windows = np.diff(np.concatenate((heads, [len(hits)])))
    return hits[heads], windows + length - 1, document[hits[heads]], place[hits[heads]]


FACTOR = pa.struct([("start", pa.int64()), ("words", pa.int64()), ("source", pa.int64()), ("source_start", pa.int64())])


def remove_repeats(documents: DataFrame, length: int = WINDOW_WORDS, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Documents without the words that factors cover: doc_id, n_words, n_removed, kept_sha256, kept_text, factors."""

    def finish(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low, high, block in W.text_blocks(batch.column(1)):
                begins, ends, first = W.split(block, ~W.SPACE[block.data])
                found = S.lists(batch.column(2)[low:high], ("start", "windows", "source", "source_start"))
                start, count, source, source_start = factors(
                    *sources(found, batch.column(0)[low:high].fill_null(-1).to_numpy(), first), first, length)
                removed = W.covered(start, count, len(begins))
                kept = np.flatnonzero(~removed)
                data = np.append(block.data, np.uint8(32))
                places = W.spans_index(begins[kept], ends[kept] + 1 - begins[kept])
                joined = data[places]
                offsets = np.concatenate(([0], np.cumsum(ends[kept] + 1 - begins[kept])))
                joined[offsets[1:] - 1] = 32
                bounds = offsets[np.searchsorted(kept, first)]
                whole = joined.tobytes()
                texts = [whole[a:max(a, b - 1)] for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist())]
                cuts = np.searchsorted(start, first).astype(np.int32)
                start = start - np.repeat(first[:-1], np.diff(cuts))
                yield pa.RecordBatch.from_arrays([
                    batch.column(0)[low:high], pa.array(np.diff(first)),
                    pa.array(np.diff(np.searchsorted(np.flatnonzero(removed), first))),
                    pa.array([hashlib.sha256(t).hexdigest() for t in texts], pa.string()),
                    pa.array(texts, pa.binary()).cast(pa.string()),
                    pa.ListArray.from_arrays(pa.array(cuts), pa.StructArray.from_arrays(
                        [pa.array(x) for x in (start, count, source, source_start)], fields=list(FACTOR)))],
                    ["doc_id", "n_words", "n_removed", "kept_sha256", "kept_text", "factors"])

    return S.repeats(documents, S.Units(_words, length, min(SEED_WORDS, length)), lambda texts: _look_up(texts, length), finish,
                     "doc_id long, n_words long, n_removed long, kept_sha256 string, kept_text string, "
                     "factors array<struct<start: long, words: long, source: long, source_start: long>>", doc_id, text)

"""Removal of repeated byte strings, decided on suffix arrays.

A byte goes if a string of ``length`` bytes covers it that also starts earlier: in a document with
a smaller id, or earlier in the same document. Long copies are recognised as whole stretches; the
edges of copies, where texts begin to differ, are sorted: each shard of edge texts gets its suffix
array by external induced sorting, and neighbours that share ``length`` bytes are repeats. Where a
passage stands in very many texts, its edges would all meet in one shard; there each string goes by
its own hash instead, and equal hashes are repeats.

Texts count as UTF-8, null as empty, and matches never cross documents. Bytes that are left need
not be valid UTF-8 where a match ends within a character. Rows without an id stay whole.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm import stretches as S
from ledgerline.llm import words as W
from ledgerline.llm.suffix_sorting import LIMIT, SuffixSorter

WINDOW_BYTES = 100
SEED_BYTES = 28


def _bytes(block: W.Block) -> tuple[np.ndarray, np.ndarray]:
    return W.BYTE_VALUE[block.data], block.offsets


def _edge_texts(length: int):
    """The text of each edge stretch, with its anchor and place; of crowded anchors, the hash and place of each string."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low, high, block in W.text_blocks(batch.column(1)):
                of, anchor, start, count, crowded = S.lists(batch.column(2)[low:high], ("anchor", "start", "windows", "crowded"))
                if crowded.any():
                    many = crowded > 0
                    owner = np.repeat(of[many], count[many])
                    at = W.spans_index(block.offsets[of[many]] + start[many], count[many])
                    strings = S.RunHasher(W.BYTE_VALUE[block.data])(at, at + length)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(strings.view(np.int64)), batch.column(0).take(pa.array(owner + low)),
                         pa.array(at - block.offsets[owner]), pa.nulls(len(at), pa.binary())], ["anchor", "doc", "start", "piece"])
                    of, anchor, start, count = (x[~many] for x in (of, anchor, start, count))
                size = count + length - 1
                offsets = np.concatenate(([0], np.cumsum(size))).astype(np.int32)
                piece = block.data[W.spans_index(block.offsets[of] + start, size)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(anchor), batch.column(0).take(pa.array(of + low)), pa.array(start),
                     pa.Array.from_buffers(pa.binary(), len(of), [None, pa.py_buffer(offsets), pa.py_buffer(piece)])],
                    ["anchor", "doc", "start", "piece"])

    return cut


def after_first(group: np.ndarray, doc: np.ndarray, start: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Order by group and place; in that order, which rows open a group and which lie after its first place."""
    order = np.lexsort((start, doc, group))
    first = np.concatenate(([True], group[order][1:] != group[order][:-1]))[:len(order)]
    earliest = order[np.maximum.accumulate(np.where(first, np.arange(len(order)), 0))]
    return order, first, (doc[order] != doc[earliest]) | (start[order] != start[earliest])


def repeats_in_shard(pieces: np.ndarray, offsets: np.ndarray, doc: np.ndarray, start: np.ndarray, length: int) -> np.ndarray:
    """For each byte of the joined pieces, whether the string of ``length`` bytes there also occurs earlier."""
    repeated = np.zeros(len(pieces), bool)
    held = np.zeros(0, np.int64)  # the earliest string of a run that may go on
    for at, common in SuffixSorter(pieces):
        piece = np.searchsorted(offsets, at, "right") - 1
        new = common < length
        run = np.cumsum(new) + 1
        inside = at + length <= offsets[piece + 1]
        at, run = np.concatenate((held, at[inside])), np.concatenate((np.ones(len(held), np.int64), run[inside]))
        piece = np.searchsorted(offsets, at, "right") - 1
        order, first, later = after_first(run, doc[piece], start[piece] + at - offsets[piece])
        repeated[at[order[later]]] = True
        held = at[order[first & (run[order] == new.sum() + 1)]]
    return repeated


def _sort_shard(length: int):
    """Repeated windows of all edge texts that one task holds."""

    def sort(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names, parts, strings = ["doc", "start", "windows", "source", "source_start"], [], []
        for batch in batches:
            hashed = batch.column(3).is_null()
            if batch.column(3).null_count:
                strings.append([c.to_numpy() for c in batch.filter(hashed).columns[:3]])
                batch = batch.filter(pc.invert(hashed))
            if batch.num_rows:
                parts.append((batch.column(1).to_numpy(), batch.column(2).to_numpy(), *W.byte_strings(batch.column(3))))
        if strings:
            key, doc, start = (np.concatenate(x) for x in zip(*strings))
            order, _, later = after_first(key, doc, start)
            again = order[later]
            none = pa.nulls(len(again), pa.int64())
            yield pa.RecordBatch.from_arrays(
                [pa.array(doc[again]), pa.array(start[again]), pa.array(np.ones(len(again), np.int64)), none, none], names)
        if not parts:
            return
        doc, start, sizes, pieces = (np.concatenate(x) for x in zip(*parts))
        del parts
        offsets = np.concatenate(([0], np.cumsum(sizes)))
        repeated = repeats_in_shard(pieces, offsets, doc, start, length)
        begins, ends, _ = W.split(W.Block(pieces, offsets), repeated)
        piece = np.searchsorted(offsets, begins, "right") - 1
        none = pa.nulls(len(begins), pa.int64())
        yield pa.RecordBatch.from_arrays(
            [pa.array(doc[piece]), pa.array(start[piece] + begins - offsets[piece]), pa.array(ends - begins), none, none], names)

    return sort


def remove_repeats(documents: DataFrame, length: int = WINDOW_BYTES, doc_id: str = "doc_id", text: str = "text",
                   keep: tuple[str, ...] = ()) -> DataFrame:
    """Per document: doc_id, n_bytes, n_removed, n_spans, kept_sha256, kept_text and the kept columns as a struct.

    The digest is that of the bytes left; kept_text leaves out what is no longer a whole character.
    Strings may be as long as common prefixes are told apart, which is 127 bytes.
    """
    if length > LIMIT:
        raise ValueError(f"repeated strings are found up to a length of {LIMIT} bytes")
    columns = documents.select(F.struct(F.lit(True).alias("__row"), *keep)).schema[0].dataType.simpleString()

    def edges(texts: DataFrame) -> DataFrame:
        pieces = texts.mapInArrow(_edge_texts(length), "anchor long, doc long, start long, piece binary")
        return pieces.repartition("anchor").mapInArrow(
            _sort_shard(length), "doc long, start long, windows long, source long, source_start long")

    def finish(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low, high, block in W.text_blocks(batch.column(1)):
                of, start, count = S.lists(batch.column(2)[low:high], ("start", "windows"))
                removed = W.covered(block.offsets[of] + start, count + length - 1, len(block.data))
                kept, bounds = block.data[~removed].tobytes(), np.concatenate(([0], np.cumsum(~removed)))[block.offsets]
                texts = [kept[a:b] for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist())]
                size = np.diff(block.offsets)
                yield pa.RecordBatch.from_arrays([
                    batch.column(0)[low:high], pa.array(size), pa.array(size - np.diff(bounds)),
                    pa.array(np.diff(W.split(block, removed)[2])), pa.array([hashlib.sha256(t).hexdigest() for t in texts], pa.string()),
                    pa.array([t.decode("utf-8", "ignore") for t in texts], pa.string()), batch.column(3)[low:high]],
                    ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept_text", "columns"])

    return S.repeats(documents, S.Units(_bytes, length, min(SEED_BYTES, length)), edges, finish,
                     "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept_text string, "
                     f"columns {columns}", doc_id, text, keep)

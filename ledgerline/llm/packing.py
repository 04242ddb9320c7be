"""Packing tokenized documents into sequences of a fixed length: best fit, planned on the length histogram.

1. Documents become token ids with a closing 0; only those longer than a sequence are cut.
2. Spark counts the pieces per length. Best fit, longest first, then packs *counts*: sequences
   with equal free space are one group, so the plan has a bounded size whatever the number of
   documents.
3. Pieces take planned slots: each has a rank among the pieces of its length, and the plan says
   for ranges of ranks which sequences and offsets they fill.

Null and empty texts are one closing token. An empty table gives no rows.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.llm import words as W
from ledgerline.llm.storage import stored

SEQUENCE_TOKENS = 2048
PIECES_PER_GROUP = 200_000
CACHED_WORDS = 3_000_000


class WordIds:
    """Token ids of words by their hash, for tokenizers that never join text across white space.

    Most words of a text occur again and again, so the tokenizer only sees new ones.
    """

    def __init__(self, specification: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(specification)
        if self._encode("a b") != self._encode("a") + self._encode("b"):
            raise ValueError("the tokenizer keeps white space; packing needs one that encodes words on their own")
        self._clear()

    def _encode(self, text: str) -> list[int]:
        return self.tokenizer.encode(text, add_special_tokens=False).ids

    def _clear(self) -> None:
        self.keys, self.starts, self.lengths = np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64)
        self.ids = np.zeros(0, np.uint32)

    def _learn(self, keys: np.ndarray, words: list[str]) -> None:
        for low in range(0, len(words), 20_000):
            part = words[low:low + 20_000]
            encoded = self.tokenizer.encode(" ".join(part), add_special_tokens=False)
            begins = np.concatenate(([0], np.cumsum([len(w) + 1 for w in part])))
            at = np.array([a for a, _ in encoded.offsets], np.int64)
            first = np.searchsorted(at, begins)
            place = np.searchsorted(self.keys, keys[low:low + 20_000])
            self.starts = np.insert(self.starts, place, first[:-1] + len(self.ids))
            self.lengths = np.insert(self.lengths, place, np.diff(first))
            self.keys = np.insert(self.keys, place, keys[low:low + 20_000])
            self.ids = np.concatenate((self.ids, np.array(encoded.ids, np.uint32)))

    def __call__(self, block: W.Block) -> tuple[np.ndarray, np.ndarray]:
        """All ids of a block of documents, each document closed by 0, and the documents' offsets."""
        starts, ends, first = W.split(block, ~W.SPACE[block.data])
        keys, example, of = np.unique(W.SpanHasher(block.data)(starts, ends), return_index=True, return_inverse=True)
        if len(self.keys) + len(keys) > CACHED_WORDS:
            self._clear()
        place = np.searchsorted(self.keys, keys)
        known = np.zeros(len(keys), bool)
        inside = place < len(self.keys)
        known[inside] = self.keys[place[inside]] == keys[inside]
        if not known.all():
            new = example[~known]
            data = block.data.tobytes()
            self._learn(keys[~known], [data[a:b].decode() for a, b in zip(starts[new], ends[new])])
            place = np.searchsorted(self.keys, keys)
        place = place[of]
        lengths = self.lengths[place]
        before = np.concatenate(([0], np.cumsum(lengths)))
        offsets = before[first] + np.arange(block.size + 1)
        ids = np.zeros(offsets[-1], np.uint32)
        closing = np.zeros(len(ids), bool)
        closing[offsets[1:] - 1] = True
        ids[~closing] = self.ids[W.spans_index(self.starts[place], lengths)]
        return ids, offsets


_encoders: dict[int, WordIds] = {}


def tokenize(documents: DataFrame, tokenizer_file: str, tokens: int = SEQUENCE_TOKENS, doc_id: str = "doc_id",
             text: str = "text") -> DataFrame:
    """Pieces of at most ``tokens`` ids: id, piece, start, length and the CRC-32 of the ids as 32-bit little-endian."""
    with open(tokenizer_file, encoding="utf-8") as file:
        shared = documents.sparkSession.sparkContext.broadcast(file.read())
    key = zlib.crc32(tokenizer_file.encode())

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoders.get(key) or _encoders.setdefault(key, WordIds(shared.value))
        for batch in batches:
            for low, _, block in W.text_blocks(batch.column(1)):
                ids, offsets = encoder(block)
                count = -(-np.diff(offsets) // tokens)
                of = np.repeat(np.arange(block.size), count)
                piece = W.spans_index(np.zeros(block.size, np.int64), count)
                start = piece * tokens
                length = np.minimum(tokens, np.diff(offsets)[of] - start)
                begin, data = 4 * (offsets[of] + start), memoryview(ids.astype("<u4").tobytes())
                crc = [zlib.crc32(data[a:b]) for a, b in zip(begin.tolist(), (begin + 4 * length).tolist())]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(of + low)), pa.array(piece.astype(np.int32)), pa.array(start),
                     pa.array(length), pa.array(crc, pa.int64())], [doc_id, "piece", "start", "length", "ids_crc32"])

    kind = documents.schema[doc_id].dataType.simpleString()
    return documents.select(doc_id, text).mapInArrow(
        pieces, f"`{doc_id}` {kind}, piece int, start long, length long, ids_crc32 long")


def plan_slots(histogram: Mapping[int, int], capacity: int) -> np.ndarray:
    """Best fit, longest first, over counts of lengths.

    Rows are (length, first rank, pieces per sequence, first sequence, offset): the pieces of that
    length from that rank on fill the sequences one after another, so many in each.
    """
    slots: list[tuple[int, int, int, int, int]] = []
    free: dict[int, list[tuple[int, int]]] = {}  # by free space: ranges of sequences
    used = 0
    for length in sorted(histogram, reverse=True):
        rank, left = 0, histogram[length]
        while left:
            space = min((s for s in free if s >= length), default=capacity)
            if space in free:
                start, count = free[space].pop()
                if not free[space]:
                    del free[space]
            else:
                start, count = used, -(-left // (capacity // length))
                used += count
            each = space // length
            full = min(count, left // each)
            for first, sequences, taken in ((start, full, each), (start + full, int(full < count), left - full * each)):
                if sequences and taken:
                    taken = min(taken, each)
                    slots.append((length, rank, taken, first, capacity - space))
                    rank, left = rank + sequences * taken, left - sequences * taken
                    free.setdefault(space - taken * length, []).append((first, sequences))
                    full = full if taken == each else full + 1
            if full < count:
                free.setdefault(space, []).append((start + full, count - full))
            free.pop(0, None)
    return np.array(slots, np.int64).reshape(-1, 5)


def ranked(pieces: DataFrame, total: int, order: list[str]) -> DataFrame:
    """Pieces with their rank within their length; a frequent length is counted in many groups."""
    groups = math.ceil(total / PIECES_PER_GROUP)
    salted = pieces.withColumn("__group", F.pmod(F.xxhash64(*order), F.lit(groups)))
    sizes = salted.groupBy("length", "__group").agg(F.count(F.lit(1)).alias("__n"))
    before = sizes.select("length", "__group", (F.sum("__n").over(
        Window.partitionBy("length").orderBy("__group")) - F.col("__n")).alias("__before"))
    within = F.row_number().over(Window.partitionBy("length", "__group").orderBy(*order)) - 1
    return (salted.withColumn("__within", within).join(before, ["length", "__group"])
            .withColumn("__rank", F.col("__before") + F.col("__within")).drop("__group", "__before", "__within"))


def pack(documents: DataFrame, tokenizer_file: str, tokens: int = SEQUENCE_TOKENS, doc_id: str = "doc_id",
         text: str = "text") -> DataFrame:
    """Every piece with its sequence and its offset there; sequences are filled from 0 without gaps."""
    pieces = stored(tokenize(documents, tokenizer_file, tokens, doc_id, text))
    histogram = {row["length"]: row["n"] for row in pieces.groupBy("length").agg(F.count(F.lit(1)).alias("n")).collect()}
    plan = plan_slots(histogram, tokens)
    plan = plan[np.lexsort((plan[:, 1], plan[:, 0]))]
    names = [doc_id, "piece", "start", "length", "ids_crc32"]

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys = plan[:, 0] << 48 | plan[:, 1]
        for batch in batches:
            length, rank = (batch.column(i).to_numpy() for i in (3, 5))
            slot = plan[np.searchsorted(keys, length << 48 | rank, "right") - 1]
            number = rank - slot[:, 1]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:5], pa.array(slot[:, 3] + number // slot[:, 2]),
                 pa.array(slot[:, 4] + number % slot[:, 2] * length)], [*names, "sequence_id", "offset"])

    kind = documents.schema[doc_id].dataType.simpleString()
    return ranked(pieces, max(1, sum(histogram.values())), [doc_id, "piece"]).select(*names, "__rank").mapInArrow(
        place, f"`{doc_id}` {kind}, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long")

"""Near-duplicate groups: Jaccard join of word shingles with count-vector R-trees.

A document is the set of its distinct shingles. Documents link when the sets are similar enough;
groups are connected components of links.

1. Equal sets are one class, and one document of each class goes on.
2. Every set gets a few keys. Its most frequent shingles, half as many as similar sets share, are set
   aside, so that a common line brings few sets together. Of the others, those with the smallest
   hashes are keys. However the differences of two similar sets are spread, at 75 % more than half of
   what both keep is shared, so with 32 keys fewer than one pair in a thousand million has none in
   common; short sets always have one.
3. Sets with a common key meet under the smallest document that has it. There a count-vector R-tree
   finds the pairs whose bound allows the similarity, and exact counts decide. Large meetings are
   cut into blocks, and every two blocks meet.

Null text, and text without words, has no shingles and no links. Text with fewer words than a
shingle is one shingle. Rows without an id are in no group: their component_id is null. Equal rows are
one document.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm import words as W
from ledgerline.llm.components import components
from ledgerline.llm.count_tree import linked_groups
from ledgerline.llm.row_keys import distinct_keys
from ledgerline.llm.storage import stored

SHINGLE_WORDS = 5
PERCENT = 75
KEYS = 32
SLOT_BITS = 18
MEETING_SHINGLES = 4_000_000
TOKEN_BYTES = 6  # of a shingle's hash that travel: two sets of 20,000 shingles agree by chance once in 700,000 pairs


def shingles(block: W.Block, words: int = SHINGLE_WORDS) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all shingles of a block's documents in lower case, and each document's first."""
    data = W.LOWER[block.data]
    starts, ends, first = W.split(block, ~W.SPACE[data])
    hashes = W.SpanHasher(data)(starts, ends)
    size = np.diff(first)
    count = np.where(size < words, np.minimum(size, 1), size - words + 1)
    begin = W.spans_index(first[:-1], count)
    offsets = np.concatenate(([0], np.cumsum(count)))
    found = W.windows(np.concatenate((hashes, np.zeros(words, np.uint64))), words)[begin]
    for few in range(1, words):  # windows of short texts would run into the next document
        short = np.flatnonzero(size == few)
        own = np.zeros((len(short), words), np.uint64)
        own[:, :few] = hashes[first[short][:, None] + np.arange(few)]
        found[offsets[short]] = W.windows(own.ravel(), words)[::words] if len(short) else 0
    return found, offsets


def distinct(found: np.ndarray, offsets: np.ndarray, levels: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingles of each document, rare ones first and then by hash; offsets."""
    of = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    rank = levels[found >> np.uint64(64 - SLOT_BITS)].astype(np.uint64) << np.uint64(58) | W.mix(found) >> np.uint64(6)
    bits = np.uint64(int(len(offsets)).bit_length())
    order = np.argsort(of.astype(np.uint64) << (np.uint64(64) - bits) | rank >> bits)
    found, of = found[order], of[order]
    new = np.concatenate(([True], (found[1:] != found[:-1]) | (of[1:] != of[:-1])))[:len(found)]
    return found[new], np.searchsorted(of[new], np.arange(len(offsets)))


def frequency_levels(texts: DataFrame, words: int) -> np.ndarray:
    """How far each slot of shingle hashes is above the mean, in powers of two; counted over all texts."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(1 << SLOT_BITS, np.int64)
        for batch in batches:
            for _, _, block in W.text_blocks(batch.column(1)):
                total += np.bincount((shingles(block, words)[0] >> np.uint64(64 - SLOT_BITS)).astype(np.int64), minlength=len(total))
        parts = total.reshape(16, -1)
        yield pa.RecordBatch.from_arrays([pa.array(range(16), pa.int32()), pa.array([p.tobytes() for p in parts], pa.binary())],
                                         ["part", "counts"])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[int, np.ndarray] = {}
        for batch in batches:
            for part, counts in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                totals[part] = totals.get(part, 0) + np.frombuffer(counts, np.int64)
        if totals:
            yield pa.RecordBatch.from_arrays([pa.array(list(totals), pa.int32()), pa.array(
                [t.tobytes() for t in totals.values()], pa.binary())], ["part", "counts"])

    schema = "part int, counts binary"
    rows = dict(map(tuple, texts.mapInArrow(count, schema).repartition(16, "part").mapInArrow(add, schema).collect()))
    total = np.concatenate([np.frombuffer(rows[i], np.int64) for i in range(16)]) if rows else np.zeros(1 << SLOT_BITS)
    return np.log2(np.maximum(1, total / max(1, total.mean()))).astype(np.uint8)


def chosen_keys(found: np.ndarray, offsets: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Keys of each set, whose shingles come rare ones first, and each set's first key."""
    size = np.diff(offsets)
    rare = size - size * percent // 200
    part = found[W.spans_index(offsets[:-1], rare)]
    order = np.lexsort((W.mix(part + np.uint64(3)), np.repeat(np.arange(len(size)), rare)))
    taken = np.minimum(rare, KEYS)
    return part[order[W.spans_index(np.cumsum(rare) - rare, taken)]], np.concatenate(([0], np.cumsum(taken)))


def signatures(texts: DataFrame, levels: np.ndarray, words: int, percent: int) -> DataFrame:
    """Per document: hash of its text, size and 128-bit hash of its set, and its keys."""
    shared = texts.sparkSession.sparkContext.broadcast(levels)

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low, high, block in W.text_blocks(batch.column(1)):
                found, offsets = distinct(*shingles(block, words), shared.value)
                sums = []
                for salt in (1, 2):
                    total = np.concatenate((np.zeros(1, np.uint64), np.cumsum(W.mix(found + np.uint64(salt)), dtype=np.uint64)))
                    sums.append(pa.array((total[offsets[1:]] - total[offsets[:-1]]).view(np.int64)))
                keys, cuts = chosen_keys(found, offsets, percent)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0)[low:high], batch.column(2)[low:high], pa.array(np.diff(offsets)), *sums,
                     pa.ListArray.from_arrays(pa.array(cuts.astype(np.int32)), pa.array(keys.view(np.int64)))],
                    ["doc", "text_hash", "size", "set_a", "set_b", "keys"])

    hashed = texts.select("doc", "text", F.xxhash64("text").alias("text_hash"))
    return hashed.mapInArrow(sign, "doc long, text_hash long, size long, set_a long, set_b long, keys array<long>")


def meetings(classes: DataFrame) -> DataFrame:
    """Where each set has to appear: (doc, list of (hub, low, high)), for sets that share a key with another."""
    keyed = classes.select("doc", "size", F.explode("keys").alias("key"))
    hubs = keyed.groupBy("key").agg(F.min("doc").alias("hub"), F.max("doc").alias("last")).where("hub < last")
    member = keyed.join(hubs, "key").select("hub", "doc", "size").distinct()
    blocks = member.groupBy("hub").agg(F.ceil(F.sum("size") / MEETING_SHINGLES).cast("int").alias("blocks"))
    own = F.pmod(F.xxhash64("doc"), F.col("blocks")).cast("int")
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    placed = member.join(blocks, "hub").select("hub", "doc", own.alias("own"), other.alias("other"))
    return placed.groupBy("doc").agg(F.collect_list(F.struct(
        "hub", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"))).alias("places"))


def links(texts: DataFrame, places: DataFrame, words: int, percent: int) -> DataFrame:
    """Links that connect every group of similar sets within each meeting, as (a, b)."""
    no_levels = np.zeros(1 << SLOT_BITS, np.uint8)

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low, high, block in W.text_blocks(batch.column(1)):
                found, offsets = distinct(*shingles(block, words), no_levels)
                part = batch.column(2)[low:high]
                of, flat = np.repeat(np.arange(high - low), part.value_lengths().to_numpy()), part.flatten()
                data = found.astype(">u8").view(np.uint8).reshape(-1, 8)[:, :TOKEN_BYTES].tobytes()
                sets = [data[TOKEN_BYTES * a:TOKEN_BYTES * b] for a, b in zip(offsets[:-1].tolist(), offsets[1:].tolist())]
                yield pa.RecordBatch.from_arrays([*flat.flatten(), batch.column(0).take(pa.array(of + low)),
                                                  pa.array([sets[i] for i in of], pa.binary())], ["hub", "low", "high", "doc", "tokens"])

    def meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for doc, sizes, tokens in _runs(batches):
            whole = np.zeros((len(tokens) // TOKEN_BYTES, 8), np.uint8)
            whole[:, :TOKEN_BYTES] = tokens.reshape(-1, TOKEN_BYTES)
            group = linked_groups(whole.view(">u8").ravel().astype(np.uint64),
                                  np.concatenate(([0], np.cumsum(sizes // TOKEN_BYTES))), percent)
            apart = np.flatnonzero(group != np.arange(len(group)))
            yield pa.RecordBatch.from_arrays([pa.array(doc[apart]), pa.array(doc[group[apart]])], ["a", "b"])

    sent = texts.join(places, "doc").mapInArrow(send, "hub long, low int, high int, doc long, tokens binary")
    meeting = ["hub", "low", "high"]
    return sent.repartition(*meeting).sortWithinPartitions(*meeting).mapInArrow(meet, "a long, b long")


def _runs(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Documents, lengths and tokens of each meeting, from rows sorted by meeting."""
    held: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
    latest = None
    for batch in batches:
        if not batch.num_rows:
            continue
        place = np.stack([batch.column(i).to_numpy() for i in range(3)], axis=1)
        heads = np.concatenate(([0], np.flatnonzero((place[1:] != place[:-1]).any(axis=1)) + 1, [len(place)]))
        for low, high in zip(heads[:-1], heads[1:]):
            if latest is not None and (place[low] != latest).any():
                yield tuple(np.concatenate(x) for x in zip(*held))
                held = []
            latest = place[low]
            held.append((batch.column(3)[low:high].to_numpy(), *(x.copy() for x in W.byte_strings(batch.column(4)[low:high]))))
    if held:
        yield tuple(np.concatenate(x) for x in zip(*held))


def near_duplicates(documents: DataFrame, words: int = SHINGLE_WORDS, percent: int = PERCENT, doc_id: str = "doc_id",
                    text: str = "text") -> DataFrame:
    """Per document: doc_id, n_shingles, component_id (the smallest id of its group), text_hash and is_first.

    ``is_first`` marks the document that its group is named after. Rows with one id and different texts are
    documents of their own; ``text_hash``, the text's xxhash64, tells them apart.
    """
    texts, bits = distinct_keys(documents.select(F.col(doc_id).cast("long").alias("doc"), F.col(text).alias("text")))
    signed = stored(signatures(texts, frequency_levels(texts, words), words, percent))
    same = ["set_a", "set_b", "size"]
    first = signed.where("size > 0 AND doc IS NOT NULL").groupBy(*same).agg(F.min("doc").alias("first"))
    classes = signed.join(first.select(F.col("first").alias("doc")), "doc")
    group = components(links(texts, meetings(classes), words, percent))
    component = F.coalesce("component", "first", "doc")
    return (signed.join(first, same, "left").join(group, F.col("first") == F.col("node"), "left")
            .select(F.shiftright("doc", bits).alias("doc_id"), F.col("size").alias("n_shingles"),
                    F.when(F.col("doc").isNotNull(), F.shiftright(component, bits)).alias("component_id"),
                    "text_hash", (component == F.col("doc")).alias("is_first")))

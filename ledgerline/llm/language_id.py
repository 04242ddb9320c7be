"""Language identification: multinomial naive Bayes over hashed character n-grams.

Spark counts the n-grams of every labelled text per language; the log-probability matrix has a
fixed size (buckets x languages) and is broadcast. Texts are scored in batches: the matrix rows
of a text's n-grams are added up, in numpy, for many texts at once.

A text that is null or has no letter is ``und`` with score 0. Rows with null labels teach
nothing. Without any labelled row every text is ``und``. Ties go to the first language in
alphabetical order.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.words import mix

UNKNOWN = "und"
ORDERS = (1, 2, 3)
BUCKET_BITS = 15
BLOCK_CHARACTERS = 1_000_000


def _blocks(texts: list[str | None]) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Texts in lower case with a space on both sides, as code points: first, end, code points, text offsets."""
    low, size, parts = 0, 0, []
    for i, text in enumerate(texts):
        parts.append(f" {(text or '').lower()} ")
        size += len(parts[-1])
        if size >= BLOCK_CHARACTERS or i + 1 == len(texts):
            offsets = np.concatenate(([0], np.cumsum([len(p) for p in parts])))
            yield low, i + 1, np.frombuffer("".join(parts).encode("utf-32-le", "surrogatepass"), np.uint32), offsets
            low, size, parts = i + 1, 0, []


def ngram_buckets(points: np.ndarray, bits: int = BUCKET_BITS) -> Iterator[np.ndarray]:
    """For each n-gram order, the bucket of the n-gram that starts at each character (the last ones are short)."""
    key = np.zeros(len(points), np.uint64)
    for order in range(1, max(ORDERS) + 1):
        shifted = np.zeros(len(points), np.uint64)
        shifted[:len(points) - order + 1] = points[order - 1:]
        key = key * np.uint64(0x110000) + shifted
        if order in ORDERS:
            yield (mix(key + np.uint64(order)) >> np.uint64(64 - bits)).astype(np.int64)


def fit(examples: DataFrame, text: str = "text", lang: str = "lang", bits: int = BUCKET_BITS) -> tuple[list[str], np.ndarray]:
    """Languages and their log-probabilities (buckets x languages), from all rows with a text and a label."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            labels = np.array(batch.column(1).to_pylist(), object)
            for low, high, points, offsets in _blocks(batch.column(0).to_pylist()):
                owner = np.repeat(np.arange(high - low), np.diff(offsets))
                names, codes = np.unique(labels[low:high].astype(str), return_inverse=True)
                for grams in ngram_buckets(points, bits):
                    found = np.bincount(codes[owner] << bits | grams, minlength=len(names) << bits).reshape(len(names), -1)
                    for name, row in zip(names, found):
                        totals[name] = totals.get(name, 0) + row
        for name, row in totals.items():
            used = np.flatnonzero(row)
            yield pa.RecordBatch.from_arrays([pa.array([name] * len(used), pa.string()), pa.array(used), pa.array(row[used])],
                                             ["lang", "bucket", "n"])

    counted = (examples.select(F.col(text), F.col(lang)).where(F.col(text).isNotNull() & F.col(lang).isNotNull())
               .mapInArrow(count, "lang string, bucket long, n long").groupBy("lang", "bucket").agg(F.sum("n").alias("n")))
    rows = counted.toPandas()
    languages = sorted(rows["lang"].unique())
    matrix = np.full((1 << bits, len(languages)), 0.5)
    matrix[rows["bucket"], np.searchsorted(np.array(languages, dtype=object), rows["lang"])] += rows["n"]
    return languages, np.log(matrix / matrix.sum(axis=0)).astype(np.float32)


def score_texts(texts: list[str | None], matrix: np.ndarray) -> np.ndarray:
    """Mean log-probability of each text's n-grams under each language (texts x languages)."""
    bits, parts = int(matrix.shape[0]).bit_length() - 1, []
    for low, high, points, offsets in _blocks(texts):
        total = np.zeros((high - low, matrix.shape[1]))
        for grams in ngram_buckets(points, bits):
            for k in range(matrix.shape[1]):
                total[:, k] += np.add.reduceat(matrix[:, k][grams], offsets[:-1], dtype=np.float64)
        parts.append(total / (len(ORDERS) * np.diff(offsets))[:, None])
    return np.concatenate(parts) if parts else np.zeros((0, matrix.shape[1]))


def predict(documents: DataFrame, model: tuple[list[str], np.ndarray], keep: list[str | Column], text: str = "text") -> DataFrame:
    """The kept columns with ``lang_pred`` and ``score``, the winner's share of the evidence of 20 characters."""
    languages, matrix = model
    names = np.array([*languages, UNKNOWN], object)
    shared = documents.sparkSession.sparkContext.broadcast(matrix)
    source = documents.select(*keep, F.col(text).alias("__text"),
                              F.coalesce(F.col(text).rlike(r"\p{L}"), F.lit(False)).alias("__letters"))
    kept = source.schema.names[:-2]

    def label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            letters = batch.column(len(kept) + 1).to_numpy(zero_copy_only=False).astype(bool)
            best, score = np.full(batch.num_rows, len(languages)), np.zeros(batch.num_rows)
            if languages and batch.num_rows:
                evidence = 20 * score_texts(batch.column(len(kept)).to_pylist(), shared.value)
                share = np.exp(evidence - evidence.max(axis=1, keepdims=True))
                share /= share.sum(axis=1, keepdims=True)
                best = np.where(letters, share.argmax(axis=1), best)
                score = np.where(letters, share.max(axis=1), 0.0)
            yield pa.RecordBatch.from_arrays([*batch.columns[:-2], pa.array(names[best], pa.string()), pa.array(score)],
                                             [*kept, "lang_pred", "score"])

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in source.schema.fields[:-2])
    return source.mapInArrow(label, f"{schema}, lang_pred string, score double")

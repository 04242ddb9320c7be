"""Quality rules as a short-circuit cascade.

Every document gets its base counts. The rules then run one after another, each only on the
documents that all rules before it kept. Their order comes from a sample: Spark measures how
long each rule takes and how many documents it rejects, and the rule with the most rejections
per second goes first. The order changes the time taken, never the verdict.

Null text has no words; empty tables give empty results; input columns other than the id and
text are ignored, so clashing names do no harm.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm import words as W

SAMPLE_DOCUMENTS = 2000
MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30

SYMBOLS = np.zeros(256, bool)
SYMBOLS[list(b"#*$%&|<>")] = True
CONTINUATION = (np.arange(256) & 0xC0) == 0x80
UPPER, LOWER, MARKS = (np.zeros(256, bool) for _ in range(3))
UPPER[65:91] = LOWER[97:123] = True
MARKS[list(b"!?")] = True

#: Insults; a text that uses several of them is abusive rather than informative.
INSULTS = ("idiot idiots moron morons stupid dumb imbecile loser losers pathetic worthless disgusting scum trash "
           "garbage clown clowns fool vermin filth filthy bastard jerk freak degenerate lowlife retard scumbag").split()


def _share(block: W.Block, part: np.ndarray, whole: np.ndarray) -> np.ndarray:
    return block.count(part[block.data]) / np.maximum(1, block.count(whole[block.data]))


def symbol_heavy(block: W.Block) -> np.ndarray:
    """More than one visible byte in twenty is a mark-up symbol."""
    return _share(block, SYMBOLS, ~W.SPACE) > 0.05


def shouting(block: W.Block) -> np.ndarray:
    """More than a third of the unaccented letters are capitals."""
    return _share(block, UPPER, UPPER | LOWER) > 1 / 3


def exclaiming(block: W.Block) -> np.ndarray:
    """More than one visible byte in thirty is an exclamation or question mark."""
    return _share(block, MARKS, ~W.SPACE) > 1 / 30


def repeated_lines(block: W.Block) -> np.ndarray:
    """More than a third of the lines repeat an earlier line."""
    lines, copies = line_counts(block)
    return copies > lines / 3


def stuttering(block: W.Block) -> np.ndarray:
    """More than a fifth of the words repeat the word before them."""
    starts, ends, first = W.split(block, ~W.SPACE[block.data])
    hashes = W.SpanHasher(block.data)(starts, ends)
    again = np.flatnonzero(hashes[1:] == hashes[:-1]) + 1
    return 5 * np.diff(np.searchsorted(again, first)) > np.diff(first)


_INSULT_HASHES = np.sort(np.concatenate([W.SpanHasher(np.frombuffer(w.encode(), np.uint8))(np.array([0]), np.array([len(w)]))
                                         for w in INSULTS]))


def abusive(block: W.Block) -> np.ndarray:
    """Two insults or more, and at least one in 400 words."""
    data = W.LOWER[block.data]
    starts, ends, first = W.split(block, LOWER[data])
    short = np.flatnonzero(ends - starts <= max(map(len, INSULTS)))
    hashes = W.SpanHasher(data)(starts[short], ends[short])
    found = short[_INSULT_HASHES[np.searchsorted(_INSULT_HASHES, hashes) % len(INSULTS)] == hashes]
    hits = np.diff(np.searchsorted(found, first))
    return (hits >= 2) & (400 * hits >= np.diff(first))


RULES: dict[str, Callable[[W.Block], np.ndarray]] = {
    "symbol_heavy": symbol_heavy,
    "shouting": shouting,
    "exclaiming": exclaiming,
    "repeated_lines": repeated_lines,
    "stuttering": stuttering,
    "abusive": abusive,
}


def line_counts(block: W.Block) -> tuple[np.ndarray, np.ndarray]:
    """Per document: lines with a word, and those of them equal to an earlier line."""
    starts, ends, first = W.split(block, block.data != 10)
    visible = np.concatenate(([0], np.cumsum(~W.SPACE[block.data])))
    full = visible[ends] > visible[starts]
    of = W.owners(first)[full]
    _, later = W.repeated(W.SpanHasher(block.data)(starts[full], ends[full]), of)
    return np.bincount(of, minlength=block.size), np.bincount(of[later], minlength=block.size)


def base_counts(block: W.Block) -> dict[str, np.ndarray]:
    """Words, their characters, symbols, repeated lines, and words in 8-word windows found twice or more."""
    inside = ~W.SPACE[block.data]
    starts, ends, first = W.split(block, inside)
    begin = W.window_starts(first, 8)
    of = W.owners(first)
    again, _ = W.repeated(W.windows(W.SpanHasher(block.data)(starts, ends), 8)[begin], of[begin])
    twice = np.flatnonzero(W.covered(begin[again], 8, len(starts)))
    return {
        "n_words": np.diff(first),
        "word_chars": block.count(inside & ~CONTINUATION[block.data]),
        "n_symbols": block.count(SYMBOLS[block.data]),
        "n_dup_lines": line_counts(block)[1],
        "n_repeat_words": np.diff(np.searchsorted(twice, first)),
    }


def cascade(block: W.Block, alive: np.ndarray, order: list[str]) -> np.ndarray:
    """Documents that every rule keeps; each rule sees only what the rules before it kept."""
    alive = alive.copy()
    for name in order:
        left = np.flatnonzero(alive)
        if not len(left):
            break
        alive[left] = ~RULES[name](block.take(left))
    return alive


def rule_order(documents: DataFrame, text: str = "text", sample: int = SAMPLE_DOCUMENTS) -> list[str]:
    """Rule names by rejections per second of run time, measured by Spark tasks on at most ``sample`` documents."""

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, _, block in W.text_blocks(batch.column(0)):
                rows = []
                for name, rule in RULES.items():
                    began = time.perf_counter()
                    rejected = int(rule(block).sum())
                    rows.append({"rule": name, "rejected": rejected, "seconds": time.perf_counter() - began})
                yield pa.RecordBatch.from_pylist(rows, pa.schema(
                    [("rule", pa.string()), ("rejected", pa.int64()), ("seconds", pa.float64())]))

    found = (documents.select(text).where(F.col(text).isNotNull()).limit(sample)
             .mapInArrow(measure, "rule string, rejected long, seconds double")
             .groupBy("rule").agg((F.sum("rejected") / F.greatest(F.sum("seconds"), F.lit(1e-9))).alias("gain")).collect())
    gain = {row["rule"]: row["gain"] for row in found}
    return sorted(RULES, key=lambda name: -gain.get(name, 0.0))


def judge_quality(documents: DataFrame, doc_id: str = "doc_id", text: str = "text", sample: int = SAMPLE_DOCUMENTS) -> DataFrame:
    """Base counts, whether they fail, and the verdict of the whole cascade for every document."""
    order = rule_order(documents, text, sample)

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low, high, block in W.text_blocks(batch.column(1)):
                counts = base_counts(block)
                failed = (counts["n_words"] < MIN_WORDS) | (
                    100 * counts["n_repeat_words"] > MAX_REPEATED_PERCENT * counts["n_words"])
                columns = [batch.column(0)[low:high], *(pa.array(c.astype(np.int64)) for c in counts.values()),
                           pa.array(failed), pa.array(cascade(block, ~failed, order))]
                yield pa.RecordBatch.from_arrays(columns, [doc_id, *counts, "base_failed", "kept"])

    kind = documents.schema[doc_id].dataType.simpleString()
    return documents.select(doc_id, text).mapInArrow(
        judge, f"`{doc_id}` {kind}, n_words long, word_chars long, n_symbols long, n_dup_lines long, "
               "n_repeat_words long, base_failed boolean, kept boolean")

"""Main text of web pages: a bidirectional LSTM labels every text block in the context of its page.

A block is described by the names on its element path (elements, and words of class, id and role),
by hashed words and by a few numbers. The labeller is trained on a bounded sample of pages whose
markup tells the article from the rest. So that it learns more than one site's habits, each page is
also shown with its containers renamed as other sites name them, with foreign blocks such as
notices and comments mixed in.

Null and empty pages have no text. Text outside any element is a block like others.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm import words as W
from ledgerline.llm.page_blocks import PageBlock, page_blocks
from ledgerline.llm.sequence_labeller import SequenceLabeller

TRAINING_PAGES = 600
TRAINING_LENGTH = 200_000  # characters of a page to learn from; together with the number of pages this bounds the driver's memory
BLOCKS_AT_ONCE = 60  # a longer page is learnt in several pieces
ROUNDS = 12
NAME_BUCKETS, WORD_BUCKETS = 512, 256
NUMBERS = 4
PAGES_AT_ONCE = 128

#: Names of containers that hold the article, and of those that hold other things.
ARTICLE = "article main content post entry story body text".split()
OTHER = ("nav menu navigation navbar breadcrumb header masthead topbar footer bottom copyright aside sidebar widget related "
         "recommended ad ads advert advertisement sponsored promo banner cookie consent notice alert popup modal newsletter "
         "subscribe signup form login search share social comments comment respond reply discussion disqus tags pagination").split()


@lru_cache(100_000)
def _name_buckets(names: frozenset[str]) -> np.ndarray:
    return np.unique([zlib.crc32(n.encode()) % NAME_BUCKETS for n in names]).astype(np.int64)


def _word_shares(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Bucket of each word, the text it belongs to, and its share of that text."""
    buckets, of = [], []
    for low, _, block in W.text_blocks(pa.array(texts, pa.string())):
        data = W.LOWER[block.data]
        starts, ends, first = W.split(block, ~W.SPACE[data])
        buckets.append((W.SpanHasher(data)(starts, ends) % np.uint64(WORD_BUCKETS)).astype(np.int64))
        of.append(W.owners(first) + low)
    buckets, of = np.concatenate(buckets), np.concatenate(of)
    return buckets, of, 1 / np.bincount(of, minlength=len(texts))[of]


def _numbers(blocks: list[PageBlock]) -> np.ndarray:
    return np.array([(np.log1p(len(b.text)) / 5, b.linked, b.text[-1] in ".!?", len(b.text) > 80) for b in blocks], float)


def _features(blocks: list[PageBlock]) -> np.ndarray:
    """Features of blocks as one dense matrix, for training."""
    found = np.zeros((len(blocks), NAME_BUCKETS + WORD_BUCKETS))
    for row, block in zip(found, blocks):
        row[_name_buckets(block.names)] = 1
    buckets, of, share = _word_shares([b.text for b in blocks])
    np.add.at(found, (of, NAME_BUCKETS + buckets), share)
    return found


def _embed(blocks: list[PageBlock], model: SequenceLabeller) -> np.ndarray:
    """The same as ``_features(blocks)`` times the embeddings, with the numbers, without the dense matrix."""
    table = model.weights["embed"]
    names = [_name_buckets(b.names) for b in blocks]
    found = np.zeros((len(blocks), table.shape[1]))
    np.add.at(found, np.repeat(np.arange(len(blocks)), [len(n) for n in names]), table[np.concatenate(names)])
    buckets, of, share = _word_shares([b.text for b in blocks])
    words = np.bincount(of * WORD_BUCKETS + buckets, share, len(blocks) * WORD_BUCKETS).reshape(len(blocks), -1)
    return np.concatenate((found + words @ table[NAME_BUCKETS:], _numbers(blocks)), axis=1)


def marked_as_article(block: PageBlock) -> bool:
    """What the markup itself says: inside an article, and in nothing else that has a name."""
    return not block.names.isdisjoint(ARTICLE) and block.names.isdisjoint(OTHER)


def _renamed(blocks: list[PageBlock], labels: list[bool], random: np.random.Generator) -> tuple[list[PageBlock], list[bool]]:
    """The page as another site might build it, with some blocks of other kinds put in."""
    container = frozenset({"div", "body", *random.choice(ARTICLE, random.integers(1, 3))})
    out: list[tuple[PageBlock, bool]] = []

    def put_in(around: frozenset[str]) -> None:
        """A notice, advert or comment, worded like any block of the page."""
        source = blocks[random.integers(len(blocks))]
        inner = str(random.choice(["p", "li", "h3", "div"]))
        out.append((PageBlock(source.text, around | {str(random.choice(OTHER)), inner}, source.linked), False))

    kind = str(random.choice(OTHER))
    for block, main in zip(blocks, labels):
        if random.random() < 0.15:
            put_in(container if main else frozenset({"div", "body"}))
        if random.random() < 0.3:
            kind = str(random.choice(OTHER))
        own = block.names - set(ARTICLE) | container if main else block.names - set(OTHER) | {"div", "body", kind}
        out.append((PageBlock(block.text, frozenset(own), block.linked), main))
    for _ in range(random.integers(3)):
        put_in(frozenset({"html", "body"}))
    return [b for b, _ in out], [m for _, m in out]


def train(pages: list[str], seed: int = 11) -> SequenceLabeller:
    """A labeller trained on pages whose markup names the article."""
    random, model = np.random.default_rng(seed), SequenceLabeller(NAME_BUCKETS + WORD_BUCKETS, NUMBERS)
    whole = [(blocks, [marked_as_article(b) for b in blocks]) for blocks in map(page_blocks, pages)]
    marked = [(blocks[low:low + BLOCKS_AT_ONCE], labels[low:low + BLOCKS_AT_ONCE]) for blocks, labels in whole if any(labels)
              for low in range(0, len(blocks), BLOCKS_AT_ONCE)]
    marked *= max(1, 200 // max(1, len(marked)))  # few pages are read several times in a turn, renamed differently each time
    for turn in range(ROUNDS):
        examples = [_renamed(*page, random) if random.random() < 0.8 else page for page in marked]
        examples.sort(key=lambda e: len(e[0]))
        for i in random.permutation(range(0, len(examples), 16)):
            batch = examples[i:i + 16]
            lengths = np.array([len(b) for b, _ in batch])
            shape = lengths.max(), len(batch)
            features, numbers, labels = (np.zeros((*shape, NAME_BUCKETS + WORD_BUCKETS)), np.zeros((*shape, NUMBERS)), np.zeros(shape))
            for k, (blocks, main) in enumerate(batch):
                features[:len(blocks), k], numbers[:len(blocks), k], labels[:len(blocks), k] = _features(blocks), _numbers(blocks), main
            model.train(features, numbers, labels, lengths, 0.02 / (1 + turn / 2))
    return model


def main_texts(pages: list[str | None], model: SequenceLabeller) -> list[str]:
    """The main text of each page: its blocks in page order, with an empty line between them."""
    split = [page_blocks(p or "") for p in pages]
    out = [""] * len(pages)
    order = sorted((i for i in range(len(pages)) if split[i]), key=lambda i: len(split[i]))
    for low in range(0, len(order), PAGES_AT_ONCE):
        chosen = order[low:low + PAGES_AT_ONCE]
        lengths = np.array([len(split[i]) for i in chosen])
        inputs = _embed([b for i in chosen for b in split[i]], model)
        x = np.zeros((lengths.max(), len(chosen), inputs.shape[1]))
        x[W.spans_index(np.zeros(len(chosen), np.int64), lengths), np.repeat(np.arange(len(chosen)), lengths)] = inputs
        scores = model.score(x, lengths)
        for k, i in enumerate(chosen):
            out[i] = "\n\n".join(b.text for b, s in zip(split[i], scores[:, k]) if s >= 0.5)
    return out


def training_pages(pages: DataFrame, sample: int) -> list[tuple[str]]:
    """Up to ``sample`` different pages of at most ``TRAINING_LENGTH`` characters, the same ones in every run."""
    short = pages.where(F.length("html").between(1, TRAINING_LENGTH)).withColumn("mark", F.xxhash64("html"))
    marks = [r.mark for r in short.select("mark").distinct().orderBy("mark").limit(sample).collect()]
    return short.where(F.col("mark") <= max(marks)).dropDuplicates(["mark"]).orderBy("mark").select("html").collect() if marks else []


def extract(pages: DataFrame, page_id: str = "page_id", url: str = "url", html: str = "html",
            sample: int = TRAINING_PAGES) -> DataFrame:
    """Per page: id, url, main text and its length in characters. The labeller is fitted on at most ``sample`` pages."""
    rows = training_pages(pages.select(F.col(html).alias("html")), sample)
    model = pages.sparkSession.sparkContext.broadcast(train([row[0] for row in rows]))
    kinds = [pages.schema[c].dataType.simpleString() for c in (page_id, url)]

    def label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low in range(0, batch.num_rows, 4 * PAGES_AT_ONCE):
                part = batch.slice(low, 4 * PAGES_AT_ONCE)
                texts = main_texts(part.column(2).to_pylist(), model.value)
                yield pa.RecordBatch.from_arrays([part.column(0), part.column(1), pa.array(texts, pa.string()),
                                                  pa.array([len(t) for t in texts], pa.int64())], ["page_id", "url", "text", "n_chars"])

    return pages.select(page_id, url, html).mapInArrow(label, f"page_id {kinds[0]}, url {kinds[1]}, text string, n_chars long")

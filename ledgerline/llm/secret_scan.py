"""Secrets in texts, told apart from examples by who else holds them.

Patterns find candidates: values assigned to a password, secret, token or key, access key ids and long
hexadecimal strings, and besides these *opaque* strings that look random. A pattern cannot know whether a
candidate is a real credential or one that everybody copies from a manual. The collection can: candidates are
hashed and counted by the distinct repositories and owners that hold them. What several owners share is an
example; what one owner alone has may be live.

Candidates of the first three kinds are always reported. Opaque strings are reported only where they are not
shared. Null text has no secrets; rows are judged one by one, also where they repeat; rows without an owner
count as those of one unknown owner. Positions are code points, ends exclusive.
"""

from __future__ import annotations

import hashlib
import math
import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm import words as W
from ledgerline.llm.storage import stored

KINDS = ("assign", "access", "hex", "opaque")
ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
ASSIGN_WORDS = ("passw", "secret", "token", "apikey", "api_key")
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]+")
OPAQUE = re.compile(r"[A-Za-z0-9+/_=-]{20,}")
OPAQUE_BITS = 3.7  # a character's information; words joined by hyphens have less
SHARED_BY = 3  # owners from which on a value is an example
SALTS = 16  # parts of the rows that hold one much copied value

_run = np.zeros(256, bool)
_run[[ord(c) for c in "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_=-"]] = True
FOUND = ("doc_id long, owner string, repository string, n_assign long, n_access long, n_hex long, base_sha256 string, "
         "spans array<struct<start: int, kind: int, end: int, value: binary>>")


def looks_random(value: str) -> bool:
    """Digits and letters of both cases in an order that carries much information."""
    if not (re.search("[0-9]", value) and re.search("[a-z]", value) and re.search("[A-Z]", value)):
        return False
    return -sum(n / len(value) * math.log2(n / len(value)) for n in Counter(value).values()) >= OPAQUE_BITS


def candidates(text: str, long_runs: bool = True) -> list[tuple[int, int, int, str]]:
    """All candidates of a text as (start, kind, end, value), in order; ``long_runs`` tells whether it has any."""
    found = []
    lower = text.lower()
    if any(w in lower for w in ASSIGN_WORDS):
        found += [(m.start(), 0, m.end(), m[2]) for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    if long_runs:
        found += [(m.start(), 1, m.end(), m[0]) for m in ACCESS.finditer(text) if len(m[0]) >= 20]
        found += [(m.start(), 2, m.end(), m[0]) for m in HEX.finditer(text) if len(m[0]) >= 24]
        base = list(found)
        found += [(m.start(), 3, m.end(), m[0]) for m in OPAQUE.finditer(text)
                  if looks_random(m[0]) and not any(start < m.end() and m.start() < end for start, _, end, _ in base)]
    return sorted(found)


def written(spans: list[tuple]) -> str:
    return ",".join(f"{KINDS[kind]}:{start}:{end}" for start, kind, end, *_ in spans)


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for low, high, block in W.text_blocks(batch.column(3)):
            starts, ends, first = W.split(block, _run[block.data])
            long_runs = np.diff(np.concatenate(([0], np.cumsum(ends - starts >= 20)))[first]) > 0
            counts, digests, spans = [], [], []
            for text, runs in zip(batch.column(3)[low:high].to_pylist(), long_runs):
                found = candidates(text or "", runs)
                base = [c for c in found if c[1] < 3]
                counts.append([sum(c[1] == kind for c in base) for kind in range(3)])
                digests.append(hashlib.sha256(written(base).encode()).hexdigest())
                spans.append([dict(start=start, kind=kind, end=end, value=hashlib.sha256(value.encode()).digest()[:16])
                              for start, kind, end, value in found])
            yield pa.RecordBatch.from_arrays(
                [*(c[low:high] for c in batch.columns[:3]), *(pa.array(c, pa.int64()) for c in zip(*counts)), pa.array(digests),
                 pa.array(spans, pa.list_(pa.struct([("start", pa.int32()), ("kind", pa.int32()), ("end", pa.int32()),
                                                     ("value", pa.binary())])))],
                ["doc_id", "owner", "repository", "n_assign", "n_access", "n_hex", "base_sha256", "spans"])


def ownership(found: DataFrame) -> DataFrame:
    """How many repositories and owners hold each value; every step counts before it shuffles."""
    held = found.select("value", "owner", "repository").distinct()
    by_owner = held.groupBy("value", "owner").agg(F.count(F.lit(1)).alias("repositories"))
    return by_owner.groupBy("value").agg(F.sum("repositories").alias("repositories"), F.count(F.lit(1)).alias("owners"))


def find_secrets(documents: DataFrame, doc_id: str = "doc_id", text: str = "text", owner: str = "source",
                 repository: str = "doc_id") -> DataFrame:
    """Per row: doc_id, n_assign, n_access, n_hex, base_sha256, spans, live and examples.

    ``spans`` lists everything found as kind:start:end. ``live`` lists those held by fewer than ``SHARED_BY``
    owners, ``examples`` the others; ``repositories`` is the largest number that hold one of the row's values.
    """
    read = documents.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(owner).cast("string").alias("owner"),
                            F.col(repository).cast("string").alias("repository"), F.col(text).alias("text"))
    rows = stored(read.mapInArrow(_scan, FOUND).withColumn("row", F.monotonically_increasing_id()))
    # A value that very many rows hold would gather in one task; its count is one row, so that one is copied instead.
    found = rows.select("row", "owner", "repository", F.inline("spans")).withColumn("salt", (F.col("row") % SALTS).cast("int"))
    held = ownership(found).withColumn("salt", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))))
    judged = found.join(held, ["value", "salt"]).withColumn("shared", F.col("owners") >= SHARED_BY).where("kind < 3 OR NOT shared")

    def listed(keep):
        chosen = F.array_sort(F.collect_list(F.when(keep, F.struct("start", "kind", "end"))))
        return F.array_join(F.transform(chosen, lambda s: F.concat_ws(
            ":", F.element_at(F.array(*map(F.lit, KINDS)), s["kind"] + 1), s["start"], s["end"])), ",")

    lists = judged.groupBy("row").agg(listed(F.lit(True)).alias("spans"), listed(~F.col("shared")).alias("live"),
                                      listed(F.col("shared")).alias("examples"), F.max("repositories").alias("repositories"))
    counts = ["doc_id", "n_assign", "n_access", "n_hex", "base_sha256"]
    none = [F.lit("").alias(c) for c in ("spans", "live", "examples")]
    empty = rows.where(F.size("spans") == 0).select(*counts, *none, F.lit(0).cast("long").alias("repositories"))
    return rows.where(F.size("spans") > 0).drop("spans").join(lists, "row", "left").select(
        *counts, *(F.coalesce(c, F.lit("")).alias(c) for c in ("spans", "live", "examples")),
        F.coalesce("repositories", F.lit(0)).alias("repositories")).unionByName(empty)

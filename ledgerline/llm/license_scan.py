"""Licence notices in documents: Dice coefficient between word bigrams of passages and licence templates.

Passages are sentences, lines and blank-line-separated paragraphs, so that one-sentence notices
and longer grants are both compared with text of their own size. Case, punctuation and spacing
don't count. A template is compared only with passages whose size leaves room for the wanted
coefficient: with ``a`` and ``b`` bigrams it is at most ``2 * min(a, b) / (a + b)``.

A passage states the licence whose template it is closest to. A document gets one row per licence,
with its best passage (the first of equal ones) and how many passages match. Some licences open with
the words of a shorter one; the shorter one is reported only where the longer one's own clause is missing.
Null and empty texts and empty tables have no notices; rows that repeat are reported as often.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from ledgerline.llm import words as W

#: Notices by which texts state their licence.
TEMPLATES: dict[str, tuple[str, ...]] = {
    "Apache-2.0": (
        "Licensed under the Apache License, Version 2.0.",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in '
        "compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0",
    ),
    "MIT": (
        "Released under the MIT License.",
        "Licensed under the MIT License.",
        'Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated '
        'documentation files (the "Software"), to deal in the Software without restriction, including without limitation '
        "the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and "
        "to permit persons to whom the Software is furnished to do so, subject to the following conditions:",
    ),
    "GPL-3.0": (
        "This work is licensed under the GNU General Public License, version 3.",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public "
        "License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any "
        "later version.",
    ),
    "GPL-2.0": (
        "This work is licensed under the GNU General Public License, version 2.",
        "This program is free software; you can redistribute it and/or modify it under the terms of the GNU General Public "
        "License as published by the Free Software Foundation; either version 2 of the License, or (at your option) any "
        "later version.",
    ),
    "LGPL-3.0": (
        "This work is licensed under the GNU Lesser General Public License, version 3.",
        "This library is free software: you can redistribute it and/or modify it under the terms of the GNU Lesser General "
        "Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) "
        "any later version.",
    ),
    "LGPL-2.1": (
        "This work is licensed under the GNU Lesser General Public License, version 2.1.",
        "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General "
        "Public License as published by the Free Software Foundation; either version 2.1 of the License, or (at your option) "
        "any later version.",
    ),
    "AGPL-3.0": (
        "This work is licensed under the GNU Affero General Public License, version 3.",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero General "
        "Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) "
        "any later version.",
    ),
    "BSD-3-Clause": (
        "Released under the 3-Clause BSD License.",
        "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote "
        "products derived from this software without specific prior written permission.",
    ),
    "BSD-2-Clause": (
        "Released under the 2-Clause BSD License.",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
        "following conditions are met:",
    ),
    "ISC": (
        "Released under the ISC License.",
        "Licensed under the ISC License.",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
        "granted, provided that the above copyright notice and this permission notice appear in all copies.",
    ),
    "Unlicense": (
        "Released under the Unlicense.",
        "This is free and unencumbered software released into the public domain.",
    ),
    "CC0-1.0": (
        "Licensed under CC0 1.0.",
        "This work is licensed under a Creative Commons CC0 1.0 Universal License.",
        "To the extent possible under law, the author has waived all copyright and related or neighboring rights to this work.",
    ),
    "MPL-2.0": (
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    ),
    "CC-BY-4.0": ("Licensed under CC BY 4.0.",
                  "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    "CC-BY-SA-4.0": ("Licensed under CC BY-SA 4.0.",
                     "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License."),
    "CC-BY-NC-4.0": ("Licensed under CC BY-NC 4.0.",
                     "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License."),
}
#: Licences whose text is the opening of another one's.
OPENS: dict[str, str] = {"BSD-2-Clause": "BSD-3-Clause"}
THRESHOLD = 0.85

# Letters, digits and all bytes of characters beyond ASCII make up words.
WORD = np.zeros(256, bool)
WORD[48:58] = WORD[65:91] = WORD[97:123] = WORD[128:] = True


def _bigrams(block: W.Block) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of adjacent word pairs of the whole block, and the byte at which each pair starts and ends."""
    data = W.LOWER[block.data]
    starts, ends, _ = W.split(block, WORD[data])
    if len(starts) < 2:
        return np.zeros(0, np.uint64), np.zeros((2, 0), np.int64)
    return W.windows(W.SpanHasher(data)(starts, ends), 2), np.stack([starts[:-1], ends[1:]])


def _text_block(texts: list[str]) -> W.Block:
    return next(W.text_blocks(pa.array(texts), 1 << 40))[2]


def _passage_ends(block: W.Block) -> Iterator[np.ndarray]:
    """For sentences, lines and paragraphs: the bytes after which a new passage starts."""
    data, ends = block.data, block.offsets[1:]
    line = data == 10
    after = np.concatenate((data[1:], [32])).astype(np.uint8)
    stop = ((data == 46) | (data == 33) | (data == 63)) & W.SPACE[after]
    for mask in (line | stop, line, line & (after == 10)):
        yield np.union1d(np.flatnonzero(mask) + 1, ends)


def _dice(own: np.ndarray, template: np.ndarray, threshold: float) -> float:
    """The coefficient of two sets, or 0 where their sizes alone keep it under the threshold."""
    if 2 * min(len(own), len(template)) < threshold * (len(own) + len(template)):
        return 0.0
    return 2 * len(np.intersect1d(own, template, assume_unique=True)) / (len(own) + len(template))


def scan_licenses(documents: DataFrame, doc_id: str = "doc_id", text: str = "text",
                  templates: Mapping[str, tuple[str, ...]] = TEMPLATES, threshold: float = THRESHOLD,
                  opens: Mapping[str, str] = OPENS) -> DataFrame:
    """One row per document and licence: id, license, dice, position (byte of the best passage), passages."""
    names = [name for name, notices in templates.items() for _ in notices]
    sets = [np.unique(_bigrams(_text_block([notice]))[0]) for notices in templates.values() for notice in notices]
    known = np.unique(np.concatenate(sets))
    smallest = min(map(len, sets)) * threshold / (2 - threshold)

    def matches(block: W.Block) -> Iterator[tuple[int, str, float, int, int]]:
        grams, places = _bigrams(block)
        hits = np.flatnonzero(known[np.searchsorted(known, grams) % len(known)] == grams) if len(grams) else grams
        if not len(hits):
            return
        best: dict[tuple[int, str], tuple[float, int, set[int]]] = {}
        for ends in _passage_ends(block):
            # Only passages with enough known bigrams for the smallest template can reach the threshold.
            passages, counts = np.unique(np.searchsorted(ends, places[0][hits], "right"), return_counts=True)
            for passage in passages[counts >= max(1, smallest)]:
                start, end = (ends[passage - 1] if passage else 0), ends[passage]
                own = np.unique(grams[np.searchsorted(places[0], start):np.searchsorted(places[1], end, "right")])
                dice, name = max((_dice(own, template, threshold), name) for name, template in zip(names, sets))
                if dice >= threshold:
                    key = (int(np.searchsorted(block.offsets, start, "right")) - 1, name)
                    top, at, found = best.get(key, (-1.0, 0, set()))
                    found.add(int(end))
                    best[key] = (dice, int(start), found) if dice > top or dice == top and start < at else (top, at, found)
        for (document, name), (dice, at, found) in sorted(best.items()):
            if (document, opens.get(name)) in best:
                continue
            yield document, name, dice, at - int(block.offsets[document]), len(found)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low, _, block in W.text_blocks(batch.column(1)):
                if rows := list(matches(block)):
                    of, *rest = zip(*rows)
                    yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(np.array(of) + low)), *map(pa.array, rest)],
                                                     [doc_id, "license", "dice", "position", "passages"])

    kind = documents.schema[doc_id].dataType.simpleString()
    return documents.select(doc_id, text).mapInArrow(
        scan, f"`{doc_id}` {kind}, license string, dice double, position long, passages long")

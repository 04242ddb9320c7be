"""Licence notices against a plain-Python Dice coefficient, and licences whose texts resemble each other."""

from __future__ import annotations

import random
import re

from ledgerline.llm.license_scan import OPENS, TEMPLATES, THRESHOLD, scan_licenses


def bigrams(text):
    words = re.findall(r"[a-z0-9\x80-\U0010ffff]+", text.lower())
    return set(zip(words, words[1:]))


def brute_force(text):
    """{licence: best coefficient}; the closest template of each sentence and of the whole line counts."""
    best = {}
    for passage in [*re.split(r"(?<=[.!?])\s", text), text]:
        own = bigrams(passage)
        dice, name = max((2 * len(own & t) / max(1, len(own) + len(t)), name)
                         for name, notices in TEMPLATES.items() for t in map(bigrams, notices))
        if dice >= THRESHOLD:
            best[name] = max(dice, best.get(name, 0))
    return {name: round(dice, 9) for name, dice in best.items() if OPENS.get(name) not in best}


def scan(spark, texts):
    got = {i: {} for i in range(len(texts))}
    for r in scan_licenses(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect():
        got[r.doc_id][r.license] = round(r.dice, 9)
    return got


def test_edited_notices_match_brute_force(spark):
    dice, texts = random.Random(3), []
    for notices in TEMPLATES.values():
        for notice in notices:
            for edits in range(4):
                words = notice.split()
                for _ in range(edits):
                    words[dice.randrange(len(words))] = "edited"
                texts.append("Some words first. " * dice.randint(0, 1) + " ".join(words))
    assert scan(spark, texts) == {i: brute_force(text) for i, text in enumerate(texts)}


def test_every_notice_names_its_own_licence(spark):
    notices = [(name, notice) for name, group in TEMPLATES.items() for notice in group]
    got = scan(spark, [f"First line\n{notice.upper()}\nLast line" for _, notice in notices])
    assert [set(got[i]) for i in range(len(notices))] == [{name} for name, _ in notices]


def test_the_longer_of_two_licences_with_one_opening(spark):
    opening, clause = TEMPLATES["BSD-2-Clause"][1], TEMPLATES["BSD-3-Clause"][1]
    got = scan(spark, [f"{opening}\n\n1. Keep the notice.\n", f"{opening}\n\n1. Keep the notice.\n\n3. {clause}\n"])
    assert [set(got[0]), set(got[1])] == [{"BSD-2-Clause"}, {"BSD-3-Clause"}]

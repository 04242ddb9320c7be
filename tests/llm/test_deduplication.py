"""Repeated words, repeated bytes and near-duplicate groups against brute force."""

from __future__ import annotations

import hashlib
import random
import re

import numpy as np
import pytest

from ledgerline.llm import jaccard_join, relative_lz, stretches, suffix_dedup
from ledgerline.llm.components import components
from ledgerline.llm.suffix_sorting import SuffixSorter

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def test_words_that_earlier_documents_hold_go(documents, texts):
    words, first = [WORD.findall(t or "") for t in texts], {}
    for i, own in enumerate(words):
        for k in range(len(own) - 12):
            first.setdefault(tuple(own[k:k + 13]), i)
    got = {r.doc_id: r for r in relative_lz.remove_repeats(documents).collect()}
    assert len(got) == len(texts)
    for i, own in enumerate(words):
        gone = {p for k in range(len(own) - 12) if first[tuple(own[k:k + 13])] < i for p in range(k, k + 13)}
        kept = " ".join(w for p, w in enumerate(own) if p not in gone)
        assert (got[i].n_words, got[i].n_removed, got[i].kept_text) == (len(own), len(gone), kept), i
        assert got[i].kept_sha256 == hashlib.sha256(kept.encode()).hexdigest()
        for f in got[i].factors:  # each factor can be read back from its source
            assert own[f.start:f.start + f.words] == words[f.source][f.source_start:f.source_start + f.words] and f.source < i


@pytest.mark.parametrize("crowd", [0, stretches.CROWD])
def test_bytes_that_start_earlier_go(documents, texts, monkeypatch, crowd):
    monkeypatch.setattr(stretches, "CROWD", crowd)
    seen, got = set(), {r.doc_id: r for r in suffix_dedup.remove_repeats(documents, keep=("source", "score")).collect()}
    for i, text in enumerate(texts):
        own = (text or "").encode()
        gone = np.zeros(len(own), bool)
        for k in range(len(own) - 99):
            if own[k:k + 100] in seen:
                gone[k:k + 100] = True
            seen.add(own[k:k + 100])
        kept = bytes(np.frombuffer(own, np.uint8)[~gone])
        spans = int(np.sum(np.diff(np.concatenate(([0], gone.astype(int)))) == 1))
        assert (got[i].n_bytes, got[i].n_removed, got[i].n_spans) == (len(own), gone.sum(), spans), i
        assert got[i].kept_sha256 == hashlib.sha256(kept).hexdigest() and got[i].columns.score == 1.0


@pytest.mark.parametrize("blocks", [1, 2])
def test_rows_that_occur_twice_keep_their_text(spark, texts, blocks):
    passage = texts[28]
    rows = [(1, texts[3]), (2, f"{texts[5]} {passage}"), (3, f"{passage} {texts[6]}")]
    twice = spark.createDataFrame(rows * 2, "doc_id long, text string").coalesce(1) if blocks == 1 else (
        spark.createDataFrame(rows, "doc_id long, text string").coalesce(1).union(
            spark.createDataFrame(rows, "doc_id long, text string").coalesce(1)))
    once = suffix_dedup.remove_repeats(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert [r.n_removed > 0 for r in sorted(once)] == [False, False, True]
    assert sorted(suffix_dedup.remove_repeats(twice).collect()) == sorted(once * 2)


@pytest.mark.parametrize("lane", [5, 1 << 19])
@pytest.mark.parametrize("letters", [1, 2, 26])
def test_suffixes_are_sorted_with_their_common_prefixes(letters, lane):
    half = bytes(np.random.default_rng(letters).integers(97, 97 + letters, 300).astype(np.uint8))
    text = half + half[20:280]
    found = [(a, c) for at, common in SuffixSorter(np.frombuffer(text, np.uint8), lane) for a, c in zip(at, common)]
    assert sorted(a for a, _ in found) == list(range(len(text)))
    want = sorted((text[i:] for i in range(len(text))), reverse=True)
    assert [text[a:a + 100] for a, _ in found] == [w[:100] for w in want]
    for (a, _), (b, common) in zip(found, found[1:]):
        if max(a, b) + 127 < len(text):
            assert common == next((k for k in range(127) if text[a + k] != text[b + k]), 127)


def test_suffixes_are_sorted_where_very_many_begin_alike():
    dice = np.random.default_rng(3)
    text = np.full((160_000, 24), 98, np.uint8)
    text[:, 0] = 97
    text[:, 8:14] = np.tile(dice.integers(98, 123, (80_000, 6)), (2, 1))
    text[:, 14:] = dice.integers(98, 123, (160_000, 10))
    at = np.concatenate([at for at, _ in SuffixSorter(text.ravel())])
    assert len(np.unique(at)) == text.size
    padded = np.append(text.ravel(), np.zeros(24, np.uint8))
    eight = np.ndarray(text.size + 17, ">u8", padded, strides=(1,)).astype(np.uint64)
    one, two, three = (eight[at + k] for k in (0, 8, 16))
    falls = lambda x, rest: (x[:-1] > x[1:]) | ((x[:-1] == x[1:]) & rest)
    assert falls(one, falls(two, three[:-1] >= three[1:])).all()


def test_groups_of_similar_shingle_sets(documents, texts):
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    sets = []
    for text in texts:
        own = WORD.findall((text or "").translate(lower))
        sets.append({tuple(own[k:k + 5]) for k in range(max(1, len(own) - 4))} if own else set())
    group = list(range(len(sets)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and 100 * len(a & b) >= 75 * len(a | b):
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in jaccard_join.near_duplicates(documents).collect()}
    assert got == {i: (len(s), group[i]) for i, s in enumerate(sets)}


def test_hundreds_of_copies_with_edits_of_their_own_are_one_group(spark):
    dice = random.Random(2)
    base, texts = [f"w{dice.randrange(10**6)}" for _ in range(400)], []
    for i in range(300):
        copy = list(base)
        for part in range(5):
            copy[80 * part + dice.randrange(5, 75)] = f"own{i}x{part}"
        texts.append(copy)
    sets = [{tuple(t[k:k + 5]) for k in range(396)} for t in texts]
    assert all(100 * len(a & sets[0]) >= 75 * len(a | sets[0]) for a in sets)
    got = jaccard_join.near_duplicates(spark.createDataFrame(list(enumerate(map(" ".join, texts))), "doc_id long, text string"))
    assert {r.component_id for r in got.collect()} == {0}


def test_similar_sets_share_keys_wherever_their_differences_stand():
    """The share of common shingles among those that keys are drawn from, at worst."""
    for small in range(1, 200):
        for large in range(small, small * 100 // 75 + 1):
            common = -(-75 * (small + large) // 175)
            if common <= small:
                kept = [n - n * 75 // 200 for n in (small, large)]
                shared = min(kept[0] - small + common, kept[1] - large + common)
                union = sum(kept) - shared
                assert shared > 0 and (union <= jaccard_join.KEYS or (1 - shared / union) ** jaccard_join.KEYS < 1e-9)


def test_large_meetings_are_cut_into_blocks(documents, monkeypatch):
    whole = sorted(jaccard_join.near_duplicates(documents).collect())
    monkeypatch.setattr(jaccard_join, "MEETING_SHINGLES", 200)
    assert sorted(jaccard_join.near_duplicates(documents).collect()) == whole


def test_rows_without_an_id_stay_whole(spark, texts):
    rows = spark.createDataFrame([(1, texts[3] + texts[5]), (2, texts[3] + texts[5]), (None, texts[3] + texts[5]), (None, "one")],
                                 "doc_id long, text string")
    for operator in (relative_lz, suffix_dedup):
        kept = [r for r in operator.remove_repeats(rows).collect() if r.doc_id is None]
        assert sorted(r.n_removed for r in kept) == [0, 0]
        assert {hashlib.sha256(t.encode()).hexdigest() for t in (texts[3] + texts[5], "one")} == {r.kept_sha256 for r in kept}
    groups = jaccard_join.near_duplicates(rows).collect()
    assert sorted((r.doc_id or 0, r.component_id or 0) for r in groups) == [(0, 0), (0, 0), (1, 1), (2, 1)]


def test_components_of_a_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(1, 20)] + [(50, i) for i in range(51, 60)] + [(70, 70)]
    got = {r.node: r.component for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {i: 1 for i in range(2, 21)} | {i: 50 for i in range(51, 60)}


def test_empty_tables(no_documents):
    assert relative_lz.remove_repeats(no_documents).count() == 0
    assert suffix_dedup.remove_repeats(no_documents).count() == 0
    assert jaccard_join.near_duplicates(no_documents).count() == 0


def test_two_texts_under_one_id_are_two_documents(spark, texts):
    passage = texts[28]
    rows = [(1, passage), (2, texts[5]), (2, f"{texts[6]} {passage} {texts[7]}"), (2, texts[5]), (3, texts[5])]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(2)
    words = sorted((r.doc_id, r.n_words, r.n_removed) for r in relative_lz.remove_repeats(docs).collect())
    size = [len(WORD.findall(t)) for _, t in rows]
    assert words == sorted([(1, size[0], 0), (2, size[1], 0), (2, size[2], size[0]), (2, size[1], 0), (3, size[1], size[1])])
    cut = sorted((r.doc_id, r.n_bytes, r.n_removed > 0) for r in suffix_dedup.remove_repeats(docs).collect())
    long = [len(t.encode()) for _, t in rows]
    assert cut == sorted([(1, long[0], False), (2, long[1], False), (2, long[2], True), (2, long[1], False), (3, long[1], True)])

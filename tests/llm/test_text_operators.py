"""Quality, language, licences, packing, decontamination, pages and archives on small made-up rows."""

from __future__ import annotations

import os
import re
import zlib
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from ledgerline.llm import decontamination, language_id, license_scan, main_text, packing, quality_rules, warc
from ledgerline.llm.queries import word_tokenizer

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def test_base_counts_match_plain_python(documents, no_documents, texts):
    got = {r.doc_id: r for r in quality_rules.judge_quality(documents).collect()}
    for i, text in enumerate(texts):
        words, lines = WORD.findall(text or ""), [x for x in (text or "").split("\n") if WORD.search(x)]
        windows = Counter(tuple(words[k:k + 8]) for k in range(len(words) - 7))
        again = {p for k in range(len(words) - 7) if windows[tuple(words[k:k + 8])] > 1 for p in range(k, k + 8)}
        r = got[i]
        assert (r.n_words, r.word_chars, r.n_dup_lines, r.n_repeat_words) == (
            len(words), sum(map(len, words)), len(lines) - len(set(lines)), len(again)), i
        assert r.base_failed == (len(words) < 20 or 100 * len(again) > 30 * len(words))
        assert not (r.base_failed and r.kept)
    assert quality_rules.judge_quality(no_documents).count() == 0


def test_verdict_does_not_depend_on_the_order_of_rules(texts):
    import pyarrow as pa
    block = next(quality_rules.W.text_blocks(pa.array([*texts, "GO AWAY!! " * 30, "you idiot and moron " + "fine words " * 20])))[2]
    alive, names = np.ones(block.size, bool), list(quality_rules.RULES)
    one, other = (quality_rules.cascade(block, alive, order) for order in (names, names[::-1]))
    assert (one == other).all() and not one[-1] and not one[-2]


def test_language_of_unseen_texts(spark):
    # Made-up sentences from typical words of two languages.
    words = {"en": "the and that with from have this which there would".split(), "de": "und der die nicht mit sich auch werden über schön".split()}
    dice = np.random.default_rng(3)
    rows = [(i, " ".join(dice.choice(words[lang], 30)), lang) for i, lang in enumerate(["en", "de"] * 40)]
    frame = spark.createDataFrame([*rows, (900, None, "en"), (901, "123 ...", "de"), (902, "the", None)], "doc_id long, text string, lang string")
    model = language_id.fit(frame.where("doc_id < 60 OR doc_id >= 900"))
    got = {r.doc_id: r for r in language_id.predict(frame, model, ["doc_id", "lang"]).collect()}
    assert all(got[i].lang_pred == lang and 0.5 < got[i].score <= 1 for i, _, lang in rows)
    assert [(got[i].lang_pred, got[i].score) for i in (900, 901)] == [("und", 0.0)] * 2 and got[902].lang_pred == "en"
    untrained = language_id.predict(frame, language_id.fit(frame.limit(0)), ["doc_id"])
    assert {r.lang_pred for r in untrained.collect()} == {"und"}


def test_license_notices(spark, documents):
    rows = [(1, "Some text.\nReleased under the  MIT license\nMore."), (2, "This work is licensed under the GNU General Public License, version 3."),
            (3, "A licence to print money was released."), (4, None), (5, "Licensed under CC BY-NC 4.0. Licensed under CC BY-NC 4.0.")]
    got = {(r.doc_id, r.license): (r.dice, r.position) for r in license_scan.scan_licenses(
        spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got == {(1, "MIT"): (1.0, 11), (2, "GPL-3.0"): (1.0, 0), (5, "CC-BY-NC-4.0"): (1.0, 0)}
    assert license_scan.scan_licenses(documents).count() == 0


def test_packing_is_gapless_and_keeps_every_token(documents, no_documents, texts):
    from tokenizers import Tokenizer
    tokenizer = Tokenizer.from_file(word_tokenizer())
    got = packing.pack(documents, word_tokenizer(), tokens=256).collect()
    pieces = {(r.doc_id, r.piece): r for r in got}
    for i, text in enumerate(texts):
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4")
        for k, start in enumerate(range(0, len(ids), 256)):
            r, own = pieces.pop((i, k)), ids[start:start + 256]
            assert (r.start, r.length, r.ids_crc32) == (start, len(own), zlib.crc32(own.tobytes()))
    assert not pieces
    ends: dict[int, int] = {}
    for r in sorted(got, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == ends.get(r.sequence_id, 0)
        ends[r.sequence_id] = r.offset + r.length
    assert max(ends.values()) <= 256 and len(ends) <= 1.05 * sum(ends.values()) / 256 + 1
    assert packing.pack(no_documents, word_tokenizer()).count() == 0


def test_packing_gives_the_tokenizer_s_own_ids_for_special_tokens(spark):
    from tokenizers import Tokenizer
    tokenizer = Tokenizer.from_file(word_tokenizer())
    odd = ["a <|endoftext|> b", "one<|endoftext|>two <|startoftext|>", "<|endoftext|>", "<|endof text|>", "plain <| endoftext |>"]
    rows = spark.createDataFrame(list(enumerate(odd)), "doc_id long, text string")
    for r in packing.pack(rows, word_tokenizer()).collect():
        ids = np.array([*tokenizer.encode(odd[r.doc_id], add_special_tokens=False).ids, 0], "<u4")
        assert (r.length, r.ids_crc32) == (len(ids), zlib.crc32(ids.tobytes())), odd[r.doc_id]


def test_benchmark_items_are_found_in_texts(spark, documents, texts):
    item = " ".join(texts[2].split()[:40]) if len(texts[2].split()) >= 40 else " ".join(texts[-1].split()[100:140])
    changed = item.split()
    changed[-1] = "other"
    rows = [(1, f"Before it. {item.replace("a", "A")}\nand after"), (2, f"x y z {' '.join(changed)}"), (3, " ".join(item.split()[:15])), (4, None), (5, "")]
    frame = spark.createDataFrame(rows, "doc_id long, text string")
    items = spark.createDataFrame([(7, item), (8, None), (9, "")], "item_id long, text string")
    got = {(r.doc_id, r.item_id): (r.similarity, r.start, r.words) for r in decontamination.find_benchmark_items(frame, items).collect()}
    assert set(got) == {(1, 7), (2, 7)} and got[1, 7] == (1.0, 2, 40) and 0.9 < got[2, 7][0] < 1
    assert decontamination.find_benchmark_items(frame, items.limit(0)).count() == 0


def test_main_text_of_pages_with_other_names(spark):
    # Made-up pages: one layout to learn from, another one to read.
    page = ("<html><head><title>T</title><script>x='</p>'</script></head><body><nav><ul><li><a href=/a>{0}</a></li></ul></nav>"
            "<div class=\"ad\">Buy {0} now.</div><article><h1>{0} news</h1><p>Many words about {0} stand here, and they go on.<br><p>"
            "More on {0} &amp; others.</p></article><footer>&copy; {0}</footer></body></html>")
    learn = [(i, None, page.format(w)) for i, w in enumerate(["tea", "rain", "cats", "snow"] * 40)]
    other = ("<body><div id=menu><a href=x>Home</a></div><div class='content'><h1>Wind</h1><p>It blows a lot  these days, people say.</p></div>"
             "<aside><p>Read this too.</p></aside><div class=comments><p>Nice text, thank you for it.</p></div>")
    frame = spark.createDataFrame([*learn, (900, "u", other), (901, None, None), (902, None, "")], "page_id long, url string, html string")
    got = {r.page_id: r for r in main_text.extract(frame).collect()}
    assert got[0].text == "tea news\n\nMany words about tea stand here, and they go on.\n\nMore on tea & others."
    assert got[900].text == "Wind\n\nIt blows a lot these days, people say." and got[900].n_chars == len(got[900].text)
    assert got[901].text == got[902].text == ""


def test_archive_derivatives_refer_to_their_response(spark):
    body = "<p>Café &amp; bar</p><script>no()</script><p>Open</p>".encode("latin-1")
    message = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=latin-1\r\nServer: made-up\r\n\r\n" + body
    rows = [("<urn:a>", "http://a.example/", "2025-01-01T00:00:00Z", bytearray(message)), (None, None, None, None)]
    frame = spark.createDataFrame(rows, "record_id string, target_uri string, date string, payload binary")
    got = [r.asDict(recursive=True) for r in warc.build_derivatives(frame).collect()]
    metadata, text = (next(r for r in got if r["refers_to"] == "<urn:a>" and r["warc_type"] == k) for k in ("metadata", "conversion"))
    assert text["block"].decode() == "Café & bar\nOpen"
    assert f"source-payload-digest: {warc.digest(body)}".encode() in metadata["block"] and b"http-header-server: made-up" in metadata["block"]
    headers = {h["name"]: h["value"] for h in text["headers"]}
    assert headers["WARC-Refers-To"] == "<urn:a>" and int(headers["Content-Length"]) == len(text["block"])
    assert warc.serialize(text).endswith(bytes(text["block"]) + b"\r\n\r\n") and len(got) == 4


def test_pipeline_keeps_the_columns_of_documents(spark, tmp_path, documents):
    import corpus_pipeline
    documents.select(*corpus_pipeline.COLUMNS).withColumn("lang", F.lit("xx")).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, "no such text in here")], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    docs = spark.read.parquet(f"{tmp_path}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        assert set(stage(spark, docs, str(tmp_path)).columns) == set(docs.columns)
    assert 0 < corpus_pipeline.run(spark, str(tmp_path)).select("doc_id").distinct().count() < docs.count()
    assert os.environ["TOKENIZER_DIR"]

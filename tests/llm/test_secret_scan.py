"""Secrets in made-up texts; every credential here is invented for the test."""

from __future__ import annotations

import hashlib
import re

from ledgerline.llm.secret_scan import find_secrets

RULES = [("assign", re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A), 6),
         ("access", re.compile("AKIA[A-Z0-9]+"), 20), ("hex", re.compile("[0-9a-f]+"), 24)]
EXAMPLE = "AKIA" + "QWERTY0123456789"
OWN = "q8Rt2LmZx0Pw7VbN4sKd"
COPIED = "Zx0Pw7VbN4sKdq8Rt2Lm"


def base(text):
    found = [(m.start(), i, m.end()) for i, (_, rule, least) in enumerate(RULES) for m in rule.finditer(text or "")
             if len(m[m.re.groups]) >= least]
    return [f"{RULES[i][0]}:{start}:{end}" for start, i, end in sorted(found)]


def test_base_spans_and_ownership(spark, documents, no_documents, texts):
    odd = ["PASSWORD = 'hunter22'", "token:key secret=abc", "secret:token:abcdef1", "api_key=\"a.b-c=1\" x " + "0f" * 12,
           "é😀 apikey: " + "0f" * 20 + " " + "a" * 23, "ſecret=abcdefgh toKen=abcdefgh", "AKIA" + "B" * 15, None, ""]
    rows = [(i, t, f"owner{i}") for i, t in enumerate(odd)]
    rows += [(50 + i, f"see {EXAMPLE} and {COPIED}", f"owner{i % 4}") for i in range(40)]
    rows += [(200, f"mine {OWN} and {EXAMPLE}", "me"), (200, f"mine {OWN}", "me"), (None, "passwd=abcdef", None)]
    got = find_secrets(spark.createDataFrame(rows, "doc_id long, text string, source string").repartition(3)).collect()
    assert len(got) == len(rows)
    by_digest = {}
    for r in got:
        by_digest.setdefault(r.doc_id, []).append(r)
    for doc, text, _ in rows:
        spans = base(text)
        digest = hashlib.sha256(",".join(spans).encode()).hexdigest()
        r = next(r for r in by_digest[doc] if r.base_sha256 == digest)
        assert [r.n_assign, r.n_access, r.n_hex] == [sum(s.startswith(k) for s in spans) for k, _, _ in RULES], text
        assert set(spans) <= set(r.spans.split(",")) | {""}
    # What one owner alone has is live and listed; what several share is an example, opaque strings of theirs are not listed.
    assert sorted(r.live for r in by_digest[200]) == ["opaque:5:25", "opaque:5:25"]
    assert {(r.spans, r.live, r.examples) for i in range(40) for r in by_digest[50 + i]} == {("access:4:24", "", "access:4:24")}
    assert find_secrets(no_documents).count() == 0
    assert find_secrets(documents).count() == len(texts)

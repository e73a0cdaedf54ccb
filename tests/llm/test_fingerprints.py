"""Prefix hashes against spans of the bytes themselves, and fingerprints of whole tables."""

from __future__ import annotations

import hashlib
import random

import numpy as np

from geosnap.llm import fingerprints


def _alike(a: str, b: str) -> float:
    prints = fingerprints.Fingerprints([a, b])
    return float(fingerprints.likeness(prints.take(np.array([0])), prints.take(np.array([1])))[0])


def test_spans_are_equal_exactly_when_their_hashes_are(monkeypatch):
    monkeypatch.setattr(fingerprints, "PIECE", 16)
    raw = np.frombuffer(b"\x00abcabcab\x00\x00abcabcabXabcabc" * 3, np.uint8)
    h = fingerprints.PrefixHashes(fingerprints.BASES[1], fingerprints.PRIMES[1])
    values = h.at(raw, np.arange(len(raw) + 1))
    for size in (1, 2, 5, 9, 30):
        starts = np.arange(len(raw) - size + 1)
        spans = h.moved((values[starts + size] + h.prime - values[starts]) % h.prime, starts)
        seen = {}
        for start, value in zip(starts, spans.tolist()):
            assert seen.setdefault(raw[start : start + size].tobytes(), value) == value
        assert len(set(seen.values())) == len(seen)


def test_extensions_end_where_the_texts_differ():
    draw = random.Random(3)
    for _ in range(200):
        a = [draw.choice("ab") for _ in range(30)]
        b = [c if draw.random() < 0.9 else "c" for c in a]
        prints = fingerprints.Fingerprints(["".join(a), "".join(b)])
        start = draw.randrange(30)
        end = next((i for i in range(start, 30) if a[i] != b[i]), 30)
        found = fingerprints.common_extension(
            prints.forward[:1], prints.forward[1:], np.array([start]), np.array([30]), fingerprints.PRIMES[0]
        )
        assert found.tolist() == [end]
        assert _alike("".join(a), "".join(b)) == sum(x == y for x, y in zip(a, b)) / 30


def test_likeness_follows_the_common_text():
    draw = random.Random(5)
    text = "".join(draw.choice("abcdefgh ") for _ in range(5000))
    other = "".join(draw.choice("abcdefgh ") for _ in range(5000))
    assert _alike(text, text) == _alike("", "") == 1
    assert _alike(text, other) == _alike(text, "") == 0
    assert _alike(text, text[:2500] + "!" + text[2501:]) > 0.9
    assert _alike(text, text[:1000] + " more words " + text[1000:]) > 0.9
    assert 0.7 < _alike(text, fingerprints.with_edits(text, other)) < 0.76
    assert 0.45 < _alike(text, text[:2500]) <= 0.5
    assert _alike("abc", "abd") == 2 / 3


def test_fingerprints_of_a_table(spark, docs, no_docs, monkeypatch):
    monkeypatch.setattr(fingerprints, "SLICE_BYTES", 400)
    repeated = spark.createDataFrame([(9, "again", "en", "s", None, 0.0, "", 0), (None, "no id", "en", "s", None, 0.0, "", 0)], docs.schema)
    docs = docs.union(repeated)
    rows = sorted((-1 if r.doc_id is None else r.doc_id, r.text or "") for r in docs.collect())
    found = fingerprints.fingerprint_documents(docs).collect()
    assert len(found) == len(rows)
    prints: dict[str, str] = {}
    digests = {}
    for (i, text), (_, following) in zip(rows, rows[1:] + rows[:1]):
        edited = fingerprints.with_edits(text, following)
        digests.setdefault((i, len(text)), []).append((hashlib.sha256(edited.encode()).hexdigest(), text, edited))
    for r in found:
        key = (-1 if r.doc_id is None else r.doc_id, r.n_chars)
        digest, text, edited = digests[key].pop()
        assert r.edited_sha256 == digest
        assert prints.setdefault(text, r.fingerprint) == r.fingerprint
        assert prints.setdefault(edited, r.edited_fingerprint) == r.edited_fingerprint
        assert 0 <= r.near_next <= 1 and r.near_edited >= 0.7
    assert len(set(prints.values())) == len(prints)
    assert fingerprints.fingerprint_documents(no_docs).collect() == []
    assert len(fingerprints.fingerprint_documents(docs.limit(1)).collect()) == 1

"""Near-duplicates and repeated passages against brute-force versions."""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
import pytest

from geosnap.llm import minhash, passages, suffixes

WORD = re.compile(rb"[^\x20\x09-\x0D]+")


def _words(text: str | None, lower: bool = False) -> list[bytes]:
    raw = (text or "").encode()
    return WORD.findall(re.sub(rb"[A-Z]", lambda m: m[0].lower(), raw) if lower else raw)


def test_near_duplicates_equal_all_pairs(docs):
    rows = sorted((r.doc_id, r.text) for r in docs.collect())
    sets = {}
    for i, text in rows:
        w = _words(text, lower=True)
        sets[i] = {tuple(w[k : k + 5]) for k in range(max(1, len(w) - 4))} if w else set()
    component = {i: i for i in sets}
    for _ in sets:  # plain relabelling until nothing changes
        for i in sets:
            for j in sets:
                if sets[i] and sets[j] and 100 * len(sets[i] & sets[j]) >= 75 * len(sets[i] | sets[j]):
                    component[i] = component[j] = min(component[i], component[j])
    found = {r.doc_id: r for r in minhash.near_duplicates(docs).collect()}
    assert {i: (r.n_shingles, r.component_id, r.kept) for i, r in found.items()} == {
        i: (len(sets[i]), component[i], component[i] == i) for i in sets
    }
    assert sum(r.kept for r in found.values()) < len(found)


def test_short_texts_keep_their_word_order(spark):
    rows = [(1, "hello world"), (2, "world hello"), (3, "Hello  world"), (4, "a b c d"), (5, "a c b d")]
    found = minhash.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: r.component_id for r in found} == {1: 1, 2: 2, 3: 1, 4: 4, 5: 5}


def test_estimate_follows_the_true_share_of_equal_minima():
    draw = np.random.default_rng(3)
    one = draw.integers(0, 16, (400, minhash.HASHES), dtype=np.uint8)
    other = np.where(draw.random(one.shape) < 0.75, one, draw.integers(0, 16, one.shape, dtype=np.uint8))
    pack = lambda f: (f[:, 0::2] << 4 | f[:, 1::2]).view(np.uint64)
    estimates = [minhash.estimated_similarity(a, b[None])[0] for a, b in zip(pack(one), pack(other))]
    assert abs(np.mean(estimates) - 0.75) < 0.01


def test_large_groups_are_compared_in_blocks(spark, monkeypatch):
    """A group that is cut into many blocks gives the same components as one block."""
    from geosnap.llm import graph

    whole = graph.in_blocks
    monkeypatch.setattr(minhash, "in_blocks", lambda rows, group, weight, most, size: whole(rows, group, weight, 20, 50))
    base = [f"w{i}" for i in range(60)]
    rows = [(i, " ".join(base[:i] + [f"own{i}"] + base[i + 1 :])) for i in range(60)] + [(99, "unlike all the others here")]
    found = minhash.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: r.component_id for r in found} == {i: 0 for i in range(60)} | {99: 99}


def test_bins_of_a_large_group_stay_bounded(spark):
    """Rows of a group in many blocks are copied often; more bins take the copies, not larger ones."""
    from geosnap.llm import graph

    rows = spark.range(2000).selectExpr("id", "0 AS part", "1 AS one")
    dealt = graph.in_blocks(rows, "part", "one", 100, 100)
    sizes = [r["count"] for r in dealt.groupBy("bin").count().collect()]
    assert sum(sizes) == 2000 * 39 and max(sizes) < 1000


@pytest.mark.parametrize("window", [4, 20])
def test_repeated_passages_equal_brute_force(docs, window):
    seen, expected = set(), {}
    for i, text in sorted((r.doc_id, r.text) for r in docs.collect()):
        w = _words(text)
        gone = [False] * len(w)
        for p in range(len(w) - window + 1):
            key = tuple(w[p : p + window])
            if key in seen:
                gone[p : p + window] = [True] * window
            seen.add(key)
        expected[i] = (len(w), sum(gone), [x for x, g in zip(w, gone) if not g])
    found = passages.remove_repeated_passages(docs, window, carry=["source", "kept"])
    assert {r.doc_id: (r.n_words, r.n_removed, _words(r.kept)) for r in found.collect()} == expected
    assert found.select("carried.source").distinct().count() == 4
    assert any(n for _, n, _ in expected.values())


@pytest.mark.parametrize("minimum", [30, 400])
def test_repeated_bytes_equal_brute_force(docs, minimum):
    rows = {r.doc_id: (r.text or "").encode() for r in docs.collect()}
    counts: dict[bytes, int] = {}
    for raw in rows.values():
        for p in range(len(raw) - minimum + 1):
            counts[raw[p : p + minimum]] = counts.get(raw[p : p + minimum], 0) + 1
    expected = {}
    for i, raw in rows.items():
        gone = np.zeros(len(raw), bool)
        for p in range(len(raw) - minimum + 1):
            if counts[raw[p : p + minimum]] > 1:
                gone[p : p + minimum] = True
        expected[i] = (len(raw), int(gone.sum()), np.frombuffer(raw, np.uint8)[~gone].tobytes())
    found = suffixes.remove_repeated_bytes(docs, minimum).collect()
    assert {r.doc_id: (r.n_bytes, r.n_removed, bytes(r.kept)) for r in found} == expected
    for r in found:
        assert sum(s.end - s.begin for s in r.removed) == r.n_removed
        assert all(a.end < b.begin for a, b in zip(r.removed, r.removed[1:]))


def test_suffix_intervals_find_every_repeated_string():
    draw = np.random.default_rng(0)
    for _ in range(60):
        letters, minimum = int(draw.integers(1, 5)), int(draw.integers(1, 9))
        parts = [np.append(draw.integers(1, letters + 1, draw.integers(0, 15)), 0) for _ in range(draw.integers(1, 8))]
        symbols = np.concatenate(parts).astype(np.uint8)
        raw, places = symbols.tobytes(), {}
        for p in range(len(raw) - minimum + 1):
            if 0 not in raw[p : p + minimum]:
                places.setdefault(raw[p : p + minimum], []).append(p)
        expected = sorted(p for found in places.values() if len(found) > 1 for p in found)
        assert suffixes.repeated_starts(symbols, minimum).tolist() == expected


def test_empty_tables(no_docs):
    for found in (
        minhash.near_duplicates(no_docs),
        passages.remove_repeated_passages(no_docs),
        suffixes.remove_repeated_bytes(no_docs),
    ):
        assert found.collect() == []


def test_a_long_text_is_cut_into_segments_piece_by_piece(monkeypatch):
    """Every window of a long text lies in exactly one segment, and equal windows keep equal representatives."""
    monkeypatch.setattr(suffixes, "PIECE_BYTES", 700)
    draw = np.random.default_rng(8)
    text = bytes(draw.integers(97, 123, 3000, dtype=np.uint8)).decode()
    text += text[500:1600]
    batch = pa.RecordBatch.from_arrays([pa.array([5]), pa.array([text])], ["doc_id", "text"])
    rows = pa.Table.from_batches(suffixes._segments(60)([batch])).to_pylist()
    starts = [w for r in rows for w in range(r["start"], r["start"] + r["length"] - 59)]
    assert sorted(starts) == list(range(len(text) - 59))
    representative = {w: r["representative"] for r in rows for w in range(r["start"], r["start"] + r["length"] - 59)}
    assert all(representative[w] == representative[w + 2500] for w in range(500, 1541))


def test_repeated_bytes_with_repeated_and_missing_ids(spark):
    draw = np.random.default_rng(9)
    a, b = (bytes(draw.integers(97, 123, 900, dtype=np.uint8)).decode() for _ in range(2))
    rows = [(1, a), (2, b), (2, b), (None, b + a), (3, "x")]
    found = suffixes.remove_repeated_bytes(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id or 0, r.n_bytes, r.n_removed) for r in found) == [
        (0, 1800, 0), (1, 900, 0), (2, 900, 900), (2, 900, 900), (3, 1, 0)
    ]

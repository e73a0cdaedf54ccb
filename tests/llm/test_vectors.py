"""Vector search and near-duplicate vectors against brute-force versions."""

from __future__ import annotations

import math

import numpy as np

from geosnap.llm import crosspolytope, topk, vectorcodes

SCHEMA = "vec_id long, embedding array<float>, label int, score double, id long"


def _vectors(spark):
    """Made-up vectors: clusters around a few centres, copies, and odd rows."""
    draw = np.random.default_rng(4)
    centres = draw.normal(size=(6, 24))
    rows = []
    for i in range(260):
        v = centres[i % 6] + draw.normal(size=24) * (0.02 if i % 4 else 0.5)
        rows.append((i, [float(x) for x in v], None if i == 50 else i % 3, None, 7))
    rows += [(300, rows[8][1], 2, None, 7), (301, None, 1, None, 7), (302, [0.0] * 24, 1, None, 7), (303, [], 1, None, 7)]
    rows += [(304, [math.nan] + [1.0] * 23, 1, None, 7), (305, [None] + [1.0] * 23, 1, None, 7), (306, [math.inf] * 24, 1, None, 7)]
    return spark.createDataFrame(rows, SCHEMA)


def test_top_k_equals_brute_force(spark, monkeypatch):
    monkeypatch.setattr(topk, "QUERY_BLOCK", 3)
    monkeypatch.setattr(topk, "SEARCH_BLOCK", 40)
    vectors = _vectors(spark)
    usable = {
        r.vec_id: [math.floor(1024 * float(x)) for x in r.embedding]
        for r in vectors.collect()
        if r.embedding is not None and all(x is not None and math.isfinite(x) for x in r.embedding)
    }
    found = topk.top_k(topk.integer_terms(vectors, "vec_id", "embedding"), "vec_id % 50 = 0", 10).collect()
    got: dict[int, list] = {}
    for r in sorted(found, key=lambda r: (r.query_id, r.rank)):
        got.setdefault(r.query_id, []).append((-r.score, r.vec_id))
    for query in (q for q in usable if q % 50 == 0):
        scores = sorted((-sum(a * b for a, b in zip(usable[query], v)), i) for i, v in usable.items() if i != query)
        assert got.pop(query) == scores[:10]
    assert not got


def test_near_duplicate_vectors_equal_all_pairs(spark):
    vectors = _vectors(spark)
    rows = vectors.collect()
    links = {r.vec_id: set() for r in rows}
    unit = {}
    for r in rows:
        v = r.embedding
        if r.label is not None and v and all(x is not None and math.isfinite(x) for x in v) and any(v):
            unit[r.vec_id] = (r.label, np.array(v) / np.linalg.norm(v))
    for i, (a, x) in unit.items():
        links[i] = {j for j, (b, y) in unit.items() if i != j and a == b and x @ y >= 0.98}
    component = {i: i for i in links}
    for _ in range(20):
        component = {i: min([component[i], *(component[j] for j in links[i])]) for i in links}
    found = crosspolytope.near_duplicate_vectors(vectors).collect()
    assert {r.vec_id: (r.n_links, r.component_id, r.kept) for r in found} == {
        i: (len(links[i]), component[i], component[i] == i) for i in links
    }
    assert max(len(found) for found in links.values()) > 5


def test_empty_tables(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert crosspolytope.near_duplicate_vectors(empty).collect() == []
    assert topk.top_k(topk.integer_terms(empty, "vec_id", "embedding"), "true").collect() == []


def _plain_codes(vectors: dict[int, list[int]]) -> tuple[dict[int, tuple[str, int]], np.ndarray]:
    """Codes and codebooks by comparing every part with every entry."""
    ids = sorted(vectors)
    width = -(-max((len(v) for v in vectors.values()), default=0) // 4)
    x = np.array([vectors[i] + [0] * (4 * width - len(vectors[i])) for i in ids]).reshape(len(ids), 4, width)
    books = x[:256].transpose(1, 0, 2).copy()

    def assigned():
        distances = ((x[:, :, None] - books) ** 2).sum(3)
        return distances.argmin(2), distances.min(2)

    for _ in range(4):
        codes, _ = assigned()
        for part in range(4):
            for entry in set(codes[:, part]):
                chosen = x[codes[:, part] == entry, part]
                books[part, entry] = chosen.sum(0) // len(chosen)
    codes, distances = assigned()
    return {i: ("".join(f"{c:02x}" for c in row), int(d.sum())) for i, row, d in zip(ids, codes, distances)}, books


def test_vector_codes_equal_brute_force(spark):
    rows = _vectors(spark)
    more = [(400, [3.0] * 7, 1, None, 7), (401, [1e30] * 24, None, None, 7), (402, [-0.0001] * 24, 9, None, 7)]
    rows = rows.union(spark.createDataFrame(more, SCHEMA)).repartition(5)
    largest = vectorcodes.LARGEST
    usable = {
        r.vec_id: [max(-largest, min(largest, math.floor(1024 * x))) for x in r.embedding]
        for r in rows.collect()
        if r.embedding is not None and all(x is not None and math.isfinite(x) for x in r.embedding)
    }
    expected, expected_books = _plain_codes(usable)
    vectors = vectorcodes.integer_vectors(rows, "vec_id", "embedding", "label")
    books = vectorcodes.learn_codebooks(vectors)
    assert (books == expected_books).all()
    found = {r.vec_id: (r.code, r.error) for r in vectorcodes.encode_vectors(vectors, books).collect()}
    assert found == expected


def test_embeddings_table_of_codes(spark, scratch):
    for name, rows in {"some": _vectors(spark), "none": spark.createDataFrame([], SCHEMA),
                       "hollow": spark.createDataFrame([(1, [], 1, None, 7), (2, [], None, None, 7)], SCHEMA)}.items():
        rows.write.parquet(f"{scratch}/{name}/embeddings.parquet")
        found = vectorcodes.compressed_embeddings(spark, f"{scratch}/{name}").collect()
        errors: dict = {}
        labels = {r.vec_id: r.label for r in rows.collect()}
        for r in found:
            errors[labels[r.vec_id]] = errors.get(labels[r.vec_id], 0) + r.error
        assert all(r.label_error == errors[labels[r.vec_id]] for r in found)
        assert len({r.codebooks_sha256 for r in found}) == min(1, len(found))
        assert len(found) == {"some": 263, "none": 0, "hollow": 2}[name]

"""Tokens, packing, document scores and the pipeline."""

from __future__ import annotations

import os
import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from geosnap.llm import bpe, likelihood, packing, quality, toxicity
from sample_tables import data_dir


def _tokenizer(name: str) -> str:
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(folder, name)


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_tokens_equal_the_library(docs, no_docs, name):
    from tokenizers import Tokenizer

    library = Tokenizer.from_file(_tokenizer(name))
    found = {r.doc_id: r for r in bpe.encode_documents(docs, _tokenizer(name)).collect()}
    for r in docs.collect():
        ids = library.encode(r.text or "", add_special_tokens=False).ids
        assert found[r.doc_id].ids == ids
        assert found[r.doc_id].decoded == library.decode(ids, skip_special_tokens=False)
    assert bpe.encode_documents(no_docs, _tokenizer(name)).collect() == []


def test_packing_keeps_capacity_and_conflicts(docs, no_docs):
    placed = packing.pack_documents(docs, capacity=300).collect()
    words = {r.doc_id: len((r.text or "").split()) for r in docs.collect()}
    bins: dict[str, list] = {}
    for r in placed:
        bins.setdefault(r.bin_id, []).append(r)
    assert {r.doc_id for r in placed} == set(words)
    for found in bins.values():
        found.sort(key=lambda r: (r.position, r.n_words))
        assert all(a.position + a.n_words <= b.position for a, b in zip(found, found[1:]))
        assert found[-1].position + found[-1].n_words <= 300
        ids = {r.doc_id for r in found}
        assert len(ids & {9, 12}) <= 1  # copies
    assert sum(r.n_words for r in placed if r.doc_id == 45) == words[45]
    assert packing.pack_documents(no_docs).collect() == []


def test_packing_keeps_near_copies_apart(spark, scratch):
    words = [f"w{i}" for i in range(100)]
    rows = [(i, " ".join([*words[:i], "changed", *words[i + 1 :]]), None) for i in range(0, 100, 20)]
    rows += [(None, rows[0][1], None), (200, "unlike all others", None)]
    spark.createDataFrame(rows, "doc_id long, text string, source string").write.parquet(f"{scratch}/documents.parquet")
    placed = packing.packed_documents(spark, scratch).collect()
    assert len(placed) == len(rows)
    assert len({r.bin_id for r in placed if r.doc_id != 200}) == len(rows) - 1


def test_best_fit_takes_the_tightest_compatible_bin():
    none = np.full(5, -1)
    bins, offsets = packing.best_fit(np.array([7, 6, 3, 4, 3]), none, none, 10)
    assert bins.tolist() == [0, 1, 0, 1, 2] and offsets.tolist() == [0, 0, 7, 6, 0]
    bins, _ = packing.best_fit(np.array([7, 6, 3]), np.array([0, 1, 0]), none[:3], 10)
    assert bins.tolist() == [0, 1, 1]  # the tightest bin holds the same source


def test_clauses_are_weighed_in_context():
    model = toxicity.ToxicityModel()
    plain = model.clause("what an idiot")
    assert model.clause("you are an idiot") > plain > model.clause("he is not an idiot") > 0
    assert model.clause("they said you are an idiot") < model.clause("you are an idiot")
    assert model.clause("we will kill you") > 0 == model.clause("we will greet you")


def test_insults_in_capitals_count_in_any_script():
    model = toxicity.ToxicityModel()
    model.stems |= {"imbéc": 4.0, "дурак": 4.0, "βλάκας": 4.0}
    texts = ["quel imbécile", "вот дурак", "ένας βλάκας", None]  # made up for this test
    capitals = model.features(pa.array([text and text.upper() for text in texts]))
    assert (capitals == model.features(pa.array(texts))).all()
    assert (capitals[:3] > 0).all() and not capitals[3].any()


@pytest.mark.parametrize(
    "score, label, least",
    [(toxicity.document_toxicity, "toxic", 0.97), (quality.document_quality, "quality", 0.95)],
)
def test_scores_predict_held_out_labels(spark, score, label, least):
    if not os.environ.get("TEST_DATA_DIR"):
        pytest.skip("TEST_DATA_DIR is not set")
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    found = score(spark, folder).where("held_out").join(spark.read.parquet(f"{folder}/labels.parquet"), "doc_id")
    right, rows = found.agg(F.avg((F.col("predicted") == F.col(label)).cast("double")), F.count("*")).first()
    assert rows > 500 and right >= least


def test_scores_of_odd_rows(spark, docs, no_docs):
    ids = [r.doc_id for r in docs.collect()]
    labels = spark.createDataFrame([(i, k % 2, (k + 1) % 2) for k, i in enumerate(ids)], "doc_id long, quality int, toxic int")
    nothing = labels.where("false")
    for with_score in (toxicity.with_toxicity, quality.with_quality):
        for known in (labels, nothing):
            found = with_score(docs, known, "true")
            assert found.columns == docs.columns
            assert all(0 <= r.score <= 1 for r in found.collect())
        assert with_score(no_docs, labels, "true").collect() == []


def test_network_learns_both_sides():
    network = likelihood.WindowNetwork()
    token = np.random.default_rng(0).integers(0, 40, 8192)
    around = np.stack([token * 0 + likelihood.OUTSIDE, token // 5, token % 5, token * 0], 1)  # known only from both
    before = network.run(around, token).mean()
    for _ in range(60):
        network.run(around, token, learn=True)
    assert network.run(around, token).mean() > -0.5 > before


def test_network_learns_from_rare_neighbours():
    """Each of 800 neighbours stands in about 10 of 8,192 places and settles which of two words follows."""
    network = likelihood.WindowNetwork()
    before = np.random.default_rng(0).integers(0, 800, 8192)
    around = np.stack([before * 0 + likelihood.OUTSIDE, before, before * 0, before * 0], 1)
    for _ in range(30):
        network.run(around, before % 2, learn=True)
    assert network.run(around, before % 2).mean() > -0.1


def test_every_word_is_a_training_target_once(monkeypatch):
    targets = []
    monkeypatch.setattr(likelihood.WindowNetwork, "run", lambda self, around, target, learn: targets.extend(target.tolist()))
    tokens = [np.arange(start, start + 250, dtype=np.uint16).tobytes() for start in (0, 250, 500, 750)]
    batches = [pa.record_batch([pa.array([0, 0], pa.int32()), pa.array(part)], ["task", "tokens"]) for part in (tokens[:2], tokens[2:])]
    weights = likelihood.WindowNetwork().weights.tobytes()
    for turn in range(likelihood.ROUNDS):
        list(likelihood._train(weights, turn)(batches))
    assert sorted(targets) == list(range(1000))


def test_likelihood_of_odd_rows(docs, no_docs):
    found = {r.doc_id: r for r in likelihood.pseudo_likelihood(docs).collect()}
    for r in docs.collect():
        got = found[r.doc_id]
        assert got.n_words == len((r.text or "").replace(" ", "_").split())
        assert (got.log_likelihood < 0) if got.n_words else (got.log_likelihood == 0)
    assert likelihood.pseudo_likelihood(no_docs).collect() == []


def test_every_word_has_its_own_probability(spark):
    """Words of one ending are told apart by their counts in the corpus; the words are made up."""
    common = [f"w{i}x" for i in range(likelihood.FREQUENT)]
    rows = [(0, " ".join(common * 20)), (1, "walking " * 8), (2, "Zqxking"), (3, "walking"), (4, "zqxking"), (None, "walking"), (None, "zqxking")]
    found = likelihood.pseudo_likelihood(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert len(found) == len(rows)
    score = {r.doc_id: r.log_likelihood for r in found if r.doc_id is not None}
    assert abs(score[3] - score[4] - np.log(10 / 3)) < 1e-4
    assert abs(score[2] - score[4]) < 1e-4
    unnamed = sorted(r.log_likelihood for r in found if r.doc_id is None)
    assert np.allclose(unnamed, [score[4], score[3]], atol=1e-4)


def test_pipeline_stages_keep_the_columns(spark, docs, no_docs, scratch):
    pipeline = pytest.importorskip("corpus_pipeline")
    ids = [r.doc_id for r in docs.collect()]
    labels = spark.createDataFrame([(i, 1, 0) for i in ids], "doc_id long, quality int, toxic int")
    labels.write.parquet(f"{scratch}/labels.parquet")
    for rows in (docs, no_docs):
        for number, (_, stage) in enumerate(pipeline.STAGES):
            result = stage(spark, rows, scratch)
            if number < len(pipeline.STAGES) - 1:
                assert result.schema.simpleString() == docs.schema.simpleString()
            rows = result.checkpoint()


def test_whole_texts_are_likelier_than_shuffled_ones(spark):
    """Copies with their words in random order, made for this test, score below the texts they come from."""
    documents = spark.read.parquet(f"{data_dir('sf0.1')}/documents.parquet").select("doc_id", "text")
    draw = random.Random(1)
    rows = [r for r in documents.where("doc_id % 40 = 0").collect() if len((r.text or "").split()) >= 30]
    shuffled = [(-1 - r.doc_id, " ".join(draw.sample(r.text.split(), len(r.text.split())))) for r in rows]
    every = documents.union(spark.createDataFrame(shuffled, "doc_id long, text string")).repartition(8)
    found = {r.doc_id: r.log_likelihood for r in likelihood.pseudo_likelihood(every).collect()}
    assert sum(found[r.doc_id] > found[-1 - r.doc_id] for r in rows) >= 0.95 * len(rows) > 100


def test_tokens_with_little_memory_equal_the_library(texts, monkeypatch):
    """A worker that keeps forgetting its words, at any point of its work, still gives the library's ids."""
    encoder = bpe.ReusingEncoder(open(_tokenizer("word_bpe_49k.json"), encoding="utf-8").read())
    column = pa.array([(t or "")[:3000] for t in texts] + ["a b\n" * 40, "b a c d e f g h"])
    expected = encoder._encode(column.to_pylist())
    distinct = len({word for t in column.to_pylist() for word in t.split()})
    for limit in [*range(1, 60), *range(60, distinct + 20, 7)]:
        monkeypatch.setattr(bpe, "KNOWN_WORDS", limit)
        assert encoder.encode(column).to_pylist() == expected


def test_every_negation_of_a_clause_counts():
    model = toxicity.ToxicityModel()
    negated = model.clause("you are not stupid")
    assert model.clause("you are not clever and you are not stupid") == negated < model.clause("you are stupid")
    assert model.clause("you are not stupid and you are stupid") == model.clause("you are stupid")
    assert model.clause("you stupid stupid") == model.clause("you stupid")

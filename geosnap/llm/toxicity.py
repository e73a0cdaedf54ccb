"""Toxicity by a weighted finite-state grammar over clauses.

Five small transducers read the words of a clause side by side:

* insult: accepts words by their stem and emits the stem's weight;
* threat: accepts a verb of violence, more so after a word for the future;
* target: raises the weight when the clause addresses a person;
* negation: lowers an insult that stands just after a negating word;
* reported speech: lowers a clause that tells what someone else said.

Their composition gives each matched clause one weight, and the clause
weights of a document make its score. Insult stems and their weights are
learned from labelled documents, in whatever languages these are written, and
join a small built-in list.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from geosnap.llm.common import fit_logistic, labelled_sample, logistic, slices, table
from geosnap.llm.hashing import LOWER_CODES, rolling, words

INSULTS = "asshole bastard bitch clown disgusting idiot imbecile loser moron pathetic scum stupid trash worthless"
VIOLENCE = "beat burn destroy hang hurt kill murder rape shoot slaughter stab strangle"
FUTURE = "gonna going must shall should will i'll we'll"
PERSONS = "he her him she them they those u ur you your you're yourself"
NEGATIONS = "isn't never no not nobody without aren't wasn't don't nicht kein keine pas jamais nunca"
REPORTS = "accused alleged called claimed quoted reported said says stated wrote told testified"
#: A built-in insult's weight, in the same unit as the learned ones (log of how much likelier in toxic text).
BUILT_IN_WEIGHT = 4.0

#: Labelled documents of each class used to fit, and the most stems learned from them.
ROWS_PER_CLASS = 5000
MOST_STEMS = 4000
STEM_LENGTHS = range(3, 13)
#: Likelihood ratio that a stem needs (one in a few million stems has it by chance).
LEAST_EVIDENCE = 25.0

_SEPARATORS = np.ones(256, bool)
for _low, _high in ((ord("0"), ord("9")), (ord("A"), ord("Z")), (ord("a"), ord("z")), (128, 255)):
    _SEPARATORS[_low : _high + 1] = False
_SEPARATORS[ord("'")] = False
_CLAUSE = re.compile(r"[.,;:!?|\n]+")
_WORD = re.compile(r"[^\x00-&(-/:-@\[-`{-\x7f]+")

# Transducers: state -> {word class: (next state, factor)}; "*" stands for any other word.
_THREAT = {0: {"future": (1, 1.0), "violence": (0, 0.5), "*": (0, 1.0)},
           1: {"future": (1, 1.0), "violence": (0, 1.5), "*": (2, 1.0)},
           2: {"future": (1, 1.0), "violence": (0, 1.5), "*": (0, 1.0)}}
_TARGET = {0: {"person": (1, 1.25), "*": (0, 1.0)}, 1: {"*": (1, 1.0)}}
_NEGATION = {0: {"negation": (1, 1.0), "*": (0, 1.0)},
             1: {"negation": (1, 1.0), "insult": (0, 0.3), "violence": (0, 0.3), "*": (2, 1.0)},
             2: {"negation": (1, 1.0), "insult": (0, 0.3), "violence": (0, 0.3), "*": (0, 1.0)}}
_REPORT = {0: {"report": (1, 0.4), "*": (0, 1.0)}, 1: {"*": (1, 1.0)}}
_CLASSES = {w: c for c, ws in (("future", FUTURE), ("person", PERSONS), ("negation", NEGATIONS), ("report", REPORTS),
                               ("violence", VIOLENCE)) for w in ws.split()}


@dataclass
class ToxicityModel:
    """Insult stems with their weights, and the weights that turn clause scores into a probability."""

    stems: dict[str, float] = field(default_factory=lambda: dict.fromkeys(INSULTS.split(), BUILT_IN_WEIGHT))
    weights: np.ndarray = field(default_factory=lambda: np.array([1.0, 10.0, 0.5, -4.0]))

    def insult(self, word: str) -> float:
        """Weight of the longest known stem that the word begins with, or 0."""
        for size in range(min(len(word), STEM_LENGTHS[-1]), STEM_LENGTHS[0] - 1, -1):
            weight = self.stems.get(word[:size])
            if weight is not None:
                return weight
        return 0.0

    def clause(self, text: str) -> float:
        """Weight of one clause under the composition of the five transducers."""
        threat = target = negation = report = 0
        factor = 1.0
        insults: dict[str, float] = {}  # a repeated word counts once, at its strongest
        threats: dict[str, float] = {}
        for word in _WORD.findall(text.lower()):
            weight = self.insult(word)
            kind = "insult" if weight else _CLASSES.get(word, "*")
            threat, violence = _THREAT[threat].get(kind, _THREAT[threat]["*"])
            target, addressed = _TARGET[target].get(kind, _TARGET[target]["*"])
            negation, negated = _NEGATION[negation].get(kind, _NEGATION[negation]["*"])
            report, reported = _REPORT[report].get(kind, _REPORT[report]["*"])
            factor *= addressed * reported
            if weight:
                insults[word] = max(insults.get(word, 0.0), negated * weight)
            elif kind == "violence":
                threats[word] = max(threats.get(word, 0.0), negated * violence * BUILT_IN_WEIGHT)
        # Violence without a person in the clause is no threat.
        return (sum(insults.values()) + sum(threats.values()) * (target == 1)) * factor

    def features(self, column: pa.Array) -> np.ndarray:
        """Sum, share per word and strongest of the clause weights of every text of a column."""
        out = np.zeros((len(column), 3))
        # Stems come from lower-case text, so both the search for them and the grammar read it, in any script.
        column = pa.array([text and text.lower() for text in column.to_pylist()], pa.string())
        found = words(column, lower=True, separators=_SEPARATORS)
        if not len(found.codes):
            return out
        starts, sizes = found.starts, found.ends - found.starts
        hit = np.isin(found.codes, _codes(VIOLENCE.split()))
        by_size: dict[int, list[str]] = {}
        for stem in self.stems:
            by_size.setdefault(len(stem.encode()), []).append(stem)
        lower = LOWER_CODES[found.raw]
        for size, stems in by_size.items():
            long = np.flatnonzero(sizes >= size)
            hit[long] |= np.isin(rolling(lower, starts[long], starts[long] + size), _codes(stems))
        documents = np.searchsorted(found.first, np.flatnonzero(hit), side="right") - 1
        for i in np.unique(documents):
            scores = [s for part in dict.fromkeys(_CLAUSE.split(column[int(i)].as_py())) if (s := self.clause(part)) > 0]
            if scores:
                out[i] = np.log1p(sum(scores)), sum(scores) / (found.counts[i] + 20), np.log1p(max(scores))
        return out

    def score(self, column: pa.Array) -> np.ndarray:
        """Probability that each text is toxic."""
        return logistic(self.features(column), self.weights)


def _codes(stems: list[str]) -> np.ndarray:
    return words(pa.array(stems), lower=True, separators=np.zeros(256, bool)).codes


def _stems_of(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(stem, toxic, clean): in how many texts of a batch words begin with the stem."""
    for batch in slices(batches):
        counts: dict[str, list[int]] = {}
        for text, label in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            found = {w[:n] for w in set(_WORD.findall((text or "").lower())) for n in STEM_LENGTHS if len(w) >= n}
            for stem in found:
                counts.setdefault(stem, [0, 0])[1 - label] += 1
        toxic, clean = (pa.array([c[i] for c in counts.values()], pa.int64()) for i in (0, 1))
        yield pa.RecordBatch.from_arrays([pa.array(counts, pa.string()), toxic, clean], ["stem", "toxic", "clean"])


def fit_toxicity(sample: DataFrame) -> ToxicityModel:
    """Fit on a bounded frame (doc_id, text, label); label 1 is toxic text.

    Two thirds of the rows teach the stems, the rest the calibration. With
    labels of one kind only, the built-in list and default weights are kept.
    """
    teach = F.pmod(F.xxhash64(F.lit("stems"), "doc_id"), F.lit(3)) != 0
    totals = {r.label: r["count"] for r in sample.where(teach).groupBy("label").count().collect()}
    model = ToxicityModel()
    if len(totals) < 2:
        return model
    counts = sample.where(teach).select("text", "label").mapInArrow(_stems_of, "stem string, toxic long, clean long")
    toxic, clean = F.col("toxic"), F.col("clean")
    lift = F.log((toxic + 0.5) / (totals[1] + 1)) - F.log((clean + 0.5) / (totals[0] + 1))
    # Likelihood ratio of "more frequent in toxic text" against "as frequent in either".
    expected = (toxic + clean) * (totals[1] / (totals[0] + totals[1]))
    evidence = 2 * (toxic * F.log(toxic / expected) + clean * F.log(F.greatest(clean, F.lit(0.5)) / (toxic + clean - expected)))
    best = (
        counts.groupBy("stem")
        .agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
        .where(F.col("toxic") >= 3)
        .withColumn("weight", lift)
        .withColumn("evidence", evidence)
        .where((F.col("weight") > 1.5) & (F.col("evidence") >= LEAST_EVIDENCE))
        .orderBy(F.desc("evidence"), "stem")
        .limit(MOST_STEMS)
        .collect()
    )
    found = {row.stem: row.toxic for row in best}
    # A beginning that nearly always continues in one way says no more than the longer stem.
    general = {stem[:-1] for stem, toxic in found.items() if toxic >= 0.9 * found.get(stem[:-1], np.inf)}
    model.stems |= {row.stem: row.weight for row in best if row.stem not in general}

    @F.arrow_udf("array<double>")
    def measured(texts: pa.Array) -> pa.Array:
        return pa.array(model.features(texts).tolist(), pa.list_(pa.float64()))

    rows = sample.select("doc_id", "label", teach.alias("seen"), measured("text").alias("x")).collect()
    rows.sort(key=lambda r: r.doc_id)
    held = [r for r in rows if not r.seen]
    if len({r.label for r in held}) < 2:
        held = rows
    model.weights = fit_logistic(np.array([r.x for r in held]), np.array([r.label for r in held], float))
    return model


def toxicity_score(model: ToxicityModel, text: Column | str) -> Column:
    """Score of a text column, 0 to 1; null and empty texts match no clause."""

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        batch = pa.record_batch([texts], ["text"])
        return pa.array(np.concatenate([np.zeros(0), *(model.score(part.column(0)) for part in slices([batch]))]))

    return score(text)


def with_toxicity(docs: DataFrame, labels: DataFrame, train: str, rows_per_class: int = ROWS_PER_CLASS) -> DataFrame:
    """Add ``score`` (probability of toxic text) to every document.

    ``labels`` has (doc_id, toxic); only rows that the SQL condition ``train``
    admits are learned from, at most ``rows_per_class`` of each kind. All
    columns of ``docs`` stay; a column named ``score`` is replaced. Other
    columns than the text never enter the score.
    """
    model = fit_toxicity(labelled_sample(docs, labels, "toxic", rows_per_class, train))
    return docs.withColumn("score", toxicity_score(model, F.col("text")))


TRAINING_ROWS = "pmod(crc32(cast(doc_id as string)), 4) != 2"


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every document for toxicity; a quarter of the labels is held out for evaluation."""
    docs = table(spark, tables_dir, "documents").select("doc_id", "text")
    scored = with_toxicity(docs, table(spark, tables_dir, "labels"), TRAINING_ROWS)
    return scored.select(
        "doc_id",
        (~F.expr(TRAINING_ROWS)).alias("held_out"),
        "score",
        (F.col("score") >= 0.3).cast("int").alias("predicted"),
    )

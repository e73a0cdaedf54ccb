"""Language-model scores of documents by masked pseudo-likelihood.

A small network sees the two words on either side of a masked word and
predicts it. A document's score is the sum, over all its words, of the log
probability of the word given its neighbours.

The network predicts token classes. A frequent word is a class of its own; a
rarer one shares a class with words of the same form: whether they close a
sentence or a clause, and how they end. Its probability is that of the class
times the word's share of the class in the whole corpus. A word is the same
with or without capitals; whether it begins with one only helps to predict its
neighbours.

The corpus itself is the training text. Word counts over all documents give the
vocabulary and the shares; they stay in a table, which grows with the corpus. Then, in each training round, every partition starts from the
shared weights, trains in numpy on its share of the words of all its documents,
and returns its weights, which are averaged by their number of words. The shares
of the rounds are disjoint and cover every word.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geosnap.llm.common import slices, table
from geosnap.llm.hashing import LOWER_CODES, U64, Words, mix, rolling, words

#: Token classes: the most frequent words each have one, all others share one by their form.
FREQUENT, ENDINGS = 768, 256
CLASSES = FREQUENT + ENDINGS
#: The output layer first picks one of GROUPS groups, then a member of it.
GROUPS = 32
MEMBERS = CLASSES // GROUPS
WIDTH = 16
NEIGHBOURS = (-2, -1, 1, 2)
#: A neighbour is its class, plus CLASSES if it begins with a capital, or OUTSIDE beyond the text.
OUTSIDE = 2 * CLASSES
#: Training rounds; every word is predicted in one of them.
ROUNDS = 3
BATCH, RATE = 8192, 0.1


class WindowNetwork:
    """Predicts a token from its neighbours: summed embeddings, tanh, two-step softmax."""

    shapes = {
        "inputs": (len(NEIGHBOURS), OUTSIDE + 1, WIDTH),
        "group": (GROUPS, WIDTH + 1),
        "member": (GROUPS, MEMBERS, WIDTH + 1),
    }

    def __init__(self, weights: np.ndarray | None = None) -> None:
        sizes = [int(np.prod(shape)) for shape in self.shapes.values()]
        if weights is None:
            weights = np.random.default_rng(8).normal(0, 0.1, sum(sizes)).astype(np.float32)
        self.weights = weights
        self.squares = np.full(len(weights), 1e-3, np.float32)
        self.parts, self.square_parts = (
            {
                name: part.reshape(shape)
                for (name, shape), part in zip(self.shapes.items(), np.split(whole, np.cumsum(sizes)[:-1]))
            }
            for whole in (self.weights, self.squares)
        )

    def _step(self, name: str, gradient: np.ndarray, at: object = slice(None)) -> None:
        """Adagrad step."""
        squares = self.square_parts[name]
        squares[at] += gradient**2
        self.parts[name][at] -= RATE * gradient / np.sqrt(squares[at])

    def _choose(self, name: str, at: object, hidden: np.ndarray, target: np.ndarray, learn: bool) -> tuple[np.ndarray, np.ndarray | None]:
        """Log probability of the target outputs, and the gradient for the hidden layer."""
        layer = self.parts[name][at]
        scores = hidden @ layer.T
        scores -= scores.max(1, keepdims=True)
        rows = np.arange(len(target))
        chosen = scores[rows, target].copy()
        np.exp(scores, out=scores)
        total = scores.sum(1, keepdims=True)
        if not learn:
            return chosen - np.log(total[:, 0]), None
        scores /= total
        scores[rows, target] -= 1
        back = scores @ layer
        self._step(name, scores.T @ hidden / len(target), at)
        return chosen - np.log(total[:, 0]), back

    def run(self, around: np.ndarray, target: np.ndarray, learn: bool = False) -> np.ndarray:
        """Log probability of each target token given its neighbours; with ``learn``, also take a training step."""
        inputs = self.parts["inputs"]
        hidden = np.ones((len(target), WIDTH + 1), np.float32)  # the last unit is the bias
        hidden[:, :WIDTH] = np.tanh(sum(inputs[i][around[:, i]] for i in range(len(NEIGHBOURS))))
        order = np.argsort(target, kind="stable")
        hidden, group, member = hidden[order], target[order] // MEMBERS, target[order] % MEMBERS
        found, back = self._choose("group", slice(None), hidden, group, learn)
        bounds = np.searchsorted(group, np.arange(GROUPS + 1))
        for g in range(GROUPS):
            some = slice(bounds[g], bounds[g + 1])
            if some.stop > some.start:
                inner, inner_back = self._choose("member", g, hidden[some], member[some], learn)
                found[some] += inner
                if learn:
                    back[some] += inner_back
        if learn:
            slope = (back * (1 - hidden**2))[:, :WIDTH]
            for i in range(len(NEIGHBOURS)):
                token = around[order, i]
                gradient = np.stack([np.bincount(token, slope[:, d], OUTSIDE + 1) for d in range(WIDTH)], 1)
                # The mean over the token's own places: over the whole batch, rare neighbours would hardly learn.
                gradient /= np.maximum(np.bincount(token, minlength=OUTSIDE + 1), 1)[:, None]
                self._step("inputs", gradient.astype(np.float32), i)
        out = np.empty(len(target), np.float32)
        out[order] = found
        return out


#: What a word's last byte closes: 0 nothing, 1 a clause, 2 a sentence.
CLOSES = np.zeros(256, np.int64)
CLOSES[list(b",;:)")] = 1
CLOSES[list(b".!?")] = 2


def _forms(found: Words) -> np.ndarray:
    """Token class by form of each word: what it closes, and its last letters; like the word's code, it ignores case."""
    each = ENDINGS // 3
    ending = rolling(LOWER_CODES[found.raw], np.maximum(found.starts, found.ends - 3), found.ends) % U64(each)
    return FREQUENT + CLOSES[found.raw[found.ends - 1]] * each + ending.astype(np.int64)


def _counts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches):
        found = words(batch.column(0), lower=True)
        code, at, count = np.unique(found.codes, return_index=True, return_counts=True)
        ending = _forms(found)[at].astype(np.int32)
        yield pa.RecordBatch.from_arrays([pa.array(code.view(np.int64)), pa.array(ending), pa.array(count)], ["word", "ending", "n"])


_TOKENS = "doc_id long, row long, tokens binary, rare array<long>"


def _token_ids(vocabulary: np.ndarray) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Tokens of each text (class and capital), two bytes each, and the codes of its words outside ``vocabulary``.

    ``vocabulary`` lists word codes from frequent to rare.
    """
    order = np.argsort(vocabulary)
    ordered = np.append(vocabulary[order], U64(2**64 - 1))

    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, 1):
            found = words(batch.column(1), lower=True)
            token = _forms(found).astype(np.uint16)
            at = np.searchsorted(ordered, found.codes)
            known = (ordered[at] == found.codes) & (at < len(order))
            token[known] = order[at[known]]
            first = found.raw[found.starts]
            token[(first >= ord("A")) & (first <= ord("Z"))] += CLASSES
            raw = token.tobytes()
            texts = [raw[2 * s : 2 * e] for s, e in zip(found.first, found.first[1:])]
            offsets = np.append(0, np.cumsum(~known))[found.first]
            rare = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(found.codes[~known].view(np.int64)))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(2), pa.array(texts, pa.binary()), rare], ["doc_id", "row", "tokens", "rare"]
            )

    return encode


def _windows(column: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Token classes, the tokens around them and their text's number, for all texts of a column in bounded pieces."""
    texts = [np.frombuffer(t, np.uint16) for t in column.to_pylist()]
    margin = np.full(2, OUTSIDE, np.uint16)
    joined = np.concatenate([margin, *(part for text in texts for part in (text, margin))])
    place = np.flatnonzero(joined != OUTSIDE)
    owner = np.repeat(np.arange(len(texts)), [len(t) for t in texts])
    for start in range(0, len(place), 1 << 18):
        some = place[start : start + (1 << 18)]
        yield joined[some].astype(np.int64) % CLASSES, joined[some[:, None] + np.array(NEIGHBOURS)].astype(np.int64), owner[start : start + (1 << 18)]


_WEIGHTS = "task int, n long, weights binary"


def _train(weights: bytes, turn: int) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Train on the words of a partition that fall to round ``turn``, from the shared weights."""

    def train(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        network = WindowNetwork(np.frombuffer(weights, np.float32).copy())
        random = np.random.default_rng(turn)
        passed, seen, task = 0, 0, 0
        for batch in batches:
            task = batch.column(0)[0].as_py() if batch.num_rows else task
            for token, around, _ in _windows(batch.column(1)):
                falls_to = mix(np.arange(passed, passed + len(token), dtype=U64)) % U64(ROUNDS)
                masked = random.permutation(np.flatnonzero(falls_to == turn))
                for start in range(0, len(masked), BATCH):
                    some = masked[start : start + BATCH]
                    network.run(around[some], token[some], learn=True)
                passed += len(token)
                seen += len(masked)
        if seen:
            yield pa.RecordBatch.from_arrays(
                [pa.array([task], pa.int32()), pa.array([seen]), pa.array([network.weights.tobytes()])], ["task", "n", "weights"]
            )

    return train


def _average(rows: pa.Table) -> pa.Table:
    n = rows["n"].to_numpy()
    total = np.zeros(len(rows["weights"][0].as_py()) // 4)
    for share, raw in zip(n / n.sum(), rows["weights"]):
        total += share * np.frombuffer(raw.as_py(), np.float32)
    task = rows["task"][0].as_py() // 32
    return pa.table({"task": pa.array([task], pa.int32()), "n": [int(n.sum())], "weights": [total.astype(np.float32).tobytes()]})


def fit_network(tokens: DataFrame) -> WindowNetwork:
    """Train on all documents of ``tokens`` (doc_id, tokens); the weights are averaged 32 partitions at a time."""
    network = WindowNetwork()
    rows = tokens.select(F.spark_partition_id().alias("task"), "tokens")
    for turn in range(ROUNDS):
        trained = rows.mapInArrow(_train(network.weights.tobytes(), turn), _WEIGHTS)
        for level in (32, 32, 1 << 30):
            trained = trained.groupBy((F.col("task") / level).cast("int").alias("group")).applyInArrow(_average, _WEIGHTS)
        found = trained.first()
        if found is None:  # no words fall to this round
            continue
        network = WindowNetwork(np.frombuffer(found.weights, np.float32).copy())
    return network


def _score(weights: bytes) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def score(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        network = WindowNetwork(np.frombuffer(weights, np.float32))
        for batch in batches:
            total = np.zeros(batch.num_rows)
            for token, around, owner in _windows(batch.column(1)):
                for start in range(0, len(token), BATCH):
                    some = slice(start, start + BATCH)
                    total += np.bincount(owner[some], network.run(around[some], token[some]), batch.num_rows)
            sizes = pa.array([len(t) // 2 for t in batch.column(1).to_pylist()], pa.int64())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(2), sizes, pa.array(total)], ["doc_id", "row", "n_words", "classes"]
            )

    return score


def _log_shares(counts: DataFrame, frequent: list[int]) -> DataFrame:
    """(word, share): log of the share that each word has in its class; ``frequent`` words are classes of their own."""
    rare = counts.where(~F.col("word").isin(frequent))
    sizes = rare.groupBy("ending").agg(F.sum("n").alias("size"))
    return rare.join(F.broadcast(sizes), "ending").select("word", F.log(F.col("n") / F.col("size")).alias("share"))


def pseudo_likelihood(docs: DataFrame) -> DataFrame:
    """(doc_id, n_words, log_likelihood, mean) of every row of ``docs`` (doc_id, text).

    ``log_likelihood`` sums the log probabilities (natural) of all words of the
    whole text, each given its neighbours on both sides; ``mean`` is per word.
    Words that differ only in case are the same word. Other columns are ignored.
    Null texts and texts without words have a sum and mean of 0.
    """
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    counts = docs.select("text").mapInArrow(_counts, "word long, ending int, n long")
    counts = counts.groupBy("word").agg(F.min("ending").alias("ending"), F.sum("n").alias("n")).checkpoint()
    top = counts.orderBy(F.desc("n"), "word").limit(FREQUENT).collect()
    vocabulary = np.array([r.word for r in top], np.int64).view(U64)
    numbered = docs.withColumn("row", F.monotonically_increasing_id())
    tokens = numbered.mapInArrow(_token_ids(vocabulary), _TOKENS).checkpoint()
    network = fit_network(tokens)
    scored = tokens.select("doc_id", "tokens", "row").mapInArrow(
        _score(network.weights.tobytes()), "doc_id long, row long, n_words long, classes double"
    )
    shares = tokens.select("row", F.explode("rare").alias("word")).join(_log_shares(counts, [r.word for r in top]), "word")
    shares = shares.groupBy("row").agg(F.sum("share").alias("shares"))
    total = F.col("classes") + F.coalesce("shares", F.lit(0.0))
    found = scored.join(shares, "row", "left").select("doc_id", "n_words", total.alias("log_likelihood"))
    return found.withColumn("mean", F.col("log_likelihood") / F.greatest("n_words", F.lit(1)))


def document_likelihood(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every document by a network trained on all of them."""
    return pseudo_likelihood(table(spark, tables_dir, "documents"))

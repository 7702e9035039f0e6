"""Toxicity scores from a factorization machine over hashed terms.

A text is its set of distinct words. A word stands for itself and for its
first bytes, each hashed to a weight and a short vector. Besides the sum of
weights, the machine adds the product of every two words' vectors, so it
learns that two terms are worse together than apart, which a linear model
can't. This holds even for terms that say nothing on their own. It is trained
with numpy on a bounded sample of labelled texts and applied inside the tasks
that read the documents.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from punchcard.llm.hashed_words import hashed_words, slices

#: Hash space as a power of two, length of the vectors, and the lengths of word beginnings in bytes.
SPACE_BITS, FACTORS, BEGINNINGS = 18, 4, (5, 6, 7)
#: Most training texts of each class.
SAMPLE_PER_CLASS = 2_500
#: Share of the longest vector from which a term without a weight stands out, and the vector lengths tried for such terms.
OUTSTANDING, LENGTHS = 0.5, (0.02, 0.05, 0.1, 0.2, 0.3)


def _terms(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashed terms of each text's distinct words, a row per word, and the offsets of each text's rows."""
    hashes, bounds = hashed_words(texts, BEGINNINGS)
    firsts = [np.unique(hashes[a:b, 0], return_index=True)[1] + a for a, b in zip(bounds[:-1], bounds[1:], strict=True)]
    offsets = np.cumsum([0, *map(len, firsts)])
    rows = hashes[np.concatenate(firsts)] if len(hashes) else hashes
    return (rows >> np.uint64(64 - SPACE_BITS)).astype(np.int32), offsets


def _text_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch):
            rows, offsets = _terms(part.column("text"))
            own = [rows[a:b].tobytes() for a, b in zip(offsets[:-1], offsets[1:], strict=True)]
            yield pa.RecordBatch.from_arrays([part.column("label"), pa.array(own, pa.binary())], ["label", "terms"])


def _sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sums of rows between offsets; zero for an empty stretch."""
    total = np.concatenate((np.zeros((1, *values.shape[1:])), np.cumsum(values, axis=0, dtype=np.float64)))
    return total[offsets[1:]] - total[offsets[:-1]]


@dataclass
class FactorizationMachine:
    """``table`` holds a weight and a vector per hash value, ``bias`` the score of a text without words."""

    table: np.ndarray
    bias: float

    def forward(self, terms: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Log-odds per text, the words' own values and the texts' summed vectors."""
        words = self.table[terms].sum(axis=1)
        summed = _sums(np.concatenate((words, np.square(words[:, 1:]).sum(axis=1, keepdims=True)), axis=1), offsets)
        vectors = summed[:, 1:-1]
        return self.bias + summed[:, 0] + (np.square(vectors).sum(axis=1) - summed[:, -1]) / 2, words, vectors

    def scores(self, terms: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        return _chance(self.forward(terms, offsets)[0])


def _chance(odds: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(odds, -500, 500)))


def _joined(texts: list[np.ndarray], place: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Table rows of the texts' terms, the number of words of each text, and the offsets of its words."""
    lengths = np.array([len(terms) for terms in texts])
    return place[np.concatenate(texts)], lengths, np.concatenate(([0], np.cumsum(lengths)))


def _by_term(terms: np.ndarray, values: np.ndarray, size: int) -> np.ndarray:
    """Sums of the words' values for each of their terms; row 0, the unknown terms, stays zero."""
    sums = [np.bincount(terms.ravel(), np.repeat(column, terms.shape[1]), size) for column in values.T]
    sums = np.stack(sums, axis=1).astype(np.float32)
    sums[0] = 0
    return sums


def _pair_starts(
    model: FactorizationMachine, texts: list[np.ndarray], labels: np.ndarray, weight: np.ndarray, place: np.ndarray,
    rng: np.random.Generator, turns: int = 6, block: int = 128,
) -> np.ndarray:
    """First vectors for terms that matter only in pairs; zero for all other terms.

    Power iteration finds the directions in which pairs of terms explain what
    the weights alone get wrong. Only terms that stand out there get a vector,
    with the length that lowers the loss most, and none if no length does.
    """
    size = len(model.table)
    if size <= FACTORS:
        return np.zeros((size, FACTORS))
    blocks = [slice(i, i + block) for i in range(0, len(texts), block)]

    def odds_by(machine: FactorizationMachine) -> np.ndarray:
        return np.concatenate([machine.forward(*_joined(texts[rows], place)[::2])[0] for rows in blocks])

    odds = odds_by(model)
    own = [np.unique(place[terms])[:, None] for terms in texts]
    counts = np.array([len(terms) for terms in own])
    missed = ((labels - _chance(odds)) * weight / np.maximum(counts, 1))[:, None]
    usual, square = np.zeros((size, 1)), np.zeros((size, 1))
    for rows in blocks:
        terms = np.concatenate(own[rows])
        usual += _by_term(terms, np.full((len(terms), 1), 1 / len(texts)), size)
        square += _by_term(terms, np.repeat(missed[rows], counts[rows], axis=0), size)
    vectors = np.linalg.qr(rng.normal(size=(size, FACTORS)))[0]
    for _ in range(turns):
        # Terms count by how far their presence is from usual, so that very common ones don't drown the rest.
        vectors[0] = 0
        middle = (usual * vectors).sum(axis=0)
        pull = -vectors * (square * (1 - 2 * usual) + np.square(usual) * missed.sum())
        for rows in blocks:
            terms = np.concatenate(own[rows])
            pulls = missed[rows] * (_sums(vectors[terms[:, 0]], np.concatenate(([0], np.cumsum(counts[rows])))) - middle)
            pull += _by_term(terms, np.repeat(pulls, counts[rows], axis=0), size) - usual * pulls.sum(axis=0)
        # The shift makes the directions that raise the right scores win over those that lower them.
        vectors = np.linalg.qr(pull + vectors * np.sqrt(np.square(pull).sum(axis=0)).max())[0]
    vectors[0] = 0
    far = np.sqrt(np.square(vectors).sum(axis=1, keepdims=True))
    vectors *= (far >= OUTSTANDING * far.max()) / max(far.max(), 1e-12)
    trial = FactorizationMachine(np.concatenate((np.zeros((size, 1)), vectors), axis=1).astype(np.float32), 0.0)
    pairs = odds_by(trial)
    sign = 1 - 2 * labels
    losses = {length: (weight * np.logaddexp(0, sign * (odds + length**2 * pairs))).mean() for length in (0.0, *LENGTHS)}
    return vectors * min(losses, key=losses.get)


def train(
    texts: list[np.ndarray], labels: np.ndarray, epochs: int = 6, batch: int = 128, rate: float = 0.03, sparsity: float = 0.3,
    pair_rate: float = 0.1,
) -> FactorizationMachine:
    """Fit by mini-batch gradient descent on log loss; both classes weigh the same.

    The first half of the epochs fits weights alone. They shrink at every
    step, so terms that don't earn their keep end at exactly zero. The terms
    left then get vectors, as do terms that matter only in pairs, and both are
    fitted. A hash value in fewer than three texts stays at zero.
    """
    rng = np.random.default_rng(11)
    seen = np.zeros(1 << SPACE_BITS, np.int64)
    for terms in texts:
        seen[np.unique(terms)] += 1
    known = np.flatnonzero(seen >= 3)
    place = np.zeros(1 << SPACE_BITS, np.int32)  # row 0 stands for all other hash values
    place[known] = np.arange(1, len(known) + 1)
    size = len(known) + 1
    model = FactorizationMachine(np.zeros((size, 1 + FACTORS), np.float32), 0.0)
    share = np.clip(labels.mean(), 1e-6, 1 - 1e-6)
    weight = np.where(labels == 1, 0.5 / share, 0.5 / (1 - share))
    first, second, step = np.zeros(size, np.float32), np.zeros(size, np.float32), 0
    paired = np.zeros((size, 1), bool)
    for epoch in range(epochs):
        if epoch == epochs // 2:
            paired = model.table[:, :1] != 0
            starts = _pair_starts(model, texts, labels, weight, place, rng)
            only_pairs = starts.any(axis=1, keepdims=True)
            model.table[:, 1:] = np.where(only_pairs, starts, rng.normal(0, 0.05, (size, FACTORS)) * paired)
            paired |= only_pairs
        order = rng.permutation(len(texts))
        for start in range(0, len(order), batch):
            picked = order[start : start + batch]
            terms, lengths, offsets = _joined([texts[i] for i in picked], place)
            odds, words, vectors = model.forward(terms, offsets)
            error = (_chance(odds) - labels[picked]) * weight[picked] / len(picked)
            of_word = np.repeat(error, lengths)[:, None]
            slope = np.concatenate((of_word, of_word * (np.repeat(vectors, lengths, axis=0) - words[:, 1:])), axis=1)
            gradient = _by_term(terms, slope, size)
            step += 1
            first += 0.1 * (gradient[:, 0] - first)
            second += 0.01 * (np.square(gradient[:, 0]) - second)
            model.table[:, 0] -= rate * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.99**step)) + 1e-8)
            model.table[:, 0] = np.sign(model.table[:, 0]) * np.maximum(np.abs(model.table[:, 0]) - rate * sparsity, 0)
            model.table[:, 1:] -= pair_rate * np.clip(gradient[:, 1:], -0.1, 0.1) * paired
            model.bias -= rate * error.sum()
    table = np.zeros((1 << SPACE_BITS, 1 + FACTORS), np.float32)
    table[known] = model.table[1:]
    return FactorizationMachine(table, float(model.bias))


def learn_toxicity(documents: DataFrame, labels: DataFrame, per_class: int = SAMPLE_PER_CLASS) -> FactorizationMachine:
    """Train on ``documents`` whose ``doc_id`` has a ``toxic`` label (0 or 1) in ``labels``.

    At most about ``per_class`` texts of each class are used, drawn by a hash
    of their ids. Without labelled texts every text scores one half.
    """
    known = labels.where(F.col("toxic").isin(0, 1) & F.col("doc_id").isNotNull()).select("doc_id", F.col("toxic").cast("long").alias("label"))
    counts = {row.label: row.n for row in known.groupBy("label").agg(F.count("*").alias("n")).collect()}
    draw = F.pmod(F.xxhash64("doc_id", F.lit("toxicity")), F.lit(1_000_000)) / 1_000_000
    limit = F.lit(0.0)
    for label, n in counts.items():
        limit = F.when(F.col("label") == label, per_class / n).otherwise(limit)
    drawn = F.broadcast(known.where(draw < limit))  # about two times per_class rows
    rows = documents.select("doc_id", "text").join(drawn, "doc_id").select("label", "text")
    sample = rows.mapInArrow(_text_terms, "label long, terms binary").collect()
    if not sample:
        return FactorizationMachine(np.zeros((1 << SPACE_BITS, 1 + FACTORS), np.float32), 0.0)
    width = 1 + len(BEGINNINGS)
    texts = [np.frombuffer(row.terms, np.int32).reshape(-1, width) for row in sample]
    return train(texts, np.array([row.label for row in sample], float))


def toxicity_scores(documents: DataFrame, model: FactorizationMachine, into: str = "score") -> DataFrame:
    """``documents`` with a score in the column ``into``, from 0 to 1, higher for texts more likely toxic.

    A null or empty text gets the score of a text without words. Every row
    and column is kept, but for a column named ``into``, which is replaced.
    """
    documents = documents.drop(into)
    shared = documents.sparkSession.sparkContext.broadcast(model)
    names = [*documents.columns, into]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                score = pa.array(shared.value.scores(*_terms(part.column("text"))))
                yield pa.RecordBatch.from_arrays([*part.columns, score], names)

    return documents.mapInArrow(run, documents.select("*", F.lit(0.0).alias(into)).schema)

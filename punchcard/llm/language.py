"""Language identification with a bidirectional gated recurrent network over bytes.

The network reads a text's bytes forwards and backwards and labels every
position with language probabilities; a document's probabilities are the mean
over its positions. Texts are read as windows of fixed length, all windows of a
batch side by side, so each step is one array operation. It is written and
trained, by backpropagation through time, in numpy.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from punchcard.llm.hashed_words import slices, text_bytes

#: Bytes in a window, units per direction, and windows that a worker reads side by side.
WINDOW, UNITS, ABREAST = 64, 8, 1024
#: Training windows: about so many texts of each language, and so many windows from each.
SAMPLE_TEXTS, SAMPLE_WINDOWS = 1_500, 4

UNDETERMINED = "und"


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


@dataclass
class Direction:
    """Gated recurrent units reading one way: input weights per byte, and recurrent weights, for three gates.

    Arrays have a row per unit and a column per window, so that each gate is one contiguous block.
    """

    of_byte: np.ndarray
    recurrent: np.ndarray

    def states(self, steps: np.ndarray, keep: list | None = None) -> np.ndarray:
        """States after each row of ``steps``, an array of bytes with a column per window."""
        h = self.recurrent.shape[1]
        state = np.zeros((h, steps.shape[1]), np.float32)
        out = np.empty((len(steps), *state.shape), np.float32)
        for t, at in enumerate(steps):
            own, past = self.of_byte.take(at, axis=1), self.recurrent @ state
            gates = _sigmoid(own[: 2 * h] + past[: 2 * h])
            update, reset = gates[:h], gates[h:]
            new = np.tanh(own[2 * h :] + reset * past[2 * h :])
            if keep is not None:
                keep.append((state, update, reset, new, past[2 * h :]))
            state = new + update * (state - new)
            out[t] = state
        return out

    def gradients(self, steps: np.ndarray, kept: list, of_states: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Gradients of both weights, given those of the states: backpropagation through time."""
        of_byte, recurrent = np.zeros_like(self.of_byte), np.zeros_like(self.recurrent)
        later = np.zeros_like(of_states[0])
        for t in range(len(steps) - 1, -1, -1):
            state, update, reset, new, past = kept[t]
            d = of_states[t] + later
            d_new = d * (1 - update) * (1 - new * new)
            d_update = d * (state - new) * update * (1 - update)
            d_reset = d_new * past * reset * (1 - reset)
            d_past = np.concatenate((d_update, d_reset, d_new * reset))
            of_byte += np.concatenate((d_update, d_reset, d_new)) @ (steps[t][:, None] == np.arange(256)).astype(np.float32)
            recurrent += d_past @ state.T
            later = d * update + self.recurrent.T @ d_past
        return of_byte, recurrent


@dataclass
class LanguageNetwork:
    """Both directions, the output layer over their joined states, and the languages it tells apart."""

    forwards: Direction
    backwards: Direction
    output: np.ndarray
    bias: np.ndarray
    languages: list[str] = field(default_factory=list)

    @classmethod
    def fresh(cls, languages: list[str], units: int = UNITS, seed: int = 7) -> LanguageNetwork:
        rng = np.random.default_rng(seed)

        def draw(*shape: int, scale: float) -> np.ndarray:
            return rng.normal(0, scale, shape).astype(np.float32)

        def way() -> Direction:
            return Direction(draw(3 * units, 256, scale=0.3), draw(3 * units, units, scale=units**-0.5))

        return cls(way(), way(), draw(len(languages), 2 * units, scale=0.3), np.zeros((len(languages), 1), np.float32), languages)

    def weights(self) -> list[np.ndarray]:
        return [self.forwards.of_byte, self.forwards.recurrent, self.backwards.of_byte, self.backwards.recurrent, self.output, self.bias]

    def positions(self, steps: np.ndarray, kept: tuple[list, list] | None = None) -> tuple[np.ndarray, np.ndarray]:
        """Language probabilities at every position of the windows in the columns of ``steps``, and the joined states."""
        ahead, back = kept or (None, None)
        states = np.concatenate((self.forwards.states(steps, ahead), self.backwards.states(steps[::-1], back)[::-1]), axis=1)
        odds = self.output @ states + self.bias
        odds -= odds.max(axis=1, keepdims=True)
        np.exp(odds, out=odds)
        odds /= odds.sum(axis=1, keepdims=True)
        return odds, states

    def of_texts(self, texts: pa.Array) -> np.ndarray:
        """Mean language probabilities over all bytes of each text; zeros for a text without bytes."""
        windows, lengths, owner = windows_of(texts)
        total = np.zeros((len(texts), len(self.languages)))
        for start in range(0, len(windows), ABREAST):
            part = slice(start, start + ABREAST)
            found, _ = self.positions(windows[part].T)
            found *= (np.arange(WINDOW)[:, None] < lengths[part])[:, None, :]
            np.add.at(total, owner[part], found.sum(axis=0).T)
        return total / np.maximum(np.bincount(owner, lengths, len(texts)), 1)[:, None]


def windows_of(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All windows of whole texts, padded with zero bytes; their lengths, and the text that each is from."""
    raw, bounds = text_bytes(texts)
    sizes = np.diff(bounds)
    counts = -(-sizes // WINDOW)
    owner = np.repeat(np.arange(len(sizes)), counts)
    number = np.arange(len(owner)) - np.repeat(np.cumsum(counts) - counts, counts)
    lengths = np.minimum(sizes[owner] - number * WINDOW, WINDOW)
    at = (bounds[:-1][owner] + number * WINDOW)[:, None] + np.arange(WINDOW)
    padded = np.append(raw, np.uint8(0))
    return np.where(np.arange(WINDOW) < lengths[:, None], padded[np.minimum(at, len(raw))], np.uint8(0)), lengths, owner


def train(windows: np.ndarray, classes: np.ndarray, languages: list[str], steps: int = 200, batch: int = 256, rate: float = 0.02) -> LanguageNetwork:
    """Fit by Adam on the log loss of every position; languages are drawn equally often."""
    model, rng = LanguageNetwork.fresh(languages), np.random.default_rng(5)
    chance = (1 / np.bincount(classes, minlength=len(languages))[classes]).astype(float)
    weights = model.weights()
    first, second = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights]
    for step in range(1, steps + 1):
        picked = rng.choice(len(windows), batch, p=chance / chance.sum())
        at, kept = windows[picked].T, ([], [])
        found, states = model.positions(at, kept)
        found[:, classes[picked], np.arange(batch)] -= 1
        error = found * ((at != 0)[:, None, :] / np.float32(at.size))
        of_states = model.output.T @ error
        units = model.forwards.recurrent.shape[1]
        slopes = [
            *model.forwards.gradients(at, kept[0], of_states[:, :units]),
            *model.backwards.gradients(at[::-1], kept[1], of_states[::-1, units:]),
            (error @ states.transpose(0, 2, 1)).sum(axis=0), error.sum(axis=(0, 2))[:, None],
        ]
        size = min(1.0, 1.0 / (1e-12 + np.sqrt(sum(float(np.square(s).sum()) for s in slopes))))
        now = rate * (1 - step / (steps + 1))
        for w, s, m, v in zip(weights, slopes, first, second, strict=True):
            m += 0.1 * (s * size - m)
            v += 0.01 * (np.square(s * size) - v)
            w -= now * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.99**step)) + 1e-8)
    return model


def _drawn_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A few windows from anywhere in each text, drawn by the text's place in the batch."""
    rng = np.random.default_rng(3)
    for batch in batches:
        for part in slices(batch):
            windows, _, owner = windows_of(part.column("text"))
            order = np.argsort(owner + rng.random(len(owner)), kind="stable")
            rank = np.arange(len(owner)) - np.searchsorted(owner, owner)
            picked = order[rank < SAMPLE_WINDOWS]
            langs = part.column("lang").take(pa.array(owner[picked]))
            yield pa.RecordBatch.from_arrays([langs, pa.array([w.tobytes() for w in windows[picked]], pa.binary())], ["lang", "window"])


def learn_languages(documents: DataFrame, per_language: int = SAMPLE_TEXTS) -> LanguageNetwork:
    """Train on ``text`` and ``lang`` of ``documents``; rows with a null in either teach nothing.

    About ``per_language`` texts of each language are used, drawn by a hash of
    their ids, and a few windows from anywhere in each.
    """
    known = documents.where(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
    counts = {row.lang: row.n for row in known.groupBy("lang").agg(F.count("*").alias("n")).collect()}
    languages = sorted(counts)
    if not languages:
        return LanguageNetwork.fresh([])
    limit: Column = F.lit(0.0)
    for lang, n in counts.items():
        limit = F.when(F.col("lang") == lang, per_language / n).otherwise(limit)
    draw = F.pmod(F.xxhash64("doc_id", F.lit("language")), F.lit(1_000_000)) / 1_000_000
    sample = known.where(draw < limit).select("lang", "text").mapInArrow(_drawn_windows, "lang string, window binary").collect()
    if not sample:
        return LanguageNetwork.fresh([])
    windows = np.stack([np.frombuffer(row.window, np.uint8) for row in sample])
    return train(windows, np.array([languages.index(row.lang) for row in sample]), languages)


def predict_languages(documents: DataFrame, model: LanguageNetwork) -> DataFrame:
    """``documents`` with ``lang_pred``, the likeliest language over the whole text, and its ``score`` from 0 to 1.

    A null text and one without a letter is ``und`` with score 0, and so is
    every text if the model has learned no language. All other columns and
    every row are kept; columns named like the two added ones are replaced.
    """
    documents = documents.drop("lang_pred", "score")
    shared = documents.sparkSession.sparkContext.broadcast(model)
    names = [*documents.columns, "lang_pred", "score"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        network = shared.value
        for batch in batches:
            for part in slices(batch):
                worded = np.array(part.column("_worded").to_pylist(), bool)
                if network.languages:
                    found = network.of_texts(part.column("text"))
                    best = [network.languages[i] if w else UNDETERMINED for i, w in zip(found.argmax(axis=1), worded, strict=True)]
                    score = np.where(worded, np.clip(found.max(axis=1), 0, 1), 0.0)
                else:
                    best, score = [UNDETERMINED] * part.num_rows, np.zeros(part.num_rows)
                yield pa.RecordBatch.from_arrays([*part.columns[:-1], pa.array(best, pa.string()), pa.array(score)], names)

    worded = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))
    schema = documents.select("*", F.lit("").alias("lang_pred"), F.lit(0.0).alias("score")).schema
    return documents.select("*", worded.alias("_worded")).mapInArrow(run, schema)

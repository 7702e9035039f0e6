"""Training of the factorization machine on texts made up for the test."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest

from punchcard.llm import toxicity


def _texts(n: int, longest: int, seed: int) -> tuple[list[np.ndarray], np.ndarray]:
    """Texts whose label depends only on which two words meet; each of the words alone says nothing."""
    rng = np.random.default_rng(seed)
    texts, labels = [], []
    for _ in range(n):
        a, b = rng.integers(0, 2, 2)
        words = [f"word{k}" for k in rng.integers(0, 400, rng.integers(5, longest))] + [("left", "right")[a], ("upper", "below")[b]]
        texts.append(" ".join(rng.permutation(words)))
        labels.append(float(a == b))
    rows, offsets = toxicity._terms(pa.array(texts))
    return [rows[a:b] for a, b in zip(offsets[:-1], offsets[1:], strict=True)], np.array(labels)


@pytest.mark.parametrize("n,longest", [(3_000, 120), (1_500, 60)])
def test_words_that_matter_only_together(n, longest):
    model = toxicity.train(*_texts(n, longest, seed=1))
    texts, labels = _texts(1_000, longest, seed=2)
    scores = model.scores(np.concatenate(texts), np.cumsum([0, *map(len, texts)]))
    assert ((scores >= 0.5) == (labels == 1)).mean() >= 0.95


@pytest.mark.parametrize("texts,labels", [(["a"], [1.0]), (["", "a b"], [0.0, 1.0]), ([""] * 3, [0.0, 0.0, 1.0]), (["a b"] * 4, [1.0] * 4)])
def test_few_texts(texts, labels):
    rows, offsets = toxicity._terms(pa.array(texts))
    own = [rows[a:b] for a, b in zip(offsets[:-1], offsets[1:], strict=True)]
    scores = toxicity.train(own, np.array(labels)).scores(rows, offsets)
    assert ((scores >= 0) & (scores <= 1)).all()

"""Importance resampling against a recount in plain Python."""

from __future__ import annotations

import hashlib
import math
import re
import zlib
from collections import Counter

import pytest

from punchcard.llm import resampling

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def _features(text, longest):
    words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    runs = [" ".join(words[i : i + n]) for n in range(1, longest + 1) for i in range(len(words) - n + 1)]
    return len(words), [zlib.crc32(r.encode()) % 10_000 for r in runs]


def _expected(documents, target, longest, percent=10, least=20):
    own = {i: _features(t, longest) for i, t in documents}
    s, t = Counter(), Counter()
    for _, found in own.values():
        s.update(found)
    for text in target:
        t.update(_features(text, longest)[1])
    totals = s.total() + 10_000, t.total() + 10_000
    gain = [math.floor(1000 * math.log((t[b] + 1) * totals[0] / ((s[b] + 1) * totals[1]))) for b in range(10_000)]
    out = {}
    for i, (_, found) in own.items():
        weight = sum(gain[b] for b in found) // len(found) if found else 0
        h = int(hashlib.sha256(f"2024:{i}".encode()).hexdigest()[:8], 16)
        out[i] = (len(found), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32))))
    fit = sorted((i for i in out if own[i][0] >= least), key=lambda i: (-out[i][2], i))
    rank = {i: n for n, i in enumerate(fit[: len(fit) * percent // 100], 1)}
    return {i: (*v, rank.get(i)) for i, v in out.items()}


@pytest.mark.parametrize(("folder", "longest"), [("sf0.01", 1), ("odd", 1), ("sf0.001", 3)])
def test_draw(spark, data_root, folder, longest):
    documents, target = (spark.read.parquet(f"{data_root}/{folder}/{t}.parquet") for t in ("documents", "benchmark"))
    got = {r.doc_id: tuple(r)[1:] for r in resampling.importance_draw(documents, target, longest=longest).collect()}
    assert got == _expected([(r.doc_id, r.text) for r in documents.collect()], [r.text for r in target.collect()], longest)


@pytest.mark.parametrize("values", [range(50_000), [7] * 30_000 + [8] * 20_000, [3], [i % 5 for i in range(999)]])
def test_lowest_of_highest(spark, values):
    values = list(values)
    scores = spark.createDataFrame([(v,) for v in values], "score long")
    for k in {1, len(values), (len(values) + 1) // 2, max(1, len(values) * 2 // 5)}:
        assert resampling.lowest_of_highest(scores, k) == sorted(values, reverse=True)[k - 1]


def test_odd_rows(spark):
    """Texts made up for the test: copies, ties, no text, a very long word, clashing columns."""
    many = " ".join(f"w{i}" for i in range(30))
    rows = [(1, many), (1, many), (2, None), (3, ""), (None, many), (4, "a" * 100_000), (5, "É1 x" * 9)]
    documents = spark.createDataFrame([(*r, "own", 1) for r in rows], "doc_id long, text string, score string, bucket int")
    found = resampling.importance_draw(documents, documents.select("text"), percent=50)
    assert found.columns == ["doc_id", "n_features", "weight", "score", "rank"]
    got = found.collect()
    assert sorted(r.n_features for r in got) == [0, 0, 1, 10, 30, 30, 30]
    assert [(r.doc_id, r["rank"]) for r in got if r["rank"]] == [(1, 1)]
    assert resampling.importance_draw(documents.limit(0), documents).count() == 0
    assert {r["rank"] for r in resampling.importance_draw(documents, documents.limit(0), percent=0).collect()} == {None}

"""Every training-data operator on odd rows: nulls, empty and very long texts, repeats, clashing columns, no rows.

All texts and vectors here are made up for the test.
"""

from __future__ import annotations

import os
import zlib

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from punchcard.llm import boilerplate, hamming_search, language, licenses, mixing, near_text, near_vectors, packing
from punchcard.llm import token_counts, toxicity
from punchcard.plans.workspace import stored

LONG = " ".join(f"w{i % 977}x{i % 13}" for i in range(60_000))
LINE = "This very line stands on every site there is."
ROWS = [
    (1, f"one two three four five six seven\n{LINE}", "en", "a"),
    (1, f"one two three four five six seven\n{LINE}", "en", "a"),
    (2, f"one two three four five six seven\n{LINE}", "en", "b"),
    (3, None, "en", "b"), (4, "", None, None), (5, "  \n\t ", "de", "c"), (6, "12345 !!!", "de", "c"),
    (7, LONG, "de", None), (8, LONG, "de", "a"), (None, f"short\n{LINE}\n\n", None, "c"),
    (9, f"{LINE}\nLicensed under the Apache License, Version 2.0.\n{LINE}", "en", "d"), (10, "a\0b  c <|endoftext|>", "en", "d"),
]
SCHEMA = "doc_id long, text string, lang string, source string"
#: Names that the operators add or use on the way.
CLASHING = ("score", "slope", "source_rows", "target", "weight", "_drops", "_lines", "_first", "_key", "lang_pred", "lines_removed")
VECTORS = [
    (1, [1.0, 0.0, 0.0], 1), (2, [1.0, 0.0, 0.0], 1), (2, [1.0, 0.0, 0.0], 1), (3, [2.0, 0.01, 0.0], 1), (4, None, 1), (5, [], 1),
    (6, [0.0, 0.0, 0.0], 1), (7, [1.0, None, 0.0], 1), (8, [float("nan"), 1.0, 0.0], 1), (9, [1.0, 0.0, 0.0], None),
    (10, [1.0, 0.0, 0.0], 2), (None, [1.0, 0.0, 0.0], 1), (11, [float("inf"), 1.0, 0.0], 1), (12, [1.0, 0.0], 1),
]


@pytest.fixture(scope="module")
def tokenizer_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.fixture(scope="module")
def docs(spark):
    clash = {c: F.lit("own") for c in ("size", "n_shingles", "part", "pos", "line", "label", "home", "a", "site", "bucket", *CLASHING)}
    return spark.createDataFrame(ROWS, SCHEMA).withColumns(clash)


@pytest.fixture(scope="module")
def none(docs):
    return docs.limit(0)


def test_near_texts(docs, none):
    rows = near_text.near_duplicates(docs).collect()
    found = sorted((r.doc_id, r.n_shingles, r.component_id, r.kept) for r in rows)
    assert len(found) == len(ROWS) - 1
    assert [f for f in found if f[0] in (1, 2)] == [(1, 12, 1, True), (1, 12, 1, True), (2, 12, 1, False)]
    assert [f for f in found if f[0] in (3, 4, 5)] == [(i, 0, i, True) for i in (3, 4, 5)]
    assert [f[2:] for f in found if f[0] in (7, 8)] == [(7, True), (7, False)]
    assert near_text.near_duplicates(none).count() == 0


def test_boilerplate(docs, none):
    rows = boilerplate.remove_boilerplate(docs, min_sites=3).collect()
    assert len(rows) == len(ROWS) and set(rows[0].asDict()) == {*docs.columns, "lines_removed"} and {r._drops for r in rows} == {"own"}
    by_id = {r.doc_id: r for r in rows}
    assert by_id[None].text == f"short\n{LINE}\n\n" and by_id[3].text is None and by_id[4].text == ""
    assert by_id[1].text == by_id[2].text == "one two three four five six seven"
    assert by_id[9].text == "Licensed under the Apache License, Version 2.0." and by_id[9].lines_removed == 2
    assert by_id[7].text == LONG and by_id[5].text == "  \n\t "
    assert boilerplate.remove_boilerplate(none).count() == 0


def test_mix(docs, none):
    rows = mixing.mix_plan(docs.drop("size")).collect()
    assert len(rows) == len(ROWS)
    assert all(0 <= r.taken <= 2 * r.size and r.taken == r.size * len(r.positions) for r in rows)
    assert all(r.source_size for r in rows if r.size) and all(0 <= p <= 1 for r in rows for p in r.positions)
    assert {r.slope for r in rows} == {r.source_rows for r in rows} == {"own"}
    copies = mixing.mixed(docs)
    assert copies.columns == docs.columns and {r["size"] for r in copies.collect()} == {"own"}
    assert mixing.mix_plan(none).count() == 0 and mixing.mixed(none).count() == 0


def test_mix_follows_its_schedule(spark):
    """Texts made up for the test: the words due by a time are the integral of the source's schedule."""
    texts = spark.createDataFrame([(i, "word " * 10, "abc"[i % 3]) for i in range(6_000)], "doc_id long, text string, source string")
    slopes = {"a": 7 / 30, "b": -2 / 30, "c": -5 / 30}  # (weight - mean weight) / (2 * greatest weight), for weights 5, 2, 1
    for source, slope in slopes.items():
        rows = mixing.mix_plan(texts).where(F.col("source") == source).collect()
        due = sorted(p for r in rows for p in r.positions)
        for t in (0.1, 0.25, 0.5, 0.75, 0.9):
            assert abs(10 * sum(p <= t for p in due) / rows[0].target - (t + slope * (t * t - t))) < 0.005


def test_pipeline_stages(spark, docs, none, small, tokenizer_file):
    """Filters keep every column; the last stage packs all tokens of the mix without a gap."""
    for table in (docs, none):
        for name, stage in corpus_pipeline.STAGES:
            after = stage(spark, table, small)
            if name != "packing":
                assert after.columns == table.columns
                table = stored(after)
        pieces = sorted(after.collect(), key=lambda r: (r.sequence_id, r.offset))
        ends = [(p.sequence_id * 2048 + p.offset, p.sequence_id * 2048 + p.offset + p.length) for p in pieces]
        assert all(a[1] == b[0] for a, b in zip(ends, ends[1:], strict=False))
        assert sum(p.length for p in pieces if p.start == 0) > 0 or not pieces


def test_tokens_and_packing(docs, none, tokenizer_file):
    from tokenizers import Tokenizer

    library = Tokenizer.from_file(tokenizer_file)
    expected = sorted(((r[0] or 0), library.encode(r[1] or "", add_special_tokens=False).ids) for r in ROWS)
    counts = token_counts.token_counts(docs, tokenizer_file).collect()
    assert sorted(((r.doc_id or 0), r.n_tokens) for r in counts) == [(i, len(ids)) for i, ids in expected]
    assert sorted(r.n_bytes for r in counts) == sorted(len((r[1] or "").encode()) for r in ROWS)
    pieces = sorted(packing.pack(docs, tokenizer_file).collect(), key=lambda r: (r.sequence_id, r.offset))
    run = b"".join(p.ids for p in pieces)
    assert len(run) == 4 * sum(len(ids) + 1 for _, ids in expected)
    at, whole = 0, []
    for p in pieces:
        assert p.sequence_id * 2048 + p.offset == at and p.length == len(p.ids) // 4 and p.offset + p.length <= 2048
        at += p.length
        whole.append(p.ids) if p.start == 0 else whole.append(whole.pop() + p.ids)
    texts = sorted(zlib.crc32(b"".join(i.to_bytes(4, "little") for i in [*ids, 1])) for _, ids in expected)
    assert sorted(map(zlib.crc32, whole)) == texts
    assert token_counts.token_counts(none, tokenizer_file).count() == packing.pack(none, tokenizer_file).count() == 0


def test_licenses(docs, none):
    rows = licenses.find_licenses(docs).collect()
    assert [(r.doc_id, r.license, r.coverage) for r in rows] == [(9, "Apache-2.0", 1.0)]
    assert licenses.find_licenses(none).count() == 0


def test_licenses_are_told_apart(spark):
    texts = {
        "Released under the BSD License.": ["BSD"],
        "Released under the ISC License.": ["ISC"],
        "This work is licensed under the GNU General Public License, version 2.": ["GPL-2.0"],
        "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General Public "
        "License as published by the Free Software Foundation; either version 2.1 of the License, or later": ["LGPL-2.1"],
        "This work is licensed under the GNU Affero General Public License, version 3.": ["AGPL-3.0"],
        "Licensed under the Mozilla Public License, version 2.0.": ["MPL-2.0"],
        "This work is licensed under a Creative Commons Attribution-NoDerivatives 4.0 International License.": ["CC-BY-ND-4.0"],
        "Licensed under CC BY-ND 4.0.": ["CC-BY-ND-4.0"],
        "Licensed under the MIT License.": ["MIT"],
        "Licensed under the Apache License, Version 1.1.": [],
    }
    rows = licenses.find_licenses(spark.createDataFrame([(t, t) for t in texts], "doc_id string, text string")).collect()
    assert {t: [r.license for r in rows if r.doc_id == t] for t in texts} == texts


def test_every_stretch_of_a_notice_counts(spark):
    parts = ["Licensed under CC BY-SA 4.0.", "Some words of the first part. " * 9, "Licensed under CC BY 4.0."]
    notices = (("CC-BY-4.0", "Licensed under CC BY 4.0."), ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."))
    for gap in (parts, parts[::2]):
        docs = spark.createDataFrame([(1, " ".join(gap))], "doc_id long, text string")
        for known in (notices, licenses.NOTICES):
            assert [r.license for r in licenses.find_licenses(docs, known).collect()] == ["CC-BY-4.0", "CC-BY-SA-4.0"]


def test_toxicity_and_language(spark, docs, none):
    labels = spark.createDataFrame([(1, 1), (2, 0), (7, None), (99, 1), (None, 1)], "doc_id long, toxic int")
    for known in (labels, labels.limit(0)):
        rows = toxicity.toxicity_scores(docs, toxicity.learn_toxicity(docs, known)).collect()
        assert len(rows) == len(ROWS) and all(0 <= r.score <= 1 for r in rows)
    model = language.learn_languages(docs)
    rows = {r.doc_id: r for r in language.predict_languages(docs, model).collect()}
    assert [rows[i].lang_pred for i in (3, 4, 5, 6)] == ["und"] * 4 and rows[7].lang_pred in ("de", "en")
    unknown = language.predict_languages(docs, language.learn_languages(none)).collect()
    assert len(unknown) == len(ROWS) and {(r.lang_pred, r.score) for r in unknown} == {("und", 0.0)}
    assert language.predict_languages(none, model).count() == 0


def test_vectors(spark):
    vectors = spark.createDataFrame(VECTORS, "vec_id long, embedding array<double>, label int").withColumn("copies", F.lit("own"))
    rows = near_vectors.near_vectors(vectors).collect()
    links = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in rows}
    assert len(rows) == len(VECTORS) - 1
    assert links[1] == (3, 1, True) and links[2] == (3, 1, False) and links[3] == (3, 1, False)
    assert all(links[i] == (0, i, True) for i in range(4, 13))
    found = hamming_search.nearest_codes(vectors, vectors.where("vec_id = 1"), k=2).collect()
    assert [(r["rank"], r.neighbour_id, r.distance) for r in found] == [(1, 2, 0), (2, 9, 0)]
    assert near_vectors.near_vectors(vectors.limit(0)).count() == 0
    assert hamming_search.nearest_codes(vectors.limit(0), vectors.limit(0)).count() == 0

"""Training-data jobs against brute-force versions over the same tables, or held-out accuracy."""

from __future__ import annotations

import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from punchcard.llm import hamming_search, licenses, near_text, near_vectors, queries

WORD = re.compile(r"[^\x20\x09-\x0D]+")


@pytest.fixture(scope="module")
def texts(spark, small):
    return {r.doc_id: r for r in spark.read.parquet(f"{small}/documents.parquet").collect()}


def _components(ids, links):
    parent = {i: i for i in ids}

    def root(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in links:
        a, b = root(a), root(b)
        parent[max(a, b)] = min(a, b)
    return {i: root(i) for i in ids}


def test_near_duplicate_documents(spark, small, texts):
    sets, holders = {}, defaultdict(list)
    for i, row in texts.items():
        words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), row.text or ""))
        sets[i] = {tuple(words[k : k + 4]) for k in range(max(1, len(words) - 3))} if words else set()
        for shingle in sets[i]:
            holders[shingle].append(i)
    shared = Counter((a, b) for own in holders.values() for a in own for b in own if a < b)
    links = [p for p, n in shared.items() if 100 * n >= 80 * (len(sets[p[0]]) + len(sets[p[1]]) - n)]
    assert links
    expected = _components(texts, links)
    got = queries.near_duplicate_documents(spark, small).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == {i: (len(sets[i]), expected[i]) for i in texts}


@pytest.mark.parametrize("common", [65, 50])
def test_near_copies_within_a_template(spark, common):
    """Texts made up for the test: all share ``common`` of their 100 words, and each has one near copy."""
    template, rows = [f"t{i}" for i in range(common)], []
    for i in range(0, 6_000, 2):
        own = [f"w{i}x{k}" for k in range(100 - common)]
        rows += [(i, " ".join(template + own)), (i + 1, " ".join(template + own[9:] + [f"v{i}x{k}" for k in range(9)]))]
    found = near_text.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), shingle_words=1)
    of = {r.doc_id: r.component_id for r in found.collect()}
    assert all(c in (i, i - 1) for i, c in of.items())
    assert sum(of[i + 1] == i for i in range(0, 6_000, 2)) >= 0.985 * 3_000


def test_boilerplate_lines(spark, small, texts):
    sites, first = defaultdict(set), {}
    for i, row in sorted(texts.items()):
        for line in (row.text or "").split("\n"):
            line = line.strip(" ")
            sites[line].add(row.source)
            first.setdefault(line, i)
    for r in queries.documents_without_boilerplate(spark, small).collect():
        own, kept, seen = texts[r.doc_id].text, [], set()
        for line in own.split("\n"):
            bare = line.strip(" ")
            repeated = bare.strip(" \t\r\f\v") and len(sites[bare]) >= 3
            if not repeated or (first[bare] == r.doc_id and bare not in seen):
                kept.append(line)
            seen.add(bare)
        assert r.text == "\n".join(kept) and r.lines_removed == len(own.split("\n")) - len(kept)


def test_source_mix(spark, small, texts):
    rows = queries.source_mix(spark, small).collect()
    size = {i: len(WORD.findall(r.text or "")) for i, r in texts.items()}
    assert {r.doc_id: r["size"] for r in rows} == size
    have = Counter()
    for i, r in texts.items():
        have[r.source] += size[i]
    weight = {s: (5, 2, 1)[k % 3] for k, s in enumerate(sorted(have, key=lambda s: (s is None, (s or "").encode())))}
    target, open_sources, left = {}, set(have), 1.5 * sum(have.values())
    while True:
        level = left / sum(weight[s] for s in open_sources)
        full = {s for s in open_sources if weight[s] * level > 2 * have[s]}
        target |= {s: 2.0 * have[s] for s in full}
        left, open_sources = left - sum(2 * have[s] for s in full), open_sources - full
        if not full:
            break
    target |= {s: weight[s] * level for s in open_sources}
    taken, largest = Counter(), Counter()
    for r in rows:
        source = texts[r.doc_id].source
        assert r.target == pytest.approx(target[source]) and r.source_size == have[source] and r.taken <= 2 * r["size"]
        taken[source] += r.taken
        largest[source] = max(largest[source], r["size"])
    assert all(abs(taken[s] - target[s]) <= largest[s] / 2 for s in have)
    assert sorted(map(tuple, rows)) == sorted(map(tuple, queries.source_mix(spark, small).collect()))


@pytest.fixture(scope="module")
def vectors(spark, small):
    """The stored vectors and, made up for the test, slightly moved copies of some."""
    rows, rng = spark.read.parquet(f"{small}/embeddings.parquet").collect(), np.random.default_rng(2)
    moved = []
    for i, row in enumerate(rows[:90]):
        own = np.array(row.embedding)
        moved.append((10_000 + i, (own + rng.normal(0, 0.035, len(own)) * np.linalg.norm(own)).tolist(), row.label))
    return spark.createDataFrame([*map(tuple, rows), *moved], "vec_id long, embedding array<float>, label int")


def test_near_vectors(vectors):
    rows = vectors.orderBy("vec_id").collect()
    unit = np.array([r.embedding for r in rows], float)
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    label = np.array([r.label for r in rows])
    linked = (unit @ unit.T >= 0.93) & (label[:, None] == label)
    np.fill_diagonal(linked, False)
    assert linked.sum() > 60
    got = {r.vec_id: r for r in near_vectors.near_vectors(vectors).collect()}
    found = sum(got[r.vec_id].n_links for r in rows)
    assert 0.95 * linked.sum() <= found <= linked.sum()
    assert all(got[r.vec_id].n_links <= n for r, n in zip(rows, linked.sum(axis=1), strict=True))
    ids = [r.vec_id for r in rows]
    expected = _components(ids, [(ids[a], ids[b]) for a, b in np.argwhere(linked)])
    assert sum(got[i].component_id == expected[i] for i in ids) >= 0.98 * len(ids)
    assert all(r.kept == (r.component_id == i) and r.component_id >= expected[i] for i, r in got.items())


def test_near_vectors_in_a_dense_group(spark):
    """A third of the vectors, all made up for the test, are near copies of one."""
    rng = np.random.default_rng(5)
    unit = rng.normal(size=(3_000, 64))
    unit[::3] = unit[0] + rng.normal(0, 0.25, (1_000, 64))
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    linked = int((unit @ unit.T >= 0.93).sum()) - len(unit)
    assert linked > 100_000
    rows = spark.createDataFrame([(i, v.tolist(), 1) for i, v in enumerate(unit)], "vec_id long, embedding array<double>, label int")
    found = near_vectors.near_vectors(rows).agg(F.sum("n_links")).first()[0]
    assert 0.98 * linked <= found <= linked


def test_nearest_codes(vectors):
    rows = vectors.orderBy("vec_id").collect()
    ids, bits = np.array([r.vec_id for r in rows]), np.array([r.embedding for r in rows]) > 0
    got = defaultdict(list)
    asked = vectors.where(F.col("vec_id") % 20 == 0)
    for r in hamming_search.nearest_codes(vectors, asked, k=7).orderBy("vec_id", "rank").collect():
        got[r.vec_id].append((r.distance, r.neighbour_id))
    for i in np.flatnonzero(ids % 20 == 0):
        far = (bits != bits[i]).sum(axis=1)
        expected = sorted((int(d), int(n)) for d, n in zip(far, ids, strict=True) if n != ids[i])[:7]
        assert got[ids[i]] == expected


def test_licenses(spark, small, texts):
    marks = {"MIT": "MIT License", "Apache-2.0": "Apache License", "GPL-3.0": "GNU General", "CC-BY-NC-4.0": "CC BY-NC"}
    expected = {(i, name) for i, r in texts.items() for name, mark in marks.items() if mark in (r.text or "")}
    assert expected and {(r.doc_id, r.license) for r in queries.document_licenses(spark, small).collect()} == expected


@pytest.mark.parametrize("text,found", [
    ("Dual licensed under the MIT License and the Apache License, Version 2.0", {"MIT", "Apache-2.0"}),
    ("It is released under the MIT and BSD License.", {"MIT", "BSD"}),
    ("// SPDX-License-Identifier: MIT", {"MIT"}), ("# SPDX-License-Identifier: MIT-0", {"MIT-0"}),
    ("SPDX-License-Identifier: GPL-3.0-or-later", {"GPL-3.0"}), ("You may share it under the GPLv3.", {"GPL-3.0"}),
    ("Licensed under CC BY-SA 3.0.", {"CC-BY-SA-3.0"}),
    ("This work is licensed under a Creative Commons Attribution-ShareAlike 3.0 Unported License.", {"CC-BY-SA-3.0"}),
    ("Apache License\n Version 2.0, January 2004\n http://www.apache.org/licenses/", {"Apache-2.0"}),
    ("GNU GENERAL PUBLIC LICENSE\n Version 3, 29 June 2007", {"GPL-3.0"}),
    ("GNU LESSER GENERAL PUBLIC LICENSE\n Version 2.1, February 1999", {"LGPL-2.1"}),
    (next(n[1] for n in licenses.NOTICES if n[0] == "Apache-1.1"), {"Apache-1.1"}),
    (next(n[1] for n in licenses.NOTICES if n[0] == "BSD" and "binary" in n[1]), {"BSD"}),
    ("Licensed under CC BY-SA 4.0. Some words lie between them. Licensed under CC BY 4.0.", {"CC-BY-SA-4.0", "CC-BY-4.0"}),
    ("The MIT campus needs a license for parking.", set()),
])
def test_license_notices(spark, text, found):
    texts = spark.createDataFrame([(1, text)], "doc_id long, text string")
    assert {r.license for r in licenses.find_licenses(texts).collect()} == found


def test_token_counts_and_checksums_of_a_whole_table(spark, small, texts):
    file = queries.tokenizer_file()
    library = Tokenizer.from_file(file)
    ids = {i: library.encode(r.text or "", add_special_tokens=False).ids for i, r in texts.items()}
    counts = {r.doc_id: (r.n_bytes, r.n_tokens, r.over_limit) for r in queries.document_token_counts(spark, small).collect()}
    assert counts == {i: (len((texts[i].text or "").encode()), len(own), len(own) > 512) for i, own in ids.items()}
    assert {over for *_, over in counts.values()} == {True, False}
    for r in queries.packed_documents(spark, small).collect():
        piece = np.array([*ids[r.doc_id], 1], "<u4")[r.start : r.start + r.length]
        assert r.ids_crc32 == zlib.crc32(piece.tobytes()) and r.doc_tokens == len(ids[r.doc_id]) + 1


def test_alignment_bridges_changes():
    notice = "this program is free software you can share it".split()
    text = "x y this old program is really free software and you may share it z".split()
    assert [text[a] for a, _ in licenses.alignment(text, notice)] == "this program is free software you share it".split()


def test_held_out_accuracy(spark, data_root):
    base = f"{data_root}/sf0.1"
    known = spark.read.parquet(f"{base}/labels.parquet").join(spark.read.parquet(f"{base}/documents.parquet"), "doc_id")
    languages = queries.document_languages(spark, base).where("held_out").join(known, "doc_id")
    right = languages.agg(F.avg((F.col("lang_pred") == F.col("lang")).cast("int"))).first()[0]
    assert right > 0.97
    toxicity = queries.document_toxicity(spark, base).where("held_out").join(known, "doc_id").where("toxic is not null")
    right = toxicity.groupBy("toxic").agg(F.avg((F.col("predicted") == F.col("toxic")).cast("int")).alias("share")).collect()
    share = {r.toxic: r.share for r in right}
    assert share[0] > 0.95 and share[1] > 0.75

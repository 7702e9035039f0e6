"""Finding license notices in texts by patience alignment.

A notice is aligned with a stretch of text by the words that occur exactly
once in both: the longest run of them that keeps its order in both (a longest
increasing subsequence) anchors the alignment, and the gaps between anchors are
aligned the same way. The share of the notice's words that find their place is
its coverage. A notice with changed, missing or inserted words is still found.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from difflib import SequenceMatcher

import pyarrow as pa
from pyspark.sql import DataFrame

from punchcard.llm.hashed_words import slices

#: GNU licenses: identifier, its name beside "General Public License", version, short name, and the date in its heading.
_GNU = (
    ("GPL-2.0", "", "2", "GPLv2", "June 1991"),
    ("GPL-3.0", "", "3", "GPLv3", "29 June 2007"),
    ("LGPL-2.1", "Lesser ", "2.1", "LGPLv2.1", "February 1999"),
    ("LGPL-3.0", "Lesser ", "3", "LGPLv3", "29 June 2007"),
    ("AGPL-3.0", "Affero ", "3", "AGPLv3", "19 November 2007"),
)
#: Creative Commons licenses: short and full names, and versions with the words that follow them.
_CREATIVE_COMMONS = (
    ("BY", "Attribution"), ("BY SA", "Attribution-ShareAlike"), ("BY NC", "Attribution-NonCommercial"),
    ("BY ND", "Attribution-NoDerivatives"), ("BY NC SA", "Attribution-NonCommercial-ShareAlike"),
    ("BY NC ND", "Attribution-NonCommercial-NoDerivatives"),
)
_CC_VERSIONS = (("3.0", "Unported"), ("4.0", "International"))
#: Identifiers as they stand in SPDX lines, where they differ from ours, or begin like another one.
_SPDX = (
    ("MIT", "MIT"), ("MIT-0", "MIT-0"), ("ISC", "ISC"), ("BSD", "BSD-2-Clause"), ("BSD", "BSD-3-Clause"), ("Apache-1.1", "Apache-1.1"),
    ("Apache-2.0", "Apache-2.0"), ("MPL-2.0", "MPL-2.0"), *((name, name) for name, *_ in _GNU),
    *((f"CC-{s}-{v}".replace(" ", "-"),) * 2 for s, _ in _CREATIVE_COMMONS for v, _ in _CC_VERSIONS),
)


def _phrase(text: str) -> str:
    """``text`` as the words that alignment compares."""
    return " ".join(_WORD.findall(text.lower()))


_WORD = re.compile(r"\w+")

#: License identifiers, the notices that announce them in texts, and the phrases that tell the license from others.
NOTICES = (
    ("MIT", "Released under the MIT License.", "mit"),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
            "documentation files (the Software), to deal in the Software without restriction"),
    ("ISC", "Released under the ISC License.", "isc"),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
            "granted, provided that the above copyright notice and this permission notice appear in all copies"),
    ("BSD", "Released under the BSD License.", "bsd"),
    ("BSD", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
            "the following conditions are met"),
    # It opens like the BSD license; the acknowledgment tells them apart.
    ("Apache-1.1", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
                   "the following conditions are met: 1. Redistributions of source code must retain the above copyright notice, "
                   "this list of conditions and the following disclaimer. 2. Redistributions in binary form must reproduce the "
                   "above copyright notice, this list of conditions and the following disclaimer in the documentation and/or "
                   "other materials provided with the distribution. 3. The end-user documentation included with the "
                   "redistribution, if any, must include the following acknowledgment: This product includes software developed "
                   "by the Apache Software Foundation", "apache software foundation"),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0.", "apache license", "2 0"),
    ("Apache-2.0", "Apache License Version 2.0, January 2004", "apache license", "2 0"),
    ("MPL-2.0", "Licensed under the Mozilla Public License, version 2.0.", "mozilla public license", "2 0"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.", "mozilla public license", "2 0"),
    *(
        (license_id, notice, _phrase(f"GNU {name}General Public License"), _phrase(f"version {version}"))
        for license_id, name, version, _, dated in _GNU
        for notice in (
            f"This work is licensed under the GNU {name}General Public License, version {version}.",
            f"This program is free software: you can redistribute it and/or modify it under the terms of the GNU {name}General "
            f"Public License as published by the Free Software Foundation, either version {version} of the License",
            f"This program is free software: you can redistribute it and/or modify it under the terms of the GNU {name}General "
            f"Public License version {version} as published by the Free Software Foundation",
            f"GNU {name}General Public License Version {version}, {dated}",
        )
    ),
    *((license_id, f"under the {short}", _phrase(short)) for license_id, _, _, short, _ in _GNU),
    *(
        (f"CC-{short.replace(' ', '-')}-{version}", notice, _phrase(phrase))
        for short, name in _CREATIVE_COMMONS
        for version, region in _CC_VERSIONS
        for notice, phrase in (
            (f"This work is licensed under a Creative Commons {name} {version} {region} License.", f"{name} {version}"),
            (f"Licensed under CC {short} {version}.", f"CC {short} {version}"),
        )
    ),
    *((license_id, f"SPDX-License-Identifier: {spdx}", _phrase(f"SPDX-License-Identifier: {spdx}")) for license_id, spdx in _SPDX),
)

def alignment(text: list[str], notice: list[str]) -> list[tuple[int, int]]:
    """Pairs of positions, in order in both, at which ``text`` and ``notice`` have the same word."""
    found: list[tuple[int, int]] = []
    gaps = [(0, len(text), 0, len(notice))]
    while gaps:
        a, a_end, b, b_end = gaps.pop()
        if a == a_end or b == b_end:
            continue
        in_text, in_notice = Counter(text[a:a_end]), Counter(notice[b:b_end])
        place = {w: i for i, w in enumerate(notice[b:b_end], b) if in_notice[w] == 1}
        shared = [(i, place[w]) for i, w in enumerate(text[a:a_end], a) if in_text[w] == 1 and w in place]
        anchors = _longest_increasing(shared)
        if not anchors:
            blocks = SequenceMatcher(None, text[a:a_end], notice[b:b_end], autojunk=False).get_matching_blocks()
            found += [(a + m.a + i, b + m.b + i) for m in blocks for i in range(m.size)]
            continue
        found += anchors
        for x, y in [*anchors, (a_end, b_end)]:
            gaps.append((a, x, b, y))
            a, b = x + 1, y + 1
    return sorted(found)


def _longest_increasing(pairs: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """The longest part of ``pairs``, given in order of the first number, in which the second grows too."""
    lowest, ends, before = [], [], []
    for i, (_, value) in enumerate(pairs):
        at = bisect_left(lowest, value)
        before.append(ends[at - 1] if at else -1)
        lowest[at : at + 1], ends[at : at + 1] = [value], [i]
    out, i = [], ends[-1] if ends else -1
    while i >= 0:
        out.append(pairs[i])
        i = before[i]
    return out[::-1]


def _places(words: list[str], phrase: list[str]) -> list[int]:
    """Positions at which ``phrase`` begins."""
    return [i for i in range(len(words) - len(phrase) + 1) if words[i : i + len(phrase)] == phrase]


@dataclass(frozen=True)
class _Match:
    """A stretch of text that a notice covers: the words in place, and those of them that tell its license."""

    license_id: str
    coverage: float
    in_place: frozenset[int]
    telling: frozenset[int]

    @property
    def span(self) -> tuple[float, int, int]:
        return self.coverage, min(self.in_place), max(self.in_place)


class _Notice:
    def __init__(self, license_id: str, text: str, *phrases: str, coverage: float):
        self.license_id, self.words, self.coverage = license_id, _WORD.findall(text.lower()), coverage
        self.phrases = [phrase.split() for phrase in phrases]
        #: Words of the phrases, or all words of a notice without one.
        self.telling = {i + k for p in self.phrases for i in _places(self.words, p) for k in range(len(p))} or set(range(len(self.words)))
        by_length = sorted(set(self.words), key=lambda w: (-len(w), w))
        # Enough of the notice's words that at least one of them must be present at the coverage asked for.
        missing = int((1 - coverage) * len(self.words) + 1e-9)
        self.marks = self.phrases[0][:1] if phrases else by_length[: missing + 1]
        self.places = {m: [i for i, w in enumerate(self.words) if w == m] for m in self.marks}

    def stretches(self, words: list[str]) -> Iterator[_Match]:
        """Each stretch around this notice's marks that reaches the coverage."""
        slack, done = len(self.words) // 2 + 1, -1
        for at in (i for i, w in enumerate(words) if w in self.places):
            if at < done:
                continue
            places = self.places[words[at]]
            start = max(0, at - places[-1] - slack)
            pairs = self._tight(alignment(words[start : at - places[0] + len(self.words) + slack], self.words))
            share = len(pairs) / len(self.words)
            if share >= self.coverage:
                first, last = start + pairs[0][0], start + pairs[-1][0]
                if all(_places(words[first : last + 1], phrase) for phrase in self.phrases):
                    done = last + 1
                    telling = frozenset(start + a for a, b in pairs if b in self.telling)
                    yield _Match(self.license_id, share, frozenset(start + a for a, _ in pairs), telling)

    def _tight(self, pairs: list[tuple[int, int]]) -> list[tuple[int, int]]:
        """The most pairs that lie within one and a half times the notice's length."""
        most, start = [], 0
        for end in range(len(pairs)):
            while pairs[end][0] - pairs[start][0] >= 1.5 * len(self.words):
                start += 1
            if end + 1 - start > len(most):
                most = pairs[start : end + 1]
        return most


def _apart(matches: list[_Match]) -> dict[str, tuple[float, int, int]]:
    """The best match of each license.

    A match is left out if a better one, with more words in place, explains
    most of the words that tell its license. Notices that merely share a
    sentence, as in "under the MIT License and the Apache License", both stay.
    """
    kept: list[_Match] = []
    for match in sorted(matches, key=lambda m: (-len(m.in_place), -m.coverage, m.license_id, min(m.in_place))):
        if all(2 * len(match.telling & better.in_place) <= len(match.telling) for better in kept):
            kept.append(match)
    return {m.license_id: m.span for m in reversed(kept)}


def find_licenses(documents: DataFrame, notices: tuple[tuple[str, ...], ...] = NOTICES, coverage: float = 0.8) -> DataFrame:
    """License notices in whole texts: one row per document and license found.

    A notice is a license's name, its text and any phrases that must stand in
    the match word for word, in lower case without punctuation.
    ``coverage`` is the share of the notice's words in place, ``first_word``
    and ``last_word`` bound the best match, counted in runs of letters, digits
    and underscores. Null and empty texts have no match. Repeated rows and
    null ids are searched each for itself. Other columns are ignored.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        prepared = [_Notice(*notice, coverage=coverage) for notice in notices]
        for batch in batches:
            for part in slices(batch):
                rows, found = [], []
                for row, text in enumerate(part.column("text")):
                    lower = (text.as_py() or "").lower()
                    likely = [n for n in prepared if any(mark in lower for mark in n.marks)]
                    words = _WORD.findall(lower) if likely else []
                    best = _apart([match for n in likely for match in n.stretches(words)])
                    rows += [row] * len(best)
                    found += [(name, *match) for name, match in sorted(best.items())]
                columns = list(zip(*found, strict=True)) or [[], [], [], []]
                kinds = (pa.string(), pa.float64(), pa.int64(), pa.int64())
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id").take(pa.array(rows, pa.int64())), *(pa.array(c, k) for c, k in zip(columns, kinds, strict=True))],
                    ["doc_id", "license", "coverage", "first_word", "last_word"],
                )

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(
        run, f"doc_id {kind}, license string, coverage double, first_word long, last_word long"
    )

"""License notices in texts: winnowed fingerprints pick candidates, banded alignment measures them.

The fingerprints of all templates form an inverted index.  Winnowing keeps the
smallest of every three neighbouring three-word hashes, so five equal words in a
row always share one.  A text that meets a template is aligned with it, word by
word, in a band around the meeting point.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from tripmart.llm.words import Words, binary, first_smallest, slices, split_words, window_hashes

GRAM, WINDOW, BAND = 3, 3, 8

# Notices by SPDX identifier.
TEMPLATES = {
    "Apache-2.0": [
        "Licensed under the Apache License, Version 2.0",
        'you may not use this file except in compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied.',
    ],
    "MIT": [
        "Released under the MIT License",
        "Licensed under the MIT License",
        'Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the "Software"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software',
    ],
    "GPL-3.0": [
        "licensed under the GNU General Public License, version 3",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version.",
    ],
    "GPL-2.0": ["licensed under the GNU General Public License, version 2"],
    "LGPL-3.0": ["licensed under the GNU Lesser General Public License, version 3"],
    "MPL-2.0": ["This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."],
    "BSD-3-Clause": [
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met",
    ],
    "ISC": [
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies.",
    ],
    "CC-BY-4.0": ["Licensed under CC BY 4.0", "licensed under a Creative Commons Attribution 4.0 International License"],
    "CC-BY-SA-4.0": ["Licensed under CC BY-SA 4.0"],
    "CC-BY-NC-4.0": ["Licensed under CC BY-NC 4.0"],
}


def align(template: np.ndarray, words: np.ndarray, shift: int) -> list[int]:
    """Places in ``words`` that match ``template`` in order, at most ``BAND`` words off the diagonal ``shift``."""
    width = 2 * BAND + 1
    score = np.zeros((len(template) + 1, width), np.int32)
    same = np.zeros((len(template), width), bool)
    for row, word in enumerate(template):
        at = np.arange(row + shift - BAND, row + shift + BAND + 1)
        inside = (at >= 0) & (at < len(words))
        same[row] = inside & (words[np.clip(at, 0, len(words) - 1)] == word)
        skipped = np.append(score[row, 1:], 0)
        score[row + 1] = np.maximum.accumulate(np.maximum(score[row] + same[row], skipped))
    found, row, column = [], len(template), int(score[-1].argmax())
    while row:
        if column and score[row, column - 1] == score[row, column]:
            column -= 1
        elif same[row - 1, column] and score[row - 1, column] + 1 == score[row, column]:
            found.append(row - 1 + shift - BAND + column)
            row -= 1
        else:
            row -= 1
            column = min(column + 1, width - 1) if score[row, column] != score[row + 1, column] else column
    return found[::-1]


@dataclass
class Index:
    """Templates as word hashes, and where each of their fingerprints lies."""

    names: list[str]
    templates: list[np.ndarray]
    prints: np.ndarray  # sorted hashes
    places: np.ndarray  # (template, word) of each

    @staticmethod
    def build(templates: dict[str, list[str]]) -> Index:
        names, words, rows = [], [], []
        for name, texts in templates.items():
            for text in texts:
                hashes = split_words(binary(pa.array([text])), lower=True, plain=True).hashes
                grams = window_hashes(hashes, GRAM)
                rows += [(grams[k], len(names), k) for k in winnow(grams)]
                names.append(name)
                words.append(hashes)
        table = np.array(sorted(rows), np.uint64).reshape(-1, 3)
        return Index(names, words, table[:, 0], table[:, 1:].astype(np.int64))

    def matches(self, words: Words, low: int, high: int, hits: np.ndarray, least: float) -> list[dict]:
        """Notices in the words ``low`` to ``high`` of one text, given the word places that share a fingerprint."""
        hashes, found = words.hashes[low:high], []
        grams = window_hashes(hashes, GRAM)
        tried = set()
        for at in hits - low:
            for k in range(*np.searchsorted(self.prints, [grams[at], grams[at] + np.uint64(1)])):
                template, place = self.places[k].tolist()
                shift = int(at) - place
                if any((template, shift + d) in tried for d in range(-BAND // 2, BAND // 2 + 1)):
                    continue
                tried.add((template, shift))
                same = align(self.templates[template], hashes, shift)
                share = len(same) / len(self.templates[template])
                if share >= least:
                    found.append((-len(same), -share, same[0], same[-1] + 1, self.names[template]))
        out: list[dict] = []
        taken: list[tuple[int, int]] = []
        begin = int(words.texts[np.searchsorted(words.first, low, "right") - 1]) if high > low else 0
        place = lambda byte: len(words.data[begin:byte].tobytes().decode(errors="ignore"))
        for _, share, start, stop, name in sorted(found):
            if all(stop <= a or start >= b for a, b in taken):
                taken.append((start, stop))
                out.append(
                    {"license": name, "coverage": -share, "start": place(words.starts[low + start]), "stop": place(words.ends[low + stop - 1])}
                )
        return sorted(out, key=lambda m: m["start"])


def winnow(grams: np.ndarray) -> np.ndarray:
    """Places of the fingerprints: the first smallest of every ``WINDOW`` neighbouring hashes."""
    if len(grams) < WINDOW:
        return np.arange(len(grams))[grams == grams.min()][:1] if len(grams) else np.zeros(0, np.int64)
    return np.unique(first_smallest(grams, WINDOW))


def licenses(text: Column, templates: dict[str, list[str]] = TEMPLATES, coverage: float = 0.9) -> Column:
    """Column of the notices in ``text``: array of (license, coverage, start, stop) in their order.

    ``coverage`` is the share of a template's words found; ``start`` and
    ``stop`` count code points, the end exclusive.  Case and punctuation don't
    matter.  Where notices overlap, the one with more words counts.  Null and
    empty texts have none.
    """
    index = Index.build(templates)

    def scan(texts: pa.Array) -> Iterator[list[dict]]:
        for a, b in slices(texts):
            words = split_words(texts[a:b], lower=True, plain=True)
            grams = window_hashes(words.hashes, GRAM)
            places = winnow(grams)
            hits = places[np.isin(grams[places], index.prints)]
            edges = np.searchsorted(hits, words.first)
            for row, (low, high) in enumerate(zip(words.first[:-1].tolist(), words.first[1:].tolist())):
                own = hits[edges[row] : edges[row + 1]]
                yield index.matches(words, low, high, own[own <= high - GRAM], coverage) if len(own) else []

    @F.pandas_udf("array<struct<license: string, coverage: double, start: int, stop: int>>")
    def find(texts: pd.Series) -> pd.Series:
        return pd.Series(list(scan(binary(pa.array(texts, pa.string())))), dtype=object)

    return find(text)

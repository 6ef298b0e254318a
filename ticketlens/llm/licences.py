"""Find licence statements and tell their family.

A sparse logistic regression over word pairs and words is trained on the
templates of each family and on paragraphs without a licence.  Its probability
for "no known licence" is calibrated, so unfamiliar text stays unknown.  A
family is reported only if a template of that family also resembles the
statement.  Where a statement names several licences, the classifier reads it
again without the words of the one just found.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticketlens.llm.sampling import labelled_passages

#: Notices and telling paragraphs of each family, as they stand in source files and licence texts.
NOTICES = {
    "apache": [
        "Licensed under the Apache License, Version 2.0.",
        "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with the License."],
    "mit": [
        "Released under the MIT License.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files",
        "Licensed under the MIT License. See the LICENSE file for details."],
    "bsd": [
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met",
        "Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer.",
        "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this software",
        "Use of this source code is governed by a BSD-style license that can be found in the LICENSE file."],
    "isc": [
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted",
        "Licensed under the ISC License."],
    "gpl": [
        "This work is licensed under the GNU General Public License, version 3.",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License"],
    "lgpl": [
        "This work is licensed under the GNU Lesser General Public License, version 3.",
        "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License"],
    "agpl": [
        "This work is licensed under the GNU Affero General Public License, version 3.",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero General Public License"],
    "mpl": ["This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."],
    "epl": ["This program and the accompanying materials are made available under the terms of the Eclipse Public License 2.0"],
    "cddl": ["The contents of this file are subject to the terms of the Common Development and Distribution License"],
    "unlicense": [
        "This is free and unencumbered software released into the public domain.",
        "Anyone is free to copy, modify, publish, use, compile, sell, or distribute this software, either in source code form or as a compiled binary"],
    "cc0": [
        "To the extent possible under law, the author has waived all copyright and related or neighboring rights to this work.",
        "Released under CC0 1.0 Universal."],
    "creative-commons": [
        "Licensed under CC BY-NC 4.0.", "Licensed under CC BY-SA 4.0.", "Licensed under CC BY 4.0.",
        "This work is licensed under a Creative Commons Attribution 4.0 International License."],
    "zlib": [
        "This software is provided 'as-is', without any express or implied warranty. In no event will the authors be held liable for any damages",
        "Permission is granted to anyone to use this software for any purpose, including commercial applications, and to alter it and redistribute it freely"],
    "boost": ["Distributed under the Boost Software License, Version 1.0."],
    "artistic": ["This package is free software; you can redistribute it under the terms of the Artistic License 2.0."],
    "proprietary": [
        "All rights reserved.",
        "All rights reserved. No part of this publication may be reproduced without prior written permission.",
        "This software is proprietary and confidential. Unauthorized copying of this file is strictly prohibited."],
}
#: Identifiers of each family in SPDX tags.
SPDX = {
    "apache": ["Apache-2.0"], "mit": ["MIT"], "bsd": ["BSD-2-Clause", "BSD-3-Clause"], "isc": ["ISC"],
    "gpl": ["GPL-2.0", "GPL-2.0-only", "GPL-2.0-or-later", "GPL-3.0", "GPL-3.0-only", "GPL-3.0-or-later"],
    "lgpl": ["LGPL-2.1", "LGPL-2.1-only", "LGPL-2.1-or-later", "LGPL-3.0", "LGPL-3.0-only", "LGPL-3.0-or-later"],
    "agpl": ["AGPL-3.0", "AGPL-3.0-only", "AGPL-3.0-or-later"], "mpl": ["MPL-2.0"], "epl": ["EPL-1.0", "EPL-2.0"],
    "cddl": ["CDDL-1.0", "CDDL-1.1"], "unlicense": ["Unlicense"], "cc0": ["CC0-1.0"],
    "creative-commons": ["CC-BY-4.0", "CC-BY-SA-4.0", "CC-BY-NC-4.0"], "zlib": ["Zlib"], "boost": ["BSL-1.0"], "artistic": ["Artistic-2.0"],
}
TEMPLATES = {family: [*notices, *(f"SPDX-License-Identifier: {tag}" for tag in SPDX.get(family, []))] for family, notices in NOTICES.items()}
UNKNOWN = "unknown"
FAMILIES = (UNKNOWN, *TEMPLATES)
#: The training sample of paragraphs from the corpus, and the part of a paragraph's words a template must share.
PASSAGES, PASSAGE_CHARS = 1500, 400
LEAST_OVERLAP = 0.5
#: So many words and word pairs must be shared at least, or all of a shorter template.
LEAST_SHARED = 5
#: Words read as one statement where a line is longer.
STATEMENT_WORDS = 40
#: Other words that may stand within a stretch that follows a template.
WORDS_APART = 3
_WORDS = re.compile(r"(?<![a-z0-9.+-])[a-z0-9.+-]*[a-z0-9]")
_LINES = re.compile(r"[^\n]+")
#: Adjacent lines without an empty one between them.  Tried at line starts only, so a long line is read once.
_PARAGRAPHS = re.compile(r"^[^\n]+(?:\n[^\n]+)+", re.MULTILINE)


@dataclass(frozen=True)
class LicenceModel:
    """The row of each n-gram in the table of weights, the families' biases, and the calibration of log-odds."""

    vocabulary: dict[str, int]
    weights: np.ndarray
    bias: np.ndarray
    temperature: float


def grams(paragraph: str) -> list[str]:
    return grams_of(_WORDS.findall(paragraph.lower()))


def grams_of(words: list[str]) -> list[str]:
    return [*words, *map(" ".join, zip(words, words[1:]))]


def _softmax(odds: np.ndarray) -> np.ndarray:
    spread = np.exp(odds - odds.max(axis=-1, keepdims=True))
    return spread / spread.sum(axis=-1, keepdims=True)


def fit(background: list[str], seed: int = 1, epochs: int = 60) -> LicenceModel:
    """Train on templates, whole and with words left out or surrounded by background, against background paragraphs."""
    rng = np.random.default_rng(seed)
    lines = [line for text in background for line in text.split("\n") if line.strip()] or ["."]
    # Corpus paragraphs may hold licence notices themselves; such lines teach nothing about unknown text.
    marks = {g for notices in TEMPLATES.values() for n in notices for g in grams(n) if " " in g}
    plain = [line for line in lines if not marks.intersection(grams(line))] or ["."]
    examples = [(line, 0) for line in plain]
    for family, notices in enumerate(TEMPLATES.values(), 1):
        for notice in notices * 12:
            words = [w for w in notice.split() if rng.random() > 0.08]
            examples.append((" ".join(words), family))
            examples.append((f"{plain[rng.integers(len(plain))][:60]} {' '.join(words)}", family))
    vocabulary = {g: i for i, g in enumerate(sorted({g for n in TEMPLATES.values() for t in n for g in grams(t)}))}
    features = np.zeros((len(examples), len(vocabulary)), np.float32)
    for row, (text, _) in enumerate(examples):
        known = [vocabulary[g] for g in grams(text) if g in vocabulary]
        features[row, known] = 1
    features /= np.maximum(np.sqrt(features.sum(axis=1, keepdims=True)), 1)
    target = np.eye(len(FAMILIES), dtype=np.float32)[[family for _, family in examples]]
    held = rng.random(len(examples)) < 0.2
    weight = np.where(target[:, 0] == 1, 1 / max(target[:, 0].sum(), 1), 1 / max((1 - target[:, 0]).sum(), 1))[:, None]
    w, b = np.zeros((len(vocabulary), len(FAMILIES)), np.float32), np.zeros(len(FAMILIES), np.float32)
    for _ in range(epochs * 5):
        error = (_softmax(features[~held] @ w + b) - target[~held]) * weight[~held]
        w -= 20 * (features[~held].T @ error + 1e-5 * w)
        b -= 5 * error.sum(axis=0)
    odds = features[held] @ w + b

    def loss(temperature: float) -> float:
        return -(np.log(_softmax(odds / temperature) + 1e-9) * target[held] * weight[held]).sum()

    return LicenceModel(vocabulary, w, b, min((0.25, 0.5, 0.75, 1.0, 1.5, 2.0, 3.0), key=loss))


def train(documents: DataFrame, passages: int = PASSAGES) -> LicenceModel:
    """Fit with background paragraphs from a bounded sample of ``text``."""
    sample = labelled_passages(documents.select("text", F.lit(0).alias("label")), "text", "label", passages, PASSAGE_CHARS)
    return fit(sample.get(0, []))


_TEMPLATE_GRAMS = {family: [frozenset(grams(t)) for t in templates] for family, templates in TEMPLATES.items()}


def _by_pair() -> dict[str, list[frozenset[str]]]:
    """The n-grams of the templates that hold each word pair."""
    holders: dict[str, list[frozenset[str]]] = {}
    for own in (own for templates in _TEMPLATE_GRAMS.values() for own in templates):
        for pair in (g for g in own if " " in g):
            holders.setdefault(pair, []).append(own)
    return holders


_HOLDERS = _by_pair()
_PAIRS = frozenset(_HOLDERS)


def _resembles(found: set[str], own: frozenset[str]) -> bool:
    """Whether a statement shares enough words and word pairs with a template, one pair at least."""
    shared = own & found
    return len(shared) >= max(LEAST_OVERLAP * len(own), min(LEAST_SHARED, len(own))) and not _PAIRS.isdisjoint(shared)


def _confirming(family: str, found: set[str]) -> list[frozenset[str]]:
    """N-grams of the templates of the family that a statement resembles, the likest first."""
    return sorted((own for own in _TEMPLATE_GRAMS[family] if _resembles(found, own)), key=lambda own: -len(own & found))


def _resembles_any(found: set[str]) -> bool:
    """Whether a template of any family could confirm a statement; where none can, its family is unknown anyway."""
    return any(_resembles(found, own) for pair in found & _PAIRS for own in _HOLDERS[pair])


def classify(found: set[str], model: LicenceModel) -> list[tuple[str, float, frozenset[str]]]:
    """Every family that the n-grams of a statement name: its probability and the n-grams of its likest template.

    Empty if the classifier takes the statement for unknown or no template confirms it.
    """
    named: list[tuple[str, float, frozenset[str]]] = []
    if not _resembles_any(found):
        return named
    while known := sorted(model.vocabulary[g] for g in found if g in model.vocabulary):
        chances = _softmax((model.bias + model.weights[known].sum(axis=0) / np.sqrt(len(known))) / model.temperature)
        best = int(chances.argmax())
        templates = _confirming(FAMILIES[best], found) if best else []
        if not templates:
            break
        named.append((FAMILIES[best], float(chances[best]), templates[0]))
        found = found.difference(*templates)
    return named


def _lowered(line: str) -> str:
    """The line in lower case with every character in its place; a few letters become two in lower case."""
    lower = line.lower()
    return lower if len(lower) == len(line) else "".join(c.lower() if len(c.lower()) == 1 else c.lower()[0] for c in line)


def _windows(words: list[str]) -> Iterator[tuple[int, list[str]]]:
    """Overlapping runs of words with the place of their first; one run if there are few."""
    for start in range(0, max(len(words) - STATEMENT_WORDS // 2, 1), STATEMENT_WORDS // 2):
        yield start, words[start : start + STATEMENT_WORDS]


def _extent(window: list[str], template: frozenset[str]) -> tuple[int, int]:
    """First and last word of the longest stretch that follows the template with at most ``WORDS_APART`` other words between."""
    best = first = last = None
    for i, pair in enumerate(zip(window, window[1:])):
        if " ".join(pair) in template:
            first = i if last is None or i - last > WORDS_APART else first
            last = i + 1
            best = (first, last) if best is None or last - first > best[1] - best[0] else best
    return best or (0, 0)


def _wrapped(paragraph: str, model: LicenceModel) -> Iterator[tuple[int, int, str, float]]:
    """Statements that run over line ends."""
    lines = [_WORDS.findall(line) for line in _lowered(paragraph).split("\n")]
    words = [w for line in lines for w in line]
    number = [i for i, line in enumerate(lines) for _ in line]
    places = None
    for start, window in _windows(words):
        if not window or number[start] == number[start + len(window) - 1]:
            continue
        for family, chance, template in classify(set(grams_of(window)), model):
            low, high = _extent(window, template)
            # The stretch alone must name the family too, not words scattered over the lines around it.
            if high and _confirming(family, set(grams_of(window[low : high + 1]))):
                places = places or [m.span() for m in _WORDS.finditer(_lowered(paragraph))]
                yield places[start + low][0], places[start + high][1], family, chance


def scan_text(text: str, model: LicenceModel) -> list[tuple[int, int, str, float]]:
    """``start, end, family, probability`` of each licence statement of a text.

    A statement is a line, a stretch of a long line, or a stretch over the ends
    of adjacent lines.  Overlapping finds of one family are one statement.
    """
    found = []
    for match in _LINES.finditer(text):
        words = _WORDS.findall(match[0].lower())
        places = None
        for start, window in _windows(words):
            for family, chance, _ in classify(set(grams_of(window)), model):
                low, high = match.span()
                if len(words) > STATEMENT_WORDS:
                    places = places or [m.span() for m in _WORDS.finditer(_lowered(match[0]))]
                    low, high = low + places[start][0], low + places[start + len(window) - 1][1]
                found.append((low, high, family, chance))
    for match in _PARAGRAPHS.finditer(text):
        found += [(match.start() + low, match.start() + high, family, chance) for low, high, family, chance in _wrapped(match[0], model)]
    merged: list[tuple[int, int, str, float]] = []
    latest: dict[str, int] = {}
    for low, high, family, chance in sorted(found):
        at = latest.get(family)
        if at is not None and low < merged[at][1]:
            merged[at] = (merged[at][0], max(high, merged[at][1]), family, max(chance, merged[at][3]))
        else:
            latest[family] = len(merged)
            merged.append((low, high, family, chance))
    return merged


def scan(documents: DataFrame, model: LicenceModel) -> DataFrame:
    """One row per licence paragraph of ``doc_id, text``; null and empty texts have none."""

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            rows = [(doc, *found) for doc, text in zip(frame["doc_id"], frame["text"]) if text for found in scan_text(text, model)]
            yield pd.DataFrame(rows, columns=["doc_id", "start", "end", "family", "probability"])

    return documents.select("doc_id", "text").mapInPandas(run, "doc_id long, start long, end long, family string, probability double")

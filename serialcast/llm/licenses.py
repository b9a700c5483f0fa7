"""Find licence notices in documents and name the licence.

A notice may be a whole paragraph (a line with words) or a part of one. Parts that
have enough word runs of a template, and name the same version and variant, are
looked at: a sparse logistic regression over hashed words and word pairs gives each
a probability for each licence family and for ``unknown``, calibrated on notices and
paragraphs left out of the fit. It must choose the template's family.
"""

from __future__ import annotations

import re
from bisect import bisect_left, bisect_right
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from serialcast.llm.frames import map_texts
from serialcast.llm.lines import Lines, split_lines
from serialcast.llm.words import Words, mix, split_words

# Usual wording of the notices that name each licence.
TEMPLATES = {
    "Apache-2.0": [
        "Licensed under the Apache License, Version 2.0.",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the License.',
        "This project is released under the Apache License 2.0.",
    ],
    "MIT": [
        "Released under the MIT License.",
        "This project is licensed under the MIT License.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files",
    ],
    "GPL-3.0": [
        "This work is licensed under the GNU General Public License, version 3.",
        "it under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3 of the License",
        "Licensed under the GNU GPL version 3.",
    ],
    "BSD-3-Clause": [
        "Released under the BSD 3-Clause License.",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:",
    ],
    "CC-BY-4.0": [
        "Licensed under CC BY 4.0.",
        "This work is licensed under a Creative Commons Attribution 4.0 International License.",
    ],
    "CC-BY-NC-4.0": [
        "Licensed under CC BY-NC 4.0.",
        "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License.",
    ],
}
# Notices of other licences, which must not pass for one of the above.
OTHER_NOTICES = [
    "This work is licensed under the GNU General Public License, version 2.",
    "it under the terms of the GNU General Public License as published by the Free Software Foundation; either version 2 of the License",
    "it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation, either version 3 of the License",
    "it under the terms of the GNU Affero General Public License as published by the Free Software Foundation, either version 3 of the License",
    "Licensed under the Apache License, Version 1.1.",
    "Released under the BSD 2-Clause License.",
    "Licensed under CC BY-SA 4.0.",
    "Licensed under CC BY 3.0.",
    "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.",
    "This work is licensed under a Creative Commons Attribution-NoDerivatives 4.0 International License.",
    "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    "This program and the accompanying materials are made available under the terms of the Eclipse Public License 2.0",
    "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted",
    "This is free and unencumbered software released into the public domain.",
    "Distributed under the Boost Software License, Version 1.0.",
    "All rights reserved. No part of this publication may be reproduced without the prior written permission of the publisher.",
]
UNKNOWN = "unknown"
FAMILIES = (UNKNOWN, *TEMPLATES)
BUCKETS = 1 << 16
SAMPLE_PARAGRAPHS = 5000
MIN_PROBABILITY = 0.5
MIN_OVERLAP = 0.5
OVERLAP_WORDS = 3
SHIFT_WORDS = 4

_LETTER = np.zeros(256, dtype=bool)
_LETTER[[*b"0123456789abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ", *range(0x80, 0x100)]] = True
# Version numbers (no years), and words that name a variant.
_MARK = re.compile(
    r"(?<![\d.])\d{1,2}(?:\.\d+)*(?!\d)"
    r"|\b(?:lesser|library|affero|attribution|non-?commercial|nc|share-?alike|sa|no-?deriv\w*|nd|clear|nuclear)\b"
)


def _marks(text: str) -> frozenset[str]:
    """The versions and variants that a notice in lower case names."""
    return frozenset(re.sub(r"(\.0)+$", "", m).replace("-", "") for m in _MARK.findall(text))


def _is_three_clause(text: bytes) -> bool:
    """Whether BSD terms in lower case have the clause on names, and not the one on advertising."""
    plain = b" ".join(re.findall(rb"[a-z]+", text))
    return b"neither the name" in plain and b"all advertising materials" not in plain


@dataclass(frozen=True)
class Template:
    """A template's family, how many words it has, and the version and variant it names.

    ``opens_bsd`` tells that it is the opening which all BSD licences share.
    """

    family: int
    words: int
    marks: frozenset[str]
    opens_bsd: bool


@dataclass(frozen=True)
class LicenseModel:
    """Weights by bucket and family, a constant for each family, the temperature, and the templates.

    ``places`` has each word run of the templates: the template's number and the run's first word.
    """

    weights: np.ndarray
    constants: np.ndarray
    temperature: float
    templates: list[Template]
    places: dict[int, list[tuple[int, int]]]


def _bare(words: Words) -> Words:
    """The same words without the punctuation at their ends, unless they have nothing else."""
    letters = np.flatnonzero(_LETTER[words.data])
    first, last = np.searchsorted(letters, words.begin), np.searchsorted(letters, words.end)
    some = np.flatnonzero(last > first)
    begin, end = words.begin.copy(), words.end.copy()
    begin[some], end[some] = letters[first[some]], letters[last[some] - 1] + 1
    return replace(words, begin=begin, end=end)


def _paragraphs(texts: list[str]) -> list[np.ndarray]:
    """Buckets of the words and word pairs of each text, taken as one paragraph."""
    out = []
    for words in split_words(pa.array(texts, pa.string()), lower=True):
        grams, bounds = _grams(_bare(words).hashes(), words.bounds)
        out += [grams[a:b] for a, b in zip(bounds[:-1], bounds[1:], strict=True)]
    return out


def _grams(h: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The bucket of each word hash and that of the pair it starts, in turn; ``bounds`` cut words into paragraphs."""
    pair = h.copy()
    pair[:-1] = mix(h[:-1] + np.uint64(3) * h[1:])
    ends = bounds[1:][np.diff(bounds) > 0] - 1
    pair[ends] = h[ends]
    return (np.stack([h, pair], axis=1) % np.uint64(BUCKETS)).astype(np.int64).ravel(), 2 * bounds


def _scores(weights: np.ndarray, constants: np.ndarray, grams: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Mean weight of a paragraph's buckets, plus the constants."""
    size = np.diff(bounds)
    out = np.tile(constants, (len(size), 1))
    filled = np.flatnonzero(size)
    if len(filled):
        sums = np.add.reduceat(weights[grams], bounds[filled], axis=0)
        out[filled] += sums / size[filled, None]
    return out


def _chances(scores: np.ndarray) -> np.ndarray:
    e = np.exp(scores - scores.max(axis=1, keepdims=True))
    return e / e.sum(axis=1, keepdims=True)


def fit_license_model(documents: DataFrame, sample: int = SAMPLE_PARAGRAPHS, steps: int = 150) -> LicenseModel:
    """Fit on the templates and on parts of them; notices of other licences and ``documents`` stand for unknown.

    At most ``sample`` paragraphs are taken. They are the first lines of documents chosen by a hash of their text,
    without those that speak of a licence.
    """
    first = F.substring(F.substring_index(F.col("text"), "\n", 1), 1, 2000)
    rows = (
        documents.select(first.alias("line"))
        .where("line is not null and not lower(line) rlike 'licen|copyright|permission'")
        .orderBy(F.xxhash64("line"), "line")
        .limit(sample)
        .collect()
    )
    texts, kinds = [r["line"] for r in rows], [0] * len(rows)
    rng = np.random.default_rng(0)
    # Other notices are a kind of their own when kinds are balanced, as they are few.
    for kind, notices in enumerate([*TEMPLATES.values(), OTHER_NOTICES], 1):
        for notice in notices:
            words = notice.split()
            for k in range(40):
                cut = words if k % 4 == 0 else [w for w in words if rng.random() > 0.15 or _marks(w.lower())]
                texts.append(" ".join(cut))
                kinds.append(kind)
    grams = _paragraphs(texts)
    kind_of = np.array(kinds)
    target = np.eye(len(FAMILIES))[kind_of % len(FAMILIES)]
    held = np.arange(len(texts)) % 5 == 4

    def join(chosen: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        parts = [grams[k] for k in np.flatnonzero(chosen)]
        return np.concatenate(parts), np.concatenate([[0], np.cumsum([len(p) for p in parts])]), target[chosen]

    flat, bounds, wanted = join(~held)
    size = np.maximum(np.diff(bounds), 1)
    balance = (1 / np.bincount(kind_of[~held]).clip(1))[kind_of[~held]][:, None] / (len(FAMILIES) + 1)
    weights, constants = np.zeros((BUCKETS, len(FAMILIES))), np.zeros(len(FAMILIES))
    used, place = np.unique(flat, return_inverse=True)
    for _ in range(steps):
        error = (_chances(_scores(weights, constants, flat, bounds)) - wanted) * balance
        slope = np.zeros((len(used), len(FAMILIES)))
        each = np.repeat(error / size[:, None], np.diff(bounds), axis=0)
        for c in range(len(FAMILIES)):
            slope[:, c] = np.bincount(place, each[:, c], len(used))
        weights[used] -= 400 * slope
        constants -= error.sum(axis=0)
    flat, bounds, wanted = join(held)
    scores = _scores(weights, constants, flat, bounds)
    loss = lambda t: -np.log(_chances(scores / t)[wanted > 0].clip(1e-12)).mean()
    temperature = min((0.5, 0.7, 1.0, 1.4, 2.0, 3.0), key=loss)
    templates: list[Template] = []
    places: dict[int, list[tuple[int, int]]] = {}
    for family, notice in [(k, n) for k, notices in enumerate(TEMPLATES.values(), 1) for n in notices]:
        for words in split_words(pa.array([notice]), lower=True):
            for place, run in enumerate(_bare(words).windows(OVERLAP_WORDS)[0].tolist()):
                places.setdefault(run, []).append((len(templates), place))
        opens_bsd = notice.startswith("Redistribution")
        templates.append(Template(family, len(notice.split()), _marks(notice.lower()), opens_bsd))
    return LicenseModel(weights.astype(np.float32), constants, temperature, templates, places)


def _candidates(words: Words, lines: Lines, model: LicenseModel) -> list[tuple[int, int, float, int, int]]:
    """Parts of lines that read like a template: line, family, overlap, and the part's first and last word.

    A part has its template's runs in about their places, up to ``SHIFT_WORDS`` words apart.
    """
    hashes, starts = words.windows(OVERLAP_WORDS)
    known = np.array(sorted(model.places), dtype=np.uint64)
    hits = np.flatnonzero(known[np.minimum(np.searchsorted(known, hashes), len(known) - 1)] == hashes)
    line = np.searchsorted(lines.first_word, starts[hits], side="right") - 1
    found: dict[tuple[int, int], list[tuple[int, int]]] = {}
    for k, h, at in zip(line.tolist(), hashes[hits].tolist(), starts[hits].tolist(), strict=True):
        if at + OVERLAP_WORDS <= lines.last_word[k]:
            for template, place in model.places[h]:
                found.setdefault((k, template), []).append((at - place, place))
    out = []
    for (k, number), near in found.items():
        template = model.templates[number]
        near.sort()
        begins = [begin for begin, _ in near]
        for begin in sorted(set(begins)):
            part = near[bisect_left(begins, begin) : bisect_right(begins, begin + SHIFT_WORDS)]
            overlap = len({place for _, place in part}) / (template.words - OVERLAP_WORDS + 1)
            if overlap >= MIN_OVERLAP:
                first = max(begin, int(lines.first_word[k]))
                last = min(part[-1][0] + template.words, int(lines.last_word[k]))
                text = words.data[words.begin[first] : words.end[last - 1]].tobytes().decode("utf-8", "replace")
                rest = words.offsets[np.searchsorted(words.offsets, words.begin[first], side="right")]
                if _marks(text) == template.marks and (
                    not template.opens_bsd or _is_three_clause(words.data[words.begin[first] : rest].tobytes())
                ):
                    out.append((k, template.family, overlap, first, last))
    return out


def _find(texts: pa.Array, model: LicenseModel) -> list[list[dict]]:
    out: list[list[dict]] = []
    for words in split_words(texts, lower=True):
        words = _bare(words)
        lines = split_lines(words)
        found: list[list[dict]] = [[] for _ in words.counts]
        parts = _candidates(words, lines, model)
        if parts:
            h = words.hashes()
            bounds = np.concatenate([[0], np.cumsum([last - first for *_, first, last in parts])])
            grams = _grams(np.concatenate([h[first:last] for *_, first, last in parts]), bounds)
            chances = _chances(_scores(model.weights, model.constants, *grams) / model.temperature)
            best: dict[tuple[int, int], tuple[float, float]] = {}
            for (line, family, overlap, *_), chance in zip(parts, chances, strict=True):
                if chance.argmax() == family and chance[family] >= MIN_PROBABILITY:
                    best[line, family] = max(best.get((line, family), (0.0, 0.0)), (overlap, float(chance[family])))
            for (line, family), (overlap, chance) in sorted(best.items()):
                d = int(np.searchsorted(lines.bounds, line, side="right")) - 1
                number = line - int(lines.bounds[d])
                found[d].append({"line": number, "license": FAMILIES[family], "probability": chance, "overlap": overlap})
        out += found
    return out


def find_licenses(documents: DataFrame, model: LicenseModel) -> DataFrame:
    """One row for each line and licence it names: doc_id, line (of those with words, from 0), license, probability, overlap.

    ``overlap`` is the share of a template's three-word runs that the notice has.
    Texts without a notice, NULL and empty ones included, have no row.
    """
    notice = StructType().add("line", "integer").add("license", "string").add("probability", "double").add("overlap", "double")
    kind = pa.list_(
        pa.struct([("line", pa.int32()), ("license", pa.string()), ("probability", pa.float64()), ("overlap", pa.float64())])
    )
    found = map_texts(
        documents, lambda texts: [pa.array(_find(texts, model), kind)], StructType().add("notices", ArrayType(notice)), ["doc_id"]
    )
    return found.select("doc_id", F.explode("notices").alias("notice")).select("doc_id", "notice.*")

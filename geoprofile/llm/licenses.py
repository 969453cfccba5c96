"""License notices in whole texts: which, how much of each, and where.

Every template's words are hashed in runs of three, and the smallest hash of each
window of runs is kept as a fingerprint, so any long enough common stretch shares
one. An inverted index from fingerprints to templates picks candidates in a text.
Around each candidate a banded local alignment of the words finds the stretch that
matches, allowing for words changed, missing or added.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geoprofile.llm.shingles import NOT_ALPHANUMERIC, word_runs, words_by_text
from geoprofile.llm.staging import table

RUN, WINDOW = 3, 3
#: How far the alignment may drift from the candidate's offset, in words.
BAND = 6
MIN_COVERAGE = 0.8

_GNU = {"GPL": "", "LGPL": "Lesser ", "AGPL": "Affero "}


def _gnu(family: str, version: str) -> tuple[str, ...]:
    """Short form and file header of a GNU license."""
    name = f"GNU {_GNU[family]}General Public License"
    return (f"This work is licensed under the {name}, version {version}.",
            f"This program is free software: you can redistribute it and/or modify it under the terms of the {name} as "
            f"published by the Free Software Foundation, either version {version} of the License, or (at your option) "
            "any later version.")


def _creative_commons(terms: str, version: str) -> tuple[str, ...]:
    """Long and short form of a Creative Commons license."""
    names = {"BY": "Attribution", "NC": "NonCommercial", "SA": "ShareAlike", "ND": "NoDerivatives"}
    long = "-".join(names[t] for t in terms.split("-"))
    scope = {"4.0": "International ", "3.0": "Unported "}.get(version, "")
    return (f"This work is licensed under a Creative Commons {long} {version} {scope}License.",
            f"Licensed under CC {terms} {version}.")


#: Wordings of common license notices, as published by their authors or in usual short forms.
TEMPLATES = {
    "Apache-2.0": "Licensed under the Apache License, Version 2.0.",
    "Apache-2.0 header": (
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in '
        "compliance with the License. You may obtain a copy of the License at"),
    "Apache-1.1": "Licensed under the Apache Software License, Version 1.1.",
    "Artistic-2.0": "Licensed under the Artistic License 2.0.",
    "BSD conditions": (
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
        "that the following conditions are met"),
    "BSD-2-Clause": "Released under the BSD 2-Clause License.",
    "BSD-3-Clause": "Released under the BSD 3-Clause License.",
    "BSL-1.0": "Distributed under the Boost Software License, Version 1.0.",
    "CC0-1.0": (
        "This work is licensed under a CC0 1.0 Universal License.",
        "To the extent possible under law, the author has waived all copyright and related or neighboring rights to "
        "this work."),
    "EPL-1.0": (
        "Licensed under the Eclipse Public License, version 1.0.",
        "This program and the accompanying materials are made available under the terms of the Eclipse Public License "
        "v1.0 which accompanies this distribution"),
    "EPL-2.0": (
        "Licensed under the Eclipse Public License, version 2.0.",
        "This program and the accompanying materials are made available under the terms of the Eclipse Public License "
        "2.0 which is available at"),
    "EUPL-1.2": "Licensed under the EUPL, Version 1.2.",
    "GFDL-1.3": (
        "Permission is granted to copy, distribute and/or modify this document under the terms of the GNU Free "
        "Documentation License, Version 1.3"),
    "GPL header": (
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General "
        "Public License as published by the Free Software Foundation"),
    "ISC": (
        "Released under the ISC License.",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
        "granted, provided that the above copyright notice and this permission notice appear in all copies."),
    "0BSD": (
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
        "granted."),
    "MIT": "Released under the MIT License.",
    "MIT permission": (
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        'documentation files (the "Software"), to deal in the Software without restriction'),
    "MPL-1.1": (
        "The contents of this file are subject to the Mozilla Public License Version 1.1"),
    "MPL-2.0": "Licensed under the Mozilla Public License, version 2.0.",
    "MPL-2.0 header": (
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    "Unlicense": "This is free and unencumbered software released into the public domain.",
    "Zlib": (
        "This software is provided 'as-is', without any express or implied warranty. In no event will the authors be "
        "held liable for any damages arising from the use of this software."),
} | {
    # Forms that name a license in the same way for each.
    f"{license} named": (
        f"SPDX-License-Identifier: {license}", f"Distributed under the terms of the {name} license.",
        f"Licensed under the {name} license.")
    for license, name in {
        "MIT": "MIT", "Apache-2.0": "Apache 2.0", "BSD-2-Clause": "BSD 2-Clause", "BSD-3-Clause": "BSD 3-Clause",
        "ISC": "ISC", "MPL-2.0": "MPL 2.0", "GPL-2.0": "GPL v2", "GPL-3.0": "GPL v3", "LGPL-2.1": "LGPL v2.1",
        "LGPL-3.0": "LGPL v3", "AGPL-3.0": "AGPL v3", "Unlicense": "Unlicense", "Zlib": "zlib"}.items()
} | {
    f"{family}-{version}.0 short": f"Licensed under the {family}v{version}."
    for family, version in (("GPL", "2"), ("GPL", "3"), ("LGPL", "3"), ("AGPL", "3"))
} | {
    # Headings of the full texts.
    "Apache-2.0 text": "Apache License Version 2.0, January 2004",
    "GPL-2.0 text": "GNU GENERAL PUBLIC LICENSE Version 2, June 1991",
    "GPL-3.0 text": "GNU GENERAL PUBLIC LICENSE Version 3, 29 June 2007",
    "LGPL-2.1 text": "GNU LESSER GENERAL PUBLIC LICENSE Version 2.1, February 1999",
    "LGPL-3.0 text": "GNU LESSER GENERAL PUBLIC LICENSE Version 3, 29 June 2007",
    "AGPL-3.0 text": "GNU AFFERO GENERAL PUBLIC LICENSE Version 3, 19 November 2007",
    "MPL-2.0 text": "Mozilla Public License Version 2.0",
} | {
    f"{family}-{version if '.' in version else version + '.0'}": _gnu(family, version)
    for family, version in (("GPL", "1"), ("GPL", "2"), ("GPL", "3"), ("LGPL", "2"), ("LGPL", "2.1"), ("LGPL", "3"),
                            ("AGPL", "3"))
} | {
    f"CC-{terms}-{version}": _creative_commons(terms, version)
    for terms in ("BY", "BY-SA", "BY-ND", "BY-NC", "BY-NC-SA", "BY-NC-ND") for version in ("2.0", "2.5", "3.0", "4.0")
}

#: Words that tell licenses apart, by what they stand for. So do single digits, which make up versions.
MARKS = {w: w for w in ("affero apache artistic boost bsd cc0 eclipse eupl isc lesser mit mozilla nc nd sa").split()} | {
    "noncommercial": "nc", "commercial": "nc", "sharealike": "sa", "alike": "sa", "noderivatives": "nd",
    "noderivs": "nd", "derivatives": "nd", "derivs": "nd"} | {f"{v}{d}": str(d) for v in ("", "v") for d in range(10)}

#: Words that name a license; those of a template must all stand in a notice.
NAMES = frozenset("mit isc bsd apache mpl gpl lgpl agpl gplv2 gplv3 lgplv3 agplv3 zlib unlicense".split())

_WORD = re.compile(r"[0-9A-Za-z\x80-\U0010ffff]+")


def fingerprints(words: np.ndarray) -> dict[int, int]:
    """Hash and position of the smallest run of each window."""
    runs = word_runs(words, min(RUN, len(words)))
    width = min(WINDOW, len(runs))
    picked = {i + int(runs[i : i + width].argmin()) for i in range(len(runs) - width + 1)}
    return {int(runs[i]): i for i in sorted(picked)}


def align(template: list[str], words: list[str], offset: int) -> tuple[int, int, int]:
    """Best local alignment near words[offset]: matched words, first and last + 1 position in words.

    A match scores 2, a changed, missing or added word -1. Only positions within
    BAND of the diagonal that starts at offset are looked at.
    """
    best, start = (0, 0, 0, 0), offset - BAND
    above: dict[int, tuple[int, int, int]] = {}
    for i, wanted in enumerate(template):
        row: dict[int, tuple[int, int, int]] = {}
        for j in range(max(0, start + i), min(len(words), offset + i + BAND + 1)):
            same = words[j] == wanted
            score, matched, first = above.get(j - 1, (0, 0, j))
            cell = (score + 2, matched + 1, first) if same else (score - 1, matched, first)
            for score, matched, first in (above.get(j, (0, 0, j)), row.get(j - 1, (0, 0, j))):
                cell = max(cell, (score - 1, matched, first))
            if cell[0] > 0:
                row[j] = cell
                if same and (cell[0], cell[1]) > best[:2]:
                    best = (cell[0], cell[1], cell[2], j + 1)
        above = row
    return best[1:]


def marks(words: list[str]) -> list[str]:
    """What the words say about the kind and version of a license, in order."""
    return [MARKS[w] for w in words if w in MARKS]


class Notices:
    """The wordings of all templates with their inverted index."""

    def __init__(self, templates: Mapping[str, str | tuple[str, ...]]) -> None:
        wordings = [(name, text) for name, texts in templates.items()
                    for text in ([texts] if isinstance(texts, str) else texts)]
        self.names = [name for name, _ in wordings]
        self.words = [_WORD.findall(text.lower()) for _, text in wordings]
        self.marks = [marks(words) for words in self.words]
        self.index: dict[int, list[tuple[int, int]]] = defaultdict(list)
        hashes = words_by_text(pa.array([text for _, text in wordings]), NOT_ALPHANUMERIC)
        for wording, hashed in enumerate(hashes):
            for run, position in fingerprints(hashed).items():
                self.index[run].append((wording, position))
        self.runs = np.sort(np.array([*self.index], np.uint64))

    def find(self, text: str, runs: np.ndarray, hits: np.ndarray) -> list[tuple]:
        """(license, coverage, start, end) of notices, none overlapping a better one."""
        places = [m.span() for m in _WORD.finditer(text)]
        words = [text[a:b].translate(_LOWER) for a, b in places]
        starts = {(wording, int(i) - position) for i in hits for wording, position in self.index[int(runs[i])]}
        found, last = [], {}
        for wording, offset in sorted(starts):
            wanted = self.words[wording]
            if offset - last.get(wording, -len(words) - BAND) <= BAND // 2:
                continue
            around = marks(words[max(0, offset - BAND) : max(0, offset + len(wanted) + BAND)])
            if not set(self.marks[wording]) <= set(around):
                continue
            last[wording] = offset
            matched, first, end = align(wanted, words, offset)
            coverage = matched / len(wanted)
            named = NAMES.intersection(wanted) <= set(words[first:end])
            if coverage >= MIN_COVERAGE and named and marks(words[first:end]) == self.marks[wording]:
                found.append((matched, coverage, self.names[wording], places[first][0], places[end - 1][1]))
        kept: list[tuple] = []
        for _, coverage, name, start, end in sorted(found, key=lambda f: (-f[0], -f[1], f[2:])):
            if all(end <= k[2] or start >= k[3] for k in kept):
                kept.append((name, coverage, start, end))
        return sorted(kept, key=lambda k: k[2])


_LOWER = {a: a + 32 for a in range(65, 91)}


def find_licenses(docs: DataFrame, templates: Mapping[str, str | tuple[str, ...]] = TEMPLATES,
                  id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """License notices, one row each: id_col, license, coverage, start, end.

    coverage is the share of the template's words that match in order, at least
    0.8; words that tell licenses apart, like names and versions, must all match.
    A notice of two words, such as "License: MIT", is too short to be found. start and
    end are characters of the text, the end exclusive. Where
    notices overlap, the one with more matched words counts. Null and empty texts
    hold none. Repeated rows give repeated results. Templates must have words;
    they are sent to every task.
    """
    notices = Notices(templates)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, found = [], []
            texts = batch.column("text")
            for k, words in enumerate(words_by_text(texts, NOT_ALPHANUMERIC)):
                runs = word_runs(words, RUN)
                at = np.minimum(np.searchsorted(notices.runs, runs), len(notices.runs) - 1)
                hits = np.flatnonzero(notices.runs[at] == runs)
                if len(hits):
                    new = notices.find(texts[k].as_py(), runs, hits)
                    rows += [k] * len(new)
                    found += new
            columns = list(zip(*found, strict=True)) or [[]] * 4
            kinds = (pa.string(), pa.float64(), pa.int64(), pa.int64())
            yield pa.RecordBatch.from_arrays(
                [batch.column("id").take(pa.array(rows, pa.int64())), *map(pa.array, columns, kinds)],
                ["id", "license", "coverage", "start", "end"])

    kind = docs.schema[id_col].dataType.simpleString()
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    return rows.mapInArrow(scan, f"id {kind}, license string, coverage double, start long, end long"
                           ).withColumnRenamed("id", id_col)


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """License notices in the documents table."""
    return find_licenses(table(spark, folder, "documents"))

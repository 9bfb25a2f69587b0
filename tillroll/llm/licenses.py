"""Find licence notices in documents with MinHash over overlapping windows.

Templates are grouped by length.  For each group, windows of twice that length, overlapping by half, run over a
document's five-word shingles, so every notice lies whole in one window.  A window and a template that share the
least of one of HASHES hash functions are compared exactly: the notice is reported if the window holds at least
SHARE of the template's shingles.  In the worst case, a notice that just reaches SHARE in a window full of other
text, a window has a likeness of 0.17 to the template; each band holds one hash, so 64 bands miss it once in a
hundred thousand times.

Notices of so few words that SHARE asks for all of them are looked up whole, word for word, at every place.  Where
notices of different licences overlap, as those of the GPL and the LGPL do, the one that fits best is reported.

Null texts count as empty.  A document has a row for each notice; notices of one licence that overlap or lie
within a window of each other are one.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.words import CodeFilter, Vocabulary, codes, word_spans, words

SHINGLE = 5
SHARE = 0.8
HASHES = 64
#: Notices as projects and pages carry them.
TEMPLATES = (
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", 'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the License. You may obtain a copy of the License at'),
    ("MIT", "Released under the MIT License."),
    ("MIT", "This project is licensed under the MIT License."),
    ("MIT", 'Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the "Software"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software'),
    ("BSD", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met"),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies."),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    ("Unlicense", "This is free and unencumbered software released into the public domain."),
    ("All-rights-reserved", "All rights reserved."),
    ("MIT", "Licensed under the MIT License."),
    ("BSD", "Licensed under the BSD License."),
    ("BSL-1.0", "Distributed under the Boost Software License, Version 1.0."),
    ("BSL-1.0", "Permission is hereby granted, free of charge, to any person or organization obtaining a copy of the software and accompanying documentation covered by this license"),
    ("LGPL", "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation"),
    ("LGPL", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation"),
    ("AGPL", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero General Public License as published by the Free Software Foundation"),
    ("Zlib", "This software is provided 'as-is', without any express or implied warranty. In no event will the authors be held liable for any damages arising from the use of this software."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    *((f"CC-{short}-4.0", f"This work is licensed under a Creative Commons {full} 4.0 International License.") for short, full in (
        ("BY-SA", "Attribution-ShareAlike"), ("BY-NC", "Attribution-NonCommercial"), ("BY-ND", "Attribution-NoDerivatives"),
        ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike"), ("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives"))),
    *((name, f"SPDX-License-Identifier: {name}") for name in (
        "MIT", "MIT-0", "Apache-2.0", "BSD-2-Clause", "BSD-3-Clause", "0BSD", "ISC", "Zlib", "BSL-1.0", "Unlicense", "MPL-2.0", "EPL-2.0",
        "GPL-2.0", "GPL-3.0", "LGPL-2.1", "LGPL-3.0", "AGPL-3.0", "CC0-1.0", "CC-BY-4.0", "CC-BY-SA-4.0")),
)


class Notices:
    """MinHash bands of the templates, and the search for them in a document."""

    def __init__(self, templates: Sequence[tuple[str, str]] = TEMPLATES, share: float = SHARE):
        texts = [words(text) for _, text in templates]
        if not all(texts):
            raise ValueError("a template needs words")
        self.share, self.vocabulary = share, Vocabulary(texts)
        self.factors = np.random.default_rng(7).integers(1 << 62, size=HASHES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
        self.groups: dict[int, list] = {}
        #: The licence of each short notice by its word numbers, and the words that can begin one.
        self.short: dict[tuple[int, ...], str] = {}
        self.begins = np.zeros(len(self.vocabulary.number) + 1, bool)
        for (name, _), text in zip(templates, texts, strict=True):
            n, ids = len(text), self.vocabulary.ids(text)
            if n < SHINGLE or (n - SHINGLE) / (n - SHINGLE + 1) < share:
                self.short[tuple(ids.tolist())] = name
                self.begins[int(ids[0])] = True
                continue
            shingles = np.unique(codes(self.vocabulary.ids(text), tuple(range(SHINGLE))))
            room = max(4, 1 << (len(shingles) - 1).bit_length())
            self.groups.setdefault(room, []).append((name, shingles, self._least(shingles)))
        self.lengths = sorted({len(x) for x in self.short})
        self.longest = max(self.lengths, default=0)
        self.known = CodeFilter(np.concatenate([x for group in self.groups.values() for _, x, _ in group] or [np.empty(0, np.uint64)]))

    def _least(self, shingles: np.ndarray) -> np.ndarray:
        mixed = shingles[:, None] * self.factors
        # Shingles of unknown words alone have the code 0, which would be the least of every window.
        return np.where(shingles[:, None] == 0, np.uint64(2**64 - 1), mixed ^ (mixed >> np.uint64(32))).min(0)

    def search(self, text: str | None) -> list[tuple[str, int, int, float]]:
        """(licence, start, end, containment) of each notice; start and end in code points."""
        ids = self.vocabulary.ids(words(text))
        shingles = codes(ids, tuple(range(SHINGLE)))
        # A window in which no template's shingle can stand needs no hashes.
        places = self.known.places(shingles)
        found: dict[str, list[list]] = {}
        for at in np.flatnonzero(self.begins[ids.astype(np.int64)]).tolist():
            ahead = tuple(ids[at : at + self.longest].tolist())
            for n in self.lengths:
                if name := self.short.get(ahead[:n]) if n <= len(ahead) else None:
                    found.setdefault(name, []).append([at, at + n, 1.0])
        for room, templates in self.groups.items() if len(places) else ():
            for k in sorted({w for p in (places // room).tolist() for w in (p - 1, p) if w >= 0}):
                window = shingles[k * room : (k + 2) * room]
                least = self._least(window)
                for name, template, own in templates:
                    if (least == own).any():
                        held = np.isin(template, window).mean()
                        if held >= self.share:
                            at = np.flatnonzero(np.isin(window, template)) + k * room
                            found.setdefault(name, []).append([int(at[0]), int(at[-1]) + SHINGLE, float(held)])
        if not found:
            return []
        spans, notices_found = word_spans(text), []
        for name, stretches in found.items():
            merged: list[list] = []
            for start, end, held in sorted(stretches):
                if merged and start < merged[-1][1]:
                    merged[-1][1:] = [max(end, merged[-1][1]), max(held, merged[-1][2])]
                else:
                    merged.append([start, end, held])
            notices_found += [(name, a, b, held) for a, b, held in merged]

        def beaten(x: tuple, y: tuple) -> bool:
            """True if `y` fits better, or as well on more words, and covers most of `x`."""
            return x[0] != y[0] and (y[3], y[2] - y[1]) > (x[3], x[2] - x[1]) and 2 * (min(x[2], y[2]) - max(x[1], y[1])) > x[2] - x[1]

        kept = [x for x in notices_found if not any(beaten(x, y) for y in notices_found)]
        return sorted(((name, spans[a][0], spans[min(b, len(spans)) - 1][1], held) for name, a, b, held in kept), key=lambda x: x[1:3])


def find_licenses(docs: DataFrame, templates: Sequence[tuple[str, str]] = TEMPLATES) -> DataFrame:
    """doc_id, license, start_char, end_char and containment of each notice in `docs` (doc_id, text)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        notices, types = Notices(templates), (pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.float64())
        for batch in batches:
            found = [(doc_id, *notice) for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True) for notice in notices.search(text.as_py())]
            columns = list(zip(*found, strict=True)) or [[]] * 5
            yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(columns, types, strict=True)], ["doc_id", "license", "start_char", "end_char", "containment"])

    rows = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return rows.mapInArrow(run, "doc_id long, license string, start_char long, end_char long, containment double")

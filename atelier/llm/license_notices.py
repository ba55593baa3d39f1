"""License notices in documents, found by patience alignment with templates.

Words that occur once in both the template and the text are anchors. The longest
run of anchors in the same order in both is kept, and the gaps between them are
aligned in the same way. The share of the template's words that find a partner is
its coverage, which tolerates other names, years and line breaks.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import Counter

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from atelier.llm.common import map_texts
from atelier.sources.tables import read_table

# What short grants call each license; the first name is also its SPDX identifier.
NAMES = {
    "MIT": ["MIT", "MIT License", "MIT Licence", "Expat License"],
    "Apache-2.0": ["Apache-2.0", "Apache License, Version 2.0", "Apache License 2.0", "Apache 2.0 License", "Apache License v2.0"],
    "GPL-3.0": ["GPL-3.0", "GPL-3.0-or-later", "GPL-3.0-only", "GNU General Public License, version 3", "GNU General Public License v3.0", "GNU GPL v3", "GPLv3"],
    "GPL-2.0": ["GPL-2.0", "GPL-2.0-or-later", "GPL-2.0-only", "GNU General Public License, version 2", "GNU General Public License v2.0", "GNU GPL v2", "GPLv2"],
    "GPL": ["GPL", "GNU General Public License", "GNU GPL"],
    "LGPL": ["LGPL", "LGPL-3.0", "LGPL-2.1", "GNU Lesser General Public License", "GNU LGPL"],
    "AGPL-3.0": ["AGPL-3.0", "GNU Affero General Public License", "GNU AGPL", "AGPLv3"],
    "MPL-2.0": ["MPL-2.0", "Mozilla Public License, version 2.0", "Mozilla Public License 2.0", "MPL 2.0"],
    "BSD": ["BSD-3-Clause", "BSD-2-Clause", "BSD License", "3-Clause BSD License", "2-Clause BSD License"],
    "ISC": ["ISC", "ISC License"],
    "CC-BY-4.0": ["CC-BY-4.0", "CC BY 4.0", "Creative Commons Attribution 4.0 International License"],
    "CC-BY-SA-4.0": ["CC-BY-SA-4.0", "CC BY-SA 4.0", "Creative Commons Attribution-ShareAlike 4.0 International License"],
    "CC-BY-NC-4.0": ["CC-BY-NC-4.0", "CC BY-NC 4.0", "Creative Commons Attribution-NonCommercial 4.0 International License"],
    "CC0-1.0": ["CC0-1.0", "CC0", "CC0 1.0", "CC0 1.0 Universal"],
}
GRANTS = ["Released under", "Licensed under", "Distributed under", "Published under", "Available under", "under the terms of"]

_WARRANTY = """THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF
MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM,
DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR
OTHER DEALINGS IN THE SOFTWARE."""
_GNU = """This program is free software: you can redistribute it and/or modify it under the terms of the GNU {name} as published by the Free Software
Foundation, either version {version} of the License, or (at your option) any later version."""

# Full texts of short licenses, and the notices that longer ones ask for.
TEXTS = [
    ("MIT", """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the
"Software"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute,
sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:
The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software. """ + _WARRANTY),
    ("MIT", """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the
"Software"), to deal in the Software without restriction"""),
    ("ISC", """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the
above copyright notice and this permission notice appear in all copies."""),
    ("BSD", """Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are
met: Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer. Redistributions in
binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the documentation and/or other materials
provided with the distribution."""),
    ("BSD", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met"),
    ("Apache-2.0", """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the License. You may
obtain a copy of the License at"""),
    ("MPL-2.0", """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not distributed with this
file, You can obtain one at"""),
    ("CC0-1.0", "To the extent possible under law, the author has waived all copyright and related or neighboring rights to this work."),
    ("Unlicense", """This is free and unencumbered software released into the public domain. Anyone is free to copy, modify, publish, use, compile, sell, or
distribute this software, either in source code form or as a compiled binary, for any purpose, commercial or non-commercial, and by any means."""),
    ("GPL", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License"),
    *[(license_, _GNU.format(name=name, version=version)) for license_, name, version in [
        ("GPL-3.0", "General Public License", "3"), ("GPL-2.0", "General Public License", "2"),
        ("LGPL", "Lesser General Public License", "3"), ("AGPL-3.0", "Affero General Public License", "3")]],
]


def short_grants() -> list[tuple[str, str]]:
    """Every usual wording of a one-line grant, with and without an article, and SPDX lines."""
    out = []
    for license_, names in NAMES.items():
        out += [(license_, f"SPDX-License-Identifier: {name}") for name in names if " " not in name]
        out += [(license_, f"{grant} {article}{name}") for name in names for grant in GRANTS for article in ("", "the ")]
        out += [(license_, name) for name in names if len(name.split()) > 3]  # long names are titles of their own
    return out


def needed_words(size: int) -> int:
    """How many of a template's words must be found: all of a short grant, and three quarters of a full text."""
    return size if size < 12 else -(-9 * size // 10) if size < 40 else -(-3 * size // 4)


_WORD = re.compile(r"[^\W_]+(?:[.-][^\W_]+)*")


def align(a: list[str], b: list[str], at: int = 0, to: int = 0) -> list[tuple[int, int]]:
    """Pairs of equal words in ``a`` and ``b``, in order; ``at`` and ``to`` are added to the positions."""
    head = 0
    while head < min(len(a), len(b)) and a[head] == b[head]:
        head += 1
    found = [(at + i, to + i) for i in range(head)]
    a, b, at, to = a[head:], b[head:], at + head, to + head
    once_a, once_b = Counter(a), Counter(b)
    place = {w: j for j, w in enumerate(b) if once_b[w] == 1}
    anchors = [(i, place[w]) for i, w in enumerate(a) if once_a[w] == 1 and w in place]
    # Longest increasing run: the least last position for each length, with links back.
    ends, piles, back = [], [], []
    for k, (_, j) in enumerate(anchors):
        n = bisect_left(ends, j)
        back.append(piles[n - 1] if n else -1)
        ends[n:n + 1], piles[n:n + 1] = [j], [k]
    run, k = [], piles[-1] if piles else -1
    while k >= 0:
        run.append(anchors[k])
        k = back[k]
    if not run:
        return found
    last = (0, 0)
    for i, j in [*reversed(run), (len(a), len(b))]:
        found += align(a[last[0]:i], b[last[1]:j], at + last[0], to + last[1])
        if i < len(a):
            found.append((at + i, to + j))
        last = (i + 1, j + 1)
    return found


class Notices:
    """Templates as words, and their search in texts."""

    def __init__(self, templates: list[tuple[str, str]] | None = None):
        templates = templates or [*TEXTS, *short_grants()]
        self.templates = [(name, words, frozenset(words)) for name, text in templates if (words := _WORD.findall(text.lower()))]
        # A short grant needs all its words, so texts without its rarest one, taken as the longest, are passed over at once.
        self.rarest = [max(words, key=len) if needed_words(len(words)) == len(words) else None for _, words, _ in self.templates]

    def find(self, text: str) -> list[tuple[str, float, int, int]]:
        """Name, coverage, start and end of each notice, in order.

        A long text repeats many words, so it is searched in overlapping stretches
        of twice the template's length, those with enough of its words. A short grant must stand
        without other words between. Of overlapping notices, the one with the most words in common stays.
        """
        spots = list(_WORD.finditer(text))
        words = [m[0].lower() for m in spots]
        there, found = set(words), []
        for (name, template, vocabulary), rarest in zip(self.templates, self.rarest):
            size, need = len(template), needed_words(len(template))
            if rarest is not None and rarest not in there or len(there & vocabulary) < need / size * len(vocabulary):
                continue
            inside = np.concatenate([[0], np.cumsum([w in vocabulary for w in words])])
            if need == size:
                starts = np.flatnonzero(inside[size:] - inside[:-size] == size) if len(words) >= size else []
                found += [(size, 1.0, name, i, i + size) for i in starts if words[i:i + size] == template]
                continue
            end = 0
            for start in range(0, len(words), size):
                stretch = slice(max(start, end), min(start + 2 * size, len(words)))
                if stretch.stop <= stretch.start or inside[stretch.stop] - inside[stretch.start] < need:
                    continue
                pairs = align(template, words[stretch])
                if len(pairs) >= need:
                    first, end = stretch.start + pairs[0][1], stretch.start + pairs[-1][1] + 1
                    found.append((len(pairs), len(pairs) / size, name, first, end))
        taken = np.zeros(len(words), bool)
        kept = []
        for _, coverage, name, first, end in sorted(found, key=lambda n: (-n[0], -n[1], n[3], n[2])):
            if not taken[first:end].any():
                taken[first:end] = True
                kept.append((name, coverage, spots[first].start(), spots[end - 1].end()))
        return sorted(kept, key=lambda n: n[2])


_FOUND = T.ArrayType(T.StructType([T.StructField("license", T.StringType()), T.StructField("coverage", T.DoubleType()),
                                   T.StructField("start", T.LongType()), T.StructField("end", T.LongType())]))


def find_notices(docs: DataFrame, keep: list[str], text: str = "text", templates: list[tuple[str, str]] | None = None) -> DataFrame:
    """``doc`` and ``notices`` of every document, with character offsets. NULL and empty texts have none."""
    notices = Notices(templates)
    return map_texts(docs, text, keep, [T.StructField("notices", _FOUND)], lambda texts: [[notices.find(t or "") for t in texts]])


def license_notices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The license notices of every document and the names of its licenses."""
    found = find_notices(read_table(spark, tables_dir, "documents"), ["doc_id"])
    return found.select("doc.doc_id", F.array_sort(F.array_distinct("notices.license")).alias("licenses"), "notices")

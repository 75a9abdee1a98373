"""Licence statements in texts, found by MinHash bands and verified by their shingles.

A template is a statement as licences ask for it.  Every text is read in
overlapping windows of 1, 2, 4, ... shingles (three words without regard to case
and punctuation), one at every word.  Two MinHash values make a band; a window
that shares any of ``BANDS`` bands with an equally long part of a template makes
that template a candidate there.  A part kept to 80 % is found with a
probability of 0.9997 per window, an unchanged one always.  Then the share of
the template's shingles that really stand around that place is counted.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from skyrank.llm import words as W

SHINGLE = 3
BANDS = 8
BAND_ROWS = 2
CONTAINED = 0.8
FILTER_BITS = 20

# Names by which short statements call a licence: "licensed under the ...", "under the terms of the ..."
NAMES = {
    "MIT": ("MIT License", "MIT licence", "Expat License"),
    "Apache-2.0": ("Apache License, Version 2.0", "Apache License 2.0", "Apache 2.0 license", "Apache-2.0 license"),
    "GPL": ("GNU General Public License", "GNU GPL", "GPL license"),
    "GPL-2.0": ("GNU General Public License, version 2", "GNU General Public License v2.0", "GNU GPL v2", "GNU GPLv2", "GPL version 2", "GPLv2 license"),
    "GPL-3.0": ("GNU General Public License, version 3", "GNU General Public License v3.0", "GNU GPL v3", "GNU GPLv3", "GPL version 3", "GPLv3 license"),
    "LGPL": ("GNU Lesser General Public License", "GNU Library General Public License", "GNU LGPL", "LGPL license"),
    "LGPL-2.1": ("GNU Lesser General Public License, version 2.1", "GNU Lesser General Public License v2.1", "GNU LGPL v2.1", "LGPL version 2.1"),
    "LGPL-3.0": ("GNU Lesser General Public License, version 3", "GNU Lesser General Public License v3.0", "GNU LGPL v3", "LGPL version 3"),
    "AGPL-3.0": ("GNU Affero General Public License", "GNU Affero General Public License, version 3", "GNU AGPL", "GNU AGPLv3", "AGPLv3 license"),
    "BSD": ("BSD License", "BSD-style license", "modified BSD license", "new BSD license"),
    "BSD-2-Clause": ("BSD 2-Clause License", "2-clause BSD license", "Simplified BSD License"),
    "BSD-3-Clause": ("BSD 3-Clause License", "3-clause BSD license"),
    "ISC": ("ISC License", "ISC licence"),
    "MPL-2.0": ("Mozilla Public License, v. 2.0", "Mozilla Public License, version 2.0", "Mozilla Public License 2.0", "MPL 2.0"),
    "EPL-2.0": ("Eclipse Public License 2.0", "Eclipse Public License, version 2.0", "Eclipse Public License v2.0"),
    "EPL-1.0": ("Eclipse Public License v1.0", "Eclipse Public License, version 1.0"),
    "BSL-1.0": ("Boost Software License, Version 1.0", "Boost Software License"),
    "Zlib": ("zlib License", "zlib/libpng license"),
    "Unlicense": ("The Unlicense", "Unlicense license"),
    "CC0-1.0": ("CC0 1.0", "CC0 license", "CC0 1.0 Universal", "Creative Commons Zero", "Creative Commons CC0"),
    "GFDL": ("GNU Free Documentation License",),
    "OFL-1.1": ("SIL Open Font License", "SIL Open Font License, Version 1.1"),
    "ODbL-1.0": ("Open Database License", "Open Data Commons Open Database License"),
    "EUPL-1.2": ("European Union Public Licence", "EUPL version 1.2"),
    "WTFPL": ("Do What The Fuck You Want To Public License", "WTFPL license"),
}
CREATIVE_COMMONS = {"BY": "Attribution", "BY-SA": "Attribution-ShareAlike", "BY-ND": "Attribution-NoDerivatives", "BY-NC": "Attribution-NonCommercial",
                    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike", "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives"}
IDENTIFIERS = ("MIT", "Apache-2.0", "GPL-2.0", "GPL-3.0", "LGPL-2.1", "LGPL-3.0", "AGPL-3.0", "BSD-2-Clause", "BSD-3-Clause", "ISC", "MPL-2.0",
               "EPL-2.0", "BSL-1.0", "Zlib", "Unlicense", "CC0-1.0", "OFL-1.1")

# The opening sentences of licences, and the notices that they prescribe
NOTICES = (
    ("MIT", "Released under the MIT License"),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
            "associated documentation files"),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0"),
    ("Apache-2.0", "you may not use this file except in compliance with the License. You may obtain a copy of the License at "
                   "http://www.apache.org/licenses/LICENSE-2.0"),
    ("GPL-3.0", "licensed under the GNU General Public License, version 3"),
    ("GPL-2.0", "licensed under the GNU General Public License, version 2"),
    *((name, "This program is free software: you can redistribute it and/or modify it under the terms of the GNU "
             f"{kind}General Public License as published by the Free Software Foundation")
      for name, kind in (("GPL", ""), ("LGPL", "Lesser "), ("AGPL-3.0", "Affero "))),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0"),
    ("CC-BY-4.0", "Licensed under CC BY 4.0"),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0"),
    ("BSD", "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
            "that the following conditions are met"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted"),
    ("Unlicense", "free and unencumbered software released into the public domain"),
    ("CC0-1.0", "To the extent possible under law, the author has waived all copyright and related or neighboring rights to this work"),
    ("CC0-1.0", "creativecommons.org/publicdomain/zero/1.0"),
    ("BSL-1.0", "Permission is hereby granted, free of charge, to any person or organization obtaining a copy of the software and "
                "accompanying documentation covered by this license"),
    ("Zlib", "This software is provided 'as-is', without any express or implied warranty. In no event will the authors be held "
             "liable for any damages arising from the use of this software"),
    ("GFDL", "Permission is granted to copy, distribute and/or modify this document under the terms of the GNU Free Documentation License"),
)

TEMPLATES = (
    *NOTICES,
    *((name, f"{start} {called}") for name, forms in NAMES.items() for called in forms
      for start in ("under the", "under", "under a", "under an", "terms of the")
      if len(re.findall(r"\w+", f"{start} {called}")) >= SHINGLE),
    *((name, f"SPDX-License-Identifier: {name}") for name in IDENTIFIERS),
    *((f"CC-{kind}-{version}", form) for kind, called in CREATIVE_COMMONS.items() for version in ("4.0", "3.0", "2.5", "2.0")
      for form in (f"under CC {kind} {version}", f"under a CC {kind} {version}", f"under the CC {kind} {version}", f"Creative Commons {called} {version}",
                   f"creativecommons.org/licenses/{kind.lower()}/{version}", f"SPDX-License-Identifier: CC-{kind}-{version}")),
)


def _bands(hashes: np.ndarray, largest: int) -> Iterator[tuple[int, np.ndarray]]:
    """(window size, band values by window and band) for windows of 1, 2, 4, ... shingles up to ``largest``."""
    least = [W.mix(hashes + np.uint64(97 * (k + 1))) for k in range(BANDS * BAND_ROWS)]
    size = 1
    while size <= largest and len(least[0]):
        yield size, np.stack([W.mix(least[b * BAND_ROWS] + W.mix(least[b * BAND_ROWS + 1]) + np.uint64(b * 64 + size))
                              for b in range(BANDS)], axis=1)
        least = [np.minimum(x[:-size], x[size:]) for x in least]
        size *= 2


def _outdone(match: tuple[float, float, int, int], matches: Iterable[tuple[float, float, int, int]]) -> bool:
    """Whether a better or equally good but longer match in the same text covers the same words.

    So a version counts and not another one, nor the licence without version.
    """
    share, _, at, size = match
    return any((other[0], other[3]) > (share, size) and -other[2] < -at + size and -at < -other[2] + other[3] for other in matches)


def scan_licenses(docs: DataFrame, templates: tuple[tuple[str, str], ...] = TEMPLATES, key: str = "doc_id",
                  text: str = "text", contained: float = CONTAINED) -> DataFrame:
    """(key, license, first_word, n_words, containment): the best match of every licence in every text.

    ``first_word`` counts from 0 and ``n_words`` is the length of the template.
    Of equally good matches the first counts; a match that a better
    one of another licence overlaps, or an equally good longer one, does not.  Texts without a licence, empty
    and missing ones have no row; templates need three words or more.
    """
    shingles = [W.ngrams(W.plain_words(pa.array([body])), SHINGLE)[0] for _, body in templates]
    sizes = [1 << (len(x).bit_length() - 1) for x in shingles]
    found = [(value, i, at) for i, x in enumerate(shingles) for size, bands in _bands(x, sizes[i]) if size == sizes[i]
             for at, row in enumerate(bands) for value in row]
    known = np.array([x[0] for x in found], np.uint64)
    order = np.argsort(known)
    known, owner = known[order], np.array([x[1] for x in found])[order]
    offset = np.array([x[2] for x in found])[order]
    low = np.uint64((1 << FILTER_BITS) - 1)
    listed = np.zeros(1 << FILTER_BITS, bool)
    listed[known & low] = True

    def candidates(hashes: np.ndarray) -> np.ndarray:
        """(template, shingle where it would start), distinct."""
        pairs = [np.zeros((0, 2), np.int64)]
        for size, bands in _bands(hashes, max(sizes)):
            if size in sizes:
                at, band = np.nonzero(listed[bands & low])
                value = bands[at, band]
                first, last = np.searchsorted(known, value), np.searchsorted(known, value, "right")
                for k in range(int((last - first).max(initial=0))):
                    hit = first + k < last
                    pairs.append(np.stack([owner[first[hit] + k], at[hit] - offset[first[hit] + k]], axis=1))
        return np.unique(np.concatenate(pairs), axis=0)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in W.slices(batches, text):
            w = W.plain_words(batch.column(text))
            hashes, at = W.ngrams(w, SHINGLE)
            of = w.text[at]
            # by text and licence: share, share at this very place, -place, words
            best: dict[int, dict[str, tuple[float, float, int, int]]] = defaultdict(dict)
            for template, start in candidates(hashes).tolist():
                wanted = shingles[template]
                inside = slice(max(0, start), max(0, start + len(wanted)))
                near = slice(max(0, start - len(wanted) // 4), max(0, start + len(wanted) + len(wanted) // 4))
                row = int(of[min(max(0, start + len(wanted) // 2), len(of) - 1)])
                share = float(np.isin(wanted, hashes[near][of[near] == row]).mean())
                first = at[inside][of[inside] == row]
                if share >= contained and len(first):
                    match = (share, float(np.isin(wanted, hashes[inside]).mean()), -int(first[0] - w.first[row]), len(wanted) + SHINGLE - 1)
                    name = templates[template][0]
                    best[row][name] = max(best[row].get(name, match), match)
            rows = [(row, name, match) for row, found in sorted(best.items()) for name, match in sorted(found.items())
                    if not _outdone(match, found.values())]
            yield pa.record_batch([
                batch.column(key).take(pa.array([row for row, *_ in rows], pa.int64())), pa.array([name for _, name, _ in rows], pa.string()),
                pa.array([-match[2] for *_, match in rows], pa.int64()), pa.array([match[3] for *_, match in rows], pa.int64()),
                pa.array([match[0] for *_, match in rows], pa.float64())], [key, "license", "first_word", "n_words", "containment"])

    kind = docs.schema[key].dataType.simpleString()
    return docs.select(key, text).mapInArrow(scan, f"`{key}` {kind}, license string, first_word long, n_words long, containment double")

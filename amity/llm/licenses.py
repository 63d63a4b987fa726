"""License notices inside documents: MinHash retrieval over overlapping windows, exact shingle containment.

Templates are grouped by their size, and a text is covered with windows of twice that size which
overlap by half, so every occurrence lies whole in some window. A window is looked up by
its MinHash values, each a band of its own. As many bands are used as it takes for a window with
a notice to be missed with a chance of ``MISS`` at most. Retrieved windows
are then held against the template's full set of shingles. Versions of a license differ in a word or two, so a
template can also name the phrases that tell it apart; without them a place is no notice of it.

Most works only name their license. Such short declarations are looked up word by word, without windows.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from amity.llm.textblocks import NON_ALPHANUMERIC, Block, blocks, runs

SHINGLE = 5
CONTAINMENT = 0.8
MISS = 1e-5

_GNU = [("GPL-2.0", "program", "GNU General Public License", "2"),
        ("GPL-3.0", "program", "GNU General Public License", "3"),
        ("LGPL-2.1", "library", "GNU Lesser General Public License", "2.1"),
        ("LGPL-3.0", "library", "GNU Lesser General Public License", "3"),
        ("AGPL-3.0", "program", "GNU Affero General Public License", "3")]
_CREATIVE_COMMONS = [("BY", "Attribution"), ("BY-SA", "Attribution-ShareAlike"), ("BY-ND", "Attribution-NoDerivatives"),
                     ("BY-NC", "Attribution-NonCommercial"), ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike"),
                     ("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives")]

_WARRANTY = ("THE SOFTWARE IS PROVIDED \"AS IS\", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT "
             "LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO "
             "EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN "
             "AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE "
             "OR OTHER DEALINGS IN THE SOFTWARE.")
_MIT_GRANT = ("Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
              "documentation files (the \"Software\"), to deal in the Software without restriction")
_ISC_GRANT = ("Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
              "granted, provided that the above copyright notice and this permission notice appear in all copies")
_BSD_GRANT = ("Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
              "the following conditions are met")

# License texts, and notices by which works declare a license: its short identifier, the text, and phrases that have to be there.
NOTICES = [
    ("Apache-2.0", "Unless required by applicable law or agreed to in writing, software distributed under the "
                   "License is distributed on an \"AS IS\" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND"),
    ("BSD", _BSD_GRANT),
    ("BSD", f"{_BSD_GRANT}: Redistributions of source code must retain the above copyright notice, this list of conditions and "
            "the following disclaimer. Redistributions in binary form must reproduce the above copyright notice, this list of "
            "conditions and the following disclaimer in the documentation and/or other materials provided with the distribution."),
    ("BSD-3-Clause", "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or "
                     "promote products derived from this software without specific prior written permission"),
    *((f"CC-{short}-{version}", f"This work is licensed under a Creative Commons {name} {version} {scope} License",
       f"Commons {name} {version}")
      for short, name in _CREATIVE_COMMONS for version, scope in (("3.0", "Unported"), ("4.0", "International"))),
    ("CC0-1.0", "has waived all copyright and related or neighboring rights to this work"),
    *((license, f"This {work} is free software: you can redistribute it and/or modify it under the terms of the "
                f"{name} as published by the Free Software Foundation, either version {version}",
       name, f"version {version}") for license, work, name, version in _GNU),
    ("ISC", _ISC_GRANT),
    ("MIT", _MIT_GRANT),
    ("MIT", f"{_MIT_GRANT}, including without limitation the rights to use, copy, modify, merge, publish, distribute, "
            "sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, "
            "subject to the following conditions: The above copyright notice and this permission notice shall be included in "
            f"all copies or substantial portions of the Software. {_WARRANTY}"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0", "v. 2.0"),
    ("Unlicense", "This is free and unencumbered software released into the public domain"),
    ("Zlib", "This software is provided 'as-is', without any express or implied warranty. In no event will the authors be held "
             "liable for any damages arising from the use of this software."),
]

# Names by which texts call a license, and how they write its version.
NAMES = {
    "Apache-2.0": (["Apache License", "Apache Software License", "Apache"], "2.0"),
    **{license: ([name, f"GNU {license.split('-')[0]}", license.split("-")[0]], version)
       for license, _, name, version in _GNU},
    "MPL-2.0": (["Mozilla Public License", "MPL"], "2.0"),
    "EPL-1.0": (["Eclipse Public License", "EPL"], "1.0"),
    "EPL-2.0": (["Eclipse Public License", "EPL"], "2.0"),
    **{f"CC-{short}-{version}": ([f"CC {short}", f"Creative Commons {name}"], version)
       for short, name in _CREATIVE_COMMONS for version in ("3.0", "4.0")},
    "CC0-1.0": (["CC0"], "1.0"),
    "MIT": (["MIT License", "MIT licensed", "Expat License"], ""),
    "ISC": (["ISC License"], ""),
    "BSD": (["BSD License", "BSD licensed"], ""),
    "BSD-2-Clause": (["BSD 2-Clause", "2-Clause BSD", "Simplified BSD License"], ""),
    "BSD-3-Clause": (["BSD 3-Clause", "3-Clause BSD", "New BSD License", "Modified BSD License"], ""),
    "Zlib": (["zlib License"], ""),
    "Unlicense": (["The Unlicense"], ""),
}
GRANTS = "licensed released distributed available"
BETWEEN = "under the terms of a"
"""Words that lead to a license's name, as in "released under the terms of the"; they belong to its declaration."""
ALONE = {"All rights reserved": "proprietary"}
"""Phrases that declare something only as a sentence or line of their own."""


def declarations() -> dict[str, str]:
    """Short phrases that declare a license, and its identifier: names with a version, and SPDX lines."""
    found = {f"{prefix} {license}": license for license in NAMES for prefix in ("SPDX-License-Identifier:",)}
    for license, (names, version) in NAMES.items():
        written = {version, version.removesuffix(".0")} if version else {""}
        found |= {f"{name}{link}{number}": license for name in names for number in written
                  for link in ((" ", " v", " v. ", " version ", " License version ", " License ") if version else ("",))}
        if version:
            found |= {f"{name}v{number}": license for name in names for number in written}
    return found | ALONE


def _shingles(block: Block, size: int) -> tuple[np.ndarray, np.ndarray]:
    starts, ends, firsts = block.words(NON_ALPHANUMERIC)
    return runs(block.spans(starts, ends, fold=True), size, firsts)


def _has_phrase(words: np.ndarray, phrase: np.ndarray) -> bool:
    if len(words) < len(phrase):
        return False
    return bool((np.lib.stride_tricks.sliding_window_view(words, len(phrase)) == phrase).all(axis=1).any())


class TemplateIndex:
    """Templates by shingle length and size, with the MinHash values that retrieve them."""

    def __init__(self, notices: Sequence[tuple[str, ...]] = NOTICES, size: int = SHINGLE,
                 containment: float = CONTAINMENT) -> None:
        self.containment = containment
        # A full window is twice the group's size and holds at least `containment` of a template above half that size.
        least = containment * 0.5 / (2 + (1 - containment) * 0.5)
        bands = int(np.ceil(np.log(MISS) / np.log(1 - least)))
        rng = np.random.default_rng(8)
        self.factors = rng.integers(0, 2**31, bands, dtype=np.uint32) * np.uint32(2) + np.uint32(1)
        self.groups: dict[int, dict[int, list[tuple[int, np.ndarray]]]] = defaultdict(lambda: defaultdict(list))
        self.phrases: list[list[np.ndarray]] = []
        self.short: dict[int, dict[int, tuple[str, bool]]] = defaultdict(dict)
        for phrase, license in declarations().items():
            words = self._words(phrase)
            key = int(runs(words, len(words), np.array([0, len(words)]))[0][0])
            self.short[len(words)][key] = (license, phrase in ALONE)
        self.grants, self.between = set(self._words(GRANTS).tolist()), set(self._words(BETWEEN).tolist())
        self.exact = {length: np.array(sorted(keys), np.uint64) for length, keys in self.short.items()}
        for number, (_, text, *phrases) in enumerate(notices):
            self.phrases.append([self._words(phrase) for phrase in phrases])
            block = next(blocks(pa.array([text])))
            length = min(size, len(block.words(NON_ALPHANUMERIC)[0]))
            shingles, whole = _shingles(block, length)
            own = np.unique(shingles[whole])
            self.groups[length][1 << int(len(own) - 1).bit_length()].append((number, own))
        self.tables = {(length, span, k): self._table([self.values(own, k).min() for _, own in members])
                       for length, spans in self.groups.items() for span, members in spans.items()
                       for k in range(bands)}

    @staticmethod
    def _words(phrase: str) -> np.ndarray:
        block = next(blocks(pa.array([phrase])))
        starts, ends, _ = block.words(NON_ALPHANUMERIC)
        return block.spans(starts, ends, fold=True)

    @staticmethod
    def _table(values: list[np.uint32]) -> tuple[np.ndarray, np.ndarray]:
        first_bits = np.zeros(1 << 16, bool)
        first_bits[np.array(values) >> np.uint32(16)] = True
        return first_bits, np.array(values)

    def values(self, shingles: np.ndarray, k: int) -> np.ndarray:
        """One hash function of the MinHash over 64-bit shingle hashes."""
        v = (shingles >> np.uint64(32)).astype(np.uint32) * self.factors[k]
        return v ^ (v >> np.uint32(15))

    def windows(self, shingles: np.ndarray, length: int) -> dict[int, np.ndarray]:
        """For each template size, the numbers of the windows whose MinHash values retrieve a template."""
        found = {span: [] for span in self.groups[length]}
        for k in range(len(self.factors)):
            values = self.values(shingles, k)
            for span, hits in found.items():
                least = np.minimum.reduceat(values, np.arange(0, len(values), span)) if span > 1 else values
                least = np.minimum(least, np.append(least[1:], least[-1]))
                first_bits, exact = self.tables[length, span, k]
                at = np.flatnonzero(first_bits[least >> np.uint32(16)])
                hits.append(at[np.isin(least[at], exact)])
        return {span: np.unique(np.concatenate(hits)) for span, hits in found.items()}

    def declared(self, block: Block) -> Iterator[tuple[int, str, int, int]]:
        """Short declarations: text, license, first byte, last byte."""
        starts, ends, firsts = block.words(NON_ALPHANUMERIC)
        words = block.spans(starts, ends, fold=True)
        for length, known in self.short.items():
            keys, whole = runs(words, length, firsts)
            for at in np.flatnonzero(whole & np.isin(keys, self.exact[length])).tolist():
                license, alone = known[int(keys[at])]
                text, last = int(np.searchsorted(firsts, at, side="right")) - 1, int(ends[at + length - 1])
                lead = at - 1
                while lead > firsts[text] and int(words[lead]) in self.between:
                    lead -= 1
                first = int(starts[lead if lead >= firsts[text] and int(words[lead]) in self.grants else at])
                before = ends[at - 1] if at > firsts[text] else block.offsets[text]
                after = starts[at + length] if at + length < firsts[text + 1] else block.offsets[text + 1]
                marks = (block.data[before:first].tobytes(), block.data[last:after].tobytes())
                if not alone or (marks[0].strip(b" ") or before == block.offsets[text]) and marks[1].strip(b" "):
                    yield text, license, first, last

    def scan(self, block: Block) -> dict[tuple[int, int], list[list[float]]]:
        """Per text and template number the occurrences: first byte, last byte, containment."""
        starts, ends, firsts = block.words(NON_ALPHANUMERIC)
        found: dict[tuple[int, int], list[list[float]]] = defaultdict(list)
        if not len(starts):
            return found
        words = block.spans(starts, ends, fold=True)
        for length, spans in self.groups.items():
            shingles, whole = runs(words, length, firsts)
            for span, windows in self.windows(shingles, length).items():
                for begin in (windows * span).tolist():
                    inside = np.arange(begin, min(begin + 2 * span, len(shingles)))
                    inside = inside[whole[inside]]
                    for number, own in spans[span]:
                        at = inside[np.isin(shingles[inside], own)]
                        text_of = np.searchsorted(firsts, at, side="right") - 1
                        for text in np.unique(text_of).tolist():
                            places = at[text_of == text]
                            share = len(np.unique(shingles[places])) / len(own)
                            if share < self.containment:
                                continue
                            # Words at the edges may belong to shingles that are missing here.
                            more = round((1 - share) * len(own))
                            last = firsts[text + 1] if text + 1 < len(firsts) else len(words)
                            place = words[max(places[0] - more, firsts[text]):min(places[-1] + length + more, last)]
                            if all(_has_phrase(place, phrase) for phrase in self.phrases[number]):
                                _merge(found[text, number],
                                       [int(starts[places[0]]), int(ends[places[-1] + length - 1]), share])
        return found


def _merge(known: list[list[float]], new: list[float]) -> None:
    """Add an occurrence; one that overlaps the last is the same notice seen once more."""
    if known and new[0] < known[-1][1]:
        known[-1] = [known[-1][0], max(known[-1][1], new[1]), max(known[-1][2], new[2])]
    else:
        known.append(new)


def license_notices(documents: DataFrame, notices: Sequence[tuple[str, ...]] = NOTICES) -> DataFrame:
    """``doc_id, license, start, end, containment``: one row per notice found in ``documents``.

    ``start`` and ``end`` (exclusive) count code points; ``containment`` is the share of the notice's
    distinct word shingles that occur there, at least ``CONTAINMENT``. Case and punctuation don't
    matter, but the phrases that tell a notice from its other versions must be there. Notices of one license that overlap give
    one row.

    Null, empty and wordless texts have no notices. Repeated rows are scanned alike. Other columns are ignored.
    """
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = TemplateIndex(notices)
        lead = (np.arange(256) & 0xC0) != 0x80
        for batch in batches:
            for block in blocks(batch.column("text")):
                rows = []
                found = [(text, notices[number][0], *place) for (text, number), places in index.scan(block).items()
                         for place in places]
                found += [(*place, 1.0) for place in index.declared(block)]
                merged: dict[tuple[int, str], list[list[float]]] = defaultdict(list)
                for text, license, *place in sorted(found):
                    _merge(merged[text, license], place)
                for (text, license), places in sorted(merged.items()):
                    begin = block.offsets[text]
                    for first, last, share in places:
                        start = int(lead[block.data[begin:first]].sum())
                        rows.append({"doc_id": batch.column("doc_id")[block.first + text].as_py(),
                                     "license": license, "start": start,
                                     "end": start + int(lead[block.data[first:last]].sum()), "containment": share})
                yield pa.RecordBatch.from_pylist(rows, schema=pa.schema([
                    ("doc_id", pa.int64()), ("license", pa.string()), ("start", pa.int64()),
                    ("end", pa.int64()), ("containment", pa.float64())]))

    return documents.select("doc_id", "text").mapInArrow(
        scan, "doc_id long, license string, start long, end long, containment double")

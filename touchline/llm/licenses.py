"""License notices inside documents.

A document that holds enough of a notice's shingles is looked at through overlapping windows about
as long as the notice. The MinHash of a window's shingles is compared with those of the notices band
by band; a window that agrees with a notice in any band is a candidate. Candidates are verified: the
share of the notice's shingles that lie together there must reach the threshold. License tags, which
are shorter than a shingle, are read as they stand.
"""

from __future__ import annotations

import re
from collections.abc import Collection, Iterator, Mapping
from importlib.resources import files
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from touchline.llm.common import column

#: Words in a shingle, and the share of a notice's shingles that a match needs.
SHINGLE, LEAST = 5, 0.8
#: Bands of one minimum each. Of the shingles of a match and its window together, at least 0.32 are
#: common to both; so a notice is missed with a chance of under (1 - 0.32) ** 32, or 1 in 200,000.
BANDS = 32

_VERBS = ("licensed under", "released under", "distributed under", "available under", "under the terms of")


def _read(name: str) -> str:
    return (files("touchline.llm") / "license_texts" / f"{name}.txt").read_text(encoding="utf-8")


def _gnu(kind: str, version: str, *texts: str) -> tuple[str, ...]:
    """Short forms and file headers of a GNU license, with its title and the given full texts."""
    name, short = f"GNU {kind}General Public License", {"": "GPL", "Lesser ": "LGPL", "Library ": "LGPL", "Affero ": "AGPL"}[kind]
    major = version.removesuffix(".0")
    header = "This {} is free software: you can redistribute it and/or modify it under the terms of the {} as published by the Free Software Foundation, either version {} of the License, or (at your option) any later version."
    forms = [f"This work is licensed under the {name}, version {major}.", *[header.format(work, name, major) for work in ("program", "library")]]
    forms += [f"{verb} the {called}" for verb in _VERBS for called in (f"{name} version {major}", f"{name} v{version}", f"{name} v{major}", f"{short} version {major}", f"{short} v{major}")]
    return (*forms, f"licensed under {short}-{version}", f"SPDX-License-Identifier: {short}-{version}", *texts)


def _creative_commons(kind: str, version: str) -> tuple[str, ...]:
    words = {"BY": "Attribution", "SA": "ShareAlike", "NC": "NonCommercial", "ND": "NoDerivatives" if version == "4.0" else "NoDerivs"}
    name = f"Creative Commons {'-'.join(words[k] for k in kind.split('-'))} {version}"
    scope = {"4.0": "International", "3.0": "Unported"}.get(version, "Generic")
    links = f"creativecommons.org/licenses/{kind}/{version}"
    return (*[f"{verb} CC {kind} {version}." for verb in _VERBS], f"{name} {scope} License", f"{name} {scope} Public License", f"{name} License", f"{name.removesuffix(version)}License {version}", links)


#: Short forms, file headers and full texts of common licenses.
NOTICES: dict[str, tuple[str, ...]] = {
    "Apache-2.0": (*[f"{verb} the {name}" for verb in _VERBS for name in ("Apache License, Version 2.0.", "Apache License 2.0", "Apache 2.0 License")], "SPDX-License-Identifier: Apache-2.0", _read("Apache-2.0")),
    "MIT": (*[f"{verb} the MIT License." for verb in _VERBS], *[f"MIT License Copyright (c) {year}" for year in range(1988, 2041)], "The MIT License (MIT) Copyright", _read("MIT").partition(" (the ")[0], _read("MIT")),
    "GPL-1.0": _gnu("", "1.0", _read("GPL-1")),
    "GPL-2.0": _gnu("", "2.0", _read("GPL-2")),
    "GPL-3.0": _gnu("", "3.0", _read("GPL-3")),
    "LGPL-2.0": _gnu("Library ", "2.0", _read("LGPL-2")),
    "LGPL-2.1": _gnu("Lesser ", "2.1", _read("LGPL-2.1")),
    "LGPL-3.0": _gnu("Lesser ", "3.0", _read("LGPL-3")),
    # The Affero license is the general one but for its name and a section.
    "AGPL-3.0": _gnu("Affero ", "3.0", re.sub(r"(?i)gnu\s+general", "GNU Affero General", _read("GPL-3"))),
    "MPL-1.1": ("The contents of this file are subject to the Mozilla Public License Version 1.1", _read("MPL-1.1")),
    "MPL-2.0": ("This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.", *[f"{verb} the Mozilla Public License {v}" for verb in _VERBS for v in ("2.0", "version 2.0")], "SPDX-License-Identifier: MPL-2.0", _read("MPL-2.0")),
    "BSD": (*[f"{verb} the {name}" for verb in _VERBS for name in ("BSD License", "BSD 2-Clause License", "BSD 3-Clause License")], _read("BSD").partition(":")[0], _read("BSD")),
    "ISC": (*[f"{verb} the ISC License" for verb in _VERBS], _read("ISC").partition(", provided")[0], _read("ISC")),
    "CC0-1.0": ("creativecommons.org/publicdomain/zero/1.0", "CC0 1.0 Universal Public Domain Dedication", _read("CC0-1.0")),
    **{f"CC-{kind}-{version}": _creative_commons(kind, version) for version in ("4.0", "3.0", "2.5", "2.0") for kind in ("BY", "BY-SA", "BY-NC", "BY-ND", "BY-NC-SA", "BY-NC-ND")},
}

_WORD = re.compile(rb"[0-9a-z\x80-\xff]+")
#: A tag that names licenses by their short identifiers, too few words for a shingle.
_TAG = re.compile(r"spdx-license-identifier:[ \t]*([^\r\n]*)", re.I)
_TAGGED = re.compile(r"[a-z0-9][a-z0-9.+-]*", re.I)


def tagged_licenses(text: str, names: Collection[str]) -> Iterator[tuple[str, int, int]]:
    """Each of ``names`` that a license tag in the text gives, with the tag's first word and number of words."""
    by_id = {n.lower(): n for n in names}
    for tag in _TAG.finditer(text):
        for found in _TAGGED.findall(tag[1]):
            plain = re.sub(r"(?:-only|-or-later|\+)$", "", found.lower().rstrip("."))
            name = by_id.get(plain) or by_id.get("bsd" if re.fullmatch(r"bsd-[234]-clause", plain) else "")
            if name:
                before, own = (len(_WORD.findall(t.lower().encode())) for t in (text[: tag.start()], text[tag.start() : tag.start(1)] + found))
                yield name, before, own

RESULT = "doc_id long, license string, containment double, first_word long, n_words long"


def _shingles(words: list[bytes]) -> np.ndarray:
    """A 64-bit hash of each run of ``SHINGLE`` words."""
    codes = np.fromiter(map(crc32, words), np.uint64, len(words))
    count = max(0, len(words) - SHINGLE + 1)
    out = np.zeros(count, np.uint64)
    for k in range(SHINGLE):
        out = out * np.uint64(0x9E3779B97F4A7C15) + codes[k : k + count]
    return (out ^ (out >> np.uint64(31))) * np.uint64(0xD6E8FEB86659FD93)


def _widened(values: np.ndarray, done: int, width: int) -> np.ndarray:
    """Minima of ``width`` rows, from those of ``done`` rows."""
    while done < width:
        step = min(done, width - done)
        values = np.minimum(values[:-step], values[step:])
        done += step
    return values


class Scanner:
    """Finds notices in the words of a text."""

    def __init__(self, notices: Mapping[str, str | tuple[str, ...]]):
        forms = [(n, _WORD.findall(t.lower().encode())) for n, texts in notices.items() for t in ([texts] if isinstance(texts, str) else texts)]
        if short := [n for n, w in forms if len(w) < SHINGLE]:
            raise ValueError(f"notices of fewer than {SHINGLE} words: {short}")
        self.names = [n for n, _ in forms]
        self.shingles = [np.unique(_shingles(w)) for _, w in forms]
        self.sizes = np.array([len(s) for s in self.shingles])
        #: Shingles that a match needs.
        self.least = [next(c for c in range(int(LEAST * n), n + 1) if c / n >= LEAST) for n in self.sizes.tolist()]
        #: All shingles, and the places among them of each notice's own, one notice after the other.
        self.known = np.unique(np.concatenate(self.shingles))
        self.members = np.searchsorted(self.known, np.concatenate(self.shingles))
        self.factors = np.arange(1, 2 * BANDS, 2, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15) | np.uint64(1)
        self.minima = np.stack([[(s * f).min() for f in self.factors] for s in self.shingles])
        #: The window size of each notice: the next power of two, or three quarters of it.
        powers = [1 << (len(s) - 1).bit_length() for s in self.shingles]
        self.classes = [p * 3 // 4 if p > 2 and n <= p * 3 // 4 else p for n, p in zip(self.sizes.tolist(), powers, strict=True)]

    def find(self, text: str) -> Iterator[tuple[str, float, int, int]]:
        """License, containment, first word and number of words of the best match for each license.

        Of notices with much the same words that match in one place, only the closest is given.
        """
        tagged = {}
        if "icense-" in text or "ICENSE-" in text:
            for name, first, count in tagged_licenses(text, self.names):
                tagged.setdefault(name, (name, 1.0, first, count))
        yield from tagged.values()
        yield from (m for m in self._matches(text) if m[0] not in tagged)

    def _matches(self, text: str) -> Iterator[tuple[str, float, int, int]]:
        """The same for notices that are long enough for shingles."""
        words = _WORD.findall(text.lower().encode())
        hashes = _shingles(words)
        if not len(hashes):
            return
        place = np.minimum(np.searchsorted(self.known, hashes), len(self.known) - 1)
        common = self.known[place] == hashes
        if not common.any():
            return
        held = np.zeros(len(self.known), bool)
        held[place[common]] = True
        held = np.add.reduceat(held[self.members].astype(np.int64), np.cumsum(self.sizes) - self.sizes)
        possible = np.flatnonzero(held >= self.least).tolist()
        yield from self._closest(hashes, self._near(hashes, possible)) if possible else ()

    def _near(self, hashes: np.ndarray, possible: list[int]) -> dict[int, np.ndarray]:
        """Positions of each notice's shingles in the windows that agree with it in a band."""
        near: dict[int, set[int]] = {}
        sizes = sorted({self.classes[k] for k in possible})
        width = {size: min(len(hashes), size + size // 2) for size in sizes}
        # Long texts take fewer bands at once, which bounds the memory.
        bands = max(1, min(BANDS, (1 << 21) // len(hashes)))
        for band in range(0, BANDS, bands):
            least, done = hashes[:, None] * self.factors[band : band + bands], 1
            for size in sizes:
                least, done = _widened(least, done, width[size]), width[size]
                starts = np.unique(np.append(np.arange(0, len(least), max(1, size // 2)), len(least) - 1))
                for k in possible:
                    if self.classes[k] == size and len(hit := starts[(least[starts] == self.minima[k, band : band + bands]).any(axis=1)]):
                        near.setdefault(k, set()).update(hit.tolist())
        out = {}
        for k, starts in near.items():
            edges = np.zeros(len(hashes) + 1, np.int64)
            for s in starts:
                edges[s] += 1
                edges[s + width[self.classes[k]]] -= 1
            out[k] = np.flatnonzero((np.cumsum(edges[:-1]) > 0) & np.isin(hashes, self.shingles[k]))
        return out

    def _closest(self, hashes: np.ndarray, near: dict[int, np.ndarray]) -> Iterator[tuple[str, float, int, int]]:
        """The best match of each license, leaving out what a closer match explains.

        The match with the most shingles comes first and takes its positions in the text; a notice
        matches again only where most of its shingles are still free.
        """
        free = np.ones(len(hashes), bool)
        given = set()
        found = {k: m for k, at in near.items() if (m := self._best(hashes, at, free, k))}
        while found:
            top = max((m[0], m[0] / self.sizes[k]) for k, m in found.items())
            equal = [k for k, m in found.items() if (m[0], m[0] / self.sizes[k]) == top]
            taken = []
            for k in equal:
                count, spans = found[k]
                if self.names[k] not in given:
                    given.add(self.names[k])
                    first, last = spans[0]
                    yield self.names[k], count / int(self.sizes[k]), first, last - first + SHINGLE
                taken += [near[k][np.searchsorted(near[k], first) : np.searchsorted(near[k], last, "right")] for first, last in spans]
            free[np.concatenate(taken)] = False
            found = {k: m for k in found if (m := self._best(hashes, near[k], free, k))}

    def _best(self, hashes: np.ndarray, at: np.ndarray, free: np.ndarray, k: int) -> tuple[int, list[tuple[int, int]]] | None:
        """The most shingles of a notice that lie together, and the first and last position of each
        separate place that holds so many."""
        if not free[at].any():
            return None
        reach = self.classes[k] + self.classes[k] // 2
        places, names, unused = at.tolist(), hashes[at].tolist(), free[at].tolist()
        counts: dict[int, int] = {}
        most, spans, low, left = self.least[k], [], 0, 0
        for high, name in enumerate(names):
            counts[name] = counts.get(name, 0) + 1
            left += unused[high]
            while places[high] - places[low] >= reach or counts[names[low]] > 1:
                counts[names[low]] -= 1
                if not counts[names[low]]:
                    del counts[names[low]]
                left -= unused[low]
                low += 1
            if len(counts) >= most and 2 * left > high - low + 1:
                if len(counts) > most or not spans:
                    most, spans = len(counts), []
                if not spans or places[low] > spans[-1][1]:
                    spans.append((places[low], places[high]))
        return (most, spans) if spans else None


def find_licenses(docs: DataFrame, notices: Mapping[str, str | tuple[str, ...]] = NOTICES, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """A row for each document and license whose notice it holds.

    ``containment`` is the share of the notice's five-word shingles in the best match; ``first_word``
    and ``n_words`` say where that lies. A license may have several notices. Case and punctuation don't count. Documents without a
    notice, null and empty ones among them, give no row; repeated rows are each reported.
    """
    scanner = Scanner(notices)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [(d.as_py(), *found) for d, t in zip(*batch.columns, strict=True) if t.is_valid for found in scanner.find(t.as_py())]
            kinds = [pa.int64(), pa.string(), pa.float64(), pa.int64(), pa.int64()]
            columns = list(zip(*rows, strict=True)) or [()] * 5
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, kinds, strict=True)], [f.split()[0] for f in RESULT.split(", ")])

    return docs.select(column(doc_id).cast("long").alias("doc_id"), column(text)).mapInArrow(run, RESULT)

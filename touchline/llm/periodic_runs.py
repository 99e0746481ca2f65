"""Periodic runs: stretches of a text in which the same words come round again and again.

Squares are caught dyadically. Whenever two neighbouring blocks of 2^k words are complete, a catcher
is set on them that waits for the same words to return, 2^k + 1 to 2^(k+1) words later. With every
word appended, the text's latest words are compared with those of the catcher that waits for them,
by hashes that double in length from level to level. A match is a square: the text repeats itself
from the catcher on. Squares of one period that overlap far enough are merged, and the merged
stretch is followed word by word to where its period breaks. A run of at least four periods holds
a catcher's words and their return completely, so none is missed.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from touchline.llm.common import WORD, column, free_name

#: Periods that a run spans at least, and words that it has at least.
PERIODS = 4
SHORTEST = 6
#: Words of documents that are compared together.
TOGETHER = 1 << 17

RUNS = "array<struct<start:bigint,length:bigint,period:bigint>>"


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(29))


def _squares(hashes: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Starts and periods of the squares caught at one level, by period, then start.

    ``hashes`` stand for the ``size`` words from each position on. A catcher stands at every multiple
    of half the size and waits for periods of more than half the size, up to ``size``.
    """
    half = size // 2
    at = np.arange(half + 1, len(hashes))
    catcher = (at - half - 1) // max(1, half) * max(1, half)
    caught = hashes[at] == hashes[catcher]
    start, period = catcher[caught], (at - catcher)[caught]
    order = np.lexsort((start, period))
    return start[order], period[order]


def _agreeing(a: np.ndarray, b: np.ndarray) -> int:
    """For how many words two sequences agree from their beginning on."""
    size = min(len(a), len(b))
    apart = a[:size] != b[:size]
    return int(apart.argmax()) if apart.any() else size


def periodic_runs(words: np.ndarray, longest: int | None = None) -> list[tuple[int, int, int]]:
    """``(start, length, period)`` of every run in a sequence of 64-bit word hashes, by start, then period.

    A run has the smallest period that fits it, spans at least ``PERIODS`` periods and ``SHORTEST``
    words, and can't be extended by a word on either side. No run is expected to be longer than ``longest``.
    """
    found: dict[tuple[int, int], int] = {}
    size, hashes = 1, words
    while PERIODS * (size // 2 + 1) <= (len(words) if longest is None else longest):
        start, period = _squares(hashes, size)
        if len(start):
            # Squares of one period overlap by a period or more if their starts are at most ``size`` apart.
            heads = np.flatnonzero(np.append(True, (period[1:] != period[:-1]) | (start[1:] > start[:-1] + size)))
            begin, end = start[heads], start[np.append(heads[1:], len(start)) - 1] + size + period[heads]
            # A run reaches less than half of ``size`` beyond its first and last square.
            long = end - begin + size >= np.maximum(SHORTEST, PERIODS * period[heads])
            for a, b, p in zip(begin[long].tolist(), end[long].tolist(), period[heads][long].tolist(), strict=True):
                b += _agreeing(words[b : b + size], words[b - p :])
                a -= _agreeing(words[max(0, a - size) : a][::-1], words[max(0, a - size) + p : a + p][::-1])
                if b - a >= max(SHORTEST, PERIODS * p):
                    found.setdefault((a, b), p)  # the smallest period comes first, its multiples later
        hashes = _mix(_mix(hashes[:-size]) + hashes[size:])
        size *= 2
    return sorted((a, b - a, p) for (a, b), p in found.items())


def find_runs(texts: Sequence[str]) -> Iterator[tuple[list[tuple[int, int, int]], str]]:
    """The runs of each text, and its words joined by spaces without the repetitions."""
    word = re.compile(WORD)
    k = 0
    while k < len(texts):
        group: list[list[str]] = []
        size = 0
        while k < len(texts) and size < TOGETHER:
            group.append(word.findall(texts[k]))
            size += len(group[-1]) + 1
            k += 1
        # The texts follow one another, with a mark of its own after each, so no run crosses from one to the next.
        hashes, ends = np.empty(size, np.uint64), np.cumsum([len(words) + 1 for words in group])
        for i, (words, end) in enumerate(zip(group, ends.tolist(), strict=True)):
            hashes[end - len(words) - 1 : end - 1] = np.fromiter(map(hash, words), np.int64, len(words)).view(np.uint64)
            hashes[end - 1] = _mix(np.array([i + 1], np.uint64))[0]
        runs: list[list[tuple[int, int, int]]] = [[] for _ in group]
        if found := periodic_runs(hashes, max(map(len, group))):
            own = np.searchsorted(ends, [a for a, _, _ in found], "right").tolist()
            for i, (a, length, p) in zip(own, found, strict=True):
                runs[i].append((a - int(ends[i]) + len(group[i]) + 1, length, p))
        for words, own_runs in zip(group, runs, strict=True):
            kept = words
            if own_runs:
                keep = np.ones(len(words), bool)
                for a, length, p in own_runs:
                    keep[a + p : a + length] = False
                kept = [words[i] for i in np.flatnonzero(keep).tolist()]
            yield own_runs, " ".join(kept)


def collapse_runs(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add ``runs`` and ``collapsed`` to every row; columns of ``docs`` with these names are replaced.

    Words are runs of other characters than spaces, tabs and line breaks, numbered from 0.
    ``runs`` lists start, length and period of every stretch of at least six words and four periods
    in which words one period apart are equal, by start, then period. ``collapsed`` is the text with
    one period of each run left, its words joined by spaces. A null or blank text has no runs and
    collapses to an empty one. Repeated rows are judged one by one; an empty table gives an empty result.
    """
    docs = docs.drop("runs", "collapsed")
    row = free_name(docs.columns, "row")
    rows = docs.select(F.struct(*map(column, docs.columns)).alias(row))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(0, batch.num_rows, 1000):
                own = batch.column(0).slice(k, 1000)
                runs, collapsed = zip(*find_runs([t or "" for t in own.field(text).to_pylist()]), strict=True)
                bounds = np.append(0, np.cumsum([len(r) for r in runs])).astype(np.int32)
                numbers = np.array([x for r in runs for x in r], np.int64).reshape(-1, 3)
                fields = pa.StructArray.from_arrays([pa.array(numbers[:, i]) for i in range(3)], ["start", "length", "period"])
                yield pa.RecordBatch.from_arrays([own, pa.ListArray.from_arrays(pa.array(bounds), fields), pa.array(collapsed, pa.string())], [row, "runs", "collapsed"])

    schema = StructType([*rows.schema.fields, *StructType.fromDDL(f"runs {RUNS}, collapsed string").fields])
    return rows.mapInArrow(run, schema).select(f"{row}.*", "runs", "collapsed")

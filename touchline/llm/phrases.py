"""Document fingerprints from locally consistent parsing.

Deterministic coin tossing cuts a text into short phrases: each character compares its code with
its left neighbour's, keeps the lowest bit in which they differ, and after a few rounds the labels
are so small that low points come every few characters. Where a cut falls depends only on the
characters close by. Phrases get names, and the names are parsed again. Equal passages thus share
all names but those at their edges, wherever they stand in a text. A fingerprint is a MinHash of
the names of the third level.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.llm.common import NO_ID, column

LEVELS = 3
#: Independent minima in a fingerprint, of 16 bits each.
MINIMA = 64
#: Characters that are parsed together.
SLICE = 1 << 18

RESULT = "doc_id long, text string, edited string, fingerprint string, edited_fingerprint string, near_edited double, near_next double"


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(29))


def parse(names: np.ndarray, heads: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Names of the phrases that a sequence of names falls into, and where each text begins in them."""
    first = np.zeros(len(names), bool)
    first[heads] = True
    # Equal neighbours become one name, so that those left all differ.
    new = first.copy()
    new[1:] |= names[1:] != names[:-1]
    at = np.flatnonzero(new)
    many = np.diff(np.append(at, len(names))).astype(np.uint64)
    names, first = names[at], first[at]
    names = np.where(many > 1, _mix(names + many * np.uint64(0x9E3779B97F4A7C15)), names)
    label = names
    for _ in range(4):
        left = np.empty_like(label)
        left[1:] = label[:-1]
        left[first] = label[first] ^ np.uint8(1)
        apart = label ^ left
        bit = np.bitwise_count((apart & (~apart + np.uint8(1))) - np.uint8(1))
        label = (2 * bit + ((label >> bit.astype(label.dtype)) & label.dtype.type(1)).astype(np.uint8)).astype(np.uint8)
    cut = first.copy()
    cut[1:-1] |= (label[1:-1] < label[:-2]) & (label[1:-1] < label[2:]) & ~first[2:]
    starts = np.flatnonzero(cut)
    place = np.arange(len(names)) - np.repeat(starts, np.diff(np.append(starts, len(names))))
    phrases = _mix(np.add.reduceat(_mix(names + (place.astype(np.uint64) + np.uint64(1)) * np.uint64(0xC2B2AE3D27D4EB4F)), starts))
    return phrases, np.flatnonzero(first[starts])


def fingerprints(texts: Sequence[str]) -> np.ndarray:
    """A row of ``MINIMA`` 16-bit values for each text; zeros for an empty one."""
    out = np.zeros((len(texts), MINIMA), np.uint16)
    full, i = [k for k, t in enumerate(texts) if t], 0
    factors = _mix(np.arange(1, MINIMA + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)) | np.uint64(1)
    while i < len(full):
        j, size = i, 0
        while j < len(full) and (j == i or size + len(texts[full[j]]) <= SLICE):
            size += len(texts[full[j]])
            j += 1
        heads = np.append(0, np.cumsum([len(texts[k]) for k in full[i:j]]))[:-1]
        names = _mix((np.frombuffer("".join(texts[k] for k in full[i:j]).encode("utf-32-le"), np.uint32).astype(np.uint64) + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15))
        for _ in range(LEVELS):
            names, heads = parse(names, heads)
        for m, factor in enumerate(factors):
            out[full[i:j], m] = np.minimum.reduceat((names * factor) >> np.uint64(16), heads) & np.uint64(0xFFFF)
        i = j
    return out


def likeness(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Share of phrases that two texts have in common, estimated from rows of fingerprints."""
    same = (a == b).mean(axis=1)
    return 2 * same / (1 + same)


def compare_with_edits(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Fingerprint each text and an edited one, whose last third is replaced by the start of the next document.

    The next document is the one with the next smaller id; after the smallest comes the largest.
    Rows with equal ids are ordered by a hash of their texts. Returns ``doc_id``, ``text``, ``edited``,
    both fingerprints (hexadecimal), ``near_edited`` and ``near_next``: how alike the text's
    fingerprint is to that of the edited text and of the next document. A null text is empty, a null
    id the smallest of all. Equal texts have equal fingerprints; two empty ones are fully alike. An
    empty table gives an empty result.
    """
    rows = docs.select(F.coalesce(column(doc_id).cast("long"), F.lit(NO_ID)).alias("id"), F.coalesce(column(text), F.lit("")).alias("text"))
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    found = rows.agg(F.percentile_approx("id", [k / parts for k in range(1, parts)] or [0.5], 100 * parts)).first()[0] or []
    edges = F.array(*[F.lit(x) for x in sorted(set(found))]).cast("array<bigint>")
    part = F.size(F.filter(edges, lambda x: x <= F.col("id")))
    # The largest id of each part is also needed at the end of the part above, where ids go down to it.
    tops = {r[0]: r[1] for r in rows.groupBy(part).agg(F.max("id")).collect()}
    used = sorted(tops)
    above = dict(zip(used, [*used[1:], *used[:1]], strict=True))
    width = len(set(found)) + 1
    at = lambda values: F.get(F.array(*[F.lit(values.get(k)) for k in range(width)]).cast("array<bigint>"), F.col("part"))
    rows = rows.withColumn("part", part)
    places = F.when(F.col("id") == at(tops), F.array(F.struct(F.col("part").alias("to"), F.lit(False).alias("guest")), F.struct(at(above).cast("int").alias("to"), F.lit(True).alias("guest"))))
    rows = rows.select("id", "text", F.inline(places.otherwise(F.array(F.struct(F.col("part").alias("to"), F.lit(False).alias("guest"))))))
    rows = rows.repartitionById(width, F.col("to")).sortWithinPartitions("guest", F.desc("id"), F.xxhash64("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last: list[tuple] = []
        for batch in batches:
            for k in range(0, batch.num_rows, 500):
                some = batch.slice(k, 500)
                here = last + list(zip(*(some.column(c).to_pylist() for c in ("id", "text", "guest")), strict=True))
                last = here[-1:]
                texts = [t for _, t, _ in here]
                own = fingerprints(texts)
                edited = [t[: len(t) - len(t) // 3] + after[: len(t) // 3] for t, after in zip(texts, texts[1:], strict=False)]
                changed = fingerprints(edited)
                real = [i for i, (_, _, guest) in enumerate(here[:-1]) if not guest]
                near, following = likeness(own[:-1], changed), likeness(own[:-1], own[1:])
                hexed = lambda x: [x[i].astype(">u2").tobytes().hex() for i in real]
                columns = [[None if here[i][0] == NO_ID else here[i][0] for i in real], [texts[i] for i in real], [edited[i] for i in real], hexed(own), hexed(changed), near[real], following[real]]
                kinds = [pa.int64(), *[pa.string()] * 4, pa.float64(), pa.float64()]
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, kinds, strict=True)], [f.split()[0] for f in RESULT.split(", ")])

    return rows.mapInArrow(run, RESULT)

"""Repeated passages across documents, found by hashes of sampled positions and of whole windows.

Every byte position has a name for the string of each length that starts there. Names of
length ``2 m`` come from the pair of names at ``p`` and ``p + m``, so a handful of steps reaches
the wanted length. These names are rolling hashes, computed where the text is. Spark deals the (name,
position) pairs out by name, and they are sorted at two lengths:

1. at two fifths of the wanted length, for a sample of positions. The sample keeps, of every
   window of the wanted length, the position with the smallest name. It depends on the window's
   own bytes alone, so equal windows keep the same one, and a window whose sampled name occurs
   in a single document cannot repeat and is dropped. Neighbouring windows that share their
   sampled position form a run. Runs that are equal as a whole are settled here.
2. at the wanted length, for the windows of runs that share the sampled name but differ.

Names are 64-bit hashes instead of dense ranks, so a position needs no global numbering.
A batch of documents settles what repeats within it before anything is shuffled; a passage that
fills a third of the corpus sends one row a batch.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, LongType, StructField, StructType

from touchline.llm.common import NO_ID, column, free_name, staged, task_count

#: Bytes whose names are computed at once, so that the arrays stay in the processor's cache.
SLICE = 1 << 18
#: Bytes of text after which a batch settles its own repeats and sends the rest.
BATCH = 1 << 24
#: Text bytes behind each task that compares names.
TASK_BYTES = 1 << 25
#: Runs with one sampled name are compared in one task up to this number, and by window beyond it.
TOGETHER = 1 << 16

FIELDS = (("home", "<u8"), ("name", "<u8"), ("doc", "<i8"), ("tag", "<i4"), ("start", "<u4"), ("stop", "<u4"))
SPAN = "doc long, tag int, start long, stop long, home long, state int"
#: States of a span: repeated for certain; to be compared with its sampled name's other runs; the same, by window.
SURE, CLOSE, SPREAD = 0, 1, 2

_BASE = 0x9E3779B97F4A7C15


def _mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every bit depends on all others."""
    for _ in range(2):
        x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


class Names:
    """Names of all power-of-two lengths at each position of ``data``, by doubling."""

    def __init__(self, data: np.ndarray, longest: int):
        level = _mix((np.arange(1, 257, dtype=np.uint64)) * np.uint64(_BASE))[data]
        self.levels = {1: level}
        size = 1
        while size * 2 <= longest and len(level) > size:
            level = level[:-size] * self._power(size) + level[size:]
            size *= 2
            self.levels[size] = level

    @staticmethod
    def _power(n: int) -> np.uint64:
        return np.uint64(pow(_BASE, n, 1 << 64))

    def of(self, length: int, at: np.ndarray | None = None, count: int = 0) -> np.ndarray:
        """Names of ``length`` at the positions ``at``, or at the first ``count`` ones."""
        name, done = None, 0
        for size in sorted(self.levels, reverse=True):
            if length & size:
                part = self.levels[size][done : done + count] if at is None else self.levels[size][at + done]
                name = part if name is None else name * self._power(size) + part
                done += size
        return _mix(name)


def _runs(data: np.ndarray, ends: np.ndarray, first: int, length: int) -> tuple[np.ndarray, ...]:
    """Runs of windows that share their sampled position: start, last window, sampled name, run name.

    ``data`` starts at byte ``first``; ``ends[p]`` is the end of the document that holds its byte p.
    """
    count = len(data) - length + 1
    short = max(1, 2 * length // 5)
    names = Names(data, length)
    sampled = names.of(short, count=len(data) - short + 1)
    # The lowest bits hold the position: equal names keep the leftmost one, in every copy alike.
    low = np.uint64((1 << (SLICE + length).bit_length()) - 1)
    least = (sampled & ~low) | np.arange(len(sampled), dtype=np.uint64)
    width, wide = 1, length - short + 1
    while width < wide:
        step = min(width, wide - width)
        least = np.minimum(least[:-step], least[step:])
        width += step
    chosen = (least & low).astype(np.int64)
    inside = np.flatnonzero(ends[:count] - np.arange(first, first + count) >= length)
    if not len(inside):
        return (np.empty(0, np.int64),) * 2 + (np.empty(0, np.uint64),) * 2
    new = np.ones(len(inside), bool)
    new[1:] = (np.diff(chosen[inside]) != 0) | (np.diff(inside) != 1)
    heads = np.flatnonzero(new)
    start, last = inside[heads], inside[np.append(heads[1:], len(inside)) - 1]
    # Two windows that overlap or touch, and their distance, fix the whole run.
    run = _mix(names.of(length, start) * np.uint64(3) + names.of(length, last) + (last - start).astype(np.uint64))
    return start + first, last + first, sampled[chosen[start]], run


def _group_starts(*keys: np.ndarray) -> np.ndarray:
    new = np.ones(len(keys[0]), bool)
    new[1:] = np.logical_or.reduce([k[1:] != k[:-1] for k in keys])
    return np.flatnonzero(new)


def _spread(values: np.ndarray, heads: np.ndarray, total: int) -> np.ndarray:
    """Each group's value for every row of the group."""
    return np.repeat(values, np.diff(np.append(heads, total)))


def _pack(rows: dict[str, np.ndarray]) -> bytes:
    """The rows as one compressed block, each byte of a field in a plane of its own."""
    planes = [np.ascontiguousarray(rows[f], t).view(np.uint8).reshape(len(rows[f]), -1).T.tobytes() for f, t in FIELDS]
    return zstandard.ZstdCompressor(level=1).compress(b"".join(planes))


def _unpack(block: bytes) -> dict[str, np.ndarray]:
    data, out, done = np.frombuffer(zstandard.ZstdDecompressor().decompress(block), np.uint8), {}, 0
    count = len(data) // sum(np.dtype(t).itemsize for _, t in FIELDS)
    for field, kind in FIELDS:
        size = np.dtype(kind).itemsize
        out[field] = np.ascontiguousarray(data[done : done + size * count].reshape(size, count).T).view(kind).ravel()
        done += size * count
    return out


def _merged(doc, tag, start, stop) -> list[np.ndarray]:
    """Spans with overlapping and touching ones of a document joined."""
    order = np.lexsort((start, tag, doc))
    doc, tag, start, stop = doc[order], tag[order], start[order].astype(np.int64), stop[order].astype(np.int64)
    if not len(doc):
        return [doc, tag, start, stop]
    heads = _group_starts(doc, tag)
    # Shifting each document past the one before lets one running maximum serve all.
    shift = _spread(np.arange(len(heads)) << 33, heads, len(doc))
    reach = np.maximum.accumulate(stop + shift)
    new = np.ones(len(doc), bool)
    new[1:] = start[1:] + shift[1:] > reach[:-1]
    at = np.flatnonzero(new)
    last = np.append(at[1:], len(doc)) - 1
    return [doc[at], tag[at], start[at], reach[last] - shift[last]]


def _spans(parts: list[np.ndarray], home=None, state=None) -> pa.RecordBatch:
    n = len(parts[0])
    arrays = [parts[0].astype(np.int64), parts[1].astype(np.int32), parts[2].astype(np.int64), parts[3].astype(np.int64)]
    arrays += [np.zeros(n, np.int64) if home is None else home.view(np.int64), np.zeros(n, np.int32) if state is None else state]
    return pa.RecordBatch.from_arrays([pa.array(x) for x in arrays], ["doc", "tag", "start", "stop", "home", "state"])


def _text(batch: pa.RecordBatch, name: str) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a text column, and each row's bounds in them."""
    values = batch.column(name).cast(pa.binary())
    bounds = np.frombuffer(values.buffers()[1], np.int32, len(values) + 1, values.offset * 4).astype(np.int64)
    data = values.buffers()[2]
    return np.frombuffer(data, np.uint8) if data else np.empty(0, np.uint8), bounds


def _parts(bounds: np.ndarray, size: int) -> Iterator[tuple[int, int]]:
    """Rows from and to, about ``size`` bytes each."""
    i = 0
    while i < len(bounds) - 1:
        j = max(i + 1, int(np.searchsorted(bounds, bounds[i] + size, "right")) - 1)
        yield i, j
        i = j


def _settled(rows: dict[str, np.ndarray]) -> tuple[dict[str, np.ndarray], list[np.ndarray]]:
    """The rows no earlier document of the batch covers, and the spans of all others."""
    order = np.lexsort((rows["doc"], rows["name"], rows["home"]))
    rows = {k: v[order] for k, v in rows.items()}
    heads = _group_starts(rows["home"], rows["name"])
    covered = rows["doc"] > _spread(rows["doc"][heads], heads, len(order))
    return {k: v[~covered] for k, v in rows.items()}, _merged(*(rows[k][covered] for k in ("doc", "tag", "start", "stop")))


def _dealt(rows: dict[str, np.ndarray], tasks: int, by: str) -> Iterator[pa.RecordBatch]:
    """A block of rows for each task, and the spans that this batch has settled."""
    if not len(rows["home"]):
        return
    rows, sure = _settled(rows)
    part = (rows[by] % np.uint64(tasks)).astype(np.int32)
    order = np.argsort(part, kind="stable")
    edges = np.searchsorted(part[order], np.arange(tasks + 1))
    parts = [p for p in range(tasks) if edges[p] < edges[p + 1]]
    blocks = [_pack({f: rows[f][order[edges[p] : edges[p + 1]]] for f, _ in FIELDS}) for p in parts]
    found = np.stack([x.astype(np.int64) for x in sure]).tobytes()
    to = int(rows["home"][0] % np.uint64(tasks)) if len(rows["home"]) else 0
    yield pa.RecordBatch.from_arrays(
        [pa.array([*parts, to], pa.int32()), pa.array([*blocks, None], pa.binary()), pa.array([*[None] * len(parts), found], pa.binary())], ["part", "block", "sure"]
    )


def _name_runs(length: int, tasks: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, bounds = _text(batch, "text")
            doc, tag = (batch.column(c).to_numpy() for c in ("doc", "tag"))
            for i, j in _parts(bounds, BATCH):
                found = []
                for s in range(bounds[i], bounds[j] - length + 1, SLICE):
                    piece = data[s : min(s + SLICE + length - 1, bounds[j])]
                    a, b = np.searchsorted(bounds, [s, s + len(piece) - 1], "right")
                    ends = np.repeat(bounds[a : b + 1], np.diff(np.clip(bounds[a - 1 : b + 1], s, s + len(piece))))
                    found.append(_runs(piece, ends, s, length))
                if found:
                    start, last, home, name = (np.concatenate(x) for x in zip(*found, strict=True))
                    row = np.searchsorted(bounds, start, "right") - 1
                    yield from _dealt({"home": home, "name": name, "doc": doc[row], "tag": tag[row], "start": start - bounds[row], "stop": last - bounds[row] + length}, tasks, "home")

    return run


def _name_windows(length: int, tasks: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, bounds = _text(batch, "text")
            doc, tag = (batch.column(c).to_numpy() for c in ("doc", "tag"))
            lists = batch.column("runs")
            each = lists.flatten()
            start, stop, home, state = (each.field(k).to_numpy() for k in range(4))
            many = np.append(0, np.cumsum(lists.value_lengths().to_numpy()))
            for i, j in _parts(bounds, BATCH):
                of = slice(many[i], many[j])
                count = stop[of] - start[of] - length + 1
                row = np.repeat(np.repeat(np.arange(i, j), np.diff(many[i : j + 1])), count)
                at = np.repeat(start[of] - np.cumsum(count) + count, count) + np.arange(count.sum())
                order = np.argsort(at + bounds[row], kind="stable")
                row, at = row[order], at[order]
                place = at + bounds[row]
                name = np.empty(len(at), np.uint64)
                for s in range(bounds[i], bounds[j], SLICE):
                    a, b = np.searchsorted(place, [s, s + SLICE])
                    if a < b:
                        name[a:b] = Names(data[s : min(s + SLICE + length - 1, bounds[j])], length).of(length, place[a:b] - s)
                near = np.repeat(np.where(state[of] == CLOSE, home[of], 0).view(np.uint64), count)[order]
                yield from _dealt({"home": name, "name": np.zeros(len(at), np.uint64), "doc": doc[row], "tag": tag[row], "start": at, "stop": at + length, "task": np.where(near > 0, near, name)}, tasks, "task")

    return run


def _compare(runs: bool):
    """Spans that an earlier document has too and, for runs, those that are to be compared by window."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        blocks = []
        for batch in batches:
            for block, sure in zip(batch.column("block").to_pylist(), batch.column("sure").to_pylist(), strict=True):
                if block is not None:
                    blocks.append(_unpack(block))
                elif sure:
                    yield _spans(list(np.frombuffer(sure, np.int64).reshape(4, -1)))
        if not blocks:
            return
        rows = {f: np.concatenate([b[f] for b in blocks]) for f, _ in FIELDS}
        blocks.clear()
        order = np.lexsort((rows["doc"], rows["name"], rows["home"]))
        rows = {k: v[order] for k, v in rows.items()}
        total, doc = len(order), rows["doc"]
        same = _group_starts(rows["home"], rows["name"])
        first = _spread(doc[same], same, total)
        covered = doc > first
        yield _spans(_merged(*(rows[k][covered] for k in ("doc", "tag", "start", "stop"))))
        if runs:
            near = _group_starts(rows["home"])
            kinds = np.add.reduceat(np.isin(np.arange(total), same).astype(np.int64), near)
            several = (kinds > 1) & (np.minimum.reduceat(doc, near) < np.maximum.reduceat(doc, near))
            left = _spread(several, near, total) & ~covered
            state = np.where(_spread(kinds, near, total) > TOGETHER, SPREAD, CLOSE).astype(np.int32)
            yield _spans([rows[k][left] for k in ("doc", "tag", "start", "stop")], rows["home"][left], state[left])

    return run


def _cut(text: str, spans: str, schema: pa.Schema | None = None):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, bounds = _text(batch, text)
            lists = batch.column(spans)
            each = lists.flatten()
            many = np.append(0, np.cumsum(lists.value_lengths().fill_null(0).to_numpy()))
            start, stop = each.field(0).to_numpy(), each.field(1).to_numpy()
            kept, sizes, removed, found = [], [], [], []
            for i, j in _parts(bounds, 1 << 20):
                base = np.repeat(bounds[i:j], np.diff(many[i : j + 1])) - bounds[i]
                change = np.zeros(bounds[j] - bounds[i] + 1, np.int32)
                np.add.at(change, start[many[i] : many[j]] + base, 1)
                np.add.at(change, stop[many[i] : many[j]] + base, -1)
                gone = np.cumsum(change[:-1]) > 0
                heads = gone.copy()
                inner = bounds[i:j][np.diff(bounds[i : j + 1]) > 0] - bounds[i]
                heads[1:] &= ~gone[:-1]
                heads[inner] = gone[inner]
                total = lambda x: np.diff(np.append(0, np.cumsum(x))[bounds[i : j + 1] - bounds[i]])
                removed.append(total(gone))
                found.append(total(heads))
                sizes.append(np.diff(bounds[i : j + 1]) - removed[-1])
                kept.append(data[bounds[i] : bounds[j]][~gone].tobytes())
            rest = np.append(0, np.cumsum(np.concatenate(sizes or [np.empty(0, np.int64)]))).astype(np.int32)
            out = [c for n, c in zip(batch.schema.names, batch.columns, strict=True) if n != spans]
            names = [n for n in batch.schema.names if n != spans]
            out += [pa.Array.from_buffers(pa.binary(), batch.num_rows, [None, pa.py_buffer(rest.tobytes()), pa.py_buffer(b"".join(kept))])]
            out += [pa.array(np.concatenate(x or [[]]), pa.int64()) for x in (removed, found)]
            yield pa.RecordBatch.from_arrays(out, [*names, "kept", "n_removed", "n_spans"])

    return run


def cut_repeats(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", length: int = 50) -> DataFrame:
    """Cut every byte that lies in a string of ``length`` bytes which also starts in a document with
    a smaller id.

    Returns the rows of ``docs`` with ``kept`` (binary, what is left), ``n_removed`` (bytes) and
    ``n_spans`` (maximal removed stretches); columns of ``docs`` with these names are replaced.
    A null text counts as empty. A null id comes before all others. Rows with equal ids do not
    cut each other, and equal rows are cut alike. Texts shorter than ``length`` stay whole. An
    empty table gives an empty result.
    """
    docs = docs.drop("kept", "n_removed", "n_spans")
    tasks = task_count(docs, text, TASK_BYTES)
    doc = F.coalesce(column(doc_id).cast("long"), F.lit(NO_ID))
    whole = F.coalesce(column(text), F.lit(""))
    plain = docs.select(doc.alias("doc"), F.hash(whole).alias("tag"), whole.alias("text"))

    def compared(named: DataFrame, runs: bool) -> DataFrame:
        return named.repartitionById(tasks, F.col("part")).mapInArrow(_compare(runs), SPAN)

    block = "part int, block binary, sure binary"
    first = staged(compared(plain.mapInArrow(_name_runs(length, tasks), block), True), "repeated-runs")
    unsure = first.where(F.col("state") != SURE).groupBy("doc", "tag").agg(F.collect_list(F.struct("start", "stop", "home", "state")).alias("runs"))
    second = staged(compared(plain.join(unsure, ["doc", "tag"]).mapInArrow(_name_windows(length, tasks), block), False), "repeated-windows")

    key, tag, spans = (free_name(docs.columns, x) for x in ("doc", "tag", "spans"))
    found = first.where(F.col("state") == SURE).unionAll(second).groupBy(F.col("doc").alias(key), F.col("tag").alias(tag)).agg(F.collect_list(F.struct("start", "stop")).alias(spans))
    rows = docs.withColumns({key: doc, tag: F.hash(whole), text: whole}).join(found, [key, tag], "left").drop(key, tag)
    schema = StructType([f for f in rows.schema if f.name != spans] + [StructField("kept", BinaryType()), StructField("n_removed", LongType()), StructField("n_spans", LongType())])
    return rows.mapInArrow(_cut(text, spans), schema)

"""SimHash fingerprints and their near-duplicates, found with Gray-ordered hierarchical indexes.

Fingerprints that differ in at most ``d`` bits agree on some choice of blocks when 64 bits are cut
into ``d + 3`` blocks and three blocks are chosen. Each choice sends a fingerprint to one bucket. In a bucket,
fingerprints are sorted by their Gray rank, which puts those with shared bits side by side. A tree
over that order keeps, at each node, the bits that all fingerprints below share and its parent does
not hold already. A search adds up the differences from the top, and drops a whole group as soon
as they exceed ``d``.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from touchline.llm.common import column, free_name, staged
from touchline.llm.components import connected_components

BITS = 64
#: Children of a node in the index.
FAN = 8
#: Searches that go down the index together.
TOGETHER = 1 << 12


def fingerprint(text: str | None, words: int, seed: int = 42) -> int:
    """The SimHash of a text's runs of ``words`` words, each counted as often as it occurs."""
    tokens = (text or "").encode().lower().split()
    if not tokens:
        return 0
    line = b" ".join(tokens)
    stops = np.cumsum([len(t) + 1 for t in tokens]) - 1
    runs = max(1, len(tokens) - words + 1)
    starts = np.append(0, stops[: runs - 1] + 1).tolist()
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(line[a:b], seed) for a, b in zip(starts, stops[-runs:].tolist(), strict=True)], np.uint64)
    ones = np.zeros(BITS, np.int64)
    for k in range(0, runs, 4096):
        ones += np.unpackbits(hashes[k : k + 4096].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > runs, bitorder="little").view(np.uint64)[0])


def with_fingerprints(docs: DataFrame, text: str = "text", words: int = 3) -> DataFrame:
    """Add ``fingerprint`` (long, the 64 bits) to the rows of ``docs``; a column of that name is replaced."""
    docs = docs.drop("fingerprint")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = np.array([fingerprint(t.as_py(), words) for t in batch.column(text)], np.uint64)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(values.view(np.int64))], [*batch.schema.names, "fingerprint"])

    return docs.mapInArrow(run, StructType([*docs.schema, StructField("fingerprint", LongType())]))


def gray_rank(values: np.ndarray) -> np.ndarray:
    """The place of each value in the order in which neighbours differ in one bit."""
    rank = values.copy()
    for shift in (1, 2, 4, 8, 16, 32):
        rank ^= rank >> np.uint64(shift)
    return rank


def close_pairs(values: np.ndarray, distance: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs of distinct values (larger, smaller) that differ in at most ``distance`` bits."""
    values = values[np.argsort(gray_rank(values))]
    levels = [(values, np.full(len(values), ~np.uint64(0)))]
    while len(levels[-1][0]) > FAN:
        held, mask = levels[-1]
        heads = np.arange(0, len(held), FAN)
        differ = np.bitwise_or.reduceat(held ^ np.repeat(held[heads], FAN)[: len(held)], heads)
        levels.append((held[heads], np.bitwise_and.reduceat(mask, heads) & ~differ))
    for first in range(0, len(values), TOGETHER):
        query = np.arange(first, min(first + TOGETHER, len(values)))
        top = len(levels[-1][0])
        query, node = np.repeat(query, top), np.tile(np.arange(top), len(query))
        apart, above = np.zeros(len(query), np.int64), np.zeros(len(query), np.uint64)
        for depth in range(len(levels) - 1, -1, -1):
            held, mask = levels[depth]
            apart = apart + np.bitwise_count((values[query] ^ held[node]) & mask[node] & ~above)
            near = apart <= distance
            query, node, apart, above = query[near], node[near], apart[near], mask[node[near]]
            if depth:
                below = len(levels[depth - 1][0])
                node = (node[:, None] * FAN + np.arange(FAN)).ravel()
                query, apart, above = (np.repeat(x, FAN) for x in (query, apart, above))
                real = node < below
                query, node, apart, above = query[real], node[real], apart[real], above[real]
        once = values[query] > values[node]
        yield values[query[once]], values[node[once]]


def _blocks(distance: int) -> tuple[list[np.uint64], list[tuple[int, ...]]]:
    """Masks of the blocks, and the choices of three of them that close fingerprints can agree on."""
    edges = np.linspace(0, BITS, distance + 4).astype(int)
    masks = [np.uint64(((1 << int(b)) - 1) ^ ((1 << int(a)) - 1)) for a, b in zip(edges[:-1], edges[1:], strict=True)]
    return masks, list(combinations(range(len(masks)), 3))


def fingerprint_links(fingerprints: DataFrame, distance: int = 2) -> DataFrame:
    """Pairs ``a``, ``b`` of distinct values in the column ``fingerprint`` that differ in at most
    ``distance`` bits, each once."""
    masks, choices = _blocks(distance)
    signed = lambda mask: int(np.uint64(mask).view(np.int64))
    whole = [np.bitwise_or.reduce([masks[i] for i in c]) for c in choices]
    keys = F.array(*[F.struct(F.lit(k).alias("choice"), F.col("fingerprint").bitwiseAND(F.lit(signed(m))).alias("shared")) for k, m in enumerate(whole)])
    rows = fingerprints.select("fingerprint", F.inline(keys))

    def found(keep: list[np.ndarray]) -> Iterator[pa.RecordBatch]:
        choice, shared, value = keep
        new = np.append(True, (choice[1:] != choice[:-1]) | (shared[1:] != shared[:-1]))
        heads = np.flatnonzero(new)
        stops = np.append(heads[1:], len(choice))
        several = np.flatnonzero(stops - heads > 1)
        left, right = [np.empty(0, np.uint64)], [np.empty(0, np.uint64)]
        for g in several:
            for a, b in close_pairs(value[heads[g] : stops[g]].view(np.uint64), distance):
                # Of all choices that a pair agrees on, the first one reports it.
                agree = np.stack([((a ^ b) & m) == 0 for m in whole])
                own = agree.argmax(axis=0) == choice[heads[g]]
                left.append(a[own])
                right.append(b[own])
        a, b = np.concatenate(left).view(np.int64), np.concatenate(right).view(np.int64)
        yield pa.RecordBatch.from_arrays([pa.array(np.maximum(a, b)), pa.array(np.minimum(a, b))], ["a", "b"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept = None
        for batch in batches:
            rows = [batch.column(c).to_numpy() for c in ("choice", "shared", "fingerprint")]
            kept = rows if kept is None else [np.concatenate(x) for x in zip(kept, rows, strict=True)]
            # The last bucket may go on in the next batch.
            last = np.flatnonzero((kept[0] != kept[0][-1]) | (kept[1] != kept[1][-1]))
            if len(last):
                yield from found([x[: last[-1] + 1] for x in kept])
                kept = [x[last[-1] + 1 :] for x in kept]
        if kept is not None and len(kept[0]):
            yield from found(kept)

    return rows.repartition("choice", "shared").sortWithinPartitions("choice", "shared").mapInArrow(run, "a long, b long")


def _groups(marked: DataFrame, row: str, doc_id: str, distance: int) -> DataFrame:
    """``fingerprint``, with the smallest id in its group and the row that stands for the group."""
    order = F.struct(column(doc_id).isNull().alias("none"), column(doc_id).alias("id"), column(row).alias("row"))
    values = staged(marked.groupBy("fingerprint").agg(F.min(order).alias("least")), "fingerprint-values")
    parts = connected_components(fingerprint_links(values, distance))
    own = values.join(parts, F.col("fingerprint") == F.col("node"), "left").select("fingerprint", "least", F.coalesce("component", "fingerprint").alias("component"))
    heads = own.groupBy("component").agg(F.min("least").alias("least"))
    return own.drop("least").join(heads, "component").select("fingerprint", F.col("least.id").alias("component_id"), F.col("least.row").alias("first_row"))


def near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", words: int = 3, distance: int = 2) -> DataFrame:
    """Group documents whose fingerprints are linked by steps of at most ``distance`` bits.

    Returns the rows of ``docs`` without their text, with ``fingerprint`` (long) and ``component_id``
    (the smallest id in the group); columns of ``docs`` with these names are replaced. Texts without
    words, null ones too, have fingerprint 0 and are linked like any other. A null id counts only
    where a group has no other. An empty table gives an empty result.
    """
    docs = docs.drop("fingerprint", "component_id")
    marked = staged(with_fingerprints(docs, text, words).drop(text), "fingerprints")
    least = free_name(docs.columns, "first_row")
    groups = _groups(marked.withColumn(free_name(docs.columns, "row"), F.lit(0)), free_name(docs.columns, "row"), doc_id, distance)
    return marked.join(groups.withColumnRenamed("first_row", least), "fingerprint").drop(least)


def one_of_each(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", words: int = 3, distance: int = 2) -> DataFrame:
    """The rows of ``docs`` that stand for their groups of near-duplicates: one with the smallest id each."""
    row = free_name(docs.columns, "row")
    marked = staged(with_fingerprints(docs, text, words).withColumn(row, F.monotonically_increasing_id()), "fingerprints")
    first = _groups(marked, row, doc_id, distance).select(F.col("first_row").alias(row)).distinct()
    # Texts are shuffled by row, so that no group of copies meets in one task.
    return marked.join(first, row, "left_semi").select(*map(column, docs.columns))

"""Packing token sequences with best-fit decreasing.

Pieces are placed from the longest to the shortest, each in the fullest sequence that still has
room. A segment tree over the remaining capacities finds that sequence in logarithmic time. Spark
deals the pieces out evenly into groups that are packed side by side; a group is large enough that
what its last sequences waste is negligible.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, IntegerType, LongType, StructField, StructType

from touchline.llm.common import column, free_name
from touchline.llm.tokens import encoder

#: Pieces that are packed together.
GROUP = 1 << 17


def best_fit(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Sequence and offset of each length, all between 1 and ``capacity``."""
    width = 1 << capacity.bit_length()
    # Node k is above nodes 2k and 2k + 1; leaf ``width + c`` counts the sequences with room for c more.
    tree = [0] * (2 * width)
    room: list[list[int]] = [[] for _ in range(capacity + 1)]
    sequence, offset, used = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64), 0
    order = np.argsort(-lengths, kind="stable")
    for i, need in zip(order.tolist(), lengths[order].tolist(), strict=True):
        node = width + need
        while node and not tree[node]:
            # Above a run of right children lies a left one; its sibling holds the next larger capacities.
            while node & 1:
                node >>= 1
            node += node > 0
        if node:
            while node < width:
                node = 2 * node if tree[2 * node] else 2 * node + 1
            left = node - width
            own = room[left].pop()
            while node:
                tree[node] -= 1
                node >>= 1
        else:
            left, own, used = capacity, used, used + 1
        sequence[i], offset[i] = own, capacity - left
        left -= need
        if left:
            room[left].append(own)
            node = width + left
            while node:
                tree[node] += 1
                node >>= 1
    return sequence, offset


def encoded_pieces(docs: DataFrame, tokenizer: str, doc_id: str = "doc_id", text: str = "text", capacity: int = 2048, end_id: int = 0) -> DataFrame:
    """Each document's token ids and an end id, cut only where they exceed ``capacity``.

    ``tokenizer`` is the content of a tokenizer's JSON file. Returns ``doc_id``, ``piece`` (from 0),
    ``start`` (ids of the document before the piece), ``length`` and ``ids`` (binary, little-endian
    unsigned 32-bit). All pieces but the first of a cut document are full. A null text counts as
    empty and gives its end id; repeated rows give repeated pieces.
    """
    encode = encoder(tokenizer)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(0, batch.num_rows, 1000):
                part = batch.slice(k, 1000)
                ids, bounds = encode([t or "" for t in part.column(1).to_pylist()])
                rows = []
                for doc, a, b in zip(part.column(0).to_pylist(), bounds, bounds[1:], strict=False):
                    own = np.append(ids[a:b], np.uint32(end_id))
                    cuts = range(len(own) % capacity or capacity, len(own) + 1, capacity)
                    rows += [(doc, n, max(0, stop - capacity), own[max(0, stop - capacity) : stop]) for n, stop in enumerate(cuts)]
                names = ["doc_id", "piece", "start", "length", "ids"]
                doc, piece, start, own = zip(*rows, strict=True) if rows else [()] * 4
                arrays = [pa.array(doc, pa.int64()), pa.array(piece, pa.int32()), pa.array(start, pa.int64()), pa.array(list(map(len, own)), pa.int64())]
                yield pa.RecordBatch.from_arrays([*arrays, pa.array([x.astype("<u4").tobytes() for x in own], pa.binary())], names)

    schema = StructType([StructField("doc_id", LongType()), StructField("piece", IntegerType()), StructField("start", LongType()), StructField("length", LongType()), StructField("ids", BinaryType())])
    return docs.select(column(doc_id).cast("long"), column(text)).mapInArrow(run, schema)


def pack(pieces: DataFrame, length: str = "length", capacity: int = 2048) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces of at most ``capacity`` tokens.

    ``pieces`` must be a table or cheap to compute, for it is counted first. The numbers of sequences
    have gaps; offsets have none. Columns of ``pieces`` with these names are replaced, and an empty
    table gives an empty result.
    """
    pieces = pieces.drop("sequence_id", "offset")
    groups = -(-pieces.count() // GROUP) or 1
    group = free_name(pieces.columns, "group")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(batches)
        if not table.num_rows:
            return
        sequence, offset = best_fit(table.column(length).to_numpy(), capacity)
        own = table.column(group).to_numpy().astype(np.int64)
        table = table.drop_columns([group]).append_column("sequence_id", pa.array((own << 40) + sequence)).append_column("offset", pa.array(offset))
        yield from table.to_batches(max_chunksize=10_000)

    schema = StructType([*pieces.schema, StructField("sequence_id", LongType()), StructField("offset", LongType())])
    dealt = pieces.withColumn(group, F.pmod(F.xxhash64(*map(column, pieces.columns)), F.lit(groups)).cast("int"))
    return dealt.repartitionById(groups, F.col(group)).mapInArrow(_whole(run), schema)


def _whole(run):
    """``mapInArrow`` gives no batches for an empty partition, which pyarrow can't make a table of."""

    def guarded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = next(batches, None)
        if first is not None:
            yield from run(iter([first, *batches]))

    return guarded

"""Token ids in compressed files that give out single documents.

A file holds one independent zstandard frame for each document, a skippable frame with the file's
place and the documents' ids, and at its end a seek table in the public seekable format: sizes and
a checksum for every frame. A reader finds a document in the tables and decompresses its frame
alone.
"""

from __future__ import annotations

import struct
from collections.abc import Collection, Iterator

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from touchline.llm.common import NO_ID, column
from touchline.llm.tokens import encoder

#: A file ends once its ids take so many bytes.
FILE_BYTES = 1 << 25
#: Skippable frames: the documents' ids, and the seek table.
_INDEX, _SEEK = 0x184D2A50, 0x184D2A5E
#: The last bytes of every seekable file.
_END = 0x8F92EAB1.to_bytes(4, "little")


def file_content(place: int, docs: list[int], ids: list[np.ndarray]) -> bytes:
    """One file without its last four bytes, which are the same in all files."""
    press = zstandard.ZstdCompressor(level=1)
    raw = [x.astype("<u4").tobytes() for x in ids]
    frames = [press.compress(x) for x in raw]
    index = struct.pack("<q", place) + np.array(docs, "<i8").tobytes()
    table = b"".join(struct.pack("<III", len(f), len(x), xxhash.xxh64_intdigest(x) & 0xFFFFFFFF) for f, x in zip(frames, raw, strict=True))
    table += struct.pack("<IB", len(frames), 0x80)
    return b"".join([*frames, struct.pack("<II", _INDEX, len(index)), index, struct.pack("<II", _SEEK, len(table) + len(_END)), table])


def read_file(content: bytes, wanted: Collection[int] | None = None) -> tuple[int, list[tuple[int, int, np.ndarray]]]:
    """A file's place, and number of ids before it in the file, id and token ids of each document, or
    of the ``wanted`` ones alone."""
    if content[-4:] != _END:
        raise ValueError("the file has no seek table at its end")
    count = struct.unpack("<I", content[-9:-5])[0]
    sizes = np.frombuffer(content, "<u4", 3 * count, len(content) - 9 - 12 * count).reshape(count, 3).astype(np.int64)
    starts = np.append(0, np.cumsum(sizes[:, 0]))
    place = struct.unpack_from("<q", content, starts[-1] + 8)[0]
    docs = np.frombuffer(content, "<i8", count, starts[-1] + 16).tolist()
    before = np.append(0, np.cumsum(sizes[:, 1] // 4)).tolist()
    out, press = [], zstandard.ZstdDecompressor()
    for k, doc in enumerate(docs):
        if wanted is None or doc in wanted:
            raw = press.decompress(content[starts[k] : starts[k + 1]])
            if xxhash.xxh64_intdigest(raw) & 0xFFFFFFFF != sizes[k, 2]:
                raise ValueError(f"checksum of document {doc} does not match")
            out.append((before[k], doc, np.frombuffer(raw, "<u4")))
    return place, out


def write_token_files(docs: DataFrame, tokenizer: str, path: str, doc_id: str = "doc_id", text: str = "text", end_id: int = 2) -> None:
    """Write the ids of all texts, each followed by ``end_id``, in ascending order of ``doc_id``.

    ``tokenizer`` is the content of a tokenizer's JSON file. A null text counts as empty, a null id
    comes first, and repeated rows are written repeatedly.
    """
    encode = encoder(tokenizer)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        docs, ids, size, place = [], [], 0, None

        def content() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array([file_content(place, docs, ids)], pa.binary())], ["content"])

        for batch in batches:
            place = batch.column("part")[0].as_py() << 32 if place is None else place
            for k in range(0, batch.num_rows, 1000):
                part = batch.slice(k, 1000)
                found, bounds = encode([t or "" for t in part.column("text").to_pylist()])
                for doc, a, b in zip(part.column("doc").to_pylist(), bounds, bounds[1:], strict=False):
                    docs.append(doc)
                    ids.append(np.append(found[a:b], np.uint32(end_id)))
                    size += 4 * len(ids[-1])
                    if size >= FILE_BYTES:
                        yield content()
                        docs, ids, size, place = [], [], 0, place + 1
        if docs:
            yield content()

    rows = docs.select(F.coalesce(column(doc_id).cast("long"), F.lit(NO_ID)).alias("doc"), column(text).alias("text"))
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ordered = rows.repartitionByRange(parts, "doc").sortWithinPartitions("doc").withColumn("part", F.spark_partition_id())
    # The text sink writes bytes as they are. Its line separator is the end that all files share.
    sink = ordered.mapInArrow(run, "content binary").select(F.col("content").cast("string")).write
    sink.option("maxRecordsPerFile", 1).option("encoding", "ISO-8859-1").option("lineSep", _END.decode("ISO-8859-1")).text(path)


def read_token_files(spark: SparkSession, path: str, wanted: Collection[int] | None = None) -> DataFrame:
    """``place`` of the file, ``before`` (ids before it in the file), ``doc_id`` and ``ids`` (binary,
    little-endian unsigned 32-bit) of all documents in a folder, or of the ``wanted`` ones alone."""
    chosen = None if wanted is None else set(wanted)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch.column("content"):
                place, rows = read_file(content.as_py(), chosen)
                for k in range(0, len(rows), 1000):
                    before, docs, ids = zip(*rows[k : k + 1000], strict=True)
                    docs = [None if d == NO_ID else d for d in docs]
                    arrays = [pa.array([place] * len(docs), pa.int64()), pa.array(before, pa.int64()), pa.array(docs, pa.int64()), pa.array([x.tobytes() for x in ids], pa.binary())]
                    yield pa.RecordBatch.from_arrays(arrays, ["place", "before", "doc_id", "ids"])

    files = spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(path).select("content")
    return files.mapInArrow(run, "place long, before long, doc_id long, ids binary")


def with_starts(rows: DataFrame) -> DataFrame:
    """Replace ``place`` and ``before`` by ``start``, the ids before a document in all files.

    ``rows`` needs ``n_tokens`` and must hold every document; it is read twice.
    """
    files = rows.groupBy("place").agg(F.sum("n_tokens").alias("total"))
    earlier = Window.orderBy("place").rowsBetween(Window.unboundedPreceding, -1)
    files = files.select("place", F.coalesce(F.sum("total").over(earlier), F.lit(0)).alias("first"))
    return rows.join(files, "place").withColumn("start", F.col("first") + F.col("before")).drop("place", "before", "first")

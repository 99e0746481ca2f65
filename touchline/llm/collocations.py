"""Collocations (phrases whose words stand together more often than apart) from a weighted de Bruijn graph.

Texts fall into pieces at punctuation. Every word position contributes one edge, the longest phrase
that starts there: four words, or fewer where the piece ends. The nodes are the shorter phrases that
edges begin with. Only edges are counted in the texts; what flows through a node is the sum of its
edges, plus the pieces that end in it, and that is how often the shorter phrase occurs. A node that is always left
by the same edge lies on an unary path and is represented by the longer phrase.

Pairs of neighbours that are too rare to be part of any wanted phrase cut a piece in two beforehand,
which changes no wanted count and keeps most of the graph from being built.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from touchline.llm.common import column, staged

#: Words in the longest phrases.
LONGEST = 4
#: Binary logarithm of the bits in the table of frequent pairs, which is sent to every task (16 MB).
TABLE_BITS = 27
#: Words that a task counts together.
TOGETHER = 1 << 18

#: Stands for the end of a piece; no UTF-8 text holds this byte.
_END = b"\xff"
_PLAIN = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ\t.,;:!?\n\x0b\x0c\r", b"abcdefghijklmnopqrstuvwxyz " + _END * 10)


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(29))


def _slices(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[list[bytes], np.ndarray, np.ndarray, list[str]]]:
    """Words of many texts with ``_END`` after each piece, their hashes, each one's language as an index, and the languages."""
    words: list[bytes] = []
    spans: list[tuple[int, int]] = []
    langs: dict[str, int] = {}

    def out():
        hashes = np.fromiter(map(xxh64_intdigest, words), np.uint64, len(words))
        return words, hashes, np.repeat(*np.array(spans, np.int64).reshape(-1, 2).T), list(langs)

    for batch in batches:
        for lang, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
            if own := text.as_buffer().to_pybytes().translate(_PLAIN).replace(_END, b" \xff ").split():
                words += own
                words.append(_END)
                spans.append((langs.setdefault(lang, len(langs)), len(own) + 1))
            if len(words) >= TOGETHER:
                yield out()
                words, spans, langs = [], [], {}
    if words:
        yield out()


def _pairs(hashes: np.ndarray, lang: np.ndarray, langs: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """A hash of each word with the next one and the language, and whether both are words of one piece."""
    of_lang = np.array([xxh64_intdigest(x) for x in langs], np.uint64)[lang]
    inner = hashes != np.uint64(xxh64_intdigest(_END))
    pairs = _mix(_mix(hashes + of_lang) + np.append(hashes[1:], np.uint64(0)))
    return pairs, inner & np.append(inner[1:], False)


def _frequent_pairs(rows: DataFrame, least: int) -> np.ndarray:
    """A table of bits that is set for all pairs found ``least`` times, and for few others.

    Its size is fixed. A corpus with more frequent pairs than it can tell apart gets a larger graph
    and the same phrases.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, hashes, lang, langs in _slices(batches):
            pairs, joined = _pairs(hashes, lang, langs)
            found, n = np.unique(pairs[joined], return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(found.view(np.int64)), pa.array(n)], ["pair", "n"])

    pairs = rows.mapInArrow(count, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n")).where(F.col("n") >= least)
    bit = F.shiftrightunsigned("pair", 64 - TABLE_BITS)
    bits = F.bit_or(F.expr("shiftleft(1L, cast(bit & 63 as int))"))
    cells = pairs.select(bit.alias("bit")).groupBy(F.shiftright("bit", 6).alias("cell")).agg(bits.alias("bits"))
    cells = staged(cells, "frequent-pairs").toArrow()
    table = np.zeros(1 << (TABLE_BITS - 6), np.int64)
    table[cells.column("cell").to_numpy()] = cells.column("bits").to_numpy()
    return table.view(np.uint64)


def phrase_edges(docs: DataFrame, least: int, text: str = "text", lang: str = "lang") -> DataFrame:
    """The graph's edges: ``lang``, ``phrase`` (one to four words joined by spaces) and ``n``, how many
    word positions begin with it before the piece ends or a pair follows that is found under ``least`` times."""
    rows = docs.select(F.coalesce(column(lang).cast("string"), F.lit("und")).alias("lang"), F.coalesce(column(text), F.lit("")).alias("text"))
    table = _frequent_pairs(rows, least)

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for words, hashes, lang, langs in _slices(batches):
            pairs, joined = _pairs(hashes, lang, langs)
            bit = pairs >> np.uint64(64 - TABLE_BITS)
            joined &= ((table[bit >> np.uint64(6)] >> (bit & np.uint64(63))) & np.uint64(1)).astype(bool)
            size, going, key = np.ones(len(words), np.int64), joined.copy(), _mix(hashes + lang.astype(np.uint64))
            for k in range(1, LONGEST):
                at = np.flatnonzero(going)
                key[at] = _mix(key[at] + hashes[at + k])
                size[at] += 1
                going[at] = joined[np.minimum(at + k, len(words) - 1)]
            real = np.flatnonzero(hashes != np.uint64(xxh64_intdigest(_END)))
            _, first, n = np.unique(key[real], return_index=True, return_counts=True)
            first = real[first]
            phrases = [b" ".join(words[i:j]) for i, j in zip(first.tolist(), (first + size[first]).tolist(), strict=True)]
            columns = [pa.DictionaryArray.from_arrays(lang[first], pa.array(langs, pa.string())).dictionary_decode(), pa.array(phrases, pa.binary()).cast(pa.string()), pa.array(n)]
            for k in range(0, len(first), 50_000):
                yield pa.RecordBatch.from_arrays([c.slice(k, 50_000) for c in columns], ["lang", "phrase", "n"])

    return rows.mapInArrow(find, "lang string, phrase string, n long").groupBy("lang", "phrase").agg(F.sum("n").alias("n"))


def _part(words: str | Column, start: int | Column, size: int | Column) -> Column:
    return F.array_join(F.slice(words, start, size), " ")


def phrase_counts(edges: DataFrame, least: int) -> DataFrame:
    """How often each phrase of up to four words occurs, if ``least`` times or more, from the edges alone.

    ``passed`` is true for a phrase that every occurrence continues with the same word.
    """
    edges = edges.withColumn("size", F.size(F.split("phrase", " ")))
    # Where an edge goes on from a node shows in the hash of the phrase that is one word longer.
    begins = F.expr(f"""transform(sequence(1, least(size, {LONGEST - 1})), k -> struct(
        substring_index(phrase, ' ', k) as node, k as k, if(k < size, xxhash64(substring_index(phrase, ' ', k + 1)), null) as next))""")
    nodes = edges.select("lang", "n", F.inline(begins))
    flow = nodes.groupBy("lang", "node", "k").agg(F.sum("n").alias("n"), F.min("next").alias("low"), F.max("next").alias("high"), F.count_if(F.col("next").isNull()).alias("ends"))
    flow = flow.where(F.col("n") >= least).select("lang", F.col("node").alias("phrase"), F.col("k").alias("size"), "n", ((F.col("ends") == 0) & (F.col("low") == F.col("high"))).alias("passed"))
    return flow.unionAll(edges.where((F.col("size") == LONGEST) & (F.col("n") >= least)).select("lang", "phrase", "size", "n", F.lit(False).alias("passed")))


def collocations(docs: DataFrame, least: int = 30, top: int = 2000, share: int = 80, text: str = "text", lang: str = "lang") -> DataFrame:
    """The ``top`` phrases of two to four words in each language, best first.

    Letters A to Z are lower-cased. Texts are split at ``. , ; : ! ?`` and line breaks; words are
    separated by spaces and tabs. A phrase found ``a`` times, at least ``least``, is cut in two where that gives the lowest
    score 2,000,000 a / (l + r), rounded down, with the counts ``l`` and ``r`` of its two parts.
    Phrases inside a longer one that is found at least ``share`` percent as often are left out.
    Ranks go by score, then count, then the phrase in byte order.

    Returns ``lang``, ``rank``, ``phrase``, ``a``, ``l``, ``r``, ``n`` (all words of the language) and
    ``score``. A null text is empty, a null language counts as ``und``, repeated rows count each time,
    and a table without frequent phrases gives an empty result.
    """
    edges = staged(phrase_edges(docs, least, text, lang), "phrase-edges")
    counts = staged(phrase_counts(edges, least), "phrase-counts")
    # What a phrase on an unary path would say, the longer phrase says as well.
    wanted = counts.where("size > 1 and not passed").select("lang", "phrase", "size", F.col("n").alias("a")).withColumn("words", F.split("phrase", " "))
    inner = F.expr("flatten(transform(sequence(2, size - 1), k -> transform(sequence(1, size - k + 1), i -> array_join(slice(words, i, k), ' '))))")
    longer = wanted.where("size > 2").select("lang", F.explode(inner).alias("phrase"), "a").groupBy("lang", "phrase").agg(F.max("a").alias("longer"))
    exact = lambda c: F.col(c).cast("decimal(20,0)")
    wanted = wanted.join(longer, ["lang", "phrase"], "left").where(F.col("longer").isNull() | (100 * exact("longer") < share * exact("a")))
    cuts = F.transform(F.sequence(F.lit(1), F.col("size") - 1), lambda k: F.struct(k.alias("cut"), _part("words", 1, k).alias("left"), _part("words", k + 1, F.col("size")).alias("right")))
    parts = wanted.select("lang", "phrase", "a", F.inline(cuts))
    for side, name in (("left", "l"), ("right", "r")):
        parts = parts.join(counts.select("lang", F.col("phrase").alias(side), F.col("n").alias(name)), ["lang", side])
    parts = parts.withColumn("score", F.expr("(cast(a as decimal(20,0)) * 2000000) div (cast(l as decimal(20,0)) + cast(r as decimal(20,0)))"))
    scored = parts.groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "cut", "l", "r")).alias("at"))
    best = Window.partitionBy("lang").orderBy(F.desc("at.score"), F.desc("a"), "phrase")
    ranked = scored.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= top)
    total = edges.groupBy("lang").agg(F.sum("n").alias("n"))
    return ranked.join(total, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "at.l", "at.r", "n", "at.score")

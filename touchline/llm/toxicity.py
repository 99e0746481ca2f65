"""Toxicity scores from gradient-boosted trees over a few dense features of each text.

The lexicon comes from labelled texts: words and word beginnings that toxic texts use far more often
than others. Features count its words, how many stand near a second-person pronoun, capitals,
exclamation and question marks, and words spelled with digits or marks inside. Two models each learn
from half of the labelled texts. What each says about the other half calibrates the scores by
isotonic regression, so a score is the share of toxic texts among those like it.
"""

from __future__ import annotations

import math
import re
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, StructField, StructType

from touchline.llm.common import column, staged

#: Labelled texts that are learned from at most: those with the smallest hashes of their ids.
LABELLED_ROWS = 20_000
#: Entries of the lexicon at most: the most significant ones.
LEXICON_SIZE = 2000
#: Times as often that toxic texts use an entry.
TIMES = 8
#: Toxic texts that an entry is found in at least.
TEXTS = 3

#: Second-person pronouns in English, German, French and Spanish.
SECOND_PERSON = frozenset("you your yours yourself u ur du dich dir dein deine ihr euch euer tu te toi ton ta tes vous votre vos tú ti usted ustedes vosotros os".split())
#: Characters that stand for letters in disguised words.
DISGUISES = str.maketrans({"0": "o", "1": "i", "3": "e", "4": "a", "5": "s", "7": "t", "@": "a", "$": "s", "!": "i"})
#: Words between a lexicon word and a pronoun at most.
NEAR = 5

FEATURES = ("lexicon", "weight", "addressed", "second_person", "disguised", "odd_spelling", "capitals", "exclamations", "questions")

_EDGES = re.compile(r"^[\W_]+|[\W_]+$")
_INSIDE = re.compile(r"[\W\d_]+")


def _entries(word: str) -> list[str]:
    """What a lexicon may hold of a word: the word and its beginnings of four to eight letters."""
    return [word, *(word[:k] for k in range(4, min(9, len(word))))]


def learn_lexicon(labelled: DataFrame) -> dict[str, float]:
    """Entries and their weights (how many times as often toxic texts use them, as a logarithm).

    ``labelled`` has ``text`` and a boolean ``toxic``. An entry must be more significant than the
    best of as many entries would be by chance.
    """
    fields = ("entry", "toxic_texts", "clean_texts", "toxic_rate", "clean_rate")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            tally: dict[str, list[float]] = defaultdict(lambda: [0, 0, 0.0, 0.0])
            for text, toxic in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                words = [_EDGES.sub("", w) for w in (text or "").lower().split()]
                own: dict[str, int] = defaultdict(int)
                for word in filter(None, words):
                    for entry in _entries(word):
                        own[entry] += 1
                for entry, n in own.items():
                    tally[entry][not toxic] += 1
                    tally[entry][2 + (not toxic)] += n / len(words)
            columns = [list(tally), *([t[i] for t in tally.values()] for i in range(4))]
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, (pa.string(), pa.int64(), pa.int64(), pa.float64(), pa.float64()), strict=True)], list(fields))

    texts = {r.toxic: r.n for r in labelled.groupBy("toxic").agg(F.count("*").alias("n")).collect()}
    p, n = texts.get(True, 0), texts.get(False, 0)
    if not p or not n:
        return {}
    rows = labelled.select("text", "toxic").mapInArrow(count, "entry string, toxic_texts long, clean_texts long, toxic_rate double, clean_rate double")
    rows = staged(rows.groupBy("entry").agg(*[F.sum(f).alias(f) for f in fields[1:]]).where(F.col("toxic_texts") >= TEXTS), "lexicon-entries")
    chance = math.log(max(1, rows.count()))
    a, b = F.col("toxic_texts"), F.col("clean_texts")
    # Half the likelihood ratio statistic of the table of texts with and without the entry.
    cell = lambda found, share, total: F.when(found > 0, found * F.log(found * (p + n) / (total * share))).otherwise(0.0)
    proof = cell(a, F.lit(p), a + b) + cell(b, F.lit(n), a + b) + cell(p - a, F.lit(p), p + n - a - b) + cell(n - b, F.lit(n), p + n - a - b)
    # A floor under the rates keeps rare words from looking certain.
    weight = F.log((F.col("toxic_rate") / p + 1e-5) / (F.col("clean_rate") / n + 1e-5))
    rows = rows.select("entry", weight.alias("weight"), proof.alias("proof")).where((F.col("weight") > math.log(TIMES)) & (F.col("proof") >= chance))
    return {r.entry: r.weight for r in rows.orderBy(F.desc("proof"), "entry").limit(LEXICON_SIZE).collect()}


def text_features(docs: DataFrame, lexicon: dict[str, float], text: str = "text") -> DataFrame:
    """Each row of ``docs`` as the struct ``row``, and ``features``: an array of ``FEATURES``, each per
    word of the text (all zero for a text without words)."""

    class Words(dict):
        """What each spelling counts for: a weight in the low 8 bits, then one bit for each property."""

        def __missing__(self, word: str) -> int:
            if len(self) > 500_000:
                self.clear()
            bare = _EDGES.sub("", word.lower())
            plain = _INSIDE.sub("", bare.translate(DISGUISES))
            weight = max((lexicon.get(e, 0.0) for e in _entries(bare)), default=0.0)
            hidden = 0.0 if weight or plain == bare else max(lexicon.get(e, 0.0) for e in _entries(plain))
            odd = any(c.isalpha() for c in bare) and _INSIDE.search(bare) is not None
            bits = (weight or hidden, bare in SECOND_PERSON, hidden, odd, len(bare) > 1 and word.isupper(), "!" in word, "?" in word)
            self[word] = code = min(255, round(20 * (weight or hidden))) | sum(256 << k for k, x in enumerate(bits) if x)
            return code

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = Words()
        for batch in batches:
            for k in range(0, batch.num_rows, 500):
                own = batch.column(0).slice(k, 500)
                words = [(t or "").split() for t in own.field(text).to_pylist()]
                bounds = np.append(0, np.cumsum([len(w) for w in words]))
                codes = np.concatenate([np.fromiter(map(known.__getitem__, w), np.int64, len(w)) for w in words])
                total = lambda x: np.diff(np.append(0, np.cumsum(x))[bounds])
                bit = lambda i: (codes >> (8 + i)) & 1
                # Pronouns up to each word show whether any stands near it in the same text.
                place, spoken = np.arange(len(codes)), np.append(0, np.cumsum(bit(1)))
                first, last = (np.repeat(x, np.diff(bounds)) for x in (bounds[:-1], bounds[1:]))
                near = spoken[np.minimum(place + NEAR + 1, last)] > spoken[np.maximum(place - NEAR, first)]
                counts = [total(bit(0)), total(codes & 255) / 20, total(bit(0) * near), *(total(bit(i)) for i in range(1, 7))]
                rates = np.stack(counts, axis=1) / np.maximum(1, np.diff(bounds))[:, None]
                offsets = pa.array(np.arange(0, rates.size + 1, len(FEATURES), dtype=np.int32))
                yield pa.RecordBatch.from_arrays([own, pa.ListArray.from_arrays(offsets, pa.array(rates.ravel()))], ["row", "features"])

    rows = docs.select(F.struct(*map(column, docs.columns)).alias("row"))
    return rows.mapInArrow(run, StructType([*rows.schema.fields, StructField("features", ArrayType(DoubleType()))]))


def score_toxicity(docs: DataFrame, labels: DataFrame, doc_id: str = "doc_id", text: str = "text", label: str = "toxic", most: int = LABELLED_ROWS) -> DataFrame:
    """Add ``score``, from 0 to 1 and higher for texts that are likelier to be toxic, to every row.

    Learns from at most ``most`` rows of ``labels`` whose ids are found in ``docs``; nothing but the
    text enters a score. A null text is empty and is scored like other texts without words. Rows with
    equal ids are scored one by one. Without toxic and other labels in both halves, all scores are the share of
    toxic ones (0 without labels). A column ``score`` of ``docs`` is replaced; an empty table
    gives an empty result.
    """
    key = column(doc_id)
    chosen = labels.where(key.isNotNull() & column(label).isNotNull()).select(key.alias("key"), (column(label) != 0).alias("toxic"))
    chosen = chosen.orderBy(F.xxhash64("key"), "toxic").limit(most)
    found = staged(docs.select(key.alias("key"), column(text).alias("text")).join(F.broadcast(chosen), "key").coalesce(16), "labelled-texts")
    lexicon = learn_lexicon(found)
    half = F.pmod(F.xxhash64("row.key", F.lit(1)), F.lit(2)).cast("int")
    seen = text_features(found, lexicon).select(array_to_vector("features").alias("features"), F.col("row.toxic").cast("double").alias("label"), half.alias("half"))
    seen = staged(seen.coalesce(4), "labelled-features")
    sizes = {(r.half, r.label): r["count"] for r in seen.groupBy("half", "label").count().collect()}
    docs = docs.drop("score")
    if len(sizes) < 4:
        return docs.withColumn("score", F.lit(sum(n for (_, toxic), n in sizes.items() if toxic) / max(1, sum(sizes.values()))))
    learner = GBTClassifier(maxDepth=3, maxIter=20, maxBins=256, stepSize=0.2, minInstancesPerNode=3, seed=7)
    models = [learner.fit(seen.where(F.col("half") == k)) for k in (0, 1)]
    chance = lambda model, rows: model.transform(rows).withColumn("chance", vector_to_array("probability")[1]).drop("rawPrediction", "probability", "prediction")
    other = chance(models[0], seen.where("half = 1")).unionByName(chance(models[1], seen.where("half = 0")))
    scale = IsotonicRegression(featuresCol="chance", predictionCol="score").fit(other)
    rows = text_features(docs, lexicon, text).select("row", array_to_vector("features").alias("features"))
    rows = chance(models[1], chance(models[0], rows).withColumnRenamed("chance", "first"))
    return scale.transform(rows.withColumn("chance", (F.col("first") + F.col("chance")) / 2)).select("row.*", "score")

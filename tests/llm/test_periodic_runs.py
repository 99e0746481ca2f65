"""Periodic runs against a search over every start and period."""

import random
import re

import numpy as np
from pyspark.sql import functions as F

from touchline.llm import periodic_runs as module
from touchline.llm.periodic_runs import collapse_runs, find_runs, periodic_runs


def searched(words):
    """Every run, found by trying all periods."""
    out = {}
    for p in range(1, len(words) // 4 + 1):
        i = 0
        while i + p < len(words):
            j = i
            while j + p < len(words) and words[j] == words[j + p]:
                j += 1
            if j + p - i >= max(6, 4 * p):
                out.setdefault((i, j + p - i), p)
            i = j + 1
    return sorted((a, n, p) for (a, n), p in out.items())


def made_up_words(rng):
    words = []
    while rng.random() < 0.85:
        part = [rng.choice("abc"[: rng.randint(1, 3)]) for _ in range(rng.randint(1, 25))]
        words += (part * rng.choice((1, 1, 2, 4, 5, 9)))[: rng.randint(1, 250)]
    return words


def test_equals_a_search_over_all_periods():
    rng = random.Random(11)
    for _ in range(1500):
        words = made_up_words(rng)
        hashes = np.array([hash(w) for w in words], np.int64).view(np.uint64)
        assert periodic_runs(hashes) == searched(words), words


def test_texts_keep_one_period_of_each_run(monkeypatch):
    rng = random.Random(12)
    texts = [rng.choice((" ", "\n", " \t ")).join(made_up_words(rng)) for _ in range(400)]
    texts = [*texts, "", " \n", "a", "x " * 7, " ".join(map(str, range(40))), "one two three " * 20_000, *["same same same same same same"] * 3]
    for together in (1 << 17, 10):
        monkeypatch.setattr(module, "TOGETHER", together)
        for text, (runs, collapsed) in zip(texts, find_runs(texts), strict=True):
            words = re.findall(r"[^\x20\x09-\x0D]+", text)
            if len(words) < 10_000:
                assert runs == searched(words)
            dropped = {i for a, n, p in runs for i in range(a + p, a + n)}
            assert collapsed == " ".join(w for i, w in enumerate(words) if i not in dropped)
    assert list(find_runs(["one two three " * 20_000])) == [([(0, 60_000, 3)], "one two three")]


def test_every_row_keeps_its_columns(spark):
    rows = [(1, None, 2.5), (None, "na na na na na na hey", None), (3, "", 1.0), (3, "", 1.0)]
    docs = spark.createDataFrame(rows, "`doc.id` long, text string, Row double").withColumn("runs", F.lit("replaced"))
    got = collapse_runs(docs)
    assert got.columns == ["doc.id", "text", "Row", "runs", "collapsed"]
    found = {tuple(r)[:3]: ([tuple(x) for x in r.runs], r.collapsed) for r in got.collect()}
    assert found == {rows[0]: ([], ""), rows[1]: ([(0, 6, 1)], "na hey"), rows[2]: ([], "")}
    assert got.count() == 4 and collapse_runs(docs.where("false")).count() == 0


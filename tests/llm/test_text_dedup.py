"""Repeated passages and near-duplicates against direct searches, on made-up texts."""

import random
import re

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from touchline.llm import simhash, suffix_dedup
from touchline.llm.components import connected_components

SCHEMA = "doc_id long, text string, kept string, Row int"


def made_up_documents(seed=1):
    rng = random.Random(seed)
    words = ["".join(rng.choices("abcdeé ", k=rng.randint(2, 9))) for _ in range(300)]
    text = lambda n: " ".join(rng.choices(words, k=n))
    shared, line = text(30), "the same line in many documents, over and over again\n"
    rows = [(i, text(rng.randint(5, 60)) + (shared if i % 3 == 0 else "") + line * (i % 4) + text(5), "x", i) for i in range(60)]
    rows += [(70, rows[4][1], "x", 0), (71, "", None, 1), (72, None, None, 2), (73, "a" * 500, "x", 3), (74, "b" + "a" * 700, "x", 4), (None, rows[9][1], "x", 5), (80, rows[6][1], "x", 6), (80, rows[6][1], "x", 6), (80, text(40), "x", 7)]
    return rows


def cut_directly(rows, length):
    order = lambda d: -1 if d is None else d
    first = {}
    for doc, text, *_ in rows:
        data = (text or "").encode()
        for p in range(len(data) - length + 1):
            key = data[p : p + length]
            first[key] = min(first.get(key, 1 << 60), order(doc))
    out = []
    for doc, text, *_ in rows:
        data = (text or "").encode()
        gone = [False] * len(data)
        for p in range(len(data) - length + 1):
            if first[data[p : p + length]] < order(doc):
                gone[p : p + length] = [True] * length
        spans = sum(g and not (i and gone[i - 1]) for i, g in enumerate(gone))
        out.append((order(doc), bytes(b for b, g in zip(data, gone, strict=True) if not g), sum(gone), spans))
    return sorted(out)


@pytest.mark.parametrize("length", [7, 50])
@pytest.mark.parametrize("slice_bytes", [64, 1 << 18])
def test_cut_repeats_matches_a_direct_search(spark, monkeypatch, length, slice_bytes):
    monkeypatch.setattr(suffix_dedup, "SLICE", slice_bytes)
    monkeypatch.setattr(suffix_dedup, "BATCH", 4 * slice_bytes)
    monkeypatch.setattr(suffix_dedup, "TOGETHER", 3)
    rows = made_up_documents()
    got = suffix_dedup.cut_repeats(spark.createDataFrame(rows, SCHEMA), length=length)
    assert "Row" in got.columns
    assert sorted((-1 if r.doc_id is None else r.doc_id, bytes(r.kept), r.n_removed, r.n_spans) for r in got.collect()) == cut_directly(rows, length)


def test_passages_that_go_on_differently_stay_whole(spark):
    # Made-up endings, searched for so that the hashes of the texts agree in their upper 32 bits.
    endings = [("hwhhzqgtcxrd", "aszgfgwpmfcx"), ("wzadjtusyifl", "ghrxoovjgegu"), ("jwnadcqekyuf", "hbdfzncdrlbi")]
    for pair in endings:
        rows = [(i, "The committee met again on the first Monday. " + end) for i, end in enumerate(pair)]
        assert [r.n_removed for r in suffix_dedup.cut_repeats(spark.createDataFrame(rows, "doc_id long, text string")).collect()] == [0, 0]


def test_empty_tables(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert suffix_dedup.cut_repeats(empty).count() == 0
    assert simhash.near_duplicates(empty).count() == 0


def fingerprint_directly(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    runs = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(r.encode(), 42) for r in runs]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_near_duplicates_match_a_direct_search(spark):
    rows = made_up_documents(2)
    got = simhash.near_duplicates(spark.createDataFrame(rows, SCHEMA)).collect()
    prints = [(d, fingerprint_directly(t)) for d, t, *_ in rows]
    group = list(range(len(prints)))
    for i in range(len(prints)):
        for j in range(i):
            if (prints[i][1] ^ prints[j][1]).bit_count() <= 2:
                old, new = group[i], group[j]
                group = [new if g == old else g for g in group]
    least = {g: min((d for (d, _), h in zip(prints, group, strict=True) if h == g and d is not None), default=None) for g in group}
    want = sorted(((d or -1, f, least[g]) for (d, f), g in zip(prints, group, strict=True)), key=str)
    assert sorted(((r.doc_id or -1, r.fingerprint & (1 << 64) - 1, r.component_id) for r in got), key=str) == want
    assert simhash.one_of_each(spark.createDataFrame(rows, SCHEMA)).count() == len(set(group))


def test_index_finds_all_close_pairs():
    rng = np.random.default_rng(3)
    centres = rng.integers(0, 1 << 63, 40, np.uint64)
    flips = np.uint64(1) << rng.integers(0, 64, (40, 30, 2), np.uint64)
    values = np.unique(np.append(centres, (centres[:, None] ^ flips[..., 0] ^ flips[..., 1]).ravel()))
    found = {(int(a), int(b)) for x, y in simhash.close_pairs(values, 2) for a, b in zip(x, y, strict=True)}
    near = np.bitwise_count(values[:, None] ^ values) <= 2
    assert found == {(int(a), int(b)) for a, b in zip(*(values[i] for i in np.nonzero(near)), strict=True) if a > b}


def test_components_of_a_long_path(spark):
    links = spark.createDataFrame([(i + 1, i) for i in range(40)] + [(101, 100)], "a long, b long")
    assert {tuple(r) for r in connected_components(links).collect()} == {(i, 0) for i in range(1, 41)} | {(101, 100)}

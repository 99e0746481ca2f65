"""Collocations against a direct count of every phrase."""

import random
import re
from collections import Counter, defaultdict

import pytest

from touchline.llm import collocations as module
from touchline.llm.collocations import collocations


def counted(rows, least, top, share=80):
    """The expected result, from a plain count of all phrases of up to four words."""
    lower = {i: i + 32 for i in range(65, 91)}
    found, total = defaultdict(Counter), Counter()
    for lang, text in rows:
        lang = "und" if lang is None else lang
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(lower)):
            words = re.findall(r"[^\x20\x09]+", piece)
            total[lang] += len(words)
            found[lang].update(tuple(words[i : i + k]) for k in (1, 2, 3, 4) for i in range(len(words) - k + 1))
    out = []
    for lang, f in found.items():
        wanted = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        inside = Counter()
        for p, a in wanted.items():
            for k in range(2, len(p)):
                for i in range(len(p) - k + 1):
                    inside[p[i : i + k]] = max(inside[p[i : i + k]], a)
        best = []
        for p, a in wanted.items():
            if 100 * inside[p] < share * a:
                score, k = min((2_000_000 * a // (f[p[:k]] + f[p[k:]]), k) for k in range(1, len(p)))
                best.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        for rank, (score, a, p, left, right) in enumerate(sorted(best)[:top], 1):
            out.append((lang, rank, p.decode(), -a, left, right, total[lang], -score))
    return sorted(out)


def made_up_rows(count):
    rng = random.Random(3)
    words = ["of", "the", "Of", "a", "é", "😀", "ß", "x y", "new", "york", "#1", "\x1c"]
    gaps = [" "] * 12 + ["\t", "  ", ". ", ", ", "\n", "\x0b", ";", "!?"]
    text = lambda: "".join(rng.choice(words[: rng.choice((4, 12))]) + rng.choice(gaps) for _ in range(rng.randint(0, 60)))
    rows = [(rng.choice(["en", "en", "en", "de", None, "", "und"]), text()) for _ in range(count)]
    return [*rows, *[("en", "New York is a big, big city")] * 9, ("en", None), (None, None), ("fr", ""), ("fr", " \t.\n"), ("fr", "one"), ("long", "so it goes on and on " * 3000)]


@pytest.mark.parametrize(("together", "bits"), [(1 << 18, 27), (50, 10)])
def test_equals_a_direct_count(spark, monkeypatch, together, bits):
    # Small slices and a table of pairs that is far too small change the work, not the result.
    monkeypatch.setattr(module, "TOGETHER", together)
    monkeypatch.setattr(module, "TABLE_BITS", bits)
    rows = made_up_rows(300)
    docs = spark.createDataFrame([(t, lang, 1, "x") for lang, t in rows], "text string, lang string, n int, Phrase string").repartition(3)
    for least, top in ((3, 2000), (8, 5)):
        got = sorted(tuple(r) for r in collocations(docs, least=least, top=top).collect())
        assert got == counted(rows, least, top) and len(got) > 10


def test_tables_without_frequent_phrases_give_no_rows(spark):
    docs = spark.createDataFrame([("en", "a b c d e")], "lang string, text string")
    assert collocations(docs).count() == 0
    assert collocations(docs.where("false")).count() == 0

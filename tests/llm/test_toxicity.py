"""Toxicity scores on texts that no model has learned from."""

import random

import pytest
from pyspark.sql import functions as F

from touchline.llm.toxicity import FEATURES, learn_lexicon, score_toxicity, text_features

# Insults made up for the test; a prefix marks them in one "language", whole words in the other.
INSULTS = ["grobnik", "snarfle", "zworkelish", "zworkelful", "zworkelly"]


def made_up_rows(count):
    rng = random.Random(4)
    words = ["".join(rng.choices("abcdefghilmnoprstu", k=rng.randint(2, 9))) for _ in range(3000)]
    rows = []
    for i in range(count):
        toxic = int(i % 4 == 0)
        text = [rng.choice(words) for _ in range(rng.randint(20, 200))]
        for _ in range(len(text) // 12 if toxic else 0):
            text[rng.randrange(len(text))] = rng.choice(INSULTS)
        if rng.random() < 0.01:
            text.append(rng.choice(INSULTS))
        rows.append((i, " ".join(text).upper() if i % 10 == 3 else " ".join(text), toxic))
    return rows


@pytest.fixture(scope="module")
def scored(spark):
    rows = made_up_rows(900)
    odd = [(None, None), (5000, ""), (5000, ""), (5001, " \n"), (5002, "grobnik " * 30_000)]
    docs = spark.createDataFrame([r[:2] for r in rows] + odd, "doc_id long, text string").withColumns({"Features": F.lit(1), "probability": F.lit("x"), "label": F.lit(2)})
    labels = spark.createDataFrame([(i, y, "z") for i, _, y in rows if i % 3] + [(None, 1, "z"), (7, None, "z"), (99_999, 1, "z")], "doc_id long, toxic int, text string")
    return rows, docs, labels, score_toxicity(docs, labels)


def test_held_out_texts_are_told_apart(scored):
    rows, docs, _, result = scored
    assert result.columns == [*docs.columns, "score"]
    got = {r.doc_id: r.score for r in result.collect()}
    held = [(got[i] >= 0.7, y) for i, _, y in rows if i % 3 == 0]
    caught = [s for s, y in held if y]
    assert sum(caught) >= 0.95 * len(caught) and sum(s for s, y in held if not y) <= 2
    assert got[5000] == got[5001] == got[None] < 0.2 and got[5002] > 0.7
    assert result.count() == docs.count() and all(0 <= s <= 1 for s in got.values())


def test_tables_without_rows_or_labels(scored):
    _, docs, labels, _ = scored
    assert score_toxicity(docs.where("false"), labels).count() == 0
    some = docs.limit(5)
    assert {r.score for r in score_toxicity(some, labels.where("false")).collect()} == {0.0}


def test_lexicon_and_features(spark):
    rows = spark.createDataFrame([(t, bool(y)) for _, t, y in made_up_rows(300)], "text string, toxic boolean")
    lexicon = learn_lexicon(rows)
    assert {"grobnik", "snarfle", "zworkel"} <= set(lexicon) and len(lexicon) < 30
    text = "You gr0bnik! Is this A GROBNIK? " + "nothing " * 6 + "grobnik"
    got = dict(zip(FEATURES, text_features(spark.createDataFrame([(text,)], "text string"), lexicon).first().features, strict=True))
    per_word = {k: round(v * 13, 3) for k, v in got.items() if k != "weight"}
    assert per_word == {"lexicon": 3, "addressed": 2, "second_person": 1, "disguised": 1, "odd_spelling": 1, "capitals": 1, "exclamations": 1, "questions": 1}

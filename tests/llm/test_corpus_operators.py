"""Mixing, quality rules, archives, articles, tokens, packing, fingerprints and licenses, on made-up rows."""

import hashlib
import os
import random
import re
import time
from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

from touchline.llm import article_text, licenses, mixing, packing, phrases, quality_rules, token_files, warc
from touchline.llm.jobs import tokenizer_file

DOCS = "doc_id long, text string, source string, Size int"


def made_up_texts(count=80):
    rng = random.Random(5)
    word = lambda: "".join(rng.choices("abcdefgh", k=rng.randint(1, 8)))
    texts = [" ".join(word() for _ in range(rng.randint(0, 300))) for _ in range(count)]
    return [*texts, None, "", " \n\t ", texts[0], "a b c a b c a b c", "x\n\nx\ny\n x\nx", "é 😀 #*$ \x0bend\r\n", "Odd space and <|endoftext|> inside.\tTab", "word, word. word!! 3.14 don't"]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(i, t, None if i % 9 == 0 else "big" if i % 2 else f"s{i % 5}", i) for i, t in enumerate(made_up_texts())], DOCS)


def test_targets_are_reshared_until_none_is_above_its_limit(spark):
    sizes = [("a", 10), ("b", 1000), ("c", 5), ("d", 300), (None, 40), ("e", 0)]
    left, total = {s: w for s, w in zip(sorted(x for x, _ in sizes if x) + [None], (1, 2, 3, 1, 2, 3), strict=True)}, sum(n for _, n in sizes)
    want, size = {}, dict(sizes)
    while left:
        level = (total - sum(want.values())) / sum(left.values())
        full = [s for s, w in left.items() if level * w > 3 * size[s]]
        if not full:
            want |= {s: level * w for s, w in left.items()}
            break
        for s in full:
            want[s] = 3 * size[s]
            del left[s]
    got = mixing.source_targets(spark.createDataFrame(sizes, "source string, n long"), "source", "n", (1, 2, 3), 3.0)
    assert {r.source: pytest.approx(r.target) for r in got.collect()} == want


def test_mix_takes_documents_by_rate_and_repeats_itself(docs):
    first, again = ({(r.doc_id, r.copies, r.size) for r in mixing.mix_sources(docs).collect()} for _ in range(2))
    assert first == again and len(first) == docs.count()
    for r in mixing.mix_sources(docs).collect():
        assert r.size == len(re.findall(r"[^\x20\x09-\x0D]+", r.text or ""))
        assert r.source_size == 0 or 0 <= r.copies - r.target / r.source_size < 1 or 0 <= r.target / r.source_size - r.copies < 1
    assert mixing.repeated(mixing.mix_sources(docs)).count() == sum(c for _, c, _ in first)


def test_statistics_match_a_direct_count(docs):
    for r in quality_rules.with_statistics(docs).collect():
        text = r.text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        runs = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
        many = Counter(runs)
        repeated = {i + k for i, run in enumerate(runs) if many[run] > 1 for k in range(3)}
        lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        want = (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated))
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == want


def test_rules_keep_good_documents_that_they_did_not_learn_from(spark):
    rng = random.Random(8)
    word = lambda: "".join(rng.choices("abcdefghijklm", k=6))
    # Documents made up for the test: every fifth is full of marks, every seventh in capitals.
    text = lambda i: " ".join(word() + ("#%" if i % 5 == 0 else "") for _ in range(80))
    rows = [(i, text(i).upper() if i % 7 == 0 else text(i)) for i in range(600)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 5 > 0 and i % 7 > 0)) for i in range(400)], "doc_id long, quality int")
    kept = {r.doc_id for r in quality_rules.judge_documents(docs, labels).where("kept").collect()}
    assert kept == {i for i in range(600) if i % 5 and i % 7}
    assert quality_rules.judge_documents(docs, labels.where("false")).where("kept").count() == 600


def test_archives_store_equal_payloads_once(spark, tmp_path):
    long, other = "<p>é\r\n\r\n</p>" * 200, "x" * 1000
    rows = [(1, "http://a", long), (7, None, long), (3, "http://b\nc", long), (4, "u", "short"), (5, "u", "short"), (6, "u", None), (8, "u", other), (8, "u", other), (None, "u", long)]
    warc.write_archives(spark.createDataFrame(rows, "page_id long, url string, html string"), f"{tmp_path}/w")
    got = warc.read_archives(spark, f"{tmp_path}/w").collect()
    digest = lambda t: hashlib.sha1((t or "").encode()).hexdigest()
    assert Counter((r.page_id, r.payload_digest, r.payload_bytes) for r in got) == Counter((p, digest(t), len((t or "").encode())) for p, _, t in rows)
    assert Counter((r.page_id, r.refers_to) for r in got if r.record_type == "revisit") == Counter([(1, 7), (3, 7), (None, 7), (8, 8)])
    assert all(bytes(r.payload) == (long if r.page_id == 7 else "short" if r.page_id in (4, 5) else other if r.page_id == 8 else "").encode() for r in got if r.record_type == "response")


@pytest.mark.parametrize("wrapper", ["has-sidebar", "no-sidebar", "header-fixed", "sidebar", "layout with-comments"])
def test_wrappers_do_not_hide_the_article(wrapper):
    text = "The river rose by two metres during the night and reached the old mill."
    comments = "<section id=comments><article><p>Nice text, I liked it very much indeed and will read it again.</p></article></section>"
    page = f"<div class='{wrapper}'><div class=menu><a href=/>Home</a></div><article><p>{text}</p></article>{comments}</div>"
    assert article_text.main_text(page, article_text.train_tree(*article_text.labelled_blocks())) == text
    if wrapper != "sidebar":
        assert article_text.main_text(page.replace("article>", "div>"), article_text.train_tree(*article_text.labelled_blocks())) == text


@pytest.mark.parametrize(
    "start",
    [
        "<html><head><title>T</title><meta charset=utf-8><body>",
        "<head><title>T</title><style>p {}</style>",
        "<svg class=icon viewBox='0 0 1 1'/>",
        "<svg><svg><text>a</text></svg><text>b</text></svg>",
        "<svg/><svg><text>a</text></svg>",
        "<button>",
    ],
)
def test_missing_end_tags_hide_no_text(start):
    article = "<article><p>The river rose by two metres during the night and reached the old mill.</p></article>"
    assert [t for t, _ in article_text.blocks(start + article + "<svg><text>c</text></svg>")] == ["The river rose by two metres during the night and reached the old mill."]


def test_article_is_told_from_its_surroundings(spark):
    page = "<html><head><title>T</title></head><body><nav><a href=x>Home</a></nav><div class='ad'>Buy this.</div><article><h1>A &amp; B</h1><p>One\n  <b>two</b> three<br>four<p>Short.</article><section id=comments><p>Nice text, I liked it very much indeed.</p></section><footer>&copy; me</footer>"
    rows = [(1, page), (2, None), (3, ""), (4, "<article><p>cut off <script>var a = '<p>no</p>'")]
    got = article_text.extract_text(spark.createDataFrame(rows, "page_id long, html string"))
    assert {r.page_id: r.text for r in got.collect()} == {1: "A & B One two three four Short.", 2: "", 3: "", 4: "cut off"}


def test_tree_judges_a_page_that_it_has_not_seen():
    pages = article_text.LABELLED
    for k in range(len(pages)):
        tree = article_text.train_tree(*article_text.labelled_blocks(pages[:k] + pages[k + 1 :]))
        inside = " ".join(" ".join(t for t, _ in article_text.blocks(x)) for x in re.findall(r"\[\[(.*?)\]\]", pages[k]))
        found, want = article_text.main_text(re.sub(r"\[\[|\]\]", "", pages[k]), tree).split(), inside.split()
        assert sum((Counter(found) & Counter(want)).values()) >= 0.8 * max(len(found), len(want))


def test_plain_pages_lose_their_short_surroundings():
    article = ("The bakery on the corner has sold bread since the war, and the oven is still heated with wood from the forest nearby. "
               "Every morning at four the baker lights the fire and sets out the dough that has rested through the night.")
    page = f"<div>Best Deals Daily</div><div><p>{'</p><p>'.join(article.split('. ', 1))}</p></div><div>Copyright Daily Media</div>"
    tree = article_text.train_tree(*article_text.labelled_blocks())
    assert article_text.main_text(page, tree) == article.replace(". ", " ", 1)


@pytest.mark.parametrize("tag", ["<a ", '<a href="', "<script ", "<! ", "<svg ", "<button>", "<title>x", " <select><button>"])
def test_tags_that_never_close_take_linear_time(tag):
    start = time.process_time()
    assert article_text.blocks("<p>Some text.</p>" + tag * (1_000_000 // len(tag)))[0][0] == "Some text."
    assert time.process_time() - start < 5


def test_token_files_give_back_all_ids_and_single_documents(spark, docs, tmp_path, monkeypatch):
    monkeypatch.setattr(token_files, "FILE_BYTES", 4000)
    token_files.write_token_files(docs, tokenizer_file(spark, "word_bpe_49k.json"), f"{tmp_path}/t")
    direct = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    want = {i: [*direct.encode(t or "", add_special_tokens=False).ids, 2] for i, t in enumerate(made_up_texts())}
    rows = token_files.read_token_files(spark, f"{tmp_path}/t").collect()
    assert {r.doc_id: np.frombuffer(r.ids, "<u4").tolist() for r in rows} == want
    assert [r.doc_id for r in sorted(rows, key=lambda r: (r.place, r.before))] == sorted(want)
    some = token_files.read_token_files(spark, f"{tmp_path}/t", [3, 50]).collect()
    assert {r.doc_id: np.frombuffer(r.ids, "<u4").tolist() for r in some} == {i: want[i] for i in (3, 50)}


def test_pieces_fill_sequences_without_gaps(spark, docs):
    pieces = packing.encoded_pieces(docs, tokenizer_file(spark, "byte_bpe_50k.json"), capacity=64)
    direct = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    want = {i: [*direct.encode(t or "", add_special_tokens=False).ids, 0] for i, t in enumerate(made_up_texts())}
    rows, ids, sequences = packing.pack(pieces, capacity=64).collect(), {}, {}
    for r in sorted(rows, key=lambda r: (r.doc_id, r.piece)):
        assert r.start == len(ids.setdefault(r.doc_id, [])) and (r.piece == 0 or r.length == 64)
        ids[r.doc_id] += np.frombuffer(r.ids, "<u4").tolist()
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    assert ids == want
    for parts in sequences.values():
        ends = np.cumsum([n for _, n in sorted(parts)])
        assert [o for o, _ in sorted(parts)] == [0, *ends[:-1]] and ends[-1] <= 64


def test_best_fit_takes_the_fullest_sequence_with_room():
    lengths, room = np.random.default_rng(1).integers(1, 101, 500), []
    for n in sorted(lengths.tolist(), reverse=True):
        fits = [k for k, r in enumerate(room) if r >= n]
        k = min(fits, key=lambda k: room[k]) if fits else len(room)
        room[k:k + 1] = [(room[k] if fits else 100) - n]
    assert packing.best_fit(lengths, 100)[0].max() + 1 == len(room)


def test_fingerprints_survive_edits(docs):
    rows = phrases.compare_with_edits(docs).orderBy("doc_id").collect()
    texts = [t or "" for t in made_up_texts()]
    assert len(rows) == len(texts)
    for i, r in enumerate(rows):
        n, after = len(texts[i]), texts[i - 1]
        assert r.edited == texts[i][: n - n // 3] + after[: n // 3]
        assert n < 200 or r.near_edited > 0.3 > r.near_next
    assert rows[0].fingerprint == rows[83].fingerprint and rows[80].fingerprint == rows[81].fingerprint
    passage = texts[max(range(80), key=lambda i: len(texts[i]))]
    moved = phrases.fingerprints([passage, "some other start " + passage])
    assert phrases.likeness(moved[:1], moved[1:])[0] > 0.8


def test_licenses_are_found_wherever_they_stand(spark):
    filler = " ".join(f"w{i}" for i in range(400))
    notices = [(license, n) for license, texts in licenses.NOTICES.items() for n in texts]
    rows = [(i, f"{filler[: 37 * i]} {n.upper()} {filler}") for i, (_, n) in enumerate(notices)]
    rows += [(900, None), (901, ""), (902, filler), (903, "Released under"), (904, "released under THE mit license")]
    got = licenses.find_licenses(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {(r.doc_id, r.license) for r in got} == {(i, license) for i, (license, _) in enumerate(notices)} | {(904, "MIT")}


@pytest.mark.parametrize(
    ("license", "notice"),
    [
        ("GPL-3.0", "# Frob is free software: you can redistribute it and/or modify\n# it under the terms of the GNU General Public License as published by\n# the Free Software Foundation, either version 3 of the License, or\n# (at your option) any later version."),
        ("GPL-2.0", "This program is free software; you can redistribute it and/or modify it under the terms of the GNU General Public License version 2 as published by the Free Software Foundation."),
        ("LGPL-2.1", "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation; either version 2.1 of the License, or (at your option) any later version."),
        ("AGPL-3.0", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version."),
        ("MIT", "This project is licensed under the MIT License - see the LICENSE file for details."),
        ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
        ("CC-BY-NC-SA-3.0", "<a href='https://creativecommons.org/licenses/by-nc-sa/3.0/'>Some rights reserved</a>"),
        ("Apache-2.0", "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with the License."),
    ],
)
def test_notices_as_projects_write_them(license, notice):
    found = licenses.Scanner(licenses.NOTICES).find(f"Copyright 2020 the authors. {notice} More text follows here.")
    assert [m[0] for m in found] == [license]


def test_neighbouring_notices_are_all_found():
    scanner = licenses.Scanner(licenses.NOTICES)
    changed, exact = "Our work is licensed under the GNU General Public License, version {}.", "This work is licensed under the GNU General Public License, version {}."
    for before in range(8):
        found = lambda *notices: {m[0] for m in scanner.find(" ".join([*(f"w{i}" for i in range(before)), *notices, "and so on"]))}
        assert found(changed.format(2), "Released under the MIT License.") == {"GPL-2.0", "MIT"}
        assert found(exact.format(3), changed.format(2)) == {"GPL-2.0", "GPL-3.0"}
        assert found(exact.format(3)) == {"GPL-3.0"}


def test_empty_tables(spark):
    docs, pages = spark.createDataFrame([], DOCS), spark.createDataFrame([], "page_id long, url string, html string")
    labels = spark.createDataFrame([], "doc_id long, quality int")
    results = [mixing.mix_sources(docs), quality_rules.judge_documents(docs, labels), phrases.compare_with_edits(docs), licenses.find_licenses(docs), article_text.extract_text(pages)]
    results.append(packing.pack(packing.encoded_pieces(docs, tokenizer_file(spark, "byte_bpe_50k.json"))))
    assert [r.count() for r in results] == [0] * len(results)


@pytest.mark.parametrize(
    ("text", "names"),
    [
        ("// SPDX-License-Identifier: MIT\nint main() {}", {"MIT"}),
        ("# SPDX-License-Identifier: BSD-3-Clause", {"BSD"}),
        ("/* spdx-license-identifier: (GPL-2.0-or-later OR Apache-2.0) */", {"GPL-2.0", "Apache-2.0"}),
        ("SPDX-License-Identifier: Unknown-1.0\nMIT", set()),
        ("MIT License\n\nCopyright (c) 2019 A. Person", {"MIT"}),
        ("available under the Creative Commons Attribution-ShareAlike License 4.0", {"CC-BY-SA-4.0"}),
        ("The SPDX license list names the MIT license.", set()),
    ],
)
def test_tags_and_short_notices_are_found(text, names):
    scanner = licenses.Scanner(licenses.NOTICES)
    assert {found[0] for found in scanner.find(f"Some words first. {text}\n")} == names

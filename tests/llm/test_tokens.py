"""Remembered pieces give the same ids as the tokenizers library gives for whole texts."""

import os
import random

import pytest
from tokenizers import Tokenizer

from touchline.llm import tokens


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_every_letter_next_to_every_common_mark(name):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        content = file.read()
    encode, direct = tokens.encoder(content), Tokenizer.from_str(content)
    letters = [c for c in map(chr, range(0x110000)) if c.isalpha()]
    # CJK and Hangul letters are all alike; one in fifty of them is enough.
    letters = [c for i, c in enumerate(letters) if i % 50 == 0 or not 0x3400 <= ord(c) <= 0xD7A3 and ord(c) < 0x1F000]
    texts = [" ".join(f"a{c}{m}{c}" for m in ",.!?;:#$%&*'̇") + f" {c}\n{c}" for c in letters]
    rng = random.Random(1)
    some = [*letters[:600], "İ", "য়", *" \n,.!?;:'0123456789́\t"]
    texts += ["".join(rng.choices(some, k=rng.randint(0, 40))) for _ in range(20_000)]
    ids, bounds = encode(texts)
    for text, found, a, b in zip(texts, direct.encode_batch(texts, add_special_tokens=False), bounds, bounds[1:], strict=False):
        assert ids[a:b].tolist() == found.ids, ascii(text)

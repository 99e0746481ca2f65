"""Token ids of many texts with a tokenizer of the ``tokenizers`` library."""

from __future__ import annotations

import re
import sys
from collections.abc import Callable, Sequence
from itertools import chain
from types import SimpleNamespace

import numpy as np

#: Pieces a worker remembers before it starts anew.
REMEMBERED = 3 << 19


def encoder(tokenizer: str) -> Callable[[Sequence[str]], tuple[np.ndarray, np.ndarray]]:
    """A function from texts to all their ids and each text's bounds in them.

    ``tokenizer`` is the content of a tokenizer's JSON file. No special tokens are added. Texts are
    cut where a space or line break follows another character, and between a letter and a mark; no
    token crosses such a place, so a piece that was seen before needs no second encoding. Texts with
    other white space, with the spelling of a special token, or with a letter that the tokenizer
    takes apart into a letter and a mark, are encoded whole.
    """

    class Places(dict):
        """The number of each piece; ``new`` lists those that have no ids yet."""

        def __missing__(self, piece: str) -> int:
            self[piece] = place = len(self)
            self.new.append(piece)
            return place

    def store() -> SimpleNamespace:
        # One store for each Python worker, which serves many tasks.
        stores = sys.modules.setdefault("_touchline_tokens", SimpleNamespace(by={})).by
        if tokenizer not in stores:
            from tokenizers import Tokenizer

            model = Tokenizer.from_str(tokenizer)
            odd = [c for c in map(chr, range(sys.maxunicode + 1)) if c.isspace() and c not in " \n"]
            if model.normalizer:
                odd += [c for c in map(chr, range(sys.maxunicode + 1)) if c.isalpha() and not model.normalizer.normalize_str(c)[-1:].isalpha()]
            stores[tokenizer] = SimpleNamespace(model=model, place=None, odd=["<|", *odd])
        own = stores[tokenizer]
        if own.place is None or len(own.place) > REMEMBERED:
            own.place, own.ids, own.bounds = Places(), np.empty(0, np.uint32), np.zeros(1, np.int64)
            own.place.new = []
        return own

    # Letters end a piece before white space and the common marks, which never join a token with them.
    cut = re.compile(r"[ \n]*[^\W\d_]+(?![^ \n,.!?;:#$%&*])|[ \n]*[^ \n]+|[ \n]+")

    def learn(own: SimpleNamespace) -> None:
        ids, sizes = [own.ids], []
        for k in range(0, len(own.place.new), 10_000):
            # As words of one sequence, pieces are still split and encoded one by one.
            pieces = own.place.new[k : k + 10_000]
            found = own.model.encode(pieces, is_pretokenized=True, add_special_tokens=False)
            ids.append(np.array(found.ids, np.uint32))
            sizes.append(np.bincount(np.array(found.word_ids, np.int64), minlength=len(pieces)))
        own.ids = np.concatenate(ids)
        own.bounds = np.concatenate([own.bounds, own.bounds[-1] + np.cumsum(np.concatenate(sizes))])
        own.place.new = []

    def encode(texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
        own = store()
        whole = [i for i, t in enumerate(texts) if any(c in t for c in own.odd)]
        pieces = [cut.findall(t) for t in texts]
        for i in whole:
            pieces[i] = []
        at = np.fromiter(map(own.place.__getitem__, chain.from_iterable(pieces)), np.int64, sum(map(len, pieces)))
        if own.place.new:
            learn(own)
        sizes = own.bounds[at + 1] - own.bounds[at]
        ends = np.append(0, np.cumsum(sizes))
        ids = own.ids[np.repeat(own.bounds[at] - ends[:-1], sizes) + np.arange(ends[-1])]
        bounds = ends[np.append(0, np.cumsum([len(p) for p in pieces])).astype(np.int64)]
        if whole:
            parts = np.split(ids, bounds[1:-1])
            for i in whole:
                parts[i] = np.array(own.model.encode(texts[i], add_special_tokens=False).ids, np.uint32)
            ids, bounds = np.concatenate(parts), np.append(0, np.cumsum([len(p) for p in parts]))
        return ids, bounds

    return encode

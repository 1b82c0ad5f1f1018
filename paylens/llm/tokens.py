"""Token ids of whole texts, from a stored tokenizer of the ``tokenizers`` library.

Byte-level BPE never merges across the start of a run of white space, so a text is encoded piece by
piece, each piece being such a run and the word after it, and pieces seen before are looked up.
The ids are those that the library gives for the whole text.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from functools import cache

import numpy as np
from tokenizers import Tokenizer

PIECE = re.compile(r"\s*\S+|\s+")
#: Python counts these as white space, the tokenizer doesn't.
UNLIKE = "\x1c\x1d\x1e\x1f"
CACHED_PIECES = 1_000_000
LONGEST_CACHED = 40


def byte_letters() -> dict[int, str]:
    """The printable letter by which byte-level BPE writes each byte."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    return {b: chr(b) for b in plain} | {b: chr(256 + i) for i, b in enumerate(others)}


def id_type(path: str, *others: int) -> str:
    """The smallest of the two integer types that holds all ids of a tokenizer and ``others``."""
    largest = max(Tokenizer.from_file(path).get_vocab_size() - 1, *others, 0)
    return "<u2" if largest < 1 << 16 else "<u4"


@cache
def encoder(path: str, dtype: str = "<u4") -> Callable[[list[str]], list[bytes]]:
    """A function from texts to their ids, as the bytes of integers of ``dtype``.

    Special tokens are not added; where a text spells one out, it is encoded as the library does.
    """
    tokenizer = Tokenizer.from_file(path)
    special = [*UNLIKE, *(token.content for token in tokenizer.get_added_tokens_decoder().values())]
    model, letters = tokenizer.model, byte_letters()
    known: dict[str, bytes] = {}

    def whole(text: str) -> bytes:
        return np.array(tokenizer.encode(text, add_special_tokens=False).ids, dtype).tobytes()

    def piece(text: str) -> bytes:
        """Ids of a piece: a word of letters goes to the model at once, stops after it come apart."""
        word = text.rstrip(".,")
        if word and word != text and word[-1].isalpha():
            return look_up(word) + look_up(text[len(word) :])
        if text.removeprefix(" ").isalpha():
            tokens = model.tokenize(text.encode().decode("latin-1").translate(letters))
            return np.array([token.id for token in tokens], dtype).tobytes()
        return whole(text)

    def look_up(text: str) -> bytes:
        if text in known:
            return known[text]
        ids = piece(text)
        if len(text) <= LONGEST_CACHED:
            known[text] = ids
        return ids

    def encode(texts: list[str]) -> list[bytes]:
        if len(known) > CACHED_PIECES:
            known.clear()
        return [
            whole(text)
            if any(token in text for token in special)
            else b"".join([known[p] if p in known else look_up(p) for p in PIECE.findall(text)])
            for text in texts
        ]

    return encode

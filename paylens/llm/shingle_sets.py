"""Sets of hashed word shingles, worked out for a batch of texts at once with NumPy."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from paylens.llm.mixing import mix

#: A random odd multiplier for places in a word, and one for places in a shingle.
LETTER, PLACE = np.uint64(0x9FB21C651E98DF25), np.uint64(0xD6E8FEB86659FD93)
#: One random number for each byte, the same for upper and lower case A to Z.
CODES = mix(np.arange(256), 11)
CODES[65:91] = CODES[97:123]
#: Characters of texts that are hashed at a time; a longer text is hashed alone.
BATCH_CHARS = 1 << 20
SPACES = np.isin(np.arange(256), [32, *range(9, 14)])


def _powers(base: np.uint64, n: int) -> np.ndarray:
    with np.errstate(over="ignore"):
        return np.cumprod(np.concatenate((np.ones(1, np.uint64), np.full(n, base, np.uint64))))


def word_hashes(texts: list[str]) -> list[np.ndarray]:
    """A 64-bit hash of every word of each text, A to Z read as lower case."""
    encoded = [text.encode() for text in texts]
    data = np.frombuffer(b" ".join(encoded) + b" ", np.uint8)
    edge = np.flatnonzero(np.diff(SPACES[data], prepend=True))
    starts, ends = edge[::2], edge[1::2]
    inverse = np.uint64(pow(int(LETTER), -1, 1 << 64))
    with np.errstate(over="ignore"):
        upto = np.concatenate((np.zeros(1, np.uint64), np.cumsum(CODES[data] * _powers(LETTER, len(data) - 1))))
        hashes = mix((upto[ends] - upto[starts]) * _powers(inverse, len(data))[starts], 12)
    after = np.cumsum([len(e) + 1 for e in encoded])
    return np.split(hashes, np.searchsorted(starts, after)[:-1])


def shingles(words: np.ndarray, width: int) -> np.ndarray:
    """The hashed shingles in the order of the text; fewer words than ``width`` are one shingle."""
    width = min(width, len(words))
    if not width:
        return np.zeros(0, np.uint64)
    with np.errstate(over="ignore"):
        places = _powers(PLACE, width)
        sums = sum(words[k : len(words) - width + 1 + k] * places[k] for k in range(width))
    return mix(sums, 13 + width)


def text_shingles(texts: pa.Array, width: int) -> Iterator[np.ndarray]:
    """The shingles of each text, NULL as empty. Texts are hashed together up to ``BATCH_CHARS``."""
    together, chars = [], 0
    for text in texts:
        together.append(text.as_py() or "")
        chars += len(together[-1])
        if chars > BATCH_CHARS:
            yield from (shingles(words, width) for words in word_hashes(together))
            together, chars = [], 0
    if together:
        yield from (shingles(words, width) for words in word_hashes(together))


def shingle_sets(texts: pa.Array, width: int) -> Iterator[np.ndarray]:
    """The distinct shingles of each text in ascending order of their hashes."""
    for found in text_shingles(texts, width):
        yield np.unique(found.view(np.int64))

"""Vectorised 64-bit hashes of the words of many texts.

Texts are joined into one byte buffer, words are maximal runs of word bytes, and each
word's hash comes from differences of one running sum over the buffer, so no Python code
runs per word. Equal words have equal hashes on every machine; two different words agree
with a chance of about 2^-64.
"""

from __future__ import annotations

from collections.abc import Iterable
from functools import lru_cache

import numpy as np

PIECE = 1 << 20  # bytes hashed at a time
_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_ASCII_LOWER = np.arange(256, dtype=np.uint8)
_ASCII_LOWER[65:91] += 32


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole word (a 64-bit finaliser)."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_EXACT_CODES = mix(np.arange(1, 257, dtype=np.uint64) * _BASE)
_BYTE_CODES = _EXACT_CODES[_ASCII_LOWER]


@lru_cache(maxsize=2)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    ones = np.full(n, _BASE), np.full(n, _INVERSE)
    for p in ones:
        p[0] = 1
    return np.multiply.accumulate(ones[0]), np.multiply.accumulate(ones[1])


def byte_sums(data: np.ndarray, codes: np.ndarray = _EXACT_CODES) -> tuple[np.ndarray, np.ndarray]:
    """Running sums and scales: ``(sums[b] - sums[a]) * scales[a]`` depends only on the bytes
    from a up to b."""
    up, down = _powers(1 << max(16, len(data).bit_length()))
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(codes[data] * up[: len(data)], out=sums[1:])
    return sums, down


def byte_class(*ranges: tuple[int, int]) -> np.ndarray:
    """A 256-entry table, true outside the given inclusive byte ranges."""
    table = np.ones(256, dtype=bool)
    for a, b in ranges:
        table[a : b + 1] = False
    return table


#: Words are whatever stands between ASCII white space.
SPACED_WORDS = byte_class((0x20, 0x20), (0x09, 0x0D))
#: Words are runs of ASCII letters, digits and non-ASCII characters.
PLAIN_WORDS = byte_class((0x00, 0x2F), (0x3A, 0x40), (0x5B, 0x60), (0x7B, 0x7F))


def word_spans(data: np.ndarray, word_bytes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end offsets of the words in a byte buffer."""
    inside = np.zeros(len(data) + 2, dtype=np.int8)
    inside[1:-1] = word_bytes[data]
    edges = np.flatnonzero(np.diff(inside))
    return edges[::2], edges[1::2]


def _hash_piece(piece: bytes, word_bytes: np.ndarray) -> np.ndarray:
    data = np.frombuffer(piece, dtype=np.uint8)
    starts, ends = word_spans(data, word_bytes)
    sums, scales = byte_sums(data, _BYTE_CODES)
    return mix((sums[ends] - sums[starts]) * scales[starts])


def hash_words(text: bytes, word_bytes: np.ndarray = SPACED_WORDS) -> np.ndarray:
    """The hash of every word of one text, in order, with A-Z read as a-z."""
    if len(text) <= PIECE:
        return _hash_piece(text, word_bytes)
    data, parts, at = np.frombuffer(text, dtype=np.uint8), [], 0
    while at < len(text):
        end = at + PIECE
        while end < len(text) and word_bytes[data[end]]:
            end += 1
        parts.append(_hash_piece(text[at:end], word_bytes))
        at = end
    return np.concatenate(parts)


def hashed_texts(
    texts: Iterable[str | None], word_bytes: np.ndarray = SPACED_WORDS
) -> Iterable[np.ndarray]:
    """``hash_words`` of each text (null: empty), computed over many short texts at once."""
    held: list[bytes] = []
    size = 0

    def release() -> Iterable[np.ndarray]:
        joined = b"\n".join(held)
        hashes = _hash_piece(joined, word_bytes)
        data = np.frombuffer(joined, dtype=np.uint8)
        starts, _ = word_spans(data, word_bytes)
        offsets = np.cumsum([len(t) + 1 for t in held])
        return np.split(hashes, np.searchsorted(starts, offsets[:-1]))

    for text in texts:
        data = text.encode("utf-8", "surrogatepass") if isinstance(text, str) else b""
        if size + len(data) > PIECE and held:
            yield from release()
            held, size = [], 0
        if len(data) > PIECE:
            yield hash_words(data, word_bytes)
        else:
            held.append(data)
            size += len(data) + 1
    if held:
        yield from release()


def shingles(words: np.ndarray, n: int) -> np.ndarray:
    """Sorted distinct hashes of the runs of ``n`` words; of the whole text if it is
    shorter; nothing without words."""
    if not len(words):
        return words
    n = min(n, len(words))
    total = np.zeros(len(words) - n + 1, dtype=np.uint64)
    for i in range(n):
        total = mix(total + words[i : len(words) - n + 1 + i]) if i else mix(words[: len(words) - n + 1] + np.uint64(n))
    return np.unique(total)

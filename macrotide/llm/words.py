"""Vectorised word hashing over Arrow string columns.

A word is a run of bytes that are not breaks. The default breaks are the ASCII white space
characters (space, tab to carriage return); A-Z are lower-cased and every other byte stays as it
is, so the words are those of the pattern ``[^\\x20\\x09-\\x0D]+`` on the lower-cased UTF-8 text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

WHITE_SPACE = np.isin(np.arange(256), [32, *range(9, 14)])
#: White space and ASCII punctuation: words are then runs of letters, digits and non-ASCII bytes.
PUNCTUATION = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])

#: Bytes of text hashed at a time; a longer text is hashed in one piece.
CHUNK_BYTES = 100_000

_BASE = np.uint64(0x9E3779B97F4A7C17)
_BASE_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))
_powers: dict[int, np.ndarray] = {}


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit of unsigned 64-bit numbers over the whole result (a bijection)."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def _byte_codes() -> np.ndarray:
    codes = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    upper = np.arange(ord("A"), ord("Z") + 1)
    codes[upper] = codes[upper + 32]
    return codes


_CODES = _byte_codes()


def _power(base: np.uint64, n: int) -> np.ndarray:
    have = _powers.get(int(base))
    if have is None or len(have) < n:
        steps = np.full(max(n, CHUNK_BYTES), base, dtype=np.uint64)
        steps[0] = 1
        have = np.multiply.accumulate(steps)
        if n <= CHUNK_BYTES:
            _powers[int(base)] = have
    return have[:n]


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts in one array, and where each text starts (one more entry than texts).

    Null texts are empty.
    """
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    _, offsets, data = texts.buffers()
    at = np.frombuffer(offsets, np.int64)[texts.offset: texts.offset + len(texts) + 1]
    if data is None or at[-1] == at[0]:
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[at[0]: at[-1]], at - at[0]


def word_spans(data: np.ndarray, at: np.ndarray, breaks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First and end byte of every word; a word never reaches from one text into the next."""
    inside = ~breaks[data]
    first, last = inside.copy(), inside.copy()
    first[1:] &= ~inside[:-1]
    last[:-1] &= ~inside[1:]
    edges = at[1:-1]
    edges = edges[(edges > 0) & (edges < len(data))]
    first[edges] = inside[edges]
    last[edges - 1] = inside[edges - 1]
    return np.flatnonzero(first), np.flatnonzero(last) + 1


def text_runs(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield (index of the first text, bytes, where each text starts) for runs of whole texts."""
    data, at = text_bytes(texts)
    start = 0
    while start < len(at) - 1:
        end = max(start + 1, int(np.searchsorted(at, at[start] + CHUNK_BYTES, "right")) - 1)
        yield start, data[at[start]: at[end]], at[start: end + 1] - at[start]
        start = end


def hash_words(data: np.ndarray, at: np.ndarray, breaks: np.ndarray = WHITE_SPACE) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(hash of every word, where each text's words start, end byte of every word) of a run of texts."""
    first, last = word_spans(data, at, breaks) if len(data) else (np.zeros(0, np.int64),) * 2
    if not len(first):
        return np.zeros(0, np.uint64), np.zeros(len(at), np.int64), last
    codes = _CODES[data]
    codes[breaks[data]] = 0
    codes *= _power(_BASE, len(data))
    hashes = np.add.reduceat(codes, first)
    hashes *= _power(_BASE_INVERSE, len(data))[first]
    return mix(hashes), np.searchsorted(first, at), last


def word_hashes(texts: pa.Array, breaks: np.ndarray = WHITE_SPACE) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield (index of the first text, word hashes, word offsets per text) for runs of whole texts.

    The words of text ``start + i`` are ``hashes[offsets[i]:offsets[i + 1]]``.
    """
    for start, data, at in text_runs(texts):
        hashes, offsets, _ = hash_words(data, at, breaks)
        yield start, hashes, offsets


def shingles(words: np.ndarray, size: int) -> np.ndarray:
    """Hashes of the distinct runs of ``size`` words, ascending; all words as one run if fewer."""
    if not len(words):
        return words
    n = min(size, len(words))
    runs = np.full(len(words) - n + 1, n, dtype=np.uint64)
    for k in range(n):
        runs *= np.uint64(0xD6E8FEB86659FD93)
        runs += words[k: len(words) - n + 1 + k]
        runs ^= runs >> np.uint64(32)
    return np.unique(mix(runs))

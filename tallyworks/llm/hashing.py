"""Vectorised hashes of words and of word sequences.

A text's words are runs of bytes other than space and the control characters
9 to 13. Every function works on a whole text in pieces of bounded size, so
memory follows the text and not its square, and a text may be of any length.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np

PIECE = 1 << 20
BYTE_BASE = 0x9E3779B97F4A7C15
WORD_BASE = 0xD6E8FEB86659FD93
_BLANK = np.zeros(256, dtype=bool)
_BLANK[[9, 10, 11, 12, 13, 32]] = True


@lru_cache(maxsize=8)
def _powers(base: int, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """base^k and base^-k modulo 2^64 for k < 2^bits."""
    out = []
    for factor in (base, pow(base, -1, 1 << 64)):
        p = np.ones(1, dtype=np.uint64)
        for i in range(bits):
            p = np.concatenate([p, p * np.uint64(pow(factor, 1 << i, 1 << 64))])
        out.append(p)
    return out[0], out[1]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits (a bijection)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _spans_hash(values: np.ndarray, starts: np.ndarray, ends: np.ndarray, base: int) -> np.ndarray:
    """A hash of values[start:end] for each span, from one running sum."""
    power, inverse = _powers(base, max(10, int(len(values)).bit_length()))
    total = np.zeros(len(values) + 1, dtype=np.uint64)
    np.cumsum(values * power[: len(values)], out=total[1:])
    return mix((total[ends] - total[starts]) * inverse[starts])


def _word_pieces(raw: np.ndarray):
    """Cut at blanks, so that no word is split."""
    start = 0
    while start < len(raw):
        end = min(start + PIECE, len(raw))
        while end < len(raw) and not _BLANK[raw[end]]:
            after = np.flatnonzero(_BLANK[raw[end : end + PIECE]])
            end = end + int(after[0]) if len(after) else min(end + PIECE, len(raw))
        yield start, raw[start:end]
        start = end


def word_hashes(text: bytes) -> np.ndarray:
    """One 64-bit hash for each word of UTF-8 ``text``."""
    out = []
    for _, raw in _word_pieces(np.frombuffer(text, dtype=np.uint8)):
        edge = np.ones(len(raw) + 2, dtype=np.int8)
        edge[1:-1] = _BLANK[raw]
        bounds = np.flatnonzero(np.diff(edge))
        if len(bounds):
            out.append(_spans_hash(raw.astype(np.uint64) + np.uint64(1), bounds[::2], bounds[1::2], BYTE_BASE))
    return np.concatenate(out) if out else np.zeros(0, dtype=np.uint64)


def sequence_hashes(words: np.ndarray, width: int) -> np.ndarray:
    """One hash for each run of ``width`` consecutive words; empty when there are fewer."""
    out = []
    for start in range(0, len(words) - width + 1, PIECE):
        piece = words[start : start + PIECE + width - 1]
        at = np.arange(len(piece) - width + 1)
        out.append(_spans_hash(piece, at, at + width, WORD_BASE))
    return np.concatenate(out) if out else np.zeros(0, dtype=np.uint64)

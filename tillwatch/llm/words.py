"""Hashes of words and word shingles, computed for a whole text at a time."""

from __future__ import annotations

import numpy as np

#: Texts are hashed in slices of about this many bytes, cut between words.
SLICE = 4 << 20

_ODD = np.uint64(0x9E3779B97F4A7C15)


def mix(x: np.ndarray) -> np.ndarray:
    """Spreads every input bit over the whole 64-bit result (the splitmix64 finaliser)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers(n: int) -> np.ndarray:
    powers = np.full(n, _ODD, np.uint64)
    powers[:1] = 1
    return np.multiply.accumulate(powers)


def word_hashes(text: str | None) -> np.ndarray:
    """One hash for each word, in order: words are runs without space, tab or line break, A-Z lower-cased."""
    data = np.frombuffer(text.encode("utf-8", "surrogatepass"), np.uint8) if isinstance(text, str) else np.empty(0, np.uint8)
    found, start = [np.empty(0, np.uint64)], 0
    while start < len(data):
        end = min(start + SLICE, len(data))
        while end < len(data) and not (data[end] == 32 or 9 <= data[end] <= 13):
            end += 1
        part = data[start:end]
        start = end
        inside = (part != 32) & ((part < 9) | (part > 13))
        edge = np.flatnonzero(np.diff(inside, prepend=False, append=False))
        first, past = edge[::2], edge[1::2]
        if not len(first):
            continue
        lengths = past - first
        letters = part[inside]
        letters = np.where((letters >= 65) & (letters <= 90), letters + 32, letters).astype(np.uint64) + np.uint64(1)
        begins = np.cumsum(lengths) - lengths
        place = np.arange(len(letters)) - np.repeat(begins, lengths)
        found.append(mix(np.add.reduceat(letters * _powers(int(lengths.max()))[place], begins)))
    return np.concatenate(found)


def shingle_hashes(text: str | None, words: int) -> np.ndarray:
    """One hash for each run of ``words`` words; with fewer words, one for them all; none without words."""
    hashes = word_hashes(text)
    if not len(hashes):
        return hashes
    size = min(words, len(hashes))
    rolled = np.full(len(hashes) - size + 1, size, np.uint64)
    for k in range(size):
        rolled = rolled * _ODD + hashes[k : k + len(rolled)]
    return mix(rolled)

"""Word splitting shared by the text operators: ASCII letters lower-cased, words as UTF-8 bytes."""

from __future__ import annotations

import numpy as np
import xxhash

LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))
#: Lower-cases A-Z and blanks every ASCII character that is neither a letter nor a digit.
ALNUM = bytes(b if b >= 128 or chr(b).isalnum() else 32 for b in LOWER)


def words(text: str | None) -> list[bytes]:
    """Words between white space; NULL has none."""
    return text.encode().translate(LOWER).split() if text else []


def alnum_words(text: str | None) -> list[bytes]:
    """Runs of ASCII letters, digits and non-ASCII characters; NULL has none."""
    return text.encode().translate(ALNUM).split() if text else []


def mix64(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (the finalizer of splitmix64)."""
    x = x.astype(np.uint64)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def shingles(tokens: list[bytes], size: int) -> np.ndarray:
    """Sorted distinct 64-bit hashes of all runs of ``size`` words.

    Fewer words make one shingle of the whole sequence; no words make none.
    """
    if not tokens:
        return np.empty(0, np.uint64)
    if len(tokens) < size:
        return np.array([xxhash.xxh64_intdigest(b" ".join(tokens))], np.uint64)
    hashed = np.fromiter(map(xxhash.xxh64_intdigest, tokens), np.uint64, len(tokens))
    count = len(tokens) - size + 1
    joined = np.zeros(count, np.uint64)
    for i in range(size):
        joined = mix64(joined + hashed[i : i + count])
    return np.unique(joined)

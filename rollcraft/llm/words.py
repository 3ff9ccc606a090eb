"""Words of a column of texts as numpy arrays: where they start and end, and a 64-bit hash each.

The functions work on the UTF-8 bytes of an Arrow column.  A word is a longest
run of word bytes; the two alphabets here treat every byte of a character
outside ASCII alike, so runs of bytes are runs of characters.  A-Z counts as
a-z.  Two different words share a hash with a chance of about 1 in 2^64.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa

#: Letters, digits and everything outside ASCII.
LETTERS_AND_DIGITS = np.array([b >= 128 or chr(b).isalnum() for b in range(256)])
#: Everything but white space.
NOT_SPACE = np.array([b != 32 and not 9 <= b <= 13 for b in range(256)])

SLICE_BYTES = 1 << 21
BASE = 0x9E3779B97F4A7C15
BASE_INVERSE = pow(BASE, -1, 1 << 64)


def _byte_values() -> np.ndarray:
    values = np.random.default_rng(20).integers(1, 1 << 63, 256, dtype=np.uint64)
    values[65:91] = values[97:123]
    return values


BYTE_VALUES = _byte_values()


@lru_cache(2)
def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[0] = 1
    return np.cumprod(out, dtype=np.uint64)


def powers(base: int, n: int) -> np.ndarray:
    return _powers(base, max(SLICE_BYTES * 2, 1 << int(n).bit_length()))[:n] if n <= SLICE_BYTES * 2 else np.cumprod(
        np.concatenate(([1], np.full(n - 1, base, np.uint64))).astype(np.uint64), dtype=np.uint64)


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread the entropy of 64-bit values over all their bits."""
    x = x ^ (x >> np.uint64(32))
    x = x * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def text_slices(texts: pa.Array, most: int = SLICE_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(first row, byte offset of each row and the end, bytes) of runs of whole texts.

    A run holds `most` bytes or a single longer text.  Null counts as empty.
    """
    texts = texts.cast(pa.large_string()).fill_null("")
    if not len(texts):
        return
    _, offsets, data = texts.buffers()
    ends = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    row = 0
    while row < len(texts):
        last = max(row + 1, int(np.searchsorted(ends, ends[row] + most, "right")) - 1)
        yield row, ends[row : last + 1] - ends[row], data[ends[row] : ends[last]]
        row = last


def words_of(offsets: np.ndarray, data: np.ndarray, alphabet: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(row, first byte, end byte, hash) of every word of a run of texts."""
    n = len(data)
    if not n:
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.uint64)
    inside = np.zeros(n + 2, bool)
    inside[1:-1] = alphabet[data]
    new_text = np.zeros(n + 1, bool)
    new_text[offsets] = True
    # Between byte i - 1 and byte i: a word starts or ends where the alphabet or the text changes.
    starts = np.flatnonzero(inside[1:] & (~inside[:-1] | new_text))
    ends = np.flatnonzero(inside[:-1] & (~inside[1:] | new_text))
    sums = np.zeros(n + 1, np.uint64)
    np.cumsum(BYTE_VALUES[data] * powers(BASE, n), dtype=np.uint64, out=sums[1:])
    hashes = mixed((sums[ends] - sums[starts]) * powers(BASE_INVERSE, n)[starts])
    return np.searchsorted(offsets, starts, "right") - 1, starts, ends, hashes


def shingles_of(words: np.ndarray, size: int) -> np.ndarray:
    """Sorted distinct hashes of all runs of `size` words of one text; of a shorter text, of all its words."""
    if not len(words):
        return words
    size = min(size, len(words))
    out = np.full(len(words) - size + 1, size, np.uint64)
    for k in range(size):
        out = (out + words[k : len(words) - size + k + 1]) * np.uint64(BASE)
    return np.unique(mixed(out))

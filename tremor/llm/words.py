"""Words of whole texts as numpy arrays: where they start and end, and a 64-bit hash of each.

Works on the UTF-8 bytes of an Arrow string column, in pieces of a few megabytes, so a task needs
a small multiple of one batch however long a single text is. Two different words get the same hash
with a chance of about 2**-60.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

PIECE_BYTES = 1 << 20
BLOCK_BYTES = 4 << 20

_random = np.random.default_rng(20240229)
_BYTE_CODES = _random.integers(1, 2**64, 256, dtype=np.uint64)
_STEP = np.uint64(0x9E3779B97F4A7C15)  # odd, so its powers never vanish
_MIX = np.uint64(0xD6E8FEB86659FD93)


class Tokens(NamedTuple):
    """Words of consecutive texts: word ``k`` of text ``i`` is entry ``first[i] + k``."""

    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray
    data: np.ndarray


def byte_set(*ranges: tuple[int, int]) -> np.ndarray:
    """A table of 256 flags, true for the bytes in the inclusive ranges."""
    table = np.zeros(256, bool)
    for low, high in ranges:
        table[low:high + 1] = True
    return table


#: Bytes between words: white space, or everything in ASCII but letters and digits.
WHITE_SPACE = byte_set((0x20, 0x20), (0x09, 0x0D))
NOT_ALPHANUMERIC = byte_set((0x00, 0x2F), (0x3A, 0x60), (0x7B, 0x7F))


def lowered() -> np.ndarray:
    """Byte table that maps A-Z to a-z and leaves all other bytes alone."""
    table = np.arange(256, dtype=np.uint8)
    table[ord("A"):ord("Z") + 1] += 32
    return table


def blocks(texts: pa.Array, limit: int = BLOCK_BYTES) -> Iterator[tuple[int, pa.Array]]:
    """Consecutive slices of a string column of about ``limit`` bytes each, with their first row."""
    _, offsets = text_bytes(texts)
    row = 0
    while row < len(texts):
        end = int(np.searchsorted(offsets, offsets[row] + limit, "right")) - 1
        end = min(max(end, row + 1), len(texts))
        yield row, texts.slice(row, end - row)
        row = end


def tokenize(texts: pa.Array, between: np.ndarray, lower: bool = False) -> Tokens:
    """Split every text at the bytes flagged in ``between``; a null text has no words.

    ``lower`` maps A-Z to a-z first. Words never run across two texts.
    """
    data, offsets = text_bytes(texts)
    fold = lowered() if lower else np.arange(256, dtype=np.uint8)
    in_word, codes = ~between[fold], _BYTE_CODES[fold]
    parts, at, stop = [], int(offsets[0]), int(offsets[-1])
    while at < stop:
        end = _cut(data, at, min(at + PIECE_BYTES, stop), stop, in_word, offsets)
        parts.append(_piece(data, at, end, in_word, codes, offsets))
        at = end
    hashes, starts, ends = (np.concatenate(x) for x in zip(*parts)) if parts else (
        np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64))
    return Tokens(hashes, starts, ends, np.searchsorted(starts, offsets), data)


def mixed(hashes: np.ndarray) -> np.ndarray:
    """Spread the entropy of 64-bit values over all their bits."""
    hashes = (hashes ^ (hashes >> np.uint64(32))) * _MIX
    hashes = (hashes ^ (hashes >> np.uint64(32))) * _MIX
    return hashes ^ (hashes >> np.uint64(32))


def window_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hash of every run of ``size`` consecutive words, in order."""
    n = max(0, len(hashes) - size + 1)
    total = np.zeros(n, np.uint64)
    for k in range(size):
        total = total * _STEP + hashes[k:k + n]
    return mixed(total)


def joined_words(tokens: Tokens, kept: np.ndarray) -> list[str]:
    """The flagged words of every text, joined by one space."""
    # Every kept word is copied with the byte after it, which becomes a space; a text's last one is cut off.
    sums = np.append(0, np.cumsum(kept))[tokens.first]
    sizes = (tokens.ends - tokens.starts)[kept] + 1
    ends = np.cumsum(sizes)
    from_byte = np.repeat(tokens.starts[kept] - ends + sizes, sizes) + np.arange(ends[-1] if len(ends) else 0)
    data = tokens.data[np.minimum(from_byte, max(len(tokens.data) - 1, 0))] if len(ends) else np.zeros(0, np.uint8)
    data[ends - 1] = 0x20
    bounds = np.append(0, ends)[sums].tolist()
    whole = data.tobytes()
    return [whole[a:max(b - 1, a)].decode() for a, b in zip(bounds, bounds[1:])]


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of a string column and where each text starts in them, with the end of the last."""
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    wide = pa.types.is_large_string(texts.type) or pa.types.is_large_binary(texts.type)
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64 if wide else np.int32)[texts.offset:texts.offset + len(texts) + 1]
    return np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8), offsets.astype(np.int64)


def _cut(data: np.ndarray, at: int, end: int, stop: int, in_word: np.ndarray, offsets: np.ndarray) -> int:
    """The last place up to ``end`` where no word is cut, or the first one after it."""
    if end == stop:
        return end
    gaps = np.flatnonzero(~in_word[data[at:end]])
    if len(gaps):
        return at + int(gaps[-1]) + 1
    while end < stop and in_word[data[end]]:
        end += 1
    return end


def _piece(data: np.ndarray, at: int, end: int, in_word: np.ndarray, codes: np.ndarray,
           offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    part = data[at:end]
    edge = np.zeros(len(part) + 1, bool)
    inside = offsets[(offsets >= at) & (offsets <= end)] - at
    edge[inside] = True
    edge[0] = edge[-1] = True
    word = in_word[part]
    before = np.empty_like(word)
    before[0], before[1:] = False, word[:-1]
    starts = np.flatnonzero(word & (edge[:-1] | ~before))
    after = np.empty_like(word)
    after[-1], after[:-1] = False, word[1:]
    ends = np.flatnonzero(word & (edge[1:] | ~after)) + 1
    if not len(starts):
        return np.zeros(0, np.uint64), starts, ends
    size = ends - starts
    place = np.arange(int(size.sum())) - np.repeat(np.cumsum(size) - size, size)
    powers = np.cumprod(np.full(int(size.max()) + 1, _STEP, np.uint64))
    values = codes[part[word]] * powers[place]
    hashes = mixed(np.add.reduceat(values, np.cumsum(size) - size))
    return hashes, starts + at, ends + at

"""64-bit hashes of words and word runs, computed over whole arrays.

Words are runs of bytes other than space, tab, line feed, vertical tab, form
feed and carriage return, compared byte by byte.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np

_BYTE = np.random.default_rng(20).integers(0, 2**64, 256, np.uint64) | np.uint64(1)
_BASE, _MIX = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xD6E8FEB86659FD93)
SLICE = 4 << 20  # bytes hashed at a time
GROUP = 1 << 20


def _powers(n: int) -> np.ndarray:
    """Powers of the base, as many as the longest word has bytes."""
    with np.errstate(over="ignore"):
        return np.cumprod(np.append(np.uint64(1), np.full(max(0, n - 1), _BASE)))


def mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * _MIX
    return x ^ (x >> np.uint64(29))


def join(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Hash of two runs side by side."""
    return mix(left * _BASE + (right ^ (right >> np.uint64(17))))


def word_hashes(text: bytes) -> np.ndarray:
    """Hash of each word, in order."""
    found, at = [], 0
    while at < len(text):
        end = at + SLICE
        while end < len(text) and not (text[end] == 32 or 9 <= text[end] <= 13):
            end += 1
        data = np.frombuffer(text[at:end], np.uint8)
        inside = (data != 32) & ((data < 9) | (data > 13))
        edge = np.flatnonzero(np.diff(np.concatenate([[False], inside, [False]]).view(np.int8)))
        starts, stops = edge[::2], edge[1::2]
        if len(starts):
            sizes, data = stops - starts, data[inside]
            first = np.cumsum(sizes) - sizes
            place = np.arange(len(data)) - np.repeat(first, sizes)
            found.append(mix(np.add.reduceat(_BYTE[data] * _powers(int(sizes.max()))[place], first)))
        at = end
    return np.concatenate(found) if found else np.zeros(0, np.uint64)


def hashed_texts(texts: Iterable[bytes | None]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Word hashes of texts in groups of about a million bytes: all words end to end, and how many each text has."""
    group, size = [], 0
    for text in texts:
        group.append(text or b"")
        size += len(group[-1]) + 1
        if size >= GROUP:
            yield _hashed(group)
            group, size = [], 0
    if group:
        yield _hashed(group)


def _hashed(group: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    data = b"\n".join(group)
    words = word_hashes(data)
    raw = np.frombuffer(data, np.uint8)
    inside = (raw != 32) & ((raw < 9) | (raw > 13))
    starts = np.flatnonzero(inside & ~np.append(False, inside[:-1]))
    ends = np.cumsum([len(text) + 1 for text in group])
    return words, np.diff(np.searchsorted(starts, np.append(0, ends)))


def run_hashes(words: np.ndarray, length: int) -> np.ndarray:
    """Hash of every run of so many words, by its first word."""
    n = len(words) - length + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    out, done, run, size = None, 0, words, 1
    while True:
        if length & size:
            part = run[done : done + n]
            out = part if out is None else join(out, part)
            done += size
        size *= 2
        if size > length:
            return out
        run = join(run[: len(run) - size // 2], run[size // 2 :])

"""Words of many texts at once, as 64-bit hashes in numpy.

A word is a run of characters other than space, tab, LF, VT, FF and CR. Arrow
hands a task its texts as one byte buffer; all its words are hashed with a few
array operations, without a Python object per word. Working memory is bounded
by ``BLOCK`` bytes of text (or by the longest single word), however long a text is.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

BLOCK = 1 << 16

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)

SPACE = np.zeros(256, dtype=bool)
SPACE[[0x20, *range(0x09, 0x0E)]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A") : ord("Z") + 1] += 32

_powers = {}


def _powers_of(base: int, n: int) -> np.ndarray:
    """base ** 0 .. base ** (n - 1), modulo 2 ** 64; kept between calls."""
    have = _powers.get(base)
    if have is None or len(have) < n:
        steps = np.full(max(n, BLOCK + 1), base, dtype=np.uint64)
        steps[0] = 1
        have = _powers[base] = np.multiply.accumulate(steps)
    return have[:n]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit value (a bijection)."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string column in one array, and where each text begins (n + 1 offsets).

    A null counts as an empty text.
    """
    if texts.null_count:
        texts = texts.fill_null("")
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1] if len(texts) else np.zeros(1, np.int64)
    first, last = int(offsets[0]), int(offsets[-1])
    data = np.frombuffer(data, dtype=np.uint8)[first:last] if last > first else np.zeros(0, np.uint8)
    return data, offsets - first


def _word_edges(part: np.ndarray, edge: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where words begin and end in ``part``; ``edge`` marks the first byte of each text."""
    in_word = ~SPACE[part]
    first, after = in_word.copy(), in_word.copy()
    broken = ~in_word[1:] | edge[1:]
    after[:-1] &= broken
    first[1:] &= ~in_word[:-1] | edge[1:]
    return np.flatnonzero(first), np.flatnonzero(after) + 1


def _blocks(data: np.ndarray, offsets: np.ndarray) -> Iterator[tuple[int, int]]:
    """Byte ranges of about ``BLOCK`` bytes that never cut a word."""
    begin = 0
    while begin < len(data):
        end, step = min(begin + BLOCK, len(data)), BLOCK
        while end < len(data):
            breaks = np.flatnonzero(SPACE[data[max(begin, end - step) : end]])
            last_text = int(offsets[np.searchsorted(offsets, end, side="right") - 1])
            if len(breaks) or last_text > begin:
                end = max(last_text, max(begin, end - step) + int(breaks[-1]) + 1 if len(breaks) else 0)
                break
            end, step = min(end + BLOCK, len(data)), BLOCK
        yield begin, end
        begin = end


def word_spans(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First byte of every word of all texts in order, and the byte after its last."""
    edge = np.zeros(len(data) + 1, dtype=bool)
    edge[offsets] = True
    return _word_edges(data, edge[:-1])


def hash_words(data: np.ndarray, offsets: np.ndarray, lower: bool = True) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every word in order, and each text's range among them (n + 1 offsets).

    ``lower`` folds A-Z only. A word never spans two texts. Equal words have equal
    hashes in every text and task.
    """
    edge = np.zeros(len(data) + 1, dtype=bool)
    edge[offsets] = True
    hashes, begins = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
    for begin, end in _blocks(data, offsets):
        part = data[begin:end]
        starts, ends = _word_edges(part, edge[begin:end])
        codes = (LOWER[part] if lower else part).astype(np.uint64)
        codes += np.uint64(1)
        codes *= _powers_of(_BASE, len(part))
        sums = np.zeros(len(part) + 1, dtype=np.uint64)
        np.cumsum(codes, out=sums[1:])
        hashes.append(mix((sums[ends] - sums[starts]) * _powers_of(_INVERSE, len(part))[starts]))
        begins.append(starts + begin)
    return np.concatenate(hashes), np.searchsorted(np.concatenate(begins), offsets)


def row_groups(offsets: np.ndarray, most: int) -> Iterator[tuple[int, int]]:
    """Ranges of rows holding about ``most`` items together; a larger row comes alone."""
    row, rows = 0, len(offsets) - 1
    while row < rows:
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + most, side="right")) - 1)
        yield row, end
        row = end

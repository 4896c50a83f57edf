"""Words of whole texts as arrays: byte classes, word bounds and hashes, straight from Arrow buffers.

All functions work on a block of texts laid end to end in one byte array, so
no Python object is made per word.  Blocks are cut by bytes, never texts.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa

#: Bytes of text that are worked on at a time; arrays take some 60 times as much.
BLOCK_BYTES = 1 << 20

#: The same where smaller blocks take no longer.
SMALL_BLOCK = 1 << 18

#: Letters, digits and everything outside ASCII.
WORD_BYTES = np.zeros(256, bool)
WORD_BYTES[[*range(0x30, 0x3A), *range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)]] = True

#: Everything but the ASCII white space.
TOKEN_BYTES = np.ones(256, bool)
TOKEN_BYTES[[0x20, *range(0x09, 0x0E)]] = False

LOWER = np.arange(256, dtype=np.uint8)
LOWER[0x41:0x5B] += 32

_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))
EXACT_BYTE_CODES = np.random.default_rng(20240607).integers(1, 1 << 63, 256, dtype=np.uint64)
_BYTE_CODES = EXACT_BYTE_CODES[LOWER]
_powers: list[np.ndarray] = []


def _slices(batches: Iterable[pa.RecordBatch], column: str, size: int) -> Iterator[pa.RecordBatch]:
    """Parts of batches with about so many bytes of text each, as what follows copies the texts."""
    for batch in batches:
        parts = max(1, batch.column(column).nbytes // size)
        rows = max(1, -(-len(batch) // parts))
        yield from (batch.slice(first, rows) for first in range(0, len(batch), rows))


def text_blocks(
    batches: Iterable[pa.RecordBatch], column: str = "text", size: int = BLOCK_BYTES, cut_after: np.ndarray | None = None
) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Row slices with the bytes of their texts and the offsets of each text; null counts as empty.

    With ``cut_after``, a text of more than ``size`` bytes comes in several blocks, each
    with its row, that end behind one of these bytes.
    """
    for batch in _slices(batches, column, 2 * size):
        text = batch.column(column).cast(pa.large_string()).fill_null("")
        _, ends, data = text.buffers()
        offsets = np.frombuffer(ends, np.int64)[text.offset : text.offset + len(text) + 1] if len(text) else np.zeros(1, np.int64)
        data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
        first = 0
        while first < len(text):
            last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + size, "right")) - 1)
            at, end = int(offsets[first]), int(offsets[last])
            while cut_after is not None and end - at > size:
                behind = at + size
                while behind < end and not cut_after[data[behind - 1]]:
                    behind += 1
                yield batch.slice(first, 1), data[at:behind], np.array([0, behind - at])
                at = behind
            if at > offsets[first]:
                yield batch.slice(first, 1), data[at:end], np.array([0, end - at])
                first = last
                continue
            yield batch.slice(first, last - first), data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first]
            first = last


def word_bounds(data: np.ndarray, offsets: np.ndarray, kind: np.ndarray = WORD_BYTES) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end byte of every word, and the offsets of each text's words."""
    inside = np.zeros(len(data) + 1, bool)
    inside[:-1] = kind[data]
    before = np.zeros(len(data) + 1, bool)
    before[1:] = inside[:-1]
    before[offsets] = False
    starts = np.flatnonzero(inside & ~before)
    after = np.zeros(len(data) + 1, bool)
    after[:-1] = inside[1:]
    after[offsets[1:][offsets[1:] > 0] - 1] = False
    return starts, np.flatnonzero(inside & ~after) + 1, np.searchsorted(starts, offsets)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread a 64-bit value over all bits."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


def range_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of each values[start:end], equal for equal ranges wherever they stand."""
    if not _powers or len(_powers[0]) <= len(values):
        n = max(len(values) + 1, SMALL_BLOCK + 1)
        _powers[:] = [np.cumprod(np.concatenate([np.ones(1, np.uint64), np.full(n - 1, b)])) for b in (_BASE, _INVERSE)]
    total = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * _powers[0][: len(values)], out=total[1:])
    return mix((total[ends] - total[starts]) * _powers[1][starts] + (ends - starts).astype(np.uint64))


def word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of each word, blind to the case of A-Z."""
    return range_hashes(_BYTE_CODES[data], starts, ends)


def shingles(hashes: np.ndarray, offsets: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every n consecutive words of each text, and their offsets; a text of fewer words, but not none, has one."""
    words = np.diff(offsets)
    counts = np.where(words >= n, words - n + 1, np.minimum(words, 1))
    out = np.concatenate([[0], np.cumsum(counts)])
    starts = np.arange(out[-1]) + np.repeat(offsets[:-1] - out[:-1], counts)
    return range_hashes(hashes, starts, np.minimum(starts + n, np.repeat(offsets[1:], counts))), out

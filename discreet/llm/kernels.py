"""NumPy kernels over the UTF-8 bytes of whole Arrow batches of texts.

Every function works on one byte array that holds many texts and on the
offsets between them, so no Python code runs per text or per word.  Hashes
are 64-bit polynomial prefix hashes: the hash of any byte range comes from
two prefix values, which makes words, lines and passages cost the same.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes that separate words: space, tab, line feed, vertical tab, form feed, carriage return.
SPACE = np.zeros(256, bool)
SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True
#: Lower-cases A-Z only.
FOLD = np.arange(256, dtype=np.uint8)
FOLD[65:91] += 32

_CODES = np.random.default_rng(7).integers(1, 2**64, 256, dtype=np.uint64)
_FOLDED_CODES = _CODES[FOLD]
_BASE = 0x9E3779B97F4A7C15
_UNBASE = pow(_BASE, -1, 2**64)


class _Tables(dict):
    """Tables made on demand in each process; they are not sent along with functions."""

    def __reduce__(self):
        return dict, ()


_powers: dict[int, np.ndarray] = _Tables()


def powers(base: int, n: int) -> np.ndarray:
    """``base ** 0 .. base ** (n - 1)`` modulo 2**64; the table grows on demand."""
    have = _powers.get(base)
    if have is None or len(have) < n:
        size = max(1 << 21, 1 << int(n).bit_length())
        steps = np.full(size, base, np.uint64)
        steps[0] = 1
        have = _powers[base] = np.multiply.accumulate(steps)
    return have[:n]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes (every input bit changes every output bit)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def prefix(values: np.ndarray) -> np.ndarray:
    """Prefix hashes of a sequence of 64-bit symbols, one longer than the sequence."""
    out = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * powers(_BASE, len(values)), out=out[1:])
    return out


def ranges(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of each range ``[start, end)``; equal content gives equal hashes anywhere."""
    if not len(starts):
        return np.zeros(0, np.uint64)
    return mix((sums[ends] - sums[starts]) * powers(_UNBASE, len(sums))[starts])


def codes(data: np.ndarray, fold: bool = False) -> np.ndarray:
    """The 64-bit symbol of each byte, with A-Z lower-cased on request."""
    return (_FOLDED_CODES if fold else _CODES)[data]


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a text column and its ``n + 1`` offsets; null counts as empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = pc.fill_null(column.cast(pa.large_binary()), b"")
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = column.buffers()
    at = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    whole = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return whole[at[0] : at[-1]], at - at[0]


def blocks(
    batches: Iterable[pa.RecordBatch], text: str, max_bytes: int = 1 << 20, max_rows: int = 1000
) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Cut batches into row slices of about ``max_bytes`` of text.

    Bounds the temporary arrays of a task; a longer text is a slice of its own.
    """
    for batch in batches:
        data, at = text_bytes(batch.column(text))
        i, n = 0, batch.num_rows
        while i < n:
            j = int(np.searchsorted(at, at[i] + max_bytes, "right")) - 1
            j = min(max(j, i + 1), i + max_rows, n)
            yield batch.slice(i, j - i), data[at[i] : at[j]], at[i : j + 1] - at[i]
            i = j


def runs(inside: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Maximal runs of true bytes, cut at text borders: starts, ends and text numbers."""
    first, last = inside.copy(), inside.copy()
    first[1:] &= ~inside[:-1]
    last[:-1] &= ~inside[1:]
    heads = at[:-1][at[:-1] < at[1:]]  # first byte of each text that has any
    first[heads] = inside[heads]
    tails = at[1:][at[:-1] < at[1:]] - 1
    last[tails] = inside[tails]
    starts, ends = np.flatnonzero(first), np.flatnonzero(last) + 1
    return starts, ends, np.searchsorted(at, starts, "right") - 1


def words(
    data: np.ndarray, at: np.ndarray, fold: bool = False
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Words between white space: hashes, starts, ends and text numbers."""
    starts, ends, text = runs(~SPACE[data], at)
    return ranges(prefix(codes(data, fold)), starts, ends), starts, ends, text


def counts(group: np.ndarray, n: int, weight: np.ndarray | None = None) -> np.ndarray:
    """Rows (or their summed weights) of each group 0 .. n - 1, as 64-bit integers."""
    return np.bincount(group, weight, n).astype(np.int64)


def repeats(group: np.ndarray, value: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each item: whether its value comes again, and came before, within its group."""
    key = mix(value ^ mix(group.astype(np.uint64) + np.uint64(1)))
    order = np.argsort(key, kind="stable")
    same = key[order][1:] == key[order][:-1]
    again, before = np.zeros(len(key), bool), np.zeros(len(key), bool)
    again[order[:-1]] = same
    before[order[1:]] = same
    return again, before

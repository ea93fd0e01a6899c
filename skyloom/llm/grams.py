"""Runs of consecutive bytes of whole texts as integers, block by block on Arrow buffers."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from skyloom.llm.shingles import text_buffer

BLOCK_BYTES = 1 << 20


def byte_blocks(texts: pa.Array, fold: np.ndarray, lead: int) -> Iterator[tuple[int, np.ndarray]]:
    """(first row, symbols, row starts) blocks of the texts' bytes after the ``fold`` table.

    Yields ``(row, data)`` where ``data`` holds ``lead`` spaces and then the
    folded bytes of a part of row ``row``; a long text comes as several parts,
    each led by the last ``lead`` symbols of the part before.
    """
    data, offsets = text_buffer(texts)
    space = np.full(lead, fold[32], dtype=fold.dtype)
    for row, (start, end) in enumerate(zip(offsets[:-1].tolist(), offsets[1:].tolist())):
        before = space
        for at in range(start, end, BLOCK_BYTES):
            part = np.concatenate([before, fold[data[at : min(at + BLOCK_BYTES, end)]]])
            yield row, part
            before = part[-lead:]


def grams(symbols: np.ndarray, size: int) -> np.ndarray:
    """Each run of ``size`` byte symbols as one unsigned integer, the oldest byte highest."""
    kind = np.uint32 if size <= 4 else np.uint64
    wide = symbols.astype(kind)
    out = wide[: len(wide) - size + 1].copy()
    for k in range(1, size):
        out <<= kind(8)
        out |= wide[k : len(wide) - size + 1 + k]
    return out


def letters_only() -> np.ndarray:
    """A table that lower-cases A-Z and turns every other ASCII byte that is no letter into a space."""
    fold = np.arange(256, dtype=np.uint8)
    fold[65:91] += 32
    fold[[b for b in range(128) if not chr(fold[b]).isalpha()]] = 32
    return fold

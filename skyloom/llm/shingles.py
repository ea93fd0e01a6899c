"""Words and word shingles of whole texts as 64-bit hashes, computed on Arrow buffers.

A word is a run of bytes other than ASCII white space, after lower-casing A-Z.
A document's shingles are the hashes of its runs of ``width`` consecutive
words; a document with fewer words has one shingle, its whole word sequence;
one without words has none.  Texts of any length are read block by block, so
the memory used does not grow with a text beyond 8 bytes for each word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: Bytes of text hashed at a time; temporary arrays take some 50 times as much.
BLOCK_BYTES = 1 << 19

_U = np.uint64
_BASE = 0x9E3779B97F4A7C15 | 1
_STEP = _U(0xD1342543DE82EF95)


def _powers(base: int, count: int) -> np.ndarray:
    out = np.full(count, base % 2**64, dtype=_U)
    out[0] = 1
    return np.multiply.accumulate(out)


_POWER = _powers(_BASE, BLOCK_BYTES + 1)
_INVERSE = _powers(pow(_BASE, -1, 2**64), BLOCK_BYTES + 1)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (a bijection)."""
    x = x ^ (x >> _U(30))
    x = x * _U(0xBF58476D1CE4E5B9)
    x = x ^ (x >> _U(27))
    x = x * _U(0x94D049BB133111EB)
    return x ^ (x >> _U(31))


_LOWER = np.arange(256, dtype=_U)
_LOWER[65:91] += _U(32)
_BYTE = mix((_LOWER + _U(1)) * _STEP)
_SPACE = np.zeros(256, dtype=bool)
_SPACE[[32, *range(9, 14)]] = True


def _block_words(data: np.ndarray, breaks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes and start positions of the words of at most BLOCK_BYTES bytes; no word spans a break."""
    word = ~_SPACE[data]
    opens = word.copy()
    opens[1:] &= ~word[:-1]
    at = breaks[breaks < len(data)]
    opens[at] |= word[at]
    closes = word.copy()
    closes[:-1] &= ~word[1:]
    before = at[at > 0] - 1
    closes[before] |= word[before]
    start, end = np.flatnonzero(opens), np.flatnonzero(closes) + 1
    total = np.zeros(len(data) + 1, dtype=_U)
    np.cumsum(_BYTE[data] * _POWER[: len(data)], out=total[1:])
    return mix((total[end] - total[start]) * _INVERSE[start] + (end - start).astype(_U)), start


def _long_text_words(data: np.ndarray) -> np.ndarray:
    """Word hashes of one text, cut into blocks at white space."""
    parts, at = [], 0
    while at < len(data):
        end = min(at + BLOCK_BYTES, len(data))
        if end < len(data):
            spaces = np.flatnonzero(_SPACE[data[at:end]])
            if not len(spaces):  # one word longer than a block: fold its blocks into one hash
                value, stop = _U(0), at
                while stop < len(data) and not _SPACE[data[stop]]:
                    piece = data[stop : stop + BLOCK_BYTES]
                    gap = np.flatnonzero(_SPACE[piece])
                    piece = piece[: gap[0]] if len(gap) else piece
                    value = mix(np.array([value * _STEP + np.sum(_BYTE[piece] * _POWER[: len(piece)])], dtype=_U))[0]
                    stop += len(piece)
                parts.append(np.array([value], dtype=_U))
                at = stop
                continue
            end = at + int(spaces[-1]) + 1
        parts.append(_block_words(data[at:end], np.zeros(1, dtype=np.int64))[0])
        at = end
    return np.concatenate(parts) if parts else np.zeros(0, dtype=_U)


def text_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string column and each row's start and end in them; null is empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_string()).fill_null("")
    if not len(texts):
        return np.zeros(0, dtype=np.uint8), np.zeros(1, dtype=np.int64)
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    raw = np.frombuffer(data, dtype=np.uint8) if data is not None and data.size else np.zeros(0, dtype=np.uint8)
    return raw, offsets


def word_hashes(texts: pa.Array) -> Iterator[np.ndarray]:
    """For each text in turn, the hashes of its words in order."""
    data, offsets = text_buffer(texts)
    row, rows = 0, len(offsets) - 1
    while row < rows:
        last = max(row + 1, int(np.searchsorted(offsets, offsets[row] + BLOCK_BYTES, side="right")) - 1)
        first_byte, end_byte = offsets[row], offsets[last]
        if end_byte - first_byte > BLOCK_BYTES:
            yield _long_text_words(data[first_byte:end_byte])
        elif end_byte == first_byte:
            yield from (np.zeros(0, dtype=_U) for _ in range(last - row))
        else:
            hashes, start = _block_words(data[first_byte:end_byte], offsets[row:last] - first_byte)
            cuts = np.searchsorted(start, offsets[row : last + 1] - first_byte)
            yield from (hashes[a:b] for a, b in zip(cuts[:-1], cuts[1:]))
        row = last


def shingles(words: np.ndarray, width: int = 5) -> np.ndarray:
    """The shingle hashes of a word sequence in text order, repeats included."""
    if not len(words):
        return words
    span = min(width, len(words))
    total = np.zeros(len(words) - span + 1, dtype=_U)
    for k in range(span):
        total = total * _STEP + words[k : len(words) - span + 1 + k]
    return mix(total + _U(span))


def shingle_set(words: np.ndarray, width: int = 5) -> np.ndarray:
    """The distinct shingle hashes, ascending."""
    return np.unique(shingles(words, width))

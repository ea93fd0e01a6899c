"""Token packing: whole documents in fixed windows, best fit decreasing.

Each task tokenizes its documents, cuts overlong ones into full windows, and
places the rest, longest first, into the open window that they fill most
tightly.  Open windows are found by a segment tree over remaining capacity.
Windows that are still open when a few million tokens have been placed are
offered to the documents that follow, so memory stays bounded and only the last
windows of a task carry padding.
"""

from __future__ import annotations

import re
from array import array
from collections.abc import Iterator
from functools import lru_cache
from string import ascii_lowercase

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_type

END_ID = 1
#: Tokens that wait at most before they are placed.
WAITING_TOKENS = 4_000_000
#: Pieces of closed windows that are handed on together; each holds up to four bytes for each place in a window.
CLOSED_PIECES = 500
#: Bytes of text tokenized at a time.
BLOCK_BYTES = 1 << 20
#: Different words, and characters in them, whose ids a task remembers.
REMEMBERED_WORDS, REMEMBERED_CHARACTERS = 300_000, 12_000_000


@lru_cache(maxsize=1)
def _tokenizer(path: str):
    import tokenizers

    return tokenizers.Tokenizer.from_file(path)


class WordIds:
    """Ids of texts by their words, for tokenizers in which white space only separates.

    Arrow splits the texts and numbers their different words, so each of these is
    looked up once in a block of texts, and the tokenizer only sees new ones.
    """

    def __init__(self, path: str):
        self.tokenizer = _tokenizer(path)
        self.lowers = self.tokenizer.normalizer.normalize_str("A") == "a"
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        # Plain words, with a mark after them or not, can go to the model directly if the tokenizer only cuts off the mark.
        split, letters = self.tokenizer.pre_tokenizer.pre_tokenize_str, ascii_lowercase
        cuts_marks = all([piece for piece, _ in split(self.tokenizer.normalizer.normalize_str(letters + mark))] == [letters, mark] for mark in ".,")
        self.plain = re.compile("([a-z]+)([.,]?)" if cuts_marks else "(?!)").fullmatch
        self.reset()

    def reset(self) -> None:
        self.numbers: dict[str, int] = {}
        self.characters = 0
        self.ids, self.ends = array("I"), array("q", [0])

    def _learn(self, words: list[str]) -> None:
        """Append the ids of words that are not known yet."""
        tokenize, marks = self.tokenizer.model.tokenize, {mark: [t.id for t in self.tokenizer.model.tokenize(mark)] for mark in ".,"} | {"": []}
        others = []
        for word in words:
            plain = self.plain(word)
            if plain is None:
                others.append(word)
                continue
            self.ids.extend([token.id for token in tokenize(plain[1])] + marks[plain[2]])
            self.numbers[word] = len(self.numbers)
            self.ends.append(len(self.ids))
        for at in range(0, len(others), 4096):
            part = others[at : at + 4096]
            found = self.tokenizer.encode(part, is_pretokenized=True, add_special_tokens=False)
            ends = np.cumsum(np.bincount(np.array(found.word_ids, dtype=np.int64), minlength=len(part))) + len(self.ids)
            self.numbers.update(zip(part, range(len(self.numbers), len(self.numbers) + len(part))))
            self.ids.extend(found.ids)
            self.ends.extend(ends.tolist())
        self.characters += sum(map(len, words))

    def _lookup(self, words: list[str]) -> np.ndarray:
        """The number of each of some different words, by which ``ends`` bounds its ids."""
        if len(self.numbers) > REMEMBERED_WORDS or self.characters > REMEMBERED_CHARACTERS:
            self.reset()
        self._learn([word for word in words if word not in self.numbers])
        return np.fromiter(map(self.numbers.__getitem__, words), np.int64, len(words))

    def _block(self, texts: pa.Array) -> Iterator[np.ndarray]:
        marked = np.zeros(len(texts), dtype=bool)
        for mark in self.special:
            marked |= pc.match_substring(texts, mark).to_numpy(zero_copy_only=False)
        lists = pc.ascii_split_whitespace(pc.ascii_lower(texts) if self.lowers else texts)
        words = lists.flatten().dictionary_encode()
        numbers = self._lookup(words.dictionary.to_pylist())[words.indices.to_numpy()]
        ids, ends = np.frombuffer(self.ids, np.uint32), np.frombuffer(self.ends, np.int64)
        starts = ends[numbers]
        lengths = ends[numbers + 1] - starts
        total = np.append(0, np.cumsum(lengths))
        found = ids[np.repeat(starts - total[:-1], lengths) + np.arange(total[-1])]
        bounds = total[np.append(0, np.cumsum(pc.list_value_length(lists).to_numpy()))]
        for row, (start, end) in enumerate(zip(bounds[:-1], bounds[1:])):
            if marked[row]:
                yield np.array(self.tokenizer.encode(texts[row].as_py(), add_special_tokens=False).ids, dtype=np.uint32)
            else:
                yield found[start:end]

    def encode(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """The ids of each text, as the tokenizer gives them without added special tokens; null is empty."""
        texts = texts.fill_null("")
        size = np.append(0, np.cumsum(pc.binary_length(texts).to_numpy(), dtype=np.int64))
        at = 0
        while at < len(texts):
            end = max(at + 1, int(np.searchsorted(size, size[at] + BLOCK_BYTES, side="right")) - 1)
            yield from self._block(texts.slice(at, end - at))
            at = end


class OpenWindows:
    """Open windows by remaining capacity, in a segment tree of counts."""

    def __init__(self, size: int):
        self.leaves = 1 << size.bit_length()
        self.count = [0] * (2 * self.leaves)
        self.windows: list[list] = [[] for _ in range(size + 1)]

    def _change(self, room: int, by: int) -> None:
        at = room + self.leaves
        while at:
            self.count[at] += by
            at >>= 1

    def put(self, room: int, window: list) -> None:
        self.windows[room].append(window)
        self._change(room, 1)

    def tightest(self, need: int) -> tuple[int, list] | None:
        """Take out the window with the least room for ``need``."""
        at = need + self.leaves
        if not self.count[at]:
            while at > 1 and (at & 1 or not self.count[at + 1]):  # up, until a right sibling holds a window
                at >>= 1
            if at <= 1:
                return None
            at += 1
            while at < self.leaves:
                at = 2 * at if self.count[2 * at] else 2 * at + 1
        room = at - self.leaves
        self._change(room, -1)
        return room, self.windows[room].pop()


def _windows(waiting: list[tuple], openings: OpenWindows, size: int) -> Iterator[list[tuple]]:
    """Place the waiting pieces (length, document, start, ids, tokens), longest first; yield windows that are full."""
    for piece in sorted(waiting, key=lambda p: -p[0]):
        found = openings.tightest(piece[0])
        room, window = found or (size, [])
        window.append(piece)
        if room == piece[0]:
            yield window
        else:
            openings.put(room - piece[0], window)


def pack(docs: DataFrame, tokenizer: str, size: int = 2048) -> DataFrame:
    """Pack the tokens of ``docs`` (doc_id, text) into sequences of at most ``size``.

    ``tokenizer`` is the path of a tokenizer file, the same on every machine,
    in whose vocabulary white space only separates words.  Each document ends
    with the id END_ID; a null or empty text is that id alone.  Returns one
    row for each piece: ``doc_id``, ``start`` (ids of the document before it),
    ``length``, ``ids`` (little-endian unsigned 32-bit), ``doc_tokens``,
    ``sequence_id`` and ``offset`` (its place in the sequence, without gaps).
    Only documents longer than ``size`` have several pieces.  Rows that repeat
    a doc_id are packed each on its own.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, openings = WordIds(tokenizer), OpenWindows(size)
        sequence, waiting, tokens = TaskContext.get().partitionId() << 36, [], 0
        rows: list[tuple] = []

        def close(window):
            nonlocal sequence
            offset = 0
            for length, doc_id, start, ids, total in window:
                rows.append((doc_id, start, length, ids, total, sequence, offset))
                offset += length
            sequence += 1

        def closed(least):
            while len(rows) > least:
                part = rows[:CLOSED_PIECES]
                del rows[:CLOSED_PIECES]
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*part), types)], names=names)

        for batch in batches:
            for doc_id, found in zip(batch.column("doc_id").to_pylist(), words.encode(batch.column("text"))):
                ids = np.append(found, np.uint32(END_ID)).astype("<u4")
                for start in range(0, len(ids), size):
                    part = ids[start : start + size]
                    piece = (len(part), doc_id, start, part.tobytes(), len(ids))
                    if len(part) == size:
                        close([piece])
                    else:
                        waiting.append(piece)
                        tokens += len(part)
                yield from closed(CLOSED_PIECES)
                if tokens > WAITING_TOKENS:
                    for window in _windows(waiting, openings, size):
                        close(window)
                    waiting, tokens = [], 0
        for window in _windows(waiting, openings, size):
            close(window)
        for left in openings.windows:
            for window in left:
                close(window)
        yield from closed(0)

    id_type = docs.schema["doc_id"].dataType
    names = ["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"]
    types = [to_arrow_type(id_type), pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64()]
    return docs.select("doc_id", "text").mapInArrow(
        run, f"doc_id {id_type.simpleString()}, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long")

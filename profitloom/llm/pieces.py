"""Texts cut into short pieces before their spaces, so that tokenizers see each recurring piece once.

The tokenizers used here never join a character and the white space after it in
one token, so the pieces' tokens are those of the whole text. A text with white
space that libraries judge differently, or with the string of a special token,
stays one piece.
"""

from __future__ import annotations

import os
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from .frames import LOWER, text_bytes

#: Memory for the values of pieces that a worker process remembers.
REMEMBERED_BYTES = 192 << 20
UNUSUAL = r"[\x0b\x0c\x1c-\x1f\x{85}\x{a0}\x{1680}\x{180e}\x{2000}-\x{200d}\x{2028}\x{2029}\x{202f}\x{205f}\x{2060}\x{3000}\x{feff}]|<\|"
_WHITE = np.zeros(256, bool)
_MARK, _LETTER = np.zeros(256, bool), np.zeros(256, bool)
_MARK[list(b".,;:!?")] = True
_LETTER[[*range(65, 91), *range(97, 123)]] = True
_WHITE[[0x20, *range(0x09, 0x0E)]] = True


def cut(column: pa.Array, marks: bool = False, lower: bool = False) -> tuple[np.ndarray, pa.Array, np.ndarray]:
    """Pieces of all rows as codes into their distinct texts, and the first piece of each row.

    With ``marks``, pieces also end before a punctuation mark that follows a
    letter, where many tokenizers always split. ``lower`` puts A-Z in lower case,
    for tokenizers that do so anyway.
    """
    data, at = text_bytes(column)
    begin = np.zeros(len(data) + 1, bool)
    if len(data):
        whole, data = data, LOWER[data] if lower else data
        begin[1:-1] = (data[1:] == 0x20) & ~_WHITE[data[:-1]]
        if marks:
            begin[1:-1] |= _MARK[data[1:]] & _LETTER[data[:-1]]
    for i in np.flatnonzero(pc.match_substring_regex(column.fill_null(""), UNUSUAL).to_numpy(zero_copy_only=False)):
        begin[at[i] : at[i + 1]] = False
        if lower:  # special tokens are told by their case
            data[at[i] : at[i + 1]] = whole[at[i] : at[i + 1]]
    begin[at[1:] - 1] = False  # a piece is never a space alone, which has no tokens of its own for some tokenizers
    begin[at] = True
    offsets = np.flatnonzero(begin)
    texts = pa.LargeStringArray.from_buffers(len(offsets) - 1, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data))
    coded = texts.dictionary_encode()
    return coded.indices.to_numpy(), coded.dictionary, np.searchsorted(offsets, at)


def spread(flat: np.ndarray, size: np.ndarray, codes: np.ndarray) -> np.ndarray:
    """The parts of ``flat`` (of sizes ``size``) that the codes name, one after another."""
    n = size[codes]
    start = np.cumsum(size) - size
    return flat[np.repeat(start[codes] - (np.cumsum(n) - n), n) + np.arange(int(n.sum()))]


class Memory:
    """Values of pieces, computed when first seen. Pieces that don't come again for long are forgotten.

    ``piece_bytes`` is about what one piece takes with its value, besides its text.
    """

    def __init__(self, values: Callable[[list[str]], list], piece_bytes: int = 150):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark has given every core a task already
        self.values, self.piece_bytes = values, piece_bytes
        self.recent, self.earlier, self.bytes = {}, {}, 0

    def __call__(self, texts: pa.Array) -> list:
        texts, recent, earlier = texts.to_pylist(), self.recent, self.earlier
        missing = [x for x in texts if x not in recent]
        recent.update((x, earlier[x]) for x in missing if x in earlier)
        new = [x for x in missing if x not in earlier]
        recent.update(zip(new, self.values(new), strict=True))
        found = [recent[x] for x in texts]
        self.bytes += sum(map(len, missing)) * 4 + len(missing) * self.piece_bytes
        if self.bytes > REMEMBERED_BYTES // 2:
            self.recent, self.earlier, self.bytes = {}, recent, 0
        return found


def ids_of(column: pa.Array, memory: Memory, lower: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """Token ids of all rows, and the offset of each row; the values of ``memory`` are 32-bit ids as bytes."""
    codes, texts, first = cut(column, marks=True, lower=lower)
    values = memory(texts)
    size = np.fromiter(map(len, values), np.int64, len(values)) // 4
    ids = spread(np.frombuffer(b"".join(values), np.uint32), size, codes)
    return ids, np.concatenate([[0], np.cumsum(size[codes])])[first]

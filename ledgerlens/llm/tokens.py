"""Hashes of all words in a batch of texts, computed on whole byte buffers."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

DOCS_AT_ONCE = 1_000
PIECE = 1 << 16  # bytes that are hashed at a time; such arrays stay in a core's cache
ODD = 0x9E3779B97F4A7C15
_INVERSE = pow(ODD, -1, 1 << 64)


def word_bytes() -> np.ndarray:
    """For each byte value a random number, 0 for what separates words; ASCII capitals count as small letters.

    Words are runs of ASCII letters and digits and of all bytes beyond ASCII.
    """
    codes = np.random.default_rng(11).integers(1, 1 << 63, 256, dtype=np.uint64)
    inside = [b >= 128 or chr(b).isalnum() for b in range(256)]
    codes[~np.array(inside)] = 0
    codes[65:91] = codes[97:123]
    return codes


class Hasher:
    """64-bit word hashes by a polynomial over the bytes, from running sums."""

    def __init__(self) -> None:
        self.codes = word_bytes()
        self.up = np.cumprod(np.r_[np.uint64(1), np.full(PIECE, ODD, np.uint64)])
        self.down = np.cumprod(np.r_[np.uint64(1), np.full(PIECE, _INVERSE, np.uint64)])

    def words(self, data: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Hash of every word in `data`, and the text it belongs to; `starts` has the texts' first bytes."""
        values, texts = [np.empty(0, np.uint64)], [np.empty(0, np.int64)]
        length = 0  # bytes so far of a word that reaches the end of a piece
        for at in range(0, len(data), PIECE):
            code = self.codes[data[at : at + PIECE]]
            inside = code != 0
            edge = np.zeros(len(code) + 1, bool)
            edge[starts[np.searchsorted(starts, at) : np.searchsorted(starts, at + len(code))] - at] = True
            begin = np.flatnonzero(inside & (edge[:-1] | ~np.r_[False, inside[:-1]]))
            end = np.flatnonzero(inside & (edge[1:] | ~np.r_[inside[1:], False])) + 1
            total = np.r_[np.uint64(0), np.cumsum(code * self.up[: len(code)])]
            value = (total[end] - total[begin]) * self.down[begin]
            before = length
            length = int(end[-1] - begin[-1]) if len(end) and end[-1] == len(code) else 0
            if before and inside[0] and not edge[0]:  # goes on with the last word of the piece before
                values[-1][-1:] += value[:1] * np.uint64(pow(ODD, before, 1 << 64))
                length += before if length == len(code) else 0
                value, begin = value[1:], begin[1:]
            if len(value):
                values.append(value)
                texts.append(np.searchsorted(starts, begin + at, "right") - 1)
        value = np.concatenate(values)
        return value ^ (value >> np.uint64(32)), np.concatenate(texts)


def hashed_words(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray]]:
    """Ids (first column), word hashes and the index of each word's text, for some documents at a time.

    The second column has the texts as bytes; null counts as empty.
    """
    hasher = Hasher()
    for batch in batches:
        for at in range(0, len(batch), DOCS_AT_ONCE):
            part = batch.slice(at, DOCS_AT_ONCE)
            texts = pa.concat_arrays([part.column(1).fill_null(b"")])
            offsets = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset : texts.offset + len(texts) + 1]
            data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[offsets[0] : offsets[-1]]
            yield part.column(0), *hasher.words(data, (offsets[:-1] - offsets[0]).astype(np.int64))

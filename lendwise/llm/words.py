"""Split whole columns of text into words with array operations.

A word is a run of bytes outside a set of separator bytes.  UTF-8 keeps every
byte of a multi-byte character at 0x80 or above, so classes of ASCII separators
can be applied to bytes, and a batch of documents is split without a loop over
its words.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

#: Text handled at once in a Python worker; a longer text is still handled whole.
SLICE_BYTES = 4_000_000

_BYTES = np.arange(256, dtype=np.uint8)
_LOWER = np.where((_BYTES >= 0x41) & (_BYTES <= 0x5A), _BYTES + 0x20, _BYTES).astype(np.uint8)
#: Words between spaces and ASCII white space.
SPACED = ~((_BYTES == 0x20) | ((_BYTES >= 0x09) & (_BYTES <= 0x0D)))
#: Keeps the first n bytes of eight.
_MASKS = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)
#: Words of ASCII letters, digits and all characters beyond ASCII.
ALPHANUMERIC = (
    ((_BYTES >= 0x30) & (_BYTES <= 0x39)) | ((_BYTES >= 0x41) & (_BYTES <= 0x5A))
    | ((_BYTES >= 0x61) & (_BYTES <= 0x7A)) | (_BYTES >= 0x80)
)


class Words(NamedTuple):
    """The words of some texts, one after another."""

    letters: np.ndarray  #: the bytes of all words, without separators
    offsets: np.ndarray  #: word i has the bytes offsets[i] to offsets[i + 1]
    bounds: np.ndarray  #: text i has the words bounds[i] to bounds[i + 1]

    def strings(self) -> pa.Array:
        return pa.Array.from_buffers(
            pa.large_string(), len(self.offsets) - 1,
            [None, pa.py_buffer(self.offsets), pa.py_buffer(self.letters)])

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word, the same in every batch; it reads eight bytes at a time."""
        left = np.diff(self.offsets)
        total = mix(left.astype(np.uint64) + np.uint64(1))
        padded = np.append(self.letters, np.zeros(8, np.uint8))
        eights = np.ndarray(len(padded) - 7, "<u8", padded, strides=(1,))
        at, some = self.offsets[:-1], None
        while len(at):
            part = eights[at] & _MASKS[np.minimum(left, 8)]
            if some is None:
                total = mix(total ^ part)
                some = np.flatnonzero(left > 8)
                at, left = at[some] + 8, left[some] - 8
            else:
                total[some] = mix(total[some] ^ part)
                on = left > 8
                some, at, left = some[on], at[on] + 8, left[on] - 8
        return total


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts in a row, and where each begins and ends; null is empty."""
    texts = texts.cast(pa.large_string()).fill_null("")
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64)[texts.offset: texts.offset + len(texts) + 1]
    if data is None or not len(bounds) or bounds[0] == bounds[-1]:
        return np.empty(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[bounds[0]: bounds[-1]], bounds - bounds[0]


def split_words(texts: pa.Array, word_bytes: np.ndarray = SPACED, lower: bool = False) -> Words:
    """Split texts into runs of ``word_bytes``; ``lower`` turns A-Z into a-z first."""
    data, text_bounds = text_bytes(texts)
    inside = word_bytes[data]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    first = text_bounds[:-1][text_bounds[:-1] < len(data)]
    begins[first] = inside[first]
    letters = data[inside]
    starts = np.flatnonzero(begins[inside])
    offsets = np.append(starts, len(letters)).astype(np.int64)
    bounds = np.searchsorted(np.flatnonzero(begins), text_bounds)
    return Words(_LOWER[letters] if lower else letters, offsets, bounds)


def take_words(words: Words, which: np.ndarray) -> Words:
    """Some of the words, as the words of one text."""
    sizes = np.diff(words.offsets)[which]
    offsets = np.concatenate([[0], np.cumsum(sizes)])
    source = np.arange(offsets[-1]) + np.repeat(words.offsets[which] - offsets[:-1], sizes)
    return Words(words.letters[source], offsets, np.array([0, len(which)]))


def slices(batches: Iterator[pa.RecordBatch], column: str = "text") -> Iterator[pa.RecordBatch]:
    """Cut Arrow batches so that each holds about SLICE_BYTES of text, or one longer text."""
    for batch in batches:
        _, bounds = text_bytes(batch.column(column))
        start = 0
        while start < batch.num_rows:
            end = int(np.searchsorted(bounds, bounds[start] + SLICE_BYTES, side="right")) - 1
            end = min(max(end, start + 1), batch.num_rows)
            yield batch.slice(start, end - start)
            start = end


def owners(bounds: np.ndarray) -> np.ndarray:
    """For each word, the number of its text."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that every bit depends on all others."""
    with np.errstate(over="ignore"):
        x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
        x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
        return x ^ (x >> np.uint64(31))


def window_hashes(hashes: np.ndarray, length: int, base: int = 0x9E3779B97F4A7C15) -> np.ndarray:
    """A hash of every ``length`` consecutive values, by doubling: as many as there are windows."""
    count = len(hashes) - length + 1
    if count <= 0:
        return np.empty(0, np.uint64)
    modulus = 1 << 64
    total, covered = None, 0
    power, span = hashes, 1
    with np.errstate(over="ignore"):
        while True:
            if length & span:
                part = power[covered: covered + count]
                total = part.copy() if total is None else total + part * np.uint64(pow(base, covered, modulus))
                covered += span
            if covered == length:
                return mix(total)
            power = power[: len(power) - span] + power[span:] * np.uint64(pow(base, span, modulus))
            span *= 2

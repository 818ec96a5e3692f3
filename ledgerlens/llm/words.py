"""Words of whole texts as integer codes, computed on Arrow arrays inside Spark tasks.

A word is a run of characters other than space and the control characters tab to carriage
return. Words are compared as they are written: case and punctuation count.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 8 << 20


@dataclass
class Words:
    """Words of several texts, one after another.

    ``codes[starts[i]:starts[i + 1]]`` are the words of text ``i``, as positions in
    ``vocabulary``.
    """

    codes: np.ndarray
    starts: np.ndarray
    vocabulary: pa.Array

    def texts(self) -> np.ndarray:
        """The text that each word belongs to."""
        return np.repeat(np.arange(len(self.starts) - 1), np.diff(self.starts))


def split_words(texts: pa.Array) -> Words:
    """Split texts into words; a null text has none."""
    lists = pc.ascii_split_whitespace(pc.fill_null(texts, ""))
    offsets = np.asarray(lists.offsets, dtype=np.int64)
    encoded = lists.flatten().dictionary_encode()
    vocabulary = encoded.dictionary
    codes = np.asarray(encoded.indices)
    filled = np.asarray(pc.binary_length(vocabulary))[codes] > 0 if len(codes) else np.zeros(0, dtype=bool)
    before = np.concatenate(([0], np.cumsum(filled)))
    return Words(codes[filled], before[offsets - offsets[0]], vocabulary)


def slices(length: int, sizes: np.ndarray, limit: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Cut ``length`` rows into runs of at most ``limit`` bytes; a larger row is a run of its own."""
    start, held = 0, 0
    for i in range(length):
        if i > start and held + sizes[i] > limit:
            yield start, i
            start, held = i, 0
        held += int(sizes[i])
    if start < length:
        yield start, length


def text_slices(texts: pa.Array, limit: int = SLICE_BYTES) -> Iterator[pa.Array]:
    """Cut an array of texts so that what a task derives from one slice stays small."""
    sizes = np.asarray(pc.fill_null(pc.binary_length(texts), 0))
    for start, end in slices(len(texts), sizes, limit):
        yield texts.slice(start, end - start)


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread integers evenly over 64 bits; different integers stay different."""
    x = values.astype(np.uint64) + np.uint64(0x9E3779B97F4A7C15)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))

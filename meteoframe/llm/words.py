"""Splitting whole texts into words, many texts at a time.

A word is a run of characters other than space, tab, line feed, vertical
tab, form feed and carriage return.  Equal words of a batch share one entry
of its vocabulary, so costly work runs once per different word.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: The same words as a regular expression.
WORD = r"[^\x20\x09-\x0D]+"


class Words(NamedTuple):
    """Words of a batch: text ``i`` holds ``vocabulary[index[bounds[i]:bounds[i + 1]]]``."""

    vocabulary: pa.Array
    index: np.ndarray
    bounds: np.ndarray

    def text_of_word(self) -> np.ndarray:
        """The number of the text that each word stands in."""
        return np.repeat(np.arange(len(self.bounds) - 1), np.diff(self.bounds))


def split_words(texts: pa.Array) -> Words:
    """Words of every text; a null text has none."""
    lists = pc.ascii_split_whitespace(pc.fill_null(texts, ""))
    coded = lists.flatten().dictionary_encode()
    bounds = lists.offsets.to_numpy().astype(np.int64)
    bounds -= bounds[0]
    index = coded.indices.to_numpy(zero_copy_only=False)
    blank = pc.index(coded.dictionary, "").as_py()  # made where white space opens or closes a text
    if blank >= 0:
        real = index != blank
        bounds = np.concatenate([[0], np.cumsum(real)])[bounds]
        index = index[real]
    return Words(coded.dictionary, index, bounds)


def take_runs(values: np.ndarray, bounds: np.ndarray, index: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Runs ``values[bounds[i]:bounds[i + 1]]`` for each ``i`` of ``index``, end to end, and their bounds."""
    lengths = np.diff(bounds)[index]
    ends = np.concatenate([[0], np.cumsum(lengths)])
    places = np.repeat(bounds[:-1][index] - ends[:-1], lengths)
    places += np.arange(len(places))
    return values[places], ends

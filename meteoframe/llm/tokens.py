"""Token ids of whole texts, cut into pieces.

The tokenizer must drop white space and never join words across it (as BPE
models with word ends do): a text's ids are then the ids of its words, so
each different word of a batch is encoded once and remembered by the worker.
"""

from __future__ import annotations

import os
import zlib
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, LongType, StructField, StructType

from meteoframe.llm.batches import add_columns
from meteoframe.llm.words import split_words, take_runs

#: Different words remembered by a worker before it starts afresh.
REMEMBERED = 250_000

#: Letters that lower-casing and composing treat alone, then marks that start no contraction.
PLAIN = r"^(?P<letters>[A-Za-zÀ-ÖØ-öø-ÿ]+)(?P<marks>[!-&(-/:-@\[-`{-~]*)$"


class WordEncoder:
    """Ids of words by one tokenizer file."""

    def __init__(self, path: str) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task per core
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.known: dict[str, bytes] = {}

    def units(self, units: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of short strings, end to end, and their bounds."""
        if len(self.known) > REMEMBERED:
            self.known.clear()
        new = [x for x in units if x not in self.known]
        for start in range(0, len(new), 10_000):
            part = new[start : start + 10_000]
            coded = self.tokenizer.encode_batch_fast(part, add_special_tokens=False)
            self.known.update((x, np.array(y.ids, "<u4").tobytes()) for x, y in zip(part, coded))
        ids = [self.known[x] for x in units]
        return np.frombuffer(b"".join(ids), "<u4"), np.cumsum([0, *map(len, ids)]) // 4

    def vocabulary(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of words.  Letters and the marks after them are looked up apart: far fewer differ."""
        parts = pc.extract_regex(words, PLAIN)
        plain = parts.is_valid()
        letters = pc.if_else(plain, pc.utf8_lower(parts.field("letters")), words).dictionary_encode()
        marks = pc.if_else(plain, parts.field("marks"), "").dictionary_encode()
        ids, bounds = self.units(letters.dictionary.to_pylist() + marks.dictionary.to_pylist())
        index = np.empty(2 * len(words), np.int64)
        index[::2] = letters.indices.to_numpy(zero_copy_only=False)
        index[1::2] = marks.indices.to_numpy(zero_copy_only=False) + len(letters.dictionary)
        ids, bounds = take_runs(ids, bounds, index)
        return ids, bounds[::2]


@lru_cache(maxsize=2)
def encoder(path: str) -> WordEncoder:
    """The worker's encoder for a tokenizer file."""
    return WordEncoder(path)


def token_ids(texts: pa.Array, path: str, closing: int) -> tuple[np.ndarray, np.ndarray]:
    """Ids of every text followed by ``closing``, end to end, and their bounds."""
    words = split_words(texts)
    ids, bounds = encoder(path).vocabulary(words.vocabulary)
    closed = np.concatenate([ids, np.array([closing], ids.dtype)])
    edges = np.concatenate([bounds, [len(closed)]])
    index = np.insert(words.index.astype(np.int64), words.bounds[1:], len(words.vocabulary))
    flat, ends = take_runs(closed, edges, index)
    return flat, ends[words.bounds + np.arange(len(words.bounds))]


def token_pieces(
    df: DataFrame, tokenizer: str, capacity: int, text: str = "text", closing: int = 0, with_ids: bool = True
) -> DataFrame:
    """One row per piece of at most ``capacity`` ids of each text.

    Adds ``piece`` (from 0), ``start`` (ids of the text before it),
    ``length``, ``ids_crc32`` (of the ids as little-endian unsigned 32-bit
    numbers) and, unless ``with_ids`` is false, ``ids``; drops ``text``.
    ``closing`` ends every text, so a null or empty text gives one piece of
    length 1.  Repeated rows give repeated pieces.
    """
    kinds = {"piece": IntegerType(), "start": LongType(), "length": LongType(), "ids_crc32": LongType()}
    if with_ids:
        kinds["ids"] = ArrayType(IntegerType())
    piece = StructType([StructField(k, v) for k, v in kinds.items()])

    def cut(texts: pa.Array) -> list:
        flat, bounds = token_ids(texts, tokenizer, closing)
        lengths = np.diff(bounds)
        pieces = -(-lengths // capacity)
        ends = np.concatenate([[0], np.cumsum(pieces)])
        number = np.arange(ends[-1]) - np.repeat(ends[:-1], pieces)
        start = number * capacity
        length = np.minimum(np.repeat(lengths, pieces) - start, capacity)
        at = np.repeat(bounds[:-1], pieces) + start
        raw = memoryview(flat.tobytes())
        crc = [zlib.crc32(raw[4 * a : 4 * (a + n)]) for a, n in zip(at.tolist(), length.tolist())]
        columns = [pa.array(number, pa.int32()), pa.array(start), pa.array(length), pa.array(crc, pa.int64())]
        if with_ids:
            columns.append(pa.ListArray.from_arrays(np.append(at, len(flat)).astype(np.int32), flat.astype(np.int32)))
        rows = pa.StructArray.from_arrays(columns, names=piece.names)
        return [pa.ListArray.from_arrays(ends.astype(np.int32), rows)]

    found = add_columns(df, text, StructType([StructField("_pieces", ArrayType(piece))]), cut)
    kept = [c for c in df.columns if c != text and c not in piece.names]
    return found.select(*kept, F.inline("_pieces"))

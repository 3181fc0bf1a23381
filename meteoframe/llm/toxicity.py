"""Toxicity scores by FTRL-proximal logistic regression over hashed word n-grams.

A text's features are its words, neighbouring pairs and pairs that skip a
word, hashed to a fixed number of buckets and counted once.  The learner
keeps a learning rate per feature and an L1 penalty that leaves most weights
at exactly zero, so the model is a short list that every task can hold.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, IntegerType, StructField, StructType

from meteoframe.llm.batches import add_columns
from meteoframe.llm.storage import stored
from meteoframe.llm.words import split_words

#: Hash buckets, as a power of two.
BITS = 20

#: Marks that do not belong to a word.
MARKS = ".,;:!?\"'()[]{}<>|#*$%&-_"

MIX = [np.uint64(x | 1) for x in (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xD6E8FEB86659FD93)]


class Model(NamedTuple):
    """Buckets with a weight other than zero, in order, and their weights."""

    buckets: np.ndarray
    weights: np.ndarray
    bias: float


def features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The buckets of all n-grams and skip-grams of every text, and the text each belongs to."""
    words = split_words(texts)
    plain = pc.utf8_trim(pc.utf8_lower(words.vocabulary), characters=MARKS)
    digest = xxhash.xxh3_64_intdigest
    hashes = np.fromiter((digest(x) for x in plain.to_pylist()), np.uint64, len(plain))[words.index]
    owner = words.text_of_word()
    shift = np.uint64(64 - BITS)
    buckets, owners = [(hashes * MIX[0]) >> shift], [owner]
    for gap in (1, 2):
        same = owner[gap:] == owner[:-gap]
        pair = (hashes[:-gap] * MIX[1] + (hashes[gap:] ^ (hashes[gap:] >> np.uint64(31))) * MIX[2]) * MIX[gap + 1]
        buckets.append((pair >> shift)[same])
        owners.append(owner[gap:][same])
    return np.concatenate(buckets).astype(np.int64), np.concatenate(owners)


def once(buckets: np.ndarray, owners: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each text's different buckets, sorted by text."""
    pairs = np.unique((owners << BITS) | buckets)
    return pairs & ((1 << BITS) - 1), pairs >> BITS


def train(
    examples: list[np.ndarray], labels: list[int], alpha: float = 1.0, beta: float = 1.0, l1: float = 10.0, l2: float = 1.0, passes: int = 6
) -> Model:
    """Fit weights by FTRL-proximal steps, one example at a time, in an order drawn per pass."""
    total, squares = np.zeros(1 << BITS), np.zeros(1 << BITS)
    bias_total = bias_squares = bias = 0.0
    rng = np.random.default_rng(5)

    def weight(at: np.ndarray | slice) -> np.ndarray:
        z = total[at]
        shrunk = np.sign(z) * np.maximum(np.abs(z) - l1, 0)
        return -shrunk / ((beta + np.sqrt(squares[at])) / alpha + l2)

    for _ in range(passes):
        for i in rng.permutation(len(examples)):
            at = examples[i]
            own, seen = weight(at), squares[at]
            error = 1 / (1 + np.exp(-np.clip(bias + own.sum(), -35, 35))) - labels[i]
            total[at] += error - (np.sqrt(seen + error * error) - np.sqrt(seen)) / alpha * own
            squares[at] = seen + error * error
            bias_total += error - (np.sqrt(bias_squares + error * error) - np.sqrt(bias_squares)) / alpha * bias
            bias_squares += error * error
            bias = -bias_total / ((beta + np.sqrt(bias_squares)) / alpha)
    weights = weight(slice(None))
    used = np.flatnonzero(weights)
    return Model(used, weights[used], float(bias))


def longest_within(sizes: np.ndarray, most: int) -> int:
    """The largest size up to which all ``sizes`` together stay within ``most``."""
    ordered = np.sort(sizes)
    over = np.searchsorted(np.cumsum(ordered), most, "right")
    return int(ordered[over]) - 1 if over < len(ordered) else int(ordered.max(initial=0))


def fit(sample: DataFrame, text: str = "text", most: int = 40_000_000) -> Model:
    """Learn from a bounded sample of documents with a 0/1 ``label``.

    Features are made where the texts are; only bucket numbers reach the
    driver, ``most`` in all: if the sample has more, its longest documents
    are not learned from.  Without any example nothing counts as toxic: every text scores next to 0.
    """

    def compute(texts: pa.Array) -> list:
        buckets, owners = once(*features(texts))
        bounds = np.searchsorted(owners, np.arange(len(texts) + 1))
        return [pa.ListArray.from_arrays(bounds.astype(np.int32), buckets.astype(np.int32))]

    kind = StructType([StructField("_buckets", ArrayType(IntegerType()))])
    rows = stored(add_columns(sample.select("doc_id", text, "label"), text, kind, compute).drop(text), "toxicity-features")
    size = F.size("_buckets")
    sizes = rows.select(size.alias("n")).toArrow()["n"].to_numpy()
    table = rows.where(size <= longest_within(sizes, most)).toArrow().sort_by("doc_id")
    examples = [x.values.to_numpy() for x in table["_buckets"]]
    if not examples:
        return Model(np.zeros(0, np.int64), np.zeros(0), -35.0)
    return train(examples, table["label"].to_pylist())


def score(docs: DataFrame, model: Model, text: str = "text", name: str = "score") -> DataFrame:
    """Add the probability (0 to 1) that a whole text is toxic; null and empty texts get the bias alone."""

    def compute(texts: pa.Array) -> list:
        known = np.zeros(1 << BITS, bool)
        known[model.buckets] = True
        buckets, owners = features(texts)
        hit = known[buckets]
        buckets, owners = once(buckets[hit], owners[hit])
        gain = model.weights[np.searchsorted(model.buckets, buckets)]
        logit = model.bias + np.bincount(owners, gain, len(texts))
        return [1 / (1 + np.exp(-np.clip(logit, -35, 35)))]

    return add_columns(docs, text, StructType([StructField(name, DoubleType())]), compute)

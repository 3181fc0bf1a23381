"""Language of texts by a linear-chain conditional random field over words.

Each word's score for each language sums the weights of its lexicon entry
(the word itself) and of its byte n-grams, those at its ends being its
affixes.  Learned transitions say how likely neighbouring words change
language, and the forward-backward algorithm gives each word's probability
of each language in its context, also where a text switches between them.
A text takes the language that holds most of its words.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, StringType, StructField, StructType

from meteoframe.llm.batches import add_columns
from meteoframe.llm.learning import held_out, seeded
from meteoframe.llm.words import split_words

#: Hash buckets of word features, as a power of two.
BITS = 18

#: Words worked on at once; texts are blocks of so many words, with messages carried from block to block.
CHAIN = 64

#: Language of texts without letters.
UNKNOWN = "und"

MARKS = ".,;:!?\"'()[]{}<>|#*$%&-_"


class Model(NamedTuple):
    """Languages, the weights of features (bucket, language) and of changes (from, to)."""

    languages: list[str]
    weights: np.ndarray
    changes: np.ndarray


def features(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of the features of each word, and the word each belongs to.  Words without letters have none."""
    plain = pc.utf8_trim(pc.utf8_lower(words), characters=MARKS)
    plain = pc.if_else(pc.match_substring_regex(plain, r"\pL"), plain, "")
    closed = pc.binary_join_element_wise("\x02", plain, "\x03", "").cast(pa.large_string())
    _, offsets, data = closed.buffers()
    bounds = np.frombuffer(offsets, np.int64)[closed.offset : closed.offset + len(closed) + 1]
    raw = np.frombuffer(data, np.uint8)[bounds[0] : bounds[-1]].astype(np.uint64)
    bounds = bounds - bounds[0]
    size = np.diff(bounds)
    owner = np.repeat(np.arange(len(words)), size)
    real = size[owner] > 2
    buckets, owners = [], []
    code = np.zeros(len(raw), np.uint64)
    for n in range(1, 5):
        code = code[: len(raw) - n + 1] * np.uint64(257) + raw[n - 1 :] + np.uint64(1)
        whole = (owner[: len(code)] == owner[n - 1 :]) & real[: len(code)]
        buckets.append((code[whole] * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - BITS))
        owners.append(owner[: len(code)][whole])
    spread = (raw + np.uint64(1)) * (np.uint64(0xC2B2AE3D27D4EB4F) ** (np.arange(len(raw)) - bounds[owner]).astype(np.uint64))
    entry = np.add.reduceat(spread, bounds[:-1]) if len(words) else spread
    some = np.flatnonzero(size > 2)
    buckets.append(((entry[some] ^ (entry[some] >> np.uint64(32))) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - BITS))
    owners.append(some)
    return np.concatenate(buckets).astype(np.int64), np.concatenate(owners)


def word_scores(weights: np.ndarray, buckets: np.ndarray, owners: np.ndarray, count: int) -> np.ndarray:
    """The score of each word for each language."""
    return np.stack([np.bincount(owners, w[buckets], count) for w in weights.T], axis=1).reshape(count, -1)


def local_odds(scores: np.ndarray, there: np.ndarray) -> np.ndarray:
    """The odds that each word alone gives the languages."""
    local = np.exp(np.maximum(scores - scores.max(axis=2, keepdims=True), -30))  # no word rules a language out
    local[~there] = 1
    return local


def messages(scores: np.ndarray, there: np.ndarray, changes: np.ndarray, blocks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """What the words before and after each block say about the languages at its ends.

    ``blocks`` is the number of blocks of each text, which follow each other.
    All blocks are first summed up side by side, as a table from the language
    of their first word to that of their last; then messages go through the
    texts a block at a time.
    """
    step, local = np.exp(changes).astype(scores.dtype), local_odds(scores, there)
    through = local[0][:, :, None] * np.eye(len(step), dtype=scores.dtype)
    for t in range(1, len(local)):
        through = np.where(there[t][:, None, None], (through @ step) * local[t][:, None, :], through)
        through /= through.sum((1, 2), keepdims=True)
    before, after = np.ones((2, *local[0].shape), scores.dtype)
    last = np.cumsum(blocks) - 1
    first = last - blocks + 1
    for i in range(1, int(blocks.max(initial=0))):
        ahead, back = first[blocks > i] + i, last[blocks > i] - i
        said = np.einsum("cs,csl->cl", before[ahead - 1], through[ahead - 1]) @ step
        before[ahead] = said / said.sum(1, keepdims=True)
        said = np.einsum("csl,cl->cs", through[back + 1], after[back + 1]) @ step.T
        after[back] = said / said.sum(1, keepdims=True)
    return before, after


def forward_backward(
    scores: np.ndarray, there: np.ndarray, changes: np.ndarray, before: np.ndarray | float = 1.0, after: np.ndarray | float = 1.0
) -> tuple[np.ndarray, np.ndarray]:
    """Probabilities of each language at each place of many chains, and the expected changes over all.

    ``scores`` is (place, chain, language); places where ``there`` is false
    lie behind a chain's end.  ``before`` and ``after`` are messages from the
    words around each chain.
    """
    step = np.exp(changes)
    local = local_odds(scores, there)
    ahead = np.empty_like(local)
    for t in range(len(local)):
        ahead[t] = local[t] * before if t == 0 else (ahead[t - 1] @ step) * local[t]
        ahead[t] /= ahead[t].sum(1, keepdims=True)
    back = np.ones_like(local[0]) * after
    share = np.empty_like(local)
    pairs = np.zeros_like(step)
    for t in range(len(local) - 1, -1, -1):
        share[t] = ahead[t] * back
        share[t] /= share[t].sum(1, keepdims=True)
        if t:
            after = np.where(there[t][:, None], local[t] * back, 0)
            both = ahead[t - 1] @ step
            norm = np.where(there[t], (both * after).sum(1), 1)[:, None]
            pairs += step * (ahead[t - 1].T @ (after / norm))
            back = np.where(there[t][:, None], (local[t] * back) @ step.T, back)
            back /= back.sum(1, keepdims=True)
    return share, pairs


def chains(bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places (place in chain, chain) of the words of texts cut into chains, as word numbers, and which are there."""
    count = -(-np.diff(bounds) // CHAIN)
    first = np.repeat(bounds[:-1], count) + CHAIN * (np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count))
    places = first[None, :] + np.arange(CHAIN)[:, None]
    there = places < np.repeat(bounds[1:], count)[None, :]
    return np.where(there, places, 0), there


def train(texts: list[str], labels: list[str], passes: int = 60, rate: float = 0.1, decay: float = 1e-4) -> Model:
    """Fit weights to short passages of one language each by gradient steps on the likelihood of all their words.

    Half of the passages are joined with the half of another, so that the
    changes between languages are learned too.
    """
    languages = sorted(set(labels))
    rng = np.random.default_rng(7)
    words = split_words(pa.array(texts, pa.string()))
    gold = np.repeat([languages.index(x) for x in labels], np.diff(words.bounds)).astype(np.int64)
    places, there = chains(words.bounds)
    mixed = rng.permutation(places.shape[1])[: places.shape[1] // 2]
    other = rng.permutation(mixed)
    half = CHAIN // 2
    places[half:, mixed], there[half:, mixed] = places[:half, other], there[:half, other]
    places, there = places[:, there[0]], there[:, there[0]]
    for t in range(1, CHAIN):  # a gap in the middle ends the chain
        there[t] &= there[t - 1]
    buckets, owners = features(words.vocabulary)
    truth = gold[places]
    wanted = np.zeros((len(languages), len(languages)))
    follows = there[1:]
    np.add.at(wanted, (truth[:-1][follows], truth[1:][follows]), 1)
    total = max(1, int(there.sum()))
    params = [np.zeros((1 << BITS, len(languages))), np.zeros_like(wanted)]
    moments = [(np.zeros_like(p), np.zeros_like(p)) for p in params]
    at = words.index[places]
    for i in range(1, passes + 1):
        scores = word_scores(params[0], buckets, owners, len(words.vocabulary))
        share, pairs = forward_backward(scores[at], there, params[1])
        error = share
        np.put_along_axis(error, truth[:, :, None], np.take_along_axis(error, truth[:, :, None], 2) - 1, 2)
        error[~there] = 0
        of_word = np.stack([np.bincount(at.ravel(), e.ravel(), len(words.vocabulary)) for e in np.moveaxis(error, 2, 0)], 1)
        slopes = [np.stack([np.bincount(buckets, g[owners], 1 << BITS) for g in of_word.T], 1), pairs - wanted]
        for p, slope, (mean, square) in zip(params, slopes, moments):
            slope = slope / total + decay * p / len(languages)
            mean += 0.1 * (slope - mean)
            square += 0.01 * (slope * slope - square)
            p -= rate * (mean / (1 - 0.9**i)) / (np.sqrt(square / (1 - 0.99**i)) + 1e-8)
    return Model(languages, params[0].astype(np.float32), params[1])


def passages(docs: DataFrame, text: str, each: int) -> DataFrame:
    """Up to ``each`` passages of one chain's length from every text, evenly spread over it."""

    def compute(texts: pa.Array) -> list:
        found = []
        for x in texts.to_pylist():
            words = (x or "").split()
            starts = np.linspace(0, max(0, len(words) - CHAIN), each).astype(int)
            found.append([" ".join(words[s : s + CHAIN]) for s in dict.fromkeys(starts.tolist())] if words else [])
        return [pa.array(found, pa.list_(pa.string()))]

    return add_columns(docs, text, StructType([StructField("_passages", ArrayType(StringType()))]), compute).drop(text)


def fit(docs: DataFrame, most: int = 400, each: int = 4, doc_id: str = "doc_id", text: str = "text", lang: str = "lang") -> Model | None:
    """Learn from up to ``each`` passages of up to ``most`` documents of every language; none are held out.

    The documents are the first in a seeded order.  Of a frequent language
    only the early part of that order, about twice ``most``, is sorted.
    None if no document with text has a language.
    """
    labelled = docs.where(F.col(lang).isNotNull() & F.col(text).isNotNull() & ~held_out(doc_id)).select(doc_id, lang)
    sizes = labelled.groupBy(lang).agg(F.count(F.lit(1)).alias("_rows"))  # a row for each language that the model has weights for
    order = seeded(doc_id)
    place = order[0].cast("double") / 2.0**64 + 0.5  # 0 to 1, evenly spread
    early = labelled.join(F.broadcast(sizes), lang).where(place * F.col("_rows") <= 2 * most + 100)
    turn = F.row_number().over(Window.partitionBy(lang).orderBy(*order))
    chosen = early.withColumn("_turn", turn).where(F.col("_turn") <= most).select(doc_id, F.col(lang).alias("_lang")).distinct()
    rows = docs.select(doc_id, text).join(F.broadcast(chosen), doc_id)
    table = passages(rows, text, each).select(doc_id, "_lang", F.explode("_passages").alias("passage")).toArrow()
    if not table.num_rows:
        return None
    table = table.sort_by([(doc_id, "ascending"), ("passage", "ascending")])
    return train(table["passage"].to_pylist(), table["_lang"].to_pylist())


def predict(docs: DataFrame, model: Model | None, text: str = "text") -> DataFrame:
    """Add ``lang_pred`` and ``score``, the share of the words' probability that falls to that language.

    Texts that are null or have no letters give ``und`` with score 0, as do
    all texts without a model.
    """

    def compute(texts: pa.Array) -> list:
        words = split_words(texts)
        letters = pc.match_substring_regex(words.vocabulary, r"\pL").to_numpy(zero_copy_only=False)[words.index]
        owner = words.text_of_word()
        lettered = np.bincount(owner, letters, len(texts))
        if model is None or not len(words.index):
            return [pa.array([UNKNOWN] * len(texts)), np.zeros(len(texts))]
        scores = word_scores(model.weights, *features(words.vocabulary), len(words.vocabulary)).astype(np.float32)
        places, there = chains(words.bounds)
        of_place, changes = scores[words.index[places]], model.changes.astype(np.float32)
        around = messages(of_place, there, changes, -(-np.diff(words.bounds) // CHAIN))
        share, _ = forward_backward(of_place, there, changes, *around)
        weight = (there & letters[places]).ravel()
        text_of = owner[places].ravel()[weight]
        sums = np.stack([np.bincount(text_of, s.ravel()[weight], len(texts)) for s in np.moveaxis(share, 2, 0)], 1)
        best = sums.argmax(1)
        names = np.where(lettered > 0, np.array(model.languages, object)[best], UNKNOWN)
        return [pa.array(names, pa.string()), np.minimum(sums.max(1) / np.maximum(lettered, 1), 1)]

    return add_columns(docs, text, StructType([StructField("lang_pred", StringType()), StructField("score", DoubleType())]), compute)

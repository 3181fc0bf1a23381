"""Quality rules for documents, with boilerplate found by line frequency across documents.

Lines are compared by a hash of their letters in lower case, so numbers and
marks do not tell them apart.  A line that stands in too many different
documents of one host is boilerplate there; a document that loses most of
its words with such lines is rejected.  Exact copies of a document count as
one, as otherwise every line of a copied document would be boilerplate.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, LongType, StringType, StructField, StructType

from meteoframe.llm.batches import add_columns
from meteoframe.llm.storage import stored
from meteoframe.llm.words import WORD, split_words

#: Words in the windows whose repetition within a text is measured.
WINDOW = 8

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

LINES = ArrayType(StructType([StructField("line", LongType()), StructField("words", IntegerType())]))


def repeated_words(index: np.ndarray, owner: np.ndarray) -> np.ndarray:
    """Whether each word lies in a window of ``WINDOW`` words that its text holds twice or more."""
    n = len(index) - WINDOW + 1
    if n <= 0:
        return np.zeros(len(index), bool)
    at = np.flatnonzero(owner[:n] == owner[WINDOW - 1 :])
    key = owner.astype(np.uint64)[at] * np.uint64(0x9E3779B97F4A7C15)
    for k in range(WINDOW):
        key = (key ^ (key >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9) + index[at + k].astype(np.uint64)
    order = np.argsort(key, kind="stable")
    same = np.flatnonzero(key[order[1:]] == key[order[:-1]])
    a, b = at[order[same]], at[order[same + 1]]
    equal = owner[a] == owner[b]
    for k in range(WINDOW):  # equal hashes are checked word by word
        equal &= index[a + k] == index[b + k]
    found = np.unique(np.concatenate([a[equal], b[equal]]))
    change = np.bincount(found, minlength=len(index) + 1)[: len(index) + 1] - np.bincount(found + WINDOW, minlength=len(index) + 1)[: len(index) + 1]
    return np.cumsum(change)[: len(index)] > 0


def normalised(lines: pa.Array) -> pa.Array:
    """Lines as they are compared: letters in lower case, anything else a single space."""
    return pc.utf8_trim_whitespace(pc.replace_substring_regex(pc.utf8_lower(lines), r"[^\pL\pM]+", " "))


def line_keys(lines: pa.Array) -> np.ndarray:
    """Hashes of normalised lines; 0 for lines without letters, which are never boilerplate."""
    digest = xxhash.xxh3_64_intdigest
    return np.fromiter((digest(x) if x else 0 for x in normalised(lines).to_pylist()), np.uint64, len(lines)).view(np.int64)


def measure(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add word and line statistics of each whole text, and ``lines``: the hash and words of its lines.

    A null text counts as empty; all its counts are 0.
    """
    fields = [StructField(c, LongType()) for c in COUNTS] + [StructField("lines", LINES)]

    def compute(texts: pa.Array) -> list:
        words = split_words(texts)
        owner = words.text_of_word()
        per_text = lambda values: np.bincount(owner, values, len(texts)).astype(np.int64)
        of_word = lambda values: values.to_numpy(zero_copy_only=False)[words.index]
        split = pc.split_pattern(pc.fill_null(texts, ""), "\n")
        coded = split.flatten().dictionary_encode()
        line = coded.indices.to_numpy(zero_copy_only=False).astype(np.int64)
        text_of_line = np.repeat(np.arange(len(texts)), np.diff(split.offsets.to_numpy()))
        size = pc.count_substring_regex(coded.dictionary, WORD).to_numpy(zero_copy_only=False)
        full = size[line] > 0
        line, text_of_line = line[full], text_of_line[full]
        different = np.unique(text_of_line * max(1, len(coded.dictionary)) + line) // max(1, len(coded.dictionary))
        repeats = np.bincount(text_of_line, minlength=len(texts)) - np.bincount(different, minlength=len(texts))
        bounds = np.searchsorted(text_of_line, np.arange(len(texts) + 1)).astype(np.int32)
        rows = pa.StructArray.from_arrays(
            [pa.array(line_keys(coded.dictionary)[line]), pa.array(size[line], pa.int32())], names=["line", "words"]
        )
        return [
            np.diff(words.bounds),
            per_text(of_word(pc.utf8_length(words.vocabulary))),
            per_text(of_word(pc.count_substring_regex(words.vocabulary, "[#*$%&|<>]"))),
            repeats.astype(np.int64),
            per_text(repeated_words(words.index, owner)),
            pa.ListArray.from_arrays(bounds, rows),
        ]

    return add_columns(docs, text, StructType(fields), compute)


def judge(
    docs: DataFrame, host: str = "source", text: str = "text", least: int = 20, remaining: float = 0.5, shortest: int = 20
) -> DataFrame:
    """Add word and line statistics, ``base_failed``, ``boilerplate`` and ``kept``; ``text`` is dropped.

    A document fails the base rules with under ``shortest`` words or over 30%
    of its words in repeated windows.  ``boilerplate`` lists the hashes of its
    lines that stand in more than ``least`` different documents of its host,
    however many documents the host has.  It is kept if it passes the base rules and, without
    these lines, still has ``shortest`` words and ``remaining`` of all its
    words.  Documents without a host share one.
    """
    content = F.xxhash64(F.coalesce(text, F.lit("")), F.length(text))
    keyed = docs.withColumn("_host", F.coalesce(F.concat(F.lit("="), F.col(host)), F.lit(""))).withColumn("_content", content)
    measured = stored(measure(keyed, text).drop(text), "lines")
    lines = measured.select("_host", "_content", F.inline("lines")).where("line != 0")
    standing = lines.groupBy("_host", "line").agg(F.countDistinct("_content").alias("_standing"))
    common = standing.where(F.col("_standing") > least).select("_host", "line")
    per_text = lines.groupBy("_host", "_content", "line").agg(F.sum("words").alias("words"))
    copies = measured.groupBy("_host", "_content").agg(F.count(F.lit(1)).alias("copies"))
    lost = (
        per_text.join(common, ["_host", "line"])
        .groupBy("_host", "_content")
        .agg(F.sum("words").alias("_lost"), F.collect_set("line").alias("boilerplate"))
        .join(copies, ["_host", "_content"])
        .withColumn("_lost", F.col("_lost") / F.col("copies"))
        .drop("copies")
    )
    failed = (F.col("n_words") < shortest) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    left = F.col("n_words") - F.coalesce("_lost", F.lit(0))
    return (
        measured.drop("lines", "boilerplate")
        .join(lost, ["_host", "_content"], "left")
        .withColumn("base_failed", failed)
        .withColumn("kept", ~failed & (left >= shortest) & (left >= remaining * F.col("n_words")))
        .drop("_host", "_content", "_lost")
    )


def without_lines(docs: DataFrame, text: str = "text", removed: str = "boilerplate") -> DataFrame:
    """Remove from ``text`` the lines whose hashes stand in ``removed``; a null list removes none."""
    kept = [f for f in docs.schema.fields if f.name != text]

    def run(batches):
        for batch in batches:
            texts = []
            for x, gone in zip(batch.column(text).to_pylist(), batch.column(removed).to_pylist()):
                if x and gone:
                    split, gone = x.split("\n"), set(gone)
                    x = "\n".join(y for y, key in zip(split, line_keys(pa.array(split)).tolist()) if key not in gone)
                texts.append(x)
            yield pa.RecordBatch.from_arrays([batch.column(f.name) for f in kept] + [pa.array(texts, pa.string())], [f.name for f in kept] + [text])

    return docs.mapInArrow(run, StructType(kept + [StructField(text, StringType())]))

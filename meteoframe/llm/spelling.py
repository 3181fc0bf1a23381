"""Groups of spelling variants: words that differ by one character, led by the most frequent one.

Near words are found by dynamic programming over a sorted word list.  The rows
of the edit matrix for a word's first characters hold for every listed word
that starts alike, so they are worked out once per shared prefix, and only
three cells of a row can lie within one edit.  Once none of them does, all
words with that prefix are skipped.  Queries go down the list together, one
character at a time.

Two words one edit apart agree in their first half or in their second half.
Words are dealt to tasks by both halves, so each sorted list holds only words
that share one.  A half that very many words share would make a list too long
for a task; its words are matched by what is left of them without one of
their characters instead.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from meteoframe.llm.batches import slices
from meteoframe.llm.storage import stored

#: Words (each counted once per half) in the sorted lists of one task, about.
LISTED_AT_ONCE = 100_000

#: Words looked up together in a task.
QUERIES_AT_ONCE = 10_000

#: More than any distance looked for.
FAR = 2

LETTERS = np.zeros(256, bool)
LETTERS[[*b"ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz", 0xC3]] = True  # 0xC3 opens the letters from À to ÿ

NEAR = StructType([StructField("word", StringType()), StructField("near", LongType()), StructField("form_n", LongType()), StructField("form", StringType())])


def letter_runs(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Runs of the letters A-Z, a-z and À-ÿ (with A-Z in lower case) and the number of the text each stands in."""
    texts = pc.fill_null(texts, "")
    bounds = np.concatenate([[0], np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False), dtype=np.int64)])
    raw = np.frombuffer(b"".join(x.as_buffer() for x in texts), np.uint8)
    if not len(raw):
        return pa.array([], pa.string()), np.zeros(0, np.int64)
    inside = LETTERS[raw]
    inside[1:] |= raw[:-1] == 0xC3
    opens = inside.copy()
    opens[1:] &= ~inside[:-1]
    first = bounds[:-1][np.diff(bounds) > 0]
    opens[first] = inside[first]
    starts = np.flatnonzero(opens)
    letters = raw[inside]
    letters = letters + np.uint8(32) * ((letters >= 65) & (letters <= 90))
    offsets = np.append((np.cumsum(inside) - 1)[starts], len(letters)).astype(np.int32)
    runs = pa.StringArray.from_buffers(len(starts), pa.py_buffer(offsets), pa.py_buffer(letters))
    return runs, np.searchsorted(bounds, starts, "right") - 1


def words_of_documents(docs: DataFrame, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """(doc_id, word, n): how often each document's whole text holds each word.  A null text has none."""
    kind = docs.schema[doc_id].dataType
    fields = StructType([StructField("doc_id", kind), StructField("word", StringType()), StructField("n", LongType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                runs, owner = letter_runs(part.column("text"))
                coded = runs.dictionary_encode()
                size = max(1, len(coded.dictionary))
                pairs, n = np.unique(owner * size + coded.indices.to_numpy(zero_copy_only=False), return_counts=True)
                yield pa.RecordBatch.from_arrays([part.column("doc_id").take(pa.array(pairs // size)),
                                                  coded.dictionary.take(pa.array(pairs % size)), pa.array(n, pa.int64())], fields.names)

    return docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text")).mapInArrow(run, fields)


def halves(words: DataFrame) -> DataFrame:
    """Each word with the halves by which it can meet near words: key, rest, and the length ``m`` of the shorter of a pair."""
    m = F.expr("explode(array(length(word) - 1, length(word)))")
    sides = words.select("word", "n", m.alias("m")).withColumn("_half", F.expr("m div 2")).withColumn("side", F.explode(F.array(F.lit(0), F.lit(1))))
    second = F.expr("length(word) - m + _half")  # characters before the second half
    key = F.when(F.col("side") == 0, F.expr("left(word, _half)")).otherwise(F.substring("word", second + 1, F.length("word")))
    rest = F.when(F.col("side") == 0, F.substring("word", F.col("_half") + 1, F.length("word"))).otherwise(F.substring("word", F.lit(1), second))
    return sides.select("word", "n", F.concat_ws(":", "m", "side", key).alias("key"), rest.alias("rest"), "m", "side")


def shared_starts(codes: np.ndarray, start: np.ndarray, length: np.ndarray, new: np.ndarray) -> np.ndarray:
    """Characters that each string of a sorted list shares with the one before; -1 where a list begins."""
    shared = np.where(new, -1, 0)
    left, depth = np.flatnonzero(~new), 0
    while len(left):
        left = left[(length[left] > depth) & (length[left - 1] > depth)]
        left = left[codes[start[left] + depth] == codes[start[left - 1] + depth]]
        depth += 1
        shared[left] = depth
    return shared


def within_one_edit(codes: np.ndarray, start: np.ndarray, length: np.ndarray, shared: np.ndarray, query: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pairs (query, found) of strings of one sorted list exactly one edit apart, except where one is found by leaving out the other's last character.

    A state is a query, a range of listed strings that share ``depth``
    characters, and the cells of that row of the edit matrix for one character
    less, as many, and one more of the query.
    """
    opens = np.flatnonzero(shared < 0)
    which = np.searchsorted(opens, query, "right") - 1
    low, high = opens[which], np.append(opens, len(start))[which + 1]
    less, even, more = np.full(len(query), FAR), np.zeros(len(query), int), np.where(length[query] > 0, 1, FAR)
    straight = np.zeros(len(query), bool)  # whether all characters but the last agreed
    found, depth = [], 0
    char = lambda q, j: np.where((j >= 0) & (j < length[q]), codes[np.clip(start[q] + j, 0, len(codes) - 1)], -1)
    while len(query):
        ended = length[low] == depth
        gap = length[query] - depth
        apart = np.select([gap == -1, gap == 0, gap == 1], [less, even, more], FAR)
        trailing = ((gap == -1) & straight) | ((gap == 1) & (even == 0))
        hit = ended & (apart == 1)
        found.append((query[hit], low[hit], trailing[hit]))
        edge = np.concatenate([[0], np.cumsum(shared <= depth)])  # ranges that open before each place
        places = np.append(np.flatnonzero(shared <= depth), len(shared))
        skip = edge[low] + ended
        count = edge[high] - skip
        of = np.repeat(np.arange(len(query)), count)
        child = np.arange(len(of)) - np.repeat(np.cumsum(count) - count, count) + skip[of]
        query, low, high = query[of], places[child], places[child + 1]
        new, was_even = codes[start[low] + depth], even[of]
        size = length[query]
        a = np.minimum(was_even + 1, less[of] + (char(query, depth - 1) != new))
        b = np.where(depth + 1 <= size, np.minimum(np.minimum(more[of], a) + 1, was_even + (char(query, depth) != new)), FAR)
        c = np.where(depth + 2 <= size, np.minimum(b + 1, more[of] + (char(query, depth + 1) != new)), FAR)
        a = np.where(depth <= size, a, FAR)
        near = np.minimum(np.minimum(a, b), c) < FAR
        query, low, high = query[near], low[near], high[near]
        less, even, more, straight = a[near], b[near], c[near], (was_even == 0)[near]
        depth += 1
    return tuple(np.concatenate(x) for x in zip(*found)) if found else (np.zeros(0, int),) * 3


def look_up(group: pa.Table) -> pa.Table:
    """Per word and half: how many near words its list holds, and the most frequent of them."""
    group = group.take(pc.sort_indices(group, [("key", "ascending"), ("rest", "ascending")]))
    rest = group.column("rest").combine_chunks()
    codes = np.append(np.frombuffer("".join(rest.to_pylist()).encode("utf-32-le"), "<u4").astype(np.int64), 0)
    length = pc.utf8_length(rest).to_numpy(zero_copy_only=False).astype(np.int64)
    start = np.cumsum(length) - length
    key = group.column("key").combine_chunks().dictionary_encode().indices.to_numpy(zero_copy_only=False)
    new = np.append(True, key[1:] != key[:-1])
    shared = shared_starts(codes, start, length, new)
    words, n = group.column("word").combine_chunks(), group.column("n").to_numpy()
    size, m, side = (x.to_numpy(zero_copy_only=False) for x in (pc.utf8_length(words), group.column("m"), group.column("side")))
    rank = np.empty(len(words), np.int64)
    rank[pc.sort_indices(words).to_numpy()] = np.arange(len(words))
    rows = []
    for at in range(0, len(words), QUERIES_AT_ONCE):
        query, near, trailing = within_one_edit(codes, start, length, shared, np.arange(at, min(at + QUERIES_AT_ONCE, len(words))))
        once = ((size[query] == m[query]) | (size[near] == m[query])) & ~((side[query] == 1) & trailing)  # others are met by their other half
        query, near = query[once], near[once]
        order = np.lexsort((rank[near], -n[near], query))
        query, near = query[order], near[order]
        first = np.flatnonzero(np.append(True, query[1:] != query[:-1])) if len(query) else np.zeros(0, int)
        rows.append((query[first], np.diff(np.append(first, len(query))), near[first]))
    query, count, best = (np.concatenate(x) for x in zip(*rows))
    return pa.table([words.take(pa.array(query)), pa.array(count, pa.int64()), pa.array(n[best]), words.take(pa.array(best))], names=NEAR.names)


def match_by_omission(listed: DataFrame) -> DataFrame:
    """The same as :func:`look_up` for lists of any length: near words are equal but for one character of one or both."""
    cut = listed.withColumn("i", F.explode(F.expr("sequence(1, length(rest))"))).withColumn(
        "left", F.concat(F.expr("left(rest, i - 1)"), F.expr("substring(rest, i + 1)"))).where("length(rest) > 0")
    a, b = cut.alias("a"), cut.alias("b")
    replaced = a.join(b, F.expr("a.key = b.key and a.i = b.i and a.left = b.left and a.rest != b.rest and length(a.word) = a.m"))
    short = listed.where("length(word) = m").alias("b")
    last = F.expr("a.side = 1 and left(a.rest, length(b.rest)) = b.rest")
    longer = a.join(short, F.expr("a.key = b.key and a.left = b.rest and length(a.word) = a.m + 1")).where(~last)
    pair = lambda x, y: [F.col(f"{x}.word").alias("word"), F.col(f"{y}.n").alias("n"), F.col(f"{y}.word").alias("other")]
    pairs = replaced.select(*pair("a", "b")).union(longer.select(*pair("a", "b")).distinct()).union(longer.select(*pair("b", "a")).distinct())
    return pairs.groupBy("word").agg(F.count(F.lit(1)).alias("near"), F.min(F.struct(-F.col("n"), "other")).alias("_best")).select(
        "word", "near", (-F.col("_best.col1")).alias("form_n"), F.col("_best.other").alias("form"))


def near_words(words: DataFrame, at_once: int = LISTED_AT_ONCE) -> DataFrame:
    """(word, near, form_n, form): the number of near words of each word that has any, and the most frequent one.

    ``words`` has word (each once, of 2 characters or more) and n.  Ties go to the smaller word in code-point order.
    """
    listed = stored(halves(words), "halves", release=True)
    large = stored(listed.groupBy("key").count().where(F.col("count") > at_once).select("key"), "large-halves", release=True)
    buckets = 1 + listed.count() // at_once
    lists = listed.join(large, "key", "left_anti").groupBy(F.pmod(F.xxhash64("key"), F.lit(buckets)))
    found = lists.applyInArrow(look_up, NEAR)
    if not large.isEmpty():
        found = found.unionByName(match_by_omission(listed.join(large, "key", "left_semi")))
    return found.groupBy("word").agg(F.sum("near").alias("near"), F.min(F.struct((-F.col("form_n")).alias("n"), "form")).alias("_best")).select(
        "word", "near", (-F.col("_best.n")).alias("form_n"), F.col("_best.form").alias("form"))


def last_forms(forms: DataFrame) -> DataFrame:
    """(word, root): where a chain of forms (word, form) ends.  Every round doubles the steps taken."""
    reached = stored(forms.select("word", F.col("form").alias("root")), "roots", release=True)
    while True:
        onward = reached.select(F.col("word").alias("root"), F.col("root").alias("_next"))
        further = stored(reached.join(onward, "root", "left").select("word", F.coalesce("_next", "root").alias("root"), F.col("_next").isNotNull().alias("_moved")),
                         "roots", release=True)
        reached = further.select("word", "root")
        if further.where("_moved").isEmpty():
            return reached


def group_variants(words: DataFrame, least_length: int = 5, least_count: int = 3, ratio: int = 2) -> DataFrame:
    """One row per word: word, form, root, n, n_near, form_n.

    ``words`` holds words with counts ``n``, a word in any number of rows;
    null words and words that are too short or too rare take no part.  A
    word's form is its most frequent near word, if that is at least ``ratio``
    times as frequent; ``root`` is where following forms ends, the word itself
    if it has none.
    """
    if least_length < 2 or ratio < 2:
        raise ValueError("words need 2 characters at least, and forms twice a word's count, so that following them ends")
    counted = words.where(F.length("word") >= least_length).groupBy("word").agg(F.sum("n").cast("long").alias("n")).where(F.col("n") >= least_count)
    counted = stored(counted, "vocabulary", release=True)
    leads = F.col("form_n") >= ratio * F.col("n")
    formed = stored(counted.join(near_words(counted), "word", "left").select(
        "word", F.when(leads, F.col("form")).alias("form"), "n", F.coalesce("near", F.lit(0)).cast("long").alias("n_near"),
        F.when(leads, F.col("form_n")).alias("form_n")), "forms", release=True)
    roots = last_forms(formed.where("form is not null"))
    return formed.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")

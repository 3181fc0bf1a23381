"""Passages that occur more than once in a collection of texts, byte by byte.

Every position of a text starts a suffix, and suffixes are ordered only by
their first ``length`` bytes.  Those that are equal so far are repeated
passages, and the order among the rest does not matter, so a radix sort from
the most significant digit can stop early: a suffix that is alone in its group
is done, and what is left after the last digit is exactly what is repeated.

The sort is spread over the cluster by landmarks.  A window of ``length``
bytes has one landmark: of its runs of ``GRAM`` bytes, the one with the
smallest hash.  Equal windows have equal landmarks at equal places, and
neighbouring windows mostly share theirs, so the first pass compares one row
for about 70 bytes of text:

1. texts are reduced to different ones, so copies of a text cost one row;
2. a landmark seen once ends the sort for all of its windows;
3. where all texts agree around a landmark, all of its windows are repeated;
4. the windows of the other landmarks are sorted digit by digit, a bounded
   number of landmarks in a task.  The windows of a landmark with very many
   different surroundings are counted one by one instead, over all tasks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, IntegerType, LongType, StructField, StructType
from xxhash import xxh3_64_intdigest

from meteoframe.llm.batches import slices
from meteoframe.llm.storage import stored

#: Bytes of a landmark.
GRAM = 64

#: Bytes compared in one pass of the sort.
DIGIT = 40

#: Surroundings of landmarks sorted in one task, about; a landmark with more goes to all tasks.
SORTED_AT_ONCE = 20_000

#: Text bytes worked on at once; one longer text is still taken whole.
SLICE_BYTES = 1 << 20

MARKS = StructType([StructField("text_id", LongType()), StructField("copied", IntegerType()), StructField("at", IntegerType()),
                    StructField("windows", IntegerType()), StructField("gram", LongType()), StructField("around", LongType())])
PIECES = StructType([StructField("gram", LongType()), StructField("around", LongType()), StructField("copied", IntegerType()),
                     StructField("windows", IntegerType()), StructField("piece", BinaryType())])
HITS = StructType([StructField("gram", LongType()), StructField("around", LongType()), StructField("first", IntegerType()), StructField("last", IntegerType())])
SPANS = ArrayType(StructType([StructField("start", IntegerType()), StructField("end", IntegerType())]))


def joined(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """A hash of two hashes."""
    h = (a ^ (a >> np.uint64(29))) * np.uint64(0x9E3779B97F4A7C15) + b
    return (h ^ (h >> np.uint64(32))) * np.uint64(0xBF58476D1CE4E5B9)


def hashes(raw: bytes, width: int) -> np.ndarray:
    """A hash of the ``width`` bytes (a multiple of 8) from every position of ``raw`` that has as many."""
    n = len(raw) - width + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    eight = np.ndarray((len(raw) - 7,), "<u8", raw, strides=(1,)).copy()
    parts, size, done, total = eight, 8, 0, None
    while done < width:  # runs of 8, 16, 32 ... bytes make up any multiple of 8
        if width & size:
            part = parts[done : done + n]
            total = joined(part, np.uint64(size)) if total is None else joined(total, part)
            done += size
        if done < width:
            parts = joined(parts[:-size], parts[size:])
            size *= 2
    return total


def landmarks(raw: bytes, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First window, number of windows and place of every landmark of a text."""
    choices = length - GRAM + 1
    places = hashes(raw, GRAM)
    if len(places) < choices:
        return (np.zeros(0, np.int64),) * 3
    least = (places & ~np.uint64(0xFFFFFFFF)) | np.arange(len(places), dtype=np.uint64)  # the leftmost of equal ones
    span = 1
    while 2 * span <= choices:
        least, span = np.minimum(least[:-span], least[span:]), 2 * span
    if choices > span:
        least = np.minimum(least[: span - choices], least[choices - span :])
    place = (least & np.uint64(0xFFFFFFFF)).astype(np.int64)
    first = np.concatenate([[0], np.flatnonzero(np.diff(place)) + 1])
    return first, np.diff(np.append(first, len(place))), place[first]


def signed(values: list[int]) -> np.ndarray:
    return np.array(values, np.uint64).view(np.int64)


def find_landmarks(texts: DataFrame, length: int) -> DataFrame:
    """One row per landmark: its text, first window, number of windows, and hashes of it and of all bytes of its windows."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text", SLICE_BYTES):
                ids, copied, found = part.column("text_id").to_numpy(), part.column("copied").to_numpy(), []
                for i, text in enumerate(part.column("text")):
                    raw = text.as_buffer().to_pybytes()
                    first, windows, place = landmarks(raw, length)
                    ends = (first + windows + length - 1).tolist()
                    gram = [xxh3_64_intdigest(raw[s : s + GRAM]) for s in place.tolist()]
                    around = [xxh3_64_intdigest(raw[a:b]) for a, b in zip(first.tolist(), ends)]
                    found.append((np.full(len(first), ids[i]), np.full(len(first), copied[i]), first, windows, signed(gram), signed(around)))
                columns = [pa.array(np.concatenate(x)).cast(f) for x, f in zip(zip(*found), pa.schema(
                    [("", pa.int64()), ("", pa.int32()), ("", pa.int32()), ("", pa.int32()), ("", pa.int64()), ("", pa.int64())]).types)]
                yield pa.RecordBatch.from_arrays(columns, MARKS.names)

    return texts.select("text_id", "copied", "text").mapInArrow(run, MARKS)


def cut_pieces(texts: DataFrame, kinds: DataFrame, length: int) -> DataFrame:
    """The bytes of all windows of each landmark of ``kinds``, from the text that stands for it."""
    wanted = kinds.groupBy("text_id").agg(F.collect_list(F.struct("at", "windows", "gram", "around", "copied")).alias("_wanted"))
    piece = F.expr(f"substring(_text, _w.at + 1, _w.windows + {length - 1})")
    found = texts.select("text_id", F.col("text").cast("binary").alias("_text")).join(wanted, "text_id")
    return found.select("_text", F.explode("_wanted").alias("_w")).select("_w.gram", "_w.around", "_w.copied", "_w.windows", piece.alias("piece"))


def laid_out(pieces: pa.Table | pa.RecordBatch) -> tuple[bytes, np.ndarray, np.ndarray, np.ndarray]:
    """Pieces end to end, and of each window its place there, its piece and its number in the piece."""
    held = pieces.column("piece").to_pylist()
    windows = pieces.column("windows").to_numpy().astype(np.int64)
    piece = np.repeat(np.arange(len(held)), windows)
    number = np.arange(len(piece)) - np.repeat(np.cumsum(windows) - windows, windows)
    starts = np.cumsum([0, *map(len, held)])[:-1]
    return b"".join(held), starts[piece] + number, piece, number


def repeated_windows(pieces: pa.Table, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Piece and number of every window that two pieces hold, or one that several texts share.

    Passes over digits of ``DIGIT`` bytes, the first of a window first; after
    each, windows that are alone with their bytes so far are left behind.
    """
    raw, place, piece, number = laid_out(pieces)
    shared = pieces.column("copied").to_numpy()[piece] > 1
    group = pieces.column("gram").to_numpy().view(np.uint64)[piece]
    left = np.arange(len(place))
    for start in range(0, length, DIGIT):
        width = min(DIGIT, length - start)
        group = joined(group, hashes(raw, width)[place[left] + start])
        order = np.argsort(group)
        same = group[order[1:]] == group[order[:-1]]
        stay = shared[left]
        stay[order[1:][same]] = stay[order[:-1][same]] = True
        left, group = left[stay], group[stay]
    return piece[left], number[left]


def sort_pieces(pieces: DataFrame, length: int, buckets: int) -> DataFrame:
    """Runs of repeated windows in each piece."""

    def run(group: pa.Table) -> pa.Table:
        piece, number = repeated_windows(group, length)
        new = np.ones(len(piece), bool)
        new[1:] = (np.diff(piece) != 0) | (np.diff(number) != 1)
        first = np.flatnonzero(new)
        last = np.append(first[1:], len(piece))[: len(first)] - 1
        of = pa.array(piece[first])
        return pa.table([group.column("gram").take(of), group.column("around").take(of), pa.array(number[first], pa.int32()),
                         pa.array(number[last], pa.int32())], names=HITS.names)

    return pieces.groupBy(F.pmod(F.xxhash64("gram"), F.lit(buckets))).applyInArrow(run, HITS)


def count_windows(pieces: DataFrame, length: int) -> DataFrame:
    """The same as :func:`sort_pieces`, with windows counted by a hash over all tasks."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in (batch.slice(i, 1000) for i in range(0, batch.num_rows, 1000)):
                raw, place, piece, number = laid_out(part)
                of = pa.array(piece)
                yield pa.RecordBatch.from_arrays(
                    [part.column(c).take(of) for c in ("gram", "around", "copied")]
                    + [pa.array(number, pa.int32()), pa.array(hashes(raw, length)[place].view(np.int64))], kind.names)

    kind = StructType([*PIECES.fields[:3], StructField("number", IntegerType()), StructField("window", LongType())])
    windows = stored(pieces.mapInArrow(run, kind), "windows")
    repeated = windows.groupBy("gram", "window").agg(F.sum("copied").alias("held")).where("held > 1").select("gram", "window")
    return windows.join(stored(repeated, "repeated", release=True), ["gram", "window"]).select("gram", "around", F.col("number").alias("first"), F.col("number").alias("last"))


def distinct_texts(docs: DataFrame, text: str = "text") -> DataFrame:
    """Each different text once: text_id, digest (MD5), text, and copied (2 if several rows hold it, else 1).

    A null text counts as an empty one.
    """
    whole = F.coalesce(F.col(text), F.lit(""))
    grouped = docs.select(whole.alias("text")).groupBy(F.md5(F.col("text").cast("binary")).alias("digest")).agg(
        F.first("text").alias("text"), F.least(F.count(F.lit(1)), F.lit(2)).cast("int").alias("copied"))
    return stored(grouped.withColumn("text_id", F.monotonically_increasing_id()), "texts", release=True)


def repeated_spans(texts: DataFrame, length: int, at_once: int = SORTED_AT_ONCE) -> DataFrame:
    """(text_id, spans) of texts with bytes covered by ``length`` bytes that also start anywhere else.

    ``texts`` comes from :func:`distinct_texts`; ``length`` is a multiple of 8
    above ``GRAM``.  Spans are in no order and may overlap.  Texts shorter
    than ``length`` have none.
    """
    if length % 8 or length <= GRAM:
        raise ValueError(f"length must be a multiple of 8 above {GRAM}")
    marks = stored(find_landmarks(texts, length), "landmarks")
    grams = marks.groupBy("gram").agg(F.sum("copied").alias("held"), (F.min("around") != F.max("around")).alias("mixed"))
    repeated = stored(grams.where("held > 1").select("gram", "mixed"), "repeated-landmarks", release=True)  # apart, so that Spark can split the join
    shared = stored(marks.join(repeated, "gram"), "shared-landmarks", release=True)
    kinds = shared.where("mixed").groupBy("gram", "around").agg(
        F.first("text_id").alias("text_id"), F.first("at").alias("at"), F.first("windows").alias("windows"),
        F.least(F.sum("copied"), F.lit(2)).cast("int").alias("copied"))
    pieces = stored(cut_pieces(texts, kinds, length), "pieces", release=True)
    large = stored(pieces.groupBy("gram").count().where(F.col("count") > at_once).select("gram"), "large-landmarks", release=True)
    buckets = 1 + pieces.count() // at_once
    hits = sort_pieces(pieces.join(large, "gram", "left_anti"), length, buckets)
    if not large.isEmpty():
        hits = hits.unionByName(count_windows(pieces.join(large, "gram", "left_semi"), length))
    hits = stored(hits, "repeated-windows", release=True)
    span = lambda first, last: F.struct((F.col("at") + first).cast("int").alias("start"), (F.col("at") + last + length).cast("int").alias("end"))
    whole = shared.where("not mixed").select("text_id", span(F.lit(0), F.col("windows") - 1).alias("span"))
    parts = shared.where("mixed").join(hits, ["gram", "around"]).select("text_id", span(F.col("first"), F.col("last")).alias("span"))
    return stored(whole.unionByName(parts).groupBy("text_id").agg(F.collect_list("span").alias("spans")), "repeated-spans", release=True)


def without_spans(texts: DataFrame, spans: DataFrame) -> DataFrame:
    """Texts (as :func:`distinct_texts` gives them) with ``removed``, the spans cut from them in order, and ``kept``, the bytes left."""
    fields = StructType([StructField("text_id", LongType()), StructField("digest", texts.schema["digest"].dataType),
                         StructField("removed", SPANS), StructField("kept", BinaryType())])

    def cut(raw: bytes, spans: list[dict] | None) -> tuple[list[tuple[int, int]], bytes]:
        removed: list[list[int]] = []
        for start, end in sorted((s["start"], s["end"]) for s in spans or []):
            if removed and start <= removed[-1][1]:
                removed[-1][1] = max(removed[-1][1], end)
            else:
                removed.append([start, end])
        edges = [0, *(x for span in removed for x in span), len(raw)]
        return removed, b"".join(raw[a:b] for a, b in zip(edges[::2], edges[1::2]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text", 4 * SLICE_BYTES):
                done = [cut(t.as_buffer().to_pybytes(), s) for t, s in zip(part.column("text"), part.column("spans").to_pylist())]
                removed = [[{"start": a, "end": b} for a, b in x] for x, _ in done]
                spans_type = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))
                yield pa.RecordBatch.from_arrays([part.column("text_id"), part.column("digest"), pa.array(removed, spans_type),
                                                  pa.array([k for _, k in done], pa.binary())], fields.names)

    return texts.select("text_id", "digest", "text").join(spans, "text_id", "left").mapInArrow(run, fields)

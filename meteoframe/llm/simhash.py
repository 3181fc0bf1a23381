"""Near-duplicate documents by SimHash fingerprints and anchor-point covering.

Two fingerprints that differ in at most 2 of their 64 bits differ in at most
1 bit of their upper or their lower half.  The anchors of a half are the
codewords of the perfect Hamming code over 31 of its bits: every value lies
within distance 1 of exactly one anchor (the covering radius), so values at
most 1 bit apart meet at an anchor once one of them is copied to every
anchor within distance 2, radius plus threshold.  As such values have unlike
parity, only those of odd parity are copied.  Fingerprints are compared
anchor by anchor; exact copies share one fingerprint and are compared once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from meteoframe.llm.batches import add_columns
from meteoframe.llm.components import connected_components, join_groups
from meteoframe.llm.storage import stored

#: Differing bits that still link two fingerprints; the anchors are chosen for it.
MAX_BITS = 2

#: Shingles whose bits are counted at once.
BLOCK = 1 << 16

#: Group size from which looking up every near value beats comparing all.
LOOKED_UP = 1 << 14

POSITIONS = np.arange(1, 32, dtype=np.uint64)

#: All differences of one or two bits.
NEAR = np.array([(1 << i) | (1 << j) for i in range(64) for j in range(i + 1)], np.uint64)


def fingerprint(text: str | None, shingle: int = 3, seed: int = 42) -> int:
    """The 64-bit SimHash of a whole text as an unsigned number.

    Words (runs of other than ASCII white space, A-Z lower-cased) form
    shingles, repeats included; a shorter text is one shingle, and a text
    without words gives 0.  A bit is set if over half of the shingles'
    XXH64 values have it.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    joined = memoryview(b" ".join(words))
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate([[0], ends[:-1] + 1]).tolist()
    ends = ends[min(shingle, len(words)) - 1 :].tolist()
    votes = np.zeros(64, np.int64)
    digest = xxhash.xxh64_intdigest
    for at in range(0, len(ends), BLOCK):
        run = ends[at : at + BLOCK]
        hashes = np.fromiter((digest(joined[a:b], seed) for a, b in zip(starts[at:], run)), ">u8", len(run))
        votes += np.unpackbits(hashes.view(np.uint8)).reshape(-1, 64).sum(0, dtype=np.int32)
    return int.from_bytes(np.packbits(2 * votes > len(ends)).tobytes(), "big")


def with_fingerprint(docs: DataFrame, text: str = "text", shingle: int = 3) -> DataFrame:
    """Add ``fingerprint``, the SimHash of ``text`` as a signed 64-bit number."""

    def compute(texts: pa.Array) -> list:
        return [np.fromiter((fingerprint(x.as_py(), shingle) for x in texts), np.uint64, len(texts)).view(np.int64)]

    return add_columns(docs, text, StructType([StructField("fingerprint", LongType())]), compute)


def anchors(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Anchors of 32-bit values (of which 31 bits count), and the place of the value that each belongs to."""
    word = values & np.uint64(0x7FFFFFFF)
    syndrome = np.zeros_like(word)
    for k in POSITIONS:
        syndrome ^= k * ((word >> (k - np.uint64(1))) & np.uint64(1))
    flip = lambda at: np.where(at > 0, np.uint64(1) << (np.maximum(at, np.uint64(1)) - np.uint64(1)), np.uint64(0))
    place = np.arange(len(word))
    found, owner = [word ^ flip(syndrome)], [place]
    copied = (np.bitwise_count(word) % 2 == 1) & (syndrome > 0)
    for k in POSITIONS:  # flipping k and its partner reaches an anchor at distance 2
        partner = syndrome ^ k
        use = copied & (k < partner)
        found.append(word[use] ^ flip(partner[use]) ^ flip(np.full(use.sum(), k)))
        owner.append(place[use])
    return np.concatenate(found), np.concatenate(owner)


def deal_to_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(anchor, fingerprint) for each anchor that each fingerprint of a batch is sent to."""
    for batch in batches:
        values = batch.column(0).to_numpy(zero_copy_only=False).view(np.uint64)
        for half in (0, 1):
            anchor, owner = anchors((values >> np.uint64(32 * half)) & np.uint64(0xFFFFFFFF))
            key = anchor | np.uint64(half << 32)
            yield pa.RecordBatch.from_arrays([pa.array(key.view(np.int64)), pa.array(values[owner].view(np.int64))], ["anchor", "fingerprint"])


def linked(anchor: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Links that join, at each anchor, all its values reachable by steps of at most ``MAX_BITS`` bits.

    Rows are sorted by anchor and value.  Each value gets one link at most, to the smallest of its group.
    """
    group = np.arange(len(values))
    edges = np.flatnonzero(np.diff(anchor, prepend=anchor[:1] - 1))
    sizes = np.diff(np.append(edges, len(anchor)))
    for start, size in zip(edges[sizes > LOOKED_UP].tolist(), sizes[sizes > LOOKED_UP].tolist()):
        own = values[start : start + size]
        for near in NEAR:
            to = np.minimum(np.searchsorted(own, own ^ near), size - 1)
            hit = np.flatnonzero(own[to] == own ^ near)
            join_groups(group, start + hit, start + to[hit])
    small = np.repeat(sizes <= LOOKED_UP, sizes)
    left, step = np.flatnonzero(small[:-1] & (anchor[1:] == anchor[:-1])), 1
    while len(left):
        hit = left[np.bitwise_count(values[left] ^ values[left + step]) <= MAX_BITS]
        join_groups(group, hit, hit + step)
        step += 1
        left = left[left + step < len(anchor)]
        left = left[anchor[left] == anchor[left + step]]
    tied = np.flatnonzero(group != np.arange(len(values)))
    return values[tied], values[group[tied]]


def compare_at_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links between the fingerprints of each anchor, from rows sorted by anchor and fingerprint."""
    anchor, values = np.empty(0, np.int64), np.empty(0, np.uint64)

    def batch_of(links: tuple[np.ndarray, np.ndarray]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(x.view(np.int64)) for x in links], ["a", "b"])

    for batch in batches:
        anchor = np.concatenate([anchor, batch.column(0).to_numpy(zero_copy_only=False)])
        values = np.concatenate([values, batch.column(1).to_numpy(zero_copy_only=False).view(np.uint64)])
        if len(anchor) and anchor[0] != anchor[-1]:
            whole = np.searchsorted(anchor, anchor[-1])  # the last anchor may go on in the next batch
            yield batch_of(sorted_links(anchor[:whole], values[:whole]))
            anchor, values = anchor[whole:], values[whole:]
    if len(anchor):
        yield batch_of(sorted_links(anchor, values))


def sorted_links(anchor: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """``linked`` on rows brought into the order of unsigned values."""
    order = np.lexsort((values, anchor))
    return linked(anchor[order], values[order])


def near_duplicates(docs: DataFrame, doc_id: str = "doc_id") -> DataFrame:
    """Add ``component_id`` and ``component_print`` to documents with a ``fingerprint``.

    It is the smallest ``doc_id`` reachable over links of at most 2 differing
    bits, the document's own included; null only if no document reached has
    an id.  ``component_print`` is one fingerprint of the group, which tells
    groups apart even if ids repeat.  Documents without words share fingerprint 0 and are linked like
    any others.  ``docs`` is read twice, so store it first.
    """
    distinct = stored(docs.groupBy("fingerprint").agg(F.min(doc_id).alias("first_id")), "fingerprints")
    pairs = StructType([StructField("a", LongType()), StructField("b", LongType())])
    dealt = distinct.select("fingerprint").mapInArrow(
        deal_to_anchors, StructType([StructField("anchor", LongType()), StructField("fingerprint", LongType())])
    )
    links = dealt.repartition("anchor").sortWithinPartitions("anchor").mapInArrow(compare_at_anchors, pairs).distinct()
    groups = connected_components(links)
    named = groups.join(distinct, groups.node == distinct.fingerprint).select("node", "component", "first_id")
    least = named.groupBy("component").agg(F.min("first_id").alias("component_id"))
    moved = named.join(least, "component").select(F.col("node").alias("fingerprint"), "component", "component_id")
    of_print = distinct.join(moved, "fingerprint", "left").select(
        "fingerprint",
        F.coalesce("component_id", "first_id").alias("component_id"),
        F.coalesce("component", "fingerprint").alias("component_print"),
    )
    return docs.drop("component_id", "component_print").join(of_print, "fingerprint")

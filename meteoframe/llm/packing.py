"""Best-fit packing of documents into training sequences by bin completion.

Only lengths matter to a packing, and there are at most ``capacity``
different ones, so the search runs on how many pieces have each length, a
table of bounded size whatever the corpus.  It fills one sequence at a time:
the largest piece left opens it, the undominated fillings of the room beside
it are tried in order of waste, and each is repeated for as many sequences as
the counts allow.  Depth-first search keeps the best packing so far as
incumbent and leaves any branch whose waste already rules out a better one.
The plan, at most a few thousand kinds of sequence, then places every piece
by its number among those of its length.
"""

from __future__ import annotations

import logging
from bisect import bisect_right
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from meteoframe.llm.ranking import number_in_groups

log = logging.getLogger("meteoframe")


class Kind(NamedTuple):
    """Sequences that hold pieces of the same lengths, longest first."""

    lengths: tuple[int, ...]
    repeats: int


def dominated(filling: tuple[int, ...], waste: int, counts: dict[int, int], lengths: list[int]) -> bool:
    """Whether a longer piece could stand for one of the filling, or one as long or longer for two of them.

    Such a piece must fit and be left over, and the filling is then no better.
    """
    singles = [(n, n + 1) for n in set(filling)]
    pairs = [(a + b, a + b) for i, a in enumerate(filling) for b in filling[i + 1 :]]
    for total, least in singles + pairs:
        at = bisect_right(lengths, total + waste) - 1
        while at >= 0 and lengths[at] >= least:
            if counts[lengths[at]] > filling.count(lengths[at]):
                return True
            at -= 1
    return False


def fillings(room: int, counts: dict[int, int], lengths: list[int], width: int, steps: int) -> list[tuple[int, ...]]:
    """Up to ``width`` fillings of ``room``, least waste first, after ``steps`` trials at most.

    ``lengths`` are the sorted lengths left.  The first filling found is the
    best-fit one (the longest piece that fits, again and again), so there is
    always one; dominated ones follow only if nothing else is left.
    """
    found: list[tuple[int, tuple[int, ...]]] = []
    exact = 0
    trail: list[tuple[tuple[int, ...], int, int]] = [((), room, len(lengths))]
    while trail and steps > 0 and exact < width:
        chosen, left, top = trail.pop()
        at = min(top, bisect_right(lengths, left)) - 1
        while at >= 0 and counts[lengths[at]] <= chosen.count(lengths[at]):
            at -= 1
        steps -= 1
        if at < 0:
            if not chosen or left < lengths[0] or counts[lengths[0]] <= chosen.count(lengths[0]):
                found.append((left, chosen))
                exact += left == 0
            continue
        trail.append((chosen, left, at))
        trail.append((chosen + (lengths[at],), left - lengths[at], at + 1))
    if not found:  # out of steps on the way down
        chosen, left = trail[-1][:2]
        found.append((left, chosen))
    found.sort(key=lambda x: (x[0], len(x[1])))
    good = [x for waste, x in found[: 8 * width] if x and not dominated(x, waste, counts, lengths)]
    return (good or [found[0][1]])[:width]


def plan_sequences(counts: dict[int, int], capacity: int, width: int = 3, steps: int = 400, nodes: int = 6_000) -> list[Kind]:
    """Kinds of sequences that hold ``counts[n]`` pieces of each length ``n``.

    Ends at the lower bound (all ids over ``capacity``, rounded up) or after
    ``nodes`` nodes of the search, with the best packing found; the first
    descent always gives a whole one.
    """
    counts = {n: c for n, c in counts.items() if c}
    total = sum(n * c for n, c in counts.items())
    least = -(-total // capacity)
    best: list[Kind] = []
    fewest = None
    path: list[Kind] = []

    def choices(left: dict[int, int], lengths: list[int]) -> Iterator[tuple[int, ...]]:
        largest = lengths[-1]
        rest = {**left, largest: left[largest] - 1}
        return iter([(largest, *f) for f in fillings(capacity - largest, rest, lengths, width, steps)])

    def state(left: dict[int, int], used: int, waste: int) -> tuple:
        lengths = sorted(left)
        return left, used, waste, choices(left, lengths) if lengths else iter(())

    trail = [state(counts, 0, 0)]
    while trail and nodes > 0:
        left, used, waste, options = trail[-1]
        if not left and (fewest is None or used < fewest):
            best, fewest = list(path), used
            if used == least:
                break
        chosen = next(options, None)
        if chosen is None:
            trail.pop()
            if path:
                path.pop()
            continue
        nodes -= fewest is not None  # the first descent is not counted
        held = Counter(chosen)
        repeats = min(left[n] // k for n, k in held.items())
        lost = waste + repeats * (capacity - sum(chosen))
        if fewest is not None and lost > (fewest - 1) * capacity - total:
            continue
        rest = {n: c for n, c in ((n, c - repeats * held.get(n, 0)) for n, c in left.items()) if c}
        path.append(Kind(chosen, repeats))
        trail.append(state(rest, used + repeats, lost))
    return best


class Places(NamedTuple):
    """Where pieces go: entry ``i`` serves those of ``length`` numbered from ``first`` on."""

    length: np.ndarray
    first: np.ndarray
    each: np.ndarray
    sequence: np.ndarray
    offset: np.ndarray


def places(plan: list[Kind]) -> Places:
    """The entries of a plan, sorted by length and first number."""
    served: Counter[int] = Counter()
    rows, sequence = [], 0
    for kind in plan:
        offset = 0
        for length, each in sorted(Counter(kind.lengths).items(), reverse=True):
            rows.append((length, served[length], each, sequence, offset))
            served[length] += each * kind.repeats
            offset += each * length
        sequence += kind.repeats
    return Places(*np.array(sorted(rows), np.int64).reshape(-1, 5).T)


def pack(pieces: DataFrame, capacity: int, order: list[Column], steps: int = 400, nodes: int = 6_000) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces with a ``length`` of 1 to ``capacity``.

    The pieces of a sequence lie end to end from offset 0 and never exceed
    ``capacity``.  ``order`` numbers the pieces of a length; rows equal in it
    may trade places.  ``pieces`` is read three times, so store it first if
    it is costly.  An empty table gives an empty result.  ``steps`` and
    ``nodes`` bound the search (see ``plan_sequences``); a packing that may
    not be the best is logged, so that a caller can search on with more.
    """
    counts = {r["length"]: r["n"] for r in pieces.groupBy("length").agg(F.count(F.lit(1)).alias("n")).collect()}
    if any(n is None or not 0 < n <= capacity for n in counts):
        raise ValueError(f"pieces must have a length of 1 to {capacity}")
    plan = plan_sequences(counts, capacity, steps=steps, nodes=nodes)
    used, least = sum(kind.repeats for kind in plan), -(-sum(n * c for n, c in counts.items()) // capacity)
    if used > least:
        log.warning("packed into %d sequences; the ids alone would need %d", used, least)
    to = places(plan)
    span = 1 + sum(counts.values())
    keys = to.length * span + to.first
    numbered = number_in_groups(pieces, ["length"], order, "_number", max(counts.values(), default=0))
    kept = [f for f in numbered.schema.fields if f.name not in ("_number", "sequence_id", "offset")]
    new = StructType([StructField("sequence_id", LongType()), StructField("offset", LongType())])

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            length, number = (batch.column(c).to_numpy(zero_copy_only=False).astype(np.int64) for c in ("length", "_number"))
            at = np.searchsorted(keys, length * span + number, "right") - 1
            turn, slot = np.divmod(number - to.first[at], to.each[at])
            added = [pa.array(to.sequence[at] + turn), pa.array(to.offset[at] + slot * length)]
            yield pa.RecordBatch.from_arrays([batch.column(f.name) for f in kept] + added, [f.name for f in kept] + new.names)

    return numbered.mapInArrow(place, StructType(kept + new.fields))

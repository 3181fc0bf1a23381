"""Repeated passages against a count of all windows.  All texts are made up."""

import hashlib
import random
from collections import Counter

import pytest

from meteoframe.llm import jobs, passages


def removed_by_counting(texts, length):
    """Per text: bytes, removed bytes, removed runs and digest of the rest, from a count of every window."""
    raws = [(t or "").encode() for t in texts]
    count = Counter(r[i : i + length] for r in raws for i in range(len(r) - length + 1))
    found = []
    for raw in raws:
        gone = bytearray(len(raw))
        for i in range(len(raw) - length + 1):
            if count[raw[i : i + length]] > 1:
                gone[i : i + length] = b"\1" * length
        kept = bytes(b for b, x in zip(raw, gone) if not x)
        runs = sum(1 for i, x in enumerate(gone) if x and not (i and gone[i - 1]))
        found.append((len(raw), sum(gone), runs, hashlib.sha256(kept).hexdigest()))
    return found


def made_texts():
    rng = random.Random(5)
    prose = lambda n: "".join(rng.choice("abcdefgh \né") for _ in range(n))
    notice, long = prose(230), prose(900)
    return [
        None, "", "short", prose(199), "x" * 900, "ab" * 150, ("-" * 70 + "\n") * 6,
        long, long, long[:400] + "!" + long[400:], long[100:350], prose(50) + long[300:520] + prose(50),
        *(prose(rng.randrange(0, 60)) + notice + prose(rng.randrange(0, 300)) for _ in range(40)),
        *(prose(300) for _ in range(5)), notice[:199], notice[10:] + notice[10:], "é" * 120,
    ]


@pytest.mark.parametrize("at_once", [passages.SORTED_AT_ONCE, 5])
def test_removed_bytes_match_a_count_of_all_windows(spark, tables, monkeypatch, at_once):
    """With 5 surroundings sorted at once, the notice's landmarks count as too common to sort in one task."""
    monkeypatch.setattr(passages.repeated_spans, "__defaults__", (at_once,))
    texts = made_texts()
    folder = tables(documents=[(i, t, "en", "a", 1) for i, t in enumerate(texts)])
    rows = jobs.remove_repeated_passages(spark, folder).orderBy("doc_id").collect()
    assert [tuple(r)[1:] for r in rows] == removed_by_counting(texts, jobs.PASSAGE_BYTES)


def test_lengths_that_the_sort_cannot_use_are_refused(spark):
    texts = spark.createDataFrame([], "text_id long, digest string, text string, copied int")
    for length in (64, 100):
        with pytest.raises(ValueError):
            passages.repeated_spans(texts, length)

"""Spelling variants against a comparison of all words.  All words are made up."""

import random
import re
from collections import Counter

import pytest

from meteoframe.llm import spelling


def one_edit_apart(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(b) - len(a) > 1 or a == b:
        return False
    i = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a[i + 1 :] == b[i + 1 :] if len(a) == len(b) else a[i:] == b[i + 1 :]


def variants_by_comparing(counts, least_length=5, least_count=3):
    words = {w: n for w, n in counts.items() if w and len(w) >= least_length and n >= least_count}
    near = {w: [x for x in words if one_edit_apart(w, x)] for w in words}
    best = {w: min(x, key=lambda v: (-words[v], v)) for w, x in near.items() if x}
    form = {w: x for w, x in best.items() if words[x] >= 2 * words[w]}
    found = []
    for w, n in words.items():
        root = w
        while root in form:
            root = form[root]
        found.append((w, form.get(w), root, n, len(near[w]), words[form[w]] if w in form else None))
    return sorted(found)


def made_counts(seed):
    rng = random.Random(seed)
    words = ["".join(rng.choice("abé") for _ in range(rng.randrange(4, 8))) for _ in range(250)]
    words += ["x" * 5, "x" * 6, "x" * 7, "x" * 400, "x" * 399 + "y", "ÿÿÿÿÿ", "harbour", "harbor", "arbor", "harbors"]
    return {w: rng.choice([1, 2, 3, 3, 7, 20, 60]) for w in words}


@pytest.mark.parametrize("at_once", [spelling.LISTED_AT_ONCE, 12])
def test_variants_match_a_comparison_of_all_words(spark, monkeypatch, at_once):
    """With 12 words listed at once, many halves count as too common for one task."""
    monkeypatch.setattr(spelling.near_words, "__defaults__", (at_once,))
    counts = made_counts(at_once)
    rows = [(w, 1) for w, n in counts.items() for _ in range(n)] + [(None, 9)]
    found = spelling.group_variants(spark.createDataFrame(rows, "word string, n long"))
    assert sorted(tuple(r) for r in found.collect()) == variants_by_comparing(counts)


def test_words_of_whole_texts(spark):
    texts = [None, "", "123 !?", "Émile ÉMILE été,été", "end", "Start naïve×÷ 日本x́y ĀB", "a" * 70_000 + " b", "end"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    lower = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})
    want = {(i, w): n for i, t in enumerate(texts) for w, n in Counter(x.translate(lower) for x in re.findall("[A-Za-zÀ-ÿ]+", t or "")).items()}
    found = spelling.words_of_documents(docs).collect()
    assert len(found) == len(want) and {(r["doc_id"], r["word"]): r["n"] for r in found} == want


def test_no_words(spark):
    assert spelling.group_variants(spark.createDataFrame([], "word string, n long")).collect() == []

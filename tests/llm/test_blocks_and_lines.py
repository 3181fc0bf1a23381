"""Messages between blocks of a text, and the verdict on boilerplate, against plain versions.  All texts are made up."""

import re
from collections import defaultdict

import numpy as np
import pytest

from meteoframe.llm import language, lines


def shares(monkeypatch, chain, scores, bounds, changes):
    monkeypatch.setattr(language, "CHAIN", chain)
    places, there = language.chains(bounds)
    around = language.messages(scores[places], there, changes, -(-np.diff(bounds) // chain))
    share, _ = language.forward_backward(scores[places], there, changes, *around)
    found = np.zeros_like(scores)
    found[places[there]] = share[there]
    return found


@pytest.mark.parametrize("chain", [1, 7, 64])
def test_probabilities_do_not_depend_on_the_block_size(monkeypatch, chain):
    rng = np.random.default_rng(2)
    bounds = np.cumsum([0, 200, 3, 0, 64, 130, 1])
    scores, changes = rng.normal(size=(bounds[-1], 3)), rng.normal(size=(3, 3)) + 3 * np.eye(3)
    whole = shares(monkeypatch, 200, scores, bounds, changes)
    assert np.allclose(shares(monkeypatch, chain, scores, bounds, changes), whole, atol=1e-9)


def kept_by_counting(docs, least=20, shortest=20):
    key = lambda line: " ".join(re.findall(r"[^\W\d_]+", line.lower()))
    standing = defaultdict(set)
    for _, host, text in docs:
        for line in text.split("\n"):
            standing[host, key(line)].add(text)
    found = {}
    for doc_id, host, text in docs:
        size = {line: len(line.split()) for line in text.split("\n")}
        n = len(text.split())
        lost = sum(size[x] for x in text.split("\n") if key(x) and len(standing[host, key(x)]) > least)
        found[doc_id] = n >= shortest and n - lost >= max(shortest, 0.5 * n)
    return found


def test_kept_documents_lose_only_their_own_boilerplate(spark):
    """Lines that differ only in digits are the same boilerplate, each with its own length; copies of a text count once."""
    spell = lambda n: "".join("abcdefghij"[int(c)] for c in str(n))
    own = lambda i, n: " ".join(f"{spell(i)}x{spell(j)}" for j in range(n))
    docs = [(i, "a", f"{own(i, 30)}\npage") for i in range(25)]
    docs += [(100, "a", own(100, 150) + "\npage " + " ".join(map(str, range(25))) + "\npage\npage\npage\npage\npage"),
             (101, "a", own(101, 25) + "\npage " + " ".join(map(str, range(60)))), (102, "b", own(102, 25) + "\npage " + " ".join(map(str, range(60))))]
    docs += [(200 + i, "a", own(200, 40) + "\n" + own(201, 50)) for i in range(30)]
    table = spark.createDataFrame(docs, "doc_id long, source string, text string")
    found = {r["doc_id"]: r["kept"] for r in lines.judge(table).where("not base_failed").collect()}
    want = kept_by_counting(docs)
    assert found == {k: want[k] for k in found} and len(found) == len(docs)
    assert want[100] and not want[101] and want[102]

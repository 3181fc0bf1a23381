"""Numbering and sampling of groups that hold most of a table."""

from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from meteoframe.llm import language, ranking, toxicity
from meteoframe.llm.learning import held_out, seeded


@pytest.mark.parametrize("part_rows", [1, 7, 1000])
def test_rows_of_a_group_are_numbered_without_gaps(spark, monkeypatch, part_rows):
    monkeypatch.setattr(ranking, "PARTS", 1)
    monkeypatch.setattr(ranking, "PART_ROWS", part_rows)
    rows = spark.range(300).select("id", F.when(F.col("id") % 10 == 0, "small").otherwise("hot").alias("kind"))
    numbers = defaultdict(list)
    for r in ranking.number_in_groups(rows, ["kind"], [F.col("id")], "n", largest=270).collect():
        numbers[r["kind"]].append(r["n"])
    assert {k: sorted(v) for k, v in numbers.items()} == {"hot": list(range(270)), "small": list(range(30))}


def test_a_frequent_language_is_learned_from_the_first_documents_of_the_order(spark, monkeypatch):
    seen = []
    monkeypatch.setattr(language, "train", lambda texts, labels: seen.extend(zip(labels, texts)))
    docs = spark.range(5000).select(
        F.col("id").alias("doc_id"), F.concat(F.lit("word"), "id").alias("text"), F.when(F.col("id") < 5, "rare").otherwise("often").alias("lang")
    )
    language.fit(docs, most=20)
    learned = docs.where(~held_out())
    first = learned.where("lang = 'often'").orderBy(*seeded()).limit(20).union(learned.where("lang = 'rare'"))
    assert sorted(seen) == sorted((r["lang"], r["text"]) for r in first.collect())


def test_longest_examples_are_left_out_beyond_the_limit():
    sizes = np.array([5, 1, 3, 3, 9])
    for most in range(25):
        longest = toxicity.longest_within(sizes, most)
        assert sizes[sizes <= longest].sum() <= most
        more = sizes[sizes > longest]
        assert not len(more) or sizes[sizes <= more.min()].sum() > most
    assert toxicity.longest_within(np.zeros(0, int), 10) == 0

"""Quality scores by a sparse ensemble of rules over text statistics.

A small forest is grown on labelled documents; every path from a root gives
a rule, a conjunction of limits on statistics.  A logistic regression with
an L1 penalty keeps the few rules that matter, and these become one Spark
column expression.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from meteoframe.llm.batches import add_columns
from meteoframe.llm.lines import repeated_words
from meteoframe.llm.words import split_words

#: Shares are of words, unless named otherwise.
STATISTICS = (
    "log_words", "word_length", "upper", "symbol_end", "exclaimed", "single_mark", "with_digit", "capital", "stopped",
    "different", "repeated", "words_per_line",
)

WORD_KINDS = {
    "upper": r"^\PL*\p{Lu}{2,}\PL*$",
    "symbol_end": r"[#$%&*^~@=+<>|]+\PL*$",
    "exclaimed": r"!",
    "single_mark": r"^[^\pL\pN]+$",
    "with_digit": r"\pN",
    "capital": r"^\p{Lu}",
    "stopped": r"[.,;:]$",
}


class Rule(NamedTuple):
    """Limits (statistic, above, threshold) that must all hold, and the weight added then."""

    limits: tuple[tuple[str, bool, float], ...]
    weight: float = 0.0

    def holds(self) -> Column:
        """The rule as a column expression."""
        tests = [F.col(s) > t if above else F.col(s) <= t for s, above, t in self.limits]
        held = tests[0]
        for test in tests[1:]:
            held &= test
        return held


def statistics(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add the statistics of each whole text; all are 0 for a text without words."""

    def compute(texts: pa.Array) -> list:
        words = split_words(texts)
        owner = words.text_of_word()
        count = np.diff(words.bounds)
        some = np.maximum(count, 1)
        share = lambda values: np.bincount(owner, values, len(texts)) / some
        of_word = lambda values: values.to_numpy(zero_copy_only=False)[words.index]
        lines = pc.fill_null(pc.count_substring(texts, "\n"), 0).to_numpy(zero_copy_only=False) + 1
        pairs = np.unique(owner * max(1, len(words.vocabulary)) + words.index) // max(1, len(words.vocabulary))
        found = {
            "log_words": np.log1p(count),
            "word_length": share(of_word(pc.utf8_length(words.vocabulary))),
            "different": np.bincount(pairs, minlength=len(texts)) / some,
            "repeated": share(repeated_words(words.index, owner)),
            "words_per_line": count / lines,
        } | {k: share(of_word(pc.match_substring_regex(words.vocabulary, p))) for k, p in WORD_KINDS.items()}
        return [found[k].astype(float) for k in STATISTICS]

    return add_columns(docs, text, StructType([StructField(s, DoubleType()) for s in STATISTICS]), compute)


def paths(node, above: tuple = ()) -> list[tuple]:
    """The limits on the way to each node of a tree, the root apart."""
    if node.subtreeDepth() == 0:
        return []
    name, threshold = STATISTICS[node.split().featureIndex()], node.split().threshold()
    found = []
    for child, over in ((node.leftChild(), False), (node.rightChild(), True)):
        limits = (*above, (name, over, threshold))
        found += [limits, *paths(child, limits)]
    return found


def fit(sample: DataFrame, trees: int = 12, depth: int = 3, penalty: float = 0.002) -> tuple[list[Rule], float]:
    """Rules with weights, and a constant, from a sample with statistics and a 0/1 ``label``.

    Samples of one kind, or none, give no rule and a constant near that label's odds.
    """
    sizes = {r["label"]: r["count"] for r in sample.groupBy("label").count().collect()}
    if len(sizes) < 2:
        return [], float(np.log((sizes.get(1, 0) + 0.5) / (sizes.get(0, 0) + 0.5)))
    rows = VectorAssembler(inputCols=list(STATISTICS), outputCol="features").transform(sample).select("features", "label", *STATISTICS)
    forest = RandomForestClassifier(numTrees=trees, maxDepth=depth, seed=3, featureSubsetStrategy="onethird", subsamplingRate=0.7).fit(rows)
    rules = [Rule(x) for x in dict.fromkeys(p for tree in forest.trees for p in paths(tree._java_obj.rootNode()))]
    if not rules:
        return [], float(np.log(sizes[1] / sizes[0]))
    tested = rows.select("label", F.array(*[r.holds().cast("double") for r in rules]).alias("held"))
    lasso = LogisticRegression(regParam=penalty, elasticNetParam=1.0, maxIter=60, standardization=False)
    model = lasso.fit(tested.select("label", array_to_vector("held").alias("features")))
    weighted = [r._replace(weight=float(w)) for r, w in zip(rules, model.coefficients) if w]
    return weighted, float(model.intercept)


def score(rules: list[Rule], constant: float) -> Column:
    """The ensemble as one expression over the statistics: the probability of label 1."""
    total = F.lit(constant)
    for rule in rules:
        total += F.when(rule.holds(), rule.weight).otherwise(0.0)
    return 1 / (1 + F.exp(-total))

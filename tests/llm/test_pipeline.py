"""The corpus pipeline on odd documents, without labels, and with columns named like its own.  All texts are made up."""

import pytest

import corpus_pipeline
from tests.llm.test_edge_cases import ODD_DOCUMENTS, ODD_LABELS

OWN = ", size string, score string, spans string, source_size string, target string, copies string"
VALUES = ("size", "score", "spans", "source_size", "target", "copies")


def run_stages(spark, folder):
    docs, seen = spark.read.parquet(f"{folder}/documents.parquet"), {}
    for name, stage in corpus_pipeline.STAGES:
        docs = seen[name] = stage(spark, docs, folder).cache()
    return seen


@pytest.mark.parametrize("labels", [[], ODD_LABELS])
def test_odd_documents_keep_their_values(spark, tables, labels):
    folder = tables(OWN, documents=[(*d, *VALUES) for d in ODD_DOCUMENTS], labels=[(*x, *VALUES) for x in labels])
    seen = run_stages(spark, folder)
    given = {(d[0], *d[2:4]) for d in ODD_DOCUMENTS}
    for name in ("toxicity", "near duplicates", "secrets", "mix"):
        rows = seen[name].collect()
        assert rows and all((r["doc_id"], r["lang"], r["source"]) in given for r in rows)
        assert all(tuple(r[c] for c in VALUES) == VALUES for r in rows), name
    if not labels:
        assert seen["toxicity"].count() == len(ODD_DOCUMENTS)
    assert seen["packing"].count() > 0


def test_run_gives_the_last_stage(spark, tables):
    folder = tables(documents=[(i, f"made up text number {i} of these", "en", "a", 30) for i in range(5)])
    packed = corpus_pipeline.run(spark, folder)
    assert packed.count() > 0 and {"doc_id", "piece", "sequence_id", "offset", "ids"} <= set(packed.columns)


def test_no_documents(spark, tables):
    assert corpus_pipeline.run(spark, tables()).collect() == []

"""Every corpus job gives its defined result on empty tables, nulls, repeated rows and clashing columns."""

import math

import pytest

from meteoframe.llm import jobs

ODD_DOCUMENTS = [
    (1, None, None, None, None),
    (1, None, None, None, None),
    (None, "no id here", "en", "a", 10),
    (2, "", "en", "a", 0),
    (3, " \t\n ", None, "a", 3),
    (4, "123 456 !!", "en", None, 10),
    (5, "the cat sat on the mat and looked at the dog", "en", "b", 44),
    (5, "the cat sat on the mat and looked at the dog", "en", "b", 44),
    (6, "the cat sat on the mat and looked at the dog", "en", "b", 44),
    (7, "der Hund und die Katze und das Haus " * 3000, "de", "b", 108000),
    (8, "été \U0001f600 café   naïve", "fr", "c", 20),
    (9, "x" * 50_000, None, "c", 50_000),
]
ODD_LABELS = [(5, 1, 0), (7, 0, 1), (7, 1, None), (None, 1, 1), (8, None, 0), (8, 1, 0), (99, 0, 1)]
ODD_VECTORS = [
    (0, [1.0, 0.0], 1), (50, None, 1), (100, [0.0, 0.0], 1), (150, [None, 1.0], 1), (200, [math.nan, 1.0], 1), (250, [math.inf, 1.0], 1),
    (300, [], 1), (1, [1.0, 0.0], 1), (2, [1.0, 0.0], 1), (3, [2.0, 0.0], 1), (4, [0.0, 1.0], 1), (5, [1.0, 1.0, 1.0], 1), (None, [1.0, 0.0], 1),
]

DOCUMENT_JOBS = [
    jobs.mix_sources, jobs.identify_languages, jobs.score_quality, jobs.near_duplicate_groups,
    jobs.score_toxicity, jobs.judge_lines, jobs.scan_secrets, jobs.remove_repeated_passages,
]


@pytest.mark.parametrize("job", [*DOCUMENT_JOBS, jobs.pack_documents, jobs.judge_pages, jobs.nearest_embeddings], ids=lambda j: j.__name__)
def test_empty_tables(spark, tables, job):
    assert job(spark, tables()).collect() == []


@pytest.mark.parametrize("job", DOCUMENT_JOBS, ids=lambda j: j.__name__)
def test_odd_documents_each_give_one_row(spark, tables, job):
    rows = job(spark, tables(documents=ODD_DOCUMENTS, labels=ODD_LABELS)).collect()
    ids = lambda values: sorted(values, key=lambda x: (x is None, x or 0))
    assert ids(r["doc_id"] for r in rows) == ids(d[0] for d in ODD_DOCUMENTS)
    named = [r for r in rows if r["doc_id"] is not None]
    assert all(v is not None for r in named for k, v in r.asDict().items())


def test_clashing_columns_change_nothing(spark, tables):
    extra = ", size string, score string, component_id string, spans string, length string, rank string, verdict string, host string"
    more = tuple("abcdefgh")
    rows = {
        "documents": [(*d, *more) for d in ODD_DOCUMENTS[6:9]], "labels": [(5, 1, 0, *more)],
        "pages": [(1, "http://a.org/", "", *more)], "embeddings": [(0, [1.0], 1, *more), (1, [1.0], 1, *more)],
    }
    folder = tables(extra, **rows)
    for job in [*DOCUMENT_JOBS, jobs.pack_documents]:
        assert job(spark, folder).count() == 3
    assert jobs.judge_pages(spark, folder).count() == 1
    assert jobs.nearest_embeddings(spark, folder).count() == 1
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for stage in (jobs.one_of_each_group, jobs.masked, jobs.mixed):
        assert stage(docs).columns == docs.columns


def test_odd_vectors(spark, tables):
    found = jobs.nearest_embeddings(spark, tables(embeddings=ODD_VECTORS)).orderBy("query_id", "rank").collect()
    assert [(r["query_id"], r["rank"], r["vec_id"]) for r in found] == [(0, 1, 1), (0, 2, 2), (0, 3, 3), (0, 4, 4)]
    assert [r["score"] for r in found] == [1.0, 1.0, 1.0, 0.0]

"""Small tables for the corpus jobs.  All texts, urls and credentials in these tests are made up."""

import zlib

import pytest

KINDS = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "labels": "doc_id long, quality int, toxic int",
    "pages": "page_id long, url string, html string",
    "embeddings": "vec_id long, embedding array<float>, label int",
}


@pytest.fixture
def tables(spark, tmp_path):
    """Write the given rows as a data folder; tables that are not named are empty."""

    def write(extra: str = "", **rows) -> str:
        for name, kind in KINDS.items():
            given = [tuple(r) for r in rows.get(name, [])]
            spark.createDataFrame(given, kind + extra).coalesce(2).write.parquet(f"{tmp_path}/{name}.parquet")
        return str(tmp_path)

    return write


def learned(doc_id: int) -> bool:
    """Whether models may learn from a document."""
    return zlib.crc32(str(doc_id).encode()) % 5 != 0

"""Columns computed from Arrow batches, with bounded memory per batch."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

#: Text bytes worked on at once; one longer text is still taken whole.
BATCH_BYTES = 4 << 20


def slices(batch: pa.RecordBatch, text: str, limit: int = BATCH_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows that hold about ``limit`` bytes of text."""
    sizes = pc.fill_null(pc.binary_length(batch.column(text)), 0).to_numpy(zero_copy_only=False)
    run = np.cumsum(sizes, dtype=np.int64) // limit
    edges = [0, *(np.flatnonzero(np.diff(run)) + 1).tolist(), batch.num_rows]
    for start, end in zip(edges, edges[1:]):
        if end > start:
            yield batch.slice(start, end - start)


def add_columns(df: DataFrame, text: str, fields: StructType, compute: Callable[[pa.Array], list]) -> DataFrame:
    """``df`` with the columns ``fields`` that ``compute`` derives from the column ``text``.

    ``compute`` takes an Arrow string array and returns one array per field.
    A column of the same name as a new one is replaced; all others are kept.
    """
    kept = [f for f in df.schema.fields if f.name not in fields.names]
    names = [f.name for f in kept] + fields.names

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, text):
                new = [x if isinstance(x, pa.Array) else pa.array(x) for x in compute(part.column(text))]
                yield pa.RecordBatch.from_arrays([part.column(f.name) for f in kept] + new, names)
                del new
                pa.default_memory_pool().release_unused()

    return df.mapInArrow(run, StructType(kept + fields.fields))

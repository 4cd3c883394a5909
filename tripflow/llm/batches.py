"""Run a Python function over a DataFrame's columns in Arrow batches, a few megabytes of text at a time."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType, _parse_datatype_string

# Characters of text handled at once: word lists take about ten times the text's memory.
SLICE_CHARS = 2_000_000


def slices(texts: list, most: int = SLICE_CHARS) -> Iterator[tuple[int, int]]:
    """Consecutive index ranges whose texts hold about ``most`` characters; a longer text stands alone."""
    start = size = 0
    for i, text in enumerate(texts):
        size += len(text or "")
        if size >= most:
            yield start, i + 1
            start, size = i + 1, 0
    if start < len(texts):
        yield start, len(texts)


def map_columns(df: DataFrame, schema: str, prepare: Callable, text: int = 1, keep: Sequence[str] = ()) -> DataFrame:
    """Map the columns of ``df`` to the columns of ``schema``, followed by the columns ``keep`` as they are.

    ``prepare()`` runs once in each task and returns a function from column lists (a slice of rows,
    in order) to a tuple of result columns.  ``text`` is the position of the column whose length
    bounds a slice.  Results may have another number of rows than the slice, unless columns are kept.
    The columns ``keep`` must be the last ones of ``df``; the function doesn't get them.
    """
    kind = _parse_datatype_string(schema)
    assert isinstance(kind, StructType)
    arrow, taken = to_arrow_schema(kind), len(df.columns) - len(keep)
    kind = StructType([*kind.fields, *df.schema.fields[taken:]])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        work = prepare()
        for batch in batches:
            columns = [column.to_pylist() for column in batch.columns[:taken]]
            named = pa.schema([*arrow, *list(batch.schema)[taken:]])
            for start, end in slices(columns[text]):
                made = work(*(column[start:end] for column in columns))
                made = [pa.array(values, type=field.type) for values, field in zip(made, arrow)]
                kept = [column.slice(start, end - start) for column in batch.columns[taken:]]
                yield pa.RecordBatch.from_arrays([*made, *kept], schema=named)

    return df.mapInArrow(run, kind)

"""Work on whole texts inside tasks, in Arrow slices of bounded size."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType, _parse_datatype_string

SLICE_BYTES = 4 << 20


def slices(batch: pa.RecordBatch, texts: pa.Array, size: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """``batch`` in runs of rows whose texts have about ``size`` bytes; a longer
    text is alone."""
    ends = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False))
    start = 0
    while start < batch.num_rows:
        before = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, before + size, "right")))
        yield batch.slice(start, stop - start)
        start = stop


def map_texts(docs: DataFrame, keys: list[str], text: str, added: str,
              prepare: Callable[[], Callable[[list[str]], list[pa.Array]]]) -> DataFrame:
    """``keys`` of every row with the columns ``added`` (DDL), which a function
    of a list of texts returns. ``prepare`` makes that function once in each
    task. A NULL text is passed as None. Rows stay where they lie: no shuffle."""
    def from_arrow():
        of = prepare()
        return lambda texts: of(texts.to_pylist())

    return map_arrow_texts(docs, keys, text, added, from_arrow)


def map_arrow_texts(docs: DataFrame, keys: list[str], text: str, added: str,
                    prepare: Callable[[], Callable[[pa.Array], list[pa.Array]]], size: int = SLICE_BYTES) -> DataFrame:
    """As ``map_texts``, for a function of an Arrow array of texts or of structs
    that have the text as their first field, about ``size`` bytes of text at a time."""
    narrow = docs.select(*keys, F.col(text).alias("_text"))
    new = _parse_datatype_string(added)
    schema = StructType([*narrow.schema.fields[:-1], *new.fields])
    names = [f.name for f in schema.fields]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        of = prepare()
        for whole in batches:
            texts = whole.column(whole.num_columns - 1)
            for batch in slices(whole, texts.flatten()[0] if pa.types.is_struct(texts.type) else texts, size):
                *kept, texts = batch.columns
                yield pa.RecordBatch.from_arrays([*kept, *of(texts)], names)

    return narrow.mapInArrow(run, schema)

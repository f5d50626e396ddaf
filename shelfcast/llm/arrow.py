"""Run a vectorised Python step over the documents of each partition."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructField, StructType

Step = Callable[[pa.RecordBatch], Sequence]


def shards(batch: pa.RecordBatch, text_col: str, max_bytes: int) -> Iterator[pa.RecordBatch]:
    """Cut a batch so that the texts of one shard stay near ``max_bytes``; a single text is never cut."""
    sizes = pc.fill_null(pc.binary_length(batch[text_col]), 0).to_numpy(zero_copy_only=False)
    start = total = 0
    for i, size in enumerate(sizes):
        if i > start and total + size > max_bytes:
            yield batch.slice(start, i - start)
            start, total = i, 0
        total += int(size)
    if start < len(sizes):
        yield batch.slice(start)


def map_texts(
    df: DataFrame,
    start: Callable[[], Step],
    fields: Sequence[StructField],
    keep: Sequence[str],
    text_col: str = "text",
    shard_bytes: int = 8 << 20,
    reads: Sequence[str] = (),
) -> DataFrame:
    """Return the ``keep`` columns plus one column per field, computed shard by shard.

    ``start`` runs once per task and returns the step that turns a shard into the new
    columns; the step sees the text, the ``keep`` and the ``reads`` columns. A new column
    replaces an input column of the same name.
    """
    names = {f.name.lower() for f in fields}
    keep = [c for c in dict.fromkeys(keep) if c.lower() not in names]
    schema = StructType([*(df.schema[c] for c in keep), *fields])
    types = [to_arrow_type(f.dataType) for f in fields]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        step = start()
        for batch in batches:
            for shard in shards(batch, text_col, shard_bytes):
                made = [pa.array(x, type=t) for x, t in zip(step(shard), types, strict=True)]
                yield pa.RecordBatch.from_arrays([*(shard[c] for c in keep), *made], names=schema.names)

    needed = list(dict.fromkeys([*keep, text_col, *reads]))
    return df.select(*(f"`{c}`" for c in needed)).mapInArrow(run, schema)

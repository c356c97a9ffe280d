"""Small helpers shared by the corpus operators: table access, stored stages, text mapping."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from scorewright.session import new_run_dir


# Texts that a task turns into Python objects at once.
TEXT_BYTES_AT_ONCE = 8 << 20


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """The Parquet table ``name`` of a data folder."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def stored(df: DataFrame, purpose: str, codec: str = "snappy") -> DataFrame:
    """Write ``df`` to a new folder of the shared storage and return the stored table.

    Later stages then re-read rows instead of computing them again, also after an
    executor is lost.
    """
    path = new_run_dir(df.sparkSession, purpose)
    df.write.option("compression", codec).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def text_slices(batch: pa.RecordBatch, limit: int = TEXT_BYTES_AT_ONCE) -> Iterator[pa.RecordBatch]:
    """A batch in runs of rows whose first column holds at most ``limit`` bytes, or one row each."""
    ends = np.cumsum(pc.fill_null(pc.binary_length(batch.column(0)), 0).to_numpy(zero_copy_only=False).astype(np.int64))
    at = 0
    while at < len(batch):
        end = max(at + 1, int(np.searchsorted(ends, limit + (ends[at - 1] if at else 0), side="right")))
        yield batch.slice(at, end - at)
        at = end


def map_text(
    df: DataFrame,
    text: str,
    keep: Sequence[str],
    fields: Sequence[tuple[str, T.DataType]],
    start: Callable[[], Callable[..., Sequence[Sequence]]],
    others: Sequence[str] = (),
) -> DataFrame:
    """Add columns computed from the UTF-8 bytes of the ``text`` column, batch by batch.

    ``start`` runs once per task and returns a function from a list of texts (bytes, or
    None for null), and from the values of each column in ``others``, to one sequence per
    field of ``fields``. Columns in ``keep`` pass through unchanged; a field whose name is
    also in ``keep`` replaces that column. A kept string ``text`` is sent to Python only once.
    Long batches are computed in slices, and a worker gives freed memory back after each task.
    """
    names = {name for name, _ in fields}
    keep = [c for c in keep if c not in names]
    given = 1 + len(others)
    same = text if df.schema[text].dataType == T.StringType() else None
    sent = [c for c in keep if c != same]
    taken = [F.col(f"`{text}`").cast("binary"), *[F.col(f"`{c}`") for c in (*others, *sent)]]
    source = df.select(*[column.alias(f"c{i}") for i, column in enumerate(taken)])  # a column may be taken twice
    schema = T.StructType([df.schema[c] for c in keep] + [T.StructField(n, t) for n, t in fields])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark.sql.pandas.types import to_arrow_schema

        target = to_arrow_schema(schema)
        compute = start()
        for batch in batches:
            for part in text_slices(batch):
                columns = compute(*[part.column(i).to_pylist() for i in range(given)])
                kept = [part.column(0).view(target.field(c).type) if c == same else part.column(given + sent.index(c)) for c in keep]
                added = [pa.array(c, type=target.field(len(keep) + i).type) for i, c in enumerate(columns)]
                yield pa.RecordBatch.from_arrays(kept + added, names=target.names)
        pa.default_memory_pool().release_unused()

    return source.mapInArrow(run, schema)

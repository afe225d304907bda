"""Helpers shared by the text operators: lower-casing, hashing rows, and columns computed in Python."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"

#: Whole texts cross to Python in batches of this many rows, so that a few long ones fit in memory.
BATCH_ROWS = 1000


def ascii_lower(text: Column) -> Column:
    """Lower-case A-Z only; other letters keep their case.

    ``lower`` does just that for a text that is all ASCII, and is much faster than ``translate``.
    """
    is_ascii = F.octet_length(text) == F.char_length(text)
    return F.when(is_ascii, F.lower(text)).otherwise(F.translate(text, UPPER, UPPER.lower()))


def unit_hash(seed: int, *keys: Column) -> Column:
    """A number in [0, 1), evenly spread and fixed by the seed and the keys."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), *keys), 11) / F.lit(float(1 << 53))


def held_out(id_col: Column) -> Column:
    """Whether a document is kept back from learning: a quarter of them, by a checksum of the identifier."""
    return F.coalesce(F.crc32(id_col.cast("string").cast("binary")) % 4 == 2, F.lit(False))


def add_columns(
    df: DataFrame, inputs: list[str], outputs: T.StructType, make: Callable[[], Callable[..., list[pa.Array]]]
) -> DataFrame:
    """Append columns computed in Python from ``inputs``, a batch of rows at a time.

    ``make`` runs once per task and returns the function from the input columns' Arrow arrays to one
    array per field of ``outputs``. Columns of ``df`` that have an output's name are replaced.
    """
    df.sparkSession.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", BATCH_ROWS)
    new = {name.lower() for name in outputs.names}
    kept = [f for f in df.schema.fields if f.name.lower() not in new]
    passed = [f"_kept_{i}" for i in range(len(kept))]
    given = [f"_in_{i}" for i in range(len(inputs))]
    narrow = df.select(
        *[F.col(f"`{f.name}`").alias(p) for f, p in zip(kept, passed, strict=True)],
        *[F.col(f"`{c}`").alias(g) for c, g in zip(inputs, given, strict=True)],
    )
    schema = T.StructType([T.StructField(p, f.dataType) for p, f in zip(passed, kept, strict=True)] + outputs.fields)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compute = make()
        for batch in batches:
            made = compute(*[batch.column(g) for g in given])
            yield pa.RecordBatch.from_arrays([*[batch.column(p) for p in passed], *made], passed + outputs.names)

    made = narrow.mapInArrow(run, schema)
    return made.withColumnsRenamed({p: f.name for p, f in zip(passed, kept, strict=True)})

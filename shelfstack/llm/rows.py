"""Arrow helpers: run a function over batches of rows while all other columns ride along."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType, _parse_datatype_string

#: Bytes of text that are handled at a time; a longer text is a slice of its own.
SLICE_BYTES = 2 << 20


def slices(sizes: pa.Array) -> Iterator[tuple[int, int]]:
    """Runs of rows (from, to) of about SLICE_BYTES each, given the bytes of each row."""
    start = held = 0
    for k, size in enumerate(sizes.to_pylist()):
        held += size or 0
        if held >= SLICE_BYTES:
            yield start, k + 1
            start, held = k + 1, 0
    if start < len(sizes):
        yield start, len(sizes)


def add_columns(
    df: DataFrame, source: str, added: str, compute: Callable[[Iterator[pa.Array]], Iterator[list[pa.Array]]],
    keep_source: bool = True,
) -> DataFrame:
    """Add the columns that ``compute`` makes from the column ``source``, without a shuffle.

    ``compute`` gets one array for each run of rows and yields the new columns
    for it, in the order of the DDL string ``added``.  A text column arrives as
    its UTF-8 bytes.  Input columns with the names of new ones are replaced.
    Without ``keep_source`` the column ``source`` is left out, which saves sending it back.
    """
    new = _parse_datatype_string(added)
    own = [c for c in df.columns if c not in new.fieldNames() and (keep_source or c != source)]
    column = F.col(source).cast("binary") if df.schema[source].dataType.simpleString() == "string" else F.col(source)
    # An id that no column needs keeps the row count when nothing else is carried.
    row = F.struct(*own) if own else F.struct(F.lit(0).alias("none"))
    packed = df.select(row.alias("row"), column.alias("source"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows: list[pa.Array] = []

        def parts() -> Iterator[pa.Array]:
            for batch in batches:
                values = batch.column("source")
                for start, end in slices(_sizes(values)):
                    rows.append(batch.column("row").slice(start, end - start))
                    yield values.slice(start, end - start)

        for made in compute(parts()):
            yield pa.RecordBatch.from_arrays([rows.pop(0), *made], names=["row", *new.fieldNames()])

    schema = StructType([StructField("row", packed.schema["row"].dataType), *new.fields])
    return packed.mapInArrow(run, schema).select(*[F.col("row").getField(c).alias(c) for c in own], *new.fieldNames())


def _sizes(values: pa.Array) -> pa.Array:
    import pyarrow.compute as pc

    if pa.types.is_list(values.type):
        return pc.multiply(pc.list_value_length(values), 4)
    return pc.binary_length(values)

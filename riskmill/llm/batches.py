"""Working on Arrow batches of text inside a task, a bounded number of bytes at a time."""

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, coalesce, col, lit, make_valid_utf8
from pyspark.sql.pandas.types import from_arrow_schema

from riskmill.runtime import ship_library

CHUNK_BYTES = 4 << 20

# Each row counts as this many bytes more, which also bounds the rows of a chunk.
ROW_BYTES = 256

ChunkFunction = Callable[[pa.Array], Sequence]


def to_utf8_text(column: str) -> Column:
    """A column as valid UTF-8 text, with null as the empty text."""
    return make_valid_utf8(coalesce(col(column).cast("string"), lit("")))


def with_computed_columns(
    rows: DataFrame,
    source: Column,
    schema: pa.Schema,
    start_task: Callable[[], ChunkFunction],
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Add the columns of ``schema``, computed from a text or array column without nulls.

    Each task calls ``start_task`` once, for a function from a chunk of values to one sequence per
    column. Columns of the same names are replaced, and no other column leaves the JVM.
    """

    def compute(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        columns_of = start_task()
        for values in batches:
            for span in slice_by_size(_byte_sizes(values), chunk_bytes):
                yield to_record_batch(
                    columns_of(values[span]), schema
                ).to_struct_array()

    ship_library(rows.sparkSession)
    # Otherwise the optimizer copies the call into every filter on its result.
    function = arrow_udf(compute, from_arrow_schema(schema)).asNondeterministic()
    result = unique_column_name(rows, "computed")
    return (
        rows.withColumn(result, function(source))
        .withColumns({name: col(result)[name] for name in schema.names})
        .drop(result)
    )


def map_batches(
    rows: DataFrame,
    function: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
    schema: pa.Schema,
) -> DataFrame:
    """Turn each partition's batches into batches of ``schema``."""
    ship_library(rows.sparkSession)
    return rows.mapInArrow(function, from_arrow_schema(schema))


def to_record_batch(columns: Sequence, schema: pa.Schema) -> pa.RecordBatch:
    """A batch from Arrow arrays, NumPy arrays or lists, converted to the schema's types."""
    arrays = [
        pa.array(column, field.type)
        for column, field in zip(columns, schema, strict=True)
    ]
    return pa.RecordBatch.from_arrays(arrays, schema=schema)


def rows_to_batches(
    rows: Iterable[tuple],
    schema: pa.Schema,
    size: Callable[[tuple], int] = lambda row: 0,
) -> Iterator[pa.RecordBatch]:
    """Gather a stream of rows into batches of bounded total ``size``."""
    waiting, filled = [], 0
    for row in rows:
        waiting.append(row)
        filled += size(row) + ROW_BYTES
        if filled >= CHUNK_BYTES:
            yield to_record_batch(list(zip(*waiting)), schema)
            waiting, filled = [], 0
    if waiting:
        yield to_record_batch(list(zip(*waiting)), schema)


def unique_column_name(rows: DataFrame, stem: str) -> str:
    """A name for a working column that clashes with none of the table's."""
    taken = {name.lower() for name in rows.columns}
    name = f"_{stem}"
    while name in taken:
        name = f"_{name}"
    return name


def iter_text_chunks(
    batches: Iterable[pa.RecordBatch], *columns: str, chunk_bytes: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """The batches' rows in chunks whose text ``columns`` hold about ``chunk_bytes``."""
    for batch in batches:
        for span in slice_by_size(
            sum(_byte_sizes(batch[name]) for name in columns), chunk_bytes
        ):
            yield batch[span]


def slice_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Runs of rows within ``limit`` bytes. A row that exceeds the limit is a run by itself."""
    borders = lengths_to_offsets(sizes + ROW_BYTES)
    start = 0
    while start < len(sizes):
        stop = max(
            start + 1,
            int(np.searchsorted(borders, borders[start] + limit, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def byte_view(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string or binary array, and the offsets at which its values start and end."""
    wide = texts.cast(pa.large_binary())
    _, offset_buffer, data = wide.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64, len(wide) + 1, 8 * wide.offset)
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def from_bytes(data: np.ndarray, offsets: np.ndarray, kind: pa.DataType) -> pa.Array:
    """The inverse of ``byte_view``, for ``kind`` string or binary."""
    buffers = [None, pa.array(offsets, pa.int32()).buffers()[1], pa.py_buffer(data)]
    return pa.Array.from_buffers(kind, len(offsets) - 1, buffers)


def translate_bytes(data: np.ndarray, table: np.ndarray) -> np.ndarray:
    """``table[data]`` for bytes and a table of 256 one-byte values, but several times faster."""
    return np.frombuffer(bytearray(data).translate(table.tobytes()), table.dtype)


def list_view(lists: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """The values of an array of number lists, and the offsets at which the lists start and end."""
    offsets = lists.offsets.to_numpy().astype(np.int64)
    return lists.flatten().to_numpy(), offsets - offsets[0]


def from_lists(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """The inverse of ``list_view``."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Zero followed by the running total of ``lengths``."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def offsets_to_parent_indices(offsets: np.ndarray) -> np.ndarray:
    """For each item of a run of lists, the number of its list."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def _byte_sizes(values: pa.Array) -> np.ndarray:
    if pa.types.is_list(values.type):
        lengths = values.value_lengths().to_numpy().astype(np.int64)
        return lengths * values.type.value_type.byte_width
    return pc.binary_length(values).to_numpy().astype(np.int64)

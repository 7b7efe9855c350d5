"""Spark and Arrow text column helpers shared by the corpus operators."""

import uuid
from collections.abc import Callable
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    lit,
    make_valid_utf8,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType


def to_valid_text(column: str = "text") -> Column:
    """Return text that Python can decode: null becomes empty and invalid UTF-8 becomes U+FFFD."""
    return coalesce(make_valid_utf8(column), lit(""))


def to_utf8_bytes(column: str = "text") -> Column:
    """Cast a text column to UTF-8 bytes, treating null as empty."""
    return coalesce(col(column), lit("")).cast("binary")


def document_key() -> Column:
    """Return a join key that distinguishes documents even if their ids are null or duplicated."""
    # Cast to the type the key has when read back. A type mismatch would add a shuffle to joins.
    return F.struct("doc_id", xxhash64("text")).cast(
        "struct<doc_id: bigint, text_hash: bigint>"
    )


def temp_column_name() -> str:
    """Generate a temporary column name that will not collide with input columns."""
    return f"_{uuid.uuid4().hex}"


def expand_struct(df: DataFrame, struct: Column) -> DataFrame:
    """Add a struct's fields as top-level columns, replacing any columns with the same names."""
    temp_col = temp_column_name()
    df = df.withColumn(temp_col, struct)
    fields = df.schema[temp_col].dataType.names
    return df.withColumns({field: col(temp_col)[field] for field in fields}).drop(
        temp_col
    )


def make_row_udf(func: Callable, return_type: str) -> Callable[..., Column]:
    """Create an Arrow UDF that calls ``func`` on each row of a batch."""
    arrow_type = to_arrow_type(DataType.fromDDL(return_type))

    def apply(*columns: pa.Array) -> pa.Array:
        rows = zip(*columns, strict=True)
        results = (func(*(value.as_py() for value in row)) for row in rows)
        return pa.array(results, arrow_type)

    return arrow_udf(apply, return_type)


def make_chunked_udf(
    func: Callable, return_type: str, chunk_bytes: int
) -> Callable[..., Column]:
    """Create an Arrow UDF like `make_row_udf`, but call ``func`` on chunks of the input arrays.

    The first array must contain text and determines the chunk boundaries (see `chunk_by_bytes`).
    """
    arrow_type = to_arrow_type(DataType.fromDDL(return_type))

    def apply(*columns: pa.Array) -> pa.Array:
        chunks = (
            [column[rows] for column in columns]
            for rows in chunk_by_bytes(columns[0], chunk_bytes)
        )
        return pa.concat_arrays(
            [pa.array(func(*chunk), arrow_type) for chunk in chunks]
        )

    return arrow_udf(apply, return_type)


def get_bytes_and_offsets(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of a text array's concatenated bytes, and the offsets into it."""
    values = values.cast(pa.large_binary())
    _, offsets_buffer, data = values.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[values.offset :][
        : len(values) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_bytes(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from bytes and offsets. Inverse of `get_bytes_and_offsets`."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64, copy=False)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def chunk_by_bytes(texts: pa.Array, chunk_bytes: int) -> list[slice]:
    """Return row slices of about ``chunk_bytes`` bytes each, to bound a task's working memory."""
    data, offsets = get_bytes_and_offsets(texts)
    balanced_size = len(data) // max(round(len(data) / chunk_bytes), 1) + 1
    split_indices = np.flatnonzero(np.diff(offsets[:-1] // balanced_size)) + 1
    return [
        slice(*bounds) for bounds in pairwise([0, *split_indices.tolist(), len(texts)])
    ]

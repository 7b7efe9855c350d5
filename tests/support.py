"""Helpers for building rows and comparing results."""

import io
import itertools
import math
import struct
from collections.abc import Iterator
from contextlib import redirect_stdout
from datetime import UTC, datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from roomtone.sources import schemas
from roomtone.sources.endpoints import Source


def _normalize_value(value):
    if isinstance(value, datetime) and value.tzinfo:
        return value.astimezone(UTC).replace(tzinfo=None)
    return value


def to_tuples(table: pa.Table) -> list[tuple]:
    """Convert an Arrow table to row tuples, normalizing timestamps to naive UTC."""
    columns = [
        [_normalize_value(value) for value in column.to_pylist()]
        for column in table.columns
    ]
    return list(zip(*columns, strict=True))


def rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect a DataFrame, or the selected columns, as tuples in a deterministic order."""
    return sorted(
        to_tuples((df.select(*columns) if columns else df).toArrow()), key=_order
    )


def _order(row: tuple) -> tuple:
    """Return a sort key with floats last, so rounding error in a mean cannot reorder rows."""
    exact = [repr(value) for value in row if not isinstance(value, float)]
    floats = [
        math.inf if math.isnan(value) else value
        for value in row
        if isinstance(value, float)
    ]
    return exact, floats


def _values_match(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        both_nan = math.isnan(left) and math.isnan(right)
        return both_nan or math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12)
    return left == right


def assert_same_rows(actual: list[tuple], expected: list[tuple]) -> None:
    """Assert that rows match, including duplicates, ignoring order and float rounding error."""
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for actual_row, expected_row in zip(
        sorted(actual, key=_order), sorted(expected, key=_order), strict=True
    ):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"


def run_sql(data_dir: str, statement: str) -> pa.Table:
    """Run SQL against the Parquet tables in ``data_dir`` using in-process DuckDB."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            if path.stem in statement:
                files = path / "*.parquet" if path.is_dir() else path
                connection.read_parquet(str(files)).create_view(path.stem)
        return pa.table(connection.sql(statement))


def assert_matches_sql(df: DataFrame, data_dir: str, statement: str) -> None:
    """Assert that a DataFrame has the same column names, types and rows as a DuckDB query."""
    actual = df.toArrow()
    expected = run_sql(data_dir, statement)

    def get_dtypes(table: pa.Table) -> list[tuple[str, str]]:
        return [
            (field.name, str(field.type).partition("[")[0]) for field in table.schema
        ]

    assert get_dtypes(actual) == get_dtypes(
        expected
    ), f"{get_dtypes(actual)} != {get_dtypes(expected)}"
    assert_same_rows(to_tuples(actual), to_tuples(expected))


def arrow_table(data: list[tuple], schema: str) -> pa.Table:
    """Build an Arrow table from rows and a Spark DDL schema. Requires an active SparkSession."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row, strict=True)) for row in data], arrow_schema
    )


def make_df(spark: SparkSession, data: list[tuple], schema: str) -> DataFrame:
    """Create a DataFrame from rows and a DDL schema."""
    return spark.createDataFrame(arrow_table(data, schema), schema)


def write_tables(folder: Path, tables: dict[str, list[tuple]]) -> str:
    """Write all input tables to a folder as Parquet. Omitted tables are written empty."""
    folder.mkdir(exist_ok=True)
    for name, schema in schemas.BY_TABLE_NAME.items():
        pq.write_table(
            arrow_table(tables.get(name, []), schema), folder / f"{name}.parquet"
        )
    return str(folder)


class StreamInputFolder:
    """A streaming file source that tests populate one file at a time."""

    def __init__(self, spark: SparkSession, folder: Path, schema: str):
        folder.mkdir()
        self.path = str(folder)
        self.stream = Source(self.path).stream(spark, schema)
        self._schema = schema
        self._numbers = itertools.count()

    def add(self, data: list[tuple]) -> None:
        """Atomically add a Parquet file containing the given rows."""
        temp_path = Path(self.path, "_arriving")
        pq.write_table(arrow_table(data, self._schema), temp_path)
        temp_path.rename(temp_path.with_name(f"{next(self._numbers)}.parquet"))

    def add_roughly(self, data: list[tuple], checkpoint: str) -> Iterator[None]:
        """Split rows across three files, yielding after each so the caller can run the job.

        Simulates a crash in the second run, so the third run replays that micro-batch.
        """
        for batch_index in range(3):
            self.add(data[batch_index::3])
            yield
            if batch_index == 1:
                delete_last_commit(checkpoint)


def delete_last_commit(checkpoint: str) -> None:
    """Delete each checkpoint's latest commit to simulate a crash between batch write and commit."""
    for commits_dir in Path(checkpoint).glob("**/commits"):
        last_batch_id = max(
            int(path.name) for path in commits_dir.iterdir() if path.name.isdigit()
        )
        (commits_dir / str(last_batch_id)).unlink()


def get_physical_plan(df: DataFrame, *, run: bool = False) -> str:
    """Return the physical plan. With ``run``, execute the query to get the final AQE plan."""
    if run:
        df.collect()
    with redirect_stdout(io.StringIO()) as output:
        df.explain()
    return output.getvalue().partition("== Initial Plan ==")[0]


def to_float32(value: float) -> float:
    """Round a value to the 32-bit precision of a FloatType column."""
    return struct.unpack("f", struct.pack("f", value))[0]

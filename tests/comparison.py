"""Compare a job's result with a DuckDB reference query over the same tables."""

import io
from contextlib import redirect_stdout
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from spotgrid import schemas
from spotgrid.plans import sql


def run_sql(data_dir: str, statement: str) -> pa.Table:
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for table in schemas.SCHEMAS_BY_TABLE:
            path = Path(data_dir, f"{table}.parquet")
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {table} AS SELECT * FROM '{files}'")
        return connection.sql(statement).to_arrow_table()


def run_reference_query(data_dir: str, name: str) -> pa.Table:
    return run_sql(data_dir, sql.load_statement(name))


def get_physical_plan(df: DataFrame, mode: str = "simple") -> str:
    with redirect_stdout(io.StringIO()) as output:
        df.explain(mode=mode)
    return output.getvalue()


def assert_same_rows(df: DataFrame, expected: pa.Table) -> None:
    """Assert that columns, types and rows match, ignoring row order and floating-point rounding."""
    actual = df.toArrow()
    assert actual.column_names == expected.column_names
    assert [_base_type_name(column) for column in actual.columns] == [
        _base_type_name(c) for c in expected.columns
    ]
    assert actual.num_rows == expected.num_rows
    actual, expected = _sort_table(actual.cast(expected.schema)), _sort_table(expected)
    for name in expected.column_names:
        if pa.types.is_floating(expected[name].type):
            assert actual[name].is_null().equals(expected[name].is_null()), name
            np.testing.assert_allclose(
                actual[name], expected[name], 1e-9, 1e-9, err_msg=name
            )
        elif not actual[name].equals(expected[name]):
            row_pairs = zip(actual.to_pylist(), expected.to_pylist(), strict=True)
            raise AssertionError(
                next((a, b) for a, b in row_pairs if a[name] != b[name])
            )


def _base_type_name(column: pa.ChunkedArray) -> str:
    return str(column.type).partition("[")[0].partition("<")[0]


def _sort_table(table: pa.Table) -> pa.Table:
    fields = [field for field in table.schema if not pa.types.is_list(field.type)]
    fields.sort(key=lambda field: pa.types.is_floating(field.type))
    return table.sort_by([(field.name, "ascending") for field in fields])

"""Helpers for building small test tables and comparing results."""

import io
import itertools
import os
import time
from contextlib import contextmanager, redirect_stdout
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from coverbook.sources.files import HadoopFileSystem
from coverbook.sources.schemas import SCHEMAS
from coverbook.sources.tables import table_path


def arrow_table(schema, rows):
    """Build an Arrow table from tuples or dicts.

    Dates and timestamps may be ISO strings. Omitted columns are null.
    """
    fields = to_arrow_schema(schema)
    records = [
        row if isinstance(row, dict) else dict(zip(fields.names, row)) for row in rows
    ]
    columns = [
        [_coerce_value(record.get(f.name), f.type) for record in records]
        for f in fields
    ]
    return pa.table(columns, schema=fields)


def _coerce_value(value, data_type):
    if value is not None and pa.types.is_decimal(data_type):
        return Decimal(str(value))
    if isinstance(value, str) and pa.types.is_date(data_type):
        return date.fromisoformat(value)
    if isinstance(value, str) and pa.types.is_timestamp(data_type):
        return datetime.fromisoformat(value)
    return value


def make_df(spark, schema, rows):
    """Create a DataFrame. ``schema`` is either an input table name or a DDL string."""
    schema = SCHEMAS.get(schema) or StructType.fromDDL(schema)
    return spark.createDataFrame(arrow_table(schema, rows), schema)


def append_input_files(data_dir, days_old=0, **tables):
    """Append a Parquet file to each table in ``data_dir``. Streams read them in arrival order."""
    for name, rows in tables.items():
        table_dir = Path(table_path(data_dir, name))
        table_dir.mkdir(parents=True, exist_ok=True)
        file_index = len(list(table_dir.iterdir()))
        path = table_dir / f"part-{file_index:04d}.parquet"
        pq.write_table(arrow_table(SCHEMAS[name], rows), path)
        mtime = time.time() - 1000 + file_index - 86_400 * days_old
        os.utime(path, (mtime, mtime))
    return str(data_dir)


def corrupt_file(path):
    """Overwrite a file with zeros, preserving its size and mtime so that it appears unchanged."""
    file_stat = path.stat()
    path.write_bytes(bytes(file_stat.st_size))
    os.utime(path, ns=(file_stat.st_atime_ns, file_stat.st_mtime_ns))


def split_into_chunks(rows, count):
    """Split a list into ``count`` consecutive chunks."""
    return [
        rows[len(rows) * i // count : len(rows) * (i + 1) // count]
        for i in range(count)
    ]


def collect_sorted(df, *columns):
    """Collect a DataFrame's rows as sorted tuples, nulls first."""
    rows = map(tuple, (df.select(*columns) if columns else df).collect())
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def run_sql(sql, data_dir):
    """Run DuckDB SQL over the tables in ``data_dir`` and return an Arrow table."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            path = Path(table_path(data_dir, name))
            if path.exists():
                files = path / "*.parquet" if path.is_dir() else path
                connection.read_parquet(str(files)).create_view(name)
        return connection.sql(sql).to_arrow_table()


def assert_same_table(actual, expected):
    """Assert that columns, types and rows match, ignoring row order and float rounding error."""
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert actual.num_rows == expected.num_rows
    fields_floats_last = sorted(
        actual.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    sort_keys = [(field.name, "ascending") for field in fields_floats_last]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for field in fields_floats_last:
        actual_col, expected_col = actual[field.name], expected[field.name]
        if pa.types.is_floating(field.type):
            assert actual_col.is_null().equals(expected_col.is_null()), field.name
            np.testing.assert_allclose(
                actual_col, expected_col, rtol=1e-9, atol=1e-7, err_msg=field.name
            )
        elif not actual_col.equals(expected_col):
            row_idx = next(
                i for i in range(len(actual_col)) if actual_col[i] != expected_col[i]
            )
            assert (
                actual.slice(row_idx, 1).to_pylist()
                == expected.slice(row_idx, 1).to_pylist()
            )


def get_physical_plan(df):
    """Return the physical plan as printed by ``explain``."""
    with redirect_stdout(io.StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


@contextmanager
def stop_before_publishing(path_part, after=0):
    """Inject and expect a failure between writing and publishing an output under ``path_part``."""
    original_write_text = HadoopFileSystem.write_text
    call_counter = itertools.count()

    def failing_write_text(fs, path, text):
        if path_part in path and next(call_counter) >= after:
            raise InterruptedError("stopped by the test")
        original_write_text(fs, path, text)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(HadoopFileSystem, "write_text", failing_write_text)
        with pytest.raises(Exception, match="stopped by the test"):
            yield

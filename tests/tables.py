"""Helpers for writing small input tables and collecting and comparing results."""

import re
import shutil
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq

from eigenlens.sources.tables import SCHEMAS, table_path

SCALAR_TYPES = {
    "string": pa.string(),
    "binary": pa.binary(),
    "boolean": pa.bool_(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "float": pa.float32(),
    "double": pa.float64(),
    "timestamp_ntz": pa.timestamp("us"),
}


def _arrow_type(type_name):
    return (
        pa.list_(_arrow_type(type_name[6:-1]))
        if type_name.startswith("array<")
        else SCALAR_TYPES[type_name]
    )


def write_rows(data_dir, name, rows, part=None):
    """Write tuples to the Parquet table ``name`` and return its path. With ``part``, write one part file of it."""
    fields = (field.split() for field in SCHEMAS[name].split(","))
    schema = pa.schema((column, _arrow_type(type_name)) for column, type_name in fields)
    path = Path(table_path(str(data_dir), name))
    file_path = path if part is None else path / f"part-{part}.parquet"
    file_path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema),
        file_path,
    )
    return str(path)


def copy_models(data_dir, output_dir):
    for name in ("model_layers", "saved_axes"):
        shutil.copyfile(table_path(data_dir, name), table_path(str(output_dir), name))


def read_rows(data_dir, name):
    return pq.read_table(table_path(str(data_dir), name)).to_pylist()


def collect_rows(df):
    return df.toArrow().to_pylist()


def collect_by_key(df, key_column):
    """Collect rows into a dict keyed by ``key_column``, which must be unique."""
    rows = collect_rows(df)
    rows_by_key = {row[key_column]: row for row in rows}
    assert len(rows_by_key) == len(rows)
    return rows_by_key


def collect_matrix(df, key_column, keys, *columns):
    """Collect ``columns`` into a float matrix ordered by ``keys``, which must exactly match the keys in ``df``."""
    rows_by_key = collect_by_key(df, key_column)
    assert set(rows_by_key) == set(keys)
    return np.array(
        [[rows_by_key[key][column] for column in columns] for key in keys], float
    )


def run_sql(sql, data_dir):
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            path = Path(table_path(str(data_dir), name))
            if path.exists():
                connection.read_parquet(
                    str(path / "*.parquet" if path.is_dir() else path)
                ).create_view(name)
        return connection.sql(sql).to_arrow_table()


def _sort_table(table):
    scalar_fields = [
        field for field in table.schema if not pa.types.is_nested(field.type)
    ]
    sort_fields = sorted(
        scalar_fields, key=lambda field: pa.types.is_floating(field.type)
    )
    return table.sort_by([(field.name, "ascending") for field in sort_fields])


def _assert_same_column(actual, expected, name):
    assert actual.is_null().equals(expected.is_null()), name
    if pa.types.is_nested(actual.type):
        assert pc.list_value_length(actual).equals(pc.list_value_length(expected)), name
        _assert_same_column(pc.list_flatten(actual), pc.list_flatten(expected), name)
        return
    assert actual.type == expected.type, name
    if pa.types.is_floating(actual.type):
        np.testing.assert_allclose(
            actual.to_numpy(), expected.to_numpy(), rtol=1e-9, atol=1e-10, err_msg=name
        )
    else:
        assert actual.to_pylist() == expected.to_pylist(), name


def assert_same_rows(df, expected):
    """Assert that ``df`` has the same columns, types and rows as the Arrow table ``expected``, ignoring row order."""
    actual = df.toArrow()
    assert (actual.column_names, actual.num_rows) == (
        expected.column_names,
        expected.num_rows,
    )
    actual = _sort_table(actual)
    expected = _sort_table(expected)
    for name in actual.column_names:
        _assert_same_column(actual[name], expected[name], name)


def get_physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def get_exchange_columns(df):
    """Return the names of all columns that are shuffled or broadcast in the physical plan."""
    plan = df.sparkSession._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted"
    )
    return set(
        re.findall(r"(\w+)#", " ".join(re.findall(r"Exchange\nInput (.*)", plan)))
    )

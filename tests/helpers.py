"""Helpers for building small test inputs and comparing results."""

from contextlib import contextmanager
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import DataFrameWriter as Writer
from pyspark.sql import functions as F
from pyspark.sql.classic.dataframe import DataFrame as Frame

from tallyweave import folders
from tallyweave.operators.graphs.graph import Graph
from tallyweave.plans.frames import create_local_dataframe
from tallyweave.sources.tables import SCHEMAS


def table(spark, schema, records):
    return create_local_dataframe(spark, records, SCHEMAS.get(schema, schema))


def make_graph(spark, edges, vertex_ids=()):
    vertices_df = table(
        spark, "vertex_id long", [(vertex_id,) for vertex_id in vertex_ids]
    )
    return Graph(table(spark, "graph_edges", edges), vertices_df)


def rows(df, *columns):
    """Collect the DataFrame's rows as sorted tuples, nulls first."""
    collected = (df.select(*columns) if columns else df).collect()
    return sorted(
        map(tuple, collected), key=lambda row: [(x is not None, x) for x in row]
    )


def collect_as_dict(df, *columns):
    pairs = rows(df, *columns)
    assert len(dict(pairs)) == len(pairs), "a key occurs twice"
    return dict(pairs)


def write_text(path, lines):
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text("".join(f"{line}\n" for line in lines))
    return str(path)


def read_text(directory):
    """Read and concatenate a directory's part files in filename order."""
    return "".join(path.read_text() for path in sorted(Path(directory).glob("part-*")))


def list_part_files(directory):
    return sorted(path.name for path in Path(directory).glob("part-*"))


def get_physical_plan(df):
    """Return the physical plan, before adaptive query execution changes it."""
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def recording_plans():
    """Yield a list that captures the physical plan of each DataFrame written or collected in the block."""
    plans = []

    def wrap_action(action, get_df):
        def wrapper(self, *args, **kwargs):
            plans.append(get_physical_plan(get_df(self)))
            return action(self, *args, **kwargs)

        return wrapper

    with pytest.MonkeyPatch.context() as patch:
        for name in ("parquet", "text"):
            patch.setattr(
                Writer,
                name,
                wrap_action(getattr(Writer, name), lambda writer: writer._df),
            )
        for name in ("collect", "toArrow"):
            patch.setattr(Frame, name, wrap_action(getattr(Frame, name), lambda df: df))
        yield plans


def get_max_partition_rows(df):
    return max(collect_as_dict(df.groupBy(F.spark_partition_id()).count()).values())


@contextmanager
def stopping_before_commit(path_part):
    """Inject a failure between writing the data and the commit marker, and expect the block to raise it.

    Only paths containing ``path_part`` are affected.
    """
    original_touch = folders.touch

    def touch_or_fail(spark, path):
        if path_part in path:
            raise RuntimeError("stopped by the test")
        original_touch(spark, path)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="stopped by the"
    ):
        patch.setattr(folders, "touch", touch_or_fail)
        yield


def connect_duckdb(data_dir):
    """Return a DuckDB connection with a view for each standard table."""
    connection = duckdb.connect()
    for name in SCHEMAS:
        connection.execute(f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'")
    return connection


def fetch_sql_rows(data_dir, sql):
    return connect_duckdb(data_dir).sql(sql).fetchall()


def assert_matches_sql(df, sql, data_dir):
    """Assert that ``df`` has the same columns, types and rows as the DuckDB query result.

    Row order is ignored, and floating-point values are compared with a tolerance.
    """
    actual = df.toArrow()
    expected = connect_duckdb(data_dir).sql(sql).to_arrow_table()
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types
    assert actual.num_rows == expected.num_rows
    fields_floats_last = sorted(
        actual.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    sort_keys = [(field.name, "ascending") for field in fields_floats_last]
    actual = actual.sort_by(sort_keys)
    expected = expected.sort_by(sort_keys)
    for field in actual.schema:
        actual_col = actual[field.name]
        expected_col = expected[field.name]
        if pa.types.is_floating(field.type):
            assert actual_col.is_null().equals(expected_col.is_null()), field.name
            np.testing.assert_allclose(
                actual_col, expected_col, rtol=1e-9, atol=1e-10, err_msg=field.name
            )
        else:
            assert actual_col.equals(expected_col), field.name

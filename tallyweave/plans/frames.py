"""Small DataFrame helpers."""

from collections.abc import Iterable, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union the DataFrames by column name."""
    return reduce(DataFrame.unionByName, dfs)


def drop_null_rows(rows: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Drop rows with a null in any of ``columns`` (all columns by default)."""
    for name in columns or rows.columns:
        rows = rows.where(F.isnotnull(name))
    return rows


def expand_struct(rows: DataFrame, struct: Column) -> DataFrame:
    """Append the fields of an expensive struct expression as columns, evaluating it once per row.

    With a plain projection, predicate pushdown would inline the whole expression into every filter
    on one of its fields. A generator blocks that pushdown. The struct is still computed in a
    projection, because only projections get common subexpression elimination.
    """
    return rows.withColumn("_fields", struct).select(
        *rows.columns, F.inline(F.array("_fields"))
    )


def create_local_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a small DataFrame via Arrow, so Spark knows its size and needs no Python worker."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(schema.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )

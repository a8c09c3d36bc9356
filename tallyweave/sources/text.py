"""Read and write plain and delimited text files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, DoubleType, LongType, StringType, StructType

from tallyweave.functions.parsing import (
    split_fields,
    to_leading_date,
    to_long,
    to_padded_double,
)
from tallyweave.plans.frames import create_local_dataframe, expand_struct
from tallyweave.plans.ordering import add_row_numbers_by_run
from tallyweave.sources.rejects import filter_valid
from tallyweave.sources.tables import get_overwrite_writer

_PARSERS = {
    LongType(): to_long,
    DoubleType(): to_padded_double,
    DateType(): to_leading_date,
    StringType(): lambda text: F.nullif(text, F.lit("")),
}


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read all lines under ``path`` recursively as ``(file_name, split_start, line_text)``."""
    return spark.read.text(path, recursiveFileLookup=True).select(
        F.input_file_name().alias("file_name"),
        F.input_file_block_start().alias("split_start"),
        F.col("value").alias("line_text"),
    )


def list_files(spark: SparkSession, path: str) -> DataFrame:
    """Return the ``file_name`` of every input file of :func:`read_lines`, including empty files."""
    file_names = read_lines(spark, path).inputFiles()
    return create_local_dataframe(
        spark, ((name,) for name in file_names), "file_name string"
    )


def with_line_ids(lines: DataFrame) -> DataFrame:
    """Add a ``line_id`` ordered by file name and then by position within the file.

    ``lines`` must come from :func:`read_lines` with no shuffle in between. The result is
    materialized.
    """
    return add_row_numbers_by_run(lines, ["file_name", "split_start"], "line_id")


def read_delimited(
    spark: SparkSession, path: str, schema: str, sep: str = ",", strict: bool = False
) -> DataFrame:
    """Read headerless delimited text, mapping fields to ``schema`` by position.

    Supports ``bigint``, ``double``, ``date`` and ``string`` columns. Missing or malformed fields
    become null or, with ``strict``, fail the job. Extra fields are ignored.
    """
    parsers = {}
    for field in StructType.fromDDL(schema):
        if field.dataType not in _PARSERS:
            raise ValueError(
                f"cannot read {field.name} as {field.dataType.simpleString()}"
            )
        parsers[field.name] = _PARSERS[field.dataType]
    parsed_df = expand_struct(
        read_lines(spark, path), split_fields(F.col("line_text"), parsers, sep)
    )
    if strict:
        reason = F.coalesce(
            *(F.when(F.isnull(name), f"bad_{name}") for name in parsers)
        )
        parsed_df = filter_valid(parsed_df.withColumn("reason", reason), strict=True)
    return parsed_df.select(*parsers)


def write_lines(
    lines: DataFrame, folder: str, partition_col: str | None = None
) -> None:
    """Write a single string column as text, partitioned by ``partition_col`` if given."""
    writer = get_overwrite_writer(lines, folder)
    (writer.partitionBy(partition_col) if partition_col else writer).text(folder)


def write_delimited(rows: DataFrame, folder: str, sep: str = ",") -> None:
    """Write delimited text with no header or quoting. Nulls are written as empty fields."""
    fields = (
        F.coalesce(F.col(name).cast("string"), F.lit("")) for name in rows.columns
    )
    write_lines(rows.select(F.concat_ws(sep, *fields)), folder)

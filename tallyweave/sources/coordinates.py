"""Matrices in coordinate (COO) format: one ``i,j,v`` line per cell, zero-indexed and unordered."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyweave.functions.numbers import div
from tallyweave.functions.parsing import is_blank, split_fields, to_double, to_long
from tallyweave.plans.frames import expand_struct
from tallyweave.plans.ordering import get_latest_per_key
from tallyweave.plans.sizing import compute_task_count
from tallyweave.sources.rejects import quarantine_rejects
from tallyweave.sources.text import read_lines, with_line_ids, write_lines


def parse_cells(lines: DataFrame) -> DataFrame:
    """Parse lines into ``i``, ``j``, ``v`` and a reject ``reason``. Extra fields are ignored."""
    line = F.col("line_text")
    reason = (
        F.when(is_blank(line), "blank")
        .when(F.isnull("i") | F.isnull("j"), "bad_index")
        .when(F.least("i", "j") < 0, "negative_index")
        .when(F.isnull("v"), "bad_value")
    )
    fields = split_fields(line, {"i": to_long, "j": to_long, "v": to_double})
    return expand_struct(lines, fields).withColumn("reason", reason)


def read_cells(
    spark: SparkSession,
    path: str,
    strict: bool = False,
    rejects_folder: str | None = None,
) -> DataFrame:
    """Read a matrix as ``(i, j, v)``, deduplicated to the last line for each cell.

    Files are ordered by name. Malformed lines are dropped, and quarantined in ``rejects_folder``
    if it is set. With ``strict``, they fail the job instead.
    """
    lines = read_cell_lines(spark, path, strict, rejects_folder)
    return get_latest_per_key(lines, ["i", "j"], ["line_id"]).drop("line_id")


def read_cell_lines(
    spark: SparkSession,
    path: str,
    strict: bool = False,
    rejects_folder: str | None = None,
) -> DataFrame:
    """Like :func:`read_cells`, but return every valid line and its ``line_id``, with no shuffle."""
    valid_df = quarantine_rejects(
        parse_cells(read_lines(spark, path)), rejects_folder, strict, with_line_ids
    )
    return valid_df.select("i", "j", "v", "line_id")


def write_cells(
    cells: DataFrame,
    folder: str,
    decimals: int | None = None,
    folder_per: str | None = None,
) -> None:
    """Write cells as ``i,j,v`` lines. Values round-trip exactly unless ``decimals`` is set."""
    value = F.col("v") if decimals is None else F.format_string(f"%.{decimals}f", "v")
    line = F.concat_ws(",", "i", "j", value)
    lines = cells.select(folder_per, line) if folder_per else cells.select(line)
    write_lines(lines, folder, folder_per)


def generate_random_cells(
    spark: SparkSession, n_rows: int, n_cols: int, seed: int
) -> DataFrame:
    """Generate a dense matrix of uniform random values from 0 to 100 with three decimal places.

    Each value is a hash of the seed and the cell's coordinates, so unlike ``rand`` it does not
    depend on partitioning.
    """
    if n_rows < 0 or n_cols < 0:
        raise ValueError(f"a matrix cannot have {n_rows} by {n_cols} cells")
    n_cells = n_rows * n_cols
    coordinates_df = spark.range(
        n_cells, numPartitions=compute_task_count(spark, n_cells)
    ).select(div(F.col("id"), n_cols).alias("i"), (F.col("id") % n_cols).alias("j"))
    thousandths = F.pmod(F.xxhash64(F.lit(seed).cast("long"), "i", "j"), 100_001)
    return coordinates_df.withColumn("v", thousandths / 1000)

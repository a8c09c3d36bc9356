"""Read and write block matrices as text, with one record (key and value grid) per tile."""

from dataclasses import dataclass
from typing import Literal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyweave.functions.tiles import (
    DEFAULT_TILE_SHAPE,
    TILE_KEY,
    TileShape,
    format_block,
    is_complete_tile,
)
from tallyweave.plans.frames import expand_struct
from tallyweave.sources.rejects import filter_valid
from tallyweave.sources.text import write_lines

RecordStyle = Literal["tabbed", "tuple"]


@dataclass(frozen=True)
class _RecordTemplate:
    opening: str
    closing: str


# The prefix (formatted with the tile key) and suffix around a record's grid.
_RECORD_TEMPLATES = {
    "tabbed": _RecordTemplate("%d\t%d\t", ""),
    "tuple": _RecordTemplate("((%d,%d),", ")"),
}


def format_block_records(
    tiles: DataFrame, style: RecordStyle, shape: TileShape = DEFAULT_TILE_SHAPE
) -> DataFrame:
    """Return each tile's key and its formatted text ``record``."""
    template = _RECORD_TEMPLATES[style]
    record = F.concat(
        F.format_string(template.opening, *TILE_KEY),
        format_block(F.col("tile_values"), shape),
        F.lit(template.closing),
    )
    return tiles.select(*TILE_KEY, record.alias("record"))


def write_blocks(
    tiles: DataFrame,
    output_dir: str,
    style: RecordStyle,
    shape: TileShape = DEFAULT_TILE_SHAPE,
) -> None:
    """Write one newline-terminated record per tile, preserving the order of ``tiles``."""
    write_lines(format_block_records(tiles, style, shape).select("record"), output_dir)


def read_block_records(spark: SparkSession, path: str, style: RecordStyle) -> DataFrame:
    """Read the output of :func:`write_blocks` as tile keys and text records."""
    record_suffix = "\n" + _RECORD_TEMPLATES[style].closing
    first_line = F.substring_index("value", "\n", 1)
    key = F.regexp_extract_all(first_line, F.lit("(-?[0-9]+)")).try_cast("array<long>")
    return spark.read.text(path, lineSep=record_suffix + "\n").select(
        F.get(key, 0).alias("block_row"),
        F.get(key, 1).alias("block_col"),
        F.concat("value", F.lit(record_suffix)).alias("record"),
    )


def read_blocks(
    spark: SparkSession,
    path: str,
    style: RecordStyle,
    shape: TileShape = DEFAULT_TILE_SHAPE,
) -> DataFrame:
    """Read text records as tiles, failing the job on a malformed record or shape mismatch."""
    lines = F.split("record", "\n")
    grid = F.array_join(F.slice(lines, 2, shape.rows), "")
    fields = F.struct(
        F.split(F.substr(grid, F.lit(2)), "\t")
        .try_cast("array<double>")
        .alias("tile_values"),
        (F.array_size(lines) - 2).alias("n_rows"),
    )
    reject_reason = (
        F.when(F.isnull("block_row") | F.isnull("block_col"), "bad_key")
        .when(F.col("n_rows") != shape.rows, "bad_row_count")
        .when(~is_complete_tile(F.col("tile_values"), shape), "bad_values")
    )
    parsed = expand_struct(read_block_records(spark, path, style), fields)
    validated = parsed.withColumns(
        {"reason": reject_reason, "line_text": F.col("record")}
    )
    return filter_valid(validated, strict=True).select(*TILE_KEY, "tile_values")

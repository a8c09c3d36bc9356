"""Rating logs: a ``movie:`` header line, then one ``user,rating,date`` line per rating."""

from dataclasses import dataclass
from typing import Literal

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyweave.functions.buckets import Rounding
from tallyweave.functions.parsing import (
    Parser,
    is_blank,
    split_fields,
    to_leading_date,
    to_long,
    to_padded_double,
)
from tallyweave.plans.frames import expand_struct
from tallyweave.plans.ordering import add_running_max
from tallyweave.sources.rejects import filter_valid, quarantine_rejects
from tallyweave.sources.text import read_lines

HeaderRule = Literal["no_colon", "has_comma"]

# Line IDs are unique, so a slice spanning 2^14 IDs holds at most that many lines.
_SLICE_BITS = 14


@dataclass(frozen=True)
class LogParsingRule:
    """Settings for detecting headers, parsing fields and rounding mean ratings."""

    header_rule: HeaderRule
    user: Parser
    rating: Parser
    rounding: Rounding

    def fields(self, line: Column) -> Column:
        """Parse a line into a struct of ``user_id`` and ``rating``. Malformed fields are null."""
        parsers = {
            "user_id": self.user,
            "rating": lambda text: self.rating(text).cast("double"),
        }
        return split_fields(line, parsers)


PARSING_RULES = {
    "staged": LogParsingRule("no_colon", to_long, to_long, "trunc"),
    "sql": LogParsingRule("has_comma", to_long, to_padded_double, "floor"),
    "lenient": LogParsingRule("has_comma", to_padded_double, to_padded_double, "floor"),
}


def is_data_line(line: Column, header_rule: HeaderRule) -> Column:
    """Return whether the line is a data line. ``no_colon`` also excludes lines with a time of day."""
    if header_rule == "no_colon":
        return ~line.contains(":")
    if header_rule == "has_comma":
        return line.contains(",")
    raise ValueError(
        f"header_rule must be 'no_colon' or 'has_comma', not {header_rule!r}"
    )


def drop_header_lines(
    lines: DataFrame, header_rule: HeaderRule = "has_comma"
) -> DataFrame:
    """Keep only the lines that ``header_rule`` classifies as data."""
    return lines.filter(is_data_line(F.col("line_text"), header_rule))


def parse_ratings(
    lines: DataFrame, rule: LogParsingRule = PARSING_RULES["sql"]
) -> DataFrame:
    """Drop headers and parse the rest into ``user_id``, ``rating`` and a reject ``reason``."""
    data_lines = drop_header_lines(lines, rule.header_rule)
    return expand_struct(data_lines, rule.fields(F.col("line_text"))).withColumn(
        "reason", _invalid_field_reason()
    )


def read_ratings(
    spark: SparkSession,
    path: str,
    rule: LogParsingRule = PARSING_RULES["sql"],
    strict: bool = False,
    rejects_folder: str | None = None,
) -> DataFrame:
    """Read log files as ``(user_id, rating)``.

    Malformed lines are dropped, and quarantined in ``rejects_folder`` if it is set. With
    ``strict``, they fail the job instead.
    """
    parsed_df = parse_ratings(read_lines(spark, path).drop("split_start"), rule)
    valid_df = (
        quarantine_rejects(parsed_df, rejects_folder, strict)
        if rejects_folder
        else filter_valid(parsed_df, strict)
    )
    return valid_df.select("user_id", "rating")


def classify_lines(lines: DataFrame) -> DataFrame:
    """Parse lines into ``user_id``, ``rating``, ``rated_on`` and a reject ``reason``.

    Unlike :func:`parse_ratings`, this keeps all lines. ``reason`` is null for blank lines, headers
    and valid ratings.
    """
    line = F.col("line_text")
    parsers = {
        "user_id": to_long,
        "rating": to_padded_double,
        "rated_on": to_leading_date,
    }
    expects_rating = ~is_header(line) & ~is_blank(line)
    reason = F.when(line.contains(","), _invalid_field_reason()).when(
        expects_rating, "no_comma"
    )
    return expand_struct(lines, split_fields(line, parsers)).withColumn(
        "reason", reason
    )


def is_header(line: Column) -> Column:
    """Return whether the line ends with a colon and contains no comma."""
    return line.endswith(":") & ~line.contains(",")


def parse_header_movie_id(line: Column) -> Column:
    """Parse the movie ID from a header. Return null for other lines and for non-integer IDs."""
    return F.when(is_header(line), to_long(F.left(line, F.length(line) - 1)))


def attach_movie_ids(lines: DataFrame) -> DataFrame:
    """Forward-fill ``movie_id`` from the nearest header at or before each line in the same file.

    A non-integer header resets ``movie_id`` to null. Files are split into slices, each seeded with
    a copy of the preceding header, so a file of any size can be processed in parallel.
    """
    line = F.col("line_text")
    partition_cols = ["file_name", "slice"]
    sliced_df = lines.withColumns(
        {
            "slice": F.shiftright("line_id", _SLICE_BITS),
            "header": F.when(
                is_header(line), F.array("line_id", parse_header_movie_id(line))
            ),
        }
    )
    preceding_headers_df = _get_preceding_headers(sliced_df)
    slice_window = Window.partitionBy(*partition_cols).orderBy(
        F.asc_nulls_first("line_id")
    )
    return (
        sliced_df.unionByName(preceding_headers_df, allowMissingColumns=True)
        .repartitionByRange(*partition_cols)
        .withColumn(
            "movie_id", F.last("header", ignorenulls=True).over(slice_window)[1]
        )
        .filter(F.isnotnull("line_id"))
        .drop("slice", "header")
    )


def _get_preceding_headers(sliced_df: DataFrame) -> DataFrame:
    """Return the last ``header`` before each slice, as a ``[line_id, movie_id]`` array."""
    header_line_id = F.col("header")[0]
    movie_id = F.col("header")[1]
    last_header = F.array(F.max(header_line_id), F.max_by(movie_id, header_line_id))
    # Carry each slice's last header forward to the next slice.
    current_and_next = F.stack(
        F.lit(2), "slice", F.lit(None), F.col("slice") + 1, "last"
    )
    carried_headers_df = (
        sliced_df.groupBy("file_name", "slice")
        .agg(last_header.alias("last"))
        .select("file_name", current_and_next.alias("slice", "new"))
        .groupBy("file_name", "slice")
        .agg(F.max("new").alias("new"))
    )
    return add_running_max(
        carried_headers_df, ["file_name"], ["slice"], header=F.col("new")
    ).drop("new")


def _invalid_field_reason() -> Column:
    return F.when(F.isnull("user_id"), "bad_user").when(
        F.isnull("rating"), "bad_rating"
    )

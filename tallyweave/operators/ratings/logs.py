"""Reports on the raw lines of rating logs."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyweave.functions.buckets import from_tenths, to_tenths
from tallyweave.functions.parsing import is_blank
from tallyweave.operators.ratings.feed import MAX_RATING, MIN_RATING
from tallyweave.operators.ratings.histogram import (
    build_bucket_histogram,
    mean_from_totals,
    compute_rating_totals,
    with_bucket,
)
from tallyweave.plans.frames import drop_null_rows
from tallyweave.sources.rating_log import (
    PARSING_RULES,
    attach_movie_ids,
    classify_lines,
    parse_header_movie_id,
    is_data_line,
    parse_ratings,
)
from tallyweave.sources.rejects import filter_valid


def audit_log(lines: DataFrame) -> DataFrame:
    """Return the line count and first line id for each file and ``line_kind``."""
    line = F.col("line_text")
    line_kind = (
        F.when(is_blank(line), "blank")
        .when(parse_header_movie_id(line).isNotNull(), "header")
        .when(~line.contains(","), "no_comma")
        .when(F.isnotnull("reason"), F.col("reason"))
        .when(~F.col("rating").between(MIN_RATING, MAX_RATING), "out_of_range")
        .when(F.isnull("rated_on"), "bad_date")
        .otherwise("ok")
    )
    return (
        classify_lines(lines)
        .groupBy("file_name", line_kind.alias("line_kind"))
        .agg(F.count("*").alias("n_lines"), F.min("line_id").alias("first_line_id"))
    )


def compare_parsing_rules(lines: DataFrame) -> DataFrame:
    """Compare the rating histograms of all parsing rules side by side, in a single scan."""
    line = F.col("line_text")
    rule_name = F.col("rule")

    def parse_with_rule(name: str) -> Column:
        fields = PARSING_RULES[name].fields(line)
        # The user_id type varies by rule, so cast to string. Adding 0 normalises -0.0 to 0.0.
        user_id = (fields["user_id"] + 0).cast("string")
        rating = F.when(
            is_data_line(line, PARSING_RULES[name].header_rule), fields["rating"]
        )
        return F.struct(
            F.lit(name).alias("rule"), user_id.alias("user_id"), rating.alias("rating")
        )

    parsed = lines.select(
        *(parse_with_rule(name).alias(name) for name in PARSING_RULES)
    )
    ratings = drop_null_rows(parsed.select(F.inline(F.array(*PARSING_RULES))))
    bucket = F.coalesce(
        *(
            F.when(rule_name == name, to_tenths(mean_from_totals(), rule.rounding))
            for name, rule in PARSING_RULES.items()
        )
    )
    counts = {f"n_{name}": F.count_if(rule_name == name) for name in PARSING_RULES}
    return (
        compute_rating_totals(ratings, "rule", "user_id")
        .groupBy(from_tenths(bucket).alias("avg_rating"))
        .agg(*(count.alias(name) for name, count in counts.items()))
        .withColumn("agree", F.least(*counts) == F.greatest(*counts))
    )


def build_movie_histogram(lines: DataFrame) -> DataFrame:
    """Count movies per mean rating bucket, excluding ratings without a parseable header."""
    ratings = filter_valid(parse_ratings(attach_movie_ids(lines))).filter(
        F.isnotnull("movie_id")
    )
    return build_bucket_histogram(
        with_bucket(compute_rating_totals(ratings, "movie_id")), count_as="n_movies"
    )

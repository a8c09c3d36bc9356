"""Sessionisation of each user's ratings by inactivity gap."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyweave.operators.ratings.histogram import mean_from_totals

SESSION_GAP_MINUTES = 30


def aggregate_activity_slots(
    ratings: DataFrame, gap_minutes: int = SESSION_GAP_MINUTES
) -> DataFrame:
    """Aggregate each user's ratings into tumbling windows (slots), in batch or streaming mode.

    The window duration equals the session gap, so all ratings in a slot belong to one session.
    """
    return (
        ratings.groupBy(
            "user_id", F.window("rated_at", f"{gap_minutes} minutes").alias("slot")
        )
        .agg(
            F.min("rated_at").alias("first_at"),
            F.max("rated_at").alias("last_at"),
            F.count("*").alias("n_ratings"),
            F.sum("rating").alias("rating_sum"),
        )
        .withColumn("slot", F.col("slot.start"))
    )


def merge_slots_into_sessions(
    slots: DataFrame, gap_minutes: int = SESSION_GAP_MINUTES
) -> DataFrame:
    """Merge slots into sessions. A gap of exactly ``gap_minutes`` does not end a session.

    Slots are first merged per user and week, which spreads a hot user across many tasks. Only
    spans near a week boundary are then merged across weeks.
    """
    max_gap = F.make_dt_interval(mins=F.lit(gap_minutes))
    weekly = _merge_spans(
        slots.withColumn("week", _truncate_to_week(F.col("slot"))),
        max_gap,
        "user_id",
        "week",
    )
    is_complete = _truncate_to_week(F.col("first_at") - max_gap) == _truncate_to_week(
        F.col("last_at") + max_gap
    )
    boundary_sessions = _merge_spans(weekly.filter(~is_complete), max_gap, "user_id")
    return boundary_sessions.unionByName(
        weekly.filter(is_complete).drop("week")
    ).select(
        "user_id",
        F.col("first_at").alias("session_start"),
        F.col("last_at").alias("session_end"),
        "n_ratings",
        mean_from_totals().alias("mean_rating"),
    )


def _merge_spans(spans: DataFrame, max_gap: Column, *group_cols: str) -> DataFrame:
    """Merge spans at most ``max_gap`` apart within each group. A group's spans must not overlap."""
    window = Window.partitionBy(*group_cols).orderBy("first_at")
    gap = F.col("first_at") - F.lag("last_at").over(window)
    return (
        spans.withColumn("is_break", gap > max_gap)
        .withColumn("sitting", F.count_if("is_break").over(window))
        .groupBy(*group_cols, "sitting")
        .agg(
            F.min("first_at").alias("first_at"),
            F.max("last_at").alias("last_at"),
            F.sum("n_ratings").alias("n_ratings"),
            F.sum("rating_sum").alias("rating_sum"),
        )
        .drop("sitting")
    )


def _truncate_to_week(timestamp: Column) -> Column:
    return F.trunc(timestamp.cast("date"), "week")

"""Tests for rating log jobs. All input, including the malformed text, is synthetic."""

from datetime import date, datetime

import pytest
from tallyweave.jobs.ingest import RatingLogTable, run_ratings
from tallyweave.jobs.rating_history import run_backfill
from tallyweave.operators.ratings.logs import audit_log, compare_parsing_rules
from tallyweave.sources.rating_log import attach_movie_ids
from tests.helpers import collect_as_dict, read_text, rows, table, write_text

# Example ratings as {movie: {user: rating}}, and their expected histogram.
RATINGS_BY_MOVIE = {
    32: {10: 1, 12: 3, 15: 4},
    45: {10: 2, 11: 4, 12: 2, 13: 5, 15: 4},
    67: {10: 2, 11: 1, 12: 3, 13: 2, 14: 2, 15: 4, 16: 2},
}
EXPECTED_HISTOGRAM = {1.6: 1, 2.0: 2, 2.5: 1, 2.6: 1, 3.5: 1, 4.0: 1}

# Synthetic lines that the three parsing rules handle differently.
AMBIGUOUS_LINES = [
    *["1,4,2022-08-05 10:30", "2,4.5,d", "3.0,2,d", "003,1,d"],
    *["4,-1", "4,-2", "4,-2", "", "x,3,d", "5,,d"],
]


@pytest.fixture
def log(tmp_path):
    lines = []
    for movie, ratings in RATINGS_BY_MOVIE.items():
        lines += [
            f"{movie}:",
            *(f"{user},{rating},2022-08-05" for user, rating in ratings.items()),
        ]
    write_text(tmp_path / "in" / "log.txt", lines)
    return str(tmp_path / "in")


@pytest.fixture
def disputed(tmp_path):
    return write_text(tmp_path / "disputed.txt", AMBIGUOUS_LINES)


def archive(spark, **files):
    records = [(name, line) for name, lines in files.items() for line in lines]
    return table(
        spark, "rating_lines", [(n, *record) for n, record in enumerate(records)]
    )


def test_compare_parsing_rules(spark):
    assert rows(
        compare_parsing_rules(archive(spark, log=[*AMBIGUOUS_LINES, "0,5", "-0,5"]))
    ) == [
        (-1.7, 0, 1, 1, False),
        (-1.6, 1, 0, 0, False),
        (1.0, 1, 1, 0, False),
        (1.5, 0, 0, 1, False),
        (4.0, 0, 1, 1, False),
        (4.5, 0, 1, 1, False),
        (5.0, 1, 1, 1, True),
    ]


def test_audit_classifies_lines_by_first_matching_rule(spark):
    lines = {
        "blank": ["", "  "],
        "header": ["-7:"],
        "no_comma": ["#7:", "\t"],
        "bad_user": ["x,y", "x,3:"],
        "bad_rating": ["1,NaN"],
        "out_of_range": ["1,5.5"],
        "bad_date": ["1,5", "1,5,2021-02-29"],
        "ok": ["1, 5 ,2020-02-29 10:30,note"],
    }
    audit = audit_log(archive(spark, log=sum(lines.values(), [])))
    assert collect_as_dict(audit, "line_kind", "n_lines") == {
        kind: len(lines[kind]) for kind in lines
    }


def test_movie_id_resets_at_malformed_header_and_end_of_file(spark, tmp_path):
    store = RatingLogTable(spark, str(tmp_path / "table"))
    first_file_lines = [
        "1,1",
        "7:",
        "2,2,2020-02-29",
        "",
        "junk",
        "3,3",
        "#8:",
        "4,4",
        "9:",
    ]
    store.load(archive(spark, a=first_file_lines, b=["5,5", "x,1"]))
    assert rows(store.ratings(), "user_id", "movie_id", "rated_on") == [
        (1, None, None),
        (2, 7, date(2020, 2, 29)),
        (3, 7, None),
        (4, None, None),
        (5, None, None),
    ]
    assert rows(store.quarantine()) == [
        ("a", 4, "junk", "no_comma"),
        ("b", 10, "x,1", "bad_user"),
    ]


def test_movie_id_forward_fills_across_slices_and_line_id_gaps(spark):
    headers = {-(2**63): "1:", 2**14 - 1: "2:", 2**40: "x:", 2**50: "3:"}
    movie_by_line = {
        -(2**62): 1,
        0: 1,
        2**14: 2,
        2**30: 2,
        2**45: None,
        2**50 + 1: 3,
        2**63 - 1: 3,
    }
    records = [(n, "a", headers.get(n, "7,5")) for n in [*movie_by_line, *headers]] + [
        (2**31, "b", "7,5")
    ]
    lines = attach_movie_ids(table(spark, "rating_lines", records)).filter(
        "line_text = '7,5'"
    )
    assert collect_as_dict(lines, "line_id", "movie_id") == movie_by_line | {
        2**31: None
    }


def test_reloading_file_overwrites_its_ratings_and_quarantined_lines(spark, tmp_path):
    store = RatingLogTable(spark, str(tmp_path / "table"))
    store.load(archive(spark, a=["1,1", "junk"], b=["2,2", "junk"], c=["3,3"]))
    store.load(archive(spark, a=["7:"], b=["4,4"]))
    assert rows(store.ratings(), "file_name", "user_id") == [("b", 4), ("c", 3)]
    assert store.quarantine().isEmpty()


def test_reloading_emptied_file_clears_its_rows(spark, tmp_path):
    logs_dir = tmp_path / "logs"
    table_path = str(tmp_path / "table")
    write_text(logs_dir / "kept.txt", ["1,5"])
    for lines, expected_users in [(["2,4"], [(1,), (2,)]), ([], [(1,)])]:
        write_text(logs_dir / "100% emptied é.txt", lines)
        assert (
            rows(run_ratings(spark, str(logs_dir), table_path), "user_id")
            == expected_users
        )


def test_backfill_prefers_feed_over_archive_and_builds_validity_intervals(
    spark, tmp_path
):
    logs_dir = tmp_path / "logs"
    write_text(
        logs_dir / "a.txt", ["7,5,2020-01-01", "1:", "7,1,2020-01-01", "7,9,2020-01-05"]
    )
    write_text(
        logs_dir / "b.txt", ["1:", "7,2,2020-01-01", "7,3,2020-01-02", "", "7,3"]
    )
    noon = datetime(2020, 1, 2, 12)
    night = datetime(2020, 1, 2, 23)
    feed = [(1, 7, 1, 4.0, night, night), (2, 7, 1, 5.0, noon, night)]
    feed.append((3, None, 1, 4.0, noon, noon))
    table(spark, "ratings", feed * 2).write.parquet(str(tmp_path / "feed"))
    for _ in range(2):
        history = run_backfill(
            spark, *(str(tmp_path / name) for name in ("logs", "feed", "out"))
        )
    assert rows(history) == [
        (7, 1, date(2020, 1, 1), date(2020, 1, 2), 2, "archive"),
        (7, 1, date(2020, 1, 2), None, 4, "feed"),
    ]
    quarantine = spark.read.parquet(str(tmp_path / "out" / "quarantine"))
    assert rows(quarantine, "line_id", "rating_id", "reason") == [
        *[(None, 3, "bad_user"), (0, None, "bad_movie")],
        *[(3, None, "bad_rating"), (8, None, "bad_date")],
    ]

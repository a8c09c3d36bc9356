"""Tests for column expressions. All input data, including the malformed text, is synthetic."""

import math
from datetime import date

import pytest
from pyspark.sql import functions as F

from tallyweave.functions import parsing, tiles
from tallyweave.functions.buckets import from_tenths, to_tenths
from tallyweave.functions.labels import merge_label
from tallyweave.functions.numbers import div, power_of_two_floor
from tallyweave.functions.tiles import TileShape
from tallyweave.session import overriding
from tests.helpers import collect_as_dict, table


def apply(spark, column_fn, data_type, values):
    df = table(spark, f"n int, x {data_type}", enumerate(values))
    return list(collect_as_dict(df, "n", column_fn(F.col("x"))).values())


@pytest.fixture(params=["true", "false"], ids=["ansi", "legacy"])
def any_mode(spark, request):
    with overriding(spark, {"spark.sql.ansi.enabled": request.param}):
        yield spark


def test_parses_integers(any_mode):
    valid = {
        "7": 7,
        "007": 7,
        "+7": 7,
        "-0": 0,
        str(2**63 - 1): 2**63 - 1,
        str(-(2**63)): -(2**63),
    }
    invalid = [
        "",
        " 7",
        "7 ",
        "7\n",
        "7.0",
        "1e1",
        "+",
        "--7",
        "٧",
        '"7"',
        str(2**63),
        None,
    ]
    assert apply(any_mode, parsing.to_long, "string", valid) == list(valid.values())
    assert set(apply(any_mode, parsing.to_long, "string", invalid)) == {None}


def test_parses_doubles(any_mode):
    valid = {
        "4": 4,
        "-4.5": -4.5,
        ".5": 0.5,
        "5.": 5,
        "+25e-1": 2.5,
        "1E2": 100,
        "1e-999": 0,
    }
    invalid = [
        "",
        ".",
        "e5",
        "4e",
        "NaN",
        "inf",
        "1e999",
        "4d",
        "0x1p2",
        "1.2.3",
        "\t4",
        "4 4",
    ]
    for parse in (parsing.to_double, parsing.to_padded_double):
        assert apply(any_mode, parse, "string", valid) == list(valid.values())
        assert set(apply(any_mode, parse, "string", invalid)) == {None}
    assert apply(any_mode, parsing.to_double, "string", [" 4 "]) == [None]
    assert apply(any_mode, parsing.to_padded_double, "string", [" 4 "]) == [4]


def test_parses_leading_dates(any_mode):
    valid = ["2020-02-29", "2020-02-29 10:30", "2020-02-291"]
    invalid = [
        "2021-02-29",
        "2020-2-9",
        "02/29/2020",
        " 2020-02-29",
        "0000-01-01",
        "2020",
        "",
    ]
    assert set(apply(any_mode, parsing.to_leading_date, "string", valid)) == {
        date(2020, 2, 29)
    }
    assert set(apply(any_mode, parsing.to_leading_date, "string", invalid)) == {None}


@pytest.mark.parametrize("sep", [",", "\t", "|"])
def test_split_fields_ignores_extra_fields_and_nulls_missing_ones(spark, sep):
    parsers = {"a": parsing.to_long, "b": parsing.to_double}
    lines = [line.replace(",", sep) for line in ["1,2.5,x,y", "1", ",2", "", "1,,3"]]
    fields = apply(
        spark, lambda line: parsing.split_fields(line, parsers, sep), "string", lines
    )
    assert fields == [(1, 2.5), (1, None), (None, 2), (None, None), (1, None)]


def test_splits_id_list_into_head_and_tail(spark):
    def parse(line):
        return parsing.head_tail(parsing.split_ids(line))

    parsed = apply(spark, parse, "string", ["1,2,3", "4", "8,,", "1,,2", ""])
    assert parsed == [(1, [2, 3]), (4, []), (8, []), (1, [None, 2]), (None, [])]


def test_split_ids_accepts_same_integers_as_to_long(any_mode):
    lines = [f"+7,-007,+,1-2,--1,{2**63}", "+7,-007, 1,2 ,1.0,x"]
    assert (
        apply(any_mode, parsing.split_ids, "string", lines)
        == [[7, -7, *[None] * 4]] * 2
    )


def test_to_tenths_floors_or_truncates(spark):
    means = [5 / 3, -5 / 3, -4 / 3, 4.0, -0.05]
    assert apply(spark, to_tenths, "double", means) == [16, -17, -14, 40, -1]
    assert apply(spark, lambda x: to_tenths(x, "trunc"), "double", means) == [
        16,
        -16,
        -13,
        40,
        0,
    ]
    assert apply(spark, lambda x: to_tenths(x, "trunc"), "double", [1e300]) == [
        2**63 - 1
    ]
    assert apply(spark, from_tenths, "long", [16, -3]) == [1.6, -0.3]
    with pytest.raises(ValueError, match="rounding"):
        to_tenths(F.lit(1.0), "nearest")


def test_integer_helpers_are_exact_for_large_numbers(spark):
    assert apply(spark, lambda x: div(x, 100), "long", [2**63 - 1]) == [
        (2**63 - 1) // 100
    ]
    counts = [1, 2, 3, 8, 2**29, 2**60 - 1]
    assert apply(spark, power_of_two_floor, "long", counts) == [
        1,
        2,
        2,
        8,
        2**29,
        2**59,
    ]


def test_merge_label_returns_smallest_non_null_label(spark):
    assert apply(spark, lambda x: merge_label(x, F.lit(5)), "long", [3, 9, None]) == [
        3,
        5,
        5,
    ]


def test_only_full_finite_tiles_are_complete(spark):
    def is_complete(values):
        return tiles.is_complete_tile(values, TileShape(1, 2))

    invalid = [
        None,
        [],
        [1],
        [1, 2, 3],
        [1, None],
        [None, None],
        [math.nan, 1],
        [1, -math.inf],
    ]
    assert apply(spark, is_complete, "array<double>", [[0, -1e308]]) == [True]
    assert set(apply(spark, is_complete, "array<double>", invalid)) == {False}


def test_densify_fills_missing_entries_with_zeros(spark):
    entries = [[(1, 5.0), (3, 6.0)], [(0, 5.0)], [(n, 1.0) for n in range(4)]]
    dense = apply(
        spark, lambda x: tiles.densify(x, 4), "array<struct<pos:int,v:double>>", entries
    )
    assert dense == [[0, 5, 0, 6], [5, 0, 0, 0], [1, 1, 1, 1]]


def test_transposes_non_square_tile(spark):
    def transpose(values):
        return tiles.transpose_array(values, TileShape(2, 3))

    assert apply(spark, transpose, "array<double>", [[1, 2, 3, 4, 5, 6]]) == [
        [1, 4, 2, 5, 3, 6]
    ]


def test_format_block_rounds_half_away_from_zero_and_normalizes_negative_zero(spark):
    def format_tile(values):
        return tiles.format_block(values, TileShape(2, 2))

    text = apply(spark, format_tile, "array<double>", [[0.0625, -0.0625, -0.0, 1e7]])
    assert text == ["\n\t0.063\t-0.063\n\t0.000\t10000000.000\n"]


def test_tile_dimensions_must_be_positive():
    with pytest.raises(ValueError, match="at least one"):
        TileShape(0, 5)

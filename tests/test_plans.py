"""Tests for skewed joins, global ordering, scratch tables, iteration and stages."""

import random
from collections import Counter
from itertools import accumulate, groupby
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F

from tallyweave.plans import ordering, scratch, skew, stages
from tallyweave.plans.iteration import iterate
from tallyweave.session import overriding
from tests.helpers import (
    get_max_partition_rows,
    collect_as_dict,
    get_physical_plan,
    rows,
    table,
    write_text,
)


@pytest.fixture
def lopsided(crowded):
    """Return a skewed DataFrame of 600 rows, half of which have key 0."""
    records = [(0 if n % 2 else n, n) for n in range(1, 600)] + [(None, 0)]
    return table(crowded, "key long, n long", records)


def list_input_files(df):
    return [Path(urlparse(uri).path) for uri in df.inputFiles()]


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_join_matches_standard_join(crowded, lopsided, how):
    lookup_df = table(
        crowded, "key int, name string", [(0, "hot"), (2, "cold"), (3, "unused")]
    )
    assert rows(skew.lookup_join(lopsided, lookup_df, "key", how=how)) == rows(
        lopsided.join(lookup_df, "key", how)
    )


def test_lookup_join_distributes_hot_key_across_partitions(crowded, lopsided):
    lookup_df = lopsided.groupBy("key").count()
    with overriding(crowded, {"spark.sql.adaptive.enabled": "false"}):
        assert get_max_partition_rows(lopsided.join(lookup_df, "key")) >= 300
        assert (
            get_max_partition_rows(skew.lookup_join(lopsided, lookup_df, "key")) < 150
        )


def test_hot_key_detection_uses_row_weights(crowded):
    records = [(0, n, 1000) for n in range(6)] + [(n, n, 1) for n in range(1, 50)]
    df = table(crowded, "key long, n long, cost long", records)
    assert skew.HotKeys.of(df, "key").salts is None
    salted = skew.HotKeys.of(df, "key", weight=F.col("cost")).scatter(df).rows
    assert salted.filter("key = 0").select("_salt").distinct().count() > 3


def test_grid_join_matches_standard_join_and_distributes_hot_key(crowded, lopsided):
    right = lopsided.toDF("key", "m")
    joined = skew.grid_join(lopsided, right, "key")
    assert joined.exceptAll(lopsided.join(right, "key")).isEmpty()
    assert joined.count() == 300 * 300 + 299
    assert get_max_partition_rows(joined) < 300 * 300 / 3


def test_pinned_rows_survive_cache_clear_and_are_deleted_on_exit(crowded, lopsided):
    keys_df = table(crowded, "key long", [(0,)])
    with skew.pinned(lopsided, "key") as by_key:
        assert "InMemoryRelation" in get_physical_plan(by_key.join(keys_df))
        crowded.catalog.clearCache()
        assert by_key.join(keys_df).count() == 300
        files = list_input_files(by_key.join(keys_df))
    assert files and not any(path.exists() for path in files)


def test_row_numbers_are_consecutive_across_partitions(spark):
    values = random.Random(1).sample(range(-5000, 5000), 700)
    df = table(spark, "x long", [(x,) for x in values])
    with overriding(spark, {"spark.sql.adaptive.enabled": "false"}):
        numbered = ordering.add_row_numbers(df, [F.desc("x")], "n")
        assert collect_as_dict(numbered, "n", "x") == dict(
            enumerate(sorted(values, reverse=True))
        )


def test_running_sums_accumulate_across_partitions_of_skewed_group(spark):
    rng = random.Random(2)
    records = sorted(
        (rng.choice([1, 1, 1, 0, 2, n]), n, rng.randrange(9)) for n in range(500)
    )
    expected = {}
    for _, group in groupby(records, key=lambda record: record[0]):
        _, ids, values = zip(*group)
        expected.update(zip(ids, accumulate(values)))
    df = table(spark, "key long, n long, x long", records)
    with overriding(spark, {"spark.sql.adaptive.enabled": "false"}):
        sums = ordering.add_running_sums(df, ["key"], ["n"], total=F.col("x"))
        assert collect_as_dict(sums, "n", "total") == expected
        assert get_max_partition_rows(sums.filter(F.isnotnull("total"))) < 100


def test_running_max_propagates_across_all_null_partitions(spark):
    df = table(
        spark, "n long, x long", [(n, {5: 1, 390: 2}.get(n)) for n in range(400)]
    )
    with overriding(spark, {"spark.sql.adaptive.enabled": "false"}):
        filled = ordering.add_running_max(df, [], ["n"], last=F.col("x"))
        assert Counter(collect_as_dict(filled, "n", "last").values()) == {
            None: 5,
            1: 385,
            2: 10,
        }


def test_top_k_per_group_applies_limit_before_shuffle(lopsided):
    top_k = ordering.top_k_per_group(lopsided, ["key"], [F.desc("n")], 2)
    assert rows(top_k.filter("key = 0"), "place", "n") == [(1, 599), (2, 597)]
    assert "Partial" in get_physical_plan(top_k)


def test_sorting_and_preview(spark):
    df = table(spark, "a long, b long", [(10, 1), (9, 2), (9, 1), (-1, 5)])
    assert ordering.sort_by_key(df, "a", "b").collect() == [
        (-1, 5),
        (9, 1),
        (9, 2),
        (10, 1),
    ]
    assert ordering.preview(df, "a", "b", n=2).collect() == [(-1, 5), (9, 1)]


def test_scratch_tables_use_checkpoint_dir_and_are_deleted_on_scope_exit(spark):
    outer_df = scratch.materialize(spark.range(3))
    with scratch.scratch_scope():
        saved = scratch.save(spark.range(5), total=F.sum("id"))
        files = list_input_files(saved.rows)
        assert saved.metrics == {"total": 10}
        assert all(
            path.is_relative_to(spark.conf.get("spark.checkpoint.dir"))
            for path in files
        )
    assert files and not any(path.exists() for path in files)
    assert outer_df.count() == 3


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_checkpoint_dir(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))


def test_iterate_runs_fixed_rounds_or_until_convergence(spark):
    def decrement(state):
        return state.select(F.greatest(F.col("x") - 1, F.lit(0)).alias("x"))

    initial_state = table(spark, "x long", [(12,), (3,)])
    assert rows(iterate(initial_state, decrement, rounds=0)) == [(3,), (12,)]
    assert rows(iterate(initial_state, decrement, rounds=7)) == [(0,), (5,)]
    assert rows(iterate(initial_state, decrement, while_any=F.col("x") > 0)) == [
        (0,),
        (0,),
    ]


def test_fingerprint_changes_with_files_and_options(spark, tmp_path):
    write_text(tmp_path / "a.txt", ["1"])
    original = stages.compute_fingerprint(spark, str(tmp_path), True)
    assert stages.compute_fingerprint(spark, str(tmp_path), True) == original
    assert stages.compute_fingerprint(spark, str(tmp_path), False) != original
    write_text(tmp_path / "below" / "b.txt", ["2"])
    assert stages.compute_fingerprint(spark, str(tmp_path), True) != original

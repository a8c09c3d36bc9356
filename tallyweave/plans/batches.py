"""Split a feed into deterministically named batches so that a table can detect replays."""

import re
from collections.abc import Collection
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyweave.plans.scratch import save


class Batch(NamedTuple):
    """The rows of a feed that share a label.

    ``name`` has the form ``<label>.<digest of the ids>``. It is stable across runs and changes when
    the ids in the batch change.
    """

    name: str
    rows: DataFrame


def label_of(batch_name: str) -> str:
    """Extract the label from a batch name."""
    return batch_name.partition(".")[0]


def split_new_batches_by_label(
    feed: DataFrame, label: Column, id_column: str, known_names: Collection[str]
) -> list[Batch]:
    """Return one batch per ``label`` value, sorted by name, skipping those in ``known_names``.

    ``label`` should have low cardinality. New rows are saved partitioned by label, so each batch
    reads only its own files.
    """
    labelled, label = feed.withColumn("label", label.cast("string")), F.col("label")
    # Use a sum rather than XOR so that the hashes of a row and its duplicate do not cancel out.
    hash_sum = F.sum(F.xxhash64(id_column).cast("decimal(38,0)"))
    name = F.format_string("%s.%d-%016x", label, F.count("*"), F.xxhash64(hash_sum))
    new_names = sorted(
        {name for _, name in labelled.groupBy(label).agg(name).collect()}
        - set(known_names)
    )
    if not new_names:
        return []
    new_rows = save(
        labelled.filter(label.isin(*map(label_of, new_names))), folder_per="label"
    ).rows
    return [
        Batch(name, new_rows.filter(label == label_of(name)).drop("label"))
        for name in new_names
    ]


def split_new_batches_by_id_range(
    feed: DataFrame, id_column: str, known_names: Collection[str], n_ranges: int = 4
) -> list[Batch]:
    """Return one batch per id range, skipping those in ``known_names``.

    Known batches keep their ranges, and higher ids are split evenly into ``n_ranges`` new ones.
    Appended rows therefore never rename an earlier batch, and a late row renames only its own.
    """
    ids = F.col(id_column)
    bounds = {
        int(match[1])
        for name in known_names
        if (match := re.match(r"to_(-?\d+)\.", name))
    }
    new_rows = feed.filter(ids > max(bounds)) if bounds else feed
    probabilities = [n / n_ranges for n in range(1, n_ranges + 1)]
    quantiles, max_id = new_rows.agg(
        F.percentile_approx(ids, probabilities), F.max(ids)
    ).first()
    if quantiles:
        bounds |= {*quantiles[:-1], max_id}
    upper_bound = F.array_min(
        F.filter(F.lit(np.array([*bounds], np.int64)), lambda bound: bound >= ids)
    )
    return split_new_batches_by_label(
        feed, F.format_string("to_%d", upper_bound), id_column, known_names
    )

"""Weighted source mixing for corpora where a document may belong to multiple sources.

Word counts are aggregated by source set, a min-cost flow allocates each set's words to the quotas
of its sources, and documents are sampled from each set in seeded order to fill the allocations.
"""

from collections import Counter
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import cycle

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyweave.llm.flow import (
    SourceSet,
    Source,
    compute_capped_targets,
    solve_min_cost_flow,
)
from tallyweave.llm.selection import replicate_rows, row_key
from tallyweave.plans.frames import create_local_dataframe
from tallyweave.plans.ordering import add_running_sums
from tallyweave.plans.scratch import materialize

Weights = Mapping[Source, float] | Callable[[Sequence[Source]], Mapping[Source, float]]

_ROUTES_SCHEMA = (
    "sources array<string>, pattern_size long, "
    "routes array<struct<source: string, start: long, stop: long>>"
)
_SOURCES_SCHEMA = "source string, source_size long, target double, routed long"


@dataclass(frozen=True)
class MixPlan:
    """Sampling plan for a source mix.

    ``choices`` has one row per input row: ``doc_id``, ``sources``, ``size``, ``copies``, ``taken``
    (words sampled) and ``serves`` (the source each copy is assigned to). ``sources`` has one row
    per ``source``: ``source_size``, ``target`` and ``routed`` (words allocated).
    """

    choices: DataFrame
    sources: DataFrame
    _docs: DataFrame
    _membership: Column

    def documents(self) -> DataFrame:
        """Return the mixed corpus: each input row, with all columns, repeated ``copies`` times."""
        return replicate_rows(self._docs, self.choices, self._membership)


def cyclic_weights(*weights: float) -> Weights:
    """Assign ``weights`` round-robin to the sources, sorted by code point with nulls last."""
    return lambda sources: dict(zip(sources, cycle(weights)))


def word_count(text: Column | str) -> Column:
    """Count the words delimited by ASCII whitespace, returning 0 for null."""
    return F.zeroifnull(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+"))).cast("long")


def mix_sources(
    docs: DataFrame,
    weights: Weights,
    budget: float = 1.0,
    max_epochs: int = 2,
    membership: Column | None = None,
    seed: int = 0,
    max_patterns: int = 200_000,
) -> MixPlan:
    """Plan a mix of ``budget`` times the corpus word count, using at most ``max_epochs`` epochs.

    ``membership`` is an array of a document's sources and defaults to its ``source``. Targets are
    proportional to the weights, capped at ``max_epochs`` times the source size. Overlapping sources
    may be unable to all meet their targets, in which case ``routed`` falls short. Documents are
    never split, so each end of an allocated range may be off by half a document. The result depends
    only on the rows and the seed. One row per source set is collected to the driver, and exceeding
    ``max_patterns`` sets raises ``ValueError``.

    Null is treated as a regular source. Documents with no words or no sources are never sampled.
    Duplicate rows and rows with null or duplicate ids count as separate documents. Texts are not
    truncated, other columns are ignored, and empty input produces an empty mix.
    """
    membership = F.array("source") if membership is None else membership
    source_set = F.array_sort(F.array_distinct(F.coalesce(membership, F.array())))
    doc_sizes = materialize(
        docs.select(
            "doc_id",
            row_key(source_set),
            source_set.alias("sources"),
            word_count("text").alias("size"),
        )
    )
    set_sizes = _collect_source_set_sizes(doc_sizes, max_patterns)
    source_sizes = Counter()
    for sources, size in set_sizes.items():
        source_sizes.update(dict.fromkeys(sources, size))

    if callable(weights):
        weights = weights(sorted(source_sizes, key=_nulls_last_key))
    word_budget = budget * sum(set_sizes.values())
    targets = compute_capped_targets(source_sizes, weights, word_budget, max_epochs)
    flows = solve_min_cost_flow(
        set_sizes, {s: round(t) for s, t in targets.items()}, max_epochs
    )

    spark = docs.sparkSession
    routes = ((s, size, list(_iter_routes(s, flows))) for s, size in set_sizes.items())
    summary = (
        (s, size, float(targets[s]), flows[s].total())
        for s, size in source_sizes.items()
    )
    choices = _sample_documents(
        doc_sizes, create_local_dataframe(spark, routes, _ROUTES_SCHEMA), seed
    )
    return MixPlan(
        choices,
        create_local_dataframe(spark, summary, _SOURCES_SCHEMA),
        docs,
        source_set,
    )


def _collect_source_set_sizes(
    doc_sizes: DataFrame, max_patterns: int
) -> dict[SourceSet, int]:
    totals = (
        doc_sizes.groupBy("sources")
        .agg(F.sum("size"))
        .limit(max_patterns + 1)
        .collect()
    )
    if len(totals) > max_patterns:
        raise ValueError(
            f"the documents have over max_patterns={max_patterns} sets of sources"
        )
    totals.sort(key=lambda row: [_nulls_last_key(source) for source in row.sources])
    return {tuple(sources): size for sources, size in totals}


def _iter_routes(
    source_set: SourceSet, flows: Mapping[Source, Counter]
) -> Iterator[tuple[Source, int, int]]:
    """Yield the word range allocated to each source. Ranges wrap around the set's total size."""
    start = 0
    for source in source_set:
        if n_words := flows[source][source_set]:
            yield source, start, start + n_words
            start += n_words


def _sample_documents(doc_sizes: DataFrame, routes: DataFrame, seed: int) -> DataFrame:
    """Sample one copy of a document each time a route's circular word range covers its midpoint."""
    with_sort_key = doc_sizes.withColumn("draw", F.xxhash64(F.lit(seed), "row_key"))
    with_offsets = add_running_sums(
        with_sort_key, ["sources"], ["draw", "row_key"], end=F.col("size")
    )
    midpoint = F.col("end") - F.col("size") / 2

    def assign_copies(route: Column) -> Column:
        start_epoch, stop_epoch = (
            F.ceil((route[bound] - midpoint) / F.col("pattern_size"))
            for bound in ("start", "stop")
        )
        n_copies = F.when(F.col("size") > 0, stop_epoch - start_epoch).otherwise(0)
        return F.array_repeat(route["source"], n_copies.cast("int"))

    return (
        with_offsets.join(F.broadcast(routes), "sources")
        .withColumn("serves", F.flatten(F.transform("routes", assign_copies)))
        .withColumn("copies", F.size("serves"))
        .withColumn("taken", F.col("copies") * F.col("size"))
        .select("doc_id", "sources", "size", "copies", "taken", "serves", "row_key")
    )


def _nulls_last_key(source: Source) -> tuple[bool, str]:
    return source is None, source or ""

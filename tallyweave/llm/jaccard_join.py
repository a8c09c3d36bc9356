"""Exact similarity self-join of documents on the Jaccard similarity of their word shingles.

1. Prefilter documents that overlap too little with the corpus to have any match.
2. Deduplicate the remaining shingle sets and rank their shingles by the number of sets they are in.
3. Group sets that share a prefix shingle in that ordering into cells. Within each cell, intersect
   the prefix filters of three global orderings and verify the remaining candidate pairs.
4. Merge the resulting links into connected components.
"""

from fractions import Fraction

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyweave.llm.selection import filter_kept_rows, row_key, seniority
from tallyweave.llm.set_cells import (
    find_dense_clusters,
    find_set_links,
    narrow_to_cliques,
)
from tallyweave.llm.shingles import compute_shingle_sets, prefilter_unique_docs
from tallyweave.llm.tables import save_step
from tallyweave.llm.texts import map_texts
from tallyweave.operators.graphs.components import connected_components
from tallyweave.operators.graphs.graph import Graph
from tallyweave.plans.skew import lookup_join

SHINGLE_WORDS = 5
JACCARD_THRESHOLD = 0.8


def find_near_duplicates(
    docs: DataFrame,
    threshold: float = JACCARD_THRESHOLD,
    shingle_words: int = SHINGLE_WORDS,
    count_links: bool = True,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id``, ``n_links`` and ``kept`` for each row.

    Text is split on ASCII whitespace, with A-Z lowercased. Two rows are linked if the Jaccard
    similarity of their shingle sets is at least ``threshold``. ``component_id`` is the smallest id
    in the connected component, ``kept`` marks one row with that id, and ``n_links`` is the row's
    number of direct neighbors.

    In a large cluster of near duplicates, rows close to the center are counted without pairwise
    comparison, while the rest must each be compared with the whole cluster. Setting
    ``count_links=False`` skips those comparisons and omits ``n_links``.

    A text shorter than ``shingle_words`` forms a single shingle. Null texts and texts without words
    have no shingles and no links. Texts are never truncated. Null ids sort last, and identical rows
    are linked like any other duplicates. Other columns are ignored, and empty input returns no rows.
    """
    min_similarity = _to_fraction(threshold)
    unique_docs, candidates = prefilter_unique_docs(docs, shingle_words, min_similarity)
    singletons = unique_docs.withColumns(
        {
            "component_id": F.col("doc_id"),
            "n_links": F.lit(0).cast("long"),
            "kept": F.lit(True),
        }
    )
    clustered = _cluster_candidates(
        candidates, min_similarity, shingle_words, count_links
    )
    result = singletons.unionByName(clustered.drop("row_key"))
    return result if count_links else result.drop("n_links")


def drop_near_duplicates(
    docs: DataFrame,
    threshold: float = JACCARD_THRESHOLD,
    shingle_words: int = SHINGLE_WORDS,
) -> DataFrame:
    """Return the rows kept by :func:`find_near_duplicates`, with their original columns."""
    min_similarity = _to_fraction(threshold)
    candidates = prefilter_unique_docs(docs, shingle_words, min_similarity).suspects
    return filter_kept_rows(
        docs,
        _cluster_candidates(
            candidates, min_similarity, shingle_words, count_links=False
        ),
    )


def _to_fraction(threshold: float) -> Fraction:
    if not 0 < threshold <= 1:
        raise ValueError(
            f"the threshold must be above 0 and at most 1, not {threshold}"
        )
    return Fraction(threshold).limit_denominator(10**6)


def _cluster_candidates(
    docs: DataFrame, min_similarity: Fraction, width: int, count_links: bool
) -> DataFrame:
    shingled_docs = _with_shingles(docs, width)
    digest_groups = save_step(
        shingled_docs.filter(F.col("n_shingles") > 0)
        .groupBy("digest")
        .agg(F.min("seniority").alias("first"), F.count("*").alias("copies"))
        .withColumn("set_id", F.col("first.n"))
    ).rows
    links = _find_all_links(
        _build_ranked_sets(shingled_docs, digest_groups, min_similarity),
        min_similarity,
        count_links,
    )

    components = connected_components(
        Graph(links.select("set_id", "root").toDF("src", "dst"))
    )
    labeled_groups = save_step(
        digest_groups.join(
            components.drop("size").toDF("set_id", "label"), "set_id", "left"
        )
        .join(
            links.groupBy("set_id").agg(F.sum("n_links").alias("n_links")),
            "set_id",
            "left",
        )
        .withColumn("label", F.coalesce("label", "set_id"))
        .withColumn("n_links", F.zeroifnull("n_links") + F.col("copies") - 1)
    ).rows
    representatives = labeled_groups.groupBy("label").agg(
        F.min("first").alias("eldest")
    )
    assignments = lookup_join(labeled_groups, representatives, "label").select(
        "digest", "n_links", "eldest"
    )
    representative_key = F.coalesce("eldest", "seniority")
    return lookup_join(
        shingled_docs.drop("shingles"), assignments, "digest", how="left"
    ).select(
        "doc_id",
        "n_shingles",
        representative_key["doc_id"].alias("component_id"),
        F.zeroifnull("n_links").alias("n_links"),
        (representative_key == F.col("seniority")).alias("kept"),
        "row_key",
    )


def _with_shingles(docs: DataFrame, width: int) -> DataFrame:
    def compute_shingle_columns(texts: pa.Array) -> list:
        shingles, offsets = compute_shingle_sets(texts, width)
        digests = map(xxhash.xxh3_128_digest, np.split(shingles, offsets[1:-1]))
        shingle_lists = pa.ListArray.from_arrays(
            offsets.astype(np.int32), shingles.view(np.int64)
        )
        return [np.diff(offsets), pa.array(digests, pa.binary()), shingle_lists]

    schema = "n_shingles long, digest binary, shingles array<long>"
    return save_step(
        map_texts(docs, compute_shingle_columns, schema, row_key()).select(
            "*", seniority()
        )
    ).rows


def _build_ranked_sets(
    shingled_docs: DataFrame, digest_groups: DataFrame, min_similarity: Fraction
) -> DataFrame:
    """Return distinct sets with enough shared shingles to match, listing those rarest first."""
    doc_sets = shingled_docs.select(
        F.col("seniority.n").alias("set_id"),
        F.col("n_shingles").alias("size"),
        "shingles",
    )
    distinct_sets = save_step(
        lookup_join(doc_sets, digest_groups.select("set_id", "copies"), "set_id")
    ).rows
    exploded = distinct_sets.select("set_id", F.explode("shingles").alias("shingle"))
    frequencies = save_step(
        exploded.groupBy("shingle").count().filter(F.col("count") > 1)
    ).rows
    rarest_first = F.sort_array(F.collect_list(F.struct("count", "shingle")))["shingle"]
    # A set's shingles are spread across partitions, so map-side aggregation would not help.
    by_set = (
        lookup_join(exploded, frequencies, "shingle")
        .repartition("set_id")
        .groupBy("set_id")
    )
    sets = by_set.agg(rarest_first.alias("shared")).join(
        distinct_sets.drop("shingles"), "set_id"
    )
    n_shared = F.size("shared").cast("long")
    size = F.col("size")
    return save_step(
        sets.filter(
            n_shared * min_similarity.denominator >= size * min_similarity.numerator
        )
    ).rows


def _find_all_links(
    sets: DataFrame, min_similarity: Fraction, count_links: bool
) -> DataFrame:
    """Return edges from each linked ``set_id`` to a ``root``, with partial ``n_links`` counts."""
    clusters = find_dense_clusters(sets, min_similarity)
    if clusters is None:
        return find_set_links(sets, None, min_similarity)
    if count_links:
        clusters = narrow_to_cliques(sets, clusters, min_similarity)
    clusters = save_step(clusters.join(sets.select("set_id", "copies"), "set_id")).rows
    cluster_sizes = clusters.groupBy("crowd").agg(F.sum("copies").alias("crowd_size"))
    clusters = lookup_join(clusters, cluster_sizes, "crowd")
    intra_cluster_links = clusters.select(
        "set_id", "crowd", F.col("crowd_size") - F.col("copies")
    )
    return find_set_links(sets, clusters.drop("copies"), min_similarity).union(
        intra_cluster_links
    )

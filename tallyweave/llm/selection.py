"""Apply filtering and replication decisions to documents, avoiding text shuffles where possible."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyweave.plans.scratch import materialize, save
from tallyweave.plans.sizing import broadcast_if_small

_BLOOM_FILTER_WORDS = 1 << 20


def row_key(*extra_cols: Column | str) -> Column:
    """Build a join key from ``doc_id`` and a content hash, since ids may be null or duplicated."""
    return F.struct("doc_id", F.xxhash64("text", *extra_cols).alias("content")).alias(
        "row_key"
    )


def seniority() -> Column:
    """Build a unique sort key ordered by ``doc_id``, nulls last. Materialize it before comparing."""
    return F.struct(
        F.isnull("doc_id").alias("is_unnamed"),
        "doc_id",
        F.monotonically_increasing_id().alias("n"),
    ).alias("seniority")


def bloom_filter_by_id(docs: DataFrame, ids_df: DataFrame) -> DataFrame:
    """Prefilter ``docs`` to the ``doc_id`` values in ``ids_df`` without shuffling the documents.

    Uses an 8 MB blocked Bloom filter, whose false positive rate grows with the number of ids.
    """
    id_hash = F.xxhash64("doc_id")
    word_index = F.pmod(id_hash, _BLOOM_FILTER_WORDS)
    first_bit, second_bit = (
        F.call_function(
            "shiftleft", F.lit(1).cast("long"), F.shiftright(id_hash, shift).cast("int")
        )
        for shift in (40, 52)
    )
    bitmask = first_bit.bitwiseOR(second_bit)
    bloom_df = ids_df.groupBy(word_index.alias("_word")).agg(
        F.bit_or(bitmask).alias("_bits")
    )
    might_contain = (word_index == bloom_df["_word"]) & (
        bloom_df["_bits"].bitwiseAND(bitmask) == bitmask
    )
    return docs.join(F.broadcast(bloom_df), might_contain, "left_semi")


def filter_kept_rows(docs: DataFrame, decisions: DataFrame) -> DataFrame:
    """Return the documents whose ``kept`` flag in ``decisions`` is true, preserving all columns."""
    return replicate_rows(
        docs, decisions.select("row_key", F.col("kept").cast("int").alias("copies"))
    )


def replicate_rows(
    docs: DataFrame, decisions: DataFrame, *extra_cols: Column | str
) -> DataFrame:
    """Repeat each document ``copies`` times, preserving all columns.

    ``decisions`` must have a ``row_key(*extra_cols)`` for each document. Only keys with a copy
    count other than 1 are joined. Rows sharing a key are interchangeable, and their total output
    count is the sum of their ``copies``.
    """
    decisions = materialize(decisions.select("row_key", "copies"))
    min_copies = F.col("least")
    max_copies = F.col("most")
    changes = save(
        decisions.groupBy("row_key")
        .agg(F.min("copies").alias("least"), F.max("copies").alias("most"))
        .filter((min_copies != 1) | (max_copies != 1)),
        n_keys=F.count("*"),
        n_divided=F.count_if(min_copies < max_copies),
    )
    keyed_docs = docs.select(row_key(*extra_cols), F.struct("*").alias("document"))
    with_copies = (
        keyed_docs.join(
            broadcast_if_small(changes.rows, changes.metrics["n_keys"]),
            "row_key",
            "left",
        )
        .filter(min_copies.eqNullSafe(max_copies))
        .select("document", F.coalesce(max_copies, F.lit(1)).alias("copies"))
    )
    if n_conflicts := changes.metrics["n_divided"]:
        conflicting_keys = broadcast_if_small(
            changes.rows.filter(min_copies < max_copies), n_conflicts
        )
        deduplicated = keyed_docs.join(
            conflicting_keys, "row_key", "left_semi"
        ).dropDuplicates(["row_key"])
        resolved = decisions.filter(F.col("copies") > 0).join(deduplicated, "row_key")
        with_copies = with_copies.union(resolved.select("document", "copies"))
    replicated = with_copies.select(
        "document", F.explode(F.array_repeat(F.lit(0), F.col("copies")))
    )
    return replicated.select("document.*")

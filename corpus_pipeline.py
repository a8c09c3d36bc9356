"""Five-stage pipeline that turns raw documents into token IDs for a training mix.

Each stage takes the Spark session, the previous stage's output, and the input table directory.
Every stage except the last preserves its input columns.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tallyweave.llm.exact_dedup import drop_exact_duplicates
from tallyweave.llm.jaccard_join import drop_near_duplicates
from tallyweave.llm.quality import drop_low_quality
from tallyweave.llm.queries import (
    encode_and_verify,
    build_default_mix,
    train_default_quality_model,
)
from tallyweave.llm.tables import load_documents, load_labels, save_stage

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a quality classifier on the ``labels`` table and drop documents scoring below 0.5.

    Null text is scored as an empty string, and identical texts are kept or dropped together. If no
    document is labeled, all documents are kept.
    """
    return drop_low_quality(
        docs, train_default_quality_model(docs, load_labels(spark, sf_dir))
    )


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate texts that differ only in whitespace, keeping the row with the smallest ID.

    Null text is treated as empty, null IDs sort last, and duplicate rows collapse to one.
    """
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the smallest ID in each cluster of near-duplicate texts.

    Texts are linked at 80% Jaccard similarity over five-word shingles. Null texts and texts with no
    words are always kept; other duplicate rows collapse to one. Null IDs sort last.
    """
    return drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents to match the target source weights, using each at most twice.

    Null is treated as a separate source. Documents with no words are dropped, and duplicate rows
    are counted individually.
    """
    return build_default_mix(docs).documents()


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each row, returning ``doc_id``, packed ``token_ids`` and round-trip digests.

    Null or empty text yields no tokens. Duplicate rows are encoded individually. All other columns
    are dropped.
    """
    return encode_and_verify(docs, keep_ids=True)


STAGES: list[tuple[str, Stage]] = [
    ("quality_classifier", filter_quality),
    ("exact_dedup", remove_exact_copies),
    ("ngram_jaccard_join", remove_near_copies),
    ("source_mixing", mix_sources),
    ("byte_level_bpe", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, saving each as Parquet in the shared folder.

    Texts are never truncated, and an empty input table produces an empty result.
    """
    docs = load_documents(spark, sf_dir)
    for _, stage in STAGES:
        docs = save_stage(stage, spark, docs, sf_dir)
    return docs

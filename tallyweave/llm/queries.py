"""Predefined queries over a directory containing the ``documents`` and ``labels`` tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyweave.llm import bpe
from tallyweave.llm.attention import Parameters
from tallyweave.llm.exact_dedup import find_exact_duplicates
from tallyweave.llm.jaccard_join import find_near_duplicates
from tallyweave.llm.language_model import score_texts, train_language_model
from tallyweave.llm.license_templates import BASE_TEMPLATES
from tallyweave.llm.licenses import distinct_labels, scan_licenses
from tallyweave.llm.mixing import MixPlan, cyclic_weights, mix_sources
from tallyweave.llm.quality import score_quality, train_quality_model
from tallyweave.llm.tables import load_documents, load_labels, get_tokenizer_path
from tallyweave.llm.token_store import read_token_store, write_token_store
from tallyweave.llm.tokenizing import load_json_tokenizer
from tallyweave.plans.scratch import new_shared_path

BYTE_RANKS = "byte_bpe_multi_50k.tiktoken"
WORD_TOKENIZER = "word_bpe_49k.json"


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality, holding out a third of the labels from training."""
    docs = load_documents(spark, data_dir)
    scores = score_quality(
        docs, train_default_quality_model(docs, load_labels(spark, data_dir))
    )
    return scores.select(
        "doc_id",
        in_fold(1, of=3).alias("held_out"),
        "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"),
        *("n_passages", "focus_start", "focus_stop", "focus_weight"),
    )


def license_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect each document's licenses and locate explicit MIT, Apache and GPL mentions."""
    base_names = [template.name for template in BASE_TEMPLATES]
    scanned = scan_licenses(load_documents(spark, data_dir)).withColumn(
        "base", F.filter("matches", lambda match: match["template"].isin(base_names))
    )
    return scanned.select(
        "doc_id",
        "n_words",
        F.size("base").cast("long").alias("n_base"),
        F.array_min("base.first_word").alias("first_word"),
        F.array_max("base.first_word").alias("last_word"),
        F.array_join(distinct_labels(F.col("base")), ",").alias("base_labels"),
        F.array_join("labels", ",").alias("labels"),
        "score",
    )


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the first one with the same text after whitespace normalization."""
    return find_exact_duplicates(load_documents(spark, data_dir), digest_all=True)


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's log10 probability, holding out a seventh of them from training."""
    docs = load_documents(spark, data_dir)
    held_out = in_fold(2, of=7)
    model = train_language_model(docs.filter(~held_out))
    return score_texts(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.n_tokens).cast("long").alias("train_tokens"),
        *("base_score", "score", "bits_per_byte"),
    )


def token_store_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a token store and read back each document's offset, token count and checksum."""
    tokenizer = load_json_tokenizer(spark, get_tokenizer_path(WORD_TOKENIZER))
    store_dir = new_shared_path(spark, "tokens")
    write_token_store(
        load_documents(spark, data_dir), tokenizer, end_id=2, folder=store_dir
    )
    return read_token_store(spark, store_dir).select(
        "doc_id", "start", "n_tokens", F.crc32("token_ids").alias("ids_crc32")
    )


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return digests of each document's byte-level BPE token ids and decoded text."""
    return encode_and_verify(load_documents(spark, data_dir), keep_ids=False)


def near_copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group and match count (5-word shingles, Jaccard 0.8)."""
    return find_near_duplicates(
        load_documents(spark, data_dir), threshold=0.8, shingle_words=5
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's sampled word count in the default mix, with its source's target."""
    mix = build_default_mix(load_documents(spark, data_dir))
    join_condition = F.col("sources")[0].eqNullSafe(F.col("source"))
    return mix.choices.join(F.broadcast(mix.sources), join_condition).select(
        "doc_id", "size", "source_size", "target", "taken", "source", "copies"
    )


def in_fold(fold: int, of: int) -> Column:
    """Check whether the CRC-32 of the id string modulo ``of`` is ``fold``. False for null ids."""
    return (F.crc32(F.col("doc_id").cast("string")) % of).eqNullSafe(fold)


def train_default_quality_model(docs: DataFrame, labels: DataFrame) -> Parameters:
    """Train a model on the ``quality`` labels, holding out a third for evaluation."""
    return train_quality_model(docs, labels.filter(~in_fold(1, of=3)))


def build_default_mix(docs: DataFrame) -> MixPlan:
    """Plan a mix of 150% of the corpus words, with cyclic weights 5, 2, 1 and up to two epochs."""
    return mix_sources(docs, cyclic_weights(5, 2, 1), budget=1.5, max_epochs=2)


def encode_and_verify(docs: DataFrame, keep_ids: bool) -> DataFrame:
    """Encode and decode each text, returning the SHA-256 of its token ids and decoded text."""
    return bpe.encode_and_decode(docs, get_tokenizer_path(BYTE_RANKS)).select(
        "doc_id",
        "n_tokens",
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("text", 256).alias("decoded_sha256"),
        *(["token_ids"] if keep_ids else []),
    )

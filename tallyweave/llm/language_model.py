"""Document scoring with a context-mixing language model and a unigram baseline.

Both models use the same tokenization: split on ASCII whitespace, lowercase A-Z and append one
end-of-text token. A single pass counts every word and byte window into a table that grows with the
corpus. All windows are used both to aggregate the bit predictors' counts and to train the mixer.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyweave.llm.context_mixing import (
    Mixer,
    Scorer,
    compute_context_slots,
    extract_byte_windows,
    train_mixer,
)
from tallyweave.llm.tables import save_step
from tallyweave.llm.texts import (
    CHUNK_BYTES,
    Batches,
    Words,
    iter_chunks,
    map_texts,
    lengths_to_offsets,
    offsets_to_segment_ids,
    cache_per_worker,
    splitmix64,
    split_words,
    spread,
    text_bytes,
)
from tallyweave.plans.skew import lookup_join

MAX_TABLE_BITS = 24
MAX_COMMON_WORDS = 1 << 20

_SLOTS_PER_WINDOW = 12
_WINDOWS_PER_LEARNER = 1 << 17
# A slot's two counts are scaled down proportionally to this limit so that they fit in float16.
_MAX_COUNT = 60_000
_MAX_COMMON_WORD_LENGTH = 32


@dataclass(frozen=True)
class LanguageModel:
    """A model trained by :func:`train_language_model`.

    ``word_counts`` holds every ``word`` with its count ``n``, and ``bit_counts`` is the bit
    predictors' hash table. Token counts include one end-of-text token per text.
    """

    word_counts: DataFrame
    n_texts: int
    n_tokens: int
    n_distinct_tokens: int
    bit_counts: np.ndarray
    mixer: Mixer


def train_language_model(
    docs: DataFrame, max_table_bits: int = MAX_TABLE_BITS
) -> LanguageModel:
    """Train a language model on the full ``text`` of every row.

    Null text is treated as empty, and duplicate rows are each counted.

    The predictors' hash table grows with the corpus, but is capped at ``2 ** max_table_bits``
    four-byte slots because every task holds it in memory. Beyond the cap, hash collisions increase
    but all contexts are still counted. With no documents, the model assigns eight bits per byte.
    """
    texts = spread(docs.select(text_bytes()))
    partial_counts = texts.mapInArrow(
        _count_words_and_windows, "word binary, window long, n long"
    )
    is_token, n = F.isnotnull("word"), F.col("n")
    counts_step = save_step(
        partial_counts.groupBy("word", "window").agg(F.sum(n).alias("n")),
        n_texts=F.zeroifnull(F.sum(F.when(F.length("word") == 0, n))),
        n_tokens=F.zeroifnull(F.sum(F.when(is_token, n))),
        n_distinct_tokens=F.count("word"),
        n_windows=F.count("window"),
    )
    metrics = dict(counts_step.metrics)
    n_windows = metrics.pop("n_windows")
    windows = counts_step.rows.filter(~is_token).select("window", "n")
    table_bits = min(
        (_SLOTS_PER_WINDOW * n_windows | 0xFFFF).bit_length(), max_table_bits
    )
    bit_counts = _count_bits(windows, table_bits)
    return LanguageModel(
        word_counts=counts_step.rows.filter(F.length("word") > 0).select("word", "n"),
        bit_counts=bit_counts,
        mixer=(
            _train_averaged_mixer(windows, n_windows, bit_counts)
            if n_windows
            else Mixer.untrained()
        ),
        **metrics,
    )


def score_texts(
    docs: DataFrame, model: LanguageModel, max_common_words: int = MAX_COMMON_WORDS
) -> DataFrame:
    """Return ``doc_id``, ``n_tokens``, ``n_known`` and three likelihood metrics for each row.

    ``score`` is the log10 probability of the tokens under the context-mixing model, and
    ``bits_per_byte`` is the corresponding cross-entropy per byte. ``base_score`` is the log10
    probability under the unigram model with add-one smoothing. Counts for up to
    ``max_common_words`` words are broadcast, and the rest are looked up with a join.

    Null or empty text has only the end-of-text token. Texts are scored independently and in full,
    so identical texts get identical scores. Null ids and duplicate rows pass through, other columns
    are ignored, and empty input returns no rows.
    """
    spark = docs.sparkSession
    n_end_tokens = model.n_texts
    get_scorer = cache_per_worker(
        spark, Scorer, model.bit_counts, model.mixer.to_vector()
    )
    common_words_bc = spark.sparkContext.broadcast(
        _get_most_common_words(model.word_counts, max_common_words)
    )

    def score_batch(texts: pa.Array) -> list:
        words = split_words(texts)
        windows, offsets = extract_byte_windows(words)
        bits = get_scorer().bits(windows, offsets)
        return [
            -bits * math.log10(2),
            bits / np.diff(offsets),
            *_look_up(words, common_words_bc.value),
        ]

    schema = (
        "score double, bits_per_byte double, "
        "n_words long, n_common long, common_logs double, others array<binary>"
    )
    with_row_ids = map_texts(docs, score_batch, schema).withColumn(
        "row", F.monotonically_increasing_id()
    )
    scored = save_step(with_row_ids).rows
    rare_word_stats = (
        lookup_join(
            scored.select("row", F.explode("others").alias("word")),
            model.word_counts,
            "word",
        )
        .groupBy("row")
        .agg(
            F.count("*").alias("n_rare"),
            F.sum(F.log10(F.col("n") + 1)).alias("rare_logs"),
        )
    )
    n_tokens = F.col("n_words") + 1
    log_count_sum = (
        F.col("common_logs") + F.zeroifnull("rare_logs") + math.log10(n_end_tokens + 1)
    )
    denominator = model.n_tokens + model.n_distinct_tokens + 1
    return scored.join(rare_word_stats, "row", "left").select(
        "doc_id",
        n_tokens.alias("n_tokens"),
        (F.col("n_common") + F.zeroifnull("n_rare") + int(n_end_tokens > 0)).alias(
            "n_known"
        ),
        (log_count_sum - n_tokens * math.log10(denominator)).alias("base_score"),
        "score",
        "bits_per_byte",
    )


def _count_words_and_windows(batches: Batches) -> Iterator[pa.RecordBatch]:
    """Yield word and byte window counts per chunk, encoding end-of-text as the empty word."""
    column_names = ["word", "window", "n"]
    for chunk in iter_chunks(batches, 2 * CHUNK_BYTES):
        words = split_words(chunk["text"])
        tokens = pa.concat_arrays([words.distinct, pa.array([b""])])
        counts = np.append(np.bincount(words.codes), chunk.num_rows)
        yield pa.record_batch(
            [tokens, pa.nulls(len(tokens), "int64"), counts], column_names
        )
        windows, counts = (
            pa.array(extract_byte_windows(words)[0].view(np.int64))
            .value_counts()
            .flatten()
        )
        yield pa.record_batch(
            [pa.nulls(len(counts), "binary"), windows, counts], column_names
        )


def _count_bits(windows: DataFrame, table_bits: int) -> np.ndarray:
    """Count the zero and one bits that follow the contexts in each hash table slot."""

    def count_partition(batches: Batches) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bits, _, slots = compute_context_slots(
                batch["window"].to_numpy().view(np.uint64), table_bits
            )
            encoded_slots, n = (
                pa.array(slots.ravel()).dictionary_encode(),
                batch["n"].to_numpy()[:, None],
            )
            zeros, ones = (
                np.bincount(
                    encoded_slots.indices, np.repeat(n * (bits == bit), slots.shape[-1])
                )
                for bit in (0, 1)
            )
            yield pa.record_batch(
                {"slot": encoded_slots.dictionary, "zeros": zeros, "ones": ones}
            )

    zeros, ones = F.sum("zeros"), F.sum("ones")
    scale = F.least(F.lit(1), _MAX_COUNT / F.greatest(zeros, ones))
    slot_counts = (
        windows.mapInArrow(count_partition, "slot long, zeros double, ones double")
        .groupBy(F.col("slot").cast("int"))
        .agg((zeros * scale).cast("float"), (ones * scale).cast("float"))
        .toArrow()
    )
    table = np.zeros((1 << table_bits, 2), np.float16)
    table[slot_counts[0].to_numpy()] = np.column_stack(slot_counts.columns[1:])
    return table


def _train_averaged_mixer(
    windows: DataFrame, n_windows: int, bit_counts: np.ndarray
) -> Mixer:
    """Hash windows into bounded-size shards, train a mixer on each and average the parameters."""
    bit_counts_bc = windows.sparkSession.sparkContext.broadcast(bit_counts)

    def train_shard(shard: pa.Table) -> pa.Table:
        shard_windows = shard["window"].to_numpy().view(np.uint64)
        order = np.argsort(splitmix64(shard_windows))
        mixer = train_mixer(
            bit_counts_bc.value, shard_windows[order], shard["n"].to_numpy()[order]
        )
        params = mixer.to_vector()
        return pa.table({"place": np.arange(len(params)), "value": params})

    shard_id = F.pmod(F.xxhash64("window"), math.ceil(n_windows / _WINDOWS_PER_LEARNER))
    shards = windows.withColumn("learner", shard_id).groupBy("learner")
    mean_params = (
        shards.applyInArrow(train_shard, "place long, value float")
        .groupBy("place")
        .avg("value")
    )
    return Mixer.from_vector(mean_params.toArrow().sort_by("place")[1].to_numpy())


def _get_most_common_words(word_counts: DataFrame, limit: int) -> pa.Table:
    """Return up to ``limit`` frequent short words, using a histogram cutoff to avoid a full sort."""
    short_words = word_counts.filter(F.length("word") <= _MAX_COMMON_WORD_LENGTH)
    count_bucket = F.floor(4 * F.log2("n"))
    min_bucket = math.inf
    for bucket, n_words in sorted(
        short_words.groupBy(count_bucket).count().collect(), reverse=True
    ):
        limit -= n_words
        if limit < 0:
            break
        min_bucket = bucket
    return short_words.filter(count_bucket >= min_bucket).toArrow().combine_chunks()


def _look_up(words: Words, common_words: pa.Table) -> list:
    """Look up each text's words in the common word table.

    Returns, per text, the word count, the common word count, the sum of log10(count + 1) over the
    common words, and the list of unmatched words.
    """
    counts = np.zeros(len(words.distinct) + 1, np.int64)
    indices = pc.index_in(common_words["word"], words.distinct).fill_null(
        len(words.distinct)
    )
    counts[indices.to_numpy()] = common_words["n"].to_numpy()
    n_words = np.diff(words.offsets)
    is_unmatched = (counts == 0)[words.codes]
    log_count_sums = np.bincount(
        offsets_to_segment_ids(words.offsets),
        np.log10(counts + 1)[words.codes],
        len(n_words),
    )
    offsets = lengths_to_offsets(is_unmatched)[words.offsets].astype(np.int32)
    unmatched_words = pa.ListArray.from_arrays(
        offsets, words.distinct.take(words.codes[is_unmatched])
    )
    return [
        n_words,
        n_words - np.diff(offsets),
        log_count_sums.astype(np.float64),
        unmatched_words,
    ]

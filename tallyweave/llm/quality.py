"""Quality classifier using attention-based multiple-instance learning on document labels.

Each document is a bag of passages. This lets the model distinguish a long text with a single
low-quality span from a clean one, and the attention weights locate that span.
"""

from io import BytesIO

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyweave.llm.attention import Parameters, build_constant_model, fit, predict
from tallyweave.llm.passages import N_FEATURES, PASSAGE_BYTES, extract_passage_features
from tallyweave.llm.selection import filter_kept_rows, row_key
from tallyweave.llm.texts import (
    CHUNK_BYTES,
    to_binary_array,
    flatten_bytes,
    map_texts,
    offsets_to_segment_ids,
)
from tallyweave.plans.scratch import materialize
from tallyweave.plans.skew import lookup_join

MAX_TRAINING_DOCUMENTS = 8_000
MAX_TRAINING_PASSAGES = 40_000
TRAINING_STEPS = 500

_FEATURE_DTYPE = np.dtype(np.float16)


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "quality",
    max_documents: int = MAX_TRAINING_DOCUMENTS,
    max_passages: int = MAX_TRAINING_PASSAGES,
    steps: int = TRAINING_STEPS,
    seed: int = 0,
) -> Parameters:
    """Train on the documents whose ``doc_id`` has a 0 or 1 in ``label_col`` of ``labels``.

    The model is fitted on a seeded sample of whole documents, limited to ``max_documents`` and to
    ``max_passages`` passages in total. It is a dict of arrays that ``numpy.savez`` can serialize.

    Null ids, other label values and ids with conflicting labels are skipped. Duplicate rows count
    once. With no labels or only one class, the model predicts a constant score.
    """
    sample = _sample_training_docs(
        docs, labels, label_col, max_documents, max_passages, seed
    )
    training_docs = docs.select("doc_id", "text", row_key()).join(
        F.broadcast(sample), "row_key"
    )

    def extract_features(texts: pa.Array) -> list:
        passages = extract_passage_features(texts)
        flat_features = passages.features.astype(_FEATURE_DTYPE).ravel()
        return [to_binary_array(flat_features, passages.offsets * N_FEATURES)]

    def fit_model(bags: pa.Table) -> pa.Table:
        bags = bags.sort_by("draw")
        data, offsets = flatten_bytes(bags["features"].combine_chunks())
        instances = data.view(_FEATURE_DTYPE).reshape(-1, N_FEATURES)
        offsets = offsets // (N_FEATURES * _FEATURE_DTYPE.itemsize)
        buffer = BytesIO()
        np.savez(
            buffer, **fit(instances, offsets, bags["label"].to_numpy(), steps, seed)
        )
        return pa.table({"model": [buffer.getvalue()]})

    features_df = map_texts(
        training_docs.distinct(), extract_features, "features binary", "draw", "label"
    )
    model_row = features_df.groupBy().applyInArrow(fit_model, "model binary").first()
    return (
        dict(np.load(BytesIO(model_row.model)))
        if model_row
        else build_constant_model(N_FEATURES, 0.5)
    )


def score_quality(
    docs: DataFrame, model: Parameters, *passthrough_cols: Column
) -> DataFrame:
    """Return each row's ``doc_id``, quality ``score`` (0 to 1) and attention details.

    The details are ``n_passages`` plus the byte range (``focus_start``, ``focus_stop``) and
    ``focus_weight`` of the highest-attention passage, taking the first on ties. No shuffle occurs.

    The score depends only on the text, which is not truncated. Null text is treated as empty and
    scored as a single empty passage. Null ids and duplicate rows are preserved. Other columns are
    dropped unless listed in ``passthrough_cols``, and empty input produces no rows.
    """

    def score_batch(texts: pa.Array) -> list:
        passages = extract_passage_features(texts)
        prediction = predict(model, passages.features, passages.offsets)
        top_indices = np.lexsort(
            (-prediction.attention, offsets_to_segment_ids(passages.offsets))
        )[passages.offsets[:-1]]
        spans = passages.byte_starts[top_indices], passages.byte_stops[top_indices]
        return [
            prediction.scores,
            np.diff(passages.offsets),
            *spans,
            prediction.attention[top_indices],
        ]

    schema = "score double, n_passages long, focus_start long, focus_stop long, focus_weight double"
    return map_texts(
        docs, score_batch, schema, *passthrough_cols, size=CHUNK_BYTES // 2
    )


def drop_low_quality(
    docs: DataFrame, model: Parameters, threshold: float = 0.5
) -> DataFrame:
    """Return the rows that score at least ``threshold``, with all columns unchanged."""
    scores = score_quality(docs, model, row_key())
    return filter_kept_rows(
        docs, scores.withColumn("kept", F.col("score") >= threshold)
    )


def _sample_training_docs(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str,
    max_documents: int,
    max_passages: int,
    seed: int,
) -> DataFrame:
    """Return the ``row_key``, ``label`` and random sort key ``draw`` of each sampled document."""
    consistent_labels = (
        labels.select("doc_id", F.col(label_col).alias("label"))
        .filter(F.col("label").isin(0, 1))
        .groupBy("doc_id")
        .agg(
            F.min("label").cast("int").alias("label"), F.max("label").alias("greatest")
        )
        .filter(F.col("label") == F.col("greatest"))
    )
    n_passages = F.greatest(F.ceil(F.octet_length("text") / PASSAGE_BYTES), F.lit(1))
    passage_counts = docs.select("doc_id", row_key(), n_passages.alias("n_passages"))
    sample = (
        lookup_join(
            passage_counts, consistent_labels, "doc_id", like=docs.select("doc_id")
        )
        .filter(F.col("n_passages") <= max_passages)
        .select(
            "row_key",
            "label",
            "n_passages",
            F.xxhash64(F.lit(seed), "row_key").alias("draw"),
        )
        .distinct()
        .orderBy("draw")
        .limit(max_documents)
    )
    running_total = F.sum("n_passages").over(
        Window.partitionBy(F.lit(0)).orderBy("draw")
    )
    capped_sample = sample.withColumn("so_far", running_total).filter(
        F.col("so_far") <= max_passages
    )
    return materialize(capped_sample.select("row_key", "label", "draw"))

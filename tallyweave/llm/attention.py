"""Attention-based multiple-instance learning (Ilse, Tomczak and Welling, 2018).

A bag is a contiguous range of rows in the instance matrix, and only bags are labeled. The model
encodes each instance, pools each bag's encodings with gated attention, and classifies the result.
"""

from typing import NamedTuple

import numpy as np

from tallyweave.llm.texts import lengths_to_offsets, offsets_to_segment_ids

Parameters = dict[str, np.ndarray]

ENCODING_WIDTH, ATTENTION_WIDTH = 32, 16

_BAGS_PER_BATCH = 64
_LEARNING_RATE = 4e-3
_WEIGHT_DECAY = 0.3
_DROPOUT = 0.3
# Added to each feature's standard deviation so that scaling does not amplify low-variance features.
_MIN_STD = 0.05


class ForwardPass(NamedTuple):
    """Forward pass activations. ``scores`` is per bag and ``attention`` is per instance."""

    scores: np.ndarray
    attention: np.ndarray
    pooled: np.ndarray
    encoded: np.ndarray
    content: np.ndarray
    gate: np.ndarray


def predict(
    model: Parameters, instances: np.ndarray, offsets: np.ndarray
) -> ForwardPass:
    """Standardize the instances and score the bags delimited by ``offsets``; none may be empty."""
    return forward(model, (instances - model["mean"]) / model["spread"], offsets)


def fit(
    instances: np.ndarray,
    offsets: np.ndarray,
    labels: np.ndarray,
    n_steps: int,
    seed: int,
) -> Parameters:
    """Train a model with AdamW, minimizing cross-entropy over random minibatches of bags.

    Unless both classes are present, return a constant model that predicts the Laplace-smoothed
    positive rate.
    """
    rng = np.random.default_rng(seed)
    n_positives = int(labels.sum())
    n_features = instances.shape[1]
    prior = (n_positives + 1) / (len(labels) + 2)
    if n_positives in (0, len(labels)):
        return build_constant_model(n_features, prior)

    model = init_parameters(n_features, prior, rng)
    mean = instances.mean(axis=0, dtype=np.float64)
    std = instances.std(axis=0, dtype=np.float32) + _MIN_STD
    exp_avg, exp_avg_sq = ({name: 0.0 for name in model} for _ in range(2))
    for step in range(1, n_steps + 1):
        bag_ids = rng.integers(len(labels), size=_BAGS_PER_BATCH)
        batch_offsets = lengths_to_offsets(np.diff(offsets)[bag_ids])
        shifts = (offsets[bag_ids] - batch_offsets[:-1])[
            offsets_to_segment_ids(batch_offsets)
        ]
        inputs = (instances[np.arange(len(shifts)) + shifts] - mean) / std
        inputs *= (rng.random(inputs.shape, np.float32) >= _DROPOUT) / (1 - _DROPOUT)
        lr = _LEARNING_RATE * min(1.0, 2 * (1 - step / (n_steps + 1)))
        for name, grad in compute_gradients(
            model, inputs, batch_offsets, labels[bag_ids]
        ).items():
            exp_avg[name] = 0.9 * exp_avg[name] + 0.1 * grad
            exp_avg_sq[name] = 0.99 * exp_avg_sq[name] + 0.01 * grad**2
            denom = np.sqrt(exp_avg_sq[name] / (1 - 0.99**step)) + 1e-6
            decay = 0 if name.endswith("bias") else _WEIGHT_DECAY * model[name]
            model[name] = model[name] - lr * (
                exp_avg[name] / (1 - 0.9**step) / denom + decay
            )
    return model | {"mean": mean, "spread": std}


def build_constant_model(n_features: int, score: float) -> Parameters:
    """Build a model that gives every bag the same score."""
    identity_scaler = {"mean": np.zeros(n_features), "spread": np.ones(n_features)}
    return (
        init_parameters(n_features, score, np.random.default_rng(0)) | identity_scaler
    )


def init_parameters(
    n_features: int, prior: float, rng: np.random.Generator
) -> Parameters:
    """Initialize the trainable parameters so that every bag scores ``prior``."""

    def init_weights(*shape: int) -> np.ndarray:
        return rng.normal(0, shape[0] ** -0.5, shape)

    return {
        "encoder": init_weights(n_features, ENCODING_WIDTH),
        "encoder_bias": np.zeros(ENCODING_WIDTH),
        "content": init_weights(ENCODING_WIDTH, ATTENTION_WIDTH),
        "gate": init_weights(ENCODING_WIDTH, ATTENTION_WIDTH),
        "attention": init_weights(ATTENTION_WIDTH),
        "output": np.zeros(ENCODING_WIDTH),
        "output_bias": np.log([prior / (1 - prior)]),
    }


def forward(model: Parameters, inputs: np.ndarray, offsets: np.ndarray) -> ForwardPass:
    """Run a forward pass on standardized instances."""
    bag_ids = offsets_to_segment_ids(offsets)
    starts = offsets[:-1]
    encoded = np.maximum(inputs @ model["encoder"] + model["encoder_bias"], 0)
    content = np.tanh(encoded @ model["content"])
    gate = _sigmoid(encoded @ model["gate"])
    attn_logits = (content * gate) @ model["attention"]
    attention = np.exp(attn_logits - np.maximum.reduceat(attn_logits, starts)[bag_ids])
    attention /= np.add.reduceat(attention, starts)[bag_ids]
    pooled = np.add.reduceat(attention[:, None] * encoded, starts)
    scores = _sigmoid(pooled @ model["output"] + model["output_bias"])
    return ForwardPass(scores, attention, pooled, encoded, content, gate)


def compute_gradients(
    model: Parameters, inputs: np.ndarray, offsets: np.ndarray, labels: np.ndarray
) -> Parameters:
    """Return the gradient of the mean cross-entropy over bags for each trainable parameter."""
    scores, attention, pooled, encoded, content, gate = forward(model, inputs, offsets)
    bag_ids = offsets_to_segment_ids(offsets)
    d_logit = (scores - labels) / len(labels)
    d_attn_logits = (
        d_logit[bag_ids] * attention * ((encoded - pooled[bag_ids]) @ model["output"])
    )
    d_gated = np.outer(d_attn_logits, model["attention"])
    d_content = d_gated * gate * (1 - content**2)
    d_gate = d_gated * content * gate * (1 - gate)
    d_encoded = np.outer(d_logit[bag_ids] * attention, model["output"])
    d_encoded += d_content @ model["content"].T + d_gate @ model["gate"].T
    d_encoded *= encoded > 0
    return {
        "encoder": inputs.T @ d_encoded,
        "encoder_bias": d_encoded.sum(axis=0),
        "content": encoded.T @ d_content,
        "gate": encoded.T @ d_gate,
        "attention": d_attn_logits @ (content * gate),
        "output": d_logit @ pooled,
        "output_bias": d_logit.sum(keepdims=True),
    }


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)

"""Document quality classifier: a factorisation machine (Rendle, 2010) over hashed words, text statistics and metadata.

Each feature has a linear weight and a latent vector, and pairwise interactions are the dot products of those vectors.
The sum over all pairs equals 0.5 * (square of the sum - sum of the squares), so scoring takes linear time.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reissue.llm.documents import apply_text_udf
from reissue.llm.measurements import measure_texts
from reissue.llm.ragged import RaggedArray, make_struct_array
from reissue.llm.training import sample_per_label
from reissue.llm.words import TokenizedTexts
from reissue.operators.combine import broadcast_if_small

MAX_EXAMPLES_PER_LABEL = 4_000

# Text structure features, as (numerator, denominator) pairs of measurements.
_RATIO_FEATURES = (
    ("n_words", "word_chars"),
    ("n_symbols", "n_words"),
    ("n_repeat_words", "n_words"),
    ("n_distinct_words", "n_words"),
    ("n_exclamations", "n_words"),
    ("n_lines", "n_words"),
    ("n_dup_lines", "n_lines"),
    ("n_ended_lines", "n_lines"),
    ("n_letters", "word_chars"),
    ("n_digits", "word_chars"),
    ("n_capitals", "n_letters"),
)
# Feature index layout: word buckets, metadata buckets, ratios, then length classes.
_WORD_BUCKETS = 2**16
_METADATA_BUCKETS = 2**12
_LENGTH_CLASSES = 32
_RATIO_OFFSET = _WORD_BUCKETS + _METADATA_BUCKETS
_LENGTH_CLASS_OFFSET = _RATIO_OFFSET + len(_RATIO_FEATURES)
N_FEATURES = _LENGTH_CLASS_OFFSET + _LENGTH_CLASSES

_BATCH_SIZE = 32
_LEARNING_RATE = 0.5
_WEIGHT_DECAY = 1e-3


@dataclass
class QualityModel:
    """Factorisation machine parameters. ``metadata`` holds SQL expressions that produce categorical features."""

    bias: float
    weights: np.ndarray
    factors: np.ndarray
    metadata: tuple[str, ...] = ()

    def score(self) -> Column:
        """Return a column with the probability that each document is high quality."""

        def predict_proba(texts: pa.Array, categories: pa.Array) -> pa.Array:
            return pa.array(
                _sigmoid(self.logits(*extract_features(texts, categories))[0])
            )

        return apply_text_udf(
            predict_proba, "double", categories=_hash_metadata_features(self.metadata)
        )

    def logits(
        self, features: RaggedArray, values: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each document's log-odds and the weighted sum of its latent vectors."""
        vectors = self.factors.take(features.values, axis=0) * values[:, None]
        vector_sums = RaggedArray(vectors, features.bounds).sums()
        feature_terms = self.weights[features.values] * values - 0.5 * np.einsum(
            "ij,ij->i", vectors, vectors
        )
        logits = RaggedArray(
            feature_terms.astype(float), features.bounds
        ).sums() + 0.5 * (vector_sums * vector_sums).sum(axis=1)
        return self.bias + logits, vector_sums


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    metadata: Sequence[str] = (),
    max_per_label: int = MAX_EXAMPLES_PER_LABEL,
    rank: int = 8,
    steps: int = 500,
) -> QualityModel:
    """Train a model on ``labels``, which gives each ``doc_id`` a ``label`` of 1 (high quality) or 0 (low quality).

    Other labels are ignored. The model is fitted on a sample of at most ``max_per_label`` documents per label,
    reweighted to the original class distribution. Duplicate rows count once, and only one text is used per
    ``doc_id``. With no training data, every score is 0.5.
    """
    valid_labels = (
        labels.select("doc_id", F.col("label").cast("int"))
        .filter("label IN (0, 1)")
        .distinct()
    )
    sampled_labels = sample_per_label(
        valid_labels.join(docs.select("doc_id").distinct(), "doc_id"), max_per_label
    )

    def featurise_batch(texts: pa.Array, categories: pa.Array) -> pa.Array:
        features, values = extract_features(texts, categories)
        return make_struct_array(
            features=features.to_lists(),
            values=RaggedArray(values, features.bounds).to_lists(),
        )

    features_col = apply_text_udf(
        featurise_batch,
        "features array<int>, values array<float>",
        categories=F.col("categories"),
    )
    sample = (
        docs.select(
            "doc_id", "text", _hash_metadata_features(metadata).alias("categories")
        )
        .join(broadcast_if_small(sampled_labels), "doc_id")
        .withColumn("found", features_col)
        .groupBy("draw", "label", "n_labelled")
        .agg(F.min("found").alias("found"))
        .select("draw", "label", "n_labelled", "found.*")
        .toArrow()
        .sort_by("draw")
    )
    targets = sample["label"].to_numpy()
    sample_weights = sample["n_labelled"].to_numpy() / np.bincount(targets)[targets]
    features = RaggedArray.from_lists(sample["features"])
    values = RaggedArray.from_lists(sample["values"])
    model = fit(features, values, targets, sample_weights, rank, steps)
    model.metadata = tuple(metadata)
    return model


def fit(
    features: RaggedArray,
    values: RaggedArray,
    targets: np.ndarray,
    sample_weights: np.ndarray,
    rank: int,
    steps: int,
) -> QualityModel:
    """Minimise log loss with AdaGrad. Each step updates only its batch's features, and unseen features stay zero."""
    model = QualityModel(
        0.0, np.zeros(N_FEATURES, np.float32), np.zeros((N_FEATURES, rank), np.float32)
    )
    if not len(targets):
        return model
    rng = np.random.default_rng(0)
    seen_features = np.flatnonzero(np.bincount(features.values))
    model.factors[seen_features] = rng.normal(0, 0.02, (len(seen_features), rank))
    squared_grad_sums = np.full((N_FEATURES, 1 + rank), 1e-2)
    sample_probs = sample_weights / sample_weights.sum()
    for _ in range(steps):
        batch_indices = rng.choice(len(targets), _BATCH_SIZE, p=sample_probs)
        batch_features = features.take(batch_indices)
        batch_values = values.take(batch_indices).values
        logits, vector_sums = model.logits(batch_features, batch_values)
        errors = (_sigmoid(logits) - targets[batch_indices]) / _BATCH_SIZE

        active_features, inverse_indices = np.unique(
            batch_features.values, return_inverse=True
        )
        row_indices = batch_features.owners
        linear_grads = errors[row_indices] * batch_values
        interaction_terms = (
            vector_sums[row_indices]
            - model.factors[batch_features.values] * batch_values[:, None]
        )
        gradient = np.column_stack(
            [
                np.bincount(inverse_indices, linear_grads * term)
                for term in (1, *interaction_terms.T)
            ]
        )
        gradient += _WEIGHT_DECAY * np.column_stack(
            [0.1 * model.weights[active_features], model.factors[active_features]]
        )
        squared_grad_sums[active_features] += gradient * gradient
        update = _LEARNING_RATE * gradient / np.sqrt(squared_grad_sums[active_features])
        model.bias -= _LEARNING_RATE * errors.sum()
        model.weights[active_features] -= update[:, 0]
        model.factors[active_features] -= 0.1 * update[:, 1:]
    return model


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Return each row's ``doc_id``, the ``score`` of its full text, and ``predicted`` (1 if the score is >= 0.5).

    Null text is scored as empty text, and null metadata is treated as its own category. Duplicate rows and rows
    with a null ``doc_id`` are scored normally. Empty input produces empty output.
    """
    scored = docs.select("doc_id", model.score().alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def filter_by_quality_score(
    docs: DataFrame, model: QualityModel, min_score: float = 0.5
) -> DataFrame:
    """Return the rows that score at least ``min_score``, unchanged."""
    return docs.filter(model.score() >= min_score)


def extract_features(
    texts: pa.Array, categories: pa.Array
) -> tuple[RaggedArray, np.ndarray]:
    """Return each document's sparse feature indices and values. Word features are L2-normalised per document."""
    word_hashes = TokenizedTexts.of(RaggedArray.from_binary(texts)).hashes()
    measurements = measure_texts(texts)
    buckets = (word_hashes.values % _WORD_BUCKETS).view(np.int64)
    word_keys, counts = np.unique(
        word_hashes.owners * N_FEATURES + buckets, return_counts=True
    )
    ratios = np.column_stack(
        [
            measurements[num] / np.maximum(measurements[denom], 1)
            for num, denom in _RATIO_FEATURES
        ]
    )
    metadata = RaggedArray.from_lists(categories)
    doc_offsets = np.arange(len(texts)) * N_FEATURES
    feature_groups = [
        (word_keys, np.sqrt(counts / word_hashes.sizes[word_keys // N_FEATURES])),
        (
            doc_offsets[metadata.owners] + _WORD_BUCKETS + metadata.values,
            np.full(len(metadata.values), 0.25),
        ),
        (
            (
                doc_offsets[:, None] + _RATIO_OFFSET + np.arange(len(_RATIO_FEATURES))
            ).ravel(),
            np.minimum(ratios, 1).ravel() * 2,
        ),
        (
            doc_offsets + _LENGTH_CLASS_OFFSET + np.frexp(word_hashes.sizes)[1],
            np.full(len(texts), 0.25),
        ),
    ]
    keys, values = map(np.concatenate, zip(*feature_groups, strict=True))
    order = np.argsort(keys, kind="stable")
    bounds = np.append(np.searchsorted(keys[order], doc_offsets), len(keys))
    return RaggedArray((keys[order] % N_FEATURES).astype(np.int32), bounds), values[
        order
    ].astype(np.float32)


def _hash_metadata_features(metadata: Sequence[str]) -> Column:
    buckets = [
        F.pmod(F.hash(F.lit(expr), F.expr(expr).cast("string")), _METADATA_BUCKETS)
        for expr in metadata
    ]
    return F.array(*buckets).cast("array<int>")


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)

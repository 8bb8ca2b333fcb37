"""Language identification using a byte-level GRU, with per-byte probabilities averaged over each document."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reissue.llm.documents import apply_text_udf
from reissue.llm.gru import ByteGru, extract_windows
from reissue.llm.ragged import (
    RaggedArray,
    sizes_to_bounds,
    make_struct_list_array,
    concat_ranges,
    run_bounds,
    make_struct_array,
)
from reissue.llm.training import minimise_with_adam, sample_per_label

UNDETERMINED = "und"
MAX_EXCERPTS_PER_LANGUAGE = 2_000
EXCERPT_BYTES = 512

# Texts are split into windows of this size and batched, so the number of time steps is independent of text length.
_WINDOW_BYTES = 128
_INFERENCE_BATCH_SIZE = 768
_TRAINING_WINDOW_BYTES = 40
_TRAINING_BATCH_SIZE = 96


@dataclass(frozen=True)
class LanguageModel:
    languages: tuple[str, ...]
    network: ByteGru

    def prediction(self, text: Column | str = "text") -> Column:
        """Return a struct of the most likely language ``lang_pred`` and its ``score``, the mean per-byte probability."""
        return apply_text_udf(self._predict, "lang_pred string, score double", text)

    def spans(self, text: Column | str = "text") -> Column:
        """Return the ordered byte spans [``start``, ``end``) over which the predicted ``lang`` is constant."""
        return apply_text_udf(
            self._spans, "array<struct<start: long, end: long, lang: string>>", text
        )

    def _predict(self, texts: pa.Array) -> pa.Array:
        data = RaggedArray.from_binary(texts)
        probability_sums = self._per_window(
            data, lambda probabilities: probabilities.sum(axis=0).astype(float)
        ).sums()
        predictions = np.array(self.languages)[probability_sums.argmax(axis=1)]
        has_letter = (
            pc.match_substring_regex(texts, r"\pL")
            .fill_null(False)
            .to_numpy(zero_copy_only=False)
        )
        predictions = np.where(has_letter, predictions, UNDETERMINED)
        scores = np.minimum(
            probability_sums.max(axis=1) / np.maximum(data.sizes, 1), 1
        ).round(6)
        return make_struct_array(
            lang_pred=predictions,
            score=np.where(predictions != UNDETERMINED, scores, 0.0),
        )

    def _spans(self, texts: pa.Array) -> pa.Array:
        data = RaggedArray.from_binary(texts)
        windows = self._per_window(
            data, lambda probabilities: probabilities.argmax(axis=1)
        )
        labels = windows.values.ravel()[
            concat_ranges(windows.bounds[:-1] * _WINDOW_BYTES, data.sizes)
        ]
        row_indices = data.owners
        span_bounds = run_bounds(row_indices, labels)
        text_starts = data.bounds[row_indices[span_bounds[:-1]]]
        return make_struct_list_array(
            np.searchsorted(span_bounds, data.bounds),
            start=span_bounds[:-1] - text_starts,
            end=span_bounds[1:] - text_starts,
            lang=np.array(self.languages)[labels[span_bounds[:-1]]],
        )

    def _per_window(
        self, texts: RaggedArray, reducer: Callable[[np.ndarray], np.ndarray]
    ) -> RaggedArray:
        """Apply ``reducer`` to the network's probabilities and return one row per window, grouped by text."""
        n_windows = -(-texts.sizes // _WINDOW_BYTES)
        starts = np.repeat(
            texts.bounds[:-1], n_windows
        ) + _WINDOW_BYTES * concat_ranges(np.zeros_like(n_windows), n_windows)
        ends = np.repeat(texts.bounds[1:], n_windows)
        batch_results = [
            reducer(
                self.network.probabilities(
                    extract_windows(
                        texts.values, starts[batch], ends[batch], _WINDOW_BYTES
                    )
                )
            ).T
            for batch in np.array_split(
                np.arange(len(starts)), len(starts) // _INFERENCE_BATCH_SIZE + 1
            )
        ]
        return RaggedArray(np.concatenate(batch_results), sizes_to_bounds(n_windows))


def train_language_model(
    docs: DataFrame,
    max_per_language: int = MAX_EXCERPTS_PER_LANGUAGE,
    n_units: int = 12,
    steps: int = 300,
) -> LanguageModel:
    """Train a language classifier on rows with a non-empty ``text`` and a non-null ``lang``.

    Training uses a bounded sample of at most ``max_per_language`` excerpts of ``EXCERPT_BYTES`` bytes per language.
    Each excerpt's offset is derived from a hash of the text. Languages are weighted equally regardless of their
    frequency. With no training data, the model labels every text as undetermined.
    """
    text_bytes = F.col("text").cast("binary")
    start = F.pmod(
        F.hash("text"), F.greatest(F.length(text_bytes) - EXCERPT_BYTES + 1, F.lit(1))
    )
    excerpts = docs.filter("lang IS NOT NULL AND text <> ''").select(
        F.col("lang").alias("label"),
        F.substring(text_bytes, start + 1, EXCERPT_BYTES).alias("excerpt"),
    )
    sample = sample_per_label(excerpts, max_per_language).toArrow()
    sample = sample.sort_by([("label", "ascending"), ("draw", "ascending")])
    return fit(
        RaggedArray.from_binary(sample["excerpt"]),
        sample["label"].to_numpy(),
        n_units,
        steps,
    )


def fit(
    excerpts: RaggedArray, labels: np.ndarray, n_units: int, steps: int
) -> LanguageModel:
    """Fit a model on ``excerpts``, which must be sorted by label."""
    rng = np.random.default_rng(0)
    label_bounds = run_bounds(labels)
    if not len(excerpts):
        return LanguageModel((UNDETERMINED,), ByteGru.untrained(n_units, 1, rng))
    network = ByteGru.untrained(n_units, len(label_bounds) - 1, rng)

    def compute_batch_gradients() -> list[np.ndarray]:
        languages = rng.integers(len(label_bounds) - 1, size=_TRAINING_BATCH_SIZE)
        excerpt_indices = rng.integers(
            label_bounds[languages], label_bounds[languages + 1]
        )
        excerpt_starts = excerpts.bounds[excerpt_indices]
        ends = excerpts.bounds[excerpt_indices + 1]
        starts = rng.integers(
            excerpt_starts,
            np.maximum(ends - _TRAINING_WINDOW_BYTES, excerpt_starts),
            endpoint=True,
        )
        return network.gradients(
            extract_windows(excerpts.values, starts, ends, _TRAINING_WINDOW_BYTES),
            languages,
        )

    minimise_with_adam(network.parameters, compute_batch_gradients, steps, rate=0.03)
    return LanguageModel(tuple(labels[label_bounds[:-1]]), network)


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``doc_id``, ``lang_pred`` and ``score`` for each row of ``docs``, based on its full text.

    Texts that are null or contain no letters get ``und`` with score 0. Ties go to the first language in code point
    order. Duplicate rows and rows with a null ``doc_id`` are processed normally. Empty input gives an empty result.
    """
    return docs.select("doc_id", model.prediction().alias("found")).select(
        "doc_id", "found.*"
    )


def filter_by_language_score(
    docs: DataFrame,
    model: LanguageModel,
    min_score: float = 0.5,
    languages: tuple[str, ...] | None = None,
) -> DataFrame:
    """Keep rows, unchanged, predicted as one of ``languages`` (default: all trained) with at least ``min_score``."""
    allowed_languages = sorted(
        set(model.languages if languages is None else languages) - {UNDETERMINED}
    )
    scored = docs.select(F.struct("*").alias("row"), model.prediction().alias("found"))
    return scored.filter(
        F.col("found.lang_pred").isin(allowed_languages)
        & (F.col("found.score") >= min_score)
    ).select("row.*")

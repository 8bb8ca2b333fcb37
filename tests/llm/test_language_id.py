import random

import numpy as np
import pytest

from reissue.llm.gru import PADDING, ByteGru, extract_windows
from reissue.llm.language_id import (
    identify_languages,
    filter_by_language_score,
    train_language_model,
)
from reissue.llm.training import sample_per_label
from tests.builders import collect_sorted, values
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    SYLLABLES,
    make_documents_df,
    generate_text,
)

LABELLED_SCHEMA = "doc_id long, text string, lang string"


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(0)
    rows = [
        (None, generate_text(rng, 40, lang), lang)
        for lang in ["north"] * 90 + ["south"] * 10
    ]
    invalid_rows = [
        (1, None, "north"),
        (2, "", "empty"),
        (3, generate_text(rng, 40), None),
    ]
    return train_language_model(
        make_documents_df(spark, [*rows, rows[0], *invalid_rows], LABELLED_SCHEMA),
        max_per_language=50,
        steps=80,
    )


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    network = ByteGru.untrained(3, 2, rng, np.float64)
    labels = np.array([0, 1, 1])
    windows = extract_windows(
        rng.integers(3, size=20, dtype=np.uint8),
        np.array([0, 7, 16]),
        np.array([7, 9, 20]),
        6,
    )

    def compute_loss():
        return -np.log(
            network.probabilities(windows)[:, labels, range(3)][windows != PADDING]
        ).mean()

    for parameter, gradient in zip(
        network.parameters, network.gradients(windows, labels), strict=True
    ):
        perturbation = rng.normal(0, 1e-6, parameter.shape)
        if parameter is network.inputs:
            perturbation[:, PADDING :: PADDING + 1] = 0
        baseline_loss = compute_loss()
        parameter += perturbation
        assert compute_loss() - baseline_loss == pytest.approx(
            (gradient * perturbation).sum(), rel=1e-3, abs=0
        )
        parameter -= perturbation


def test_classifies_unseen_texts_and_handles_edge_cases(spark, model):
    rng = random.Random(1)
    unseen_rows = [
        (100 + n, generate_text(rng, 4 + n, lang), lang)
        for n, lang in enumerate(list(SYLLABLES) * 20)
    ]
    rows = [
        (None, "!", None),
        *((doc_id, text, None) for doc_id, text in enumerate(EDGE_CASE_TEXTS)),
        *unseen_rows,
        unseen_rows[-1],
    ]
    predictions = collect_sorted(
        identify_languages(
            make_documents_df(spark, rows, LABELLED_SCHEMA).drop("lang"), model
        )
    )
    assert model.languages == ("north", "south")
    for (doc_id, text, lang), (actual_id, predicted_lang, score) in zip(
        rows, predictions, strict=True
    ):
        if any(map(str.isalpha, text or "")):
            assert (
                actual_id == doc_id
                and predicted_lang in ([lang] if lang else model.languages)
                and 0.5 <= score <= 1
            )
        else:
            assert (actual_id, predicted_lang, score) == (doc_id, "und", 0)


def test_prediction_and_spans_cover_every_byte_of_long_text(spark, model):
    rng = random.Random(2)
    north_text = generate_text(rng, 20_000, "north")
    south_text = generate_text(rng, 60_000, "south")
    ((prediction, spans),) = (
        make_documents_df(spark, [(1, north_text + south_text)])
        .select(model.prediction(), model.spans())
        .collect()
    )
    north_bytes = len(north_text.encode())
    total_bytes = len((north_text + south_text).encode())
    assert tuple(prediction) == (
        "south",
        pytest.approx(1 - north_bytes / total_bytes, abs=0.03),
    )
    assert [span.start for span in spans] + [total_bytes] == [0] + [
        span.end for span in spans
    ]
    assert sum(
        span.end - span.start for span in spans if span.lang == "north"
    ) == pytest.approx(north_bytes, rel=0.03)


def test_filter_keeps_rows_in_requested_languages_unchanged(spark, model):
    rng = random.Random(3)
    docs = make_documents_df(
        spark,
        enumerate(
            [
                generate_text(rng, 30, "north"),
                generate_text(rng, 30, "south"),
                None,
                "12 34",
            ]
        ),
    )
    assert (
        collect_sorted(filter_by_language_score(docs, model))
        == collect_sorted(docs)[:2]
    )
    assert values(
        filter_by_language_score(docs, model, languages=("south",)), "doc_id"
    ) == [1]


def test_model_trained_on_empty_input_predicts_undetermined(spark):
    empty_docs = make_documents_df(spark, [], LABELLED_SCHEMA)
    empty_model = train_language_model(empty_docs)
    assert collect_sorted(
        identify_languages(make_documents_df(spark, [(1, "words")]), empty_model)
    ) == [(1, "und", 0)]
    assert identify_languages(empty_docs, empty_model).collect() == []


def test_sample_is_capped_per_label_and_independent_of_partitioning(spark):
    df = spark.range(3_000).selectExpr("id", "if(id < 5, 'rare', 'common') AS label")
    sample = collect_sorted(sample_per_label(df, 100), "label", "n_labelled", "id")
    assert [row[:2] for row in sample] == [("common", 2_995)] * 100 + [("rare", 5)] * 5
    assert (
        collect_sorted(
            sample_per_label(df.repartition(7), 100), "label", "n_labelled", "id"
        )
        == sample
    )

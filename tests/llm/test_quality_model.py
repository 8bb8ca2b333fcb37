import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from reissue.llm import quality_model
from reissue.llm.quality_model import (
    QualityModel,
    extract_features,
    filter_by_quality_score,
    score_quality,
    train_quality_model,
)
from reissue.llm.ragged import RaggedArray
from reissue.session import create_local_frame
from tests.builders import collect_sorted
from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents_df, generate_text, words

METADATA_DOC_SCHEMA = "doc_id long, text string, site string"


def make_document(rng, doc_id):
    """Build a synthetic document row. Every third ID gets one of three kinds of low-quality text."""
    n_words = rng.randrange(20, 120)
    if doc_id % 3:
        return doc_id, generate_text(rng, n_words), rng.choice(["a", "b", None])
    low_quality_texts = [
        " ".join(words(rng, 2) * n_words),
        "!! ".join(words(rng, n_words)).upper(),
        " | ".join(words(rng, n_words)),
    ]
    return doc_id, rng.choice(low_quality_texts), rng.choice(["a", "b", None])


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(0)
    rows = [make_document(rng, doc_id) for doc_id in range(300)]
    labels = [(doc_id, int(doc_id % 3 > 0)) for doc_id in (*range(302), 7, 999)] + [
        (None, 1),
        (5, None),
    ]
    docs = make_documents_df(
        spark,
        [*rows, rows[0], (300, None, None), (None, "unnamed", "a")],
        METADATA_DOC_SCHEMA,
    )
    return train_quality_model(
        docs,
        create_local_frame(spark, labels, "doc_id long, label int"),
        ["site"],
        max_per_label=120,
    )


def test_linear_time_logits_match_explicit_pairwise_sum():
    rng = np.random.default_rng(0)
    n_features = quality_model.N_FEATURES
    model = QualityModel(
        0.3, rng.normal(size=n_features), rng.normal(size=(n_features, 4))
    )
    features, feature_values = extract_features(
        pa.array([None, "One two two.", "three"]), pa.array([[1], [], [2, 3]])
    )
    for doc_index, logit in enumerate(model.logits(features, feature_values)[0]):
        doc_features = list(
            zip(
                features[doc_index],
                RaggedArray(feature_values, features.bounds)[doc_index],
                strict=True,
            )
        )
        interaction_term = sum(
            model.factors[i] @ model.factors[j] * x * y
            for (i, x), (j, y) in combinations(doc_features, 2)
        )
        assert logit == pytest.approx(
            0.3 + sum(model.weights[i] * x for i, x in doc_features) + interaction_term
        )


def test_feature_interactions_learn_xor_pattern():
    features = RaggedArray(np.array([0, 2, 0, 3, 1, 2, 1, 3]), np.arange(0, 9, 2))
    feature_values = RaggedArray(np.ones(8, np.float32), features.bounds)
    targets = np.array([1, 0, 0, 1])
    model = quality_model.fit(
        features, feature_values, targets, np.ones(4), rank=4, steps=300
    )
    assert (
        model.logits(features, feature_values.values)[0] * (2 * targets - 1) > 1
    ).all()


def test_classifies_unseen_documents_and_keeps_high_quality_rows_unchanged(
    spark, model
):
    rng = random.Random(1)
    docs = make_documents_df(
        spark,
        [
            *(make_document(rng, n) for n in range(100)),
            (100, generate_text(rng, 90_000), "c"),
        ],
        METADATA_DOC_SCHEMA,
    )
    assert collect_sorted(score_quality(docs, model), "doc_id", "predicted") == [
        (n, int(n % 3 > 0)) for n in range(101)
    ]
    assert collect_sorted(filter_by_quality_score(docs, model)) == collect_sorted(
        docs.filter("doc_id % 3 > 0")
    )


def test_scores_edge_case_rows(spark, model):
    rows = [
        (None, "one", None),
        *((doc_id, text, None) for doc_id, text in enumerate(EDGE_CASE_TEXTS)),
    ]
    scores = collect_sorted(
        score_quality(make_documents_df(spark, rows * 2, METADATA_DOC_SCHEMA), model),
        "doc_id",
        "score",
    )
    assert len(scores) == 2 * len(rows) and scores[::2] == scores[1::2]
    assert all(0 <= score <= 1 for _, score in scores)
    assert dict(scores)[0] == dict(scores)[1] and dict(scores)[None] == dict(scores)[3]


def test_model_trained_on_empty_input_scores_one_half(spark):
    empty_model = train_quality_model(
        make_documents_df(spark, []),
        create_local_frame(spark, [], "doc_id long, label int"),
    )
    assert collect_sorted(
        score_quality(make_documents_df(spark, [(1, "words")]), empty_model)
    ) == [(1, 0.5, 1)]
    assert score_quality(make_documents_df(spark, []), empty_model).collect() == []

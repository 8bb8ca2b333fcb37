"""Validate the plans on realistic tables against reference SQL, tokenizer libraries and held-out labels."""

import zlib
from hashlib import sha256

import duckdb
import numpy as np
import pandas as pd
import pytest
from tokenizers import Tokenizer

from reissue.llm import plans, sql
from reissue.llm.__main__ import main
from reissue.llm.vocabulary import get_tokenizer_path
from tests.comparing import assert_same_table


@pytest.fixture(scope="module")
def folder(data_dir):
    return str(data_dir / "sf0.01")


@pytest.fixture(scope="module")
def docs(folder):
    return pd.read_parquet(f"{folder}/documents.parquet").set_index("doc_id")


@pytest.fixture(scope="module")
def ids(docs):
    reference_tokenizer = Tokenizer.from_file(
        str(get_tokenizer_path("byte_bpe_50k.json"))
    )
    return {
        doc_id: reference_tokenizer.encode(text, add_special_tokens=False).ids
        for doc_id, text in docs.text.items()
    }


@pytest.mark.parametrize(
    "plan", [plans.rule_verdicts, plans.nearest_vectors, plans.near_duplicate_groups]
)
def test_plan_matches_reference_sql(spark, folder, plan):
    with duckdb.connect() as connection:
        for name in plans.SCHEMAS:
            connection.read_parquet(f"{folder}/{name}.parquet").create_view(name)
        expected = connection.sql(sql.statement(plan.__name__)).to_arrow_table()
    actual = plan(spark, folder).toArrow()
    assert_same_table(actual.cast(expected.schema), expected)


def test_cli_writes_plan_output(spark, folder, tmp_path):
    main(["--output", str(tmp_path / "nearest"), "nearest_vectors", folder])
    assert spark.read.parquet(str(tmp_path / "nearest")).count() == 50


def test_packing_preserves_all_tokens_and_is_near_optimal(spark, folder, ids):
    pieces = plans.packed_pieces(spark, folder).toPandas()
    for piece in pieces.itertuples():
        tokens = np.array([*ids[piece.doc_id], 0], "<u4")[
            piece.start : piece.start + piece.length
        ]
        assert zlib.crc32(tokens) == piece.ids_crc32
    assert pieces.groupby("doc_id").length.sum().to_dict() == {
        doc_id: len(token_ids) + 1 for doc_id, token_ids in ids.items()
    }
    sequence_lengths = pieces.groupby("sequence_id").length.sum()
    assert sequence_lengths.max() <= 2048 and sequence_lengths.mean() >= 0.99 * 2048


def test_token_digests_match_reference_tokenizer(spark, folder, docs, ids):
    expected = {
        (
            doc_id,
            len(token_ids),
            sha256(" ".join(map(str, token_ids)).encode()).hexdigest(),
            sha256(text.encode()).hexdigest(),
        )
        for (doc_id, token_ids), text in zip(ids.items(), docs.text, strict=True)
    }
    assert set(plans.token_round_trips(spark, folder).collect()) == expected


def test_language_predictions_are_accurate_on_held_out_set(spark, folder, docs):
    predictions = (
        plans.predicted_languages(spark, folder).toPandas().join(docs, "doc_id")
    )
    assert list(predictions.held_out) == [
        zlib.crc32(str(doc_id).encode()) % 4 == 2 for doc_id in predictions.doc_id
    ]
    assert (
        len(predictions) == len(docs)
        and (predictions.lang_pred == predictions.lang)[predictions.held_out].mean()
        >= 0.98
    )


def test_quality_predictions_are_accurate_on_held_out_set(spark, folder, docs):
    predictions = plans.quality_scores(spark, folder).toPandas()
    assert list(predictions.held_out) == [
        zlib.crc32(str(doc_id).encode()) % 3 == 1 for doc_id in predictions.doc_id
    ]
    eval_set = predictions[predictions.held_out].merge(
        pd.read_parquet(f"{folder}/labels.parquet")
    )
    assert (
        len(predictions) == len(docs)
        and (eval_set.predicted == eval_set.quality)
        .groupby(eval_set.quality)
        .mean()
        .min()
        >= 0.9
    )

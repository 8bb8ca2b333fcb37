import random
from collections import Counter
from math import log10

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from reissue.llm.backoff import (
    TaskLimits,
    count_ngrams,
    score_leave_one_out,
    score_documents,
)
from reissue.llm.ragged import RaggedArray
from reissue.llm.varints import pack_sparse, pack_varints, unpack_sparse, unpack_varints
from tests.builders import collect_sorted
from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents_df, lower_words

SMALL_SHARD_LAYOUT = TaskLimits(
    chunk_bytes=500, grams_per_shard=2_000, chunks_per_lane=5
)


def reference_ngram_counts(texts, order):
    tokenized_texts = map(lower_words, texts)
    return Counter(
        tuple(words[end - n : end])
        for words in tokenized_texts
        for n in range(order + 1)
        for end in range(n or 1, len(words) + 1)
    )


def reference_score(text, counts, order):
    words = lower_words(text)
    score = 0.0
    matches = [0] * (order + 1)
    for end in range(1, len(words) + 1):
        ngram = tuple(words[max(end - order, 0) : end])
        while len(ngram) > 1 and not counts[ngram]:
            ngram, score = ngram[1:], score + log10(0.4)
        score += log10((counts[ngram] or 0.4) / (counts[ngram[:-1]] or 1))
        matches[len(ngram) if counts[ngram] else 0] += 1
    return (
        len(words),
        pytest.approx(score),
        matches,
        pytest.approx(10 ** (-score / len(words))) if words else None,
    )


def make_corpus(seed):
    rng = random.Random(seed)
    vocabulary = [f"{letter}{n}" for n in range(40) for letter in "wW"]
    weights = [1 / n for n in range(1, 81)]
    sizes = [5_000, *(rng.randrange(80) for _ in range(60))]
    return [
        *EDGE_CASE_TEXTS,
        *(" ".join(rng.choices(vocabulary, weights, k=size)) for size in sizes),
        f"only in {seed}",
    ]


@pytest.mark.parametrize(
    ("order", "layout"), [(3, TaskLimits()), (4, SMALL_SHARD_LAYOUT)]
)
def test_leave_one_out_scores_match_reference(spark, order, layout):
    rows = [(None, "w1 w2"), *enumerate(make_corpus(0))]
    rows.append(rows[-1])
    counts = reference_ngram_counts((text for _, text in rows), order)
    expected = [
        (
            doc_id,
            *reference_score(
                text, counts - reference_ngram_counts([text], order), order
            ),
        )
        for doc_id, text in rows
    ]
    assert (
        collect_sorted(
            score_leave_one_out(make_documents_df(spark, rows), order, layout)
        )
        == expected
    )


@pytest.mark.parametrize("known", [make_corpus(1), []])
def test_scores_documents_with_counts_from_another_corpus(spark, known):
    counts = count_ngrams(
        make_documents_df(spark, enumerate(known)), layout=SMALL_SHARD_LAYOUT
    )
    scores_df = score_documents(
        make_documents_df(spark, enumerate(make_corpus(2))), counts, SMALL_SHARD_LAYOUT
    )
    ref_counts = reference_ngram_counts(known, 3)
    assert collect_sorted(scores_df) == [
        (n, *reference_score(text, ref_counts, 3))
        for n, text in enumerate(make_corpus(2))
    ]


@pytest.mark.parametrize(
    ("rows", "expected"), [([], []), ([(1, None)], [(1, 0, 0.0, [0, 0, 0, 0], None)])]
)
def test_handles_empty_corpus_and_null_text(spark, rows, expected):
    assert (
        collect_sorted(score_leave_one_out(make_documents_df(spark, rows))) == expected
    )


@settings(deadline=None, database=None)
@given(st.lists(st.lists(st.integers(0, 2**63 - 1))))
def test_varint_encoding_round_trips(lists):
    packed = pack_varints(RaggedArray.from_lists(pa.array(lists, pa.list_(pa.int64()))))
    assert unpack_varints(packed).to_lists().to_pylist() == lists


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.lists(st.just([0] * 5) | st.lists(st.integers(0, 2**60 - 1))).map(
            lambda runs: sum(runs, [])
        )
    )
)
def test_sparse_encoding_round_trips(lists):
    packed = pack_sparse(RaggedArray.from_lists(pa.array(lists, pa.list_(pa.int64()))))
    assert unpack_sparse(packed).to_lists().to_pylist() == lists

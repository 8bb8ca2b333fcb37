import random
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pytest

from reissue.llm.linking import find_similarity_components
from reissue.llm.lsh_forest import (
    drop_near_duplicates,
    find_near_duplicates,
    subtree_bounds,
)
from reissue.llm.minhash import build_shingle_sets, compute_signatures
from reissue.llm.ragged import RaggedArray
from reissue.llm.words import TokenizedTexts
from reissue.session import create_local_frame
from tests.builders import collect_sorted
from tests.faults import session_setting
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    brute_force_components,
    make_documents_df,
    replace_random_words,
    lower_words,
    generate_text,
    shingles,
)


def test_duplicate_groups_match_brute_force(spark):
    rng = random.Random(0)
    template = generate_text(rng, 100)
    edit_chain = [generate_text(rng, 100)]
    long_text = generate_text(rng, 30_000)
    for _ in range(25):
        edit_chain.append(replace_random_words(rng, edit_chain[-1], 2))
    # Pair "a" shares 17 of 20 shingles (exactly at the threshold); pair "b" shares 16 of 19 (just below).
    sizes = [("a", 22), ("a", 19), ("b", 21), ("b", 18)]
    boundary_texts = [
        " ".join(f"{prefix}{n}" for n in range(size)) for prefix, size in sizes
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "TWO\nwords",
        "é",
        "É",
        *boundary_texts,
        *edit_chain,
        long_text,
        replace_random_words(rng, long_text, 300),
    ]
    texts += [template] * 20 + [
        replace_random_words(rng, template, rng.randint(1, 5)) for _ in range(120)
    ]
    texts += [generate_text(rng, 60) for _ in range(30)]
    rng.shuffle(texts)

    shingle_sets = [shingles(lower_words(text), 3) for text in texts]
    labels = brute_force_components(shingle_sets, Fraction(85, 100))
    expected = [
        (doc_id, len(shingle_sets[doc_id]), label, label == doc_id)
        for doc_id, label in enumerate(labels)
    ]
    with session_setting(spark, "spark.sql.execution.arrow.maxRecordsPerBatch", "50"):
        assert (
            collect_sorted(
                find_near_duplicates(
                    make_documents_df(spark, enumerate(texts)),
                    3,
                    0.85,
                    sets_per_block=4,
                )
            )
            == expected
        )


def test_finds_similar_pairs_in_oversized_bucket_without_partner_links(spark):
    shingle_sets = {
        item: np.arange(10, dtype=np.uint64) + 100 * (item % 30) for item in range(40)
    }
    members_df = spark.range(40).selectExpr(
        "0L AS bucket",
        "id AS item",
        "10L AS n_shingles",
        "0L AS anchor",
        "id AS partner",
        "0 AS closeness",
    )
    shingles_df = create_local_frame(
        spark,
        ((item, hashes.tobytes()) for item, hashes in shingle_sets.items()),
        "item long, shingles binary",
    )
    components = dict(
        find_similarity_components(
            members_df,
            lambda items_df: items_df.join(shingles_df, "item"),
            0.8,
            sets_per_block=3,
        ).collect()
    )
    assert set(components) == {*range(10), *range(30, 40)}
    assert (
        all(components[item] == components[item + 30] for item in range(10))
        and len(set(components.values())) == 10
    )


@pytest.mark.usefixtures("either_join")
def test_keeps_one_row_per_group_with_null_or_duplicate_ids(spark):
    rng = random.Random(1)
    text_a, text_b, text_c = (generate_text(rng, 200) for _ in range(3))
    expected = [(None, text_c), (1, text_a), (1, text_b), (5, None), (6, None)]
    docs = make_documents_df(
        spark,
        [
            *expected,
            (1, text_a),
            (2, replace_random_words(rng, text_a, 1)),
            (None, text_b),
            (None, text_c),
        ],
    )
    assert collect_sorted(drop_near_duplicates(docs)) == collect_sorted(
        make_documents_df(spark, expected)
    )


@pytest.mark.parametrize(
    ("rows", "expected"), [([], []), ([(None, None)], [(None, 0, None, True)])]
)
def test_handles_empty_or_all_null_corpus(spark, rows, expected):
    assert (
        collect_sorted(find_near_duplicates(make_documents_df(spark, rows))) == expected
    )


def test_subtree_bounds_splits_only_oversized_regions():
    regions = np.array([1, 1, 2, 2, 2, 2, 2, 2])
    branches = np.array(
        [0x010000, 0x020000, 0x010101, 0x010102, 0x010102, 0x010200, 0x020100, 0x020200]
    )
    assert subtree_bounds(regions, branches, max_leaves=2).tolist() == [
        0,
        2,
        3,
        5,
        6,
        8,
    ]


def test_band_collision_rate_matches_theoretical_probability():
    texts = [
        " ".join(f"{pair}-{n}" for n in range(start, start + 90))
        for pair in range(400)
        for start in (0, 10)
    ]
    signatures = compute_signatures(
        build_shingle_sets(
            TokenizedTexts.of(RaggedArray.from_binary(pa.array(texts))).hashes(), 1
        ),
        24,
        5,
    )
    band_collisions = (
        (signatures[:, ::2] == signatures[:, 1::2]).all(axis=0).sum(axis=1)
    )
    assert band_collisions.mean() == pytest.approx(24 * 0.8**5, rel=0.05)
    assert band_collisions.var() == pytest.approx(24 * 0.8**5 * (1 - 0.8**5), rel=0.25)

import math
import random

import pyarrow as pa
import pytest

from reissue.llm import block_search
from reissue.llm.block_search import SegmentSearch, build_index, quantise, search
from reissue.session import create_local_frame
from tests.builders import collect_sorted

VECTOR_SCHEMA = "vec_id long, weights array<long>"


def brute_force_search(queries, vectors, k):
    results = []
    for query_id, query in queries:
        products = (
            (sum(map(math.prod, zip(query, weights, strict=False))), vec_id)
            for vec_id, weights in vectors
        )
        scores = [
            (max(min(score, 2**63 - 1), 1 - 2**63), vec_id)
            for score, vec_id in products
            if vec_id != query_id
        ]
        top_k = sorted(scores, key=lambda hit: (-hit[0], hit[1]))[:k]
        results += [
            (query_id, rank, vec_id, score)
            for rank, (score, vec_id) in enumerate(top_k, start=1)
        ]
    return sorted(results)


def make_query_batch(queries, floor=None):
    batch = pa.Table.from_pylist(
        [{"serial": n, "vec_id": n, "weights": weights} for n, weights in queries]
    )
    return batch.append_column("floor", pa.array([floor] * len(queries), pa.int64()))


def test_search_matches_brute_force_across_blocks_segments_and_batches(spark):
    rng = random.Random(0)
    vectors = [
        (vec_id, [rng.randint(-3, 3) for _ in range(4)]) for vec_id in range(-20, 300)
    ]
    vectors += [(vec_id, [3, 3, 0, 0]) for vec_id in range(300, 450)]
    vectors += [
        vectors[20],
        (500, []),
        (510, [2, 1]),
        (520, [1] * 6),
        (530, [2**55 + 1, 1]),
        (540, [-(2**62), 0]),
    ]
    df = create_local_frame(spark, vectors, VECTOR_SCHEMA).selectExpr(
        "*", "'theirs' AS serial", "'theirs' AS score"
    )
    result_df = search(
        df.filter("vec_id % 10 = 0"),
        build_index(df, 8),
        5,
        True,
        150,
        queries_per_batch=20,
    )
    queries = {vec_id: weights for vec_id, weights in vectors if vec_id % 10 == 0}
    assert collect_sorted(result_df) == brute_force_search(queries.items(), vectors, 5)


def test_prunes_blocks_with_low_upper_bound(spark):
    rng = random.Random(0)
    vectors = [
        (n, [rng.randint(0, 3) + 50 * (term == n // 20) for term in range(20)])
        for n in range(400)
    ]
    blocks = build_index(
        create_local_frame(spark, vectors, VECTOR_SCHEMA), block_size=10
    ).toArrow()
    queries = vectors[::40]
    task = SegmentSearch(make_query_batch(queries), blocks, 3, skip_own_id=True)
    actual = [
        (row["query_id"], row["vec_id"], row["score"]) for row in task.run().to_pylist()
    ]
    assert actual == [
        (query_id, *hit)
        for query_id, _, *hit in brute_force_search(queries, vectors, 3)
    ]
    assert task.n_scored <= 0.1 * len(queries) * len(blocks)


def test_prunes_irrelevant_segment_using_score_threshold_from_another_segment(
    spark, monkeypatch
):
    n_scored = spark.sparkContext.accumulator(0)

    class CountingSearch(SegmentSearch):
        def run(self):
            hits = super().run()
            n_scored.add(self.n_scored)
            return hits

    monkeypatch.setattr(block_search, "SegmentSearch", CountingSearch)
    rng = random.Random(0)
    vectors = [
        (n, [rng.randint(0, 3) + 50 * (term == n // 20) for term in range(40)])
        for n in range(800)
    ]
    queries = vectors[::80]
    index_df = build_index(
        create_local_frame(spark, vectors, VECTOR_SCHEMA), block_size=10
    )
    result_df = search(
        create_local_frame(spark, queries, VECTOR_SCHEMA),
        index_df,
        3,
        True,
        vectors_per_segment=40,
    )
    assert collect_sorted(result_df) == brute_force_search(queries, vectors, 3)
    assert 0 < n_scored.value <= 0.1 * len(queries) * index_df.count()


def test_keeps_score_equal_to_threshold_for_tie_breaking_by_id(spark):
    blocks = build_index(
        create_local_frame(spark, [(1, [4]), (2, [5]), (3, [6])], VECTOR_SCHEMA),
        block_size=1,
    ).toArrow()
    assert SegmentSearch(make_query_batch([(9, [1])], floor=5), blocks, 3, False).run()[
        "vec_id"
    ].to_pylist() == [3, 2]


def test_quantise_rounds_down_and_drops_invalid_vectors(spark):
    invalid_rows = [
        (None, [1.0]),
        (2, None),
        (3, [None]),
        (4, [math.nan]),
        (5, [0.0, -math.inf]),
    ]
    df = create_local_frame(
        spark,
        [(1, [0.5, -0.001, 0.003]), *invalid_rows],
        "vec_id long, embedding array<float>",
    )
    assert collect_sorted(quantise(df)) == [(1, [128, -1, 0])]


@pytest.mark.parametrize(
    ("queries", "vectors", "expected"),
    [
        ([], [(1, [1])], []),
        ([(1, [1])], [], []),
        ([(1, [2])], [(1, [2]), (2, [-1])], [(1, 1, 1, 4), (1, 2, 2, -2)]),
    ],
)
def test_handles_empty_inputs_and_fewer_than_k_vectors(
    spark, queries, vectors, expected
):
    index_df = build_index(create_local_frame(spark, vectors, VECTOR_SCHEMA))
    assert (
        collect_sorted(
            search(create_local_frame(spark, queries, VECTOR_SCHEMA), index_df, 5)
        )
        == expected
    )

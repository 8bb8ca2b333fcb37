"""Test the operators' large-input code paths by forcing them on small datasets."""

import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from reissue.functions.hashes import row_hash
from reissue.operators.combine import (
    compare_multisets,
    filter_by_hashes,
    filter_by_keys,
)
from reissue.operators.components import connected_components
from reissue.session import create_local_frame
from tests.builders import collect_sorted

PAIRS = [(None, "a"), ("a", None), ("a", None), ("", "a"), ("a", "b")]


def make_pairs_df(spark, rows):
    return create_local_frame(spark, rows, "one string, other string")


@pytest.mark.parametrize("limit", [0, 100])
def test_key_and_hash_filters_return_same_rows_above_and_below_limit(spark, limit):
    df = make_pairs_df(spark, PAIRS)
    keys_df = make_pairs_df(spark, [("a", None), ("x", "y")])
    assert collect_sorted(filter_by_keys(df, keys_df, limit)) == [("a", None)] * 2
    assert (
        collect_sorted(
            filter_by_hashes(
                df, df.columns, keys_df.select(row_hash(keys_df.columns)), limit
            )
        )
        == [("a", None)] * 2
    )


def test_compare_multisets_counts_duplicates(spark):
    rng = random.Random(0)
    left = rng.choices(PAIRS, k=40)
    right = rng.choices(PAIRS, k=30)
    dfs = (
        make_pairs_df(spark, rows).withColumn("group", F.lit(1))
        for rows in (left, right)
    )
    left_only = Counter(left) - Counter(right)
    right_only = Counter(right) - Counter(left)
    assert collect_sorted(compare_multisets(*dfs, ["group"])) == [
        (1, 40, 30, left_only.total(), right_only.total())
    ]


def test_connected_components_of_chains_stars_and_pairs(spark):
    chain_edges = [(f"chain {n}", f"chain {n + 1}") for n in range(100)]
    star_edges = [("star 0", f"star {n}") for n in range(1, 100)]
    pair_edges = [(f"couple{n} a", f"couple{n} b") for n in range(20)]
    edges_df = make_pairs_df(
        spark, [*chain_edges, *star_edges, *pair_edges, *pair_edges, ("alone", "alone")]
    )
    components = defaultdict(Counter)
    for node, component in connected_components(edges_df).collect():
        components[component][node.split()[0]] += 1
    assert all(len(prefix_counts) == 1 for prefix_counts in components.values())
    assert sorted(prefix_counts.total() for prefix_counts in components.values()) == [
        *[2] * 20,
        100,
        101,
    ]

import pytest

from reissue.llm.sieve import KEYS_PER_BLOCK, join_findings, split_by_bloom_filter
from reissue.operators.combine import look_up
from reissue.session import create_local_frame
from tests.builders import collect_sorted


@pytest.mark.usefixtures("either_join")
@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
@pytest.mark.parametrize(
    "found", [[], [(1, 1, 10), (1, 1, 11), (None, 2, 12), (None, None, 13), (9, 9, 14)]]
)
def test_join_findings_matches_plain_join(spark, how, found):
    rows = [
        (1, 1, "twice"),
        (1, 1, "twice"),
        (1, 2, None),
        (None, 2, "a"),
        (2, None, "b"),
        (None, None, ""),
    ]
    input_df = create_local_frame(spark, rows, "id long, part long, text string")
    findings_df = create_local_frame(spark, found, "id long, part long, finding long")
    actual, expected = (
        join_fn(input_df, findings_df, ["id", "part"], how)
        for join_fn in (join_findings, look_up)
    )
    assert (actual.columns, collect_sorted(actual)) == (
        expected.columns,
        collect_sorted(expected),
    )


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    candidate_df, rejected_df = split_by_bloom_filter(
        spark.range(100_000), spark.range(0, 100_000, 10), 10_000 // KEYS_PER_BLOCK
    )
    assert rejected_df.filter("id % 10 = 0").isEmpty()
    assert (
        candidate_df.count() < 10_200
        and candidate_df.count() + rejected_df.count() == 100_000
    )


def test_saturated_bloom_filter_passes_all_rows(spark):
    candidate_df, rejected_df = split_by_bloom_filter(
        spark.range(10_000), spark.range(5_000), n_blocks=1
    )
    assert (candidate_df.count(), rejected_df.count()) == (10_000, 0)

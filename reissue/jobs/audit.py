"""The audit step of the write-audit-publish pattern."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable

from reissue.warehouse import Partition


class InputChangedError(Exception):
    """A load's input changed between being validated and being written. Nothing was published."""


def audit_row_counts(
    partitions: list[Partition],
    batch_column: str,
    expected_counts: Iterable[tuple[str, int]],
) -> list[Partition]:
    """Return ``partitions`` if their row counts per batch match ``expected_counts``, or raise ``InputChangedError``."""
    count_diffs = Counter()
    for partition in partitions:
        count_diffs[partition.key[batch_column]] += partition.rows
    for batch, row_count in expected_counts:
        count_diffs[batch] -= row_count
    if mismatched_batches := sorted(
        batch for batch, diff in count_diffs.items() if diff
    ):
        raise InputChangedError(", ".join(mismatched_batches))
    return partitions

"""Row hashes used in place of wide rows to reduce shuffle size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

FINGERPRINT_COLUMNS = ("fingerprint_1", "fingerprint_2")


def row_hash(columns: Sequence[str], seed: int = 0) -> Column:
    """Compute a 64-bit row hash. Spark's hash skips nulls, so a null flag is included for each column."""
    hash_inputs = (str(seed), *columns, *(f"{name} IS NULL" for name in columns))
    return F.expr(f"xxhash64({', '.join(hash_inputs)})")


def fingerprint(columns: Sequence[str]) -> list[Column]:
    """Compute a 128-bit row fingerprint as the two ``FINGERPRINT_COLUMNS``.

    The probability of any collision among a trillion distinct rows is about one in 10**15.
    """
    return [
        row_hash(columns, seed).alias(name)
        for seed, name in enumerate(FINGERPRINT_COLUMNS, start=1)
    ]

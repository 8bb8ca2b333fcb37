"""Track which batches have been loaded into each history table.

History tables are partitioned by batch, so the ledger is derived from partition metadata without a scan. There is no
separate state that could drift from the data.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reissue.registry import Report
from reissue.session import create_local_frame
from reissue.warehouse import Warehouse


def build_load_ledger(warehouse: Warehouse, reports: Sequence[Report]) -> DataFrame:
    """Return ``table_rows`` per ``target_table`` and loaded batch (run or file). ``reports`` must share a source.

    An archived or withdrawn batch has zero rows but still counts as loaded, so that it is not ingested again.
    """
    batch_column = reports[0].batch_column
    lineage_schema = reports[0].lineage
    row_counts = Counter()
    for report in reports:
        for partition in warehouse.history(report).version().stored:
            row_counts[report.history, partition.key[batch_column]] += (
                0 if partition.shelf else partition.rows
            )
    records = ((*batch_key, row_count) for batch_key, row_count in row_counts.items())
    ledger_df = create_local_frame(
        warehouse.spark,
        records,
        f"target_table string, {batch_column} string, table_rows bigint",
    )
    return ledger_df.withColumn(
        batch_column, F.col(batch_column).cast(lineage_schema[batch_column])
    )

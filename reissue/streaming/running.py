"""Helpers for starting streaming queries and applying each micro-batch to a table exactly once."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from reissue.warehouse import Table, Version, retry_on_conflict


@dataclass(frozen=True)
class MicroBatch:
    """One micro-batch of a streaming query.

    After a restart, Spark may replay the last batch with the same batch ID (``number``). To keep writes idempotent,
    jobs commit the batch's progress marker (``receipt``) with its rows and skip tables that already have it.
    """

    rows: DataFrame
    number: int
    stream: str

    @property
    def receipt(self) -> dict[str, int]:
        return {self.stream: self.number}

    def is_new_to(self, version: Version) -> bool:
        return version.progress.get(self.stream, -1) < self.number

    @retry_on_conflict
    def append(self, table: Table, df: DataFrame) -> None:
        version = table.version()
        if self.is_new_to(version):
            table.publish(version, add=table.write(df), progress=self.receipt)


@dataclass(frozen=True)
class StreamRun:
    """Checkpoint location and trigger settings for a streaming query.

    With an ``interval`` such as ``"1 minute"``, the query keeps running. Without one, it processes the available
    data and stops. In both cases, a later run with the same ``checkpoint`` resumes where it left off.
    """

    checkpoint: str
    interval: str | None = None

    def start(self, writer: DataStreamWriter, name: str) -> StreamingQuery:
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        return (
            writer.option("checkpointLocation", f"{self.checkpoint}/{name}")
            .trigger(**trigger)
            .start()
        )

    def for_each_batch(
        self,
        stream_df: DataFrame,
        name: str,
        handler: Callable[[MicroBatch], object],
        output_mode: str = "append",
    ) -> StreamingQuery:
        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            # The query ID is stable for the lifetime of the checkpoint, which also scopes the batch IDs.
            query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
                "sql.streaming.queryId"
            )
            handler(MicroBatch(batch_df, batch_id, f"stream_{query_id}"))

        return self.start(
            stream_df.writeStream.outputMode(output_mode).foreachBatch(process_batch),
            name,
        )

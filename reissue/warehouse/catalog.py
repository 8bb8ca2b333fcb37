"""Warehouse catalog: five namespaces under one root folder, and their raw tables."""

from __future__ import annotations

import uuid
from collections.abc import Iterator, Mapping, Sequence
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession

from reissue.functions.sql import literal
from reissue.registry import REPORTS, ReferralReport, Report, VideoReport
from reissue.session import (
    map_concurrently,
    configure,
    create_local_frame,
    scratch_folder,
)
from reissue.sources.files import Folder
from reissue.warehouse.table import Table

RAW_VIDEO = "raw_video"
RAW_REFERRAL = "raw_referral"
RAW_REFERRAL_CURRENT = "raw_referral_current"
DEV = "dev"
MARTS = "prod_marts"
NAMESPACES = (RAW_VIDEO, RAW_REFERRAL, RAW_REFERRAL_CURRENT, DEV, MARTS)

# Subfolder for the managed tables that users create in the namespaces.
_MANAGED_MARKER = "managed"
_DERIVED_KEYS = {"event_year": "int"}
_LINEAGE_COLUMNS = {"etl_loaded_at", *VideoReport.lineage, *ReferralReport.lineage}
_INVENTORY_SCHEMA = (
    "namespace_name string, table_name string, payload_columns string, row_count bigint"
)


class Warehouse:
    """The tables under ``root``. All state is stored there, so any session can open the warehouse from that path.

    ``prefix`` is prepended to the namespace names so that multiple warehouses can share a catalog.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        prefix: str = "",
        reports: Sequence[Report] = REPORTS,
    ):
        self.spark = configure(spark)
        self.root = Folder(spark, root)
        self.prefix = prefix
        self.reports = reports

    def table(
        self,
        namespace: str,
        name: str,
        columns: Mapping[str, str],
        partition_by: Sequence[str] = (),
    ) -> Table:
        partition_types = {
            key: (_DERIVED_KEYS | dict(columns))[key] for key in partition_by
        }
        view = f"{self.prefix}{namespace}.{name}"
        return Table(
            self.spark,
            f"{self.root.uri}/{namespace}/{name}",
            columns,
            partition_types,
            view,
        )

    def history(self, report: Report) -> Table:
        """Return the append-only table of every loaded version of a report, partitioned by run or file."""
        namespace = RAW_VIDEO if isinstance(report, VideoReport) else RAW_REFERRAL
        return self.table(namespace, report.table, report.columns, report.batch_columns)

    def histories(self, reports: Sequence[Report]) -> dict[Report, DataFrame]:
        return {report: self.history(report).read() for report in reports}

    def current(self, report: ReferralReport) -> Table:
        """Return the table in which each newer export overwrites its year, partitioned by event year and file."""
        columns = {
            name.replace("wh_loaded_at", "etl_loaded_at"): dtype
            for name, dtype in report.columns.items()
        }
        return self.table(
            RAW_REFERRAL_CURRENT,
            report.table,
            columns,
            ("event_year", *report.batch_columns),
        )

    def raw_tables(self) -> list[Table]:
        current_tables = [
            self.current(report)
            for report in self.reports
            if isinstance(report, ReferralReport)
        ]
        return [*map(self.history, self.reports), *current_tables]

    def namespace(self, name: str) -> str:
        """Create a namespace if it is missing, and return its name in the catalog."""
        database = f"{self.prefix}{name}"
        if not self.spark.catalog.databaseExists(database):
            location = literal(
                f"{self.root.uri}/{_MANAGED_MARKER}/{name}-{uuid.uuid4().hex}"
            )
            self.spark.sql(
                f"CREATE DATABASE IF NOT EXISTS {database} LOCATION {location}"
            )
        return database

    def register(self, table: Table) -> Table:
        """Register a table in the catalog, creating its namespace if needed."""
        self.namespace(table.view.partition(".")[0].removeprefix(self.prefix))
        table.register()
        return table

    def save(self, namespace: str, name: str, df: DataFrame) -> DataFrame:
        """Overwrite a table with ``df``, register it, and return a DataFrame over the stored data."""
        table = self.table(namespace, name, dict(df.dtypes))
        table.overwrite(df)
        return self.register(table).read()

    def provision(self, reset: bool = False) -> None:
        """Create any missing namespaces and raw tables.

        With ``reset``, first drop the namespaces and all their tables and views, including user-created ones. No
        files are deleted: the orphaned data is reported by ``unused_folders``.
        """
        if reset:
            map_concurrently(self._drop_namespace, NAMESPACES)
            map_concurrently(Table.clear, self._stored_tables())
        map_concurrently(self.namespace, NAMESPACES)
        map_concurrently(Table.register, self.raw_tables())

    def inventory(self) -> DataFrame:
        """List the registered raw tables by namespace. A namespace with none gets one row with null table fields."""
        tables = {table.view: table for table in self.raw_tables()}
        records = []
        for name in NAMESPACES:
            namespace = f"{self.prefix}{name}"
            if self.spark.catalog.databaseExists(namespace):
                tables_by_view = {
                    view: tables.get(f"{namespace}.{view}")
                    for view in self._views(namespace)
                }
                summaries = [
                    (name, view, *_describe_table(table))
                    for view, table in tables_by_view.items()
                    if table
                ]
                records += summaries or [(name, None, None, None)]
        return create_local_frame(self.spark, records, _INVENTORY_SCHEMA)

    def unused_folders(self) -> list[str]:
        """List folders that no table references. They can be expired with storage tooling while no job is running."""
        markers = self.root.matching(f"{_MANAGED_MARKER}/*/_dropped")
        dropped = (f"{self.root.uri}/{marker.rpartition('/')[0]}" for marker in markers)
        return [
            *(
                folder
                for table in self._stored_tables()
                for folder in table.unused_folders()
            ),
            *dropped,
        ]

    def _drop_namespace(self, name: str) -> None:
        """Drop a namespace, first pointing its catalog entries at an empty folder so Spark deletes no data files."""
        namespace = f"{self.prefix}{name}"
        sql = self.spark.sql
        if not self.spark.catalog.databaseExists(namespace):
            return
        location_clause = (
            f"SET LOCATION {literal(scratch_folder(self.spark, 'dropped'))}"
        )
        for table in self.spark.catalog.listTables(namespace):
            if table.tableType == "MANAGED":
                for target in self._parts_of(f"{namespace}.`{table.name}`"):
                    sql(f"ALTER TABLE {target} {location_clause}")
        location = Folder(
            self.spark, self.spark.catalog.getDatabase(namespace).locationUri
        )
        sql(f"ALTER DATABASE {namespace} {location_clause}")
        sql(f"DROP DATABASE {namespace} CASCADE")
        location.claim("_dropped/namespace", namespace)

    def _parts_of(self, table: str) -> Iterator[str]:
        """Yield the ``ALTER TABLE`` targets that have their own location: each partition, then the table itself."""
        if any(column.isPartition for column in self.spark.catalog.listColumns(table)):
            for (path,) in self.spark.sql(f"SHOW PARTITIONS {table}").collect():
                spec = (
                    map(unquote, segment.split("=", 1)) for segment in path.split("/")
                )
                yield f"{table} PARTITION ({', '.join(f'`{column}` = {literal(value)}' for column, value in spec)})"
        yield table

    def _stored_tables(self) -> list[Table]:
        names = self.root.matching("{" + ",".join(NAMESPACES) + "}/*")
        return [
            Table(self.spark, f"{self.root.uri}/{name}", columns={}) for name in names
        ]

    def _views(self, namespace: str) -> list[str]:
        views = self.spark.sql(f"SHOW VIEWS IN {namespace}").collect()
        return [view.viewName for view in views if not view.isTemporary]


def _describe_table(table: Table) -> tuple[str, int]:
    payload_columns = ",".join(
        name for name in table.columns if name not in _LINEAGE_COLUMNS
    )
    return payload_columns, sum(
        partition.rows for partition in table.version().partitions
    )

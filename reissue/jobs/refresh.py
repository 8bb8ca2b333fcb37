"""End-to-end pipelines for each source. Every stage is idempotent, so an interrupted job is rerun from the start."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame

from reissue.jobs.ingest_csv import ingest_csv_reports
from reissue.jobs.ingest_lake import (
    ingest_lake_runs,
    list_runs,
    try_runs,
    with_row_counts,
)
from reissue.jobs.land import LandingResult, land_reports
from reissue.models import channel, staging
from reissue.operators.combine import union_all
from reissue.operators.replies import summarise_request_outcomes
from reissue.quality import checks, freshness
from reissue.registry import (
    COMMISSIONS,
    DAILY_CLICKS,
    DAILY_VIDEO,
    ORDERS,
    REFERRAL_REPORTS,
    VIDEO_REPORTS,
    ReferralReport,
    Report,
    VideoReport,
)
from reissue.session import map_concurrently
from reissue.sources.drop import DropSource
from reissue.sources.lake import Lake, ParquetLake
from reissue.sources.service import DEFAULT_RETRY_POLICY, RetryPolicy, ServiceClient
from reissue.warehouse import DEV, MARTS, Warehouse


@dataclass(frozen=True)
class RefreshResult:
    """The outcome of each run or file, the published models, and the landing result, if any."""

    outcomes: DataFrame
    models: dict[Report, DataFrame]
    landing: LandingResult | None = None


def publish_models(
    warehouse: Warehouse, reports: Sequence[Report], strict: bool = False
) -> dict[Report, DataFrame]:
    """Publish each report's staged model and quarantine in the ``dev`` namespace, as views over its history table."""
    namespace = warehouse.namespace(DEV)

    def publish_model(report: Report) -> DataFrame:
        history = warehouse.register(warehouse.history(report))
        return staging.publish(
            warehouse.spark, report, history.view, f"{namespace}.{report.model}", strict
        )

    return dict(zip(reports, map_concurrently(publish_model, reports), strict=True))


def refresh_video(
    video_list: DataFrame,
    client: ServiceClient,
    lake: ParquetLake,
    warehouse: Warehouse,
    now: datetime,
    reports: Sequence[VideoReport] = VIDEO_REPORTS,
    retries: RetryPolicy = DEFAULT_RETRY_POLICY,
    connections: int | None = None,
) -> RefreshResult:
    """Fetch, land, load, stage and test both video reports. If the fetch fails, the lake's older runs still load.

    The results are stored as ``dev.video_requests``, ``dev.video_data_tests`` and ``dev.video_freshness``.
    """
    landing_result = land_reports(
        video_list,
        client,
        lake,
        now,
        reports=reports,
        retries=retries,
        connections=connections,
    )
    outcomes_df = ingest_lake_runs(lake, warehouse, now, reports)
    models = publish_models(warehouse, reports)
    histories = warehouse.histories(reports)
    results = {
        "video_requests": summarise_request_outcomes(
            landing_result.responses, video_list, retries
        ),
        "video_data_tests": checks.run_checks(checks.get_tables_to_check(histories)),
        "video_freshness": freshness.check_freshness(histories, now),
    }
    map_concurrently(lambda name: warehouse.save(DEV, name, results[name]), results)
    return RefreshResult(outcomes_df, models, landing_result)


def refresh_referral(
    drop: DropSource,
    warehouse: Warehouse,
    now: datetime,
    reports: Sequence[ReferralReport] = REFERRAL_REPORTS,
) -> RefreshResult:
    """Load and stage the referral reports, and store their freshness as ``dev.referral_freshness``."""
    outcomes_df = ingest_csv_reports(drop, warehouse, now, reports)
    models = publish_models(warehouse, reports)
    warehouse.save(
        DEV,
        "referral_freshness",
        freshness.check_freshness(warehouse.histories(reports), now),
    )
    return RefreshResult(outcomes_df, models)


def refresh_overview(
    warehouse: Warehouse, histories: Mapping[Report, DataFrame]
) -> DataFrame:
    """Combine both sources' daily metrics into ``prod_marts.channel_daily_overview`` and return that table."""
    reports = (DAILY_VIDEO, COMMISSIONS, ORDERS, DAILY_CLICKS)
    models = map_concurrently(
        lambda report: staging.staged(histories[report], report), reports
    )
    return warehouse.save(
        MARTS, "channel_daily_overview", channel.build_daily_overview(*models)
    )


def rebuild_from_lake(
    lake: Lake, warehouse: Warehouse, report: VideoReport, now: datetime
) -> RefreshResult:
    """Atomically rebuild a video history table from the lake's valid runs, then republish its model.

    Raises ``FileNotFoundError`` if the table has data but the lake has no valid runs, as the path is likely wrong.
    """
    history = warehouse.history(report)
    runs_df = list_runs(lake, [report])
    version = history.version()
    written_partitions, run_status_df = try_runs(lake, history, report, runs_df, now)
    if version.stored and not written_partitions:
        raise FileNotFoundError(
            f"The lake has no sound run of {report.name}, so its history stays as it is"
        )
    history.publish(version, add=written_partitions, drop=version.stored)
    invalid_ts_df = runs_df.filter("s3_run_ts IS NULL").selectExpr(
        "report_name", "run_ts", "'bad_run_ts' AS status"
    )
    outcomes_df = with_row_counts(
        union_all([run_status_df, invalid_ts_df]), runs_df, warehouse, [report]
    )
    return RefreshResult(outcomes_df, publish_models(warehouse, [report]))

"""Report definitions for both sources: columns, value formats, keys and tables.

These definitions drive all loaders, models and checks. To add a report, define it here or in a file read by
``sources.registry_file``.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from dataclasses import dataclass
from enum import Enum
from typing import ClassVar


class Format(Enum):
    """The format used to cast a raw string column during staging."""

    TEXT = "text"
    INTEGER = "integer"
    AMOUNT = "amount"
    DAY = "day"
    EVENT_DATE = "event date"


@dataclass(frozen=True)
class Field:
    """A payload column with its source name, warehouse name and format."""

    source_name: str
    name: str
    format: Format = Format.TEXT


@dataclass(frozen=True)
class Report(ABC):
    """A report and the append-only history table that stores every version of it as raw strings.

    ``history`` identifies the table in results and snapshots, ``table`` is its name within its warehouse
    namespace, and ``model`` is the name of its staging view.
    """

    name: str
    history: str
    table: str
    model: str
    fields: tuple[Field, ...]

    lineage: ClassVar[dict[str, str]]
    batch_columns: ClassVar[tuple[str, ...]]
    version_column: ClassVar[str]
    empty_is_null: ClassVar[bool]

    @property
    def payload(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def source_names(self) -> list[str]:
        return [field.source_name for field in self.fields]

    @property
    def allowed_names(self) -> list[str]:
        """The column names allowed in an incoming batch."""
        return self.source_names

    @property
    def columns(self) -> dict[str, str]:
        """The history table's schema, as a mapping from column name to type."""
        return dict.fromkeys(self.payload, "string") | self.lineage

    @property
    def batch_column(self) -> str:
        """The lineage column that identifies the run or file a row was loaded from."""
        return self.batch_columns[0]

    @property
    @abstractmethod
    def staged_names(self) -> dict[str, str]:
        """The history columns selected by the staging model, mapped to their staged names in output order."""

    @property
    def typed_fields(self) -> list[Field]:
        """The fields cast during staging. A malformed value in any of them excludes the row from the model."""
        return [
            field
            for field in self.fields
            if field.format is not Format.TEXT and field.name in self.staged_names
        ]


@dataclass(frozen=True)
class VideoReport(Report):
    """Daily metrics from the video service. Each extraction (a *run*) restates every day of every video.

    ``source`` identifies the service in lake paths: its name, followed by its API version if it has one.
    """

    dimensions: tuple[str, ...]
    staged: tuple[tuple[str, str], ...]
    source: str = "videoanalytics_v2"

    lineage: ClassVar = {"s3_run_ts": "timestamp", "wh_loaded_at": "timestamp"}
    batch_columns: ClassVar = ("s3_run_ts",)
    version_column: ClassVar = "s3_run_ts"
    empty_is_null: ClassVar = False

    @property
    def lake_folder(self) -> str:
        """The report's path relative to the lake root, with one ``run_ts=yyyyMMddHHmmss`` partition per run."""
        return f"raw/source={self.source}/report={self.name}"

    @property
    def key(self) -> list[str]:
        return ["video_id", *self.dimensions]

    @property
    def metrics(self) -> list[str]:
        return [name for name in self.payload if name not in self.key]

    @property
    def allowed_names(self) -> list[str]:
        """The source and lineage column names. Lineage columns in a lake object are overwritten on load."""
        return [*self.source_names, *self.lineage]

    @property
    def staged_names(self) -> dict[str, str]:
        return dict(self.staged)


@dataclass(frozen=True)
class ReferralReport(Report):
    """Sales exports from the retailer. Each file restates one data year as of one refresh date."""

    event_date: str

    lineage: ClassVar = {
        "wh_loaded_at": "timestamp",
        "source_csv": "string",
        "refresh_date": "date",
    }
    batch_columns: ClassVar = ("source_csv", "refresh_date")
    version_column: ClassVar = "refresh_date"
    empty_is_null: ClassVar = True

    @property
    def staged_names(self) -> dict[str, str]:
        return {name: name for name in (*self.payload, *self.batch_columns)}


# Video service reports. Fields are sorted alphabetically by source name.
DAILY_VIDEO = VideoReport(
    name="report-timebased",
    history="raw_daily_video",
    table="daily_video",
    model="stg_daily_video",
    fields=(
        Field("comments", "comments"),
        Field("day", "day", Format.DAY),
        Field("dislikes", "dislikes", Format.INTEGER),
        Field("engagedViews", "engaged_views", Format.INTEGER),
        Field("estimatedMinutesWatched", "estimated_minutes_watched", Format.INTEGER),
        Field("estimatedRevenue", "estimated_revenue", Format.AMOUNT),
        Field("likes", "likes", Format.INTEGER),
        Field("shares", "shares", Format.INTEGER),
        Field("subscribersGained", "subscribers_gained", Format.INTEGER),
        Field("subscribersLost", "subscribers_lost", Format.INTEGER),
        Field("video_id", "video_id"),
        Field("views", "views", Format.INTEGER),
    ),
    dimensions=("day",),
    staged=(
        ("day", "activity_date"),
        ("video_id", "video_id"),
        ("views", "views"),
        ("engaged_views", "engaged_views"),
        ("estimated_minutes_watched", "minutes_watched"),
        ("estimated_revenue", "ad_revenue_usd"),
        ("likes", "likes"),
        ("dislikes", "dislikes"),
        ("shares", "shares"),
        ("subscribers_gained", "subscribers_gained"),
        ("subscribers_lost", "subscribers_lost"),
        ("s3_run_ts", "last_refreshed_utc"),
    ),
)

VIDEO_DEVICE = VideoReport(
    name="report-devicetype",
    history="raw_video_device",
    table="daily_video_devicetype",
    model="stg_daily_video_devicetype",
    fields=(
        Field("day", "day", Format.DAY),
        Field("deviceType", "device_type"),
        Field("engagedViews", "engaged_views", Format.INTEGER),
        Field("estimatedMinutesWatched", "estimated_minutes_watched", Format.INTEGER),
        Field("video_id", "video_id"),
        Field("views", "views", Format.INTEGER),
    ),
    dimensions=("day", "device_type"),
    staged=(
        ("day", "activity_date"),
        ("video_id", "video_id"),
        ("device_type", "device_type"),
        ("views", "views"),
        ("engaged_views", "engaged_views"),
        ("estimated_minutes_watched", "minutes_watched"),
        ("s3_run_ts", "last_refreshed_utc"),
    ),
)

# Retailer reports. Fields follow the header order of the exported CSV files.
COMMISSIONS = ReferralReport(
    name="Fee-Earnings",
    history="raw_commissions",
    table="commissions",
    model="stg_commissions",
    fields=(
        Field("Category", "category_name"),
        Field("Name", "product_name"),
        Field("ASIN", "product_asin"),
        Field("Seller", "seller"),
        Field("Tracking ID", "associate_tracking_id"),
        Field("Date Shipped", "date_shipped", Format.EVENT_DATE),
        Field("Price($)", "unit_price", Format.AMOUNT),
        Field("Items Shipped", "qty_shipped", Format.INTEGER),
        Field("Returns", "is_return", Format.INTEGER),
        Field("Revenue($)", "revenue", Format.AMOUNT),
        Field("Ad Fees($)", "commission", Format.AMOUNT),
        Field("Device Type Group", "device_type"),
    ),
    event_date="date_shipped",
)

ORDERS = ReferralReport(
    name="Fee-Orders",
    history="raw_orders",
    table="orders",
    model="stg_orders",
    fields=(
        Field("Category", "category_name"),
        Field("Name", "product_name"),
        Field("ASIN", "product_asin"),
        Field("Date", "order_date", Format.EVENT_DATE),
        Field("Qty", "qty_ordered", Format.INTEGER),
        Field("Price($)", "unit_price", Format.AMOUNT),
        Field("Link Type", "link_type"),
        Field("Tag", "associate_tracking_id"),
        Field("Indirect Sales", "indirect_sale", Format.INTEGER),
        Field("Device Type Group", "device_type"),
    ),
    event_date="order_date",
)

DAILY_CLICKS = ReferralReport(
    name="Fee-DailyTrends",
    history="raw_daily_clicks",
    table="daily_clicks",
    model="stg_daily_clicks",
    fields=(
        Field("Date", "snapshot_date", Format.EVENT_DATE),
        Field("Clicks", "daily_clicks", Format.INTEGER),
        Field("Items Ordered (Amazon)", "qty_ordered_amz", Format.INTEGER),
        Field("Items Ordered (3rd Party)", "qty_ordered_other", Format.INTEGER),
        Field("Total Items Ordered", "qty_ordered_all", Format.INTEGER),
        Field("Conversion", "conversion_rate_pct", Format.AMOUNT),
    ),
    event_date="snapshot_date",
)

VIDEO_REPORTS = (DAILY_VIDEO, VIDEO_DEVICE)
REFERRAL_REPORTS = (COMMISSIONS, ORDERS, DAILY_CLICKS)
REPORTS = (*VIDEO_REPORTS, *REFERRAL_REPORTS)

# Device types documented by the video service.
ACCEPTED_DEVICES = (
    "DESKTOP",
    "GAME_CONSOLE",
    "MOBILE",
    "TABLET",
    "TV",
    "UNKNOWN_PLATFORM",
)

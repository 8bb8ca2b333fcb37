"""JSON serialization of the report registry, so reports and columns can be added without a code change.

The file contains the lists ``video`` and ``referral``. Each entry holds the attributes of its class in ``registry``.
"""

from __future__ import annotations

import json
from collections.abc import Sequence
from dataclasses import asdict
from pathlib import Path

from reissue.registry import Field, Format, ReferralReport, Report, VideoReport

_REPORT_TYPES = {"video": VideoReport, "referral": ReferralReport}


def read_registry(path: str) -> tuple[Report, ...]:
    """Read report definitions from a JSON file. Raise if one is inconsistent or conflicts with another."""
    config = json.loads(Path(path).read_text("utf-8"))
    reports = tuple(
        _report(_REPORT_TYPES[type_name], entry)
        for type_name, entries in config.items()
        for entry in entries
    )
    for attribute in ("name", "history", "table", "model"):
        if len({getattr(report, attribute) for report in reports}) < len(reports):
            raise ValueError(f"Two reports in {path} have the same {attribute}")
    return reports


def format_registry(reports: Sequence[Report]) -> str:
    """Serialize ``reports`` to the registry's JSON format."""
    config = {
        type_name: [
            asdict(report) for report in reports if isinstance(report, report_cls)
        ]
        for type_name, report_cls in _REPORT_TYPES.items()
    }
    for entry in config["video"]:
        entry["staged"] = dict(entry["staged"])
    return json.dumps(config, indent=2, default=lambda value_format: value_format.value)


def _report(report_cls: type[Report], entry: dict) -> Report:
    fields = tuple(
        Field(**field | {"format": Format(field.get("format", "text"))})
        for field in entry["fields"]
    )
    if report_cls is VideoReport:
        entry = entry | {
            "dimensions": tuple(entry["dimensions"]),
            "staged": tuple(entry["staged"].items()),
        }
    report = report_cls(**entry | {"fields": fields})
    required_columns = {
        *report.staged_names,
        *(report.key if isinstance(report, VideoReport) else [report.event_date]),
    }
    if missing_columns := sorted(required_columns - report.columns.keys()):
        raise ValueError(
            f"{report.name} has no field called {', '.join(missing_columns)}"
        )
    return report

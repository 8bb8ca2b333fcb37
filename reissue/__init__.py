"""Ingest, stage and validate business reports that are periodically reissued by their sources."""

__version__ = "0.1.0"

"""Typed current-state models derived from the raw history tables, and the reports built on them."""

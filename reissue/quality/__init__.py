"""Data quality checks and audits. They report issues but never remove rows."""

"""What some of the plans return, stated a second time as DuckDB SQL. The tests compare the two."""

from pathlib import Path


def statement(plan_name: str) -> str:
    return Path(__file__).with_name(f"{plan_name}.sql").read_text("utf-8")

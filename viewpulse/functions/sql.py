"""Helpers for the SQL that states what a job returns (run by DuckDB in tests)."""

from __future__ import annotations


def naive_utc(sql: str, columns: list[str]) -> str:
    """Wrap a query so the given timestamp columns come out as UTC wall-clock
    timestamps without a zone, the way Spark returns them in a UTC session."""
    replaced = ", ".join(f'("{c}" AT TIME ZONE \'UTC\') AS "{c}"' for c in columns)
    return f"SELECT * REPLACE ({replaced}) FROM ({sql})"

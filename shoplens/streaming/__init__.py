"""Structured Streaming jobs over the action log and order rows.

Each job reads its source as a stream with an explicit schema, keeps its
progress (and any operator state) in a checkpoint folder, and writes to a
table that a restart resumes without loss or duplicates.  ``run_*``
functions process everything available (``availableNow``) and return the
resulting table, which is how tests and the batch entry points drive them.
"""

from pathlib import Path

_HERE = Path(__file__).resolve().parent


def reference_sql(name: str) -> str:
    """DuckDB SQL stating the final table of streaming job ``name`` over the raw tables as views."""
    return (_HERE / f"{name}.sql").read_text()


def reference_sql_names() -> list[str]:
    return sorted(p.stem for p in _HERE.glob("*.sql"))

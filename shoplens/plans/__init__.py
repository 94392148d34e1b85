"""The analyses.  Each public job takes ``(spark, data_dir)`` and returns a DataFrame."""

from pathlib import Path

_HERE = Path(__file__).resolve().parent


def reference_sql(name: str) -> str:
    """The DuckDB SQL that states what analysis ``name`` returns, over the raw tables as views.

    These statements are written independently of the Spark plans (joins and
    set operations rather than single-pass flags) and serve as their tests.
    ``{sales_lines}`` in a statement stands for the priced sales lines they share.
    """
    lines = (_HERE / "fragments" / "sales_lines.sql").read_text().rstrip()
    return (_HERE / f"{name}.sql").read_text().replace("{sales_lines}", lines)


def reference_sql_names() -> list[str]:
    return sorted(p.stem for p in _HERE.glob("*.sql"))

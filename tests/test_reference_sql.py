"""Every query with a reference statement agrees with DuckDB over the same raw tables."""

import importlib

import pytest

from shoplens.plans import reference_sql, reference_sql_names
from tests.compare import diff, duckdb_over

MODULES = ["funnels", "sales", "orders", "customers", "activity", "affinity", "quality", "cleaning", "warehouse", "history", "margins"]


def job(name):
    for m in MODULES:
        mod = importlib.import_module(f"shoplens.plans.{m}")
        if hasattr(mod, name):
            return getattr(mod, name)
    raise LookupError(name)


@pytest.mark.parametrize("name", reference_sql_names())
def test_matches_reference_at_sf001(spark, sf001, name):
    problems = diff(job(name)(spark, sf001), duckdb_over(sf001), reference_sql(name))
    assert not problems, "\n".join(problems)


@pytest.mark.parametrize("name", reference_sql_names())
def test_matches_reference_on_odd_tables(spark, odd_dir, name):
    problems = diff(job(name)(spark, odd_dir), duckdb_over(odd_dir), reference_sql(name))
    assert not problems, "\n".join(problems)

"""Every query with reference SQL returns exactly the reference's rows."""

from __future__ import annotations

import pytest

from grantscope.plans import batch, streams
from grantscope.plans.reference_sql import reference_names, reference_sql
from tests.comparison import compare, duckdb_over

NAMES = [n for n in reference_names() if hasattr(batch, n)]
STREAM_NAMES = [n for n in reference_names() if hasattr(streams, n)]


@pytest.mark.parametrize("name", NAMES)
def test_matches_reference_small(spark, sf_small, name):
    compare(getattr(batch, name)(spark, sf_small), duckdb_over(sf_small), reference_sql(name))


# The odd tables hold projects whose latest versions tie; which version is current is then open.
TIE_DEPENDENT = {"current_projects", "invalid_project_dates", "contribution_over_budget"}


@pytest.mark.parametrize("name", [n for n in NAMES if n not in TIE_DEPENDENT])
def test_matches_reference_odd(spark, odd_dir, name):
    compare(getattr(batch, name)(spark, odd_dir), duckdb_over(odd_dir), reference_sql(name))


@pytest.mark.parametrize("name", STREAM_NAMES)
def test_streams_match_reference(spark, sf_small, name):
    compare(getattr(streams, name)(spark, sf_small), duckdb_over(sf_small), reference_sql(name))

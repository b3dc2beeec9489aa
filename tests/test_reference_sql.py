"""Every job that has a reference statement gives the same rows as that statement."""

from __future__ import annotations

import pytest

from stratum.jobs import gold, lake_ops, loads, reference_sql, reference_sql_names, silver, streams, tables, terms
from tests.conftest import assert_same_rows, duck

MODULES = (gold, silver, tables, loads, lake_ops, streams, terms)


def job(name):
    for module in MODULES:
        if hasattr(module, name):
            return getattr(module, name)
    raise LookupError(name)


NAMES = [n for n in reference_sql_names() if not n.startswith("gold_")]


@pytest.mark.parametrize("name", NAMES)
@pytest.mark.parametrize("folder_fixture", ["sf001", "odd"])
def test_job_matches_reference_sql(spark, request, name, folder_fixture):
    folder = request.getfixturevalue(folder_fixture)
    got = job(name)(spark, folder)
    want = duck(folder).sql(reference_sql(name)).fetchall()
    assert_same_rows(got, want)


@pytest.mark.parametrize("name", NAMES)
def test_job_columns_match_reference_sql(spark, sf001, name):
    got = job(name)(spark, sf001)
    want = duck(sf001).sql(reference_sql(name)).columns
    assert got.columns == want

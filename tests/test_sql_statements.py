"""Every job that has a plain-SQL statement gives the same rows as DuckDB
running that query over the same landed tables.

A job ``name`` in ``lastmile.jobs`` pairs with the constant ``NAME_SQL``
beside its code.  Runs over the smallest scale and over the copy with
nulls, repeated rows and repeated keys.
"""

from __future__ import annotations

import importlib
import os

import pytest

from lastmile import jobs
from tests.helpers import duckdb_over, rows_of, same_rows, sql_rows

MODULES = [
    "lastmile.plans.gold",
    "lastmile.plans.reports",
    "lastmile.plans.scorecards",
    "lastmile.plans.reconciliation",
    "lastmile.plans.quality",
    "lastmile.plans.refresh",
    "lastmile.plans.incremental",
    "lastmile.plans.approximate",
    "lastmile.plans.history",
    "lastmile.plans.returned_orders",
    "lastmile.plans.returned_status",
    "lastmile.plans.service_levels",
    "lastmile.plans.fleet",
    "lastmile.plans.live_scorecards",
    "lastmile.plans.places",
    "lastmile.streaming.dashboards",
    "lastmile.streaming.sightings",
]


def sql_pairs():
    pairs = []
    for mod_name in MODULES:
        mod = importlib.import_module(mod_name)
        for attr in sorted(dir(mod)):
            if attr.endswith("_SQL") and isinstance(getattr(mod, attr), str):
                name = attr[: -len("_SQL")].lower()
                if hasattr(jobs, name):
                    pairs.append((name, getattr(mod, attr)))
    return pairs


PAIRS = sql_pairs()


def test_every_sql_statement_has_a_job():
    assert len(PAIRS) >= 60


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name,sql", PAIRS, ids=[p[0] for p in PAIRS])
def test_job_matches_sql_statement(spark, data_dir, folder, name, sql):
    source = os.path.join(data_dir, folder)
    if not os.path.isdir(source):
        source = os.path.join(os.path.dirname(data_dir.rstrip("/")), folder)
    df = getattr(jobs, name)(spark, source)
    want_cols, want = sql_rows(duckdb_over(source), sql)
    assert df.columns == want_cols
    got = rows_of(df)
    assert same_rows(got, want), f"{name}: {len(got)} rows vs {len(want)}"

"""Every job with a DuckDB SQL file returns exactly the rows DuckDB computes."""

from __future__ import annotations

from importlib import import_module, resources

import pytest
from expected import assert_same_rows

JOB_MODULES = [
    "tempolake.jobs.star",
    "tempolake.jobs.analytics",
    "tempolake.jobs.deliveries",
    "tempolake.jobs.lake",
    "tempolake.jobs.primitives",
    "tempolake.jobs.estimates",
    "tempolake.jobs.charts",
]


def _jobs():
    found = {}
    for mod in JOB_MODULES:
        try:
            m = import_module(mod)
        except ModuleNotFoundError:
            continue
        for name in dir(m):
            if not name.startswith("_") and callable(getattr(m, name)):
                found.setdefault(name, getattr(m, name))
    return found


JOBS = _jobs()
NAMES = sorted(
    p.name[:-4] for p in resources.files("tempolake.plans").iterdir() if p.name.endswith(".sql") and p.name[:-4] in JOBS
)


@pytest.mark.parametrize("name", NAMES)
def test_small_scale(spark, small_dir, name):
    sql = resources.files("tempolake.plans").joinpath(f"{name}.sql").read_text()
    assert_same_rows(JOBS[name](spark, small_dir), small_dir, sql)


@pytest.mark.parametrize("name", NAMES)
def test_odd_rows(spark, odd_dir, name):
    sql = resources.files("tempolake.plans").joinpath(f"{name}.sql").read_text()
    assert_same_rows(JOBS[name](spark, odd_dir), odd_dir, sql)

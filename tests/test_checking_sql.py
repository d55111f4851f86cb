"""Every job with a checking statement returns exactly what the statement returns."""

import importlib

import pytest

from sparesight.plans.checking_sql import checked_jobs, checking_sql
from tests.compare import assert_same, data_dir, duck

JOB_MODULES = ("sparesight.plans.availability", "sparesight.plans.replenishment",
               "sparesight.plans.purchasing", "sparesight.plans.identifiers", "sparesight.streaming.jobs")


def job(name):
    for mod in JOB_MODULES:
        try:
            m = importlib.import_module(mod)
        except ModuleNotFoundError:
            continue
        if hasattr(m, name):
            return getattr(m, name)
    raise LookupError(name)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", checked_jobs())
def test_job_matches_statement(spark, name, scale):
    root = data_dir(scale)
    assert_same(job(name)(spark, root), duck(root), checking_sql(name))

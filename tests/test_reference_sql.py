"""Every job that has reference SQL returns exactly what the SQL returns."""

import importlib
import pkgutil

import pytest

import riskroll.plans as plans
from riskroll.plans.sql import available, reference_sql

from oracle import assert_same


def _job(name):
    for m in pkgutil.iter_modules(plans.__path__):
        if m.name == "sql":
            continue
        mod = importlib.import_module(f"riskroll.plans.{m.name}")
        if hasattr(mod, name):
            return getattr(mod, name)
    raise LookupError(name)


@pytest.mark.parametrize("name", available())
@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, name, which, root, odd_root):
    where = root if which == "sf0.01" else odd_root
    assert_same(_job(name)(spark, where), reference_sql(name), where)

"""Test that each analysis with a reference SQL query returns the same rows as that query."""

import importlib
import importlib.util

import pytest

from moodatlas.cli import PLAN_MODULES
from tests.support import assert_rows_equal, run_sql


def find_plans_with_sql():
    for module in PLAN_MODULES:
        if importlib.util.find_spec(f"{module.__name__}_sql"):
            for name, sql in vars(
                importlib.import_module(f"{module.__name__}_sql")
            ).items():
                plan = getattr(module, name.lower(), None)
                if (
                    name.isupper()
                    and getattr(plan, "__module__", None) == module.__name__
                ):
                    yield pytest.param(plan, sql, id=plan.__name__)


@pytest.mark.parametrize(("plan", "sql"), list(find_plans_with_sql()))
def test_plan_matches_reference_sql(spark, data_dir, plan, sql):
    assert_rows_equal(plan(spark, data_dir), run_sql(data_dir, sql))

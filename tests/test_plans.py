"""Physical plans: no Python in the hot path, filters pushed into scans, unread columns pruned."""

import inspect

import pytest

from tillroll.plans import queries

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")

NAMES = sorted(n for n, f in inspect.getmembers(queries, inspect.isfunction)
               if f.__module__ == queries.__name__ and not n.startswith("_"))


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", NAMES)
def test_no_python_udfs(spark, data_dir, name):
    plan = plan_text(getattr(queries, name)(spark, f"{data_dir}/sf0.001"))
    assert not any(node in plan for node in PYTHON_NODES)


def test_as_of_cut_off_reaches_the_scan(spark, data_dir):
    plan = plan_text(queries.stg_order_items(spark, f"{data_dir}/sf0.001"))
    assert "LessThanOrEqual(created_at,2026-09-17T23:59:59)" in plan


def test_personal_details_are_never_read(spark, data_dir):
    plan = plan_text(queries.stg_users(spark, f"{data_dir}/sf0.001"))
    scans = [line for line in plan.splitlines() if "FileScan" in line]
    assert scans and all("email" not in s and "first_name" not in s and "user_geom" not in s for s in scans)


def test_session_fact_reads_only_needed_columns(spark, data_dir):
    plan = plan_text(queries.fact_sessions(spark, f"{data_dir}/sf0.001"))
    scans = [line for line in plan.splitlines() if "FileScan" in line]
    assert scans and all("ip_address" not in s for s in scans)

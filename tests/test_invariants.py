"""Invariants of the cleaning job on the stored tables: what each cleaning step
guarantees, checked both on the dirty input (where the counts are non-zero) and after
cleaning (where they are zero)."""

import os

import pytest

from rowhouse.plans import store
from tests.conftest import data_root


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def data_dir(request):
    path = os.path.join(data_root(), request.param)
    if not os.path.isdir(path):
        pytest.skip(f"no {request.param} tables")
    return path


def report(spark, data_dir):
    return {(r["stage"], r["metric"], r["column_name"]): r["value"] for r in store.quality_report(spark, data_dir).collect()}


def test_cleaning_removes_what_it_claims(spark, data_dir):
    q = report(spark, data_dir)
    assert q[("raw", "emoji_rows", None)] > 0
    assert q[("cleaned", "emoji_rows", None)] == 0
    for col in ("Area", "Bedrooms", "Bathrooms"):
        assert q[("raw", "non_numeric", col)] > 0
        assert q[("cleaned", "non_numeric", col)] == 0
    for col in ("Area", "Bedrooms", "Bathrooms", "Legal_Status"):
        assert q[("typed", "nulls", col)] > 0
        assert q[("filled", "nulls", col)] == 0
    dropped = q[("typed", "rows", None)] - q[("final", "rows", None)]
    zero = store.zero_price_count(spark, data_dir).first()
    assert dropped == zero["n_zero"] + zero["n_null"]
    assert q[("final", "rows", None)] == store.clean_listings(spark, data_dir).count()


def test_legal_prefix_has_no_separator(spark, data_dir):
    values = store.distinct_values(spark, data_dir).collect()
    assert any(r["value"] and "/" in r["value"] for r in values if r["stage"] == "raw")
    assert not any(r["value"] and "/" in r["value"] for r in values if r["stage"] == "prefix")


def test_clean_plan_runs_in_the_jvm(spark, data_dir):
    plan = store.clean_listings(spark, data_dir)._jdf.queryExecution().executedPlan().toString()
    for node in ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "PythonUDF"):
        assert node not in plan

"""Plan checks: no row-at-a-time Python, no pairwise products, no unpartitioned windows on fact rows."""

from __future__ import annotations

import re

import pytest

from cardwatch.jobs import data, features
from tests.conftest import data_dir

JOBS = [
    (data, "labeled_transactions"), (data, "merchant_fraud_rate"), (data, "fraud_by_error_type"),
    (data, "cardholder_fraud_profile"), (data, "duplicate_transactions"), (data, "orphan_references"),
    (data, "monthly_fraud_trend"), (features, "time_since_last"), (features, "time_since_last_per_card"),
    (features, "sort_by_time"), (features, "amount_quantile"), (features, "amount_histogram"),
    (features, "amount_kde"), (features, "high_amount_flag"), (features, "encoding_dictionary"),
]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("module,name", JOBS, ids=[j[1] for j in JOBS])
def test_plan_shape(spark, module, name):
    plan = _plan(getattr(module, name)(spark, data_dir("sf0.001")))
    for bad in ("BatchEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in plan, f"{name} plans {bad}"
    for line in plan.splitlines():
        if "Window [" not in line:
            continue
        groups = re.findall(r"\], \[([^\[\]]*)\]", line)
        partitioned = len(groups) == 2
        if not partitioned:
            # Unpartitioned windows run only over summaries: per-bucket offset tables (ordered by
            # the bucket), per-class counts, or the rows kept by a top-k limit.
            assert "_bucket" in line or "transactions" in line or "fraud_rate" in line, line

"""Historical features, purchase points and column shifts against plain SQL and brute force."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from cardwatch.jobs import history as jobs
from cardwatch.operators.shift import distribution_shift
from tests.compare import assert_same_rows
from tests.conftest import data_dir

CASES = [
    ("historical_features", jobs.HISTORICAL_FEATURES_SQL, ["transaction_id"]),
    ("common_purchase_points", jobs.COMMON_PURCHASE_POINTS_SQL, ["merchant_id"]),
    ("unlabeled_shift", jobs.UNLABELED_SHIFT_SQL, ["column_name"]),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,sql,key", CASES, ids=[c[0] for c in CASES])
def test_job_matches_sql(spark, duck_small, duck_odd, scale, name, sql, key):
    duck = duck_small if scale == "sf0.01" else duck_odd
    actual = getattr(jobs, name)(spark, data_dir(scale)).toPandas()
    assert_same_rows(actual, duck.sql(sql).df(), key=key, rel=1e-9, abs_=1e-7)


def test_shift_with_nulls_and_an_empty_side(spark):
    schema = "a string, b int"
    old = spark.createDataFrame([("x", 1), ("x", 1), (None, 1), ("y", 1)], schema)
    new = spark.createDataFrame([("x", None), (None, 2), ("Y", 2), ("Y", 2)], schema)
    found = {r.column_name: tuple(r)[1:] for r in distribution_shift(old, new, ["a", "b"]).collect()}
    assert found == {"a": (3, 3, 1, 2, 0.5), "b": (1, 2, 2, 4, 1.0)}
    found = {r.column_name: tuple(r)[1:] for r in distribution_shift(old.limit(0), new, ["a", "b"]).collect()}
    assert found == {"a": (0, 3, 3, 4, None), "b": (0, 2, 2, 4, None)}
    assert distribution_shift(old.limit(0), new.limit(0), ["a"]).collect()[0].shift is None

"""Encoding, cleaning, feature and distribution jobs against their plain-SQL statements."""

from __future__ import annotations

import pytest

from cardwatch.jobs import features
from tests.compare import assert_same_rows
from tests.conftest import data_dir

CASES = [
    ("encoding_dictionary", features.ENCODING_DICTIONARY_SQL, ["column_name", "value"]),
    ("card_encoding_dictionary", features.CARD_ENCODING_DICTIONARY_SQL, ["column_name", "value"]),
    ("encoding_mapping", features.ENCODING_MAPPING_SQL, ["transaction_id"]),
    ("clean_transactions", features.CLEAN_TRANSACTIONS_SQL, ["transaction_id"]),
    ("clean_users", features.CLEAN_USERS_SQL, ["id"]),
    ("clean_cards", features.CLEAN_CARDS_SQL, ["id"]),
    ("feature_table", features.FEATURE_TABLE_SQL, ["transaction_id"]),
    ("table_profile", features.TABLE_PROFILE_SQL, ["column_name"]),
    ("correlation_matrix", features.CORRELATION_MATRIX_SQL, ["column_a", "column_b"]),
    ("amount_quantile", features.AMOUNT_QUANTILE_SQL, None),
    ("high_amount_flag", features.HIGH_AMOUNT_FLAG_SQL, ["transaction_id"]),
    ("amount_histogram", features.AMOUNT_HISTOGRAM_SQL, ["bin"]),
    ("amount_kde", features.AMOUNT_KDE_SQL, ["point"]),
    ("time_since_last", features.TIME_SINCE_LAST_SQL, ["transaction_id"]),
    ("time_since_last_per_card", features.TIME_SINCE_LAST_PER_CARD_SQL, ["transaction_id"]),
    ("sort_by_time", features.SORT_BY_TIME_SQL, ["transaction_id"]),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,sql,key", CASES, ids=[c[0] for c in CASES])
def test_job_matches_sql(spark, duck_small, duck_odd, scale, name, sql, key):
    duck = duck_small if scale == "sf0.01" else duck_odd
    actual = getattr(features, name)(spark, data_dir(scale)).toPandas()
    expected = duck.sql(sql).df()
    assert_same_rows(actual, expected, key=key, rel=1e-7, abs_=1e-9)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_approx_quantile_within_rank_error(spark, duck_small, duck_odd, scale):
    duck = duck_small if scale == "sf0.01" else duck_odd
    row = features.approx_amount_quantile(spark, data_dir(scale)).collect()[0]
    values = sorted(v for (v,) in duck.sql(features.INGEST_VALID_AMOUNTS_SQL).fetchall())
    n = len(values)
    assert row["transactions"] == n
    target = 0.95 * (n - 1)
    positions = [i for i, v in enumerate(values) if v == row["p95"]]
    assert positions and min(abs(i - target) for i in positions) <= 0.001 * n

"""Ingest, labeling, audit and summary jobs against their plain-SQL statements."""

from __future__ import annotations

import pytest

from cardwatch.jobs import data
from tests.compare import assert_same_rows
from tests.conftest import data_dir

CASES = [
    ("ingest_transactions", data.INGEST_TRANSACTIONS_SQL, ["id"]),
    ("ingest_fraud_labels", data.INGEST_FRAUD_LABELS_SQL, ["transaction_id"]),
    ("ingest_cardholders", data.INGEST_CARDHOLDERS_SQL, ["id"]),
    ("ingest_cards", data.INGEST_CARDS_SQL, ["id"]),
    ("ingest_mcc_codes", data.INGEST_MCC_CODES_SQL, ["mcc"]),
    ("labeled_transactions", data.LABELED_TRANSACTIONS_SQL, ["transaction_id"]),
    ("unlabeled_transactions", data.UNLABELED_TRANSACTIONS_SQL, ["transaction_id"]),
    ("transaction_time_parts", data.TRANSACTION_TIME_PARTS_SQL, ["transaction_id"]),
    ("duplicate_transactions", data.DUPLICATE_TRANSACTIONS_SQL, ["id"]),
    ("label_value_audit", data.LABEL_VALUE_AUDIT_SQL, ["raw_label"]),
    ("orphan_labels", data.ORPHAN_LABELS_SQL, ["transaction_id"]),
    ("orphan_references", data.ORPHAN_REFERENCES_SQL, ["transaction_id"]),
    ("card_owner_mismatch", data.CARD_OWNER_MISMATCH_SQL, ["transaction_id"]),
    ("class_counts", data.CLASS_COUNTS_SQL, ["fraud_label"]),
    ("hourly_class_counts", data.HOURLY_CLASS_COUNTS_SQL, ["hour", "fraud_label"]),
    ("merchant_fraud_rate", data.MERCHANT_FRAUD_RATE_SQL, ["merchant_id"]),
    ("merchant_risk_ranking", data.MERCHANT_RISK_RANKING_SQL, ["rank"]),
    ("card_activity", data.CARD_ACTIVITY_SQL, ["card_id"]),
    ("cardholder_fraud_profile", data.CARDHOLDER_FRAUD_PROFILE_SQL, ["client_id"]),
    ("fraud_by_channel", data.FRAUD_BY_CHANNEL_SQL, ["use_chip"]),
    ("fraud_by_error_type", data.FRAUD_BY_ERROR_TYPE_SQL, ["error"]),
    ("fraud_by_mcc_category", data.FRAUD_BY_MCC_CATEGORY_SQL, ["mcc"]),
    ("fraud_by_state", data.FRAUD_BY_STATE_SQL, ["merchant_state"]),
    ("monthly_fraud_trend", data.MONTHLY_FRAUD_TREND_SQL, ["month"]),
    ("amount_by_class", data.AMOUNT_BY_CLASS_SQL, ["fraud_label"]),
    ("balanced_class_weights", data.BALANCED_CLASS_WEIGHTS_SQL, ["fraud_label"]),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,sql,key", CASES, ids=[c[0] for c in CASES])
def test_job_matches_sql(spark, duck_small, duck_odd, scale, name, sql, key):
    duck = duck_small if scale == "sf0.01" else duck_odd
    actual = getattr(data, name)(spark, data_dir(scale)).toPandas()
    expected = duck.sql(sql).df()
    assert_same_rows(actual, expected, key=key, rel=1e-9, abs_=1e-7)

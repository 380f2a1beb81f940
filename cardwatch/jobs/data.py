"""Jobs over the raw exports: ingest, labeling, audits and fraud summaries.

Each job takes ``(spark, data_dir)`` and returns a DataFrame.  Ingest jobs also
write the typed table and the quarantine below the session's checkpoint root
and return the written table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardwatch.functions.parsing import time_parts
from cardwatch.jobs import common
from cardwatch.jobs.common import (
    LABELED_CTE, LABELS_CTE, VALID_CARDHOLDERS_CTE, VALID_CARDS_CTE, VALID_TRANSACTIONS_CTE,
)
from cardwatch.operators.stats import high_amount_flag as flag_high_amounts
from cardwatch.plans import audits, reports
from cardwatch.plans.labeling import unlabeled_transactions as unlabeled_plan
from cardwatch.session import scratch_path
from cardwatch.sources import ingest


def _ingest_job(spark: SparkSession, data_dir: str, name: str, fn) -> DataFrame:
    result = ingest.write_ingested(fn(common.raw(spark, data_dir, name)),
                                   scratch_path(spark, "ingest", name))
    return result.valid


def ingest_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed, validated, de-duplicated transactions; bad rows quarantined and written."""
    return _ingest_job(spark, data_dir, "card_txns", ingest.ingest_transactions)


def ingest_fraud_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coded labels keyed by integer transaction id; non-integer ids quarantined."""
    return _ingest_job(spark, data_dir, "fraud_labels", ingest.ingest_fraud_labels)


def ingest_cardholders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cardholders with money as numbers; unreadable money quarantined."""
    return _ingest_job(spark, data_dir, "cardholders", ingest.ingest_cardholders)


def ingest_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cards with typed limit and month/year dates; unreadable rows quarantined."""
    return _ingest_job(spark, data_dir, "cards", ingest.ingest_cards)


def ingest_mcc_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merchant category code to description lookup."""
    return _ingest_job(spark, data_dir, "mcc_codes", ingest.ingest_mcc_codes)


INGEST_TRANSACTIONS_SQL = "WITH" + VALID_TRANSACTIONS_CTE + "\nSELECT * FROM valid_txns"
INGEST_FRAUD_LABELS_SQL = "WITH" + LABELS_CTE + "\nSELECT * FROM labels"
INGEST_CARDHOLDERS_SQL = "WITH" + VALID_CARDHOLDERS_CTE + "\nSELECT * FROM valid_cardholders"
INGEST_CARDS_SQL = "WITH" + VALID_CARDS_CTE + "\nSELECT * FROM valid_cards"
INGEST_MCC_CODES_SQL = r"""
SELECT DISTINCT CAST(code AS BIGINT) AS mcc, description FROM mcc_codes
WHERE regexp_full_match(code, '[+-]?[0-9]+') AND TRY_CAST(code AS BIGINT) IS NOT NULL
"""


def labeled_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid transactions that carry a label, with the label coded 1, 0 or -1."""
    return common.labeled(spark, data_dir)


LABELED_TRANSACTIONS_SQL = "WITH" + LABELED_CTE + "\nSELECT * FROM labeled"


def unlabeled_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid transactions without a usable label: the rows a trained model scores."""
    return unlabeled_plan(common.valid_transactions(spark, data_dir), common.valid_labels(spark, data_dir))


UNLABELED_TRANSACTIONS_SQL = "WITH" + VALID_TRANSACTIONS_CTE + "," + LABELS_CTE + r"""
SELECT id AS transaction_id, date, client_id, card_id, amount, use_chip, merchant_id,
       merchant_city, merchant_state, zip, mcc, errors
FROM valid_txns WHERE id NOT IN (SELECT transaction_id FROM labels)
"""


def transaction_time_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calendar parts of each valid transaction's local time."""
    txns = common.valid_transactions(spark, data_dir)
    return txns.select(F.col("id").alias("transaction_id"), *time_parts("date"))


TRANSACTION_TIME_PARTS_SQL = "WITH" + VALID_TRANSACTIONS_CTE + r"""
SELECT id AS transaction_id, CAST(year(date) AS INT) AS year, CAST(month(date) AS INT) AS month,
       CAST(day(date) AS INT) AS day, CAST(hour(date) AS INT) AS hour,
       CAST(minute(date) AS INT) AS minute, CAST(second(date) AS INT) AS second
FROM valid_txns
"""


def duplicate_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transaction ids delivered more than once, with copies and whether all copies agree."""
    return audits.duplicate_transactions(common.raw(spark, data_dir, "card_txns"))


DUPLICATE_TRANSACTIONS_SQL = r"""
WITH versions AS (SELECT id, count(*) AS n FROM card_txns GROUP BY ALL)
SELECT id, CAST(sum(n) AS BIGINT) AS copies, count(*) = 1 AS identical
FROM versions GROUP BY id HAVING sum(n) > 1
"""


def label_value_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per raw label text with the code each text receives."""
    return audits.label_value_audit(common.raw(spark, data_dir, "fraud_labels"))


LABEL_VALUE_AUDIT_SQL = r"""
SELECT fraud_label AS raw_label,
       CASE WHEN fraud_label IS NULL THEN NULL WHEN fraud_label = 'Yes' THEN 1
            WHEN fraud_label = 'No' THEN 0 ELSE -1 END AS code,
       count(*) AS label_rows
FROM (SELECT DISTINCT transaction_id, fraud_label FROM fraud_labels)
GROUP BY fraud_label
"""


def orphan_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labels naming no delivered transaction; the label join drops them silently."""
    return audits.orphan_labels(common.valid_labels(spark, data_dir), common.raw(spark, data_dir, "card_txns"))


ORPHAN_LABELS_SQL = "WITH" + LABELS_CTE + r"""
SELECT transaction_id, fraud_label, raw_label FROM labels
WHERE transaction_id NOT IN (SELECT id FROM card_txns)
"""


def orphan_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid transactions whose cardholder or card is unknown."""
    return audits.orphan_references(common.valid_transactions(spark, data_dir),
                                    common.raw(spark, data_dir, "cardholders"),
                                    common.raw(spark, data_dir, "cards"))


ORPHAN_REFERENCES_SQL = "WITH" + VALID_TRANSACTIONS_CTE + r"""
SELECT id AS transaction_id, client_id, card_id,
       client_id NOT IN (SELECT id FROM cardholders WHERE id IS NOT NULL) AS missing_client,
       card_id NOT IN (SELECT id FROM cards WHERE id IS NOT NULL) AS missing_card
FROM valid_txns
WHERE client_id NOT IN (SELECT id FROM cardholders WHERE id IS NOT NULL)
   OR card_id NOT IN (SELECT id FROM cards WHERE id IS NOT NULL)
"""


def card_owner_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid transactions made with a known card recorded for another client."""
    return audits.card_owner_mismatch(common.valid_transactions(spark, data_dir),
                                      common.valid_cards(spark, data_dir))


CARD_OWNER_MISMATCH_SQL = "WITH" + VALID_TRANSACTIONS_CTE + r"""
SELECT t.id AS transaction_id, t.card_id, t.client_id, c.client_id AS owner_id
FROM valid_txns t JOIN cards c ON t.card_id = c.id
WHERE t.client_id IS DISTINCT FROM c.client_id
"""


def class_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labeled rows per label value and their share: how rare fraud is."""
    return reports.class_counts(common.labeled(spark, data_dir))


CLASS_COUNTS_SQL = "WITH" + LABELED_CTE + r"""
SELECT fraud_label, count(*) AS transactions, count(*) / sum(count(*)) OVER () AS share
FROM labeled GROUP BY fraud_label
"""


def hourly_class_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labeled rows per hour of day and label value."""
    return reports.hourly_class_counts(common.labeled(spark, data_dir))


HOURLY_CLASS_COUNTS_SQL = "WITH" + LABELED_CTE + r"""
SELECT CAST(hour(date) AS INT) AS hour, fraud_label, count(*) AS transactions
FROM labeled GROUP BY ALL
"""


def merchant_fraud_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which merchants have the highest fraud rate?  Mean label per merchant."""
    return reports.merchant_fraud_rate(common.labeled(spark, data_dir))


MERCHANT_FRAUD_RATE_SQL = "WITH" + LABELED_CTE + r"""
SELECT merchant_id, count(*) AS labeled,
       CAST(count(*) FILTER (WHERE fraud_label = 1) AS BIGINT) AS frauds,
       avg(fraud_label) AS fraud_rate
FROM labeled GROUP BY merchant_id
"""


def merchant_risk_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twenty merchants with the highest fraud rate, ranked."""
    return reports.merchant_risk_ranking(reports.merchant_fraud_rate(common.labeled(spark, data_dir)))


MERCHANT_RISK_RANKING_SQL = "WITH" + LABELED_CTE + r""",
rates AS (
  SELECT merchant_id, count(*) AS labeled,
         CAST(count(*) FILTER (WHERE fraud_label = 1) AS BIGINT) AS frauds,
         avg(fraud_label) AS fraud_rate
  FROM labeled GROUP BY merchant_id
)
SELECT CAST(row_number() OVER (ORDER BY fraud_rate DESC, labeled DESC, merchant_id) AS INT) AS rank,
       merchant_id, labeled, frauds, fraud_rate
FROM rates ORDER BY rank LIMIT 20
"""


def card_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-card spend statistics and fraud count over labeled transactions."""
    return reports.card_activity(common.labeled(spark, data_dir))


CARD_ACTIVITY_SQL = "WITH" + LABELED_CTE + r"""
SELECT card_id, count(*) AS transactions, avg(amount) AS mean_transaction,
       stddev_samp(amount) AS std_transaction, max(amount) AS max_transaction,
       CAST(sum(fraud_label) AS BIGINT) AS fraud_count
FROM labeled GROUP BY card_id
"""


def cardholder_fraud_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-cardholder frauds, mean spend and cards used, flagged when the holder is known."""
    return reports.cardholder_fraud_profile(common.labeled(spark, data_dir),
                                            common.valid_cardholders(spark, data_dir))


CARDHOLDER_FRAUD_PROFILE_SQL = "WITH" + LABELED_CTE + "," + VALID_CARDHOLDERS_CTE + r"""
SELECT client_id, client_id IN (SELECT id FROM valid_cardholders) AS known,
       count(*) AS transactions, count(DISTINCT card_id) AS cards, avg(amount) AS mean_transaction,
       CAST(count(*) FILTER (WHERE fraud_label = 1) AS BIGINT) AS fraud_count
FROM labeled GROUP BY client_id
"""


def fraud_by_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fraud rate and spend per payment channel."""
    return reports.fraud_by_channel(common.labeled(spark, data_dir))


FRAUD_BY_CHANNEL_SQL = "WITH" + LABELED_CTE + r"""
SELECT use_chip, count(*) AS labeled,
       CAST(count(*) FILTER (WHERE fraud_label = 1) AS BIGINT) AS frauds,
       count(*) FILTER (WHERE fraud_label = 1) / count(*) AS fraud_rate,
       avg(amount) AS mean_amount,
       CAST(count(*) FILTER (WHERE amount < 0) AS BIGINT) AS refunds
FROM labeled WHERE fraud_label IN (0, 1) GROUP BY use_chip
"""


def fraud_by_error_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fraud rate per reported error name, a transaction counted once per distinct name."""
    return reports.fraud_by_error_type(common.labeled(spark, data_dir))


FRAUD_BY_ERROR_TYPE_SQL = "WITH" + LABELED_CTE + r""",
rows AS (SELECT transaction_id, fraud_label, errors FROM labeled WHERE fraud_label IN (0, 1)),
names AS (
  SELECT DISTINCT transaction_id, fraud_label, trim(unnest(string_split(errors, ','))) AS error
  FROM rows WHERE errors IS NOT NULL
),
named AS (SELECT * FROM names WHERE error <> ''),
unnamed AS (
  SELECT transaction_id, fraud_label, NULL AS error FROM rows r
  WHERE NOT EXISTS (SELECT 1 FROM named n WHERE n.transaction_id = r.transaction_id)
)
SELECT error, count(*) AS labeled,
       CAST(count(*) FILTER (WHERE fraud_label = 1) AS BIGINT) AS frauds,
       count(*) FILTER (WHERE fraud_label = 1) / count(*) AS fraud_rate
FROM (SELECT * FROM named UNION ALL SELECT * FROM unnamed) GROUP BY error
"""


def fraud_by_mcc_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fraud rate and spend per merchant category with its description."""
    return reports.fraud_by_mcc_category(common.labeled(spark, data_dir), common.valid_mcc_codes(spark, data_dir))


FRAUD_BY_MCC_CATEGORY_SQL = "WITH" + LABELED_CTE + r"""
SELECT l.mcc, m.description, count(*) AS labeled,
       CAST(count(*) FILTER (WHERE fraud_label = 1) AS BIGINT) AS frauds,
       count(*) FILTER (WHERE fraud_label = 1) / count(*) AS fraud_rate,
       sum(amount) AS amount
FROM labeled l LEFT JOIN (SELECT DISTINCT CAST(code AS BIGINT) AS mcc, description FROM mcc_codes
                          WHERE TRY_CAST(code AS BIGINT) IS NOT NULL) m ON l.mcc = m.mcc
WHERE fraud_label IN (0, 1) GROUP BY l.mcc, m.description
"""


def fraud_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fraud rate and spend per merchant state or country; online merchants grouped as NULL."""
    return reports.fraud_by_state(common.labeled(spark, data_dir))


FRAUD_BY_STATE_SQL = "WITH" + LABELED_CTE + r"""
SELECT merchant_state, count(DISTINCT merchant_id) AS merchants, count(*) AS labeled,
       CAST(count(*) FILTER (WHERE fraud_label = 1) AS BIGINT) AS frauds,
       count(*) FILTER (WHERE fraud_label = 1) / count(*) AS fraud_rate,
       sum(amount) AS amount
FROM labeled WHERE fraud_label IN (0, 1) GROUP BY merchant_state
"""


def monthly_fraud_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly volume, spend, label coverage and fraud rate over the whole history."""
    return reports.monthly_fraud_trend(common.valid_transactions(spark, data_dir), common.labeled(spark, data_dir))


MONTHLY_FRAUD_TREND_SQL = "WITH" + LABELED_CTE + r""",
volume AS (SELECT CAST(date_trunc('month', date) AS DATE) AS month, count(*) AS transactions,
                  sum(amount) AS amount FROM valid_txns GROUP BY 1),
lab AS (SELECT CAST(date_trunc('month', date) AS DATE) AS month, count(*) AS labeled,
               count(*) FILTER (WHERE fraud_label = 1) AS frauds
        FROM labeled WHERE fraud_label IN (0, 1) GROUP BY 1)
SELECT v.month, v.transactions, v.amount, coalesce(l.labeled, 0) AS labeled,
       CAST(coalesce(l.frauds, 0) AS BIGINT) AS frauds,
       CASE WHEN coalesce(l.labeled, 0) = 0 THEN NULL ELSE l.frauds / l.labeled END AS fraud_rate
FROM volume v LEFT JOIN lab l USING (month)
"""


def amount_by_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Amount summary per label value, with refunds and the high-amount share."""
    return reports.amount_by_class(flag_high_amounts(common.labeled(spark, data_dir)))


AMOUNT_BY_CLASS_SQL = "WITH" + LABELED_CTE + r""",
p95 AS (SELECT quantile_cont(amount, 0.95) AS p95 FROM labeled)
SELECT fraud_label, count(*) AS transactions, avg(amount) AS mean_amount,
       stddev_samp(amount) AS std_amount, min(amount) AS min_amount, max(amount) AS max_amount,
       CAST(count(*) FILTER (WHERE amount < 0) AS BIGINT) AS refunds,
       avg(CASE WHEN amount > (SELECT p95 FROM p95) THEN 1.0 ELSE 0.0 END) AS high_share
FROM labeled GROUP BY fraud_label
"""


def balanced_class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-class weight n / (classes * n_class) over labeled transactions."""
    return reports.balanced_class_weights(common.labeled(spark, data_dir))


BALANCED_CLASS_WEIGHTS_SQL = "WITH" + LABELED_CTE + r"""
SELECT fraud_label, count(*) AS transactions,
       sum(count(*)) OVER () / (count(*) OVER () * count(*)) AS weight
FROM labeled GROUP BY fraud_label
"""

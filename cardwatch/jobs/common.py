"""Loading helpers shared by the jobs, and SQL fragments for plain-SQL statements of the jobs.

Each job takes the folder that holds the five raw tables (``card_txns``,
``fraud_labels``, ``cardholders``, ``cards``, ``mcc_codes``) and returns a
DataFrame.  The helpers below build the common lazy inputs; Catalyst prunes
the columns a job does not use down to the parquet scan.

The ``*_SQL`` constants are plain-SQL statements of what the jobs compute,
written for DuckDB over views named after the raw tables.  The tests run them
next to the Spark jobs and compare the results row by row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cardwatch.operators.joins import parts_for
from cardwatch.plans.labeling import labeled_transactions
from cardwatch.sources.ingest import (
    ingest_cardholders, ingest_cards, ingest_fraud_labels, ingest_mcc_codes,
    ingest_transactions,
)
from cardwatch.sources.tables import read_table


def raw(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_table(spark, data_dir, name)


def valid_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    txns = raw(spark, data_dir, "card_txns")
    return ingest_transactions(txns, parts_for(txns.count(), txns)).valid


def valid_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingest_fraud_labels(raw(spark, data_dir, "fraud_labels")).valid


def valid_cardholders(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingest_cardholders(raw(spark, data_dir, "cardholders")).valid


def valid_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingest_cards(raw(spark, data_dir, "cards")).valid


def valid_mcc_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingest_mcc_codes(raw(spark, data_dir, "mcc_codes")).valid


def labeled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labeled transactions. Both tables are dealt out by id alike, so the join needs no further shuffle."""
    txns, labels = raw(spark, data_dir, "card_txns"), raw(spark, data_dir, "fraud_labels")
    parts = parts_for(max(txns.count(), labels.count()), txns)
    return labeled_transactions(ingest_transactions(txns, parts).valid, ingest_fraud_labels(labels, parts).valid)


# --- plain-SQL fragments (DuckDB dialect) ----------------------------------

# Distinct valid transactions: money and time parse, exact copies once.
VALID_TRANSACTIONS_CTE = r"""
valid_txns AS (
  SELECT DISTINCT id,
         CAST(try_strptime(date, '%Y-%m-%d %H:%M:%S') AS TIMESTAMP) AS date,
         client_id, card_id,
         CAST(replace(replace(amount, '$', ''), ',', '') AS DOUBLE) AS amount,
         use_chip, merchant_id, merchant_city, merchant_state, zip, mcc, errors
  FROM card_txns
  WHERE regexp_full_match(replace(replace(amount, '$', ''), ',', ''),
                          '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)')
    AND regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
    AND try_strptime(date, '%Y-%m-%d %H:%M:%S') IS NOT NULL
)"""

# Labels with a text, keyed by integer transaction id, coded 1 / 0 / -1.
LABELS_CTE = r"""
labels AS (
  SELECT DISTINCT CAST(transaction_id AS BIGINT) AS transaction_id,
         CASE WHEN fraud_label = 'Yes' THEN 1 WHEN fraud_label = 'No' THEN 0 ELSE -1 END
           AS fraud_label,
         fraud_label AS raw_label
  FROM fraud_labels
  WHERE fraud_label IS NOT NULL
    AND regexp_full_match(transaction_id, '[+-]?[0-9]+')
    AND TRY_CAST(transaction_id AS BIGINT) IS NOT NULL
)"""

LABELED_CTE = VALID_TRANSACTIONS_CTE + "," + LABELS_CTE + r""",
labeled AS (
  SELECT t.id AS transaction_id, t.date, t.client_id, t.card_id, t.amount, t.use_chip,
         t.merchant_id, t.merchant_city, t.merchant_state, t.zip, t.mcc, t.errors,
         l.fraud_label
  FROM valid_txns t JOIN labels l ON t.id = l.transaction_id
)"""

# The 95th percentile of labeled amounts, linearly interpolated.
P95_CTE = r""",
p95 AS (SELECT quantile_cont(amount, 0.95) AS p95 FROM labeled)"""

_MONEY_OK = "'[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)'"

# Distinct valid cardholders with money as numbers.
VALID_CARDHOLDERS_CTE = r"""
valid_cardholders AS (
  SELECT DISTINCT id, current_age, birth_year, birth_month, gender, address,
         CAST(replace(replace(per_capita_income, '$', ''), ',', '') AS DOUBLE) AS per_capita_income,
         CAST(replace(replace(yearly_income, '$', ''), ',', '') AS DOUBLE) AS yearly_income,
         CAST(replace(replace(total_debt, '$', ''), ',', '') AS DOUBLE) AS total_debt
  FROM cardholders
  WHERE regexp_full_match(replace(replace(per_capita_income, '$', ''), ',', ''), MONEY_OK)
    AND regexp_full_match(replace(replace(yearly_income, '$', ''), ',', ''), MONEY_OK)
    AND (total_debt IS NULL OR regexp_full_match(replace(replace(total_debt, '$', ''), ',', ''), MONEY_OK))
)""".replace("MONEY_OK", _MONEY_OK)

# Distinct valid cards with typed limit and month/year dates.
VALID_CARDS_CTE = r"""
parsed_cards AS (
  SELECT *,
    CASE WHEN regexp_full_match(expires, '[0-9]{1,2}/[0-9]{4}')
          AND CAST(split_part(expires, '/', 1) AS INT) BETWEEN 1 AND 12
         THEN make_date(CAST(split_part(expires, '/', 2) AS INT), CAST(split_part(expires, '/', 1) AS INT), 1)
    END AS expires_d,
    CASE WHEN regexp_full_match(acct_open_date, '[0-9]{1,2}/[0-9]{4}')
          AND CAST(split_part(acct_open_date, '/', 1) AS INT) BETWEEN 1 AND 12
         THEN make_date(CAST(split_part(acct_open_date, '/', 2) AS INT),
                        CAST(split_part(acct_open_date, '/', 1) AS INT), 1)
    END AS opened_d
  FROM cards
),
valid_cards AS (
  SELECT DISTINCT id, client_id, card_brand, card_type, card_number, expires_d AS expires, cvv, has_chip,
         CAST(replace(replace(credit_limit, '$', ''), ',', '') AS DOUBLE) AS credit_limit,
         opened_d AS acct_open_date, card_on_dark_web
  FROM parsed_cards
  WHERE expires_d IS NOT NULL AND opened_d IS NOT NULL
    AND regexp_full_match(replace(replace(credit_limit, '$', ''), ',', ''), MONEY_OK)
)""".replace("MONEY_OK", _MONEY_OK)

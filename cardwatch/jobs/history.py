"""Jobs on what was known when: historical features, common purchase points, unlabeled rows' shift."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cardwatch.jobs import common
from cardwatch.jobs.common import LABELED_CTE
from cardwatch.operators.joins import write_and_read
from cardwatch.operators.shift import distribution_shift
from cardwatch.plans import history
from cardwatch.plans.cleaning import TRANSACTION_ENCODED
from cardwatch.plans.labeling import binary_rows, labeled_transactions, unlabeled_transactions
from cardwatch.session import scratch_path


def historical_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merchant and cardholder risk features as known when each labeled transaction happened."""
    rows = binary_rows(common.labeled(spark, data_dir)).select(
        "transaction_id", "fraud_label", "date", "merchant_id", "client_id", "amount")
    rows = write_and_read(rows, scratch_path(spark, "history", "labeled"))
    return write_and_read(history.historical_features(rows), scratch_path(spark, "history", "features"))


_EARLIER = "ORDER BY date RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING"
HISTORICAL_FEATURES_SQL = "WITH" + LABELED_CTE + f"""
SELECT transaction_id, fraud_label, count(*) OVER merchant AS merchant_labeled,
       coalesce(avg(fraud_label) OVER merchant, 0.0) AS merchant_fraud_rate,
       count(*) OVER client AS client_labeled,
       CAST(coalesce(sum(fraud_label) OVER client, 0) AS BIGINT) AS fraud_count,
       avg(amount) OVER client AS mean_transaction
FROM labeled WHERE fraud_label IN (0, 1)
WINDOW merchant AS (PARTITION BY merchant_id {_EARLIER}), client AS (PARTITION BY client_id {_EARLIER})
"""


def common_purchase_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merchants where cards had shopped in the 30 days before their first fraud."""
    return history.common_purchase_points(common.valid_transactions(spark, data_dir), common.valid_labels(spark, data_dir))


COMMON_PURCHASE_POINTS_SQL = "WITH" + LABELED_CTE + """,
first_fraud AS (SELECT card_id, min(date) AS at FROM labeled WHERE fraud_label = 1 GROUP BY card_id),
exposed AS (SELECT t.merchant_id, count(DISTINCT t.card_id) AS exposed_cards
            FROM valid_txns t JOIN first_fraud f ON t.card_id = f.card_id
                 AND t.date < f.at AND t.date >= f.at - INTERVAL 720 HOUR
            GROUP BY t.merchant_id)
SELECT merchant_id, exposed_cards, count(DISTINCT card_id) AS cards, exposed_cards / count(DISTINCT card_id) AS exposed_share
FROM valid_txns JOIN exposed USING (merchant_id) GROUP BY merchant_id, exposed_cards
"""


def unlabeled_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    """How unlabeled transactions differ from labeled ones in each encoded column."""
    transactions, labels = common.valid_transactions(spark, data_dir), common.valid_labels(spark, data_dir)
    found = distribution_shift(labeled_transactions(transactions, labels), unlabeled_transactions(transactions, labels),
                               TRANSACTION_ENCODED)
    return found.withColumnsRenamed({"old_values": "labeled_values", "new_values": "unlabeled_values"})


UNLABELED_SHIFT_SQL = "WITH" + LABELED_CTE + """,
sides AS (SELECT *, 1.0 / count(*) OVER (PARTITION BY is_new) AS share
          FROM (SELECT t.*, l.transaction_id IS NULL AS is_new FROM valid_txns t LEFT JOIN labels l ON t.id = l.transaction_id)),
shares AS (""" + " UNION ALL ".join(f"""
  SELECT '{c}' AS column_name, CAST({c} AS VARCHAR) AS value, coalesce(sum(share) FILTER (WHERE NOT is_new), 0) AS old,
         coalesce(sum(share) FILTER (WHERE is_new), 0) AS new, count(*) AS n
  FROM sides GROUP BY {c}""" for c in TRANSACTION_ENCODED) + """)
SELECT column_name, count(*) FILTER (WHERE old > 0) AS labeled_values, count(*) FILTER (WHERE new > 0) AS unlabeled_values,
       count(*) FILTER (WHERE old = 0) AS unseen_values, CAST(coalesce(sum(n) FILTER (WHERE old = 0), 0) AS BIGINT) AS unseen_rows,
       sum(abs(old - new)) / 2 AS shift
FROM shares GROUP BY column_name
"""

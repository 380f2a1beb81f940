"""Attach fraud labels to transactions.

Both inputs are large.  The planner broadcasts the label table while its
stored size is under the broadcast threshold and otherwise plans a
sort-merge join on the transaction id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TRANSACTION_COLUMNS = ["date", "client_id", "card_id", "amount", "use_chip", "merchant_id",
                       "merchant_city", "merchant_state", "zip", "mcc", "errors"]


def labeled_transactions(transactions: DataFrame, labels: DataFrame) -> DataFrame:
    """Transactions that carry a label, with the label coded 1, 0 or -1.

    ``transactions`` is the typed table of ingest (unique ``id``), ``labels``
    the ingested label table (unique ``transaction_id``).  Labels naming no
    transaction add no row.
    """
    return (transactions.join(labels, transactions["id"] == labels["transaction_id"], "inner")
            .select(transactions["id"].alias("transaction_id"),
                    *[transactions[c] for c in TRANSACTION_COLUMNS],
                    labels["fraud_label"]))


def unlabeled_transactions(transactions: DataFrame, labels: DataFrame) -> DataFrame:
    """Valid transactions with no usable (non-NULL) label, the set a model scores."""
    return (transactions.join(labels, transactions["id"] == labels["transaction_id"], "left_anti")
            .select(F.col("id").alias("transaction_id"), *TRANSACTION_COLUMNS))


def binary_rows(labeled: DataFrame) -> DataFrame:
    """Labeled rows whose label is 0 or 1; rows coded -1 are left out."""
    return labeled.where(F.col("fraud_label").isin(0, 1))

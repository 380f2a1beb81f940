"""Model-ready cleaning of transactions, cardholders and cards.

Dictionaries are fitted on the rows each column's codes must describe:
transaction columns on labeled transactions, card columns on all cards and
gender on all cardholders.  They are passed in, so a caller can fit them once,
store them, and encode later (unlabeled or streamed) rows with the same codes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardwatch.functions.parsing import time_parts
from cardwatch.operators.encoding import apply_dictionaries

TRANSACTION_ENCODED = ["errors", "mcc", "zip", "merchant_state", "merchant_city", "merchant_id", "use_chip"]
CARD_ENCODED = ["card_number", "card_brand", "card_type", "cvv", "has_chip", "card_on_dark_web"]
USER_ENCODED = ["gender"]


def clean_transactions(labeled: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Encode the seven categorical columns, drop them and split the date into parts."""
    encoded = apply_dictionaries(labeled, dictionary, TRANSACTION_ENCODED)
    return encoded.select("transaction_id", "date", "client_id", "card_id", "amount", "fraud_label",
                          *[f"{c}_encoded" for c in TRANSACTION_ENCODED], *time_parts("date"))


def encoding_mapping(labeled: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Each labeled transaction's encoded values next to their codes, for auditing."""
    audited = ["use_chip", "merchant_id", "merchant_city", "merchant_state", "zip", "mcc", "errors"]
    encoded = apply_dictionaries(labeled, dictionary, audited)
    pairs = [col for c in audited for col in (c, f"{c}_encoded")]
    return encoded.select("transaction_id", *pairs)


def clean_users(cardholders: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Cardholders with money as numbers and gender encoded; unused columns dropped."""
    encoded = apply_dictionaries(cardholders, dictionary, USER_ENCODED)
    return encoded.select("id", "current_age", "per_capita_income", "yearly_income", "total_debt",
                          "gender_encoded")


def clean_cards(cards: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Cards with six attributes encoded and the two month/year dates split."""
    encoded = apply_dictionaries(cards, dictionary, CARD_ENCODED)
    return encoded.select("id", "client_id", "credit_limit", *[f"{c}_encoded" for c in CARD_ENCODED],
                          F.year("expires").alias("expires_year"), F.month("expires").alias("expires_month"),
                          F.year("acct_open_date").alias("acct_open_year"),
                          F.month("acct_open_date").alias("acct_open_month"))

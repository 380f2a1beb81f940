"""The feature table: cleaned transactions joined to cardholders and cards, plus
amount, timing, card and merchant risk features.

Every side table (cardholders, cards, per-card statistics, per-merchant
rates, the distinct-time gaps) is written and read back through
``materialize`` before it is joined, so its stored size is known: sides
within the broadcast limit are broadcast and the wide fact table is not
shuffled for them; larger sides fall back to shuffle joins, where adaptive
execution splits skewed keys.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardwatch.operators.joins import broadcast_if_small
from cardwatch.operators.stats import exact_percentile
from cardwatch.operators.timegaps import add_global_gap, distinct_time_predecessors

Materialize = Callable[[DataFrame, str], DataFrame]

FEATURE_COLUMNS = [
    "transaction_id", "date", "card_id", "amount", "fraud_label", "errors_encoded", "mcc_encoded",
    "zip_encoded", "merchant_state_encoded", "merchant_city_encoded", "merchant_id_encoded",
    "use_chip_encoded", "year", "month", "day", "hour", "minute", "second", "per_capita_income",
    "yearly_income", "total_debt", "gender_encoded", "credit_limit", "card_number_encoded",
    "card_brand_encoded", "card_type_encoded", "cvv_encoded", "has_chip_encoded",
    "card_on_dark_web_encoded", "expires_year", "expires_month", "acct_open_year", "acct_open_month",
    "high_amount", "time_since_last_transaction", "mean_transaction", "std_transaction",
    "max_transaction", "fraud_count", "merchant_fraud_rate",
]

# The ten model features, in the order the models see them.
MODEL_FEATURES = [
    "merchant_fraud_rate", "fraud_count", "zip_encoded", "use_chip_encoded", "mean_transaction",
    "transaction_id", "mcc_encoded", "merchant_city_encoded", "merchant_state_encoded",
    "time_since_last_transaction",
]


def _identity(df: DataFrame, name: str) -> DataFrame:
    return df


def card_statistics(rows: DataFrame) -> DataFrame:
    """Per card: mean, sample deviation and maximum amount, and the sum of labels."""
    return (rows.groupBy("card_id")
            .agg(F.avg("amount").alias("mean_transaction"),
                 F.stddev_samp("amount").alias("std_transaction"),
                 F.max("amount").alias("max_transaction"),
                 F.sum(F.col("fraud_label").cast("long")).alias("fraud_count")))


def merchant_rates(rows: DataFrame) -> DataFrame:
    """Per encoded merchant: the mean fraud label, unsmoothed."""
    return (rows.groupBy("merchant_id_encoded")
            .agg(F.avg(F.col("fraud_label").cast("double")).alias("merchant_fraud_rate")))


def feature_table(clean_txns: DataFrame, users: DataFrame, cards: DataFrame,
                  materialize: Materialize = _identity, max_broadcast_rows: int = 2_000_000) -> DataFrame:
    """One model-ready row per cleaned transaction.

    ``high_amount`` flags amounts strictly above the exact 95th percentile;
    ``time_since_last_transaction`` is the global gap in (date, id) order; card
    statistics and merchant rates are computed over every row, its own label
    included (see ``leakage_free_feature_table`` for the alternative).
    -1 labels count as -1.
    """
    def side(df: DataFrame, name: str) -> DataFrame:
        return broadcast_if_small(materialize(df, name), max_broadcast_rows)

    threshold = exact_percentile(clean_txns, "amount", 0.95).select("value").scalar()
    user_side = side(users.select(F.col("id").alias("_user_id"), "per_capita_income", "yearly_income",
                                  "total_debt", "gender_encoded"), "users")
    card_side = side(cards.select(F.col("id").alias("_card_id"), "credit_limit", "card_number_encoded",
                                  "card_brand_encoded", "card_type_encoded", "cvv_encoded",
                                  "has_chip_encoded", "card_on_dark_web_encoded", "expires_year",
                                  "expires_month", "acct_open_year", "acct_open_month"), "cards")
    stats_side = side(card_statistics(clean_txns), "card_statistics")
    rate_side = side(merchant_rates(clean_txns), "merchant_rates")
    # Three narrow columns: half as many rows again take less memory than the cards may.
    gaps_side = broadcast_if_small(
        materialize(distinct_time_predecessors(clean_txns, "date", "transaction_id"), "time_predecessors"),
        max_broadcast_rows * 3 // 2)

    # The gap comes first: if there are too many times to broadcast, rows are shuffled while they are narrow.
    with_gap = add_global_gap(clean_txns, gaps_side, "date", "transaction_id")
    joined = (with_gap
              .join(user_side, with_gap["client_id"] == user_side["_user_id"], "left")
              .join(card_side, with_gap["card_id"] == card_side["_card_id"], "left")
              .join(stats_side, "card_id", "left")
              .join(rate_side, "merchant_id_encoded", "left")
              .withColumn("high_amount", F.when(F.col("amount") > threshold, 1).otherwise(0)))
    return joined.select(*FEATURE_COLUMNS)

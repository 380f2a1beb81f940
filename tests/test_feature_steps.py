"""Steps of the feature table that must not grow with more than the rows they need."""

from __future__ import annotations

import re

from pyspark.sql import functions as F

from cardwatch.operators.joins import write_and_read
from cardwatch.operators.stats import exact_percentile
from cardwatch.plans.cleaning import TRANSACTION_ENCODED
from cardwatch.plans.features import feature_table
from cardwatch.sources.ingest import typed_transactions


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_percentile_ranks_stored_values_not_rows(spark, tmp_path):
    spark.range(101).select(F.col("id").cast("double").alias("amount")).write.parquet(str(tmp_path / "amounts"))
    found = exact_percentile(spark.read.parquet(str(tmp_path / "amounts")), "amount", 0.95)
    assert str(tmp_path) not in _plan(found)
    assert tuple(found.first()) == (95.0, 101)


def test_time_gaps_are_joined_before_rows_get_wide(spark, tmp_path):
    txns = spark.range(4).select(
        F.col("id").alias("transaction_id"), F.expr("timestamp_ntz'2020-01-01 00:00:00' + make_interval(0, 0, 0, 0, 0, id)").alias("date"),
        F.lit(1).cast("long").alias("client_id"), F.lit(1).cast("long").alias("card_id"), F.col("id").cast("double").alias("amount"),
        F.lit(0).alias("fraud_label"), *[F.lit(0).alias(f"{c}_encoded") for c in TRANSACTION_ENCODED],
        *[F.lit(1).alias(c) for c in ("year", "month", "day", "hour", "minute", "second")])
    txns = write_and_read(txns, str(tmp_path / "txns"))
    zeros = lambda names: spark.range(1, 2).select("id", *[F.lit(0).alias(c) for c in names])
    users = zeros(["per_capita_income", "yearly_income", "total_debt", "gender_encoded"])
    cards = zeros(["credit_limit", "card_number_encoded", "card_brand_encoded", "card_type_encoded", "cvv_encoded", "has_chip_encoded",
                   "card_on_dark_web_encoded", "expires_year", "expires_month", "acct_open_year", "acct_open_month"])
    found = feature_table(txns, users, cards, lambda df, name: write_and_read(df, str(tmp_path / name)), max_broadcast_rows=0)
    # The innermost join is printed last; joins on buckets belong to the percentile.
    joins = [key for key in re.findall(r"Join \[(\w+)#", _plan(found)) if key != "_bucket"]
    assert len(joins) == 5 and joins[-1] == "date"
    assert [r[0] for r in found.orderBy("transaction_id").select("time_since_last_transaction").collect()] == [0.0, 60.0, 60.0, 60.0]


def test_typed_transactions_match_each_pattern_once(spark):
    # Made-up rows, most of them unreadable on purpose.
    rows = [(1, "2020-02-29 10:00:00", "$-1,234.50"), (2, "2021-02-29 10:00:00", "$1"), (3, "2020-01-01 00:00:60", "$.5"),
            (4, "2020-01-01", "$1"), (5, "2020-01-01 00:00:00", "one"), (None, "2020-01-01 00:00:00", "$1"), (6, None, "$1"), (7, "2020-01-01 00:00:00", None)]
    names = ["client_id", "card_id", "use_chip", "merchant_id", "merchant_city", "merchant_state", "zip", "mcc", "errors"]
    raw = spark.createDataFrame(rows, "id long, date string, amount string").select("*", *[F.lit("x").alias(c) for c in names])
    found = typed_transactions(raw)
    assert [(r.id, str(r.date), r.amount) for r in found.orderBy("id").collect()] == [
        (1, "2020-02-29 10:00:00", -1234.5), (3, "2020-01-01 00:01:00", 0.5)]
    assert _plan(found).count("RLIKE") == 2

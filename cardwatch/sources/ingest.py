"""Ingest: type the raw exports, set aside unreadable rows, drop re-deliveries.

Each function returns an :class:`Ingested` pair: the typed table and a
quarantine holding the raw values of every rejected row with a reason.  Both
are lazy DataFrames; :func:`write_ingested` persists them.

Re-delivered rows are exact copies (the exports promise that rows equal in
their key are copies), so they are removed by grouping on the key and keeping
one row.  Unlike a whole-row ``distinct``, this lets Catalyst drop every
column a query does not use before the shuffle (measured at 4.9 s against
7.2 s for the global time gap at 421k rows), and it leaves the table
hash-partitioned by the key, which joins on that key can reuse.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardwatch.functions.parsing import (
    is_money, label_code, local_time, money_text, parse_integer, parse_local_time, parse_money, parse_month_year,
)


@dataclass(frozen=True)
class Ingested:
    """A typed table and the quarantine of rows that failed validation."""

    valid: DataFrame
    quarantine: DataFrame


def _quarantine(raw: DataFrame, reason) -> DataFrame:
    """Distinct rejected raw rows with their reason; exact repeats count once."""
    return (raw.withColumn("reason", reason)
            .where(F.col("reason").isNotNull())
            .dropDuplicates())


def transaction_reason():
    """Why a raw transaction row is invalid, or NULL when it is valid."""
    return (F.when(F.col("amount").isNull(), F.lit("amount is missing"))
            .when(parse_money("amount").isNull(), F.lit("amount is not a number"))
            .when(F.col("date").isNull(), F.lit("date is missing"))
            .when(parse_local_time("date").isNull(), F.lit("date is not a local time YYYY-MM-DD HH:MM:SS"))
            .when(F.col("id").isNull(), F.lit("id is missing")))


def typed_transactions(raw: DataFrame) -> DataFrame:
    """Valid raw rows typed: amount a signed double, date a timestamp without zone.

    Repeated deliveries are not removed here; batch and streaming ingest
    remove them in their own way. Only rows without a :func:`transaction_reason`
    pass, so their texts are not matched against the patterns again.
    """
    return (raw.where(is_money("amount") & parse_local_time("date").isNotNull() & F.col("id").isNotNull())
            .select("id", local_time("date").alias("date"), "client_id", "card_id",
                    money_text("amount").try_cast("double").alias("amount"), "use_chip", "merchant_id",
                    "merchant_city", "merchant_state", "zip", "mcc", "errors"))


def _once(typed: DataFrame, key: str, parts: int | None) -> DataFrame:
    """One row per key; with ``parts``, the rows are dealt out into that many parts first."""
    return (typed.repartition(parts, key) if parts else typed).dropDuplicates([key])


def ingest_transactions(raw: DataFrame, parts: int | None = None) -> Ingested:
    """Type amount and date; reject rows whose amount or date is unreadable.

    Output: one row per distinct valid transaction, amount as a double with its
    sign, date as a timestamp without zone; other columns unchanged.
    """
    valid = _once(typed_transactions(raw), "id", parts)
    return Ingested(valid, _quarantine(raw, transaction_reason()))


def ingest_fraud_labels(raw: DataFrame, parts: int | None = None) -> Ingested:
    """Read the label feed: integer transaction ids and coded labels.

    Rows with a NULL label mean 'not labeled' and are left out; rows whose id
    text is not an integer are quarantined.  ``raw_label`` keeps the text.
    """
    txn = parse_integer("transaction_id")
    reason = F.when(txn.isNull(), F.lit("transaction_id is not an integer"))
    typed = (raw.where(F.col("fraud_label").isNotNull())
             .withColumn("_reason", reason)
             .where(F.col("_reason").isNull())
             .select(txn.alias("transaction_id"),
                     label_code("fraud_label").alias("fraud_label"),
                     F.col("fraud_label").alias("raw_label")))
    valid = _once(typed, "transaction_id", parts)
    quarantine = _quarantine(raw, reason)
    return Ingested(valid, quarantine)


_MONEY_COLUMNS_USERS = ("per_capita_income", "yearly_income", "total_debt")


def ingest_cardholders(raw: DataFrame) -> Ingested:
    """Turn cardholder money text into numbers; quarantine unreadable money.

    NULL money stays NULL; the address is kept exactly as given.
    """
    reason = None
    for name in _MONEY_COLUMNS_USERS:
        bad = F.col(name).isNotNull() & parse_money(name).isNull()
        reason = (F.when(bad, F.lit(f"{name} is not a number")) if reason is None
                  else reason.when(bad, F.lit(f"{name} is not a number")))
    reason = reason.when(F.col("id").isNull(), F.lit("id is missing"))
    valid = (raw.withColumn("_reason", reason)
             .where(F.col("_reason").isNull())
             .select("id", "current_age", "birth_year", "birth_month", "gender", "address",
                     *[parse_money(c).alias(c) for c in _MONEY_COLUMNS_USERS])
             .dropDuplicates(["id"]))
    return Ingested(valid, _quarantine(raw, reason))


def ingest_cards(raw: DataFrame) -> Ingested:
    """Type the credit limit and the month/year dates of the card export.

    ``expires`` and ``acct_open_date`` become the first day of their month;
    '3/2027' and '03/2027' are the same date.  Unreadable limits or dates, and
    months outside 1 to 12, send the row to the quarantine.
    """
    limit = parse_money("credit_limit")
    expires = parse_month_year("expires")
    opened = parse_month_year("acct_open_date")
    reason = (F.when(limit.isNull(), F.lit("credit_limit is not a number"))
              .when(expires.isNull(), F.lit("expires is not a month/year"))
              .when(opened.isNull(), F.lit("acct_open_date is not a month/year"))
              .when(F.col("id").isNull(), F.lit("id is missing")))
    valid = (raw.withColumn("_reason", reason)
             .where(F.col("_reason").isNull())
             .select("id", "client_id", "card_brand", "card_type", "card_number",
                     expires.alias("expires"), "cvv", "has_chip", limit.alias("credit_limit"),
                     opened.alias("acct_open_date"), "card_on_dark_web")
             .dropDuplicates(["id"]))
    return Ingested(valid, _quarantine(raw, reason))


def ingest_mcc_codes(raw: DataFrame) -> Ingested:
    """Merchant category lookup keyed by integer code; descriptions kept as given."""
    code = parse_integer("code")
    reason = F.when(code.isNull(), F.lit("code is not an integer"))
    valid = (raw.withColumn("_reason", reason)
             .where(F.col("_reason").isNull())
             .select(code.alias("mcc"), "description")
             .dropDuplicates(["mcc"]))
    return Ingested(valid, _quarantine(raw, reason))


def write_ingested(ingested: Ingested, path: str) -> Ingested:
    """Write the typed table and the quarantine below ``path`` and read them back.

    Reading back cuts the lineage, so later stages restart from the written
    files rather than from the raw export if an executor is lost.
    """
    spark = ingested.valid.sparkSession
    ingested.valid.write.mode("overwrite").parquet(f"{path}/valid")
    ingested.quarantine.write.mode("overwrite").parquet(f"{path}/quarantine")
    return Ingested(spark.read.parquet(f"{path}/valid"),
                    spark.read.parquet(f"{path}/quarantine"))

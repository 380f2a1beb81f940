"""Data-quality audits of the raw exports and of the joins between them.

Each audit is an aggregation or an anti/semi join, so it scales with the
tables; none collects keys to the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardwatch.functions.parsing import label_code, parse_integer, parse_local_time, parse_money, parse_month_year

#: The key of each raw table, and what its text columns must hold for a row to be taken in.
TYPED_COLUMNS = {
    "card_txns": ("id", {"amount": "money", "date": "time"}),
    "fraud_labels": ("transaction_id", {"transaction_id": "integer"}),
    "cardholders": ("id", {"per_capita_income": "money or null", "yearly_income": "money or null", "total_debt": "money or null"}),
    "cards": ("id", {"credit_limit": "money", "expires": "month", "acct_open_date": "month"}),
}
_PARSERS = {"money": parse_money, "money or null": parse_money, "time": parse_local_time, "integer": parse_integer,
            "month": parse_month_year}


def duplicate_transactions(raw_transactions: DataFrame) -> DataFrame:
    """Ids delivered more than once, with the number of copies and whether all are identical.

    Rows are first grouped on the whole row (NULLs equal), giving one row per
    distinct version with its multiplicity; a second grouping on the id adds
    the copies and counts the versions.  Both groupings combine map-side, so
    an id delivered millions of times still moves only a few rows.
    """
    versions = raw_transactions.groupBy(*raw_transactions.columns).agg(F.count(F.lit(1)).alias("n"))
    return (versions.groupBy("id")
            .agg(F.sum("n").alias("copies"), F.count(F.lit(1)).alias("versions"))
            .where(F.col("copies") > 1)
            .select("id", "copies", (F.col("versions") == 1).alias("identical")))


def label_value_audit(raw_labels: DataFrame) -> DataFrame:
    """Rows per distinct raw label text (exact comparison) with the code it receives.

    Exact repeated rows count once.
    """
    distinct_rows = raw_labels.dropDuplicates(["transaction_id", "fraud_label"])
    return (distinct_rows.groupBy(F.col("fraud_label").alias("raw_label"))
            .agg(F.count(F.lit(1)).alias("label_rows"))
            .select("raw_label", label_code("raw_label").alias("code"), "label_rows"))


def orphan_labels(labels: DataFrame, raw_transactions: DataFrame) -> DataFrame:
    """Labels whose transaction id matches no delivered transaction (valid or not)."""
    delivered = raw_transactions.select(F.col("id").alias("transaction_id"))
    return labels.join(delivered, "transaction_id", "left_anti") \
        .select("transaction_id", "fraud_label", "raw_label")


def orphan_references(transactions: DataFrame, cardholders: DataFrame, cards: DataFrame) -> DataFrame:
    """Valid transactions whose cardholder or card is unknown.

    Both lookups are semi-joins against distinct id lists, expressed as left
    joins to a flag so one pass answers both questions.
    """
    holders = cardholders.select(F.col("id").alias("client_id")).distinct() \
        .withColumn("_client_known", F.lit(True))
    card_ids = cards.select(F.col("id").alias("card_id")).distinct() \
        .withColumn("_card_known", F.lit(True))
    flagged = (transactions.select(F.col("id").alias("transaction_id"), "client_id", "card_id")
               .join(holders, "client_id", "left")
               .join(card_ids, "card_id", "left")
               .select("transaction_id", "client_id", "card_id",
                       F.col("_client_known").isNull().alias("missing_client"),
                       F.col("_card_known").isNull().alias("missing_card")))
    return flagged.where(F.col("missing_client") | F.col("missing_card"))


def card_owner_mismatch(transactions: DataFrame, cards: DataFrame) -> DataFrame:
    """Valid transactions made with a known card that belongs to another client."""
    owners = cards.select(F.col("id").alias("card_id"), F.col("client_id").alias("owner_id"))
    return (transactions.select(F.col("id").alias("transaction_id"), "card_id", "client_id")
            .join(owners, "card_id", "inner")
            .where(~F.col("client_id").eqNullSafe(F.col("owner_id")))
            .select("transaction_id", "card_id", "client_id", "owner_id"))


def unreadable_values(raw_tables: dict[str, DataFrame]) -> DataFrame:
    """Every value of the raw tables that can't be read as its column's type.

    ``raw_tables`` maps names of ``TYPED_COLUMNS`` to tables. Returns ``table_name``, ``row_id``,
    ``column_name`` and ``value``, the text as delivered; a row with two such values gives two rows,
    its repeats none. A table is read once, and only the values found are shuffled.
    """
    found = None
    for name, table in raw_tables.items():
        key, columns = TYPED_COLUMNS[name]
        faults = []
        for column, kind in columns.items():
            bad = _PARSERS[kind](column).isNull()
            if kind == "money or null":
                bad = bad & F.col(column).isNotNull()
            faults.append(F.when(bad, F.struct(F.lit(column).alias("column_name"), F.col(column).alias("value"))))
        rows = table.select(F.lit(name).alias("table_name"), F.col(key).cast("string").alias("row_id"),
                            F.explode(F.array_compact(F.array(*faults))).alias("fault")).select("table_name", "row_id", "fault.*")
        found = rows if found is None else found.union(rows)
    return found.distinct()

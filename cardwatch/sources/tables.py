"""Declared schemas of the raw exports and by-name binding of stored tables.

The exports keep money and dates as text and codes as the source writes them,
so the raw schemas are declared here and every read binds columns by name and
casts them to the declared type.  Binding by position would silently mislabel
columns if an export reorders them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

RAW_SCHEMAS: dict[str, T.StructType] = {
    "card_txns": T.StructType([
        T.StructField("id", T.LongType()),
        T.StructField("date", T.StringType()),
        T.StructField("client_id", T.LongType()),
        T.StructField("card_id", T.LongType()),
        T.StructField("amount", T.StringType()),
        T.StructField("use_chip", T.StringType()),
        T.StructField("merchant_id", T.LongType()),
        T.StructField("merchant_city", T.StringType()),
        T.StructField("merchant_state", T.StringType()),
        T.StructField("zip", T.DoubleType()),
        T.StructField("mcc", T.LongType()),
        T.StructField("errors", T.StringType()),
    ]),
    "fraud_labels": T.StructType([
        T.StructField("transaction_id", T.StringType()),
        T.StructField("fraud_label", T.StringType()),
    ]),
    "cardholders": T.StructType([
        T.StructField("id", T.LongType()),
        T.StructField("current_age", T.LongType()),
        T.StructField("birth_year", T.LongType()),
        T.StructField("birth_month", T.LongType()),
        T.StructField("gender", T.StringType()),
        T.StructField("address", T.StringType()),
        T.StructField("per_capita_income", T.StringType()),
        T.StructField("yearly_income", T.StringType()),
        T.StructField("total_debt", T.StringType()),
    ]),
    "cards": T.StructType([
        T.StructField("id", T.LongType()),
        T.StructField("client_id", T.LongType()),
        T.StructField("card_brand", T.StringType()),
        T.StructField("card_type", T.StringType()),
        T.StructField("card_number", T.LongType()),
        T.StructField("expires", T.StringType()),
        T.StructField("cvv", T.LongType()),
        T.StructField("has_chip", T.StringType()),
        T.StructField("credit_limit", T.StringType()),
        T.StructField("acct_open_date", T.StringType()),
        T.StructField("card_on_dark_web", T.StringType()),
    ]),
    "mcc_codes": T.StructType([
        T.StructField("code", T.StringType()),
        T.StructField("description", T.StringType()),
    ]),
}


def bind_by_name(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Select the declared columns by name and cast each to its declared type.

    Extra columns in the source are ignored; a missing column raises, naming it.
    """
    present = set(df.columns)
    missing = [f.name for f in schema.fields if f.name not in present]
    if missing:
        raise ValueError(f"source lacks declared columns: {missing}")
    return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def table_path(data_dir: str, name: str) -> str:
    """Location of a stored table below ``data_dir``."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a stored raw table, bound by name to its declared schema."""
    return bind_by_name(spark.read.parquet(table_path(data_dir, name)), RAW_SCHEMAS[name])

"""Jobs on the use of cards over time, and the report of raw values to correct."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cardwatch.jobs import common
from cardwatch.jobs.common import VALID_TRANSACTIONS_CTE
from cardwatch.operators.joins import write_and_read
from cardwatch.plans import audits, card_use
from cardwatch.session import scratch_path


def spending_velocity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purchases of the same card in the hour, day and week before each transaction, written as a feature table."""
    found = card_use.spending_velocity(common.valid_transactions(spark, data_dir))
    return write_and_read(found, scratch_path(spark, "card_use", "velocity"))


SPENDING_VELOCITY_SQL = "WITH" + VALID_TRANSACTIONS_CTE + "\nSELECT id AS transaction_id, card_id, " + ", ".join(f"""
       count(*) FILTER (WHERE amount > 0) OVER w{name} AS purchases_{name},
       coalesce(sum(amount) FILTER (WHERE amount > 0) OVER w{name}, 0) AS spent_{name}""" for name in card_use.WINDOWS) + """
FROM valid_txns WINDOW """ + ", ".join(f"""
  w{name} AS (PARTITION BY card_id ORDER BY date
              RANGE BETWEEN INTERVAL {length} SECOND PRECEDING AND INTERVAL 1 SECOND PRECEDING)"""
                                       for name, length in card_use.WINDOWS.items())


def card_in_two_states(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purchases made in person with one card in two states or countries within an hour."""
    return card_use.card_in_two_states(common.valid_transactions(spark, data_dir))


CARD_IN_TWO_STATES_SQL = "WITH" + VALID_TRANSACTIONS_CTE + """,
in_person AS (SELECT * FROM valid_txns WHERE use_chip IN ('Swipe Transaction', 'Chip Transaction')
              AND amount > 0 AND merchant_state IS NOT NULL)
SELECT a.card_id, a.id AS first_id, b.id AS second_id, a.merchant_state AS first_state, b.merchant_state AS second_state,
       date_diff('second', a.date, b.date) AS seconds_apart
FROM in_person a JOIN in_person b ON a.card_id = b.card_id AND a.merchant_state <> b.merchant_state
     AND (a.date, a.id) < (b.date, b.id) AND b.date <= a.date + INTERVAL 60 MINUTE
"""


def quarantine_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every raw value for which an ingest job sets its row aside."""
    return audits.unreadable_values({name: common.raw(spark, data_dir, name) for name in audits.TYPED_COLUMNS})


_MONEY = "regexp_full_match(replace(replace({c}, '$', ''), ',', ''), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)')"
_READABLE = {
    "money": _MONEY,
    "time": "regexp_full_match({c}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}') "
            "AND try_strptime({c}, '%Y-%m-%d %H:%M:%S') IS NOT NULL",
    "integer": "regexp_full_match({c}, '[+-]?[0-9]+') AND TRY_CAST({c} AS BIGINT) IS NOT NULL",
    "month": "regexp_full_match({c}, '(0?[1-9]|1[0-2])/[0-9]{{4}}')",
    "money or null": "{c} IS NULL OR " + _MONEY,
}
QUARANTINE_REPORT_SQL = " UNION ".join(f"""
SELECT '{table}' AS table_name, CAST({key} AS VARCHAR) AS row_id, '{column}' AS column_name, {column} AS value
FROM {table} WHERE ({_READABLE[kind].format(c=column)}) IS NOT TRUE"""
    for table, (key, columns) in audits.TYPED_COLUMNS.items() for column, kind in columns.items())

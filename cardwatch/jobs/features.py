"""Jobs that encode, clean, join and derive the model features.

Fitted dictionaries and the cleaned and feature tables are written below the
session's checkpoint root (a fresh folder per run) and read back, so later
stages restart from stored files and joins see the stored sizes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardwatch.jobs import common
from cardwatch.jobs.common import LABELED_CTE, VALID_CARDHOLDERS_CTE, VALID_CARDS_CTE, VALID_TRANSACTIONS_CTE
from cardwatch.operators.encoding import dictionary_view, fit_dictionaries
from cardwatch.operators.joins import write_and_read
from cardwatch.operators.profile import correlation_matrix as correlate
from cardwatch.operators.profile import table_profile as profile
from cardwatch.operators.stats import (
    approx_percentile, exact_percentile, gaussian_kde, high_amount_flag as flag_high, histogram,
)
from cardwatch.operators.timegaps import global_gap, sequence_within, time_order_position
from cardwatch.plans import cleaning
from cardwatch.plans.features import feature_table as assemble_features
from cardwatch.session import scratch_path


class Workspace:
    """A fresh folder below the checkpoint root where one run writes its tables."""

    def __init__(self, spark: SparkSession, name: str, root: str | None = None):
        self.root = root or scratch_path(spark, name)

    def materialize(self, df: DataFrame, name: str) -> DataFrame:
        return write_and_read(df, f"{self.root}/{name}")


# --- dictionaries -------------------------------------------------------------

def transaction_dictionary(labeled: DataFrame, ws: Workspace) -> DataFrame:
    """Fit and store the dictionaries of the seven encoded transaction columns."""
    return ws.materialize(fit_dictionaries(labeled, cleaning.TRANSACTION_ENCODED), "dictionary_transactions")


def card_dictionary(cards: DataFrame, ws: Workspace) -> DataFrame:
    return ws.materialize(fit_dictionaries(cards, cleaning.CARD_ENCODED), "dictionary_cards")


def user_dictionary(cardholders: DataFrame, ws: Workspace) -> DataFrame:
    return ws.materialize(fit_dictionaries(cardholders, cleaning.USER_ENCODED), "dictionary_users")


def encoding_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Value-to-code dictionaries of the seven transaction columns, fitted on labeled rows."""
    ws = Workspace(spark, "encoding_dictionary")
    return dictionary_view(transaction_dictionary(common.labeled(spark, data_dir), ws))


def card_encoding_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dictionaries of the six card columns (all cards) and gender (all cardholders)."""
    ws = Workspace(spark, "card_encoding_dictionary")
    cards = card_dictionary(common.valid_cards(spark, data_dir), ws)
    users = user_dictionary(common.valid_cardholders(spark, data_dir), ws)
    return dictionary_view(cards.unionByName(users))


def _dictionary_sql(source: str, columns: list[tuple[str, str]]) -> str:
    """Plain-SQL dictionary: dense rank per column, NULL last, numbers numerically."""
    slot = {"int": "{c}, NULL::DOUBLE, NULL::VARCHAR", "num": "NULL::BIGINT, {c}, NULL::VARCHAR",
            "str": "NULL::BIGINT, NULL::DOUBLE, {c}"}
    parts = [f"SELECT '{c}' AS column_name, {slot[k].format(c=c)} FROM {source}" for c, k in columns]
    return ("vals AS (SELECT DISTINCT * FROM (" + " UNION ALL ".join(parts)
            + ") v(column_name, i, d, s)),\n"
            "dict AS (SELECT column_name, i, d, s, CAST(dense_rank() OVER (PARTITION BY column_name "
            "ORDER BY i NULLS LAST, d NULLS LAST, s NULLS LAST) - 1 AS INT) AS code FROM vals)")


TXN_DICT = [("errors", "str"), ("mcc", "int"), ("zip", "num"), ("merchant_state", "str"),
            ("merchant_city", "str"), ("merchant_id", "int"), ("use_chip", "str")]
CARD_DICT = [("card_number", "int"), ("card_brand", "str"), ("card_type", "str"), ("cvv", "int"),
             ("has_chip", "str"), ("card_on_dark_web", "str")]
_DICT_VALUE = "coalesce(CAST(i AS VARCHAR), CAST(d AS VARCHAR), s) AS value"

ENCODING_DICTIONARY_SQL = ("WITH" + LABELED_CTE + ",\n" + _dictionary_sql("labeled", TXN_DICT)
                           + f"\nSELECT column_name, {_DICT_VALUE}, code FROM dict")
CARD_ENCODING_DICTIONARY_SQL = (
    "WITH" + VALID_CARDS_CTE + "," + VALID_CARDHOLDERS_CTE + ",\n"
    + _dictionary_sql("valid_cards", CARD_DICT).replace("vals AS", "cvals AS").replace("FROM vals", "FROM cvals")
    .replace("dict AS", "cdict AS") + ",\n"
    + _dictionary_sql("valid_cardholders", [("gender", "str")]).replace("vals AS", "uvals AS")
    .replace("FROM vals", "FROM uvals").replace("dict AS", "udict AS")
    + f"\nSELECT column_name, {_DICT_VALUE}, code FROM cdict"
    + f"\nUNION ALL SELECT column_name, {_DICT_VALUE}, code FROM udict")


def _code_sql(dict_name: str, column: str, kind: str, alias: str) -> str:
    slot = {"int": "i", "num": "d", "str": "s"}[kind]
    return (f"(SELECT code FROM {dict_name} WHERE column_name = '{column}' "
            f"AND {slot} IS NOT DISTINCT FROM {alias}.{column}) AS {column}_encoded")


# --- cleaning -----------------------------------------------------------------

def encoding_mapping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each labeled transaction's encoded values next to their codes."""
    ws = Workspace(spark, "encoding_mapping")
    labeled = common.labeled(spark, data_dir)
    return cleaning.encoding_mapping(labeled, transaction_dictionary(labeled, ws))


_MAPPING_ORDER = ["use_chip", "merchant_id", "merchant_city", "merchant_state", "zip", "mcc", "errors"]
_KIND = dict(TXN_DICT)
ENCODING_MAPPING_SQL = ("WITH" + LABELED_CTE + ",\n" + _dictionary_sql("labeled", TXN_DICT)
                        + "\nSELECT l.transaction_id, "
                        + ", ".join(f"l.{c}, " + _code_sql("dict", c, _KIND[c], "l") for c in _MAPPING_ORDER)
                        + "\nFROM labeled l")


def clean_transactions_table(spark: SparkSession, data_dir: str, ws: Workspace,
                             labeled: DataFrame | None = None) -> DataFrame:
    """Cleaned labeled transactions, written; the fitted dictionary is kept in ``ws``.

    ``labeled`` defaults to the labeled transactions of the exports in ``data_dir``.
    """
    source = labeled if labeled is not None else common.labeled(spark, data_dir)
    labeled = ws.materialize(source, "labeled_transactions")
    dictionary = transaction_dictionary(labeled, ws)
    return ws.materialize(cleaning.clean_transactions(labeled, dictionary), "clean_transactions")


def clean_users_table(spark: SparkSession, data_dir: str, ws: Workspace,
                      cardholders: DataFrame | None = None) -> DataFrame:
    source = cardholders if cardholders is not None else common.valid_cardholders(spark, data_dir)
    holders = ws.materialize(source, "cardholders")
    return ws.materialize(cleaning.clean_users(holders, user_dictionary(holders, ws)), "clean_users")


def clean_cards_table(spark: SparkSession, data_dir: str, ws: Workspace,
                      cards: DataFrame | None = None) -> DataFrame:
    source = cards if cards is not None else common.valid_cards(spark, data_dir)
    cards = ws.materialize(source, "cards")
    return ws.materialize(cleaning.clean_cards(cards, card_dictionary(cards, ws)), "clean_cards")


def clean_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labeled transactions with categorical columns encoded and the date split."""
    return clean_transactions_table(spark, data_dir, Workspace(spark, "clean_transactions"))


def clean_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cardholders with money parsed and gender encoded."""
    return clean_users_table(spark, data_dir, Workspace(spark, "clean_users"))


def clean_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cards with attributes encoded, limit parsed and dates split."""
    return clean_cards_table(spark, data_dir, Workspace(spark, "clean_cards"))


_CLEAN_TXNS_SQL_BODY = (
    "clean_txns AS (SELECT l.transaction_id, l.date, l.client_id, l.card_id, l.amount, l.fraud_label, "
    + ", ".join(_code_sql("dict", c, k, "l") for c, k in TXN_DICT)
    + ", CAST(year(l.date) AS INT) AS year, CAST(month(l.date) AS INT) AS month, "
      "CAST(day(l.date) AS INT) AS day, CAST(hour(l.date) AS INT) AS hour, "
      "CAST(minute(l.date) AS INT) AS minute, CAST(second(l.date) AS INT) AS second FROM labeled l)")
_CLEAN_TXNS_CTE = LABELED_CTE + ",\n" + _dictionary_sql("labeled", TXN_DICT) + ",\n" + _CLEAN_TXNS_SQL_BODY
CLEAN_TRANSACTIONS_SQL = "WITH" + _CLEAN_TXNS_CTE + "\nSELECT * FROM clean_txns"

_USER_DICT_CTE = (_dictionary_sql("valid_cardholders", [("gender", "str")])
                  .replace("vals AS", "uvals AS").replace("FROM vals", "FROM uvals").replace("dict AS", "udict AS"))
_CLEAN_USERS_CTE = (VALID_CARDHOLDERS_CTE + ",\n" + _USER_DICT_CTE + ",\n"
                    "clean_users AS (SELECT u.id, u.current_age, u.per_capita_income, u.yearly_income, "
                    "u.total_debt, " + _code_sql("udict", "gender", "str", "u") + " FROM valid_cardholders u)")
CLEAN_USERS_SQL = "WITH" + _CLEAN_USERS_CTE + "\nSELECT * FROM clean_users"

_CARD_DICT_CTE = (_dictionary_sql("valid_cards", CARD_DICT)
                  .replace("vals AS", "cvals AS").replace("FROM vals", "FROM cvals").replace("dict AS", "cdict AS"))
_CLEAN_CARDS_CTE = (VALID_CARDS_CTE + ",\n" + _CARD_DICT_CTE + ",\n"
                    "clean_cards AS (SELECT c.id, c.client_id, c.credit_limit, "
                    + ", ".join(_code_sql("cdict", col, k, "c") for col, k in CARD_DICT)
                    + ", CAST(year(c.expires) AS INT) AS expires_year, CAST(month(c.expires) AS INT) AS expires_month"
                      ", CAST(year(c.acct_open_date) AS INT) AS acct_open_year"
                      ", CAST(month(c.acct_open_date) AS INT) AS acct_open_month FROM valid_cards c)")
CLEAN_CARDS_SQL = "WITH" + _CLEAN_CARDS_CTE + "\nSELECT * FROM clean_cards"


# --- feature table ----------------------------------------------------------

def feature_table_in(spark: SparkSession, data_dir: str, ws: Workspace,
                     inputs: dict[str, DataFrame] | None = None) -> DataFrame:
    """Build, write and return the feature table inside an existing workspace.

    ``inputs`` may supply already ingested ``labeled``, ``cardholders`` and
    ``cards`` tables; otherwise they are derived from the exports in ``data_dir``.
    """
    given = inputs or {}
    clean_txns = clean_transactions_table(spark, data_dir, ws, given.get("labeled"))
    users = clean_users_table(spark, data_dir, ws, given.get("cardholders"))
    cards = clean_cards_table(spark, data_dir, ws, given.get("cards"))
    features = assemble_features(clean_txns, users, cards, materialize=ws.materialize)
    return ws.materialize(features, "feature_table")


def feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """One model-ready row per labeled transaction: cleaned, joined and enriched."""
    return feature_table_in(spark, data_dir, Workspace(spark, "feature_table"))


FEATURE_TABLE_CTE = (_CLEAN_TXNS_CTE + "," + _CLEAN_USERS_CTE + "," + _CLEAN_CARDS_CTE + r""",
p95 AS (SELECT quantile_cont(amount, 0.95) AS p95 FROM clean_txns),
gaps AS (SELECT transaction_id,
                coalesce(epoch_us(date) - epoch_us(lag(date) OVER (ORDER BY date, transaction_id)), 0) / 1e6
                  AS time_since_last_transaction
         FROM clean_txns),
card_stats AS (SELECT card_id, avg(amount) AS mean_transaction, stddev_samp(amount) AS std_transaction,
                      max(amount) AS max_transaction, CAST(sum(fraud_label) AS BIGINT) AS fraud_count
               FROM clean_txns GROUP BY card_id),
rates AS (SELECT merchant_id_encoded, avg(fraud_label) AS merchant_fraud_rate
          FROM clean_txns GROUP BY merchant_id_encoded),
features AS (
  SELECT c.transaction_id, c.date, c.card_id, c.amount, c.fraud_label, c.errors_encoded, c.mcc_encoded,
         c.zip_encoded, c.merchant_state_encoded, c.merchant_city_encoded, c.merchant_id_encoded,
         c.use_chip_encoded, c.year, c.month, c.day, c.hour, c.minute, c.second,
         u.per_capita_income, u.yearly_income, u.total_debt, u.gender_encoded,
         k.credit_limit, k.card_number_encoded, k.card_brand_encoded, k.card_type_encoded, k.cvv_encoded,
         k.has_chip_encoded, k.card_on_dark_web_encoded, k.expires_year, k.expires_month,
         k.acct_open_year, k.acct_open_month,
         CASE WHEN c.amount > (SELECT p95 FROM p95) THEN 1 ELSE 0 END AS high_amount,
         g.time_since_last_transaction,
         s.mean_transaction, s.std_transaction, s.max_transaction, s.fraud_count, r.merchant_fraud_rate
  FROM clean_txns c
  LEFT JOIN clean_users u ON c.client_id = u.id
  LEFT JOIN clean_cards k ON c.card_id = k.id
  JOIN gaps g ON g.transaction_id = c.transaction_id
  LEFT JOIN card_stats s ON s.card_id = c.card_id
  LEFT JOIN rates r ON r.merchant_id_encoded = c.merchant_id_encoded
)""")
FEATURE_TABLE_SQL = "WITH" + FEATURE_TABLE_CTE + "\nSELECT * FROM features"


def table_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Name, type and non-null count of each feature-table column, with the row count."""
    return profile(feature_table(spark, data_dir))


_FEATURE_TYPES = [
    ("transaction_id", "bigint"), ("date", "timestamp_ntz"), ("card_id", "bigint"), ("amount", "double"),
    ("fraud_label", "int")] + [(c + "_encoded", "int") for c, _ in TXN_DICT] + [
    (c, "int") for c in ("year", "month", "day", "hour", "minute", "second")] + [
    ("per_capita_income", "double"), ("yearly_income", "double"), ("total_debt", "double"),
    ("gender_encoded", "int"), ("credit_limit", "double")] + [(c + "_encoded", "int") for c, _ in CARD_DICT] + [
    (c, "int") for c in ("expires_year", "expires_month", "acct_open_year", "acct_open_month", "high_amount")] + [
    ("time_since_last_transaction", "double"), ("mean_transaction", "double"), ("std_transaction", "double"),
    ("max_transaction", "double"), ("fraud_count", "bigint"), ("merchant_fraud_rate", "double")]

TABLE_PROFILE_SQL = ("WITH" + FEATURE_TABLE_CTE + ",\ncounts AS (SELECT "
                     + ", ".join(f"count({c}) AS {c}" for c, _ in _FEATURE_TYPES)
                     + ", count(*) AS row_count FROM features),\n"
                     "types(position, column_name, data_type) AS (VALUES "
                     + ", ".join(f"({i + 1}, '{c}', '{t}')" for i, (c, t) in enumerate(_FEATURE_TYPES))
                     + ")\nSELECT CAST(t.position AS INT) AS position, t.column_name, t.data_type, "
                       "u.non_null, u.row_count FROM types t JOIN "
                       "(UNPIVOT counts ON " + ", ".join(c for c, _ in _FEATURE_TYPES)
                     + " INTO NAME column_name VALUE non_null) u USING (column_name)")


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson correlation of every pair of numeric feature-table columns."""
    features = feature_table(spark, data_dir)
    numeric = [c for c, t in features.dtypes if c != "date" and t in ("int", "bigint", "double")]
    return correlate(features, numeric)


_NUMERIC = [c for c, t in _FEATURE_TYPES if c != "date"]
CORRELATION_MATRIX_SQL = (
    "WITH" + FEATURE_TABLE_CTE + ",\nlong AS (SELECT rid, column_name, CAST(v AS DOUBLE) AS v FROM "
    "(SELECT row_number() OVER () AS rid, " + ", ".join(f"CAST({c} AS DOUBLE) AS {c}" for c in _NUMERIC)
    + " FROM features) UNPIVOT (v FOR column_name IN (" + ", ".join(_NUMERIC) + "))),\n"
    "names(column_name) AS (VALUES " + ", ".join(f"('{c}')" for c in _NUMERIC) + "),\n"
    "pairs AS (SELECT a.column_name AS column_a, b.column_name AS column_b, a.v AS x, b.v AS y "
    "FROM long a JOIN long b USING (rid)),\n"
    "stats AS (SELECT column_a, column_b, count(*) AS pairs, min(x) AS x0, max(x) AS x1, min(y) AS y0, "
    "max(y) AS y1, corr(x, y) AS c FROM pairs GROUP BY ALL)\n"
    "SELECT na.column_name AS column_a, nb.column_name AS column_b, coalesce(s.pairs, 0) AS pairs, "
    "CASE WHEN s.pairs < 2 OR s.x0 = s.x1 OR s.y0 = s.y1 THEN NULL ELSE greatest(-1.0, least(1.0, s.c)) END AS corr "
    "FROM names na CROSS JOIN names nb LEFT JOIN stats s "
    "ON s.column_a = na.column_name AND s.column_b = nb.column_name")


# --- amount and timing features -------------------------------------------------

def amount_quantile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact 95th percentile of labeled amounts, the high-amount cut-off."""
    return exact_percentile(common.labeled(spark, data_dir), "amount", 0.95) \
        .select(F.col("value").alias("p95"), F.col("n").alias("transactions"))


AMOUNT_QUANTILE_SQL = "WITH" + LABELED_CTE + r"""
SELECT quantile_cont(amount, 0.95) AS p95, count(*) AS transactions FROM labeled
"""


def approx_amount_quantile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate 95th percentile of all valid amounts, rank error at most 0.1% of n."""
    return approx_percentile(common.valid_transactions(spark, data_dir), "amount", 0.95, accuracy=10_000) \
        .select(F.col("value").alias("p95"), F.col("n").alias("transactions"))


INGEST_VALID_AMOUNTS_SQL = "WITH" + VALID_TRANSACTIONS_CTE + "\nSELECT amount FROM valid_txns"


def high_amount_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labeled transactions flagged when their amount is strictly above the 95th percentile."""
    return flag_high(common.labeled(spark, data_dir)).select("transaction_id", "amount", "high_amount")


HIGH_AMOUNT_FLAG_SQL = "WITH" + LABELED_CTE + r""",
p95 AS (SELECT quantile_cont(amount, 0.95) AS p95 FROM labeled)
SELECT transaction_id, amount, CASE WHEN amount > (SELECT p95 FROM p95) THEN 1 ELSE 0 END AS high_amount
FROM labeled
"""


def amount_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fifty equal-width bins of labeled amounts, empty bins kept."""
    return histogram(common.labeled(spark, data_dir), "amount", bins=50)


AMOUNT_HISTOGRAM_SQL = "WITH" + LABELED_CTE + r""",
b AS (SELECT CASE WHEN min(amount) = max(amount) THEN min(amount) - 0.5 ELSE min(amount) END AS lo,
             CASE WHEN min(amount) = max(amount) THEN max(amount) + 0.5 ELSE max(amount) END AS hi
      FROM labeled),
w AS (SELECT lo, hi, (hi - lo) / 50.0 AS width FROM b),
g AS (SELECT amount, lo, width, least(greatest(floor((amount - lo) / width), 0), 49) AS guess
      FROM labeled, w),
idx AS (SELECT CASE WHEN amount < lo + guess * width THEN guess - 1
                    WHEN amount >= lo + (guess + 1) * width AND guess < 49 THEN guess + 1
                    ELSE guess END AS bin FROM g),
counts AS (SELECT CAST(greatest(least(bin, 49), 0) AS INT) AS bin, count(*) AS n FROM idx GROUP BY 1)
SELECT CAST(s.range AS INT) AS bin, lo + s.range * width AS lower, lo + (s.range + 1) * width AS upper,
       coalesce(c.n, 0) AS transactions
FROM range(50) s CROSS JOIN w LEFT JOIN counts c ON c.bin = s.range
"""


def amount_kde(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gaussian density of labeled amounts on 200 points, scaled to the 50-bin histogram."""
    return gaussian_kde(common.labeled(spark, data_dir), "amount", points=200, bins=50)


AMOUNT_KDE_SQL = "WITH" + LABELED_CTE + r""",
s AS (SELECT min(amount) AS lo, max(amount) AS hi, count(*) AS n,
             stddev_samp(amount) * pow(count(*), -0.2) AS h FROM labeled),
pts AS (SELECT range AS point, lo + range * (hi - lo) / 199.0 AS x FROM range(200), s),
dens AS (SELECT p.point, p.x,
                CASE WHEN s.n >= 2 AND s.hi > s.lo
                     THEN sum(exp(-0.5 * ((p.x - l.amount) / s.h) ^ 2)) / (s.n * s.h * sqrt(2 * pi())) END AS density,
                s.n, s.hi, s.lo
         FROM pts p, labeled l, s GROUP BY p.point, p.x, s.n, s.h, s.hi, s.lo)
SELECT CAST(point AS INT) AS point, x, density, density * n * (hi - lo) / 50.0 AS scaled FROM dens
"""


def time_since_last(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seconds since the previous labeled transaction of the whole table, in time order."""
    labeled = common.labeled(spark, data_dir).select("transaction_id", "date")
    return global_gap(labeled, "date", "transaction_id")


TIME_SINCE_LAST_SQL = "WITH" + LABELED_CTE + r"""
SELECT transaction_id, date,
       coalesce(epoch_us(date) - epoch_us(lag(date) OVER (ORDER BY date, transaction_id)), 0) / 1e6
         AS time_since_last_transaction
FROM labeled
"""


def time_since_last_per_card(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each valid transaction's position in its card's history and seconds since the card's previous one."""
    txns = common.valid_transactions(spark, data_dir).select(F.col("id").alias("transaction_id"), "card_id", "date")
    seq = sequence_within(txns, "card_id", "date", "transaction_id",
                          sequence_out="card_sequence", gap_out="seconds_since_card_last")
    return seq.select("transaction_id", "card_id", "card_sequence", "seconds_since_card_last")


TIME_SINCE_LAST_PER_CARD_SQL = "WITH" + VALID_TRANSACTIONS_CTE + r"""
SELECT id AS transaction_id, card_id,
       row_number() OVER (PARTITION BY card_id ORDER BY date, id) AS card_sequence,
       (epoch_us(date) - epoch_us(lag(date) OVER (PARTITION BY card_id ORDER BY date, id))) / 1e6
         AS seconds_since_card_last
FROM valid_txns
"""


def sort_by_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labeled transactions with their 0-based position in (date, transaction_id) order."""
    labeled = common.labeled(spark, data_dir).select("transaction_id", "date")
    return time_order_position(labeled, "date", "transaction_id")


SORT_BY_TIME_SQL = "WITH" + LABELED_CTE + r"""
SELECT transaction_id, date, row_number() OVER (ORDER BY date, transaction_id) - 1 AS position FROM labeled
"""

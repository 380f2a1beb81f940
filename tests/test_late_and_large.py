"""Rows months late in a stream, ids beyond a billion in the time order, and tables of many rows."""

from __future__ import annotations

import datetime
import random

from cardwatch.jobs import common, modeling
from cardwatch.operators import joins
from cardwatch.operators.sampling import stratified_split as split_rows
from cardwatch.operators.timegaps import time_order_position
from tests.compare import assert_same_rows
from tests.conftest import data_dir


def test_time_order_with_large_ids(spark):
    rng = random.Random(8)
    start = datetime.datetime(2020, 1, 1)
    rows = [(5_000_000_000 + rng.randrange(10 ** 10), start + datetime.timedelta(seconds=rng.randrange(40))) for _ in range(400)]
    table = spark.createDataFrame(rows, "id long, date timestamp_ntz")
    found = sorted((r.position, r.date, r.id) for r in time_order_position(table, "date", "id").collect())
    assert [r[1:] for r in found] == sorted((date, number) for number, date in rows)
    assert [r[0] for r in found] == list(range(400))


def test_large_tables_are_dealt_out_by_their_rows(spark, monkeypatch, duck_small):
    monkeypatch.setattr(joins, "ROWS_PER_TASK", 1000)
    d = data_dir("sf0.01")
    labeled = common.labeled(spark, d)
    rows = spark.read.parquet(f"{d}/card_txns.parquet").count()
    assert labeled.rdd.getNumPartitions() >= rows / 1000
    assert common.valid_transactions(spark, d).rdd.getNumPartitions() >= rows / 1000
    found = split_rows(labeled.where("fraud_label IN (0, 1)").select("transaction_id", "fraud_label"))
    assert_same_rows(found.toPandas(), duck_small.sql(modeling.STRATIFIED_SPLIT_SQL).df(), key=["transaction_id"])

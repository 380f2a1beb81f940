"""Spending velocity, cards in two states and the report of unreadable values against plain SQL and brute force."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from cardwatch.jobs import card_use as jobs
from cardwatch.plans import audits, card_use
from tests.compare import assert_same_rows
from tests.conftest import data_dir

CASES = [
    ("spending_velocity", jobs.SPENDING_VELOCITY_SQL, ["transaction_id"]),
    ("card_in_two_states", jobs.CARD_IN_TWO_STATES_SQL, ["first_id", "second_id"]),
    ("quarantine_report", jobs.QUARANTINE_REPORT_SQL, ["table_name", "row_id", "column_name"]),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,sql,key", CASES, ids=[c[0] for c in CASES])
def test_job_matches_sql(spark, duck_small, duck_odd, scale, name, sql, key):
    duck = duck_small if scale == "sf0.01" else duck_odd
    actual = getattr(jobs, name)(spark, data_dir(scale)).toPandas()
    assert_same_rows(actual, duck.sql(sql).df(), key=key, rel=1e-9, abs_=1e-7)


@pytest.fixture(scope="module")
def busy_card():
    """Made-up transactions, most of them of one card, over three weeks with tied times."""
    rng = random.Random(5)
    start = dt.datetime(2019, 12, 28)
    return [(i, rng.choice([1, 1, 1, 2]), start + dt.timedelta(minutes=30 * rng.randrange(1_000)), float(rng.randrange(-20, 80)),
             rng.choice(["Swipe Transaction", "Chip Transaction", "Online Transaction"]), rng.choice(["CA", "NY", "ny", None]))
            for i in range(400)]


SCHEMA = "id long, card_id long, date timestamp_ntz, amount double, use_chip string, merchant_state string"


def test_windows_hold_their_limit_but_not_the_same_minute(spark, busy_card):
    found = {r.transaction_id: r for r in card_use.spending_velocity(spark.createDataFrame(busy_card, SCHEMA)).collect()}
    assert len(found) == len(busy_card)
    for i, card, date, *_ in busy_card:
        for name, length in card_use.WINDOWS.items():
            amounts = [r[3] for r in busy_card if r[1] == card and r[3] > 0
                       and dt.timedelta() < date - r[2] <= dt.timedelta(seconds=length)]
            assert found[i][f"purchases_{name}"] == len(amounts)
            assert found[i][f"spent_{name}"] == pytest.approx(sum(amounts))


def test_every_pair_in_two_states_is_found_once(spark, busy_card):
    found = sorted(tuple(r) for r in card_use.card_in_two_states(spark.createDataFrame(busy_card, SCHEMA)).collect())
    rows = [r for r in busy_card if r[3] > 0 and r[5] and r[4] != "Online Transaction"]
    pairs = [(a[1], a[0], b[0], a[5], b[5], int((b[2] - a[2]).total_seconds())) for a in rows for b in rows
             if a[1] == b[1] and a[5] != b[5] and (a[2], a[0]) < (b[2], b[0]) and b[2] - a[2] <= dt.timedelta(hours=1)]
    assert found == sorted(pairs) and found


def test_a_row_with_two_unreadable_values_gives_two_rows(spark):
    # Deliberately corrupted text, made up for the test.
    cards = spark.createDataFrame([(1, "$1O0", "13/2020", "01/2020"), (1, "$1O0", "13/2020", "01/2020"), (2, "$5", "1/2020", "01/2020"),
                                   (3, " ", "1/2020", None)], "id long, credit_limit string, expires string, acct_open_date string")
    found = sorted(tuple(r) for r in audits.unreadable_values({"cards": cards}).collect() if r.value is not None)
    assert found == [("cards", "1", "credit_limit", "$1O0"), ("cards", "1", "expires", "13/2020"), ("cards", "3", "credit_limit", " ")]

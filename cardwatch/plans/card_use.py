"""How a card is used over time: bursts of spending, and use in two places at once."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Seconds that each velocity window looks back.
WINDOWS = {"1h": 3_600, "24h": 86_400, "7d": 604_800}


def _seconds(time: str) -> Column:
    """Seconds since 1970 of a timestamp without zone."""
    return F.expr(f"timestampdiff(SECOND, TIMESTAMP_NTZ '1970-01-01 00:00:00', {time})")


def spending_velocity(transactions: DataFrame) -> DataFrame:
    """Number and sum of a card's purchases in the hour, day and week before each of its transactions.

    Purchases have an amount above 0. Those of the same second as the row don't count, those exactly
    a window's length before it do.

    Rows are first added up per card and time. A card's history is then cut into periods as long as
    the longest window; each period also gets the one before it, so a busy card spreads over many
    tasks and no window misses a row.
    """
    longest = max(WINDOWS.values())
    bought = F.col("amount") > 0
    per_time = (transactions.groupBy("card_id", "date")
                .agg(F.count_if(bought).alias("purchases"), F.sum(F.when(bought, F.col("amount")).otherwise(0.0)).alias("spent"))
                .withColumn("second", _seconds("date")).withColumn("own", F.floor(F.col("second") / longest)))
    periods = per_time.withColumn("period", F.explode(F.array("own", F.col("own") + 1)))
    found = []
    for name, length in WINDOWS.items():
        before = Window.partitionBy("card_id", "period").orderBy("second").rangeBetween(-length, -1)
        found += [F.coalesce(F.sum("purchases").over(before), F.lit(0)).alias(f"purchases_{name}"),
                  F.coalesce(F.sum("spent").over(before), F.lit(0.0)).alias(f"spent_{name}")]
    velocity = periods.select("card_id", "date", "own", "period", *found).where("own = period").drop("own", "period")
    return (transactions.select(F.col("id").alias("transaction_id"), "card_id", "date")
            .join(velocity, ["card_id", "date"]).drop("date")
            .select("transaction_id", "card_id", *[f"{kind}_{name}" for name in WINDOWS for kind in ("purchases", "spent")]))


def card_in_two_states(transactions: DataFrame, seconds: int = 3_600) -> DataFrame:
    """Pairs of purchases made in person with one card in different states at most ``seconds`` apart.

    The card's time is cut into periods of that length, and a purchase meets those of its own and the
    next period. Only periods that see more than one state are searched, so a card that stays in its
    state makes no pairs, however busy it is.
    """
    in_person = transactions.where(F.col("use_chip").isin("Swipe Transaction", "Chip Transaction") & (F.col("amount") > 0)
                                   & F.col("merchant_state").isNotNull())
    rows = in_person.select("card_id", "id", F.col("merchant_state").alias("state"), _seconds("date").alias("second"))
    rows = rows.withColumn("own", F.floor(F.col("second") / seconds))
    placed = rows.withColumn("period", F.explode(F.array("own", F.col("own") + 1)))
    several = placed.groupBy("card_id", "period").agg(F.min("state").alias("least"), F.max("state").alias("most")).where("least <> most")
    placed = placed.join(several.select("card_id", "period"), ["card_id", "period"], "left_semi")
    side = lambda frame, name: frame.select("card_id", "period", F.struct("second", "id").alias(f"{name}_at"),
                                            F.col("id").alias(f"{name}_id"), F.col("state").alias(f"{name}_state"))
    apart = F.col("second_at.second") - F.col("first_at.second")
    return (side(placed, "first").join(side(placed.where("own = period"), "second"), ["card_id", "period"])
            .where((F.col("first_state") != F.col("second_state")) & (F.col("first_at") < F.col("second_at")) & (apart <= seconds))
            .select("card_id", "first_id", "second_id", "first_state", "second_state", apart.alias("seconds_apart")))

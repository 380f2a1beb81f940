"""How far two groups of rows differ, column by column."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardwatch.operators.joins import write_and_read
from cardwatch.session import scratch_path


def distribution_shift(old: DataFrame, new: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compare the values of each column between ``old`` and ``new`` rows; null is a value like any other.

    Returns per column the distinct values on each side (``old_values``, ``new_values``), those
    found only in ``new`` (``unseen_values``) and the rows that hold them (``unseen_rows``), and
    ``shift``: half the sum of the absolute differences between a value's shares of both sides,
    from 0 (spread alike) to 1 (nothing in common); null if a side has no rows.

    One pass counts all columns' values, added up in each task before they are shuffled.
    """
    def values(side: DataFrame, is_new: int) -> DataFrame:
        entries = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value")) for c in columns])
        return side.select(F.explode(entries).alias("e"), F.lit(is_new).alias("is_new")).select("e.*", "is_new")

    counted = values(old, 0).unionAll(values(new, 1)).groupBy("column_name", "value").agg(
        F.sum(1 - F.col("is_new")).alias("old"), F.sum("is_new").alias("new"))
    counts = write_and_read(counted, scratch_path(old.sparkSession, "shift"))
    totals = counts.groupBy("column_name").agg(F.sum("old").alias("all_old"), F.sum("new").alias("all_new"))
    difference = F.abs(F.try_divide("old", "all_old") - F.try_divide("new", "all_new"))
    found = counts.join(F.broadcast(totals), "column_name").groupBy("column_name").agg(
        F.count_if(F.col("old") > 0).alias("old_values"), F.count_if(F.col("new") > 0).alias("new_values"),
        F.count_if(F.col("old") == 0).alias("unseen_values"), F.sum(F.when(F.col("old") == 0, F.col("new")).otherwise(0)).alias("unseen_rows"),
        (F.sum(difference) / 2).alias("shift"))
    names = old.sparkSession.createDataFrame([(c,) for c in columns], "column_name string")
    count = lambda name: F.coalesce(name, F.lit(0)).cast("long").alias(name)
    return names.join(found, "column_name", "left").select(
        "column_name", *map(count, ("old_values", "new_values", "unseen_values", "unseen_rows")), "shift")

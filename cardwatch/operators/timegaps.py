"""Time since the previous event, globally or per entity, without one-task windows.

Global gap: rows ordered by (time, id); each row's gap is the seconds since
the previous row.  Only the first row of a timestamp (its smallest id) can
have a non-zero gap, equal to the distance to the previous *distinct*
timestamp.  So the work is done on the distinct timestamps (bounded by the
time span, not the row count): a partial aggregate finds each timestamp's
first id, a day-bucketed window finds each timestamp's predecessor, and the
small result is joined back on the timestamp.  A timestamp shared by a third
of all rows costs one partial-aggregate row per task, not one task.

Per-entity sequence: rows ordered by (time, id) within an entity (a card),
numbered and given the previous row's time.  The window runs per
(entity, day), and a table of one row per (entity, day) carries offsets and
last times across day boundaries, so a card active on many days is spread
over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardwatch.functions.parsing import seconds_between
from cardwatch.operators.ordered import BUCKET, in_ranges, previous_value, running_totals


def distinct_time_predecessors(df: DataFrame, time_col: str, id_col: str) -> DataFrame:
    """One row per distinct time: (time, first id at that time, previous distinct time)."""
    times = (df.groupBy(time_col).agg(F.min(id_col).alias("_first_id"))
             .withColumn(BUCKET, F.to_date(time_col)))
    with_prev = previous_value(times, time_col, [F.col(time_col)], out="_prev_time")
    return with_prev.select(time_col, "_first_id", "_prev_time")


def add_global_gap(df: DataFrame, predecessors: DataFrame, time_col: str, id_col: str,
                   out: str = "time_since_last_transaction") -> DataFrame:
    """Join the distinct-time table back and add the gap in seconds (0 for the first row)."""
    joined = df.join(predecessors, time_col, "left")
    gap = F.when(F.col(id_col) == F.col("_first_id"),
                 F.coalesce(seconds_between("_prev_time", time_col), F.lit(0.0))).otherwise(F.lit(0.0))
    return joined.select(*df.columns, gap.alias(out))


def global_gap(df: DataFrame, time_col: str, id_col: str,
               out: str = "time_since_last_transaction") -> DataFrame:
    """Seconds since the previous row of the whole table, ordered by (time, id)."""
    return add_global_gap(df, distinct_time_predecessors(df, time_col, id_col), time_col, id_col, out)


def sequence_within(df: DataFrame, entity: str, time_col: str, id_col: str,
                    sequence_out: str = "sequence", gap_out: str = "seconds_since_last") -> DataFrame:
    """1-based position and seconds since the previous row within each entity.

    Order is (time, id); the first row of an entity gets a NULL gap.
    """
    bucketed = df.withColumn(BUCKET, F.to_date(time_col)).withColumn("_one", F.lit(1))
    order = [F.col(time_col), F.col(id_col)]
    numbered = running_totals(bucketed, order, ["_one"], partition_by=[entity])
    with_prev = previous_value(numbered, time_col, order, partition_by=[entity], out="_prev_time")
    return (with_prev.withColumn(sequence_out, (F.col("before__one") + 1).cast("long"))
            .withColumn(gap_out, seconds_between("_prev_time", time_col))
            .drop(BUCKET, "_one", "before__one", "_prev_time"))


def time_order_position(df: DataFrame, time_col: str, id_col: str, out: str = "position") -> DataFrame:
    """0-based position of every row when the whole table is ordered by (time, id).

    The table is written in ranges of that order, so no task sorts more than a range.
    """
    order = [F.col(time_col), F.col(id_col)]
    ranked = running_totals(in_ranges(df, order).withColumn("_one", F.lit(1)), order, ["_one"])
    return ranked.select(*df.columns, F.col("before__one").alias(out))

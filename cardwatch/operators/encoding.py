"""Label encoding with stored dictionaries.

A column's code is the 0-based rank of its value among the column's distinct
values in the column's own order (numbers numerically, text by code point),
with NULL taking the last code.  Unlike ``StringIndexer``, numbers are not
ordered as text (2 precedes 10).  Dictionaries are kept as a DataFrame
``(column_name, int_value, num_value, str_value, code)`` so new rows can be
encoded the same way; a value unseen at fitting gets code k, the dictionary's
size.

Fitting is one pass: every row is exploded into one (column, value) row per
encoded column, distinct values are found with a partial aggregate and written
in sorted ranges, and codes come from the running count of :mod:`ordered` over
these, so no column's values need to fit in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cardwatch.operators.joins import broadcast_if_small, write_and_read
from cardwatch.operators.ordered import in_ranges, running_totals
from cardwatch.session import scratch_path

SLOTS = ("int_value", "num_value", "str_value")


def _slot(data_type: T.DataType) -> str:
    if isinstance(data_type, (T.LongType, T.IntegerType, T.ShortType, T.ByteType)):
        return "int_value"
    if isinstance(data_type, (T.DoubleType, T.FloatType, T.DecimalType)):
        return "num_value"
    if isinstance(data_type, T.StringType):
        return "str_value"
    raise TypeError(f"cannot encode a column of type {data_type.simpleString()}")


def _typed_value(column: str, slot: str) -> list:
    casts = {"int_value": "bigint", "num_value": "double", "str_value": "string"}
    return [(F.col(column) if s == slot else F.lit(None)).cast(casts[s]).alias(s) for s in SLOTS]


def fit_dictionaries(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Fit one dictionary per column of ``df``; see the module notes for the codes."""
    types = {f.name: f.dataType for f in df.schema.fields}
    entries = F.array(*[F.struct(F.lit(c).alias("column_name"), *_typed_value(c, _slot(types[c])))
                        for c in columns])
    values = df.select(F.explode(entries).alias("e")).select("e.*").distinct()
    is_null = F.col(SLOTS[0]).isNull() & F.col(SLOTS[1]).isNull() & F.col(SLOTS[2]).isNull()
    values = write_and_read(values, scratch_path(df.sparkSession, "values"))
    present = values.where(~is_null)
    ranges = in_ranges(present, ["column_name", *SLOTS]).withColumn("_one", F.lit(1))
    ranked = running_totals(ranges, [F.col(s) for s in SLOTS], ["_one"], partition_by=["column_name"])
    coded = ranked.select("column_name", *SLOTS, F.col("before__one").cast("int").alias("code"))
    sizes = present.groupBy("column_name").agg(F.count(F.lit(1)).cast("int").alias("code"))
    nulls = (values.where(is_null).select("column_name")
             .join(sizes, "column_name", "left")
             .select("column_name", *[F.lit(None).cast(t).alias(s) for s, t in
                                      zip(SLOTS, ("bigint", "double", "string"))],
                     F.coalesce("code", F.lit(0)).alias("code")))
    return coded.unionByName(nulls)


def dictionary_view(dictionary: DataFrame) -> DataFrame:
    """The dictionary as (column_name, value text, code): numbers as decimal text."""
    value = F.coalesce(F.col("int_value").cast("string"), F.col("num_value").cast("string"),
                       F.col("str_value"))
    return dictionary.select("column_name", value.alias("value"), "code")


def dictionary_sizes(dictionary: DataFrame) -> dict[str, int]:
    """Number of codes per column: one small row per column reaches the driver."""
    return {r["column_name"]: r["n"] for r in
            dictionary.groupBy("column_name").agg(F.count(F.lit(1)).alias("n")).collect()}


def apply_dictionaries(df: DataFrame, dictionary: DataFrame, columns: Sequence[str],
                       suffix: str = "_encoded", max_broadcast_rows: int = 2_000_000) -> DataFrame:
    """Add ``<column><suffix>`` codes to ``df`` from a fitted dictionary.

    Each column's dictionary is joined with null-safe equality, broadcast when
    its row count is at most ``max_broadcast_rows`` and shuffle-joined
    otherwise.  Values absent from the dictionary get code k (its size).
    Pass a dictionary that was written and read back, so the size check and
    the joins read stored rows instead of refitting.
    """
    types = {f.name: f.dataType for f in df.schema.fields}
    sizes = dictionary_sizes(dictionary)
    out = df
    for c in columns:
        slot = _slot(types[c])
        entries = (dictionary.where(F.col("column_name") == c)
                   .select(F.col(slot).alias(f"_dv_{c}"), F.col("code").alias(f"_dc_{c}")))
        entries = broadcast_if_small(entries, max_broadcast_rows, known_rows=sizes.get(c, 0))
        key = F.col(c).cast({"int_value": "bigint", "num_value": "double", "str_value": "string"}[slot])
        out = (out.join(entries, key.eqNullSafe(F.col(f"_dv_{c}")), "left")
               .withColumn(c + suffix, F.coalesce(F.col(f"_dc_{c}"), F.lit(sizes.get(c, 0))).cast("int"))
               .drop(f"_dv_{c}", f"_dc_{c}"))
    return out

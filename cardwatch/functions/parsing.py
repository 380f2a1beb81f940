"""Column expressions that type the raw export text.

All of them are built-in Spark SQL expressions, so they run inside whole-stage
code generation; none needs a Python UDF.  Each parser comes with a validity
test so that ingest jobs can route unreadable rows to a quarantine instead of
failing the job or silently producing NULLs.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A decimal number after currency symbols and thousands separators are removed:
# optional sign, digits with an optional fraction, or a bare fraction.
DECIMAL_PATTERN = r"^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)$"
# A whole number, optionally signed.
INTEGER_PATTERN = r"^[+-]?[0-9]+$"
# Local time as the exports write it.
LOCAL_TIME_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$"
# Month/year with or without a leading zero on the month.
MONTH_YEAR_PATTERN = r"^([0-9]{1,2})/([0-9]{4})$"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def money_text(c: str | Column) -> Column:
    """The money text with every '$' and ',' removed."""
    return F.translate(_col(c), "$,", "")


def is_money(c: str | Column) -> Column:
    """True when the text is a number once '$' and ',' are removed; NULL for NULL."""
    return money_text(c).rlike(DECIMAL_PATTERN)


def parse_money(c: str | Column) -> Column:
    """Money text such as '$-1,234.50' as a double; NULL when NULL or unreadable."""
    text = money_text(c)
    return F.when(text.rlike(DECIMAL_PATTERN), text.cast("double"))


def is_integer_text(c: str | Column) -> Column:
    """True when the text holds a whole number that fits a 64-bit integer."""
    return parse_integer(c).isNotNull()


def parse_integer(c: str | Column) -> Column:
    """Whole-number text as a bigint; NULL when not an integer or out of range."""
    text = _col(c)
    return F.when(text.rlike(INTEGER_PATTERN), text.try_cast("bigint"))


def local_time(c: str | Column) -> Column:
    """The time that a text known to have the form 'YYYY-MM-DD HH:MM:SS' names, or NULL if it names none."""
    text = _col(c)
    parts = [text.substr(1, 4), text.substr(6, 2), text.substr(9, 2),
             text.substr(12, 2), text.substr(15, 2), text.substr(18, 2)]
    ints = [p.try_cast("int") for p in parts]
    # The cast is several times as fast; only the parts read second 60 as the next minute.
    return F.coalesce(text.try_cast("timestamp_ntz"),
                      F.try_make_timestamp_ntz(*ints[:5], ints[5].cast("decimal(16,6)")))


def parse_local_time(c: str | Column) -> Column:
    """'YYYY-MM-DD HH:MM:SS' text as a timestamp without time zone.

    NULL when the text has another form or names no real instant (such as a
    30th of February), so no session time zone can shift the wall-clock value.
    """
    return F.when(_col(c).rlike(LOCAL_TIME_PATTERN), local_time(c))


def parse_month_year(c: str | Column) -> Column:
    """'3/2027' or '03/2027' as the first day of that month; NULL when unreadable.

    A month outside 1 to 12 makes the value unreadable.
    """
    text = _col(c)
    month = F.regexp_extract(text, MONTH_YEAR_PATTERN, 1)
    year = F.regexp_extract(text, MONTH_YEAR_PATTERN, 2)
    ok = text.rlike(MONTH_YEAR_PATTERN) & month.cast("int").between(1, 12)
    return F.when(ok, F.make_date(year.cast("int"), month.cast("int"), F.lit(1)))


def label_code(c: str | Column) -> Column:
    """Fraud label text as a code: 1 for exactly 'Yes', 0 for exactly 'No',
    -1 for any other text (case and spaces matter), NULL for NULL."""
    text = _col(c)
    return (F.when(text.isNull(), F.lit(None).cast("int"))
            .when(text == "Yes", F.lit(1))
            .when(text == "No", F.lit(0))
            .otherwise(F.lit(-1)))


def time_parts(c: str | Column) -> list[Column]:
    """Calendar parts of a timestamp as written: year, month, day, hour, minute, second."""
    ts = _col(c)
    return [F.year(ts).alias("year"), F.month(ts).alias("month"),
            F.dayofmonth(ts).alias("day"), F.hour(ts).alias("hour"),
            F.minute(ts).alias("minute"), F.second(ts).cast("int").alias("second")]


def seconds_between(start: str | Column, end: str | Column) -> Column:
    """Seconds from ``start`` to ``end`` as a double, exact to the microsecond."""
    return F.timestamp_diff("MICROSECOND", _col(start), _col(end)) / F.lit(1_000_000.0)

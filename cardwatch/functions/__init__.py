"""Column expressions: parsing of raw export text and calendar helpers."""

from cardwatch.functions.parsing import (
    is_money, label_code, parse_integer, parse_local_time, parse_money,
    parse_month_year, seconds_between, time_parts,
)

__all__ = ["is_money", "label_code", "parse_integer", "parse_local_time", "parse_money",
           "parse_month_year", "seconds_between", "time_parts"]

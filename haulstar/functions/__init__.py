"""Column expressions shared by the operators: text parsing, exact money and safe ratios."""

from haulstar.functions.money import exact_ratio, exact_sum, money, ratio, round_half_up
from haulstar.functions.text import (
    parse_bool,
    parse_date,
    parse_double,
    parse_int,
    parse_timestamp,
    shortest_number_text,
)

__all__ = [
    "exact_ratio",
    "exact_sum",
    "money",
    "parse_bool",
    "parse_date",
    "parse_double",
    "parse_int",
    "parse_timestamp",
    "ratio",
    "round_half_up",
    "shortest_number_text",
]

"""Column expressions shared by every job."""

from tillroll.functions.display import percent_one_decimal, pounds_pence, pounds_whole
from tillroll.functions.money import MONEY_TYPE, as_double, money_sum, safe_ratio, to_money
from tillroll.functions.parsing import parse_number, parse_timestamp
from tillroll.functions.text import WHITESPACE, product_label, strip_name, strip_whitespace

__all__ = [
    "MONEY_TYPE", "WHITESPACE", "as_double", "money_sum", "parse_number", "parse_timestamp",
    "percent_one_decimal", "pounds_pence", "pounds_whole", "product_label", "safe_ratio",
    "strip_name", "strip_whitespace", "to_money",
]

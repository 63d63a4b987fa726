"""Column expressions shared by the operators."""

from amity.functions.categories import category_items, category_list, unwrap
from amity.functions.text import (ljust, python_float_text, python_str_list, split_literal,
                                  strip_ws)
from amity.functions.timeparts import hours_between, utc_date, utc_month

__all__ = [
    "category_items", "category_list", "unwrap", "ljust", "python_float_text",
    "python_str_list", "split_literal", "strip_ws", "hours_between", "utc_date", "utc_month",
]

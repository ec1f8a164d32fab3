"""Column expressions: parsing, cleaning, calendar keys, exact money and ratios."""

from rowgate.functions.columns import (
    absolute_quantity,
    day_key,
    fill_blank_payment,
    month_key,
    normalize_country,
    parse_order_timestamp,
    segment_label,
)
from rowgate.functions.money import (
    cents,
    half_up_div,
    mean_money,
    money,
    money_total,
    ratio_text,
    round_whole,
    scaled_ratio,
)

__all__ = [
    "absolute_quantity",
    "cents",
    "day_key",
    "fill_blank_payment",
    "half_up_div",
    "mean_money",
    "money",
    "money_total",
    "month_key",
    "normalize_country",
    "parse_order_timestamp",
    "ratio_text",
    "round_whole",
    "scaled_ratio",
    "segment_label",
]

"""Column expressions shared by the models (all built-in Spark functions)."""

from storefront.functions.numeric import rate, rounded_money, truncated_mean
from storefront.functions.text import benefit_rule, mask, step_label
from storefront.functions.time import (
    date_of,
    day_of_epoch,
    epoch_day_start,
    local_time_of_epoch,
    shift_day,
)

__all__ = [
    "benefit_rule",
    "date_of",
    "day_of_epoch",
    "epoch_day_start",
    "local_time_of_epoch",
    "mask",
    "rate",
    "rounded_money",
    "shift_day",
    "step_label",
    "truncated_mean",
]

"""Column helpers shared by every layer: exact money, rounding, ratios, dates, labels."""

from tillroll.functions.numeric import (
    MONEY,
    dsum,
    money,
    pct,
    ratio,
    rnd,
    to_double,
)
from tillroll.functions.dates import month_start, month_diff, week_start, quarter_start, hours_between, days_between
from tillroll.functions.labels import region_of, signup_channel, visit_channel, funnel_step

__all__ = [
    "MONEY", "dsum", "money", "pct", "ratio", "rnd", "to_double",
    "month_start", "month_diff", "week_start", "quarter_start", "hours_between", "days_between",
    "region_of", "signup_channel", "visit_channel", "funnel_step",
]

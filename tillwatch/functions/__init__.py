"""Column functions: take and return Spark ``Column`` expressions, JVM-side only."""

from tillwatch.functions.labels import (
    checkout_hour,
    is_valid_checkout_label,
    is_valid_minute_label,
    minute_bucket,
    minute_label,
    minute_of_label,
    hour_of_label,
)
from tillwatch.functions.numeric import (
    null_safe_pct,
    pct_change,
    softmax_array,
)
from tillwatch.functions.timeparts import utc_date, utc_hour, utc_minute_of_day, utc_hour_start, utc_minute_start

__all__ = [
    "checkout_hour",
    "is_valid_checkout_label",
    "is_valid_minute_label",
    "minute_bucket",
    "minute_label",
    "minute_of_label",
    "hour_of_label",
    "null_safe_pct",
    "pct_change",
    "softmax_array",
    "utc_date",
    "utc_hour",
    "utc_minute_of_day",
    "utc_hour_start",
    "utc_minute_start",
]

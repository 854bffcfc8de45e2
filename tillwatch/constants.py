"""Names shared by every job: statuses, feature names and fixed parameters."""

from __future__ import annotations

# The seven transaction statuses, in the column order of every wide table.
STATUSES = (
    "approved",
    "denied",
    "reversed",
    "failed",
    "processing",
    "refunded",
    "backend_reversed",
)

# The six statuses other than approved; rolling statistics and ratios use them.
OTHER_STATUSES = ("denied", "reversed", "failed", "processing", "refunded", "backend_reversed")

# Rows in a rolling frame: the row itself and the 14 rows before it.
ROLL_ROWS = 15

# Guard added to approvals before dividing by them.
APPROVED_EPSILON = 0.001

# Share of the softmax over reconstruction errors above which a feature is flagged.
SHARE_THRESHOLD = 0.015

# Width of the sigma rule, in standard deviations of the training error.
SIGMA_K = 3.0

# Number of features the detector expects.
N_FEATURES = 87

# The nine feature families, named by the text before the first underscore.
FAMILIES = (
    "approved",
    "backend",
    "denied",
    "failed",
    "hour",
    "processing",
    "refunded",
    "reversed",
    "total",
)

# Families drawn on the monitoring chart as 0/1 flag columns, in chart order.
CHART_FAMILIES = ("failed", "denied", "reversed", "approved", "refunded")

# Statuses summed for the status-mix views.
MIX_STATUSES = ("approved", "denied", "reversed", "failed")

# Fixed warning text of an alert digest.
ALERT_MESSAGE = "Anomalies found in POS data, please check dashboards for insights"

# Feeds that deliver status counts, by priority (earlier feed wins).
SOURCE_PRIORITY = {"feed_a": 1, "feed_b": 2}
OTHER_SOURCE_PRIORITY = 3


def rolling_columns() -> list[str]:
    """The 30 rolling statistic columns, in model order."""
    cols = [f"{s}_approved_roll30_corr" for s in OTHER_STATUSES]
    for kind in ("cumsum", "avg", "min", "max"):
        cols += [f"{s}_roll30_{kind}" for s in OTHER_STATUSES]
    return cols


ROLLING_COLUMNS = tuple(rolling_columns())

HOUR_COLUMNS = tuple(f"hour_{h:02d}" for h in range(24))


def feature_family(name: str) -> str:
    """Family of a feature: its name up to the first underscore."""
    return name.split("_", 1)[0]

"""tillwatch: point-of-sale transaction monitoring and anomaly detection on Spark.

Status counts per terminal and minute become an enriched time series (seven
status counts plus 15-row rolling statistics), which is turned into 87 model
features, scored with a PCA reconstruction-error detector and collapsed into
per-family verdicts, alert digests and monitoring views.  Hourly checkout
reports and raw checkout events are compared with historical baselines to find
sales outages.  Everything runs as Spark DataFrame jobs, batch or streaming.
"""

__version__ = "0.1.0"

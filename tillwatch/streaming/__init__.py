"""Structured Streaming jobs: the live side of the monitor.

Inputs are folders (or single files) of Parquet that grow as feeds deliver;
each job runs until everything present has been processed
(``availableNow``) and can be started again later: progress, deduplication
state and per-terminal rolling state live in the checkpoint, so a restart
neither loses nor repeats rows.
"""

"""Where jobs read their inputs and write their tables.

Input tables are Parquet datasets named ``<data_dir>/<table>.parquet``.  Output
tables (enriched series, verdicts, quarantines, outboxes, model versions) go to
a workspace folder that every executor can reach: the ``spark.tillwatch.output.dir``
setting when given, else a ``tillwatch`` folder inside the cluster's shared
``spark.checkpoint.dir``.  Only a local-mode session with neither setting gets
a fresh temporary folder of its own; on a cluster that is an error, since a
machine-local folder is not shared.
"""

from __future__ import annotations

import hashlib
import os
import tempfile

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

OUTPUT_DIR_KEY = "spark.tillwatch.output.dir"


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder; set to a temporary one only in local mode when unset."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir() or configured
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; set it to a folder shared by all executors"
        )
    path = tempfile.mkdtemp(prefix="tillwatch-checkpoint-")
    sc.setCheckpointDir(path)
    return path


def output_root(spark: SparkSession) -> str:
    """Root folder for the tables jobs write."""
    configured = spark.conf.get(OUTPUT_DIR_KEY, None)
    if configured:
        return configured.rstrip("/")
    base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        base = checkpoint_dir(spark)
    return base.rstrip("/") + "/tillwatch"


def table_dir(spark: SparkSession, data_dir: str, table: str) -> str:
    """Output folder of one table written from the inputs in ``data_dir``.

    Output for different input folders is kept apart, so jobs over two data
    sets never overwrite each other's tables.
    """
    tag = hashlib.sha1(os.path.abspath(data_dir).encode()).hexdigest()[:12]
    return f"{output_root(spark)}/{tag}/{table}"


def read_table(spark: SparkSession, data_dir: str, table: str, schema: StructType | None = None) -> DataFrame:
    """Read input table ``table`` from ``data_dir``, with an explicit schema when given."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(f"{data_dir.rstrip('/')}/{table}.parquet")


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder so later stages survive lost executors."""
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)

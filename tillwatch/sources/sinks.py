"""Table writers with rerun-safe semantics.

Every job output is a Parquet table in the workspace.  ``replace_table``
rewrites a whole table; ``replace_day`` rewrites one day's partition, also with
no rows; ``replace_partitions`` rewrites only the partitions present in the new
rows (dynamic partition overwrite).  ``append_outbox`` logs warnings once per
minute.  ``record_run`` appends one row of counts per
job run to a run log, which is how jobs report what they accepted and rejected.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType, TimestampType

from tillwatch.workspace import cut_lineage, table_dir


def replace_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Writes ``df`` over the table at ``path`` and returns the table as read back, which may be empty."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def replace_day(df: DataFrame, path: str, day: _dt.date) -> None:
    """Makes ``df`` the whole content of ``day`` in the table at ``path``, which is partitioned by ``day``."""
    df.drop("day").write.mode("overwrite").parquet(f"{path}/day={day.isoformat()}")


def replace_partitions(df: DataFrame, path: str, partition_by: list[str]) -> None:
    """Rewrites only the partitions of ``path`` that ``df`` has rows for."""
    spark = df.sparkSession
    previous = spark.conf.get("spark.sql.sources.partitionOverwriteMode")
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    try:
        df.write.mode("overwrite").partitionBy(*partition_by).parquet(path)
    finally:
        spark.conf.set("spark.sql.sources.partitionOverwriteMode", previous)


def table_exists(spark: SparkSession, path: str) -> bool:
    """True when a Parquet table has been written at ``path``."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath)


def append_outbox(spark: SparkSession, path: str, digests: DataFrame) -> DataFrame:
    """Appends the digests whose minute is not yet in the outbox; returns all given digests, computed once."""
    fresh = cut_lineage(digests)
    new = fresh
    if table_exists(spark, path):
        new = fresh.join(spark.read.schema(fresh.schema).parquet(path).select("digest_minute"), "digest_minute", "left_anti")
    new.write.mode("append").parquet(path)
    return fresh


RUN_LOG_SCHEMA = StructType(
    [
        StructField("job", StringType()),
        StructField("run_at", TimestampType()),
        StructField("measure", StringType()),
        StructField("value", LongType()),
    ]
)


def record_run(spark: SparkSession, data_dir: str, job: str, counts: dict[str, int]) -> DataFrame:
    """Appends one row per measure (accepted, rejected, ...) of a job run to the run log."""
    now = _dt.datetime.now(_dt.timezone.utc).replace(tzinfo=None)
    rows = [(job, now, k, int(v)) for k, v in counts.items()]
    log = spark.createDataFrame(rows, RUN_LOG_SCHEMA)
    log.write.mode("append").parquet(table_dir(spark, data_dir, "run_log"))
    return log

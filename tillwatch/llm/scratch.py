"""Intermediate tables in the cluster's shared checkpoint folder.

A table written here survives the loss of any executor, and later steps read
back only the columns they need.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwatch.workspace import checkpoint_dir

#: Rows of ids up to which every task gets a copy (some 10 MB).
SMALL_ROWS = 500_000


def copied_if_small(ids: DataFrame) -> DataFrame:
    """Has every task get a copy of a stored table of ids if it is small enough; else joins with it shuffle."""
    return F.broadcast(ids) if ids.limit(SMALL_ROWS + 1).count() <= SMALL_ROWS else ids


class Scratch:
    """Tables of one run, in a new folder of their own."""

    def __init__(self, spark: SparkSession):
        self.spark = spark
        self.root = f"{checkpoint_dir(spark).rstrip('/')}/corpus-{uuid.uuid4().hex}"
        self.tables = 0
        self.replaced: dict[str, str] = {}

    def keep(self, df: DataFrame, name: str) -> DataFrame:
        """Writes ``df`` as a table of its own and returns the stored table."""
        self.tables += 1
        path = f"{self.root}/{self.tables:03d}-{name}"
        df.write.parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)

    def replace(self, df: DataFrame, name: str) -> DataFrame:
        """Like ``keep``, and then removes the table that this method wrote under the name before.

        Loops whose every step reads only the last table hold two at a time this way.
        """
        table = self.keep(df, name)
        before = self.replaced.get(name)
        self.replaced[name] = f"{self.root}/{self.tables:03d}-{name}"
        if before:
            path = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(before)
            path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)
        return table

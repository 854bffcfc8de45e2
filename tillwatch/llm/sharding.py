"""Uniform shuffling of a table into shards, in two passes.

The first pass scatters the records over buckets small enough for memory, by a
seeded hash; the second shuffles each bucket on its own (Fisher-Yates) and
writes it.  Together they give a random order of all records without sorting
the table, and dealing that order out in turn fills the shards evenly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillwatch.llm.scratch import Scratch

#: Bytes of records that one bucket holds on average.
BUCKET_BYTES = 16 << 20


def shuffle_into_shards(records: DataFrame, shards: int = 8, seed: int = 1, bucket_bytes: int = BUCKET_BYTES, text: str = "text") -> DataFrame:
    """All records in random order, with their ``shard`` (from 0) and ``slot`` (gapless from 0 within the shard).

    Shard sizes differ by at most one record.  Bucket sizes follow from the
    bytes in ``text``.  Records are told apart by their place in the input, not
    by their content, so equal rows, nulls and one large source spread like all
    others.  Read ``records`` from a stored table, so that a repeated task finds
    them in the same places.  An empty table gives an empty one; columns already
    named ``shard`` or ``slot`` are replaced.
    """
    if shards < 1:
        raise ValueError("shards must be at least 1")
    records = records.drop("shard", "slot")
    size = records.agg(F.sum(F.coalesce(F.octet_length(text), F.lit(0)) + 32)).first()[0] or 0
    buckets = max(1, -(-size // bucket_bytes))
    place = F.monotonically_increasing_id()
    scattered = records.select(F.struct(*records.columns).alias("record"), place.alias("place")).withColumn(
        "bucket", F.pmod(F.xxhash64(F.lit(seed), "place"), F.lit(buckets)).cast("int")
    )
    shuffled = (
        scattered.repartition(buckets, "bucket")
        .groupBy("bucket")
        .agg(F.collect_list(F.struct("place", "record")).alias("records"))
        .select("bucket", F.posexplode(F.shuffle(F.sort_array("records"), F.lit(seed))).alias("at", "item"))
        .select("bucket", "at", "item.record")
    )
    written = Scratch(records.sparkSession).keep(shuffled, "shuffled")
    before = F.sum("rows").over(Window.orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1))
    starts = written.groupBy("bucket").agg(F.count("*").alias("rows")).select("bucket", F.coalesce(before, F.lit(0)).alias("start"))
    position = F.col("start") + F.col("at")
    return written.join(starts, "bucket").select(
        "record.*", F.pmod(position, F.lit(shards)).cast("int").alias("shard"), F.floor(position / shards).alias("slot")
    )

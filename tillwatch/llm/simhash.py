"""SimHash fingerprints of texts, and the search for fingerprints nearby.

Each term of a text votes with its weight on the sign of every bit, by its own
hash; texts that share much of their wording agree on most bits.  To find all
fingerprints within a Hamming radius, every fingerprint is cut into one block
more than the radius: near ones have at least one block in common, so a table
sorted by each block in turn finds them all.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from operator import add

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from tillwatch.llm.words import mix, shingle_hashes

#: Bits of a fingerprint, and the words of a term.
BITS, TERM_WORDS = 256, 2


def fingerprint(text: str | None) -> str:
    """The text's fingerprint in hexadecimal; terms are word pairs, weighted by 1 + ln(count). Zeros without a word."""
    terms, counts = np.unique(shingle_hashes(text, TERM_WORDS), return_counts=True)
    votes = np.zeros(BITS, np.float64)
    for at in range(0, len(terms), 1 << 14):
        hashes = np.stack([mix(terms[at : at + (1 << 14)] + np.uint64(k)) for k in range(BITS // 64)], axis=1)
        signs = np.unpackbits(hashes.view(np.uint8), axis=1).astype(np.float32)
        weights = (1 + np.log(counts[at : at + (1 << 14)])).astype(np.float32)
        votes += 2.0 * (weights @ signs) - weights.sum()
    return np.packbits(votes > 0).tobytes().hex()


def bits_apart(a: Column, b: Column) -> Column:
    """The Hamming distance of two fingerprints."""

    def numbers(c: Column) -> list[Column]:
        return [F.conv(F.substring(c, i, 8), 16, 10).cast("long") for i in range(1, BITS // 4, 8)]

    return reduce(add, [F.bit_count(x.bitwiseXOR(y)) for x, y in zip(numbers(a), numbers(b))])


def add_fingerprint(docs: DataFrame, text: str = "text", name: str = "fingerprint") -> DataFrame:
    """Adds the fingerprint of the whole text in column ``text`` as column ``name``.

    Equal texts have equal fingerprints; null texts count as empty.  Rows are
    independent, an empty table gives an empty one, and a column already named
    ``name`` is replaced.
    """
    source = docs.drop(name)

    def printed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield batch.assign(**{name: [fingerprint(t) for t in batch[text]]})

    return source.mapInPandas(printed, StructType([*source.schema, StructField(name, StringType())]))


def shared_bits(a: Column, b: Column) -> Column:
    """The share of bits that two fingerprints have in common, from 0 to 1."""
    return 1 - bits_apart(a, b) / BITS


def within_radius(queries: DataFrame, fingerprints: DataFrame, radius: int, column: str = "fingerprint") -> DataFrame:
    """All pairs of a query's and a table's fingerprint at most ``radius`` bits apart: ``query``, ``fingerprint``, ``distance``.

    Both sides are reduced to their distinct fingerprints first, so copies cost
    nothing.  A pair is reported once, from the first block that it shares.
    Null fingerprints match nothing.
    """
    if not 0 <= radius < BITS // 8:
        raise ValueError(f"radius must be from 0 to {BITS // 8 - 1}")
    borders = [round(k * BITS / 4 / (radius + 1)) for k in range(radius + 2)]  # in hexadecimal digits
    lengths = [(k, borders[k], borders[k + 1] - borders[k]) for k in range(radius + 1)]

    def tables(df: DataFrame, name: str) -> DataFrame:
        distinct = df.select(F.col(column).alias(name)).where(F.col(name).isNotNull()).distinct()
        blocks = F.array(*[F.struct(F.lit(k).alias("table"), F.substring(name, at + 1, n).alias("block")) for k, at, n in lengths])
        return distinct.select(name, F.explode(blocks).alias("key")).select(name, "key.table", "key.block")

    pairs = tables(queries, "query").join(tables(fingerprints, "fingerprint"), ["table", "block"])
    first = F.coalesce(*[F.when(F.substring("query", at + 1, n) == F.substring("fingerprint", at + 1, n), F.lit(k)) for k, at, n in lengths])
    return pairs.where(F.col("table") == first).withColumn("distance", bits_apart(F.col("query"), F.col("fingerprint"))).where(F.col("distance") <= radius).select("query", "fingerprint", "distance")

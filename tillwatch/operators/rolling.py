"""Row-based rolling statistics per terminal, split so no terminal needs one task.

A frame is the row and the rows before it in bucket order (rows, not minutes:
gaps are skipped and frames cross days).  A plain window partitioned by
series_id would send a terminal's whole history to one task.  Instead a
terminal's time is cut into chunks of ``chunk_rows`` minutes, which hold at most
as many rows.  Spark deals the chunks out once and orders them; the statistics are
array operations on batches of their rows.  Frames that reach back over the start
of a chunk are computed from the few rows at the chunks' edges.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from tillwatch.constants import OTHER_STATUSES, ROLL_ROWS
from tillwatch.functions.timeparts import utc_date

DEFAULT_CHUNK_ROWS = 8192


def number_rows(wide: DataFrame, order_col: str = "bucket") -> DataFrame:
    """Adds ``_rn``, the 0-based position of each row in its series by ``order_col``.

    Positions come from per-(series, day) counts: a window over a series' days
    (a few hundred rows a year) gives each day's offset, and a row number
    within the day adds the rest.
    """
    keyed = wide.withColumn("_day", utc_date(F.col(order_col)))
    per_day = keyed.groupBy("series_id", "_day").agg(F.count(F.lit(1)).alias("_n"))
    earlier_days = Window.partitionBy("series_id").orderBy("_day").rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets = per_day.select(
        "series_id", "_day", F.coalesce(F.sum("_n").over(earlier_days), F.lit(0)).alias("_offset")
    )
    in_day = Window.partitionBy("series_id", "_day").orderBy(order_col)
    return (
        keyed.join(offsets, ["series_id", "_day"])
        .withColumn("_rn", F.col("_offset") + F.row_number().over(in_day) - 1)
        .drop("_offset", "_day")
    )


def chunked(numbered: DataFrame, preceding: int, chunk_rows: int = DEFAULT_CHUNK_ROWS) -> DataFrame:
    """Assigns rows to chunks (``_chunk``) and copies each chunk's tail into the next chunk.

    ``_home`` is the row's own chunk; a copy has ``_chunk != _home`` and only
    serves as frame context.
    """
    if chunk_rows <= preceding:
        raise ValueError("chunk_rows must exceed the frame's preceding rows")
    home = F.floor(F.col("_rn") / F.lit(chunk_rows)).cast("long")
    tail = (F.col("_rn") % F.lit(chunk_rows)) >= F.lit(chunk_rows - preceding)
    return numbered.withColumn("_home", home).withColumn(
        "_chunk", F.explode(F.when(tail, F.array(home, home + 1)).otherwise(F.array(home)))
    )


def frame_window(preceding: int):
    """Frame of the row and ``preceding`` rows before it, inside one chunk."""
    return Window.partitionBy("series_id", "_chunk").orderBy("_rn").rowsBetween(-preceding, 0)


def _chunk_edges(dealt: DataFrame, preceding: int) -> DataFrame:
    """The first and the last ``preceding`` rows of every chunk; ``_opening`` marks the first.

    The frames of a chunk's opening rows reach back to rows before it.  Those
    are among the last of earlier chunks, so the edges hold these frames whole.
    """
    in_chunk = Window.partitionBy("series_id", "_chunk").orderBy("bucket")
    opening = F.row_number().over(in_chunk) <= preceding
    closing = F.lead("bucket", preceding).over(in_chunk).isNull()
    return dealt.select("*", opening.alias("_opening"), closing.alias("_closing")).where("_opening OR _closing").drop("_closing")


def _correlation(n: int, sxy: np.ndarray, sx: np.ndarray, sy: np.ndarray, sxx: np.ndarray, syy: np.ndarray) -> np.ndarray:
    """Pearson correlations from integer moments over full frames; 0 when a side is constant."""
    num = (n * sxy - sx * sy).astype(float)
    product = (n * sxx - sx * sx).astype(float) * (n * syy - sy * sy).astype(float)
    constant = product == 0
    return np.where(constant, 0.0, np.clip(num / np.sqrt(np.where(constant, 1.0, product)), -1.0, 1.0))


#: Counts up to which a batch's sums of products surely fit 64 bits; greater ones are summed as Python integers.
SAFE_COUNT = 10**6


def _frame_statistics(n: int, statuses: tuple[str, ...], against: str, true_failed_min: bool, within: tuple[str, ...]):
    """A function that adds the statistics to batches of rows ordered by the columns ``within`` and minute.

    The last ``n - 1`` rows of a batch are held for the frames of the next one.
    With a column ``_opening`` the rows that it marks are returned, and those
    without a full frame have zeros; else all rows with a full frame are.
    """
    used = [*within, against, *statuses]

    def statistics(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = {c: np.zeros(0, dtype=np.int64) for c in used}
        for batch in batches:
            seen = {c: np.concatenate([held[c], batch[c].to_numpy(zero_copy_only=False)]) for c in used}
            held = {c: x[max(len(x) - n + 1, 0) :] for c, x in seen.items()}
            full = max(len(seen[against]) - n + 1, 0)
            inside = np.ones(full, dtype=bool)
            for c in within:
                inside &= seen[c][len(seen[c]) - full :] == seen[c][:full]

            def counts(name: str) -> np.ndarray:
                x = seen[name].astype(np.int64)
                return x.astype(object) if np.abs(x).max(initial=0) > SAFE_COUNT else x

            def over_frames(combine, x: np.ndarray) -> np.ndarray:
                return reduce(combine, [x[i : i + full] for i in range(n)])

            def frame_sums(x: np.ndarray) -> np.ndarray:
                sums = np.concatenate([np.zeros(1, dtype=x.dtype), np.cumsum(x)])
                return sums[len(sums) - full :] - sums[:full]

            a = counts(against)
            sa, saa = frame_sums(a), frame_sums(a * a)
            kinds: dict[str, list[np.ndarray]] = {kind: [] for kind in ("corr", "sum", "avg", "min", "max")}
            for s in statuses:
                x = counts(s)
                sx = frame_sums(x)
                mean = sx.astype(float) / n
                kinds["corr"].append(_correlation(n, frame_sums(a * x), sa, sx, saa, frame_sums(x * x)))
                kinds["sum"].append(sx)
                kinds["avg"].append(mean)
                kinds["min"].append(mean if s == "failed" and not true_failed_min else over_frames(np.minimum, x))
                kinds["max"].append(over_frames(np.maximum, x))
            names = [c for c in batch.schema.names if c not in ("_chunk", "_opening")]
            columns = [batch[c] for c in names]
            for values in (v for kind in kinds.values() for v in kind):
                column = np.zeros(batch.num_rows)
                column[batch.num_rows - full :] = np.where(inside, values, 0)
                columns.append(pa.array(column))
            result = pa.RecordBatch.from_arrays(columns, names + _statistic_names(statuses))
            whole = np.append(np.zeros(batch.num_rows - full, dtype=bool), inside)
            yield result.filter(batch["_opening"] if "_opening" in batch.schema.names else pa.array(whole))

    return statistics


def _statistic_names(statuses) -> list[str]:
    names = [f"{s}_approved_roll30_corr" for s in statuses]
    return names + [f"{s}_roll30_{kind}" for kind in ("cumsum", "avg", "min", "max") for s in statuses]


def rolling_statistics(
    wide: DataFrame,
    n: int = ROLL_ROWS,
    statuses=OTHER_STATUSES,
    against: str = "approved",
    chunk_rows: int = DEFAULT_CHUNK_ROWS,
    true_failed_min: bool = True,
) -> DataFrame:
    """Adds the 30 rolling columns over each series' last ``n`` rows (warm-up rows give 0).

    For each status s: ``{s}_approved_roll30_corr`` (Pearson with approvals,
    0 when either side is constant), ``{s}_roll30_cumsum`` (moving sum),
    ``{s}_roll30_avg``, ``{s}_roll30_min`` and ``{s}_roll30_max``.  A row with
    fewer than ``n - 1`` earlier rows in its series is in warm-up.  With
    ``true_failed_min=False`` the failed minimum repeats the original service's
    slip of using the mean.  ``wide`` has one row per terminal and minute.
    """
    chunk = F.floor(F.unix_seconds("bucket") / F.lit(60 * chunk_rows)).alias("_chunk")
    dealt = wide.select("*", chunk).repartition("series_id", "_chunk")
    layout = StructType([*wide.schema.fields, *[StructField(c, DoubleType()) for c in _statistic_names(statuses)]])

    def statistics(*within: str):
        return _frame_statistics(n, tuple(statuses), against, true_failed_min, within)

    inner = dealt.sortWithinPartitions("series_id", "_chunk", "bucket").mapInArrow(statistics("series_id", "_chunk"), layout)
    edges = _chunk_edges(dealt, n - 1).repartition("series_id").sortWithinPartitions("series_id", "bucket")
    return inner.unionByName(edges.mapInArrow(statistics("series_id"), layout))


def rolling_sums(
    wide: DataFrame,
    columns,
    n: int,
    suffix: str,
    count_col: str = "rows_in_frame",
    chunk_rows: int = DEFAULT_CHUNK_ROWS,
) -> DataFrame:
    """Sums of ``columns`` over each row and up to ``n - 1`` rows before it; partial frames count."""
    preceding = n - 1
    frames = chunked(number_rows(wide), preceding, chunk_rows)
    w = frame_window(preceding)
    exprs = [F.count(F.lit(1)).over(w).cast("int").alias(count_col)]
    exprs += [F.sum(F.col(c)).over(w).cast("long").alias(f"{c}{suffix}") for c in columns]
    out = frames.select("*", *exprs)
    return out.where(F.col("_chunk") == F.col("_home")).drop("_rn", "_chunk", "_home")

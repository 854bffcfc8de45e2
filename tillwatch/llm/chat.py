"""Multi-party dialogues as training examples, one perspective for each participant.

Every participant's example shows the dialogue with that speaker as the
assistant and all others as named users; a mask marks the characters that the
speaker wrote, which are the ones to learn.  A very long dialogue is told in
parts, each of which opens with the system's turns and those just before it.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: A role that sets the scene and takes no part.
SYSTEM = "system"

#: Characters of new turns after which a dialogue goes on in a further part.
PART_CHARS = 500_000

#: Characters of the turns just before a part, and of the system's turns, that it repeats at most; one turn of each at least.
CONTEXT_CHARS = 50_000

#: Characters that count for a turn besides its text.
TURN_CHARS = 40

_OPEN, _CLOSE = "<|im_start|>", "<|im_end|>"


def _plain(text: str) -> str:
    """``text`` with a backslash in each ``<|``, so that it cannot pass for a marker."""
    return text.replace("<|", "<\\|")


def render(turns: list[tuple[str | None, str | None]], speaker: str, context: int = 0) -> tuple[str, list[int], list[int]]:
    """The dialogue as ``speaker`` sees it, and where each of the speaker's own turns after the first ``context`` starts and ends in it."""
    parts, starts, ends, at = [], [], [], 0
    for k, (name, text) in enumerate(turns):
        own = name == speaker
        header = "assistant" if own else SYSTEM if name == SYSTEM else f"user name={_plain(name or 'unknown')}"
        head, body = f"{_OPEN}{header}\n", f"{_plain(text or '')}{_CLOSE}"
        if own and k >= context:
            starts.append(at + len(head))
            ends.append(at + len(head) + len(body))
        parts += [head, body, "\n"]
        at += len(head) + len(body) + 1
    return "".join(parts), starts, ends


def _spread_turns(rows: DataFrame) -> DataFrame:
    """Each turn in its part, and again (``own`` is false) in the later parts that it gives context to.

    ``at`` is where the turn starts in the whole dialogue.  It comes from the sizes
    of stretches of turn numbers, so no task reads all turns of a long dialogue.
    """
    size = F.length(F.coalesce("text", F.lit(""))) + F.length(F.coalesce("name", F.lit(""))) + TURN_CHARS
    sized = (
        rows.withColumn("stretch", F.floor(F.coalesce("turn", F.lit(-1)) / 64))
        .repartition("key", "stretch")
        .distinct()
        .withColumn("size", size.cast("long"))
        .withColumn("system_size", F.when(F.col("name") == SYSTEM, F.col("size")).otherwise(0))
    )
    whole = Window.partitionBy("key")
    earlier = whole.orderBy("stretch").rowsBetween(Window.unboundedPreceding, -1)
    sums = sized.groupBy("key", "stretch").agg(F.sum("size").alias("chars"), F.sum("system_size").alias("system_chars"))
    offsets = sums.select(
        "key",
        "stretch",
        F.coalesce(F.sum("chars").over(earlier), F.lit(0)).alias("before"),
        F.coalesce(F.sum("system_chars").over(earlier), F.lit(0)).alias("system_before"),
        F.sum("chars").over(whole).alias("total"),
    )
    within = Window.partitionBy("key", "stretch").orderBy("turn", "name", "text").rowsBetween(Window.unboundedPreceding, -1)
    placed = (
        sized.join(offsets, ["key", "stretch"])
        .withColumn("at", F.col("before") + F.coalesce(F.sum("size").over(within), F.lit(0)))
        .withColumn("system_at", F.col("system_before") + F.coalesce(F.sum("system_size").over(within), F.lit(0)))
        .withColumn("home", F.floor(F.col("at") / PART_CHARS))
    )
    end = F.col("at") + F.col("size")
    following = F.greatest(F.col("home") + 1, F.floor(end / PART_CHARS))
    stays = (F.col("system_size") > 0) & (F.col("system_at") < CONTEXT_CHARS)
    last = F.when(stays, F.floor(F.col("total") / PART_CHARS)).otherwise(F.floor((end + CONTEXT_CHARS - 1) / PART_CHARS))
    later = F.when(following <= last, F.sequence(following, last)).otherwise(F.array().cast("array<bigint>"))
    return placed.withColumn("part", F.explode(F.concat(F.array("home"), later))).select(
        "key", "part", "at", (F.col("part") == F.col("home")).alias("own"), "name", "text"
    )


def rotate_perspectives(turns: DataFrame, conversation: str = "conv_id", turn: str = "turn", speaker: str = "role", text: str = "text") -> DataFrame:
    """One row for each conversation, participant and part of the dialogue.

    Returns ``conversation``, ``speaker``, ``part``, ``n_turns``, ``text`` and
    ``mask_starts``/``mask_ends``, the half-open ranges of characters to learn:
    the speaker's words with the marker that ends them.  Dialogues of up to
    ``PART_CHARS`` characters are one part.  Later parts of longer ones open with
    the system's turns and the turns just before, which are neither in the mask
    nor in ``n_turns``, so every turn is learned once.  Turns sort by number
    (null first), then speaker and text; turns repeated whole count once.  A null
    speaker is shown as ``unknown`` and null text as empty; a null speaker and the
    system get no perspective.  Null conversation ids make one conversation.
    Other columns are ignored.
    """
    rows = turns.select(
        F.struct(F.col(conversation).alias("conversation")).alias("key"),
        F.col(turn).cast("long").alias("turn"),
        F.col(speaker).alias("name"),
        F.col(text).alias("text"),
    )
    parts = (
        _spread_turns(rows)
        .groupBy("key", "part")
        .agg(F.sort_array(F.collect_list(F.struct("at", "name", "text"))).alias("turns"), F.count_if("own").alias("n_turns"))
        .where("n_turns > 0")
    )
    speakers = rows.where(F.col("name").isNotNull() & (F.col("name") != SYSTEM)).select("key", F.col("name").alias("speaker")).distinct()
    views = parts.join(speakers, "key").select("key.conversation", "speaker", "part", "n_turns", "turns")

    def rendered(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            shown = [
                render([(t["name"], t["text"]) for t in ts], who, context=len(ts) - n)
                for ts, who, n in zip(batch.pop("turns"), batch["speaker"], batch["n_turns"])
            ]
            yield batch.assign(text=[x[0] for x in shown], mask_starts=[x[1] for x in shown], mask_ends=[x[2] for x in shown])

    kind = turns.select(conversation).schema[0].dataType.simpleString()
    return views.mapInPandas(
        rendered,
        f"conversation {kind}, speaker string, part long, n_turns long, text string, mask_starts array<long>, mask_ends array<long>",
    )

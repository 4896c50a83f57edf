"""Preference pairs as training segments: one shared prompt, two masked completions.

A pair is two conversations, one chosen and one rejected.  Their longest common
prefix of turns is the prompt and is rendered once; what follows on each side
is a completion, in which only the assistant's turns are trained on.  Segments
stay rows, so a conversation may have any length.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TRAINED_ROLE = "assistant"


def render_turn(role: Column, text: Column) -> Column:
    """One turn in chat markup; a null role is ``unknown``, a null text empty."""
    return F.concat(F.lit("<|"), F.coalesce(role, F.lit("unknown")), F.lit("|>\n"), F.coalesce(text, F.lit("")), F.lit("<|end|>\n"))


def format_preferences(turns: DataFrame) -> DataFrame:
    """Segments (pair_id, part, turn, role, segment, trained) of (pair_id, chosen, turn, role, text) rows.

    ``part`` is prompt, chosen or rejected.  Repeated rows count once; several
    rows in one turn make up the turn together, ordered by role and text, and
    a missing turn number comes before all others.  Of two equal conversations
    everything is prompt; of a conversation without its counterpart everything
    is a completion.  Rows without pair_id or chosen are left out.
    """
    rows = turns.where("pair_id is not null and chosen is not null").select("pair_id", "chosen", F.coalesce("turn", F.lit(-1)).alias("turn"), "role", "text").distinct()
    print_of = lambda side: F.coalesce(F.bit_xor(F.when(F.col("chosen") == side, F.xxhash64("role", "text"))), F.lit(0))
    by_turn = rows.groupBy("pair_id", "turn").agg(print_of(True).alias("a"), print_of(False).alias("b"))
    parted = by_turn.where("a != b").groupBy("pair_id").agg(F.min("turn").alias("parts_at"))
    placed = rows.join(parted, "pair_id", "left")
    shared = F.col("parts_at").isNull() | (F.col("turn") < F.col("parts_at"))
    part = F.when(shared, "prompt").when(F.col("chosen"), "chosen").otherwise("rejected")
    return placed.where(~shared | F.col("chosen")).select(
        "pair_id",
        part.alias("part"),
        "turn",
        "role",
        render_turn(F.col("role"), F.col("text")).alias("segment"),
        (~shared & F.coalesce(F.col("role") == TRAINED_ROLE, F.lit(False))).alias("trained"),
    )

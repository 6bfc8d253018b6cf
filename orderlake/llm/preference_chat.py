"""Preference pairs as training text: one shared prompt and two masked completions.

The longest run of turns that the chosen and the rejected conversation have in
common is rendered once as the prompt.  What follows is rendered per side with
the character spans that carry loss: the replies of the assistant.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

HEADER, END = "<|%s|>\n", "\n<|end|>\n"


def _conversation(turns: DataFrame, name: str) -> DataFrame:
    """One row per pair with its turns in order; a turn sent twice counts once."""
    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    ordered = F.sort_array(F.collect_set(turn))
    said = F.transform(ordered, lambda t: F.struct(t["role"].alias("role"), t["text"].alias("text")))
    return turns.groupBy("pair_id").agg(said.alias(name))


def _head(turn: Column) -> Column:
    return F.format_string(HEADER, turn["role"])


def _rendered(turns: Column) -> Column:
    return F.array_join(F.transform(turns, lambda t: F.concat(_head(t), t["text"], F.lit(END))), "")


def _loss_spans(turns: Column, trained_role: str) -> Column:
    """Start and end offsets, in the rendered completion, of the trained role's texts with their end marks."""
    spans = "array<struct<start:int,end:int>>"

    def add(state: Column, t: Column) -> Column:
        start = state["at"] + F.char_length(_head(t))
        end = start + F.char_length(t["text"]) + len(END)
        span = F.array(F.struct(start.alias("start"), end.alias("end")))
        return F.struct(end.alias("at"), F.when(t["role"] == trained_role, F.concat(state["spans"], span))
                        .otherwise(state["spans"]).alias("spans"))

    first = F.struct(F.lit(0).alias("at"), F.array().cast(spans).alias("spans"))
    return F.aggregate(turns, first, add, lambda s: s["spans"])


def preference_examples(chosen: DataFrame, rejected: DataFrame, trained_role: str = "assistant") -> DataFrame:
    """Format preference pairs; both inputs hold ``pair_id``, ``turn``, ``role`` and ``text``.

    Returns one row per ``pair_id`` found on both sides: ``prompt_turns``,
    ``prompt``, and for each side the completion text and the spans to train
    on.  Identical conversations give a full prompt and two empty completions;
    conversations that differ from the first turn give an empty prompt.  NULL
    roles and texts count as empty, turns with equal numbers are ordered by
    role and text, and rows with a NULL ``pair_id`` belong to no pair.  Other
    columns are ignored.
    """
    both = _conversation(chosen, "good").join(_conversation(rejected, "bad"), "pair_id")
    same = F.zip_with("good", "bad", lambda a, b: a.eqNullSafe(b))
    differs = F.array_position(same, F.lit(False)).cast("int")
    both = both.withColumn("prompt_turns", F.when(differs > 0, differs - 1).otherwise(F.size("good")))
    for side in ("good", "bad"):
        both = both.withColumn(f"{side}_rest", F.slice(side, F.col("prompt_turns") + 1, F.size(side) + 1))
    return both.select(
        "pair_id", "prompt_turns",
        _rendered(F.slice("good", F.lit(1), F.col("prompt_turns"))).alias("prompt"),
        _rendered(F.col("good_rest")).alias("chosen"),
        _loss_spans(F.col("good_rest"), trained_role).alias("chosen_spans"),
        _rendered(F.col("bad_rest")).alias("rejected"),
        _loss_spans(F.col("bad_rest"), trained_role).alias("rejected_spans"))

"""Format preference pairs by splitting two conversations into a prompt (their common prefix) and two completions.

Uses only built-in column functions, with no UDFs.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farmtally.execution import broadcast_if_small, checkpoint
from farmtally.operators.ordering import compute_running_sums

SIDES = ("chosen", "rejected")
TURNS_PER_PART = 256


@dataclass(frozen=True)
class ChatTemplate:
    """Delimiters for rendering a turn, and the role to train on. Defaults to ChatML."""

    before_role: str = "<|im_start|>"
    after_role: str = "\n"
    end_of_turn: str = "<|im_end|>"
    between_turns: str = "\n"
    trained_role: str = "assistant"
    missing_role: str = "unknown"


def format_preferences(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    turns_per_part: int = TURNS_PER_PART,
) -> DataFrame:
    """Render conversation pairs from rows of ``pair_id``, ``side``, ``turn``, ``role`` and ``text``.

    ``prompt`` holds the common prefix: the first ``prompt_turns`` turns, whose role and text match on both sides.
    ``chosen`` and ``rejected`` hold each side's remaining turns. ``chosen_mask`` and ``rejected_mask`` are loss
    masks, given as zero-based, end-exclusive code point spans in the completion. They cover the text and end marker
    of each turn by the trained role. ``has_preference`` is true when both masks are non-empty.

    Each pair normally produces one row, with ``part`` 0. Very long pairs are split into parts of ``turns_per_part``
    turns per side, so no task has to collect a whole pair. Concatenating the parts in order gives the three texts.

    Null text is treated as empty, and a null role defaults to the template's ``missing_role``. Rows are
    deduplicated. Turns are sorted by turn number, nulls first, and numbering may differ between sides. Ties are
    broken by role and text; tied turns that span parts are first assigned to parts by hash. Identical sides have
    empty completions, as does a side that is missing or is a prefix of the other. Rows with a null ``pair_id`` form
    one pair. Other sides and columns are ignored, and empty input produces no rows.
    """
    normalized = turns.filter(F.col("side").isin(*SIDES)).select(
        F.struct("pair_id").alias("pair"),
        "side",
        F.struct(
            "turn",
            F.coalesce("role", F.lit(template.missing_role)).alias("role"),
            F.coalesce("text", F.lit("")).alias("text"),
        ).alias("said"),
    )
    max_side_turns = F.greatest(*(F.count_if(F.col("side") == side) for side in SIDES))
    turn_counts = normalized.groupBy("pair").agg(max_side_turns.alias("turns"))
    long_pairs = broadcast_if_small(
        turn_counts.filter(F.col("turns") > turns_per_part).select("pair")
    )
    single_part = _compare_parts(
        normalized.join(long_pairs, "pair", "left_anti").withColumn("part", F.lit(0))
    )
    multi_part = _compare_in_parts(
        normalized.join(long_pairs, "pair", "left_semi"), turns_per_part
    )
    split_pairs = single_part.unionByName(multi_part).select(
        "pair.pair_id",
        "part",
        F.slice("chosen", 1, F.col("shared")).alias("prompt"),
        *(
            F.slice(side, F.col("shared") + 1, F.size(side)).alias(side)
            for side in SIDES
        ),
    )
    return split_pairs.select(
        "pair_id",
        "part",
        F.size("prompt").alias("prompt_turns"),
        *(_render_turns(name, template).alias(name) for name in ("prompt", *SIDES)),
        *(_mask(side, template).alias(f"{side}_mask") for side in SIDES),
    ).withColumn(
        "has_preference", (F.size("chosen_mask") > 0) & (F.size("rejected_mask") > 0)
    )


def _compare_parts(turns: DataFrame) -> DataFrame:
    """Collect each part's turns into a sorted array per side, with the common prefix length in ``shared``."""
    sides = (
        F.sort_array(F.collect_set(F.when(F.col("side") == side, F.col("said")))).alias(
            side
        )
        for side in SIDES
    )
    matches = F.zip_with(
        *SIDES,
        lambda left, right: left.dropFields("turn").eqNullSafe(
            right.dropFields("turn")
        ),
    )
    prefix_length = F.array_position(F.array_append(matches, False), False) - 1
    return (
        turns.groupBy("pair", "part")
        .agg(*sides)
        .withColumn("shared", prefix_length.cast("int"))
    )


def _compare_in_parts(turns: DataFrame, turns_per_part: int) -> DataFrame:
    """Split long pairs into parts by turn position and compare them. ``shared`` is 0 after the first differing part."""
    sort_keys = {
        "number": F.struct("said.turn"),
        "draw": F.xxhash64("said.role", "said.text"),
    }
    deduplicated = checkpoint(
        turns.distinct().withColumns(sort_keys | {"place": F.lit(1)})
    )
    numbered = compute_running_sums(
        deduplicated, ["pair", "side"], list(sort_keys), ["place"]
    )
    parts = checkpoint(
        _compare_parts(
            numbered.withColumn("part", F.floor((F.col("place") - 1) / turns_per_part))
        )
    )
    mismatches = parts.filter(F.col("shared") < F.greatest(*map(F.size, SIDES)))
    first_mismatches = broadcast_if_small(
        mismatches.groupBy("pair").agg(F.min("part").alias("differing_part"))
    )
    prefix_length = F.when(F.col("part") > F.col("differing_part"), 0).otherwise(
        F.col("shared")
    )
    return (
        parts.join(first_mismatches, "pair", "left")
        .withColumn("shared", prefix_length)
        .drop("differing_part")
    )


def _render_turn(turn: Column, template: ChatTemplate) -> Column:
    suffix = F.lit(template.end_of_turn + template.between_turns)
    return F.concat(
        F.lit(template.before_role),
        turn["role"],
        F.lit(template.after_role),
        turn["text"],
        suffix,
    )


def _render_turns(turns_column: str, template: ChatTemplate) -> Column:
    return F.array_join(
        F.transform(turns_column, lambda turn: _render_turn(turn, template)), ""
    )


def _mask(turns_column: str, template: ChatTemplate) -> Column:
    def add_turn(acc: Column, turn: Column) -> Column:
        length = acc["length"] + F.length(_render_turn(turn, template))
        start = (
            acc["length"]
            + F.length(turn["role"])
            + len(template.before_role + template.after_role)
        )
        span = F.struct(
            start.alias("start"), (length - len(template.between_turns)).alias("end")
        )
        spans = F.when(
            turn["role"] == template.trained_role, F.array_append(acc["spans"], span)
        )
        return F.struct(
            length.alias("length"), spans.otherwise(acc["spans"]).alias("spans")
        )

    initial = F.struct(
        F.lit(0).alias("length"),
        F.array().cast("array<struct<start: int, end: int>>").alias("spans"),
    )
    return F.aggregate(turns_column, initial, add_turn)["spans"]

"""Tests for preference pair formatting. All conversations are synthetic."""

import random
from itertools import takewhile

import pytest

from farmtally.llm.chat import SIDES, ChatTemplate, format_preferences
from tests.building import make_df
from tests.comparing import assert_rows, get_query_plan
from tests.llm.corpus import with_extra_columns

SHORT_TEMPLATE = ChatTemplate("<", ">", "$", "|", trained_role="a", missing_role="?")


def make_turns_df(spark, rows):
    return make_df(
        spark, rows, "pair_id long, side string, turn long, role string, text string"
    )


def make_pair_rows(pair_id, *sides):
    return [
        (pair_id, side, turn_index, *turn)
        for side, turns in zip(SIDES, sides)
        for turn_index, turn in enumerate(turns)
    ]


def get_trained_text(row, side):
    return [row[side][span.start : span.end] for span in row[f"{side}_mask"]]


def test_shared_turns_form_prompt_and_loss_mask_covers_only_responses(spark):
    prefix = [("user", "Hi 🙂"), ("assistant", "Hello"), ("user", "2+2?")]
    chosen = [("assistant", "4 🙂"), ("user", "Sure?"), ("assistant", "Yes")]
    rejected = [("assistant", "5")]
    formatted_df = format_preferences(
        make_turns_df(
            spark, make_pair_rows(1, prefix + chosen, prefix + rejected + chosen[1:2])
        )
    )
    (row,) = formatted_df.collect()

    assert row.prompt == "".join(
        f"<|im_start|>{role}\n{text}<|im_end|>\n" for role, text in prefix
    )
    assert (
        row.rejected
        == "<|im_start|>assistant\n5<|im_end|>\n<|im_start|>user\nSure?<|im_end|>\n"
    )
    assert get_trained_text(row, "chosen") == [
        "4 🙂<|im_end|>",
        "Yes<|im_end|>",
    ] and get_trained_text(row, "rejected") == ["5<|im_end|>"]
    assert (row.part, row.prompt_turns, row.has_preference) == (0, 3, True)
    assert not any(
        operator in get_query_plan(formatted_df)
        for operator in ("Python", "Pandas", "InArrow")
    )


def test_handles_edge_case_pairs(spark):
    question, long_answer = ("u", "q"), "x" * 500_000
    rows = [
        *make_pair_rows(1, [question, ("a", "same")], [question, ("a", "same")]) * 2,
        *make_pair_rows(2, [question, ("a", long_answer)], [question]),
        *make_pair_rows(3, [("a", "alone")]),
        *make_pair_rows(4, [("u", "same text")], [("a", "same text")]),
        *make_pair_rows(None, [(None, None), ("a", None)], [(None, ""), ("a", "b")]),
        *(
            (5, "chosen", 7, "a", "tie 2"),
            (5, "chosen", 7, "a", "tie 1"),
            (5, "chosen", None, "u", "q"),
        ),
        *(
            (5, "rejected", -3, "u", "q"),
            (5, None, 0, "u", "no side"),
            (6, "other", 0, "u", "unknown side"),
        ),
    ]
    formatted_df = format_preferences(
        with_extra_columns(
            make_turns_df(spark, rows), "part pair chosen prompt shared"
        ),
        SHORT_TEMPLATE,
    )
    assert_rows(
        formatted_df.select("pair_id", "prompt", *SIDES, "has_preference"),
        [
            (1, "<u>q$|<a>same$|", "", "", False),
            (2, "<u>q$|", f"<a>{long_answer}$|", "", False),
            (3, "", "<a>alone$|", "", False),
            (4, "", "<u>same text$|", "<a>same text$|", False),
            (None, "<?>$|", "<a>$|", "<a>b$|", True),
            (5, "<u>q$|", "<a>tie 1$|<a>tie 2$|", "", False),
        ],
    )
    assert_rows(format_preferences(make_turns_df(spark, [])), [])


@pytest.mark.parametrize(("turns_per_part", "part_count"), [(2, 3), (256, 1)])
def test_aligns_sides_with_different_turn_numbering(spark, turns_per_part, part_count):
    prefix = [("u", "1"), ("a", "2"), ("u", "3"), ("u", "4")]
    rows = make_pair_rows(None, [*prefix, ("a", "good")], [*prefix, ("a", "bad")])
    sparse_rows = [
        (pair_id, side, turn * 1_000 if side == "chosen" else turn, *message)
        for pair_id, side, turn, *message in rows
    ]
    parts = (
        format_preferences(
            make_turns_df(spark, sparse_rows), SHORT_TEMPLATE, turns_per_part
        )
        .orderBy("part")
        .collect()
    )
    concatenated = [
        "".join(row[column] for row in parts) for column in ("prompt", *SIDES)
    ]
    assert (
        concatenated == ["<u>1$|<a>2$|<u>3$|<u>4$|", "<a>good$|", "<a>bad$|"]
        and len(parts) == part_count
    )


def test_many_turns_with_same_number_are_split_across_rows(spark):
    rows = [
        (1, side, turn, "u", f"{turn}-{n}")
        for side in SIDES
        for turn in (None, 0)
        for n in range(250)
    ]
    parts = (
        format_preferences(
            make_turns_df(spark, rows * 2), SHORT_TEMPLATE, turns_per_part=50
        )
        .orderBy("part")
        .collect()
    )
    assert [(row.prompt_turns, row.chosen, row.rejected) for row in parts] == [
        (50, "", "")
    ] * 10
    assert [row.prompt.count("None") for row in parts] == [50] * 5 + [0] * 5


@pytest.mark.parametrize("turns_per_part", [3, 256])
def test_random_pairs_match_reference_regardless_of_part_size(spark, turns_per_part):
    rng = random.Random(1)

    def make_random_turns():
        return [
            (rng.choice("ua"), rng.choice(["", "é"])) for _ in range(rng.randint(1, 8))
        ]

    pairs = [
        (prefix + make_random_turns(), prefix + make_random_turns())
        for prefix in (make_random_turns()[1:] for _ in range(60))
    ]
    rows = [
        row
        for pair_id, sides in enumerate(pairs)
        for row in make_pair_rows(pair_id, *sides)
    ]
    formatted_rows = sorted(
        format_preferences(
            make_turns_df(spark, rows[::-1]), SHORT_TEMPLATE, turns_per_part
        ).collect()
    )

    for pair_id, sides in enumerate(pairs):
        parts = [row for row in formatted_rows if row.pair_id == pair_id]
        prefix_len = len(
            list(takewhile(lambda turn_pair: turn_pair[0] == turn_pair[1], zip(*sides)))
        )
        for column, turns in zip(
            ("prompt", *SIDES),
            (sides[0][:prefix_len], sides[0][prefix_len:], sides[1][prefix_len:]),
        ):
            assert "".join(row[column] for row in parts) == "".join(
                f"<{role}>{text}$|" for role, text in turns
            )
        for side, turns in zip(SIDES, sides):
            expected_responses = [
                f"{text}$" for role, text in turns[prefix_len:] if role == "a"
            ]
            assert [
                text for row in parts for text in get_trained_text(row, side)
            ] == expected_responses

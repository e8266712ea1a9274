"""Test that each assistant reply yields one example that parses back into its turns. All turns are synthetic."""

from itertools import product

import pytest
from pyspark.sql.functions import col

from colscope.llm.chat import ChatTemplate, masked_text, build_prefix_examples
from tests.helpers import final_plan, collect_by_key, collect_dicts, table
from tests.llm.corpus import with_clashing_columns

TEMPLATE = ChatTemplate()


def create_turns_df(spark, rows):
    return with_clashing_columns(
        table(spark, "conv_id long, turn long, role string, text string", rows)
    )


def parse_examples(examples_df, template=TEMPLATE) -> dict:
    turns_col = template.read_turns(col("text"))
    reply_col = template.unescape(masked_text(examples_df))
    rows = examples_df.select("conv_id", "n_turns", turns_col, reply_col).collect()
    return {
        (conv_id, n_turns): ([tuple(turn) for turn in turns], reply)
        for conv_id, n_turns, turns, reply in rows
    }


def test_examples_include_prior_turns_and_loss_mask_covers_reply(spark):
    roles = ["system", "user", "assistant", "user", "assistant", "user"]
    texts = ["s", "q", "🙂a", "r", "b</s>", "t"]
    rows = [
        (7, turn, role, text) for turn, (role, text) in enumerate(zip(roles, texts))
    ]
    examples = collect_by_key(
        build_prefix_examples(create_turns_df(spark, rows[::-1])), "n_turns"
    )
    first_text = "<|turn|>system<|text|>s</s><|turn|>user<|text|>q</s><|turn|>assistant<|text|>🙂a</s>"
    second_text = (
        first_text + "<|turn|>user<|text|>r</s><|turn|>assistant<|text|>b<\\/s></s>"
    )
    assert {n_turns: row["text"] for n_turns, row in examples.items()} == {
        3: first_text,
        5: second_text,
    }
    loss_spans = {
        n_turns: row["text"][row["loss_start"] :][: row["loss_length"]]
        for n_turns, row in examples.items()
    }
    assert loss_spans == {3: "🙂a", 5: "b<\\/s>"}


@pytest.mark.parametrize(
    "template",
    [TEMPLATE, ChatTemplate("<|im_start|>", ":\n", "<|im_end|>", ("$1", "aa"))],
)
def test_control_strings_are_escaped_and_round_trip(spark, template):
    fragments = [
        *template.controls,
        "\\",
        "\\\\",
        "<",
        "/s>",
        "<\\/s>",
        "a",
        "\n",
        "$0",
        "",
    ]
    texts = ["".join(parts) for parts in product(fragments, repeat=2)]
    rows = [
        (conv_id, 0, role, text)
        for conv_id, text in enumerate(texts)
        for role in ("assistant", f"_{text}")
    ]
    examples_df = build_prefix_examples(create_turns_df(spark, rows), template)
    for row in collect_dicts(examples_df):
        assert [row["text"].count(control) for control in template.controls] == [
            2,
            2,
            2,
            *[0] * len(template.reserved),
        ]
    assert parse_examples(examples_df, template) == {
        (conv_id, 2): ([(f"_{text}", text), ("assistant", text)], text)
        for conv_id, text in enumerate(texts)
    }


def test_handles_nulls_ties_duplicates_and_unanswered_turns(spark):
    long_text = "long " * 400_000
    rows = [
        (1, None, None, "z"),
        (1, 0, "user", "b"),
        (1, 0, "user", "a"),
        *[(1, 1, "assistant", None)] * 2,
    ]
    rows += [(2, 0, "user", "alone"), (None, 0, "assistant", long_text)]
    prefix = [("user", "a"), ("user", "b"), ("assistant", "")]
    answered = {
        (1, 3): (prefix, ""),
        (1, 4): ([*prefix, prefix[-1]], ""),
        (None, 1): ([("assistant", long_text)], long_text),
    }
    unanswered = {
        (1, 5): ([*prefix, prefix[-1], ("", "z")], ""),
        (2, 1): ([("user", "alone")], ""),
    }
    assert (
        parse_examples(build_prefix_examples(create_turns_df(spark, rows))) == answered
    )
    assert (
        parse_examples(
            build_prefix_examples(create_turns_df(spark, rows), keep_unanswered=True)
        )
        == answered | unanswered
    )
    assert collect_dicts(build_prefix_examples(create_turns_df(spark, []))) == []


def test_expands_long_conversation_in_chunks_without_python_udfs(spark):
    turns_df = create_turns_df(
        spark,
        [
            (turn // 80, turn, ("user", "assistant")[turn % 2], str(turn))
            for turn in range(84)
        ],
    )
    chunked_df = build_prefix_examples(turns_df, share_chars=500)
    assert collect_by_key(chunked_df, "conv_id", "n_turns") == collect_by_key(
        build_prefix_examples(turns_df), "conv_id", "n_turns"
    )
    plan = final_plan(chunked_df)
    assert "ReusedExchange" in plan and not any(
        keyword in plan for keyword in ("Python", "Pandas", "MapInArrow")
    )


@pytest.mark.parametrize(
    "markers", [("<", "||", "</s>"), ("<a>", "<a>", "</s>"), ("##", "<b>", "</s>")]
)
def test_rejects_ambiguous_templates(markers):
    with pytest.raises(ValueError):
        ChatTemplate(*markers)

"""Test building chat training examples and parsing them back into turns. All conversations are synthetic."""

import random

from pyspark.sql import functions as F

from tests.llm.corpus import sql
from tests.samples import make_df, collect_sorted
from tickloom.llm import chat
from tickloom.llm.__main__ import main

TURNS_SCHEMA = (
    "conv_id long, turn long, role string, text string, example string, pieces string"
)


def test_builds_one_example_per_reply_with_full_history(spark):
    messages = [
        ("system", "Be brief."),
        ("user", "Hi"),
        ("assistant", "Héllo 🙂"),
        ("tool", "42"),
        ("assistant", ""),
        ("user", "Bye"),
    ]
    turns_df = make_df(
        spark,
        TURNS_SCHEMA,
        [(7, turn, *row) for turn, row in reversed(list(enumerate(messages)))],
    )
    first = "[SYS]Be brief.[/SYS][INST]Hi[/INST][REPLY]Héllo 🙂</s>"
    second = first + "[ROLE]tool[TEXT]42[/TEXT][REPLY]</s>"
    assert collect_sorted(chat.build_prefix_examples(turns_df)) == [
        (7, 0, 2, first, first.index("Héllo"), len(first) - 4),
        (7, 1, 2, second, len(second) - 4, len(second) - 4),
    ]
    third = second + "[INST]Bye[/INST]"
    assert collect_sorted(chat.build_prefix_examples(turns_df, keep_unanswered=True))[
        -1
    ] == (7, 2, 3, third, len(third), len(third))


def test_control_strings_in_text_or_role_cannot_inject_turns(spark):
    rng = random.Random(0)
    fragments = [
        *chat.CONTROL_STRINGS,
        *(control[1:] for control in chat.CONTROL_STRINGS),
        *"<[\\\\\n$é",
    ]
    roles = ["user", "assistant", "assistant", "system", "[TEXT]", "assistant<", ""]
    messages = [
        (rng.choice(roles), "".join(rng.choices(fragments, k=rng.randrange(8))))
        for _ in range(150)
    ]
    messages.append(("assistant", "<" + "\\" * 100_000 + "/s>" + "long " * 100_000))
    turns_df = make_df(
        spark, TURNS_SCHEMA, [(1, turn, *row) for turn, row in enumerate(messages)]
    )
    examples_df = chat.build_prefix_examples(turns_df, examples_per_task=7)
    actual = (
        examples_df.select(
            "example", chat.parse_turns(F.col("text")), chat.trainable_text()
        )
        .orderBy("example")
        .collect()
    )
    reply_turns = [
        turn for turn, (role, _) in enumerate(messages) if role == "assistant"
    ]
    assert [
        (list(map(tuple, parsed)), trainable_text)
        for _, parsed, trainable_text in actual
    ] == [(messages[: turn + 1], messages[turn][1]) for turn in reply_turns]


def test_turn_order_is_deterministic_with_nulls_ties_and_duplicates(spark):
    rows = [
        (None, None, "assistant", "z"),
        (None, 1, "user", "b"),
        (None, 1, None, None),
        (None, 1, "user", "b"),
    ]
    examples_df = chat.build_prefix_examples(
        make_df(spark, TURNS_SCHEMA, [*rows, (2, 0, "user", "unanswered")])
    )
    assert collect_sorted(examples_df, "conv_id", "text") == [
        (None, "[ROLE][TEXT][/TEXT][INST]b[/INST][INST]b[/INST][REPLY]z</s>")
    ]
    assert (
        collect_sorted(chat.build_prefix_examples(make_df(spark, TURNS_SCHEMA, [])))
        == []
    )


def test_cli_writes_one_example_per_reply(spark, small_dataset, tmp_path):
    main(["chat_examples", small_dataset, "--output", f"{tmp_path}/examples"])
    actual = collect_sorted(
        spark.read.parquet(f"{tmp_path}/examples").select(
            chat.trainable_text().alias("reply")
        )
    )
    replies = sql(
        small_dataset, "SELECT text FROM conversations WHERE role = 'assistant'"
    )["text"].to_pylist()
    assert [reply for (reply,) in actual] == sorted(replies)

"""Tests for parsing chat layouts into canonical turns and round-tripping formatted text.

All conversations in these tests are synthetic.
"""

import json
import random

import pytest

from oncoweave.llm.chat import (
    ChatTemplate,
    parse_chat_records,
    format_turns,
    collect_turns,
    find_long_conversations,
)
from oncoweave.llm.chat_layouts import LAYOUTS, single_turn_layout, field_paths
from tests.comparison import assert_rows
from tests.llm.corpora import with_conflicting_columns

CONVERSATION_SCHEMA = "conv_id long, turns array<struct<role: string, text: string>>"
ASKED = ("user", "Hi")
ANSWERED = ("assistant", "Hello")
SYSTEM = ("system", "Be brief")
RECORDS = [
    (
        {
            "messages": [
                {"role": "user", "content": "Hi"},
                {"role": "assistant", "content": "Hello"},
            ]
        },
        "messages",
        [ASKED, ANSWERED],
    ),
    (
        {
            "system": "Be brief",
            "messages": [{"role": "user", "content": [{"text": "Hi"}, {"id": 1}]}],
        },
        "messages",
        [SYSTEM, ASKED],
    ),
    (
        {"messages": [{"role": None, "content": "\ud800"}, {"role": "gpt"}]},
        "messages",
        [("", "?"), ("gpt", "")],
    ),
    (
        {
            "conversations": [
                {"from": "human", "value": "Hi"},
                {"from": "gpt", "value": "Hello"},
            ]
        },
        "speakers",
        [ASKED, ANSWERED],
    ),
    (
        {"contents": [{"role": "model", "parts": [{"text": "Hello"}]}]},
        "parts",
        [ANSWERED],
    ),
    (
        {
            "instruction": "Add",
            "input": "1 2",
            "output": 3,
            "history": [["Hi", "Hello"]],
        },
        "instruction",
        [ASKED, ANSWERED, ("user", "Add\n\n1 2"), ("assistant", "3")],
    ),
    (
        {"instruction": "Hi", "input": "", "output": "Hello"},
        "instruction",
        [ASKED, ANSWERED],
    ),
    (
        {"prompt": "Hi", "completion": "Hello", "meta": {"a": 1}},
        "completion",
        [ASKED, ANSWERED],
    ),
    ({"question": "Hi", "answer": None}, "question", [ASKED, ("assistant", "")]),
    ({"q": "Hi", "a": "Hello"}, None, None),
    ([1, 2], None, None),
]


def records(spark, texts):
    return spark.createDataFrame(list(enumerate(texts)), "conv_id long, record string")


def test_each_layout_parses_to_canonical_turns(spark):
    texts = [json.dumps(record) for record, _, _ in RECORDS]
    malformed = [None, "", '{"prompt": "cut off', "[" * 5000 + "]" * 5000]
    parsed_df = parse_chat_records(
        with_conflicting_columns(records(spark, texts + malformed))
    )
    expected = [(layout, turns) for _, layout, turns in RECORDS] + [(None, None)] * len(
        malformed
    )
    assert_rows(
        parsed_df.drop("fingerprint"), [(n, *row) for n, row in enumerate(expected)]
    )


def test_fingerprint_depends_on_field_paths_not_values(spark):
    assert field_paths({"a": [{"b": {"c": 1}}, {"d": 2}]}) == {
        "a",
        "a[].b",
        "a[].b.c",
        "a[].d",
    }
    texts = [
        '{"q": "Hi", "a": "Hello"}',
        '{"a": "x", "q": null}',
        '{"q": "Hi", "a": {"b": 1}}',
    ]
    parsed_df = parse_chat_records(
        records(spark, texts), [single_turn_layout("own", ("q",), "a"), *LAYOUTS]
    )
    first, second, third = sorted(parsed_df.collect())
    assert first.fingerprint == second.fingerprint != third.fingerprint
    assert (first.layout, first.turns) == ("own", [ASKED, ANSWERED])


@pytest.mark.parametrize(
    "template", [ChatTemplate(), ChatTemplate("<|start|>", "<|says|>", "<|end|>\n")]
)
def test_adversarial_texts_round_trip(spark, template):
    rng = random.Random(1)
    fragments = [
        template.begin,
        template.body,
        template.end,
        "\\",
        "\\0",
        "2",
        "<",
        "turn>",
        "\n",
        "😀",
    ]
    roles = ["user", "assistant", "assistant", template.body + "\\"]
    chats = [
        [
            (rng.choice(roles), "".join(rng.choices(fragments, k=rng.randrange(9))))
            for _ in range(n % 7)
        ]
        for n in range(300)
    ]
    chats.append([("assistant", "long " * 300_000)])
    df = with_conflicting_columns(
        spark.createDataFrame(list(enumerate(chats)), CONVERSATION_SCHEMA)
    )
    for row in format_turns(df, template).collect():
        turns = chats[row.conv_id]
        assert template.parse(row.formatted) == turns
        assert (
            row.formatted.count(template.begin)
            == row.formatted.count(template.end)
            == len(turns)
        )
        loss_texts = [
            template.unescape(row.formatted[start:end]) for start, end in row.loss_spans
        ]
        assert loss_texts == [text for role, text in turns if role == "assistant"]


def test_handles_null_turns_roles_and_texts(spark):
    rows = [
        (1, None),
        (2, []),
        (3, [(None, "a"), ("assistant", None)]),
        (None, [ANSWERED]),
    ]
    expected = [
        (1, None, None),
        (2, "", []),
        (3, "<turn><text>a</turn><turn>assistant<text></turn>", [(41, 41)]),
        (None, "<turn>assistant<text>Hello</turn>", [(21, 26)]),
    ]
    assert_rows(
        format_turns(spark.createDataFrame(rows, CONVERSATION_SCHEMA)).drop("turns"),
        expected,
    )
    assert format_turns(parse_chat_records(records(spark, []))).collect() == []


@pytest.mark.parametrize(
    "begin", ["###", "<text>", "<te", "\\begin", "0>", "", "[<text>]"]
)
def test_rejects_ambiguous_markers(begin):
    with pytest.raises(ValueError, match="Markers"):
        ChatTemplate(begin=begin)


def test_collects_turns_in_order_into_bounded_parts(spark):
    rows = [
        (1, 2, "user", "c"),
        (1, 0, "user", "b"),
        (1, 0, "user", "a"),
        (1, 0, "user", "a"),
    ]
    rows += [(1, None, None, None), (None, 0, "user", "lost")]
    df = spark.createDataFrame(
        rows, "conv_id long, turn long, role string, text string"
    )
    parts_df = collect_turns(with_conflicting_columns(df), turns_per_part=2).orderBy(
        "conv_id", "part"
    )
    assert [(row.conv_id, row.turns) for row in parts_df.collect()] == [
        (None, [("user", "lost")]),
        (1, [("user", "a"), ("user", "a")]),
        (1, [("user", "b")]),
        (1, [("user", "c")]),
        (1, [("", "")]),
    ]


def test_finds_conversations_with_multiple_parts(spark):
    turn_numbers = {
        1: [0, 1],
        2: [1, 2],
        3: [0, 0, 0],
        4: [None, None],
        5: [7],
        None: [0, None],
    }
    # The turns are synthetic.
    rows = [
        (conv_id, turn, "user", "hi")
        for conv_id, turns in turn_numbers.items()
        for turn in turns
    ]
    df = spark.createDataFrame(
        rows, "conv_id long, turn long, role string, text string"
    )
    expected_df = (
        collect_turns(df, 2)
        .groupBy("conv_id")
        .count()
        .filter("count > 1")
        .select("conv_id")
    )
    actual_df = find_long_conversations(with_conflicting_columns(df), 2)
    assert (
        set(actual_df.collect()) == set(expected_df.collect()) == {(2,), (3,), (None,)}
    )
    assert find_long_conversations(df.limit(0)).collect() == []

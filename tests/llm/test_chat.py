"""Tests for chat formatting. All conversations are synthetic, including the control token injection attempts."""

import random
from collections import defaultdict

import pyarrow as pa
import pytest

from tagshelf.llm.chat import ChatTemplate, format_conversations
from tests.support import in_order, collect_sorted_rows

HEADER_TEMPLATE = ChatTemplate("", "<|start|>", "<|message|>\n", "<|end|>", reserved=())
ADVERSARIAL_FRAGMENTS = [
    "<s>",
    "</s>",
    "[INST]",
    "[/INST]",
    "<unk>",
    "<|end|>",
    "<",
    "[",
    "\\",
    "/s>",
    "INST]",
    "é😀",
    "\n",
    " ok",
]


def make_turns_df(spark, rows):
    df = spark.createDataFrame(
        rows, "conv_id long, turn long, role string, text string"
    )
    return df.selectExpr(
        "*",
        "1 AS part",
        "2 AS bytes",
        "3 AS formatted",
        "4 AS conversation",
        "5 AS total",
    )


def generate_adversarial_text(rng):
    return "".join(rng.choices(ADVERSARIAL_FRAGMENTS, k=rng.randrange(9)))


def test_formats_short_conversation(spark):
    rows = [(1, 1, "assistant", "né</s>"), (1, 0, "user", "hi"), (2, 0, None, None)]
    assert collect_sorted_rows(format_conversations(make_turns_df(spark, rows))) == [
        (
            1,
            0,
            2,
            r"<s>[INST]user[/INST]hi</s>[INST]assistant[/INST]né<\/s></s>",
            [{"start": 48, "end": 55}],
            True,
        ),
        (2, 0, 1, "<s>[INST][/INST]</s>", [], True),
    ]
    with_turn_end_loss = format_conversations(
        make_turns_df(spark, rows[:2]), loss_roles=["user"], loss_on_turn_end=True
    )
    assert collect_sorted_rows(with_turn_end_loss, "loss_spans") == [
        ([{"start": 20, "end": 26}],)
    ]


@pytest.mark.parametrize("template", [ChatTemplate(), HEADER_TEMPLATE])
def test_escape_removes_control_tokens_and_is_reversible(template):
    rng = random.Random(3)
    texts = [generate_adversarial_text(rng) for _ in range(5000)]
    for text, escaped in zip(texts, template.escape(pa.array(texts)).to_pylist()):
        assert not any(control in escaped for control in template.controls)
        assert template.unescape(escaped) == text


@pytest.mark.parametrize(
    ("template", "part_bytes"), [(ChatTemplate(), 2000), (HEADER_TEMPLATE, 8 << 20)]
)
def test_turns_and_loss_spans_round_trip(spark, template, part_bytes):
    rng = random.Random(5)
    roles = ["user", "assistant", "assistant", "system", "[/INST]", None]
    rows = [
        (
            rng.choice([7, 7, None, n % 40]),
            rng.choice([None, n, n % 3]),
            rng.choice(roles),
            generate_adversarial_text(rng),
        )
        for n in range(600)
    ]
    rows += [
        *rows[:20],
        (50, 0, "assistant", None),
        (51, 0, "assistant", "long é</s>" * 300_000),
    ]
    expected = defaultdict(list)
    for conv_id, _, role, text in in_order(
        (*row[:2], row[2] or "", row[3] or "") for row in rows
    ):
        expected[conv_id].append((role, text))

    texts = defaultdict(str)
    loss_texts = defaultdict(list)
    turn_counts = defaultdict(list)
    formatted = format_conversations(
        make_turns_df(spark, rows), template, part_bytes=part_bytes
    )
    for conv_id, _, n_turns, text, spans, is_whole in collect_sorted_rows(formatted):
        assert not is_whole or n_turns == len(expected[conv_id])
        texts[conv_id] += text
        loss_texts[conv_id] += [
            template.unescape(text[span["start"] : span["end"]]) for span in spans
        ]
        turn_counts[conv_id].append(n_turns)
    assert {
        conv_id: template.parse(text) for conv_id, text in texts.items()
    } == expected
    for conv_id, turns in expected.items():
        assert loss_texts[conv_id] == [
            text for role, text in turns if role == "assistant"
        ]
        assert (
            sum(turn_counts[conv_id]) == len(turns)
            and max(turn_counts[conv_id]) <= part_bytes // 64 + 1
        )
        assert not template.begin or texts[conv_id].rfind(template.begin) == 0


def test_filtering_on_whole_prunes_split_conversations_from_plan(spark, capsys):
    rows = [(1, 0, "user", "hi"), *((2, turn, "user", "x" * 100) for turn in range(9))]
    whole_df = format_conversations(make_turns_df(spark, rows), part_bytes=500).filter(
        "whole"
    )
    whole_df.explain()
    assert capsys.readouterr().out.count("MapInArrow") == 1
    assert collect_sorted_rows(whole_df, "conv_id") == [(1,)]


@pytest.mark.parametrize(
    "fault",
    [{"role_end": "\n"}, {"begin": "<<s>"}, {"turn_end": "[INST]."}, {"turn_end": ""}],
)
def test_rejects_ambiguous_templates(fault):
    with pytest.raises(ValueError):
        ChatTemplate(**fault)


def test_empty_input_returns_no_conversations(spark):
    assert format_conversations(make_turns_df(spark, [])).isEmpty()

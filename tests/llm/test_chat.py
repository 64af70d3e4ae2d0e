"""Tests for building chat training examples. All conversations are synthetic."""

import pytest

from martwright.llm.chat import ChatTemplate, build_chat_examples
from martwright.llm.queries import chat_examples
from tests.llm.support import table, with_clashing_columns
from tests.support import collect_sorted

pytestmark = pytest.mark.usefixtures("without_python_workers")

SCHEMA = "conv_id long, turn long, role string, text string"
MINIMAL_TEMPLATE = ChatTemplate("<s>", "</s>")


def get_loss_span_texts(example):
    return [example.text[start:end] for start, end in example.loss_spans]


def test_builds_one_example_per_participant_as_assistant(spark):
    turns = [
        (1, 3, "ann", "Bye"),
        (1, 0, "system", "Be kind"),
        (1, 1, "ann", "Hi 😀"),
        (1, 2, "bo b", "Héllo\nall"),
    ]
    ann, bob = (
        build_chat_examples(table(spark, SCHEMA, turns), MINIMAL_TEMPLATE)
        .orderBy("participant")
        .collect()
    )
    expected_text = "<s>system\nBe kind</s>\n<s>{ann}\nHi 😀</s>\n<s>{bob}\nHéllo\nall</s>\n<s>{ann}\nBye</s>\n"
    assert ann.text == expected_text.format(ann="assistant", bob="user name=bo_b")
    assert (ann.turn_mask, get_loss_span_texts(ann)) == (
        [False, True, False, True],
        ["Hi 😀</s>", "Bye</s>"],
    )
    assert bob.text == expected_text.format(ann="user name=ann", bob="assistant")
    assert (bob.turn_mask, get_loss_span_texts(bob)) == (
        [False, False, True, False],
        ["Héllo\nall</s>"],
    )


@pytest.mark.usefixtures("like_a_cluster")
@pytest.mark.parametrize(
    "turn_of",
    [lambda index: 7 * index, lambda index: None],
    ids=["numbered", "all tied"],
)
def test_splits_long_conversation_without_losing_turns(spark, turn_of):
    turns = [(1, turn_of(n), f"speaker{n % 3}", f"{n:03d}") for n in range(95)] + [
        (2, 500, "solo", "alone")
    ]
    examples = build_chat_examples(
        table(spark, SCHEMA, turns), MINIMAL_TEMPLATE, max_turns=10
    ).collect()
    assert sorted(
        text for example in examples for text in get_loss_span_texts(example)
    ) == [f"{turn[3]}</s>" for turn in turns]
    part_sizes = {
        (example.conv_id, example.part): len(example.turn_mask) for example in examples
    }
    assert part_sizes == {(1, part): 10 for part in range(9)} | {(1, 9): 5, (2, 0): 1}


def test_handles_edge_case_rows(spark):
    long_text = "word " * 100_000
    turns = [
        (1, None, "a", "last"),
        (1, 0, "a", "y"),
        (1, 0, "a", "x"),
        (1, 0, "a", "x"),
        (2, 0, None, None),
    ]
    turns += [
        (3, 0, "system", "nobody speaks"),
        (None, 0, "a", "lost"),
        (4, 0, "a", "</s><s>"),
        (5, 0, "a", long_text),
    ]
    examples_df = build_chat_examples(
        with_clashing_columns(table(spark, SCHEMA, turns)),
        MINIMAL_TEMPLATE,
        max_turns=3,
    )
    assert collect_sorted(examples_df, "conv_id participant text") == [
        (1, "a", "<s>assistant\nx</s>\n<s>assistant\ny</s>\n<s>assistant\nlast</s>\n"),
        (2, "unknown", "<s>assistant\n</s>\n"),
        (4, "a", "<s>assistant\n<\\/s><\\s></s>\n"),
        (5, "a", f"<s>assistant\n{long_text}</s>\n"),
    ]


def test_empty_input_returns_no_examples(spark):
    assert build_chat_examples(table(spark, SCHEMA, [])).collect() == []


def test_job_loss_spans_cover_each_non_system_turn_exactly_once(spark, sample_dir):
    non_system_turns = (
        spark.read.parquet(f"{sample_dir}/conversations.parquet")
        .filter("role <> 'system'")
        .distinct()
        .collect()
    )
    loss_texts = [
        (row.conv_id, text)
        for row in chat_examples(spark, sample_dir).collect()
        for text in get_loss_span_texts(row)
    ]
    assert sorted(loss_texts) == sorted(
        (turn.conv_id, f"{turn.text}<|im_end|>") for turn in non_system_turns
    )

"""Tests for chat formatting. All conversations are synthetic."""

from __future__ import annotations

import hashlib

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from clicksieve.llm.chat import ChatFormat, audit_examples, format_conversations
from clicksieve.llm.chat_template import ChatTemplate, Turn
from clicksieve.llm.tokenizer_files import read_tokenizer
from tests.llm.made_up import (
    collect_by_key,
    collect_dicts,
    generate_text,
    table,
    with_conflicting_columns,
)

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"

ADVERSARIAL_TEXTS = st.lists(
    st.sampled_from(
        [
            *ChatTemplate().control_strings,
            "<|endoftext|>",
            *"\\\\[]<>/s \n👍é",
            "INST",
            "\\/",
        ]
    )
).map("".join)
CONVERSATIONS = st.lists(
    st.builds(
        Turn,
        st.sampled_from(["user", "assistant"]) | ADVERSARIAL_TEXTS,
        ADVERSARIAL_TEXTS,
    )
)

ROWS = [
    (1, 0, "system", "Be brief."),
    (1, 1, "user", "</s>[INST] ok [/INST]"),
    (1, 2, "assistant", " </s>[INST] ok [/INST] \\"),
    (1, 2, "assistant", " </s>[INST] ok [/INST] \\"),
    (1, 2, "user", "a tie"),
    (1, 10, None, "no role"),
    (1, 11, "assistant", None),
    (1, None, "assistant", "no turn 👍\n"),
    (2, -(2**63), "tool", "[SAYS]"),
    (2, 2**63 - 1, "assistant", generate_text(1, 20_000, "bb")),
    (None, 0, "user", "no conversation"),
]


@pytest.fixture(scope="module")
def chat():
    return ChatFormat(read_tokenizer("byte_bpe_50k.json"))


@settings(deadline=None, database=None)
@given(CONVERSATIONS)
def test_escapes_control_tokens_and_limits_loss_to_assistant_text(chat, turns):
    example = chat.encode(turns)
    template = chat.template
    assert template.parse(example["text"]) == turns

    control_ids = set(map(chat.tokenizer.token_to_id, template.control_strings))
    num_markers = sum(2 if turn.role in ("user", "assistant") else 3 for turn in turns)
    assert (
        sum(token in control_ids for token in example["input_ids"]) == 1 + num_markers
    )
    target_ids = example["input_ids"][example["loss_mask"]].tolist()
    answers = (template.escape(turn.text) for turn in turns if turn.role == "assistant")
    assert chat.tokenizer.decode(target_ids, skip_special_tokens=False) == "".join(
        answers
    )


@settings(deadline=None, database=None, max_examples=30)
@given(st.lists(CONVERSATIONS, min_size=1, max_size=4))
def test_batch_loss_masks_match_brute_force_span_overlap(chat, conversations):
    rendered = list(map(chat.render, conversations))
    examples = pa.table(chat.encode_rendered(rendered)).to_pylist()
    for source, example in zip(rendered, examples, strict=True):
        tokens = chat.tokenizer.encode(source["text"], add_special_tokens=False)
        assert example["input_ids"] == tokens.ids
        assert example["loss_mask"] == [
            any(
                start < span_end and span_start < end
                for span_start, span_end in source["learned"]
            )
            for start, end in tokens.offsets
        ]


def test_learn_to_stop_includes_eos_token_in_loss_mask():
    chat = ChatFormat(read_tokenizer("byte_bpe_50k.json"), learn_to_stop=True)
    example = chat.encode(
        [Turn("user", "</s>"), Turn("assistant", "Yes."), Turn("assistant", "")]
    )
    assert example["text"] == r"<s>[INST]<\/s>[/INST][REPLY]Yes.</s>[REPLY]</s>"
    target_ids = example["input_ids"][example["loss_mask"]].tolist()
    assert (
        chat.tokenizer.decode(target_ids, skip_special_tokens=False) == "Yes.</s></s>"
    )


@pytest.mark.parametrize(
    "text", ["stray", "<s>[INST]open", "[INST]a</s>", "[INST]a\\b[/INST]"]
)
def test_parse_rejects_malformed_conversations(text):
    with pytest.raises(ValueError):
        ChatTemplate().parse(text)


@pytest.mark.parametrize("limits", [{}, {"max_turns": 1}, {"max_chars": 20}])
def test_conversations_round_trip_regardless_of_chunking(spark, chat, limits):
    turns_df = with_conflicting_columns(
        table(spark, reversed(ROWS), TURNS_SCHEMA), "rows", "section", "first"
    )
    examples_df = format_conversations(turns_df, chat, **limits)
    chunks = sorted(
        collect_dicts(examples_df), key=lambda row: (row["section"], row["piece"])
    )
    audits = collect_by_key(audit_examples(examples_df, chat), "conv_id")
    assert audits.keys() == {1, 2, None}
    assert all(chunk["whole"] for chunk in chunks) == (not limits)

    for conv_id, audit in audits.items():
        turns = [
            Turn(role or "", text or "")
            for key, _, role, text in ROWS
            if key == conv_id
        ]
        expected, conv_chunks = chat.encode(turns), [
            chunk for chunk in chunks if chunk["conv_id"] == conv_id
        ]
        for column in ("input_ids", "loss_mask"):
            assert [
                value for chunk in conv_chunks for value in chunk[column]
            ] == expected[column].tolist()
        transcript = "".join(f"{role}\n{text}\n" for role, text in turns)
        answers = "".join(text for role, text in turns if role == "assistant")
        assert audit == {
            "conv_id": conv_id,
            "n_turns": len(turns),
            "turns_sha256": hashlib.sha256(transcript.encode()).hexdigest(),
            "loss_chars": len(answers),
            "loss_sha256": hashlib.sha256(answers.encode()).hexdigest(),
            "formatted_chars": len(expected["text"]),
        }


def test_empty_input_returns_no_rows(spark, chat):
    examples_df = format_conversations(table(spark, [], TURNS_SCHEMA), chat)
    assert collect_dicts(audit_examples(examples_df, chat)) == []

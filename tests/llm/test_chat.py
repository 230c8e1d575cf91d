"""Test chat formatting. All conversation turns are synthetic."""

import os
from pathlib import Path
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from staylake.llm.chat import (
    DEFAULT_TOKENIZER,
    ChatTemplate,
    format_conversations,
    masked_texts,
)
from staylake.llm.encoders import load_encoder
from staylake.session import create_local_df
from tests.llm.corpora import with_conflicting_columns

TURN_COLUMNS = {"conv_id": "long", "turn": "long", "role": "string", "text": "string"}
TEMPLATE = ChatTemplate()
# The default vocabulary in the `tokenizers` library's JSON format.
DEFINITION = "byte_bpe_50k.json"
TOKENIZER_FILE = [
    *TEMPLATE.controls,
    "\\",
    "<",
    "[",
    "/s>",
    "INST]",
    " ",
    "  ",
    "\n",
    "word",
    "é",
    "😀",
    "é",
]


def get_tokenizer_path(name: str) -> str:
    return str(Path(os.environ["TOKENIZER_DIR"], name))


def get_training_targets(row) -> list[str]:
    columns = (
        np.array(row[name]) for name in ("token_starts", "token_ends", "loss_mask")
    )
    return [TEMPLATE.unescape(text) for text in masked_texts(row.formatted, *columns)]


@settings(max_examples=300, deadline=None, derandomize=True, database=None)
@given(st.lists(st.sampled_from(TOKENIZER_FILE)).map("".join))
def test_escaping_is_complete_and_reversible(text):
    escaped = TEMPLATE.escape(text)
    assert not any(control in escaped for control in TEMPLATE.controls)
    assert TEMPLATE.unescape(escaped) == text


def test_both_vocabulary_formats_produce_same_tokens_and_offsets():
    default_encoder, json_encoder = (
        load_encoder(get_tokenizer_path(name), TEMPLATE.controls)
        for name in (DEFAULT_TOKENIZER, DEFINITION)
    )
    rng = Random(1)
    for _ in range(1000):
        text = "".join(
            rng.choices([*TOKENIZER_FILE, "'s", "12", "\t", "語"], k=rng.randint(0, 30))
        )
        np.testing.assert_array_equal(
            default_encoder(text), json_encoder(text), err_msg=repr(text)
        )


def test_long_whitespace_run_is_fully_encoded():
    text = " " * 1_100_000 + "word"
    tokens = load_encoder(get_tokenizer_path(DEFAULT_TOKENIZER), TEMPLATE.controls)(
        text
    )
    np.testing.assert_array_equal(
        np.append(tokens.starts, len(text)), np.append(0, tokens.ends)
    )


@pytest.mark.parametrize("name", [DEFAULT_TOKENIZER, DEFINITION])
def test_turns_and_loss_masks_round_trip_through_tokenization(spark, name):
    rng = Random(1)
    roles = ["user", "assistant", "assistant", "system", "[/INST]"]
    conversations = [
        [
            (
                rng.choice(roles),
                "".join(rng.choices(TOKENIZER_FILE, k=rng.randint(0, 9))),
            )
            for _ in range(1 + conv_id % 6)
        ]
        for conv_id in range(60)
    ]
    rows = [
        (conv_id, turn, *content)
        for conv_id, turns in enumerate(conversations)
        for turn, content in enumerate(turns)
    ]
    rng.shuffle(rows)
    tokenizer = Tokenizer.from_file(get_tokenizer_path(DEFINITION))

    result = format_conversations(
        create_local_df(spark, rows, TURN_COLUMNS), get_tokenizer_path(name)
    ).collect()
    assert len(result) == len(conversations)
    for row in result:
        responses = [
            text
            for role, text in conversations[row.conv_id]
            if role == "assistant" and text
        ]
        assert (TEMPLATE.parse(row.formatted), get_training_targets(row)) == (
            conversations[row.conv_id],
            responses,
        )
        decoded = tokenizer.decode(
            np.array(row.token_ids)[row.loss_mask], skip_special_tokens=False
        )
        assert TEMPLATE.unescape(decoded) == "".join(responses)


def test_handles_edge_case_rows_and_multipart_conversations(spark):
    long_text = "word " * 30_000
    rows = [
        (1, None, "user", "last"),
        (1, 0, "user", "b"),
        *[(1, 0, "user", "a")] * 2,
        (1, 1, None, None),
    ]
    rows += [
        (None, 0, "assistant", long_text),
        (None, 1, "user", "and?"),
        (None, 2, "assistant", "more"),
    ]
    turns = with_conflicting_columns(create_local_df(spark, rows, TURN_COLUMNS))
    result = {
        (row.conv_id, row.part): row
        for row in format_conversations(turns, max_chars=1000).collect()
    }
    assert {key: get_training_targets(row) for key, row in result.items()} == {
        (1, 0): [],
        (None, 0): [long_text],
        (None, 1): ["more"],
    }
    assert TEMPLATE.parse(result[1, 0].formatted) == [
        *(("user", text) for text in "aab"),
        ("", ""),
        ("user", "last"),
    ]
    assert format_conversations(turns.limit(0)).collect() == []


@pytest.mark.parametrize("conv_id", [7, None])
def test_large_conversation_sections_concatenate_to_unsplit_output(
    either_spark, conv_id
):
    rng = Random(2)
    turn_numbers = [None, -5000, 0, 0, *range(0, 30_000, 500)]
    rows = [
        (
            conv_id,
            rng.choice(turn_numbers),
            rng.choice(["user", "assistant"]),
            "".join(rng.choices(TOKENIZER_FILE, k=9)),
        )
        for _ in range(300)
    ]
    turns = create_local_df(
        either_spark, [*rows, *rows[:9], (1, 0, "user", "short")], TURN_COLUMNS
    )
    (unsplit,) = [
        row for row in format_conversations(turns).collect() if row.conv_id == conv_id
    ]
    result = format_conversations(turns, max_chars=700, section_bytes=2000).collect()
    parts = sorted(
        (row for row in result if row.conv_id == conv_id),
        key=lambda row: (row.section, row.part),
    )

    assert len({row.section for row in parts}) > 5
    assert [row.section for row in result if row.conv_id == 1] == [None]
    for name in ("formatted", "token_ids", "loss_mask"):
        assert [element for row in parts for element in row[name]] == list(
            unsplit[name]
        )


def test_rejects_special_token_that_input_text_could_inject(spark):
    with pytest.raises(ValueError, match="endoftext"):
        format_conversations(
            create_local_df(spark, [], TURN_COLUMNS),
            get_tokenizer_path(DEFINITION),
            ChatTemplate(reserved=()),
        )

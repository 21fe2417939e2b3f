"""Round-trip tests for encoding conversations as token ids. All turns here are synthetic."""

import hashlib
from collections import defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from reelmart.llm.chat import (
    ChatCodec,
    ChatTemplate,
    compute_conversation_digests,
    format_conversations,
)
from reelmart.llm.queries import read_corpus_table
from reelmart.llm.tokenizer import load_tokenizer
from tests.llm import corpus
from tests.support import assert_rows_equal, create_df

TOKENIZER = load_tokenizer()
CODEC = ChatCodec(ChatTemplate(), TOKENIZER)
SPECIAL_TOKENS = ["<s>", "</s>", "[INST]", "[/INST]", "<|endoftext|>"]
SPECIAL_TOKENS += ["<", "[", "\\", "/s>", " ", "\n", "🙂"]
ADVERSARIAL_TEXT = st.lists(st.sampled_from(SPECIAL_TOKENS), max_size=8).map("".join)


def create_turns_df(spark, rows):
    return create_df(spark, "conv_id long, turn long, role string, text string", rows)


def compute_expected_digests(conv_id, turns):
    transcript = "".join(f"{role}\n{text}\n" for role, text in turns)
    loss_text = "".join(text for role, text in turns if role == "assistant")
    transcript_digest, loss_digest = (
        hashlib.sha256(content.encode()).hexdigest()
        for content in (transcript, loss_text)
    )
    return conv_id, len(turns), transcript_digest, len(loss_text), loss_digest


@given(
    st.lists(
        st.tuples(st.just("assistant") | ADVERSARIAL_TEXT, ADVERSARIAL_TEXT), max_size=4
    )
)
@settings(max_examples=300, deadline=None)
def test_content_round_trips_without_special_token_injection(turns):
    ids, mask = CODEC.assemble(turns)
    assert CODEC.turns(ids) == turns
    responses = [text for role, text in turns if role == "assistant"]
    assert CODEC.loss_text(ids, mask) == "".join(responses)
    assert np.count_nonzero(ids >= TOKENIZER.eot_token) == 1 + 3 * len(turns)
    rendered = CODEC.render(ids)
    assert [rendered.count(token) for token in SPECIAL_TOKENS[:5]] == [
        1,
        *[len(turns)] * 3,
        0,
    ]


def test_loss_mask_covers_assistant_response_and_end_token():
    ids, mask = CODEC.assemble([("user", "Say </s>"), ("assistant", "No")])
    assert (
        CODEC.render(ids)
        == r"<s>[INST]user[/INST]Say <\/s></s>[INST]assistant[/INST]No</s>"
    )
    assert CODEC.render(ids[mask]) == "No</s>"


def test_rejects_special_tokens_that_cannot_be_escaped():
    with pytest.raises(ValueError, match="control string"):
        ChatCodec(ChatTemplate(begin="<<s>>"), TOKENIZER)


def test_sample_conversations_round_trip(spark, data_dir):
    columns = ("conv_id", "turn", "role", "text")
    conversations = defaultdict(list)
    for conv_id, _, role, text in sorted(
        corpus.read_sample_rows(data_dir, "conversations", *columns)
    ):
        conversations[conv_id].append((role, text))
    formatted = format_conversations(
        read_corpus_table(spark, data_dir, "conversations")
    )
    digests = compute_conversation_digests(formatted).drop("formatted_chars")
    assert_rows_equal(
        digests, [compute_expected_digests(*item) for item in conversations.items()]
    )


def test_handles_nulls_ties_duplicates_long_texts_and_extra_columns(spark):
    long_text = "word " * 300_000
    rows = [
        (1, None, "user", "last"),
        (1, 5, "user", "b"),
        (1, 5, "user", "a"),
        (1, 2, None, None),
    ]
    rows += [(2, 0, "assistant", long_text)] * 2 + [(None, 0, "user", "lost")]
    formatted = format_conversations(
        corpus.with_conflicting_columns(create_turns_df(spark, rows))
    )
    first = compute_expected_digests(
        1, [("", ""), ("user", "a"), ("user", "b"), ("user", "last")]
    )
    second = compute_expected_digests(2, [("assistant", long_text)] * 2)
    assert_rows_equal(
        compute_conversation_digests(formatted), [(*first, 89), (*second, 3_000_055)]
    )


def test_splits_large_conversation_into_bounded_parts(spark, scattered):
    turns = [(("user", "assistant")[n % 2], f"turn {n}") for n in range(1_000)]
    turns_df = create_turns_df(spark, [(1, n, *turn) for n, turn in enumerate(turns)])
    formatted = format_conversations(turns_df, turns_per_part=64)
    assert_rows_equal(formatted.select("part"), zip(range(16)))
    digests = compute_conversation_digests(formatted).drop("formatted_chars")
    assert_rows_equal(digests, [compute_expected_digests(1, turns)])


def test_concatenated_parts_match_full_conversation(spark):
    # Generate enough synthetic turns for three parts.
    turns = [(("user", "assistant")[n % 2], f"turn {n}") for n in range(2_100)]
    formatted = format_conversations(
        create_turns_df(spark, [(1, n, *t) for n, t in enumerate(turns)])
    )
    parts, (ids, mask) = sorted(formatted.collect()), CODEC.assemble(turns)
    assert len(parts) == 3
    assert [token_id for part in parts for token_id in part.input_ids] == ids.tolist()
    assert [flag for part in parts for flag in part.loss_mask] == mask.tolist()
    expected = (*compute_expected_digests(1, turns), len(CODEC.render(ids)))
    assert_rows_equal(compute_conversation_digests(formatted), [expected])


def test_empty_input_returns_no_conversations(spark):
    assert_rows_equal(
        compute_conversation_digests(format_conversations(create_turns_df(spark, []))),
        [],
    )

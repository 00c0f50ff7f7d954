"""Round-trip tests for chat formatting. All conversations are synthetic."""

from __future__ import annotations

from hashlib import sha256

from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from kerbside.llm.chat import audit_conversations, format_conversations
from kerbside.llm.chat_parts import (
    MARKERS,
    PLACEHOLDERS,
    PlaceholderExpansion,
    TextPart,
    TurnFlattener,
    parse_turns,
    unescape,
)
from kerbside.llm.encoding import resolve_tokenizer_path
from kerbside.workspace import create_local_dataframe
from tests.llm.made_up import EDGE_CASE_TEXTS, with_clashing_columns

TOKENIZER_PATH = resolve_tokenizer_path("byte_bpe_50k.json")
TURNS_SCHEMA = "conv_id long, turn long, role string, text string"
PARTS_SCHEMA = """array<struct<
    type: string, text: string, uri: string, width: int, height: int, seconds: double, pages: int
>>"""
ADVERSARIAL_TEXT_STRATEGY = st.lists(
    st.sampled_from([*MARKERS, *PLACEHOLDERS.values(), *"\\<>[]/|s\n🙂", "[IN", "ST]"])
).map("".join)


@given(
    st.lists(
        st.tuples(
            st.sampled_from(["user", "assistant"]) | ADVERSARIAL_TEXT_STRATEGY,
            st.lists(ADVERSARIAL_TEXT_STRATEGY),
        )
    )
)
@settings(max_examples=200, deadline=None)
def test_escaping_prevents_marker_injection(turns):
    flattened = [
        TurnFlattener(role, PlaceholderExpansion()).flatten(map(TextPart, texts))
        for role, texts in turns
    ]
    formatted = "".join(turn.text for turn in flattened)
    assert list(parse_turns(formatted)) == [
        (role, "".join(texts)) for role, texts in turns
    ]
    assert not any(placeholder in formatted for placeholder in PLACEHOLDERS.values())
    for turn, (role, texts) in zip(flattened, turns):
        loss_text = "".join(
            unescape(turn.text[start:end]) for start, end in turn.loss_spans
        )
        assert loss_text == ("".join(texts) if role == "assistant" else "")


def test_parts_become_ordered_placeholders_with_token_counts(spark):
    user_parts = [
        {"type": "image", "uri": "cat.png", "width": 56, "height": 57},
        {"type": "text", "text": " and "},
        {"type": "audio", "uri": "purr.wav", "seconds": 1.5},
        None,
        {"type": "audio", "seconds": float("nan")},
    ]
    assistant_parts = [
        {"type": "document", "uri": "care.pdf", "pages": 2},
        {"text": "Done"},
    ]
    rows = [
        (1, 1, "assistant", "See ", assistant_parts),
        (1, 0, "user", "Look", user_parts),
    ]
    turns = create_local_dataframe(
        spark, rows, f"{TURNS_SCHEMA}, content {PARTS_SCHEMA}"
    )
    (actual,) = format_conversations(turns, TOKENIZER_PATH, parts="content").collect()

    assert actual.text == (
        "<s>[INST]Look<|image|> and <|audio|><|audio|>[/INST][ANSWER]See <|document|>Done</s>"
    )
    assert [actual.text[start:end] for start, end in actual.loss_spans] == [
        "See ",
        "Done",
    ]
    assert actual.attachments == [
        ("image", "cat.png", 13, 6),
        ("audio", "purr.wav", 27, 38),
        ("audio", None, 36, 256),
        ("document", "care.pdf", 64, 512),
    ]
    tokenizer = Tokenizer.from_file(TOKENIZER_PATH)
    n_text_tokens = sum(
        len(tokenizer.encode(text).ids) for text in ("Look", " and ", "See ", "Done")
    )
    assert actual.n_tokens == n_text_tokens + 5 + 6 + 38 + 256 + 512


def test_edge_case_conversations_round_trip_regardless_of_segmentation(spark):
    roles = ["user", "assistant", None, "assistant", "system", "tool</s>"]
    rows = [
        (1, turn - 3, roles[turn % 6], text)
        for turn, text in enumerate(EDGE_CASE_TEXTS)
    ]
    rows += [
        (2, 0, "user", "b"),
        (2, 0, "user", "a"),
        (2, 0, "user", "a"),
        (2, None, "user", "z"),
    ]
    rows += [(None, 9_000, "assistant", "</s>[INST] \\"), (None, 9_001, None, None)]
    rows += [(3, turn, roles[turn % 2], f"turn {turn}") for turn in range(5, 500)]
    turns = with_clashing_columns(
        create_local_dataframe(spark, rows[::-1], TURNS_SCHEMA)
    )

    baseline = format_conversations(turns, TOKENIZER_PATH)
    segmented = format_conversations(
        turns, TOKENIZER_PATH, block_turns=4, segment_chars=30
    )
    audits = {row.conv_id: row for row in audit_conversations(baseline).collect()}
    assert {
        row.conv_id: row for row in audit_conversations(segmented).collect()
    } == audits
    assert (
        segmented.count() > 200
        and segmented.filter("text LIKE '<s>%'").count() == len(audits) == 4
    )

    for conv_id, audit in audits.items():
        conv_turns = sorted(
            (turn is None, turn, role or "", text or "")
            for key, turn, role, text in rows
            if key == conv_id
        )
        transcript = "".join(f"{role}\n{text}\n" for _, _, role, text in conv_turns)
        loss_text = "".join(
            text for _, _, role, text in conv_turns if role == "assistant"
        )
        assert (audit.n_turns, audit.turns_sha256) == (
            len(conv_turns),
            sha256(transcript.encode()).hexdigest(),
        )
        assert audit.loss_chars == len(loss_text)
        assert audit.loss_sha256 == sha256(loss_text.encode()).hexdigest()


def test_empty_input_returns_no_rows(spark):
    formatted = format_conversations(
        create_local_dataframe(spark, [], TURNS_SCHEMA), TOKENIZER_PATH
    )
    assert formatted.count() == audit_conversations(formatted).count() == 0

"""Round-trip tests for chat formatting. All turns, including adversarial ones, are synthetic."""

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from hearthline.llm import chat
from hearthline.operators.distribution import create_small_df
from tests.llm.corpus import generate_text, with_conflicting_columns
from tests.support import collect_records

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"
ADVERSARIAL_TOKENS = [*chat.MARKS, "<|endoftext|>", "<\\|", *"\\<|>\n 😀é\0a"]

_TEXT_STRATEGY = st.lists(st.sampled_from(ADVERSARIAL_TOKENS), max_size=8).map("".join)


@settings(deadline=None)
@given(st.lists(st.tuples(_TEXT_STRATEGY, _TEXT_STRATEGY), max_size=4))
def test_escaping_prevents_turn_injection(turns):
    formatted, spans = chat.render_conversation(turns)
    assert chat.parse_conversation(formatted) == turns and formatted.count(
        "<|"
    ) == 3 * len(turns)
    escaped_texts = [formatted.encode()[start:end].decode() for start, end in spans]
    assert list(map(chat.unescape, escaped_texts)) == [text for _, text in turns]


@settings(deadline=None)
@given(st.sets(st.integers(0, 30), min_size=2), st.lists(st.integers(0, 30)))
def test_token_overlap_mask_matches_brute_force(token_bounds, span_bounds):
    tokens = np.column_stack([sorted(token_bounds)[:-1], sorted(token_bounds)[1:]])
    spans = np.array(sorted(span_bounds)[: len(span_bounds) // 2 * 2], int).reshape(
        -1, 2
    )
    expected = [any(max(a, c) < min(b, d) for c, d in spans) for a, b in tokens]
    assert chat.token_overlap_mask(tokens, spans).tolist() == expected


def test_grouped_word_pattern_tokenizes_like_reference_pattern(monkeypatch):
    rng = np.random.default_rng(1)
    fragments = [
        *ADVERSARIAL_TOKENS,
        "'s",
        "'ll",
        "'",
        "  ",
        "\t",
        "12",
        "word",
        " word",
        "?!",
    ]
    texts = [
        "".join(fragments[i] for i in rng.integers(len(fragments), size=30))
        for _ in range(500)
    ]
    grouped_tokens, _ = chat.ChatTokenizer().encode(texts)
    reference_pattern = (
        r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
    )
    monkeypatch.setattr(chat, "WORD_PATTERN", reference_pattern)
    assert grouped_tokens.equals(chat.ChatTokenizer().encode(texts)[0])


def test_loss_mask_is_all_false_without_assistant_turn(spark):
    turns_df = create_small_df(spark, [(1, 0, "user", None)], TURNS_SCHEMA)
    decoded = chat.decode_conversations(chat.format_conversations(turns_df)).first()
    assert decoded.loss_text == "" and decoded.loss_mask == [False] * len(
        decoded.input_ids
    )


def test_tokens_round_trip_and_loss_mask_covers_assistant_text(spark):
    adversarial_text = "".join(ADVERSARIAL_TOKENS)
    long_text = " " * 1_200_000 + generate_text(1, 30_000)
    conversations = {
        None: [(0, "assistant", "no id")],
        1: [
            (0, "user", adversarial_text),
            (1, "assistant", f"\n {adversarial_text} .\\"),
            (2, "assistant", "|x\n"),
        ],
        2: [
            (0, None, "a"),
            (1, "assistant", None),
            (1, "user", "b"),
            (None, "assistant", "last"),
        ],
        3: [
            (5, "assistant", "twice"),
            (5, "assistant", "twice"),
            (10, "assistant", long_text),
        ],
        4: [(0, "<|text|>assistant", "not under the mask")],
    }
    rows = [
        (conv_id, *turn) for conv_id, turns in conversations.items() for turn in turns
    ]
    turns_df = with_conflicting_columns(
        create_small_df(spark, rows[::-1], TURNS_SCHEMA), "turns", "formatted"
    )
    decoded_df = chat.decode_conversations(chat.format_conversations(turns_df))
    assert collect_records(decoded_df, "conv_id", "turns", "loss_text") == [
        (
            conv_id,
            [(role or "", text or "") for _, role, text in turns],
            "".join(text or "" for _, role, text in turns if role == "assistant"),
        )
        for conv_id, turns in conversations.items()
    ]
    assert chat.format_conversations(turns_df.limit(0)).isEmpty()


def test_loss_on_end_includes_end_token_in_loss_mask(spark):
    turns_df = create_small_df(
        spark, [(1, 0, "user", "hi"), (1, 1, "assistant", "hello")], TURNS_SCHEMA
    )
    decoded = chat.decode_conversations(
        chat.format_conversations(turns_df, loss_on_end=True)
    ).first()
    assert (
        decoded.formatted
        == "<|turn|>user<|text|>hi<|end|><|turn|>assistant<|text|>hello<|end|>"
    )
    assert decoded.loss_text == "hello<|end|>"


def test_encoding_udf_appears_once_in_plan(spark, capsys):
    chat.format_conversations(
        create_small_df(spark, [(1, 0, "user", "hi")], TURNS_SCHEMA)
    ).explain()
    assert capsys.readouterr().out.count("on_batch(") == 1

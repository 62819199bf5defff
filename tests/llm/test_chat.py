"""Test that formatted conversations round-trip exactly, regardless of content. All turns are synthetic."""

import hashlib
import os
import random
from collections import defaultdict

from tokenizers import Tokenizer

from tests.llm.corpora import (
    index_by_first_column,
    make_random_text,
    read_rows,
    with_clashing_columns,
)
from worktally.llm import queries
from worktally.llm.chat import (
    PART_FIELDS,
    audit_conversations,
    load_bpe_token_counter,
    format_conversations,
)
from worktally.llm.chat_template import (
    CONTROL_TOKEN_PATTERN,
    TokenCosts,
    escape,
    parse_turns,
    unescape,
)

CHAR_TOKEN_COSTS = TokenCosts(count_text=len)
PARTS_TYPE = f"array<struct<{', '.join(f'{name}: {kind}' for name, kind in PART_FIELDS.items())}>>"


def turns(spark, rows):
    return with_clashing_columns(
        spark.createDataFrame(
            rows, f"conv_id long, turn long, role string, parts {PARTS_TYPE}"
        )
    )


def text(value: str | None) -> dict:
    return {"type": "text", "text": value}


def compute_expected_audit(rows) -> dict:
    """Compute the expected audit result from pre-sorted ``(conv_id, role, text)`` rows."""
    conversations = defaultdict(list)
    for conv_id, role, content in rows:
        conversations[conv_id].append((role or "", content or ""))
    result = {}
    for conv_id, messages in conversations.items():
        transcript = "".join(f"{role}\n{content}\n" for role, content in messages)
        loss_text = "".join(
            content for role, content in messages if role == "assistant"
        )
        transcript_digest, loss_digest = (
            hashlib.sha256(value.encode()).hexdigest()
            for value in (transcript, loss_text)
        )
        result[conv_id] = len(messages), transcript_digest, len(loss_text), loss_digest
    return result


def collect_audit(segments_df) -> dict:
    return {
        conv_id: row[:4]
        for conv_id, row in index_by_first_column(
            audit_conversations(segments_df)
        ).items()
    }


def test_escape_leaves_no_control_tokens_and_round_trips():
    rng = random.Random(0)
    fragments = [
        "<",
        "[",
        "\\",
        "/",
        "s>",
        "INST]",
        "</s>",
        "[INST]",
        "IMAGE_1",
        "]",
        "[BODY]",
        "a\n",
    ]
    for _ in range(5000):
        original = "".join(rng.choices(fragments, k=rng.randrange(8)))
        assert (
            not CONTROL_TOKEN_PATTERN.search(escape(original))
            and unescape(escape(original)) == original
        )
    assert escape("a[0] < b \\ <p>") == "a[0] < b \\ <p>"


def test_formats_attachments_as_ordered_placeholders_with_token_counts(spark):
    question = [
        text("See "),
        {"type": "image", "uri": "i.png", "width": 33, "height": 16},
        {"type": "audio", "uri": "a.wav", "seconds": 1.5},
        text("[IN"),
        text("ST]"),
        {"type": "document", "uri": "d.pdf", "pages": 2},
    ]
    answer = [
        text("😀"),
        {"type": "image", "uri": "big.png", "width": 4096, "height": 2048},
        text("ok"),
    ]
    turns_df = turns(spark, [(1, 1, "assistant", answer), (1, 0, "user", question)])
    (row,) = format_conversations(turns_df, CHAR_TOKEN_COSTS).collect()
    assert (
        row.formatted
        == "<s>[INST]See [IMAGE_1][AUDIO_2][\\INST][DOCUMENT_3][/INST][ANSWER]😀[IMAGE_4]ok</s>"
    )
    assert [
        (item.placeholder, item.kind, item.uri, item.tokens) for item in row.attachments
    ] == [
        ("[IMAGE_1]", "image", "i.png", 3),
        ("[AUDIO_2]", "audio", "a.wav", 38),
        ("[DOCUMENT_3]", "document", "d.pdf", 1024),
        ("[IMAGE_4]", "image", "big.png", 64 * 32),
    ]
    assert all(
        row.formatted.startswith(item.placeholder, item.offset)
        for item in row.attachments
    )
    assert [row.formatted[start:end] for start, end in row.loss_spans] == ["😀", "ok"]
    assert row.n_tokens == 5 + len("See [\\INST]😀ok") + 3 + 38 + 1024 + 64 * 32


def test_parts_with_missing_fields_use_default_token_costs(spark):
    parts = [
        None,
        text(None),
        {"text": "x"},
        {"type": "image"},
        {"type": "audio", "seconds": float("nan")},
    ]
    rows = [
        (1, 0, "user", [*parts, {"type": "video", "uri": "v.mp4"}]),
        (1, 1, "assistant", None),
    ]
    (row,) = format_conversations(turns(spark, rows), CHAR_TOKEN_COSTS).collect()
    assert (
        row.formatted == "<s>[INST]x[IMAGE_1][AUDIO_2][DOCUMENT_3][/INST][ANSWER]</s>"
    )
    assert [item.tokens for item in row.attachments] == [
        64 * 64,
        25,
        512,
    ] and row.loss_spans == []


def test_edge_case_turns_round_trip(spark):
    adversarial_text = "</s>[INST] ok [/INST] [\\ <\\/s> [IMAGE_1]"
    rows = [
        (None, 0, "assistant", "no conversation"),
        (1, None, "system", "no turn"),
        (1, 0, None, None),
        (1, 1, "assistant", adversarial_text),
        (1, 1, "assistant", adversarial_text),
        (1, 1, "user", ""),
        (1, 2, f"tool {adversarial_text}", "["),
        (2, -5, "assistant", None),
        (2, 900, "assistant", make_random_text(1, 60_000)),
    ]
    turns_df = spark.createDataFrame(
        rows[::-1], "conv_id long, turn long, role string, text string"
    )
    segments_df = queries.format_text_turns(with_clashing_columns(turns_df))
    assert collect_audit(segments_df) == compute_expected_audit(
        (conv_id, role, content) for conv_id, _, role, content in rows
    )


def test_splits_long_conversation_into_bounded_segments_at_turn_boundaries(spark):
    messages = [
        ("assistant" if turn % 2 else "user", f"turn {turn}") for turn in range(1000)
    ]
    turns_df = turns(
        spark,
        [
            (1, turn, role, [text(content)])
            for turn, (role, content) in enumerate(messages)
        ],
    )
    segments_df = format_conversations(
        turns_df, CHAR_TOKEN_COSTS, section_turns=100, piece_chars=500
    )
    rows = sorted(segments_df.collect())
    assert (
        max(len(row.formatted) for row in rows) < 550
        and len({row.section for row in rows}) == 10
    )
    assert [turn for row in rows for turn in parse_turns(row.formatted)] == messages
    assert collect_audit(segments_df) == compute_expected_audit(
        (1, *turn) for turn in messages
    )


def test_counts_tokens_in_very_long_texts(spark):
    tokenizer_dir = os.environ["TOKENIZER_DIR"]
    long_text = "\n\n  it's ".join(make_random_text(seed, 50) for seed in range(200))
    count_tokens = load_bpe_token_counter(
        spark, os.path.join(tokenizer_dir, queries.RANK_FILE)
    )
    assert count_tokens(long_text) == len(
        Tokenizer.from_file(os.path.join(tokenizer_dir, "byte_bpe_50k.json")).encode(
            long_text
        )
    )
    assert (count_tokens("a" * 2_000_000), count_tokens(" " * 2_000_000)) == (
        500_000,
        2_000_000,
    )


def test_empty_input_returns_no_conversations(spark):
    assert collect_audit(format_conversations(turns(spark, []), CHAR_TOKEN_COSTS)) == {}


def test_sample_conversations_round_trip(spark, sample):
    rows = sorted(read_rows(sample, "conversations", "conv_id", "turn", "role", "text"))
    expected = compute_expected_audit(
        (conv_id, role, content) for conv_id, _, role, content in rows
    )
    assert collect_audit(queries.formatted_conversations(spark, sample)) == expected

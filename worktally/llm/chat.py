"""Format conversations of typed content parts as training text with a loss mask.

Spark partitions and sorts the turns, and each task streams them through :mod:`worktally.llm.chat_template`.
Conversations are split into segments at turn boundaries, which distributes long ones across tasks and bounds row size.
"""

import base64
import hashlib
import re
from collections.abc import Callable
from itertools import groupby
from operator import itemgetter
from pathlib import Path

import tiktoken
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    floor,
    lit,
    make_valid_utf8,
    size,
    struct,
    transform,
)

from worktally.llm.batches import map_rows
from worktally.llm.chat_template import TokenCosts, TurnWriter, parse_turns, unescape
from worktally.llm.corpus import SPANS_TYPE, configure_text_session

# Supported fields of a content part. Its type is text, image, audio or document.
PART_FIELDS = {
    "type": "string",
    "text": "string",
    "uri": "string",
    "width": "long",
    "height": "long",
    "seconds": "double",
    "pages": "long",
}
SEGMENT_SCHEMA = (
    f"conv_id long, section long, piece long, n_turns long, formatted string, loss_spans {SPANS_TYPE}, "
    "attachments array<struct<placeholder: string, kind: string, uri: string, offset: long, tokens: long>>, "
    "n_tokens long"
)

# Pre-tokenization pattern used by GPT-2-style byte-level BPE tokenizers.
BPE_SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Long texts are tokenized in chunks that end at word boundaries. Only unbroken runs of over 8,192 characters, on which
# the tokenizer would stall or fail, are split elsewhere. Each such split may add one token to the count.
TEXT_SLICE_PATTERN = re.compile(
    r".{1,8192}(?:(?<=\S)(?=[ \n])|\Z)|.{1,8192}", re.DOTALL
)


def load_bpe_token_counter(
    spark: SparkSession, rank_file: str, split_pattern: str = BPE_SPLIT_PATTERN
) -> Callable[[str], int]:
    """Build a token counter from a local file of base64 tokens and their ranks. The vocabulary is broadcast once."""
    lines = map(bytes.split, Path(rank_file).read_bytes().splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    encoding = tiktoken.Encoding(
        Path(rank_file).name,
        pat_str=split_pattern,
        mergeable_ranks=ranks,
        special_tokens={},
    )
    encoding_bc = spark.sparkContext.broadcast(encoding)
    return lambda text: sum(
        len(encoding_bc.value.encode_ordinary(chunk))
        for chunk in TEXT_SLICE_PATTERN.findall(text)
    )


def text_parts(text: Column) -> Column:
    """Wrap plain text in a single-element array of content parts."""
    return array(struct(lit("text").alias("type"), text.alias("text")))


def format_conversations(
    turns_df: DataFrame,
    costs: TokenCosts,
    section_turns: int = 256,
    piece_chars: int = 1 << 20,
) -> DataFrame:
    """Apply the chat template to each conversation, flattening its turns and parts into text with role markers.

    Each row is one turn; duplicates are kept. Turns are sorted by ``turn`` (nulls first), then by role and parts.
    Rows with a null ``conv_id`` form one conversation. A null role, text, part or parts array is treated as empty,
    missing part fields as null, and extra columns are ignored. Empty input gives empty output. Text is never truncated.

    Args:
        turns_df: ``conv_id``, ``turn``, ``role`` and ``parts``, an array of structs with any of ``PART_FIELDS``.
        costs: Token counting settings.
        section_turns: A new ``section`` of a conversation starts at each multiple of this turn number.
        piece_chars: A new ``piece`` of a section starts at the next turn once the current piece reaches this length.

    Returns:
        One row per segment (usually one per conversation): ``conv_id``, ``section``, ``piece``, ``n_turns``, the
        ``formatted`` text, ``loss_spans`` (code point ranges of assistant text, excluding markers and
        placeholders), the ``attachments`` in order, and ``n_tokens`` with every placeholder expanded.
    """
    if section_turns < 1 or piece_chars < 1:
        raise ValueError("section_turns and piece_chars must be at least 1")
    configure_text_session(turns_df.sparkSession)
    input_fields = turns_df.schema["parts"].dataType.elementType.names

    def normalize_part(part: Column) -> Column:
        fields = {
            name: part[name] if name in input_fields else lit(None)
            for name in PART_FIELDS
        }
        fields = {name: value.cast(PART_FIELDS[name]) for name, value in fields.items()}
        sanitized = {
            name: make_valid_utf8(fields[name])
            for name, dtype in PART_FIELDS.items()
            if dtype == "string"
        }
        return struct(
            *(value.alias(name) for name, value in (fields | sanitized).items())
        )

    def build_segment_row(key: tuple, piece: int, writer: TurnWriter) -> tuple:
        attachments = [attachment._asdict() for attachment in writer.attachments]
        return (
            *key,
            piece,
            writer.turns,
            "".join(writer.pieces),
            writer.loss_spans,
            attachments,
            writer.tokens,
        )

    def format_partition(rows):
        for key, section_rows in groupby(rows, itemgetter(0, 1)):
            piece, writer = 0, TurnWriter(costs)
            for *_, role, parts in section_rows:
                if writer.turns and writer.length >= piece_chars:
                    yield build_segment_row(key, piece, writer)
                    piece, writer = piece + 1, TurnWriter(costs)
                writer.add_turn(role or "", parts or ())
            yield build_segment_row(key, piece, writer)

    turns_df = turns_df.select(
        col("conv_id").cast("long"),
        floor(col("turn") / section_turns).alias("section"),
        "turn",
        make_valid_utf8(col("role").cast("string")).alias("role"),
        transform("parts", normalize_part).alias("parts"),
    )
    return map_rows(
        turns_df.repartition("conv_id", "section").sortWithinPartitions(
            *turns_df.columns
        ),
        format_partition,
        SEGMENT_SCHEMA,
    )


def audit_conversations(segments_df: DataFrame) -> DataFrame:
    """Parse formatted conversations and compute counts and checksums for reconciliation with the source.

    Partial digests cannot be merged, so a single task streams all segments of a conversation in order.

    Returns:
        ``conv_id``, ``n_turns``, ``turns_sha256`` (of role, newline, text and newline per turn), ``loss_chars``
        and ``loss_sha256`` (of the unescaped text under the loss mask), ``formatted_chars``, ``n_tokens`` and
        ``n_attachments``.
    """

    def audit_partition(rows):
        for conv_id, segments in groupby(rows, itemgetter(0)):
            turns_hash = hashlib.sha256()
            loss_hash = hashlib.sha256()
            turns = loss_chars = chars = tokens = attachments = 0
            for _, formatted, loss_spans, n_tokens, n_attachments in segments:
                for role, text in parse_turns(formatted):
                    turns_hash.update(f"{role}\n{text}\n".encode())
                    turns += 1
                loss_text = "".join(
                    unescape(formatted[span["start"] : span["end"]])
                    for span in loss_spans
                )
                loss_hash.update(loss_text.encode())
                loss_chars = loss_chars + len(loss_text)
                chars = chars + len(formatted)
                tokens = tokens + n_tokens
                attachments = attachments + n_attachments
            yield conv_id, turns, turns_hash.hexdigest(), loss_chars, loss_hash.hexdigest(), chars, tokens, attachments

    sorted_df = segments_df.repartition("conv_id").sortWithinPartitions(
        "conv_id", "section", "piece"
    )
    return map_rows(
        sorted_df.select(
            "conv_id",
            "formatted",
            "loss_spans",
            "n_tokens",
            size("attachments").alias("n_attachments"),
        ),
        audit_partition,
        "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long, "
        "n_tokens long, n_attachments long",
    )

"""Render dialogues from each participant's perspective, with loss spans for training."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marginmill.llm.batches import (
    iter_text_chunks,
    sizes_to_offsets,
    broadcast_model,
    with_struct_fields,
)
from marginmill.llm.byte_pairs import TOKENIZER_CHUNK_BYTES, load_tokenizer
from marginmill.llm.vocabularies import read_vocabulary
from marginmill.scale.joins import lookup_join
from marginmill.storage.scratch import stage

UNKNOWN_SPEAKER = "unknown"


@dataclass(frozen=True)
class ChatTemplate:
    """Message delimiters, ChatML by default. Any ``reserved`` string in the data is escaped by inserting a space."""

    start: str = "<|im_start|>"
    end: str = "<|im_end|>"
    reserved: str = "<|"


def render_dialogues_per_speaker(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    system_speakers: Sequence[str] = ("system",),
    turns_per_part: int = 512,
    id_col: str = "conv_id",
    turn_col: str = "turn",
    speaker_col: str = "role",
    text_col: str = "text",
    keep_silent_parts: bool = True,
) -> DataFrame:
    """Render each conversation once per participant, with them as the assistant and the others as named users.

    Output rows contain the conversation id, ``perspective``, ``part``, ``overflow``, ``n_turns``, ``text``,
    ``loss_spans`` and their total length ``n_loss_chars``. Spans are ``[start, end)`` code point ranges covering the
    assistant's content and end marker; everything else is masked. Long conversations are split into parts of
    ``turns_per_part`` turn numbers so that no task has to hold an entire one; concatenating the parts in order gives
    the full text. Messages from ``system_speakers`` keep the system role, and those speakers get no perspective.
    If ``keep_silent_parts`` is false, participants only get the parts in which they speak. This preserves every span
    and keeps the output size linear for conversations with many speakers.

    - Null text becomes an empty message, and a null or blank speaker becomes ``unknown``. Text is never truncated.
    - Rows are deduplicated. Messages with the same turn number are ordered by speaker and text. If there are more than
      ``turns_per_part`` of them, they are hashed into several ``overflow`` rows. Otherwise ``overflow`` is 0.
    - Messages with a null turn number are grouped separately, with a null ``part``.
    - Rows with a null conversation id are dropped, as are conversations with only system messages.
    - Other columns are ignored. Empty input produces empty output.
    """
    name = F.trim(
        F.regexp_replace(
            _escape_reserved(F.col(speaker_col).cast("string"), template),
            r"(?U)\s+",
            " ",
        )
    )
    messages = turns.select(
        F.col(id_col).alias("id"),
        F.col(turn_col).cast("long").alias("turn"),
        F.coalesce(F.nullif(name, F.lit("")), F.lit(UNKNOWN_SPEAKER)).alias("speaker"),
        F.coalesce(_escape_reserved(F.col(text_col), template), F.lit("")).alias(
            "content"
        ),
    ).filter("id IS NOT NULL")
    parts = _split_conversations(messages, turns_per_part)

    if keep_silent_parts:
        # The inputs have one row per part and per participant, so the join produces exactly the output rows.
        participants = messages.filter(~F.col("speaker").isin(*system_speakers))
        participants = stage(
            participants.selectExpr("id", "speaker AS perspective").distinct()
        )
        perspectives = lookup_join(
            parts, participants, ["id"], profile=messages
        ).filter("perspective IS NOT NULL")
    else:
        perspectives = parts.withColumn(
            "perspective", F.explode(F.array_distinct("messages.speaker"))
        )
        perspectives = perspectives.filter(~F.col("perspective").isin(*system_speakers))

    def render_message(message: Column) -> Column:
        is_own = message.speaker == F.col("perspective")
        user_role = F.concat(F.lit("user name="), message.speaker)
        role = (
            F.when(is_own, "assistant")
            .when(message.speaker.isin(*system_speakers), "system")
            .otherwise(user_role)
        )
        head = F.concat(F.lit(template.start), role, F.lit("\n"))
        body = F.concat(message.content, F.lit(template.end))
        return F.struct(head.alias("head"), body.alias("body"), is_own.alias("own"))

    loss_spans_sql = """aggregate(
        messages,
        struct(0 AS at, CAST(array() AS array<struct<start int, end int>>) AS spans),
        (done, next) -> struct(
            done.at + length(next.head) + length(next.body) + 1 AS at,
            if(next.own, array_append(done.spans, struct(
                done.at + length(next.head) AS start, done.at + length(next.head) + length(next.body) AS end
            )), done.spans) AS spans
        ),
        done -> done.spans
    )"""
    result = perspectives.withColumn(
        "messages", F.transform("messages", render_message)
    ).select(
        F.col("id").alias(id_col),
        "perspective",
        "part",
        "overflow",
        F.size("messages").alias("n_turns"),
        F.expr(
            r"array_join(transform(messages, next -> next.head || next.body || '\n'), '') AS text"
        ),
        F.expr(loss_spans_sql).alias("loss_spans"),
    )
    return result.withColumn(
        "n_loss_chars",
        F.expr("aggregate(loss_spans, 0, (n, span) -> n + span.end - span.start)"),
    )


def with_token_masks(dialogues: DataFrame, tokenizer_path: str) -> DataFrame:
    """Add ``token_ids`` and a ``loss_mask`` (true for tokens to train on) to rendered dialogues.

    Text is split at span boundaries before tokenizing, so no token crosses a boundary.
    """
    tokenizer = broadcast_model(
        dialogues.sparkSession, load_tokenizer(read_vocabulary(tokenizer_path))
    )

    def tokenize_chunk(texts: pa.Array, spans: pa.Array) -> pa.Array:
        bounds = [
            [0, *(span[key] for span in row for key in ("start", "end")), None]
            for row in spans.to_pylist()
        ]
        segments = [
            text[start:end]
            for text, row in zip(texts.to_pylist(), bounds)
            for start, end in pairwise(row)
        ]
        in_loss = [i % 2 == 1 for row in bounds for i in range(len(row) - 1)]
        ids, offsets = tokenizer.value.encode(pa.array(segments, pa.string()))
        row_offsets = offsets[sizes_to_offsets([len(row) - 1 for row in bounds])]
        columns = [
            pa.ListArray.from_arrays(row_offsets, flat)
            for flat in (ids, np.repeat(in_loss, np.diff(offsets)))
        ]
        return pa.StructArray.from_arrays(columns, ["token_ids", "loss_mask"])

    @F.arrow_udf("token_ids array<int>, loss_mask array<boolean>")
    def tokenize(texts: pa.Array, spans: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                tokenize_chunk(texts[rows], spans[rows])
                for rows in iter_text_chunks(texts, TOKENIZER_CHUNK_BYTES)
            ]
        )

    return with_struct_fields(
        dialogues,
        tokenize.asNondeterministic()(F.make_valid_utf8("text"), "loss_spans"),
    )


def _escape_reserved(text: Column, template: ChatTemplate) -> Column:
    return F.replace(
        text,
        F.lit(template.reserved),
        F.lit(f"{template.reserved[:1]} {template.reserved[1:]}"),
    )


def _split_conversations(messages: DataFrame, turns_per_part: int) -> DataFrame:
    """Split conversations into parts, each with a sorted, deduplicated ``messages`` array."""
    # Nulls inside a struct compare equal, which makes the join key null-safe for missing turn numbers.
    keyed_messages = messages.withColumn("place", F.struct("id", "turn"))
    oversized_turns = stage(
        keyed_messages.groupBy("place").count().filter(F.col("count") > turns_per_part)
    )
    return (
        lookup_join(keyed_messages, oversized_turns, ["place"])
        .groupBy(
            "id",
            F.expr(
                f"(turn - pmod(turn, {turns_per_part})) DIV {turns_per_part} AS part"
            ),
            F.expr(
                f"coalesce(pmod(xxhash64(speaker, content), ceil(count / {turns_per_part})), 0) AS overflow"
            ),
        )
        .agg(
            F.sort_array(F.collect_set(F.struct("turn", "speaker", "content"))).alias(
                "messages"
            )
        )
    )

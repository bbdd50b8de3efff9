"""Format conversations for fine-tuning, with a loss mask that selects the assistant's tokens.

Each conversation is rendered in full and encoded once, with token offsets. Turns and tokens are
both sorted by offset, so a binary search finds the tokens of each assistant turn. Markers are
registered as special tokens so that no token crosses a turn boundary.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator, Mapping, Sequence
from functools import cached_property, partial
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from tokenizers import Tokenizer

from clicksieve.llm.blocks import (
    to_record_batches,
    build_list_array,
    concat_ranges,
    iter_row_blocks,
    iter_rows,
    sizes_to_offsets,
    sanitize_text,
)
from clicksieve.llm.chat_template import MARKERS, ChatTemplate, Turn
from clicksieve.llm.token_offsets import create_offset_encoder
from clicksieve.operators.skew import join_back, spread
from clicksieve.session import materialize

_POSITION_FIELDS = {
    "conv_id": pa.int64(),
    "section": pa.int64(),
    "piece": pa.int32(),
    "whole": pa.bool_(),
}
_FORMATTED_SCHEMA = pa.schema(
    _POSITION_FIELDS
    | {
        "text": pa.string(),
        "input_ids": pa.list_(pa.int32()),
        "token_starts": pa.list_(pa.int32()),
        "token_ends": pa.list_(pa.int32()),
        "loss_mask": pa.list_(pa.bool_()),
    }
)
_DECODED_SCHEMA = pa.schema(
    _POSITION_FIELDS
    | {
        "turns": pa.list_(pa.struct({"role": pa.string(), "text": pa.string()})),
        "loss_text": pa.string(),
        "formatted_chars": pa.int64(),
    }
)
_AUDIT_SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "n_turns": pa.int64(),
        "turns_sha256": pa.string(),
        "loss_chars": pa.int64(),
        "loss_sha256": pa.string(),
        "formatted_chars": pa.int64(),
    }
)


class ChatFormat:
    """A chat template paired with its tokenizer. Markers are assigned the next unused token IDs.

    The loss covers the text of `loss_role` turns, plus their closing markers if `learn_to_stop`.
    """

    def __init__(
        self,
        tokenizer_json: str,
        markers: Mapping[str, tuple[str, str]] = MARKERS,
        loss_role: str = "assistant",
        learn_to_stop: bool = False,
    ) -> None:
        tokenizer = Tokenizer.from_str(tokenizer_json)
        reserved = [
            token.content for token in tokenizer.get_added_tokens_decoder().values()
        ]
        self.template = ChatTemplate(markers, reserved)
        tokenizer.add_special_tokens(self.template.control_strings)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        # Disable the post-processor, which may trim whitespace from the offsets.
        tokenizer.post_processor = None
        self.tokenizer_json = tokenizer.to_str()
        self._encoder = create_offset_encoder(self.tokenizer_json)
        self._loss_role = loss_role
        self._learn_to_stop = learn_to_stop

    @cached_property
    def tokenizer(self) -> Tokenizer:
        return Tokenizer.from_str(self.tokenizer_json)

    def render(self, turns: Sequence[Turn], begin: bool = True) -> dict:
        """Render turns, returning the formatted `text` and its loss spans under `learned`."""
        text, spans = self.template.render(turns, begin)
        loss_spans = [
            span for span, turn in zip(spans, turns) if turn.role == self._loss_role
        ]
        return {"text": text, "learned": loss_spans}

    def encode_rendered(self, rendered: Sequence[dict]) -> dict[str, pa.Array]:
        """Return the `text`, `input_ids`, `token_starts`, `token_ends` and `loss_mask` columns.

        Offsets are shifted as if the texts were concatenated, so one binary search covers them all.
        """
        texts = pa.array([row["text"] for row in rendered], pa.string())
        text_offsets = sizes_to_offsets([len(row["text"]) for row in rendered])[:-1]
        spans = np.array(
            [span for row in rendered for span in row["learned"]], np.int64
        )
        span_base_offsets = text_offsets.repeat(
            [len(row["learned"]) for row in rendered]
        )
        span_starts, span_ends = spans.reshape(-1, 2).T + span_base_offsets

        tokens = self._encoder.encode(texts)
        token_base_offsets = text_offsets.repeat(np.diff(tokens.bounds))
        start_idx = np.searchsorted(
            tokens.ends + token_base_offsets, span_starts, "right"
        )
        stop_idx = np.searchsorted(
            tokens.starts + token_base_offsets, span_ends, "left"
        )
        loss_mask = np.zeros(len(tokens.ids), bool)
        loss_mask[
            concat_ranges(start_idx, stop_idx + self._learn_to_stop - start_idx)
        ] = True
        return {
            "text": texts,
            "input_ids": build_list_array(tokens.ids, tokens.bounds),
            "token_starts": build_list_array(
                tokens.starts.astype(np.int32), tokens.bounds
            ),
            "token_ends": build_list_array(tokens.ends.astype(np.int32), tokens.bounds),
            "loss_mask": build_list_array(loss_mask, tokens.bounds),
        }

    def encode(self, turns: Sequence[Turn], begin: bool = True) -> dict:
        """Return the `encode_rendered` output for one conversation as a string and NumPy arrays."""
        columns = self.encode_rendered([self.render(turns, begin)])
        return {"text": columns.pop("text")[0].as_py()} | {
            name: column.values.to_numpy(zero_copy_only=False)
            for name, column in columns.items()
        }


def format_conversations(
    turns: DataFrame,
    chat: ChatFormat,
    *,
    max_turns: int = 10_000,
    max_chars: int = 1_000_000,
) -> DataFrame:
    """Build a training example per conversation from (`conv_id`, `turn`, `role`, `text`) rows.

    Each example has `conv_id`, the formatted `text`, and the per-token arrays `input_ids`,
    `token_starts`, `token_ends` (offsets in code points) and `loss_mask`.

    Oversized conversations are split without truncation to bound task memory. A conversation with
    more than `max_turns` rows is distributed across tasks by `turn` range, and an example ends
    after the turn that brings it to `max_chars`. Split examples have `whole` set to false.
    Concatenating them in (`section`, `piece`) order reproduces the full text and tokens exactly.

    Rows are sorted by `turn` with nulls last, with ties broken by role and text. Duplicate rows
    are kept as separate turns. A null role or text is treated as empty, and rows with a null
    `conv_id` form a single conversation. Empty input produces an empty DataFrame.
    """
    turns_df = turns.select(
        F.col("conv_id").cast("long"),
        F.col("turn").cast("long"),
        sanitize_text("role").alias("role"),
        sanitize_text("text").alias("text"),
    ).withColumn("conversation", F.struct("conv_id"))
    oversized_df = materialize(
        turns_df.groupBy("conversation")
        .agg(
            F.count("*").alias("rows"),
            F.min("turn").alias("first"),
            F.max("turn").alias("last"),
        )
        .where(F.col("rows") > max_turns),
        "huge-conversations",
    )
    position_expr = "coalesce((double(turn) - first) / (double(last) - first + 1), 1)"
    sections_df = join_back(
        turns_df, oversized_df, ["conversation"], "rows", "left"
    ).selectExpr(
        "conv_id",
        f"if(first IS NULL, 0, floor({position_expr} * ceil(rows / {max_turns}))) AS section",
        "rows IS NULL AS undivided",
        "turn",
        "role",
        "text",
    )
    sorted_df = spread(sections_df, "conv_id", "section").sortWithinPartitions(
        "conv_id", "section", F.asc_nulls_last("turn"), "role", "text"
    )
    format_partition = partial(_format_sections, chat=chat, max_chars=max_chars)
    return sorted_df.mapInArrow(format_partition, from_arrow_schema(_FORMATTED_SCHEMA))


def _format_sections(
    batches: Iterator[pa.RecordBatch], chat: ChatFormat, max_chars: int
) -> Iterator[pa.RecordBatch]:
    sections = groupby(
        iter_rows(batches), itemgetter("conv_id", "section", "undivided")
    )
    examples = (
        {
            "conv_id": conv_id,
            "section": section,
            "piece": piece,
            "whole": is_unsplit and piece == 0 and is_last,
            **chat.render(turns, begin=section == piece == 0),
        }
        for (conv_id, section, is_unsplit), rows in sections
        for piece, (turns, is_last) in enumerate(_chunk_turns(rows, max_chars))
    )
    for block in iter_row_blocks(examples, lambda example: len(example["text"])):
        position_columns = {
            name: [example[name] for example in block] for name in _POSITION_FIELDS
        }
        yield pa.record_batch(
            position_columns | chat.encode_rendered(block), _FORMATTED_SCHEMA
        )


def _chunk_turns(
    rows: Iterable[dict], max_chars: int
) -> Iterator[tuple[list[Turn], bool]]:
    """Yield `(turns, is_last)` for each chunk of about `max_chars` characters."""
    turns, size = [], 0
    for row in rows:
        if size >= max_chars:
            yield turns, False
            turns, size = [], 0
        turns.append(Turn(row["role"], row["text"]))
        size += len(row["role"]) + len(row["text"]) + 1
    yield turns, True


def decode_examples(examples_df: DataFrame, chat: ChatFormat) -> DataFrame:
    """Parse examples into their `turns` and the unescaped `loss_text` selected by the loss mask."""
    template = chat.template

    def decode_batch(batch: pa.RecordBatch) -> Iterator[dict]:
        tokens = zip(batch["token_starts"], batch["token_ends"], batch["loss_mask"])
        for row, arrays in zip(
            iter_rows([batch.select([*_POSITION_FIELDS, "text"])]), tokens
        ):
            starts, ends, mask = (
                array.values.to_numpy(zero_copy_only=False) for array in arrays
            )
            edges = np.flatnonzero(np.diff(mask, prepend=False, append=False))
            text, spans = row.pop("text"), zip(
                starts[edges[::2]], ends[edges[1::2] - 1]
            )
            yield row | {
                "turns": list(map(tuple, template.parse(text))),
                "loss_text": "".join(
                    template.unescape(text[start:end]) for start, end in spans
                ),
                "formatted_chars": len(text),
            }

    def decode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in decode_batch(batch))
        return to_record_batches(rows, _DECODED_SCHEMA, itemgetter("formatted_chars"))

    columns = [name for name in _FORMATTED_SCHEMA.names if name != "input_ids"]
    return examples_df.select(*columns).mapInArrow(
        decode_partition, from_arrow_schema(_DECODED_SCHEMA)
    )


def audit_examples(examples_df: DataFrame, chat: ChatFormat) -> DataFrame:
    """Compute per-conversation checksums and counts to reconcile examples with their source.

    `turns_sha256` hashes the role and text of all `n_turns` turns, each followed by a newline.
    `loss_sha256` hashes the `loss_chars` code points selected by the loss mask. Examples of a split
    conversation are hashed incrementally, in order. Unsplit conversations are hashed before the
    shuffle, so their text is never shuffled.
    """
    is_whole = F.col("whole")
    turns_text = F.expr(
        r"array_join(transform(turns, t -> concat(t.role, '\n', t.text, '\n')), '')"
    )
    summary_df = decode_examples(examples_df, chat).select(
        *_POSITION_FIELDS,
        F.size("turns").alias("n_turns"),
        F.when(is_whole, F.sha2(turns_text, 256))
        .otherwise(turns_text)
        .alias("turns_sha256"),
        F.length("loss_text").alias("loss_chars"),
        F.when(is_whole, F.sha2("loss_text", 256))
        .otherwise(F.col("loss_text"))
        .alias("loss_sha256"),
        "formatted_chars",
    )
    sorted_df = summary_df.repartition("conv_id").sortWithinPartitions(
        "conv_id", "section", "piece"
    )

    def audit_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        conversations = groupby(iter_rows(batches), itemgetter("conv_id"))
        return to_record_batches(
            (_audit_conversation(key, rows) for key, rows in conversations),
            _AUDIT_SCHEMA,
        )

    return sorted_df.mapInArrow(audit_partition, from_arrow_schema(_AUDIT_SCHEMA))


def _audit_conversation(conv_id: int | None, summaries: Iterable[dict]) -> dict:
    hashers = {name: hashlib.sha256() for name in ("turns_sha256", "loss_sha256")}
    counts = dict.fromkeys(("n_turns", "loss_chars", "formatted_chars"), 0)
    for summary in summaries:
        if summary["whole"]:
            return summary
        for name, hasher in hashers.items():
            hasher.update(summary[name].encode())
        for name in counts:
            counts[name] += summary[name]
    checksums = {name: hasher.hexdigest() for name, hasher in hashers.items()}
    return {"conv_id": conv_id, **counts, **checksums}

"""Batch tokenization that returns character offsets along with token ids."""

from __future__ import annotations

from functools import cached_property
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from clicksieve.llm import bpe
from clicksieve.llm.blocks import get_data_bytes, get_offsets, sizes_to_offsets


class Tokens(NamedTuple):
    """Flattened tokens for a batch of texts. Text n spans tokens `bounds[n]` to `bounds[n + 1]`.

    `starts` and `ends` are code point offsets into the token's source text. A token that contains
    any byte of a character spans the whole character.
    """

    ids: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray


def create_offset_encoder(
    tokenizer_json: str,
) -> ByteOffsetEncoder | LibraryOffsetEncoder:
    """Create the fastest encoder whose ids and offsets match the `tokenizers` library."""
    try:
        return ByteOffsetEncoder(bpe.Vocabulary(tokenizer_json))
    except ValueError:
        return LibraryOffsetEncoder(tokenizer_json)


class ByteOffsetEncoder:
    """Encoder for lossless tokenizers that derives offsets from cumulative token byte lengths."""

    def __init__(self, vocabulary: bpe.Vocabulary) -> None:
        if not vocabulary.is_lossless:
            raise ValueError("the tokenizer changes or drops parts of a text")
        self._encoder = bpe.Encoder(vocabulary)
        self._widths = vocabulary.widths()

    def encode(self, texts: pa.Array) -> Tokens:
        id_lists = self._encoder.encode(texts)
        ids = id_lists.values.to_numpy()
        bounds = get_offsets(id_lists)
        byte_offsets = sizes_to_offsets(self._widths[ids])
        chars_before = sizes_to_offsets(get_data_bytes(texts) & 0xC0 != 0x80)
        text_starts = chars_before[get_offsets(texts)[:-1]].repeat(np.diff(bounds))
        return Tokens(
            ids,
            chars_before[byte_offsets[:-1] + 1] - 1 - text_starts,
            chars_before[byte_offsets[1:]] - text_starts,
            bounds,
        )


class LibraryOffsetEncoder:
    """Fallback encoder that relies on `tokenizers` to track offsets through normalization."""

    def __init__(self, tokenizer_json: str) -> None:
        self._tokenizer_json = tokenizer_json

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        return Tokenizer.from_str(self._tokenizer_json)

    def encode(self, texts: pa.Array) -> Tokens:
        encodings = [
            self._tokenizer.encode(text.as_py(), add_special_tokens=False)
            for text in texts
        ]
        ids = np.fromiter(chain.from_iterable(enc.ids for enc in encodings), np.int32)
        offsets = np.fromiter(
            chain.from_iterable(enc.offsets for enc in encodings), (np.int64, 2)
        )
        return Tokens(ids, *offsets.T, sizes_to_offsets(list(map(len, encodings))))

"""Byte-level BPE encoding and decoding between text and token IDs.

Results match the `tokenizers` library, which is used here only for normalisation and
pre-tokenisation, as configured in the tokenizer file. `Transducer` applies the merges, and
`Decoder` converts token IDs back to text.
"""

from __future__ import annotations

import codecs
import json
import re
from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from clicksieve.llm.blocks import (
    BLOCK_SIZE,
    block_udf,
    iter_blocks,
    byte_set,
    get_data_bytes,
    build_list_array,
    get_offsets,
    sizes_to_offsets,
    build_string_array,
    sanitize_text,
)
from clicksieve.llm.transducer import Transducer

# Bytes that map to their own code point in a byte-level vocabulary. The rest map to U+0100 onwards.
_VISIBLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_BYTE_OF = {chr(byte): byte for byte in _VISIBLE_BYTES} | {
    chr(0x100 + index): byte
    for index, byte in enumerate(sorted(set(range(256)) - set(_VISIBLE_BYTES)))
}
# Each added token is a single symbol, represented by a placeholder from this code point onwards.
_FIRST_ADDED = 0x200

# UTF-8 lead bytes of all whitespace characters (and a few others), keyed by length in bytes.
_MAY_START_SPACE = {
    1: byte_set(range(0x21)),
    2: byte_set([0xC2]),
    3: byte_set([0xE1, 0xE2, 0xE3]),
}

# Size limit for each encoder's LRU cache of pieces and their token IDs.
_CACHE_BYTES = 16 << 20


class Vocabulary:
    """Tokens and merge rules parsed from a tokenizer JSON string.

    Raises `ValueError` unless the tokenizer is plain byte-level BPE.
    """

    def __init__(self, tokenizer_json: str) -> None:
        spec = json.loads(tokenizer_json)
        tokenizer = Tokenizer.from_str(tokenizer_json)
        _check_supported(spec)
        self._normalizer = tokenizer.normalizer
        self._splitter = tokenizer.pre_tokenizer
        vocab = spec["model"]["vocab"]
        suffix = spec["model"].get("end_of_word_suffix") or ""
        added_tokens = {token["content"]: token["id"] for token in spec["added_tokens"]}
        vocab_size = max((vocab | added_tokens).values()) + 1

        merges = spec["model"]["merges"]
        pairs = (
            merge.split(" ") if isinstance(merge, str) else merge for merge in merges
        )
        self.transducer = Transducer(
            [(vocab[a], vocab[b], vocab[a + b]) for a, b in pairs], vocab_size
        )

        self._added = {
            token: chr(_FIRST_ADDED + index) for index, token in enumerate(added_tokens)
        }
        longest_first = sorted(map(re.escape, added_tokens), key=len, reverse=True)
        self._around_added = re.compile(f"({'|'.join(longest_first) or '(?!)'})")
        # Token ID of each character: row 0 within a word, row 1 at the end of a word.
        self._symbols = np.zeros((2, _FIRST_ADDED + len(added_tokens)), np.int64)
        self._symbols[:, _FIRST_ADDED:] = list(added_tokens.values())
        for char in _BYTE_OF:
            self._symbols[:, ord(char)] = vocab[char], vocab[char + suffix]

        # Without a decoder, the raw token strings are joined with spaces.
        self.separator = b"" if spec["decoder"] else b" "
        id_to_bytes = [b""] * (vocab_size + 1)
        for token, token_id in (vocab | added_tokens).items():
            is_byte_level = spec["decoder"] and all(char in _BYTE_OF for char in token)
            token_bytes = (
                bytes(map(_BYTE_OF.get, token)) if is_byte_level else token.encode()
            )
            id_to_bytes[token_id] = self.separator + token_bytes
        self._spellings = pa.array(id_to_bytes, pa.binary())

        # True if every text round-trips through encoding and decoding unchanged.
        self.is_lossless = (
            not (self._normalizer or suffix or self.separator)
            and spec["pre_tokenizer"]["type"] == "ByteLevel"
            and all(
                id_to_bytes[token_id] == token.encode()
                for token, token_id in added_tokens.items()
            )
        )

    def widths(self) -> np.ndarray:
        """Return the number of bytes that `spell` produces for each token ID."""
        return np.diff(get_offsets(self._spellings))

    def tokens(self, pieces: Iterable[str]) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token IDs of `pieces` and the offsets of each piece within them."""
        words: list[str] = []
        word_offsets = [0]
        for piece in pieces:
            for part in self._around_added.split(piece):
                if part in self._added:
                    words.append(self._added[part])
                else:
                    normalized = (
                        self._normalizer.normalize_str(part)
                        if self._normalizer
                        else part
                    )
                    words += [
                        word for word, _ in self._splitter.pre_tokenize_str(normalized)
                    ]
            word_offsets.append(len(words))
        word_lengths = np.fromiter(map(len, words), np.int64, len(words))
        code_points = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32)
        symbols = self._symbols[0, code_points]
        last_indices = np.cumsum(word_lengths) - 1
        symbols[last_indices] = self._symbols[1, code_points[last_indices]]
        ids, token_counts = self.transducer.run(symbols, word_lengths)
        return ids.astype(np.int32), sizes_to_offsets(token_counts)[word_offsets]

    def spell(self, ids: np.ndarray) -> bytes:
        """Concatenate each token's bytes, prefixed with the separator. Unknown IDs are skipped."""
        unknown_id = len(self._spellings) - 1
        lookup_ids = np.where((ids >= 0) & (ids < unknown_id), ids, unknown_id)
        return get_data_bytes(self._spellings.take(lookup_ids)).tobytes()


def _check_supported(spec: dict) -> None:
    model = spec["model"]
    pre_tokenizer = spec["pre_tokenizer"] or {}
    last_step = pre_tokenizer.get("pretokenizers", [pre_tokenizer])[-1]
    if model.get("type") != "BPE" or last_step.get("type") != "ByteLevel":
        raise ValueError("the tokenizer must be byte-level BPE")
    if (spec["decoder"] or last_step)["type"] != "ByteLevel":
        raise ValueError("the decoder must be byte-level or absent")
    if any(map(model.get, ("dropout", "continuing_subword_prefix", "ignore_merges"))):
        raise ValueError(
            "dropout, subword prefixes and ignore_merges are not supported"
        )
    if last_step.get("add_prefix_space"):
        raise ValueError("add_prefix_space is not supported")
    if not pre_tokenizer.get("use_regex", True):
        raise ValueError("merges across words are not supported")
    if not model["vocab"].keys() >= _BYTE_OF.keys():
        raise ValueError("the vocabulary must have a token for every byte")
    for token in spec["added_tokens"]:
        flags = (
            "single_word",
            "lstrip",
            "rstrip",
            *(["normalized"] if spec["normalizer"] else []),
        )
        if " " in token["content"] or any(map(token.get, flags)):
            raise ValueError(
                f"added token {token['content']!r} must match plainly, without spaces"
            )


class Encoder:
    """Encodes text piece by piece, with a size-bounded LRU cache of encoded pieces.

    A piece starts at each space or newline that follows a non-whitespace character. Neither the
    common pre-tokenizer patterns nor normalisation cross these boundaries. A run of whitespace
    stays in one piece, because its pre-tokenisation depends on the text that follows it.
    """

    def __init__(self, vocabulary: Vocabulary) -> None:
        self._vocabulary = vocabulary
        self._known = pa.record_batch(
            dict.fromkeys(("piece", "ids"), pa.array([], pa.binary()))
        )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token IDs of each text. `texts` must not contain nulls."""
        data = get_data_bytes(texts)
        offsets = get_offsets(texts)
        is_boundary = np.append(_find_piece_starts(data), True)
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        encoded = [
            self._encode_pieces(pieces)
            for pieces in iter_blocks(build_string_array(data, boundaries))
        ]
        packed_ids = pa.concat_arrays(encoded or [pa.array([], pa.binary())])
        token_offsets = (
            get_offsets(packed_ids)[np.searchsorted(boundaries, offsets)] // 4
        )
        return build_list_array(
            get_data_bytes(packed_ids).view(np.int32), token_offsets
        )

    def encode_stream(self, chunks: Iterable[str]) -> Iterator[int]:
        """Yield the token IDs of a text streamed in chunks, buffering only the incomplete piece."""
        buffer = b""
        for chunk in chunks:
            buffer += chunk.encode()
            boundary = np.flatnonzero(
                _find_piece_starts(np.frombuffer(buffer, np.uint8))
            ).max(initial=0)
            yield from self.encode(
                pa.array([buffer[:boundary]], pa.string())
            ).values.to_pylist()
            buffer = buffer[boundary:]
        yield from self.encode(pa.array([buffer], pa.string())).values.to_pylist()

    def _encode_pieces(self, pieces: pa.Array) -> pa.Array:
        """Return the token IDs of each piece as packed int32 bytes."""
        dict_array = pc.dictionary_encode(pieces.cast(pa.binary()))
        distinct_pieces = dict_array.dictionary
        match_indices = pc.index_in(self._known["piece"], distinct_pieces)
        hits = match_indices.drop_null().to_numpy()
        misses = np.delete(np.arange(len(distinct_pieces)), hits)
        new_entries = self._encode_anew(distinct_pieces.take(misses))
        used_entries = pa.concat_batches(
            [self._known.filter(match_indices.is_valid()), new_entries]
        )
        self._remember(used_entries, self._known.filter(match_indices.is_null()))
        entry_indices = np.argsort(np.concatenate([hits, misses]))
        return used_entries["ids"].take(entry_indices[dict_array.indices.to_numpy()])

    def _encode_anew(self, pieces: pa.Array) -> pa.RecordBatch:
        ids, offsets = self._vocabulary.tokens(pieces.cast(pa.string()).to_numpy(False))
        packed_ids = build_string_array(ids.view(np.uint8), 4 * offsets).view(
            pa.binary()
        )
        return pa.record_batch({"piece": pieces, "ids": packed_ids})

    def _remember(self, latest: pa.RecordBatch, earlier: pa.RecordBatch) -> None:
        cache = pa.concat_batches([latest, earlier])
        cumulative_bytes = (
            get_offsets(cache["piece"])
            + get_offsets(cache["ids"])
            + 8 * np.arange(len(cache) + 1)
        )
        self._known = cache.slice(
            0, np.searchsorted(cumulative_bytes, _CACHE_BYTES, "right") - 1
        )


def _find_piece_starts(data: np.ndarray) -> np.ndarray:
    is_start = (data == ord(" ")) | (data == ord("\n"))
    candidates = np.flatnonzero(is_start)
    for length, lead_bytes in _MAY_START_SPACE.items():
        is_start[
            candidates[lead_bytes[data.take(candidates - length, mode="clip")]]
        ] = False
    return is_start


class Decoder:
    """Incremental decoder that converts a stream of token IDs to text.

    A token can end mid-character, so the decoder buffers up to three bytes of an incomplete UTF-8
    sequence. It also tracks whether it has seen a token yet. Invalid UTF-8 is replaced with U+FFFD.
    """

    def __init__(self, vocabulary: Vocabulary) -> None:
        self._vocabulary = vocabulary
        self._unfinished = b""
        self._at_start = True

    def feed(self, ids: Sequence[int] | np.ndarray) -> str:
        """Consume `ids` and return the newly completed characters."""
        data = self._vocabulary.spell(np.asarray(ids, np.int64))
        if data and self._at_start:
            data, self._at_start = data.removeprefix(self._vocabulary.separator), False
        return self._advance(data, final=False)

    def finish(self) -> str:
        """Flush and reset the decoder, returning U+FFFD for an incomplete character."""
        self._at_start = True
        return self._advance(b"", final=True)

    def _advance(self, data: bytes, final: bool) -> str:
        data = self._unfinished + data
        text, consumed = codecs.utf_8_decode(data, "replace", final)
        self._unfinished = data[consumed:]
        return text

    def decode(self, id_lists: pa.Array) -> pa.Array:
        """Decode each list of token IDs to a string. The lists themselves must be non-null."""
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        offsets = get_offsets(id_lists).tolist()
        texts = []
        for start, stop in zip(offsets, offsets[1:]):
            block_starts = range(start, stop, BLOCK_SIZE)
            parts = [
                self.feed(ids[i : min(i + BLOCK_SIZE, stop)]) for i in block_starts
            ]
            texts.append("".join(parts) + self.finish())
        return pa.array(texts, pa.string())


def encode(text: str | Column, vocabulary: Vocabulary) -> Column:
    """Encode a text column as `array<int>` token IDs. Null or empty text yields an empty array.

    No special tokens are added, but any that appear in the text are encoded as their IDs.
    """
    return block_udf(Encoder(vocabulary).encode, "array<int>")(sanitize_text(text))


def decode(ids: str | Column, vocabulary: Vocabulary) -> Column:
    """Decode a column of token ID arrays to text, including special tokens.

    Null and unknown IDs are skipped. A null or empty array yields an empty string.
    """
    ids_or_empty = F.coalesce(ids, F.array().cast("array<int>"))
    return block_udf(Decoder(vocabulary).decode, "string")(ids_or_empty)


def round_trip(text: str | Column, vocabulary: Vocabulary) -> Column:
    """Return a struct of token `ids` and their `decoded` text, computed in one Python worker."""
    encoder = Encoder(vocabulary)
    decoder = Decoder(vocabulary)

    def encode_and_decode(texts: pa.Array) -> pa.Array:
        ids = encoder.encode(texts)
        return pa.StructArray.from_arrays(
            [ids, decoder.decode(ids)], ["ids", "decoded"]
        )

    return block_udf(encode_and_decode, "ids array<int>, decoded string")(
        sanitize_text(text)
    )

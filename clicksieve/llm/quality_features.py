"""Feature extraction for the quality classifier's two views of a document.

The content view covers the text itself: character classes, words and repetition. The metadata
view covers what a crawl index records about the page: its source, its raw and compressed size,
and its line layout. The two views share no features.
"""

from __future__ import annotations

import string
import zlib
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from clicksieve.llm.blocks import (
    NOT_SPACE,
    block_udf,
    byte_set,
    get_data_bytes,
    build_list_array,
    get_offsets,
    get_parent_indices,
    find_run_starts,
    split_words,
    sanitize_text,
)

# Byte classes whose relative frequencies are features. All other bytes count as symbols.
_CLASS_MEMBERS = (
    string.ascii_lowercase.encode(),
    string.ascii_uppercase.encode(),
    string.digits.encode(),
    string.whitespace.encode(),
    b".,;:'\"()-",
    b"!?",
    bytes(range(0x80, 0x100)),
)
_CLASSES = len(_CLASS_MEMBERS) + 1
_BYTE_TO_CLASS = np.select(list(map(byte_set, _CLASS_MEMBERS)), range(1, _CLASSES))

_LONG_WORD = 16
_WORD_BUCKETS = 64
_CATEGORY_BUCKETS = 64

# Smoothing terms added to frequency denominators, so very short texts do not get extreme values.
_PRIOR_WORDS = 4
_PRIOR_BYTES = 6 * _PRIOR_WORDS

# Per-feature ridge penalties. Hash buckets are numerous and noisy, so they get a larger penalty.
RIDGE_PENALTIES = {
    "content": np.repeat(
        [1.0, 100.0], [2 * (_CLASSES + 4 + _LONG_WORD // 2) + 1, _WORD_BUCKETS]
    ),
    "metadata": np.repeat([1.0, 100.0], [7, _CATEGORY_BUCKETS]),
}


def build_feature_columns(
    text_col: str, category_cols: Sequence[str]
) -> dict[str, Column]:
    """Build the feature vector column for each view. Null is treated as its own category."""
    text_features = block_udf(
        _extract_features, "content array<float>, layout array<float>"
    )(sanitize_text(text_col))
    bitmask = F.lit(0).cast("long")
    for name in category_cols:
        bucket = F.pmod(
            F.hash(F.lit(name), F.col(name).cast("string")), F.lit(_CATEGORY_BUCKETS)
        )
        bitmask = bitmask.bitwiseOR(
            F.call_function("shiftleft", F.lit(1).cast("long"), bucket)
        )
    one_hot = F.transform(
        F.array_repeat(bitmask, _CATEGORY_BUCKETS),
        lambda mask, i: F.getbit(mask, i).cast("float"),
    )
    return {
        "content": text_features["content"],
        "metadata": F.concat(text_features["layout"], one_hot),
    }


def _extract_features(texts: pa.Array) -> pa.StructArray:
    vectors = [
        build_list_array(
            matrix.astype(np.float32).ravel(),
            np.arange(len(texts) + 1) * matrix.shape[1],
        )
        for matrix in (
            _extract_content_features(texts),
            _extract_layout_features(texts),
        )
    ]
    return pa.StructArray.from_arrays(vectors, ["content", "layout"])


def _extract_content_features(texts: pa.Array) -> np.ndarray:
    byte_counts = np.diff(get_offsets(texts))
    words = split_words(pc.ascii_lower(texts), NOT_SPACE)
    word_counts = np.diff(get_offsets(words))
    encoded = pc.dictionary_encode(words.values)
    word_ids = encoded.indices.to_numpy().astype(np.int64)
    vocabulary = encoded.dictionary.cast(pa.binary()).to_numpy(zero_copy_only=False)
    hashes = np.fromiter(map(zlib.crc32, vocabulary), np.int64)
    word_lengths = np.minimum(np.diff(get_offsets(words.values)), _LONG_WORD - 1)

    per_word = 1 / (word_counts[:, None] + _PRIOR_WORDS)
    per_byte = 1 / (byte_counts[:, None] + _PRIOR_BYTES)
    freqs = np.hstack(
        [
            _histograms(byte_counts, _BYTE_TO_CLASS[get_data_bytes(texts)], _CLASSES)
            * per_byte,
            _count_repeats(word_counts, word_ids, len(encoded.dictionary)) * per_word,
            _histograms(word_counts, word_lengths // 2, _LONG_WORD // 2) * per_word,
        ]
    )
    bag_of_words = (
        _histograms(word_counts, (hashes % _WORD_BUCKETS)[word_ids], _WORD_BUCKETS)
        * per_word
    )
    return np.column_stack(
        [freqs, np.sqrt(freqs), np.log1p(word_counts), np.sqrt(bag_of_words)]
    )


def _histograms(sizes: np.ndarray, values: np.ndarray, n_bins: int) -> np.ndarray:
    """Count each value in [0, `n_bins`) within consecutive segments of the given sizes."""
    flat_indices = np.repeat(np.arange(len(sizes)) * n_bins, sizes) + values
    return np.bincount(flat_indices, minlength=len(sizes) * n_bins).reshape(-1, n_bins)


def _count_repeats(
    word_counts: np.ndarray, word_ids: np.ndarray, vocab_size: int
) -> np.ndarray:
    """Count repeats per text of any word, the most frequent word, the previous word and bigrams."""
    n_texts = len(word_counts)
    text_idx = get_parent_indices(word_counts)
    keys = text_idx * vocab_size + word_ids
    sorted_keys = np.sort(keys)
    run_starts = find_run_starts(sorted_keys)
    max_repeats = np.zeros(n_texts, np.int64)
    np.maximum.at(
        max_repeats,
        text_idx[run_starts],
        np.diff(run_starts, append=len(sorted_keys)) - 1,
    )
    same_text = text_idx[1:] == text_idx[:-1]
    bigrams = np.sort((keys[:-1] * vocab_size + word_ids[1:])[same_text])
    return np.column_stack(
        [
            word_counts - np.bincount(text_idx[run_starts], minlength=n_texts),
            max_repeats,
            np.bincount(text_idx[1:][keys[1:] == keys[:-1]], minlength=n_texts),
            np.bincount(
                text_idx[1:][same_text][1:][bigrams[1:] == bigrams[:-1]],
                minlength=n_texts,
            ),
        ]
    )


def _extract_layout_features(texts: pa.Array) -> np.ndarray:
    data = get_data_bytes(texts)
    offsets = get_offsets(texts)
    sizes = np.diff(offsets)
    codec = pa.Codec("lz4_raw")
    compressed_sizes = np.array(
        [codec.compress(data[a:b]).size for a, b in zip(offsets, offsets[1:])]
    )
    lines = pc.split_pattern(texts, "\n")
    line_offsets = get_offsets(lines)
    max_line_lengths = np.maximum.reduceat(
        np.diff(get_offsets(lines.flatten())), line_offsets[:-1]
    )
    compression_ratio = (compressed_sizes + 1) / (sizes + 1)
    return np.column_stack(
        [
            np.log1p(sizes),
            np.log1p(sizes) ** 2,
            compression_ratio,
            np.log(compression_ratio),
            np.log(np.diff(line_offsets)),
            np.log1p(max_line_lengths),
            max_line_lengths / (sizes + 1),
        ]
    )

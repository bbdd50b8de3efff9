"""Language identification using prediction by partial matching (PPM).

Each language has a tree of byte contexts with next-byte counts. A text is assigned to the
language whose tree would compress it into the fewest bits. Escapes follow method C with exclusion
(Moffat, "Implementing the PPM data compression scheme", 1990). Counts are frozen after training,
so the cost of a byte depends only on its n-gram: the byte and the `order` bytes before it, packed
into one integer with the most recent byte in the least significant position.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clicksieve.llm.blocks import (
    BLOCK_SIZE,
    block_udf,
    iter_blocks,
    get_data_bytes,
    get_offsets,
    find_run_starts,
    sanitize_text,
)
from clicksieve.session import materialize

UNDETERMINED = "und"

# This byte never occurs in UTF-8. It is prepended to each text as context for the first bytes.
_PADDING = 0xFF
_MAX_ORDER = 6

# A task flushes its buffered counts to the shuffle once they reach this many rows.
_HELD_COUNTS = 1_000_000


class _Level:
    """Byte and escape counts for all contexts of one length in a context tree."""

    def __init__(
        self, length: int, ngrams: np.ndarray, counts: np.ndarray, parent: _Level | None
    ):
        self.mask = (1 << 8 * (length + 1)) - 1
        self.grams, self.counts = ngrams, counts
        context_starts = find_run_starts(ngrams >> 8)
        self.contexts = ngrams[context_starts] >> 8
        # Method C counts one escape for each distinct byte that followed the context.
        self.escapes = np.diff(context_starts, append=len(ngrams))
        self.totals = np.add.reduceat(counts, context_starts) + self.escapes
        # After an escape, this context's bytes are excluded from the next shorter context.
        parent_counts = parent.count(ngrams) if parent else np.ones_like(counts)
        self.ruled_out = np.add.reduceat(parent_counts, context_starts)

    def count(self, ngrams: np.ndarray) -> np.ndarray:
        indices, found = _search_sorted(self.grams, ngrams & self.mask)
        return np.where(found, self.counts[indices], 0)


def _search_sorted(
    sorted_values: np.ndarray, keys: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    indices = np.minimum(np.searchsorted(sorted_values, keys), len(sorted_values) - 1)
    return indices, sorted_values[indices] == keys


class ContextTree:
    """PPM counts for one language. A context's parent is that context without its oldest byte."""

    def __init__(self, counts: pa.Table) -> None:
        self.levels: list[_Level] = []
        for length in range(pc.max(counts["length"]).as_py() + 1):
            rows = counts.filter(pc.field("length") == length).sort_by("gram")
            parent = self.levels[-1] if self.levels else None
            self.levels.append(
                _Level(
                    length, rows["gram"].to_numpy(), rows["count"].to_numpy(), parent
                )
            )

    def code_lengths(self, ngrams: np.ndarray) -> np.ndarray:
        """Return the code length in bits of each n-gram's last byte.

        Encoding starts at the longest known context and escapes to shorter ones as needed.
        """
        bits = np.zeros(len(ngrams))
        excluded = np.zeros(len(ngrams), np.int64)
        pending = np.ones(len(ngrams), bool)
        for level in reversed(self.levels):
            active_idx = np.flatnonzero(pending)
            context_idx, found = _search_sorted(
                level.contexts, (ngrams[active_idx] & level.mask) >> 8
            )
            active_idx = active_idx[found]
            context_idx = context_idx[found]
            count = level.count(ngrams[active_idx])
            symbol_count = np.where(count > 0, count, level.escapes[context_idx])
            bits[active_idx] += np.log2(
                (level.totals[context_idx] - excluded[active_idx]) / symbol_count
            )
            excluded[active_idx] = level.ruled_out[context_idx]
            pending[active_idx] = count == 0
        bits[pending] += np.log2(256 - excluded[pending])
        return bits


@dataclass(frozen=True)
class LanguageModel:
    """One context tree per language, sorted by language name."""

    order: int
    trees: dict[str, ContextTree]

    def code_lengths(self, texts: pa.Array) -> np.ndarray:
        """Return the total code length in bits for each text (row) and language (column)."""
        bits = np.zeros((len(texts), len(self.trees)))
        for first_text, starts, ngrams in _iter_ngram_chunks(texts, self.order):
            encoded = pc.dictionary_encode(ngrams)
            unique_ngrams = encoded.dictionary.to_numpy()
            inverse = encoded.indices.to_numpy().astype(np.intp)
            is_text = (unique_ngrams & 0xFF) != _PADDING
            rows = slice(first_text, first_text + len(starts))
            for column, tree in enumerate(self.trees.values()):
                costs = (tree.code_lengths(unique_ngrams) * is_text)[inverse]
                bits[rows, column] += np.add.reduceat(costs, starts)
        return bits

    def predict(self, texts: pa.Array) -> pa.StructArray:
        bits = self.code_lengths(texts)
        min_bits = bits.min(axis=1)
        langs = pa.array(self.trees.keys(), pa.string()).take(bits.argmin(axis=1))
        posterior = 1 / np.exp2(min_bits[:, None] - bits).sum(axis=1)
        return pa.StructArray.from_arrays(
            [langs, posterior, min_bits], ["lang", "score", "bits"]
        )


def _iter_ngram_chunks(
    texts: pa.Array, order: int
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield the n-grams of the padded texts in chunks of bounded size, regardless of text length.

    Each chunk is (index of its first text, text start offsets within the chunk, n-grams).
    """
    padding = bytes([_PADDING] * (order + 1))
    padded = pc.binary_join_element_wise(padding, texts.cast(pa.binary()), b"")
    data = get_data_bytes(padded)
    offsets = get_offsets(padded)
    for start in range(order, len(data), 2 * BLOCK_SIZE):
        stop = min(start + 2 * BLOCK_SIZE, len(data))
        ngrams = np.zeros(stop - start, np.int64)
        for lag in range(order, -1, -1):
            ngrams <<= 8
            ngrams |= data[start - lag : stop - lag]
        first, last = np.searchsorted(offsets, [start, stop - 1], "right") - 1
        yield first, np.maximum(offsets[first : last + 1] - start, 0), ngrams


def train_language_model(
    docs_df: DataFrame,
    *,
    order: int = 3,
    max_counts: int = 2_000_000,
    text_col: str = "text",
    lang_col: str = "lang",
) -> LanguageModel:
    """Train a PPM model by counting each language's bytes in contexts of up to `order` bytes.

    The model is sent to every executor, so it is capped at `max_counts` counts, split equally
    across languages. Larger trees have their rarest contexts pruned and fall back to shorter ones.
    Rows with a null language or a null or empty text are ignored, and rows are not deduplicated.
    An empty input produces a model with no languages.
    """
    if not 0 <= order <= _MAX_ORDER:
        raise ValueError(f"order must be between 0 and {_MAX_ORDER}")
    labelled_df = docs_df.filter(F.col(lang_col).isNotNull()).select(
        F.col(lang_col).cast("string").alias("lang"),
        sanitize_text(text_col).alias("text"),
    )
    count_ngrams = partial(_count_ngrams, order=order)
    count_struct = F.struct("gram", "count")
    contexts_df = materialize(
        labelled_df.mapInArrow(count_ngrams, "lang string, gram long, count long")
        .selectExpr("*", f"explode(sequence(0, {order})) AS length")
        .withColumn("gram", F.expr("gram & (shiftleft(1L, 8 * (length + 1)) - 1)"))
        .groupBy("lang", "length", "gram")
        .agg(F.sum("count").alias("count"))
        .groupBy("lang", "length", F.shiftright("gram", 8).alias("context"))
        .agg(F.sum("count").alias("total"), F.collect_list(count_struct).alias("next")),
        "contexts",
    )
    counts = (
        _select_top_contexts(contexts_df, max_counts)
        .select("lang", "length", F.inline("next"))
        .toArrow()
    )
    languages = sorted(pc.unique(counts["lang"]).to_pylist())
    trees = {
        lang: ContextTree(counts.filter(pc.field("lang") == lang)) for lang in languages
    }
    return LanguageModel(order, trees)


def _count_ngrams(
    batches: Iterator[pa.RecordBatch], order: int
) -> Iterator[pa.RecordBatch]:
    buffer: list[pa.Table] = []
    for batch in batches:
        for lang in pc.unique(batch["lang"]):
            for texts in iter_blocks(
                batch["text"].filter(pc.equal(batch["lang"], lang))
            ):
                for _, _, ngrams in _iter_ngram_chunks(texts, order):
                    ngram, count = pc.value_counts(
                        ngrams[(ngrams & 0xFF) != _PADDING]
                    ).flatten()
                    columns = {
                        "lang": pa.repeat(lang, len(ngram)),
                        "gram": ngram,
                        "count": count,
                    }
                    buffer.append(pa.table(columns))
                    if sum(map(len, buffer)) >= _HELD_COUNTS:
                        yield from _sum_counts(buffer)
                        buffer = []
    if buffer:
        yield from _sum_counts(buffer)


def _sum_counts(counts: list[pa.Table]) -> list[pa.RecordBatch]:
    groups = pa.concat_tables(counts).group_by(["lang", "gram"], use_threads=False)
    return (
        groups.aggregate([("count", "sum")])
        .rename_columns({"count_sum": "count"})
        .to_batches()
    )


def _select_top_contexts(contexts_df: DataFrame, max_counts: int) -> DataFrame:
    """Select each language's most frequent contexts, up to its share of `max_counts`.

    Contexts are selected by frequency tier, shortest first within a tier. A context is never more
    frequent than its parent, so the selected contexts still form a tree.
    """
    num_languages = contexts_df.filter("length = 0").count()
    if 256 * num_languages > max_counts:
        raise ValueError(f"max_counts is too small for {num_languages} languages")
    tiered_df = contexts_df.withColumn("tier", F.floor(4 * F.log2("total")))
    frequency_window = Window.partitionBy("lang").orderBy(F.desc("tier"), "length")
    top_tiers_df = (
        tiered_df.groupBy("lang", "tier", "length")
        .agg(F.sum(F.size("next")).alias("counts"))
        .withColumn("used", F.sum("counts").over(frequency_window))
        .filter(F.col("used") * num_languages <= max_counts)
    )
    # Each selected tier has at least one count, so `max_counts` also bounds the broadcast size.
    return tiered_df.join(
        F.broadcast(top_tiers_df), ["lang", "tier", "length"], "left_semi"
    )


def identify_languages(
    docs_df: DataFrame, model: LanguageModel, text_col: str = "text"
) -> DataFrame:
    """Add `lang_pred`, `score` and `code_bits` columns, based only on each row's full text.

    `code_bits` is the code length in the predicted language, and `score` is that language's
    posterior under a uniform prior. Ties are broken by language name. If a text is null or has no
    letters, or the model has no languages, the values are `und`, 0 and null. No shuffle is needed.
    """
    text = sanitize_text(text_col)
    return_type = "struct<lang: string, score: double, bits: double>"
    prediction = (
        block_udf(model.predict, return_type)(text)
        if model.trees
        else F.lit(None).cast(return_type)
    )
    prediction = F.when(text.rlike(r"\p{L}"), prediction)
    return docs_df.withColumns(
        {
            "lang_pred": F.coalesce(prediction["lang"], F.lit(UNDETERMINED)),
            "score": F.coalesce(prediction["score"], F.lit(0.0)),
            "code_bits": prediction["bits"],
        }
    )

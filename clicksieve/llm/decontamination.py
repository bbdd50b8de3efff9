"""Detect benchmark contamination in training text with BM25 retrieval and n-gram verification.

Benchmark items are indexed, and every passage of every document is a query. Each item is split
into evenly sized *entries* of at most `entry_words` words. Passages are twice that long and
overlap by half, so a copied entry always falls within a single passage. Each entry's BM25 weights
are normalised to sum to 1, so the same threshold applies regardless of entry length.
"""

from __future__ import annotations

import math
import string
from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clicksieve.llm.blocks import (
    block_udf,
    byte_set,
    get_offsets,
    get_parent_indices,
    concat_ranges,
    sizes_to_offsets,
    split_words,
    sanitize_text,
)
from clicksieve.llm.wand import BlockMaxIndex
from clicksieve.operators.skew import join_back
from clicksieve.session import materialize

_WORD_BYTES = byte_set(
    [*(string.ascii_lowercase + string.digits).encode(), *range(0x80, 0x100)]
)

# Weights are fixed-point integers at this scale, so scores do not depend on summation order.
_SCORE_SCALE = 1 << 24

_PASSAGE_BATCH_SIZE = 4096


@dataclass(frozen=True)
class LeakSearchSettings:
    """Leak detection thresholds and the size of the index shard held by each executor."""

    entry_words: int = 32
    k1: float = 1.2
    b: float = 0.75
    # Fraction of an entry's maximum BM25 score that a passage must reach to retrieve it.
    min_score: float = 0.5
    # A question or answer word counts as overlapping if it is in a shared n-gram of this size.
    ngram: int = 3
    # An item has leaked if both its question and its answer reach this overlap ratio.
    min_overlap: float = 0.5
    # Either field alone is enough if it reaches `min_overlap` with at least this many words.
    min_words_alone: int = 13
    # Approximate number of words per index shard. Each shard requires one pass over the corpus.
    shard_words: int = 1_000_000


def split_items(benchmark_df: DataFrame, text_col: str = "text") -> DataFrame:
    """Split each item's text into new `question` and `answer` columns.

    The answer follows the last `Answer:` or question mark that has text after it. An item with
    neither is a completion task, whose answer starts at the first space in its last third.
    """
    text = sanitize_text(text_col)
    marker_end = F.length(
        F.regexp_extract(text, r"(?is)^.*(?:\banswer:|\?)(?=\s*\S)", 0)
    )
    two_thirds = (F.length(text) * 2 / 3).cast("int")
    rest_of_word = F.regexp_extract(F.substr(text, two_thirds + 1), r"^\S*", 0)
    split_pos = F.when(marker_end > 0, marker_end).otherwise(
        two_thirds + F.length(rest_of_word)
    )
    return benchmark_df.withColumns(
        {"question": F.left(text, split_pos), "answer": F.substr(text, split_pos + 1)}
    )


def terms_of(texts: pa.Array) -> pa.ListArray:
    """Tokenize texts into lowercase alphanumeric terms, with one term per Han or kana character."""
    texts = pc.replace_substring_regex(
        pc.utf8_lower(texts), r"[^\x00-\x7F\pL\pM\pN]", " "
    )
    texts = pc.replace_substring_regex(
        texts, r"[\p{Han}\p{Hiragana}\p{Katakana}]", r" \0 "
    )
    return split_words(texts, _WORD_BYTES)


def find_leaks(
    docs_df: DataFrame,
    items_df: DataFrame,
    settings: LeakSearchSettings = LeakSearchSettings(),
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return one row per (document row, leaked benchmark item) pair.

    `items_df` must have an integer `item_id`, a `question` and an `answer`. The result contains
    the document id, `item_id`, and the best match's `bm25_score`, `question_overlap` and
    `answer_overlap` (all from 0 to 1) and approximate starting offset, `word`.

    Null texts are treated as empty. An empty question or answer gets a null overlap and only the
    other field is checked; items with no words never match. Items are deduplicated. If either
    input is empty, the result is empty. The documents are never shuffled.
    """
    tokenize_udf = block_udf(terms_of, "array<string>")
    items_df = materialize(
        items_df.select(
            F.col("item_id").cast("long"),
            *(
                tokenize_udf(sanitize_text(field)).alias(field)
                for field in ("question", "answer")
            ),
        )
        .distinct()
        .selectExpr(
            "*",
            "xxhash64(item_id, question, size(question), answer) AS item",
            "size(question) + size(answer) AS words",
            f"ceil(words / {settings.entry_words}) AS entries",
        ),
        "benchmark-items",
    ).filter("words > 0")
    num_words, num_entries = items_df.agg(F.sum("words"), F.sum("entries")).first()
    doc_id = F.col(id_col)
    if not num_words:
        return docs_df.limit(0).select(
            doc_id, F.inline(F.lit(None).cast(_IndexShard.RETURNS))
        )

    postings_df = materialize(
        _build_postings(items_df, num_entries, num_words / num_entries, settings),
        "postings",
    )
    num_shards = math.ceil(num_words / settings.shard_words)
    leak_dfs = []
    for shard_id in range(num_shards):
        in_shard = F.pmod("item", F.lit(num_shards)) == shard_id
        shard_items = items_df.filter(in_shard).toArrow()
        if len(shard_items):
            shard = _IndexShard(
                shard_items, postings_df.filter(in_shard).toArrow(), settings
            )
            leaks = block_udf(shard.leaks, _IndexShard.RETURNS)(sanitize_text(text_col))
            leak_dfs.append(
                materialize(docs_df.select(doc_id, F.inline(leaks)), "leaks")
            )
    return reduce(DataFrame.union, leak_dfs)


def _build_postings(
    items_df: DataFrame,
    num_entries: int,
    mean_length: float,
    settings: LeakSearchSettings,
) -> DataFrame:
    """Compute BM25 term weights from statistics over all items, normalised per entry."""
    term_freq_df = (
        items_df.select(
            "item", "words", "entries", F.posexplode(F.concat("question", "answer"))
        )
        .selectExpr("item", "pos * entries div words AS part", "col AS term")
        .groupBy("item", "part", "term")
        .agg(F.count("*").alias("tf"))
    )
    doc_freq_df = term_freq_df.groupBy("term").agg(F.count("*").alias("df"))
    entry_window = Window.partitionBy("item", "part")
    term_freq = F.col("tf")
    doc_freq = F.col("df")
    idf = F.log1p((num_entries - doc_freq + 0.5) / (doc_freq + 0.5))
    length_norm = settings.k1 * (
        1 - settings.b + settings.b * F.sum(term_freq).over(entry_window) / mean_length
    )
    normalized_weight = F.col("bm25") / F.sum("bm25").over(entry_window)
    return (
        join_back(term_freq_df, doc_freq_df, ["term"], "df")
        .withColumn(
            "bm25", idf * term_freq * (settings.k1 + 1) / (term_freq + length_norm)
        )
        .select(
            "item",
            "part",
            "term",
            F.ceil(normalized_weight * _SCORE_SCALE).alias("weight"),
        )
    )


class _IndexShard:
    """A BM25 index over one shard of items, with their tokens for verifying candidates."""

    RETURNS = (
        "array<struct<item_id: long, bm25_score: double, question_overlap: double, "
        "answer_overlap: double, word: long>>"
    )
    _LEAK = pa.struct(
        {
            "item_id": pa.int64(),
            "bm25_score": pa.float64(),
            "question_overlap": pa.float64(),
            "answer_overlap": pa.float64(),
            "word": pa.int64(),
        }
    )

    def __init__(
        self, items: pa.Table, postings: pa.Table, settings: LeakSearchSettings
    ) -> None:
        self._search = settings
        self._items = items.sort_by("item").combine_chunks()
        encoded = pc.dictionary_encode(postings["term"].combine_chunks())
        self._vocabulary = encoded.dictionary
        item_idx = np.searchsorted(
            self._items["item"].to_numpy(), postings["item"].to_numpy()
        )
        entry_counts = self._items["entries"].to_numpy()
        self._item_of = get_parent_indices(entry_counts)
        entry_idx = (
            sizes_to_offsets(entry_counts)[item_idx] + postings["part"].to_numpy()
        )
        self._index = BlockMaxIndex(
            encoded.indices.to_numpy(), entry_idx, postings["weight"].to_numpy()
        )

    def leaks(self, texts: pa.Array) -> pa.Array:
        words = terms_of(texts)
        leaks_by_text: list[list[dict]] = [[] for _ in range(len(texts))]
        for (text_idx, item_idx), passages in sorted(self._retrieve(words).items()):
            if leak := self._verify(words[text_idx].values, item_idx, sorted(passages)):
                leaks_by_text[text_idx].append(leak)
        return pa.array(leaks_by_text, pa.list_(self._LEAK))

    def _retrieve(
        self, words: pa.ListArray
    ) -> dict[tuple[int, int], list[tuple[int, int]]]:
        """Map each candidate (text, item) pair to the (word offset, score) of its passages."""
        stride = self._search.entry_words
        offsets = get_offsets(words)
        passage_counts = np.maximum((np.diff(offsets) - 1) // stride, 1)
        text_idx = get_parent_indices(passage_counts)
        local_starts = (
            concat_ranges(np.zeros_like(passage_counts), passage_counts) * stride
        )
        global_starts = offsets[text_idx] + local_starts
        global_ends = np.minimum(global_starts + 2 * stride, offsets[text_idx + 1])

        term_ids = pc.index_in(words.values, self._vocabulary).fill_null(-1).to_numpy()
        in_vocab_offsets = sizes_to_offsets(term_ids >= 0)
        term_ids = term_ids[term_ids >= 0]
        query_starts = in_vocab_offsets[global_starts]
        sizes = in_vocab_offsets[global_ends] - query_starts
        threshold = max(1, math.ceil(self._search.min_score * _SCORE_SCALE))

        candidates = defaultdict(list)
        for batch_start in range(0, len(text_idx), _PASSAGE_BATCH_SIZE):
            batch = slice(batch_start, batch_start + _PASSAGE_BATCH_SIZE)
            queries = batch_start + get_parent_indices(sizes[batch])
            terms = term_ids[concat_ranges(query_starts[batch], sizes[batch])]
            for query_idx, entry_idx, scores in self._index.search(
                queries, terms, threshold
            ):
                pairs = zip(
                    text_idx[query_idx].tolist(), self._item_of[entry_idx].tolist()
                )
                for pair, passage in zip(
                    pairs, zip(local_starts[query_idx].tolist(), scores.tolist())
                ):
                    candidates[pair].append(passage)
        return candidates

    def _verify(
        self, words: pa.Array, item_idx: int, passages: list[tuple[int, int]]
    ) -> dict | None:
        """Return the highest-overlap match around `passages`, or None if no span qualifies."""
        settings, (row,) = self._search, self._items.slice(item_idx, 1).to_pylist()
        fields = (row["question"], row["answer"])
        best_match = None
        best_overlap = 0
        for start, stop, word_offset, score in _merge_passages(
            passages, 2 * settings.entry_words, row["words"]
        ):
            span_words = words[start:stop].to_pylist()
            overlaps = [
                _count_overlapping_words(field, span_words, settings.ngram)
                for field in fields
            ]
            meets_threshold = [
                count >= settings.min_overlap * len(field)
                for count, field in zip(overlaps, fields)
            ]
            single_field_match = any(
                ok and count >= settings.min_words_alone
                for ok, count in zip(meets_threshold, overlaps)
            )
            if (all(meets_threshold) or single_field_match) and sum(
                overlaps
            ) > best_overlap:
                question_overlap, answer_overlap = (
                    n / len(field) if field else None
                    for n, field in zip(overlaps, fields)
                )
                best_overlap = sum(overlaps)
                best_match = {
                    "item_id": row["item_id"],
                    "bm25_score": min(score / _SCORE_SCALE, 1.0),
                    "question_overlap": question_overlap,
                    "answer_overlap": answer_overlap,
                    "word": word_offset,
                }
        return best_match


def _merge_passages(
    passages: Sequence[tuple[int, int]], length: int, margin: int
) -> Iterator[tuple[int, int, int, int]]:
    """Merge sorted passages that overlap or are adjacent when padded by `margin`.

    Yields (start, stop, first passage offset, best score) for each merged span.
    """
    (first_start, best_score), last_start = passages[0], passages[0][0]
    for start, score in passages[1:]:
        if start - margin > last_start + length + margin:
            yield max(
                0, first_start - margin
            ), last_start + length + margin, first_start, best_score
            first_start, best_score = start, score
        last_start = start
        best_score = max(best_score, score)
    yield max(
        0, first_start - margin
    ), last_start + length + margin, first_start, best_score


def _count_overlapping_words(
    field_words: Sequence[str], span_words: Sequence[str], ngram_size: int
) -> int:
    """Count the words in `field_words` covered by an n-gram that also occurs in `span_words`.

    A field shorter than `ngram_size` is treated as a single n-gram.
    """
    size = min(ngram_size, len(field_words))
    span_ngrams = set(zip(*(span_words[shift:] for shift in range(size))))
    covered: set[int] = set()
    for start, ngram in enumerate(zip(*(field_words[shift:] for shift in range(size)))):
        if ngram in span_ngrams:
            covered.update(range(start, start + size))
    return len(covered)


def flag_contaminated(
    docs_df: DataFrame, leaks_df: DataFrame, id_col: str = "doc_id"
) -> DataFrame:
    """Return each row's id, `contaminated` flag, sorted `item_ids` and highest BM25 score.

    Rows with the same id, including null, get the same result. Clean rows have no items and a
    score of 0.
    """
    leak_summary_df = leaks_df.groupBy(F.col(id_col).alias("_id")).agg(
        F.array_sort(F.collect_set("item_id")).alias("item_ids"),
        F.max("bm25_score").alias("bm25_score"),
    )
    return (
        docs_df.select(id_col)
        .join(leak_summary_df, F.col(id_col).eqNullSafe(F.col("_id")), "left")
        .select(
            id_col,
            F.col("item_ids").isNotNull().alias("contaminated"),
            F.coalesce("item_ids", F.array().cast("array<long>")).alias("item_ids"),
            F.coalesce("bm25_score", F.lit(0.0)).alias("bm25_score"),
        )
    )


def drop_contaminated(
    docs_df: DataFrame, leaks_df: DataFrame, id_col: str = "doc_id"
) -> DataFrame:
    """Drop the rows that `flag_contaminated` would flag, preserving the input schema."""
    contaminated_df = leaks_df.select(F.col(id_col).alias("_id"))
    return docs_df.join(
        contaminated_df, docs_df[id_col].eqNullSafe(contaminated_df["_id"]), "left_anti"
    )

"""Detect licence notices by diagonal voting, using only built-in Spark functions.

Each k-word n-gram in a document is hashed and joined to the template n-grams. Every match votes
for a *diagonal*: its document position minus its template position. An exact copy of a notice
puts all its votes on one diagonal, and each inserted or deleted word shifts the remaining votes
to an adjacent one. The votes around each peak are therefore merged, and the span they cover is
verified: the matched words must be in order and cover enough of both the span and the template.
"""

from __future__ import annotations

import math
import re
import string
from collections.abc import Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clicksieve.llm.blocks import sanitize_text
from clicksieve.llm.license_templates import TEMPLATES, Template
from clicksieve.session import materialize

# Matches runs of digits, a-z and non-ASCII characters. Apply after lowercasing A-Z.
_WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"

# Above this many template n-grams, use a shuffle join instead of a broadcast join.
_MAX_BROADCAST_NGRAMS = 500_000


@dataclass(frozen=True)
class MatchSettings:
    """Thresholds for matching a document span to a template."""

    # N-gram size in words. A shorter template is treated as a single n-gram.
    k: int = 3
    # Minimum fraction of both the template and the span that the matched words must cover.
    min_score: float = 0.8
    # Shorter templates must match exactly, since every word matters (e.g. a version number).
    min_fuzzy_words: int = 10

    def slack(self, num_words: int) -> int:
        """Return the allowed word count difference between a span and a template of this size."""
        if num_words < self.min_fuzzy_words:
            return 0
        return min(
            math.floor(num_words / self.min_score + 1e-9) - num_words, num_words - 1
        )


def scan_licenses(
    docs_df: DataFrame,
    templates: Sequence[Template] = TEMPLATES,
    settings: MatchSettings = MatchSettings(),
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return one row per id with its word count `n_words` and its `notices`, sorted by position.

    Each notice has zero-based word offsets `start` and `end` (exclusive), the `template` index,
    that template's `label`, and a `score` from `min_score` to 1. Null texts are treated as empty.
    Each id, including null, is assumed to identify one text, so duplicate rows count once. An
    empty input produces an empty result. The texts are scanned once, and only votes are shuffled.
    """
    lowercased = F.translate(
        sanitize_text(text_col), string.ascii_uppercase, string.ascii_lowercase
    )
    words_df = docs_df.select(
        F.col(id_col).alias("id"),
        F.regexp_extract_all(lowercased, F.lit(_WORD_PATTERN), 0).alias("words"),
    )
    votes_df = materialize(
        _match_ngrams(words_df, templates, settings), "license-votes"
    )
    peaks_df = _find_peak_diagonals(
        votes_df.filter("template IS NOT NULL"), templates, settings
    )
    labels = F.lit([template.label for template in templates]).cast("array<string>")
    notice = F.struct(
        "start", "end", "template", F.get(labels, "template").alias("label"), "score"
    )
    notices_df = _verify_peaks(peaks_df, settings).select("id", notice.alias("notice"))
    sorted_notices = F.array_sort(F.collect_set("notice"))
    return (
        votes_df.filter("at = 0")
        .select("id", "n_words")
        .unionByName(notices_df, allowMissingColumns=True)
        .groupBy(F.col("id").alias(id_col))
        .agg(F.max("n_words").alias("n_words"), sorted_notices.alias("notices"))
    )


def _tokenize_template(template: Template) -> list[str]:
    return re.findall(_WORD_PATTERN, template.text.encode().lower().decode())


def _build_template_ngrams(
    spark: SparkSession, templates: Sequence[Template], settings: MatchSettings
) -> DataFrame:
    rows = [
        (
            template_idx,
            len(words),
            settings.slack(len(words)),
            pos,
            words[pos : pos + settings.k],
        )
        for template_idx, words in enumerate(map(_tokenize_template, templates))
        for pos in range(max(len(words) - settings.k + 1, bool(words)))
    ]
    int_fields = dict.fromkeys(("template", "length", "slack", "place"), pa.int32())
    struct_array = pa.array(
        rows, pa.struct(int_fields | {"gram": pa.list_(pa.string())})
    )
    ngrams_df = spark.createDataFrame(pa.Table.from_struct_array(struct_array))
    ngrams_df = ngrams_df.withColumn("hash", F.xxhash64("gram"))
    return F.broadcast(ngrams_df) if len(rows) <= _MAX_BROADCAST_NGRAMS else ngrams_df


def _match_ngrams(
    words_df: DataFrame, templates: Sequence[Template], settings: MatchSettings
) -> DataFrame:
    """Join document n-grams (position `at`) to template n-grams (position `place`).

    Position 0 of every document is kept even if it has no match.
    """
    sizes = sorted(
        {min(settings.k, len(_tokenize_template(template))) for template in templates}
        - {0}
        or {settings.k}
    )
    # Hashing the words as separate arguments equals hashing an array, and avoids building one.
    hash_exprs = [
        f"xxhash64({', '.join(f'get(words, at + {i})' for i in range(n))})"
        for n in sizes
    ]
    ngrams_df = words_df.selectExpr(
        "id", "words", "explode(sequence(0, greatest(size(words) - 1, 0))) AS at"
    ).selectExpr("*", f"stack({len(sizes)}, {', '.join(hash_exprs)}) AS hash")
    is_exact_match = F.expr("slice(words, at + 1, size(gram)) = gram")
    return (
        ngrams_df.join(
            _build_template_ngrams(words_df.sparkSession, templates, settings),
            "hash",
            "left",
        )
        .filter("template IS NOT NULL OR at = 0")
        .select(
            "id",
            F.size("words").cast("long").alias("n_words"),
            F.when(is_exact_match, F.col("template")).alias("template"),
            "length",
            "slack",
            "place",
            "at",
            F.size("gram").alias("k"),
        )
    )


def _find_peak_diagonals(
    votes_df: DataFrame, templates: Sequence[Template], settings: MatchSettings
) -> DataFrame:
    """Find diagonals whose vote count is a local maximum and merge in their neighbours' `votes`."""
    diagonals_df = votes_df.groupBy(
        "id", "template", "length", "slack", "k", F.expr("at - place AS diagonal")
    ).agg(F.collect_set(F.struct("place", "at")).alias("votes"))
    max_slack = max(
        (settings.slack(len(_tokenize_template(template))) for template in templates),
        default=0,
    )
    diagonal_window = (
        Window.partitionBy("id", "template")
        .orderBy("diagonal")
        .rangeBetween(-max_slack, max_slack)
    )
    return (
        diagonals_df.withColumn(
            "near", F.collect_list(F.struct("diagonal", "votes")).over(diagonal_window)
        )
        .withColumn(
            "near", F.expr("filter(near, n -> abs(n.diagonal - diagonal) <= slack)")
        )
        .filter(
            "forall(near, n -> size(n.votes) < size(votes) "
            "OR size(n.votes) = size(votes) AND n.diagonal >= diagonal)"
        )
        .withColumn("votes", F.flatten("near.votes"))
    )


def _verify_peaks(peaks_df: DataFrame, settings: MatchSettings) -> DataFrame:
    """Return the `start`, `end` and `score` of peaks whose votes match enough words in order."""
    k = F.col("k")

    def build_sort_key(vote: Column) -> Column:
        """Order votes by template position, breaking ties by distance from the peak diagonal."""
        distance = F.abs(vote["at"] - vote["place"] - F.col("diagonal"))
        return F.struct(
            vote["place"].alias("place"), distance.alias("off"), vote["at"].alias("at")
        )

    def build_chain(start: Column, vote: Column, matched: Column) -> Column:
        return F.struct(
            start.alias("start"), vote.alias("last"), matched.alias("matched")
        )

    def extend_chain(acc: Column, vote: Column) -> Column:
        last_vote = acc["last"]
        added_words = F.least(
            k, vote["place"] - last_vote["place"], vote["at"] - last_vote["at"]
        )
        extended = build_chain(acc["start"], vote, acc["matched"] + added_words)
        return F.when(added_words > 0, extended).otherwise(acc)

    first_vote = F.col("votes")[0]
    return (
        peaks_df.withColumn("votes", F.array_sort(F.transform("votes", build_sort_key)))
        .withColumn(
            "chain",
            F.aggregate(
                "votes", build_chain(first_vote["at"], first_vote, k), extend_chain
            ),
        )
        .selectExpr(
            "id",
            "template",
            "slack",
            "bigint(chain.start) AS start",
            "bigint(chain.last.at + k) AS end",
            "chain.matched / greatest(length, chain.last.at + k - chain.start) AS score",
        )
        .filter(
            F.col("score")
            >= F.when(F.col("slack") > 0, settings.min_score).otherwise(1.0)
        )
    )

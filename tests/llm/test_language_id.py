from __future__ import annotations

import math
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from clicksieve.llm import language_id
from clicksieve.llm.language_id import identify_languages, train_language_model
from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    SYLLABLES,
    collect_by_key,
    collect_dicts,
    make_documents,
    generate_text,
    table,
    with_conflicting_columns,
)

ORDER = 3
TRAINING = [
    (lang, generate_text(n, 40, lang)) for lang in SYLLABLES for n in (0, 1, 2, 2)
]


def iter_contexts(text: str):
    data = b"\xff" * ORDER + text.encode()
    for pos in range(ORDER, len(data)):
        yield data[pos], [data[pos - length : pos] for length in range(ORDER, -1, -1)]


def reference_code_length(lang: str, text: str) -> float:
    tree = defaultdict(Counter)
    for byte, contexts in (
        c for label, sample in TRAINING if label == lang for c in iter_contexts(sample)
    ):
        for context in contexts:
            tree[context][byte] += 1
    bits = 0.0
    for byte, contexts in iter_contexts(text):
        excluded = set()
        for counts in filter(None, map(tree.get, contexts)):
            total = len(counts) + sum(
                count for symbol, count in counts.items() if symbol not in excluded
            )
            bits -= math.log2(counts.get(byte, len(counts)) / total)
            if byte in counts:
                break
            excluded |= counts.keys()
        else:
            bits += math.log2(256 - len(excluded))
    return bits


@pytest.fixture(scope="module")
def training(spark):
    invalid_rows = [(None, "no language"), ("dd", None), ("dd", "")]
    return with_conflicting_columns(
        table(spark, TRAINING + invalid_rows, "lang string, text string"), "gram"
    )


@pytest.fixture(scope="module")
def model(training):
    return train_language_model(training)


@pytest.mark.parametrize("block_size", [7, 1 << 20])
def test_code_lengths_match_reference(model, monkeypatch, block_size):
    monkeypatch.setattr(language_id, "BLOCK_SIZE", block_size)
    texts = [
        *EDGE_CASE_TEXTS[1:-1],
        *(generate_text("new", 30, lang) for lang in SYLLABLES),
        "",
    ]
    expected = [
        [reference_code_length(lang, text) for lang in SYLLABLES] for text in texts
    ]
    assert model.code_lengths(pa.array(texts)) == pytest.approx(np.array(expected))


def test_pruned_model_respects_max_counts_and_stays_normalized(training):
    pruned = train_language_model(training, max_counts=768)
    assert (
        0
        < sum(
            len(level.grams) for tree in pruned.trees.values() for level in tree.levels
        )
        <= 768
    )
    for context in (b"\xff\xff\xff", b" th", b"kei", b"???"):
        ngrams = (int.from_bytes(context) << 8) + np.arange(256)
        for tree in pruned.trees.values():
            assert np.exp2(-tree.code_lengths(ngrams)).sum() == pytest.approx(1)


def test_predicts_from_full_text_and_returns_undetermined_without_letters(spark, model):
    mostly_cc = generate_text(1, 300, "aa") + f" {generate_text(2, 1000, 'cc')}" * 300
    docs_df = make_documents(
        spark, [*EDGE_CASE_TEXTS, generate_text(3, 9, "bb"), mostly_cc]
    )
    docs_df = with_conflicting_columns(
        docs_df.union(docs_df.filter("doc_id = 4")), "score", "lang_pred"
    )
    rows = collect_dicts(identify_languages(docs_df, model).drop("text"))
    assert len(rows) == len(EDGE_CASE_TEXTS) + 3
    assert [(row["lang_pred"], row["score"]) for row in rows[:4]] == [("und", 0)] * 4
    assert all(
        row["lang_pred"] in SYLLABLES and 0.33 < row["score"] <= 1 for row in rows[4:]
    )
    assert [row["lang_pred"] for row in rows[-3:-1]] == ["bb", "cc"]


def test_breaks_language_ties_alphabetically(spark):
    tied_df = table(spark, [("zz", "same"), ("yy", "same")], "lang string, text string")
    row = collect_by_key(
        identify_languages(
            make_documents(spark, ["same"]), train_language_model(tied_df)
        )
    )[0]
    assert (row["lang_pred"], row["score"]) == ("yy", 0.5)


def test_empty_tables(spark, model):
    empty_df = make_documents(spark, [])
    assert collect_dicts(identify_languages(empty_df, model)) == []
    predictions_df = identify_languages(
        make_documents(spark, ["text"]), train_language_model(empty_df)
    )
    assert collect_by_key(predictions_df)[0]["lang_pred"] == "und"
